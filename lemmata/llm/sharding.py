"""Deal linked documents over shards of equal size with few links cut.

Balanced label propagation: documents start in the shard of their least neighbour and move towards the
shard that most of their neighbours are in, as far as the shards' quotas allow, until that cuts no fewer
links. A last step makes all sizes equal, moving documents first that leave no neighbour behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lemmata.llm.tables import materialize, ranked, read_documents

# Shards may exceed their share by this much while documents move.
SLACK = 0.05
# Moves end after this many rounds in a row without fewer cut links; by chance a single one may bring nothing.
PATIENCE = 5
# Groups of at least this part of a shard are dealt by size, so there are few enough of them to collect.
LARGE = 0.01


def _wishes(state: DataFrame, links: DataFrame) -> DataFrame:
    """For each linked node the shard with most of its neighbours, and whether its own has one."""
    of_neighbour = state.select(F.col("node").alias("b"), F.col("shard").alias("near"))
    seen = links.join(of_neighbour, "b").groupBy(F.col("a").alias("node"), "near").agg(F.count(F.lit(1)).alias("n"))
    own = seen.join(state, "node")
    return own.groupBy("node", "shard").agg(
        F.max_by("near", F.struct("n", F.col("near") == F.col("shard"), "near")).alias("wish"),
        F.max(F.when(F.col("near") == F.col("shard"), F.col("n")).otherwise(0)).alias("here"),
        F.max("n").alias("there"),
    )


def first_labels(nodes: DataFrame, links: DataFrame, shards: int) -> DataFrame:
    """``node``, ``near`` (the least of it and its neighbours), ``small`` and ``shard``, which is the same for equal ``near``.

    Large groups, those not ``small``, go by falling size to the shard that has the fewest rows of such groups.
    """
    least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    rows = materialize(nodes.select("node").join(least, "node", "left").select("node", F.least("least", "node").alias("near")), "near")
    bound = max(2, rows.count() / shards * LARGE)
    large = rows.groupBy("near").count().where(F.col("count") >= bound).collect()  # shards / LARGE rows at most
    held, dealt = [0] * shards, []
    for near, n in sorted(large, key=lambda r: (-r[1], r[0])):
        to = held.index(min(held))
        held[to] += n
        dealt.append((near, to))
    dealt = F.broadcast(nodes.sparkSession.createDataFrame(dealt, "near long, to int"))
    by_hash = F.pmod(F.xxhash64("near"), F.lit(shards)).cast("int")
    return rows.join(dealt, "near", "left").select("node", "near", F.col("to").isNull().alias("small"), F.coalesce("to", by_hash).alias("shard"))


def propagate_labels(state: DataFrame, links: DataFrame, shards: int) -> DataFrame:
    """``node`` and ``shard`` after moves from ``state``; ``links`` (``a``, ``b``) must hold both directions.

    In each round half of the nodes may move. As many move from one shard to another as move back, and
    some more where there is room. Rounds go on while they cut fewer links; the best one's shards are returned.
    """
    state = best = materialize(state.select("node", "shard"), "shards")
    room = int(state.count() / shards * (1 + SLACK)) + 1
    most, idle, k = -1, 0, 0
    while True:
        wishes = materialize(_wishes(state, links), "wishes")
        whole, wanted = wishes.agg(F.sum("here"), F.count_if(F.col("there") > F.col("here"))).first()
        if (whole or 0) > most:
            most, idle, best = whole or 0, 0, state
        else:
            idle += 1
        if not wanted or idle == PATIENCE:
            return best
        turn = F.pmod(F.xxhash64("node", F.lit(k)), F.lit(2)) == 0
        moves = wishes.where("there > here").where(turn).select("node", "shard", "wish")
        flows = {(r[0], r[1]): r[2] for r in moves.groupBy("shard", "wish").count().collect()}  # shards**2 rows at most
        sizes = {r[0]: r[1] for r in state.groupBy("shard").count().collect()}
        quota = [
            (s, t, min(1.0, (min(n, flows.get((t, s), 0)) + max(0, room - sizes.get(t, 0)) / shards) / n)) for (s, t), n in flows.items()
        ]
        quotas = F.broadcast(state.sparkSession.createDataFrame(quota, "shard int, wish int, part double"))
        chance = F.pmod(F.xxhash64("node", F.lit(-1 - k)), F.lit(1 << 20)) / float(1 << 20)
        moved = moves.join(quotas, ["shard", "wish"]).where(chance < F.col("part")).select("node", "wish")
        state = materialize(
            state.join(moved, "node", "left").select("node", F.coalesce("wish", "shard").alias("shard")), "shards"
        )
        k += 1


def balanced_shards(nodes: DataFrame, links: DataFrame, shards: int) -> DataFrame:
    """``node``, ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard); sizes differ by one at most.

    ``nodes`` has distinct ``node`` numbers; ``links`` has pairs ``a``, ``b`` of them. Repeated links count as often,
    and links of a node with itself are left out. More shards than nodes leave some empty.

    Where linked nodes alone exceed a shard's share, equal sizes may split a group at the end of each shard.
    """
    links = links.where("a <> b").select("a", "b")
    both = materialize(links.union(links.select("b", "a")), "links")
    first = materialize(first_labels(nodes, both, shards), "first-shards")
    state = propagate_labels(first, both, shards)
    # Neighbours stand beside each other: large groups first, nodes without a neighbour in their shard last.
    wishes = _wishes(state, both).select("node", (F.col("here") == 0).alias("loose"))
    placed = (
        state.join(wishes, "node", "left")
        .join(first.select("node", "near", "small"), "node")
        .select("node", "shard", F.coalesce("loose", F.lit(True)).alias("loose"), "small", "near")
    )
    rows = materialize(ranked(placed, "shard", ["loose", "small", "near", "node"], "shard-order"), "shard-ranks")
    sizes = {r[0]: r[1] for r in rows.groupBy("shard").count().collect()}
    total = sum(sizes.values())
    share = {s: total // shards + (i < total % shards) for i, s in enumerate(sorted(range(shards), key=lambda s: -sizes.get(s, 0)))}
    targets = F.create_map(*[F.lit(int(x)) for pair in share.items() for x in pair])
    over = rows.where(F.col("rank") >= targets[F.col("shard")])
    kept = rows.where(F.col("rank") < targets[F.col("shard")]).select("node", "shard", F.col("rank").cast("long").alias("slot"))
    # Each shard with room takes a range of those left over.
    gaps, start = [], 0
    for s in range(shards):
        held = min(sizes.get(s, 0), share[s])
        if held < share[s]:
            gaps.append((s, start, start + share[s] - held, held))
            start += share[s] - held
    gaps = nodes.sparkSession.createDataFrame(gaps, "to int, first long, end long, held long")
    left = ranked(over.select("node", "near", F.lit(0).alias("all")), "all", ["near", "node"], "left-over")
    filled = left.join(F.broadcast(gaps), (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end")))
    return kept.union(filled.select("node", "to", F.col("held") + F.col("rank") - F.col("first")))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Every row of ``docs`` with ``size`` and ``text_crc32`` of its text, its ``shard`` and its ``slot`` there.

    Documents with equal texts are linked. Null texts are linked with nothing; their size is 1, as that of
    empty ones. ``text`` is dropped, other columns are kept, and columns with the added names are replaced.
    """
    added = ["size", "text_crc32", "shard", "slot"]
    other = [F.col(c) for c in docs.columns if c not in ("text", *added)]
    text = F.coalesce("text", F.lit(""))
    rows = materialize(
        docs.select(
            F.struct(*other).alias("row"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("same"),
            F.monotonically_increasing_id().alias("node"),
        ),
        "documents",
    )
    hubs = rows.where("same is not null").groupBy("same").agg(F.min("node").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = rows.select(F.col("node").alias("a"), "same").join(hubs, "same").select("a", "b")
    return rows.join(balanced_shards(rows, links, shards), "node").select("row.*", *added)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt over eight shards with equal numbers of rows, equal texts together where they fit."""
    found = shard_documents(read_documents(spark, data_dir).select("doc_id", "text"))
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
