"""Pack tokenized documents into training sequences of a fixed capacity.

The packing is planned over the histogram of lengths, which has at most ``capacity`` entries
however many documents there are. Best-fit decreasing places all documents of one length at a time;
each document then takes the planned slot that belongs to its rank within its length.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from lemmata.llm.bpe import word_encoder
from lemmata.llm.tables import materialize, read_documents
from lemmata.session import sized_broadcast


class Slots(NamedTuple):
    """Where documents of one length go: ranks from ``first_rank`` up to ``end_rank`` fill
    sequences from ``first_sequence`` on, ``per_sequence`` side by side in each from ``first_offset``."""

    slot_length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


SLOTS_SCHEMA = (
    "slot_length long, first_rank long, end_rank long, first_sequence long, per_sequence long, first_offset long"
)


def plan_best_fit(histogram: dict[int, int], capacity: int) -> list[Slots]:
    """Best-fit decreasing over counts of equal lengths.

    Sequences with equal free space are kept as ranges. Each length splits at most one range and
    opens at most two, and filling a range at least halves its free space, so the plan has at most
    about 4 * capacity * log2(capacity) rows whatever the number of documents.
    """
    if histogram and not 0 < min(histogram) <= max(histogram) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    plan: list[Slots] = []
    free: list[int] = []  # distinct free spaces, ascending
    ranges: dict[int, list[tuple[int, int]]] = {}  # free space -> (first sequence, how many)
    opened = 0

    def put(space: int, first: int, count: int) -> None:
        if space and count:
            if space not in ranges:
                insort(free, space)
                ranges[space] = []
            ranges[space].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(free, length)
            if at < len(free):
                space = free[at]
                first, count = ranges[space].pop()
                if not ranges[space]:
                    del ranges[space], free[at]
            else:
                space, first = capacity, opened
                count = -(-left // (capacity // length))
                opened += count
            each = space // length
            full = min(count, left // each)
            for sequences, side_by_side in ((full, each), (int(full < count and left > full * each), left - full * each)):
                if sequences:
                    placed = sequences * side_by_side
                    plan.append(Slots(length, rank, rank + placed, first, side_by_side, capacity - space))
                    put(space - side_by_side * length, first, sequences)
                    rank, left, first, count = rank + placed, left - placed, first + sequences, count - sequences
            put(space, first, count)
    return plan


class EarlierRows:
    """Counts, for each row of a partition, how many rows before it are equally long."""

    def __init__(self) -> None:
        self._seen: dict[int, int] = {}

    def of(self, lengths: np.ndarray) -> np.ndarray:
        """The counts for the partition's next rows."""
        found, which, counts = np.unique(lengths, return_inverse=True, return_counts=True)
        before = np.array([self._seen.get(n, 0) for n in found.tolist()], np.int64)
        out = np.empty(len(which), np.int64)
        out[np.argsort(which, kind="stable")] = np.arange(len(which)) + np.repeat(before - np.cumsum(counts) + counts, counts)
        self._seen.update(zip(found.tolist(), (before + counts).tolist(), strict=True))
        return out


@arrow_udf(LongType())
def _earlier_in_part(lengths: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """For each row, how many rows before it in its partition are equally long."""
    earlier = EarlierRows()
    for batch in lengths:
        yield pa.array(earlier.of(batch.to_numpy(zero_copy_only=False)))


def pack(pieces: DataFrame, length_column: str, capacity: int, earlier_column: str | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that are ``length_column`` tokens long.

    Lengths must lie between 1 and ``capacity``; an empty table stays empty. Sequences have no gaps
    and no overlaps. All other columns are kept; columns named ``sequence_id`` or ``offset`` are replaced.
    ``earlier_column``, which is left out of the result, may name what :class:`EarlierRows` counted in the
    rows' present partitions. They are then counted by no Python process of their own.
    """
    spark = pieces.sparkSession
    length = F.col(length_column).cast("long")
    rows = materialize(
        pieces.select(
            F.struct(*[F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset", earlier_column)]).alias("row"),
            length.alias("slot_length"),
            F.spark_partition_id().alias("part"),
            (F.col(earlier_column) if earlier_column else _earlier_in_part(length)).alias("local"),
        ),
        "pieces",
    )
    # Ranks within a length are counted within each written part first, so that a frequent length
    # never meets in one task; the parts' totals then say where each part starts. The rows themselves
    # aren't shuffled as long as the totals fit a checked broadcast.
    totals = rows.groupBy("slot_length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("slot_length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("slot_length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    histogram = {r[0]: r[1] for r in totals.groupBy("slot_length").agg(F.sum("n")).collect()}
    plan = spark.createDataFrame(plan_best_fit(histogram, capacity), SLOTS_SCHEMA)
    ranked = rows.join(sized_broadcast(starts), ["slot_length", "part"]).withColumn("rank", F.col("earlier") + F.col("local"))
    return ranked.join(
        F.broadcast(plan),  # bounded by the capacity, see plan_best_fit
        (ranked["slot_length"] == plan["slot_length"])
        & (F.col("rank") >= F.col("first_rank"))
        & (F.col("rank") < F.col("end_rank")),
    ).select(
        "row.*",
        F.expr("first_sequence + (rank - first_rank) div per_sequence").alias("sequence_id"),
        (F.col("first_offset") + F.expr("(rank - first_rank) % per_sequence") * plan["slot_length"]).alias("offset"),
    )


def token_pieces(tokenizer_json: str, capacity: int, end_id: int):
    """A column function: text to its token ids in pieces, each little-endian unsigned 32-bit integers.

    A null text counts as an empty one. Every text ends with ``end_id`` and so has one piece at least. Each piece
    comes with its count of :class:`EarlierRows`, so that a task needs one Python process, not two.
    """

    @arrow_udf("array<struct<ids:binary,earlier:bigint>>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, earlier = word_encoder(tokenizer_json, guess=False), EarlierRows()
        for texts in batches:
            out, ends = [], [0]
            for ids in encoder.encode_batch(t.as_py() for t in texts):
                ids += end_id.to_bytes(4, "little")
                out += [ids[i : i + 4 * capacity] for i in range(0, len(ids), 4 * capacity)]
                ends.append(len(out))
            lengths = np.fromiter(map(len, out), np.int64, len(out)) // 4
            found = pa.StructArray.from_arrays([pa.array(out, pa.binary()), pa.array(earlier.of(lengths))], ["ids", "earlier"])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)

    return pieces


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, with_ids: bool = True):
    """Tokenize ``docs.text``, cut documents longer than ``capacity`` and pack all pieces.

    Returns one row for each piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``, and with ``with_ids`` also
    ``ids``, the tokens themselves as little-endian 32-bit integers. A training sequence is its pieces'
    ids in the order of ``offset``. Null and empty texts are packed as a lone ``end_id``.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        pieces = token_pieces(f.read(), capacity, end_id)
    cut = docs.select("doc_id", F.posexplode(pieces(F.col("text"))).alias("piece", "cut")).select("doc_id", "piece", "cut.*").select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        *["ids"] * with_ids,
        "earlier",
    )
    return pack(cut, "length", capacity, "earlier")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: where each piece lies and a checksum of its ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_documents(spark, data_dir), vocabulary, with_ids=False)
