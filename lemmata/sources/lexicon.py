"""Lexicon tables: installing, refreshing and loading form/lemma pairs.

A lexicon is a table ``(model, lang, form, lemma)``, unique on its first three
columns, stored as Parquet partitioned by ``model`` and ``lang`` so that a
lookup for some languages reads only their folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lemmata.session import DEFAULT_BROADCAST_ROWS, checkpoint_root, fits_broadcast
from lemmata.sources.tables import LEXICON_IMPORTS_SCHEMA, LEXICON_SCHEMA, read_parquet

LEXICON_COLUMNS = ["model", "lang", "form", "lemma"]

# Largest lexicon that texts are lemmatized with inside their rows. Every task holds it, at about 100 bytes a form.
SHARED_ROWS = 1_500_000
SHARED_BYTES = 64 * 1024 * 1024


def usable_pairs(imports: DataFrame) -> DataFrame:
    """Import lines whose form and lemma are neither null nor empty."""
    return imports.where(
        F.col("form").isNotNull() & (F.col("form") != "") & F.col("lemma").isNotNull() & (F.col("lemma") != "")
    )


def installing_files(imports: DataFrame) -> DataFrame:
    """For each (model, lang), the file holding its earliest line (ties: smallest name).

    One row per model/language pair, computed with a partial aggregate, so a
    pair with very many lines costs no more than any other.
    """
    return imports.groupBy("model", "lang").agg(
        F.min(F.struct("imported_at", "file_name"))["file_name"].alias("file_name")
    )


def installed_lexicon(imports: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The lexicon that installation produces from delivered import lines.

    Each (model, lang) comes from its installing file only, since an installed
    pair is never fetched again. Lines with a null or empty form or lemma are
    dropped, and a form with several lemmas keeps the smallest by code point.
    """
    files = installing_files(imports)
    if fits_broadcast(files, max_broadcast_rows):
        files = F.broadcast(files)
    chosen = usable_pairs(imports).join(files, ["model", "lang", "file_name"], "left_semi")
    return chosen.groupBy("model", "lang", "form").agg(F.min("lemma").alias("lemma"))


def refreshed_lexicon(imports: DataFrame) -> DataFrame:
    """Merge all import files: a form takes the lemma of its latest delivery.

    Ties on time take the smallest lemma, then the smallest file name. The rule
    is a maximum under a total order, so applying files one at a time in any
    grouping gives the same table as applying them together.
    """
    return (
        usable_pairs(imports)
        .groupBy("model", "lang", "form")
        .agg(F.min(_refresh_order()).alias("w"))
        .select(
            "model",
            "lang",
            "form",
            F.col("w.lemma").alias("lemma"),
            F.col("w.file_name").alias("file_name"),
            F.col("w.updated_at").alias("updated_at"),
        )
    )


def lexicon_history(imports: DataFrame) -> DataFrame:
    """Every lemma that merged deliveries gave a form, with the time from which (``since``) and before which
    (``until``, null for the latest) it was in force.

    At any time t the rows in force are the table that :func:`refreshed_lexicon` gives for the lines imported
    at or before t. A form has as many rows as it has delivery times.
    """
    key = ["model", "lang", "form"]
    delivered = usable_pairs(imports).groupBy(*key, F.col("imported_at").alias("since")).agg(F.min("lemma").alias("lemma"))
    return delivered.withColumn("until", F.lead("since").over(Window.partitionBy(*key).orderBy("since")))


def _refresh_order(updated_at: str = "imported_at"):
    """Sort key whose minimum is the winning delivery of a form."""
    return F.struct(
        (-F.unix_micros(F.col(updated_at))).alias("neg_time"),
        F.col("lemma"),
        F.col("file_name"),
        F.col(updated_at).alias("updated_at"),
    )


class Lexicon:
    """A form-to-lemma table prepared for lookups.

    ``table`` has columns model, lang, form, lemma and is unique on the first
    three. The join side is broadcast only after its row count is checked
    against ``max_broadcast_rows``; a larger lexicon is joined by shuffle.
    With ``materialize`` the table is checkpointed first, so a lexicon that
    is derived in-plan is computed once rather than once per use.
    """

    columns = LEXICON_COLUMNS

    def __init__(self, table: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, materialize: bool = False):
        table = table.select(*self.columns)
        if materialize:
            # A lexicon derived by an expensive plan is written once to the
            # shared checkpoint folder; its size checks and the join then read it.
            checkpoint_root(table.sparkSession)
            table = table.checkpoint(eager=True)
        self.table = table
        self.max_broadcast_rows = max_broadcast_rows
        self._small: bool | None = None
        self._pairs_small: bool | None = None
        self._shared: bool | None = None
        self._slots: DataFrame | None = None

    @classmethod
    def from_imports(cls, imports: DataFrame, **kw) -> "Lexicon":
        return cls(installed_lexicon(imports), **kw)

    @classmethod
    def load(cls, spark: SparkSession, root: str, langs: list[str] | None = None, **kw) -> "Lexicon":
        return cls(load_lexicon(spark, root, langs), **kw)

    def is_small(self) -> bool:
        if self._small is None:
            self._small = fits_broadcast(self.table, self.max_broadcast_rows)
        return self._small

    def join_side(self) -> DataFrame:
        """The lexicon as the build side of a lookup join."""
        side = self.table.select(*[F.col(c).alias(f"_lx_{c}") for c in self.columns])
        return F.broadcast(side) if self.is_small() else side

    def is_shared(self) -> bool:
        """True if the lexicon is small enough to be handed to every task as one value."""
        if self._shared is None:
            rows = min(self.max_broadcast_rows, SHARED_ROWS)
            self._shared = fits_broadcast(self.table, rows, SHARED_BYTES)
        return self._shared

    def _index(self) -> DataFrame:
        """The whole table in one row: an array of slots, each with the few entries whose hash leads there."""
        if self._slots is None:
            spark = self.table.sparkSession
            checkpoint_root(spark)
            slots = max(1, self.table.count())
            slot = F.pmod(F.xxhash64("model", "lang", "form"), F.lit(slots)).alias("id")
            filled = self.table.groupBy(slot).agg(F.collect_list(F.struct(*self.columns)).alias("entries"))
            every = spark.range(slots).join(filled, "id", "left").select("id", F.coalesce("entries", F.array()).alias("entries"))
            ordered = F.array_sort(F.collect_list(F.struct("id", "entries")))
            self._slots = every.agg(F.transform(ordered, lambda s: s["entries"]).alias("slots")).checkpoint()
        return self._slots

    def with_lemmas(self, rows: DataFrame, tokens: Column, name: str, model: str, lang: str, at: str | None = None) -> DataFrame:
        """Add ``name``, the lemma of each of a row's ``tokens`` or the token itself; the lexicon must be :meth:`is_shared`.

        ``model``, ``lang`` and ``at`` name columns; the latter is for a :class:`LexiconHistory`. ``rows`` should come
        straight from a table, a join or an aggregate: Spark then evaluates the lookup on the shared index itself. After
        computed columns it may copy the index into every row.
        """

        def lemma(slots: Column, token: Column) -> Column:
            slot = F.pmod(F.xxhash64(F.col(model), F.col(lang), token), F.size(slots)).cast("int")

            def matches(entry: Column) -> Column:
                same = (entry["form"] == token) & (entry["lang"] == F.col(lang)) & (entry["model"] == F.col(model))
                if at is None:
                    return same
                return same & (entry["since"] <= F.col(at)) & (entry["until"].isNull() | (F.col(at) < entry["until"]))

            return F.coalesce(F.get(F.filter(F.get(slots, slot), matches), F.lit(0))["lemma"], token)

        found = F.transform(F.array("_slots"), lambda slots: F.transform(tokens, lambda token: lemma(slots, token)))
        return rows.withColumn("_slots", self._index().scalar()).select(*rows.columns, F.get(found, F.lit(0)).alias(name))

    def _pairs(self) -> DataFrame:
        return self.table.select(F.col("model").alias("_lp_model"), F.col("lang").alias("_lp_lang")).distinct()

    def pairs(self) -> DataFrame:
        """The (model, lang) pairs that have at least one row, for language checks."""
        pairs = self._pairs()
        if self._pairs_small is None:
            self._pairs_small = fits_broadcast(pairs, self.max_broadcast_rows)
        return F.broadcast(pairs) if self._pairs_small else pairs


class LexiconHistory(Lexicon):
    """All versions of a lexicon (see :func:`lexicon_history`), for lookups as of a row's own time."""

    columns = [*LEXICON_COLUMNS, "since", "until"]

    def _pairs(self) -> DataFrame:
        return self.table.groupBy(F.col("model").alias("_lp_model"), F.col("lang").alias("_lp_lang")).agg(
            F.min("since").alias("_lp_since")
        )


def _with_empty_lang(stored: DataFrame) -> DataFrame:
    """Partition folders keep an empty language as null; stored lexicons have no other null languages."""
    return stored.withColumn("lang", F.coalesce("lang", F.lit("")))


def load_lexicon(spark: SparkSession, root: str, langs: list[str] | None = None) -> DataFrame:
    """Scan an installed lexicon; a language filter prunes partition folders."""
    df = _with_empty_lang(read_parquet(spark, root, LEXICON_SCHEMA))
    if langs is not None:
        df = df.where(F.col("lang").isin(list(langs)))
    return df.select(*LEXICON_COLUMNS)


def _installed_pairs(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return _with_empty_lang(read_parquet(spark, root, LEXICON_SCHEMA)).select("model", "lang").distinct()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def read_imports(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, LEXICON_IMPORTS_SCHEMA)


def install_lexicon(spark: SparkSession, imports_path: str, lexicon_root: str) -> DataFrame:
    """Install lexicons from import lines into ``lexicon_root``; returns the stored table.

    Only model/language pairs not yet present under the root are written, so
    running the job again adds nothing and changes nothing.
    """
    imports = read_imports(spark, imports_path)
    new = installed_lexicon(imports)
    present = _installed_pairs(spark, lexicon_root)
    if present is not None:
        new = new.join(F.broadcast(present) if fits_broadcast(present, DEFAULT_BROADCAST_ROWS) else present,
                       ["model", "lang"], "left_anti")
    (
        new.repartition("model", "lang", "form")
        .select("form", "lemma", "model", "lang")
        .write.mode("append")
        .partitionBy("model", "lang")
        .parquet(lexicon_root)
    )
    return load_lexicon(spark, lexicon_root)


REFRESHED_SCHEMA = T.StructType(
    [
        T.StructField("form", T.StringType()),
        T.StructField("lemma", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("model", T.StringType()),
        T.StructField("lang", T.StringType()),
    ]
)


def refresh_lexicon(spark: SparkSession, imports_path: str, lexicon_root: str) -> DataFrame:
    """Upsert every import line at ``imports_path`` into the lexicon at ``lexicon_root``.

    The stored table keeps file_name and updated_at per form. Only the
    model/language partitions that the imports touch are rewritten, and the
    merged rows are checkpointed before the overwrite, so the job never reads
    the files it replaces. Re-running a file changes nothing.
    """
    from lemmata.operators.upsert import merge_partitions

    updates = refreshed_lexicon(read_imports(spark, imports_path))
    merge_partitions(
        spark,
        target=lexicon_root,
        schema=REFRESHED_SCHEMA,
        updates=updates,
        key=["model", "lang", "form"],
        partition_by=["model", "lang"],
        merge=lambda both: both.groupBy("model", "lang", "form")
        .agg(F.min(_refresh_order("updated_at")).alias("w"))
        .select(
            "model",
            "lang",
            "form",
            F.col("w.lemma").alias("lemma"),
            F.col("w.file_name").alias("file_name"),
            F.col("w.updated_at").alias("updated_at"),
        ),
    )
    return _with_empty_lang(read_parquet(spark, lexicon_root, REFRESHED_SCHEMA)).select(
        "model", "lang", "form", "lemma", "file_name", "updated_at"
    )
