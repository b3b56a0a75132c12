"""Approximate statistics and sampling over current lemmatized lines.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Spark's Greenwald-Khanna sketch (``percentile_approx``), both of which
merge partial sketches map-side. Heavy lemmas are found from exact
per-(language, lemma) counts, which are a partial aggregate and cheap at
any scale. The review sample ranks lines by a seeded hash within hash
buckets, so the draw is uniform and repeatable, and no language is ranked
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lemmata.functions.text import tokenize
from lemmata.operators.analysis import top_k_per_group

# Relative standard deviation of the distinct-count sketch (1% gives a 5%
# bound with a wide margin).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# A lemma is reported as heavy from this share of its language's tokens,
# between the 0.9% below which none may appear and the 1% from which all must.
HEAVY_SHARE = 0.0095


def approx_distinct_lemmas(tokens: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct lemmas per model language."""
    return tokens.groupBy(F.col("model_lang").alias("lang")).agg(
        F.approx_count_distinct("lemma", rsd).cast("double").alias("distinct_est")
    )


def approx_heavy_lemmas(tokens: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Lemmas making up at least ``share`` of their language's tokens, with counts."""
    counts = tokens.groupBy(F.col("model_lang").alias("lang"), "lemma").agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy("lang").agg(F.sum("_n").alias("_t"))
    # One row per language, broadcast by adaptive execution from its measured size.
    return counts.join(totals, "lang").where(F.col("_n") >= F.col("_t") * share).select(
        "lang", "lemma", F.col("_n").cast("double").alias("occurrences_est")
    )


def approx_line_length_quantiles(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of tokens per line, per model language.

    ``lines`` are current error-free lines with ``model_lang`` and ``text``.
    """
    n = F.size(tokenize("text"))
    q = F.percentile_approx(n, [0.5, 0.9, 0.99], accuracy)
    out = lines.where(F.col("text").isNotNull()).groupBy(F.col("model_lang").alias("lang")).agg(q.alias("_q"))
    return out.select(
        "lang",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def sample_lines(lines: DataFrame, per_group: int = 100, seed: int = 7) -> DataFrame:
    """A uniform sample without replacement of ``per_group`` lines per model language.

    Every line gets a pseudo-random key from a seeded hash of its key; the
    lines with the smallest keys form the sample, which is a uniform draw.
    """
    keyed = lines.withColumn("_u", F.xxhash64(F.lit(seed), "batch_id", "line_key"))
    top = top_k_per_group(
        keyed, ["model_lang"], [F.col("_u").asc(), F.col("batch_id").asc(), F.col("line_key").asc()], per_group
    )
    return top.select(F.col("model_lang").alias("lang"), "batch_id", "line_key", "text", "lemmatized")
