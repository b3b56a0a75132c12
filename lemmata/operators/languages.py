"""Which language a line is written in, judged by the installed lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lemmata.functions.text import has_letter, resolve_model, resolve_model_lang, tokenize
from lemmata.operators.lemmatize import RECORD_KEYS, annotate_language, lemmatize_rows
from lemmata.sources.lexicon import Lexicon


def known_words(lines: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``detected`` and ``known`` of the lines that have a word in some language's lexicon.

    ``known`` is the greatest number of a line's words that one language knows. ``detected`` is that language, null if
    several know as many. Equal words of a line are counted before they meet the lexicon, and a line has at most
    one count for each installed language.
    """
    keys = list(RECORD_KEYS)
    words = lines.select(*keys, F.explode(tokenize("text")).alias("token")).where(has_letter("token")).groupBy(*keys, "token").count()
    own_name = (resolve_model_lang("_lx_lang") == F.col("_lx_lang")) & (resolve_model("_lx_lang") == F.col("_lx_model"))
    entries = lexicon.join_side().where(own_name)
    found = words.join(entries, F.col("token") == F.col("_lx_form")).groupBy(*keys, "_lx_lang").agg(F.sum("count").alias("n"))
    by_count = found.groupBy(*keys, "n").agg(F.min("_lx_lang").alias("lang"), F.count("_lx_lang").alias("languages"))
    best = by_count.groupBy(*keys).agg(F.max(F.struct("n", "lang", "languages")).alias("best"))
    return best.select(*keys, F.when(F.col("best.languages") == 1, F.col("best.lang")).alias("detected"), F.col("best.n").alias("known"))


def detect_languages(lines: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Each keyed line with its detected language, and lemmatized in it where the language sent is of no use.

    ``lines`` is unique on batch_id and line_key. A language that was sent and has a lexicon is always used.
    """
    keys = list(RECORD_KEYS)
    judged = annotate_language(lines.join(known_words(lines, lexicon), keys, "left"), lexicon)
    used = F.when(F.col("lang").isNotNull() & F.col("_has_lex"), F.col("lang")).otherwise(F.coalesce("detected", "lang"))
    judged = judged.select(*keys, F.col("lang").alias("sent"), "text", "detected", F.coalesce("known", F.lit(0)).alias("known_words"), used.alias("lang"))
    out = lemmatize_rows(judged, lexicon, keys=keys, carry=["sent", "detected", "known_words"])
    return out.select(*keys, F.col("sent").alias("lang"), "detected", F.col("known_words").alias("known"), "lemmatized", "error")
