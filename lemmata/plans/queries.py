"""Named queries over a folder of the service's tables.

Each function takes a SparkSession and the folder holding the tables
(``<name>.parquet``) and returns a DataFrame. The queries compose the
operators of :mod:`lemmata.operators`; jobs that write tables run against
fresh folders under the session's checkpoint folder, as they would against
production paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lemmata.functions.text import resolve_model, resolve_model_lang, tokenize
from lemmata.operators.counts import consolidate_ngram_counts, consolidate_term_counts
from lemmata.operators.lemmatize import (
    annotate_language,
    current_records,
    lemmatize_records,
    lemmatize_rows,
    lines_with_lemmas,
    token_rows,
    with_row_id,
)
from lemmata.operators.numbering import number_within_groups
from lemmata.plans import jobs
from lemmata.session import tune_session, work_path
from lemmata.sources.lexicon import Lexicon, LexiconHistory, installed_lexicon, lexicon_history
from lemmata.sources.tables import read_table, table_path

ROW_COLUMNS = ["batch_id", "line_key", "submitted_at"]


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(tune_session(spark), data_dir, "text_records")


def _lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """The installed lexicon, derived in-plan from the delivered import lines."""
    return Lexicon(installed_lexicon(read_table(spark, data_dir, "lexicon_imports")), materialize=True)


def _current_lemmatized(spark: SparkSession, data_dir: str, lexicon: Lexicon | None = None) -> DataFrame:
    lexicon = lexicon or _lexicon(spark, data_dir)
    return lemmatize_records(_records(spark, data_dir), lexicon)


def current_token_rows(spark: SparkSession, data_dir: str, lexicon: Lexicon | None = None) -> DataFrame:
    """Token rows (with lemma and ``known``) of the current version of every keyed line."""
    lexicon = lexicon or _lexicon(spark, data_dir)
    return token_rows(_current_by_key(spark, data_dir), lexicon, keys=["batch_id", "line_key"], carry=["submitted_at"])


def _current_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines spread by their key, so that their token rows can be grouped by line where they are."""
    return current_records(_records(spark, data_dir)).repartition("batch_id", "line_key")


# --- texts and tokens -------------------------------------------------------


def tokenize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered tokens of every submitted text; null text gives null tokens."""
    return _records(spark, data_dir).select(*ROW_COLUMNS, tokenize("text").alias("tokens"))


def resolve_language_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and model language that each raw caller language maps to."""
    return _records(spark, data_dir).select(
        *ROW_COLUMNS,
        "lang",
        resolve_model("lang").alias("model"),
        resolve_model_lang("lang").alias("model_lang"),
    )


def lookup_lemmas_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of every lemmatizable submitted text, with its lemma."""
    toks = token_rows(_records(spark, data_dir), _lexicon(spark, data_dir), keys=ROW_COLUMNS)
    return toks.select(*ROW_COLUMNS, F.col("pos").cast("int").alias("pos"), "token", "lemma")


def lemma_array_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lemmatizable submitted text reduced to its ordered array of lemmas."""
    rows = with_row_id(_records(spark, data_dir).where("lang IS NOT NULL AND text IS NOT NULL"))
    out = lemmatize_rows(rows, _lexicon(spark, data_dir), keys=["_rid"], carry=ROW_COLUMNS)
    return out.where(F.col("error").isNull()).select(
        *ROW_COLUMNS, "lemmas", F.size("lemmas").alias("n_lemmas")
    )


def explode_lemmas_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmas of the current version of each keyed line, one row per position."""
    return current_token_rows(spark, data_dir).select(
        "batch_id", "line_key", F.col("pos").cast("int").alias("pos"), "lemma"
    )


# --- keyed lemmatization ----------------------------------------------------


def lemmatize_text_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Install the lexicon, lemmatize the keyed lines and write them, as a job would."""
    root = work_path(spark, "lexicon")
    jobs.install_lexicon(spark, table_path(data_dir, "lexicon_imports"), root)
    out = work_path(spark, "lemmatized")
    return jobs.lemmatize_text_records_job(spark, table_path(data_dir, "text_records"), root, out)


def lemmatize_as_of_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submitted text, earlier versions included, lemmatized with the lexicon as it stood on arrival."""
    history = LexiconHistory(lexicon_history(read_table(spark, data_dir, "lexicon_imports")), materialize=True)
    rows = with_row_id(_records(spark, data_dir))
    out = lemmatize_rows(rows, history, keys=["_rid"], carry=ROW_COLUMNS, at="submitted_at")
    return out.select(*ROW_COLUMNS, "lemmatized", "error")


def lemmatize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines of each batch renumbered 0..n-1 in ascending key order.

    Only the keys are sorted and numbered; the numbers then join the lemmatized texts.
    """
    keys = ["batch_id", "line_key"]
    numbers = number_within_groups(_records(spark, data_dir).select(*keys).distinct(), *keys, "line_no")
    return _current_lemmatized(spark, data_dir).join(numbers, keys).select("batch_id", "line_no", "lemmatized", "error")


def install_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Install the delivered lexicons into a new root twice; the second run adds nothing."""
    root = work_path(spark, "lexicon")
    imports = table_path(data_dir, "lexicon_imports")
    jobs.install_lexicon(spark, imports, root)
    return jobs.install_lexicon(spark, imports, root).select("model", "lang", "form", "lemma")


def refresh_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every delivered file into one current lexicon; a second merge is a no-op."""
    root = work_path(spark, "refreshed")
    imports = table_path(data_dir, "lexicon_imports")
    jobs.refresh_lexicon(spark, imports, root)
    return jobs.refresh_lexicon(spark, imports, root)


# --- frequency tables -------------------------------------------------------


def consolidate_term_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term tables re-keyed by lemma with the first-term rule, written by the job."""
    root = work_path(spark, "lexicon")
    jobs.install_lexicon(spark, table_path(data_dir, "lexicon_imports"), root)
    out = work_path(spark, "term-consolidated")
    return jobs.consolidate_term_counts_job(spark, table_path(data_dir, "term_counts"), root, out)


def consolidate_ngram_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """N-gram tables re-keyed by lemmatized form with the service's count rule."""
    root = work_path(spark, "lexicon")
    jobs.install_lexicon(spark, table_path(data_dir, "lexicon_imports"), root)
    out = work_path(spark, "ngram-consolidated")
    return jobs.consolidate_ngram_counts_job(spark, table_path(data_dir, "ngram_counts"), root, out)


def consolidated_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-plan consolidation of the term tables (first-term rule)."""
    return consolidate_term_counts(read_table(tune_session(spark), data_dir, "term_counts"), _lexicon(spark, data_dir))


def consolidate_term_counts_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term tables re-keyed by lemma with summed counts, so each table's total survives."""
    terms = read_table(tune_session(spark), data_dir, "term_counts")
    return consolidate_term_counts(terms, _lexicon(spark, data_dir), on_collision="sum")


def consolidate_ngram_counts_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """N-gram tables re-keyed by lemmatized form with summed counts, so each table's total survives."""
    ngrams = read_table(tune_session(spark), data_dir, "ngram_counts")
    return consolidate_ngram_counts(ngrams, _lexicon(spark, data_dir), policy="sum")


def consolidated_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return consolidate_ngram_counts(read_table(tune_session(spark), data_dir, "ngram_counts"), _lexicon(spark, data_dir))


# --- requests ---------------------------------------------------------------


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged request judged on its earliest delivery, from the tables of valid and of rejected requests."""
    root = work_path(tune_session(spark), "lexicon")
    jobs.install_lexicon(spark, table_path(data_dir, "lexicon_imports"), root)
    valid, rejected = jobs.split_requests_job(spark, table_path(data_dir, "lemma_requests"), root, work_path(spark, "judged-requests"))
    columns = ["request_id", "route", "error"]
    return valid.withColumn("error", F.lit(None).cast("string")).select(*columns).union(rejected.select(*columns))


def serve_lines_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reply per 'lines' request, written by the serving job and read back."""
    root = work_path(spark, "lexicon")
    jobs.install_lexicon(spark, table_path(data_dir, "lexicon_imports"), root)
    out = work_path(spark, "lines-replies")
    return jobs.serve_requests_job(spark, table_path(data_dir, "lemma_requests"), root, out, route="lines")


def serve_multiset_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reply per 'multiset' request, written by the serving job and read back."""
    root = work_path(spark, "lexicon")
    jobs.install_lexicon(spark, table_path(data_dir, "lexicon_imports"), root)
    out = work_path(spark, "multiset-replies")
    return jobs.serve_requests_job(spark, table_path(data_dir, "lemma_requests"), root, out, route="multiset")


def lines_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch's renumbered lemmatized lines as one JSON reply object."""
    from lemmata.operators.replies import json_objects

    lines = lemmatize_lines(spark, data_dir)
    return json_objects(lines, ["batch_id"], "line_no", F.col("line_no"), F.col("lemmatized"), count_name="n_lines")


def term_counts_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each consolidated term table as one JSON object from lemma to count, in UTF-16 key order."""
    from lemmata.functions.text import utf16_key
    from lemmata.operators.replies import json_objects_by_key

    terms = consolidated_terms(spark, data_dir)
    return json_objects_by_key(
        terms, ["batch_id", "lang"], utf16_key("lemma"), F.col("lemma"), F.col("freq")
    ).select("batch_id", "lang", "body")


# --- corpus statistics over the current lines --------------------------------


def lemma_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences, lines and forms of each lemma per language over current lines."""
    from lemmata.operators import analysis

    current = current_records(_records(spark, data_dir))
    return analysis.lemma_frequencies(lines_with_lemmas(current, _lexicon(spark, data_dir), keys=["batch_id", "line_key"]))


def top_lemmas_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent word lemmas of each language, with their share."""
    from lemmata.operators import analysis

    return analysis.top_lemmas(lemma_frequencies(spark, data_dir), 20)


def lemma_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """tf-idf of each lemma in each current line, within its language."""
    from lemmata.operators import analysis

    current = current_records(_records(spark, data_dir))
    return analysis.lemma_tfidf(lines_with_lemmas(current, _lexicon(spark, data_dir), keys=["batch_id", "line_key"]))


def unknown_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens missing from the installed lexicon, per language."""
    from lemmata.operators import analysis

    return analysis.unknown_tokens(current_token_rows(spark, data_dir))


def top_unknown_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most frequent unknown word tokens per language."""
    from lemmata.operators import analysis

    return analysis.top_unknown_tokens(unknown_tokens(spark, data_dir), 50)


def _current_tokens_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_rows(_current_by_key(spark, data_dir), _lexicon(spark, data_dir), keys=["batch_id", "line_key"], outer=True)


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of word tokens in current lines that the installed lexicon knows, per language."""
    from lemmata.operators import analysis

    lexicon = _lexicon(spark, data_dir)
    return analysis.lexicon_coverage(_error_free_lines(spark, data_dir, lexicon), current_token_rows(spark, data_dir, lexicon))


def _error_free_lines(spark: SparkSession, data_dir: str, lexicon: Lexicon) -> DataFrame:
    """Model language and time of each current line whose language has a lexicon or is missing."""
    lines = annotate_language(current_records(_records(spark, data_dir)), lexicon)
    return lines.where(F.col("_has_lex") | F.col("lang").isNull()).select(F.col("_model_lang").alias("lang"), "submitted_at")


def lexicon_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon coverage of current lines per UTC day of submission and language."""
    from lemmata.operators import analysis

    lexicon = _lexicon(spark, data_dir)
    lines = _error_free_lines(spark, data_dir, lexicon)
    return analysis.lexicon_coverage_daily(lines, current_token_rows(spark, data_dir, lexicon))


def lexicon_coverage_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon coverage per submitted batch, with failed lines and languages seen."""
    from lemmata.operators import analysis

    lexicon = _lexicon(spark, data_dir)
    current = _current_by_key(spark, data_dir)
    lemmatized = lemmatize_rows(current, lexicon, keys=["batch_id", "line_key"])
    tokens = token_rows(current, lexicon, keys=["batch_id", "line_key"], outer=True)
    return analysis.lexicon_coverage_by_batch(lemmatized, tokens)


def lemma_form_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known surface forms of each lemma occurring in current lines, with counts."""
    from lemmata.operators import analysis

    return analysis.lemma_form_usage(current_token_rows(spark, data_dir))


def lemma_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent word-lemma pairs per language over current lines."""
    from lemmata.operators import analysis

    current = current_records(_records(spark, data_dir))
    return analysis.lemma_bigrams(lines_with_lemmas(current, _lexicon(spark, data_dir), keys=["batch_id", "line_key"]))


def lines_with_equal_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines with different raw texts but equal lemmatized texts, per language."""
    from lemmata.operators import analysis

    current = current_records(_records(spark, data_dir))
    lem = lemmatize_rows(current, _lexicon(spark, data_dir), keys=["batch_id", "line_key"], carry=["text"])
    return analysis.lines_with_equal_lemmas(lem)


def term_collision_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmas of each term table where terms collided, with the count the first-term rule drops."""
    from lemmata.operators import analysis

    return analysis.term_collision_losses(consolidated_terms(spark, data_dir))


def lemma_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts summed per language and lemma over all tables."""
    from lemmata.operators import analysis
    from lemmata.operators.counts import lemmatized_items

    counts = read_table(tune_session(spark), data_dir, "term_counts")
    items = lemmatized_items(counts, _lexicon(spark, data_dir), "term", ["batch_id", "lang"], "lang", {})
    return analysis.lemma_totals(items)


# --- lexicon checks ---------------------------------------------------------


def _imports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(tune_session(spark), data_dir, "lexicon_imports")


def _refreshed(spark: SparkSession, data_dir: str) -> DataFrame:
    from lemmata.sources.lexicon import refreshed_lexicon

    return refreshed_lexicon(_imports(spark, data_dir))


def lexicon_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forms that the delivered files map to several lemmas."""
    from lemmata.operators.lexicon_checks import lexicon_conflicts as conflicts

    return conflicts(_imports(spark, data_dir))


def lexicon_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lexicon lines that installation drops or that look wrong, written to quarantine with a reason."""
    return jobs.audit_lexicon_job(tune_session(spark), table_path(data_dir, "lexicon_imports"), work_path(spark, "lexicon-quarantine"))


def lexicon_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains and cycles of forms whose lemma is itself a form, in the refreshed lexicon."""
    from lemmata.operators.lexicon_checks import lexicon_chains as chains

    return chains(_refreshed(spark, data_dir))


def lexicon_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, lemma count, identity entries, richest lemma and dropped ambiguities per lexicon."""
    from lemmata.operators.lexicon_checks import lexicon_stats as stats

    imports = _imports(spark, data_dir)
    return stats(imports, installed_lexicon(imports))


def lexicon_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form-by-form difference between the installed and the refreshed lexicon."""
    from lemmata.operators.lexicon_checks import lexicon_revision_diff as diff

    imports = _imports(spark, data_dir)
    return diff(installed_lexicon(imports), _refreshed(spark, data_dir))


def text_records_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted lines set aside with one reason each, written by the quarantine job."""
    root = work_path(spark, "lexicon")
    jobs.install_lexicon(spark, table_path(data_dir, "lexicon_imports"), root)
    flagged, _ = jobs.quarantine_text_records_job(
        spark, table_path(data_dir, "text_records"), root, work_path(spark, "quarantine"), work_path(spark, "clean")
    )
    return flagged.select("batch_id", "line_key", "submitted_at", "reason")


# --- approximate statistics and sampling ------------------------------------


def _current_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatized current lines with their raw text."""
    current = current_records(_records(spark, data_dir))
    return lemmatize_rows(current, _lexicon(spark, data_dir), keys=["batch_id", "line_key"], carry=["text"])


def approx_distinct_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct lemmas per language over current lines."""
    from lemmata.operators import approx

    return approx.approx_distinct_lemmas(current_token_rows(spark, data_dir))


def approx_heavy_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmas making up about one percent or more of their language's tokens."""
    from lemmata.operators import approx

    return approx.approx_heavy_lemmas(current_token_rows(spark, data_dir))


def approx_line_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of tokens per current line, per language."""
    from lemmata.operators import approx

    lines = _current_with_text(spark, data_dir).where(F.col("error").isNull())
    return approx.approx_line_length_quantiles(lines)


def sample_lines_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable uniform sample of 100 current lemmatized lines per language."""
    from lemmata.operators import approx

    lines = _current_with_text(spark, data_dir).where(F.col("error").isNull())
    return approx.sample_lines(lines, 100)


# --- ML pipeline ------------------------------------------------------------


def lemma_model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the lemmatization chain, save it, load it back and transform with the loaded copy."""
    from pyspark.ml import PipelineModel

    from lemmata.plans.pipeline import lemma_pipeline

    root = work_path(spark, "lexicon")
    jobs.install_lexicon(spark, table_path(data_dir, "lexicon_imports"), root)
    records = _records(spark, data_dir)
    model = lemma_pipeline(root).fit(records)
    path = work_path(spark, "lemma-model")
    model.write().save(path)
    loaded = PipelineModel.load(path)
    return loaded.transform(records).select(*ROW_COLUMNS, "lemmas")


# --- streams ------------------------------------------------------------------


def _installed(spark: SparkSession, data_dir: str) -> Lexicon:
    root = work_path(spark, "lexicon")
    jobs.install_lexicon(spark, table_path(data_dir, "lexicon_imports"), root)
    return Lexicon.load(spark, root)


def _stream_records(spark: SparkSession, data_dir: str) -> str:
    from lemmata.streaming.streams import lemmatize_records_stream

    target = work_path(spark, "stream-lemmatized")
    lemmatize_records_stream(
        spark, table_path(data_dir, "text_records"), _installed(spark, data_dir), target,
        work_path(spark, "stream-lemmatized-checkpoint"),
    )
    return target


def stream_lemmatize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted lines lemmatized as a stream into a keyed table kept current."""
    from lemmata.streaming.streams import read_lemmatized

    return read_lemmatized(spark, _stream_records(spark, data_dir))


def stream_lemma_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemma counts per language, kept in a table as lines and their corrections stream in."""
    from lemmata.streaming.lemma_counts import count_lemmas_stream, lemma_counts

    counts = work_path(spark, "lemma-counts")
    count_lemmas_stream(
        spark, table_path(data_dir, "text_records"), _installed(spark, data_dir), work_path(spark, "counted-lines"),
        counts, work_path(spark, "lemma-counts-checkpoint"),
    )
    return lemma_counts(spark, counts)


def stream_consolidate_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term tables consolidated by lemma as their rows stream in."""
    from lemmata.streaming.streams import consolidate_term_counts_stream

    result = work_path(spark, "stream-consolidated")
    consolidate_term_counts_stream(
        spark, table_path(data_dir, "term_counts"), _installed(spark, data_dir), work_path(spark, "stream-sums"),
        result, work_path(spark, "stream-consolidated-checkpoint"),
    )
    return spark.read.parquet(result).select("batch_id", "lang", "lemma", "term", "freq", "variants", "total")


def _stream_requests(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> str:
    from lemmata.streaming.streams import serve_requests_stream

    target = work_path(spark, "stream-requests")
    serve_requests_stream(
        spark, table_path(data_dir, "lemma_requests"), _installed(spark, data_dir), target,
        work_path(spark, "stream-requests-checkpoint"), quarantine,
    )
    return target


def stream_lines_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies to 'lines' requests served from the request log read as a stream."""
    from lemmata.streaming.streams import replies

    return replies(spark, _stream_requests(spark, data_dir), "lines")


def stream_multiset_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies to 'multiset' requests served from the request log read as a stream."""
    from lemmata.streaming.streams import replies

    return replies(spark, _stream_requests(spark, data_dir), "multiset")


def stream_request_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected requests routed to a quarantine table from the streamed log."""
    from lemmata.streaming.streams import quarantined

    quarantine = work_path(spark, "stream-quarantine")
    _stream_requests(spark, data_dir, quarantine)
    return quarantined(spark, quarantine)


def stream_overdue_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests left without a reply for over six hours, from the streamed request and serving logs."""
    from lemmata.streaming.waiting_requests import follow_requests_stream, overdue_requests

    target = work_path(spark, "waiting-requests")
    follow_requests_stream(
        spark, table_path(data_dir, "lemma_requests"), table_path(data_dir, "served_requests"), target,
        work_path(spark, "waiting-requests-checkpoint"),
    )
    return overdue_requests(spark, target)


def stream_request_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests per hour of first receipt and route, from the streamed log."""
    from lemmata.streaming.streams import hourly_volume

    return hourly_volume(spark, _stream_requests(spark, data_dir))


# --- learned fallback -----------------------------------------------------------


def learn_lemma_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suffix rules learned from the installed lexicon, with held-out accuracy per language."""
    from lemmata.operators.rules import held_out_accuracy

    return held_out_accuracy(installed_lexicon(_imports(spark, data_dir)))


def lemmatize_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines lemmatized with the lexicon, unknown word tokens guessed by learned rules."""
    from lemmata.operators.rules import fallback_lexicon

    lexicon = _lexicon(spark, data_dir)
    records = _records(spark, data_dir)
    tokens = token_rows(current_records(records), lexicon, keys=["batch_id", "line_key"]).select(
        resolve_model("lang").alias("model"), F.col("model_lang").alias("lang"), "token", "known"
    )
    # Stored, so that the lines' tokens are searched for unknown ones only once.
    extended = Lexicon(fallback_lexicon(lexicon.table, tokens), materialize=True)
    return lemmatize_records(records, extended)
