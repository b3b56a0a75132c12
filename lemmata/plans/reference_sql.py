"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant is a complete query over views named after the tables
(``text_records``, ``lexicon_imports``, ...). The test suite runs them in
DuckDB and compares the results with the Spark queries. The shared
definitions below are composed into each query's WITH clause.
"""

from __future__ import annotations

# The tokenization rule of lemmata.functions.text.TOKEN_PATTERN, quoted for SQL.
TOKEN_PATTERN_SQL = "'[.,;:!?*()\"''-]+|[^ \\t\\n\\x0B\\f\\r.,;:!?*()\"''-](?:[^ \\t\\n\\x0B\\f\\r]*[^ \\t\\n\\x0B\\f\\r.,;:!?*()\"''-])?'"

MODEL_SQL = "CASE WHEN {lang} IS NULL THEN NULL WHEN {lang} = 'en' THEN 'lemma_antbnc' ELSE 'lemma' END"
MODEL_LANG_SQL = "CASE WHEN {lang} = 'no' THEN 'nb' ELSE {lang} END"
STRIP_SQL = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
# Sort key giving UTF-16 code unit order: characters above U+FFFF become their surrogate pair.
UTF16_KEY_SQL = (
    "flatten(list_transform(string_split({x}, ''), lambda c: CASE WHEN unicode(c) >= 65536 "
    "THEN [55296 + (unicode(c) - 65536) // 1024, 56320 + (unicode(c) - 65536) % 1024] ELSE [unicode(c)] END))"
)


def _model(lang: str) -> str:
    return MODEL_SQL.format(lang=lang)


def _model_lang(lang: str) -> str:
    return MODEL_LANG_SQL.format(lang=lang)


# installed: the lexicon installation produces (installing file per pair).
INSTALLED_CTE = """
installing AS (
  SELECT model, lang, file_name FROM (
    SELECT model, lang, file_name,
           row_number() OVER (PARTITION BY model, lang ORDER BY imported_at, file_name) AS rn
    FROM lexicon_imports) WHERE rn = 1
),
installed AS (
  SELECT i.model, i.lang, i.form, min(i.lemma) AS lemma
  FROM lexicon_imports i JOIN installing f USING (model, lang, file_name)
  WHERE i.form IS NOT NULL AND i.form <> '' AND i.lemma IS NOT NULL AND i.lemma <> ''
  GROUP BY i.model, i.lang, i.form
),
installed_pairs AS (SELECT DISTINCT model, lang FROM installed)"""

REFRESHED_CTE = """
refreshed AS (
  SELECT model, lang, form, lemma, file_name, imported_at AS updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY model, lang, form
                                 ORDER BY imported_at DESC, lemma, file_name) AS rn
    FROM lexicon_imports
    WHERE form IS NOT NULL AND form <> '' AND lemma IS NOT NULL AND lemma <> '') WHERE rn = 1
)"""

# current: latest version per (batch_id, line_key), with resolved language.
CURRENT_CTE = f"""
current_raw AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, line_key
      ORDER BY submitted_at DESC, text ASC NULLS LAST, lang ASC NULLS FIRST, source ASC NULLS FIRST) AS rn
    FROM text_records) WHERE rn = 1
),
current_lines AS (
  SELECT c.*, {_model('c.lang')} AS model, {_model_lang('c.lang')} AS model_lang,
         p.model IS NOT NULL AS has_lex
  FROM current_raw c LEFT JOIN installed_pairs p
    ON p.model = {_model('c.lang')} AND p.lang = {_model_lang('c.lang')}
)"""

# current_tokens: token rows of current, lemmatizable lines.
CURRENT_TOKENS_CTE = f"""
current_arrays AS (
  SELECT batch_id, line_key, model, model_lang, regexp_extract_all(text, {TOKEN_PATTERN_SQL}, 0) AS a
  FROM current_lines WHERE lang IS NOT NULL AND has_lex AND text IS NOT NULL
),
current_tokens AS (
  SELECT t.batch_id, t.line_key, t.model_lang, t.pos, t.token,
         coalesce(l.lemma, t.token) AS lemma, l.form IS NOT NULL AS known
  FROM (SELECT batch_id, line_key, model, model_lang,
               unnest(range(len(a))) AS pos, unnest(a) AS token FROM current_arrays) t
  LEFT JOIN installed l ON l.model = t.model AND l.lang = t.model_lang AND l.form = t.token
)"""

# lemmatized: the keyed result of lemmatizing the current lines.
LEMMATIZED_CTE = f"""
joined_lemmas AS (
  SELECT batch_id, line_key, string_agg(lemma, ' ' ORDER BY pos) AS s
  FROM current_tokens GROUP BY batch_id, line_key
),
lemmatized AS (
  SELECT c.batch_id, c.line_key, c.lang, c.model_lang, c.text, c.submitted_at,
    CASE WHEN c.lang IS NULL THEN c.text
         WHEN NOT c.has_lex THEN NULL
         WHEN c.text IS NULL THEN NULL
         ELSE {STRIP_SQL.format(x="coalesce(j.s, '')")} END AS lemmatized,
    CASE WHEN c.lang IS NOT NULL AND NOT c.has_lex THEN 'unknown_lang' END AS error
  FROM current_lines c LEFT JOIN joined_lemmas j USING (batch_id, line_key)
)"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n" + body


TOKENIZE_SQL = f"""
SELECT batch_id, line_key, submitted_at, regexp_extract_all(text, {TOKEN_PATTERN_SQL}, 0) AS tokens
FROM text_records"""

RESOLVE_LANGUAGE_SQL = f"""
SELECT batch_id, line_key, submitted_at, lang, {_model('lang')} AS model, {_model_lang('lang')} AS model_lang
FROM text_records"""

_ROW_TOKENS = f"""
row_ids AS (
  SELECT row_number() OVER () AS rid, r.*, {_model('r.lang')} AS model, {_model_lang('r.lang')} AS model_lang
  FROM text_records r
),
row_ok AS (
  SELECT r.* FROM row_ids r JOIN installed_pairs p ON p.model = r.model AND p.lang = r.model_lang
  WHERE r.lang IS NOT NULL AND r.text IS NOT NULL
),
row_arrays AS (SELECT *, regexp_extract_all(text, {TOKEN_PATTERN_SQL}, 0) AS a FROM row_ok),
row_tokens AS (
  SELECT t.rid, t.batch_id, t.line_key, t.submitted_at, t.pos, t.token, coalesce(l.lemma, t.token) AS lemma
  FROM (SELECT rid, batch_id, line_key, submitted_at, model, model_lang,
               unnest(range(len(a))) AS pos, unnest(a) AS token FROM row_arrays) t
  LEFT JOIN installed l ON l.model = t.model AND l.lang = t.model_lang AND l.form = t.token
)"""

LOOKUP_LEMMAS_SQL = with_ctes(
    INSTALLED_CTE,
    _ROW_TOKENS,
    body="SELECT batch_id, line_key, submitted_at, CAST(pos AS INTEGER) AS pos, token, lemma FROM row_tokens",
)

LEMMA_ARRAY_SQL = with_ctes(
    INSTALLED_CTE,
    _ROW_TOKENS,
    body="""
SELECT r.batch_id, r.line_key, r.submitted_at,
       coalesce(t.lemmas, []::VARCHAR[]) AS lemmas, CAST(len(coalesce(t.lemmas, []::VARCHAR[])) AS INTEGER) AS n_lemmas
FROM row_ok r LEFT JOIN (
  SELECT rid, list(lemma ORDER BY pos) AS lemmas FROM row_tokens GROUP BY rid) t USING (rid)""",
)

EXPLODE_LEMMAS_SQL = with_ctes(
    INSTALLED_CTE,
    CURRENT_CTE,
    CURRENT_TOKENS_CTE,
    body="SELECT batch_id, line_key, CAST(pos AS INTEGER) AS pos, lemma FROM current_tokens",
)

LEMMATIZE_TEXT_RECORDS_SQL = with_ctes(
    INSTALLED_CTE,
    CURRENT_CTE,
    CURRENT_TOKENS_CTE,
    LEMMATIZED_CTE,
    body="SELECT batch_id, line_key, lang, submitted_at, lemmatized, error FROM lemmatized",
)

LEMMATIZE_LINES_SQL = with_ctes(
    INSTALLED_CTE,
    CURRENT_CTE,
    CURRENT_TOKENS_CTE,
    LEMMATIZED_CTE,
    body="""
SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY line_key) - 1 AS line_no, lemmatized, error
FROM lemmatized""",
)

INSTALL_LEXICON_SQL = with_ctes(INSTALLED_CTE, body="SELECT model, lang, form, lemma FROM installed")

REFRESH_LEXICON_SQL = with_ctes(
    REFRESHED_CTE, body="SELECT model, lang, form, lemma, file_name, updated_at FROM refreshed"
)

_TERMS_CTE = f"""
terms AS (
  SELECT batch_id, lang, term, sum(freq) AS freq FROM term_counts
  WHERE term IS NOT NULL AND freq IS NOT NULL GROUP BY batch_id, lang, term
),
term_ok AS (
  SELECT t.*, p.model, p.lang AS model_lang FROM terms t JOIN installed_pairs p
    ON p.model = {_model('t.lang')} AND p.lang = {_model_lang('t.lang')}
),
term_tokens AS (
  SELECT batch_id, lang, term, model, model_lang, unnest(range(len(a))) AS pos, unnest(a) AS token
  FROM (SELECT *, regexp_extract_all(term, {TOKEN_PATTERN_SQL}, 0) AS a FROM term_ok)
),
term_lemmas AS (
  SELECT o.batch_id, o.lang, o.term, o.freq,
         {STRIP_SQL.format(x="coalesce(j.s, '')")} AS lemma
  FROM term_ok o LEFT JOIN (
    SELECT t.batch_id, t.lang, t.term, string_agg(coalesce(l.lemma, t.token), ' ' ORDER BY t.pos) AS s
    FROM term_tokens t LEFT JOIN installed l
      ON l.model = t.model AND l.lang = t.model_lang AND l.form = t.token
    GROUP BY t.batch_id, t.lang, t.term) j USING (batch_id, lang, term)
),
consolidated AS (
  SELECT batch_id, lang, lemma,
         arg_min_null(term, {UTF16_KEY_SQL.format(x="term")}) AS term,
         arg_min_null(freq, {UTF16_KEY_SQL.format(x="term")}) AS freq,
         count(*) AS variants, sum(freq) AS total
  FROM term_lemmas GROUP BY batch_id, lang, lemma
)"""

CONSOLIDATE_TERM_COUNTS_SQL = with_ctes(
    INSTALLED_CTE,
    _TERMS_CTE,
    body="SELECT batch_id, lang, lemma, term, freq, variants, CAST(total AS BIGINT) AS total FROM consolidated",
)

CONSOLIDATE_TERM_COUNTS_SUM_SQL = with_ctes(
    INSTALLED_CTE,
    _TERMS_CTE,
    body="""
SELECT batch_id, lang, lemma, term, CAST(total AS BIGINT) AS freq, variants, CAST(total AS BIGINT) AS total
FROM consolidated""",
)

_NGRAMS_CTE = f"""
ngrams AS (
  SELECT batch_id, lang, ngram, sum(freq) AS freq, min(n) AS n FROM ngram_counts
  WHERE ngram IS NOT NULL AND freq IS NOT NULL GROUP BY batch_id, lang, ngram
),
ngram_ok AS (
  SELECT t.*, p.model, p.lang AS model_lang FROM ngrams t JOIN installed_pairs p
    ON p.model = {_model('t.lang')} AND p.lang = {_model_lang('t.lang')}
),
ngram_tokens AS (
  SELECT batch_id, lang, ngram, model, model_lang, unnest(range(len(a))) AS pos, unnest(a) AS token
  FROM (SELECT *, regexp_extract_all(ngram, {TOKEN_PATTERN_SQL}, 0) AS a FROM ngram_ok)
),
ngram_lemmas AS (
  SELECT o.batch_id, o.lang, o.ngram, o.freq, o.n,
         {STRIP_SQL.format(x="coalesce(j.s, '')")} AS lemma
  FROM ngram_ok o LEFT JOIN (
    SELECT t.batch_id, t.lang, t.ngram, string_agg(coalesce(l.lemma, t.token), ' ' ORDER BY t.pos) AS s
    FROM ngram_tokens t LEFT JOIN installed l
      ON l.model = t.model AND l.lang = t.model_lang AND l.form = t.token
    GROUP BY t.batch_id, t.lang, t.ngram) j USING (batch_id, lang, ngram)
)"""

CONSOLIDATE_NGRAM_COUNTS_SQL = with_ctes(
    INSTALLED_CTE,
    _NGRAMS_CTE,
    body=f"""
SELECT batch_id, lang, lemma, arg_min_null(ngram, {UTF16_KEY_SQL.format(x="ngram")}) AS ngram, arg_min_null(n, {UTF16_KEY_SQL.format(x="ngram")}) AS n,
       arg_min_null(freq, {UTF16_KEY_SQL.format(x="ngram")}) AS first_freq, count(*) AS variants,
       arg_min_null(freq, {UTF16_KEY_SQL.format(x="ngram")}) * count(*) AS freq, CAST(sum(freq) AS BIGINT) AS total
FROM ngram_lemmas GROUP BY batch_id, lang, lemma""",
)

CONSOLIDATE_NGRAM_COUNTS_SUM_SQL = with_ctes(
    INSTALLED_CTE,
    _NGRAMS_CTE,
    body=f"""
SELECT batch_id, lang, lemma, arg_min_null(ngram, {UTF16_KEY_SQL.format(x="ngram")}) AS ngram, arg_min_null(n, {UTF16_KEY_SQL.format(x="ngram")}) AS n,
       arg_min_null(freq, {UTF16_KEY_SQL.format(x="ngram")}) AS first_freq, count(*) AS variants,
       CAST(sum(freq) AS BIGINT) AS freq, CAST(sum(freq) AS BIGINT) AS total
FROM ngram_lemmas GROUP BY batch_id, lang, lemma""",
)

_CORPUS = (INSTALLED_CTE, CURRENT_CTE, CURRENT_TOKENS_CTE)
_LETTER = "regexp_matches({x}, '\\p{{L}}')"


def _letter(x: str) -> str:
    return _LETTER.format(x=x)


LEMMA_FREQUENCIES_SQL = with_ctes(
    *_CORPUS,
    body="""
SELECT model_lang AS lang, lemma, count(*) AS occurrences,
       count(DISTINCT (batch_id, line_key)) AS lines, count(DISTINCT token) AS forms
FROM current_tokens GROUP BY model_lang, lemma""",
)

TOP_LEMMAS_PER_LANGUAGE_SQL = with_ctes(
    *_CORPUS,
    f"""
freq AS (SELECT model_lang AS lang, lemma, count(*) AS occurrences FROM current_tokens
         WHERE {_letter('lemma')} GROUP BY model_lang, lemma)""",
    body="""
SELECT lang, CAST(rank AS INTEGER) AS rank, lemma, occurrences, share FROM (
  SELECT lang, lemma, occurrences,
         row_number() OVER (PARTITION BY lang ORDER BY occurrences DESC, lemma) AS rank,
         occurrences / sum(occurrences) OVER (PARTITION BY lang) AS share
  FROM freq) WHERE rank <= 20""",
)

LEMMA_TFIDF_SQL = with_ctes(
    *_CORPUS,
    """
c AS (SELECT batch_id, line_key, model_lang AS lang, lemma, count(*) AS cnt
      FROM current_tokens GROUP BY ALL),
l AS (SELECT batch_id, line_key, sum(cnt) AS len FROM c GROUP BY ALL),
d AS (SELECT lang, lemma, count(*) AS df FROM c GROUP BY ALL),
n AS (SELECT lang, count(DISTINCT (batch_id, line_key)) AS n FROM c GROUP BY ALL)""",
    body="""
SELECT c.batch_id, c.line_key, c.lemma, c.lang, c.cnt AS count, c.cnt / l.len AS tf,
       ln(n.n / d.df) AS idf, c.cnt / l.len * ln(n.n / d.df) AS tfidf
FROM c JOIN l USING (batch_id, line_key) JOIN d USING (lang, lemma) JOIN n USING (lang)""",
)

UNKNOWN_TOKENS_SQL = with_ctes(
    *_CORPUS,
    body=f"""
SELECT model_lang AS lang, token, count(*) AS occurrences, count(DISTINCT (batch_id, line_key)) AS lines
FROM current_tokens WHERE {_letter('token')} AND NOT known GROUP BY model_lang, token""",
)

TOP_UNKNOWN_TOKENS_SQL = with_ctes(
    *_CORPUS,
    f"""
u AS (SELECT model_lang AS lang, token, count(*) AS occurrences, count(DISTINCT (batch_id, line_key)) AS lines
      FROM current_tokens WHERE {_letter('token')} AND NOT known GROUP BY model_lang, token)""",
    body="""
SELECT lang, CAST(rank AS INTEGER) AS rank, token, occurrences, lines FROM (
  SELECT *, row_number() OVER (PARTITION BY lang ORDER BY occurrences DESC, lines DESC, token) AS rank FROM u)
WHERE rank <= 50""",
)

_LINE_COUNTS = f"""
line_counts AS (
  SELECT c.batch_id, c.line_key, c.model_lang, c.lang, c.error_free,
         count(t.token) AS tokens,
         count(*) FILTER (WHERE t.token IS NOT NULL AND {_letter('t.token')}) AS word_tokens,
         count(*) FILTER (WHERE t.token IS NOT NULL AND {_letter('t.token')} AND t.known) AS known,
         count(*) FILTER (WHERE t.token IS NOT NULL AND t.lemma <> t.token) AS changed
  FROM (SELECT *, lang IS NOT NULL AND has_lex AND text IS NOT NULL AS error_free FROM current_lines) c
  LEFT JOIN current_tokens t USING (batch_id, line_key)
  GROUP BY ALL
)"""

LEXICON_COVERAGE_SQL = with_ctes(
    *_CORPUS,
    _LINE_COUNTS,
    body="""
SELECT l.model_lang AS lang, count(*) AS lines, sum(l.tokens)::BIGINT AS tokens, sum(l.word_tokens)::BIGINT AS word_tokens,
       sum(l.known)::BIGINT AS known, sum(l.changed)::BIGINT AS changed,
       CASE WHEN sum(l.word_tokens) > 0 THEN sum(l.known) / sum(l.word_tokens) END AS coverage
FROM line_counts l JOIN current_lines c USING (batch_id, line_key)
WHERE c.lang IS NULL OR c.has_lex GROUP BY l.model_lang""",
)

LEXICON_COVERAGE_BY_BATCH_SQL = with_ctes(
    *_CORPUS,
    _LINE_COUNTS,
    body="""
SELECT batch_id, count(*) AS lines,
       count(*) FILTER (WHERE lang IS NOT NULL AND NOT (lang IS NOT NULL AND model_lang IS NOT NULL AND error_free)
                        AND NOT EXISTS (SELECT 1 FROM installed_pairs p WHERE p.model = CASE WHEN lc.lang = 'en' THEN 'lemma_antbnc' ELSE 'lemma' END AND p.lang = lc.model_lang)) AS failed,
       sum(tokens)::BIGINT AS tokens, sum(word_tokens)::BIGINT AS word_tokens, sum(known)::BIGINT AS known,
       CASE WHEN sum(word_tokens) > 0 THEN sum(known) / sum(word_tokens) END AS coverage,
       count(DISTINCT lang) AS langs
FROM line_counts lc GROUP BY batch_id""",
)

# The UTC day is counted from epoch microseconds, as the Spark side does.
LEXICON_COVERAGE_DAILY_SQL = with_ctes(
    *_CORPUS,
    _LINE_COUNTS,
    body="""
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(c.submitted_at) / 86400000000) AS INTEGER) AS day,
       lc.model_lang AS lang, count(*) AS lines, sum(lc.word_tokens)::BIGINT AS word_tokens,
       sum(lc.known)::BIGINT AS known,
       CASE WHEN sum(lc.word_tokens) > 0 THEN sum(lc.known) / sum(lc.word_tokens) END AS coverage
FROM line_counts lc JOIN current_lines c USING (batch_id, line_key)
WHERE c.lang IS NULL OR c.has_lex GROUP BY ALL""",
)

LEMMA_FORM_USAGE_SQL = with_ctes(
    *_CORPUS,
    body="""
SELECT model_lang AS lang, lemma, token, count(*) AS occurrences FROM current_tokens WHERE known
GROUP BY model_lang, lemma, token""",
)

LEMMA_BIGRAM_COUNTS_SQL = with_ctes(
    *_CORPUS,
    f"""
pairs AS (
  SELECT a.batch_id, a.line_key, a.model_lang AS lang, a.lemma AS first, b.lemma AS second
  FROM current_tokens a JOIN current_tokens b
    ON a.batch_id = b.batch_id AND a.line_key = b.line_key AND b.pos = a.pos + 1
  WHERE {_letter('a.lemma')} AND {_letter('b.lemma')})""",
    body="""
SELECT lang, first, second, count(*) AS occurrences, count(DISTINCT (batch_id, line_key)) AS lines
FROM pairs GROUP BY ALL""",
)

LINES_WITH_EQUAL_LEMMAS_SQL = with_ctes(
    *_CORPUS,
    LEMMATIZED_CTE,
    body="""
SELECT model_lang AS lang, lemmatized, count(*) AS lines, count(DISTINCT text) AS texts
FROM lemmatized WHERE error IS NULL AND lemmatized IS NOT NULL AND lemmatized <> ''
GROUP BY ALL HAVING count(DISTINCT text) >= 2""",
)

TERM_COLLISION_LOSSES_SQL = with_ctes(
    INSTALLED_CTE,
    _TERMS_CTE,
    body="""
SELECT batch_id, lang, lemma, term, variants, freq, CAST(total AS BIGINT) AS total, CAST(total - freq AS BIGINT) AS lost
FROM consolidated WHERE variants >= 2""",
)

LEMMA_TOTALS_SQL = with_ctes(
    INSTALLED_CTE,
    _TERMS_CTE,
    body="""
SELECT lang, lemma, CAST(sum(freq) AS BIGINT) AS total, count(DISTINCT batch_id) AS batches, count(DISTINCT term) AS terms
FROM term_lemmas GROUP BY lang, lemma""",
)

_USABLE = "form IS NOT NULL AND form <> '' AND lemma IS NOT NULL AND lemma <> ''"

LEXICON_CONFLICTS_SQL = f"""
SELECT model, lang, form, list_sort(list(DISTINCT lemma)) AS lemmas, list_sort(list(DISTINCT file_name)) AS files,
       CAST(count(DISTINCT lemma) AS INTEGER) AS n_lemmas
FROM lexicon_imports WHERE {_USABLE}
GROUP BY model, lang, form HAVING count(DISTINCT lemma) >= 2"""

LEXICON_AUDIT_SQL = """
SELECT import_id, file_name, reason FROM (
  SELECT import_id, file_name, CASE
    WHEN form IS NULL THEN 'null_form'
    WHEN form = '' THEN 'empty_form'
    WHEN lemma IS NULL THEN 'null_lemma'
    WHEN lemma = '' THEN 'empty_lemma'
    WHEN regexp_matches(form, '^[ \\t\\n\\x0B\\f\\r]|[ \\t\\n\\x0B\\f\\r]$') THEN 'padded_form'
    WHEN form <> nfc_normalize(form) OR lemma <> nfc_normalize(lemma) THEN 'not_nfc'
    WHEN (lang = 'en' AND model <> 'lemma_antbnc') OR (lang <> 'en' AND model <> 'lemma') THEN 'model_mismatch'
    WHEN import_id > min(import_id) OVER (PARTITION BY model, lang, form, lemma, file_name) THEN 'repeated'
  END AS reason
  FROM lexicon_imports) WHERE reason IS NOT NULL"""

LEXICON_CHAINS_SQL = "WITH RECURSIVE " + REFRESHED_CTE.strip() + """,
walk(model, lang, form, cur, seen, depth, state) AS (
  SELECT model, lang, form, form, []::VARCHAR[], 0, 'go' FROM refreshed
  UNION ALL
  SELECT w.model, w.lang, w.form,
         CASE WHEN l.lemma IS NULL OR l.lemma = w.cur THEN w.cur ELSE l.lemma END,
         list_append(w.seen, w.cur),
         CASE WHEN l.lemma IS NULL OR l.lemma = w.cur THEN w.depth ELSE w.depth + 1 END,
         CASE WHEN l.lemma IS NULL OR l.lemma = w.cur THEN 'stop'
              WHEN list_contains(w.seen, l.lemma) THEN 'cycle' ELSE 'go' END
  FROM walk w LEFT JOIN refreshed l ON l.model = w.model AND l.lang = w.lang AND l.form = w.cur
  WHERE w.state = 'go'
)
SELECT model, lang, form, CASE WHEN state = 'stop' THEN cur END AS root,
       CAST(CASE WHEN state = 'stop' THEN depth END AS INTEGER) AS depth, state = 'cycle' AS cyclic
FROM walk WHERE state = 'cycle' OR (state = 'stop' AND depth >= 2)"""

LEXICON_STATS_SQL = with_ctes(
    INSTALLED_CTE,
    f"""
chosen AS (SELECT i.* FROM lexicon_imports i JOIN installing f USING (model, lang, file_name) WHERE {_USABLE}),
amb AS (SELECT model, lang, count(*) AS n FROM (
          SELECT model, lang, form FROM chosen GROUP BY ALL HAVING count(DISTINCT lemma) > 1) GROUP BY ALL),
per_lemma AS (SELECT model, lang, lemma, count(*) AS n FROM installed GROUP BY ALL)""",
    body="""
SELECT s.model, s.lang, s.forms, s.lemmas, s.identity, s.max_forms, coalesce(a.n, 0) AS ambiguous_dropped
FROM (SELECT i.model, i.lang, count(*) AS forms, count(DISTINCT i.lemma) AS lemmas,
             count(*) FILTER (WHERE i.form = i.lemma) AS identity,
             (SELECT max(n) FROM per_lemma p WHERE p.model = i.model AND p.lang = i.lang) AS max_forms
      FROM installed i GROUP BY i.model, i.lang) s
LEFT JOIN amb a USING (model, lang)""",
)

LEXICON_REVISION_DIFF_SQL = with_ctes(
    INSTALLED_CTE,
    REFRESHED_CTE,
    body="""
SELECT * FROM (
  SELECT coalesce(o.model, n.model) AS model, coalesce(o.lang, n.lang) AS lang, coalesce(o.form, n.form) AS form,
         CASE WHEN o.form IS NULL THEN 'added' WHEN n.form IS NULL THEN 'removed'
              WHEN o.lemma <> n.lemma THEN 'changed' END AS change,
         o.lemma AS old_lemma, n.lemma AS new_lemma
  FROM installed o FULL OUTER JOIN refreshed n USING (model, lang, form)) WHERE change IS NOT NULL""",
)


def _renamed(sql: str, prefix: str) -> str:
    """The same CTE text with every CTE name prefixed, to build a second chain."""
    import re

    names = ["installed_pairs", "installed", "installing", "current_raw", "current_lines", "current_arrays",
             "current_tokens", "joined_lemmas", "lemmatized"]
    alt = "|".join(names)
    sql = re.sub(r"\b(" + alt + r") AS \(", lambda m: prefix + m.group(1) + " AS (", sql)
    return re.sub(r"\b(FROM|JOIN) (" + alt + r")\b", lambda m: m.group(1) + " " + prefix + m.group(2), sql)


_NEW_LEXICON = """
new_installed AS (SELECT model, lang, form, lemma FROM refreshed),
new_installed_pairs AS (SELECT DISTINCT model, lang FROM new_installed)"""

RELEMMATIZE_AFTER_REVISION_SQL = with_ctes(
    INSTALLED_CTE,
    CURRENT_CTE,
    CURRENT_TOKENS_CTE,
    LEMMATIZED_CTE,
    REFRESHED_CTE,
    _NEW_LEXICON,
    _renamed(CURRENT_CTE, "new_"),
    _renamed(CURRENT_TOKENS_CTE, "new_"),
    _renamed(LEMMATIZED_CTE, "new_"),
    body="""
SELECT o.batch_id, o.line_key, o.lemmatized AS old_lemmatized, n.lemmatized AS new_lemmatized,
       o.error AS old_error, n.error AS new_error
FROM lemmatized o JOIN new_lemmatized n USING (batch_id, line_key)
WHERE o.lemmatized IS DISTINCT FROM n.lemmatized OR o.error IS DISTINCT FROM n.error""",
)

TEXT_RECORDS_QUARANTINE_SQL = with_ctes(
    INSTALLED_CTE,
    CURRENT_CTE,
    f"""
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, line_key, lang, text, source, submitted_at) AS rn
  FROM text_records),
judged AS (
  SELECT n.batch_id, n.line_key, n.submitted_at, CASE
    WHEN n.rn > 1 THEN 'redelivered'
    WHEN NOT (n.lang IS NOT DISTINCT FROM c.lang AND n.text IS NOT DISTINCT FROM c.text
              AND n.source IS NOT DISTINCT FROM c.source AND n.submitted_at IS NOT DISTINCT FROM c.submitted_at)
      THEN 'superseded'
    WHEN n.lang IS NULL THEN 'null_lang'
    WHEN NOT EXISTS (SELECT 1 FROM installed_pairs p
                     WHERE p.model = {_model('n.lang')} AND p.lang = {_model_lang('n.lang')}) THEN 'unknown_lang'
    WHEN n.text IS NULL THEN 'null_text'
    WHEN len(regexp_extract_all(n.text, {TOKEN_PATTERN_SQL}, 0)) = 0 THEN 'blank_text'
  END AS reason
  FROM numbered n JOIN current_raw c USING (batch_id, line_key))""",
    body="SELECT batch_id, line_key, submitted_at, reason FROM judged WHERE reason IS NOT NULL",
)

REQUEST_REDELIVERIES_SQL = """
SELECT request_id, arg_min(route, received_at) AS route, count(*) AS copies,
       count(DISTINCT received_at) AS distinct_times, min(received_at) AS first_at, max(received_at) AS last_at,
       (count(body) = 0) OR (count(body) = count(*) AND min(body) = max(body)) AS same_body
FROM lemma_requests GROUP BY request_id HAVING count(*) >= 2"""
