"""The lemmatization rules in plain Python, row by row, to check the Spark jobs against."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq

from tests.payload_model import resolve

TOKEN = re.compile(r"""[.,;:!?*()"'-]+|[^ \t\n\x0B\f\r.,;:!?*()"'-](?:[^ \t\n\x0B\f\r]*[^ \t\n\x0B\f\r.,;:!?*()"'-])?""")


def table_rows(data_dir: str, name: str) -> list[dict]:
    """All rows of a table, with timestamps as microseconds."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    for i, field in enumerate(table.schema):
        if pa.types.is_timestamp(field.type):
            micros = table.column(i).cast(pa.timestamp("us", field.type.tz)).cast(pa.int64())
            table = table.set_column(i, field.name, micros)
    return table.to_pylist()


def tokens(text: str) -> list[str]:
    return TOKEN.findall(text)


def has_letter(text: str) -> bool:
    return any(unicodedata.category(c).startswith("L") for c in text)


def _usable(imports: Iterable[dict]) -> list[dict]:
    return [r for r in imports if r["form"] and r["lemma"]]


def installed(imports: list[dict]) -> dict[tuple, dict[str, str]]:
    """Forms and lemmas by (model, lang), each from the file that delivered the pair first."""
    first: dict[tuple, tuple] = {}
    for r in imports:
        pair, delivered = (r["model"], r["lang"]), (r["imported_at"], r["file_name"])
        first[pair] = min(first.get(pair, delivered), delivered)
    found: dict[tuple, dict[str, str]] = defaultdict(dict)
    for r in _usable(imports):
        pair = r["model"], r["lang"]
        if first[pair][1] == r["file_name"]:
            found[pair][r["form"]] = min(found[pair].get(r["form"], r["lemma"]), r["lemma"])
    return dict(found)


def refreshed(imports: Iterable[dict]) -> dict[tuple, dict[str, str]]:
    """Forms and lemmas by (model, lang) after all deliveries."""
    best: dict[tuple, tuple] = {}
    for r in _usable(imports):
        key, order = (r["model"], r["lang"], r["form"]), (-r["imported_at"], r["lemma"], r["file_name"])
        best[key] = min(best.get(key, order), order)
    found: dict[tuple, dict[str, str]] = defaultdict(dict)
    for (model, lang, form), order in best.items():
        found[model, lang][form] = order[1]
    return dict(found)


def lemmatized(text: str | None, lang: str | None, lexicon: dict[tuple, dict[str, str]]) -> tuple[str | None, str | None]:
    """The lemmatized text and the error."""
    if lang is None:
        return text, None
    forms = lexicon.get(resolve(lang))
    if forms is None:
        return None, "unknown_lang"
    if text is None:
        return None, None
    return " ".join(forms.get(t, t) for t in tokens(text)).strip("".join(map(chr, range(0x21)))), None


def current(records: Iterable[dict]) -> list[dict]:
    """The latest version of each keyed line; of equally late ones the smallest text, null last, then language, null first."""
    best: dict[tuple, dict] = {}

    def order(r: dict) -> tuple:
        return -r["submitted_at"], r["text"] is None, r["text"] or "", r["lang"] is not None, r["lang"] or ""

    for r in records:
        key = r["batch_id"], r["line_key"]
        if key not in best or order(r) < order(best[key]):
            best[key] = r
    return list(best.values())


def current_lemmas(data_dir: str) -> list[tuple[dict, str, list[tuple[str, str, bool]]]]:
    """Current lines with a lexicon: the line, its model language, and (token, lemma, known) of each token."""
    lexicon = installed(table_rows(data_dir, "lexicon_imports"))
    found = []
    for line in current(table_rows(data_dir, "text_records")):
        forms = None if line["lang"] is None else lexicon.get(resolve(line["lang"]))
        if forms is not None and line["text"] is not None:
            found.append((line, resolve(line["lang"])[1], [(t, forms.get(t, t), t in forms) for t in tokens(line["text"])]))
    return found
