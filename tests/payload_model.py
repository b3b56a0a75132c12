"""A plain-Python statement of the request rules, used to check the Spark jobs.

It walks the request log row by row with the standard json module, so it
is slow but obviously faithful to the rules it states.
"""

from __future__ import annotations

import json

import pandas as pd

from lemmata.functions.text import ENGLISH_MODEL, DEFAULT_MODEL


def resolve(lang):
    if lang is None:
        return None, None
    return (ENGLISH_MODEL if lang == "en" else DEFAULT_MODEL), ("nb" if lang == "no" else lang)


def parse_pairs(body):
    try:
        return json.loads(body, object_pairs_hook=lambda pairs: ("obj", pairs))
    except ValueError:
        return None


def is_obj(v):
    return isinstance(v, tuple) and len(v) == 2 and v[0] == "obj"


def last_map(pairs):
    out = {}
    for k, v in pairs:
        out[k] = v
    return out


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def judge(route, lang, body, pairs_known):
    """(error, items): items are [(line_no, text)] or [(term, freq)]."""
    if body is None or body == "":
        return "empty", None
    parsed = parse_pairs(body)
    if not is_obj(parsed):
        return "malformed", None
    pairs = parsed[1]
    if route == "lines":
        if any(not isinstance(v, str) for _, v in pairs):
            return "bad_value", None
        order, last = [], {}
        for k, v in pairs:
            if k not in last:
                order.append(k)
            last[k] = v
        items = [(i, last[k]) for i, k in enumerate(order)]
    else:
        root = last_map(pairs)
        lines = root.get("lines")
        if not is_obj(lines):
            return "bad_value", None
        lmap = last_map(lines[1])
        items = []
        for term, v in lmap.items():
            used = root[term] if term in root else v
            if not is_int(used):
                return "bad_value", None
            items.append((term, used))
    model, model_lang = resolve(lang)
    if lang is not None and (model, model_lang) not in pairs_known:
        return "unknown_lang", None
    return None, items


def judged_requests(requests: pd.DataFrame, pairs_known: set) -> pd.DataFrame:
    first = requests.sort_values(["request_id", "received_at"], kind="stable").drop_duplicates("request_id")
    first = first.astype(object).where(first.notna(), None)
    rows = []
    for r in first.itertuples(index=False):
        error, items = judge(r.route, r.lang, r.body, pairs_known)
        rows.append((r.request_id, r.route, r.lang, error, items, r.received_at))
    return pd.DataFrame(rows, columns=["request_id", "route", "lang", "error", "items", "received_at"])
