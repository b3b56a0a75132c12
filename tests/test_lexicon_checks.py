"""Lexicon checks, revision effects and the text-records quarantine against reference SQL."""

from __future__ import annotations

import datetime

import pytest

from lemmata.operators.lexicon_checks import lexicon_audit
from lemmata.sources.tables import LEXICON_IMPORTS_SCHEMA


def test_only_ascii_white_space_pads_a_form(spark):
    # Made-up deliveries; U+0085 is a line end for some regular expressions, but not ASCII white space.
    rows = [(1, "ab "), (2, "ab \u0085"), (3, " ab"), (4, "ab")]
    imports = spark.createDataFrame(
        [(i, "lemma", "de", form, "x", "file", datetime.datetime(2026, 1, 1)) for i, form in rows], LEXICON_IMPORTS_SCHEMA
    )
    flagged = {r.import_id for r in lexicon_audit(imports).where("reason = 'padded_form'").collect()}
    assert flagged == {1, 3}
