"""Multilingual lemmatization of tables and streams on Apache Spark.

Texts are split into tokens by a fixed rule, each token is replaced by its
dictionary form through an equi-join with a per-language lexicon table, and
the result comes back as text, arrays or token rows. Term and n-gram
frequency tables are consolidated by lemma, JSON request payloads are parsed,
validated and answered, and the same work runs as an ML pipeline or as
Structured Streaming jobs. Everything is expressed with built-in DataFrame
operations so that Catalyst plans it and the work scales with the cluster.
"""

from lemmata.functions.text import TOKEN_PATTERN, tokenize, resolve_model, resolve_model_lang
from lemmata.sources.lexicon import Lexicon

__all__ = ["TOKEN_PATTERN", "tokenize", "resolve_model", "resolve_model_lang", "Lexicon"]
