"""Lemmatization as a chain of ``pyspark.ml`` stages that can be saved and reloaded.

Stages:

* :class:`TokenizeText`: text column to an ordered token array;
* :class:`LookupLemmas`: token array to the lemma array, by a join with the
  lexicon stored at the ``lexiconPath`` parameter;
* :class:`JoinLemmas`: lemma array to one lemmatized string.

Fitting learns nothing from the data; the chain is a ``Pipeline`` of
transformers, so ``fit`` returns a ``PipelineModel`` that saves and loads
with the standard ML persistence. The lookup regroups token rows on a row
id. The rows are checkpointed to the shared checkpoint folder first, so
the id is fixed and the regrouped lemmas can be joined back to their rows
on the checkpoint's own partitioning.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Pipeline, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lemmata.functions.text import TOKEN_PATTERN, resolve_model, resolve_model_lang, strip_ends, tokenize
from lemmata.session import checkpoint_root
from lemmata.sources.lexicon import Lexicon, load_lexicon


class TokenizeText(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Split ``inputCol`` into tokens by the tokenization rule (``pattern``)."""

    pattern = Param(Params._dummy(), "pattern", "token regex", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol: str = "text", outputCol: str = "tokens", pattern: str = TOKEN_PATTERN):
        super().__init__()
        self._setDefault(inputCol="text", outputCol="tokens", pattern=TOKEN_PATTERN)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), tokenize(self.getInputCol(), self.getOrDefault(self.pattern))
        )


class LookupLemmas(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Replace each token by its lemma from the lexicon at ``lexiconPath``.

    The output is null where the language is null, the tokens are null, or
    no lexicon exists for the resolved (model, model language).
    """

    langCol = Param(Params._dummy(), "langCol", "caller language column", typeConverter=TypeConverters.toString)
    lexiconPath = Param(Params._dummy(), "lexiconPath", "installed lexicon root", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol: str = "tokens", outputCol: str = "lemmas", langCol: str = "lang",
                 lexiconPath: str | None = None):
        super().__init__()
        self._setDefault(inputCol="tokens", outputCol="lemmas", langCol="lang")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        spark = dataset.sparkSession
        checkpoint_root(spark)
        lexicon = Lexicon(load_lexicon(spark, self.getOrDefault(self.lexiconPath)))
        tokens_col, lang_col, out_col = self.getInputCol(), self.getOrDefault(self.langCol), self.getOutputCol()
        rows = dataset.withColumn("_rid", F.monotonically_increasing_id()).repartition("_rid").checkpoint()
        staged = rows.select(
            "_rid", resolve_model(lang_col).alias("_model"), resolve_model_lang(lang_col).alias("_model_lang"),
            F.col(tokens_col).alias("_tokens"),
        )
        pairs = lexicon.pairs()
        staged = staged.join(
            pairs, (staged["_model"] == pairs["_lp_model"]) & (staged["_model_lang"] == pairs["_lp_lang"]), "left_semi"
        ).where(F.col("_tokens").isNotNull())
        exploded = staged.select("_rid", "_model", "_model_lang", F.posexplode_outer("_tokens").alias("pos", "token"))
        from lemmata.operators.lemmatize import lookup

        looked = lookup(exploded, lexicon)
        regrouped = looked.groupBy("_rid").agg(
            F.array_sort(F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", "lemma")))).alias("_pl")
        ).select("_rid", F.transform("_pl", lambda x: x["lemma"]).alias(out_col))
        return rows.join(regrouped, "_rid", "left").drop("_rid")


class JoinLemmas(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Join a lemma array with single spaces and strip U+0000-U+0020 at both ends."""

    @keyword_only
    def __init__(self, inputCol: str = "lemmas", outputCol: str = "lemmatized"):
        super().__init__()
        self._setDefault(inputCol="lemmas", outputCol="lemmatized")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), strip_ends(F.array_join(self.getInputCol(), " ")))


def lemma_pipeline(lexicon_path: str, text: str = "text", lang: str = "lang") -> Pipeline:
    """The chain tokenize, look up, join, with the lexicon location as a parameter."""
    return Pipeline(
        stages=[
            TokenizeText(inputCol=text, outputCol="tokens"),
            LookupLemmas(inputCol="tokens", outputCol="lemmas", langCol=lang, lexiconPath=lexicon_path),
            JoinLemmas(inputCol="lemmas", outputCol="lemmatized"),
        ]
    )
