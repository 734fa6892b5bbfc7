"""The request tokenizer as a pipeline stage that is saved with its word lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.text import tokens_expr


class RequestTokenizer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the token list of a text, with the stop words and lemmas the stage was made with.

    A pipeline that starts with this stage scores raw text, and later edits of the
    word tables don't reach it.
    """

    stopWords = Param(Params._dummy(), "stopWords", "words that are dropped", TypeConverters.toListString)
    lemmaWords = Param(Params._dummy(), "lemmaWords", "words that are replaced", TypeConverters.toListString)
    lemmas = Param(Params._dummy(), "lemmas", "replacement of each of lemmaWords", TypeConverters.toListString)

    def __init__(self, stops: Sequence[str] = (), lemmas: Mapping[str, str] | None = None,
                 input_col: str = "problem_detail", output_col: str = "tokens"):
        super().__init__()
        pairs = sorted((word, lemma) for word, lemma in (lemmas or {}).items() if lemma is not None)
        self._set(
            inputCol=input_col, outputCol=output_col, stopWords=list(stops),
            lemmaWords=[word for word, _ in pairs], lemmas=[lemma for _, lemma in pairs],
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        lemmas = dict(zip(self.getOrDefault("lemmaWords"), self.getOrDefault("lemmas")))
        tokens = tokens_expr(F.col(self.getInputCol()), self.getOrDefault("stopWords"), lemmas)
        return dataset.withColumn(self.getOutputCol(), tokens)
