"""Shared params for the pipeline stages."""

from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from tonemill.sources.outputs import Table


def param(name: str, doc: str, converter) -> Param:
    """Create a ``Param`` to declare as a class attribute of a stage."""
    return Param(Params._dummy(), name, doc, converter)


class TextParams(HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Params for stages that read raw posts and look up their tokens in pretrained word vectors."""

    vectorsPath = param(
        "vectorsPath", "an ingested table of word vectors", TypeConverters.toString
    )
    stem = param(
        "stem",
        "whether tokens are stemmed before they are looked up",
        TypeConverters.toBoolean,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(inputCol="tweet", stem=True)._set(**params)

    def _vectors(self, dataset: DataFrame) -> DataFrame:
        return Table(dataset.sparkSession, self.getOrDefault("vectorsPath")).read()
