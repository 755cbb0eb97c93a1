"""The classifiers as ``pyspark.ml`` stages, for use in a ``Pipeline`` and with Spark's tuning and evaluation tools."""

import re

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasSeed, HasValidationIndicatorCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.cluster import new_scratch_path
from tonemill.functions.metrics import prediction
from tonemill.ml.params import TextParams, param
from tonemill.models.classifier import Classifier
from tonemill.models.scoring import Scorer
from tonemill.operators.features import SEQUENCE_LENGTH
from tonemill.operators.splits import SEED
from tonemill.operators.text import with_cleaned_text
from tonemill.training.corpus import Corpus
from tonemill.training.recipes import QUICK_RECIPES


class SentimentClassifier(
    TextParams, Estimator, HasLabelCol, HasSeed, HasValidationIndicatorCol
):
    """Trains a classifier on raw posts. Unset params default to the quick recipe for the given ``kind``."""

    idCol = param(
        "idCol",
        "a column of distinct integers, which fix the shuffling",
        TypeConverters.toString,
    )
    kind = param("kind", "mlp, cnn or cnn_finetune", TypeConverters.toString)
    epochs = param("epochs", "passes over the training rows", TypeConverters.toInt)
    batchSize = param("batchSize", "rows in a mini-batch", TypeConverters.toInt)
    learningRate = param(
        "learningRate", "the step size of Adam", TypeConverters.toFloat
    )
    l2 = param("l2", "the factor of the L2 penalty", TypeConverters.toFloat)
    dropout = param(
        "dropout", "the share of values dropped in training", TypeConverters.toFloat
    )
    hidden = param(
        "hidden", "the sizes of a perceptron's hidden layers", TypeConverters.toListInt
    )
    activation = param(
        "activation", "a perceptron's hidden activation", TypeConverters.toString
    )
    widths = param(
        "widths", "the widths of convolutional filters", TypeConverters.toListInt
    )
    filters = param(
        "filters", "the number of filters of each width", TypeConverters.toInt
    )
    sequenceLength = param(
        "sequenceLength", "the tokens in a padded sequence", TypeConverters.toInt
    )
    workers = param(
        "workers", "the tasks that train side by side", TypeConverters.toInt
    )
    localSteps = param(
        "localSteps",
        "the batches that a worker takes between averagings",
        TypeConverters.toInt,
    )
    scaleRate = param(
        "scaleRate",
        "whether the learning rate makes up for many workers",
        TypeConverters.toBoolean,
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(
            idCol="line_no", kind="mlp", seed=SEED, sequenceLength=SEQUENCE_LENGTH
        )

    def _fit(self, dataset: DataFrame) -> "SentimentModel":
        param_values = {
            stage_param.name: value
            for stage_param, value in self.extractParamMap().items()
        }
        options = {
            re.sub("(?=[A-Z])", "_", name).lower(): value
            for name, value in param_values.items()
        }
        is_validation = (
            F.col(param_values["validationIndicatorCol"])
            if "validationIndicatorCol" in param_values
            else F.lit(False)
        )
        splits_df = dataset.select(
            F.col(param_values["idCol"]).cast("bigint").alias("line_no"),
            F.when(is_validation, "val").otherwise("train").alias("split"),
            F.col(self.getLabelCol()).cast("int").alias("label"),
            F.col(self.getInputCol()).alias("tweet"),
        )
        with Corpus(
            splits_df,
            self._vectors(dataset),
            param_values["sequenceLength"],
            param_values["stem"],
        ) as corpus:
            run = corpus.train(
                QUICK_RECIPES[param_values["kind"]].adjusted(options),
                new_scratch_path(dataset.sparkSession, "fit"),
            )
        return self._copyValues(SentimentModel(run.classifier, run.history))


class SentimentModel(TextParams, Model):
    """Adds ``cleaned``, ``prediction`` and ``probability`` (a vector over both labels) columns to raw posts.

    Attributes:
        history: per-epoch metrics. Not saved with the model.
    """

    def __init__(
        self, classifier: Classifier | None = None, history: DataFrame | None = None
    ):
        super().__init__()
        self.classifier = classifier
        self.history = history

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cleaned_df = with_cleaned_text(dataset, self.getInputCol())
        scored_df = Scorer(self.classifier).score(cleaned_df, cleaned_df.columns)
        positive_prob = F.col("probability")
        class_probs = F.when(
            positive_prob.isNotNull(),
            array_to_vector(F.array(1 - positive_prob, positive_prob)),
        )
        return scored_df.withColumns(
            {"prediction": prediction().cast("double"), "probability": class_probs}
        )

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.classifier.save(self.sparkSession, f"{path}/classifier")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> SentimentModel:
        model = super().load(path)
        model.classifier = Classifier.load(self.sparkSession, f"{path}/classifier")
        return model
