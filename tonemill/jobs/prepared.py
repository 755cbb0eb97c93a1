"""Training and scoring on the feature tables written by ``pool`` and ``encode``, so text is preprocessed only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.functions.labels import is_usable
from tonemill.functions.metrics import prediction
from tonemill.models.activations import Activation
from tonemill.models.classifier import Classifier
from tonemill.models.networks import ConvNet
from tonemill.models.scoring import score_features, score_sequences
from tonemill.operators.embedding import Embedding
from tonemill.operators.features import SEQUENCE_LENGTH
from tonemill.operators.vectors import is_finite
from tonemill.sources.outputs import Table
from tonemill.training.recipes import Recipe
from tonemill.training.runs import train_and_save
from tonemill.training.shards import Examples


def fit_prepared(
    spark: SparkSession,
    prepared: str,
    output: str,
    recipe: Recipe,
    stem: bool = True,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Train on precomputed features, write the ``model`` and its ``history``, and return the history.

    A perceptron reads the ``pooled`` table in the ``prepared`` directory; a convolutional network reads ``sequences``
    and ``embedding_matrix``. ``stem`` and ``sequence_length`` are saved with the model and must match the values used
    to compute the features.
    """
    if isinstance(recipe.network, ConvNet):
        features_df = Table(spark, f"{prepared}/sequences").read()
        embedding = Embedding.from_matrix(
            Table(spark, f"{prepared}/embedding_matrix").read()
        )
        dimension = embedding.dimension
    else:
        features_df = Table(spark, f"{prepared}/pooled").read()
        embedding = None
        dimension = (
            features_df.filter(F.col("split") == "train")
            .agg(F.max(F.array_size("features")))
            .first()[0]
        )
    initial_model = Classifier(
        *recipe.untrained(dimension), embedding, sequence_length, stem
    )
    input_col = _validate_input_column(features_df, initial_model)
    with Examples(
        features_df.filter(is_usable(content=input_col)), input_col
    ) as examples:
        return train_and_save(initial_model, examples, recipe.settings, output).history


def score_prepared(
    spark: SparkSession,
    prepared: str,
    model: str,
    output: str,
    activation: Activation | None = None,
) -> DataFrame:
    """Score precomputed features with a saved model and write ``predictions``. A null array gets a null score."""
    classifier = Classifier.load(spark, model, activation)
    table_name, score_fn = (
        ("sequences", score_sequences)
        if classifier.embedding
        else ("pooled", score_features)
    )
    features_df = Table(spark, f"{prepared}/{table_name}").read()
    input_col = _validate_input_column(features_df, classifier)
    scores_df = (
        score_fn(features_df, classifier)
        .drop(input_col)
        .withColumn("prediction", prediction())
    )
    return Table(spark, f"{output}/predictions").replace(scores_df, ["split"])


def _validate_input_column(df: DataFrame, classifier: Classifier) -> str:
    """Validate the size and values of each non-null array in the classifier's input column and return its name."""
    if classifier.embedding:
        input_col = "token_ids"
        size = classifier.sequence_length
        max_id = classifier.embedding.size + 1
        has_valid_values = F.forall(input_col, lambda token: token.between(0, max_id))
        expected = f"ids from 0 to {max_id}"
    else:
        input_col = "features"
        size = classifier.network.dimension
        has_valid_values = is_finite("features")
        expected = "finite values"
    is_valid = (has_valid_values & (F.array_size(input_col) == size)).eqNullSafe(True)
    if (
        invalid_row := df.filter(F.col(input_col).isNotNull() & ~is_valid)
        .select("line_no")
        .first()
    ):
        raise ValueError(
            f"The {input_col} of line {invalid_row.line_no} are not {size} {expected}."
        )
    return input_col
