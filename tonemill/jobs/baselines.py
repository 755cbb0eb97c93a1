"""Baselines for the neural networks: two standard Spark classifiers trained on the same features."""

import math
import uuid
from functools import partial, reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.cluster import (
    FEATURE_BYTES,
    run_concurrently,
    limit,
    materialize,
    create_local_df,
)
from tonemill.functions.metrics import prediction
from tonemill.jobs.fitting import usable_splits
from tonemill.ml import PooledFeatures, SequenceFeatures
from tonemill.ml.bayes import SparseNaiveBayes
from tonemill.operators.evaluation import evaluate
from tonemill.operators.features import SEQUENCE_LENGTH
from tonemill.operators.splits import SplitPlan
from tonemill.operators.vectors import DIMENSION
from tonemill.sources.outputs import Table

# Same L2 regularization strength as the networks: this multiple of each weight is added to its gradient.
L2 = 1e-4


def build_baseline_pipelines(
    vectors: str, stem: bool = True, sequence_length: int = SEQUENCE_LENGTH
) -> dict[str, Pipeline]:
    """Build pipelines for logistic regression on mean word vectors and naive Bayes on token ID counts.

    ``vectors`` is the path of an ingested word vector table.
    """
    feature_params = {"vectorsPath": vectors, "stem": stem}
    # Weak regularization leaves flat directions in the loss, where the default tolerance stops far from the optimum.
    logistic = LogisticRegression(
        regParam=L2, standardization=False, tol=1e-8, maxIter=1000
    )
    bayes = SparseNaiveBayes(smoothing=1)
    return {
        "logistic": Pipeline(stages=[PooledFeatures(**feature_params), logistic]),
        "bayes": Pipeline(
            stages=[
                SequenceFeatures(sequenceLength=sequence_length, **feature_params),
                bayes,
            ]
        ),
    }


def fit_baselines(
    spark: SparkSession,
    posts: DataFrame,
    vectors: DataFrame,
    output: str,
    plan: SplitPlan = SplitPlan(),
    stem: bool = True,
    sequence_length: int = SEQUENCE_LENGTH,
    test_posts: DataFrame | None = None,
) -> DataFrame:
    """Fit logistic regression and naive Bayes, then write and return their held-out ``predictions``.

    Each model is saved with its feature stage as a Spark pipeline, at the path recorded in the ``pipelines`` table.
    Predictions come from the reloaded pipelines and are summarized by model and split in the ``metrics`` table.
    """
    splits_df = materialize(usable_splits(posts, plan, test_posts))
    vectors_path = f"{output}/word_vectors"
    train_df, held_out_df = splits_df.filter(
        F.col("split") == "train"
    ), splits_df.filter(F.col("split") != "train")
    if train_df.select("label").distinct().count() < 2:
        raise ValueError("The baselines need training posts of both labels.")
    vectors_df = Table(spark, vectors_path).replace(vectors.select("word", "vector"))
    train_df = _limit_partition_size(
        train_df, vectors_df.agg(F.max(F.array_size("vector"))).first()[0] or DIMENSION
    )
    pipelines = build_baseline_pipelines(vectors_path, stem, sequence_length)
    model_paths = {name: f"models/{name}-{uuid.uuid4().hex[:8]}" for name in pipelines}

    def fit_and_score(name: str) -> DataFrame:
        pipelines[name].fit(train_df).save(f"{output}/{model_paths[name]}")
        scores_df = PipelineModel.load(f"{output}/{model_paths[name]}").transform(
            held_out_df
        )
        positive_prob = vector_to_array(F.col("probability"))[1].alias("probability")
        return scores_df.select(
            F.lit(name).alias("model_name"), "split", "line_no", "label", positive_prob
        )

    scores_df = reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(fit_and_score, name) for name in pipelines)),
    )
    Table(spark, f"{output}/pipelines").replace(
        create_local_df(spark, model_paths.items(), "model_name string, path string")
    )
    predictions_df = Table(spark, f"{output}/predictions").replace(
        scores_df.withColumn("prediction", prediction())
    )
    Table(spark, f"{output}/metrics").replace(
        evaluate(predictions_df, ["model_name", "split"])
    )
    return predictions_df


def load_baseline(spark: SparkSession, output: str, name: str) -> PipelineModel:
    """Load the latest pipeline saved as ``name`` by :func:`fit_baselines`. It only needs a ``tweet`` input column."""
    model_paths = dict(Table(spark, f"{output}/pipelines").read().collect())
    return PipelineModel.load(f"{output}/{model_paths[name]}")


def _limit_partition_size(posts: DataFrame, dimension: int) -> DataFrame:
    """Repartition if any partition's dense features would exceed the memory limit.

    Logistic regression caches all of a partition's dense features, which take about 30 times its stored size.
    """
    spark = posts.sparkSession
    max_rows = max(limit(spark, FEATURE_BYTES) // (8 * dimension), 1)
    cores = spark.sparkContext.defaultParallelism
    total_rows, largest_partition_rows = (
        posts.groupBy(F.spark_partition_id())
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    if largest_partition_rows <= max_rows:
        return posts
    return materialize(
        posts.repartition(math.ceil(total_rows / max_rows / cores) * cores, "line_no")
    )
