"""Queries that score posts with the stored models and report on the results."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.cluster import (
    run_concurrently,
    materialize,
    get_output_folder,
    create_local_df,
)
from tonemill.functions.labels import is_usable
from tonemill.functions.metrics import prediction, sentiment_summary
from tonemill.functions.normalization import token_count
from tonemill.functions.times import parse_posting_time, utc_day
from tonemill.jobs.prediction import evaluate_model
from tonemill.models.inspection import top_activating_phrases
from tonemill.models.scoring import MultiScorer, Scorer
from tonemill.operators import evaluation
from tonemill.operators.embedding import Embedding
from tonemill.operators.ranking import top_rows_per_group
from tonemill.operators.splits import BATCH_SIZE, with_shuffle_position
from tonemill.operators.text import with_cleaned_text
from tonemill.plans import inputs, stored_models
from tonemill.plans.stored_models import (
    load_scorers,
    materialize_cleaned_corpus,
    convnet_scorer,
    perceptron_scorer,
)

TOP_ERRORS_LIMIT = 100
LENGTH_BUCKET_UPPER_BOUNDS = (5, 10, 20, 40)
THRESHOLDS = tuple(step / 20 for step in range(1, 20))


def _score_with_perceptron(
    spark: SparkSession, folder: str, keep: Sequence[str]
) -> DataFrame:
    return perceptron_scorer(spark, folder).score(
        with_cleaned_text(inputs.posts(spark, folder)), keep
    )


def _score_with_convnet(
    spark: SparkSession, folder: str, keep: Sequence[str]
) -> DataFrame:
    corpus_df = materialize_cleaned_corpus(spark, folder, keep)
    return convnet_scorer(spark, folder, corpus_df).score(corpus_df, keep)


def _read_test_examples(spark: SparkSession, folder: str) -> DataFrame:
    return with_cleaned_text(
        inputs.posts(spark, folder, "test_posts").filter(is_usable())
    )


def _score_by_model(
    cleaned_df: DataFrame, scorers: dict[str, Scorer], keep: Sequence[str]
) -> DataFrame:
    return (
        MultiScorer(scorers)
        .score(cleaned_df, keep)
        .unpivot(list(keep), list(scorers), "model_name", "probability")
    )


def _score_all_posts(
    spark: SparkSession, folder: str, keep: Sequence[str]
) -> DataFrame:
    """Score all usable corpus and test posts, returning one row per model and post."""
    corpus_df = materialize_cleaned_corpus(spark, folder, keep)
    test_df = _read_test_examples(spark, folder).select(corpus_df.columns)
    examples_df = corpus_df.filter(is_usable(content="cleaned")).unionByName(test_df)
    return _score_by_model(examples_df, load_scorers(spark, folder, corpus_df), keep)


def mlp_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return the MLP's probability and prediction for each post."""
    return _score_with_perceptron(spark, folder, ["line_no"]).withColumn(
        "prediction", prediction()
    )


def cnn_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return the CNN's probability and prediction for each post."""
    return _score_with_convnet(spark, folder, ["line_no"]).withColumn(
        "prediction", prediction()
    )


def evaluate_stored_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compute loss, accuracy, precision, recall and F1 for both models on the corpus and the test set."""
    return evaluation.evaluate(
        _score_all_posts(spark, folder, ["source", "label"]), ["model_name", "source"]
    )


def evaluate_labelled_files(spark: SparkSession, folder: str) -> DataFrame:
    """Save both models and evaluate the saved copies on each raw post file, accounting for every input record."""
    output_dir = get_output_folder(spark, "evaluate_labelled_files")
    embedding = Embedding.for_corpus(
        inputs.vectors(spark, folder), inputs.read_cleaned_posts(spark, folder)
    )
    models = {
        "mlp": stored_models.load_perceptron(spark, folder),
        "cnn": stored_models.load_convnet(spark, folder, embedding),
    }

    def save_and_evaluate(name: str) -> DataFrame:
        models[name].save(spark, f"{output_dir}/{name}/model")
        metrics_df = evaluate_model(
            spark,
            inputs.load_raw_posts(folder),
            f"{output_dir}/{name}/model",
            f"{output_dir}/{name}",
        )
        return metrics_df.select(F.lit(name).alias("model_name"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(save_and_evaluate, name) for name in models)),
    )


def filter_top_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten corpus phrases with the highest activation for each CNN filter."""
    corpus_df = materialize_cleaned_corpus(spark, folder, [])
    convnet = stored_models.load_convnet(
        spark, folder, Embedding.for_corpus(inputs.vectors(spark, folder), corpus_df)
    )
    unit_no = F.get(
        F.lit(stored_models.get_filter_units(spark, folder)), "filter_no"
    ).alias("unit_no")
    return (
        top_activating_phrases(corpus_df, convnet)
        .select(unit_no, "*")
        .drop("filter_no")
    )


def batch_averaged_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Average both models' metrics over shuffled batches of 128, for comparison with results measured that way."""
    group_cols = ["model_name", "source"]
    scores_df = materialize(
        _score_all_posts(spark, folder, ["source", "line_no", "label"])
    )
    batched_df = with_shuffle_position(scores_df, within=group_cols).withColumn(
        "batch_id", F.floor(F.col("position") / BATCH_SIZE)
    )
    return evaluation.mean_over_batches(batched_df, group_cols)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the precision-recall tradeoff of both models across decision thresholds."""
    scores_df = _score_all_posts(spark, folder, ["source", "label"])
    return evaluation.evaluate_at_thresholds(
        scores_df, ["model_name", "source"], THRESHOLDS
    )


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the calibration of both models, since mean sentiment assumes calibrated probabilities."""
    return evaluation.calibration(
        _score_all_posts(spark, folder, ["source", "label"]), ["model_name", "source"]
    )


def model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the post count and mean absolute probability gap for all eight label/MLP/CNN prediction combinations."""
    corpus_df = materialize_cleaned_corpus(spark, folder, ["label"])
    scores_df = MultiScorer(load_scorers(spark, folder, corpus_df)).score(
        corpus_df.filter(is_usable(content="cleaned")), ["label"]
    )
    prediction_cols = [
        prediction(name).alias(f"{name}_prediction") for name in ("mlp", "cnn")
    ]
    observed_df = scores_df.groupBy("label", *prediction_cols).agg(
        F.count("*").alias("n_posts"),
        F.avg(F.abs(F.col("mlp") - F.col("cnn"))).alias("mean_gap"),
    )
    combinations_df = create_local_df(
        spark,
        list(product((0, 1), repeat=3)),
        "label int, mlp_prediction int, cnn_prediction int",
    )
    return combinations_df.join(observed_df, combinations_df.columns, "left").fillna(
        0, "n_posts"
    )


def accuracy_by_search_term(spark: SparkSession, folder: str) -> DataFrame:
    """Compare CNN predictions with the manual labels for each search term in the test set."""
    scorer = convnet_scorer(spark, folder, inputs.read_cleaned_posts(spark, folder))
    scores_df = scorer.score(
        _read_test_examples(spark, folder), ["search_term", "label"]
    )
    return scores_df.groupBy("search_term").agg(
        F.count("*").alias("n_posts"),
        F.sum("label").alias("labelled_positive"),
        F.sum(prediction()).alias("predicted_positive"),
        F.avg((prediction() == F.col("label")).cast("double")).alias("accuracy"),
    )


def accuracy_by_length(spark: SparkSession, folder: str) -> DataFrame:
    """Compute both models' loss and accuracy by post length. Posts in the last bucket exceed the sequence length."""
    corpus_df = materialize_cleaned_corpus(spark, folder, ["label"])
    examples_df = corpus_df.filter(is_usable(content="cleaned")).withColumn(
        "tokens", token_count("cleaned")
    )
    bucketed_df = examples_df.withColumn("length_band", _length_bucket(F.col("tokens")))
    scores_df = _score_by_model(
        bucketed_df, load_scorers(spark, folder, corpus_df), ["length_band", "label"]
    )
    return evaluation.evaluate(scores_df, ["model_name", "length_band"]).drop(
        "precision", "recall", "f1"
    )


def _length_bucket(n_tokens: Column) -> Column:
    buckets = [
        F.when(n_tokens <= upper, f"{lower + 1}-{upper}")
        for lower, upper in pairwise((0, *LENGTH_BUCKET_UPPER_BOUNDS))
    ]
    return F.coalesce(*buckets, F.lit(f"{LENGTH_BUCKET_UPPER_BOUNDS[-1] + 1}+"))


def worst_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the MLP's most confident misclassifications per label, which are often mislabelled posts."""
    examples_df = with_cleaned_text(inputs.posts(spark, folder).filter(is_usable()))
    scores_df = perceptron_scorer(spark, folder).score(
        examples_df, ["label", "line_no", "tweet"]
    )
    order_by = [
        F.when(F.col("label") == 1, F.col("probability")).otherwise(
            -F.col("probability")
        ),
        "line_no",
    ]
    misclassified_df = scores_df.filter(prediction() != F.col("label"))
    ranked_df = top_rows_per_group(
        misclassified_df, ["label"], order_by, TOP_ERRORS_LIMIT, "rank_no"
    )
    return ranked_df.select("label", "rank_no", "line_no", "probability", "tweet")


def sentiment_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate post counts and MLP sentiment by user."""
    scores_df = _score_with_perceptron(spark, folder, ["user_name"])
    return scores_df.groupBy("user_name").agg(
        F.count("*").alias("n_posts"), *sentiment_summary()
    )


def sentiment_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate post counts and CNN sentiment by UTC day. Unparseable timestamps are grouped under a null day."""
    scores_df = _score_with_convnet(spark, folder, ["posted"]).withColumn(
        "post_day", utc_day(parse_posting_time())
    )
    return scores_df.groupBy("post_day").agg(
        F.count("*").alias("n_posts"), *sentiment_summary()
    )


def held_out_metric_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for test accuracy and F1 to show whether the model ranking is reliable."""
    scorers = load_scorers(spark, folder, inputs.read_cleaned_posts(spark, folder))
    scores_df = _score_by_model(_read_test_examples(spark, folder), scorers, ["label"])
    return evaluation.bootstrap_intervals(scores_df, ["model_name"])
