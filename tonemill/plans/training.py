"""Training runs. Models, histories and checkpoints are written to :func:`tonemill.cluster.get_output_folder`.

Mini-batch runs use the number of workers configured in ``spark.tonemill.workers``.
"""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.cluster import run_concurrently, materialize, get_output_folder
from tonemill.functions.labels import is_usable
from tonemill.jobs import (
    baselines,
    datasets,
    experiments,
    fitting,
    prepared,
    refitting,
    word_vectors,
)
from tonemill.models.activations import Activation, sigmoid
from tonemill.plans import inputs, stored_models
from tonemill.plans.stored_models import MODEL_NAMES
from tonemill.training.corpus import Corpus
from tonemill.training.recipes import QUICK_RECIPES, STUDY_RECIPES
from tonemill.training.runs import Run

STOP_AFTER_EPOCH = 5


def _read_corpus_and_vectors(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.posts(spark, folder), inputs.vectors(spark, folder)


def _build_full_corpus(spark: SparkSession, folder: str) -> Corpus:
    """Build a corpus with all posts in the training split. Posts without a usable label still add to the vocabulary."""
    return Corpus(
        inputs.posts(spark, folder).withColumn("split", F.lit("train")),
        inputs.vectors(spark, folder),
    )


def _experiment(spark: SparkSession, folder: str, name: str) -> DataFrame:
    posts = inputs.load_raw_posts(folder)
    vectors = inputs.load_raw_vectors(folder)
    output = get_output_folder(spark, f"{name}_experiment")
    return experiments.run_experiment(
        spark, posts, vectors, output, STUDY_RECIPES[name].for_session(spark)
    )


def _fit_and_predict(spark: SparkSession, folder: str, name: str) -> DataFrame:
    output = get_output_folder(spark, f"{name}_fit")
    test_posts = inputs.posts(spark, folder, "test_posts")
    recipe = QUICK_RECIPES[name].for_session(spark)
    return fitting.fit_model(
        spark,
        *_read_corpus_and_vectors(spark, folder),
        output,
        recipe,
        test_posts=test_posts,
    )


def mlp_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test the study's MLP on the raw input data and return its training history."""
    return _experiment(spark, folder, "mlp")


def cnn_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test the study's CNN with frozen embeddings and return its training history."""
    return _experiment(spark, folder, "cnn")


def cnn_finetune_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test the study's CNN with fine-tuned embeddings and return its training history."""
    return _experiment(spark, folder, "cnn_finetune")


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final metrics of the study's three models on the same split, with the best values flagged."""
    posts = inputs.load_raw_posts(folder)
    vectors = inputs.load_raw_vectors(folder)
    recipes = {
        name: recipe.for_session(spark) for name, recipe in STUDY_RECIPES.items()
    }
    return experiments.compare_models(
        spark, posts, vectors, get_output_folder(spark, "compare_models"), recipes
    )


def mlp_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an MLP to the corpus with the default settings and return its validation and test predictions."""
    return _fit_and_predict(spark, folder, "mlp")


def cnn_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a CNN with frozen embeddings and the default settings, and return its validation and test predictions."""
    return _fit_and_predict(spark, folder, "cnn")


def finetune_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Fine-tune the embedding matrix on the sentiment labels and return it with each row's distance from its start."""
    output = get_output_folder(spark, "finetune_embeddings")
    recipe = QUICK_RECIPES["cnn_finetune"].for_session(spark)
    return fitting.tune_embeddings(
        spark, *_read_corpus_and_vectors(spark, folder), output, recipe
    )


def baseline_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Return validation and test predictions of logistic regression and naive Bayes on the neural models' features."""
    output = get_output_folder(spark, "baseline_classifiers")
    test_posts = inputs.posts(spark, folder, "test_posts")
    return baselines.fit_baselines(
        spark, *_read_corpus_and_vectors(spark, folder), output, test_posts=test_posts
    )


def learn_word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Learn an unsupervised word vector for every stem in the corpus from the stems in its context."""
    return word_vectors.publish_vectors(
        spark,
        inputs.posts(spark, folder),
        get_output_folder(spark, "learn_word_vectors"),
    )


def activation_search(spark: SparkSession, folder: str) -> DataFrame:
    """Train one MLP per hidden activation, then select and save the one with the lowest validation loss."""
    output = get_output_folder(spark, "activation_search")
    recipe = QUICK_RECIPES["mlp"].for_session(spark)
    return fitting.search_activations(
        spark, *_read_corpus_and_vectors(spark, folder), output, recipe
    )


def stemming_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the MLP with and without stemming, which matters because the vectors are keyed by unstemmed words."""
    output = get_output_folder(spark, "stemming_ablation")
    recipe = QUICK_RECIPES["mlp"].for_session(spark)
    return fitting.compare_stemming(
        spark, *_read_corpus_and_vectors(spark, folder), output, recipe
    )


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Run five-fold cross-validation of the MLP and return the out-of-fold score of every labelled post."""
    output = get_output_folder(spark, "cross_validate")
    recipe = QUICK_RECIPES["mlp"].for_session(spark)
    return fitting.cross_validate(
        spark, *_read_corpus_and_vectors(spark, folder), output, recipe
    )


def resume_training(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the validation losses of a run resumed from a halfway checkpoint with those of an uninterrupted run."""
    output = get_output_folder(spark, "resume_training")
    recipe = QUICK_RECIPES["mlp"].for_session(spark)
    first_half_recipe = replace(
        recipe, settings=replace(recipe.settings, epochs=STOP_AFTER_EPOCH)
    )

    def stop_and_resume() -> Run:
        corpus.train(first_half_recipe, f"{output}/stopped")
        return corpus.train(recipe, f"{output}/stopped")

    def get_epoch_metric(run: Run, split: str, column: str, name: str) -> DataFrame:
        return run.history.filter(F.col("split") == split).select(
            "epoch", F.col(column).alias(name)
        )

    posts, vectors = _read_corpus_and_vectors(spark, folder)
    with Corpus(fitting.usable_splits(posts), vectors) as corpus:
        resumed, uninterrupted = run_concurrently(
            spark, stop_and_resume, lambda: corpus.train(recipe, f"{output}/unbroken")
        )
    return (
        get_epoch_metric(resumed, "train", "n", "n_train")
        .select(
            "epoch",
            (F.col("epoch") > resumed.restored_epochs).alias("resumed"),
            "n_train",
        )
        .join(get_epoch_metric(resumed, "val", "loss", "val_loss"), "epoch")
        .join(
            get_epoch_metric(uninterrupted, "val", "loss", "unbroken_val_loss"), "epoch"
        )
    )


def mlp_continue_training(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loss and weight shift over ten full-batch updates of the stored MLP."""
    with _build_full_corpus(spark, folder) as corpus:
        steps = corpus.refine(
            stored_models.load_perceptron(spark, folder),
            get_output_folder(spark, "mlp_continue_training"),
        )
    return steps.drop("embedding_shift", "pad_norm")


def mlp_custom_activation(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`mlp_continue_training`, with softsign and SiLU each passed in as a custom hidden activation."""
    activations = [
        Activation("softsign", lambda x: x / (1 + abs(x))),
        Activation("silu", lambda x: x * sigmoid(x)),
    ]
    initial_model = stored_models.load_perceptron(spark, folder)
    output = get_output_folder(spark, "mlp_custom_activation")
    return fitting.try_activations(
        spark, inputs.posts(spark, folder), initial_model, activations, output
    )


def cnn_continue_training(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loss and the weight and embedding shifts over ten full-batch updates of the stored CNN."""
    with _build_full_corpus(spark, folder) as corpus:
        initial_model = stored_models.load_convnet(spark, folder, corpus.embedding)
        return corpus.refine(
            initial_model, get_output_folder(spark, "cnn_continue_training")
        )


def fit_prepared_features(spark: SparkSession, folder: str) -> DataFrame:
    """Train and score both classifiers from stored feature tables only. Return validation and test predictions."""
    posts = inputs.load_raw_posts(folder)
    vectors = inputs.load_raw_vectors(folder)
    prepare_fns = {
        "mlp": datasets.prepare_pooled_dataset,
        "cnn": datasets.prepare_sequence_dataset,
    }
    root = get_output_folder(spark, "fit_prepared_features")

    def fit_and_score_held_out(name: str) -> DataFrame:
        output = f"{root}/{name}"
        features_path = f"{root}/{name}/prepared"
        prepare_fns[name](spark, posts, vectors, features_path)
        prepared.fit_prepared(
            spark, features_path, output, QUICK_RECIPES[name].for_session(spark)
        )
        scores = prepared.score_prepared(
            spark, features_path, f"{output}/model", output
        )
        held_out = scores.filter(
            (F.col("split") != "train") & is_usable(content="probability")
        )
        return held_out.select(F.lit(name).alias("model_name"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(fit_and_score_held_out, name) for name in MODEL_NAMES)
        ),
    )


def refit_on_new_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Fit both classifiers to the corpus, refit on new posts, and return old and new validation accuracy by epoch."""
    root = get_output_folder(spark, "refit_on_new_posts")
    new_posts = inputs.load_raw_posts(folder)
    posts, vectors = _read_corpus_and_vectors(spark, folder)
    old_posts = materialize(fitting.usable_splits(posts))
    is_val = F.col("split") == "val"
    new_val = datasets.load_datasets(spark, new_posts, root).filter(is_val)

    def summarize_epochs(
        history: DataFrame, name: str, fit_no: int, old_split: str, new_split: str
    ) -> DataFrame:
        def get_split_metric(split: str, column: str) -> Column:
            return F.max(F.when(F.col("split") == split, F.col(column)))

        return history.groupBy(
            F.lit(name).alias("model_name"), F.lit(fit_no).alias("fit_no"), "epoch"
        ).agg(
            get_split_metric("train", "n").alias("n_train"),
            get_split_metric("train", "updates").alias("updates"),
            get_split_metric("train", "loss").alias("train_loss"),
            get_split_metric(old_split, "accuracy").alias("old_val_accuracy"),
            get_split_metric(new_split, "accuracy").alias("new_val_accuracy"),
        )

    def fit_and_refit(name: str) -> DataFrame:
        recipe = QUICK_RECIPES[name].for_session(spark)
        fit_path = f"{root}/{name}/first"
        refit_path = f"{root}/{name}/second"
        fit_history = corpus.train(recipe, fit_path).course
        model_path = f"{fit_path}/model"
        old_val = old_posts.filter(is_val)
        refit_history = refitting.refit_model(
            spark,
            new_posts,
            model_path,
            refit_path,
            recipe.settings,
            earlier_val=old_val,
        )
        return summarize_epochs(fit_history, name, 1, "val", "other_val").union(
            summarize_epochs(refit_history, name, 2, "other_val", "val")
        )

    with Corpus(
        refitting.with_other_validation(old_posts, new_val),
        vectors,
        watch=refitting.WATCHED,
    ) as corpus:
        return reduce(
            DataFrame.union,
            run_concurrently(
                spark, *(partial(fit_and_refit, name) for name in MODEL_NAMES)
            ),
        )
