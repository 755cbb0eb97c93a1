import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import DenseVector, SparseVector
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from tests.support import rows, session_settings
from tonemill.cluster import BROADCAST_BYTES, create_local_df
from tonemill.ml import (
    PooledFeatures,
    PostCleaner,
    SentimentClassifier,
    SequenceFeatures,
)
from tonemill.sources.outputs import Table


@pytest.fixture
def posts(spark):
    records = [
        (n, n % 2, n > 70, ["a BAD day", "a good day!"][n % 2]) for n in range(80)
    ]
    return create_local_df(
        spark, records, "id int, label int, held_out boolean, text string"
    )


@pytest.fixture
def options(spark, tmp_path) -> dict:
    vectors = [("good", [1, 0]), ("bad", [-1, 0]), ("day", [0, 1])]
    Table(spark, tmp_path / "vectors").replace(
        create_local_df(spark, vectors, "word string, vector array<float>")
    )
    return {
        "vectorsPath": f"{tmp_path}/vectors",
        "inputCol": "text",
        "idCol": "id",
        "epochs": 3,
        "batchSize": 8,
    }


@pytest.mark.parametrize("kind", ["mlp", "cnn_finetune"])
def test_pipeline_fits_saves_and_scores(posts, options, tmp_path, kind):
    classifier = SentimentClassifier(
        kind=kind, learningRate=0.02, validationIndicatorCol="held_out", **options
    )
    classifier.set(classifier.sequenceLength, 6)
    model = Pipeline(
        stages=[PostCleaner(inputCol="text", outputCol="tidy"), classifier]
    ).fit(posts)
    assert rows(model.stages[1].history.select("split", "n").distinct()) == [
        ("train", 71),
        ("val", 9),
    ]
    model.save(f"{tmp_path}/pipeline")
    scored_df = PipelineModel.load(f"{tmp_path}/pipeline").transform(posts)
    assert (
        rows(scored_df) == rows(model.transform(posts))
        and model.stages[1].classifier.sequence_length == 6
    )
    assert rows(scored_df.select("tidy", "prediction").distinct()) == [
        ("a bad <allcaps> day", 0),
        ("a good day", 1),
    ]


def test_classifier_supports_hyperparameter_tuning(posts, options):
    classifier = SentimentClassifier(
        hidden=[1], activation="sigmoid", workers=1, **options
    )
    param_grid = (
        ParamGridBuilder().addGrid(classifier.learningRate, [1e-9, 0.2]).build()
    )
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    tuned_model = TrainValidationSplit(
        estimator=classifier, estimatorParamMaps=param_grid, evaluator=evaluator, seed=1
    ).fit(posts)
    assert tuned_model.validationMetrics[0] < tuned_model.validationMetrics[1] == 1


@pytest.mark.parametrize("limits", [{}, {BROADCAST_BYTES: 200}])
def test_feature_stages_produce_expected_vectors(spark, posts, options, limits):
    feature_params = {"vectorsPath": options["vectorsPath"], "inputCol": "text"}
    texts = ["good days, good bad", "bad", None]
    unseen_df = create_local_df(
        spark, list(enumerate(texts)), "id int, text string"
    ).selectExpr("*", "'mine' AS cleaned")
    stages = [
        PooledFeatures(outputCol="mean", **feature_params),
        SequenceFeatures(sequenceLength=3, **feature_params),
    ]
    with session_settings(spark, limits):
        model = Pipeline(stages=stages).fit(posts.filter("label = 1"))
        assert rows(model.transform(unseen_df).drop("text")) == [
            (
                0,
                "mine",
                DenseVector([0.25, 0.25]),
                [1, 0, 1],
                SparseVector(3, {0: 1, 1: 2}),
            ),
            (1, "mine", DenseVector([-1, 0]), [2, 3, 3], SparseVector(3, {2: 1})),
            (2, "mine", DenseVector([0, 0]), [2, 3, 3], SparseVector(3, {2: 1})),
        ]
    with pytest.raises(ValueError, match="mean already exists"):
        model.transform(unseen_df.withColumnRenamed("id", "mean"))


def test_feature_stages_work_with_mllib_estimator_and_saved_pipeline_is_self_contained(
    spark, posts, options, tmp_path
):
    feature_params = {"vectorsPath": options["vectorsPath"], "inputCol": "text"}
    feature_stages = [
        PooledFeatures(outputCol="mean", **feature_params),
        SequenceFeatures(outputCol="counts", **feature_params),
    ]
    assembler = VectorAssembler(inputCols=["mean", "counts"], outputCol="features")
    model = Pipeline(
        stages=[*feature_stages, assembler, DecisionTreeClassifier(maxDepth=1)]
    ).fit(posts)
    model.save(f"{tmp_path}/pipeline")
    Table(spark, tmp_path / "vectors").replace(
        create_local_df(spark, [], "word string, vector array<float>")
    )
    scores = rows(PipelineModel.load(f"{tmp_path}/pipeline").transform(posts))
    assert scores == rows(model.transform(posts)) and all(
        row[1] == row[-1] for row in scores
    )
