"""``pyspark.ml`` cleaning, feature and classifier stages for use with ``Pipeline`` and Spark's tuning tools."""

from tonemill.ml.classifier import SentimentClassifier, SentimentModel
from tonemill.ml.features import (
    PooledFeatures,
    PooledModel,
    PostCleaner,
    SequenceFeatures,
    SequenceModel,
)

__all__ = [
    "PooledFeatures",
    "PooledModel",
    "PostCleaner",
    "SentimentClassifier",
    "SentimentModel",
    "SequenceFeatures",
    "SequenceModel",
]
