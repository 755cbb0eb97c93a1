"""Pipeline stages that convert raw posts to MLlib vectors for any downstream estimator.

A fitted stage holds and saves its vocabulary as a table, so it never has to fit on one machine and a saved pipeline
can score raw posts with no other inputs. Estimators reject null vectors, so null posts are treated as empty.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tonemill.arrays import to_arrow
from tonemill.cluster import materialize
from tonemill.functions.normalization import clean_text
from tonemill.ml.params import TextParams, param
from tonemill.operators.features import (
    SEQUENCE_LENGTH,
    mean_vectors,
    padded_ids,
    build_vector_lookup,
)
from tonemill.operators.lookup import TokenMatches, WordLookup
from tonemill.operators.text import with_cleaned_text
from tonemill.operators.vectors import DIMENSION
from tonemill.operators.vocabulary import filter_used_vectors, with_token_ids
from tonemill.sources.outputs import Table


class PostCleaner(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Tags and normalizes raw posts for Spark's built-in text stages. The other stages here clean their own input."""

    def __init__(self, **params):
        super().__init__()
        self._setDefault(inputCol="tweet", outputCol="cleaned")._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), clean_text(self.getInputCol()))


class _FeatureParams(TextParams, HasOutputCol):
    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(outputCol="features")

    def _cleaned(self, dataset: DataFrame) -> DataFrame:
        """Return the ``cleaned`` text, with the input columns nested in a ``row`` struct to avoid name collisions."""
        text = F.coalesce(F.col(self.getInputCol()), F.lit("")).alias("tweet")
        return with_cleaned_text(dataset.select(F.struct("*").alias("row"), text)).drop(
            "tweet"
        )


class _SequenceParams(_FeatureParams):
    sequenceCol = param(
        "sequenceCol", "the output column for the padded ids", TypeConverters.toString
    )
    sequenceLength = param(
        "sequenceLength", "the tokens in a padded sequence", TypeConverters.toInt
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(sequenceCol="token_ids", sequenceLength=SEQUENCE_LENGTH)


class PooledFeatures(_FeatureParams, Estimator):
    """Encodes each post as the mean of its word vectors. Fitting only loads the vectors and ignores the posts."""

    def _fit(self, dataset: DataFrame) -> "PooledModel":
        return self._copyValues(
            PooledModel(build_vector_lookup(self._vectors(dataset)).table)
        )


class SequenceFeatures(_SequenceParams, Estimator):
    """Encodes each post as padded token ids and their counts. The vocabulary is the training stems with a vector."""

    def _fit(self, dataset: DataFrame) -> "SequenceModel":
        words = filter_used_vectors(
            self._vectors(dataset).select("word"),
            self._cleaned(dataset),
            self.getOrDefault("stem"),
        )
        return self._copyValues(SequenceModel(materialize(with_token_ids(words))))


class _WordTableModel(_FeatureParams, Model):
    """A fitted stage backed by ``words``, a stored or materialized lookup table with ``word`` and one value column."""

    def __init__(self, words: DataFrame | None = None):
        super().__init__()
        self.words = words

    def write(self) -> DefaultParamsWriter:
        return _WordTableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _WordTableReader(cls)

    def _lookup(self) -> WordLookup:
        return WordLookup(self.words, self.words.columns[1], self.getOrDefault("stem"))

    def _with_columns(
        self,
        dataset: DataFrame,
        lookup: WordLookup,
        fields: list[StructField],
        encode: Callable[[TokenMatches], list],
    ) -> DataFrame:
        output_cols = [field.name for field in fields]
        if conflicting_cols := set(output_cols) & set(dataset.columns):
            raise ValueError(
                f"The output column {min(conflicting_cols)} already exists."
            )
        posts_df = self._cleaned(dataset)
        schema = StructType([posts_df.schema["row"], *fields])
        encoded_df = lookup.flat_map(
            posts_df, lambda batch, matches: [batch["row"], *encode(*matches)], schema
        )
        return encoded_df.select("row.*", *output_cols)

    def _vector_field(self, size: int) -> StructField:
        """Build the output field with the vector size in its metadata, so downstream stages need not read a row."""
        return StructField(
            self.getOutputCol(), VectorUDT(), metadata={"ml_attr": {"num_attrs": size}}
        )


class PooledModel(_WordTableModel):
    """Adds the mean of each post's word vectors as a dense vector. Out-of-vocabulary tokens count as zero vectors."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        lookup = self._lookup()
        dimension = lookup.width or DIMENSION
        return self._with_columns(
            dataset,
            lookup,
            [self._vector_field(dimension)],
            partial(_mean_pool, dimension),
        )


class SequenceModel(_WordTableModel, _SequenceParams):
    """Adds padded token ids and a sparse vector of their counts, over the V vocabulary ids plus the unknown id."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        lookup = self._lookup()
        ids_field = StructField(self.getOrDefault("sequenceCol"), ArrayType(LongType()))
        encode = partial(_count_ids, lookup.size, self.getOrDefault("sequenceLength"))
        return self._with_columns(
            dataset, lookup, [ids_field, self._vector_field(lookup.size + 1)], encode
        )


class _WordTableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        Table(self.sparkSession, f"{path}/words").replace(self.instance.words)


class _WordTableReader(DefaultParamsReader):
    def load(self, path: str) -> _WordTableModel:
        model = super().load(path)
        model.words = Table(self.sparkSession, f"{path}/words").read()
        return model


def _mean_pool(dimension: int, matches: TokenMatches) -> list[pa.Array]:
    return [to_mllib_vectors(to_arrow(mean_vectors(matches, dimension)))]


def _count_ids(size: int, length: int, matches: TokenMatches) -> list[pa.Array]:
    ids = padded_ids(matches, size, length)
    row_offsets = np.arange(len(ids) + 1) * (size + 1)
    flat_indices, counts = np.unique(
        (ids + row_offsets[:-1, None])[ids <= size], return_counts=True
    )
    group_by_post = partial(
        pa.ListArray.from_arrays, flat_indices.searchsorted(row_offsets)
    )
    return [
        to_arrow(ids),
        to_mllib_vectors(
            group_by_post(counts), group_by_post(flat_indices % (size + 1)), size + 1
        ),
    ]


def to_mllib_vectors(
    values: pa.Array, indices: pa.Array | None = None, size: int | None = None
) -> pa.Array:
    """Build a ``VectorUDT`` struct array: dense by default, or sparse when given ``indices`` and ``size``."""
    fields = list(to_arrow_type(VectorUDT()))
    num_rows = len(values)
    is_dense = indices is None
    arrays = (
        pa.repeat(int(is_dense), num_rows),
        pa.repeat(size, num_rows),
        pa.nulls(num_rows) if is_dense else indices,
        values,
    )
    return pa.StructArray.from_arrays(
        [array.cast(field.type) for array, field in zip(arrays, fields)], fields=fields
    )
