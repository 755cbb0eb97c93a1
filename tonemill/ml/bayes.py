"""Spark's multinomial naive Bayes, optimized for sparse counts over a large vocabulary."""

import pyarrow as pa
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonemill.cluster import ship_package
from tonemill.ml.features import to_mllib_vectors

# Sentinel feature index used to count rows: every row adds 1 to it.
_ROW_COUNT_INDEX = -1


class SparseNaiveBayes(NaiveBayes):
    """Fits the same model as :class:`NaiveBayes`, but pre-aggregates sparse vectors by label and feature index.

    Spark's built-in fit shuffles a dense vector per partition to one task per label, which scales with row count times
    vocabulary size. Here it receives two rows per label: one with the summed counts, and an empty one weighted by the
    number of remaining rows.
    """

    def _fit(self, dataset: DataFrame) -> NaiveBayesModel:
        if self.getModelType() != "multinomial" or self.isSet("weightCol"):
            return super()._fit(dataset)
        ship_package(dataset.sparkSession)
        label_col = self.getLabelCol()
        features_col = self.getFeaturesCol()
        vectors_df = dataset.select(label_col, F.unwrap_udt(features_col).alias("own"))
        size = F.coalesce("own.size", F.array_size("own.values"))
        feature_indices = F.coalesce("own.indices", F.sequence(F.lit(0), size - 1))
        entries = F.arrays_zip(
            F.array_prepend(feature_indices, _ROW_COUNT_INDEX),
            F.array_prepend("own.values", 1.0),
        )
        counts_df = vectors_df.select(
            label_col,
            size.alias("size"),
            F.inline_outer(entries).alias("index", "count"),
        )
        totals_df = counts_df.groupBy(label_col, "size", "index").agg(
            F.sum("count").alias("count")
        )
        schema = StructType(
            [dataset.schema[label_col], dataset.schema[features_col]]
        ).add("rows", "double")

        def build_weighted_rows(group: pa.Table) -> pa.Table:
            labels, sizes, indices, counts = (
                column.combine_chunks() for column in group.sort_by("index").columns
            )
            offsets = [1, len(group), len(group)]
            value_lists, index_lists = (
                pa.ListArray.from_arrays(offsets, column)
                for column in (counts, indices)
            )
            weights = [1.0, counts[0].as_py() - 1]
            columns = [
                labels.take([0, 0]),
                to_mllib_vectors(value_lists, index_lists, sizes[0].as_py()),
                pa.array(weights),
            ]
            return pa.table(columns, names=[label_col, features_col, "rows"])

        weighted_df = totals_df.groupBy(label_col).applyInArrow(
            build_weighted_rows, schema
        )
        return self.copy().setWeightCol("rows").fit(weighted_df)
