"""Validation results for raw lines: every line is either accepted or rejected with a reason."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.cluster import materialize


def get_rejection_reason(
    line: Column, well_formed: Column, numbers_valid: Column
) -> Column:
    """Return the first matching reason (``blank``, ``bad_fields`` or ``bad_number``), or null for a valid line."""
    is_blank = line.rlike(r"\A[ \t]*+\z")
    return (
        F.when(is_blank, "blank")
        .when(~well_formed, "bad_fields")
        .when(~numbers_valid, "bad_number")
    )


@dataclass(frozen=True)
class Parsed:
    """A parse result: one row per line, with a ``reason`` if rejected, and the output columns for each outcome."""

    rows: DataFrame
    accepted_columns: tuple[str, ...]
    refused_columns: tuple[str, ...]

    @property
    def accepted(self) -> DataFrame:
        """The valid lines as typed rows."""
        return self._where(F.col("reason").isNull(), self.accepted_columns)

    @property
    def refused(self) -> DataFrame:
        """The rejected lines, with their raw content and rejection reason."""
        return self._where(F.col("reason").isNotNull(), self.refused_columns)

    def all_or_fail(self) -> DataFrame:
        """Return all lines as typed rows. Evaluating the result raises an error at the first rejected line."""
        failure = F.raise_error(
            F.format_string("Line %d is broken: %s", "line_no", "reason")
        )
        return self._where(
            F.when(F.col("reason").isNull(), True).otherwise(failure),
            self.accepted_columns,
        )

    def _where(self, condition: Column, columns: tuple[str, ...]) -> DataFrame:
        # Filter with a generator: Spark would push a plain filter down and duplicate every parsing expression in it.
        return self.rows.select(
            F.inline(F.when(condition, F.array(F.struct(*columns))))
        )

    def materialized(self) -> "Parsed":
        """Materialize the result, so that reading both accepted and rejected rows parses the input only once."""
        return replace(self, rows=materialize(self.rows))

    @contextmanager
    def cached(self, batch: DataFrame) -> Iterator["Parsed"]:
        """Yield the result for one micro-batch, persisted for the ``with`` block so that it is parsed only once."""
        try:
            yield replace(self, rows=batch.persist())
        finally:
            batch.unpersist()
