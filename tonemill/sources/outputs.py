"""Output tables with atomic overwrite, append and upsert, so that readers never see a partial write.

Plain Parquet can only be overwritten by deleting it first. Here every write goes to a new subfolder and becomes
visible only once a small JSON commit file exists next to it. An interrupted write leaves the table unchanged, and
retries are idempotent. A table supports one writer at a time: either a batch job or a single stream. Existing files
are never modified or deleted.
"""

import json
import re
import uuid
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonemill.files import Folder
from tonemill.operators.ranking import last_per_key

_SNAPSHOT = "whole"
_BATCH = "batch"
_COMMIT_FILE_PATTERN = re.compile(rf"\d+-({_SNAPSHOT}|{_BATCH})-\w+\.json")
_BATCH_NO_COLUMN = "_batch_no"


class Table:
    """A table stored at ``path``: either a batch job's latest snapshot or all micro-batches of a stream."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def last_number(self) -> int:
        """Return the latest committed snapshot or batch number, or -1 if the table has not been written."""
        return max(map(_number, self._completed()), default=-1)

    def read(self) -> DataFrame:
        """Read the current state of the table. Later writes do not affect the returned DataFrame."""
        return self._read_parts(self._current_parts()).drop(_BATCH_NO_COLUMN)

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored snapshot."""
        if any(_SNAPSHOT not in name for name in self._completed()):
            raise ValueError(
                f"{self._folder.path} is kept by a stream, and cannot be replaced."
            )
        return self._read_parts(
            [
                self._write(
                    rows, self.last_number() + 1, _SNAPSHOT, partition_by=partition_by
                )
            ]
        )

    def append(self, rows: DataFrame, batch_no: int) -> None:
        """Append a batch of rows. The write is idempotent per ``batch_no``."""
        self._write(rows, batch_no, _BATCH)

    def upsert(
        self,
        rows: DataFrame,
        batch_no: int,
        key: Sequence[str],
        order: str = _BATCH_NO_COLUMN,
    ) -> None:
        """Upsert a batch with unique keys. Reads keep each key's row with the highest ``order`` (default: latest)."""
        merge_spec = {"key": list(key), "order": order}
        self._write(
            rows.withColumn(_BATCH_NO_COLUMN, F.lit(batch_no).cast("bigint")),
            batch_no,
            _BATCH,
            merge_spec,
        )

    def _write(
        self,
        rows: DataFrame,
        commit_no: int,
        kind: str,
        merge_spec: dict | None = None,
        partition_by: Sequence[str] = (),
    ) -> str:
        if (
            kind == _BATCH
            and commit_no == 0
            and any(_SNAPSHOT in name or _number(name) for name in self._completed())
        ):
            raise ValueError(
                f"A new stream needs a new table, but {self._folder.path} has been written before."
            )
        part = f"{commit_no:010d}-{kind}-{uuid.uuid4().hex[:8]}"
        rows.write.partitionBy(*partition_by).parquet(self._folder / part)
        self._folder.create(
            f"{part}.json",
            json.dumps(
                {"schema": rows.schema.jsonValue(), "merge": merge_spec}
            ).encode(),
        )
        return part

    def _completed(self) -> list[str]:
        """List the subfolders of all committed writes, newest first."""
        commit_files = filter(
            _COMMIT_FILE_PATTERN.fullmatch, reversed(self._folder.names())
        )
        return [name.removesuffix(".json") for name in commit_files]

    def _current_parts(self) -> list[str]:
        """List the subfolders that make up the current table, keeping one attempt per commit number."""
        parts = [next(attempts) for _, attempts in groupby(self._completed(), _number)]
        return parts[:1] if parts and _SNAPSHOT in parts[0] else parts

    def _read_parts(self, parts: list[str]) -> DataFrame:
        if not parts:
            raise FileNotFoundError(f"No table has been written to {self._folder.path}")
        metadata = json.loads(self._folder.read(f"{parts[0]}.json"))
        schema = StructType.fromJson(metadata["schema"])
        rows = self._spark.read.schema(schema).parquet(
            *(self._folder / part for part in parts)
        )
        if metadata["merge"] and len(parts) > 1:
            rows = last_per_key(rows, **metadata["merge"])
        return rows.select(schema.names)


def _number(part: str) -> int:
    return int(part.partition("-")[0])
