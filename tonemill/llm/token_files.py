"""Read and write a tokenized corpus as flat binary files that a trainer can memory-map.

The corpus is a sequence of shards in ascending ``doc_id`` order. Each shard has three headerless little-endian files:

- ``NAME.tokens``: the token ids, as uint16 if the vocabulary fits and otherwise as uint32.
- ``NAME.offsets``: the uint64 start offset of each document in the tokens file, followed by the total token count.
- ``NAME.docs``: the int64 ``doc_id`` values. Documents with a null id come last and have no entry.

The ``manifest`` table lists the shards with their ``base``, the total token count of all preceding shards. Every task
attempt writes to unique file names and a shard is only committed by the manifest, so executor loss never exposes
partial output.
"""

import os
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.arrays import to_numpy
from tonemill.cluster import materialize, get_shuffle_partitions
from tonemill.files import Folder, task_file_system
from tonemill.llm.tasks import (
    BATCH_BYTES,
    Columns,
    rebatch_by_bytes,
    iter_rows,
    select_id_and_text,
    map_batches,
    lengths_to_offsets,
    runs,
)
from tonemill.llm.tokenizing import Encoder, compute_checksums, distribute_encoder
from tonemill.operators.ranking import with_running_total
from tonemill.sources.outputs import Table

_SHARDS_SCHEMA = "partition int, shard int, name string, id_bytes int, n_docs bigint, n_tokens bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 2**26,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, write the shards under ``folder`` and return their manifest.

    A null or empty text is encoded as just ``end_id``. Texts are never split, so a shard is closed after the first
    batch that brings it to ``shard_tokens``. Duplicate rows are all written, rows with the same ``doc_id`` are ordered
    by text hash, and null ids sort last. Empty input gives an empty manifest. Other columns are ignored.

    Args:
        folder: a location accessible to both Spark and PyArrow. Paths without a scheme use Spark's default file system.
    """
    spark = docs.sparkSession
    folder = Folder(spark, folder).qualified()
    rows = select_id_and_text(docs).withColumns(
        {"tie": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "tie", "origin"]
    sorted_rows = rows.repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    write_partition = partial(
        _write_shards,
        folder,
        distribute_encoder(spark, tokenizer_path),
        end_id,
        shard_tokens,
    )
    shards = materialize(
        map_batches(
            sorted_rows.select("doc_id", "text"), write_partition, _SHARDS_SCHEMA
        )
    )
    manifest = with_running_total(shards, ["partition", "shard"], "n_tokens", "base")
    return Table(spark, f"{folder}/manifest").replace(manifest)


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read each document's ``doc_id``, corpus-wide ``start``, ``n_tokens``, ``ids_crc32`` and optionally ``ids``."""
    folder = Folder(spark, folder).qualified()
    manifest = (
        Table(spark, f"{folder}/manifest")
        .read()
        .repartition(get_shuffle_partitions(spark), "name")
    )
    return map_batches(
        manifest,
        partial(_read_shards, folder, with_ids),
        _DOCUMENTS_SCHEMA + ", ids array<int>" * with_ids,
    )


def load_shard_array(location: str, dtype: str) -> np.ndarray:
    """Load a shard file as an array. Local files are memory-mapped, and remote files are read into memory."""
    filesystem, path = task_file_system(
        location if urlparse(location).scheme else f"file:{os.path.abspath(location)}"
    )
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def _write_shards(
    folder: str,
    get_encoder: Callable[[], Encoder],
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    encoder = get_encoder()
    partition_id = TaskContext.get().partitionId()
    id_bytes = 2 if max(encoder.id_count - 1, end_id) < 2**16 else 4
    filesystem, path = task_file_system(f"{folder}/shards")
    filesystem.create_dir(path)
    pending_batches = rebatch_by_bytes(batches)
    for shard_index, first_batch in enumerate(pending_batches):
        name = f"{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex[:12]}"
        doc_ids, lengths, tokens_written = [], [], 0
        with filesystem.open_output_stream(f"{path}/{name}.tokens") as file:
            for batch in chain([first_batch], pending_batches):
                ids, offsets = encoder.encode(batch["text"], end_id)
                file.write(ids.astype(f"<u{id_bytes}").tobytes())
                doc_ids.append(to_numpy(batch["doc_id"].drop_null()))
                lengths.append(np.diff(offsets))
                tokens_written += len(ids)
                if tokens_written >= shard_tokens:
                    break
        offsets = lengths_to_offsets(np.concatenate(lengths))
        for suffix, values in (
            ("offsets", offsets.astype("<u8")),
            ("docs", np.concatenate(doc_ids).astype("<i8")),
        ):
            with filesystem.open_output_stream(f"{path}/{name}.{suffix}") as file:
                file.write(values.tobytes())
        yield [partition_id], [shard_index], [name], [id_bytes], [len(offsets) - 1], [
            tokens_written
        ]


def _read_shards(
    folder: str, with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for shard in iter_rows(batches):
        stem = f"{folder}/shards/{shard['name']}"
        tokens = load_shard_array(f"{stem}.tokens", f"<u{shard['id_bytes']}")
        offsets = load_shard_array(f"{stem}.offsets", "<u8").astype(np.int64)
        if (len(tokens), len(offsets) - 1) != (shard["n_tokens"], shard["n_docs"]):
            raise OSError(
                f"The files of {stem} do not have the sizes that the manifest states."
            )
        non_null_ids = pa.array(load_shard_array(f"{stem}.docs", "<i8"))
        doc_ids = pa.concat_arrays(
            [non_null_ids, pa.nulls(shard["n_docs"] - len(non_null_ids), pa.int64())]
        )
        for doc_slice in runs(offsets[:-1] // BATCH_BYTES):
            doc_offsets = offsets[doc_slice.start : doc_slice.stop + 1]
            ids = tokens[doc_offsets[0] : doc_offsets[-1]]
            relative_offsets = doc_offsets - doc_offsets[0]
            columns = [
                doc_ids[doc_slice],
                shard["base"] + doc_offsets[:-1],
                np.diff(doc_offsets),
                compute_checksums(ids, relative_offsets),
            ]
            yield (
                [
                    *columns,
                    pa.ListArray.from_arrays(relative_offsets, ids.astype(np.int32)),
                ]
                if with_ids
                else columns
            )
