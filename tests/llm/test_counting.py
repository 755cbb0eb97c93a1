from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tonemill.llm import counting
from tonemill.llm.words import mix_hashes


@pytest.mark.parametrize("buckets", [1, 7, 300])
def test_each_block_receives_global_key_counts_for_any_bucket_count(spark, buckets):
    rng = np.random.default_rng(0)
    blocks = [
        mix_hashes(rng.zipf(1.5, size).astype(np.uint64)) for size in (0, 1, 400, 900)
    ]
    totals = Counter(np.concatenate(blocks).tolist())
    block_counts = [np.unique(keys, return_counts=True) for keys in blocks]
    batches = [
        counting.parcels(n, *key_counts, buckets, np.uint64)
        for n, key_counts in enumerate(block_counts)
    ]
    requests = pa.concat_tables(
        pa.table(list(batch), ["block", "bucket", "keys", "counts"])
        for batch in batches
    )
    requests_df = spark.createDataFrame(requests.combine_chunks())
    responses = counting.total_counts(
        requests_df, buckets, np.uint64, np.uint8
    ).toArrow()
    for block_id, keys in enumerate(blocks):
        actual = counting.received(
            responses.filter(pc.equal(responses["block"], block_id)), np.uint8
        )
        assert actual.tolist() == [
            min(totals[key], 255) for key in sorted(set(keys.tolist()))
        ]


def test_unpack_arrays_handles_sliced_and_empty_chunks():
    values = pa.array(
        [np.arange(size, dtype=np.uint32).tobytes() for size in (3, 2, 0, 1)]
    )
    column = pa.chunked_array([values[1:], values[:0], values[:1]])
    assert counting.unpack_arrays(column, np.uint32).tolist() == [0, 1, 0, 0, 1, 2]
