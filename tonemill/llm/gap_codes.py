"""Delta (gap) encoding of sorted integer lists using fixed-width codes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonemill.arrays import to_numpy
from tonemill.llm import counting, tasks


def encode_gaps(values: np.ndarray, offsets: np.ndarray, width: int) -> pa.Array:
    """Delta-encode each sorted, non-negative list delimited by ``offsets`` as a binary row of ``width``-byte codes.

    The maximum code is a continuation marker that adds to the next gap, so gaps of any size can be encoded.
    """
    gaps = np.diff(values, prepend=0)
    list_starts = offsets[:-1][np.diff(offsets) > 0]
    max_code = 256**width - 1
    gaps[list_starts] = values[list_starts]
    code_offsets = tasks.lengths_to_offsets(gaps // max_code + 1)
    codes = np.full(code_offsets[-1], max_code, "<u8")
    codes[code_offsets[1:] - 1] = gaps % max_code
    return counting.pack_arrays(
        codes.view(np.uint8).reshape(-1, 8)[:, :width].flatten(),
        code_offsets[offsets] * width,
    )


def decode_gaps(rows: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode rows produced by :func:`encode_gaps` into the original values and list offsets."""
    codes = counting.unpack_arrays(rows, np.uint8).reshape(
        -1, width
    ) @ 256 ** np.arange(width)
    offsets = tasks.lengths_to_offsets(to_numpy(pc.binary_length(rows)) // width)
    prefix_sums = tasks.lengths_to_offsets(codes)
    is_value = codes < 256**width - 1
    return (prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)))[
        is_value
    ], tasks.lengths_to_offsets(is_value)[offsets]
