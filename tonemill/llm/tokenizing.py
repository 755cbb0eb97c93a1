"""Tokenization with a ``tokenizers`` file, caching the token ids of each distinct word.

A byte-level BPE never merges across the space or newline before a word, or between a letter and the punctuation after
it. A text's ids are therefore the concatenated ids of its words and punctuation. These repeat heavily, and a cache
lookup is many times cheaper than re-encoding. Other tokenizer types fall back to encoding whole texts.
"""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tonemill.arrays import to_numpy
from tonemill.llm.tasks import get_binary_buffers, lengths_to_offsets

_REMEMBERED_BYTES = 32 * 1024 * 1024
_WORDS_PER_CALL = 64
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_LATIN_LEAD_BYTE = 0xC3
_IS_LETTER = np.array([chr(code).isalpha() for code in range(256)])


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def distribute_encoder(spark: SparkSession, path: str) -> Callable[[], "Encoder"]:
    """Broadcast a tokenizer file and return an encoder getter for tasks. The file only has to exist on the driver."""
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    return lambda: _get_encoder(definition.value)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> "Encoder":
    return Encoder(definition)


def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> list[int]:
    """Return the CRC-32 of each segment of ``ids``, serialized as little-endian uint32."""
    ids_uint32 = ids.astype("<u4", copy=False)
    boundaries = offsets.tolist()
    return [
        crc32(ids_uint32[start:end]) for start, end in zip(boundaries, boundaries[1:])
    ]


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, definition: str):
        # Spark already runs a task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        settings = json.loads(definition)
        self.id_count = max(vocabulary.values()) + 1
        self._by_words = _splits_on_word_boundaries(settings)

        self._token_bytes = np.zeros(self.id_count, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[_UNICODE_SPACE_LEAD_BYTES] = False
        self._marks = set(b".,")
        for added_token in settings["added_tokens"]:
            content = added_token["content"].encode()
            self._token_bytes[added_token["id"]], self._opens_word[content[0]] = (
                len(content),
                False,
            )
            self._marks -= set(content)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``end_id`` after each text, and the text offsets. Null counts as empty."""
        texts = texts.fill_null("").cast(pa.large_string())
        ids, offsets = (
            self._word_by_word(texts)
            if self._by_words
            else self._whole(texts.to_pylist())
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        id_lists = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        return to_numpy(id_lists.values), to_numpy(id_lists.offsets)

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_offsets = get_binary_buffers(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_offsets] = True
        # Trailing whitespace in one text must not be treated as preceding the first word of the next.
        spaces, line_breaks = (
            pos[~is_boundary[pos + 1]]
            for pos in (self._before_words(content, sep) for sep in " \n")
        )
        for split_points in (spaces, line_breaks, line_breaks + 1):
            is_boundary[split_points] = True
        for mark in self._marks:
            is_boundary[_find_marks_after_letters(content, mark)] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(content)
        )
        dict_encoded = words.dictionary_encode()
        id_lists = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            to_numpy(id_lists.values),
            to_numpy(id_lists.offsets)[word_offsets.searchsorted(text_offsets)],
        )

    def _before_words(self, content: np.ndarray, separator: str) -> np.ndarray:
        """Return the positions where ``separator`` directly precedes a byte that is guaranteed not to be whitespace."""
        positions = np.flatnonzero(content[:-1] == ord(separator))
        return positions[self._opens_word[content[1:][positions]]]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since the words seen first tend to be the most frequent.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        cache_indices = to_numpy(pc.index_in(words, self._words).fill_null(-1)).copy()
        is_new = cache_indices < 0
        if is_new.any():
            new_words = words.filter(is_new)
            cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words]),
                pa.concat_arrays([self._ids, self._encode_words(new_words)]),
            )
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks, then split the ids per word using each token's byte length."""
        content, word_offsets = get_binary_buffers(words)
        is_chunk_start = ~np.isin(
            word_offsets, self._before_words(content, " "), kind="table"
        )
        is_chunk_start[:-1] |= np.diff(word_offsets) == 1
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunk_offsets = word_offsets[is_chunk_start].tolist()
        raw_bytes = content.tobytes()
        ids, _ = self._whole(
            [
                raw_bytes[start:end].decode()
                for start, end in zip(chunk_offsets, chunk_offsets[1:])
            ]
        )
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(self._token_bytes[ids]).searchsorted(word_offsets), ids
        )


def _find_marks_after_letters(content: np.ndarray, mark: int) -> np.ndarray:
    """Return the positions where the punctuation byte ``mark`` follows an ASCII or Latin-1 letter."""
    positions = np.flatnonzero(content[2:] == mark) + 2
    prev_bytes = content[positions - 1]
    is_latin = content[positions - 2] == _LATIN_LEAD_BYTE
    return positions[
        _IS_LETTER[np.where(is_latin, prev_bytes + 64, prev_bytes)]
        & (is_latin | (prev_bytes < 128))
    ]


def _splits_on_word_boundaries(settings: dict) -> bool:
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and "merges" in model
        and not any(
            map(
                model.get,
                [
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ],
            )
        )
        and not any(
            added_token["lstrip"]
            or added_token["rstrip"]
            or added_token["content"].split() != [added_token["content"]]
            for added_token in settings["added_tokens"]
        )
    )
