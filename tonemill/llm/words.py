"""Tokenization of text batches into flat arrays, and 64-bit hashing of words and n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tonemill.arrays import to_numpy

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order. Words are delimited by ASCII whitespace.

    Attributes:
        vocabulary: the distinct words.
        codes: the index into ``vocabulary`` of each occurrence.
        owners: the text index of each occurrence.
        counts: the word count of each text, which is 0 for a null text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        return cls.of_lists(pc.ascii_split_whitespace(texts.fill_null("")))

    @classmethod
    def of_lists(cls, token_lists: pa.ListArray) -> "Words":
        """Build from pre-tokenized texts, dropping empty strings."""
        encoded = token_lists.flatten().dictionary_encode()
        codes = to_numpy(encoded.indices)
        is_nonempty = (to_numpy(pc.binary_length(encoded.dictionary)) > 0)[codes]
        text_indices = np.repeat(
            np.arange(len(token_lists)), to_numpy(token_lists.value_lengths())
        )[is_nonempty]
        return cls(
            encoded.dictionary,
            codes[is_nonempty],
            text_indices,
            np.bincount(text_indices, minlength=len(token_lists)),
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each word occurrence."""
        vocabulary_bytes = to_numpy(self.vocabulary.cast(pa.large_binary()))
        return np.fromiter(
            map(xxh3_64_intdigest, vocabulary_bytes), np.uint64, len(vocabulary_bytes)
        )[self.codes]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each ``width``-word shingle's hash and text index. A shorter, non-empty text yields one shingle."""
        shingles = hashes = self.hashes()
        remaining_words = np.cumsum(self.counts)[self.owners] - np.arange(len(hashes))
        for offset in range(1, width):
            shingles = np.where(
                remaining_words > offset,
                extend_ngram_hashes(shingles, np.roll(hashes, -offset)),
                shingles,
            )
        is_complete = remaining_words >= np.minimum(self.counts, width)[self.owners]
        return shingles[is_complete], self.owners[is_complete]


def mix_hashes(keys: np.ndarray, seed: int = 0) -> np.ndarray:
    """Mix 64-bit keys bijectively, using the SplitMix64 constants (Steele, Lea and Flood, 2014)."""
    keys = keys + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    keys ^= keys >> 30
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> 27
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> 31
    return keys


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Return the n-gram hashes after appending one word to each n-gram."""
    return mix_hashes(ngram_hashes) + word_hashes
