"""Words and word n-grams as arrays of hashes.

Text is split into words on ASCII whitespace, and only A-Z are lowercased.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_CODE = np.dtype("<u4")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return the 64-bit hashes of each text's words, in order. Each distinct word is hashed once."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = tokens.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    nonempty_offsets = np.concatenate(([0], np.cumsum(is_nonempty)))
    return np.split(
        hashes[encoded.indices.to_numpy()[is_nonempty]],
        nonempty_offsets[tokens.offsets.to_numpy()[1:-1]],
    )


def concat_word_codes(
    texts: pa.Array, padding: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate `WORD_CODE`-encoded texts with ``padding`` zeros around each. Return (codes, start offsets, lengths)."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) // WORD_CODE.itemsize
    codes = np.frombuffer(
        bytes(padding * WORD_CODE.itemsize).join([b"", *texts.to_pylist(), b""]),
        WORD_CODE,
    )
    return codes, np.cumsum(lengths + padding) - lengths, lengths


def hash_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Return a signed 64-bit hash of each word n-gram, computed along the last axis."""
    num_ngrams = max(words.shape[-1] - n + 1, 0)
    words, hashes = words.astype(np.uint64, copy=False), np.zeros(
        (*words.shape[:-1], num_ngrams), np.uint64
    )
    for offset in range(n):
        hashes += words[..., offset : offset + num_ngrams]
        hashes *= _MULTIPLIER
    return hashes.view(np.int64)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))
