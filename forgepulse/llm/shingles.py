"""Hashed word shingle sets for a batch of texts.

Texts are ASCII-lowercased and split on ASCII whitespace. A shingle is a sequence of ``width``
consecutive words, represented by a 64-bit hash. A shorter text yields a single shingle containing
all its words, and a null or blank text yields none.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the count per text."""
    hashes, text_indices = _hash_shingles(*_hash_words(texts), width)
    for text_hashes in np.split(hashes, np.flatnonzero(np.diff(text_indices)) + 1):
        text_hashes.sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_indices[1:] != text_indices[:-1])
    return hashes[is_first], np.bincount(text_indices[is_first], minlength=len(texts))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every word. Each distinct word is hashed only once."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        hashes[encoded.indices.to_numpy()[is_nonempty]],
        pc.list_parent_indices(word_lists).to_numpy()[is_nonempty],
    )


def _hash_shingles(
    word_hashes: np.ndarray, text_indices: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    # Zero-pad between texts so that a text with fewer than `width` words still yields one shingle.
    positions = np.arange(len(word_hashes)) + text_indices * (width - 1)
    num_windows = positions.max(initial=0) + 1
    padded = np.zeros(num_windows + width, np.uint64)
    padded[positions] = word_hashes
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + num_windows]
        hashes ^= hashes >> np.uint64(29)
        hashes *= _MULTIPLIER

    word_counts = np.bincount(text_indices)
    last_start = np.cumsum(word_counts) - np.minimum(word_counts, width)
    is_valid_start = np.arange(len(word_hashes)) <= last_start[text_indices]
    return hashes[positions[is_valid_start]], text_indices[is_valid_start]
