"""Words and word shingles of whole columns of text, as flat NumPy arrays.

The helpers work on one Arrow batch inside a Spark task. Each distinct word of the batch is
handled once; everything per occurrence is array arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def bounded(batches: Iterable[pa.RecordBatch], text: str, size: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most about `size` bytes of text each, or one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        group = np.cumsum(lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
            if end > begin:
                yield batch.slice(begin, end - begin)


class Words(NamedTuple):
    """Text i holds the words distinct[codes[starts[i]:starts[i + 1]]]."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts at ASCII white space; null, empty and blank texts have no words."""
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    lists = pc.ascii_split_whitespace(trimmed)
    blank = pc.equal(trimmed, "").to_numpy(zero_copy_only=False)
    flat = lists.flatten()
    if blank.any():  # a blank text splits into one empty word
        flat = flat.filter(pc.not_equal(flat, ""))
    counts = np.where(blank, 0, pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    encoded = flat.dictionary_encode()
    starts = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    return Words(encoded.dictionary, encoded.indices.to_numpy(zero_copy_only=False), starts)


def hash_words(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return pd.util.hash_array(distinct.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of `size` words as sorted 64-bit hashes.

    Words are compared with A-Z in lower case. A text with fewer words has its whole word
    sequence as its only shingle, a text without words has none. Returns the hashes of all texts
    behind one another and where each text's begin.
    """
    words = split_words(pc.ascii_lower(texts))
    counts = np.diff(words.starts)
    hashes = hash_words(words.distinct)[words.codes]
    total = len(hashes)

    rolled = np.zeros(max(0, total - size + 1), np.uint64)
    for i in range(size):
        rolled = rolled * MULTIPLIER + hashes[i : i + len(rolled)]
    pieces = np.maximum(counts - size + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(pieces)])
    position = np.arange(starts[-1]) - np.repeat(starts[:-1] - words.starts[:-1], pieces)
    short = np.repeat(counts < size, pieces)
    found = np.empty(starts[-1], np.uint64)
    found[~short] = rolled[position[~short]]
    for length in range(1, size):
        at = words.starts[:-1][counts == length]
        whole = np.full(len(at), length, np.uint64)
        for i in range(length):
            whole = whole * MULTIPLIER + hashes[at + i]
        found[starts[:-1][counts == length]] = whole
    found = mix(found)

    for begin, end in zip(starts[:-1], starts[1:], strict=True):
        found[begin:end].sort()
    first = np.ones(len(found), bool)
    first[1:] = found[1:] != found[:-1]
    first[starts[:-1][pieces > 0]] = True
    kept = np.concatenate([[0], np.cumsum(first)])
    return found[first], kept[starts]
