"""Words and word shingles of Arrow text batches, as flat numpy arrays.

A batch is handled in slices of bounded size; inside a slice every word is a
code into the slice's dictionary, so work per distinct word is done once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

LOWER_AZ = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SLICE_BYTES = 1 << 20


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with at most `most` bytes in `column`; a longer value is a part of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def mapped_bytes(texts: pa.Array, table: bytes) -> pa.Array:
    """The texts with every UTF-8 byte replaced by the table; null counts as empty.

    The table may only change ASCII bytes, so lengths and offsets stay.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    body = data.to_pybytes()[ends[0] : ends[-1]].translate(table) if data else b""
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(body)])


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(code of each word, start of each text's words with the end added, distinct words).

    Words are separated by the ASCII white space characters 9 to 13 and 32.
    """
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)
    ends = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False), dtype=np.int64)])
    offsets = lists.offsets.to_numpy().astype(np.int64)
    coded = flat.filter(filled).dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), ends[offsets - offsets[0]], coded.dictionary


def shingle_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit hash of every n-word shingle, start of each text's shingles with the end added).

    ASCII capitals count as lower case.  A text of fewer words has one shingle,
    its whole word sequence; a text without words has none.
    """
    codes, starts, words = word_codes(mapped_bytes(texts, LOWER_AZ))
    if not len(codes):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    by_word = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words.to_pylist()), np.uint64, len(words))
    counts = np.diff(starts)
    own = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(codes))
    left = starts[own + 1] - place
    first = (left >= n) | (place == starts[own])
    place, left = place[first], left[first]
    total = np.zeros(len(place), np.uint64)
    hashed = np.concatenate([by_word[codes], np.zeros(n, np.uint64)])
    for k in range(n):
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(left > k, hashed[place + k], np.uint64(k + 1))
        total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    total ^= total >> np.uint64(32)
    shingles = np.where(counts < n, np.minimum(counts, 1), counts - n + 1)
    return total, np.concatenate([[0], np.cumsum(shingles)])
