"""Greedy longest-match token counts in linear time, without building the pieces.

The vocabulary is a trie.  Where a word leaves it, a failure link leads to the
node of what is left after the pieces matched so far, and the number of those
pieces is stored with the link, so every byte of a word is read once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitrine.llm.words import slices, word_codes

ROOT, NONE = 0, -1


class PieceCounter:
    """Counts the pieces that greedy longest match cuts a word into."""

    def __init__(self, pieces: tuple[bytes, ...]):
        step: dict[int, int] = {}
        ends, parents = [False], [(NONE, 0)]
        for piece in pieces:
            node = ROOT
            for byte in piece:
                node, parent = step.setdefault(node << 8 | byte, len(ends)), node
                if node == len(ends):
                    ends.append(False)
                    parents.append((parent, byte))
            ends[node] = node != ROOT
        depth = [0] * len(ends)
        for node in range(1, len(ends)):
            depth[node] = depth[parents[node][0]] + 1
        fail, popped = [NONE] * len(ends), [0] * len(ends)
        for node in sorted(range(1, len(ends)), key=depth.__getitem__):
            if ends[node]:
                fail[node], popped[node] = ROOT, 1
                continue
            parent, byte = parents[node]
            to, count = fail[parent], popped[parent]
            while to != NONE and to << 8 | byte not in step:
                to, count = fail[to], count + popped[to]
            if to != NONE:
                fail[node], popped[node] = step[to << 8 | byte], count
        self.step, self.fail, self.popped = step, fail, popped

    def count(self, word: bytes) -> int:
        """Number of pieces; a word that pieces cannot cover is one unknown token."""
        step, fail, popped = self.step, self.fail, self.popped
        node, total = ROOT, 0
        for byte in word:
            while (to := step.get(node << 8 | byte)) is None:
                total += popped[node]
                node = fail[node]
                if node == NONE:
                    return 1
            node = to
        while node != ROOT:
            total += popped[node]
            node = fail[node]
            if node == NONE:
                return 1
        return total


@lru_cache(maxsize=1)
def counter(pieces: tuple[bytes, ...]) -> PieceCounter:
    """The counter of a vocabulary, built once per Python worker."""
    return PieceCounter(pieces)


def read_pieces(rank_file: str) -> tuple[bytes, ...]:
    """The pieces of a vocabulary file with a base64 piece and its rank per line."""
    with open(rank_file, "rb") as lines:
        return tuple(base64.b64decode(line.split()[0]) for line in lines if line.strip())


def token_counts(docs: DataFrame, pieces: tuple[bytes, ...]) -> DataFrame:
    """(doc_id, n_words, n_tokens) of every row of (doc_id, text).

    Words end at ASCII white space.  Each is cut with a space before it, as the
    vocabulary marks the start of words.  Null and empty texts have no tokens;
    repeated rows are counted each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_of = counter(shared.value).count
        for batch in batches:
            for part in slices(batch, "text"):
                codes, starts, words = word_codes(part.column("text").cast(pa.large_string()).fill_null(""))
                by_word = np.fromiter((pieces_of(b" " + w) for w in words.cast(pa.large_binary()).to_pylist()), np.int64, len(words))
                total = np.concatenate([[0], np.cumsum(by_word[codes])])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(starts)), pa.array(np.diff(total[starts]))],
                    ["doc_id", "n_words", "n_tokens"],
                )

    read = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return read.mapInArrow(count, "doc_id long, n_words long, n_tokens long")
