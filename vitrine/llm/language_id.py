"""Language of texts by unigram pieces, summed over all segmentations.

A language is a probability for every piece of a public byte-level vocabulary.
The probability of a word is the sum over all ways to cut it into pieces, found
by a forward pass over its bytes; that of a text is the product over its words.
Every byte is a piece, so every word has a probability.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.words import mapped_bytes, slices, word_codes
from vitrine.session import stored

UNKNOWN = "und"
#: Bytes of a word that are cut as a whole; the rest of a longer word is cut by itself.
WORD_BYTES = 32
#: Share of its probability that a language spreads evenly over all pieces.
EVEN_SHARE = 1e-3
FACTOR = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 22
BLOCK_WORDS = 1 << 14
#: Lower case for A to Z, a space for all other ASCII characters that are no letters.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def read_vocabulary(path: str) -> list[bytes]:
    """The pieces of a rank file that can stand in a word: lower-case letters, after a space or not."""
    with open(path, "rb") as file:
        pieces = {base64.b64decode(line.split()[0]) for line in file if line.strip()}
    single = {bytes([c]) for c in range(256)}
    words = {p for p in pieces if len(p) <= WORD_BYTES + 1 and p.removeprefix(b" ").translate(LETTERS) == p.removeprefix(b" ") and b" " not in p[1:]}
    return sorted(single | words)


def hashed(pieces: np.ndarray) -> np.ndarray:
    """Hash of each row of bytes, the same as `Pieces.found` builds up byte by byte."""
    total = np.zeros(len(pieces), np.uint64)
    for column in pieces.T:
        total = total * FACTOR + column.astype(np.uint64) + np.uint64(1)
    return total


class Pieces:
    """A vocabulary that finds its pieces in many words of one length at once."""

    def __init__(self, vocabulary: list[bytes]):
        self.longest = max(map(len, vocabulary))
        keys = np.zeros(len(vocabulary), np.uint64)
        for places, block in by_length(vocabulary):
            keys[places] = hashed(block)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[keys >> np.uint64(64 - FILTER_BITS)] = True

    def found(self, words: np.ndarray) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
        """(start, end) to the rows of `words` that have a piece there, and which."""
        out = {}
        codes = words.astype(np.uint64) + np.uint64(1)
        width = words.shape[1]
        total = np.zeros_like(codes)
        for size in range(1, min(width, self.longest) + 1):
            total = total[:, : width - size + 1] * FACTOR + codes[:, size - 1 :]
            for start in range(width - size + 1):
                column = total[:, start]
                rows = np.flatnonzero(self.maybe[column >> np.uint64(64 - FILTER_BITS)])
                place = np.minimum(np.searchsorted(self.keys, column[rows]), len(self.keys) - 1)
                same = self.keys[place] == column[rows]
                if same.any():
                    out[start, start + size] = rows[same], self.order[place[same]]
        return out


def by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places in the list, matrix of bytes) for blocks of words of one length."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        for at in range(0, len(group), BLOCK_WORDS):
            places = group[at : at + BLOCK_WORDS]
            joined = b"".join([words[k] for k in places])
            if joined:
                yield places, np.frombuffer(joined, np.uint8).reshape(len(places), -1)


def forward(found: dict, rows: int, width: int, chances: np.ndarray) -> np.ndarray:
    """Per end position, word and language the probability of all segmentations up to there."""
    reached = np.zeros((width + 1, rows, chances.shape[1]))
    reached[0] = 1
    for (start, end), (at, piece) in sorted(found.items(), key=lambda item: item[0][1]):
        reached[end, at] += reached[start, at] * chances[piece]
    return reached


def word_chances(words: list[bytes], pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language."""
    out = np.zeros((len(words), chances.shape[1]))
    for places, block in by_length(words):
        out[places] = np.log(forward(pieces.found(block), *block.shape, chances)[-1])
    return out


def expected_pieces(words: list[bytes], counts: np.ndarray, pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """How often each piece is expected in the words, which occur `counts` times in each language."""
    out = np.zeros_like(chances)
    for places, block in by_length(words):
        rows, width = block.shape
        found = pieces.found(block)
        before = forward(found, rows, width, chances)
        after = np.zeros_like(before)
        after[width] = counts[places] / before[width]
        for (start, end), (at, piece) in sorted(found.items(), key=lambda item: -item[0][0]):
            share = after[end, at] * chances[piece]
            for lang, seen in enumerate((before[start, at] * share).T):
                out[:, lang] += np.bincount(piece, seen, len(out))
            after[start, at] += share
    return out


def cut_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """(code of each part, start of each text's parts with the end added, distinct parts).

    A part is a word after a space, or the next bytes of a word longer than WORD_BYTES.
    """
    codes, starts, words = word_codes(mapped_bytes(texts, LETTERS))
    distinct = words.cast(pa.large_binary()).to_pylist()
    parts = [b" " + w[:WORD_BYTES] for w in distinct]
    long = [k for k, w in enumerate(distinct) if len(w) > WORD_BYTES]
    if not long:
        return codes, starts, parts
    own = [[k] for k in range(len(distinct))]
    for k in long:
        for at in range(WORD_BYTES, len(distinct[k]), WORD_BYTES):
            own[k].append(len(parts))
            parts.append(distinct[k][at : at + WORD_BYTES])
    sizes = np.fromiter(map(len, own), np.int64, len(own))[codes]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    first = np.concatenate([[0], np.cumsum([len(o) for o in own])])[:-1]
    flat = np.fromiter((p for o in own for p in o), np.int64)
    within = np.arange(ends[-1]) - np.repeat(ends[:-1], sizes)
    return flat[np.repeat(first[codes], sizes) + within], ends[starts], parts


def text_chances(texts: pa.Array, pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """Log probability of each text in each language; 0 for a text without words."""
    codes, starts, parts = cut_words(texts)
    logs = word_chances(parts, pieces, chances)
    sums = np.zeros((len(texts), chances.shape[1]))
    filled = np.flatnonzero(np.diff(starts))
    if len(filled):
        sums[filled] = np.add.reduceat(logs[codes], starts[filled])
    return sums


def learned_pieces(
    spark: SparkSession, labelled: DataFrame, vocabulary: list[bytes], per_language: int = 1000, rounds: int = 2
) -> tuple[list[str], np.ndarray]:
    """(languages, probability of each piece in each language) from `labelled` (text, lang).

    Learns by expectation maximisation from up to `per_language` different texts
    of each language, those with the smallest hashes.  Rows without text or
    language are left out.  The driver holds one number per piece and language.
    """
    rows = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
    by_hash = Window.partitionBy("lang").orderBy("hash")
    hashes = rows.select("lang", F.xxhash64("text").alias("hash")).distinct()
    chosen = hashes.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= per_language)
    # Stored first, so that Spark knows how few they are and leaves the texts where they lie.
    chosen = stored(chosen.select("lang", "hash"), "chosen-texts")
    sample = rows.withColumn("hash", F.xxhash64("text")).join(chosen, ["lang", "hash"], "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                codes, starts, parts = cut_words(part.column("text"))
                coded = part.column("lang").dictionary_encode()
                spoken = np.repeat(coded.indices.to_numpy(), np.diff(starts))
                both, n = np.unique(spoken.astype(np.int64) * max(1, len(parts)) + codes, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        coded.dictionary.take(pa.array(both // max(1, len(parts)))),
                        pa.array([parts[k] for k in both % max(1, len(parts))], pa.binary()),
                        pa.array(n, pa.int64()),
                    ],
                    ["lang", "word", "n"],
                )

    distinct = sample.dropDuplicates(["lang", "hash"]).select("text", "lang")
    counted = distinct.mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counted = stored(counted, "language-words")
    languages = [row.lang for row in counted.select("lang").distinct().orderBy("lang").collect()]
    chances = np.full((len(vocabulary), len(languages)), 1 / len(vocabulary))
    if not languages:
        return languages, chances

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("lang", pa.string()), ("word", pa.binary()), ("n", pa.int64())]))
        words = rows["word"].to_pylist()
        counts = np.zeros((len(words), len(languages)))
        spoken = [languages.index(lang) for lang in rows["lang"].to_pylist()]
        counts[np.arange(len(words)), spoken] = rows["n"].to_numpy()
        total = expected_pieces(words, counts, Pieces(vocabulary), chances)
        piece, lang = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(piece, pa.int64()), pa.array(lang, pa.int64()), pa.array(total[piece, lang])], ["piece", "lang", "n"]
        )

    for _ in range(rounds):
        sums = counted.mapInArrow(expect, "piece long, lang long, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n"))
        found = sums.toPandas()
        expected = np.zeros_like(chances)
        expected[found["piece"], found["lang"]] = found["n"]
        chances = (1 - EVEN_SHARE) * expected / expected.sum(axis=0) + EVEN_SHARE / len(vocabulary)
    return languages, chances


def text_languages(docs: DataFrame, vocabulary: list[bytes], languages: list[str], chances: np.ndarray) -> DataFrame:
    """The rows of `docs` (doc_id, text) with lang_pred and score, the share of the best language (0 to 1).

    A text that is null or has no letter gets `und` and 0, as does every text
    where no language was learned; languages equally likely go to the first by
    name.  Other columns are dropped, repeated rows stay.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(vocabulary)
        for batch in batches:
            for part in slices(batch, "text"):
                logs = text_chances(part.column("text"), pieces, chances)
                best = logs.argmax(axis=1)
                share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([languages[k] for k in best]), pa.array(share), part.column("spoken")],
                    ["doc_id", "lang_pred", "score", "spoken"],
                )

    text = F.col("text").cast("string")
    spoken = F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("spoken")
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"), spoken)
    if not languages:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, spoken boolean")
    return found.select(
        "doc_id",
        F.when(F.col("spoken"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("spoken"), F.col("score")).otherwise(0.0).alias("score"),
    )
