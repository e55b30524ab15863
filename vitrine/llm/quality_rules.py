"""Quality rules: plain text counts and the fertility of a public tokeniser.

Junk is cut into unusually many or few tokens, falls back to single bytes or
repeats few tokens.  What is usual differs by language, so the accepted bands
are taken from all distinct texts of each language.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.rows import row_keys, without_rows
from vitrine.llm.words import slices, word_codes
from vitrine.session import stored

WINDOW = 8
SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))
MEASURES = ("chars_per_token", "fallback_share", "token_entropy")
#: Quartile distances from the median that a document may lie off.
BAND = 5.0
#: Least width of a quartile distance, for languages whose documents agree closely.
LEAST_SPREAD = {"chars_per_token": 0.06, "fallback_share": 0.02, "token_entropy": 0.2}
#: Whether a document may lie too low and too high; long texts rightly have a high entropy.
LIMITED = {"chars_per_token": (True, True), "fallback_share": (False, True), "token_entropy": (True, False)}


@lru_cache(maxsize=1)
def tokenizer(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def repeated_window_words(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per text the words inside WINDOW-word windows that occur in it twice or more."""
    counts = np.diff(starts)
    own = np.repeat(np.arange(len(counts)), counts)
    place = np.flatnonzero(starts[own + 1] - np.arange(len(codes)) >= WINDOW)
    if not len(place):
        return np.zeros(len(counts), np.int64)
    window = own[place].astype(np.uint64)
    for k in range(WINDOW):
        window = (window ^ codes[place + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        window ^= window >> np.uint64(32)
    _, which, times = np.unique(window, return_inverse=True, return_counts=True)
    first = place[times[which] > 1]
    edges = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, first + WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
    return np.diff(covered[starts])


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def fertility(ids: list[int], n_chars: int, byte_ids: tuple[int, int]) -> tuple[float, float, float]:
    """Characters per token, share of byte-fallback tokens, token entropy in bits."""
    if not ids:
        return 0.0, 0.0, 0.0
    tokens = np.frombuffer(array("H", ids), np.uint16)
    times = np.bincount(tokens)
    times = times[times > 0]
    share = times / len(tokens)
    entropy = float(-(share * np.log2(share)).sum())
    fallback = float(((tokens >= byte_ids[0]) & (tokens <= byte_ids[1])).mean())
    return n_chars / len(tokens), fallback, entropy


def measures(docs: DataFrame, model: bytes) -> DataFrame:
    """The row keys, doc_id, lang, text counts and tokeniser measures of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokenizer(shared.value)
        byte_ids = tokens.piece_to_id("<0x00>"), tokens.piece_to_id("<0xFF>")
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text").cast(pa.large_string()).fill_null("")
                codes, starts, _ = word_codes(texts)
                raw = texts.cast(pa.large_binary()).to_pylist()
                ids = tokens.encode(texts.to_pylist(), num_threads=1)
                chars = [len(t.translate(None, CONTINUATION)) for t in raw]
                rates = [fertility(i, n, byte_ids) for i, n in zip(ids, chars, strict=True)]
                made = {
                    "n_words": pa.array(np.diff(starts)),
                    "word_chars": pa.array([len(t.translate(None, CONTINUATION + SPACES)) for t in raw], pa.int64()),
                    "n_symbols": pa.array([len(t) - len(t.translate(None, SYMBOLS)) for t in raw], pa.int64()),
                    "n_dup_lines": pa.array([repeated_lines(t) for t in raw], pa.int64()),
                    "n_repeat_words": pa.array(repeated_window_words(codes, starts)),
                } | {m: pa.array(v, pa.float64()) for m, v in zip(MEASURES, zip(*rates, strict=True), strict=True)}
                kept = [c for c in part.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *made.values()], [*kept, *made])

    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    read = docs.select(*row_keys(docs), F.col("doc_id").cast("long"), F.coalesce(lang, F.lit("")).alias("lang"), F.col("text").cast("string"))
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return read.mapInArrow(
        measure, f"_id long, _text_hash long, doc_id long, lang string, {counts}, " + ", ".join(f"{m} double" for m in MEASURES)
    )


def judged(docs: DataFrame, model: bytes) -> DataFrame:
    """The measures of every row with base_failed and kept.

    A text fails the base rule with fewer than 20 words, or with more than 30
    percent of its words in repeated windows.  It is rejected besides when a
    tokeniser measure lies more than BAND quartile distances off the median of
    its language (documents without one are a group of their own).  Quartiles
    are taken over distinct texts, so that no text sets them by its copies.
    Null texts count as empty.  `model` is the content of a sentencepiece model file.
    """
    rows = stored(measures(docs, model), "quality-measures")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    texts = rows.where(~F.col("base_failed")).select("lang", "_text_hash", *MEASURES).distinct()
    usual = texts.groupBy("lang").agg(
        # Rounded, so that exact quartiles hold few distinct values and any run finds the same bands.
        *(F.percentile(F.round(m, 3), [0.25, 0.5, 0.75]).alias(f"{m}_usual") for m in MEASURES)
    )
    # Written, so that Spark knows its size and need not deal the documents out by language.
    usual = stored(usual, "usual-measures")
    inside = F.lit(True)
    for m in MEASURES:
        low, mid, high = (F.col(f"{m}_usual")[k] for k in range(3))
        spread = F.greatest(high - low, F.lit(LEAST_SPREAD[m]))
        for limited, off in zip(LIMITED[m], (mid - F.col(m), F.col(m) - mid), strict=True):
            if limited:
                inside &= F.coalesce(off <= BAND * spread, F.lit(True))
    return rows.join(usual, "lang", "left").withColumn("kept", ~F.col("base_failed") & inside).drop(*(f"{m}_usual" for m in MEASURES))


def good_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """The documents that pass, with their columns as they are."""
    return without_rows(docs, judged(docs, model).where("not kept"))
