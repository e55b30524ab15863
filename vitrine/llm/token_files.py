"""Token ids in training order, written as binary shards.

A keyed permutation gives every document's token sequence a global slot, so the
order is random, the same for every run with the key, and known without a
sort of the corpus.  A shard holds a fixed range of slots as records of fixed
length: reading goes straight through it and can resume at any record.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import slices

SLOTS_PER_SHARD = 8192
RECORD_TOKENS = 1024
END_ID = 2
ROUNDS = 4


def permuted(index: np.ndarray, size: int, key: int, backwards: bool = False) -> np.ndarray:
    """Each index from 0 to size - 1 sent to its slot in the same range, or slots back to indexes.

    A Feistel network permutes the next even power of two; values outside the
    range go through it again until they fall inside.
    """
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(1, 2**63, ROUNDS, dtype=np.uint64)
    out = np.array(index, np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys[::-1] if backwards else keys:
            if backwards:
                left, right = right, left
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left = left ^ ((mixed >> np.uint64(32)) & mask)
            if not backwards:
                left, right = right, left
        out[walking] = left << half | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


@lru_cache(maxsize=1)
def tokenizer(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def write_token_files(docs: DataFrame, model: bytes, folder: str, key: int = 1) -> DataFrame:
    """Write the shards and return (doc_id, slot, shard, start, n_tokens, path) of every row.

    `folder` is a new folder that all executors share; `docs` (doc_id, text) has
    to give the same rows in the same order when read again, as stored tables do.
    start is the document's first token in its shard.  Each document ends with
    END_ID, null and empty texts consist of it alone, and the last record of a
    shard is filled up with it.  Ids are 16-bit numbers in the machine's
    byte order.  A task
    that is run again writes the same file and puts it in place in one step.
    `model` is the content of a sentencepiece model file.
    """
    read = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text", "monotonically_increasing_id() at")
    parts = read.groupBy(F.shiftright("at", 33).alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect()
    ends = np.cumsum([0, *(r.n for r in parts)])
    first = {r.part: int(e) for r, e in zip(parts, ends[:-1], strict=True)}
    size = int(ends[-1])
    shards = max(1, -(-size // SLOTS_PER_SHARD))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    end = array("H", [END_ID]).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokenizer(shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                at = part.column("at").to_numpy()
                index = np.array([first[p] for p in (at >> 33).tolist()], np.int64) + (at & (2**33 - 1))
                slot = permuted(index, size, key)
                ids = tokens.encode(part.column("text").fill_null("").to_pylist(), num_threads=1)
                packed = [array("H", i).tobytes() + end for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(slot), pa.array((slot // SLOTS_PER_SHARD).astype(np.int32)), pa.array(packed, pa.binary())],
                    ["doc_id", "slot", "shard", "ids"],
                )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out, shard, name, start = None, None, "", 0

        def close() -> None:
            out.write(np.full(-start % RECORD_TOKENS, END_ID, np.uint16).tobytes())
            out.close()
            store.move(f"{base}/{name}", f"{base}/{shard:08d}.bin")

        for batch in batches:
            rows = []
            for doc_id, slot, own, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != shard:
                    if out:
                        close()
                    shard, start, name = own, 0, f".{own:08d}-{np.random.default_rng().integers(2**62)}"
                    out = store.open_output_stream(f"{base}/{name}")
                out.write(ids)
                rows.append((doc_id, slot, own, start, len(ids) // 2, f"{folder}/{own:08d}.bin"))
                start += len(ids) // 2
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                    ["doc_id", "slot", "shard", "start", "n_tokens", "path"],
                )
        if out:
            close()

    encoded = read.mapInArrow(encode, "doc_id long, slot long, shard int, ids binary")
    ordered = encoded.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "slot")
    return ordered.mapInArrow(write, "doc_id long, slot long, shard int, start long, n_tokens long, path string")


def read_records(path: str, record: int = 0) -> np.ndarray:
    """The records of a shard from the given one on, as rows of RECORD_TOKENS ids."""
    store, file = fs.FileSystem.from_uri(path)
    with store.open_input_file(file) as source:
        source.seek(record * RECORD_TOKENS * 2)
        return np.frombuffer(source.read(), np.uint16).reshape(-1, RECORD_TOKENS)
