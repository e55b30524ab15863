"""Words grouped with their misspellings through sorted rotations.

Every word is written with an end mark and rotated to each of its positions.
Turning an edited character to the end leaves the rest of the word as a prefix:
two words that differ in one replaced character share that prefix, and where
one word lacks a character that another has, the whole rotation of the shorter
word is the prefix of the longer one.  So the neighbours of a word stand next
to it in the sorted rotations.  A run of equal prefixes holds one word per
letter of the alphabet at most, and each member only needs its two most
frequent words, so no pairs are formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.words import LOWER_AZ, mapped_bytes, slices, word_codes
from vitrine.session import stored

END = "$"
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[97:123] = True
#: First byte of the UTF-8 form of every letter from À to ÿ.
_LATIN = 0xC3


def latin_words(texts: pa.Array) -> pa.Array:
    """The texts, A to Z in lower case, with a space for every byte outside A-Z, a-z and U+00C0 to U+00FF."""
    texts = mapped_bytes(texts, LOWER_AZ)
    body = np.frombuffer(texts.buffers()[2], np.uint8).copy()
    keep = _ASCII_LETTER[body] | (body == _LATIN)
    keep[1:] |= body[:-1] == _LATIN
    body[~keep] = 32
    return pa.Array.from_buffers(texts.type, len(texts), [None, texts.buffers()[1], pa.py_buffer(body)])


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each run of Latin letters stands in the texts, A to Z in lower case; null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                codes, _, words = word_codes(latin_words(part.column("text")))
                counts = np.bincount(codes, minlength=len(words))
                yield pa.RecordBatch.from_arrays([words.cast(pa.string()), pa.array(counts, pa.int64())], ["word", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """Per word of `words` (word, n; distinct) that has any: n_near and its most frequent near word.

    Near words differ by one inserted, deleted or replaced character.  `best` is
    a struct of `rank` (the near word's n, negative) and `word`; equal counts go to
    the smallest word.
    """
    marked, cut = F.concat("word", F.lit(END)), F.col("cut")
    rotated = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("cut")).select(
        "word", "n", "cut", F.concat(F.substr(marked, cut + 1), F.substr(marked, F.lit(1), cut)).alias("rotation")
    )
    # In a run of equal characters each deletion gives the same word; the first one stands for all.
    first_of_run = (cut == 1) | (F.substr("word", cut, F.lit(1)) != F.substr("word", cut - 1, F.lit(1)))
    whole = F.struct(F.col("rotation").alias("prefix"), F.lit(True).alias("whole"), F.lit(False).alias("shortens"))
    edited = F.struct(
        F.substr("rotation", F.lit(1), F.length("word")).alias("prefix"), F.lit(False).alias("whole"), first_of_run.alias("shortens")
    )
    entries = rotated.select("word", "n", F.explode(F.when(cut == 0, F.array(whole)).otherwise(F.array(whole, edited))).alias("e"))
    entries = entries.select("word", F.negative("n").alias("rank"), "e.*")

    run = Window.partitionBy("prefix")
    ordered = run.orderBy("rank", "word")
    to_end = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    member = F.struct("rank", "word")
    scanned = entries.select(
        "word",
        "whole",
        "shortens",
        F.row_number().over(ordered).alias("place"),
        F.first(member).over(to_end).alias("first"),
        F.nth_value(member, 2).over(to_end).alias("second"),
        F.count_if(~F.col("whole")).over(to_end).alias("edited"),
        F.count_if("shortens").over(to_end).alias("longer"),
        F.count_if("whole").over(to_end).alias("shorter"),
    ).where(F.col("second").isNotNull())
    near = F.when(F.col("whole"), F.col("longer")).otherwise(
        F.col("edited") - 1 + F.when(F.col("shortens"), F.col("shorter")).otherwise(0)
    )
    other = F.when(F.col("place") == 1, F.col("second")).otherwise(F.col("first"))
    return scanned.groupBy("word").agg(F.sum(near).alias("n_near"), F.min(other).alias("best"))


def with_roots(forms: DataFrame) -> DataFrame:
    """`forms` (word, form) with `root`, the last word reached by going from form to form.

    Forms must not lead in a circle.  Each round doubles the steps taken, so the
    rounds grow with the logarithm of the longest way.
    """
    ways = stored(forms.select("word", "form", F.col("form").alias("root")), "word-forms")
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = stored(
            ways.join(further, "root", "left").select("word", "form", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "word-roots",
        )
        if not ways.where("moved").limit(1).count():
            return ways.drop("moved")


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every frequent word of the texts.

    Words are runs of Latin letters (up to U+00FF) of at least `least_length`
    characters that occur `least_count` times or more.  A word's form is its most
    frequent near word if that is at least `ratio` (2 or more) times as frequent,
    else null; root follows the forms to their end and is the word itself without
    one.  Repeated rows count as often as they occur; an empty table gives no
    words; other columns are ignored.
    """
    counted = word_counts(docs).where((F.length("word") >= least_length) & (F.col("n") >= least_count))
    words = stored(counted, "frequent-words")
    near = words.join(near_words(words), "word", "left")
    best_n = F.negative("best.rank")
    is_form = best_n >= ratio * F.col("n")
    found = stored(
        near.select(
            "word",
            F.when(is_form, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, best_n).alias("form_n"),
        ),
        "near-words",
    )
    roots = with_roots(found.where(F.col("form").isNotNull())).select("word", "root")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
