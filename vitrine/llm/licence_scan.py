"""Licence wording in documents, found with a suffix automaton of licence words.

The automaton holds every run of words of every licence.  Streaming a text
through it gives, at each word, the longest run ending there that some licence
has; long runs in licence order are chained into the covered part of a licence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitrine.llm.licence_texts import LICENCES, PHRASES
from vitrine.llm.words import LOWER_AZ, mapped_bytes, slices, word_codes

#: Letters in lower case; all ASCII characters but letters and digits separate words.
WORDS = bytes(b if chr(b).isalnum() or c > 127 else 32 for c, b in enumerate(LOWER_AZ))
LEAST_RUN = 6
LEAST_COVER = 0.5


class SuffixAutomaton:
    """All runs of the word sequences, each state with one end position per sequence that has it."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]
        for which, sequence in enumerate(sequences):
            last = 0
            for at, word in enumerate(sequence):
                last = self._extend(last, word)
                self.ends[last].setdefault(which, at)
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            for which, at in self.ends[state].items():
                self.ends[self.link[state]].setdefault(which, at)

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, source: int, word: int) -> int:
        """The state reached by the word from `source`, made to hold only runs that extend it by one."""
        reached = self.next[source][word]
        if self.length[reached] == self.length[source] + 1:
            return reached
        copy = self._state(self.length[source] + 1, dict(self.next[reached]), self.link[reached])
        self.link[reached] = copy
        while source != -1 and self.next[source].get(word) == reached:
            self.next[source][word] = copy
            source = self.link[source]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            self.link[new] = self._split(last, word)
        return new

    def long_runs(self, words: list[int], least: int) -> Iterator[tuple[int, int, dict[int, int]]]:
        """(end, length, end position per sequence) of each run of at least `least` words that cannot go on."""
        state = size = 0
        for at, word in enumerate([*words, -1]):
            if size >= least and word not in self.next[state]:
                yield at - 1, size, self.ends[state]
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1


@lru_cache(maxsize=1)
def templates() -> tuple[dict[str, int], SuffixAutomaton, list[str], list[int]]:
    """(number of each licence word, automaton, labels, lengths)."""
    number: dict[str, int] = {}
    split = {label: text.encode().translate(WORDS).decode().split() for label, text in LICENCES.items()}
    coded = [[number.setdefault(w, len(number)) for w in words] for words in split.values()]
    for phrase in PHRASES:
        for word in phrase.split():
            number.setdefault(word, len(number))
    return number, SuffixAutomaton(coded), [label.split()[0] for label in split], [len(c) for c in coded]


def best_chain(runs: list[tuple[int, int, int]], length: int) -> list[tuple[int, int]]:
    """(first, last) text words of the runs that together cover most of one licence, in its order.

    Runs are (last text word, words, last licence word), in text order.  For each
    place in the licence the best chain that ends there is kept, so any run can
    follow any earlier one, however far apart; of chains that cover the same the
    one with fewer words in between is taken.
    """
    cover = np.full(length + 1, -np.inf)
    last = np.zeros(length + 1)
    cover[0] = 0
    step = np.full(length + 1, -1)
    made: list[tuple[int, int, int]] = []
    for end, size, place in runs:
        before = np.arange(place + 2)
        gap = np.where(before > 0, end - size - last[: place + 2], 0.0)
        added = np.minimum(np.minimum(size, place + 1 - before), np.where(before > 0, size + gap, size))
        total = cover[: place + 2] + added - 1e-7 * np.maximum(gap, 0)
        total[added <= 0] = -np.inf
        from_place = int(total.argmax())
        if total[from_place] > cover[place + 1]:
            made.append((end - int(added[from_place]) + 1, end, int(step[from_place])))
            cover[place + 1], last[place + 1], step[place + 1] = total[from_place], end, len(made) - 1
    at = int(step[cover.argmax()])
    chain = []
    while at >= 0:
        first, end, at = made[at]
        chain.append((first, end))
    return chain


def chains(runs: list[tuple[int, int, dict[int, int]]], lengths: list[int]) -> list[tuple[int, set[int]]]:
    """(licence, text words it covers) for the best chain of each licence that has any run."""
    by_licence: dict[int, list[tuple[int, int, int]]] = {}
    for end, size, places in runs:
        for which, place in places.items():
            by_licence.setdefault(which, []).append((end, size, place))
    return [
        (which, {word for first, end in best_chain(own, lengths[which]) for word in range(first, end + 1)})
        for which, own in by_licence.items()
    ]


def covered(runs: list[tuple[int, int, dict[int, int]]], lengths: list[int]) -> dict[int, float]:
    """Largest part of each licence that a chain of runs covers.

    Related licences share most of their wording, so text words count only for
    the licence that covers most there, the shorter one if several cover the same.
    """
    best: dict[int, float] = {}
    taken: set[int] = set()
    for which, words in sorted(chains(runs, lengths), key=lambda c: (-len(c[1]), lengths[c[0]])):
        share = len(words - taken) / lengths[which]
        best[which] = max(best.get(which, 0.0), share)
        if share >= LEAST_COVER:
            taken |= words
    return best


def licence_labels(docs: DataFrame) -> DataFrame:
    """Licence findings of every row of (doc_id, text).

    n_base, first_word and last_word count and locate the PHRASES (starts,
    words numbered from 0, null without any), base_labels names them; labels
    adds licences of which at least half is covered, of related ones over the
    same words only that which covers most.  score is the largest part
    covered, 1 for a phrase.  Words are runs of ASCII letters and digits and of
    all other non-ASCII characters; ASCII capitals count as lower case.  A null
    text counts as empty; repeated rows are reported each.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, automaton, names, lengths = templates()
        phrases = [([number[w] for w in phrase.split()], label) for phrase, label in PHRASES.items()]
        for batch in batches:
            for part in slices(batch, "text"):
                codes, starts, words = word_codes(mapped_bytes(part.column("text"), WORDS))
                known = np.fromiter((number.get(w, -1) for w in words.to_pylist()), np.int64, len(words))
                stream = np.concatenate([known[codes], np.full(8, -1)])
                own = np.repeat(np.arange(part.num_rows), np.diff(starts))
                base: dict[int, list[tuple[int, str]]] = {}
                for phrase, label in phrases:
                    hit = np.ones(len(codes), bool)
                    for k, word in enumerate(phrase):
                        hit &= stream[k : k + len(codes)] == word
                    for at in np.flatnonzero(hit):
                        if at + len(phrase) <= starts[own[at] + 1]:
                            base.setdefault(int(own[at]), []).append((int(at - starts[own[at]]), label))
                found = _covers(stream[: len(codes)], own, automaton, lengths)
                rows = []
                for k, doc_id in enumerate(part.column("doc_id").to_pylist()):
                    places, cover = base.get(k, []), found.get(k, {})
                    labels = {label for _, label in places}
                    more = labels | {names[w] for w, share in cover.items() if share >= LEAST_COVER}
                    at = [a for a, _ in places]
                    score = 1.0 if places else min(1.0, max(cover.values(), default=0.0))
                    rows.append((doc_id, int(starts[k + 1] - starts[k]), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(labels)), ",".join(sorted(more)), score))
                kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
                )

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )


def _covers(stream: np.ndarray, own: np.ndarray, automaton: SuffixAutomaton, lengths: list[int]) -> dict[int, dict[int, float]]:
    """Covered parts per text; only stretches of licence words long enough to matter go through the automaton."""
    cut = np.flatnonzero((stream < 0) | np.concatenate([[True], own[1:] != own[:-1]])) if len(stream) else np.zeros(0, np.int64)
    ends = np.append(cut[1:], len(stream))
    runs: dict[int, list] = {}
    for a, b in zip(cut[ends - cut >= LEAST_RUN], ends[ends - cut >= LEAST_RUN], strict=True):
        first = int(a) + (stream[a] < 0)
        for end, size, places in automaton.long_runs(stream[first:b].tolist(), LEAST_RUN):
            runs.setdefault(int(own[a]), []).append((first + end, size, places))
    return {text: covered(found, lengths) for text, found in runs.items()}
