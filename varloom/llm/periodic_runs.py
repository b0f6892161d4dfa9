"""Stretches of a text that repeat themselves, found as maximal pairs of its suffixes.

Suffixes that share at least their first words are sorted, and the tree of their
shared beginnings (the intervals of the longest-common-prefix array) is walked
from the leaves up. Each interval keeps the places where its words begin, in
order, with the class of each place: the word to its left. Two places of
different classes that first meet in an interval are a maximal pair: the words
that both begin can be extended neither way. If the places are so close that the
shared words are at least twice their distance, the pair spans exactly one run,
and its distance is the run's period.

Only neighbouring places can be such a pair: a place between them would give the
stretch a shorter period. So each place is compared with two others at most.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from varloom.llm.text import slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: A run has at least so many words.
MIN_WORDS = 24

#: A run holds its period at least so often; neighbouring places suffice from 3 on.
COPIES = 3

RUN = "start: bigint, length: bigint, period: bigint"


def _shared_beginnings(ids: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose first words, least or more, stand elsewhere too, in suffix order; and how many words neighbours share.

    Ranks by the first 1, 2, 4, ... words are refined only where they are tied.
    """
    n = len(ids)
    count = np.bincount(ids)
    rank = (np.cumsum(count) - count)[ids]
    levels, width, tied, kept = [rank], 1, np.flatnonzero(count[ids] > 1), None
    while len(tied):
        if kept is None and 2 * width > least:
            kept = tied
        after = tied + width
        key = rank[tied] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        old, new = (np.r_[True, k[1:] != k[:-1]] for k in (rank[tied], key))
        place = np.arange(len(tied))
        first, group = (np.maximum.accumulate(np.where(x, place, 0)) for x in (old, new))
        refined = rank.copy()
        refined[tied] = rank[tied] + group - first
        rank = refined
        levels.append(rank)
        width *= 2
        tied = tied[~(new & np.r_[new[1:], True])]
    if kept is None:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kept = kept[np.argsort(rank[kept])]
    a, b = kept[:-1].copy(), kept[1:].copy()
    shared = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        same = (np.maximum(a, b) < n) & (levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)])
        for x in (a, b, shared):
            x[same] += 1 << k
    return kept, shared


def find_runs(ids: np.ndarray, min_words: int = MIN_WORDS, copies: int = COPIES) -> list[tuple[int, int, int]]:
    """All runs of a sequence of small non-negative integers: (start, length, period), sorted.

    A run has the smallest period p of its stretch, holds max(min_words, copies * p)
    elements or more, and can't be extended either way.
    """
    if copies < COPIES:
        raise ValueError(f"copies must be {COPIES} or more")
    if len(ids) < min_words:
        return []
    least = max(1, min(max(min_words - p, (copies - 1) * p) for p in range(1, min_words + 1)))
    places, shared = _shared_beginnings(ids, least)
    left = [-1, *ids[:-1].tolist()]
    runs = []

    def join(one: list[int], other: list[int], words: int) -> list[int]:
        """The places of two children of an interval of so many words, in order; keeps the runs between them."""
        few, many = sorted((one, other), key=len)
        for i in few:
            insort(many, i)
        own = set(few) if len(few) > 1 else ()
        for i in few:
            at = bisect_left(many, i)
            for j in many[max(at - 1, 0):at] + many[at + 1:at + 2]:
                period = abs(i - j)
                if period * (copies - 1) <= words and period + words >= min_words and left[i] != left[j] and j not in own:
                    runs.append((min(i, j), period + words, period))
        return many

    open_: list[tuple[int, list[int]]] = []
    for place, words in zip(places.tolist(), [*shared.tolist(), 0]):
        last = [place]
        words = words if words >= least else 0
        while open_ and open_[-1][0] > words:
            size, own = open_.pop()
            last = join(own, last, size)
        if words and open_ and open_[-1][0] == words:
            open_[-1] = words, join(open_[-1][1], last, words)
        elif words:
            open_.append((words, last))
    return sorted(runs)


def collapse_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  min_words: int = MIN_WORDS, copies: int = COPIES) -> DataFrame:
    """The runs of every text, and the text with each run cut to its first period.

    Words are what stands between ASCII white space, numbered from 0. Returns
    id_column, runs array<struct<start, length, period>> by start, then period, and
    collapsed string, the words left with one space between them, one row per input
    row. A word goes if any run has it after its first period. Null, empty and
    blank texts have no runs and an empty collapsed text. Other columns are
    ignored. A text is handled whole, in memory of some 200 bytes a word.
    """
    def one(text: str | None) -> tuple[list[dict], str]:
        words = WORD.findall(text or "")
        number: dict[str, int] = {}
        runs = find_runs(np.array([number.setdefault(w, len(number)) for w in words], np.int64), min_words, copies)
        if runs:
            kept = np.ones(len(words), bool)
            for start, length, period in runs:
                kept[start + period:start + length] = False
            words = [words[i] for i in np.flatnonzero(kept).tolist()]
        return [{"start": s, "length": n, "period": p} for s, n, p in runs], " ".join(words)

    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            found = [one(text) for text in batch[text_column].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch[id_column], pa.array([r for r, _ in found], kind),
                                              pa.array([t for _, t in found], pa.string())], [id_column, "runs", "collapsed"])

    key = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, text_column).mapInArrow(
        run, f"`{id_column}` {key}, runs array<struct<{RUN}>>, collapsed string")
