"""Benchmark passages in documents, found by the q-gram lemma.

A stretch of text within e edits of a benchmark window of m characters shares
at least m - q + 1 - q * e character q-grams with it, all near one diagonal.
Shared q-grams are counted in overlapping diagonal bands; the regions that
reach the bound are kept and verified by an alignment within the band.
Letters and digits alone are compared, in lower case, so layout and
punctuation don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.llm.text import LOWER, mix, slices, text_bytes

#: Characters of a q-gram, of a window, and the edits allowed within it.
GRAM, WINDOW, EDITS = 8, 64, 5

#: Shorter benchmark texts (in letters and digits) are too common to count as a leak.
SHORTEST = 32

#: Benchmark texts are held in memory in blocks of about this many characters.
BLOCK = 16_000_000

#: Bytes that are compared: ASCII letters and digits and all other characters' bytes.
KEPT = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _grams(data: np.ndarray) -> np.ndarray:
    """A number for every run of GRAM (8) bytes."""
    codes = np.zeros(max(len(data) - GRAM + 1, 0), np.uint64)
    for k in range(GRAM):
        codes = (codes << np.uint64(8)) | data[k:k + len(codes)]
    return codes


class Passages:
    """The q-grams of benchmark texts, sorted, with where each stands."""

    def __init__(self, items: list[tuple[object, str | None]]):
        self.ids = [item for item, _ in items]
        self.texts = []
        for _, text in items:
            data = np.frombuffer((text or "").encode(), np.uint8)
            self.texts.append(LOWER[data[KEPT[data]]])
        usable = [(k, t) for k, t in enumerate(self.texts) if len(t) >= SHORTEST]
        codes = [_grams(t) for _, t in usable]
        flat = np.concatenate([np.zeros(0, np.uint64), *codes])
        order = np.argsort(flat, kind="stable")
        self.codes = flat[order]
        self.item = np.concatenate([np.zeros(0, np.int64), *[np.full(len(c), k) for c, (k, _) in zip(codes, usable)]])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(c)) for c in codes]])[order]
        size = np.array([min(len(t), WINDOW) for t in self.texts], np.int64)
        self.least = size - GRAM + 1 - GRAM * (EDITS * size // WINDOW)
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self._slot(self.codes)] = True

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)

    def find(self, column: pa.Array) -> Iterator[tuple[int, int, int, int, int, int]]:
        """For each text and benchmark text that share a passage: row, item number, item start, start, end, edits."""
        data, offsets = text_bytes(column)
        places = np.flatnonzero(KEPT[data])
        kept = LOWER[data[places]]
        codes = _grams(kept)
        at = np.flatnonzero(self.seen[self._slot(codes)])
        low, high = np.searchsorted(self.codes, codes[at]), np.searchsorted(self.codes, codes[at], "right")
        times = high - low
        at, low = np.repeat(at, times), np.repeat(low, times)
        entry = low + np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
        firsts = np.searchsorted(places, offsets)
        row = np.searchsorted(firsts, at, "right") - 1
        inside = at + GRAM <= firsts[row + 1]
        entry, row = entry[inside], row[inside]
        at = at[inside] - firsts[row]
        item, place = self.item[entry], self.place[entry]
        band = (at - place) // EDITS
        # a true match keeps within EDITS diagonals, so within one of the bands (b, b + 1)
        order = np.lexsort((band, item, row))
        item, row, band = item[order], row[order], band[order]
        run = np.flatnonzero((np.diff(item, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0) | (np.diff(band, prepend=1 << 60) != 0))
        count = np.diff(run, append=len(order))
        pair = (item[run][1:] == item[run][:-1]) & (row[run][1:] == row[run][:-1]) & (band[run][1:] == band[run][:-1] + 1)
        both = count + np.append(np.where(pair, count[1:], 0), np.zeros(min(len(run), 1), int))
        dense = np.zeros(len(order), bool)
        enough = both >= self.least[item[run]]
        enough[1:] |= enough[:-1] & pair
        for a, n in zip(run[enough].tolist(), count[enough].tolist()):
            dense[a:a + n] = True
        at, place, item, row, band = at[order][dense], place[order][dense], item[dense], row[dense], band[dense]
        group = np.flatnonzero((np.diff(item, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
        for a, b in zip(group.tolist(), [*group[1:].tolist(), len(at)]):
            if (found := self._verify(kept[firsts[row[a]]:firsts[row[a] + 1]], self.texts[item[a]], at[a:b], place[a:b],
                                      band[a:b])) is not None:
                p, s, e, edits = found
                first, zero = firsts[row[a]], offsets[row[a]]
                yield int(row[a]), int(item[a]), p, int(places[first + s] - zero), int(places[first + e - 1] - zero) + 1, edits

    @staticmethod
    def _verify(text: np.ndarray, item: np.ndarray, at: np.ndarray, place: np.ndarray,
                band: np.ndarray) -> tuple[int, int, int, int] | None:
        """The first window of the item that stands in the text within the edit budget."""
        size = min(WINDOW, len(item))
        budget = EDITS * size // WINDOW
        least = size - GRAM + 1 - GRAM * budget
        letters = text.tobytes()
        for b in np.unique(np.concatenate([band - 1, band])).tolist():
            hits = np.flatnonzero((band == b) | (band == b + 1))
            if len(hits) < least:
                continue
            hits = hits[np.argsort(place[hits], kind="stable")]
            where = place[hits]
            dense = np.flatnonzero(where[least - 1:] - where[:len(where) - least + 1] <= size - GRAM)
            tried: set[int] = set()
            for k in dense.tolist():
                low, high = max(0, int(where[k + least - 1]) + GRAM - size), min(int(where[k]), len(item) - size)
                for start in range(high, low - 1, -1):
                    if start in tried:
                        continue
                    tried.add(start)
                    begin = start + b * EDITS
                    if (found := align(item[start:start + size].tobytes(), letters, begin, 2 * EDITS, budget)) is not None:
                        return start, *found
        return None


def align(window: bytes, text: bytes, begin: int, width: int, budget: int) -> tuple[int, int, int] | None:
    """The stretch of text nearest to the window, if within budget edits, as (start, end, edits).

    It may start and end anywhere on the diagonals from begin - budget to begin + width + budget.
    """
    first, lanes, far = begin - budget, width + 2 * budget + 1, len(window) + 1
    # each lane is a diagonal; after k characters of the window it has read the text up to first + lane + k
    cells = [(0 if 0 <= first + lane <= len(text) else far, first + lane) for lane in range(lanes)]
    for k, letter in enumerate(window):
        before = (far, 0)
        row = []
        for lane in range(lanes):
            at = first + lane + k
            cost, start = cells[lane]
            best = (cost + (text[at] != letter), start) if 0 <= at < len(text) else (far, 0)
            if lane + 1 < lanes and cells[lane + 1][0] + 1 < best[0]:
                best = (cells[lane + 1][0] + 1, cells[lane + 1][1])  # the letter is missing in the text
            if before[0] + 1 < best[0]:
                best = (before[0] + 1, before[1])  # the text has a letter more
            row.append(best)
            before = best
        cells = row
        if min(cells)[0] > budget:
            return None
    edits, lane, start = min((cost, lane, start) for lane, (cost, start) in enumerate(cells))
    return start, min(first + lane + len(window), len(text)), edits


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Documents that hold a passage of a benchmark text, edited by up to about a twelfth.

    Returns one row per document row and benchmark row that share a window of
    WINDOW letters and digits (the whole benchmark text, if it is shorter):
    id_column, item_column, item_start long (in the item's letters and digits),
    start_byte and end_byte long (of the first such stretch in the document's
    UTF-8 text) and edits int. Documents without one, null and empty texts, and
    benchmark texts of under SHORTEST letters and digits give no rows. Other
    columns are ignored. Benchmark texts are read in blocks of bounded size,
    each against all documents.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text")).where("text is not null")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK
    kinds = [documents.schema[id_column].dataType.simpleString(), benchmark.schema[item_column].dataType.simpleString()]
    schema = (f"`{id_column}` {kinds[0]}, `{item_column}` {kinds[1]}, item_start long, start_byte long, end_byte long, edits int")
    result = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(Passages([(r["item"], r["text"]) for r in part]))
        item_type = items.limit(0).toArrow().schema.field("item").type

        def run(batches: Iterator[pa.RecordBatch], shared=shared, item_type=item_type) -> Iterator[pa.RecordBatch]:
            passages = shared.value
            for batch in slices(batches, text_column):
                found = list(passages.find(batch[text_column]))
                rows = pa.array([f[0] for f in found], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch[id_column].take(rows), pa.array([passages.ids[f[1]] for f in found], item_type),
                     *[pa.array([f[k] for f in found], pa.int64()) for k in (2, 3, 4)], pa.array([f[5] for f in found], pa.int32())],
                    [id_column, item_column, "item_start", "start_byte", "end_byte", "edits"])

        found = documents.select(id_column, text_column).mapInArrow(run, schema)
        result = found if result is None else result.unionByName(found)
    return result
