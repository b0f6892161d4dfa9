"""Word-piece lengths of texts by a linear longest-match automaton.

Greedy word-piece segmentation takes the longest vocabulary piece at each
place. The automaton gives the number of pieces without building them: each
trie node knows how many pieces are settled when the next byte can't follow
(its popped count) and the node where matching goes on (its failure link), so
each byte is read once.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from varloom.llm.text import slices

#: A worker forgets its counts of known words beyond this many, to bound its memory.
KNOWN_WORDS = 1_000_000


def read_pieces(path: str) -> list[str]:
    """The pieces of a byte-level vocabulary file whose word-initial pieces start with a mark for the space."""
    with open(path, encoding="utf-8") as file:
        return list(json.load(file)["model"]["vocab"])


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    letters = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(rest)}
    return [letters[b] for b in range(256)]


class LongestMatch(dict):
    """Piece count per word; a word is counted when first asked for.

    A word is read as a space and its UTF-8 bytes. One with a byte that no
    piece can cover counts as a single unknown piece.
    """

    def __init__(self, pieces: Iterable[str]):
        super().__init__()
        byte = {c: b for b, c in enumerate(byte_letters())}
        self.next: list[dict[int, int]] = [{}]
        ends = {0: False}
        for piece in pieces:
            if not piece or any(c not in byte for c in piece):
                continue
            node = 0
            for c in piece:
                after = self.next[node].get(byte[c])
                if after is None:
                    after = self.next[node][byte[c]] = len(self.next)
                    self.next.append({})
                node = after
            ends[node] = True
        self.link, self.popped = [-1] * len(self.next), [0] * len(self.next)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for b, node in self.next[parent].items():
                waiting.append(node)
                if ends.get(node):
                    self.link[node], self.popped[node] = 0, 1
                    continue
                popped, at = self.popped[parent], self.link[parent]
                while at >= 0 and b not in self.next[at]:
                    popped, at = popped + self.popped[at], self.link[at]
                if at >= 0:
                    self.link[node], self.popped[node] = self.next[at][b], popped

    def __missing__(self, word: str) -> int:
        count, node = 0, 0
        for b in b" " + word.encode():
            while b not in self.next[node]:
                if self.link[node] < 0:
                    self[word] = 1
                    return 1
                count, node = count + self.popped[node], self.link[node]
            node = self.next[node][b]
        while node > 0:
            if self.link[node] < 0:
                count = 1
                break
            count, node = count + self.popped[node], self.link[node]
        self[word] = count
        return count


def count_tokens(documents: DataFrame, pieces: Iterable[str], id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Words (runs without white space) and greedy word pieces of each whole text.

    Returns id_column, n_words long, n_tokens long, one row per input row;
    null and empty texts have none of either. Other columns are ignored.
    """
    automaton = documents.sparkSession.sparkContext.broadcast(LongestMatch(pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = automaton.value
        for batch in slices(batches, text_column):
            words = [(text or "").split() for text in batch[text_column].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch[id_column], pa.array(map(len, words), pa.int64()),
                 pa.array([sum(map(counts.__getitem__, w)) for w in words], pa.int64())],
                [id_column, "n_words", "n_tokens"])
            if len(counts) > KNOWN_WORDS:
                counts.clear()

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, n_words long, n_tokens long")
