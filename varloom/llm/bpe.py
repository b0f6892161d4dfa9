"""Byte-pair encoding and decoding with forced boundaries.

A merge can only join bytes that stand side by side inside some vocabulary
token. Two neighbouring bytes that never do so are a certain cut: the
fragments on both sides are encoded independently and their ids concatenated.
Fragments are short and recur, so each is merged once per worker.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from varloom.llm.text import slices
from varloom.llm.token_counts import byte_letters

#: A worker forgets its known runs of text and fragments beyond this many of each, to bound its memory.
KNOWN_WORDS = 500_000

#: White space as Unicode defines it.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Control characters that str.split takes for white space and Unicode doesn't.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")

#: Fragments up to this length are merged in a plain list.
SHORT = 200


class WordBpe(dict):
    """Ids of a run of text without white space, by its text; a run is encoded when first asked for.

    Read from a tokenizer file whose texts are composed (NFC) and put in lower
    case, split by a pattern, and whose last token of a word has an end mark.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.end = model["end_of_word_suffix"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: k for k, pair in enumerate(merges)}
        bare = [token.removesuffix(self.end) for token in self.vocabulary]
        self.joined = {token[k:k + 2] for token in bare for k in range(len(token) - 1)}
        self.letters = byte_letters()
        self.fragments: dict[str, tuple[int, ...]] = {}
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split.replace(r"\s", WHITE))
        self.white = regex.compile(f"[{WHITE}]+")
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def __missing__(self, run: str) -> tuple[int, ...]:
        ids: tuple[int, ...] = ()
        for word in self.words.findall(run):
            shown = word if word.isascii() and word.isprintable() else "".join([self.letters[b] for b in word.encode()])
            start = 0
            for k in range(1, len(shown)):
                if shown[k - 1:k + 1] not in self.joined:
                    ids += self.fragment(shown[start:k], "")
                    start = k
            ids += self.fragment(shown[start:], self.end)
        self[run] = ids
        return ids

    def fragment(self, text: str, end: str) -> tuple[int, ...]:
        """Ids of one fragment; end is the mark of a word's last token, or empty."""
        ids = self.fragments.get(text + end)
        if ids is None:
            tokens = list(text)
            tokens[-1] += end
            tokens = self.merge(tokens) if len(tokens) <= SHORT else self.merge_long(tokens)
            ids = self.fragments[text + end] = tuple([self.vocabulary[t] for t in tokens])
        return ids

    def merge(self, tokens: list[str]) -> list[str]:
        """Join the neighbours of lowest rank, the leftmost first, until none can be joined."""
        rank, never = self.ranks.get, len(self.ranks)
        ranks = [rank(pair, never) for pair in zip(tokens, tokens[1:])]
        while ranks and (least := min(ranks)) < never:
            k = ranks.index(least)
            tokens[k] += tokens.pop(k + 1)
            del ranks[k]
            if k:
                ranks[k - 1] = rank((tokens[k - 1], tokens[k]), never)
            if k < len(ranks):
                ranks[k] = rank((tokens[k], tokens[k + 1]), never)
        return tokens

    def merge_long(self, tokens: list[str | None]) -> list[str]:
        """The same for long fragments, with a heap and linked neighbours, in n log n steps."""
        ranks, last = self.ranks, len(tokens)
        heap = [(ranks[pair], k, *pair) for k, pair in enumerate(zip(tokens, tokens[1:])) if pair in ranks]
        heapq.heapify(heap)
        before, after = list(range(-1, last - 1)), list(range(1, last + 1))
        while heap:
            _, k, left, right = heapq.heappop(heap)
            n = after[k]
            if tokens[k] != left or n >= last or tokens[n] != right:
                continue  # one of the two has been joined since
            tokens[k], tokens[n], after[k] = left + right, None, after[n]
            if after[k] < last:
                before[after[k]] = k
            for a, b in ((before[k], k), (k, after[k])):
                if a >= 0 and b < last and (pair := (tokens[a], tokens[b])) in ranks:
                    heapq.heappush(heap, (ranks[pair], a, *pair))
        return [t for t in tokens if t is not None]

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; a special token's own text gives its id."""
        if self.specials and "<" in text:
            return list(chain.from_iterable([self.special[part]] if part in self.special else self.plain(part)
                                            for part in self.specials.split(text)))
        return self.plain(text)

    def plain(self, text: str) -> list[int]:
        text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        return list(chain.from_iterable(map(self.__getitem__, self.white.split(text) if SEPARATORS.search(text) else text.split())))

    def forget(self) -> None:
        """Drop what is known once it is too much."""
        for known in (self, self.fragments):
            if len(known) > KNOWN_WORDS:
                known.clear()


def encode_documents(documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of each whole text under the tokenizer file.

    Returns id_column and ids array<int>, one row per input row; null and
    empty texts have an empty list. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(WordBpe(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in slices(batches, text_column):
            ids = [encoder.encode(text or "") for text in batch[text_column].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch[id_column], pa.array(ids, pa.list_(pa.int32()))], [id_column, "ids"])
            encoder.forget()

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str, id_column: str = "doc_id") -> DataFrame:
    """Adds decoded string to rows of ids: the tokens' texts as the vocabulary writes them, one space between them.

    A null list gives null, an empty one an empty text.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = json.load(file)
    names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    shared = encoded.sparkSession.sparkContext.broadcast([names.get(i, "") for i in range(max(names) + 1)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                ids = part["ids"]
                texts = pa.ListArray.from_arrays(_offsets(ids), tokens.take(ids.flatten()))
                decoded = pc.if_else(ids.is_null(), None, pc.binary_join(texts, " "))
                yield pa.RecordBatch.from_arrays([part[id_column], ids, decoded], [id_column, "ids", "decoded"])

    kind = encoded.schema[id_column].dataType.simpleString()
    return encoded.select(id_column, "ids").mapInArrow(run, f"`{id_column}` {kind}, ids array<int>, decoded string")


def _offsets(lists: pa.ListArray) -> pa.Array:
    """Offsets of lists into their flattened values."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0)
    return pa.concat_arrays([pa.array([0], pa.int32()), pc.cumulative_sum(lengths).cast(pa.int32())])
