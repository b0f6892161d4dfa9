"""Token ids of a collection in compressed files that can be read from any place.

Documents are put in order of their ids and written in shards, one for each range
of ids. A shard's rows are blocks of whole documents, about BLOCK_TOKENS tokens
each. A block is compressed by a grammar (Re-Pair): the frequent pairs of
neighbouring ids are replaced by new ids, again and again, until no pair is
frequent. Each new id's pair and the number of tokens it stands for are kept with
the block. So a reader finds the id that covers a token by sums alone and expands
no more than it needs.

The files are Parquet, written by Spark: a lost executor's shard is written anew.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from varloom.llm.text import slices
from varloom.llm.token_counts import byte_letters

#: A block ends with the document that brings it to so many tokens.
BLOCK_TOKENS = 1 << 20

#: A pair is replaced if it stands in a block so often.
LEAST_PAIRS = 8

#: Replacing ends with the first round that would shorten the block by no more than this share.
LEAST_GAIN = 0.025

#: How a byte-level tokenizer splits a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces of text whose ids a worker remembers before it forgets them all.
KNOWN_PIECES = 600_000

#: Ids from here on stand for pairs: the first pair of a block, the second, and so on.
PAIR = 1 << 31

#: Columns of a compressed block: each pair's ids and token count, and the ids left.
PARTS = ("firsts", "seconds", "spans", "symbols")

# Pieces of text by ASCII white space. White space outside ASCII may end a piece
# elsewhere, so texts with any are encoded whole.
_PIECE = re.compile(r" ?[^ \t-\r]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+")
_OTHER_SPACE = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f-\u206f\u3000\ufeff]")


class ByteBpe(dict):
    """Ids of texts by a tokenizer file, as little-endian unsigned 32-bit integers.

    A byte-level tokenizer without normalization never joins a word to the white
    space after it. So texts are cut there, and each distinct piece is encoded once
    and remembered. Where the ids of the vocabulary follow its merges, they serve as
    ranks for an encoder that is faster on short pieces and gives the same ids. Texts
    that hold a special token, and all texts of other tokenizers, are encoded whole.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        before, ids = spec["pre_tokenizer"] or {}, spec["model"]["vocab"]
        self.marks = [token["content"] for token in spec["added_tokens"]]
        merges = ("".join(m) if isinstance(m, list) else m.replace(" ", "") for m in spec["model"].get("merges", []))
        self.pieces = None
        if (not spec["normalizer"] and before.get("type") == "ByteLevel" and before.get("use_regex", True)
                and not before["add_prefix_space"] and all(ids[merged] == 256 + k for k, merged in enumerate(merges))):
            byte = {letter: b for b, letter in enumerate(byte_letters())}
            self.pieces = tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, special_tokens={}, mergeable_ranks={
                bytes(byte[letter] for letter in token): k for token, k in ids.items() if token not in self.marks})

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = array("I", self.pieces.encode_ordinary(piece)).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        if not self.pieces or _OTHER_SPACE.search(text) or any(mark in text for mark in self.marks):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) > KNOWN_PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, _PIECE.findall(text)))


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: the first and second id of each pair, how many tokens each pair stands for, and the ids left.

    A round replaces the pairs that are more frequent than the pairs they overlap.
    Frequencies are first counted by a hash, to choose; what is replaced is counted exactly.
    """
    ids = ids.astype(np.uint32)
    firsts, seconds, spans = (np.zeros(0, np.uint32) for _ in range(3))
    while len(ids) > 1:
        slot = (ids[:-1] * np.uint32(0x9E3779B1) + ids[1:] * np.uint32(0x85EBCA77)) >> np.uint32(14)
        often = np.bincount(slot, minlength=1 << 18).astype(np.int32)[slot]
        taken = often >= LEAST_PAIRS
        taken[:-1] &= often[:-1] >= often[1:]
        taken[1:] &= often[1:] >= often[:-1]
        at = np.flatnonzero(taken)
        # Of neighbours that are equally frequent, every other one is taken.
        place, begins = np.arange(len(at)), np.r_[True, np.diff(at) != 1][:len(at)]
        at = at[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]
        pairs = ids[at].astype(np.uint64) << np.uint64(32) | ids[at + 1]
        order = np.argsort(pairs)
        pairs = pairs[order]
        found = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]][:len(pairs)])
        count = np.diff(found, append=len(pairs))
        frequent = count >= LEAST_PAIRS
        at, which = at[order[np.repeat(frequent, count)]], np.repeat(np.arange(frequent.sum()), count[frequent])
        if len(at) <= len(ids) * LEAST_GAIN:
            break
        pairs = pairs[found[frequent]]
        one, two = (pairs >> np.uint64(32)).astype(np.uint32), pairs.astype(np.uint32)
        ids[at] = PAIR + len(firsts) + which
        spans = np.concatenate([spans, _span(one, spans) + _span(two, spans)])
        firsts, seconds = np.concatenate([firsts, one]), np.concatenate([seconds, two])
        left = np.ones(len(ids), bool)
        left[at + 1] = False
        ids = ids[left]
    return firsts, seconds, spans, ids


def _span(ids: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """How many tokens each id stands for."""
    out = np.ones(len(ids), np.uint32)
    pair = ids >= PAIR
    out[pair] = spans[ids[pair] - PAIR]
    return out


def _unfold(ids: np.ndarray, firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
    """The tokens that ids stand for, end to end."""
    while (pair := ids >= PAIR).any():
        at = np.arange(len(ids)) + np.cumsum(pair) - pair
        rules, longer = ids[pair] - PAIR, np.empty(len(ids) + int(pair.sum()), np.uint32)
        longer[at] = ids
        longer[at[pair]], longer[at[pair] + 1] = firsts[rules], seconds[rules]
        ids = longer
    return ids


def expand(firsts: np.ndarray, seconds: np.ndarray, spans: np.ndarray, ids: np.ndarray, start: int = 0,
           count: int | None = None) -> np.ndarray:
    """Tokens of a compressed block from start on, count of them or all; only ids that cover them are expanded."""
    ends = np.cumsum(_span(ids, spans), dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    stop = total if count is None else min(start + count, total)
    if start >= stop:
        return np.zeros(0, np.uint32)
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    before = int(ends[low - 1]) if low else 0
    ids = ids[low:high]
    rules = _unfold(np.arange(PAIR, PAIR + len(firsts), dtype=np.uint32), firsts, seconds)
    lengths, pair = _span(ids, spans).astype(np.int64), ids >= PAIR
    begins = np.arange(len(ids)) + len(rules)
    begins[pair] = (np.cumsum(spans, dtype=np.int64) - spans)[ids[pair] - PAIR]
    within = np.repeat(begins - (np.cumsum(lengths) - lengths), lengths)
    ids = np.concatenate([rules, ids])[within + np.arange(len(within))]
    return ids[start - before:stop - before]


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id",
                 text_column: str = "text") -> None:
    """Encode every whole text, add end_id and write the ids to path in ascending order of id_column.

    Null and empty texts have only the end id. Rows with equal ids are all kept, in an
    order that their texts fix; a null id comes first. A table without rows gives no
    blocks. A text's ids are held in memory whole, in some 100 bytes a token.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(ByteBpe(tokenizer))
    kind = documents.schema[id_column].dataType
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first, held = TaskContext.get().partitionId(), 0, []

        def block() -> pa.RecordBatch:
            lengths = [len(ids) // 4 for _, ids in held]
            parts = compress(np.frombuffer(b"".join(ids for _, ids in held), "<u4"))
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "first": [first], "n_tokens": [sum(lengths)],
                "ids": pa.array([pa.array([key for key, _ in held], to_arrow_type(kind))], pa.list_(to_arrow_type(kind))),
                "lengths": [lengths],
                **{name: [part.astype("<u4").tobytes()] for name, part in zip(PARTS, parts)}})

        size = 0
        for batch in slices(batches, text_column):
            for key, text in zip(batch[id_column].to_pylist(), batch[text_column].to_pylist()):
                ids = encoder.value.encode(text or "") + end
                held.append((key, ids))
                size += len(ids) // 4
                if size >= BLOCK_TOKENS:
                    yield block()
                    first, size, held = first + size, 0, []
        if held:
            yield block()

    order = [F.col(id_column), F.xxhash64(text_column), F.col(text_column)]
    ordered = documents.select(id_column, text_column).repartitionByRange(*order[:2]).sortWithinPartitions(*order)
    ordered.mapInArrow(run, "shard int, first bigint, n_tokens bigint, ids array<" + kind.simpleString() + ">, "
                            "lengths array<bigint>, " + ", ".join(f"{name} binary" for name in PARTS)).write.parquet(path)


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    """Blocks with the place of their first token among all tokens, counted from 0.

    The places come from the shards' totals, one row for each shard.
    """
    blocks = spark.read.parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    starts = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    return blocks.join(F.broadcast(starts), "shard").withColumn("start", F.col("before") + F.col("first"))


def _parts(batch: pa.RecordBatch, row: int) -> list[np.ndarray]:
    return [np.frombuffer(batch[name][row].as_buffer(), "<u4") for name in PARTS]


def read_tokens(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """Every written document: id_column, start long (tokens of all documents before it) and tokens binary.

    tokens holds the ids as little-endian unsigned 32-bit integers, the end id last.
    """
    blocks = _blocks(spark, path).select("start", "ids", "lengths", *PARTS)
    kind = blocks.schema["ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                data = expand(*_parts(batch, row)).astype("<u4").view(np.uint8)
                ends = np.cumsum(np.r_[0, batch["lengths"][row].values.to_numpy()])
                tokens = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1,
                                                          [None, pa.py_buffer((ends * 4).astype(np.int64)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([batch["ids"][row].values, pa.array(ends[:-1] + batch["start"][row].as_py()),
                                                  tokens.cast(pa.binary())], [id_column, "start", "tokens"])

    return blocks.mapInArrow(run, f"`{id_column}` {kind}, start bigint, tokens binary")


def read_span(spark: SparkSession, path: str, start: int, count: int) -> DataFrame:
    """count tokens of the whole collection from place start on: a row for each block, start long and tokens array<bigint>.

    Other blocks are passed over, and of these blocks no other tokens are expanded.
    """
    wanted = _blocks(spark, path).where((F.col("start") < start + count) & (F.col("start") + F.col("n_tokens") > start))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                own = batch["start"][row].as_py()
                low = max(start - own, 0)
                tokens = expand(*_parts(batch, row), low, start + count - own - low)
                yield pa.RecordBatch.from_pydict({"start": [own + low], "tokens": pa.array([tokens], pa.list_(pa.int64()))})

    return wanted.select("start", *PARTS).mapInArrow(run, "start bigint, tokens array<bigint>")
