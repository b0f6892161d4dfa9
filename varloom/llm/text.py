"""Shared helpers: whole texts as byte arrays, word boundaries and hashes of words.

A batch of texts is one byte array with the offsets of each text, taken from
Arrow's own buffers, so that numpy works on all texts of a batch at once.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.session import new_work_dir

#: Texts are handled in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 2_000_000

#: Large shuffles are made in this many parts, one after the other.
PARTS = 4

#: The six white-space characters of ASCII: space and \t to \r.
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True

#: Lower case for A-Z only; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to the shared folder and read back, so that later steps don't depend on how they were made.

    Spark deletes shuffle files once the driver's garbage collector finds their
    owners gone. A driver with memory to spare collects rarely, so it is asked
    to before each step: otherwise the files of all earlier ones would stay.
    """
    return staged_parts([df], name)


def staged_parts(parts: Iterable[DataFrame], name: str, path: str | None = None) -> DataFrame:
    """The rows of all parts, staged one after the other, so that only one part's shuffle files lie on disk at a time.

    They go to path if the caller named a fresh folder, to remove it once the rows are used up.
    """
    paths = []
    for df in parts:
        spark, schema = df.sparkSession, df.schema
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        path = path or new_work_dir(spark, name)
        paths.append(f"{path}/{len(paths)}")
        df.write.parquet(paths[-1])
    return spark.read.schema(schema).parquet(*paths)


def part_of(column: str, part: int, parts: int = PARTS) -> Column:
    """Whether a row belongs to that one of some parts of about equal size, by the value of a column."""
    return F.pmod(F.xxhash64(column), F.lit(parts)) == part


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that near ones end far apart (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def byte_values(separators: np.ndarray, lower: bool = True) -> np.ndarray:
    """A fixed 64-bit value for each byte: zero for separators, one value for both cases of A-Z if lower."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    return np.where(separators, np.uint64(0), values[LOWER] if lower else values)


def powers(n: int) -> np.ndarray:
    """The first n powers of an odd 64-bit base."""
    p = np.full(max(n, 1), _BASE, np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and each text's offset (one more than texts); null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    first, last = int(offsets[0]), int(offsets[-1])
    return (np.frombuffer(data, np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)), offsets - first


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about SLICE_BYTES of text, to bound the memory of array work."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(size) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(size)] if len(size) else []
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def word_starts(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where each word (a run without separators) begins, and each text's first word (one more than texts)."""
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word from its bytes' values (see byte_values)."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    return mix(np.add.reduceat(values[data[starts[0]:]] * powers(int(place.max()) + 1)[place], starts - starts[0]))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of size words; with fewer words, one of the whole sequence; without words, none."""
    if not len(words):
        return words
    run = min(size, len(words))
    total = np.full(len(words) - run + 1, run, np.uint64)
    for k in range(run):
        total = total * _BASE + words[k:len(words) - run + 1 + k]
    return mix(total)


def map_rows(df: DataFrame, columns: list[str], schema: str,
             function: Callable[[pa.RecordBatch], dict[str, object]]) -> DataFrame:
    """Apply function to slices of whole rows; it returns one value per row and column of schema, whose names lead it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict(function(batch))

    return df.select(*columns).mapInArrow(run, schema)
