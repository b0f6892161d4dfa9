"""Stored tables that jobs read and append to.

A stored table is read from one or more Parquet locations and appended to at
one of them. In production the two are the same folder. A job run next to a
read-only copy of the tables reads the copy plus its own append folder, so the
copy is never rewritten and nothing is copied.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varloom.sources.tables import (HGVS_SCHEMA, MERGE_SCHEMA, VARIANT_NAMES, VARIANT_PARTITIONS, VARIANT_SCHEMA,
                                    VARIANT_SORT, table_path)


#: Folder of a table that holds its highest id, as the name of an empty file.
HIGHEST_ID = "_highest_id"


def _file(spark: SparkSession, path: str):
    """A path and the file system that holds it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path is a folder, asked of the file system that holds it."""
    hpath, fs = _file(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the file system that holds it."""
    hpath, fs = _file(spark, path)
    return bool(fs.exists(hpath))


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if it isn't there."""
    hpath, fs = _file(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(hpath)] if is_folder(spark, path) else []


def note_once(spark: SparkSession, path: str) -> bool:
    """Make an empty file, with its folders; False if it is there already."""
    hpath, fs = _file(spark, path)
    return bool(fs.createNewFile(hpath))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder on its file system; the target isn't there yet."""
    (hsource, fs), (htarget, _) = _file(spark, source), _file(spark, target)
    if fs.exists(htarget) or not fs.rename(hsource, htarget):
        raise OSError(f"could not move {source} to {target}")


def name_single_files(spark: SparkSession, parts: str, path: str, column: str) -> list[str]:
    """Move the one file of each folder ``<parts>/<column>=<name>`` to ``<path>/<name>``; the names.

    ``parts`` was written partitioned by ``column``, each value by one task. Files
    are renamed where they are, so no data passes through the driver.
    """
    hpath, fs = _file(spark, path)
    fs.mkdirs(hpath)
    there = set(file_names(spark, path))
    names = []
    for folder in file_names(spark, parts):
        if not folder.startswith(f"{column}="):
            continue
        found = [name for name in file_names(spark, f"{parts}/{folder}") if name.startswith("part-")]
        if len(found) != 1:
            raise RuntimeError(f"expected one part file in {folder}, found {len(found)}")
        names.append(unquote(folder[len(column) + 1:]))
        if names[-1] in there:
            raise FileExistsError(f"{path}/{names[-1]} is there already")
        source, target = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(*p)
                          for p in ((f"{parts}/{folder}", found[0]), (path, names[-1])))
        if not fs.rename(source, target):  # as paths, since folder names hold escaped characters
            raise OSError(f"could not move {source} to {target}")
    return names


@dataclass(frozen=True)
class StoredTable:
    """A table read from ``read_paths`` and appended to at ``write_path``.

    ``partition_by`` maps a folder column to the column that it repeats. Where the
    two have one name, the value is only in the folder's name; otherwise it stays in the
    files too, so that an empty text isn't read back as null.
    """

    schema: T.StructType
    write_path: str
    read_paths: tuple[str, ...] = ()
    partition_by: dict[str, str] = field(default_factory=dict)
    columns: tuple[str, ...] = field(default=())
    sort_by: tuple[str, ...] = ()

    def _all_paths(self) -> list[str]:
        paths = list(self.read_paths)
        if self.write_path not in paths:
            paths.append(self.write_path)
        return paths

    def read(self, spark: SparkSession) -> DataFrame:
        """All stored rows, with the fixed schema and column order."""
        names = list(self.columns) or [f.name for f in self.schema.fields]
        parts = [spark.read.schema(self.schema).parquet(p).select(*names)
                 for p in self._all_paths() if path_exists(spark, p)]
        if not parts:
            return spark.createDataFrame([], self.schema).select(*names)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, rows: DataFrame) -> None:
        """Append rows at the write location."""
        names = list(self.columns) or [f.name for f in self.schema.fields]
        out = rows.select(*names)
        if self.partition_by:
            # Range-partitioning on the partition columns and then the sort
            # columns gives each task a contiguous, sorted slice: few files per
            # folder, a large chromosome (or a position holding many rows,
            # when the sort ends in a unique column) spread over many tasks,
            # and tight min/max statistics for position filters.
            out = out.withColumns({new: F.col(old) for new, old in self.partition_by.items() if new != old})
            order = [*self.partition_by, *self.sort_by]
            out = out.repartitionByRange(*order).sortWithinPartitions(*order)
            out.write.mode("append").partitionBy(*self.partition_by).parquet(self.write_path)
        else:
            out.write.mode("append").parquet(self.write_path)

    def highest_id(self, spark: SparkSession) -> int:
        """The highest ``variant_id`` given out so far, 0 for a table without rows.

        Every append notes it beside the rows it writes, so it is a file's name. The id
        column is read only where nothing is noted yet. Folders that are only read
        are taken not to change while appends go elsewhere.
        """
        noted = file_names(spark, f"{self.write_path}/{HIGHEST_ID}")
        if noted:
            return max(map(int, noted))
        return int(self.read(spark).agg(F.max("variant_id")).first()[0] or 0)

    def note_highest_id(self, spark: SparkSession, highest: int) -> bool:
        """Note the highest id beside the rows; False if just this one is noted already."""
        return note_once(spark, f"{self.write_path}/{HIGHEST_ID}/{highest:020d}")

    def take_ids(self, spark: SparkSession, count: int) -> int:
        """Give out the next ``count`` ids; returns the highest id before them.

        They are noted before any row has them, so a run that stops in between leaves a
        gap and no id twice. Of two runs that take the same ids at once one fails.
        """
        highest = self.highest_id(spark)
        if not self.note_highest_id(spark, highest + count) and count:
            raise RuntimeError(f"another run has taken the ids after {highest} of {self.write_path}")
        return highest


def variant_table(read_paths: Sequence[str], write_path: str) -> StoredTable:
    """The variant table at these locations."""
    return StoredTable(VARIANT_SCHEMA, write_path, tuple(read_paths), VARIANT_PARTITIONS, tuple(VARIANT_NAMES), tuple(VARIANT_SORT))


@dataclass(frozen=True)
class LoadTables:
    """The three tables a load appends to."""

    variants: StoredTable
    hgvs: StoredTable
    merges: StoredTable

    @staticmethod
    def at(folder: str) -> "LoadTables":
        """The tables of one folder, read and appended in place."""
        return LoadTables.over([], folder)

    @staticmethod
    def over(read_folders: list[str], write_folder: str) -> "LoadTables":
        """Tables read from ``read_folders`` plus ``write_folder``, appended at ``write_folder``."""
        def paths(name: str) -> tuple[tuple[str, ...], str]:
            return tuple(table_path(f, name) for f in read_folders), table_path(write_folder, name)

        (hgvs, to_hgvs), (merges, to_merges) = paths("hgvs_names"), paths("merge_history")
        return LoadTables(variant_table(*paths("variant_rows")), StoredTable(HGVS_SCHEMA, to_hgvs, hgvs),
                          StoredTable(MERGE_SCHEMA, to_merges, merges))
