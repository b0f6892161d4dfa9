"""Which release files a job reads, and the chromosome each file names.

Variant releases come as one file per chromosome, ``ds_ch<c>.xml.gz``. The
load takes ``c`` as the text up to the first dot and accepts one or two
characters other than ``Un``; the track build takes the text between prefix
and suffix and also accepts an empty ``c``. Genotype files are
``gt_chr<c>.xml.gz``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VARIANT_PREFIX = "ds_ch"
GENOTYPE_PREFIX = "gt_chr"
RELEASE_SUFFIX = ".xml.gz"


def _base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def load_file_chromosome(file_name: Column) -> Column:
    """Chromosome of a variant file as the load reads it, null if not selected."""
    name = file_name
    c = F.substring_index(F.substr(name, F.lit(len(VARIANT_PREFIX) + 1)), ".", 1)
    selected = (
        name.startswith(VARIANT_PREFIX)
        & name.endswith(RELEASE_SUFFIX)
        & F.length(c).between(1, 2)
        & (F.lower(c) != "un")
    )
    return F.when(selected, c)


def track_file_chromosome(file_name: Column) -> Column:
    """Chromosome of a variant file as the track build reads it, null if not selected."""
    name = file_name
    inner = F.length(name) - len(VARIANT_PREFIX) - len(RELEASE_SUFFIX)
    c = F.substring(name, len(VARIANT_PREFIX) + 1, F.greatest(inner, F.lit(0)))
    selected = (
        name.startswith(VARIANT_PREFIX)
        & name.endswith(RELEASE_SUFFIX)
        & inner.between(0, 2)
        & (F.lower(c) != "un")
    )
    return F.when(selected, c)


def genotype_file_chromosome(file_name: Column) -> Column:
    """Chromosome named by a genotype file ``gt_chr<c>.xml.gz``, null otherwise."""
    name = file_name
    pattern = r"^" + GENOTYPE_PREFIX + r"(.*)\.xml\.gz$"
    return F.when(name.rlike(pattern), F.regexp_extract(name, pattern, 1))


def select_load_records(records: DataFrame) -> DataFrame:
    """Records of the files a load reads, with ``file_chr`` added."""
    return records.withColumn("file_chr", load_file_chromosome(F.col("file_name"))).filter(
        F.col("file_chr").isNotNull()
    )


def select_track_records(records: DataFrame) -> DataFrame:
    """Records of the files the track build reads, with ``file_chr`` added."""
    return records.withColumn("file_chr", track_file_chromosome(F.col("file_name"))).filter(
        F.col("file_chr").isNotNull()
    )


def select_chromosome_files(records: DataFrame) -> DataFrame:
    """One row per selected variant file name with its chromosome."""
    return (
        records.select("file_name").distinct()
        .withColumn("file_chr", load_file_chromosome(F.col("file_name")))
        .filter(F.col("file_chr").isNotNull())
    )


def list_release_files(spark: SparkSession, directory: str, prefix: str = VARIANT_PREFIX) -> DataFrame:
    """Paths of release files in one folder (not recursive), listed by Spark.

    Only the path column is selected, so file contents are never read here.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"{prefix}*{RELEASE_SUFFIX}")
        .option("recursiveFileLookup", "false")
        .load(directory)
        .select(F.col("path"), _base_name(F.col("path")).alias("file_name"))
    )
