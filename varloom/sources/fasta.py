"""Genome sequences from FASTA text, placed by position.

A FASTA file is a ``>name`` header followed by sequence lines, for each
chromosome. Lines carry no offsets, and a large file is read in many splits,
so each line's place is found in two steps: a running sum of line lengths
within each split, and a small table with one row per split whose prefix sums
carry the chromosome and offset from one split into the next. No group grows
beyond one input split, and nothing passes through the driver. A compressed
file is a single split, so a large genome is best stored uncompressed or as
one file per chromosome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varloom.session import checkpoint_root
from varloom.sources.genome import TILE_WIDTH, tiles_from_pieces

SPLIT = ["_file", "_block"]


def read_fasta(spark: SparkSession, paths, map_key: int) -> DataFrame:
    """``(map_key, chromosome, offset, bases)``: every sequence line with its first base's 0-based offset.

    The chromosome is the header text after ``>`` up to the first space.
    Lines before any header are dropped. A trailing carriage return is not a
    base.
    """
    checkpoint_root(spark)
    # Staged so the ordinals taken at the scan stay fixed for every later step.
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"), F.regexp_replace("value", "\r$", "").alias("_line"),
    ).checkpoint(eager=True)
    is_header = F.col("_line").startswith(">")
    lines = lines.select(
        *SPLIT, "_row", "_line", is_header.alias("_is_header"),
        F.when(is_header, F.regexp_extract("_line", r"^>(\S*)", 1)).alias("_name"),
        F.when(is_header, F.lit(0)).otherwise(F.length("_line")).alias("_len"),
    )
    in_split = Window.partitionBy(*SPLIT).orderBy("_row")
    lines = lines.withColumn("_seg", F.sum(F.col("_is_header").cast("int")).over(
        in_split.rowsBetween(Window.unboundedPreceding, 0)))
    in_seg = Window.partitionBy(*SPLIT, "_seg").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumns({
        "_seg_name": F.first("_name", ignorenulls=True).over(
            Window.partitionBy(*SPLIT, "_seg").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)),
        "_seg_offset": F.coalesce(F.sum("_len").over(in_seg), F.lit(0)),
    })

    # One row per split: its last header and the bases after it, or its total length.
    segments = lines.groupBy(*SPLIT, "_seg").agg(F.sum("_len").alias("_seg_len"),
                                                 F.first("_seg_name", ignorenulls=True).alias("_seg_name"))
    splits = segments.groupBy(*SPLIT).agg(
        F.max("_seg").alias("_headers"),
        F.max_by("_seg_len", "_seg").alias("_tail"),
        F.max_by("_seg_name", "_seg").alias("_last_name"),
    )
    # A split's group is the number of header splits up to and including it;
    # the bases a group has seen so far, taken at the split before, are the
    # offset at which a split starts.
    by_file = Window.partitionBy("_file").orderBy("_block")
    has_header = (F.col("_headers") > 0).cast("int")
    splits = splits.withColumn("_grp", F.sum(has_header).over(by_file.rowsBetween(Window.unboundedPreceding, 0)))
    splits = splits.withColumn("_cum", F.sum("_tail").over(
        Window.partitionBy("_file", "_grp").orderBy("_block").rowsBetween(Window.unboundedPreceding, 0)))
    splits = splits.withColumns({
        "_in_offset": F.coalesce(F.lag("_cum", 1).over(by_file), F.lit(0)),
        "_in_name": F.last(F.when(F.col("_headers") > 0, F.col("_last_name")), ignorenulls=True).over(
            by_file.rowsBetween(Window.unboundedPreceding, -1)),
    }).select(*SPLIT, "_in_offset", "_in_name")

    placed = lines.filter(~F.col("_is_header")).join(splits, SPLIT)
    carried = F.col("_seg") == 0
    return placed.select(
        F.lit(map_key).cast("int").alias("map_key"),
        F.when(carried, F.col("_in_name")).otherwise(F.col("_seg_name")).alias("chromosome"),
        (F.when(carried, F.col("_in_offset")).otherwise(F.lit(0)) + F.col("_seg_offset")).cast("long")
        .alias("offset"),
        F.col("_line").alias("bases"),
    ).filter(F.col("chromosome").isNotNull())


def fasta_tiles(spark: SparkSession, paths, map_key: int, width: int = TILE_WIDTH) -> DataFrame:
    """The genome in FASTA files as upper-cased tiles of ``width`` bases."""
    return tiles_from_pieces(read_fasta(spark, paths, map_key), width)
