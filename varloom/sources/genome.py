"""The reference genome, addressable by position.

A genome is stored as fixed-width tiles ``(map_key, chromosome, tile, bases)``
where tile ``t`` holds positions ``t*W+1`` onward. FASTA-style line tables are
themselves tiles of the line width, so they can be looked up directly; for
storage they are regrouped into wider, upper-cased tiles once per genome.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.sources.store import file_names

LINE_WIDTH = 60
TILE_WIDTH = 1000
# Columns whose hash puts a tile in its bucket. The assembly is the same for a whole genome.
BUCKET_KEY = ["chromosome", "tile"]


def lines_as_tiles(genome_lines: DataFrame) -> DataFrame:
    """Line table as tiles of the line width. The table holds each line once."""
    return genome_lines.select("map_key", "chromosome", F.col("line_no").alias("tile"), "bases")


def tiles_from_pieces(pieces: DataFrame, width: int = TILE_WIDTH) -> DataFrame:
    """Regroup sequence text into upper-cased tiles of ``width`` bases.

    ``pieces`` has ``map_key, chromosome, offset, bases``, where ``offset`` is
    the 0-based position of the piece's first base. Each piece is cut where
    it crosses a tile boundary, and the cuts of one tile are joined in
    position order. A tile gathers about ``width / piece length + 2`` cuts,
    so no group grows with the genome.
    """
    first = F.col("offset")
    last = first + F.length("bases") - 1
    cuts = (
        pieces.filter(F.length("bases") > 0)
        .withColumn("t", F.explode(F.sequence(F.floor(first / width), F.floor(last / width))))
        .withColumn("lo", F.greatest(first, F.col("t") * width))
        .withColumn("hi", F.least(last, F.col("t") * width + width - 1))
        .select(
            "map_key", "chromosome", F.col("t").cast("bigint").alias("tile"), F.col("lo").alias("start"),
            F.upper(F.expr("substring(bases, cast(lo - offset + 1 as int), cast(hi - lo + 1 as int))")).alias("cut"),
        )
    )
    return (
        cuts.groupBy("map_key", "chromosome", "tile")
        .agg(F.array_sort(F.collect_list(F.struct("start", "cut"))).alias("parts"))
        .select("map_key", "chromosome", "tile",
                F.array_join(F.transform("parts", lambda p: p["cut"]), "").alias("bases"))
    )


def tiles_from_lines(genome_lines: DataFrame, width: int = TILE_WIDTH,
                     line_width: int = LINE_WIDTH) -> DataFrame:
    """Regroup numbered sequence lines into upper-cased tiles of ``width`` bases."""
    return tiles_from_pieces(genome_lines.select("map_key", "chromosome", (F.col("line_no") * line_width).alias("offset"),
                                          "bases"), width)


def _as_table(spark: SparkSession, path: str, buckets: int) -> DataFrame:
    """The bucketed files at ``path`` through a table that is known just long enough to plan with."""
    name, key = f"genome_{uuid.uuid4().hex}", ", ".join(BUCKET_KEY)
    spark.sql(f"CREATE TABLE {name} (map_key int, chromosome string, tile bigint, bases string) USING parquet "
              f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'")
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")  # a table with a location of its own leaves its files


def store_genome(tiles: DataFrame, path: str, map_key: int, buckets: int = 200) -> None:
    """Write one assembly's tiles in buckets by place, so that no later job shuffles the genome to look bases up.

    The files go to ``<path>/<map_key>/buckets_<buckets>``. Jobs use the buckets if
    they aren't much fewer than their own shuffle partitions.
    """
    name = f"genome_{uuid.uuid4().hex}"
    (tiles.filter(F.col("map_key") == map_key).select("map_key", "chromosome", "tile", "bases")
     .repartition(buckets, *BUCKET_KEY).write.bucketBy(buckets, *BUCKET_KEY).sortBy(*BUCKET_KEY)
     .option("path", f"{path}/{map_key}/buckets_{buckets}").saveAsTable(name))
    tiles.sparkSession.sql(f"DROP TABLE {name}")


def stored_genome(spark: SparkSession, path: str, map_key: int) -> DataFrame:
    """The tiles of one assembly that :func:`store_genome` wrote."""
    found = [name for name in file_names(spark, f"{path}/{map_key}") if name.startswith("buckets_")]
    if len(found) != 1:
        raise FileNotFoundError(f"{path} holds no single genome of assembly {map_key}")
    return _as_table(spark, f"{path}/{map_key}/{found[0]}", int(found[0].removeprefix("buckets_")))
