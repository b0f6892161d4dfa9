"""Genome jobs: position-addressable tiles and the base under stored variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.operators.genome import attach_reference_base
from varloom.sources.genome import LINE_WIDTH, TILE_WIDTH, lines_as_tiles, tiles_from_lines
from varloom.sources.tables import read_table


def scan_genome(spark: SparkSession, tables_dir: str, width: int = TILE_WIDTH) -> DataFrame:
    """The genome as upper-cased tiles of ``width`` bases per (map_key, chromosome)."""
    return tiles_from_lines(read_table(spark, tables_dir, "genome_lines"), width)


def lookup_reference_base(spark: SparkSession, tables_dir: str, map_key: int = 17) -> DataFrame:
    """The genome base under each stored variant row of one assembly, and whether it matches."""
    rows = read_table(spark, tables_dir, "variant_rows").filter(F.col("map_key") == map_key)
    lines = read_table(spark, tables_dir, "genome_lines").filter(F.col("map_key") == map_key)
    based = attach_reference_base(rows.select("variant_id", "map_key", "chromosome", "position", "ref_allele"),
                                  lines_as_tiles(lines), LINE_WIDTH, F.col("map_key"), out="genome_base")
    return based.select("variant_id", "genome_base",
                        (F.col("genome_base") == F.col("ref_allele")).alias("matches_stored"))


# Reference SQL (DuckDB dialect), written independently of the DataFrame code
# as its check, over tables registered under their names.

SCAN_GENOME_SQL = """
WITH lines AS (SELECT DISTINCT map_key, chromosome, line_no, bases FROM genome_lines),
bases AS (
  SELECT map_key, chromosome, line_no * 60 + unnest(generate_series(1, length(bases))) AS position,
         unnest(string_split(upper(bases), '')) AS base
  FROM lines)
SELECT map_key, chromosome, CAST((position - 1) // 1000 AS BIGINT) AS tile,
       string_agg(base, '' ORDER BY position) AS bases
FROM bases GROUP BY map_key, chromosome, (position - 1) // 1000"""

LOOKUP_REFERENCE_BASE_SQL = """
WITH lines AS (SELECT DISTINCT map_key, chromosome, line_no, bases FROM genome_lines WHERE map_key = 17),
based AS (
  SELECT v.variant_id, v.ref_allele,
         nullif(upper(substr(g.bases, CAST((v.position - 1) % 60 AS INTEGER) + 1, 1)), '') AS genome_base
  FROM variant_rows v LEFT JOIN lines g
    ON g.chromosome = v.chromosome AND v.position >= 1 AND g.line_no = (v.position - 1) // 60
  WHERE v.map_key = 17)
SELECT variant_id, genome_base, genome_base = ref_allele AS matches_stored FROM based"""
