"""FASTA text read by position: small hand-made genome and a round trip of the genome lines."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from golden import GENOME_TILES
from varloom.plans.genome import scan_genome
from varloom.sources.fasta import fasta_tiles
from varloom.sources.tables import read_table


def test_small_genome(spark, scratch):
    path = os.path.join(scratch, "genome.fa")
    with open(path, "w") as out:
        out.write(">1 first chromosome\nACGTACGTAC\nGGGGCCCCTT\n>2\nTTTTTTTTTT\n")
    tiles = fasta_tiles(spark, path, 17, width=10)
    assert sorted(tuple(r) for r in tiles.collect()) == sorted(GENOME_TILES)


def test_round_trip_over_many_splits(spark, sf_small, scratch):
    lines = read_table(spark, sf_small, "genome_lines").filter(F.col("map_key") == 17)
    rows = sorted((r.chromosome, r.line_no, r.bases) for r in lines.collect())
    path = os.path.join(scratch, "genome.fa")
    with open(path, "w") as out:
        current = None
        for chromosome, _, bases in rows:
            if chromosome != current:
                out.write(f">{chromosome}\r\n")
                current = chromosome
            out.write(bases + "\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        got = fasta_tiles(spark, path, 17).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = scan_genome(spark, sf_small).filter(F.col("map_key") == 17).collect()
    assert sorted(tuple(r) for r in got) == sorted(tuple(r) for r in want)
