"""A release folder loaded by one command, damaged files, and table versions that go on being loaded.

The release is made up for the tests (see golden.py).
"""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from golden import  GENOME_TILES
from varloom.plans.maintenance import run_import, run_up_convert, variant_store
from varloom.sources.genome import store_genome
from varloom.sources.tables import read_table


@pytest.fixture()
def genome(spark, scratch):
    tiles = spark.createDataFrame(GENOME_TILES, "map_key int, chromosome string, tile bigint, bases string")
    store_genome(tiles, f"{scratch}/genome", 17, buckets=8)
    return f"{scratch}/genome"


def _command(scratch, genome, run):
    return ["load-release", "--folder", f"{scratch}/release", "--staging", f"{scratch}/staging{run}", "--tracks",
            f"{scratch}/tracks{run}", "--tables", f"{scratch}/tables", "--genome", genome, "--width", "10", "--source", "b1"]


def test_ids_stay_unique_after_a_stopped_run(spark, sf_small, scratch):
    store = variant_store(sf_small, scratch)
    stored = read_table(spark, sf_small, "variant_rows").agg(F.max("variant_id")).first()[0]
    assert store.take_ids(spark, 10) == stored  # taken, and then the run stopped
    assert store.take_ids(spark, 5) == stored + 10
    assert store.highest_id(spark) == stored + 15
    assert not store.note_highest_id(spark, stored + 15)
