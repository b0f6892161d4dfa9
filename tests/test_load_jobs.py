"""Load jobs whose output is not fixed row by row: restarts, the audit dump, clinical-only loads and tracks."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from oracle import normalized
from varloom.operators.tables import new_variant_numbers, rows_numbered
from varloom.plans import tracks as T
from varloom.sources.store import LoadTables
from varloom.streaming.load import stream_load_variants


def _tables_without_ids(spark, tables: LoadTables):
    variants = tables.variants.read(spark).drop("variant_id")
    return (normalized(variants.collect()), normalized(tables.hgvs.read(spark).collect()),
            normalized(tables.merges.read(spark).collect()))


def test_written_tracks_start_with_the_header_and_hold_every_line(spark, sf_small, scratch):
    path = os.path.join(scratch, "tracks")
    T.build_tracks(spark, sf_small, path)
    written = T.read_tracks(spark, path)
    files = T.gff3_files(spark, sf_small)
    assert {r.file_name for r in written.select("file_name").distinct().collect()} == \
        {r.file_name for r in files.collect()}
    assert {r.first_line for r in files.collect()} == {"##gff-version 3"}
    lines = T.format_gff3_lines(spark, sf_small)
    assert written.count() == lines.count() + files.count()
    # Each track is one finished file, and nothing else is left in the folder.
    names = sorted(n for n in os.listdir(path) if not n.startswith("."))
    assert names == sorted(r.file_name for r in files.collect())
    for name in names:
        with open(os.path.join(path, name)) as handle:
            assert handle.readline() == "##gff-version 3\n"


def test_a_track_over_many_partitions_is_one_file_in_order(spark, scratch):
    path = os.path.join(scratch, "tracks")
    lines = spark.range(30_000).select(F.when(F.col("id") % 3 > 0, "big.gff3").otherwise("small.gff3").alias("file_name"),
                                       (F.col("id") + 1).alias("serial"), F.concat(F.lit("line "), "id").alias("line"))
    files = spark.createDataFrame([(f"{n}.gff3", "header") for n in ("big", "small", "empty")], "file_name string, first_line string")
    T.write_lines(lines.repartitionByRange(23, "serial"), files, path)
    text = {name: open(os.path.join(path, f"{name}.gff3")).read().splitlines() for name in ("big", "small", "empty")}
    assert text["big"] == ["header", *[f"line {k}" for k in range(30_000) if k % 3]]
    assert text["small"] == ["header", *[f"line {k}" for k in range(0, 30_000, 3)]]
    assert text["empty"] == ["header"]
    assert {r.first_line for r in T.first_lines(spark, path).collect()} == {"header"}


def test_new_rows_are_chosen_by_number(spark, scratch):
    """Keys and numbers are compared instead of whole rows, whether few or most of the rows are new."""
    key = ["'1' chromosome", "cast(id % 50 as int) position", "'rs1' snp_name", "'s' source", "17 map_key", "if(id % 7 = 0, null, 'A') allele"]
    rows = spark.range(200).selectExpr(*key, "'1' file_chr", "id rec_ord", "1 locus_ord", "1 allele_ord", "id + 1 _number", "'long text' more")
    for name, end in (("all", 200), ("first", 50)):
        rows.where(f"rec_ord < {end}").write.parquet(f"{scratch}/{name}")
        staged_rows = spark.read.parquet(f"{scratch}/{name}")
        for stored in (0, 45):
            chosen = new_variant_numbers(staged_rows, spark.range(stored).selectExpr(*key), "s", 17)
            assert "more" not in chosen._jdf.queryExecution().sparkPlan().toString()
            chosen.write.parquet(f"{scratch}/{name}{stored}")
            found = rows_numbered(staged_rows, spark.read.parquet(f"{scratch}/{name}{stored}"), end)
            known, want = {k for k in range(stored) if k % 7}, []
            for k in range(end):
                if k % 7 == 0 or k % 50 not in known:
                    want.append(k)
                    known |= {k % 50} if k % 7 else set()
            assert sorted(r["rec_ord"] for r in found.collect()) == want
