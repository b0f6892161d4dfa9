"""Release reports on small made-up tables, and the track build and load with their options."""

from __future__ import annotations

from pyspark.sql import functions as F

from varloom.plans import releases, tracks


def test_merges_are_followed_over_long_paths_and_circles(spark):
    # Made-up names: a path of 40 merges to a current name, a circle, a dead end, a later build that wins.
    steps = [(f"p{i + 1}", f"p{i}", 100) for i in range(40)]
    steps += [("c2", "c1", 100), ("c3", "c2", 100), ("c1", "c3", 100), ("s", "s", 100), ("gone", "d", 100),
              ("gone", "two", 100), ("p40", "two", 101), ("tie_b", "tie", 100), ("p40", "tie", 100)]
    merges = spark.createDataFrame(steps, "snp_name string, old_snp_name string, build_id int")
    old = spark.createDataFrame([(x,) for x in ["p0", "p0", "p39", "p40", "c1", "s", "d", "two", "tie", "alone"]], "snp_name string")
    new = spark.createDataFrame([("p40",), ("p40",)], "snp_name string")
    got = {r.snp_name: tuple(r)[1:] for r in releases.retired_variants(old, new, merges).collect()}
    gone = ("withdrawn", None, None)
    assert got == {"p0": ("merged", "p40", 40), "p39": ("merged", "p40", 1), "p40": ("kept", "p40", 0), "c1": gone, "s": gone,
                   "d": gone, "two": ("merged", "p40", 1), "tie": ("merged", "p40", 1), "alone": gone}


def test_every_vcf_file_is_complete_and_other_rows_are_rejected(spark, scratch):
    rows = [("1", p, f"rs{p}", "a", x) for p in range(1, 400) for x in "gT"] + [
        ("2", 5, "rs5", "A", "A"), ("2", 0, "rs6", "A", "C"), ("2", 7, "rs7", None, "C"), ("2", 8, "rs8", "A", "-"), ("2", 9, "rs9", "A", "C\n")]
    table = spark.createDataFrame(rows, "chromosome string, position int, snp_name string, ref_allele string, allele string")
    releases.write_vcf(table, f"{scratch}/vcf", f"{scratch}/rejected")
    assert spark.read.parquet(f"{scratch}/rejected").count() == 5
    assert {tuple(r) for r in releases.read_vcf(spark, f"{scratch}/vcf").collect()} == {
        ("1", p, f"rs{p}", "A", "G,T") for p in range(1, 400)}
    files = spark.read.text(f"{scratch}/vcf/*/*", wholetext=True).collect()
    for file in files:
        lines = file.value.splitlines()
        assert "\n".join(lines[:2]) == releases.VCF_HEADER
        places = [int(line.split("\t")[1]) for line in lines[2:]]
        assert places and places == sorted(places)


def test_leaving_an_assembly_out_changes_no_other_track(spark, odd_dir):
    every = tracks.build_tracks_any_assembly(spark, odd_dir)
    one = tracks.build_tracks_any_assembly(spark, odd_dir, ("RGSC_v3.4",))
    assert sorted(map(repr, one.drop("serial").collect())) == sorted(
        map(repr, every.where("label = 'RGSC_v3.4'").drop("serial").collect()))
    for label, n, low, high, distinct in every.groupBy("label").agg(
            F.count("*"), F.min("serial"), F.max("serial"), F.countDistinct("serial")).collect():
        assert (low, high, distinct) == (1, n, n), label
