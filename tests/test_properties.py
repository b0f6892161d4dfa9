"""Column functions against small brute-force versions, edge cases, plan shape and partition independence."""

from __future__ import annotations

import contextlib
import gzip
import io
import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from varloom.functions.alleles import complement, observed_alleles, to_plus_strand
from varloom.functions.text import is_double, is_int
from varloom.operators.maintenance import MAF_KEY, _rounded, apply_minor_allele_updates, carry_annotations, diff_releases
from varloom.operators.lists import with_last_per_key
from varloom.operators.numbering import number_rows, number_staged
from varloom.operators.tables import absent_from, first_per_key, split_by_key
from varloom.operators.records import with_frequency, with_heterozygosity
from varloom.operators.tracks import last_reading_frame, own_types, top_validation, validation_values
from varloom.plans import quality, tracks
from varloom.sources.positions import read_position_file, write_position_file
from varloom.sources.tables import GENOTYPE_RECORD_DDL, RS_RECORD_DDL, read_table
from varloom.streaming.load import stream_load_variants


def brute_split(text):
    """The observed-allele rule written out plainly."""
    if text is None:
        return None
    if text == "":
        return [""]
    stripped = text.rstrip("/")
    if stripped == "":
        return []
    tokens = stripped.split("/")
    m = re.fullmatch(r"(\([^)]*\))[0-9]+", tokens[0])
    if m:
        tokens = [tokens[0]] + [m.group(1) + t if re.fullmatch(r"[0-9]+", t) else t for t in tokens[1:]]
    return tokens


def brute_complement(text):
    if text is None or any(ch.isalpha() and ch not in "ACGTN" for ch in text):
        return text
    return text.translate(str.maketrans("ACGT", "TGCA"))


def brute_truncate(text, limit=4000):
    if text is None or len(text) <= limit:
        return text
    head = text[:limit - 2]
    cut = head.rfind(", ")
    kept = text[:cut] if cut >= 1 else text[:limit - 4]
    return kept + " ..."


ALLELE_TEXT = st.text(alphabet="ACGTNacgR-()0123456789/", max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(ALLELE_TEXT, min_size=1, max_size=30))
def test_split_and_complement_match_brute_force(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", observed_alleles(F.col("t")).alias("tokens"), complement(F.col("t")).alias("c"),
        to_plus_strand(to_plus_strand(F.col("t"), F.lit("reverse")), F.lit("reverse")).alias("twice")).collect()
    for r in rows:
        assert r.tokens == brute_split(r.t)
        assert r.c == brute_complement(r.t)
        assert r.twice == r.t


def test_split_edge_cases(spark):
    cases = {"A/G/": ["A", "G"], "A//G": ["A", "", "G"], "/": [], "": [""], "(CA)2/3/T": ["(CA)2", "(CA)3", "T"],
             "(CA)/3": ["(CA)", "3"]}
    df = spark.createDataFrame([(k,) for k in cases], "t string").select("t", observed_alleles(F.col("t")).alias("a"))
    assert {r.t: r.a for r in df.collect()} == cases


def test_reverse_strand_edge_cases(spark):
    cases = [("AC", "TG"), ("AN", "TN"), ("AR", "AR"), ("ac", "ac"), ("-", "-"), (None, None)]
    df = spark.createDataFrame(cases, "t string, want string")
    got = df.select("want", to_plus_strand(F.col("t"), F.lit("reverse")).alias("got")).collect()
    assert all(r.got == r.want for r in got)


def brute_top(values):
    """Most frequent non-empty text, the lowest on a tie, written out plainly."""
    kept = [v for v in values if v]
    if not kept:
        return None
    counts = {v: kept.count(v) for v in kept}
    return min(counts, key=lambda v: (-counts[v], v))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "b", "by-cluster", "", "B", "a b"]), max_size=12), min_size=1,
                max_size=20))
def test_top_validation_matches_brute_force(spark, lists):
    df = spark.createDataFrame([(i, [{"_validated": v} for v in vs]) for i, vs in enumerate(lists)],
                               "i int, ss array<struct<_validated:string>>")
    rows = df.select("i", validation_values(F.col("ss")).alias("vals")).select(
        "i", top_validation(F.col("vals")).alias("top")).collect()
    assert {r.i: r.top for r in rows} == {i: brute_top(vs) for i, vs in enumerate(lists)}


def test_list_attribute_edge_cases(spark):
    df = spark.createDataFrame([(1,)], "x int").select(
        own_types(F.array(F.struct(F.lit("reference").alias("_fxnClass")))).alias("only_ref"),
        own_types(F.array(*[F.struct(F.lit(v).alias("_fxnClass")) for v in ["reference", "x", "x", "y"]]))
        .alias("mixed"),
        last_reading_frame(F.array(F.struct(F.lit("2").alias("_readingFrame")),
                                   F.struct(F.lit(None).cast("string").alias("_readingFrame")))).alias("frame"),
        F.array(*[F.struct(F.lit(v).alias("_validated")) for v in ["b", "a", "", ""]]).alias("ss"))
    row = df.select("only_ref", "mixed", "frame",
                    validation_values(F.col("ss")).alias("vals")).select(
        "only_ref", "mixed", "frame", top_validation(F.col("vals")).alias("top")).first()
    assert row.only_ref == ["reference"] and row.mixed == ["x", "y"] and row.frame is None and row.top == "a"


def test_fields_come_from_the_last_element_that_read_them(spark):
    het = "array<struct<_value:string,_stdError:string,_type:string>>"
    freq = "array<struct<_freq:string,_sampleSize:string,_allele:string>>"
    # Made-up elements: a later element whose reading stops early leaves earlier fields in place.
    rows = [
        (1, [("0.1", "0.01", "EST"), ("0.2", "0.02", None)], [("0.3", "12", "A"), ("0.4", "14", None)]),
        (2, [("0.1", "0.01", "EST"), ("0.2", "x", "OBS")], [("0.3", "12", "A"), ("0.4", "1.5", "G")]),
        (3, [("NaN", "0.01", "EST"), (" 0.2", "0.02", "OBS")], [(None, "12", "A")]),
        (4, None, []),
    ]
    df = spark.createDataFrame(rows, f"rec_ord int, Het {het}, Frequency {freq}")
    got = {r.rec_ord: tuple(r)[1:] for r in with_frequency(with_heterozygosity(df)).select(
        "rec_ord", "avg_hetro_score", "std_error", "het_type", "maf_frequency", "maf_sample_size",
        "maf_allele").collect()}
    assert got == {
        1: (0.2, 0.02, "EST", 0.4, 14, "A"),
        2: (0.2, 0.01, "EST", 0.4, 12, "A"),
        3: (None, None, None, None, None, None),
        4: (None, None, None, None, None, None),
    }


def test_diff_rounds_half_up_and_counts_null_as_zero(spark, sf_small):
    from varloom.sources.tables import VARIANT_SCHEMA
    base = {f.name: None for f in VARIANT_SCHEMA.fields}

    def row(vid, source, chrom, score):
        return {**base, "variant_id": vid, "chromosome": chrom, "position": 1, "snp_name": "rs1", "source": source,
                "map_key": 17, "allele": "A", "map_loc_count": 1, "avg_hetro_score": score}

    # Made-up rows: three loci whose scores differ only below the compared precision, or not at all.
    left = [row(1, "l", "1", None), row(2, "l", "2", 0.165), row(3, "l", "3", 0.125), row(4, "l", "4", 0.5)]
    right = [row(5, "r", "1", 0.004), row(6, "r", "2", 0.17), row(7, "r", "3", 0.14), row(8, "r", "5", 0.5)]
    lhs = spark.createDataFrame(left, VARIANT_SCHEMA)
    rhs = spark.createDataFrame(right, VARIANT_SCHEMA)
    got = {r.chromosome: r.status for r in diff_releases(lhs, rhs).collect()}
    assert got == {"1": "same", "2": "same", "3": "changed", "4": "removed", "5": "added"}


PURE_QUERIES = [
                
                quality.flag_anomalies, tracks.feature_types, tracks.strain_names,
                tracks.hit_classes]


@pytest.mark.parametrize("job", PURE_QUERIES, ids=lambda j: j.__name__)
def test_plans_stay_in_the_jvm_and_pair_nothing(spark, sf_small, job):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        job(spark, sf_small).explain(True)
    plan = out.getvalue()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_serials_are_dense_and_unique(spark, sf_small):
    numbered = tracks.number_features(spark, sf_small)
    for label, in numbered.select("label").distinct().collect():
        serials = sorted(r.serial for r in numbered.filter(F.col("label") == label).collect())
        assert serials == list(range(1, len(serials) + 1))


def brute_first_per_key(rows, null_safe):
    """First row per key in (o1, o2) order; rows with a null key part all pass unless null_safe."""
    kept, loose = {}, []
    for r in sorted(rows, key=lambda r: (r[2], r[3])):
        key = (r[0], r[1])
        if not null_safe and None in key:
            loose.append(r)
        elif key not in kept:
            kept[key] = r
    return sorted(list(kept.values()) + loose, key=repr)


KEY_PART = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(KEY_PART, st.one_of(st.none(), st.integers(0, 2)), st.integers(0, 50),
                          st.integers(0, 1000)), max_size=40, unique_by=lambda r: (r[2], r[3])),
       st.booleans())
def test_first_per_key_matches_brute_force(spark, rows, null_safe):
    df = spark.createDataFrame(rows, "k1 string, k2 int, o1 int, o2 int")
    got = sorted((tuple(r) for r in first_per_key(df, ["k1", "k2"], ["o1", "o2"], null_safe).collect()), key=repr)
    assert got == brute_first_per_key(rows, null_safe)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(KEY_PART, st.one_of(st.none(), st.integers(0, 2))), max_size=20),
       st.lists(st.tuples(KEY_PART, st.one_of(st.none(), st.integers(0, 2))), max_size=20), st.booleans())
def test_absent_from_matches_brute_force(spark, rows, stored, null_safe):
    schema = "k1 string, k2 int"
    got = absent_from(spark.createDataFrame(rows, schema), spark.createDataFrame(stored, schema), ["k1", "k2"],
                      null_safe).collect()
    if null_safe:
        want = [r for r in rows if r not in stored]
    else:
        want = [r for r in rows if None in r or r not in [s for s in stored if None not in s]]
    assert sorted((tuple(r) for r in got), key=repr) == sorted(want, key=repr)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y"]), st.one_of(st.none(), st.integers(0, 5))), max_size=60))
def test_numbering_per_group_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, v int")
    got = number_rows(df, ["v"], within=["g"], partitions=4).collect()
    for group in ("x", "y"):
        numbered = sorted((r.row_no, r.v) for r in got if r.g == group)
        values = sorted((r[1] for r in rows if r[0] == group), key=lambda v: (v is not None, v))
        assert [n for n, _ in numbered] == list(range(1, len(values) + 1))
        assert [v for _, v in numbered] == values


def brute_last_per_key(items):
    """Elements whose (c, p) key does not come again later, in list order."""
    return [x for i, x in enumerate(items) if all((y[0], y[1]) != (x[0], x[1]) for y in items[i + 1:])]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["1", "2"])), st.integers(0, 3),
                                   st.integers(0, 99)), max_size=15), min_size=1, max_size=10))
def test_last_per_key_matches_brute_force(spark, lists):
    df = spark.createDataFrame([(n, [{"c": c, "p": p, "v": v} for c, p, v in items]) for n, items in enumerate(lists)],
                               "n int, items array<struct<c:string,p:int,v:int>>")
    got = with_last_per_key(df, "items", lambda x: [x["c"], x["p"]], "kept").select("n", "kept").collect()
    assert {r.n: [tuple(x) for x in r.kept] for r in got} == {n: brute_last_per_key(items)
                                                               for n, items in enumerate(lists)}


def test_a_hot_key_is_numbered_densely_over_many_tasks(spark):
    # A third of the rows share one key; ties must not all land in one range.
    rows = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"))
    numbered = number_rows(rows, ["k"], partitions=6)
    sizes = [r["count"] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 1000
    got = numbered.collect()
    assert sorted(r.row_no for r in got) == list(range(1, 3001))
    by_number = sorted(got, key=lambda r: r.row_no)
    assert [r.k for r in by_number] == sorted(r.k for r in got)


def test_table_changes_keep_rows_and_coordinates(spark, sf_small):
    table = read_table(spark, sf_small, "variant_rows")
    fixed = ["variant_id", "chromosome", "position", "snp_name", "source", "map_key", "ancestral_allele",
             "clinical_significance", "ref_allele"]
    before = sorted(tuple(r) for r in table.select(*fixed).collect())
    carried = carry_annotations(table, "b149", 17, 13)
    updates = read_table(spark, sf_small, "maf_updates")
    updated = apply_minor_allele_updates(table, updates)
    for changed in (carried, updated):
        assert sorted(tuple(r) for r in changed.select(*fixed).collect()) == before
    # Rows outside the target assembly are untouched by the carry-over.
    untouched = table.filter(~((F.col("source") == "b149") & (F.col("map_key") == 13)))
    kept = carried.filter(~((F.col("source") == "b149") & (F.col("map_key") == 13)))
    assert kept.exceptAll(untouched).count() == 0 and untouched.exceptAll(kept).count() == 0
    # The update changes no column but the minor allele.
    rest = [c for c in table.columns if c != "maf_allele"]
    assert updated.select(*rest).exceptAll(table.select(*rest)).count() == 0


def test_numbers_are_dense_and_unique_with_other_columns(spark):
    rows = spark.range(120_000, numPartitions=9).select(
        (F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"), F.sha2(F.col("id").cast("string"), 256).alias("other"))
    got = number_rows(rows, ["k"], within=["g"], partitions=7)
    bounds = got.groupBy("g").agg(F.count("*").alias("n"), F.countDistinct("row_no").alias("d"), F.min("row_no").alias("low"),
                                  F.max("row_no").alias("high"), F.countDistinct("other").alias("o")).collect()
    assert [(r["d"], r["low"], r["high"], r["o"]) for r in bounds] == [(40_000, 1, 40_000, 40_000)] * 3


def test_numbers_with_a_line_end_do_not_parse(spark):
    row = spark.sql(r"SELECT '5\n' AS a, '5' AS b").select(is_int("a"), is_double("a"), is_int("b")).first()
    assert tuple(row) == (False, False, True)


def test_exact_halves_round_to_even(spark):
    got = spark.createDataFrame([(0.285,), (0.125,), (0.135,), (0.375,), (None,), (-0.125,)], "x double").select(_rounded(F.col("x"), 2))
    assert [r[0] for r in got.collect()] == [28, 12, 14, 38, 0, -12]


def test_positions_keep_their_spaces(spark, scratch):
    rows = spark.createDataFrame([("1 ", 5, " rs1")], "chromosome string, position int, snp_name string")
    write_position_file(rows, os.path.join(scratch, "positions"))
    assert tuple(read_position_file(spark, os.path.join(scratch, "positions")).first()) == ("1 ", 5, " rs1")


def test_reading_numbered_rows_counts_none_of_them_again(spark, scratch):
    rows = spark.range(1000, numPartitions=7).where("id % 10 < 4 and id > 300").select("id", F.when(F.col("id") % 3 > 0, "x").alias("text"))
    numbered = number_staged(rows, os.path.join(scratch, "rows"))
    assert "Aggregate" not in numbered._jdf.queryExecution().optimizedPlan().toString()
    got = numbered.collect()
    assert sorted(r.row_no for r in got) == list(range(1, rows.count() + 1))
    assert sorted((r.id, r.text) for r in got) == sorted((r.id, r.text) for r in rows.collect())
    assert number_staged(rows.limit(0), os.path.join(scratch, "none")).collect() == []


def test_track_loci_are_computed_once_and_only_needed_columns_are_numbered(spark, sf_small):
    features = tracks.features(spark, sf_small)
    assert features._jdf.queryExecution().optimizedPlan().toString().count("_asnFrom") == 1
    assert not {"types", "own_types", "own_reading_frame", "locus_ord"} & set(features.columns)


def test_assembly_elements_without_usable_loci_have_no_features(spark):
    def element(maps):
        return {"_groupLabel": "Rnor_6.0", "Component": [{"_chromosome": "1", "_start": "5", "MapLoc": maps}]}

    elements = [None, [], [{"_groupLabel": "Rnor_6.0"}], [element(None)], [element([{"_asnFrom": "x"}])],
                [element([]), element([{"_asnFrom": "1"}, {"_asnFrom": "1"}, {"_asnFrom": None}])]]
    rows = [{"file_name": "ds_ch1.xml.gz", "rec_ord": n, "_rsId": str(n), "Assembly": a} for n, a in enumerate(elements)]
    genotypes = spark.createDataFrame([], GENOTYPE_RECORD_DDL)
    got = tracks.track_features(spark.createDataFrame(rows, RS_RECORD_DDL), genotypes).collect()
    assert [(r.rec_ord, r.asm_ord, r.position, r.type_ord, r.hit_class) for r in got] == [(5, 2, 7, 0, "dbSNP_uniqueInContig")]


def test_minor_allele_updates_join_only_rows_that_may_have_one(spark):
    # Every tenth place has updates; some rows and updates are repeated or lack a part of the key.
    key = ["17 map_key", "'s' source", "if(id % 7 = 0, null, concat('rs', id)) snp_name", "'1' chromosome", "cast(id as int) position"]
    rows = spark.range(2000).union(spark.range(30)).selectExpr(*key, "id variant_id", "if(id % 2 = 0, null, 'T') maf_allele")
    updates = spark.range(0, 4000, 10).selectExpr(*key, "id ord", "'a' maf_allele").union(
        spark.range(0, 4000, 20).selectExpr(*key, "id + 1 ord", "'G' maf_allele")).union(
        spark.range(0, 4000, 10).selectExpr(*key, "id + 2 ord", "cast(null as string)"))
    named, others = split_by_key(rows, updates, MAF_KEY)
    assert named.count() < 250 and named.unionByName(others).exceptAll(rows).count() == 0
    changed = apply_minor_allele_updates(rows, updates)
    assert "Union" in changed._jdf.queryExecution().optimizedPlan().toString()

    def allele(n):
        if n % 10 == 0 and n % 7:
            return "G" if n % 20 == 0 else "a"
        return "T" if n % 2 else None

    assert sorted((r.variant_id, str(r.maf_allele)) for r in changed.collect()) == sorted(
        (n, str(allele(n))) for n in [*range(2000), *range(30)])
