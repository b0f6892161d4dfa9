"""Variant-table maintenance: export, import, annotation carry-over, updates and diffs.

Parquet tables have no UPDATE, so every change here returns a new version of
the table as a DataFrame, to be written to a new location. Each change reads
only the rows it can touch; on a table partitioned by release, assembly and
chromosome the filters prune every other partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.operators.tables import split_by_key
from varloom.sources.tables import VARIANT_COLUMNS, VARIANT_NAMES

# The annotation columns that up-conversion copies from donor to target rows.
CARRIED_COLUMNS = [
    "avg_hetro_score", "std_error", "allele", "orientation", "maf_frequency", "maf_sample_size",
    "maf_allele", "het_type", "snp_class", "snp_type", "mol_type", "genotype", "map_loc_count",
    "function_class",
]
# Key of a diff between releases: the stored key without the release.
DIFF_KEY = ["chromosome", "position", "snp_name", "map_key", "allele"]
# Decimal places at which the diff compares doubles; null counts as 0 for these.
DIFF_PRECISION = {"avg_hetro_score": 2, "std_error": 4, "maf_frequency": 4}
# Columns the summary read returns; its numbers report null as 0.
SUMMARY_TEXT = ["allele", "chromosome", "snp_name", "source"]
SUMMARY_NUMBERS = {"avg_hetro_score": "double", "std_error": "double", "maf_frequency": "double",
                   "maf_sample_size": "int", "map_key": "int", "orientation": "int", "position": "int"}


def release_rows(table: DataFrame, source: str, map_key: int) -> DataFrame:
    """Rows of one release on one assembly."""
    return table.filter((F.col("source") == source) & (F.col("map_key") == map_key))


def export_positions(table: DataFrame, source: str, map_key: int) -> DataFrame:
    """``chromosome, position, snp_name`` per stored row of a release and assembly, not deduplicated."""
    return release_rows(table, source, map_key).select("chromosome", "position", "snp_name")


def skeleton_rows(positions: DataFrame, source: str, map_key: int) -> DataFrame:
    """Variant-table rows for imported positions: coordinates only, ``map_loc_count`` 0.

    Every annotation, the allele included, is null; ``variant_id`` is left
    null for the append to fill.
    """
    given = {"chromosome": F.col("chromosome"), "position": F.col("position"),
             "snp_name": F.col("snp_name"), "source": F.lit(source), "map_key": F.lit(map_key),
             "map_loc_count": F.lit(0)}
    return positions.select(*[
        (given[name] if name in given else F.lit(None)).cast(dtype).alias(name)
        for name, dtype in VARIANT_COLUMNS
    ])


def carry_annotations(table: DataFrame, source: str, from_key: int, to_key: int,
                      carried: list[str] = CARRIED_COLUMNS) -> DataFrame:
    """Copy annotations by variant name from one assembly's rows to another's.

    The donor of a name is its from-key row with the highest ``variant_id``.
    Target rows take the donor's values, nulls included; all other rows and
    columns are unchanged, so the row count and coordinates stay as they are.
    """
    donors = (
        release_rows(table, source, from_key)
        .groupBy(F.col("snp_name").alias("_d_name"))
        .agg(F.max_by(F.struct(*carried), "variant_id").alias("_donor"))
    )
    is_target = (F.col("source") == source) & (F.col("map_key") == to_key)
    targets = table.filter(is_target)
    others = table.filter(~F.coalesce(is_target, F.lit(False)))
    joined = targets.join(donors, targets["snp_name"] == donors["_d_name"], "left")
    matched = F.col("_d_name").isNotNull()
    updated = joined.select(*[
        (F.when(matched, F.col(f"_donor.{c}")).otherwise(F.col(c)) if c in carried else F.col(c)).alias(c)
        for c in table.columns
    ])
    return updated.unionByName(others)


MAF_KEY = ["map_key", "source", "snp_name", "chromosome", "position"]


def apply_minor_allele_updates(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Set ``maf_allele`` on every row matching the latest non-null update of its locus.

    Per (map_key, source, snp_name, chromosome, position) the update with the
    highest ``ord`` wins; rows without a matching update keep their value.
    """
    given = updates.filter(F.col("maf_allele").isNotNull())
    latest = given.groupBy(*MAF_KEY).agg(F.max_by("maf_allele", "ord").alias("_new_maf"))
    # Most rows have no update: they stay where they are and only the others are joined.
    named, others = split_by_key(table, given, MAF_KEY)
    joined = named.join(latest, MAF_KEY, "left")
    changed = joined.withColumn("maf_allele", F.coalesce(F.col("_new_maf"), F.col("maf_allele")))
    return changed.select(*table.columns).unionByName(others)


def _rounded(c: Column, digits: int) -> Column:
    """The double times 10^digits as a whole number, null as 0; an exact half goes to the even one.

    The product's rounding error is found by splitting the double into two
    halves, so that a value stored slightly below a half is not rounded up.
    """
    x, scale = F.coalesce(c, F.lit(0.0)), F.lit(10.0 ** digits)
    split = x * F.lit(134217729.0)
    high = split - (split - x)
    product = x * scale
    error = (high * scale - product) + (x - high) * scale
    whole = F.floor(product)
    part = product - whole
    up = (part > 0.5) | ((part == 0.5) & ((error > 0) | ((error == 0) & (F.pmod(whole, F.lit(2)) == 1))))
    return whole + up.cast("long")


def diff_releases(left: DataFrame, right: DataFrame, key: list[str] = DIFF_KEY) -> DataFrame:
    """Label each key ``same``, ``changed``, ``added`` (right only) or ``removed`` (left only).

    A key repeated within a side is represented by its row with the highest
    ``variant_id``. Key parts compare null-safely. Doubles in
    ``DIFF_PRECISION`` compare after rounding half-even, null as 0; other
    columns compare exactly, two nulls being equal.
    """
    compared = [c for c in VARIANT_NAMES if c not in key + ["variant_id", "source"]]
    # Null-safe key columns: the key part as text plus a null flag. Grouping
    # and joining on the same plain columns lets the join reuse the
    # aggregate's partitioning instead of shuffling again.
    safe = [c for k in key for c in (f"_v_{k}", f"_n_{k}")]

    def latest(side: DataFrame, tag: str) -> DataFrame:
        keyed = side.select(
            *[x for k in key for x in (F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"_v_{k}"),
                                       F.col(k).isNull().alias(f"_n_{k}"))],
            F.struct(*key).alias("_key"), *compared, "variant_id")
        return keyed.groupBy(*safe).agg(
            F.max_by(F.struct("_key", *compared), "variant_id").alias(tag))

    joined = latest(left, "_l").join(latest(right, "_r"), safe, "full_outer")

    def equal(c: str) -> Column:
        lc, rc = F.col(f"_l.{c}"), F.col(f"_r.{c}")
        if c in DIFF_PRECISION:
            return _rounded(lc, DIFF_PRECISION[c]) == _rounded(rc, DIFF_PRECISION[c])
        return lc.eqNullSafe(rc)

    all_equal = reduce(lambda a, b: a & b, [equal(c) for c in compared])
    status = (F.when(F.col("_l").isNull(), F.lit("added"))
              .when(F.col("_r").isNull(), F.lit("removed"))
              .when(all_equal, F.lit("same")).otherwise(F.lit("changed")))
    side_key = F.coalesce(F.col("_l._key"), F.col("_r._key"))
    return joined.select(*[side_key[k].alias(k) for k in key], status.alias("status"))


def summary_scan(table: DataFrame) -> DataFrame:
    """Eleven summary columns per stored row, in name order; null numbers read as 0."""
    def column(c: str):
        if c in SUMMARY_NUMBERS:
            t = SUMMARY_NUMBERS[c]
            return F.coalesce(F.col(c), F.lit(0).cast(t)).cast(t).alias(c)
        return F.col(c)
    return table.select("variant_id", *[column(c) for c in sorted([*SUMMARY_TEXT, *SUMMARY_NUMBERS])])
