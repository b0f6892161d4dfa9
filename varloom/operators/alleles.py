"""Loci and allele candidates of the load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.functions.alleles import observed_alleles, to_plus_strand
from varloom.functions.lists import function_pairs_text


def explode_loci(records: DataFrame, per_locus_chromosome: bool = False) -> DataFrame:
    """One row per usable locus, ``locus_ord`` counting from 1 within the record.

    By default every locus is filed under the record's assigned chromosome;
    with ``per_locus_chromosome`` each keeps its own component's chromosome.
    """
    # The outer form plus a null filter keeps the optimizer from inferring a
    # size(loci) > 0 filter below the projection, which would compute the
    # loci array twice.
    out = records.select("*", F.posexplode_outer("loci").alias("_pos", "_locus")).filter(
        F.col("_pos").isNotNull())
    chromosome = F.col("_locus.component_chromosome") if per_locus_chromosome else F.col("chromosome")
    return out.withColumns({
        "locus_ord": (F.col("_pos") + 1).cast("int"),
        "chromosome": chromosome,
        "position": F.col("_locus.position"),
        "orient": F.col("_locus.orient"),
        "fxn_sets": F.col("_locus.fxn_sets"),
    }).drop("_pos", "_locus", "loci")


def with_function_class(loci: DataFrame) -> DataFrame:
    """Per-locus function summary text, cut at 4,000 characters."""
    return loci.withColumn("function_class", function_pairs_text(F.col("fxn_sets")))


def with_allele_tokens(records: DataFrame) -> DataFrame:
    """``tokens``: observed allele tokens with their 1-based ordinals."""
    return records.withColumn("tokens", F.transform(
        observed_alleles(F.col("observed_load")),
        lambda t, i: F.struct((i + 1).cast("int").alias("allele_ord"), t.alias("allele")),
    ))


def plus_strand(loci: DataFrame) -> DataFrame:
    """Tokens and the minor allele of each locus put on the plus strand."""
    orient = F.col("orient")
    return loci.withColumns({
        "tokens": F.transform("tokens", lambda t: F.struct(
            t["allele_ord"].alias("allele_ord"), to_plus_strand(t["allele"], orient).alias("allele"))),
        "maf_allele": to_plus_strand(F.col("maf_allele"), orient),
    })


def drop_reference_tokens(loci: DataFrame) -> DataFrame:
    """Drop tokens equal to the genome base (case-sensitive); a null base drops none."""
    return loci.withColumn("tokens", F.filter(
        "tokens", lambda t: ~F.coalesce(t["allele"] == F.col("ref_allele"), F.lit(False))))


def explode_tokens(loci: DataFrame) -> DataFrame:
    """One row per remaining token, keeping its original ordinal."""
    return loci.select("*", F.inline_outer("tokens")).filter(F.col("allele_ord").isNotNull()).drop("tokens")
