"""Record-level fields of a variant release.

Every function here adds columns to a DataFrame of parsed ``Rs`` records and
works inside the row with array expressions, so none of them shuffles. First
and last are document order, which the arrays keep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.functions.text import double_or_null, int_or_null, is_double, is_int, non_empty, or_empty
from varloom.operators.lists import with_last_per_key

DEFAULT_GROUP_LABEL = "Rnor_6.0"


def _last(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(-1))


def chosen_assemblies(group_label: str) -> Column:
    """Assembly elements whose label equals ``group_label`` exactly."""
    return F.filter(or_empty("Assembly"), lambda a: a["_groupLabel"] == F.lit(group_label))


def placed_components(group_label: str) -> Column:
    """Components with a non-empty start, over all chosen assemblies, in document order."""
    comps = F.flatten(F.transform(chosen_assemblies(group_label), lambda a: or_empty(a["Component"])))
    return F.filter(comps, lambda c: non_empty(c["_start"]))


def with_snp_header(records: DataFrame) -> DataFrame:
    """snp_name and the record's class, type, molecule and genotype texts."""
    return records.withColumns({
        "snp_name": F.concat(F.lit("rs"), F.col("_rsId")),
        "snp_class": F.col("_snpClass"),
        "snp_type": F.col("_snpType"),
        "mol_type": F.col("_molType"),
        "genotype": F.col("_genotype"),
    })


def with_assigned_chromosome(records: DataFrame, group_label: str = DEFAULT_GROUP_LABEL) -> DataFrame:
    """The chromosome every locus of the record is filed under, and the file check.

    It is the last placed component's chromosome over the chosen assemblies,
    '?' when nothing is placed. ``passes`` is true when it equals the file's
    chromosome exactly.
    """
    last = _last(placed_components(group_label))
    chromosome = F.when(last.isNull(), F.lit("?")).otherwise(last["_chromosome"])
    out = records.withColumn("chromosome", chromosome)
    return out.withColumn("passes", F.coalesce(F.col("chromosome") == F.col("file_chr"), F.lit(False)))


def with_build_labels(records: DataFrame, group_label: str = DEFAULT_GROUP_LABEL) -> DataFrame:
    """Release and genome build labels of the last chosen assembly."""
    last = _last(chosen_assemblies(group_label))
    return records.withColumns({
        "release_build": last["_releaseBuild"],
        "genome_build": last["_genomeBuild"],
    })


def with_heterozygosity(records: DataFrame) -> DataFrame:
    """avg_hetro_score, std_error and het_type, field by field.

    Each Het element is read value, stdError, type and stops at the first
    value that is missing or is not a number; each field comes from the last
    element that got that far, so a Het with both numbers but no type leaves
    the type of an earlier one in place.
    """
    # Staged as columns first, so each filtered list is computed once.
    out = records.withColumn("_het_value", F.filter(or_empty("Het"), lambda h: is_double(h["_value"])))
    out = out.withColumn("_het_error", F.filter("_het_value", lambda h: is_double(h["_stdError"])))
    return out.withColumns({
        "avg_hetro_score": double_or_null(_last(F.col("_het_value"))["_value"]),
        "std_error": double_or_null(_last(F.col("_het_error"))["_stdError"]),
        "het_type": _last(F.filter("_het_error", lambda h: h["_type"].isNotNull()))["_type"],
    }).drop("_het_value", "_het_error")


def with_frequency(records: DataFrame) -> DataFrame:
    """maf_frequency, maf_sample_size and the raw maf_allele, field by field.

    Read freq, sampleSize, allele, stopping at the first value that is
    missing or does not parse; each field comes from the last element that
    got that far.
    """
    out = records.withColumn("_freq_value", F.filter(or_empty("Frequency"), lambda f: is_double(f["_freq"])))
    out = out.withColumn("_freq_size", F.filter("_freq_value", lambda f: is_int(f["_sampleSize"])))
    return out.withColumns({
        "maf_frequency": double_or_null(_last(F.col("_freq_value"))["_freq"]),
        "maf_sample_size": int_or_null(_last(F.col("_freq_size"))["_sampleSize"]),
        "maf_allele": _last(F.filter("_freq_size", lambda f: f["_allele"].isNotNull()))["_allele"],
    }).drop("_freq_value", "_freq_size")


def with_sequence(records: DataFrame) -> DataFrame:
    """Exemplar submission, ancestral allele and observed text of the last Sequence.

    The load reads the last Observed entry, the track build the first.
    """
    seq = _last(F.col("Sequence"))
    return records.withColumns({
        "exemplar_ss": seq["_exemplarSs"],
        "ancestral_allele": seq["_ancestralAllele"],
        "observed_load": _last(seq["Observed"]),
        "observed_track": F.try_element_at(seq["Observed"], F.lit(1)),
    })


def with_exemplar_orientation(records: DataFrame) -> DataFrame:
    """Orientation of the submission whose id equals the exemplar (last match)."""
    out = records if "exemplar_ss" in records.columns else with_sequence(records)
    match = F.filter(or_empty("Ss"), lambda s: s["_ssId"] == F.col("exemplar_ss"))
    return out.withColumn("exemplar_orient", _last(match)["_orient"])


def with_clinical_significance(records: DataFrame) -> DataFrame:
    """Values of the last Phenotype that has any, joined with '; '."""
    def values(p: Column) -> Column:
        return F.filter(or_empty(p["ClinicalSignificance"]), lambda v: v.isNotNull())

    having = F.filter(or_empty("Phenotype"), lambda p: F.size(values(p)) > 0)
    out = records.withColumn("_last_phenotype", _last(having))
    text = F.when(F.col("_last_phenotype").isNotNull(), F.array_join(values(F.col("_last_phenotype")), "; "))
    return out.withColumn("clinical_significance", text).withColumn(
        "is_clinical", non_empty("clinical_significance")
    ).drop("_last_phenotype")


def with_merge_history(records: DataFrame) -> DataFrame:
    """``merges``: (old_snp_name, build_id) pairs, the last parsable entry per old id."""
    staged = records.withColumn("_merge_entries", F.filter(
        or_empty("MergeHistory"), lambda m: m["_rsId"].isNotNull() & is_int(m["_buildId"])))
    staged = with_last_per_key(staged, "_merge_entries", lambda m: [m["_rsId"]], "_merge_last")
    return staged.withColumn("merges", F.transform(
        "_merge_last",
        lambda m: F.struct(F.concat(F.lit("rs"), m["_rsId"]).alias("old_snp_name"),
                           int_or_null(m["_buildId"]).alias("build_id")),
    )).drop("_merge_entries", "_merge_last")


def with_loci(records: DataFrame, group_label: str = DEFAULT_GROUP_LABEL) -> DataFrame:
    """``loci``: usable placements on the chosen assembly, in document order.

    Each MapLoc of a placed component is a locus at ``start + asnFrom + 1``.
    A locus whose start or asnFrom is not an integer, whose position is beyond
    int range or whose orient is missing is left out and not counted. ``map_loc_count`` counts the rest.
    """
    raw = F.flatten(F.transform(
        placed_components(group_label),
        lambda c: F.transform(
            or_empty(c["MapLoc"]),
            lambda m: F.struct(
                c["_chromosome"].alias("component_chromosome"),
                int_or_null(c["_start"]).alias("start"),
                int_or_null(m["_asnFrom"]).alias("asn_from"),
                m["_orient"].alias("orient"),
                m["FxnSet"].alias("fxn_sets"),
            ),
        ),
    ))
    usable = F.filter(raw, lambda l: l["start"].isNotNull() & l["asn_from"].isNotNull()
                      & l["orient"].isNotNull())
    loci = F.transform(usable, lambda l: F.struct(
        l["component_chromosome"].alias("component_chromosome"),
        (l["start"].cast("long") + l["asn_from"] + 1).try_cast("int").alias("position"),
        l["orient"].alias("orient"),
        l["fxn_sets"].alias("fxn_sets"),
    ))
    loci = F.filter(loci, lambda l: l["position"].isNotNull())
    return records.withColumn("loci", loci).withColumn("map_loc_count", F.size("loci"))
