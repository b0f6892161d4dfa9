"""Genome-browser track build: feature loci, attributes, numbering and GFF3 lines.

The build reads every record of the selected files, with no class, clinical
or chromosome filter, and writes one GFF3 track per requested assembly and
input file. Everything up to the feature rows happens inside each record
with array expressions; only the strain lookup joins and only the serial
numbering orders rows across records.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.functions.gff3 import (FEATURE_NAME_PREFIX, GFF3_HEADER, TRACK_PREFIX, gff3_line,
                                    hit_class, strain_text, track_file_name)
from varloom.functions.text import int_or_null, is_int, non_empty, or_empty
from varloom.operators.lists import with_last_per_key
from varloom.operators.numbering import number_rows
from varloom.sources.store import name_single_files

DEFAULT_LABELS = ("Rnor_6.0",)
# Order of the serial numbers of one assembly's track lines, across all files.
FEATURE_ORDER = ["file_chr", "chromosome", "position", "rec_ord", "asm_ord", "type_ord"]


def validation_values(ss: Column) -> Column:
    """Non-empty validation texts of the submissions."""
    return F.filter(F.transform(or_empty(ss), lambda s: s["_validated"]), lambda v: non_empty(v))


def top_validation(values: Column) -> Column:
    """Most frequent text of a list; ties go to the lowest text.

    One pass over the sorted list counts each run of equal texts; a run
    replaces the best only when strictly longer, so among equally frequent
    texts the lowest, met first, stays. Sorting keeps this n log n in the
    list's length.
    """
    start = F.struct(F.lit(None).cast("string").alias("best"), F.lit(0).alias("best_n"),
                     F.lit(None).cast("string").alias("cur"), F.lit(0).alias("cur_n"))

    def step(acc: Column, v: Column) -> Column:
        run = F.when(acc["cur"] == v, acc["cur_n"] + 1).otherwise(F.lit(1))
        return F.struct(F.when(run > acc["best_n"], v).otherwise(acc["best"]).alias("best"),
                        F.greatest(acc["best_n"], run).alias("best_n"), v.alias("cur"), run.alias("cur_n"))

    return F.aggregate(F.array_sort(values), start, step, lambda acc: acc["best"])


def with_track_fields(records: DataFrame) -> DataFrame:
    """Record-level track attributes: the first observed text and the top validation."""
    seq = F.try_element_at(F.col("Sequence"), F.lit(-1))
    staged = records.withColumn("_validations", validation_values(F.col("Ss")))
    return staged.withColumns({
        "observed_track": F.try_element_at(seq["Observed"], F.lit(1)),
        "validated": top_validation(F.col("_validations")),
    }).drop("_validations")


def own_types(fxn_sets: Column) -> Column:
    """Distinct non-empty function classes in first-seen order; 'reference' only when alone."""
    types = F.array_distinct(F.filter(F.transform(or_empty(fxn_sets), lambda f: f["_fxnClass"]),
                                      lambda t: non_empty(t)))
    return F.when(F.size(types) > 1, F.array_remove(types, "reference")).otherwise(types)


def last_reading_frame(fxn_sets: Column) -> Column:
    """Reading frame of the last function set only; null when it lacks one."""
    return F.nullif(F.try_element_at(fxn_sets, F.lit(-1))["_readingFrame"], F.lit(""))


def _element_loci(assembly: Column) -> Column:
    """Feature loci of one assembly element in document order, before repeats are collapsed."""
    raw = F.flatten(F.transform(or_empty(assembly["Component"]), lambda c: F.transform(
        or_empty(c["MapLoc"]), lambda m: F.struct(
            c["_chromosome"].alias("chromosome"), c["_start"].alias("start"),
            m["_asnFrom"].alias("asn_from"), m["FxnSet"].alias("fxn_sets")))))
    usable = F.filter(raw, lambda l: (~non_empty(l["start"]) | is_int(l["start"])) & is_int(l["asn_from"]))
    placed = F.transform(usable, lambda l: F.struct(
        l["chromosome"].alias("chromosome"),
        (F.coalesce(F.when(non_empty(l["start"]), int_or_null(l["start"])), F.lit(0)).cast("long")
         + int_or_null(l["asn_from"]) + 1).try_cast("int").alias("position"),
        own_types(l["fxn_sets"]).alias("types"),
        last_reading_frame(l["fxn_sets"]).alias("reading_frame")))
    return F.filter(placed, lambda l: l["position"].isNotNull())


def feature_loci(records: DataFrame, labels=DEFAULT_LABELS, per_locus_types: bool = False,
                 prefix: str = TRACK_PREFIX, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per feature locus of each requested assembly element.

    ``asm_ord`` is the element's place among all Assembly elements of the
    record. Within an element, loci at one (chromosome, position) collapse to
    the last. Unless ``per_locus_types``, an element that has a map statistic,
    or whose record has a validation value, gives every locus the types and
    reading frame of its last locus. Needs :func:`with_track_fields`;
    ``carry`` names further record columns to keep on every row.
    """
    kept = ["rec_ord", "file_chr", "_rsId", "observed_track", "validated", *carry]
    asm = records.select(
        *kept,
        F.posexplode(or_empty("Assembly")).alias("_asm_pos", "_asm"),
    ).filter(F.col("_asm._groupLabel").isin(list(labels)))
    stats = F.col("_asm.SnpStat")
    has_stats = F.coalesce(F.size(stats) > 0, F.lit(False))
    staged = asm.withColumn("_all_loci", _element_loci(F.col("_asm")))
    # Loci at one (chromosome, position) collapse to the last of them.
    staged = with_last_per_key(staged, "_all_loci", lambda l: [l["chromosome"], l["position"]], "_kept_loci")
    elements = staged.select(
        *kept,
        (F.col("_asm_pos") + 1).cast("int").alias("asm_ord"),
        F.col("_asm._groupLabel").alias("label"),
        F.col("_kept_loci").alias("_loci"),
        F.when(has_stats, F.coalesce(F.try_element_at(stats, F.lit(-1))["_mapWeight"], F.lit("null")))
        .alias("map_weight"),
        (F.lit(False) if per_locus_types else (has_stats | F.col("validated").isNotNull())).alias("_shared"),
    )
    last = F.try_element_at(F.col("_loci"), F.lit(-1))
    # The outer form plus a null filter keeps the optimizer from inferring a
    # size(_loci) > 0 filter below the projections, which would compute the
    # loci several times more.
    out = elements.select(
        "*", hit_class(F.size("_loci"), prefix).alias("hit_class"),
        last.alias("_last"), F.posexplode_outer("_loci").alias("_locus_pos", "_locus")).filter(
        F.col("_locus_pos").isNotNull())
    return out.select(
        "rec_ord", "file_chr", "_rsId", "asm_ord", "label",
        (F.col("_locus_pos") + 1).cast("int").alias("locus_ord"),
        F.col("_locus.chromosome").alias("chromosome"), F.col("_locus.position").alias("position"),
        F.col("_locus.types").alias("own_types"), F.col("_locus.reading_frame").alias("own_reading_frame"),
        F.when(F.col("_shared"), F.col("_last.types")).otherwise(F.col("_locus.types")).alias("types"),
        F.when(F.col("_shared"), F.col("_last.reading_frame")).otherwise(
            F.col("_locus.reading_frame")).alias("reading_frame"),
        "map_weight", "hit_class", "observed_track", "validated", *carry,
    )


def feature_types(loci: DataFrame) -> DataFrame:
    """One row per feature locus and type; a locus without types gives type_ord 0 and a null type."""
    out = loci.select("*", F.posexplode_outer("types").alias("_type_pos", "type"))
    return out.withColumn("type_ord", F.coalesce(F.col("_type_pos") + 1, F.lit(0)).cast("int")).drop(
        "_type_pos")


def named_populations(variant_pops: DataFrame, names: DataFrame) -> DataFrame:
    """``variant_pops`` with each id replaced by its population's name where one is known.

    Each (variant, id) pair is joined to the names on (file_chr, pop_id);
    Catalyst broadcasts the names when their size allows and otherwise
    shuffles, with adaptive execution splitting an id that typed a large
    share of the variants. The names are then gathered back per variant,
    sorted and distinct; a group holds one variant's own list, so no group
    grows with the data. A null id stays null and an empty list stays empty.
    """
    pairs = variant_pops.select("file_chr", "rs_id", F.posexplode_outer("pop_ids").alias("_pos", "pop_id"))
    known = names.select("file_chr", "pop_id", F.col("strain").alias("_name"))
    named = pairs.join(known, ["file_chr", "pop_id"], "left")
    entries = F.collect_list(F.struct("_pos", F.coalesce("_name", "pop_id").alias("_value")))
    return named.groupBy("file_chr", "rs_id").agg(F.array_sort(F.array_distinct(F.transform(
        F.filter(entries, lambda e: e["_pos"].isNotNull()), lambda e: e["_value"]))).alias("pop_ids"))


def with_strains(records: DataFrame, variant_pops: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Add ``strain``: the populations that typed the record's variant in its chromosome's file.

    With ``names``, each id is replaced by its population name where one is
    known, and the names are sorted and made distinct.
    """
    source = variant_pops if names is None else named_populations(variant_pops, names)
    pops = source.select(F.col("file_chr").alias("_p_file_chr"), F.col("rs_id").alias("_p_rs_id"), "pop_ids")
    joined = records.join(
        pops, (records["file_chr"] == pops["_p_file_chr"]) & (records["_rsId"] == pops["_p_rs_id"]), "left")
    out = joined.withColumn("strain", strain_text(F.col("pop_ids")))
    return out.drop("_p_file_chr", "_p_rs_id", "pop_ids")


def number_features(features: DataFrame) -> DataFrame:
    """``serial``: 1, 2, ... per assembly label in :data:`FEATURE_ORDER`, across all files."""
    return number_rows(features, FEATURE_ORDER, within=["label"], out="serial")


def render_lines(numbered: DataFrame, prefix: str = TRACK_PREFIX,
                 name_prefix: str = FEATURE_NAME_PREFIX) -> DataFrame:
    """``(label, file_chr, file_name, serial, line)``: one GFF3 line per numbered feature."""
    line = gff3_line(F.col("chromosome"), F.col("hit_class"), F.col("position"), F.col("_rsId"),
                     F.col("serial"), F.col("type"), F.col("observed_track"), F.col("map_weight"),
                     F.col("strain"), F.col("reading_frame"), F.col("validated"), name_prefix)
    return numbered.select("label", "file_chr", track_file_name(F.col("label"), F.col("file_chr"), prefix)
                           .alias("file_name"), "serial", line.alias("line"))


def track_files(records: DataFrame, labels=DEFAULT_LABELS, prefix: str = TRACK_PREFIX) -> DataFrame:
    """``(label, file_chr, file_name, first_line)``: every track the build writes, features or not."""
    chromosomes = records.select("file_chr").distinct()
    wanted = chromosomes.select("file_chr", F.explode(F.array(*[F.lit(x) for x in labels])).alias("label"))
    return wanted.select(
        "label", "file_chr", track_file_name(F.col("label"), F.col("file_chr"), prefix).alias("file_name"),
        F.lit(GFF3_HEADER).alias("first_line"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines in order as pieces of text: the lines of one file that follow each other in a batch."""
    for batch in batches:
        names = batch["file_name"].to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(names)] if len(names) else []
        for start, end in zip(cuts, cuts[1:]):
            lines = batch["line"].slice(start, end - start).to_pylist()
            yield pa.RecordBatch.from_pydict({"file_name": [names[start]], "serial": [batch["serial"][start].as_py()],
                                              "text": ["\n".join(lines)]})


def write_tracks(lines: DataFrame, files: DataFrame, path: str, work: str) -> list[str]:
    """Write each track as one file ``<path>/<track file>``, header first, lines by serial; returns the files' names.

    Lines are joined to pieces where they are (thousands of lines each), so the one
    task that writes a large track puts pieces in order, not lines. ``work`` is a
    fresh folder on the file system of ``path``; finished files are renamed out of it.
    """
    headers = files.select("file_name", F.lit(0).cast("bigint").alias("serial"), F.col("first_line").alias("text"))
    pieces = lines.select("file_name", "serial", "line").sortWithinPartitions("file_name", "serial").mapInArrow(
        _pieces, "file_name string, serial bigint, text string")
    tasks = 3 * max(files.count(), 1)  # so that two large tracks seldom share one
    (pieces.unionByName(headers).repartition(tasks, "file_name").sortWithinPartitions("file_name", "serial")
     .select("file_name", "text").write.partitionBy("file_name").text(work))
    return name_single_files(lines.sparkSession, work, path, "file_name")
