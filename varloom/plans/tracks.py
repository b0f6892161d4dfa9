"""Genome-browser track jobs.

Plan of the build::

    track records -> record attributes (first observed text, top validation)
      -> strain join on (file chromosome, variant) -> requested assembly elements
      -> feature loci (explode, collapse repeats) -> feature types (explode)
      -> serial per assembly (range-partitioned numbering) -> GFF3 lines
      -> one track per (assembly, input file), header first

Track records are all records of files ``ds_ch<c>.xml.gz`` with a ``c`` of at
most two characters other than ``Un``; no class, clinical or chromosome filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.gff3 import TRACK_PREFIX, track_file_name
from varloom.operators.genotypes import population_names, populations_per_variant as variant_populations
from varloom.operators.tracks import (DEFAULT_LABELS, feature_loci as collapse_loci, feature_types as type_rows,
                                      number_features as serials, render_lines, track_files, with_strains,
                                      with_track_fields, write_tracks)
from varloom.session import checkpoint_root, new_folder, new_work_dir, remove_folder
from varloom.sources.files import select_track_records
from varloom.sources.store import file_names
from varloom.sources.tables import read_table

FEATURE_KEY = ["rec_ord", "asm_ord", "chromosome", "position"]
# Columns of a locus that its feature rows don't need, so that numbering doesn't move them.
LOCUS_ONLY = ["locus_ord", "own_types", "own_reading_frame", "types"]


def track_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the track files with their record-level attributes."""
    return with_track_fields(select_track_records(read_table(spark, tables_dir, "rs_records")))


def track_features(records: DataFrame, genotypes: DataFrame, populations: DataFrame | None = None,
                   labels=DEFAULT_LABELS, per_locus_types: bool = False) -> DataFrame:
    """Feature rows (one per locus and type) with every attribute, before numbering.

    ``records`` are raw variant records; track files are selected here.
    With ``populations`` the strain attribute carries population names.
    """
    tracked = with_track_fields(select_track_records(records))
    loci = collapse_loci(tracked, labels, per_locus_types)
    names = population_names(populations) if populations is not None else None
    # Joined on the narrow locus rows, so whole nested records are never shuffled.
    rows = type_rows(with_strains(loci, variant_populations(genotypes), names))
    return rows.drop(*LOCUS_ONLY)


def track_lines(records: DataFrame, genotypes: DataFrame, populations: DataFrame | None = None,
                labels=DEFAULT_LABELS, per_locus_types: bool = False) -> DataFrame:
    """Numbered GFF3 lines ``(label, file_chr, file_name, serial, line)`` of every track."""
    return render_lines(serials(track_features(records, genotypes, populations, labels, per_locus_types)))


def write_track_build(records: DataFrame, genotypes: DataFrame, path: str, populations: DataFrame | None = None,
                      labels=DEFAULT_LABELS, per_locus_types: bool = False) -> None:
    """Write one GFF3 file per requested assembly and input file under ``path``."""
    lines = track_lines(records, genotypes, populations, labels, per_locus_types)
    write_lines(lines, track_files(select_track_records(records), labels), path)


def write_lines(lines: DataFrame, files: DataFrame, path: str) -> None:
    """Write numbered lines as the track files that ``files`` lists.

    Files are put together in a hidden folder beside them, which is removed at the end.
    """
    spark, work = lines.sparkSession, new_folder(path, "_parts")
    write_tracks(lines, files, path, work)
    remove_folder(spark, work)


def features(spark: SparkSession, tables_dir: str, labels=DEFAULT_LABELS, per_locus_types: bool = False,
             strain_names: bool = False) -> DataFrame:
    """Feature rows of the records and genotypes of a table folder."""
    populations = read_table(spark, tables_dir, "populations") if strain_names else None
    return track_features(read_table(spark, tables_dir, "rs_records"),
                          read_table(spark, tables_dir, "genotype_records"), populations, labels, per_locus_types)


def build_tracks(spark: SparkSession, tables_dir: str, path: str, labels=DEFAULT_LABELS,
                 per_locus_types: bool = False, strain_names: bool = False) -> None:
    """Write the tracks of a table folder under ``path``."""
    populations = read_table(spark, tables_dir, "populations") if strain_names else None
    write_track_build(read_table(spark, tables_dir, "rs_records"), read_table(spark, tables_dir, "genotype_records"),
                      path, populations, labels, per_locus_types)


def read_tracks(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line)`` of written tracks."""
    if not file_names(spark, path):
        return spark.createDataFrame([], "file_name string, line string")
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def first_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, first_line)``: the line each written track starts with.

    Only a file's first split is looked at. Its lines keep their order in the scan, so
    the first of them is the file's.
    """
    if not file_names(spark, path):
        return spark.createDataFrame([], "file_name string, first_line string")
    text = spark.read.option("lineSep", "\n").text(path).where(F.col("_metadata.file_block_start") == 0)
    rows = text.select(F.col("_metadata.file_name").alias("file_name"), F.monotonically_increasing_id().alias("_row"), "value")
    return rows.groupBy("file_name").agg(F.min_by("value", "_row").alias("first_line"))


# Jobs over a table folder.

def scan_populations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population id to strain name per genotype file; later listings win."""
    return population_names(read_table(spark, tables_dir, "populations"))


def populations_per_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct populations that typed each variant, from its latest genotype entry."""
    return variant_populations(read_table(spark, tables_dir, "genotype_records"))


def gff3_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every track file a build writes, with the line it starts with as written.

    The tracks are built into a fresh folder; each expected track is matched
    with the first line read back from it, so a missing track or header
    shows as a null ``first_line``.
    """
    path = f"{new_work_dir(spark, 'tracks')}/{TRACK_PREFIX.rstrip('_')}"
    build_tracks(spark, tables_dir, path)
    expected = track_files(select_track_records(read_table(spark, tables_dir, "rs_records")), DEFAULT_LABELS)
    return expected.drop("first_line").join(first_lines(spark, path), "file_name", "left").select(
        "label", "file_chr", "file_name", "first_line")


def _feature_loci(spark: SparkSession, tables_dir: str, per_locus_types: bool = False) -> DataFrame:
    records = track_records(spark, tables_dir)
    return collapse_loci(records, DEFAULT_LABELS, per_locus_types)


def feature_loci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct placements per record and requested assembly element."""
    return _feature_loci(spark, tables_dir).select(*FEATURE_KEY[:2], "label", *FEATURE_KEY[2:])


def hit_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each assembly element places its variant once or several times."""
    return _feature_loci(spark, tables_dir).select("rec_ord", "asm_ord", "hit_class").dropDuplicates(
        ["rec_ord", "asm_ord"])


def top_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent validation status of each track record's submissions."""
    return track_records(spark, tables_dir).select("rec_ord", "validated")


def reading_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading frame of each feature locus from its own last function set."""
    return _feature_loci(spark, tables_dir).select(*FEATURE_KEY, F.col("own_reading_frame").alias("reading_frame"))


def map_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map weight of each assembly element with feature loci."""
    return _feature_loci(spark, tables_dir).select("rec_ord", "asm_ord", "map_weight").dropDuplicates(
        ["rec_ord", "asm_ord"])


def feature_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types of each feature locus, shared from the element's last locus where the build shares them."""
    return type_rows(_feature_loci(spark, tables_dir)).select(*FEATURE_KEY, "type_ord", "type")


def feature_types_per_locus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types of each feature locus from its own function sets only."""
    return type_rows(_feature_loci(spark, tables_dir, per_locus_types=True)).select(*FEATURE_KEY, "type_ord", "type")


def strain_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strain attribute text per track record: population ids of its genotype entry."""
    pops = variant_populations(read_table(spark, tables_dir, "genotype_records"))
    return with_strains(select_track_records(read_table(spark, tables_dir, "rs_records")), pops).select(
        "rec_ord", "strain")


def strain_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strain attribute text with population names in place of ids."""
    pops = variant_populations(read_table(spark, tables_dir, "genotype_records"))
    names = population_names(read_table(spark, tables_dir, "populations"))
    return with_strains(select_track_records(read_table(spark, tables_dir, "rs_records")), pops, names).select(
        "rec_ord", "strain")


def number_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serial number of each track line, per assembly across all files."""
    return serials(features(spark, tables_dir)).select(
        "label", "file_chr", *FEATURE_KEY, "type_ord", "serial")


def format_gff3_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature rendered as a nine-column GFF3 line."""
    return render_lines(serials(features(spark, tables_dir)))


def build_gff3_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full track build: written tracks, read back as (file_name, line)."""
    path = f"{new_work_dir(spark, 'tracks')}/{TRACK_PREFIX.rstrip('_')}"
    build_tracks(spark, tables_dir, path)
    return read_tracks(spark, path)


def build_tracks_any_assembly(spark: SparkSession, tables_dir: str,
                              labels: tuple[str, ...] = ("Rnor_6.0", "Rn_Celera", "RGSC_v3.4")) -> DataFrame:
    """Track build for any assemblies of the release: the numbered features whose lines were written."""
    checkpoint_root(spark)
    rows = features(spark, tables_dir, labels)
    for name in ("type", "observed_track", "map_weight", "strain", "reading_frame", "validated"):
        rows = rows.withColumn(name, F.when(F.length(name) > 0, F.col(name)))
    numbered = serials(rows).checkpoint()
    files = track_files(select_track_records(read_table(spark, tables_dir, "rs_records")), labels)
    write_lines(render_lines(numbered), files, f"{new_work_dir(spark, 'tracks')}/{TRACK_PREFIX.rstrip('_')}")
    return numbered.select("label", track_file_name(F.col("label"), F.col("file_chr")).alias("file_name"), *FEATURE_KEY,
                           "type_ord", F.col("serial").cast("bigint").alias("serial"), "hit_class", "type",
                           F.col("observed_track").alias("allele"), "map_weight", "strain", "reading_frame", "validated")


# Reference SQL (DuckDB dialect), written independently of the DataFrame code
# as its check, over tables registered under their names.

# Genotype file chromosome: c of gt_chr<c>.xml.gz.
_GT_CHR = r"regexp_extract(file_name, '^gt_chr(.*)\.xml\.gz$', 1)"
_GT_FILE = r"regexp_full_match(file_name, 'gt_chr.*\.xml\.gz')"

SCAN_POPULATIONS_SQL = f"""
SELECT {_GT_CHR} AS file_chr, _popId AS pop_id, arg_max_null(_locPopId, rec_ord) AS strain
FROM populations WHERE {_GT_FILE} GROUP BY ALL"""

# Latest genotype entry per (file, variant): its distinct population ids, a null id last.
POPULATIONS_PER_VARIANT_CTE = f"""
gt AS (
  SELECT {_GT_CHR} AS file_chr, _rsId AS rs_id, rec_ord,
         flatten(list_transform(coalesce(SsInfo, []), lambda s: list_transform(coalesce(s.ByPop, []),
                 lambda b: b._popId))) AS ids
  FROM genotype_records WHERE {_GT_FILE}),
latest AS (SELECT file_chr, rs_id, arg_max_null(ids, rec_ord) AS ids FROM gt GROUP BY ALL),
variant_pops AS (
  SELECT file_chr, rs_id, list_sort(list_distinct(ids))
         || CASE WHEN list_contains(list_transform(ids, lambda x: x IS NULL), true)
                 THEN [CAST(NULL AS VARCHAR)] ELSE [] END AS pop_ids
  FROM latest)"""

POPULATIONS_PER_VARIANT_SQL = "WITH" + POPULATIONS_PER_VARIANT_CTE + """
SELECT file_chr, rs_id, pop_ids FROM variant_pops"""

# Records of the track files: ds_ch<c>.xml.gz with c of at most two characters, not Un.
TRACK_RECORDS_CTE = """
track AS (
  SELECT *, substr(file_name, 6, length(file_name) - 12) AS file_chr FROM rs_records
  WHERE starts_with(file_name, 'ds_ch') AND ends_with(file_name, '.xml.gz')
    AND length(file_name) - 12 BETWEEN 0 AND 2
    AND lower(substr(file_name, 6, length(file_name) - 12)) <> 'un')"""

STRAIN_LISTS_SQL = "WITH" + TRACK_RECORDS_CTE + "," + POPULATIONS_PER_VARIANT_CTE + r"""
SELECT t.rec_ord, CASE WHEN len(p.pop_ids) > 0 THEN regexp_replace(array_to_string(
         list_transform(p.pop_ids, lambda x: coalesce(x, 'null')), ','), '[ \[\]]', '', 'g') END AS strain
FROM track t LEFT JOIN variant_pops p ON p.file_chr = t.file_chr AND p.rs_id = t._rsId"""

STRAIN_NAMES_SQL = ("WITH" + TRACK_RECORDS_CTE + "," + POPULATIONS_PER_VARIANT_CTE + ",\nnames AS ("
                    + SCAN_POPULATIONS_SQL + r"""),
ids AS (SELECT file_chr, rs_id, unnest(pop_ids) AS pop_id FROM variant_pops),
named AS (
  SELECT i.file_chr, i.rs_id, coalesce(n.strain, i.pop_id) AS name
  FROM ids i LEFT JOIN names n ON n.file_chr = i.file_chr AND n.pop_id = i.pop_id),
lists AS (
  SELECT file_chr, rs_id, list_sort(list_distinct(list(name))) || CASE WHEN count(*) > count(name)
         THEN [CAST(NULL AS VARCHAR)] ELSE [] END AS names
  FROM named GROUP BY ALL)
SELECT t.rec_ord, CASE WHEN len(l.names) > 0 THEN regexp_replace(array_to_string(
         list_transform(l.names, lambda x: coalesce(x, 'null')), ','), '[ \[\]]', '', 'g') END AS strain
FROM track t LEFT JOIN lists l ON l.file_chr = t.file_chr AND l.rs_id = t._rsId""")

GFF3_FILES_SQL = "WITH" + TRACK_RECORDS_CTE + """
SELECT DISTINCT 'Rnor_6.0' AS label, file_chr, 'dbSNP_Rnor_6.0_chr' || file_chr || '.gff3' AS file_name,
       '##gff-version 3' AS first_line
FROM track"""

# Most frequent non-empty validation text per track record, ties to the lowest.
TOP_VALIDATION_CTE = TRACK_RECORDS_CTE + """,
ss AS (SELECT rec_ord, unnest(Ss) AS s FROM track),
counted AS (
  SELECT rec_ord, s._validated AS val, count(*) AS n FROM ss
  WHERE s._validated IS NOT NULL AND s._validated <> '' GROUP BY ALL),
top AS (SELECT rec_ord, arg_min(val, (-n, val)) AS validated FROM counted GROUP BY rec_ord),
validation AS (SELECT t.rec_ord, top.validated FROM track t LEFT JOIN top USING (rec_ord))"""

TOP_VALIDATION_SQL = "WITH" + TOP_VALIDATION_CTE + """
SELECT rec_ord, validated FROM validation"""

# Feature loci of Rnor_6.0 elements: a null or empty start counts as 0, the
# last locus at a (chromosome, position) of an element is kept.
FEATURE_LOCI_CTE = TOP_VALIDATION_CTE + """,
asm AS (SELECT rec_ord, unnest(Assembly) AS a, unnest(generate_series(1, len(Assembly))) AS asm_ord FROM track),
el AS (SELECT * FROM asm WHERE a._groupLabel = 'Rnor_6.0'),
comp AS (
  SELECT rec_ord, asm_ord, unnest(a.Component) AS c, unnest(generate_series(1, len(a.Component))) AS ci FROM el),
ml AS (
  SELECT rec_ord, asm_ord, ci, c._chromosome AS chromosome, c._start AS start, unnest(c.MapLoc) AS m,
         unnest(generate_series(1, len(c.MapLoc))) AS mi
  FROM comp),
usable AS (
  SELECT *, TRY_CAST(CASE WHEN start IS NULL OR start = '' THEN 0 ELSE CAST(start AS BIGINT) END
                     + CAST(m._asnFrom AS BIGINT) + 1 AS INTEGER) AS position
  FROM ml
  WHERE (start IS NULL OR start = '' OR (regexp_full_match(start, '[+-]?[0-9]+')
                                         AND TRY_CAST(start AS INTEGER) IS NOT NULL))
    AND regexp_full_match(m._asnFrom, '[+-]?[0-9]+') AND TRY_CAST(m._asnFrom AS INTEGER) IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY rec_ord, asm_ord, chromosome, position ORDER BY ci DESC, mi DESC) AS rn,
         row_number() OVER (PARTITION BY rec_ord, asm_ord ORDER BY ci DESC, mi DESC) AS from_end
  FROM usable WHERE position IS NOT NULL),
classes AS (
  SELECT *, list_filter(list_transform(coalesce(m.FxnSet, []), lambda f: f._fxnClass),
                        lambda x: x IS NOT NULL AND x <> '') AS cls
  FROM ranked WHERE rn = 1),
own AS (
  SELECT *, list_filter(cls, lambda x, i: list_position(cls, x) = i) AS dist,
         nullif(m.FxnSet[-1]._readingFrame, '') AS reading_frame
  FROM classes),
feat AS (
  SELECT *, CASE WHEN len(dist) > 1 THEN list_filter(dist, lambda x: x <> 'reference') ELSE dist END AS types
  FROM own)"""

FEATURE_LOCI_SQL = "WITH" + FEATURE_LOCI_CTE + """
SELECT rec_ord, CAST(asm_ord AS INTEGER) AS asm_ord, 'Rnor_6.0' AS label, chromosome, position FROM feat"""

HIT_CLASSES_SQL = "WITH" + FEATURE_LOCI_CTE + """
SELECT rec_ord, CAST(asm_ord AS INTEGER) AS asm_ord,
       CASE WHEN count(*) > 1 THEN 'dbSNP_moreThanOneHit' ELSE 'dbSNP_uniqueInContig' END AS hit_class
FROM feat GROUP BY rec_ord, asm_ord"""

MAP_WEIGHT_SQL = "WITH" + FEATURE_LOCI_CTE + """
SELECT DISTINCT f.rec_ord, CAST(f.asm_ord AS INTEGER) AS asm_ord,
       CASE WHEN len(e.a.SnpStat) > 0 THEN coalesce(e.a.SnpStat[-1]._mapWeight, 'null') END AS map_weight
FROM feat f JOIN el e ON e.rec_ord = f.rec_ord AND e.asm_ord = f.asm_ord"""

READING_FRAME_SQL = "WITH" + FEATURE_LOCI_CTE + """
SELECT rec_ord, CAST(asm_ord AS INTEGER) AS asm_ord, chromosome, position, reading_frame FROM feat"""

# Feature types, shared from the element's last locus when the element has a
# map statistic or the record a validation value.
FEATURE_TYPES_SQL = "WITH" + FEATURE_LOCI_CTE + """,
last_locus AS (SELECT rec_ord, asm_ord, types AS last_types FROM feat WHERE from_end = 1),
shared AS (
  SELECT f.rec_ord, f.asm_ord, f.chromosome, f.position,
         CASE WHEN coalesce(len(e.a.SnpStat) > 0, false) OR v.validated IS NOT NULL THEN l.last_types
              ELSE f.types END AS types
  FROM feat f JOIN el e ON e.rec_ord = f.rec_ord AND e.asm_ord = f.asm_ord
  JOIN last_locus l ON l.rec_ord = f.rec_ord AND l.asm_ord = f.asm_ord
  JOIN validation v ON v.rec_ord = f.rec_ord),
typed AS (
  SELECT rec_ord, asm_ord, chromosome, position, unnest(generate_series(1, len(types))) AS type_ord,
         unnest(types) AS type
  FROM shared WHERE len(types) > 0
  UNION ALL
  SELECT rec_ord, asm_ord, chromosome, position, 0, NULL FROM shared WHERE len(types) = 0)
SELECT rec_ord, CAST(asm_ord AS INTEGER) AS asm_ord, chromosome, position, CAST(type_ord AS INTEGER) AS type_ord,
       type
FROM typed"""

FEATURE_TYPES_PER_LOCUS_SQL = "WITH" + FEATURE_LOCI_CTE + """,
typed AS (
  SELECT rec_ord, asm_ord, chromosome, position, unnest(generate_series(1, len(types))) AS type_ord,
         unnest(types) AS type
  FROM feat WHERE len(types) > 0
  UNION ALL
  SELECT rec_ord, asm_ord, chromosome, position, 0, NULL FROM feat WHERE len(types) = 0)
SELECT rec_ord, CAST(asm_ord AS INTEGER) AS asm_ord, chromosome, position, CAST(type_ord AS INTEGER) AS type_ord,
       type
FROM typed"""
