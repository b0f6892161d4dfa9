"""Table-maintenance jobs: export, import, annotation carry-over, updates, diffs and summaries.

The remapping workflow is: export one release's positions on one assembly,
remap them with an outside tool, import the remapped file under another
assembly, then copy annotations across. Imports append to the variant table;
carry-over and updates write a new table version, never rewriting the stored
table in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.operators.maintenance import (apply_minor_allele_updates, carry_annotations, diff_releases,
                                           release_rows, skeleton_rows, summary_scan)
from varloom.operators.maintenance import export_positions as export_rows
from varloom.operators.numbering import number_rows
from varloom.operators.tables import absent_from
from varloom.session import new_work_dir
from varloom.sources.positions import (good_positions, read_position_file, rejected_positions,
                                       write_position_file)
from varloom.sources.store import LoadTables, StoredTable, path_exists, variant_table
from varloom.sources.tables import VARIANT_KEY, VARIANT_NAMES, VARIANT_SCHEMA, read_table

DEFAULT_SOURCE = "b149"
FROM_MAP_KEY = 17
TO_MAP_KEY = 13
# Order that decides the ids of imported rows; equal lines get ids in a fixed but open order.
IMPORT_ORDER = ["chromosome", "position", "snp_name"]
IMPORT_COLUMNS = ["chromosome", "position", "snp_name", "source", "map_key", "allele", "map_loc_count"]


def variant_store(tables_dir: str, work_dir: str) -> StoredTable:
    """The variant table of a folder, with appends going to a work folder."""
    return LoadTables.over([tables_dir], work_dir).variants


def write_table_version(table: DataFrame, path: str) -> None:
    """Write a changed variant table to a new location, laid out as appends are, so that it can be appended to.

    The highest id is noted beside the rows.
    """
    spark = table.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"{path} is there already")
    store = variant_table([], path)
    store.append(table)
    store.note_highest_id(spark, store.highest_id(spark))


def read_table_version(spark: SparkSession, path: str) -> DataFrame:
    """A written variant table version, with the fixed schema."""
    return spark.read.schema(VARIANT_SCHEMA).parquet(path).select(*VARIANT_NAMES)


def run_export(spark: SparkSession, table: DataFrame, path: str, source: str = DEFAULT_SOURCE,
               map_key: int = FROM_MAP_KEY) -> DataFrame:
    """Write one release's positions as a position file; return them as read back from it."""
    write_position_file(export_rows(table, source, map_key), path)
    return read_position_file(spark, path)


def run_import(spark: SparkSession, lines: DataFrame, store: StoredTable, source: str = DEFAULT_SOURCE,
               map_key: int = TO_MAP_KEY, null_safe_key: bool = False) -> DataFrame:
    """Append skeleton rows for the good lines of a position file; return the appended rows.

    By default every good line is appended: the stored key holds a null
    allele, which never matches. With ``null_safe_key`` nulls match, so a
    key already stored is skipped and repeated lines are stored once;
    importing the same file again appends nothing.
    """
    rows = skeleton_rows(good_positions(lines), source, map_key)
    if null_safe_key:
        stored = store.read(spark).filter((F.col("source") == source) & (F.col("map_key") == map_key))
        rows = absent_from(rows.dropDuplicates(VARIANT_KEY), stored, VARIANT_KEY, null_safe=True)
    numbered = number_rows(rows.drop("variant_id"), IMPORT_ORDER)
    top = store.take_ids(spark, numbered.count())
    fresh = numbered.withColumn("variant_id", F.col("row_no") + top).select(*VARIANT_NAMES)
    store.append(fresh)
    return fresh


def run_up_convert(spark: SparkSession, table: DataFrame, path: str, source: str = DEFAULT_SOURCE,
                   from_key: int = FROM_MAP_KEY, to_key: int = TO_MAP_KEY) -> DataFrame:
    """Write the table with annotations carried from one assembly to another; return the new version."""
    write_table_version(carry_annotations(table, source, from_key, to_key), path)
    return read_table_version(spark, path)


# Jobs over a table folder.

def export_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions of release b149 on assembly 17, written as a position file and read back."""
    table = read_table(spark, tables_dir, "variant_rows")
    return run_export(spark, table, f"{new_work_dir(spark, 'export')}/positions")


def import_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skeleton rows of a remapped position file appended under assembly 13."""
    store = variant_store(tables_dir, new_work_dir(spark, "import"))
    lines = read_table(spark, tables_dir, "position_lines")
    return run_import(spark, lines, store).select(*IMPORT_COLUMNS)


def import_positions_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable import: keys already stored, nulls equal, are skipped."""
    store = variant_store(tables_dir, new_work_dir(spark, "import"))
    lines = read_table(spark, tables_dir, "position_lines")
    return run_import(spark, lines, store, null_safe_key=True).select(*IMPORT_COLUMNS)


def import_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position-file lines import cannot use, with the reason."""
    return rejected_positions(read_table(spark, tables_dir, "position_lines"))


def up_convert_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The variant table with assembly-17 annotations copied onto assembly-13 rows, as a new version."""
    table = read_table(spark, tables_dir, "variant_rows")
    out = run_up_convert(spark, table, f"{new_work_dir(spark, 'upconvert')}/variant_rows")
    return out.select("variant_id", "map_key", "snp_name", "position", "allele", "maf_frequency",
                      "function_class", "ancestral_allele")


def remap_workflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export on 17, import the remapped file under 13, carry annotations 17 to 13: the 13 rows."""
    work = new_work_dir(spark, "remap")
    store = variant_store(tables_dir, work)
    run_export(spark, store.read(spark), f"{work}/exported_positions")
    run_import(spark, read_table(spark, tables_dir, "position_lines"), store)
    final = run_up_convert(spark, store.read(spark), f"{work}/variant_rows_converted")
    return release_rows(final, DEFAULT_SOURCE, TO_MAP_KEY).select(
        "snp_name", "chromosome", "position", "allele", "maf_frequency", "map_loc_count")


def update_minor_allele(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The variant table with requested minor-allele changes applied, as a new version."""
    table = read_table(spark, tables_dir, "variant_rows")
    updates = read_table(spark, tables_dir, "maf_updates")
    path = f"{new_work_dir(spark, 'maf')}/variant_rows"
    write_table_version(apply_minor_allele_updates(table, updates), path)
    return read_table_version(spark, path).select("variant_id", "maf_allele")


def diff_variant_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-by-row comparison of releases b138 and b149 on assembly 17."""
    table = read_table(spark, tables_dir, "variant_rows")
    return diff_releases(release_rows(table, "b138", 17), release_rows(table, "b149", 17))


def variant_summary_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eleven-column summary of the stored variant rows, null numbers as 0."""
    return summary_scan(read_table(spark, tables_dir, "variant_rows"))



# Reference SQL (DuckDB dialect), written independently of the DataFrame code
# as its check, over tables registered under their names.

# Position lines split on every whitespace character, with the reject reason.
PARSED_LINES_CTE = r"""
fields AS (SELECT file_name, line, string_split_regex(line, '\s') AS f FROM position_lines),
parsed AS (
  SELECT file_name, line, f[1] AS chromosome, TRY_CAST(f[2] AS INTEGER) AS position, f[3] AS snp_name,
         CASE WHEN len(f) < 3 THEN 'too_few_fields'
              WHEN NOT coalesce(regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL,
                                false) THEN 'bad_position'
              WHEN f[1] = '' OR f[3] = '' THEN 'empty_field' END AS reason
  FROM fields)"""

EXPORT_POSITIONS_SQL = """
SELECT chromosome, position, snp_name FROM variant_rows WHERE source = 'b149' AND map_key = 17"""

IMPORT_REJECTED_LINES_SQL = "WITH" + PARSED_LINES_CTE + """
SELECT file_name, line, reason FROM parsed WHERE reason IS NOT NULL"""

IMPORT_POSITIONS_SQL = "WITH" + PARSED_LINES_CTE + """
SELECT chromosome, position, snp_name, 'b149' AS source, 13 AS map_key, CAST(NULL AS VARCHAR) AS allele,
       0 AS map_loc_count
FROM parsed WHERE reason IS NULL"""

IMPORT_POSITIONS_NULL_SAFE_SQL = "WITH" + PARSED_LINES_CTE + """
SELECT DISTINCT chromosome, position, snp_name, 'b149' AS source, 13 AS map_key, CAST(NULL AS VARCHAR) AS allele,
       0 AS map_loc_count
FROM parsed p
WHERE reason IS NULL
  AND NOT EXISTS (SELECT 1 FROM variant_rows v WHERE v.chromosome = p.chromosome AND v.position = p.position
                    AND v.snp_name = p.snp_name AND v.source = 'b149' AND v.map_key = 13 AND v.allele IS NULL)"""

# Donor annotations per name: the assembly-17 row of release b149 with the highest id.
DONORS_CTE = """
donors AS (
  SELECT snp_name, arg_max_null(struct_pack(avg_hetro_score, std_error, allele, orientation, maf_frequency,
           maf_sample_size, maf_allele, het_type, snp_class, snp_type, mol_type, genotype, map_loc_count,
           function_class), variant_id) AS d
  FROM variant_rows WHERE source = 'b149' AND map_key = 17 GROUP BY snp_name)"""

UP_CONVERT_ANNOTATIONS_SQL = "WITH" + DONORS_CTE + """
SELECT v.variant_id, v.map_key, v.snp_name, v.position,
       CASE WHEN v.source = 'b149' AND v.map_key = 13 AND d.snp_name IS NOT NULL THEN d.d.allele ELSE v.allele END
         AS allele,
       CASE WHEN v.source = 'b149' AND v.map_key = 13 AND d.snp_name IS NOT NULL THEN d.d.maf_frequency
            ELSE v.maf_frequency END AS maf_frequency,
       CASE WHEN v.source = 'b149' AND v.map_key = 13 AND d.snp_name IS NOT NULL THEN d.d.function_class
            ELSE v.function_class END AS function_class,
       v.ancestral_allele
FROM variant_rows v LEFT JOIN donors d ON d.snp_name = v.snp_name"""

REMAP_WORKFLOW_SQL = "WITH" + PARSED_LINES_CTE + "," + DONORS_CTE + """,
rows13 AS (
  SELECT snp_name, chromosome, position, allele, maf_frequency, map_loc_count
  FROM variant_rows WHERE source = 'b149' AND map_key = 13
  UNION ALL
  SELECT snp_name, chromosome, position, NULL, NULL, 0 FROM parsed WHERE reason IS NULL)
SELECT r.snp_name, r.chromosome, r.position,
       CASE WHEN d.snp_name IS NOT NULL THEN d.d.allele ELSE r.allele END AS allele,
       CASE WHEN d.snp_name IS NOT NULL THEN d.d.maf_frequency ELSE r.maf_frequency END AS maf_frequency,
       CASE WHEN d.snp_name IS NOT NULL THEN d.d.map_loc_count ELSE r.map_loc_count END AS map_loc_count
FROM rows13 r LEFT JOIN donors d ON d.snp_name = r.snp_name"""

UPDATE_MINOR_ALLELE_SQL = """
WITH latest AS (
  SELECT map_key, source, snp_name, chromosome, position, arg_max(maf_allele, ord) AS maf
  FROM maf_updates WHERE maf_allele IS NOT NULL GROUP BY ALL)
SELECT v.variant_id, coalesce(u.maf, v.maf_allele) AS maf_allele
FROM variant_rows v LEFT JOIN latest u
  ON u.map_key = v.map_key AND u.source = v.source AND u.snp_name = v.snp_name
 AND u.chromosome = v.chromosome AND u.position = v.position"""

# Latest row per diff key within one release on assembly 17.
_DIFF_SIDE = """
  SELECT chromosome, position, snp_name, map_key, allele,
         arg_max(struct_pack(avg_hetro_score, std_error, orientation, maf_frequency, maf_sample_size, het_type,
                             snp_class, snp_type, mol_type, genotype, map_loc_count, function_class, maf_allele,
                             ancestral_allele, clinical_significance, ref_allele), variant_id) AS r
  FROM variant_rows WHERE source = '{source}' AND map_key = 17 GROUP BY ALL"""

DIFF_VARIANT_TABLES_SQL = ("WITH l AS (" + _DIFF_SIDE.format(source="b138") + "),\nr AS ("
                           + _DIFF_SIDE.format(source="b149") + ")" + """
SELECT CASE WHEN l.snp_name IS NOT NULL THEN l.chromosome ELSE r.chromosome END AS chromosome,
       CASE WHEN l.snp_name IS NOT NULL THEN l.position ELSE r.position END AS position,
       CASE WHEN l.snp_name IS NOT NULL THEN l.snp_name ELSE r.snp_name END AS snp_name,
       CASE WHEN l.snp_name IS NOT NULL THEN l.map_key ELSE r.map_key END AS map_key,
       CASE WHEN l.snp_name IS NOT NULL THEN l.allele ELSE r.allele END AS allele,
       CASE WHEN l.snp_name IS NULL THEN 'added' WHEN r.snp_name IS NULL THEN 'removed'
            WHEN round(coalesce(l.r.avg_hetro_score, 0), 2) = round(coalesce(r.r.avg_hetro_score, 0), 2)
             AND round(coalesce(l.r.std_error, 0), 4) = round(coalesce(r.r.std_error, 0), 4)
             AND round(coalesce(l.r.maf_frequency, 0), 4) = round(coalesce(r.r.maf_frequency, 0), 4)
             AND l.r.orientation IS NOT DISTINCT FROM r.r.orientation
             AND l.r.maf_sample_size IS NOT DISTINCT FROM r.r.maf_sample_size
             AND l.r.het_type IS NOT DISTINCT FROM r.r.het_type
             AND l.r.snp_class IS NOT DISTINCT FROM r.r.snp_class
             AND l.r.snp_type IS NOT DISTINCT FROM r.r.snp_type
             AND l.r.mol_type IS NOT DISTINCT FROM r.r.mol_type
             AND l.r.genotype IS NOT DISTINCT FROM r.r.genotype
             AND l.r.map_loc_count IS NOT DISTINCT FROM r.r.map_loc_count
             AND l.r.function_class IS NOT DISTINCT FROM r.r.function_class
             AND l.r.maf_allele IS NOT DISTINCT FROM r.r.maf_allele
             AND l.r.ancestral_allele IS NOT DISTINCT FROM r.r.ancestral_allele
             AND l.r.clinical_significance IS NOT DISTINCT FROM r.r.clinical_significance
             AND l.r.ref_allele IS NOT DISTINCT FROM r.r.ref_allele THEN 'same'
            ELSE 'changed' END AS status
FROM l FULL OUTER JOIN r
  ON l.chromosome IS NOT DISTINCT FROM r.chromosome AND l.position IS NOT DISTINCT FROM r.position
 AND l.snp_name IS NOT DISTINCT FROM r.snp_name AND l.map_key IS NOT DISTINCT FROM r.map_key
 AND l.allele IS NOT DISTINCT FROM r.allele""")

VARIANT_SUMMARY_SCAN_SQL = """
SELECT variant_id, allele, coalesce(avg_hetro_score, 0) AS avg_hetro_score, chromosome,
       coalesce(maf_frequency, 0) AS maf_frequency, coalesce(maf_sample_size, 0) AS maf_sample_size,
       coalesce(map_key, 0) AS map_key, coalesce(orientation, 0) AS orientation, coalesce(position, 0) AS position,
       snp_name, source, coalesce(std_error, 0) AS std_error
FROM variant_rows"""
