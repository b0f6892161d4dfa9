"""Stored tables and parsed release records, read with fixed schemas.

A table folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Schemas are given explicitly so that text columns such as ``chromosome`` stay
text whatever the files look like.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Parsed variant release: one row per Rs element. Attributes carry a leading underscore.
RS_RECORD_DDL = (
    "file_name string, rec_ord bigint, _rsId string, _snpClass string, _snpType string, "
    "_molType string, _genotype string, "
    "Het array<struct<_value:string,_stdError:string,_type:string>>, "
    "Sequence array<struct<_exemplarSs:string,_ancestralAllele:string,Observed:array<string>>>, "
    "Ss array<struct<_ssId:string,_orient:string,_validated:string>>, "
    "Assembly array<struct<_groupLabel:string,_releaseBuild:string,_genomeBuild:string,"
    "Component:array<struct<_chromosome:string,_start:string,_end:string,_orientation:string,"
    "MapLoc:array<struct<_asnFrom:string,_asnTo:string,_orient:string,"
    "FxnSet:array<struct<_fxnClass:string,_mrnaAcc:string,_readingFrame:string>>>>>>,"
    "SnpStat:array<struct<_mapWeight:string>>>>, "
    "MergeHistory array<struct<_rsId:string,_buildId:string>>, hgvs array<string>, "
    "Phenotype array<struct<ClinicalSignificance:array<string>>>, "
    "Frequency array<struct<_freq:string,_sampleSize:string,_allele:string>>"
)
GENOTYPE_RECORD_DDL = (
    "file_name string, rec_ord bigint, _rsId string, "
    "SsInfo array<struct<ByPop:array<struct<_popId:string>>>>"
)
POPULATION_DDL = "file_name string, rec_ord bigint, _popId string, _locPopId string"
GENOME_LINE_DDL = "map_key int, chromosome string, line_no bigint, bases string"

# The variant table: one row per (variant, locus, non-reference allele).
VARIANT_KEY = ["chromosome", "position", "snp_name", "source", "map_key", "allele"]
VARIANT_COLUMNS = [
    ("variant_id", T.LongType()), ("chromosome", T.StringType()), ("position", T.IntegerType()),
    ("avg_hetro_score", T.DoubleType()), ("std_error", T.DoubleType()),
    ("snp_name", T.StringType()), ("source", T.StringType()), ("map_key", T.IntegerType()),
    ("allele", T.StringType()), ("orientation", T.IntegerType()),
    ("maf_frequency", T.DoubleType()), ("maf_sample_size", T.IntegerType()),
    ("het_type", T.StringType()), ("snp_class", T.StringType()), ("snp_type", T.StringType()),
    ("mol_type", T.StringType()), ("genotype", T.StringType()),
    ("map_loc_count", T.IntegerType()), ("function_class", T.StringType()),
    ("maf_allele", T.StringType()), ("ancestral_allele", T.StringType()),
    ("clinical_significance", T.StringType()), ("ref_allele", T.StringType()),
]
VARIANT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in VARIANT_COLUMNS])
VARIANT_NAMES = [n for n, _ in VARIANT_COLUMNS]
# Folders the variant table is partitioned into, and the columns they repeat. The
# chromosome also stays a column, since an empty folder value is read back as null.
VARIANT_PARTITIONS = {"source": "source", "map_key": "map_key", "chrom": "chromosome"}
# Order of rows within a partition folder; it ends in the unique id, so it is total.
VARIANT_SORT = ["position", "variant_id"]

HGVS_SCHEMA = T.StructType([T.StructField("snp_name", T.StringType()),
                            T.StructField("hgvs_name", T.StringType())])
MERGE_SCHEMA = T.StructType([T.StructField("snp_name", T.StringType()),
                             T.StructField("old_snp_name", T.StringType()),
                             T.StructField("build_id", T.IntegerType())])
MAF_UPDATE_DDL = ("ord bigint, map_key int, source string, snp_name string, chromosome string, "
                  "position int, maf_allele string")
POSITION_LINE_DDL = "file_name string, line string"

TABLE_SCHEMAS = {
    "rs_records": RS_RECORD_DDL,
    "genotype_records": GENOTYPE_RECORD_DDL,
    "populations": POPULATION_DDL,
    "genome_lines": GENOME_LINE_DDL,
    "variant_rows": VARIANT_SCHEMA,
    "hgvs_names": HGVS_SCHEMA,
    "merge_history": MERGE_SCHEMA,
    "maf_updates": MAF_UPDATE_DDL,
    "position_lines": POSITION_LINE_DDL,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a table folder with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))
