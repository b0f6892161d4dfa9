"""Data-quality report of the load inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varloom.operators.quality import flag_genotype_anomalies, flag_record_anomalies
from varloom.operators.records import DEFAULT_GROUP_LABEL
from varloom.plans.records import CHECKED_RECORDS_CTE, checked_records
from varloom.sources.tables import read_table


def flag_anomalies(spark: SparkSession, tables_dir: str, group_label: str = DEFAULT_GROUP_LABEL) -> DataFrame:
    """One row per record and reason for suspicious loci, mismatches, bad numbers and repeated genotypes."""
    records = flag_record_anomalies(checked_records(spark, tables_dir, group_label), group_label)
    genotypes = flag_genotype_anomalies(read_table(spark, tables_dir, "genotype_records"))
    return records.unionByName(genotypes)


# Reference SQL (DuckDB dialect), written independently of the DataFrame code
# as its check, over tables registered under their names.

_INT = "(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS INTEGER) IS NOT NULL)"
_NUM = ("regexp_full_match({x}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')")

FLAG_ANOMALIES_SQL = "WITH" + CHECKED_RECORDS_CTE + f""",
comps AS (
  SELECT rec_ord, flatten(list_transform(list_filter(coalesce(Assembly, []), lambda a: a._groupLabel = 'Rnor_6.0'),
                                         lambda a: coalesce(a.Component, []))) AS cs
  FROM selected),
comp AS (SELECT rec_ord, c FROM (SELECT rec_ord, unnest(cs) AS c FROM comps) WHERE c._start <> ''),
maploc AS (SELECT rec_ord, c, unnest(c.MapLoc) AS m FROM comp),
reasons AS (
  SELECT rec_ord, 'reverse_contig' AS reason FROM comp WHERE c._orientation <> 'fwd'
  UNION SELECT rec_ord, 'multi_locus_component' FROM comp WHERE len(c.MapLoc) > 1
  UNION SELECT rec_ord, 'from_after_to' FROM maploc
        WHERE {_INT.format(x='m._asnFrom')} AND {_INT.format(x='m._asnTo')}
          AND TRY_CAST(m._asnFrom AS INTEGER) > TRY_CAST(m._asnTo AS INTEGER)
  UNION SELECT rec_ord, 'bad_coordinate' FROM comp
        WHERE NOT {_INT.format(x='c._start')}
  UNION SELECT rec_ord, 'bad_coordinate' FROM maploc
        WHERE (m._asnFrom <> '' AND NOT {_INT.format(x='m._asnFrom')}) OR m._orient IS NULL
           OR ({_INT.format(x='c._start')} AND {_INT.format(x='m._asnFrom')}
               AND TRY_CAST(c._start AS BIGINT) + TRY_CAST(m._asnFrom AS BIGINT) + 1 NOT BETWEEN -2147483648 AND 2147483647)
  UNION SELECT rec_ord, 'chromosome_mismatch' FROM checked WHERE chromosome IS DISTINCT FROM file_chr
  UNION SELECT rec_ord, 'bad_number' FROM (SELECT rec_ord, unnest(Het) AS h FROM selected)
        WHERE (h._value IS NOT NULL AND NOT {_NUM.format(x='h._value')})
           OR (h._stdError IS NOT NULL AND NOT {_NUM.format(x='h._stdError')})
  UNION SELECT rec_ord, 'bad_number' FROM (SELECT rec_ord, unnest(Frequency) AS f FROM selected)
        WHERE (f._freq IS NOT NULL AND NOT {_NUM.format(x='f._freq')})
           OR (f._sampleSize IS NOT NULL AND NOT {_INT.format(x='f._sampleSize')})),
genotype_firsts AS (SELECT file_name, _rsId, min(rec_ord) AS first_ord FROM genotype_records GROUP BY ALL)
SELECT 'rs_records' AS source_table, r.rec_ord, 'rs' || s._rsId AS snp_name, r.reason
FROM reasons r JOIN selected s USING (rec_ord)
UNION ALL
SELECT DISTINCT 'genotype_records', g.rec_ord, 'rs' || g._rsId, 'duplicate_genotype'
FROM genotype_records g JOIN genotype_firsts f USING (file_name, _rsId)
WHERE g.rec_ord > f.first_ord"""
