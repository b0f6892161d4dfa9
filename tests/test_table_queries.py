"""Genome, maintenance, genotype and track queries against their reference SQL."""

from __future__ import annotations

import os

import pytest

from oracle import diff_report, duck_rows, normalized
from varloom.plans import genome as G
from varloom.plans import maintenance as M
from varloom.plans import quality as Q
from varloom.plans import releases as V
from varloom.plans import tracks as T

CASES = {
    "scan_genome": (G.scan_genome, G.SCAN_GENOME_SQL),
    "lookup_reference_base": (G.lookup_reference_base, G.LOOKUP_REFERENCE_BASE_SQL),
    "export_positions": (M.export_positions, M.EXPORT_POSITIONS_SQL),
    "import_positions": (M.import_positions, M.IMPORT_POSITIONS_SQL),
    "import_positions_null_safe": (M.import_positions_null_safe, M.IMPORT_POSITIONS_NULL_SAFE_SQL),
    "import_rejected_lines": (M.import_rejected_lines, M.IMPORT_REJECTED_LINES_SQL),
    "up_convert_annotations": (M.up_convert_annotations, M.UP_CONVERT_ANNOTATIONS_SQL),
    "remap_workflow": (M.remap_workflow, M.REMAP_WORKFLOW_SQL),
    "update_minor_allele": (M.update_minor_allele, M.UPDATE_MINOR_ALLELE_SQL),
    "diff_variant_tables": (M.diff_variant_tables, M.DIFF_VARIANT_TABLES_SQL),
    "variant_summary_scan": (M.variant_summary_scan, M.VARIANT_SUMMARY_SCAN_SQL),
    "flag_anomalies": (Q.flag_anomalies, Q.FLAG_ANOMALIES_SQL),
    "scan_populations": (T.scan_populations, T.SCAN_POPULATIONS_SQL),
    "populations_per_variant": (T.populations_per_variant, T.POPULATIONS_PER_VARIANT_SQL),
    "strain_lists": (T.strain_lists, T.STRAIN_LISTS_SQL),
    "strain_names": (T.strain_names, T.STRAIN_NAMES_SQL),
    "gff3_files": (T.gff3_files, T.GFF3_FILES_SQL),
    "top_validation": (T.top_validation, T.TOP_VALIDATION_SQL),
    "feature_loci": (T.feature_loci, T.FEATURE_LOCI_SQL),
    "hit_classes": (T.hit_classes, T.HIT_CLASSES_SQL),
    "map_weight": (T.map_weight, T.MAP_WEIGHT_SQL),
    "reading_frame": (T.reading_frame, T.READING_FRAME_SQL),
    "feature_types": (T.feature_types, T.FEATURE_TYPES_SQL),
    "trace_retired_variants": (V.trace_retired_variants, V.TRACE_RETIRED_VARIANTS_SQL),
    "audit_remapped_positions": (V.audit_remapped_positions, V.AUDIT_REMAPPED_POSITIONS_SQL),
    "summarize_releases": (V.summarize_releases, V.SUMMARIZE_RELEASES_SQL),
    "strain_overlap": (V.strain_overlap, V.STRAIN_OVERLAP_SQL),
    "export_vcf": (V.export_vcf, V.EXPORT_VCF_SQL),
    "feature_types_per_locus": (T.feature_types_per_locus, T.FEATURE_TYPES_PER_LOCUS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    tables = os.path.join(data_root, folder)
    got = job(spark, tables).collect()
    want = duck_rows(tables, sql)
    assert normalized(got) == normalized(want), diff_report(got, want)
