"""varloom: Spark jobs for genetic-variant releases.

The package turns per-chromosome variant releases (already parsed into nested
records) and a reference genome into the variant, HGVS-name and merge-history
tables, keeps those tables up to date, and builds GFF3 genome-browser tracks.
Every job is a DataFrame plan built from Spark's own functions.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
