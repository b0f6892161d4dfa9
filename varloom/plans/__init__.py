"""Whole jobs over a table folder: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``records`` holds the record-level reports, ``load`` the variant load,
``genome`` the genome jobs, ``maintenance`` the table-maintenance jobs and
``tracks`` the genome-browser track build.
"""
