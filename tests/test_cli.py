"""The command-line jobs, run in-process against the test session."""

from __future__ import annotations

import os

from varloom.cli import main
from varloom.plans import maintenance
from varloom.sources.tables import read_table


def test_export_then_import_round_trip(spark, sf_small, scratch):
    exported = os.path.join(scratch, "positions")
    counts = main(["export", "--tables", sf_small, "--out", exported], spark)
    assert counts["lines"] == maintenance.export_positions(spark, sf_small).count()
    into = os.path.join(scratch, "imported")
    imported = main(["import", "--tables", sf_small, "--positions", exported, "--into", into,
                     "--rejected", os.path.join(scratch, "rejected")], spark)
    # Every exported row has a chromosome, position and name, so every line imports.
    assert imported == {"appended": counts["lines"], "rejected": 0}
    again = main(["import", "--tables", sf_small, "--positions", exported, "--into", into, "--null-safe"], spark)
    assert again["appended"] == 0


def test_tracks_and_quality_reports(spark, sf_small, scratch):
    written = main(["tracks", "--tables", sf_small, "--out", os.path.join(scratch, "tracks")], spark)
    files = read_table(spark, sf_small, "rs_records").select("file_name").distinct().count()
    assert 0 < written["files"] <= files and written["lines"] > written["files"]
    reasons = main(["quality", "--tables", sf_small, "--out", os.path.join(scratch, "quality")], spark)
    assert reasons and all(n > 0 for n in reasons.values())
