"""Command-line entry for the batch jobs.

Each subcommand runs one job over a table folder and writes its result to a
path. Master, executors and the checkpoint folder come from the session
configuration, so on a cluster the module is started by ``spark-submit``
(with the package shipped as ``--py-files varloom.zip``)::

    spark-submit --py-files varloom.zip varloom/__main__.py load --tables /data/tables --map-key 17
    spark-submit --py-files varloom.zip varloom/__main__.py export --tables /data/tables --out /data/positions
    spark-submit --py-files varloom.zip varloom/__main__.py import --tables /data/tables \
        --positions /data/remapped --map-key 13 --rejected /data/remapped_rejected
    spark-submit --py-files varloom.zip varloom/__main__.py tracks --tables /data/tables --out /data/tracks \
        --label Rnor_6.0 --label Rn_Celera

and locally as ``python -m varloom <command> ...``. Appends (load, import)
go to the table folder itself unless ``--into`` names another folder; jobs
that change rows (up-convert, minor-allele updates) write a new table version
and never rewrite the stored table.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from varloom.operators.maintenance import apply_minor_allele_updates, diff_releases, release_rows
from varloom.operators.quality import SKIPS
from varloom.operators.records import DEFAULT_GROUP_LABEL
from varloom.operators.tracks import DEFAULT_LABELS
from varloom.plans import load, maintenance, quality, tracks
from varloom.plans.genome import scan_genome
from varloom.plans.release_folder import load_release
from varloom.session import build_session
from varloom.sources.fasta import fasta_tiles
from varloom.sources.genome import TILE_WIDTH, store_genome, stored_genome
from varloom.sources.files import select_load_records
from varloom.sources.positions import read_position_files, rejected_positions
from varloom.sources.store import LoadTables, file_names
from varloom.sources.tables import MAF_UPDATE_DDL, read_table


def _load(spark: SparkSession, args) -> dict:
    tables = LoadTables.over([args.tables], args.into) if args.into else LoadTables.at(args.tables)
    records = select_load_records(read_table(spark, args.tables, "rs_records"))
    if args.genome:
        tiles, width = stored_genome(spark, args.genome, args.map_key), args.width
    else:
        tiles, width = load.genome_tiles(spark, args.tables, args.map_key)
    result = load.run_load(spark, records, tiles, width, tables, args.source, args.map_key, args.group_label,
                           clinical_only=args.clinical_only, dump_path=args.dump,
                           per_locus_chromosome=args.per_locus_chromosome)
    result.release()
    return {**result.counts, "skipped": [dict(zip(("file_chr", *SKIPS), row)) for row in result.skipped]}


def _load_release(spark: SparkSession, args) -> dict:
    tables = LoadTables.at(args.tables)
    if args.genome:
        tiles, width = stored_genome(spark, args.genome, args.map_key), args.width
    else:
        tiles, width = load.genome_tiles(spark, args.tables, args.map_key)
    result = load_release(spark, args.folder, args.staging, args.tracks, tiles, width, tables, args.source, args.map_key,
                          args.group_label, tuple(args.label) if args.label else DEFAULT_LABELS, args.strain_names,
                          clinical_only=args.clinical_only, dump_path=args.dump,
                          per_locus_chromosome=args.per_locus_chromosome)
    result.release()
    return {**result.counts, "tracks": len(file_names(spark, args.tracks)),
            "skipped": [dict(zip(("file_chr", *SKIPS), row)) for row in result.skipped]}


def _export(spark: SparkSession, args) -> dict:
    table = read_table(spark, args.tables, "variant_rows")
    lines = maintenance.run_export(spark, table, args.out, args.source, args.map_key)
    return {"lines": lines.count()}


def _import(spark: SparkSession, args) -> dict:
    store = maintenance.variant_store(args.tables, args.into or args.tables)
    lines = read_position_files(spark, args.positions)
    appended = maintenance.run_import(spark, lines, store, args.source, args.map_key,
                                      null_safe_key=args.null_safe)
    counts = {"appended": appended.count()}
    if args.rejected:
        rejected = rejected_positions(lines)
        rejected.write.mode("errorifexists").parquet(args.rejected)
        counts["rejected"] = spark.read.parquet(args.rejected).count()
    return counts


def _up_convert(spark: SparkSession, args) -> dict:
    table = read_table(spark, args.tables, "variant_rows")
    out = maintenance.run_up_convert(spark, table, args.out, args.source, args.from_key, args.to_key)
    return {"rows": out.count()}


def _update_maf(spark: SparkSession, args) -> dict:
    table = read_table(spark, args.tables, "variant_rows")
    updates = spark.read.schema(MAF_UPDATE_DDL).parquet(args.updates)
    maintenance.write_table_version(apply_minor_allele_updates(table, updates), args.out)
    return {"rows": maintenance.read_table_version(spark, args.out).count()}


def _diff(spark: SparkSession, args) -> dict:
    table = read_table(spark, args.tables, "variant_rows")
    diff = diff_releases(release_rows(table, args.left_source, args.map_key),
                         release_rows(table, args.right_source, args.map_key))
    diff.write.mode("errorifexists").parquet(args.out)
    written = spark.read.parquet(args.out)
    return {r.status: r["count"] for r in written.groupBy("status").count().collect()}


def _tracks(spark: SparkSession, args) -> dict:
    labels = tuple(args.label) if args.label else DEFAULT_LABELS
    tracks.build_tracks(spark, args.tables, args.out, labels, per_locus_types=args.per_locus_types,
                        strain_names=args.strain_names)
    written = tracks.read_tracks(spark, args.out)
    return {"files": written.select("file_name").distinct().count(), "lines": written.count()}


def _quality(spark: SparkSession, args) -> dict:
    quality.flag_anomalies(spark, args.tables, args.group_label).write.mode("errorifexists").parquet(args.out)
    written = spark.read.parquet(args.out)
    return {r.reason: r["count"] for r in written.groupBy("reason").count().collect()}


def _genome(spark: SparkSession, args) -> dict:
    if args.fasta:
        tiles = fasta_tiles(spark, args.fasta, args.map_key, args.width)
    else:
        tiles = scan_genome(spark, args.tables, args.width)
    store_genome(tiles, args.out, args.map_key, args.buckets)
    return {"tiles": stored_genome(spark, args.out, args.map_key).count()}


def parser() -> argparse.ArgumentParser:
    """The argument parser of every subcommand."""
    top = argparse.ArgumentParser(prog="varloom", description="Spark jobs for genetic-variant releases.")
    sub = top.add_subparsers(dest="command", required=True)

    def job(name: str, run, help_text: str, tables: bool = True) -> argparse.ArgumentParser:
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--tables", required=tables, help="folder holding one Parquet dataset per table")
        p.set_defaults(run=run)
        return p

    def load_options(p: argparse.ArgumentParser) -> None:
        p.add_argument("--source", default=load.DEFAULT_SOURCE)
        p.add_argument("--map-key", type=int, default=load.DEFAULT_MAP_KEY)
        p.add_argument("--group-label", default=DEFAULT_GROUP_LABEL)
        p.add_argument("--clinical-only", action="store_true")
        p.add_argument("--per-locus-chromosome", action="store_true",
                       help="store each placement under its own component's chromosome")
        p.add_argument("--dump", help="write the audit file of every candidate row here")
        p.add_argument("--genome", help="genome that the genome command stored, instead of the genome_lines table")
        p.add_argument("--width", type=int, default=TILE_WIDTH, help="bases per tile of the stored genome")

    p = job("load", _load, "load variant records as guarded appends to the variant and side tables")
    p.add_argument("--into", help="append to this folder instead of the table folder")
    load_options(p)

    p = job("load-release", _load_release, "load a folder of gzipped release files and write its tracks")
    p.add_argument("--folder", required=True, help="folder with ds_ch<c>.xml.gz and gt_chr<c>.xml.gz")
    p.add_argument("--staging", required=True, help="new folder for the release's record tables")
    p.add_argument("--tracks", required=True, help="new folder for the track files")
    p.add_argument("--label", action="append", help="assembly label to build tracks for (repeatable)")
    p.add_argument("--strain-names", action="store_true")
    load_options(p)

    p = job("export", _export, "write one release's positions on one assembly as a position file")
    p.add_argument("--out", required=True)
    p.add_argument("--source", default=maintenance.DEFAULT_SOURCE)
    p.add_argument("--map-key", type=int, default=maintenance.FROM_MAP_KEY)

    p = job("import", _import, "append skeleton rows for the lines of remapped position files")
    p.add_argument("--positions", required=True, nargs="+", help="position files or folders")
    p.add_argument("--into", help="append to this folder instead of the table folder")
    p.add_argument("--source", default=maintenance.DEFAULT_SOURCE)
    p.add_argument("--map-key", type=int, default=maintenance.TO_MAP_KEY)
    p.add_argument("--null-safe", action="store_true", help="store each key once; a rerun adds nothing")
    p.add_argument("--rejected", help="write unusable lines with their reason here")

    p = job("up-convert", _up_convert, "copy annotations from one assembly's rows to another's")
    p.add_argument("--out", required=True, help="location of the new table version")
    p.add_argument("--source", default=maintenance.DEFAULT_SOURCE)
    p.add_argument("--from-key", type=int, default=maintenance.FROM_MAP_KEY)
    p.add_argument("--to-key", type=int, default=maintenance.TO_MAP_KEY)

    p = job("update-maf", _update_maf, "apply minor-allele updates, writing a new table version")
    p.add_argument("--updates", required=True, help="Parquet dataset of requested updates")
    p.add_argument("--out", required=True, help="location of the new table version")

    p = job("diff", _diff, "compare two releases of the variant table on one assembly")
    p.add_argument("--left-source", required=True)
    p.add_argument("--right-source", required=True)
    p.add_argument("--map-key", type=int, required=True)
    p.add_argument("--out", required=True)

    p = job("tracks", _tracks, "write GFF3 genome-browser tracks")
    p.add_argument("--out", required=True)
    p.add_argument("--label", action="append", help="assembly label to build (repeatable)")
    p.add_argument("--per-locus-types", action="store_true")
    p.add_argument("--strain-names", action="store_true")

    p = job("quality", _quality, "write the data-quality report of the load inputs")
    p.add_argument("--out", required=True)
    p.add_argument("--group-label", default=DEFAULT_GROUP_LABEL)

    p = job("genome", _genome, "store one assembly's genome as tiles that loads look bases up in", tables=False)
    p.add_argument("--fasta", nargs="+", help="FASTA files to read instead of the genome_lines table")
    p.add_argument("--map-key", type=int, default=load.DEFAULT_MAP_KEY)
    p.add_argument("--width", type=int, default=TILE_WIDTH)
    p.add_argument("--buckets", type=int, default=200, help="about as many as a load's shuffle partitions")
    p.add_argument("--out", required=True)
    return top


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> dict:
    """Run one subcommand; print and return its counts as one JSON line."""
    args = parser().parse_args(argv)
    if args.command == "genome" and not (args.fasta or args.tables):
        parser().error("genome needs --fasta or --tables")
    session = spark or build_session(app_name=f"varloom-{args.command}")
    counts = args.run(session, args)
    print(json.dumps({"command": args.command, **counts}, sort_keys=True))
    return counts
