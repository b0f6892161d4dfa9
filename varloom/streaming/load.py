"""The variant load as a Structured Streaming job.

Record files arriving in a folder are picked up as a file stream. Candidate rows and
their side pairs are built in the stream's own plan, and Spark's state store keeps the
keys that were let through. So a micro-batch reads its own files and appends what is
new; it never reads the stored tables, however large they have grown.

The keys stored before the stream began enter the state with the first micro-batch.
The stream's checkpoint remembers the files and keys it has seen, so each file is
loaded once and a restarted stream resumes where it stopped. Only two kinds of
micro-batch are compared with the stored tables: the first one, and one that was begun
before and may have been stored in part.

A key that arrives several times is stored on its first arrival. While a stream is in
use, nothing else may append rows of its release and assembly.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.operators.records import DEFAULT_GROUP_LABEL, with_merge_history
from varloom.operators.numbering import number_staged
from varloom.operators.tables import absent_from
from varloom.plans.load import (DEFAULT_MAP_KEY, DEFAULT_SOURCE, candidate_rows, genome_tiles, load_records, passing_records)
from varloom.session import new_folder, new_work_dir, remove_folder, staged
from varloom.sources.files import select_load_records
from varloom.sources.store import LoadTables, is_folder, move, note_once, path_exists
from varloom.sources.tables import (HGVS_SCHEMA, MERGE_SCHEMA, RS_RECORD_DDL, VARIANT_KEY, VARIANT_NAMES, VARIANT_SCHEMA,
                                    table_path)

# The tables a stream appends to, with the columns of each that make a row new.
KEYS = {"variants": VARIANT_KEY, "hgvs": ["snp_name", "hgvs_name"], "merges": ["snp_name", "old_snp_name"]}
SCHEMAS = {"variants": VARIANT_SCHEMA, "hgvs": HGVS_SCHEMA, "merges": MERGE_SCHEMA}


def record_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                  files_per_batch: int | None = None) -> DataFrame:
    """Selected records of the record files arriving in ``folder`` whose names match ``pattern``."""
    reader = spark.readStream.schema(RS_RECORD_DDL).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return select_load_records(reader.parquet(folder))


def _key(kind: str, row: Column) -> Column:
    """One text for a row's key; null if a part is null, since such a key equals no other."""
    parts = [row[name].cast("string") for name in KEYS[kind]]
    whole = F.concat_ws("\u0001", F.lit(kind), *parts)
    missing = parts[0].isNull()
    for part in parts[1:]:
        missing = missing | part.isNull()
    return F.when(~missing, whole)


def _rows_to_store(candidates: DataFrame) -> DataFrame:
    """A row for each candidate, HGVS name and merge pair: its key, and the table's columns in a struct of that table's name."""
    snp = F.col("snp_name")
    rows = {"variants": F.array(F.struct(*VARIANT_NAMES)),
            "hgvs": F.transform(F.filter("hgvs", lambda h: h.isNotNull()), lambda h: F.struct(snp.alias("snp_name"), h.alias("hgvs_name"))),
            "merges": F.transform("merges", lambda m: F.struct(snp.alias("snp_name"), m["old_snp_name"].alias("old_snp_name"),
                                                               m["build_id"].alias("build_id")))}

    def entries(kind: str) -> Column:
        """The rows of one table, each in its own field; the other tables' fields are null."""
        found = F.transform(rows[kind], lambda r: F.struct(_key(kind, r).alias("key"), *[
            (r if name == kind else F.lit(None)).cast(schema).alias(name) for name, schema in SCHEMAS.items()]))
        return F.coalesce(found, F.array())

    place = F.concat_ws(" ", "rec_ord", "locus_ord", "allele_ord")
    return candidates.select(place.alias("place"), F.inline(F.concat(*map(entries, rows))))


def stream_load(records: DataFrame, tiles: DataFrame, tile_width: int, tables: LoadTables,
                checkpoint_location: str, source: str = DEFAULT_SOURCE, map_key: int = DEFAULT_MAP_KEY,
                group_label: str = DEFAULT_GROUP_LABEL, available_now: bool = True,
                batch_limit: int | None = None):
    """Start the load stream; each micro-batch appends its new rows to ``tables``.

    With ``available_now`` the stream processes what has arrived and stops.
    ``batch_limit`` stops the stream after that many micro-batches in this
    run, as an interruption would; a later start resumes from the checkpoint.
    """
    spark, done = records.sparkSession, {"batches": 0}
    seeds = f"{checkpoint_location}-stored-keys"

    def stored(kind: str) -> DataFrame:
        rows = getattr(tables, kind).read(spark)
        return rows.where((F.col("source") == source) & (F.col("map_key") == map_key)) if kind == "variants" else rows

    if not path_exists(spark, seeds):
        keys = [stored(kind).select(_key(kind, F.struct("*")).alias("key")) for kind in KEYS]
        written = new_folder(*seeds.rsplit("/", 1))
        keys[0].unionByName(keys[1]).unionByName(keys[2]).where("key is not null").write.parquet(written)
        move(spark, written, seeds)  # whole or not at all

    passing = with_merge_history(passing_records(load_records(records, group_label)))
    found = _rows_to_store(candidate_rows(passing, tiles, tile_width, source, map_key, group_label, carry=("hgvs", "merges")))
    known = spark.readStream.schema("key string").parquet(seeds)
    # Rows without a whole key are all new; their place in the release tells them apart.
    rows = found.unionByName(known, allowMissingColumns=True).withColumn("place", F.when(F.col("key").isNull(), F.col("place")))
    fresh = rows.dropDuplicates(["key", "place"])

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_limit is not None and done["batches"] >= batch_limit:
            raise _Interrupted(batch_id)
        session = batch.sparkSession
        # A key that met its stored twin in the first micro-batch may have won, and a batch begun before may be stored in part.
        compared = not note_once(session, f"{checkpoint_location}-begun/{batch_id}") or batch_id == 0
        work = new_work_dir(session, "batch")
        new = staged(batch, f"{work}/rows")
        for kind, key in KEYS.items():
            table = getattr(tables, kind)
            part = new.where(F.col(kind).isNotNull()).select(f"{kind}.*")
            if compared:
                part = absent_from(part, stored(kind), key)
            if kind == "variants":
                part = number_staged(part, f"{work}/variants", "_number")
                part = part.withColumn("variant_id", F.col("_number") + table.take_ids(session, part.count()))
            table.append(part)
        remove_folder(session, work)
        done["batches"] += 1

    writer = fresh.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


class _Interrupted(RuntimeError):
    """Raised inside a micro-batch to stop a stream on purpose."""


def run_stream_until_done(query) -> bool:
    """Wait for a stream; True when it finished, False when it was interrupted on purpose."""
    try:
        query.awaitTermination()
        return True
    except Exception as err:
        if "_Interrupted" in str(err) or isinstance(err, _Interrupted):
            return False
        raise


# Job over a table folder.

def stream_load_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key columns of every variant row a streamed load appends over the folder's record files."""
    work = new_work_dir(spark, "stream")
    tables = LoadTables.over([tables_dir], work)
    tiles, width = genome_tiles(spark, tables_dir, DEFAULT_MAP_KEY)
    path = table_path(tables_dir, "rs_records")
    if is_folder(spark, path):
        records = record_stream(spark, path, pattern="*")
    else:  # a stream reads folders; the pattern picks the table's only file
        records = record_stream(spark, tables_dir, pattern=table_path("", "rs_records").lstrip("/"))
    query = stream_load(records, tiles, width, tables, f"{work}/_stream_checkpoint")
    run_stream_until_done(query)
    # Only the stream's own appends; a stream that stored nothing leaves no folder.
    appended = replace(tables.variants, read_paths=()).read(spark)
    return appended.select(*VARIANT_KEY).withColumn("map_key", F.col("map_key").cast("int"))
