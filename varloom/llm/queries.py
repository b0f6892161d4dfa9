"""The operators applied to the tables of a folder: each query takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.llm.bpe import decode_documents, encode_documents
from varloom.llm.centroids import cluster_vectors
from varloom.llm.decontamination import find_benchmark_passages
from varloom.llm.jaccard_join import similar_groups
from varloom.llm.licenses import scan_licenses
from varloom.llm.periodic_runs import collapse_runs
from varloom.llm.quality import score_quality, train_quality
from varloom.llm.secret_scan import BASE_RULES, find_secrets
from varloom.llm.text import table
from varloom.llm.token_files import read_tokens, write_tokens
from varloom.llm.token_counts import count_tokens, read_pieces
from varloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from varloom.llm.vector_index import nearest_neighbours
from varloom.session import new_work_dir

#: Texts of each label that the toxicity model learns from, at most.
TOXICITY_SAMPLE = 800

#: Good texts and unlabelled texts that the quality model learns from, at most.
QUALITY_SAMPLE = 3000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def word_piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return count_tokens(table(spark, tables_dir, "documents"), read_pieces(tokenizer_file("byte_bpe_50k.json")))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases, labels and a confidence for every document.

    score is 1 where a whole notice stands, 0.5 where only a phrase does.
    """
    found = scan_licenses(table(spark, tables_dir, "documents"))
    starts = F.transform("places", lambda p: p["start"])
    base = F.transform("places", lambda p: p["label"])
    more = F.transform("notices", lambda n: n["label"])

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(base).alias("base_labels"), joined(F.concat(base, more)).alias("labels"),
        F.when(F.size("notices") > 0, 1.0).when(F.size("places") > 0, 0.5).otherwise(0.0).alias("score"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    path = tokenizer_file("word_bpe_49k.json")
    coded = decode_documents(encode_documents(table(spark, tables_dir, "documents"), path), path)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest for the basic kinds, and the spans of all kinds."""
    found = find_secrets(table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                                                     s["end"].cast("string"))), ",")

    kinds = [rule.kind for rule in BASE_RULES]
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in kinds],
                        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark text, and where."""
    return find_benchmark_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def fold(parts: int) -> Column:
    """The part of a document, from 0, that decides whether its labels may be learnt."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _sample(ids: DataFrame, most: int) -> DataFrame:
    """At most so many of the ids, chosen by a hash, so that the choice is the same each time."""
    return ids.orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(most)


def _texts(documents: DataFrame, chosen: DataFrame) -> list:
    """Texts of a bounded sample with the sample's other columns."""
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").collect()


def toxicity_model(documents: DataFrame, labels: DataFrame, most: int = TOXICITY_SAMPLE) -> ToxicityModel:
    """A toxicity model fitted to at most so many labelled documents of each label."""
    known = labels.where("toxic is not null").select("doc_id", "toxic")
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    chosen = _sample(known.where("toxic = 1"), most).unionByName(_sample(known.where("toxic = 0"), most))
    rows = _texts(documents, chosen)
    return train_toxicity([r["text"] for r in rows], [r["toxic"] for r in rows], min(max(share, 0.001), 0.999))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never saw a third of the labels."""
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    scored = score_toxicity(documents, toxicity_model(documents, labels.where(fold(3) != 1)))
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by a model that never saw a fifth of the labels."""
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    known = labels.where((fold(5) != 0) & F.col("quality").isNotNull())
    prior = known.agg(F.avg("quality")).first()[0] or 0.5
    chosen = (_sample(known.where("quality = 1").select("doc_id"), QUALITY_SAMPLE).withColumn("good", F.lit(True))
              .unionByName(_sample(documents.select("doc_id"), QUALITY_SAMPLE).withColumn("good", F.lit(False))))
    rows = _texts(documents, chosen)
    model = train_quality([r["text"] for r in rows if r["good"]], [r["text"] for r in rows if not r["good"]],
                          min(max(prior, 0.001), 0.999))
    return score_quality(documents, model).select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                                                  (F.col("score") >= 0.3).cast("int").alias("predicted"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every 20th one, by largest inner product."""
    return nearest_neighbours(spark, table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_groups(table(spark, tables_dir, "documents"), words=4, num=85, den=100)


def run_report(documents: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one that repeats most, and digests of runs and collapsed text.

    The run with the greatest length / period counts as repeating most, the first one of equals.
    """
    run = "struct<start: bigint, length: bigint, period: bigint>"
    most = F.aggregate("runs", F.lit(None).cast(run), lambda best, r: F.when(
        best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return collapse_runs(documents).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.*",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of the embeddings after ten rounds, with a digest of each vector's centroid."""
    found = cluster_vectors(table(spark, tables_dir, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)).drop("centroid")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document in token files, as read back from them."""
    path = new_work_dir(spark, "tokens")
    write_tokens(table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_tokens(spark, path).select("doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"),
                                           F.crc32("tokens").alias("ids_crc32"))
