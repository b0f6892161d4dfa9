"""Clean a document collection for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. The result
of each is written to the shared folder and read back as the next one's docs.
All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.llm.bpe import encode_documents
from varloom.llm.decontamination import find_benchmark_passages
from varloom.llm.jaccard_join import similar_groups
from varloom.llm.queries import tokenizer_file, toxicity_model
from varloom.llm.secret_scan import redact_secrets
from varloom.llm.text import staged, table
from varloom.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents whose toxicity is below 0.7."""
    scores = score_toxicity(docs, toxicity_model(docs, table(spark, tables_dir, "labels")))
    return docs.join(scores.where("score >= 0.7"), "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group that shares at least 80 % of its five-word shingles."""
    groups = similar_groups(docs)
    return docs.join(groups.where("component_id != doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents without a passage of a benchmark text."""
    found = find_benchmark_passages(docs, table(spark, tables_dir, "benchmark"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return encode_documents(docs, tokenizer_file("word_bpe_49k.json")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of the folder."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
