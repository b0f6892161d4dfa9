"""Groups of documents whose sets of word n-grams overlap, by adaptive prefixes.

All shingles have one order, rare ones first. Two sets that are similar enough
share a shingle within a short prefix of each; within prefixes longer by k
they share k more. Each document chooses its own k by what it would cost: a
longer prefix reads more postings but leaves fewer candidates to verify.

Large groups of near copies would make most pairs. So documents are first
compared with one hub, the most typical document that shares a shingle of their
prefix; what verified links connect needs no further comparison. Copies that
differ a little too much from their hub to link with it form a family. Within
a family, documents are joined on what sets them apart from the hub, which
only true partners share. The join on shared shingles runs between families.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.llm.components import connected_components
from varloom.llm.text import (PARTS, SPACE, byte_values, mix, part_of, shingle_hashes, slices, staged, staged_parts, text_bytes,
                              word_hashes, word_starts)
from varloom.session import new_work_dir, remove_folder

VALUES = byte_values(SPACE)

#: Shingles are counted in this many buckets, which travel in segments; the counts only decide the order.
BUCKETS, SEGMENT = 1 << 20, 1 << 12

#: Shared shingles that a document can ask of a partner, at most (a power of two); and what verifying one costs in postings read.
MATCHES, VERIFY = 8, 50

#: Ids of compared documents fall into this many slots, so that a table of bounded size keeps most other texts out of the shuffle.
SLOTS = 1 << 20


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    data, offsets = text_bytes(column)
    starts, firsts = word_starts(data, offsets)
    hashes = word_hashes(data, starts, VALUES)
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        yield np.unique(shingle_hashes(hashes[a:b], words))


def _bucket_counts(documents: DataFrame, words: int) -> np.ndarray:
    """How many documents have a shingle in each bucket, on a logarithmic scale."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            found = [s % np.uint64(BUCKETS) for s in shingle_sets(batch["text"], words)]
            total += np.bincount(np.concatenate(found).astype(np.int64), minlength=BUCKETS)
        parts = total.astype(np.int32).reshape(-1, SEGMENT)
        yield pa.RecordBatch.from_pydict({"segment": pa.array(range(len(parts)), pa.int32()),
                                          "counts": pa.array([p.tobytes() for p in parts], pa.binary())})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(c, np.int32) for c in rows["counts"]], 0, dtype=np.int64)
        level = np.round(4 * np.log2(np.maximum(total, 1))).astype(np.uint8)
        return pd.DataFrame({"segment": rows["segment"].iloc[:1], "levels": [level.tobytes()]})

    rows = (documents.select("text").mapInArrow(count, "segment int, counts binary")
            .groupBy("segment").applyInPandas(add, "segment int, levels binary").collect())
    levels = np.zeros(BUCKETS, np.uint8)
    for row in rows:
        levels[row["segment"] * SEGMENT:(row["segment"] + 1) * SEGMENT] = np.frombuffer(row["levels"], np.uint8)
    return levels


def _prefixes(documents: DataFrame, words: int, num: int, den: int) -> DataFrame:
    """For each document: the size of its set, a key equal for equal sets, matches asked of partners and its longest prefix.

    The last bits of a prefix's shingle give way to how far it stands beyond the shortest prefix.
    """
    shared = documents.sparkSession.sparkContext.broadcast(_bucket_counts(documents, words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = shared.value
        for batch in slices(batches):
            sizes, keys, matches, prefixes, common = [], [], [], [], []
            for shingles in shingle_sets(batch["text"], words):
                n = len(shingles)
                level = levels[(shingles % np.uint64(BUCKETS)).astype(np.int64)]
                need = -(-num * n // den)
                order = np.lexsort((shingles, level))[:n - need + MATCHES]
                extra = np.maximum(np.arange(len(order)) - (n - need), 0).astype(np.uint64)
                read = np.cumsum(2.0 ** (level[order] / 4.0))[n - need:n - need + max(1, min(MATCHES, need))]
                asked = np.arange(1, len(read) + 1)
                sizes.append(n)
                keys.append(np.array([shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)]).tobytes())
                matches.append(int(np.argmin(read + read / asked * VERIFY)) + 1 if n else 0)
                prefixes.append((shingles[order] // np.uint64(MATCHES) * np.uint64(MATCHES) + extra).view(np.int64))
                common.append(float(level.mean()) if n else 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(sizes, pa.int32()), pa.array(keys, pa.binary()), pa.array(matches, pa.int32()),
                 pa.array(common, pa.float32()), pa.array(prefixes, pa.list_(pa.int64()))],
                ["doc", "size", "key", "matches", "common", "prefix"])

    return documents.select("doc", "text").mapInArrow(
        run, "doc long, size int, key binary, matches int, common float, prefix array<long>")


def _sets(documents: DataFrame, words: int) -> DataFrame:
    """The whole shingle set of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [s.view(np.int64) for s in shingle_sets(batch["text"], words)]
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(sets, pa.list_(pa.int64()))], ["doc", "shingles"])

    return documents.select("doc", "text").mapInArrow(run, "doc long, shingles array<long>")


def _compared_sets(pairs: DataFrame, column: str, documents: DataFrame, words: int) -> DataFrame:
    """The whole shingle sets of the documents in one column of the pairs, and of no others."""
    compared = pairs.select(F.col(column).alias("doc")).distinct()
    slot = F.pmod(F.xxhash64("doc"), F.lit(SLOTS)).alias("slot")
    near = documents.select("*", slot).join(F.broadcast(compared.select(slot).distinct()), "slot", "left_semi")
    return _sets(near.join(compared, "doc", "left_semi"), words)


def _with_sets(pairs: DataFrame, documents: DataFrame, words: int) -> Iterator[DataFrame]:
    """The pairs (a, b) with their sets x and y, in parts. Sets take more room than texts, so each part makes its own anew."""
    for k in range(PARTS):
        some = pairs.where(part_of("a", k))
        yield (some.join(_compared_sets(some, "a", documents, words).toDF("a", "x"), "a")
               .join(_compared_sets(some, "b", documents, words).toDF("b", "y"), "b"))


def _overlaps(pairs: DataFrame, documents: DataFrame, words: int) -> DataFrame:
    """The pairs with how many shingles they share and how many they have together, staged."""
    common = F.size(F.array_intersect("x", "y")).cast("long")
    counts = [common.alias("shared"), (F.size("x") + F.size("y") - common).alias("all")]
    return staged_parts((part.select(*pairs.columns, *counts) for part in _with_sets(pairs, documents, words)), "compared")


def _family_pairs(members: DataFrame, documents: DataFrame, words: int, num: int, den: int) -> DataFrame:
    """Pairs (a, b) of different groups within a family that may link, found by what sets each apart from the hub.

    members has doc, hub, group and open: whether the document's group is not
    the hub's. An open document differs from the hub by more than a link
    allows. If another one links with it, more than half of what sets that one
    apart (less or more by the difference in size) must therefore be common to
    both. So a prefix of the differences meets every partner. Shingles that the
    hub lacks come first in it: even in a large family few documents share them.
    """
    least = F.floor((F.size("apart") * (den + num) + (F.col("hub_size") - F.col("size")) * (den - num)) / F.lit(2 * (den + num))) + 1

    def differences(compared: DataFrame) -> DataFrame:
        apart = F.concat(F.sort_array(F.array_except("x", "y")), F.sort_array(F.array_except("y", "x")))
        return (compared.select(F.col("a").alias("doc"), F.col("b").alias("hub"), "group", "open", F.size("x").alias("size"), F.size("y").alias("hub_size"), apart.alias("apart"))
                .select("doc", "hub", "group", "open", "size", (F.size("apart") - least).alias("last"), F.posexplode("apart").alias("place", "shingle"))
                .withColumn("inside", F.col("place") <= F.col("last")).where("open or inside").drop("place", "last"))

    entries = staged_parts(map(differences, _with_sets(members.withColumnsRenamed({"doc": "a", "hub": "b"}), documents, words)), "differences")
    r, s = entries.where("inside").alias("r"), entries.where("open").alias("s")
    return (r.join(s, (F.col("r.hub") == F.col("s.hub")) & (F.col("r.shingle") == F.col("s.shingle")) & (F.col("r.group") != F.col("s.group"))
                   & (F.col("r.size") * num <= F.col("s.size") * den) & (F.col("s.size") * num <= F.col("r.size") * den)
                   & (~F.col("r.open") | (F.col("s.inside") & (F.col("r.doc") < F.col("s.doc")))))
            .select(F.col("r.doc").alias("a"), F.col("s.doc").alias("b")).distinct())


def similar_groups(documents: DataFrame, words: int = 5, num: int = 80, den: int = 100, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Groups of documents connected by links between sets of word shingles with a Jaccard similarity of at least num / den.

    Words are runs without ASCII white space, blind to the case of A-Z. A text
    of fewer words than a shingle has its whole sequence as its only one; one
    without words, or null, has none and is linked with nothing. Returns, one
    row per input row, id_column (a long, not null), n_shingles long and
    component_id long: the smallest id reachable by links. Ids don't repeat.
    Other columns are ignored.
    """
    documents = documents.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    spark, path = documents.sparkSession, new_work_dir(documents.sparkSession, "prefixes")
    prefixes = staged_parts([_prefixes(documents, words, num, den)], "prefixes", path)
    filled = prefixes.where("size > 0")
    same = filled.groupBy("key").agg(F.min("doc").alias("first"))
    members = staged(prefixes.select("doc", "size", "key").join(same, "key", "left").select("doc", "size", "first"), "members")

    bits = MATCHES.bit_length() - 1

    def needed(size: Column) -> Column:
        return F.ceil(size * num / F.lit(den))

    def shared_postings(part: int) -> DataFrame:
        """Where one part of all shingles stands in prefixes, without those of one document."""
        entries = F.filter("prefix", lambda e: F.pmod(F.shiftright(e, bits), F.lit(PARTS)) == part)
        postings = (filled.select("doc", "key", entries.alias("prefix")).join(same, [filled["key"] == same["key"], filled["doc"] == same["first"]], "left_semi")
                    .select("doc", F.explode("prefix").alias("entry")))
        shingle = F.shiftright("entry", bits)
        often = postings.groupBy(shingle.alias("shingle")).agg(F.count("*").alias("n")).where("n > 1").select("shingle")
        shared = postings.join(often, shingle == often["shingle"]).select("doc", "shingle", F.pmod("entry", F.lit(MATCHES)).cast("byte").alias("extra"))
        return shared.join(filled.select("doc", "size", "matches", "common"), "doc")

    postings = staged_parts(map(shared_postings, range(PARTS)), "postings")
    remove_folder(spark, path)

    # A shingle's hub is the document whose shingles are the most common ones. In a group of near
    # copies that is the original or close to it, which all are similar to, unlike one another.
    # Of the hubs of its shingles, each document is compared with the most typical one.
    typical = F.struct((-F.col("common")).alias("rank"), F.xxhash64("doc").alias("tie"), "doc", "size")
    pairs = (postings.join(postings.groupBy("shingle").agg(F.min(typical).alias("hub")), "shingle").where("doc != hub.doc")
             .where((needed(F.col("size")) <= F.col("hub.size")) & (needed(F.col("hub.size")) <= F.col("size")))
             .groupBy(F.col("doc").alias("a")).agg(F.min("hub")["doc"].alias("b")))
    pairs = staged(pairs, "pairs")
    compared = _overlaps(pairs, documents, words)
    links = compared.where(F.col("shared") * den >= F.col("all") * num).select("a", "b")
    groups = staged(connected_components(links), "groups").select(F.col("node").alias("doc"), F.col("component").alias("group"))

    # A family is a hub with the documents that share at least a quarter of all shingles with it.
    families = compared.where("4 * shared >= all").select(F.col("a").alias("doc"), F.col("b").alias("hub"))
    known = families.join(groups, "doc", "left").withColumn("group", F.coalesce("group", "doc"))
    known = known.join(groups.withColumnsRenamed({"doc": "hub", "group": "hub_group"}), "hub", "left")
    known = staged(known.withColumn("open", F.col("group") != F.coalesce("hub_group", "hub")).drop("hub_group"), "families")
    within = _family_pairs(known.join(known.where("open").select("hub").distinct(), "hub", "left_semi"), documents, words, num, den)

    postings = postings.join(groups, "doc", "left").join(known.select("doc", "hub"), "doc", "left")
    postings = postings.withColumns({"group": F.coalesce("group", "doc"), "family": F.coalesce("hub", "doc")}).drop("hub")
    mixed = (postings.groupBy("shingle").agg(*[f(c).alias(f"{n}_{c}") for c in ("group", "family") for n, f in (("low", F.min), ("high", F.max))])
             .where("low_group != high_group and low_family != high_family"))
    open_postings = staged(postings.join(mixed.select("shingle"), "shingle"), "postings")
    r, s = open_postings.alias("r"), open_postings.alias("s")
    later = (F.col("s.size") < F.col("r.size")) | ((F.col("s.size") == F.col("r.size")) & (F.col("s.doc") < F.col("r.doc")))
    between = (r.join(s, (F.col("r.shingle") == F.col("s.shingle")) & (F.col("r.group") != F.col("s.group")) & (F.col("r.family") != F.col("s.family"))
                      & later & (needed(F.col("r.size")) <= F.col("s.size"))
                      & (F.col("r.extra") < F.col("r.matches")) & (F.col("s.extra") < F.col("r.matches")))
               .groupBy(F.col("r.doc").alias("a"), F.col("s.doc").alias("b")).agg(F.count("*").alias("n"), F.first("r.matches").alias("least"))
               .where("n >= least").select("a", "b"))
    pairs = staged(within.unionByName(between), "pairs")
    found = _overlaps(pairs, documents, words).where(F.col("shared") * den >= F.col("all") * num)
    groups = connected_components(links.unionByName(found.select("a", "b")))
    return (members.join(groups, members["first"] == groups["node"], "left")
            .select(F.col("doc").alias(id_column), F.col("size").cast("long").alias("n_shingles"),
                    F.coalesce("component", "first", "doc").alias("component_id")))
