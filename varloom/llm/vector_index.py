"""Nearest neighbours by inner product from one small-world graph per shard.

Vectors are dealt into shards by a hash. Each shard's graph is a row of flat
arrays: vectors, and for each level the members and a fixed number of
neighbours of each. Queries walk every shard's graph in blocks, all queries of
a block at once, and the shards' results are merged.

Largest inner product becomes least distance by one more component, which
brings every vector to the same length; queries have 0 there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from varloom.llm.text import staged

#: Neighbours of a node on upper levels (twice as many on the lowest) and candidates kept while building and searching.
LINKS, BUILD_WIDTH, SEARCH_WIDTH = 16, 64, 128

#: Shards there are at least, vectors of a shard, and queries of a block.
SHARDS, SHARD_ROWS, BLOCK_ROWS = 24, 20_000, 2048


class SmallWorld:
    """A hierarchical navigable small-world graph in flat arrays.

    ``levels[k]`` holds the neighbours of each node on level k, -1 where there
    is none; nodes are numbered so that those of the upper levels come first.
    """

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray]):
        self.vectors, self.levels = vectors, levels

    @classmethod
    def build(cls, vectors: np.ndarray, batch: int = 64) -> SmallWorld:
        """Insert the vectors in order, a few at once; each level has about a 16th of the nodes below."""
        n = len(vectors)
        sizes = [n]
        while sizes[-1] > 4 * LINKS:
            sizes.append(sizes[-1] // LINKS)
        levels = [np.full((size, LINKS * (1 if k else 2)), -1, np.int32) for k, size in enumerate(sizes)]
        graph = cls(vectors, levels)
        done = 0
        while done < n:
            new = np.arange(done, min(done + min(batch, max(1, done)), n))
            graph._insert(new, done)
            done = int(new[-1]) + 1
        return graph

    def _insert(self, new: np.ndarray, done: int) -> None:
        targets = self.vectors[new]
        for k, links in enumerate(self.levels):
            mine = new[new < len(links)]
            if not len(mine):
                break
            old = min(done, len(links))
            near, score = self.walk(targets[:len(mine)], BUILD_WIDTH, k, old) if old else (np.full((len(mine), 0), -1), np.zeros((len(mine), 0)))
            among = targets[:len(mine)] @ targets[:len(mine)].T
            among[np.triu_indices(len(mine))] = -np.inf
            near = np.concatenate([near, np.where(among > -np.inf, mine[None, :], -1)], 1)
            score = np.concatenate([score, among], 1)
            for row, node in enumerate(mine.tolist()):
                chosen = self._spread(near[row], score[row], links.shape[1] // 2)
                links[node, :len(chosen)] = chosen
                for other in chosen.tolist():
                    free = np.flatnonzero(links[other] < 0)
                    if len(free):
                        links[other, free[0]] = node
                    else:
                        around = np.append(links[other], node)
                        kept = self._spread(around, self.vectors[around] @ self.vectors[other], links.shape[1])
                        links[other] = -1
                        links[other, :len(kept)] = kept

    def _spread(self, nodes: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
        """Near nodes in different directions: one nearer to a chosen node than to the centre comes last."""
        order = np.argsort(-score, kind="stable")[:4 * LINKS]
        order = order[nodes[order] >= 0]
        nodes, score = nodes[order], score[order]
        if len(nodes) <= most:
            return nodes
        mutual = self.vectors[nodes] @ self.vectors[nodes].T
        chosen: list[int] = []
        blocked = np.full(len(nodes), -np.inf)
        for k in range(len(nodes)):
            if blocked[k] <= score[k]:
                chosen.append(k)
                np.maximum(blocked, mutual[k], out=blocked)
                if len(chosen) == most:
                    break
        rest = [k for k in range(len(nodes)) if k not in set(chosen)][:most - len(chosen)]
        return nodes[chosen + rest]

    def walk(self, queries: np.ndarray, width: int, level: int = 0, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The nearest nodes found for each query, best first (-1 after the last), and their inner products.

        size: only the first so many nodes are linked yet.
        """
        size = len(self.vectors) if size is None else size
        at = np.zeros((len(queries), 1), np.int64)
        for k in range(len(self.levels) - 1, level, -1):
            at, _ = self._level(queries, at, 8, k, min(size, len(self.levels[k])))
            at = at[:, :1]
        return self._level(queries, at, width, level, min(size, len(self.levels[level])))

    def _level(self, queries: np.ndarray, entry: np.ndarray, width: int, level: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Widen from the entry nodes on one level until each query's best candidates have all been looked at."""
        links = self.levels[level]
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), size + 1), bool)
        seen[:, size] = True  # stands for no node
        found = np.full((len(queries), width), size)
        score = np.full((len(queries), width), -np.inf, np.float32)
        looked = np.ones((len(queries), width), bool)
        found[:, :entry.shape[1]] = entry
        score[:, :entry.shape[1]] = np.einsum("qd,qkd->qk", queries, self.vectors[entry])
        looked[:, :entry.shape[1]] = False
        seen[rows, entry] = True
        live = np.arange(len(queries))
        while len(live):
            open_score = np.where(looked[live], -np.inf, score[live])
            step = np.argsort(-open_score, 1)[:, :4]
            some = np.take_along_axis(open_score, step, 1) > -np.inf
            live, step, some = live[some[:, 0]], step[some[:, 0]], some[some[:, 0]]
            if not len(live):
                break
            looked[live[:, None], step] = True
            nodes = np.where(some[:, :, None], links[np.minimum(found[live[:, None], step], size - 1)], -1).reshape(len(live), -1)
            nodes = np.where((nodes < 0) | (nodes >= size), size, nodes)
            nodes.sort(1)
            nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = size
            fresh = ~seen[live[:, None], nodes]
            seen[live[:, None], nodes] = True
            near = np.full(nodes.shape, -np.inf, np.float32)
            q, c = np.nonzero(fresh)
            near[q, c] = np.einsum("nd,nd->n", queries[live[q]], self.vectors[nodes[q, c]])
            all_score = np.concatenate([score[live], near], 1)
            best = np.argpartition(-all_score, width - 1, 1)[:, :width]
            score[live] = np.take_along_axis(all_score, best, 1)
            found[live] = np.take_along_axis(np.concatenate([found[live], nodes], 1), best, 1)
            looked[live] = np.take_along_axis(np.concatenate([looked[live], ~fresh], 1), best, 1)
        order = np.argsort(-score, 1, kind="stable")
        score = np.take_along_axis(score, order, 1)
        return np.where(score > -np.inf, np.take_along_axis(found, order, 1), -1), score


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float32) if len(vectors) else np.zeros((0, 1), np.float32)


def build_index(vectors: DataFrame, shards: int, longest: float) -> DataFrame:
    """One row per shard: its distinct vectors and their graph as flat arrays.

    vectors: columns group long and vector array<double>; longest: the greatest
    length of any.
    """
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sample(frac=1, random_state=1)  # the first ones make the upper levels
        plain = _matrix(rows["vector"]) / np.float32(longest)
        rest = np.sqrt(np.maximum(1 - np.einsum("nd,nd->n", plain, plain), 0))
        full = np.column_stack([plain, rest]).astype(np.float32)
        graph = SmallWorld.build(full)
        return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "groups": [rows["group"].to_numpy().astype(np.int64).tobytes()],
                             "vectors": [full.tobytes()], "levels": [[level.tobytes() for level in graph.levels]]})

    return (vectors.withColumn("shard", F.pmod(F.xxhash64("group"), F.lit(shards)).cast("int"))
            .groupBy("shard").applyInPandas(build, "shard int, groups binary, vectors binary, levels array<binary>"))


def search_index(index: DataFrame, queries: DataFrame, shards: int, nearest: int) -> DataFrame:
    """For each query and shard, the groups found nearest: columns query_id, group and near, the product in single precision.

    queries: columns query_id long and vector array<double>. They reach each
    shard in blocks of about BLOCK_ROWS.
    """
    blocks = 1 + queries.count() // BLOCK_ROWS
    dealt = (queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
             .groupBy("block").agg(F.collect_list(F.struct("query_id", "vector")).alias("queries"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples():
                groups = np.frombuffer(row.groups, np.int64)
                vectors = np.frombuffer(row.vectors, np.float32).reshape(len(groups), -1)
                width = [LINKS * (1 if k else 2) for k in range(len(row.levels))]
                graph = SmallWorld(vectors, [np.frombuffer(x, np.int32).reshape(-1, w) for x, w in zip(row.levels, width)])
                ids = np.array([q["query_id"] for q in row.queries], np.int64)
                asked = np.array([q["vector"] for q in row.queries], np.float32)
                for a in range(0, len(ids), 512):
                    part = np.column_stack([asked[a:a + 512], np.zeros(len(asked[a:a + 512]), np.float32)])
                    found, near = graph.walk(part, SEARCH_WIDTH)
                    q, c = np.nonzero(found[:, :nearest] >= 0)
                    yield pd.DataFrame({"query_id": ids[a + q], "group": groups[found[q, c]], "near": near[q, c]})

    return index.join(dealt, "shard").select("groups", "vectors", "levels", "queries").mapInPandas(search, "query_id long, group long, near float")


def product(a: Column, b: Column) -> Column:
    """The inner product of two arrays of doubles, in order of their components."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def nearest_neighbours(spark: SparkSession, vectors: DataFrame, asked: Column, nearest: int = 20, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The nearest found for each row that asked selects, among all other rows, by largest inner product.

    Returns query_id, rank int (from 1), vec_id and score double, nearest first
    and ties to the smaller id. Vectors that are null or empty, all zero, hold
    a null or non-finite component or differ in length from most take no part.
    Equal vectors share a node of the graph; only the nearest + 1 smallest ids
    of each can be in a result, so only they are kept with it.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), asked.alias("asked"))
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & good & F.exists("vector", lambda x: x != 0))
    size = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if size is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == size["n"])
    # the smallest ids of each distinct vector; Spark limits the ranks before it shuffles
    first = Window.partitionBy("vector").orderBy("id")
    nodes = staged(rows.withColumn("n", F.row_number().over(first)).where(F.col("n") <= nearest + 1)
                   .groupBy("vector").agg(F.min("id").alias("group"), F.sort_array(F.collect_list("id")).alias("ids")), "vector-nodes")
    total, longest = nodes.agg(F.count("*"), F.max(F.sqrt(product(F.col("vector"), F.col("vector"))))).first()
    shards = max(SHARDS, -(-total // SHARD_ROWS))
    queries = rows.where("asked").select(F.col("id").alias("query_id"), "vector")
    found = search_index(build_index(nodes.select("group", "vector"), shards, longest), queries, shards, nearest + 1)
    # the shards' best by single precision, with a margin for its rounding, are scored exactly
    best = Window.partitionBy("query_id")
    found = (found.withColumn("n", F.row_number().over(best.orderBy(F.desc("near"), "group"))).where(F.col("n") <= nearest + 11)
             .join(nodes, "group").join(queries.withColumnRenamed("vector", "asked"), "query_id")
             .withColumn("score", product(F.col("asked"), F.col("vector")))
             .select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id != query_id"))
    return (found.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), "vec_id"))).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))
