"""Periodic runs, vector clusters and token files against brute force and round trips.

All texts and vectors in them are made up for the tests.
"""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from varloom.llm.centroids import cluster_vectors, nearest_centroids
from varloom.llm.periodic_runs import collapse_runs, find_runs
from varloom.llm.queries import run_report, tokenizer_file
from varloom.llm.token_files import compress, expand, read_span, read_tokens, write_tokens

TEXTS = [None, "", "  \n ", "x", "one two three " * 30, "é日本🎉\x00\x1c z\x85y x", "a <|endoftext|> b's  \n\n c ", "same", "same",
         "word " * 30_000, "q" * 50_000, "a b c d " + "e f g h i j k l " * 4 + "e f end"]


def table(spark, texts):
    """The texts with columns that clash with those of results."""
    return spark.createDataFrame([(k, t, "a", 1) for k, t in enumerate(texts)], "doc_id long, text string, runs string, start int")


def plain_runs(words, min_words, copies=3):
    """Every run, by comparing the words with themselves at each distance."""
    n, found = len(words), {}
    for period in range(1, n // copies + 1):
        i = 0
        while i + period < n:
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if i > start and length >= max(min_words, copies * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_those_of_a_plain_search():
    random_, found = random.Random(5), 0
    for _ in range(1500):
        kinds, words = random_.choice([1, 2, 3, 5]), []
        while len(words) < random_.randint(5, 120):
            words += [random_.randrange(kinds) for _ in range(random_.randint(1, 12))] * random_.randint(1, 7)
            if random_.random() < 0.3:
                words += words[-random_.randint(1, len(words)):]
        least = random_.choice([24, 10, 4])
        expected = plain_runs(words, least)
        assert find_runs(np.array(words), least) == expected
        found += len(expected)
    assert found > 1000
    with pytest.raises(ValueError):
        find_runs(np.zeros(50, int), copies=2)


def test_collapsed_texts(spark):
    rows = {r["doc_id"]: r for r in collapse_runs(table(spark, TEXTS)).collect()}
    assert len(rows) == len(TEXTS)
    assert [(r["runs"], r["collapsed"]) for r in (rows[0], rows[1], rows[2], rows[3])] == [([], "")] * 3 + [([], "x")]
    assert rows[4]["collapsed"] == "one two three" and [tuple(r) for r in rows[4]["runs"]] == [(0, 90, 3)]
    assert rows[9]["collapsed"] == "word"
    assert rows[11]["collapsed"] == "a b c d e f g h i j k l end"
    report = {r["doc_id"]: r for r in run_report(table(spark, TEXTS)).collect()}
    assert tuple(report[4])[:6] == (4, 1, 0, 90, 3, 30_000)
    assert tuple(report[4])[6:] == tuple(sha256(t).hexdigest() for t in (b"0,90,3\n", b"one two three"))
    assert tuple(report[1]) == (1, 0, None, None, None, None, *[sha256(b"").hexdigest()] * 2)
    assert collapse_runs(table(spark, TEXTS).limit(0)).collect() == []


def test_nearest_centroids_equal_all_distances():
    random_ = np.random.default_rng(1)
    for size, clusters, spread, offset in [(64, 8, 300, 0), (3, 20, 4, 0), (64, 50, 10, 10**8), (1, 5, 3, 0)]:
        x = random_.integers(-spread, spread, (2000, size)) + offset
        centroids = np.vstack([x[:clusters - 2], x[:1] + 1, x[:1]])
        distances = np.square(x[:, None] - centroids[None]).sum(2)
        number, distance = nearest_centroids(x, centroids)
        assert (number == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def plain_clusters(rows, clusters, rounds, scale, seed):
    x = np.array([[int(np.floor(scale * c)) for c in v] for _, v in rows])
    first = sorted(range(len(rows)), key=lambda k: (sha256(f"{seed}:{rows[k][0]}".encode()).hexdigest(), rows[k][1]))[:clusters]
    centroids = x[first]
    for last in range(rounds + 1):
        distances = np.square(x[:, None] - centroids[None]).sum(2)
        number = distances.argmin(1)
        if last < rounds:
            centroids = np.array([x[number == c].sum(0) // max((number == c).sum(), 1) if (number == c).any() else centroids[c]
                                  for c in range(len(centroids))])
    least = distances.min(1)
    return sorted((rows[k][0], int(c), int(least[k]), int(least[number == c].sum()), int(least.sum()), centroids[c].tolist())
                  for k, c in enumerate(number))


@pytest.mark.parametrize("n", [0, 2, 300])
def test_clusters_equal_plain_ones(spark, n):
    random_ = random.Random(n)
    rows = [(k // 2, [random_.choice([-1.5, 0.25, random_.random()]) for _ in range(4)]) for k in range(n)]
    odd = [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0, None, 1.0, 1.0]), (904, [1.0, float("nan"), 1.0, 1.0]),
           (905, [float("-inf"), 1.0, 1.0, 1.0])]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int")
    found = cluster_vectors(vectors.repartition(5), clusters=5, rounds=4, size=4, scale=100, seed=7)
    assert sorted(map(tuple, found.collect())) == (plain_clusters(rows, 5, 4, 100, 7) if n else [])


def test_compressed_blocks_expand_to_the_same_ids():
    random_ = random.Random(3)
    phrases = [[random_.randrange(50_000) for _ in range(random_.randint(1, 9))] for _ in range(300)]
    blocks = [[], [5], [1] * 10_000, [1, 2] * 999, list(range(500)), [i for _ in range(9000) for i in random_.choice(phrases)]]
    for ids in blocks:
        parts = compress(np.array(ids, np.uint32))
        assert expand(*parts).tolist() == ids
        for start in range(0, len(ids), 997):
            assert expand(*parts, start, 20).tolist() == ids[start:start + 20]
    assert len(parts[3]) < len(ids) / 2


def test_token_files_give_back_every_id_in_order(spark, scratch):
    path = tokenizer_file("byte_bpe_50k.json")
    encode = Tokenizer.from_file(path).encode
    expected = [[*encode(t or "", add_special_tokens=False).ids, 2] for t in TEXTS]
    write_tokens(table(spark, TEXTS).repartition(4), f"{scratch}/tokens", path, end_id=2)
    rows = sorted(read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda r: r["doc_id"])
    assert [np.frombuffer(r["tokens"], "<u4").tolist() for r in rows] == expected
    assert [r["start"] for r in rows] == [sum(map(len, expected[:k])) for k in range(len(TEXTS))]
    whole = [i for ids in expected for i in ids]
    parts = sorted(read_span(spark, f"{scratch}/tokens", 90, 500).collect())
    assert [i for r in parts for i in r["tokens"]] == whole[90:590] and parts[0]["start"] == 90


def test_token_files_of_no_documents_and_of_repeated_ids(spark, scratch):
    path = tokenizer_file("byte_bpe_50k.json")
    write_tokens(table(spark, TEXTS).limit(0), f"{scratch}/none", path, end_id=2)
    assert read_tokens(spark, f"{scratch}/none").collect() == []
    repeated = spark.createDataFrame([(None, "b"), (1, "b"), (1, "a"), (1, "a"), (0, "c")], "doc_id long, text string")
    write_tokens(repeated, f"{scratch}/repeated", path, end_id=2)
    rows = sorted(read_tokens(spark, f"{scratch}/repeated").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 0, 1, 1, 1]
