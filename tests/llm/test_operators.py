"""Operators on small tables built here, against brute force, exact round trips or known answers.

All texts, credentials and insults in them are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from varloom.llm import jaccard_join
from varloom.llm.bpe import WordBpe
from varloom.llm.components import connected_components
from varloom.llm.decontamination import align, find_benchmark_passages
from varloom.llm.jaccard_join import similar_groups
from varloom.llm.licenses import scan_licenses
from varloom.llm.quality import train_quality
from varloom.llm.queries import tokenizer_file
from varloom.llm.secret_scan import BASE_RULES, Rule, find_secrets, redact_secrets, trigram_query
from varloom.llm.text import staged_parts
from varloom.llm.token_counts import LongestMatch, byte_letters, read_pieces
from varloom.llm.toxicity import train_toxicity
from varloom.llm.vector_index import nearest_neighbours
from varloom.session import checkpoint_root

WORDS = ["stone", "river", "cloud", "maple", "quiet", "amber", "field", "north", "glass", "ember", "tidal", "oaken"]
ODD = [None, "", "   ", "x", "A", "é日本🎉\x00\x1c z", "same text twice", "same text twice", "word " * 30_000, "q" * 50_000]
#: Columns that the operators' results also have, or that are no text at all.
SCHEMA = "doc_id long, text string, score string, `size` int, doc string, ids int"


def prose(seed: int, n: int) -> str:
    random_ = random.Random(seed)
    return " ".join(random_.choice(WORDS) + random_.choice(["", "s", "ly", "er"]) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(k, t, "a", 1, "b", 2) for k, t in enumerate(texts)], SCHEMA)


def test_longest_match_counts_equal_greedy_pieces():
    pieces = read_pieces(tokenizer_file("byte_bpe_50k.json"))
    known, letters, counts = set(pieces), byte_letters(), LongestMatch(pieces)
    for word in [*prose(1, 300).split(), "日本語", "thntonth", "a" * 99, "x\x00y"]:
        rest, n = "".join(letters[b] for b in b" " + word.encode()), 0
        while rest:
            rest = rest[next(k for k in range(len(rest), 0, -1) if rest[:k] in known):]
            n += 1
        assert counts[word] == n, word


def test_unknown_bytes_make_one_piece():
    counts = LongestMatch(["Ġ", "a", "ab", "abcd"])
    assert [counts["abc"], counts["abab"], counts["abcd"]] == [1, 3, 2]


def test_ids_equal_the_tokenizers_library():
    from tokenizers import Tokenizer
    path = tokenizer_file("word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), WordBpe(path)
    library.no_truncation()
    for text in [t or "" for t in ODD] + [prose(2, 500), "I'll we've <|endoftext|>it's\x1c ΣΑΣ İ", "ab" * 3000, "a.b!!c\x85d e"]:
        assert own.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_trigram_queries():
    assert trigram_query(Rule("k", r"AKIA[A-Z0-9]+")) == ("or", ("and", "aki", "kia"))
    assert trigram_query(Rule("k", r"[0-9a-f]{16,}")) is None
    assert trigram_query(Rule("k", r"(abc|abd)?x*")) is None
    assert trigram_query(Rule("k", r"(abcd|x+yz!)[0-9]")) is not None


def test_secrets_equal_a_plain_search(spark):
    texts = ['token = "abcdef0123456789" PASSWORD: short', "AKIA" + "B" * 14 + " AKIAB", "secret=secret=aaaaaaaaaaaaaaa é0123456789abcdef0", "no"]
    rows = {r["doc_id"]: r["spans"] for r in find_secrets(documents(spark, texts), BASE_RULES).collect()}
    for k, text in enumerate(texts):
        want = sorted((m.start(), n, m.end()) for n, rule in enumerate(BASE_RULES) for m in rule.compiled().finditer(text)
                      if len(m[rule.group]) >= rule.least)
        assert [(s["start"], s["end"]) for s in rows[k]] == [(a, b) for a, _, b in want]
    clean = {r["doc_id"]: r["text"] for r in redact_secrets(documents(spark, texts)).collect()}
    assert clean[0] == '[secret]" PASSWORD: short' and clean[3] == "no"


def test_licence_templates(spark):
    texts = ["Released under the MIT License.", "licensed under the Apache-License, version 2.0", "licensed under the apache licence 2 0",
             "Licensed under CC BY-NC 4.0", "MIT", "mit license " * 3]
    rows = {r["doc_id"]: r for r in scan_licenses(documents(spark, texts)).collect()}
    labels = [[n["label"] for n in rows[k]["notices"]] for k in range(len(texts))]
    assert labels[0] == ["mit"] and labels[1] == ["apache-2.0"] and labels[2] == [] and "cc-by-nc" in labels[3] and labels[4] == []
    assert [p["start"] for p in rows[5]["places"]] == [0, 2, 4]


def test_licences_are_known_by_their_standard_notices(spark):
    notices = {
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License": "cc-by-nc-sa",
        "Licensed under CC BY-NC 4.0": "cc-by-nc",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License, or (at your option) any later version.": "gpl-3.0",
        "modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2": "gpl-2.0",
        "Distributed under the GPLv3.": "gpl-3.0",
        "Licensed under the MIT License": "mit",
        "This project is available under the terms of the MIT license.": "mit",
        "The MIT License is short, and so is the General Public License's name.": None,
    }
    rows = {r["doc_id"]: [n["label"] for n in r["notices"]] for r in scan_licenses(documents(spark, list(notices))).collect()}
    assert [rows[k] for k in range(len(notices))] == [[label] if label else [] for label in notices.values()]


def brute_groups(texts, words, num, den):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


@pytest.mark.parametrize("words,num,den", [(4, 85, 100), (5, 80, 100), (1, 50, 100)])
def test_similar_groups_equal_all_pairs(spark, words, num, den):
    random_ = random.Random(5)
    texts = [prose(k, random_.randrange(1, 90)) for k in range(30)]
    for _ in range(90):  # chains of ever more distant copies, and many copies of one text
        words_ = random_.choice([texts[0], random_.choice(texts)]).split()
        words_[random_.randrange(len(words_))] = random_.choice(WORDS)
        texts.append(" ".join(words_))
    rows = similar_groups(documents(spark, texts), words, num, den).collect()
    assert [(r["n_shingles"], r["component_id"]) for r in sorted(rows, key=lambda r: r["doc_id"])] == brute_groups(texts, words, num, den)


def test_similar_groups_keep_no_sets_or_prefixes_on_disk(spark):
    """Whole sets take more room than the texts, so they are made where they are compared and not stored."""
    def kept() -> set[str]:
        folder = f"{checkpoint_root(spark).removeprefix('file:')}/varloom"
        return {f for f in (os.listdir(folder) if os.path.exists(folder) else ()) if f.startswith(("sets-", "prefixes-"))}

    before, copies = kept(), [prose(k // 3, 60) + f" copy {k}" for k in range(30)]
    assert len({r["component_id"] for r in similar_groups(documents(spark, copies)).collect()}) == 10
    assert kept() == before


def test_components_of_a_long_chain(spark):
    links = spark.range(40).select((F.col("id") * 7 % 41).alias("a"), ((F.col("id") + 1) * 7 % 41).alias("b"))
    assert {r["component"] for r in connected_components(links).collect()} == {0}


def covered(rows, doc: int, start: int, end: int, share: float = 0.9) -> bool:
    """Whether one row has at least that share of a stretch of the document."""
    return any(r["doc_id"] == doc and min(r["end_word"], end) - max(r["start_word"], start) >= share * (end - start) for r in rows)


def numbers(random_: random.Random, n: int) -> list[str]:
    return [f"w{random_.randrange(10**6)}" for _ in range(n)]


@pytest.mark.parametrize("operator, module, step", [
                                                    (similar_groups, jaccard_join, "postings"), (similar_groups, jaccard_join, "compared")])
def test_large_shuffles_are_made_in_parts(spark, monkeypatch, operator, module, step):
    """No part has most of a step's rows, so the disk holds only a share of its shuffle files at a time."""
    random_, made = random.Random(5), []
    lines = [numbers(random_, 60) for _ in range(30)]
    texts = [" ".join(sum(random_.sample(lines, 3), [])) for _ in range(60)]
    texts += [t + " more" for t in texts]

    def noted(parts, name, *path):
        parts = list(parts)
        if name == step and len(parts) > 1 and not made:
            made.append([p.count() for p in parts])
        return staged_parts(parts, name, *path)

    monkeypatch.setattr(module, "staged_parts", noted)
    operator(documents(spark, texts)).collect()
    counts, = made
    assert sum(counts) > 50 and max(counts) < 0.6 * sum(counts)


def test_copies_just_too_different_from_their_original_link_like_all_pairs(spark):
    """A large group of near copies, most of which differ a little too much from the original and from one another."""
    random_ = random.Random(8)
    base = prose(70, 120).split()

    def changed(words, n):
        words = list(words)
        for k in sorted(random_.sample(range(len(words)), n), reverse=True):
            words[k:k + 1] = random_.choice([[], [f"new{random_.randrange(40)}"], [words[k], "more"]])
        return words

    copies = [changed(base, random_.choice([1, 2, 4, 5, 6])) for _ in range(150)]
    copies += [changed(c, random_.choice([0, 1, 2])) for c in copies[:60]]
    texts = [" ".join(w) for w in [base, *copies]] + [prose(k, 60) for k in range(20)]
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    first = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and first[a] != first[b]:
                low, high = sorted((first[a], first[b]))
                first = [low if f == high else f for f in first]
    assert len(set(first)) > 60 and len(set(first)) < 200
    found = {r["doc_id"]: r["component_id"] for r in similar_groups(documents(spark, texts)).collect()}
    assert found == dict(enumerate(first))


def test_benchmark_passages_survive_edits_and_layout(spark):
    item = prose(11, 30)
    bench = spark.createDataFrame([("a", item), ("b", prose(12, 30)), ("c", "short")], "item_id string, text string")
    changed = item[:20] + "zz" + item[22:70] + item[71:]
    texts = [prose(1, 50) + " " + item.upper().replace(" ", "\n ") + " " + prose(2, 9), prose(3, 80) + changed, prose(4, 300), "short", item[:40]]
    found = {(r["doc_id"], r["item_id"]) for r in find_benchmark_passages(documents(spark, texts), bench).collect()}
    assert found == {(0, "a"), (1, "a")}


def test_alignment_counts_edits():
    assert align(b"abcdefgh", b"xxabcdefghxx", 0, 4, 1) == (2, 10, 0)
    assert align(b"abcdefgh", b"xxabcefghxx", 0, 4, 1)[2] == 1
    assert align(b"abcdefgh", b"xxzzzzzzzzxx", 0, 4, 1) is None


def test_toxicity_finds_gapped_insults_in_held_out_texts():
    random_ = random.Random(3)
    insults = ["numbskull", "dimwitted", "blockhead"]

    def text(k, word):
        words = prose(k, 40).split()
        return " ".join(words[:20] + ([word] if word else []) + words[20:])

    model = train_toxicity([text(k, random_.choice(insults) if k % 2 else "") for k in range(300)], [k % 2 for k in range(300)], 0.5)
    toxic = model.score(pa.array([text(1000 + k, random_.choice(insults)) for k in range(50)]))
    clean = model.score(pa.array([text(2000 + k, "") for k in range(50)]))
    assert toxic.min() > 0.5 > clean.max()
    assert model.score(pa.array([text(9, "numb-skull"), text(9, "b l o c k h e a d")])).min() > clean.max()


def test_quality_learns_from_positive_and_unlabelled_texts():
    def bad(k):
        return " | ".join(prose(k, 40).split()) + " !! ##"

    model = train_quality([prose(k, 40) for k in range(200)], [prose(900 + k, 40) if k % 3 else bad(k) for k in range(300)], 2 / 3)
    good, poor = model.score(pa.array([prose(3000 + k, 40) for k in range(60)])), model.score(pa.array([bad(4000 + k) for k in range(60)]))
    assert good.min() > poor.max() and good.mean() > 0.7 and poor.mean() < 0.3


def test_neighbours_recall_against_all_products(spark):
    random_ = np.random.default_rng(4)
    vectors = random_.normal(size=(1500, 16)) * random_.uniform(0.2, 3, (1500, 1))
    vectors[200:400] = vectors[7]  # many copies
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in nearest_neighbours(spark, df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert sorted(found) == list(range(0, 1500, 20))
    recall = []
    for query, ids in found.items():
        score = np.array([float(np.dot(v, vectors[query])) for v in vectors])
        best = [k for k in np.lexsort((np.arange(1500), -np.round(score, 9))).tolist() if k != query][:20]
        recall.append(len(set(ids) & set(best)) / 20)
    assert np.mean(recall) >= 0.9
    assert nearest_neighbours(spark, df.limit(0), F.lit(True)).collect() == []


def test_tokenizer_folder_is_a_parameter():
    assert tokenizer_file("a.json", "/some/folder") == os.path.join("/some/folder", "a.json")


def test_models_without_training_texts_score_the_prior():
    texts = pa.array(["a fine day", "", None])
    assert np.allclose(train_quality([], [], 0.8).score(texts), 0.8)
    assert np.allclose(train_toxicity([], [], 0.2).score(texts), 0.2)
