"""Ranked search against scores worked out document by document."""

import math
import random
import re
from collections import Counter

import numpy as np

from cradle.llm.search import rank_documents, share_terms

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Beside the columns that count, names that the operator uses itself.
DOCS = "doc_id long, text string, id string, n int, word string"
ITEMS = "item_id string, text string, item int, score string"


def words(text):
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))


def brute_force(docs, items, best=20):
    counted = [(doc[0], words(doc[1])) for doc in docs if words(doc[1])]
    n, total = len(counted), sum(sum(own.values()) for _, own in counted)
    holders = Counter(word for _, own in counted for word in own)
    rows = []
    for item_id, text, *_ in items:
        scores = []
        for doc_id, own in counted:
            length = 100 - 25 + 25 * sum(own.values()) * n // total
            score = 0
            for word, times in words(text).items():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holders[word] + 1)))
                score += times * weight * (1_000_000_000 * own[word] // (1000 * own[word] + 12 * length)) if own[word] else 0
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(rows, key=str)


def made_up_tables():
    rnd = random.Random(4)
    known = [f"wörd{i}" for i in range(60)] + ["The", "the", "a1", "B2"]
    docs = [(i, " ".join(rnd.choices(known, k=rnd.choice([1, 5, 40, 300]))), "x", 1, "y") for i in range(150)]
    docs += [(200 + i, docs[3][1], "x", 1, "y") for i in range(25)]  # more ties than places
    docs += [(300, None, "x", 1, "y"), (301, "", "x", 1, "y"), (302, " .,-", "x", 1, "y"), (None, docs[3][1], "x", 1, "y"), (303, "wörd1 " * 30_000, "x", 1, "y")]
    items = [(f"q{i}", " ".join(rnd.choices(known[:20] if i % 2 else known, k=rnd.choice([1, 4, 30]))), 1, "z") for i in range(30)]
    items += [("long", docs[3][1], 1, "z"), ("none", None, 1, "z"), ("blank", "?!", 1, "z"), ("unknown", "nowhere", 1, "z"), (None, "the THE wörd2", 1, "z")]
    return docs, items


def test_ranks_equal_brute_force_in_one_block_and_in_many(spark):
    docs, items = made_up_tables()
    tables = spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(items, ITEMS)
    expected = brute_force(docs, items)
    for size in (500_000, 60):
        got = rank_documents(*tables, words_per_block=size)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect()), key=str) == expected


def test_shared_sets_are_summed_once():
    common = np.arange(1, 41, dtype=np.uint64)
    queries = [(np.append(common, np.uint64(100 + i)), np.ones(41, np.int64)) for i in range(50)]
    plan = share_terms(queries)
    assert plan.n_sets == 51  # the common words together, and each query's own
    assert sum(len(step[0]) for step in plan.steps) == 51


def test_empty_tables(spark):
    docs, items = made_up_tables()
    none, some = spark.createDataFrame([], DOCS), spark.createDataFrame(items, ITEMS)
    assert rank_documents(none, some).count() == 0
    assert rank_documents(spark.createDataFrame(docs[:3], DOCS), spark.createDataFrame([], ITEMS)).count() == 0


def test_different_texts_under_one_id_are_one_query(spark):
    docs = [(i, f"red {'blue ' * i}", "", 0, "") for i in range(5)] + [(9, "green", "", 0, "")]
    split = rank_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame([("q", "red", 1, ""), ("q", "blue", 1, ""), ("q", "red", 1, "")], ITEMS))
    assert sorted(map(tuple, split.collect())) == sorted(brute_force(docs, [("q", "red blue")]))
