"""Benchmark passages against a search of every window by brute force."""

import hashlib
import random
import re
import time

from cradle.llm.decontaminate import contamination, drop_contaminated, find_passages

DOCS = "doc_id long, text string, item string, place int, term string"
ITEMS = "item_id string, text string, id long"


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, item, *_ in items:
        asked = words(item)
        size = min(13, len(asked))
        windows = {tuple(asked[i:i + size]) for i in range(len(asked) - size + 1)} if asked else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item_id)
    names = ",".join(sorted(found))
    return len(own), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(own)


def made_up_tables():
    rnd = random.Random(8)
    known = [f"term{chr(97 + i % 26)}{i}" for i in range(80)]
    items = [(f"q{i}", " ".join(rnd.choices(known, k=rnd.choice([3, 12, 13, 14, 40]))), 1) for i in range(12)]
    items += [("blank", " .,!", 1), ("none", None, 1), ("short", "Rare-Word", 1), ("q0", items[0][1], 1), ("twice", "tick tock " * 12, 1)]
    docs = []
    for i in range(60):
        body = rnd.choices(known + ["other", "plain"], k=rnd.randint(0, 300))
        for _ in range(rnd.randint(0, 2)):
            passage = words(rnd.choice(items)[1])
            if len(passage) > 15 and rnd.random() < 0.5:
                passage = passage[2:-1]
            at = rnd.randint(0, len(body))
            body[at:at] = [w.upper() for w in passage]
        docs.append((i, rnd.choice([" ", ", ", "\n"]).join(body), "a", 0, "b"))
    docs += [(100, None, "a", 0, "b"), (101, "", "a", 0, "b"), (102, "tock tick " * 30, "a", 0, "b"), (103, "Key rare word", "a", 0, "b"), (104, docs[3][1], "a", 0, "b"), (104, docs[4][1], "a", 0, "b")]
    return docs, items


def test_hits_equal_brute_force(spark):
    docs, items = made_up_tables()
    got = contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    found = sorted((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in got)
    assert found == sorted((d[0], *brute_force(d[1], items)) for d in docs)
    assert any(f[5] for f in found) and not all(f[5] for f in found)


def test_contaminated_rows_go_and_others_keep_their_columns(spark):
    docs, items = made_up_tables()
    left = drop_contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    assert sorted(map(tuple, left.collect()), key=str) == sorted((d for d in docs if not brute_force(d[1], items)[4]), key=str)


def test_a_changed_word_leaves_a_near_match(spark):
    item = [f"w{i}" for i in range(40)]
    changed = item[:20] + ["other"] + item[21:]
    tables = spark.createDataFrame([(1, " ".join(["x"] * 5 + changed), None, None, None)], DOCS), spark.createDataFrame([("q", " ".join(item), 1)], ITEMS)
    assert {(r.start, r.length, r.exact, r.near) for r in find_passages(*tables).collect()} == {(5, 20, True, True), (26, 19, True, True)}


def test_one_word_repeated_takes_seconds(spark):
    docs = spark.createDataFrame([(1, "the " * 60_000, "", 0, ""), (2, "the other", "", 0, "")], DOCS)
    items = [("one", "the", 1), ("many", "the " * 40, 1)]
    began = time.monotonic()
    got = {r.doc_id: (r.n_hit, r.n_items) for r in contamination(docs, spark.createDataFrame(items, ITEMS)).collect()}
    assert got == {1: (60_000, 2), 2: (1, 1)} and time.monotonic() - began < 90


def test_empty_tables(spark):
    docs, items = made_up_tables()
    none = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert contamination(none[0], spark.createDataFrame(items, ITEMS)).count() == 0
    assert {r.n_hit for r in contamination(spark.createDataFrame(docs, DOCS), none[1]).collect()} == {0}
