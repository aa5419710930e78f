"""Near-duplicate groups against all pairs compared by brute force, on rows built here."""

import random
import re

import pytest

from cradle.llm.minhash import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, key string, row int, band long"  # the last three clash with inner names


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute_force(rows):
    """doc_id -> (size of its set, smallest id reachable)."""
    sets = [shingle_set(r[1]) for r in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root(i), root(j)), key=lambda k: rows[k][0])
                parent[high] = low
    return {r[0]: (len(sets[i]), rows[root(i)][0]) for i, r in enumerate(rows)}


def made_up_rows():
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for group in range(25):
        text = [rnd.choice(words) for _ in range(rnd.randint(20, 200))]
        for _ in range(rnd.choice([1, 1, 2, 6, 15])):
            own = list(text)
            for _ in range(rnd.randint(0, max(1, len(own) // 40))):
                own[rnd.randrange(len(own))] = rnd.choice(words)
            rows.append(" ".join(own))
            text = own if group % 3 == 0 else text  # chains, whose ends differ more than neighbours
    rows += [None, "", " \t\n", "one two", "One  TWO", "one two three", "É é a b c d", "é é a b c d", "a b c d e f", "long " * 50_000, "long " * 40_000]
    rnd.shuffle(rows)
    return [(i * 3 + 1, text, "x", 1, 2) for i, text in enumerate(rows)]


def test_one_row_of_a_group_stays_without_ids_or_with_repeated_ones(spark):
    base = [f"w{i}" for i in range(60)]
    near = [" ".join([*base[:i], "other", *base[i + 1:]]) for i in (0, 1, 2)]
    for ids in ([None, None, None], [4, 4, 4], [None, 7, 7]):
        docs = spark.createDataFrame([*zip(ids, near), (None, None), (9, "")], "doc_id long, text string")
        left = [r.text for r in drop_near_duplicates(docs).collect()]
        assert len(left) == 3 and sum(bool(t) for t in left) == 1


def test_groups_equal_brute_force(spark):
    rows = made_up_rows()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)
    assert len(got) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    rows = made_up_rows()
    left = drop_near_duplicates(spark.createDataFrame(rows + rows[:10], SCHEMA))
    assert left.columns == ["doc_id", "text", "key", "row", "band"]
    blank = {r[0] for r in rows if not (r[1] or "").strip()}
    ids = [r.doc_id for r in left.collect()]
    assert set(ids) == {i for i, (_, c) in brute_force(rows).items() if i == c}
    assert all(ids.count(i) == 1 for i in set(ids) - blank)


@pytest.mark.parametrize("rows, want", [
    ([], []),
    ([(None, "a b c d e f"), (4, "a b c d e f"), (None, "only here"), (4, None)], [(None, None, True), (None, 4, False), (4, 4, True), (4, 4, True)]),
])
def test_empty_tables_and_missing_ids(spark, rows, want):
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in got), key=str) == sorted(want, key=str)
