"""Raked samples meet their targets; shards are even, gapless and mixed alike."""

import zlib
from collections import Counter, defaultdict

from cradle.llm.mixing import calibrated_sample, missed_targets, rake
from cradle.llm.sharding import assign_shards, shard_documents

SCHEMA = "doc_id long, text string, lang string, source string, tokens string, shard string, id int"


def made_up_rows(n=3000):
    rows = [(i, f"text {i} " * (1 + i % 7), ("de", "en", "fr")[i % 11 % 3], "hot" if i % 3 else f"s{i % 5}", "t", "s", 0) for i in range(n)]
    return rows + [(None, None, None, None, None, None, None), (7, "", "", "", "", "", 1)] + rows[:3]


def test_expected_shares_meet_the_targets(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    targets = {"lang": spark.createDataFrame([("de", 0.2), ("en", 0.5), ("fr", 0.3)], "lang string, target double"),
               "source": spark.createDataFrame([("hot", 0.4), *((f"s{i}", 0.12) for i in range(5))], "source string, target double")}
    sample = calibrated_sample(docs, targets=targets, sampled_share=0.2).collect()
    assert len(sample) == docs.count()
    expected = defaultdict(float)
    for r in sample:
        for value in {("lang", r.row.lang), ("source", r.row.source)}:
            expected[value] += r.tokens * r.probability
    total = sum(r.tokens for r in sample) * 0.2
    for name, target in targets.items():
        for category, share in target.collect():
            assert abs(expected[name, category] / total - share) < 0.01
    drawn = sum(r.tokens for r in sample if r.selected)
    assert abs(drawn / total - 1) < 0.15


def test_raking_equals_plain_python_and_reports_what_it_misses(spark):
    cells = [("a", "x", 900), ("a", "y", 300), ("b", "x", 50), ("b", "y", 40), ("c", "y", 10)]
    wanted = {"source": {"a": 0.5, "b": 0.2, "c": 0.3}, "lang": {"x": 0.6, "y": 0.4}}  # c holds less than its target
    weight, total = {c[:2]: 0.2 for c in cells}, sum(n for *_, n in cells) * 0.2
    for _ in range(400):
        for k, name in enumerate(wanted):
            for category, share in wanted[name].items():
                own = [c for c in cells if c[k] == category]
                have = sum(n * min(weight[c, d], 1) for c, d, n in own)
                for c, d, _ in own:
                    weight[c, d] = min(weight[c, d] * share * total / have, 1e9)
    targets = {name: spark.createDataFrame(list(t.items()), f"{name} string, target double") for name, t in wanted.items()}
    raked = rake(spark.createDataFrame(cells, "source string, lang string, tokens long"), targets, 0.2)
    assert all(abs(r.probability - min(weight[r.source, r.lang], 1)) < 0.01 for r in raked.collect())
    missed = {r.category: r.wanted - r.expected for r in missed_targets(raked, list(wanted)).collect()}
    for k, name in enumerate(wanted):
        for category, share in wanted[name].items():
            assert abs(missed[category] - (share * total - sum(c[2] * min(weight[c[:2]], 1) for c in cells if c[k] == category))) < 2
    assert missed["c"] == 0.3 * total - 10


def test_default_targets_and_empty_table(spark):
    docs = spark.createDataFrame(made_up_rows(200), SCHEMA)
    first, again = ({(r.row.doc_id, r.row.text): r.selected for r in calibrated_sample(docs.repartition(n)).collect()} for n in (2, 5))
    assert first == again
    assert calibrated_sample(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shards_are_even_gapless_and_mixed_alike(spark):
    rows = made_up_rows()
    source = {(r[0], r[1]): r[3] for r in rows}
    got = shard_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((r[0], r[1]) for r in rows)
    slots, mixture = defaultdict(list), defaultdict(Counter)
    for r in got:
        slots[r.shard].append(r.slot)
        mixture[r.shard][source[r.doc_id, r.text]] += 1
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for name, n in Counter(r[3] for r in rows).items():
        assert all(abs(m[name] - n / 16) <= 2 for m in mixture.values())


def test_small_sources_are_spread_over_all_shards(spark):
    size = {"large": 3200} | {f"one{i}": 1 for i in range(1600)} | {f"two{i}": 2 for i in range(800)}
    names = [name for name, n in size.items() for _ in range(n)]
    rows = [(i, f"text {i}", None, name, None, None, None) for i, name in enumerate(names)]
    found = Counter((r.shard, size[names[r.doc_id]]) for r in assign_shards(spark.createDataFrame(rows, SCHEMA)).collect())
    assert all(abs(found[shard, 3200] - 200) < 40 for shard in range(16))
    assert all(abs(found[shard, n] - 100) < 50 for shard in range(16) for n in (1, 2))


def test_sizes_and_checksums(spark):
    rows = [(1, "é", None, "a", None, None, None), (2, None, None, "a", None, None, None)]
    got = {r.doc_id: (r["size"], r.text_crc32) for r in assign_shards(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (3, zlib.crc32("é".encode())), 2: (1, 0)}
    assert assign_shards(spark.createDataFrame([], SCHEMA)).count() == 0
