"""Quality, toxicity and language models, judged on rows they did not learn from."""

import random
import time
import zlib
from collections import defaultdict

import pytest

from cradle.llm import language
from cradle.llm.language import identify_languages, page_text
from cradle.llm.quality import drop_low_quality, score_quality, shrunk_rates
from cradle.llm.rows import hash_limit
from cradle.llm.toxicity import score_toxicity

DOCS = "doc_id long, text string, lang string, source string, score double, words string, statistics int"
LABELS = "doc_id long, quality int, toxic int, text string"
ODD = [(None, None), (None, ""), (9001, None), (9002, ""), (9003, " \n "), (9004, "plain " * 100_000), (1, "a second text of one id")]


def made_up_documents(n=1500, seed=2):
    """Rows of (document, quality, toxic): junk is made of symbols, toxic texts hold invented insults."""
    rnd = random.Random(seed)
    plain, insults = [f"wort{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)], ["grobnik", "fieselix", "dumpfbold", "zankolo"]
    out = []
    for i in range(n):
        good, toxic = rnd.random() < 0.7, rnd.random() < 0.15
        words = rnd.choices(plain, k=rnd.randint(10, 120)) if good else ["$$#", "1234", "buy!!!"] * rnd.randint(5, 40)
        for _ in range(rnd.randint(2, 5) if toxic else 0):
            words.insert(rnd.randrange(len(words)), rnd.choice(insults))
        out.append(((i, " ".join(words), "xx", f"site{i % 9}" if i % 3 else "hot", None, None, None), int(good), int(toxic)))
    return out


def tables(spark, learned=lambda i: True):
    made = made_up_documents()
    docs = [d for d, *_ in made] + [(i, t, None, None, None, None, None) for i, t in ODD]
    labels = [(d[0], q, t, "clash") for d, q, t in made if learned(d[0])] + [(None, 1, 1, ""), (5_000_000, 0, None, None)]
    return made, spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)


def test_quality_of_unlabelled_documents(spark):
    made, docs, labels = tables(spark, lambda i: i % 2)
    got = score_quality(docs, labels).collect()
    assert len(got) == len(made) + len(ODD) and all(0 <= r.quality <= 1 for r in got)
    kept = {r.doc_id: r.kept for r in got}
    unseen = [(d[0], q) for d, q, _ in made if d[0] % 2 == 0]
    assert sum(kept[i] == bool(q) for i, q in unseen) / len(unseen) > 0.95


def test_low_quality_goes_and_columns_stay(spark):
    made, docs, labels = tables(spark)
    left = drop_low_quality(docs, labels)
    assert left.columns == docs.columns
    ids = {r.doc_id for r in left.collect()}
    good = {d[0] for d, q, _ in made if q}
    assert len(good - ids) <= 0.05 * len(good) and len({d[0] for d, q, _ in made if not q} & ids) <= 0.05 * len(made)
    assert drop_low_quality(docs, labels.limit(0)).count() == docs.count()
    assert drop_low_quality(docs.limit(0), labels).count() == 0


def test_held_out_toxicity(spark):
    made, docs, labels = tables(spark)
    got = {(r.doc_id, r.held_out): r for r in score_toxicity(docs, labels).collect() if r.doc_id is not None and r.doc_id != 1}
    held = [(got[d[0], True], t) for d, _, t in made if zlib.crc32(str(d[0]).encode()) % 3 == 1 and d[0] != 1]
    assert sum(r.predicted == t for r, t in held) / len(held) > 0.95
    assert all(r.predicted == (r.score >= 0.7) for r in got.values())
    assert got[9001, zlib.crc32(b"9001") % 3 == 1].predicted == 0


def test_held_out_labels_change_nothing(spark):
    _, docs, labels = tables(spark)
    turned = labels.selectExpr("doc_id", "quality", "case when crc32(cast(doc_id as string)) % 3 = 1 then 1 - toxic else toxic end as toxic", "text")
    a, b = (sorted(map(tuple, score_toxicity(docs, t).collect()), key=str) for t in (labels, turned))
    assert a == b


def test_toxicity_without_examples(spark):
    _, docs, labels = tables(spark)
    assert {r.predicted for r in score_toxicity(docs, labels.where("false")).collect()} == {0}
    assert score_toxicity(docs.where("false"), labels).count() == 0


def test_languages_of_pages(spark):
    rnd = random.Random(3)
    words = {"aa": [f"ka{i}lo".replace(str(i), chr(97 + i)) for i in range(26)], "bb": [f"mu{i}ri".replace(str(i), chr(97 + i)) for i in range(26)]}
    text = lambda lang, n: " ".join(rnd.choices(words[lang], k=n))
    docs = spark.createDataFrame([(i, text(lang, 50), lang) for i, lang in enumerate(["aa", "bb"] * 50)] + [(200, None, None)], "doc_id long, text string, lang string")
    pages, truth = [], {}
    for i in range(400):
        truth[i] = lang = "aa" if i % 4 else "bb"
        body = text(lang, 30) if i % 10 else ""  # some pages rest on their markup and site
        pages.append((i, f"https://www.{lang}{i % 5}.{lang}:80/p?q=1", f"<html lang='{lang}'><script>{text('bb', 99)}</script><p>{body}</p></html>", "clash"))
    odd = [(900, None, None, None), (901, "", "", None), (None, "no address", "<html lang=>", None)]
    got = identify_languages(spark.createDataFrame(pages + odd, "page_id long, url string, html string, host string"), docs).collect()
    assert len(got) == 403 and all(r.lang in words and 0 < r.probability <= 1 for r in got)
    assert sum(r.lang == truth[r.page_id] for r in got if r.page_id in truth) / len(truth) > 0.98
    assert identify_languages(spark.createDataFrame([], "page_id long, url string, html string"), docs).count() == 0


def test_rare_languages_are_one(spark, monkeypatch):
    monkeypatch.setattr(language, "MOST_LANGUAGES", 3)
    docs = spark.createDataFrame([(f"{lang}ka {lang}lo {lang}mi", lang) for lang, n in zip("abcdef", (9, 7, 5, 3, 2, 1)) for _ in range(n)], "text string, lang string")
    pages = spark.createDataFrame([(i, None, f"<p>{lang}ka {lang}lo {lang}mi") for i, lang in enumerate("abcdef")], "page_id long, url string, html string")
    assert [r.text_lang for r in identify_languages(pages, docs).orderBy("page_id").collect()] == ["a", "b", *["und"] * 4]


def test_visible_text():
    page = "a<!-- <nav> -->b<NAV x>hidden</nav >c<script>if (a<b) </script\n>d<p title='x'>e<style>f &amp; g < h"
    assert page_text(page).split() == ["a", "b", "c", "d", "e", "f", "&", "g", "<", "h"]
    assert page_text(None) == page_text("") == ""


@pytest.mark.parametrize("page", ["<nav " * 200_000, "<!--" * 250_000, "<script>" * 120_000, "<" * 1_000_000, "<nav></NAV" * 100_000])
def test_unclosed_tags_take_seconds(page):
    began = time.monotonic()
    page_text(page)
    assert time.monotonic() - began < 10


def test_samples_keep_their_size_in_very_large_tables():
    assert 11_999 < hash_limit(12_000 / 50e9) / 2**63 * 50e9 < 12_001
    assert hash_limit(1.0) == 2**63 - 1


def test_shrunk_rates_equal_plain_python(spark):
    rnd = random.Random(5)
    docs = [(f"s{s}", f"p{p}", min(max(rnd.gauss(0.1 + 0.04 * s + 0.2 * p, 0.1), 0), 1)) for s in range(9) for p in range(3) for _ in range(rnd.choice([1, 5, 60]))]
    groups, sites = defaultdict(list), defaultdict(list)
    for s, p, good in docs:
        groups[s, p].append(good)
        sites[s].append(good)
    mean, n = lambda x: sum(x) / len(x), len(docs)
    rate = mean([good for *_, good in docs])
    within = sum((x - mean(g)) ** 2 for g in groups.values() for x in g) / (n - len(groups))
    of_sites = (sum(len(g) * (mean(g) - rate) ** 2 for g in sites.values()) - (len(sites) - 1) * within) / (n - sum(len(g) ** 2 for g in sites.values()) / n)
    of_paths = (sum(len(g) * (mean(g) - mean(sites[s])) ** 2 for (s, _), g in groups.items()) - (len(groups) - len(sites)) * within) / (n - sum(len(g) ** 2 / len(sites[s]) for (s, _), g in groups.items()))
    a, b = within / of_sites, within / of_paths
    assert a > 0 and b > 0
    site_rate = {s: (sum(g) + a * rate) / (len(g) + a) for s, g in sites.items()}
    counts = spark.createDataFrame([(s, p, len(g), sum(g), sum(x * x for x in g)) for (s, p), g in groups.items()], "site string, path string, n long, good double, squares double")
    for r in shrunk_rates(counts).collect():
        assert r.site_rate == pytest.approx(site_rate[r.site])
        assert r.path_rate == pytest.approx((sum(groups[r.site, r.path]) + b * site_rate[r.site]) / (len(groups[r.site, r.path]) + b))
    same = spark.createDataFrame([(f"s{i}", "p", 10, 5.0, 3.0) for i in range(5)], counts.schema)
    assert {round(r.path_rate, 6) for r in shrunk_rates(same).collect()} == {0.5}
