"""The best documents for each of many queries, ranked by the words that they share.

Queries have words in common.  Words that occur in just the same queries form a set,
whose scores are summed once per document.  A query is then a path in a tree of such
sets, the most shared first: queries that begin with the same sets share the sums up to
there.  Documents are scored where they lie, and only each task's best leave it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cradle.llm import shingles as sh
from cradle.llm.rows import LAST_ID, id_or_last
from cradle.session import broadcast_if_small, read_table, work_path, write_table

BEST = 20
WORDS_PER_BLOCK = 500_000  # distinct words of the queries that are answered in one pass over the corpus
_NUMBERS = 4 << 20  # sums held at once
_GAPS = np.zeros(256, bool)  # words are runs of ASCII letters, digits and non-ASCII characters
_GAPS[[b for b in range(128) if not chr(b).isalnum()]] = True


class Plan(NamedTuple):
    """How the scores of many queries are put together from those of their words."""

    words: np.ndarray  # sorted hashes
    first: np.ndarray  # of each word, and one more: where its entries in the next two begin
    sets: np.ndarray  # sets that the word is in
    repeats: np.ndarray  # how often it counts there
    n_sets: int
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # for each depth of the tree: nodes, nodes above, sets added
    ends: np.ndarray  # each query's last node; node 0 is empty


def share_terms(queries: list[tuple[np.ndarray, np.ndarray]]) -> Plan:
    """Find what ``queries`` (distinct word hashes, and how often each occurs) have in common."""
    query = np.repeat(np.arange(len(queries)), [len(words) for words, _ in queries])
    words = np.concatenate([np.empty(0, np.uint64), *(words for words, _ in queries)])
    repeats = np.concatenate([np.empty(0, np.int64), *(times for _, times in queries)])
    order = np.lexsort((query, repeats, words))
    query, repeats = query[order], repeats[order]
    words, begins = np.unique(words[order], return_index=True)
    found: dict[bytes, int] = {}
    members: list[np.ndarray] = []
    entries: list[tuple[int, int]] = []
    first = [0]
    for begin, end in zip(begins, [*begins[1:], len(query)]):
        # The n-th occurrence of a word is shared by all queries that hold it n times or more.
        times = repeats[begin:end]
        steps = np.flatnonzero(np.diff(times, prepend=0))
        for at in steps:
            holders = np.sort(query[begin + at:end])
            number = found.setdefault(holders.tobytes(), len(members))
            if number == len(members):
                members.append(holders)
            entries.append((number, int(times[at] - (times[at - 1] if at else 0))))
        first.append(len(entries))

    own: list[list[int]] = [[] for _ in queries]
    for number in sorted(range(len(members)), key=lambda i: (-len(members[i]), i)):
        for q in members[number]:
            own[q].append(number)
    nodes: dict[tuple[int, int], int] = {}
    levels: list[list[tuple[int, int, int]]] = []
    ends = np.zeros(len(queries), np.int64)
    for q, path in enumerate(own):
        node = 0
        for depth, number in enumerate(path):
            if depth == len(levels):
                levels.append([])
            if (node, number) not in nodes:
                nodes[node, number] = len(nodes) + 1
                levels[depth].append((nodes[node, number], node, number))
            node = nodes[node, number]
        ends[q] = node
    sets, counts = np.array(entries, np.int64).reshape(-1, 2).T
    return Plan(words, np.array(first), sets, counts, len(members), [tuple(np.array(level).T) for level in levels], ends)


def add_up(plan: Plan, n_docs: int, doc: np.ndarray, word: np.ndarray, impact: np.ndarray) -> np.ndarray:
    """Scores, queries by documents, from the impact of each word (its place in the plan) on a document."""
    many = np.diff(plan.first)[word]
    entry = np.repeat(plan.first[word] - np.cumsum(many) + many, many) + np.arange(many.sum())
    sums = np.zeros((plan.n_sets, n_docs), np.int64)
    np.add.at(sums, (plan.sets[entry], np.repeat(doc, many)), np.repeat(impact, many) * plan.repeats[entry])
    nodes = np.zeros((1 + sum(len(step[0]) for step in plan.steps), n_docs), np.int64)
    for here, above, added in plan.steps:
        nodes[here] = nodes[above] + sums[added]
    return nodes[plan.ends]


def _count(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for start, data, offsets in sh.groups(texts):
        yield start, *sh.word_hashes(data, offsets, _GAPS)


def _query_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [np.unique(words[a:b], return_counts=True) for _, words, first in _count(batch.column("text")) for a, b in zip(first[:-1], first[1:])]
        columns = [pa.array([r[0].view(np.int64) for r in rows], pa.list_(pa.int64())), pa.array([r[1] for r in rows], pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([batch.column("item"), *columns], ["item", "words", "repeats"])


def _postings(known: np.ndarray) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely = np.zeros(1 << 20, bool)  # by the first 20 bits: most other words are told apart by one look
        likely[known >> np.uint64(44)] = True
        for batch in batches:
            for start, words, first in _count(batch.column("text")):
                at = np.flatnonzero(likely[words >> np.uint64(44)])
                place = np.minimum(np.searchsorted(known, words[at]), max(len(known) - 1, 0))
                at, place = (x[known[place] == words[at]] for x in (at, place)) if len(known) else (at, place)
                doc = np.searchsorted(first, at, "right") - 1
                pairs, times = np.unique(doc * max(len(known), 1) + place, return_counts=True)
                doc, place = np.divmod(pairs, max(len(known), 1))
                begins = pa.array(np.searchsorted(doc, np.arange(len(first))).astype(np.int32))
                lists = [pa.ListArray.from_arrays(begins, pa.array(x.astype(np.int32))) for x in (place, times)]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(start, len(first) - 1), pa.array(np.diff(first)), *lists], ["id", "n", "word", "times"])
    return count


def _ranker(plan: Plan, weights: np.ndarray, n_docs: int, n_words: int, best: int) -> Callable:
    size = max(1, _NUMBERS // (plan.n_sets + len(plan.ends) + sum(len(step[0]) for step in plan.steps) + 1))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, score, doc = (np.empty(0, np.int64) for _ in range(3))
        least = np.ones(len(plan.ends), np.int64)
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                own = np.repeat(np.arange(len(part)), part.column("word").value_lengths().to_numpy())
                word, times = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("word", "times"))
                length = 75 + 25 * part.column("n").to_numpy() * n_docs // n_words
                scores = add_up(plan, len(part), own, word, weights[word] * (1_000_000_000 * times // (1000 * times + 12 * length[own])))
                q, d = np.nonzero(scores >= least[:, None])
                query, score, doc = np.concatenate([query, q]), np.concatenate([score, scores[q, d]]), np.concatenate([doc, part.column("id").to_numpy()[d]])
                order = np.lexsort((doc, -score, query))
                query, score, doc = query[order], score[order], doc[order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                full = place == best - 1
                least[query[full]] = score[full]
                query, score, doc = (x[place < best] for x in (query, score, doc))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query, doc, score)], ["query", "id", "score"])
    return rank


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST, words_per_block: int = WORDS_PER_BLOCK) -> DataFrame:
    """The ``best`` rows of ``docs`` (``doc_id, text``) for each of ``items`` (``item_id, text``).

    A word weighs by its rarity, and counts the more the oftener it occurs and the
    shorter the document is; a query's repeated words count each time.  Returns
    ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` for documents with a score
    above 0; equal scores are ranked by doc_id, a missing one last.  Texts that are NULL
    or hold no words match nothing.  Different texts under one item_id are one query.
    """
    spark = docs.sparkSession
    path = work_path(spark, "search")
    texts = items.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text"))
    names = write_table(texts.withColumn("item", F.monotonically_increasing_id()), f"{path}/items")
    queries = write_table(names.select("item", "text").mapInArrow(_query_words, "item bigint, words array<bigint>, repeats array<bigint>"), f"{path}/queries")
    blocks = -(-(queries.agg(F.sum(F.size("words"))).first()[0] or 0) // words_per_block)
    found = []
    for block in range(blocks):
        asked = queries.where((F.size("words") > 0) & (F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)).orderBy("item").collect()
        if not asked:
            continue
        plan = share_terms([(np.array(r.words, np.int64).view(np.uint64), np.array(r.repeats)) for r in asked])
        postings = docs.select(id_or_last().alias("id"), "text").mapInArrow(_postings(plan.words), "id bigint, n bigint, word array<int>, times array<int>")
        postings = write_table(postings.where("n > 0"), f"{path}/postings-{block}")
        n_docs, n_words = postings.agg(F.count("*"), F.sum("n")).first()
        if not n_docs:
            break
        holders = np.zeros(len(plan.words), np.int64)
        for r in postings.select(F.explode("word").alias("word")).groupBy("word").count().collect():
            holders[r.word] = r["count"]
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        scored = postings.mapInArrow(_ranker(plan, weights, n_docs, n_words, best), "query bigint, id bigint, score bigint")
        place = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        top = scored.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= best)
        of_query = spark.createDataFrame([(i, r.item) for i, r in enumerate(asked)], "query bigint, item bigint")
        found.append(write_table(top.join(F.broadcast(of_query), "query").select("item", "rank", "id", "score"), f"{path}/best-{block}"))
    if not found:
        return names.where("false").select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("doc_id"), F.lit(0).cast("bigint").alias("score"))
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every.join(broadcast_if_small(names.select("item", "item_id"), 500_000), "item").select("item_id", "rank", F.nullif("id", F.lit(LAST_ID)).alias("doc_id"), "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best rows of ``documents`` for every item of ``benchmark``."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
