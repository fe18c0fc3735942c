"""Ranked documents against scoring every document for every query, on texts that are made up here."""

import collections
import math
import random
import re

import numpy as np
import pytest

from edscoring.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, score string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def every_score(texts, items, listed=10):
    held = {k: terms(t) for k, t in texts}
    documents, words = sum(map(bool, held.values())), sum(map(len, held.values()))
    holders = collections.Counter(t for found in held.values() for t in set(found))
    best = set()
    for item, text in items:
        scores = []
        for doc_id, found in held.items():
            times, m = collections.Counter(found), 25 + 75 * len(found) * documents // max(1, words)
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1)))
                * (1000000000 * times[t] // (1000 * times[t] + 8 * m))
                for t in terms(text)
            )
            scores += [(-score, doc_id)] if score else []
        best |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:listed], 1)}
    return best


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(11)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(1, 3))) for _ in range(150)]
    made = [" ".join(draw.choices(vocabulary, k=draw.choice([3, 20, 200]))) for _ in range(300)]
    odd = [None, "", "...", made[0], made[0], made[1].upper(), "日本 Ä ä-x_y 7", "long " * 3000 + made[2]]
    return list(enumerate(made + odd))


@pytest.fixture(scope="module")
def items(texts):
    return [(k, texts[k][1]) for k in range(0, 40)] + [(90, None), (91, "?"), (92, "unseen"), (93, "日本 ä a a a"), (None, "long é")]


@pytest.fixture(scope="module")
def tables(spark, texts, items):
    docs = spark.createDataFrame([(k, t, "clash") for k, t in texts], DOCS)
    return docs.repartition(3), spark.createDataFrame(items, "item_id bigint, text string")


def test_ranking_matches_scoring_every_document(tables, texts, items, monkeypatch):
    found = lexical_search.ranked_documents(*tables)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, every_score(texts, items)))


def test_blocks_of_queries_give_the_same_ranking(tables, texts, items, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARACTERS", 4000)
    found = lexical_search.ranked_documents(*tables, listed=3)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, every_score(texts, items, 3)))


@pytest.mark.parametrize("heavy", [1, 10**10])
def test_tree_search_lists_the_greatest_products(heavy):
    """Also with weights so large that doubles would round their sums."""
    draw = np.random.default_rng(2)
    queries = draw.integers(1, 50, (70, 40)) * (draw.random((70, 40)) < 0.2) * heavy
    search = lexical_search.RankedSearch(queries, queries.max(axis=0), 5)
    documents = draw.integers(1, 1000, (900, 40)) * (draw.random((900, 40)) < 0.1)
    for start in range(0, 900, 300):
        search.add(np.arange(start, start + 300), documents[start : start + 300])
    found = collections.defaultdict(list)
    for query, doc_id, score in zip(*(c.to_pylist() for c in search.results().columns)):
        found[query].append((-score, doc_id))
    for query, scores in enumerate(queries.astype(object) @ documents.T.astype(object)):
        assert found[query] == sorted((-s, k) for k, s in enumerate(scores) if s)[:5]


def test_tree_search_leaves_out_batches(monkeypatch):
    compared = []
    visit = lexical_search.RankedSearch._visit
    monkeypatch.setattr(
        lexical_search.RankedSearch, "_visit", lambda self, *a: (compared.append(0 if a[2] else len(a[3])), visit(self, *a))[1]
    )
    queries = np.eye(64, dtype=np.int64) * 10
    search = lexical_search.RankedSearch(queries, np.ones(64, np.int64), 2)
    search.add(np.arange(2048), np.tile(np.eye(64, dtype=np.int64), (32, 1)) * np.arange(2048)[:, None])
    assert sum(compared) < 64 * 2048 / 10


def test_no_rows(spark, tables):
    docs, items = tables
    assert lexical_search.ranked_documents(docs.limit(0), items).count() == 0
    assert lexical_search.ranked_documents(docs, items.limit(0)).count() == 0
