"""Repeating stretches against a search for every period, on texts that are made up here."""

import hashlib
import random

from edscoring.llm.periodic_runs import LEAST_TIMES, LEAST_WORDS, periodic_runs, run_digests, runs_of, word_runs

SCHEMA = "doc_id bigint, text string, runs string"


def every_run(words):
    found = set()
    for q in range(1, len(words) // LEAST_TIMES + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - start
            if length >= max(LEAST_WORDS, LEAST_TIMES * q):
                if not any(words[start : start + length - d] == words[start + d : start + length] for d in range(1, q)):
                    found.add((start, length, q))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_texts(number, most_words):
    draw = random.Random(5)
    for _ in range(number):
        words = [draw.choice("abcd"[: draw.randint(1, 4)]) for _ in range(draw.randint(0, most_words))]
        if words and draw.random() < 0.6:
            at, period = draw.randrange(len(words)), draw.randint(1, 9)
            words = [w if k < at else words[at + (k - at) % period] for k, w in enumerate(words)]
        yield words


def test_runs_match_a_search_for_every_period():
    for words in made_up_texts(1500, 70):
        assert word_runs(words) == every_run(words), words


def test_trees_find_the_same_runs_without_leaving_out_rare_words():
    for words in made_up_texts(300, 50):
        if len(words) > 1:
            assert sorted(runs_of([ord(w) for w in words]), key=lambda run: (run[0], run[2])) == every_run(words)


def test_run_table(spark):
    phrase = "Buy it now. "
    texts = [None, "", " \n\t", "one", phrase * 5, "Case case " * 2 + "x " * 6 + "end", "ä b " * 7, phrase * 5, "w" * 9000]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert [found[k].n_words for k in range(len(texts))] == [0, 0, 0, 1, 15, 11, 7, 15, 1]
    assert [tuple(r) for r in found[4].runs] == [(0, 15, 3)]
    assert found[4].collapsed == "Buy it now."
    assert found[5].collapsed == "Case case Case case x end"
    assert [tuple(r) for r in found[6].runs] == [(0, 7, 1)]

    digests = {r.doc_id: r for r in run_digests(periodic_runs(docs)).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(digests[0]) == (0, 0, None, None, None, None, empty, empty)
    lines = hashlib.sha256(b"0,15,3\n").hexdigest()
    assert tuple(digests[7]) == (7, 1, 0, 15, 3, 5000, lines, hashlib.sha256(b"Buy it now.").hexdigest())


def test_the_longest_run_and_ties(spark):
    text = "a a a a a a b c c c c c c c d e e e e e e e"
    (row,) = run_digests(periodic_runs(spark.createDataFrame([(1, text, "")], SCHEMA))).collect()
    assert (row.n_runs, row.start, row.length, row.period) == (3, 7, 7, 1)


def test_no_documents(spark):
    assert run_digests(periodic_runs(spark.createDataFrame([], SCHEMA))).count() == 0
