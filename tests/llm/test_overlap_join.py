"""Overlapping documents against comparing every pair, on texts that are made up here."""

import random

import numpy as np
import pytest

from edscoring.llm import overlap_join

SCHEMA = "doc_id bigint, text string, part string"


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def groups_by_all_pairs(texts, percent):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a, left in enumerate(sets):
            for b in range(a):
                if group[a] != group[b] and left and 100 * len(left & sets[b]) >= percent * len(left | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return [(k, len(s), group[k]) for k, s in enumerate(sets)]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    def text(n):
        return [f"w{draw.randrange(5000)}" for _ in range(n)]

    passage = text(60)
    made = []
    for number, length in ((25, 200), (10, 90), (12, 8)):
        base = text(length)
        for _ in range(number):  # copies with 0 to 8 changed words, some just below the threshold
            changed = dict.fromkeys(draw.sample(range(length), draw.randint(0, min(8, length // 8))), "new")
            made.append([f"{changed[k]}{draw.random()}" if k in changed else w for k, w in enumerate(base)])
    made += [text(draw.randint(5, 40)) + passage + text(draw.randint(0, 30)) for _ in range(40)]
    odd = [None, "", " \n ", "one", "One", "a b", "a b c d e", "a b c d e f", "Ä ß \t日本", "x" * 9000, "long " * 4000]
    made = [" ".join(words) for words in made]
    return made + odd + made[:3]


def rows(spark, texts):
    return spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("percent, tree_points, partners", [(80, 2048, 2), (80, 7, 0), (60, 2048, 2)])
def test_groups_match_all_pairs(spark, texts, monkeypatch, percent, tree_points, partners):
    """Also with slices of few points, and with no partners drawn, so that the trees find every link."""
    monkeypatch.setattr(overlap_join, "TREE_POINTS", tree_points)
    monkeypatch.setattr(overlap_join, "DRAWN_PARTNERS", partners)
    monkeypatch.setattr(overlap_join, "LATER_PARTNERS", partners)
    found = overlap_join.overlapping_documents(rows(spark, texts), percent).collect()
    assert sorted(map(tuple, found)) == groups_by_all_pairs(texts, percent)


def test_counts_are_never_too_small():
    draw = np.random.default_rng(1)
    for size in (0, 1, 300, 16_319, 16_320, 40_000):
        shingles = np.unique(draw.integers(0, 1 << 63, size).astype(np.uint64))
        exact = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % overlap_join.GROUPS, minlength=overlap_join.GROUPS)
        (found,) = overlap_join.unpacked_counts([overlap_join.packed_counts(shingles)])
        assert (found >= exact).all() and (found - exact <= exact.max() / 100).all()


def test_parities_never_rule_out_an_overlap():
    """Also between documents whose parities have different lengths."""
    draw = np.random.default_rng(2)
    pool = np.unique(draw.integers(0, 1 << 63, 6000).astype(np.uint64))
    sets = [np.sort(draw.choice(pool, size, replace=False)) for size in (1, 40, 300, 900, 2500, 5000)]
    sets += [np.sort(np.append(s[len(s) // 5 :], pool[:3])) for s in sets]
    sets = [np.unique(s) for s in sets]
    sizes = np.array([len(s) for s in sets])
    coarse = overlap_join.unpacked_parities([overlap_join.packed_parities(s) for s in sets])
    fine = [overlap_join.all_parities(s) for s in sets]
    for a, left in enumerate(sets):
        overlaps = np.array([len(np.intersect1d(left, right)) for right in sets])
        assert (overlap_join.parities_bound(coarse[[a]], coarse, sizes[a], sizes) >= overlaps).all()
        unlike = np.array([overlap_join.unlike_parities(fine[a], other) for other in fine])
        assert (unlike <= sizes[a] + sizes - 2 * overlaps).all() and unlike[a] == 0


def test_near_copies_that_do_not_link_are_not_listed(spark, monkeypatch):
    """Copies of one made-up text with about a tenth of the shingles changed in each: few pairs of them link."""
    draw = random.Random(9)
    base = [f"w{draw.randrange(5000)}" for _ in range(300)]
    texts = []
    for _ in range(150):
        changed = set(draw.sample(range(300), 6))
        texts.append(" ".join(f"new{draw.randrange(40)}" if k in changed else w for k, w in enumerate(base)))
    listed = []

    def counted(pairs, *rest):
        listed.append(pairs.count())
        return linked(pairs, *rest)

    linked = overlap_join.confirmed
    monkeypatch.setattr(overlap_join, "confirmed", counted)
    monkeypatch.setattr(overlap_join, "DRAWN_PARTNERS", 0)
    monkeypatch.setattr(overlap_join, "LATER_PARTNERS", 0)
    found = overlap_join.overlapping_documents(rows(spark, texts)).collect()
    assert sorted(map(tuple, found)) == groups_by_all_pairs(texts, 80)
    sets = [shingles(t) for t in texts]
    links = sum(100 * len(a & b) >= 80 * len(a | b) for k, a in enumerate(sets) for b in sets[:k])
    assert links <= listed[-1] <= 2 * links + 150


def test_counts_of_the_documents_are_written_once(spark, monkeypatch):
    """They are most of what the search keeps on disk for each document."""
    written, write = [], overlap_join.stored
    monkeypatch.setattr(overlap_join, "stored", lambda df, *rest, **options: written.append(df.columns) or write(df, *rest, **options))
    # Made-up texts: two copies and one that differs in its last word.
    texts = [" ".join(f"w{k}" for k in range(60))] * 2 + [" ".join(f"w{k}" for k in range(59)) + " other"]
    found = overlap_join.overlapping_documents(rows(spark, texts)).collect()
    assert sorted(map(tuple, found)) == [(0, 56, 0), (1, 56, 0), (2, 56, 0)]
    assert sum("parities" in columns for columns in written) == 1


def any_place(sizes):
    """Places that allow any overlap."""
    return np.stack([0 * sizes, sizes, sizes, 0 * sizes], axis=1)


def test_tree_finds_the_pairs_that_counts_allow():
    draw = np.random.default_rng(3)
    counts = draw.integers(0, 3, (12, 64)).repeat(25, axis=0) + (draw.random((300, 64)) < 0.1)
    sizes, parts = counts.sum(axis=1), draw.integers(0, 40, 300)
    found = overlap_join.overlapping_pairs(counts, sizes, any_place(sizes), parts, 80)
    bounds = np.minimum(counts[:, None], counts).sum(axis=2)
    allowed = (180 * bounds >= 80 * (sizes[:, None] + sizes)) & (parts[:, None] != parts)
    assert sorted(tuple(sorted(p)) for p in zip(*found)) == sorted(zip(*np.nonzero(np.triu(allowed))))


def test_places_bound_the_overlap():
    """At every first shingle that two sets share, with the shingles that others have among their first ones."""
    draw = np.random.default_rng(8)
    sets = [np.sort(draw.choice(80, draw.integers(20, 50), replace=False)) for _ in range(40)]
    firsts = [s[: draw.integers(5, 20)] for s in sets]
    holders = np.bincount(np.concatenate(firsts), minlength=80)

    def places(k, shingle):
        shared = firsts[k][holders[firsts[k]] > 1]
        before, after = (shared < shingle).sum(), (sets[k] >= shingle).sum()
        return np.array([before, after, len(sets[k]) - len(firsts[k]) + len(shared) - before, firsts[k][-1]])

    met = 0
    for a in range(40):
        for b in range(a):
            overlap = len(np.intersect1d(sets[a], sets[b]))
            for shingle in np.intersect1d(firsts[a], firsts[b]):
                met += 1
                assert overlap_join.places_bound(places(a, shingle), places(b, shingle)) >= overlap
    assert met > 100


def test_repeated_ids_and_missing_ones(spark):
    rows = [(1, "a b c"), (1, "d e f"), (2, "A B C"), (3, "D e f"), (None, "a b c"), (None, None)]
    found = overlap_join.overlapping_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, None), (0, None), (1, 1), (1, 1), (2, 1), (3, 1)]


def test_no_documents(spark):
    assert overlap_join.overlapping_documents(rows(spark, [])).count() == 0


def test_single_leaves_give_the_same_pairs_as_trees():
    draw = np.random.default_rng(6)
    lengths = draw.integers(1, 60, 40)
    starts = np.cumsum(lengths) - lengths
    counts = draw.integers(0, 3, (40, 64)).repeat(lengths, axis=0) + (draw.random((lengths.sum(), 64)) < 0.3)
    sizes, parts = counts.sum(axis=1), draw.integers(0, 9, lengths.sum())
    views = [counts, sizes, any_place(sizes), parts]
    expected = set()
    for a, n in zip(starts, lengths):
        if n <= overlap_join.LEAF_POINTS:
            left, right = overlap_join.overlapping_pairs(*(v[a : a + n] for v in views), 80)
            expected |= set(zip((left + a).tolist(), (right + a).tolist()))
    every = [np.repeat(lengths, lengths), np.repeat(starts, lengths), *views, 80]
    found = {pair for part in overlap_join.leaf_pairs(*every) for pair in zip(*(side.tolist() for side in part))}
    assert found == expected and found
