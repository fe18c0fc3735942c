"""Document operators against brute force, on small rows that are made up here."""

import collections
import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from edscoring.llm import benchmark_overlap as overlap
from edscoring.llm import (
    document_trees,
    language_id,
    license_notices,
    near_duplicates,
    sentence_pieces,
    token_planes,
    toxicity,
)
from edscoring.llm.words import hash_cache

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, lang string, component_id string"


def rows(spark, texts, lang=None):
    """Documents with a column whose name a result also has."""
    return spark.createDataFrame([(k, t, lang, "x") for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    made = [" ".join(draw.choice("abcdefghij") * draw.randint(1, 3) for _ in range(n)) for n in (60, 200, 4, 1, 90)]
    near = [" ".join(w if k != at else "changed" for k, w in enumerate(made[1].split())) for at in (3, 50, 51, 199)]
    odd = [None, "", " \n\t ", "ÄÖ ß x", "x" * 5000, "a  b \n c ", "naïve 日本語 🙂 ½", made[1]]
    return made + near + odd


def words(text):
    return WORD.findall((text or "").encode().lower())


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_all_pairs(spark, texts, percent):
    # Four changed words far apart leave 176 of 216 shingles in common.
    texts = [*texts, " ".join("other" if k in (20, 80, 120, 170) else w for k, w in enumerate(texts[1].split()))]
    def shingles(text):
        found = (text or "").encode().lower().split()
        return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, left in enumerate(sets):
            for b, right in enumerate(sets):
                if left and right and 100 * len(left & right) >= percent * len(left | right):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(rows(spark, texts), percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == [
        (k, len(s), group[k], group[k] == k) for k, s in enumerate(sets)
    ]
    assert group[-1] == (1 if percent == 80 else len(texts) - 1)


def test_pipeline_drops_near_copies_from_four_fifths(spark, texts):
    copy = " ".join("other" if k in (20, 80, 120, 170) else w for k, w in enumerate(texts[1].split()))
    kept = corpus_pipeline.drop_near_duplicates(spark, rows(spark, [texts[1], copy, texts[0]]), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_pipeline_keeps_only_texts_in_a_learned_language(spark):
    # Made-up documents: two labelled languages, one text in neither, and texts without letters.
    learned = [("en", "the water of the river is cold and the boat is old"), ("de", "das wasser und der fluss sind kalt und das boot ist alt")]
    docs = [(k, 20 * f"{text} ", lang) for k, (lang, text) in enumerate(20 * learned)]
    docs += [(100, "Быстрая лиса прыгает через собаку", None), (101, "12 !", None), (102, None, "en"), (103, "the old boat", None)]
    kept = corpus_pipeline.keep_languages(spark, spark.createDataFrame(docs, "doc_id bigint, text string, lang string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [*range(40), 103]


def test_benchmark_overlap_matches_window_by_window_search(spark, texts):
    items = [("b2", " ".join(texts[0].split()[10:40])), ("b10", texts[2]), ("b3", None), ("b4", ""), ("b5", "unseen")]
    windows = collections.defaultdict(set)
    for name, text in items:
        found = words(text)
        for k in range(max(1, len(found) - 12) if found else 0):
            windows[tuple(found[k : k + 13])].add(name)
    result = overlap.benchmark_overlap(rows(spark, texts), spark.createDataFrame(items, "item_id string, text string"))
    for r in result.collect():
        found, hit, names = words(texts[r.doc_id]), set(), set()
        for window, owners in windows.items():
            for k in range(len(found) - len(window) + 1):
                if tuple(found[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    names |= owners
        assert (r.n_words, r.n_hit, r["items"]) == (len(found), len(hit), sorted(names))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(found))


def test_benchmark_blocks_give_the_same_result(spark, texts, monkeypatch):
    items = spark.createDataFrame([("a", texts[0]), ("b", texts[0][20:]), ("c", texts[1])], "item_id string, text string")
    whole = sorted(map(str, overlap.benchmark_overlap(rows(spark, texts), items).collect()))
    monkeypatch.setattr(overlap, "BLOCK_BYTES", 1)
    assert sorted(map(str, overlap.benchmark_overlap(rows(spark, texts), items).collect())) == whole


def test_pieces_equal_the_library_and_cover_the_text(spark, texts):
    codec = sentence_pieces.codec_of(sentence_pieces.default_model())
    for text in filter(None, texts):
        ids = codec.encode(text)
        assert ids.tolist() == codec.model.encode(text)
        starts, ends = codec.spans(text, ids)
        source = text.encode()
        assert b"".join(source[a:b] for a, b in zip(starts, ends)) == source
    assert sentence_pieces.encoding_digests(rows(spark, [None, ""])).select("n_tokens").distinct().collect() == [(2,)]


def test_character_map_equals_the_library():
    import sentencepiece

    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    normaliser = sentence_pieces.Normaliser(library.serialized_model_proto())
    for text in ("ﬁ Ａ①  x", "  ｶﾞ tab\there ", "plain", "½ é", ""):
        assert normaliser.normalise(text)[0].decode() == library.normalize(text)


def test_token_files_round_trip(spark, texts, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_planes.VOCABULARY))
    for bits in (False, True):
        files = token_planes.write_token_files(rows(spark, texts), str(tmp_path / str(bits)), bits=bits)
        found, start = {r.doc_id: r for r in token_planes.read_token_files(files).collect()}, 0
        for k, text in enumerate(texts):
            ids = library.encode(text or "", add_special_tokens=False).ids + [0]
            crc = zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
            assert tuple(found[k]) == (k, start, len(ids), crc)
            start += len(ids)


def test_new_words_of_a_text_are_encoded_together():
    encoder = token_planes.TokenEncoder(os.path.join(os.environ["TOKENIZER_DIR"], token_planes.VOCABULARY))
    library, calls = encoder.tokenizer, []

    class Counted:
        def encode(self, text, **options):
            calls.append(text)
            return library.encode(text, **options)

        def encode_batch_fast(self, texts, **options):
            calls.extend(texts)
            return library.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counted()
    # Made-up words, some with a line break, an ending that is white space, or a sign that the vocabulary uses.
    text = " ".join(["First", *(f"wörd{k}x\n{k % 7}'s" for k in range(300)), "Ġx", "end\n", "last"])
    ids = library.encode(text, add_special_tokens=False).ids
    for _ in range(2):
        assert np.frombuffer(encoder.encode(text), encoder.width).tolist() == ids
    assert 0 < len(calls) <= 2


def test_new_words_of_many_texts_are_encoded_together(monkeypatch):
    encoder = token_planes.TokenEncoder(os.path.join(os.environ["TOKENIZER_DIR"], token_planes.VOCABULARY))
    library, calls, ids_of = encoder.tokenizer, [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda text: calls.append(text) or ids_of(text))
    monkeypatch.setattr(token_planes, "encoder_of", lambda path: encoder)
    # Made-up texts: each has a new word; then white space of other kinds, a closing sign inside, and no text.
    texts = [f"The wörd{k}x, and" for k in range(200)]
    texts += ["The  and", " The", "The \n and", "The\n and ", "\t", "", None, "The<|endoftext|> and  more"]
    batch = pa.record_batch([[0.0] * len(texts), range(len(texts)), texts], names=["bucket", "doc_id", "text"])
    (found,) = token_planes._encoder("")(iter([batch]))
    for text, ids in zip(texts, found["ids"].to_pylist()):
        assert np.frombuffer(ids, encoder.width).tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 0]
    assert 0 < len(calls) < 20


def test_remembered_words_take_little_memory():
    """Two workers and their executor share one limit, whatever number of distinct words they meet."""
    scorer = toxicity.ToxicityScorer([toxicity.Term("term", False, 0)])
    tracemalloc.start()
    try:
        hashes = hash_cache()
        for k in range(400_000):
            hashes[b"word%d" % k]
            scorer.weights[f"word{k}"]
        assert tracemalloc.get_traced_memory()[1] < 60e6
    finally:
        tracemalloc.stop()


def test_fingerprints_of_edited_texts(spark, texts):
    found = {r.doc_id: r for r in document_trees.compare_with_following(rows(spark, texts)).collect()}
    plain = [t or "" for t in texts]
    for k, text in enumerate(plain):
        taken, following = len(text) // 4, plain[(k + 1) % len(plain)]
        edited = text[: len(text) - taken] + following[:taken]
        assert found[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[k].near_edited == 1) == (edited == text)
    assert found[1].fingerprint == found[len(texts) - 1].fingerprint
    old, new = (document_trees.fingerprint(t) for t in ("one.\ntwo.\nthree.", "one.\n2.\nthree."))
    assert document_trees.edited_paragraphs(old, new) == [1]


def test_tree_comparison_equals_a_comparison_of_all_phrases():
    draw = random.Random(2)
    lines = [" ".join(draw.choice(["one,", "two.", "three;", "four", "five!"]) for _ in range(draw.randrange(6))) for _ in range(60)]
    phrases = lambda text: collections.Counter(p for line in text.split("\n") for p in document_trees._PHRASE.findall(line))
    for _ in range(200):
        old, new = ("\n".join(draw.choices(lines, k=draw.randrange(1, 30))) for _ in range(2))
        if draw.random() < 0.5:
            new = old + new
        ours, theirs = phrases(old), phrases(new)
        total, trees = (ours + theirs).total(), [document_trees.fingerprint(t) for t in (old, new)]
        assert (trees[0] == trees[1]) == (old == new)
        # A node in common stands for all its phrases, so phrases that moved between nodes may go uncounted.
        found = document_trees.likeness(*trees)
        assert found <= (2 * (ours & theirs).total() / total if total else old == new) + 1e-9
        numbers = document_trees.edited_paragraphs(*trees)
        assert numbers == [k for k, line in enumerate(new.split("\n")) if line not in old.split("\n")]


def test_digests_follow_from_those_below():
    trees = [document_trees.fingerprint(t) for t in ("a.\n\nb. c.", "a.\n\nb. d.")]
    (first, second), (same, other) = ([s.split(">") for s in t.split(":")[1].split("|")] for t in trees)
    assert first == same and second[0] != other[0] and trees[0].split(":")[0] != trees[1].split(":")[0]


def test_license_notices(spark):
    made = [None, "", "Released under the MIT License.", "x\nLicensed under CC BY-NC 4.0.", "MIT\nlicense, apache  LICENSE", "license mit"]
    found = {r.doc_id: tuple(r)[1:] for r in license_notices.license_notices(rows(spark, made)).collect()}
    assert found == {
        0: (0, 0, None, None, "", "", 0.0),
        1: (0, 0, None, None, "", "", 0.0),
        2: (5, 1, 3, 3, "mit", "mit", 1.0),
        3: (8, 0, None, None, "", "cc-by-nc", 1.0),
        4: (4, 2, 0, 2, "apache,mit", "apache,mit", 0.5),
        5: (2, 0, None, None, "", "", 0.0),
    }


def test_wrapped_license_notices(spark):
    made = [
        "Permission is hereby granted, free of charge, to any person obtaining\na copy of this software",
        "# Redistribution and use in source and binary forms, with or\n# without modification, are permitted provided",
        " * Permission to use, copy, modify, and/or distribute this\n * software for any purpose with or without fee\n * is hereby granted",
        "Redistribution and use in source and binary forms, with or\n\nwithout modification, are permitted",
        "\n".join(license_notices.NOTICES[2][1].split()),
    ]
    found = license_notices.license_notices(rows(spark, made)).collect()
    assert [(r.labels, r.score) for r in sorted(found)] == [("mit", 1.0), ("bsd", 1.0), ("isc", 1.0), ("", 0.0), ("mit", 1.0)]


def test_notices_that_lack_any_one_word(spark):
    made = []
    for label, notice in license_notices.NOTICES:
        words = notice.split()
        if len(set(words)) >= 10:
            made += [(label, " ".join("x" if w == left_out else w for w in words)) for left_out in sorted(set(words))]
    found = license_notices.license_notices(rows(spark, [text for _, text in made])).collect()
    assert [label in r.labels.split(",") for r, (label, _) in zip(sorted(found), made)] == [True] * len(made)


def test_notices_match_a_comparison_of_all_blocks(spark, monkeypatch):
    # Made-up texts of the notices' own words, in which some notices lack words or are spread out.
    draw = random.Random(5)
    known = sorted({w for _, notice in license_notices.NOTICES for w in notice.split()})
    made = []
    for _, notice in 3 * license_notices.NOTICES:
        found = [w for w in notice.split() if draw.random() > 0.07]
        for _ in range(draw.choice([0, 1, 2, 5])):
            found.insert(draw.randrange(len(found)), draw.choice(known))
        made.append(" ".join(draw.choices(known, k=draw.randrange(30)) + found + draw.choices(known, k=draw.randrange(30))))
    monkeypatch.setattr(license_notices, "PIECE_WORDS", 20)
    result = license_notices.license_notices(rows(spark, made)).collect()
    hits = 0
    for r in result:
        text, labels = made[r.doc_id].split(), set(filter(None, r.base_labels.split(",")))
        for label, notice in license_notices.NOTICES:
            wanted, size = set(notice.split()), math.ceil(1.1 * len(notice.split()))
            if any(len(wanted & set(text[k : k + size])) >= 0.9 * len(wanted) for k in range(len(text))):
                labels.add(label)
        assert r.labels == ",".join(sorted(labels))
        hits += bool(labels)
    assert 10 < hits < len(made)


def test_words_scattered_over_a_line_are_no_notice(spark):
    # Made-up prose that holds all words of a notice far from each other.
    made = [
        "The valley licensed its fishing long ago, and under the old rules an apache guide kept every license in a "
        "drawer, where a later version of the map was found.",
        "The album was released in spring, under the name of the port, and mit is how the crew spelled it on the license.",
    ]
    found = license_notices.license_notices(rows(spark, made)).collect()
    assert [(r.labels, r.score) for r in found] == [("", 0.0)] * 2


def test_forward_pass_sums_all_segmentations():
    pieces = ["▁", "▁a", "a", "ab", "b"]
    index = language_id.PieceIndex(pieces)
    chances = [[0.0], [0.1], [0.2], [0.3], [0.15], [0.25], [0.0]]
    (lattice,) = index.lattices(["ab"])
    import numpy as np

    # Cuts of the marked word: start|a|b, start+a|b and start|ab.
    assert lattice.forward(np.array(chances))[-1, 0, 0] == pytest.approx(0.1 * 0.3 * 0.25 + 0.2 * 0.25 + 0.1 * 0.15)


def test_languages_and_toxicity_on_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    found = language_id.identify_languages(docs).join(docs, "doc_id").where("held_out")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    scored = toxicity.score_toxicity(docs, labels).join(labels, "doc_id").where("held_out")
    assert scored.where("toxic = predicted").count() >= 0.97 * scored.count()
    by_language = scored.join(docs.select("doc_id", "lang"), "doc_id").groupBy("lang", "toxic").agg(F.avg("predicted")).collect()
    assert len(by_language) == 8
    for lang, toxic, share in by_language:
        assert share >= 0.75 if toxic else share <= 0.05, lang
    odd = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, "12 !", None)], "doc_id int, text string, lang string")
    assert {r.lang_pred for r in language_id.identify_languages(odd).collect()} == {"und"}


def test_texts_foreign_to_all_languages():
    pieces = ["▁", "▁the", "▁und", "t", "h", "e", "u", "n", "d", "q", "x"]
    scorer = language_id.Scorer(language_id.fit({"en": {"the": 50}, "de": {"und": 50}}, pieces))
    texts = ["the the the the und", "und", "qx xq qqx", "5 m²", "12 ½", None]
    found = scorer.predict([language_id.words_of(t) for t in texts])
    assert [(lang, foreign) for lang, _, foreign in found[:3]] == [("en", False), ("de", False), (found[2][0], True)]
    assert [lang == "und" for lang, _, _ in found] == [False, False, False, False, True, True]


def test_misspelled_and_quoted_terms():
    # Invented insults, for this test only.
    scorer = toxicity.ToxicityScorer([toxicity.Term("grumbler", False, 1), toxicity.Term("slob", True, 0)])
    assert scorer.score("you grumbler") > scorer.score("you grumbbler") > toxicity.DECISION
    assert scorer.score("such slobbery") > toxicity.DECISION > scorer.score("a slab")
    assert scorer.score('They wrote "you grumbler" there.') < toxicity.DECISION
    assert scorer.score(None) == scorer.score("") < toxicity.DECISION


def test_empty_tables(spark):
    none = rows(spark, [])
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    items = spark.createDataFrame([], "item_id string, text string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert overlap.benchmark_overlap(none, items).count() == 0
    assert document_trees.compare_with_following(none).count() == 0
    assert license_notices.license_notices(none).count() == 0
    assert language_id.identify_languages(none).count() == 0
    assert toxicity.score_toxicity(none, labels).count() == 0
