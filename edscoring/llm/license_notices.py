"""License notices in texts, by phrase and by an exact set-similarity join.

The join finds every block of a text that holds at least nine tenths of the
words of a known notice, in any order.  A block is a run of words within one
paragraph that is at most a tenth longer than the notice, so that words
scattered over a long line are no notice, while a notice may be wrapped at
any width.  The words of the notices are ordered by how many texts hold them,
the rarest first.  A block that holds enough of a notice must hold one of the
few words that the notice starts with in this order, so only the places of
those are joined with the notices (prefix filter).  A place goes on only if
enough of the notice's words from this one on stand near it (length and
positional filters); then all blocks around it are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edscoring.sources.tables import read_table

#: Phrases that name a license, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Common notices and the paragraphs of full license texts with their labels, in words.
NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", "licensed under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    (
        "mit",
        "the above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the software",
    ),
    ("apache", "licensed under the apache license version"),
    ("apache", "you may not use this file except in compliance with the license"),
    (
        "apache",
        "unless required by applicable law or agreed to in writing software distributed under the license is "
        "distributed on an as is basis without warranties or conditions of any kind either express or implied",
    ),
    ("gpl", "licensed under the gnu general public license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    (
        "gpl",
        "this program is distributed in the hope that it will be useful but without any warranty without even the "
        "implied warranty of merchantability or fitness for a particular purpose",
    ),
    ("cc-by-nc", "licensed under cc by nc"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-sa", "licensed under cc by sa"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    (
        "bsd",
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
        "following disclaimer in the documentation and or other materials provided with the distribution",
    ),
    (
        "bsd",
        "this software is provided by the copyright holders and contributors as is and any express or implied "
        "warranties including but not limited to the implied warranties of merchantability and fitness for a "
        "particular purpose are disclaimed",
    ),
    ("mpl", "subject to the terms of the mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    (
        "isc",
        "the software is provided as is and the author disclaims all warranties with regard to this software including "
        "all implied warranties of merchantability and fitness",
    ),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]
CONTAINMENT = 0.9
#: A block may have so many times the words of its notice.
BLOCK_LENGTH = 1.1
#: Paragraphs are searched in pieces of so many words, which overlap by the longest block.
PIECE_WORDS = 2_000
#: Score of a text that names a license but holds no notice.
PHRASE_SCORE = 0.5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Line breaks around lines without any word.
_PARAGRAPH_END = r"\n(?:[\x00-\x09\x0B-\x2F\x3A-\x60\x7B-\x7F]*+\n)+"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))


def _places(words: Column, phrase: str) -> Column:
    """Numbers of the words that ``phrase`` starts at."""
    parts = phrase.split()
    fits = lambda word, at: F.forall(
        F.array(*[F.struct(F.lit(k).alias("k"), F.lit(p).alias("p")) for k, p in enumerate(parts)]),
        lambda x: F.get(words, at + x["k"]).eqNullSafe(x["p"]),
    )
    marked = F.transform(words, lambda word, at: F.when((word == parts[0]) & fits(word, at), at))
    return F.filter(marked, lambda at: at.isNotNull())


def _needed(words: set[str]) -> int:
    """How many of a notice's ``words`` a block must hold."""
    return -int(-CONTAINMENT * len(words) // 1)


def _block_words(notice: str) -> int:
    """How many words a block of ``notice`` may have."""
    return -int(-BLOCK_LENGTH * len(notice.split()) // 1)


def _telling_words() -> list[str]:
    """The longest words of every notice, one more than a block may lack, so each match holds one of them."""
    found = set()
    for _, notice in NOTICES:
        words = set(notice.split())
        found.update(sorted(words, key=lambda w: (-len(w), w))[: len(words) - _needed(words) + 1])
    return sorted(found)


def _holds_any(words: list[str]) -> str:
    """Pattern of a text that holds one of ``words``; it is tried only where a word starts, which keeps it fast."""
    return f"(?<![a-z])(?:{'|'.join(words)})(?![a-z])"


def _pieces(words: Column) -> Column:
    """``words`` cut so that every block lies whole in one piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(PIECE_WORDS))
    longest = max(_block_words(notice) for _, notice in NOTICES)
    return F.transform(starts, lambda start: F.slice(words, start, PIECE_WORDS + longest - 1))


def notice_blocks(texts: DataFrame) -> DataFrame:
    """Join the blocks of ``texts`` (``doc_id``, lower-case ``text``) with the notices they hold.

    Returns ``doc_id``, ``label`` and ``contained``, the largest share of the
    notice's words in one block, a row for each place of a telling word.
    """
    spark = texts.sparkSession
    known = sorted({w for _, notice in NOTICES for w in notice.split()})
    likely = texts.where(F.col("text").rlike(_holds_any(_telling_words())))
    # One row for each of the notices' own words, so their number is fixed.
    held = F.array_intersect(_words(F.col("text")), F.array(*map(F.lit, known)))
    counted = dict(likely.select(F.explode(held).alias("word")).groupBy("word").count().collect())
    order = {w: k for k, w in enumerate(sorted(known, key=lambda w: (counted.get(w, 0), w)))}
    prefixes = []
    for label, notice in NOTICES:
        words = sorted(set(notice.split()), key=order.__getitem__)
        needed = _needed(set(words))
        rest = (len(words), needed, _block_words(notice))
        prefixes += [(w, label, words[at:], *rest) for at, w in enumerate(words[: len(words) - needed + 1])]
    index = spark.createDataFrame(
        prefixes, "word string, label string, rest array<string>, notice_words int, needed int, block_words int"
    )

    rare = sorted({row[0] for row in prefixes})
    longest = max(row[-1] for row in prefixes)
    near = lambda at: F.struct(
        F.get("words", at).alias("word"),
        F.least(at, F.lit(longest - 1)).alias("before"),
        F.slice("words", F.greatest(at - longest + 2, F.lit(1)), F.least(at, F.lit(longest - 1)) + longest).alias("near"),
    )
    places = F.filter(F.transform("words", lambda word, at: F.when(word.isin(rare), at)), lambda at: at.isNotNull())
    found = (
        likely.select("doc_id", F.explode(F.split("text", _PARAGRAPH_END)).alias("paragraph"))
        .where(F.col("paragraph").rlike(_holds_any(rare)))
        .select("doc_id", F.explode(_pieces(_words(F.col("paragraph")))).alias("words"))
        .select("doc_id", F.explode(F.transform(places, near)).alias("place"))
        .select("doc_id", "place.*")
        .join(F.broadcast(index), "word")
        .withColumn("first", F.greatest(F.col("before") - F.col("block_words") + 2, F.lit(1)))
    )
    shared = lambda start, length: F.size(F.array_intersect("rest", F.slice("near", start, length)))
    in_blocks = F.transform(F.sequence("first", F.col("before") + 1), lambda start: shared(start, F.col("block_words")))
    return (
        found.where(shared(F.col("first"), 2 * F.col("block_words") - 1) >= F.col("needed"))
        .withColumn("most", F.array_max(in_blocks))
        .where("most >= needed")
        .select("doc_id", "label", (F.col("most") / F.col("notice_words")).alias("contained"))
    )


def license_notices(docs: DataFrame) -> DataFrame:
    """Find license phrases and notices in every text.

    Returns a row for each ``doc_id``: ``n_words``, ``n_base`` (places of
    PHRASES), ``first_word`` and ``last_word`` (their smallest and largest
    start, null if none), ``base_labels``, ``labels`` (with those of
    notices) and ``score``: the largest contained share of a notice, or a
    half if there are only phrases.  A null text counts as empty.
    """
    lower = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), _UPPER, _LOWER)
    texts = docs.select(F.col("doc_id"), lower.alias("text"))
    words = F.when(F.col("text").contains("license"), _words(F.col("text")))
    named = texts.select("doc_id", F.regexp_count("text", F.lit(_WORD)).cast("bigint").alias("n_words"), words.alias("words"))
    found = named.select(
        "doc_id",
        "n_words",
        *[F.coalesce(_places(F.col("words"), p), F.array().cast("array<int>")).alias(f"places_{k}") for k, p in enumerate(PHRASES)],
    )
    labels = F.array(*[F.when(F.size(f"places_{k}") > 0, F.lit(label)) for k, label in enumerate(PHRASES.values())])
    base = found.select(
        "doc_id",
        "n_words",
        F.concat(*[f"places_{k}" for k in range(len(PHRASES))]).alias("places"),
        F.array_sort(F.array_distinct(F.array_compact(labels))).alias("named"),
    )
    notices = notice_blocks(texts).groupBy("doc_id").agg(F.collect_set("label").alias("noticed"), F.max("contained").alias("contained"))
    none = F.array().cast("array<string>")
    return base.join(notices, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places").cast("bigint").alias("first_word"),
        F.array_max("places").cast("bigint").alias("last_word"),
        F.array_join("named", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("named", F.coalesce("noticed", none))), ",").alias("labels"),
        F.coalesce("contained", F.when(F.size("places") > 0, PHRASE_SCORE), F.lit(0.0)).alias("score"),
    )


def document_license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices of the whole ``documents`` table."""
    return license_notices(read_table(spark, root, "documents"))
