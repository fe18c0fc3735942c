"""Toxicity of texts from a learned lexicon that also catches misspelled terms.

Terms and word stems that mark toxic texts are learned from labelled
documents and kept in a trie.  Levenshtein automata of all terms run over
the trie at once: a state holds the trie nodes that the letters read so far
can have reached, with the errors made on the way.  States are built when a
text first needs them, after which a letter costs one lookup.

A match counts in full where the text speaks itself, and little where a
quotation encloses it within a window of words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edscoring.llm.labelled import held_out, sample_by_label
from edscoring.llm.stored import stored
from edscoring.llm.words import BoundedCache
from edscoring.sources.tables import read_table

DECISION = 0.3
#: Labelled documents of each class that the lexicon is learned from.
TRAINING_DOCUMENTS = 4_000
#: A term stands in at least so many toxic documents.
LEAST_DOCUMENTS = 5
#: Terms in this share of the toxic documents are learned first.
COMMON_SHARE = 0.02
#: Rarer terms, as a small language has them, are then learned for the toxic documents that the common ones miss,
#: if a word without meaning would have such counts with at most this chance.
RARE_CHANCE = 2e-5
#: Share of toxic documents among those with the term, at equal class sizes.
LEAST_PURITY = 0.985
#: Clean documents that misspellings may match, as a share of the toxic ones with the term.
HARMLESS_SHARE = 0.005
STEM_LETTERS = range(4, 9)
#: Terms of so many letters may be misspelled by one letter.
MISSPELLED_LETTERS = 5
#: A quotation encloses a match if it opens and closes within so many characters of it.
WINDOW = 120
QUOTED_WEIGHT = 0.2
EXACT_WEIGHT = 0.95
MISSPELLED_WEIGHT = 0.8

_LETTERS = re.compile(r"[^\W\d_]+")
_OPENS = re.compile(r"[\"“„«](?=\w)[^\"“”„«»]*$")
_CLOSES = re.compile(r"^[^\"“”„«»]*(?<=[\w.,!?])[\"”“»]")


@dataclass(frozen=True)
class Term:
    """``stem``: any ending may follow.  ``errors``: letters that may be wrong."""

    text: str
    stem: bool
    errors: int


class LexiconAutomaton:
    """Finds how well a word matches any term: 0 (exact), 1 (one error) or None."""

    def __init__(self, terms: list[Term]):
        self.children: list[dict[str, int]] = [{}]
        self.terms: list[list[Term]] = [[]]
        for term in terms:
            node = 0
            for letter in term.text:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.terms.append([])
                node = self.children[node][letter]
            self.terms[node].append(term)
        self.most = max((t.errors for t in terms), default=0)
        self.steps: dict[tuple[int, str], int] = {}
        self.states: list[tuple[dict[int, int], int | None]] = []
        self.numbers: dict[tuple, int] = {}
        self.first = self._number({0: 0}, None)

    def _number(self, nodes: dict[int, int], stem: int | None) -> int:
        """State for the reached ``nodes`` with their errors; ``stem``: errors of a stem already read."""
        open_nodes = list(nodes.items())
        while open_nodes:  # a letter of the term that the text leaves out
            node, errors = open_nodes.pop()
            if errors < self.most:
                for child in self.children[node].values():
                    if nodes.get(child, self.most + 1) > errors + 1:
                        nodes[child] = errors + 1
                        open_nodes.append((child, errors + 1))
        for node, errors in nodes.items():
            if any(t.stem and errors <= t.errors for t in self.terms[node]):
                stem = errors if stem is None else min(stem, errors)
        key = (frozenset(nodes.items()), stem)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append((nodes, stem))
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        nodes, stem = self.states[state]
        reached: dict[int, int] = {}

        def reach(node: int, errors: int) -> None:
            if errors <= self.most and reached.get(node, self.most + 1) > errors:
                reached[node] = errors

        for node, errors in nodes.items():
            reach(node, errors + 1)
            for other, child in self.children[node].items():
                reach(child, errors + (other != letter))
        self.steps[state, letter] = found = self._number(reached, stem)
        return found

    def match(self, word: str) -> int | None:
        state, steps = self.first, self.steps
        for letter in word:
            following = steps.get((state, letter))
            state = self._step(state, letter) if following is None else following
            nodes, stem = self.states[state]
            if not nodes:
                return stem
        nodes, stem = self.states[state]
        ends = [errors for node, errors in nodes.items() if any(errors <= t.errors for t in self.terms[node])]
        return min(ends if stem is None else [*ends, stem], default=None)


def chance_of(bad: int, good: int, share: float) -> float:
    """Chance that at most ``good`` of all documents with a word are clean if each is toxic with chance ``share``."""
    found = bad + good
    return sum(math.comb(found, k) * share ** (found - k) * (1 - share) ** k for k in range(good + 1))


def learn_lexicon(
    counts: dict[str, tuple[int, int]], toxic: int, clean: int, missed: set[str] | None = None
) -> list[Term]:
    """Choose terms from the documents of each class that hold a word or, with ``*``, a stem.

    These are common terms.  With ``missed``, the words and stems of toxic
    documents without a common term, they are those that begin like one of
    these, however rare, as long as their counts aren't chance.
    """

    def pure(entry: str) -> bool:
        found = counts.get(entry, (0, 0))
        bad, good = found[0] / max(toxic, 1), found[1] / max(clean, 1)
        if found[0] < LEAST_DOCUMENTS or bad < LEAST_PURITY * (bad + good):
            return False
        if missed is None:
            return bad >= COMMON_SHARE
        known = entry in missed or f"{entry[:STEM_LETTERS[0]]}*" in missed
        return known and chance_of(*found, toxic / (toxic + clean)) <= RARE_CHANCE

    chosen = set()
    frequent = [(t, found[0]) for t, found in counts.items() if t[-1] != "*" and found[0] >= 0.9 * LEAST_DOCUMENTS]
    for entry in filter(pure, counts):
        text = entry.removesuffix("*")
        stems = [f"{text[:k]}*" for k in STEM_LETTERS if k <= len(text) and pure(f"{text[:k]}*")]
        widest = counts[stems[0]][0] if stems else 0
        if not entry.endswith("*") and counts[entry][0] >= 0.9 * widest:
            chosen.add((text, False))
        elif stems:
            stem = [s for s in stems if counts[s][0] >= 0.9 * widest][-1]
            if not any(bad >= 0.9 * widest for t, bad in frequent if t.startswith(stem[:-1])):
                chosen.add((stem[:-1], True))
    words = [t for t in counts if not t.endswith("*")]
    terms = []
    for text, stem in sorted(chosen):
        # A term may be misspelled unless clean documents hold what it would then match.
        # One wrong letter leaves one half of the term as it is.
        near, half = LexiconAutomaton([Term(text, stem, 1)]), len(text) // 2
        hits = [counts[w] for w in words if (text[:half] in w or text[half:] in w) and near.match(w) == 1]
        harmless = sum(h[1] for h in hits) / max(clean, 1) <= HARMLESS_SHARE * counts[f"{text}*" if stem else text][0] / max(toxic, 1)
        terms.append(Term(text, stem, int(len(text) >= MISSPELLED_LETTERS and harmless)))
    return terms


class ToxicityScorer:
    """Score of a text: 1 minus the chance that none of its matches is meant as abuse."""

    def __init__(self, terms: list[Term]):
        automaton = LexiconAutomaton(terms)
        weights = {None: 0.0, 0: EXACT_WEIGHT, 1: MISSPELLED_WEIGHT}
        self.weights = BoundedCache(lambda word: weights[automaton.match(word)])

    def score(self, text: str | None) -> float:
        lowered = text.lower() if text else ""
        if not any(map(self.weights.__getitem__, _LETTERS.findall(lowered))):
            return 0.01
        harmless = 0.99
        for found in _LETTERS.finditer(lowered):
            weight = self.weights[found[0]]
            if not weight:
                continue
            before = lowered[max(0, found.start() - WINDOW) : found.start()]
            after = lowered[found.end() : found.end() + WINDOW]
            if _OPENS.search(before) and _CLOSES.search(f"{found[0][-1]}{after}"):
                weight *= QUOTED_WEIGHT
            harmless *= 1 - weight
            if harmless < 1e-9:
                break
        return 1 - harmless


def toxicity_of(text: Column, terms: list[Term]) -> Column:
    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = ToxicityScorer(terms)
        for column in columns:
            yield pa.array([scorer.score(x.as_py()) for x in column], pa.float64())

    return score(text)


def learn_toxic_terms(docs: DataFrame, labels: DataFrame) -> list[Term]:
    """Learn the lexicon from a bounded sample of labelled documents outside the held-out quarter."""
    labelled = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", "toxic")
    sample = sample_by_label(labelled, "toxic", "doc_id", TRAINING_DOCUMENTS)
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    stems = [
        F.transform(F.filter("words", lambda w, k=k: F.length(w) >= k), lambda w, k=k: F.concat(F.substring(w, 1, k), F.lit("*")))
        for k in STEM_LETTERS
    ]
    # Stored, so that only these texts are scored below and not all that they are joined from.
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "labelled_texts")

    def counted(texts: DataFrame) -> DataFrame:
        found = texts.select("toxic", words.alias("words")).select(
            "toxic", F.explode(F.array_distinct(F.concat("words", *stems))).alias("term")
        )
        return found.groupBy("term").agg(F.sum("toxic").cast("bigint").alias("bad"), F.count("*").alias("all"))

    classes = dict(sample.groupBy("toxic").count().collect())
    rows = counted(texts).where("bad > 1 or (all > 1 and term not like '%*')").collect()
    counts = {r[0]: (r[1], r[2] - r[1]) for r in rows}
    toxic, clean = classes.get(1, 0), classes.get(0, 0)
    common = learn_lexicon(counts, toxic, clean)

    missed = texts.where("toxic = 1").where(toxicity_of(F.col("text"), common) < DECISION)
    rare = learn_lexicon(counts, toxic, clean, {r[0] for r in counted(missed).select("term").collect()})
    return [*common, *(t for t in rare if t not in common)]


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text after learning from the labelled ones.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1
    from a score of 0.3), a row for each input row.  A null or empty text
    scores 0.01, as every text does when nothing is labelled toxic.
    """
    terms = learn_toxic_terms(docs, labels)
    return docs.select(
        "doc_id", held_out().alias("held_out"), toxicity_of(F.col("text"), terms).alias("score")
    ).withColumn("predicted", (F.col("score") >= DECISION).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from ``labels``."""
    return score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
