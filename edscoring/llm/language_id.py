"""Language of a text from the pieces its words can be cut into.

Every language has a probability for each piece of a fixed public
vocabulary.  A word's probability in a language is the sum over all ways to
cut it into pieces, which a forward pass over its letters adds up; a text is
given the language in which the product over its words is largest.  A text
that is likelier if all pieces are equally frequent is foreign to all of
them.  The piece probabilities are learned by expectation maximisation, which counts
every piece by its share in all cuts of the training words.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edscoring.llm.labelled import held_out, sample_by_label
from edscoring.sources.tables import read_table

UNDETERMINED = "und"
VOCABULARY = "piece_bpe_32k.model"
#: Labelled documents that each language is learned from.
TRAINING_DOCUMENTS = 300
ROUNDS = 3
#: Occurrences that each piece is given beforehand in every language.
PRIOR_COUNT = 0.02
#: How many times likelier equally frequent pieces must make a text that is foreign, so that a few letters don't suffice.
FOREIGN_ODDS = 100
#: Longer runs of letters are scored in parts of this length.
PART_LETTERS = 32
#: Words that are scored together, and that a task remembers.
CHUNK_WORDS = 50_000
KNOWN_WORDS = 150_000

_LETTERS = re.compile(r"[^\W\d_]+")
_START = "▁"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _letters(words: list[str]) -> np.ndarray:
    """Code points of ``words`` of equal length, a row for each word."""
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def words_of(text: str | None) -> list[str]:
    """Lower-case runs of letters, the long ones in parts."""
    words = _LETTERS.findall(text.lower()) if text else []
    # The pattern also takes signs such as a raised two.
    words = [w for w in (w if w.isalpha() else "".join(filter(str.isalpha, w)) for w in words) if w]
    if words and len(max(words, key=len)) > PART_LETTERS:
        words = [w[k : k + PART_LETTERS] for w in words for k in range(0, len(w), PART_LETTERS)]
    return words


def vocabulary(folder: str | None = None) -> list[str]:
    """Lower-case letter pieces of the public vocabulary, with the mark of a word's start."""
    import sentencepiece

    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if p == _START or p.removeprefix(_START).isalpha()})


@dataclass
class Lattices:
    """All places of pieces in words of one length: ``pieces[word, start, letters - 1]``."""

    words: list[str]
    pieces: np.ndarray

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Probability of every beginning of the words, by language; the last row is -1's."""
        count, length, longest = self.pieces.shape
        sums = np.zeros((length + 1, count, chances.shape[1]))
        sums[0] = 1
        for start in range(length):
            for size in range(1, min(longest, length - start) + 1):
                sums[start + size] += sums[start] * chances[self.pieces[:, start, size - 1]]
        return sums

    def backward(self, chances: np.ndarray) -> np.ndarray:
        count, length, longest = self.pieces.shape
        sums = np.zeros((length + 1, count, chances.shape[1]))
        sums[length] = 1
        for start in range(length - 1, -1, -1):
            for size in range(1, min(longest, length - start) + 1):
                sums[start] += sums[start + size] * chances[self.pieces[:, start, size - 1]]
        return sums


class PieceIndex:
    """Finds the row of every piece in many words at once; letters that are no piece share row 0."""

    def __init__(self, pieces: list[str]):
        hashes = np.array([self._hash(_letters([p]))[0, -1] for p in pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.rows = hashes[order], (order + 1).astype(np.int32)
        self.longest = max(map(len, pieces), default=1)
        self.known = np.zeros(1 << 20, bool)
        self.known[hashes >> np.uint64(44)] = True

    @staticmethod
    def _hash(letters: np.ndarray) -> np.ndarray:
        """Hash of every beginning of the rows."""
        found = np.empty(letters.shape, np.uint64)
        last = np.zeros(len(letters), np.uint64)
        for k in range(letters.shape[1]):
            last = (last ^ letters[:, k]) * _MIX
            last ^= last >> np.uint64(32)
            found[:, k] = last
        return found

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        rows = np.full(hashes.shape, -1, np.int32)
        at = np.nonzero(self.known[hashes >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        rows[at] = np.where(self.hashes[place] == hashes[at], self.rows[place], -1)
        return rows

    def lattices(self, words: Iterable[str]) -> Iterator[Lattices]:
        by_length = defaultdict(list)
        for word in words:
            by_length[len(word)].append(word)
        for length, group in by_length.items():
            longest = min(self.longest, length + 1)
            for first in range(0, len(group), 20_000):
                part = group[first : first + 20_000]
                letters = _letters([_START + w for w in part])
                pieces = np.full((len(part), length + 1, longest), -1, np.int32)
                for start in range(length + 1):
                    found = self._find(self._hash(letters[:, start : start + longest]))
                    found[:, 0] = np.maximum(found[:, 0], 0)
                    pieces[:, start, : found.shape[1]] = found
                yield Lattices(part, pieces)


@dataclass
class LanguageModel:
    """``chances[piece, language]``; the last row is zero and stands for no piece.

    The last column gives all pieces the same probability and is no language.
    """

    pieces: list[str]
    languages: list[str]
    chances: np.ndarray


def fit(counts: dict[str, dict[str, int]], pieces: list[str]) -> LanguageModel:
    """Learn piece probabilities from the words of each language and their counts."""
    index, languages = PieceIndex(pieces), sorted(counts)
    even = np.full((len(pieces) + 2, 1), 1 / (len(pieces) + 1))
    even[-1] = 0
    chances = np.repeat(even, len(languages) + 1, axis=1)
    for column, language in enumerate(languages):
        lattices, own = list(index.lattices(counts[language])), even
        for _ in range(ROUNDS):
            found = np.full(len(chances), PRIOR_COUNT)
            for x in lattices:
                ahead, behind = x.forward(own)[..., 0], x.backward(own)[..., 0]
                weight = np.array([counts[language][w] for w in x.words]) / ahead[-1]
                for start in range(x.pieces.shape[1]):
                    for size in range(1, min(x.pieces.shape[2], x.pieces.shape[1] - start) + 1):
                        at = x.pieces[:, start, size - 1]
                        share = weight * ahead[start] * own[at, 0] * behind[start + size]
                        found += np.bincount(at % len(chances), share, len(chances))
            found[-1] = 0
            own = (found / found.sum())[:, None]
        chances[:, column] = own[:, 0]
    return LanguageModel(pieces, languages, chances)


class Scorer:
    """Log-probabilities of texts by language, remembering the words met before."""

    def __init__(self, model: LanguageModel):
        self.model, self.index = model, PieceIndex(model.pieces)
        self.forget()

    def forget(self) -> None:
        self.row_of: dict[str, int] = {}
        self.rows = np.empty((0, self.model.chances.shape[1]))

    def learn(self, words: set[str]) -> None:
        if len(self.row_of) + len(words) > KNOWN_WORDS:
            self.forget()
        new = [w for w in words if w not in self.row_of]
        parts = [self.rows]
        for x in self.index.lattices(new):
            first = len(self.row_of)
            self.row_of.update(zip(x.words, range(first, first + len(x.words))))
            parts.append(np.log(x.forward(self.model.chances)[-1]))
        self.rows = np.concatenate(parts)

    def predict(self, texts: list[list[str]]) -> list[tuple[str, float, bool]]:
        """Language, its probability, and whether the text is foreign to all languages."""
        self.learn(set().union(*texts))
        found = []
        for words in texts:
            if not self.model.languages or not words:
                found.append((UNDETERMINED, 0.0, True))
                continue
            at = np.fromiter(map(self.row_of.__getitem__, words), np.int64, len(words))
            *total, even = self.rows[at].sum(axis=0)
            best = int(np.argmax(total))
            score = float(1 / np.exp(np.array(total) - total[best]).sum())
            found.append((self.model.languages[best], score, bool(total[best] + np.log(FOREIGN_ODDS) < even)))
        return found


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang``, ``score`` (its probability among the learned languages) and ``foreign`` (fits none of them)."""

    @F.arrow_udf("struct<lang string, score double, foreign boolean>")
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(model)
        for column in columns:
            found, texts, size = [], [], 0
            for value in column:
                texts.append(words_of(value.as_py()))
                size += len(texts[-1])
                if size >= CHUNK_WORDS:
                    found += scorer.predict(texts)
                    texts, size = [], 0
            found += scorer.predict(texts)
            yield pa.StructArray.from_arrays(
                [pa.array([x[k] for x in found], kind) for k, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))],
                names=["lang", "score", "foreign"],
            )

    return predict(text)


def learn_languages(docs: DataFrame, folder: str | None = None) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of a bounded sample outside the held-out quarter."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    sample = sample_by_label(labelled, "lang", "doc_id", TRAINING_DOCUMENTS)
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    counts: dict[str, dict[str, int]] = defaultdict(dict)
    for lang, word, count in sample.select("lang", words.alias("word")).groupBy("lang", "word").count().collect():
        for part in words_of(word):
            counts[lang][part] = counts[lang].get(part, 0) + count
    return fit(counts, vocabulary(folder))


def identify_languages(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Predict the language of every text after learning from the labelled ones.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, a row for
    each input row.  A text that is null or has no letter gets ``und`` and
    score 0, as does every text when no row is labelled.
    """
    model = learn_languages(docs, folder)
    return docs.select("doc_id", held_out().alias("held_out"), language_of(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of the whole ``documents`` table."""
    return identify_languages(read_table(spark, root, "documents"))
