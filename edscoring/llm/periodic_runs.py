"""Stretches of a text that repeat themselves, such as a phrase pasted over and over.

A run is a stretch of words with a smallest period q (words q apart are
equal) that no neighbouring word extends.  Reported are the runs that hold
their period at least four times and six words.

All runs are found in linear space.  A suffix tree, built with Ukkonen's
algorithm, gives the order of all suffixes and, by the lowest node between
two leaves on its Euler tour, how far any two places agree to the right; the
tree of the reversed text does so to the left.  Every run repeats a Lyndon
word in one of the two orders of the vocabulary, and the longest Lyndon word
at a place ends where the next smaller suffix starts.  So there are two
candidates a word, each extended both ways in constant time.

A word of such a run stands in it at least four times.  Trees are therefore
built only for stretches in which every word is that frequent, which leaves
out most of an ordinary text but none of its runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_TIMES = 4
LEAST_WORDS = 6

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.schema(
    [("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())]
)
FOUND_DDL = (
    "doc_id bigint, n_words bigint, runs array<struct<start bigint, length bigint, period bigint>>, collapsed string"
)


class SuffixTree:
    """Suffixes of a list of non-negative numbers, with an end mark that is smaller than all of them."""

    def __init__(self, numbers: list[int]):
        self.text = [*numbers, -1]
        self._grow()
        self._tour()

    def _grow(self) -> None:
        """Add one number after the other, keeping the place where the next suffix branches off."""
        text, end = self.text, len(self.text)
        first, last, link, children = [0], [0], [0], [{}]

        def node(a: int, b: int) -> int:
            first.append(a)
            last.append(b)
            link.append(0)
            children.append({} if b < end else None)
            return len(first) - 1

        at, edge, along, open_suffixes = 0, 0, 0, 0
        for i, number in enumerate(text):
            open_suffixes += 1
            unlinked = 0
            while open_suffixes:
                if not along:
                    edge = i
                below = children[at].get(text[edge])
                if below is None:
                    children[at][text[edge]] = node(i, end)
                    if unlinked:
                        link[unlinked] = at
                        unlinked = 0
                else:
                    span = last[below] - first[below]
                    if along >= span:
                        at, edge, along = below, edge + span, along - span
                        continue
                    if text[first[below] + along] == number:
                        if unlinked:
                            link[unlinked] = at
                        along += 1
                        break
                    branch = node(first[below], first[below] + along)
                    children[at][text[edge]] = branch
                    children[branch][number] = node(i, end)
                    first[below] += along
                    children[branch][text[first[below]]] = below
                    if unlinked:
                        link[unlinked] = branch
                    unlinked = branch
                open_suffixes -= 1
                if at:
                    at = link[at]
                elif along:
                    along -= 1
                    edge = i - open_suffixes + 1
        self.first, self.last, self.children = first, last, children

    def _tour(self) -> None:
        """Visit the leaves in order, keeping the lowest depth passed between each two."""
        end, first, last, children = len(self.text), self.first, self.last, self.children
        suffixes, lowest, passed = [], [], 0
        todo = [(0, 0, 0)]
        while todo:
            node, above, depth = todo.pop()
            passed = min(passed, above)
            if children[node] is None:
                suffixes.append(end - depth)
                lowest.append(passed)
                passed = depth
            else:
                below = children[node]
                todo += [
                    (below[k], depth, depth + last[below[k]] - first[below[k]]) for k in sorted(below, reverse=True)
                ]
        self.rank = np.empty(end, np.int64)
        self.rank[suffixes] = np.arange(end)
        self.minima = [np.array(lowest, np.int32)]
        while 2 << len(self.minima) - 1 <= end:
            half = 1 << len(self.minima) - 1
            self.minima.append(np.minimum(self.minima[-1][:-half], self.minima[-1][half:]))

    def agreement(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many numbers the suffixes at ``left`` and at the other places ``right`` have in common."""
        a, b = self.rank[left], self.rank[right]
        a, b = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((b - a).astype(float))[1] - 1
        common = np.empty(len(a), np.int64)
        for k in np.unique(level):
            of_level = level == k
            row = self.minima[k]
            common[of_level] = np.minimum(row[a[of_level]], row[b[of_level] - (1 << int(k))])
        return common


def lyndon_words(rank: list[int]) -> tuple[list[int], list[int]]:
    """Start and end of the longest Lyndon word at each place, in both orders of the vocabulary."""
    starts, ends = [], []
    for sign in (1, -1):
        waiting: list[int] = []
        for place, value in enumerate(rank):
            while waiting and sign * rank[waiting[-1]] > sign * value:
                starts.append(waiting.pop())
                ends.append(place)
            waiting.append(place)
    return starts, ends


def runs_of(numbers: list[int]) -> set[tuple[int, int, int]]:
    """Every run of ``numbers`` as start, length and period."""
    there, back = SuffixTree(numbers), SuffixTree(numbers[::-1])
    starts, ends = map(np.array, lyndon_words(there.rank.tolist()))
    after = there.agreement(starts, ends)
    before = back.agreement(len(numbers) - starts, len(numbers) - ends)
    period = ends - starts
    length = before + period + after
    kept = length >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
    return set(zip((starts - before)[kept].tolist(), length[kept].tolist(), period[kept].tolist()))


def frequent_stretches(numbers: np.ndarray) -> Iterator[tuple[int, int]]:
    """Longest stretches in which every number stands at least LEAST_TIMES, if they hold LEAST_WORDS."""
    todo = [(0, len(numbers))]
    while todo:
        start, end = todo.pop()
        if end - start < LEAST_WORDS:
            continue
        _, which, times = np.unique(numbers[start:end], return_inverse=True, return_counts=True)
        often = np.concatenate([[False], times[which] >= LEAST_TIMES, [False]])
        edges = np.flatnonzero(often[1:] != often[:-1]) + start
        if len(edges) == 2 and edges[1] - edges[0] == end - start:
            yield start, end
        else:
            todo += zip(edges[::2].tolist(), edges[1::2].tolist())


def word_runs(words: list) -> list[tuple[int, int, int]]:
    """Runs of a list of words as start, length and period, in this order."""
    index: dict = {}
    numbers = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))
    found = set()
    for start, end in frequent_stretches(numbers):
        found |= {(start + a, length, period) for a, length, period in runs_of(numbers[start:end].tolist())}
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` without those that a run holds after its first period."""
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return [w for w, inside in zip(words, np.cumsum(dropped).tolist()) if not inside]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
            runs = word_runs(words)
            found.append(
                {
                    "doc_id": doc_id,
                    "n_words": len(words),
                    "runs": [{"start": a, "length": n, "period": q} for a, n, q in runs],
                    "collapsed": b" ".join(collapse(words, runs)),
                }
            )
        yield pa.RecordBatch.from_pylist(found, schema=FOUND)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every text and the text without their repetitions.

    Returns ``doc_id``, ``n_words``, ``runs`` (by start, then period; words
    are counted from 0) and ``collapsed``: the words joined by one space,
    where of each run only its first period stays.  A null, empty or blank
    text has no words, no runs and an empty ``collapsed``.  Each row is
    taken by itself, so rows that repeat an id repeat its result.  Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_find, FOUND_DDL)


def run_digests(found: DataFrame) -> DataFrame:
    """Of each document in ``found`` the number of runs, the longest one, and digests of runs and collapsed text.

    Among runs of equal length the first counts, then the one of the smallest
    period; a document without runs has nulls there.
    """
    longest = F.array_min(
        F.transform("runs", lambda r: F.struct((-r["length"]).alias("short"), r["start"].alias("start"), r["period"].alias("period")))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("*", longest.alias("longest")).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.short")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.short div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
