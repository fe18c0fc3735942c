"""Benchmark passages in documents, by Wu-Manber search over words.

Every benchmark item is cut into windows of 13 words; a shorter item is one
window.  For windows of equal length a table gives each pair of words the
distance to the nearest window end it could belong to.  The search reads
the last pair under a position and skips that distance, which is nearly the
whole window wherever the pair stands in no benchmark.  Where it is zero,
the pair selects the few windows that end with it, and these are compared
word by word.

Words are compared by their numbers in the benchmark's own vocabulary, in
which every word outside of it is 0, so no match rests on a hash.  All texts
of a batch are searched side by side in lanes of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edscoring.llm.words import ALPHANUMERIC, split_words
from edscoring.sources.tables import read_table

WINDOW_WORDS = 13
#: A document is contaminated if at least one word in this many is hit.
CONTAMINATED_ONE_IN = 20
#: Benchmark items searched for in one pass over the documents, by their bytes of text.
BLOCK_BYTES = 1 << 26
SHIFT_BITS = 20
LANE_WORDS = 512
CHUNK_WORDS = 200_000


class WindowTable:
    """Windows of one length with their shift table and buckets."""

    def __init__(self, windows: np.ndarray, items: np.ndarray):
        self.length = windows.shape[1]
        self.pair = min(2, self.length)
        order = np.argsort(self._slots(windows[:, -self.pair :]), kind="stable")
        self.windows, self.items = windows[order], items[order]
        self.shift = np.full(1 << SHIFT_BITS, self.length - self.pair + 1, np.int32)
        for end in range(self.pair, self.length + 1):
            slots = self._slots(self.windows[:, end - self.pair : end])
            np.minimum.at(self.shift, slots, self.length - end)
        last = self._slots(self.windows[:, -self.pair :])
        self.first = np.searchsorted(last, np.arange((1 << SHIFT_BITS) + 1)).astype(np.int32)

    def _slots(self, words: np.ndarray) -> np.ndarray:
        mixed = words.astype(np.uint64) @ np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F][: self.pair], np.uint64)
        return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)

    def search(self, words: np.ndarray, ends: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of windows in ``words`` and their items, looking at ``ends`` below ``limits``."""
        starts, items = [], []
        while len(ends):
            slots = self._slots(np.stack([words[ends - k] for k in range(self.pair - 1, -1, -1)], axis=1))
            shift = self.shift[slots]
            at = np.flatnonzero(shift == 0)
            place, after, at_end = self.first[slots[at]], self.first[slots[at] + 1], ends[at]
            while len(place):
                there = place < after
                place, after, at_end = place[there], after[there], at_end[there]
                same = np.ones(len(place), bool)
                for k in range(self.length):
                    same &= self.windows[place, k] == words[at_end - self.length + 1 + k]
                starts.append(at_end[same] - self.length + 1)
                items.append(self.items[place[same]])
                place = place + 1
            ends = ends + np.maximum(shift, 1)
            there = ends < limits
            ends, limits = ends[there], limits[there]
        none = [np.empty(0, np.int64)]
        return np.concatenate(starts or none), np.concatenate(items or none)


class PassageSearch:
    """Finds the windows of ``items`` (id and text) in texts."""

    def __init__(self, items: list[tuple[str, str]]):
        self.names = [name for name, _ in items]
        self.numbers: dict[bytes, int] = {}
        by_length: dict[int, list[tuple[np.ndarray, int]]] = {}
        for item, (_, text) in enumerate(items):
            words = split_words(text, ALPHANUMERIC)
            if words:
                ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.int64)
                length = min(WINDOW_WORDS, len(ids))
                windows = np.lib.stride_tricks.sliding_window_view(ids, length)
                by_length.setdefault(length, []).append((windows, item))
        self.tables = [
            WindowTable(
                np.concatenate([w for w, _ in found]), np.concatenate([np.full(len(w), item) for w, item in found])
            )
            for found in by_length.values()
        ]

    def search(self, texts: list[list[bytes]]) -> list[tuple[list[tuple[int, int]], list[str]]]:
        """For each text the spans of hit words, apart from each other, and the items found."""
        sizes = np.array([len(t) for t in texts])
        # A word that is in no window stands between texts.
        offsets = np.cumsum(sizes + 1) - sizes - 1
        words = np.zeros(int(sizes.sum()) + len(texts), np.int64)
        for first, text in zip(offsets, texts):
            words[first : first + len(text)] = np.fromiter(map(self.numbers.get, text, repeat(0)), np.int64, len(text))
        covered = np.zeros(len(words) + 1, np.int64)
        found: list[set[int]] = [set() for _ in texts]
        for table in self.tables:
            ends = np.arange(table.length - 1, len(words), LANE_WORDS)
            starts, items = table.search(words, ends, np.minimum(ends + LANE_WORDS, len(words)))
            np.add.at(covered, starts, 1)
            np.add.at(covered, starts + table.length, -1)
            for text, item in set(zip(np.searchsorted(offsets, starts, "right") - 1, items)):
                found[text].add(int(item))
        inside = np.concatenate([[0], np.cumsum(covered) > 0]).astype(np.int8)
        edges = np.diff(inside)
        firsts, lasts = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        owner = np.searchsorted(offsets, firsts, "right") - 1
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        for text, first, last in zip(owner, firsts - offsets[owner], lasts - offsets[owner]):
            spans[text].append((int(first), int(last)))
        return [(s, [self.names[i] for i in sorted(f)]) for s, f in zip(spans, found)]


HITS = "doc_id bigint, n_words bigint, spans array<struct<first bigint, last bigint>>, items array<string>"


def _searcher(items: list[tuple[str, str]]):
    span = pa.struct([("first", pa.int64()), ("last", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = PassageSearch(items)

        def found(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
            hits = passages.search(texts)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([[{"first": a, "last": b} for a, b in s] for s, _ in hits], pa.list_(span)),
                    pa.array([i for _, i in hits], pa.list_(pa.string())),
                ],
                names=["doc_id", "n_words", "spans", "items"],
            )

        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                texts.append(split_words(text.as_py(), ALPHANUMERIC))
                size += len(texts[-1])
                if size >= CHUNK_WORDS:
                    yield found(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield found(ids, texts)

    return search


def benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """Items in blocks of bounded size; at least one block, which may be empty."""
    block, size, any_block = [], 0, False
    items = benchmark.where("item_id is not null and text is not null")
    for name, text in items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        block.append((name, text))
        size += len(text)
        if size >= BLOCK_BYTES:
            yield block
            block, size, any_block = [], 0, True
    if block or not any_block:
        yield block


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the benchmark's passages in every text.

    Returns a row for each ``doc_id``: ``n_words``, ``n_hit`` (words inside
    any passage), ``n_items``, ``items_sha256`` (of the sorted item ids,
    comma-joined), ``contaminated`` (at least one word in twenty is hit) and
    ``items``.  A null, empty or wordless text has no words and isn't
    contaminated; so is every text if the benchmark is empty.  Rows that
    repeat an id are judged as one document.  A benchmark too large for one
    block is searched for block by block, and each document's hits are
    united at the end.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for block in benchmark_blocks(benchmark):
        part = texts.mapInArrow(_searcher(block), HITS)
        found = part if found is None else found.unionAll(part)
    spans = F.array_sort(F.flatten(F.collect_list("spans")))
    united = found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        spans.alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    n_hit = F.expr(
        """aggregate(spans, struct(0L as hit, 0L as upto), (s, x) -> struct(
               s.hit + greatest(0L, x.last - greatest(x.first, s.upto)) as hit,
               greatest(s.upto, x.last) as upto)).hit"""
    )
    return united.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        ((n_hit > 0) & (CONTAMINATED_ONE_IN * n_hit >= F.col("n_words"))).alias("contaminated"),
        "items",
    )


def documents_with_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of the whole ``benchmark`` table in the whole ``documents`` table."""
    return benchmark_overlap(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
