"""The best documents for each query text by the weight of the words they share.

Only words of the queries matter, so a first pass over the texts keeps their
numbers of occurrences and drops the rest.  Each document then is a point
whose coordinates say how much each of these words counts in it, and each
query one whose coordinates are the words' weights; their product is the
score.

Both sides are searched as trees.  A node holds the greatest value of each
coordinate below it, so the product of two nodes is a bound on every score
between their leaves.  Where it stays below the weakest score that any query
of the node has in its list, the whole batch of documents is left out for
all of these queries.  What remains is scored exactly, in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edscoring.llm.stored import bound_batches, stored
from edscoring.llm.words import ALPHANUMERIC, split_words
from edscoring.sources.tables import read_table

LISTED = 10
#: Share of a document's length in how much its repeated words count, in percent.
LENGTH_PERCENT = 75
SATURATION = 8
#: No word counts this much in any document.
IMPACT_BOUND = 1_000_000
#: Children of a node.
FANOUT = 8
#: Coordinates of the documents that are searched together.
CHUNK_CELLS = 1 << 21
#: Characters of the queries that are answered with one pass over the documents.
BLOCK_CHARACTERS = 1 << 20

COUNTS_DDL = "doc_id bigint, n_terms bigint, terms array<int>, times array<int>"


def _counted(index: dict[bytes, int]):
    """Count the words of ``index`` in every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, times = [], [], []
            for text in batch.column(1):
                words = split_words(text.as_py(), ALPHANUMERIC)
                known = [k for k in map(index.get, words) if k is not None]
                found, number = np.unique(np.array(known, np.int32), return_counts=True)
                lengths.append(len(words))
                terms.append(found)
                times.append(number.astype(np.int32))
            columns = [pa.array(lengths, pa.int64())] + [pa.array(c, pa.list_(pa.int32())) for c in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_terms", "terms", "times"])

    return run


def term_weight(documents: int, holders: int) -> int:
    """Weight of a word that ``holders`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


class MaximaTree:
    """Rows of coordinates, and above them nodes with the greatest value of each coordinate."""

    def __init__(self, rows: np.ndarray):
        self.levels = [rows]
        while len(self.levels[-1]) > FANOUT:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), FANOUT), axis=0))

    def below(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """Children of ``nodes``, which are on ``level``."""
        children = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        return children[children < len(self.levels[level - 1])]


def alike_together(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """An order of ``rows`` in which those with the same weightiest word follow each other."""
    return np.argsort(np.where(rows > 0, weights, -1).argmax(axis=1), kind="stable")


class RankedSearch:
    """The best documents so far for each of a block of queries."""

    def __init__(self, queries: np.ndarray, weights: np.ndarray, listed: int):
        self.order = alike_together(queries, weights)
        self.weights, self.listed = weights, listed
        # Products of doubles are exact as long as every sum stays below 2 ** 53.
        exact = queries.sum(axis=1).max(initial=0) < 2**53 // IMPACT_BOUND
        self.kind = np.float64 if exact else np.int64
        self.queries = MaximaTree(queries[self.order].astype(self.kind))
        self.used = [[np.flatnonzero(row) for row in level] for level in self.queries.levels]
        self.weakest = np.ones(len(queries), np.int64)
        self.scores = [np.empty(0, np.int64) for _ in queries]
        self.ids = [np.empty(0, np.int64) for _ in queries]

    def add(self, ids: np.ndarray, impacts: np.ndarray) -> None:
        """Search documents, given by their ids and what each word counts in them."""
        order = alike_together(impacts, self.weights)
        self.found_ids = ids[order]
        self.documents = MaximaTree(impacts[order].astype(self.kind))
        top = len(self.documents.levels) - 1
        above = len(self.queries.levels) - 1
        for query in range(len(self.queries.levels[above])):
            self._visit(above, query, top, np.arange(len(self.documents.levels[top])))

    def _visit(self, above: int, query: int, level: int, nodes: np.ndarray) -> None:
        """Compare a query node with document nodes of one level, and go on below those that may hold results."""
        used = self.used[above][query]
        bounds = self.documents.levels[level][np.ix_(nodes, used)] @ self.queries.levels[above][query, used]
        width = FANOUT**above
        open_nodes = bounds >= self.weakest[query * width : (query + 1) * width].min()
        nodes = nodes[open_nodes]
        if not len(nodes):
            return
        if not above and not level:
            self._list(query, self.found_ids[nodes], bounds[open_nodes].astype(np.int64))
            return
        below, lower = (self.documents.below(level, nodes), level - 1) if level else (nodes, 0)
        if not above:
            self._visit(0, query, lower, below)
            return
        for child in self.queries.below(above, np.array([query])).tolist():
            self._visit(above - 1, child, lower, below)

    def _list(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids[query], ids]), np.concatenate([self.scores[query], scores])
        best = np.lexsort((ids, -scores))[: self.listed]
        self.ids[query], self.scores[query] = ids[best], scores[best]
        if len(best) == self.listed:
            self.weakest[query] = scores[best[-1]]

    def results(self) -> pa.RecordBatch:
        """Number of the query, id and score of all listed documents."""
        number = np.repeat(self.order, [len(i) for i in self.ids])
        columns = [number.astype(np.int64), np.concatenate(self.ids), np.concatenate(self.scores)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query", "doc_id", "score"])


def impacts_of(batch: pa.RecordBatch, terms: int) -> np.ndarray:
    """What each word counts in the documents of ``batch`` (``doc_id``, ``norm``, ``terms``, ``times``)."""
    lengths = batch.column(2).value_lengths().to_numpy()
    row = np.repeat(np.arange(len(lengths)), lengths)
    times = batch.column(3).flatten().to_numpy().astype(np.int64)
    norm = batch.column(1).to_numpy()[row]
    impacts = np.zeros((len(lengths), terms), np.int64)
    impacts[row, batch.column(2).flatten().to_numpy()] = 1_000_000_000 * times // (1000 * times + SATURATION * norm)
    return impacts


def _ranked(queries: list[dict[int, int]], weights: np.ndarray, listed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.zeros((len(queries), len(weights)), np.int64)
        for number, times in enumerate(queries):
            rows[number, list(times)] = list(times.values())
        search = RankedSearch(rows * weights, weights, listed)
        step = max(FANOUT, CHUNK_CELLS // len(weights))
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                search.add(part.column(0).to_numpy(), impacts_of(part, len(weights)))
        yield search.results()

    return run


def query_blocks(queries: DataFrame) -> Iterator[list]:
    """Distinct rows of ``queries`` with a text, in blocks of bounded size."""
    block, size = [], 0
    for row in queries.select("item_id", F.col("text").cast("string")).where("text is not null").distinct().toLocalIterator():
        block.append(row)
        size += len(row[1])
        if size >= BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _answers(texts: DataFrame, block: list, item_type: str, listed: int) -> DataFrame:
    """Ranked documents for the queries of one block."""
    spark = texts.sparkSession
    index: dict[bytes, int] = {}
    queries = []
    for _, text in block:
        times: dict[int, int] = {}
        for word in split_words(text, ALPHANUMERIC):
            number = index.setdefault(word, len(index))
            times[number] = times.get(number, 0) + 1
        queries.append(times)
    counts = stored(texts.mapInArrow(_counted(index), COUNTS_DDL), "term_counts")
    documents, words = counts.agg(F.count_if(F.expr("n_terms > 0")), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = counts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*"))
    weights = np.full(max(1, len(index)), term_weight(documents, 0), np.int64)
    for term, number in holders.collect():
        weights[term] = term_weight(documents, number)

    norm = F.expr(f"{100 - LENGTH_PERCENT} + {LENGTH_PERCENT} * n_terms * {documents}L div {max(1, words)}L")
    points = counts.where("doc_id is not null and size(terms) > 0").select("doc_id", norm.alias("norm"), "terms", "times")
    found = points.mapInArrow(_ranked(queries, weights, listed), "query bigint, doc_id bigint, score bigint")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= listed)
    names = spark.createDataFrame([(k, row[0]) for k, row in enumerate(block)], f"query bigint, item_id {item_type}")
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, queries: DataFrame, listed: int = LISTED) -> DataFrame:
    """Rank all ``docs`` (``doc_id``, ``text``) for each of ``queries`` (``item_id``, ``text``).

    Words are runs of letters and digits, where only A to Z are lower-cased
    and every character beyond ASCII counts as a letter.  A word weighs more
    the fewer documents hold it, and counts more the more often it stands in
    a document, less so in long ones.  Returns ``item_id``, ``rank``,
    ``doc_id`` and ``score`` of the ``listed`` best documents with a score
    above 0; equal scores are ordered by id.

    Null and wordless texts are neither counted nor found, and a query
    without words has no rows.  Rows that repeat an id are ranked one by one;
    a document without an id counts but isn't listed.  A repeated query is
    answered once, and one id with several texts gets a ranking for each.
    Queries beyond BLOCK_CHARACTERS are answered block by block, each with a
    pass over the documents.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    item_type = queries.schema["item_id"].dataType.simpleString()
    found = texts.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id bigint, score bigint")
    for number, block in enumerate(query_blocks(queries)):
        answers = _answers(texts, block, item_type, listed)
        found = found.union(answers) if number else answers
    return found


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The best documents of the whole ``documents`` table for each item of ``benchmark``."""
    bound_batches(spark)
    return ranked_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
