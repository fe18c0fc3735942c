"""Near-duplicate documents by b-bit MinHash.

Each document's set of word shingles is reduced to 192 minima.  Groups of
them form band keys: two documents that share a key are candidates.  The
groups are as large as the threshold allows, so that a pair at it misses all
keys at most once in three million cases: six minima at 0.85, five at 0.8.
Of every minimum only the lowest bits are kept beside the keys, packed into
64-bit words; counting the differing bits of two signatures, corrected for
bits that agree by chance, estimates the similarity of a candidate pair.
Pairs that the estimate doesn't rule out are confirmed on their full sets.

Groups of copies can be huge, so pairs are never listed group by group:

1. Documents with equal sets form one class and go on as one document.
2. In each band bucket every member is compared with one member drawn at
   random, so the pairs grow in proportion to the members.
3. What these links left in different components of one bucket may still be
   linked.  A document can only be if nearly all of its shingles also stand
   in others of them, which a count per shingle tells; the few for which
   that holds get longer signatures and are compared across components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edscoring.llm.components import connected_components
from edscoring.llm.stored import stored
from edscoring.llm.words import BoundedCache, hash_cache, split_words, word_hashes
from edscoring.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 85
MINIMA = 192
#: Chance that a pair at the threshold shares no band key.
MISSED_CHANCE = 1 / 3_000_000
KEPT_BITS = 2
#: Minima of the longer signatures.
FINE_MINIMA = 1024
#: Shingles whose minima are taken together; they fit in a core's cache.
CHUNK_SHINGLES = 1 << 16

_DRAW = np.random.default_rng(7)
_FACTORS = _DRAW.integers(0, 1 << 32, FINE_MINIMA, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _DRAW.integers(0, 1 << 32, FINE_MINIMA, dtype=np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)

_PLACED = ("doc_id", "part", "n_shingles", "shared", "planes", "fine_planes", "bands")

SKETCH = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_shingles", pa.int64()),
        ("set_hash", pa.binary()),
        ("bands", pa.list_(pa.int64())),
        ("planes", pa.list_(pa.int64())),
    ]
)
SKETCH_DDL = (
    "doc_id bigint, n_shingles bigint, set_hash binary, bands array<bigint>, planes array<bigint>"
)


def shingle_set(text: str | None, cache: BoundedCache) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``text``; a shorter text is one shingle."""
    words = word_hashes(split_words(text), cache)
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    rolled = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        rolled = (rolled ^ words[k : len(words) - width + 1 + k]) * _MIX
        rolled ^= rolled >> np.uint64(29)
    rolled.sort()
    return rolled[np.concatenate([[True], rolled[1:] != rolled[:-1]])]


def minima(sets: list[np.ndarray], number: int = MINIMA) -> np.ndarray:
    """A row of ``number`` 32-bit minima for each of the non-empty ``sets``."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    found = np.empty((number, len(sets)), np.uint32)
    for k in range(number):
        found[k] = np.minimum.reduceat(values * _FACTORS[k] + _SHIFTS[k], starts)
    return found.T


def band_minima(percent: int) -> int:
    """The most minima that a band key may hold for pairs of ``percent`` similarity."""
    fit = [k for k in range(1, MINIMA + 1) if (1 - (percent / 100) ** k) ** (MINIMA // k) <= MISSED_CHANCE]
    return max(fit, default=1)


def least_estimate(percent: int, number: int = MINIMA) -> float:
    """``percent`` as a share, less five standard deviations of its estimate from ``number`` minima."""
    chance = 0.5**KEPT_BITS
    agree = chance + (1 - chance) * percent / 100
    deviation = math.sqrt(agree * (1 - agree) / number) / (1 - chance)
    return percent / 100 - math.ceil(500 * deviation) / 100


def band_keys(rows: np.ndarray, held: int) -> np.ndarray:
    """Keys of ``held`` minima each."""
    bands = MINIMA // held
    keys = np.arange(bands, dtype=np.uint64) + np.zeros((len(rows), 1), np.uint64)
    for k in range(held):
        keys = (keys ^ rows[:, k : bands * held : held]) * _MIX
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """The lowest KEPT_BITS of every minimum: first all lowest bits, then the next ones."""
    mixed = (rows ^ (rows >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    mixed ^= mixed >> np.uint32(13)
    planes = [np.packbits((mixed >> np.uint32(b)) & np.uint32(1) == 1, axis=1) for b in range(KEPT_BITS)]
    return np.ascontiguousarray(np.concatenate(planes, axis=1)).view(np.int64)


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, rows.ravel())


def _sketched(held: int):
    def finish(ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
        rows = minima([s if len(s) else np.zeros(1, np.uint64) for s in sets])
        columns = [
            pa.array(ids, pa.int64()),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
            _lists(band_keys(rows, held)),
            _lists(bit_planes(rows)),
        ]
        return pa.RecordBatch.from_arrays(columns, schema=SKETCH)

    return finish


def _fine(ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
    planes = _lists(bit_planes(minima(sets, FINE_MINIMA)))
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), planes], names=["doc_id", "fine_planes"])


def _by_chunk(finish):
    """Hand the ids and shingle sets of the documents to ``finish``, a bounded number at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = hash_cache()
        for batch in batches:
            ids, sets, size = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                sets.append(shingle_set(text.as_py(), cache))
                size += len(sets[-1])
                if size >= CHUNK_SHINGLES:
                    yield finish(ids, sets)
                    ids, sets, size = [], [], 0
            if ids:
                yield finish(ids, sets)

    return run


def estimated_similarity(left: Column, right: Column, number: int = MINIMA) -> Column:
    """Similarity of two documents from their bit planes, without agreement by chance."""
    words = number // 64
    differ = F.lit(0)
    for w in range(words):
        unlike = F.lit(0).cast("bigint")
        for p in range(KEPT_BITS):
            unlike = unlike.bitwiseOR(left[p * words + w].bitwiseXOR(right[p * words + w]))
        differ = differ + F.bit_count(unlike)
    chance = 0.5**KEPT_BITS
    return (1 - differ / number - chance) / (1 - chance)


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cache = hash_cache()
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            found = shingle_set(text.as_py(), cache).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.repeat(doc_id, len(found))], names=["shingle", "doc_id"]
            )


def own_shingles(docs: DataFrame) -> DataFrame:
    """Count the shingles that each of ``docs`` shares with no other of them; no row for none."""
    holders = (
        docs.mapInArrow(_shingles, "shingle bigint, doc_id bigint")
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("other"))
    )
    return holders.where("doc_id = other").groupBy("doc_id").agg(F.count("*").alias("own"))


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = hash_cache()
        last, last_set = None, None
        for batch in batches:
            linked = []
            for left, right in zip(batch.column(2), batch.column(3)):
                left = left.as_py()
                if left != last:
                    last, last_set = left, shingle_set(left, cache)
                other = shingle_set(right.as_py(), cache)
                both = len(np.intersect1d(last_set, other, assume_unique=True))
                linked.append(100 * both >= percent * (len(last_set) + len(other) - both))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1)], names=["high", "low"]
            ).filter(pa.array(linked, pa.bool_()))

    return run


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``.

    The ids are written first, so that Spark knows their size and moves the
    texts only if there are too many ids to send them to every task.
    """
    chosen = stored(ids.distinct(), "chosen_ids")
    return stored(docs.join(chosen, "doc_id", "left_semi").select("doc_id", "text"), "chosen_texts")


def confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``high``, ``low``) whose full shingle sets reach ``percent`` similarity."""
    pairs = stored(pairs, "candidates")
    texts = texts_of(docs, pairs.select(F.col("high").alias("doc_id")).union(pairs.select("low")))
    return (
        pairs.join(texts.toDF("high", "high_text"), "high")
        .join(texts.toDF("low", "low_text"), "low")
        .select("high", "low", "low_text", "high_text")
        .mapInArrow(_confirm(percent), "high bigint, low bigint")
    )


def near_duplicates(docs: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Group the documents that chains of near copies connect.

    Near copies share at least ``percent`` of all their shingles.  Takes ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of the
    group) and ``kept`` (true for that document).  A null, empty or blank
    text has no shingles and stands alone.  A null id gets a null component
    and is kept.  Rows that repeat an id and text share one result each.
    """
    least = least_estimate(percent)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(docs.mapInArrow(_by_chunk(_sketched(band_minima(percent))), SKETCH_DDL), "sketches")

    classes = sketches.where("n_shingles > 0 and doc_id is not null")
    firsts = classes.groupBy("set_hash").agg(F.min("doc_id").alias("first_id"))
    single = classes.join(
        firsts.select(F.col("first_id").alias("doc_id"), "set_hash"), ["doc_id", "set_hash"], "left_semi"
    )
    planes = single.select("doc_id", "planes").dropDuplicates(["doc_id"])
    members = single.select("doc_id", F.explode("bands").alias("band"))

    mask = F.xxhash64("band")
    drawn = (
        members.groupBy("band")
        .agg(F.min(F.col("doc_id").bitwiseXOR(mask)).alias("drawn"), F.count("*").alias("members"))
        .withColumn("drawn", F.col("drawn").bitwiseXOR(mask))
    )
    buckets = stored(
        members.join(drawn.where("members > 1").drop("members"), "band"), "buckets"
    )

    def with_planes(pairs: DataFrame) -> DataFrame:
        return pairs.join(planes.toDF("high", "high_planes"), "high").join(
            planes.toDF("low", "low_planes"), "low"
        )

    alike = estimated_similarity(F.col("high_planes"), F.col("low_planes"))
    best = Window.partitionBy("low").orderBy(F.desc("estimate"), "high")
    stars = (
        with_planes(
            buckets.where("doc_id != drawn")
            .select(F.col("drawn").alias("high"), F.col("doc_id").alias("low"))
            .distinct()
        )
        .select("high", "low", alike.alias("estimate"))
        .where(F.col("estimate") >= least)
        .withColumn("place", F.row_number().over(best))
        .where("place <= 2")
    )
    links = stored(confirmed(stars.select("high", "low"), docs, percent), "star_links")
    joined = connected_components(links)

    def part_of(column: str, name: str) -> DataFrame:
        return joined.select(F.col("node").alias(column), F.col("component").alias(name))

    placed = (
        buckets.join(part_of("doc_id", "part"), "doc_id", "left")
        .join(part_of("drawn", "drawn_part"), "drawn", "left")
        .select(
            "band",
            "doc_id",
            F.coalesce("part", "doc_id").alias("part"),
            F.coalesce("drawn_part", "drawn").alias("drawn_part"),
        )
    )
    mixed = placed.groupBy("band").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least != most")
    placed = stored(placed.join(mixed.select("band"), "band", "left_semi"), "mixed_buckets")
    mixed_docs = texts_of(docs, placed.select("doc_id"))
    fine = mixed_docs.mapInArrow(_by_chunk(_fine), "doc_id bigint, fine_planes array<bigint>")
    shared = F.col("n_shingles") - F.coalesce("own", F.lit(0))
    linkable = (
        single.join(own_shingles(mixed_docs), "doc_id", "left")
        .select("doc_id", "n_shingles", shared.alias("shared"), "planes", "bands")
        .where(100 * F.col("shared") >= percent * F.col("n_shingles"))
        .join(fine, "doc_id")
        .dropDuplicates(["doc_id"])
    )
    placed = placed.join(linkable, "doc_id")
    apart = placed.where("part != drawn_part").select("band", *[F.col(c).alias(f"high_{c}") for c in _PLACED])
    others = placed.select(
        "band", (F.col("part") == F.col("drawn_part")).alias("with_drawn"), *[F.col(c).alias(f"low_{c}") for c in _PLACED]
    )
    finely_alike = estimated_similarity(F.col("high_fine_planes"), F.col("low_fine_planes"), FINE_MINIMA)
    # Pairs that share several buckets are taken from the first of them.
    most_shared = F.least("high_shared", "low_shared")
    rest = (
        apart.join(others, "band")
        .where("high_part != low_part and (with_drawn or low_doc_id < high_doc_id)")
        .where(100 * most_shared >= percent * (F.col("high_n_shingles") + F.col("low_n_shingles") - most_shared))
        .where(alike >= least)
        .where(finely_alike >= least_estimate(percent, FINE_MINIMA))
        .where(F.get(F.array_intersect("high_bands", "low_bands"), 0) == F.col("band"))
        .select(F.col("high_doc_id").alias("high"), F.col("low_doc_id").alias("low"))
        .distinct()
    )
    components = connected_components(links.union(confirmed(rest, docs, percent)))

    component = F.coalesce("component", "first_id", "doc_id")
    return (
        sketches.select("doc_id", "n_shingles", "set_hash")
        .join(firsts, "set_hash", "left")
        .withColumn("first_id", F.when(F.expr("n_shingles > 0 and doc_id is not null"), F.col("first_id")))
        .join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.expr("doc_id = component_id"), F.lit(True)))
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, root, "documents"), THRESHOLD_PERCENT)
