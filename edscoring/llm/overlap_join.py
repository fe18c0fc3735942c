"""Documents that share most of their word shingles, by an R-tree over counts.

The shingles of a document are hashed into groups, and the number in each
group makes it a point.  Two documents can't share more shingles of a group
than the one with fewer has, so the sum of the smaller coordinates bounds
their overlap; the greatest coordinates in two boxes of points do so for
every pair between them.  Pairs whose bound reaches the threshold are held
against a finer one: of many more groups, one bit tells whether a document
has an odd number of shingles in it, and two documents differ in at least as
many shingles as bits.  For long texts these groups are too few, so what
passes is held against bits in proportion to the text, and only then compared
on full sets.

Unrelated texts of one length have much the same counts, so one tree over a
large collection would have to open nearly every pair of boxes.  The points
are therefore dealt first: with all shingles in one order, two documents that
overlap enough share one of their first few, and each of these shingles gets
a tree of its own.  The order puts shingles last that many documents hold.
Where a pair meets, how many shingles each has before and after that place
bounds the overlap too.  Of the document whose first shingles end earlier,
those that are first ones of no other text of similar length can't be common
and don't count.  Last,
the number of places where a pair meets bounds its overlap.

Large groups of near copies would meet under very many shingles.  So each
document is first compared with a few others drawn by chance, which links
most of them.  Those left apart are then compared with more, drawn from other
components, and the trees only look for pairs that still aren't connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edscoring.llm.components import connected_components
from edscoring.llm.near_duplicates import confirmed, shingle_set
from edscoring.llm.stored import bound_batches, stored
from edscoring.llm.words import hash_cache
from edscoring.sources.tables import read_table

OVERLAP_PERCENT = 80
GROUPS = 64
#: Finer groups, of which only it is kept whether their number of shingles is odd.
PARITIES = 1_024
#: Documents whose shingles tell which ones are common; the order changes the work, never the result.
SAMPLED_DOCUMENTS = 20_000
#: Sampled documents that hold a common shingle.
COMMON_HOLDERS = 3
#: Shingles under which a document meets others drawn by chance, and how many of these it is compared with.
DRAWN_SHINGLES = 8
DRAWN_PARTNERS = 2
#: How often those left apart are then compared with others, and with how many of other components.
LATER_DRAWS = 2
LATER_PARTNERS = 8
LEAF_POINTS = 32
#: Points of one shingle that one tree holds; more are dealt into slices, and each two slices get a tree.
TREE_POINTS = 2_048
#: Pairs whose parities are held against each other at once.
CHECKED_PAIRS = 1 << 16

#: Bits of a first shingle that tell it from others.  Two that agree in them only add pairs to look at, and zeros take little room.
FIRST_BITS = np.uint64(0xFFFFFFFFFF000000)

_MIX = np.uint64(0xD6E8FEB86659FD93)

POINT_DDL = (
    "doc_id bigint, n_shingles bigint, set_hash binary, point binary, parities binary, all_parities binary, "
    "first_shingles array<bigint>, drawn array<bigint>, last bigint"
)
#: Where a shingle stands in a document; see :func:`places_bound`.
PLACES = ["before", "after", "after_shareable", "last"]
MEMBER = ["shingle", "tile", "slice", "doc_id", "part", "n_shingles", *PLACES, "point", "parities"]


def packed_counts(shingles: np.ndarray) -> bytes:
    """Shingles in each group as one byte, rounded up to a power of two that comes first."""
    counts = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % GROUPS, minlength=GROUPS)
    shift = max(0, int(counts.max()).bit_length() - 8)
    rounded = (counts + (1 << shift) - 1) >> shift
    if rounded.max() > 255:
        shift, rounded = shift + 1, (rounded + 1) >> 1
    return bytes([shift]) + rounded.astype(np.uint8).tobytes()


def unpacked_counts(points: list[bytes]) -> np.ndarray:
    """Counts of several documents, none too small."""
    rows = np.frombuffer(b"".join(points), np.uint8).reshape(-1, GROUPS + 1)
    return rows[:, 1:].astype(np.int32) << rows[:, :1].astype(np.int32)


def packed_parities(shingles: np.ndarray, groups: int = PARITIES) -> bytes:
    """A bit for each of the finer groups, set if it has an odd number of shingles."""
    counts = np.bincount((shingles >> np.uint64(30)).astype(np.int64) % groups, minlength=groups)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def all_parities(shingles: np.ndarray) -> bytes:
    """As :func:`packed_parities` for a power of two of groups, two to four for each shingle."""
    return packed_parities(shingles, max(64, 1 << (2 * len(shingles)).bit_length()))


def unlike_parities(left: bytes, right: bytes) -> int:
    """In how many groups :func:`all_parities` of two documents differ; the longer is folded to the shorter."""
    left, right = sorted((np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)), key=len)
    right = np.bitwise_xor.reduce(right.reshape(-1, len(left)), axis=0)
    return int(np.bitwise_count(left ^ right).sum())


def unpacked_parities(parities: list[bytes]) -> np.ndarray:
    """The bits of several documents, 64 in a number."""
    return np.frombuffer(b"".join(parities), np.uint64).reshape(-1, PARITIES // 64)


def parities_bound(left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """The greatest overlap of documents with these parities: every bit that differs is a shingle of only one."""
    return (left_size + right_size - np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int64)) // 2


def overlap_reaches(overlap, left_size, right_size, percent: int):
    """Whether sets of these sizes with this overlap are at least ``percent`` similar."""
    return (100 + percent) * overlap >= percent * (left_size + right_size)


def places_bound(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The greatest overlap of documents that share a shingle at these places.

    The columns are PLACES: how many shingles that others may hold come before
    the shared one, how many of all and of those come from there on, and where
    the document's first shingles end.  Only of the document whose first ones
    end earlier is it known that the other has no more in common with it.
    """
    before, after = (np.minimum(left[..., k], right[..., k]) for k in (0, 1))
    earlier, later = left[..., 3] < right[..., 3], left[..., 3] > right[..., 3]
    either = np.maximum(left[..., 2], right[..., 2])
    return before + np.minimum(after, np.where(earlier, left[..., 2], np.where(later, right[..., 2], either)))


class BoxNode:
    """A box around some points; points that are far apart go to different halves."""

    def __init__(
        self, rows: np.ndarray, counts: np.ndarray, sizes: np.ndarray, places: np.ndarray, parts: np.ndarray
    ):
        self.rows = rows
        own = counts[rows]
        self.greatest = own.max(axis=0)
        self.places = places[rows].max(axis=0)
        self.places[3] = 0
        self.least_size = sizes[rows].min()
        self.part = parts[rows[0]] if (parts[rows] == parts[rows[0]]).all() else None
        self.halves: list[BoxNode] = []
        if len(rows) > LEAF_POINTS:
            spread = self.greatest - own.min(axis=0)
            order = np.argsort(own[:, spread.argmax()], kind="stable")
            middle = len(rows) // 2
            self.halves = [
                BoxNode(rows[half], counts, sizes, places, parts) for half in (order[:middle], order[middle:])
            ]


def overlapping_pairs(
    counts: np.ndarray, sizes: np.ndarray, places: np.ndarray, parts: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Rows of all pairs in different parts whose counts and places allow the overlap."""
    left_rows, right_rows = [], []
    root = BoxNode(np.arange(len(counts)), counts, sizes, places, parts)
    todo = [(root, root)]
    while todo:
        left, right = todo.pop()
        if left.part is not None and left.part == right.part:
            continue
        bound = min(np.minimum(left.greatest, right.greatest).sum(), places_bound(left.places, right.places))
        if not overlap_reaches(bound, left.least_size, right.least_size, percent):
            continue
        if left.halves or right.halves:
            pairs = [(a, b) for a in left.halves or [left] for b in right.halves or [right]]
            todo += pairs if left is not right else [pairs[0], pairs[1], pairs[3]]
            continue
        a, b = left.rows, right.rows
        bounds = np.minimum(counts[a][:, None], counts[b]).sum(axis=2)
        bounds = np.minimum(bounds, places_bound(places[a][:, None], places[b]))
        fits = overlap_reaches(bounds, sizes[a][:, None], sizes[b], percent) & (parts[a][:, None] != parts[b])
        if left is right:
            fits = np.triu(fits)
        found = np.nonzero(fits)
        left_rows.append(a[found[0]])
        right_rows.append(b[found[1]])
    none = [np.empty(0, np.int64)]
    return np.concatenate(left_rows or none), np.concatenate(right_rows or none)


def leaf_pairs(
    lengths: np.ndarray,
    trees: np.ndarray,
    counts: np.ndarray,
    sizes: np.ndarray,
    places: np.ndarray,
    parts: np.ndarray,
    percent: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """As :func:`overlapping_pairs` for all trees that are a single leaf, whose rows follow each other."""
    trees = np.where(lengths <= LEAF_POINTS, trees, -1 - np.arange(len(trees)))
    for apart in range(1, LEAF_POINTS):
        same = trees[apart:] == trees[:-apart]
        if not same.any():
            break
        left = np.flatnonzero(same & (parts[apart:] != parts[:-apart]))
        right = left + apart
        bounds = np.minimum(np.minimum(counts[left], counts[right]).sum(axis=1), places_bound(places[left], places[right]))
        fits = overlap_reaches(bounds, sizes[left], sizes[right], percent)
        yield left[fits], right[fits]


def _by_holders(shingles: np.ndarray, common: np.ndarray, holders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``shingles`` in the order that puts common ones last, and a number for each that grows with this order."""
    held = np.zeros(len(shingles), np.int64)
    if len(common):
        place = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        held = np.where(common[place] == shingles, holders[place], 0)
    order = np.argsort(held, kind="stable")
    return shingles[order], (held[order] << 40) + (shingles[order] >> np.uint64(24)).astype(np.int64)


def _points(percent: int, common: np.ndarray, holders: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = hash_cache()
        for batch in batches:
            sizes, hashes, points, parities, fine, firsts, drawn, lasts = ([] for _ in range(8))
            for text in batch.column(1):
                found = shingle_set(text.as_py(), cache)
                size = len(found)
                ordered, place = _by_holders(found, common, holders)
                number = size + 1 - -(-percent * size // 100) if size else 0
                first = ordered[:number] & FIRST_BITS
                sizes.append(size)
                hashes.append(xxhash.xxh3_128_digest(found.tobytes()))
                points.append(packed_counts(found))
                parities.append(packed_parities(found))
                fine.append(all_parities(found))
                firsts.append(first.view(np.int64))
                lasts.append(place[number - 1] if size else 0)
                drawn.append(first[np.argsort(first * _MIX)[:DRAWN_SHINGLES]].view(np.int64))
            columns = [pa.array(sizes, pa.int64())]
            columns += [pa.array(packed, pa.binary()) for packed in (hashes, points, parities, fine)]
            columns += [pa.array(lists, pa.list_(pa.int64())) for lists in (firsts, drawn)]
            columns.append(pa.array(lasts, pa.int64()))
            names = ["doc_id", "n_shingles", "set_hash", "point", "parities", "all_parities", "first_shingles", "drawn", "last"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    return run


def _each_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cache = hash_cache()
    for batch in batches:
        for text in batch.column(0):
            yield pa.RecordBatch.from_arrays([pa.array(shingle_set(text.as_py(), cache).view(np.int64))], names=["shingle"])


def common_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several of SAMPLED_DOCUMENTS hold, ascending, and how many do."""
    share = min(1.0, SAMPLED_DOCUMENTS / max(1, docs.count()))
    held = docs.sample(share, seed=5).select("text").mapInArrow(_each_shingle, "shingle bigint")
    counts = held.groupBy("shingle").agg(F.count("*").alias("holders")).where(F.col("holders") >= COMMON_HOLDERS)
    found = counts.toPandas()
    shingles, holders = found["shingle"].to_numpy(np.int64).view(np.uint64), found["holders"].to_numpy(np.int64)
    order = np.argsort(shingles)
    return shingles[order], holders[order]


def _search_trees(percent: int):
    """Search the points of each shingle and tile, which follow each other in the batches."""

    def search(rows: pa.Table) -> pa.RecordBatch:
        shingles, tiles, sizes, parts, ids, slices = (
            rows[c].to_numpy() for c in ("shingle", "tile", "n_shingles", "part", "doc_id", "slice")
        )
        places = np.stack([rows[c].to_numpy() for c in PLACES], axis=1)
        counts = unpacked_counts(rows["point"].to_pylist())
        parities = unpacked_parities(rows["parities"].to_pylist())
        changes = (shingles[1:] != shingles[:-1]) | (tiles[1:] != tiles[:-1])
        starts = np.concatenate([[0], np.flatnonzero(changes) + 1])
        lengths = np.diff(np.append(starts, len(rows)))
        # Two slices meet in a tile of their own; pairs within one of them belong to another tile.
        mixed = np.repeat(np.minimum.reduceat(slices, starts) != np.maximum.reduceat(slices, starts), lengths)
        trees = np.repeat(starts, lengths)
        pairs = [*leaf_pairs(np.repeat(lengths, lengths), trees, counts, sizes, places, parts, percent)]
        for start, length in zip(starts, lengths):
            if length > LEAF_POINTS:
                own = slice(start, start + length)
                sides = overlapping_pairs(counts[own], sizes[own], places[own], parts[own], percent)
                pairs.append([start + side for side in sides])
        found = []
        pieces = (
            (left[k : k + CHECKED_PAIRS], right[k : k + CHECKED_PAIRS])
            for left, right in pairs
            for k in range(0, len(left), CHECKED_PAIRS)
        )
        for left, right in pieces:
            bounds = parities_bound(parities[left], parities[right], sizes[left], sizes[right])
            kept = ~mixed[left] | (slices[left] != slices[right])
            kept &= overlap_reaches(bounds, sizes[left], sizes[right], percent)
            left, right = left[kept], right[kept]
            swapped = ids[left] < ids[right]
            high, low = np.where(swapped, right, left), np.where(swapped, left, right)
            found.append(np.stack([ids[high], ids[low], sizes[high], sizes[low]]))
        pairs = np.concatenate(found or [np.empty((4, 0), np.int64)], axis=1)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in pairs], names=["high", "low", "high_size", "low_size"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([batch])
            waiting = rows if waiting is None else pa.concat_tables([waiting, rows])
            last = waiting.slice(len(waiting) - 1)
            shingles, tiles = waiting["shingle"].to_numpy(), waiting["tile"].to_numpy()
            closed = np.flatnonzero((shingles != last["shingle"][0].as_py()) | (tiles != last["tile"][0].as_py()))
            if len(closed):
                yield search(waiting.slice(0, closed[-1] + 1))
                waiting = waiting.slice(closed[-1] + 1)
        if waiting is not None:
            yield search(waiting)

    return run


def _bounded(percent: int):
    """Keep the pairs whose counts allow the overlap, with the similarity that these allow."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            high, low = (unpacked_counts(batch.column(f"{side}_point").to_pylist()) for side in ("high", "low"))
            sizes = [batch.column(f"{side}_size").to_numpy() for side in ("high", "low")]
            bounds = np.minimum(np.minimum(high, low).sum(axis=1), np.minimum(*sizes))
            parities = (unpacked_parities(batch.column(f"{side}_parities").to_pylist()) for side in ("high", "low"))
            bounds = np.minimum(bounds, parities_bound(*parities, *sizes))
            columns = [batch.column("high"), batch.column("low"), pa.array(bounds / (sum(sizes) - bounds))]
            found = pa.RecordBatch.from_arrays(columns, names=["high", "low", "likeness"])
            yield found.filter(pa.array(overlap_reaches(bounds, *sizes, percent)))

    return run


def _finely_bounded(percent: int):
    """Keep the pairs whose parities in all groups allow the overlap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (batch.column(f"{side}_parities").to_pylist() for side in ("high", "low"))
            unlike = np.fromiter(map(unlike_parities, *sides), np.int64, len(batch))
            sizes = [batch.column(f"{side}_size").to_numpy() for side in ("high", "low")]
            fits = overlap_reaches((sum(sizes) - unlike) // 2, *sizes, percent)
            yield batch.select(["high", "low"]).filter(pa.array(fits))

    return run


def _linked(pairs: DataFrame, points: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` that link.  Texts are long, so only pairs that all parities allow are compared by them."""
    pairs = stored(pairs, "near_pairs")
    chosen = stored(pairs.select(F.explode(F.array("high", "low")).alias("doc_id")).distinct(), "near_ids")
    parities = points.join(chosen, "doc_id", "left_semi").select("doc_id", "all_parities", "n_shingles")
    for side in ("high", "low"):
        pairs = pairs.join(parities.toDF(side, f"{side}_parities", f"{side}_size"), side)
    return confirmed(pairs.mapInArrow(_finely_bounded(percent), "high bigint, low bigint").distinct(), docs, percent)


def _drawn_pairs(members: DataFrame, points: DataFrame, draw: int, partners: int, percent: int) -> DataFrame:
    """For each document the ``partners`` most like it among those drawn from other parts under its shingles."""
    drawn = F.min(F.struct(F.xxhash64("doc_id", "shingle", F.lit(draw)), "doc_id", "part"))
    partner = members.groupBy("shingle").agg(drawn.alias("drawn"), F.min("part").alias("least"), F.max("part").alias("most"))
    partner = partner.where("least != most").select(
        "shingle", F.col("drawn.doc_id").alias("high"), F.col("drawn.part").alias("high_part")
    )
    met = members.join(partner, "shingle").where("part != high_part").select("high", F.col("doc_id").alias("low")).distinct()
    points = points.select("doc_id", "point", "parities", "n_shingles").dropDuplicates(["doc_id"])
    for side in ("high", "low"):
        met = met.join(points.toDF(side, f"{side}_point", f"{side}_parities", f"{side}_size"), side)
    best = Window.partitionBy("low").orderBy(F.desc("likeness"), "high")
    bounded = met.mapInArrow(_bounded(percent), "high bigint, low bigint, likeness double")
    return bounded.withColumn("place", F.row_number().over(best)).where(F.col("place") <= partners).select("high", "low")


def _held_by_several(single: DataFrame, percent: int) -> DataFrame:
    """The first shingles that are also first ones of a text of similar length, with their places in each document.

    Of two that link, the shorter has at least ``percent`` of the longer's number of shingles.
    """
    # Every first shingle is shuffled, so size and place travel as one number.
    by_size = Window.partitionBy("shingle").orderBy("size_place")
    return (
        single.select("doc_id", "n_shingles", F.posexplode("first_shingles").alias("place", "shingle"))
        .select("doc_id", "shingle", F.expr("shiftleft(n_shingles, 32) + place").alias("size_place"))
        .withColumns({"before": F.lag("size_place").over(by_size), "after": F.lead("size_place").over(by_size)})
        .select(
            "doc_id",
            "shingle",
            F.expr("cast(size_place & 2147483647 as int)").alias("place"),
            *[
                F.shiftright(column, 32).alias(name)
                for column, name in (("size_place", "n_shingles"), ("before", "shorter"), ("after", "longer"))
            ],
        )
        .where(f"100 * shorter >= {percent} * n_shingles or 100 * n_shingles >= {percent} * longer")
        .select("doc_id", "place", "shingle")
    )


def _placed(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the component, named ``part``, that ``links`` put each document in."""
    part = connected_components(links).select(F.col("node").alias("doc_id"), F.col("component"))
    return members.join(part, "doc_id", "left").withColumn("part", F.coalesce("component", "doc_id")).drop("component")


def _unconnected_pairs(members: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """Pairs in different parts whose counts allow the overlap."""
    holders = Window.partitionBy("shingle")
    shared = (
        members.withColumns({"least": F.min("part").over(holders), "most": F.max("part").over(holders)})
        .withColumn("slices", F.ceil(F.count("*").over(holders) / TREE_POINTS))
        .where("least != most")
        .groupBy("doc_id", "part")
        .agg(F.array_sort(F.collect_list(F.struct("place", "shingle", "slices"))).alias("shared"))
        .join(points.select("doc_id", "n_shingles", "last", "point", "parities"), "doc_id")
        .select("*", F.posexplode("shared").alias("before", "met"))
        .select("*", "met.shingle", "met.slices")
        .withColumn("after", F.expr("n_shingles - met.place"))
        # All but the first shingles, of which there are n + 1 - ceil(percent * n / 100), may be anyone's.
        .withColumn("after_shareable", F.expr(f"({percent} * n_shingles + 99) div 100 - 1 + size(shared) - before"))
        .withColumn("slice", F.expr("pmod(xxhash64(doc_id), slices)"))
    )
    # A document of slice s goes to the tiles (s, 0), (s, 1) and so on; a tile is named by its two slices.
    tiled = shared.withColumn("other", F.explode(F.expr("sequence(0L, slices - 1)"))).withColumn(
        "tile", F.expr("greatest(slice, other) * slices + least(slice, other)")
    )
    dealt = tiled.select(*MEMBER).repartition("shingle", "tile").sortWithinPartitions("shingle", "tile")
    met = dealt.mapInArrow(_search_trees(percent), "high bigint, low bigint, high_size bigint, low_size bigint")
    shared = met.groupBy("high", "low", "high_size", "low_size").agg(F.count("*").alias("shared"))
    # Of the two documents' first shingles, one's all come before the other's last.  So the pair has
    # no more shingles in common than it met under and that document has after its first ones.
    after = F.ceil(percent * F.greatest("high_size", "low_size") / 100) - 1
    enough = overlap_reaches(F.col("shared") + after, F.col("high_size"), F.col("low_size"), percent)
    return shared.where(enough).select("high", "low").distinct()


def overlapping_documents(docs: DataFrame, percent: int = OVERLAP_PERCENT) -> DataFrame:
    """Group the documents that chains of links connect.

    Two documents link if they share at least ``percent`` of all their
    distinct shingles of five words; a shorter text is one shingle.  Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of the
    group.  A null, empty or blank text has no shingles and links with
    nothing.  Rows that repeat an id count as one document with the links of
    all of them; a row without an id has a null component.  Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    points = stored(docs.mapInArrow(_points(percent, *common_shingles(docs)), POINT_DDL), "points", compression="zstd")
    with_text = points.where("n_shingles > 0 and doc_id is not null")
    copies = stored(
        with_text.select("set_hash", "doc_id")
        .join(with_text.groupBy("set_hash").agg(F.min("doc_id").alias("first_id")), "set_hash")
        .where("doc_id != first_id"),
        "copies",
    )
    # Without copies; only lists of shingles are taken from here, as each use shuffles what it takes.
    distinct = with_text.join(copies, ["doc_id", "set_hash"], "left_anti")
    drawn = stored(distinct.select("doc_id", "drawn"), "drawn")
    links = copies.select(F.col("doc_id").alias("high"), F.col("first_id").alias("low"))
    by_chance = drawn.select("doc_id", F.col("doc_id").alias("part"), F.explode("drawn").alias("shingle"))
    found = _linked(_drawn_pairs(by_chance, with_text, 0, DRAWN_PARTNERS, percent), with_text, docs, percent)
    links = stored(links.union(found), "drawn_links")
    held = stored(_held_by_several(distinct, percent), "held")
    for draw in range(1, 1 + LATER_DRAWS):
        pairs = _drawn_pairs(_placed(held, links), with_text, draw, LATER_PARTNERS, percent)
        links = stored(links.union(_linked(pairs, with_text, docs, percent)), "drawn_links")
    rest = _linked(_unconnected_pairs(_placed(held, links), with_text, percent), with_text, docs, percent)
    components = connected_components(links.union(rest))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        points.select("doc_id", "n_shingles")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
    )


def document_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Groups of overlapping documents in the whole ``documents`` table."""
    bound_batches(spark)
    return overlapping_documents(read_table(spark, root, "documents"))
