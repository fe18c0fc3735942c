"""Fingerprints of documents as Merkle trees over sections and paragraphs.

A text falls into sections, these into paragraphs and these into phrases.
The digest of a paragraph is made from those of its phrases, that of a
section from its paragraphs and the root from the sections, so equal roots
mean equal texts.  Two trees are compared from the root down, only below
nodes whose digests differ, which is also where an edit lies.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edscoring.llm.ordered import in_buckets
from edscoring.sources.tables import read_table

#: Hexadecimal digits that a fingerprint keeps of a phrase's digest, and of a paragraph's or section's.
PHRASE_DIGITS = 6
NODE_DIGITS = 12
#: A paragraph ends its section with this chance, which its own digest decides.
SECTION_PARAGRAPHS = 4

_PHRASE = re.compile(r"[^.,;:!?|]{1,400}[.,;:!?|]*\s*|[.,;:!?|]+\s*")


def fingerprint(text: str) -> str:
    """``root:section|section``, each section ``digest>paragraph;paragraph``, each paragraph ``digest=phrases``.

    Every digest is made from the whole 128-bit digests below it; the
    fingerprint keeps the root whole and the first digits of the others.
    """
    digest = xxhash.xxh3_128_digest
    sections, shown, digests, paragraphs = [], [], [], []

    def close_section() -> None:
        sections.append(digest(b"".join(digests)))
        shown.append(f"{sections[-1].hex()[:NODE_DIGITS]}>{';'.join(paragraphs)}")
        digests.clear()
        paragraphs.clear()

    for line in text.split("\n"):
        phrases = [digest(p.encode("utf-8", "surrogatepass")) for p in _PHRASE.findall(line)]
        digests.append(digest(b"".join(phrases)))
        short = "".join([p.hex()[:PHRASE_DIGITS] for p in phrases])
        paragraphs.append(f"{digests[-1].hex()[:NODE_DIGITS]}={short}")
        if not phrases or digests[-1][0] % SECTION_PARAGRAPHS == 0:
            close_section()
    if paragraphs:
        close_section()
    return f"{digest(b''.join(sections)).hex()}:{'|'.join(shown)}"


def _differing(ours: list[str], theirs: list[str], mark: str) -> tuple[list[str], list[str]]:
    """Nodes of either side, without those whose digest (before ``mark``) the other side has too."""
    digests = [Counter(node.partition(mark)[0] for node in side) for side in (ours, theirs)]
    both, left = digests[0] & digests[1], []
    for side in (ours, theirs):
        taken, rest = both.copy(), []
        for node in side:
            name = node.partition(mark)[0]
            if taken[name]:
                taken[name] -= 1
            else:
                rest.append(node)
        left.append(rest)
    return left[0], left[1]


def _below(nodes: list[str], mark: str, between: str) -> list[str]:
    return [child for node in nodes for child in node.partition(mark)[2].split(between)]


def _phrases(paragraphs: list[str]) -> Counter:
    texts = (p.partition("=")[2] for p in paragraphs)
    return Counter(t[k : k + PHRASE_DIGITS] for t in texts for k in range(0, len(t), PHRASE_DIGITS))


def _phrase_count(tree: str) -> int:
    nodes = tree.count("=") * (NODE_DIGITS + 1) + tree.count(">") * (NODE_DIGITS + 1)
    return (len(tree) - nodes - tree.count(";") - tree.count("|")) // PHRASE_DIGITS


def likeness(left: str, right: str) -> float:
    """Share of phrases that two fingerprints have in common, 1 for equal texts only."""
    (left_root, left), (right_root, right) = left.split(":"), right.split(":")
    if left_root == right_root:
        return 1.0
    ours, theirs = _differing(left.split("|"), right.split("|"), ">")
    ours, theirs = _differing(_below(ours, ">", ";"), _below(theirs, ">", ";"), "=")
    ours, theirs = _phrases(ours), _phrases(theirs)
    rest = (ours - theirs).total() + (theirs - ours).total()
    total = _phrase_count(left) + _phrase_count(right)
    return min((total - rest) / total, 1 - 1e-9) if total else 0.0


def edited_paragraphs(old: str, new: str) -> list[int]:
    """Numbers (from 0) of the paragraphs of ``new`` that ``old`` doesn't have."""
    old_sections, number, found = old.split(":")[1].split("|"), 0, []
    known_sections, known = set(old_sections), {p for s in old_sections for p in s.partition(">")[2].split(";")}
    for section in new.split(":")[1].split("|"):
        if section in known_sections:
            number += section.count(";") + 1
            continue
        paragraphs = section.partition(">")[2].split(";")
        found += [number + k for k, p in enumerate(paragraphs) if p not in known]
        number += len(paragraphs)
    return found


RESULT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
        ("first_edit", pa.int64()),
    ]
)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare every document with the one after it; a bucket's last row only follows the others."""
    last, waiting = None, []
    for batch in batches:
        for bucket, copy, doc_id, text in zip(*(batch.column(k) for k in range(4))):
            row = bucket.as_py(), copy.as_py(), doc_id.as_py(), text.as_py()
            row += (fingerprint(row[3]),)
            if last and last[0] == row[0] and not last[1]:
                waiting.append(_compared(last, row))
            last = row
        if waiting:
            yield pa.RecordBatch.from_pylist(waiting, schema=RESULT)
            waiting = []


def _compared(row: tuple, following: tuple) -> dict:
    _, _, doc_id, text, own = row
    taken = len(text) // 4
    edited = text[: len(text) - taken] + following[3][:taken]
    edited_print = fingerprint(edited)
    return {
        "doc_id": doc_id,
        "n_chars": len(text),
        "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
        "fingerprint": own,
        "edited_fingerprint": edited_print,
        "near_edited": likeness(own, edited_print),
        "near_next": likeness(own, following[4]),
        "first_edit": next(iter(edited_paragraphs(own, edited_print)), None),
    }


def compare_with_following(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the same text with its last quarter taken from the next one.

    The next document is that with the next larger ``doc_id``; the first
    follows the last.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    both fingerprints, ``near_edited`` and ``near_next`` (likeness to the
    edited text and to the next document) and ``first_edit``, the first
    paragraph that the edit changed (null if none).  A null text counts as
    empty; null ids come first; rows that repeat an id are ordered by text.
    """
    docs = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    bucketed = in_buckets(docs)
    # The first document of each bucket also closes the bucket before it.
    firsts = sorted(tuple(r) for r in bucketed.groupBy("bucket").agg(F.min("place")).collect())
    closing = [(first, firsts[k - 1][0]) for k, (_, first) in enumerate(firsts)]
    also = docs.sparkSession.createDataFrame(closing, "place bigint, before double")
    placed = bucketed.join(F.broadcast(also), "place", "left").select(
        F.explode(
            F.filter(
                F.array(
                    F.struct("bucket", F.lit(False).alias("copy")),
                    F.struct(F.col("before").alias("bucket"), F.lit(True).alias("copy")),
                ),
                lambda x: x["bucket"].isNotNull(),
            )
        ).alias("in"),
        "doc_id",
        "text",
    )
    return (
        placed.select("in.bucket", "in.copy", "doc_id", "text")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "copy", "doc_id", "text")
        .mapInArrow(_compare, _DDL)
    )


_DDL = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, first_edit bigint"
)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table."""
    return compare_with_following(read_table(spark, root, "documents"))
