"""From raw documents to token ids for training, in five stages.

Every stage works on all documents that the stage before it kept, written as
Parquet in between:

1. languages: documents in none of the learned languages go, as do those without letters;
2. toxicity: documents scored as toxic go;
3. near duplicates: of each group of near copies the smallest id stays;
4. benchmarks: documents that benchmark passages contaminate go;
5. pieces: the rest becomes SentencePiece ids with their places in the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edscoring.llm import benchmark_overlap, language_id, near_duplicates, sentence_pieces, toxicity
from edscoring.llm.stored import bound_batches, stored
from edscoring.sources.tables import read_table

#: Documents that share so many percent of their shingles are near copies.
COPIES_PERCENT = 80


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that fit none of the languages of ``lang``.

    Without a single labelled document all go, as there is no language to keep.
    """
    bound_batches(spark)
    found = language_id.language_of(F.col("text"), language_id.learn_languages(docs))
    return docs.where(~found["foreign"])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity reaches the decision threshold."""
    bound_batches(spark)
    terms = toxicity.learn_toxic_terms(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_of(F.col("text"), terms) < toxicity.DECISION)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    bound_batches(spark)
    copies = near_duplicates.near_duplicates(docs, COPIES_PERCENT).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    bound_batches(spark)
    found = benchmark_overlap.benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, the original bytes behind each, and whether decoding restores the text."""
    bound_batches(spark)
    encoded = sentence_pieces.encode_texts(F.col("text"), sentence_pieces.default_model())
    return docs.select("doc_id", "lang", "source", "text", encoded.alias("encoded")).select(
        "doc_id",
        "lang",
        "source",
        F.size("encoded.ids").cast("bigint").alias("n_tokens"),
        "encoded.ids",
        "encoded.offsets",
        (F.col("encoded.decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("languages", keep_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmarks", drop_contaminated),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
