"""Score sets from published RFC-4180 CSV files.

Two entry points share one parser configuration:

* :func:`parse_score_lines` reads score files that were staged as text lines
  (``file_name``, ``line_no``, ``line``), one line per record.  Every file's
  line 1 must be exactly the 12-column header; parsing stays inside Spark's
  CSV expression (``from_csv``) so it runs distributed and in codegen.
* :func:`load_scores` reads a CSV file from storage with the same rules.

Both keep codes as text (no inference, so ``007`` stays ``007``), keep a
quoted ``""`` as an empty string, read a bare empty field as NULL and read
scores as exact decimals, failing the job on anything else.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edscoring.schema import NAMES, SCORE, SCORE_FILE_HEADER, SCORE_SET_COLUMNS, SCORES

NULL_MARKER = "\u0000"
"""A value no score file contains; with it a bare empty field reads as NULL
while a quoted empty field stays an empty string."""

CSV_READ_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "nullValue": NULL_MARKER}

MALFORMED = "_malformed"
"""Holds the text of a record that does not have the declared fields."""

TEXT_LAYOUT = T.StructType([T.StructField(c, T.StringType()) for c in SCORE_SET_COLUMNS])


def exact_score(text: Column, what: str) -> Column:
    """Cast score text to SCORE, failing the job on text that is not a decimal in range."""
    value = text.try_cast(SCORE)
    return F.when(
        text.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit(f"{what} is not a decimal score: "), text)),
    ).otherwise(value)


def typed_scores(df: DataFrame, context: Column | None = None) -> DataFrame:
    """Turn the nine text score columns of ``df`` into exact decimals."""
    out = []
    for c in df.columns:
        if c in SCORES:
            out.append(exact_score(F.col(c), c).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def parse_score_lines(lines: DataFrame) -> DataFrame:
    """Parse staged score-file lines into ``file_name``, ``line_no`` and the 12 typed columns.

    ``lines`` holds ``file_name``, ``line_no`` (from 1) and ``line``.  A trailing
    carriage return is dropped and empty data lines are skipped.  The job fails
    if a file's line 1 is not the exact header, a record has other than 12
    fields or a score is no decimal, whichever columns the caller reads.
    """
    text = F.regexp_replace(F.col("line"), "\r$", "")
    layout = f"{TEXT_LAYOUT.simpleString()[7:-1]},{MALFORMED}:string"
    record = F.from_csv(text, f"struct<{layout}>", CSV_READ_OPTIONS | {"columnNameOfCorruptRecord": MALFORMED})
    # Unpacked as a row of its own, a record is parsed once and not again for each of its uses.
    parsed = lines.select("file_name", "line_no", text.alias("text"), F.inline(F.array(record)))

    def refuse(problem: str) -> Column:
        return F.raise_error(F.concat_ws(" ", F.lit("score file"), "file_name", F.lit(problem), "text"))

    bad_scores = [F.col(c).isNotNull() & F.col(c).try_cast(SCORE).isNull() for c in SCORES]
    is_record = (
        F.when((F.col("line_no") == 1) & (F.col("text") != F.lit(SCORE_FILE_HEADER)), refuse("has header"))
        .when((F.col("line_no") == 1) | (F.col("text") == F.lit("")), F.lit(False))
        .when(F.col(MALFORMED).isNotNull(), refuse("has a record without 12 fields:"))
        .when(reduce(or_, bad_scores), refuse("has a score that is not a decimal:"))
        .otherwise(F.col("text").isNotNull())
    )
    scores = [F.col(c).try_cast(SCORE).alias(c) for c in SCORES]
    return parsed.where(is_record).select("file_name", "line_no", *NAMES, *scores)


def score_file(score_files: DataFrame, file_name: str) -> DataFrame:
    """One score file from the staged lines, in the 12-column layout (line numbers dropped)."""
    lines = score_files.where(F.col("file_name") == F.lit(file_name))
    return parse_score_lines(lines).select(*SCORE_SET_COLUMNS)


def load_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed RFC-4180 CSV file (or folder of them) as a score set.

    The header is checked against the 12 column names (a reordered or
    misspelled header fails the read) and the schema is never inferred.
    """
    raw = (
        spark.read.schema(TEXT_LAYOUT)
        .options(**CSV_READ_OPTIONS)
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return typed_scores(raw)
