"""Emergency-department visit classification on Spark.

Attaches ED urgency, preventability and special-category weights to
discharge records by diagnosis code, builds ICD-9 and ICD-10 score sets
from prefix rules, staged spreadsheet JSON and patch tables, validates and
exports them, and audits what changed between two revisions.  Every
operator is a lazy DataFrame-to-DataFrame function; only sinks and key
guards run Spark actions.
"""

from edscoring.schema import SCORE, SCORES, SCORE_SET_COLUMNS, SCORE_SET_SCHEMA

__all__ = ["SCORE", "SCORES", "SCORE_SET_COLUMNS", "SCORE_SET_SCHEMA"]
