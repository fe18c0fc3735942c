"""Expanding recode rules, ED weights and special-category prefixes over a code catalog.

The dense ICD-9 2000 score set is derived, not published: each catalog code
is mapped by recode rules to a target, the target's ED weights are looked
up, and special categories are attached by prefix of the target.  There is
deliberately no precedence between overlapping rules or prefixes: each
match yields a row, and the key check then reports the code.

Prefix conditions cannot be hashed, so both prefix joins explode each
distinct code into its prefixes and equi-join them
(:func:`edscoring.operators.joins.prefix_matches`).  Every join here is
between lookup tables (catalog, rules, weights, prefixes), whose size does
not depend on visit volume, so the strategy is left to Catalyst and adaptive
execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edscoring.functions.columns import score_lit
from edscoring.operators.joins import prefix_matches
from edscoring.operators.scoring import conform_scores
from edscoring.schema import FLAGS, SCORE

EXACT_RULE = 0
PREFIX_RULE = 1

KNOWN_CATEGORIES = ["alcohol", "drug", "injury", "psych", "ACS"]
"""Category values of the special-prefix table; ACS is listed but not a flag."""

IGNORED_CATEGORY = "ACS"

WEIGHT_NUMBERS = {"edcnnpa": "xed4", "edcnpa": "xed3", "epct": "xed2", "noner": "xed1"}
"""Score-set ED weight column and the numbered weight that feeds it."""


def special_flags(special: DataFrame) -> DataFrame:
    """One row per category prefix with four 0/1 flags.

    ``ACS`` and NULL categories are dropped; any other unknown category
    leaves a row of zeros that still matches.  Several categories on one
    prefix merge into one row.
    """
    kept = special.where(F.col("category") != F.lit(IGNORED_CATEGORY))
    return kept.groupBy("dx").agg(
        *[F.max(F.when(F.col("category") == F.lit(c), 1).otherwise(0)).alias(c) for c in FLAGS]
    )


def apply_recode(codes: DataFrame, rules: DataFrame, code_col: str = "dx", wildcards: bool = False) -> DataFrame:
    """Add ``target`` from every matching rule; a code without a rule gets NULL.

    Mode 0 rules match the whole code, mode 1 rules a literal prefix of it
    (an empty prefix matches every code); other modes never match.  With
    ``wildcards`` a mode 1 prefix's ``_`` and ``%`` act as SQL LIKE wildcards.
    """
    valid = rules.where(F.col("startswith").isin(EXACT_RULE, PREFIX_RULE)).select(
        "original", "target", "startswith"
    )
    pairs = prefix_matches(codes, code_col, valid, "original", wildcards)
    whole = F.col("_plen") == F.length(F.col(code_col))
    keep = (F.col("startswith") == PREFIX_RULE) | ((F.col("startswith") == EXACT_RULE) & whole)
    matches = pairs.where(keep).select(code_col, "target")
    return codes.join(matches, code_col, "left")


def attach_weights(recoded: DataFrame, weights: DataFrame) -> DataFrame:
    """Left-join ED weights on ``target``; ``_weighted`` tells whether a weights row matched."""
    side = weights.select(
        F.col("dx").alias("target"),
        *[F.col(x) for x in ("xed1", "xed2", "xed3", "xed4")],
        F.lit(True).alias("_weighted"),
    )
    return recoded.join(side, "target", "left")


def attach_special_flags(recoded: DataFrame, flags: DataFrame, wildcards: bool = False) -> DataFrame:
    """Left-join every flag group whose prefix starts ``target``; flags stay NULL without one.

    With ``wildcards`` a prefix's ``_`` and ``%`` act as SQL LIKE wildcards.
    """
    groups = flags.select(F.col("dx").alias("_flag_prefix"), *FLAGS)
    pairs = prefix_matches(recoded, "target", groups, "_flag_prefix", wildcards).drop("_plen", "_flag_prefix")
    return recoded.join(pairs, "target", "left")


def expand_rules(
    catalog: DataFrame, rules: DataFrame, weights: DataFrame, special: DataFrame, wildcards: bool = False
) -> DataFrame:
    """Catalog codes with rule targets, weights and flags, one row per combination, untyped."""
    codes = catalog.select("dx", "label")
    recoded = apply_recode(codes, rules, wildcards=wildcards)
    weighted = attach_weights(recoded, weights)
    return attach_special_flags(weighted, special_flags(special), wildcards)


def build_score_set(
    catalog: DataFrame, rules: DataFrame, weights: DataFrame, special: DataFrame, wildcards: bool = False
) -> DataFrame:
    """The dense score set derived from the rule tables, in the 12-column layout.

    Names are the catalog label without surrounding spaces (tabs kept).  ED
    weights come from the target's weights row (0 if absent or NULL), flags
    from the matching category prefixes (0 without one), and ``unc`` is 0
    exactly when a weights row matched.  A code without a rule gets zeros
    and ``unc = 1`` even if the weights table lists the code itself.
    Prefixes are literal unless ``wildcards`` makes ``_`` and ``%`` SQL LIKE
    wildcards, as in rule tables written for a LIKE match.
    """
    rows = expand_rules(catalog, rules, weights, special, wildcards)
    name = F.trim(F.col("label"))
    zero = score_lit(0)
    out = rows.select(
        F.col("dx"),
        name.alias("dxname"),
        name.alias("dxshort"),
        *[F.coalesce(F.col(src).cast(SCORE), zero).alias(dst) for dst, src in WEIGHT_NUMBERS.items()],
        *[F.coalesce(F.col(c).cast(SCORE), zero).alias(c) for c in FLAGS],
        F.when(F.col("_weighted").isNull(), score_lit(1)).otherwise(zero).alias("unc"),
    )
    return conform_scores(out, reject_null_dx=False)


def rule_table_issues(rules: DataFrame, weights: DataFrame, special: DataFrame) -> DataFrame:
    """Maintenance problems that silently leave codes unclassified or rules unused.

    ``invalid_mode``: a rule whose mode is neither exact nor prefix;
    ``target_without_weights``: a valid rule's target with no weights row;
    ``weights_without_rule``: a weights row no valid rule targets;
    ``unknown_category``: a category prefix with an unexpected category.
    """
    mode_ok = F.col("startswith").isin(EXACT_RULE, PREFIX_RULE)
    valid_targets = rules.where(mode_ok).select(F.col("target").alias("value"))
    weight_keys = weights.select(F.col("dx").alias("value"))
    parts = [
        rules.where(~mode_ok | F.col("startswith").isNull()).select(
            F.lit("invalid_mode").alias("kind"), F.col("original").alias("value")
        ),
        valid_targets.join(weight_keys, "value", "left_anti").select(
            F.lit("target_without_weights").alias("kind"), "value"
        ),
        weight_keys.join(valid_targets, "value", "left_anti").select(
            F.lit("weights_without_rule").alias("kind"), "value"
        ),
        special.where(F.col("category").isNotNull() & ~F.col("category").isin(*KNOWN_CATEGORIES)).select(
            F.lit("unknown_category").alias("kind"), F.col("dx").alias("value")
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
