"""Predicates that classify a pair of score-set rows aligned on the code.

``o_*`` columns are the old revision's row and ``w_*`` the new one's; either
side is all NULL when the code is absent there.  Each predicate is a plain
three-valued boolean: a comparison with NULL is NULL, and counters and
change lists treat NULL as false, so a score that changes to or from NULL
is not itself a change.  ED weights are compared after rounding half away
from zero to 10 decimals; flags are compared as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from edscoring.schema import ED_WEIGHTS, FLAGS

ROUND_PLACES = 10


def o(c: str) -> Column:
    return F.col(f"o_{c}")


def w(c: str) -> Column:
    return F.col(f"w_{c}")


def ed_sum(side: Callable[[str], Column]) -> Column:
    """Unrounded sum of the four ED weights (NULL if any is NULL)."""
    total = side(ED_WEIGHTS[0])
    for c in ED_WEIGHTS[1:]:
        total = total + side(c)
    return total


def strict_gate() -> Column:
    """Both rows fully classified."""
    return (o("unc") == 0) & (w("unc") == 0)


def lenient_gate() -> Column:
    """Neither row fully unclassified (fractional shares pass)."""
    return (o("unc") != 1) & (w("unc") != 1)


GATES = {"strict": strict_gate, "lenient": lenient_gate}


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def deleted(gate: Column) -> Column:
    return w("dx").isNull()


def added(gate: Column) -> Column:
    return o("dx").isNull()


def deleted_unclassified(gate: Column) -> Column:
    return deleted(gate) & (o("unc") == 1)


def deleted_classified(gate: Column) -> Column:
    return deleted(gate) & (o("unc") != 1)


def added_uncategorized(gate: Column) -> Column:
    return added(gate) & (w("unc") == 1)


def added_mapped(gate: Column) -> Column:
    return added(gate) & (w("unc") == 0)


def added_mapped_injury(gate: Column) -> Column:
    return added_mapped(gate) & (w("injury") == 1)


def added_mapped_psych(gate: Column) -> Column:
    return added_mapped(gate) & (w("psych") == 1)


def added_mapped_ermap(gate: Column) -> Column:
    return added_mapped(gate) & (ed_sum(w) > 0)


def fractional_unc(gate: Column) -> Column:
    return w("unc").isNotNull() & ~w("unc").isin(0, 1)


def fractional_unclassified(gate: Column) -> Column:
    return o("unc").isNotNull() & ~o("unc").isin(0, 1)


def cat2uncat(gate: Column) -> Column:
    return (o("unc") == 0) & (w("unc") == 1)


def uncat2cat(gate: Column) -> Column:
    return (o("unc") == 1) & (w("unc") == 0)


def ed_score_change(gate: Column) -> Column:
    diffs = [F.round(w(c), ROUND_PLACES) != F.round(o(c), ROUND_PLACES) for c in ED_WEIGHTS]
    return gate & _any(diffs)


def remove_er_scoring(gate: Column) -> Column:
    return ed_score_change(gate) & (ed_sum(o) != 0) & (ed_sum(w) == 0)


def special_score_change(gate: Column) -> Column:
    return gate & _any([w(c) != o(c) for c in FLAGS])


PREDICATES: dict[str, Callable[[Column], Column]] = {
    f.__name__: f
    for f in (
        deleted,
        deleted_unclassified,
        deleted_classified,
        added,
        added_uncategorized,
        added_mapped,
        added_mapped_injury,
        added_mapped_psych,
        fractional_unc,
        added_mapped_ermap,
        fractional_unclassified,
        cat2uncat,
        uncat2cat,
        ed_score_change,
        remove_er_scoring,
        special_score_change,
    )
}
