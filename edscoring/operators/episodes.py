"""Linking visits in time: a patient's returns, and the ambulance run that brought a patient in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edscoring.functions.columns import MICROS_PER_HOUR
from edscoring.schema import SCORES

RETURN_HOURS = 72
HANDOVER_HOURS = 24


def in_episodes(visits: DataFrame, hours: int = RETURN_HOURS) -> DataFrame:
    """Add ``episode``, the discharge that began the episode of each visit, and lay the visits out by episode.

    ``unknown`` is the visit's id if its patient is unknown, so that it stands
    alone; ``new_facility`` marks one visit to each facility of the episode.
    Visits without a discharge time are in no episode.
    """
    in_time = Window.partitionBy("patient_id", "unknown").orderBy("discharge_at")
    until_now = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_facility = Window.partitionBy("patient_id", "unknown", "episode").orderBy("facility_id")
    discharge, facility = F.unix_micros("discharge_at"), F.col("facility_id")
    begun = F.when(F.col("_since_last") <= hours * MICROS_PER_HOUR, None).otherwise(F.col("discharge_at"))
    return (
        visits.where(F.col("discharge_at").isNotNull())
        .withColumn("unknown", F.when(F.col("patient_id").isNull(), F.col("visit_id")))
        .withColumn("_since_last", discharge - F.lag(discharge).over(in_time))
        .withColumn("episode", F.max(begun).over(until_now))
        .withColumn("new_facility", facility.isNotNull() & ~facility.eqNullSafe(F.lag(facility).over(by_facility)))
        .drop("_since_last")
    )


def care_episodes(scored: DataFrame, hours: int = RETURN_HOURS) -> DataFrame:
    """Chains of visits in which a patient returned at most ``hours`` after the visit before.

    ``scored`` holds one row per visit.  A visit of an unknown patient is its
    own episode.  If :func:`in_episodes` ran before the visits got their
    scores, they were moved and sorted while their rows were short.  The sums
    follow that order and hold just one open episode.
    """
    if "episode" not in scored.columns:
        scored = in_episodes(scored, hours)
    # The smallest pair can't be kept in a hash table, so Spark sums along the sorted visits.
    first = F.min(F.struct("discharge_at", "visit_id"))
    episodes = scored.groupBy("patient_id", "unknown", "episode").agg(
        first["visit_id"].alias("first_visit_id"),
        F.min("discharge_at").alias("start_at"),
        F.max("discharge_at").alias("end_at"),
        F.count(F.lit(1)).alias("visits"),
        F.count_if("new_facility").alias("facilities"),
        *[F.sum(c).alias(f"sum_{c}") for c in SCORES],
    )
    return episodes.drop("unknown", "episode")


def ambulance_arrivals(visits: DataFrame, runs: DataFrame, hours: int = HANDOVER_HOURS) -> DataFrame:
    """For each visit with ambulance runs, their number and the earliest handover.

    A run belongs to the patient's first visit at its hospital discharged at
    or up to ``hours`` after the handover (the smallest id of several at once).
    Both sides are cut into stretches of that length and a run looks into its
    own and the next, so that a frequent patient spreads over many tasks.
    """
    width = hours * MICROS_PER_HOUR
    handover, discharge = F.unix_micros("handover_at"), F.unix_micros("discharge_at")
    stretch = F.floor(handover / width)
    looking = runs.select(
        "run_id", "patient_id", "facility_id", "handover_at", F.explode(F.array(stretch, stretch + 1)).alias("stretch")
    )
    ended = visits.select("visit_id", "patient_id", "facility_id", "discharge_at", F.floor(discharge / width).alias("stretch"))
    belongs = (
        looking.join(ended, ["patient_id", "facility_id", "stretch"])
        .where((discharge >= handover) & (discharge <= handover + width))
        .groupBy("run_id", "handover_at")
        .agg(F.min(F.struct("discharge_at", "visit_id"))["visit_id"].alias("visit_id"))
    )
    return belongs.groupBy("visit_id").agg(F.count(F.lit(1)).alias("runs"), F.min("handover_at").alias("handover_at"))
