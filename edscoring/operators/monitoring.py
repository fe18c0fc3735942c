"""Reports that judge how complete and how unusual a facility's recent figures are.

All of them count visits by facility and day (or delay, or stratum) first,
with partial aggregation, and run their windows over these few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edscoring.functions.columns import SECONDS_PER_DAY, age_band, payer_group, utc_date, utc_month
from edscoring.schema import FLAGS, SCORE_SUM

GAP_DAYS = 7
BASELINE_DAYS = 28
LATEST_DELAY_DAYS = 120
PUBLISHED_AFTER_DAYS = 7


def reporting_gaps(visits: DataFrame, least_days: int = GAP_DAYS) -> DataFrame:
    """Runs of ``least_days`` or more days without a visit, per facility.

    A facility's period starts with its own first visit and ends with the
    last day of any facility, so a feed that went silent has a gap up to then.
    """
    days = visits.select("facility_id", utc_date(F.col("discharge_at")).alias("day")).distinct()
    end = F.date_add(days.agg(F.max("day")).scalar(), 1)
    following = F.coalesce(F.lead("day").over(Window.partitionBy("facility_id").orderBy("day")), end)
    empty = F.datediff("following", "day") - 1
    return days.withColumn("following", following).where(empty >= least_days).select(
        "facility_id", F.date_add("day", 1).alias("gap_start"), F.date_sub("following", 1).alias("gap_end"), empty.alias("days")
    )


def category_surges(scored: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """Daily totals of each special category against the ``days`` days before.

    Days without visits count as 0.  ``excess`` is the distance from the
    baseline's mean in sample standard deviations, NULL if all its totals are
    equal.  A day is left out if its total is 0 or its baseline begins before
    the facility's first visit.
    """
    totals = scored.groupBy("facility_id", utc_date(F.col("discharge_at")).alias("day")).agg(*[F.sum(c).alias(c) for c in FLAGS])
    first = F.min("day").over(Window.partitionBy("facility_id"))
    categories = F.explode(F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).alias("total")) for c in FLAGS]))
    daily = (
        totals.withColumn("first_day", first)
        .select("facility_id", "day", "first_day", categories.alias("of"))
        .select("facility_id", "day", "first_day", "of.*")
        .where("total > 0")
    )
    before = Window.partitionBy("facility_id", "category").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    total = F.coalesce(F.sum("total").over(before), F.lit(0)).cast(SCORE_SUM)
    seen = daily.withColumns({"sum": total, "totals": F.collect_list("total").over(before)})
    mean = (F.col("sum") / days).cast("double")
    missing = days - F.size("totals")
    squares = F.aggregate("totals", F.lit(0.0), lambda s, x: s + F.pow(x.cast("double") - F.col("baseline_mean"), 2))
    deviation = F.sqrt((squares + missing * F.pow("baseline_mean", F.lit(2))) / (days - 1))
    all_equal = (F.size("totals") == 0) | ((missing == 0) & (F.array_min("totals") == F.array_max("totals")))
    return (
        seen.where(F.date_sub("day", days) >= F.col("first_day"))
        .withColumn("baseline_mean", mean)
        .withColumn("baseline_sd", F.when(all_equal, F.lit(0.0)).otherwise(deviation))
        .select(
            "facility_id",
            "category",
            "day",
            "total",
            "baseline_mean",
            "baseline_sd",
            F.when(~all_equal, (F.col("total").cast("double") - F.col("baseline_mean")) / F.col("baseline_sd")).alias("excess"),
        )
    )


def adjusted_ratio(scored: DataFrame, score: str = "noner") -> DataFrame:
    """Each facility's total ``score`` against what its patients' age, payer and sex lead one to expect.

    Every visit is expected to score the mean of all visits, of any facility,
    with the same age band, payer group and sex.
    """
    stratum = [
        age_band(F.col("age")).alias("age_band"),
        payer_group(F.col("payer")).alias("payer_group"),
        F.upper(F.trim("sex")).alias("sex_group"),
    ]
    groups = scored.groupBy("facility_id", *stratum).agg(F.count(F.lit(1)).alias("n"), F.sum(score).alias("total"))
    alike = Window.partitionBy("age_band", "payer_group", "sex_group")
    rate = F.sum("total").over(alike).cast("double") / F.sum("n").over(alike)
    sums = groups.withColumn("rate", rate).groupBy("facility_id").agg(
        F.sum("n").alias("visits"),
        F.sum("total").cast(SCORE_SUM).alias("observed"),
        F.sum(F.col("n") * F.col("rate")).alias("expected"),
    )
    return sums.withColumn("ratio", F.when(F.col("expected") != 0, F.col("observed").cast("double") / F.col("expected")))


def expected_final_visits(visits: DataFrame, day: dt.date | None = None, latest: int = LATEST_DELAY_DAYS) -> DataFrame:
    """How many visits each facility's last ``latest`` days will have once late records are in.

    ``day`` is the day of the report, by default the last one with a visit;
    rows received later are ignored.  Each visit counts when its first record
    arrived.  The share that had arrived after as many days among the
    facility's older visits tells how complete a recent day is.
    """
    if day is None:
        today = visits.agg(F.max(utc_date(F.col("discharge_at")))).scalar()
    else:
        today = F.lit(day)
    received = utc_date(F.col("received_at"))
    first = (
        visits.where(received <= today)
        .groupBy("visit_id")
        .agg(F.min_by(F.struct("facility_id", "discharge_at", "received_at"), "received_at").alias("of"))
        .select("of.facility_id", utc_date(F.col("of.discharge_at")).alias("day"), utc_date(F.col("of.received_at")).alias("came"))
    )
    recent = F.col("day") > F.date_sub(today, latest)
    delay = F.greatest(F.datediff("came", "day"), F.lit(0))
    # An older visit stands at its delay, a recent day at its age; both are then read in this order.
    counts = (
        first.withColumns({"recent": recent, "delay": delay})
        .where((F.col("recent") & (F.col("day") <= today)) | (~F.col("recent") & (F.col("delay") <= latest)))
        .groupBy(
            "facility_id",
            F.when(F.col("recent"), F.col("day")).alias("day"),
            F.when(F.col("recent"), F.datediff(today, F.col("day"))).otherwise(F.col("delay")).alias("age"),
        )
        .agg(F.count(F.lit(1)).alias("arrived"))
    )
    older = F.sum(F.when(F.col("day").isNull(), F.col("arrived")))
    facility = Window.partitionBy("facility_id")
    share = older.over(facility.orderBy("age").rangeBetween(Window.unboundedPreceding, 0)) / older.over(facility)
    complete = F.when(older.over(facility).isNotNull(), F.coalesce(share, F.lit(0.0)))
    return (
        counts.withColumn("completeness", complete)
        .where("day is not null")
        .select(
            "facility_id",
            "day",
            "arrived",
            "completeness",
            F.when(F.col("completeness") > 0, F.col("arrived") / F.col("completeness")).alias("expected"),
        )
    )


def was_published(days: int = PUBLISHED_AFTER_DAYS) -> Column:
    """Whether a row came less than ``days`` days after the end of its month."""
    closed = F.date_add(F.add_months(utc_month(F.col("discharge_at")), 1), days)
    return F.unix_micros("received_at") < F.unix_date(closed).cast("bigint") * (SECONDS_PER_DAY * 1_000_000)


def published_and_current(visits: DataFrame, columns: list[str]) -> DataFrame:
    """The latest version of each visit as first published and as known now, told apart by ``current``."""
    row = F.struct(*columns)
    versions = visits.groupBy("visit_id").agg(
        F.max_by(row, F.when(was_published(), F.col("received_at"))).alias("published"), F.max_by(row, "received_at").alias("now")
    )
    states = F.array(
        *[F.struct(F.lit(c == "now").alias("current"), F.col(c).alias("version")) for c in ("published", "now")]
    )
    return (
        versions.select("visit_id", F.explode(states).alias("state"))
        .where("state.version is not null")
        .select("visit_id", "state.current", "state.version.*")
    )


def restated_totals(states: DataFrame, score: str = "noner") -> DataFrame:
    """How each facility's months moved since they were published, from scored :func:`published_and_current` rows."""
    visit = Window.partitionBy("visit_id")
    before = F.max(F.when(~F.col("current"), F.col(score))).over(visit)
    now, then = F.col("current"), ~F.col("current")

    def total(state: Column) -> Column:
        return F.coalesce(F.sum(F.when(state, F.col(score))), F.lit(0)).cast(SCORE_SUM)

    return (
        states.withColumn("before", before)
        .groupBy("facility_id", utc_month(F.col("discharge_at")).alias("month"))
        .agg(
            F.count_if(then).alias("published_visits"),
            F.count_if(now).alias("current_visits"),
            total(then).alias(f"published_{score}"),
            total(now).alias(f"current_{score}"),
            F.count_if(now & F.col("before").isNull()).alias("late_visits"),
            F.count_if(now & (F.col("before") != F.col(score))).alias("rescored_visits"),
        )
    )
