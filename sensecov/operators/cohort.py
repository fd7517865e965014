"""Cohort summaries: the tables behind the study's coverage charts.

They read the participant report (one row per person) or the sensor records,
and return tables; drawing is left to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensecov.config import DEFAULT, StudyConfig
from sensecov.operators.participants import strip_object_id


def _bins(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(1, n + 1).select(F.col("id").cast("int").alias("bin"))


def sensed_days_histogram(report: DataFrame, n_bins: int = 5) -> DataFrame:
    """Total sensed days (null as 0) in equal-width bins between the observed minimum and maximum.

    When all values are equal the range is widened by 0.5 on each side. The
    last bin includes the maximum. No rows for an empty report.
    """
    spark = report.sparkSession
    values = report.select(F.coalesce(F.col("tot_days_ps"), F.lit(0)).cast("double").alias("v"))
    lo_raw = values.select(F.min("v")).scalar()
    hi_raw = values.select(F.max("v")).scalar()
    lo0 = F.when(lo_raw == hi_raw, lo_raw - 0.5).otherwise(lo_raw)
    hi0 = F.when(lo_raw == hi_raw, hi_raw + 0.5).otherwise(hi_raw)
    width = (hi0 - lo0) / F.lit(float(n_bins))
    binned = values.select(
        F.least(F.floor((F.col("v") - lo0) / width) + 1, F.lit(n_bins)).cast("int").alias("bin")
    ).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    lo = lo0 + (F.col("bin") - 1) * width
    hi = lo0 + F.col("bin") * width
    out = _bins(spark, n_bins).join(binned, "bin", "left").filter(lo_raw.isNotNull())
    return out.select(
        "bin",
        lo.alias("lo"),
        hi.alias("hi"),
        F.concat_ws("-", lo.cast("int").cast("string"), hi.cast("int").cast("string")).alias("label"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def missed_ema_histogram(report: DataFrame, n_bins: int = 10, lo0: float = 0.0, hi0: float = 100.0) -> DataFrame:
    """Missed-survey percentages in ``n_bins`` equal bins over a fixed range; outside values are dropped."""
    spark = report.sparkSession
    width = (hi0 - lo0) / n_bins
    v = F.col("ema_missed_pct")
    values = report.filter(v.isNotNull() & (v >= lo0) & (v <= hi0))
    binned = values.select(F.least(F.floor((v - F.lit(lo0)) / F.lit(width)) + 1, F.lit(n_bins)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    return _bins(spark, n_bins).join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo0) + (F.col("bin") - 1) * F.lit(width)).cast("double").alias("lo"),
        (F.lit(lo0) + F.col("bin") * F.lit(width)).cast("double").alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def box_summary(values: DataFrame) -> DataFrame:
    """Box-plot statistics per ``measure`` over columns ``(measure, v)``.

    Quartiles interpolate linearly; whiskers are the furthest values within
    1.5 IQR of the box but never inside it; outliers are listed ascending.
    """
    stats = values.groupBy("measure").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q")
    )
    stats = stats.select("measure", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    fenced = values.join(stats, "measure").withColumn("iqr", F.col("q3") - F.col("q1"))
    low_fence = F.col("q1") - 1.5 * F.col("iqr")
    high_fence = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col("v")
    return fenced.groupBy("measure", "n", "q1", "median", "q3").agg(
        F.least(F.min(F.when(v >= low_fence, v)), F.first("q1")).alias("lower_whisker"),
        F.greatest(F.max(F.when(v <= high_fence, v)), F.first("q3")).alias("upper_whisker"),
        F.sort_array(F.collect_list(F.when((v < low_fence) | (v > high_fence), v))).alias("outliers"),
    )


def report_box_summary(report: DataFrame) -> DataFrame:
    """Box statistics of total sensed days (null as 0) and of missed-survey percent (non-null)."""
    days = report.select(F.lit("tot_days_ps").alias("measure"), F.coalesce("tot_days_ps", F.lit(0)).cast("double").alias("v"))
    pct = report.filter(F.col("ema_missed_pct").isNotNull()).select(
        F.lit("ema_missed_pct").alias("measure"), F.col("ema_missed_pct").cast("double").alias("v")
    )
    return box_summary(days.unionByName(pct))


def covered_day_indices(report: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Study-day indices with some core sensing, for people whose missing-day list is known."""
    known = report.filter(F.col("dates_no_ps_idx").isNotNull())
    all_days = F.sequence(F.lit(1), F.lit(cfg.study_days))
    return known.select(
        "part_code_harm", F.array_except(all_days, F.array_compact(F.col("dates_no_ps_idx"))).alias("dates_ps_idx")
    )


def dropout_curve(covered: DataFrame, cfg: StudyConfig = DEFAULT, wide_form: bool = False) -> DataFrame:
    """Per study day: people with core data, without, and in total (each person once per day).

    Long form ``(day_index, category, n)`` by default; ``wide_form`` gives one row
    per day with ``with_data``, ``without_data`` and ``total``.
    """
    spark = covered.sparkSession
    per_day = covered.select(
        F.explode(F.sequence(F.lit(1), F.lit(cfg.study_days))).alias("day_index"), "dates_ps_idx"
    ).select("day_index", F.array_contains("dates_ps_idx", F.col("day_index")).alias("has"))
    counts = per_day.groupBy("day_index").agg(
        F.count_if("has").alias("with_data"), F.count_if(~F.col("has")).alias("without_data"), F.count(F.lit(1)).alias("total")
    )
    days = spark.range(1, cfg.study_days + 1).select(F.col("id").cast("int").alias("day_index"))
    per_day_counts = days.join(counts, "day_index", "left").select(
        "day_index", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("with_data", "without_data", "total")]
    )
    if wide_form:
        return per_day_counts
    return per_day_counts.unpivot("day_index", ["with_data", "without_data", "total"], "category", "n")


def latest_nicknames(participant: DataFrame) -> DataFrame:
    """Registered accounts with the nickname of their latest row (ties: greatest nickname)."""
    rows = participant.select(strip_object_id(F.col("_id")).alias("user_id"), "nickname", "createdAt")
    named = rows.filter(F.col("nickname").isNotNull()).groupBy("user_id").agg(
        F.max_by("nickname", F.struct("createdAt", "nickname")).alias("nickname")
    )
    return rows.select("user_id").distinct().join(named, "user_id", "left")


def event_timeline(records: DataFrame, accounts: DataFrame) -> DataFrame:
    """Record times of registered accounts, labelled with their latest nickname."""
    each = records.withColumn("_one", F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int"))))
    return each.join(accounts, "user_id").select("user_id", "nickname", "stream", F.col("ts").alias("timestamp"))


def dropout_survival(period: DataFrame, accounts: DataFrame, sensed: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Share of people who still send core sensing data after each study day (Kaplan-Meier estimate).

    A person's time ends on the last study day with data, 0 if there is none.
    That is a dropout, unless the study was then over for them or the data end
    before it was: such people count as at risk up to then, not as dropouts.
    """
    last_day = cfg.study_days
    started = period.filter(F.col("start_date").isNotNull())
    index = F.date_diff("day", "start_date") + 1
    seen = (
        started.join(accounts, "part_code_harm")
        .join(sensed, "user_id")
        .groupBy("part_code_harm")
        .agg(F.max(F.when(index.between(1, last_day), index)).alias("last"), F.max("day").alias("newest"))
    )
    people = started.join(seen, "part_code_harm", "left").withColumn("last", F.coalesce("last", F.lit(0)))
    # At most one row for each pair of a start date and a last day is left when all are looked at together.
    kinds = people.groupBy("last", "start_date").agg(F.count(F.lit(1)).alias("n"), F.max("newest").alias("newest"))
    newest = F.max("newest").over(Window.partitionBy())
    still_in = (F.col("last") == last_day) | F.coalesce(F.date_add("start_date", last_day - 1) > newest, F.lit(True))
    ends = kinds.withColumn("censored", still_in).groupBy(F.col("last").alias("day_index")).agg(
        F.sum(F.when(~F.col("censored"), F.col("n"))).alias("dropped"), F.sum(F.when(F.col("censored"), F.col("n"))).alias("censored")
    )
    days = period.sparkSession.range(last_day + 1).select(F.col("id").cast("int").alias("day_index"))
    curve = days.join(ends, "day_index", "left").fillna(0, ["dropped", "censored"])
    later = Window.partitionBy().orderBy(F.desc("day_index"))
    at_risk = F.sum(F.col("dropped") + F.col("censored")).over(later)
    curve = curve.withColumn("at_risk", at_risk)
    kept = F.when(F.col("at_risk") > 0, 1 - F.col("dropped") / F.col("at_risk")).otherwise(1.0)
    survival = F.product(kept).over(Window.partitionBy().orderBy("day_index"))
    return curve.select("day_index", "at_risk", "dropped", "censored", survival.alias("survival"))
