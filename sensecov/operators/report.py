"""The per-participant data-coverage report and its parts.

Every part is keyed by ``part_code_harm``. Inputs are first reduced per
account or per raw code (spans, runs, counts), then joined to the overview's
small (person, account) and (person, code) link tables, then grouped by
person, so no join ever sees raw log rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensecov.config import DEFAULT, StudyConfig
from sensecov.functions.timeconv import local_wallclock

WINDOWS_TYPE = "map<string,struct<min:array<date>,max:array<date>>>"

REPORT_COLUMNS = (
    "part_code_harm",
    "ema_count",
    "ema_missed",
    "ema_missed_pct",
    "all_windows",
    "oldest_ema_rec",
    "latest_ema_rec",
    "oldest_ps_rec",
    "latest_ps_rec",
    "dates_no_ps",
    "days_no_ps",
    "dates_no_ps_idx",
    "tot_days_ps",
    "start_date",
    "end_date",
)


class Overview:
    """The overview restricted to harmonised people, with its link tables."""

    def __init__(self, windows: DataFrame):
        self.rows = windows.filter(F.col("part_code_harm").isNotNull())
        self.people = self.rows.select("part_code_harm").distinct()
        self.accounts = self.rows.select("part_code_harm", "user_id").distinct()
        self.codes = self.rows.select("part_code_harm", "part_code").distinct()


def ema_compliance(ov: Overview, surveys: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Surveys answered (minus the tutorial), missed and percent missed per person."""
    per_code = surveys.groupBy("participantCode").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("datestamp").alias("n_dated")
    )
    linked = ov.codes.join(per_code, ov.codes.part_code == per_code.participantCode)
    per_person = linked.groupBy("part_code_harm").agg(F.sum("n_dated").alias("n_dated"))
    count = (F.col("n_dated") - F.lit(cfg.tutorial_surveys)).cast("bigint")
    missed = (F.lit(cfg.expected_prompts) - count).cast("bigint")
    return per_person.select(
        "part_code_harm",
        count.alias("ema_count"),
        missed.alias("ema_missed"),
        F.round(missed.cast("double") * 100.0 / F.lit(float(cfg.expected_prompts)), 2).alias("ema_missed_pct"),
    )


def participant_ema_span(ov: Overview, code_spans: DataFrame) -> DataFrame:
    """Earliest and latest survey over a person's codes; null when none."""
    linked = ov.codes.join(code_spans, ov.codes.part_code == code_spans.participantCode)
    spans = linked.groupBy("part_code_harm").agg(
        F.min("first_ts").alias("oldest_ema_rec"), F.max("last_ts").alias("latest_ema_rec")
    )
    return ov.people.join(spans, "part_code_harm", "left")


def participant_sensing_span(ov: Overview, account_spans: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Earliest and latest sensing record over a person's accounts, as local wall-clock times."""
    spans = ov.accounts.join(account_spans, "user_id").groupBy("part_code_harm").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )
    spans = spans.select(
        "part_code_harm",
        local_wallclock(F.col("first_ts"), cfg.tz).alias("oldest_ps_rec"),
        local_wallclock(F.col("last_ts"), cfg.tz).alias("latest_ps_rec"),
    )
    return ov.people.join(spans, "part_code_harm", "left")


def participant_windows(ov: Overview, stream_runs: DataFrame, ema_runs: DataFrame) -> DataFrame:
    """Per person and stream (or 'EMA'), parallel lists of run starts and ends, sorted."""
    sensing = ov.accounts.join(stream_runs, "user_id").select("part_code_harm", "stream", "first_day", "last_day")
    surveys = ov.codes.join(ema_runs, ov.codes.part_code == ema_runs.participantCode).select(
        "part_code_harm", F.lit("EMA").alias("stream"), "first_day", "last_day"
    )
    runs = sensing.unionByName(surveys)
    per_stream = runs.groupBy("part_code_harm", "stream").agg(
        F.sort_array(F.collect_list(F.struct("first_day", "last_day"))).alias("runs")
    )
    entry = F.struct(
        F.col("stream"),
        F.struct(
            F.transform("runs", lambda r: r["first_day"]).alias("min"),
            F.transform("runs", lambda r: r["last_day"]).alias("max"),
        ),
    )
    per_person = per_stream.groupBy("part_code_harm").agg(F.map_from_entries(F.collect_list(entry)).alias("all_windows"))
    empty = F.create_map().cast(WINDOWS_TYPE)
    return ov.people.join(per_person, "part_code_harm", "left").select(
        "part_code_harm", F.coalesce(F.col("all_windows"), empty).alias("all_windows")
    )


def participant_missing_days(ov: Overview, missing: DataFrame) -> DataFrame:
    """Missing study days of all a person's accounts, concatenated and sorted.

    Null lists and count when no account of the person has started; empty lists
    and 0 when started and fully covered.
    """
    started = ov.rows.filter(F.col("start_date").isNotNull()).select("part_code_harm").distinct()
    linked = ov.accounts.join(missing, "user_id")
    per_person = linked.groupBy("part_code_harm").agg(
        F.sort_array(F.collect_list(F.struct("missing_date", "day_position"))).alias("m")
    )
    with_started = started.join(per_person, "part_code_harm", "left").select(
        "part_code_harm", F.coalesce(F.col("m"), F.array().cast("array<struct<missing_date:date,day_position:int>>")).alias("m")
    )
    out = with_started.select(
        "part_code_harm",
        F.transform("m", lambda r: r["missing_date"]).alias("dates_no_ps"),
        F.size("m").cast("bigint").alias("days_no_ps"),
        F.transform("m", lambda r: r["day_position"]).alias("dates_no_ps_idx"),
    )
    return ov.people.join(out, "part_code_harm", "left")


def participant_sensed_days(ov: Overview, day_counts: DataFrame) -> DataFrame:
    """Sum of per-account sensed-day counts; a day sensed on two accounts counts twice."""
    per_person = ov.accounts.join(day_counts, "user_id").groupBy("part_code_harm").agg(
        F.sum("recorded_days").cast("bigint").alias("tot_days_ps")
    )
    return ov.people.join(per_person, "part_code_harm", "left")


def participant_study_period(ov: Overview) -> DataFrame:
    """Earliest account start and latest account end per person."""
    return ov.rows.groupBy("part_code_harm").agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"))


def participant_report(
    compliance: DataFrame,
    windows: DataFrame,
    ema_span: DataFrame,
    ps_span: DataFrame,
    missing: DataFrame,
    sensed: DataFrame,
    period: DataFrame,
) -> DataFrame:
    """People with matched survey rows, with every report part joined on ``part_code_harm``."""
    out = compliance
    for part in (windows, ema_span, ps_span, missing, sensed, period):
        out = out.join(part, "part_code_harm", "left")
    return out.select(*REPORT_COLUMNS)
