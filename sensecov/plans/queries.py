"""Query functions over a study folder.

Each function takes ``(spark, folder)`` (a folder of raw Parquet tables, see
:mod:`sensecov.sources.raw`) and returns a DataFrame; optional keyword
arguments carry the study configuration or job parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensecov.config import DEFAULT, StudyConfig
from sensecov.functions import payloads as P
from sensecov.functions.timeconv import local_wallclock, seconds_to_instant
from sensecov.operators import behaviour, cohort, contacts, coverage, gaps, participants, variables
from sensecov.operators.branches import IOS_JSON_IDS, parse_envelope
from sensecov.operators import tables as T
from sensecov.operators.tables import normaliser_output
from sensecov.plans.reuse import reuse
from sensecov.plans.study import Study, report_of
from sensecov.sources.raw import phone_envelope


# --- the log envelope and payload helpers ---------------------------------


def read_phone_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Both OS log layouts as one envelope table."""
    s = Study(spark, folder)
    return phone_envelope(s.inputs.ios_log, s.inputs.android_log)


def decode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payload bytes of both logs as UTF-8 text, with a validity flag."""
    env = read_phone_envelope(spark, folder)
    return env.select(
        "source_file",
        F.col("row_idx").alias("rowid"),
        "os",
        P.utf8_text(F.col("data")).alias("text"),
        P.utf8_valid(F.col("data")).alias("valid"),
    )


def localize_events(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Envelope epochs as instants, local wall-clock times and local days."""
    env = read_phone_envelope(spark, folder)
    ts = seconds_to_instant(F.col("epoch_s"))
    local = local_wallclock(ts, cfg.tz)
    return env.select(
        "source_file",
        F.col("row_idx").alias("rowid"),
        "os",
        ts.alias("ts"),
        local.alias("local_ts"),
        F.to_date(local).alias("local_day"),
    )


def repair_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """iOS JSON payloads repaired row by row, with the outcome of each row."""
    env = phone_envelope(Study(spark, folder).inputs.ios_log, None)
    rows = env.filter(F.col("event_id").isin(list(IOS_JSON_IDS)))
    outcome = P.repair_outcome(P.utf8_text(F.col("data")))
    return rows.select(
        "source_file", F.col("row_idx").alias("rowid"), "event_id", outcome["status"].alias("status"), outcome["payload"].alias("payload")
    )


def expand_payloads(
    spark: SparkSession, folder: str, os: str = "ios", event_id: int = 18, payload_time: bool = True
) -> DataFrame:
    """JSON object payloads of one OS and event id as key-value maps.

    iOS payloads are repaired first; with ``payload_time`` the row is timed by
    the payload's own ``timestamp`` key instead of the envelope epoch.
    """
    s = Study(spark, folder)
    env = s.ios_env if os == "ios" else s.android_env
    rows = env.filter(F.col("event_id") == event_id).withColumn("text", P.utf8_text(F.col("data")))
    text = P.repair_outcome(F.col("text"))["payload"] if os == "ios" else F.col("text")
    obj = P.unmarked(P.json_object(P.marked(text)))
    rows = rows.withColumn("fields", obj).filter(F.col("fields").isNotNull())
    epoch = P.num(F.col("fields")["timestamp"]) if payload_time else F.col("epoch_s")
    return rows.select(
        "source_file",
        F.col("row_idx").alias("rowid"),
        "user_id",
        seconds_to_instant(epoch).alias("timestamp"),
        "fields",
    )


def explode_list_payloads(spark: SparkSession, folder: str, event_id: int = 9) -> DataFrame:
    """Android payloads holding a list under their first key, one row per element."""
    env = Study(spark, folder).android_env.filter(F.col("event_id") == event_id)
    obj = P.json_object(P.marked(P.utf8_text(F.col("data"))))
    elements = P.first_value_list(obj)
    maps = F.transform(elements, P.element_object)
    rows = F.when(F.size(elements) == 0, F.array(F.struct(F.lit(None).cast("int").alias("item"), F.lit(None).cast(P.MAP_SS).alias("element")))).otherwise(
        F.transform(maps, lambda m, i: F.struct(i.alias("item"), m.alias("element")))
    )
    return env.select(
        "source_file",
        F.col("row_idx").alias("rowid"),
        "user_id",
        seconds_to_instant(F.col("epoch_s")).alias("timestamp"),
        F.explode(rows).alias("r"),
    ).select("source_file", "rowid", "user_id", F.col("r.item").alias("item"), "timestamp", F.col("r.element").alias("element"))


def explode_literal_payloads(spark: SparkSession, folder: str, event_id: int = 210) -> DataFrame:
    """Android literal-list payloads (single quotes, None), one row per element."""
    env = Study(spark, folder).android_env.filter(F.col("event_id") == event_id)
    items = P.literal_list(P.utf8_text(F.col("data")), number_text=True)
    return env.select(
        "source_file",
        F.col("row_idx").alias("rowid"),
        "user_id",
        seconds_to_instant(F.col("epoch_s")).alias("timestamp"),
        F.posexplode(items).alias("item", "element"),
    ).select("source_file", "rowid", "user_id", F.col("item").cast("int"), "timestamp", "element")


# --- normalisers ------------------------------------------------------------


def _normaliser(name: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        s = Study(spark, folder)
        env = s.ios_env if name.startswith("ios_") else s.android_env
        return normaliser_output(env, name)

    run.__name__ = name
    run.__doc__ = f"Rows of the {name} normaliser over the whole log."
    return run


ios_location = _normaliser("ios_location")
ios_wifi_connected = _normaliser("ios_wifi_connected")
ios_wifi_state = _normaliser("ios_wifi_state")
ios_bluetooth = _normaliser("ios_bluetooth")
ios_pedometer = _normaliser("ios_pedometer")
ios_health_steps = _normaliser("ios_health_steps")
ios_device_info = _normaliser("ios_device_info")
ios_calls = _normaliser("ios_calls")
ios_heartbeat = _normaliser("ios_heartbeat")
ios_activity = _normaliser("ios_activity")
ios_brightness = _normaliser("ios_brightness")
ios_screen = _normaliser("ios_screen")
ios_battery_state = _normaliser("ios_battery_state")
ios_battery_level = _normaliser("ios_battery_level")
android_battery_level = _normaliser("android_battery_level")
android_battery_state = _normaliser("android_battery_state")
android_location = _normaliser("android_location")
android_location_extras = _normaliser("android_location_extras")
android_location_ping = _normaliser("android_location_ping")
android_wifi_connected = _normaliser("android_wifi_connected")
android_wifi_scan = _normaliser("android_wifi_scan")
android_bluetooth = _normaliser("android_bluetooth")
android_steps = _normaliser("android_steps")
android_calls = _normaliser("android_calls")
android_screen = _normaliser("android_screen")
android_sms = _normaliser("android_sms")
android_app_usage = _normaliser("android_app_usage")
android_notifications = _normaliser("android_notifications")
android_device_info = _normaliser("android_device_info")


def device_info(spark: SparkSession, folder: str) -> DataFrame:
    """DEVICE_INFO of both systems, each row keeping its source file."""
    from sensecov.operators.branches import branch_frame

    s = Study(spark, folder)
    samples = branch_frame(parse_envelope(s.ios_env), T.BY_NAME["ios_device_samples"])
    return T.ios_device_info(samples, s.ios_env).unionByName(T.android_device_info(s.android_env))


# --- participants and surveys -------------------------------------------------


def harmonize_participants(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).harmonized


def study_windows(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).windows


def study_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).calendar


def ema_timespan(spark: SparkSession, folder: str) -> DataFrame:
    return participants.ema_timespan(Study(spark, folder).surveys)


def ema_windows(spark: SparkSession, folder: str) -> DataFrame:
    return participants.ema_windows(Study(spark, folder).surveys)


# --- stream coverage ------------------------------------------------------------


def stream_day_table(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.day_table(Study(spark, folder).env)


def stream_timespan(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.stream_timespan(coverage.day_table(Study(spark, folder).env))


def sensing_timespan(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.sensing_timespan(coverage.day_table(Study(spark, folder).env))


def stream_windows(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.stream_windows(coverage.day_table(Study(spark, folder).env))


def daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.daily_counts(coverage.day_table(Study(spark, folder).env))


def daily_count_grid(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.daily_count_grid(coverage.daily_counts(coverage.day_table(Study(spark, folder).env)))


def sensed_days(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    return coverage.sensed_days(coverage.day_table(s.env, streams=s.cfg.core_streams), s.cfg)


def sensed_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.sensed_day_counts(sensed_days(spark, folder))


def missing_days(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    return coverage.missing_days(s.calendar, sensed_days(spark, folder))


# --- participant report -----------------------------------------------------------


def ema_compliance(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).compliance


def participant_ema_span(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).ema_span


def participant_sensing_span(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).ps_span


def participant_windows(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).person_windows


def participant_missing_days(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).person_missing


def participant_sensed_days(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).person_sensed


def participant_study_period(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).period


def participant_report(spark: SparkSession, folder: str) -> DataFrame:
    """The per-participant coverage report."""
    return Study(spark, folder).report


# --- gaps within days -----------------------------------------------------------------


def hourly_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).hourly


def location_ping_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).ping_gaps


def participant_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daytime hours without sensing and location attempts without a fix, per participant."""
    s = Study(spark, folder)
    return gaps.participant_gap_report(s.compliance, s.overview, s.hourly, s.ping_gaps)


def survey_sensing_context(spark: SparkSession, folder: str) -> DataFrame:
    """Core sensing in the hour before each answered survey."""
    s = Study(spark, folder)
    return gaps.survey_sensing_context(s.overview, s.ema, s.core_records(s.cfg.core_streams), s.cfg)


def survey_variable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Coaching variables as they stood at each answered survey."""
    s = Study(spark, folder)
    return variables.survey_variable_values(s.overview, s.ema, s.inputs.participant_variable, s.cfg)


def distinct_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Different Wi-Fi networks and Bluetooth devices near each account, per day and week."""
    s = Study(spark, folder)
    return contacts.distinct_contacts(reuse(contacts.daily_sketches(s.table("WIFI_SCANNED"), s.table("BLUETOOTH"), s.cfg)))


def behaviour_day_table(spark: SparkSession, folder: str) -> DataFrame:
    """Movement, nearby devices and networks, and survey answers per participant and study day."""
    s = Study(spark, folder)
    sensors = [s.table(name) for name in ("LOCATION", "BLUETOOTH", "WIFI_CONNECTED")]
    return behaviour.behaviour_day_table(s.overview, s.calendar, s.ema, *sensors, s.cfg)


def repair_participant_codes(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    return participants.repair_participant_codes(s.participant, s.ema)


# --- cohort summaries ---------------------------------------------------------------


def sensed_days_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.sensed_days_histogram(report_of(Study(spark, folder)))


def missed_ema_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.missed_ema_histogram(Study(spark, folder).report)


def report_box_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.report_box_summary(report_of(Study(spark, folder)))


def covered_day_indices(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.covered_day_indices(Study(spark, folder).report)


def dropout_curve(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.dropout_curve(cohort.covered_day_indices(Study(spark, folder).report))


def dropout_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of people still sensed after each study day, with those still in the study as censored."""
    s = Study(spark, folder)
    sensed = coverage.sensed_days(coverage.day_table(s.env, s.cfg, s.cfg.core_streams), s.cfg)
    return cohort.dropout_survival(s.period, s.overview.accounts, sensed, s.cfg)


def event_timeline(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    records = s.core_records(("ACTIVITY", "LOCATION", "BLUETOOTH"))
    return cohort.event_timeline(records, cohort.latest_nicknames(s.inputs.participant))


def discharge_dates(spark: SparkSession, folder: str) -> DataFrame:
    return participants.discharge_dates(Study(spark, folder).inputs.participant_variable)
