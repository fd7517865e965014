"""All derived tables of one study folder, built lazily and shared.

``Study`` wires the operators together: the log envelope, the day table
(computed once and reused), the survey rows, the overview and the report.
Query functions below build a ``Study`` and return one of its tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sensecov.config import CORE_STREAMS, DEFAULT, StudyConfig
from sensecov.operators import coverage, gaps, participants, report
from sensecov.operators.tables import normaliser_output, sensor_table
from sensecov.plans.reuse import reuse
from sensecov.session import prepare
from sensecov.sources.exports import load_ema, survey_rows
from sensecov.sources.raw import StudyInputs, phone_envelope


class Study:
    """Derived tables of one study.

    By default everything derives from the raw tables of ``folder``. A caller
    holding stored tables can pass ``days`` (a day table), ``ema`` (stacked
    surveys) and ``participant`` instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        cfg: StudyConfig = DEFAULT,
        days: DataFrame | None = None,
        ema: DataFrame | None = None,
        participant: DataFrame | None = None,
    ):
        self.spark = prepare(spark)
        self.cfg = cfg
        self.inputs = StudyInputs(spark, folder) if folder is not None else None
        if days is not None:
            self.days = days
        if ema is not None:
            self.ema = ema
        self._participant = participant

    @property
    def participant(self) -> DataFrame:
        return self._participant if self._participant is not None else self.inputs.participant

    @cached_property
    def ios_env(self) -> DataFrame:
        return phone_envelope(self.inputs.ios_log, None)

    @cached_property
    def android_env(self) -> DataFrame:
        return phone_envelope(None, self.inputs.android_log)

    @cached_property
    def env(self) -> DataFrame:
        return self.ios_env.unionByName(self.android_env)

    @cached_property
    def days(self) -> DataFrame:
        return reuse(coverage.day_table(self.env, self.cfg))

    @cached_property
    def ema(self) -> DataFrame:
        return load_ema([self.inputs.ema_wave1, self.inputs.ema_wave2])

    @cached_property
    def surveys(self) -> DataFrame:
        return survey_rows(self.ema)

    @cached_property
    def harmonized(self) -> DataFrame:
        return participants.harmonize_participants(self.participant, self.cfg)

    @cached_property
    def windows(self) -> DataFrame:
        return participants.study_windows(self.harmonized, self.surveys, self.cfg)

    @cached_property
    def overview(self) -> report.Overview:
        return report.Overview(self.windows)

    @cached_property
    def sensed(self) -> DataFrame:
        return coverage.sensed_days(self.days, self.cfg)

    @cached_property
    def calendar(self) -> DataFrame:
        return coverage.study_calendar(self.windows)

    @cached_property
    def missing(self) -> DataFrame:
        return coverage.missing_days(self.calendar, self.sensed)

    @cached_property
    def sensed_counts(self) -> DataFrame:
        return coverage.sensed_day_counts(self.sensed)

    @cached_property
    def compliance(self) -> DataFrame:
        return report.ema_compliance(self.overview, self.surveys, self.cfg)

    @cached_property
    def ema_span(self) -> DataFrame:
        return report.participant_ema_span(self.overview, participants.ema_timespan(self.surveys))

    @cached_property
    def ps_span(self) -> DataFrame:
        return report.participant_sensing_span(self.overview, coverage.sensing_timespan(self.days), self.cfg)

    @cached_property
    def person_windows(self) -> DataFrame:
        return report.participant_windows(
            self.overview, coverage.stream_windows(self.days), participants.ema_windows(self.surveys)
        )

    @cached_property
    def person_missing(self) -> DataFrame:
        return report.participant_missing_days(self.overview, self.missing)

    @cached_property
    def person_sensed(self) -> DataFrame:
        return report.participant_sensed_days(self.overview, self.sensed_counts)

    @cached_property
    def period(self) -> DataFrame:
        return report.participant_study_period(self.overview)

    @cached_property
    def hourly(self) -> DataFrame:
        return gaps.hourly_coverage(self.calendar, self.core_records(self.cfg.core_streams), self.cfg)

    @cached_property
    def ping_gaps(self) -> DataFrame:
        pings, fixes = (normaliser_output(self.android_env, n) for n in ("android_location_ping", "android_location"))
        return gaps.location_ping_gaps(pings, fixes, self.cfg)

    @cached_property
    def report(self) -> DataFrame:
        return report.participant_report(
            self.compliance,
            self.person_windows,
            self.ema_span,
            self.ps_span,
            self.person_missing,
            self.person_sensed,
            self.period,
        )

    def table(self, name: str) -> DataFrame:
        return sensor_table(self.env, name)

    def core_records(self, streams: tuple[str, ...] = CORE_STREAMS) -> DataFrame:
        return coverage.stream_records(self.env, streams)


def report_of(study: Study) -> DataFrame:
    """The report, reused by the cohort summaries that read it several times."""
    return reuse(study.report)
