"""Running a user's SQL over the study tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensecov.config import ALL_TABLES
from sensecov.operators import coverage
from sensecov.plans.study import Study
from sensecov.sources.raw import RAW_TABLES

DEFAULT_STATEMENT = """
SELECT l.user_id, count(*) AS fixes, min(l.timestamp) AS first_fix, max(l.timestamp) AS last_fix
FROM LOCATION l
GROUP BY l.user_id
"""


def register_views(study: Study) -> list[str]:
    """Temporary views over raw inputs, sensor tables, the overview and the report.

    Views are lazy plans: a statement only computes the tables it reads.
    """
    names = []
    for name in RAW_TABLES:
        getattr(study.inputs, name).createOrReplaceTempView(name)
        names.append(name)
    for table in ALL_TABLES:
        study.table(table).createOrReplaceTempView(table)
        names.append(table)
    study.days.createOrReplaceTempView("day_table")
    study.windows.createOrReplaceTempView("overview")
    study.report.createOrReplaceTempView("participant_report")
    return names + ["day_table", "overview", "participant_report"]


def study_sql(spark: SparkSession, folder: str, statement: str = DEFAULT_STATEMENT) -> DataFrame:
    """Run ``statement`` over the study's tables and return its rows."""
    study = Study(spark, folder)
    study.days = coverage.day_table(study.env, study.cfg)
    register_views(study)
    return spark.sql(statement)
