"""Declared table schemas, and users' own SQL over the study tables."""

from rows import spark_rows
from sensecov.operators.conform import conform_table
from sensecov.plans import queries as Q
from sensecov.plans.sql import study_sql


def test_first_reason_of_each_row(spark):
    rows = [
        ("a", "2024-05-01 10:00:00", "50", "x"),
        ("a", None, "50", "x"),
        ("a", "2024-05-01 10:00:00", "many", "x"),
        ("a" * 41, "2024-05-01 10:00:00", "50", "x"),
        (None, None, "50", "x"),
        ("a", "2024-05-01 10:00:00", None, "x"),
    ]
    frame = spark.createDataFrame(rows, "USER_ID string, timestamp string, battery_left string, other string")
    fitted = conform_table(frame, "BATTERY_LEVEL")
    assert fitted.columns == ["user_id", "timestamp", "battery_left", "reject_reason"]
    assert dict(fitted.dtypes)["battery_left"] == "tinyint"
    reasons = [None, "null:timestamp", "cast:battery_left", "length:user_id", "null:user_id", None]
    assert [r.reject_reason for r in fitted.collect()] == reasons
    lenient = [None, "null:timestamp", "cast:battery_left", None, "null:timestamp", None]
    assert [r.reject_reason for r in conform_table(frame, "BATTERY_LEVEL", strict=False).collect()] == lenient


def test_statement_over_derived_tables(spark, small):
    found = study_sql(spark, small, "SELECT user_id, stream, day, n FROM day_table WHERE stream = 'SCREEN'")
    assert spark_rows(found) == spark_rows(Q.daily_counts(spark, small).where("stream = 'SCREEN'")) != {}
