"""Survey and coaching exports read from CSV."""

import tempfile

from pyspark.sql import functions as F

from rows import diff, spark_rows
from sensecov.sources import exports as X


def to_csv(df, path):
    df.coalesce(1).write.mode("overwrite").option("header", "true").option("escape", '"').option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)


def test_ema_csv_round_trip(spark, odd):
    out = tempfile.mkdtemp(prefix="sensecov-csv-")
    w1 = spark.read.parquet(f"{odd}/ema_wave1.parquet")
    w2 = spark.read.parquet(f"{odd}/ema_wave2.parquet")
    to_csv(w1, f"{out}/w1")
    to_csv(w2, f"{out}/w2")
    got = X.read_ema_csvs(spark, [f"{out}/w1", f"{out}/w2"])
    want = X.load_ema([w1, w2])
    cols = ["wave", "participantCode", "datestamp"]
    text = lambda df: df.select(*[F.col(c).cast("string") for c in cols])
    a, b = spark_rows(text(got)), spark_rows(text(want))
    assert a == b, diff(a, b)


def test_multiline_fields_and_null_tokens(spark):
    out = tempfile.mkdtemp(prefix="sensecov-csv-")
    # Made-up chat export rows: one message spans two lines and quotes, one uses NA for a missing value.
    with open(f"{out}/DialogMessage.csv", "w") as fh:
        fh.write('_id,text,readAt\nm1,"hello\nthere, ""you""",NA\nm2,plain,2024-03-01\n')
    bundle = X.read_export_bundle(spark, out, ["DialogMessage"])
    rows = {r._id: (r.text, r.readAt) for r in bundle["DialogMessage"].collect()}
    assert rows == {"m1": ('hello\nthere, "you"', None), "m2": ("plain", "2024-03-01")}


def test_history_is_cut_to_its_tail(spark):
    df = spark.createDataFrame([("v1", "x" * 5 + "é" * 12_000), ("v2", "short"), ("v3", None)], "_id string, formerVariableValues string")
    got = {r._id: r.formerVariableValues for r in X.truncate_history(df).collect()}
    assert got["v1"] == "é" * 10_000 and got["v2"] == "short" and got["v3"] is None
