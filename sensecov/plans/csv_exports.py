"""Load survey and coaching exports that arrive as CSV files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensecov.config import DEFAULT, StudyConfig
from sensecov.operators import participants
from sensecov.plans.ingest import new_store, write_export
from sensecov.sources.exports import load_ema, read_export_csv, truncate_history

EXPORT_FILES = ("ema_wave1", "ema_wave2", "participant", "participant_variable", "dialog_message")
# Columns that are not text.
COLUMN_TYPES = {
    "id": "bigint",
    **dict.fromkeys(("lastpage", "mood", "stress", "craving", "sleep_quality"), "int"),
    **dict.fromkeys(("createdAt", "updatedAt", "sentAt", "readAt"), "timestamp"),
    "isActive": "boolean",
}


def read_typed_export(spark: SparkSession, path: str) -> DataFrame:
    """One exported CSV with its columns in their types; only an empty field is null."""
    text = read_export_csv(spark, path, null_tokens=("",))
    return text.select(*[F.col(c).try_cast(COLUMN_TYPES.get(c, "string")).alias(c) for c in text.columns])


def completeness(df: DataFrame, table: str) -> DataFrame:
    """Per column of a table: its rows, non-null values and different non-null values.

    Values are told apart by their SHA-256, so long texts are not shuffled.
    """

    def digest(name: str, type_name: str):
        col = F.unix_micros(name) if type_name == "timestamp" else F.col(name)
        return F.struct(F.lit(name).alias("column"), F.sha2(col.cast("string"), 256).alias("value"))

    values = df.select(F.inline(F.array(*[digest(*c) for c in df.dtypes])))
    per_value = values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = per_value.groupBy("column").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("filled"),
        F.count("value").alias("distinct_values"),
    )
    return counts.select(F.lit(table).alias("table"), "column", "rows", "filled", "distinct_values")


def load_csv_exports(spark: SparkSession, folder: str, store: str | None = None, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Replace the store's surveys, coaching snapshots and discharge dates by ``<folder>/<name>.csv``.

    All files are opened before anything is written, so a missing one leaves the
    store as it was. Returns how complete each stored column is.
    """
    files = {name: read_typed_export(spark, f"{folder.rstrip('/')}/{name}.csv") for name in EXPORT_FILES}
    st = new_store(spark, store)
    tables = {
        "ema": load_ema([files["ema_wave1"], files["ema_wave2"]]),
        "participant": files["participant"],
        "participant_variable": truncate_history(files["participant_variable"], cfg),
        "dialog_message": files["dialog_message"],
    }
    for name, df in tables.items():
        write_export(st, df, name, cfg)
    variables = st.read_snapshot("exports", "participant_variable")
    st.write_snapshot(participants.discharge_dates(variables), "exports", "discharge_dates")
    return reduce(DataFrame.unionByName, [completeness(st.read_snapshot("exports", name), name) for name in tables])
