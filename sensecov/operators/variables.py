"""Values that coaching variables had at a given time, from their change history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensecov.config import DEFAULT, StudyConfig
from sensecov.functions import payloads as P
from sensecov.functions.timeconv import local_wallclock
from sensecov.operators.participants import strip_object_id
from sensecov.operators.report import Overview

_ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?\z"


def iso_instant(text: Column) -> Column:
    """An ISO 8601 time as an instant; without a zone it is UTC. Null for other text."""
    zoned = F.when(text.rlike(r"(Z|[+-]\d{2}:\d{2})\z"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_ISO_TIME), zoned.try_cast("timestamp"))


def former_values(history: Column) -> Column:
    """Entries of a change history (a JSON list of objects) as maps; null for any other text.

    The list is parsed as the first of two, so text that closes it early or goes on behind it is told apart.
    """
    both = F.from_json(F.concat(F.lit("["), P.marked(history), F.lit(",[]]")), "array<array<map<string,string>>>", P.STRICT_JSON)
    return F.when(F.size(both) == 2, F.transform(F.get(both, 0), P.unmarked))


def variable_changes(participant_variable: DataFrame) -> DataFrame:
    """(user_id, name, change) for every value a variable has had.

    ``change`` holds changed_at, is_current and value, in the order in which the greatest one counts.
    """

    def change(at: Column, current: bool, value: Column) -> Column:
        return F.struct(at.alias("changed_at"), F.lit(current).alias("is_current"), value.alias("value"))

    old = F.transform(former_values(F.col("formerVariableValues")), lambda m: change(iso_instant(m["changedAt"]), False, m["value"]))
    every = F.concat(F.array(change(F.col("updatedAt"), True, F.col("value"))), F.coalesce(old, F.array()))
    rows = participant_variable.select(strip_object_id(F.col("participant")).alias("user_id"), "name", F.explode(every).alias("change"))
    return rows.filter(F.col("change.changed_at").isNotNull())


def survey_variable_values(ov: Overview, ema: DataFrame, participant_variable: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Every answered survey with each variable of its person as it stood then.

    Changes and surveys are put in one order per person and variable, and each
    survey takes the latest change up to its own time. So neither is paired with
    all of the other. Values that came later leave value and changed_at null.
    """
    key = ["part_code_harm", "name"]
    changes = variable_changes(participant_variable).join(ov.accounts, "user_id")
    changes = changes.select(*key, local_wallclock(F.col("change.changed_at"), cfg.tz).alias("at"), "change")
    surveys = (
        ema.filter(F.col("datestamp").isNotNull())
        .join(ov.codes, F.col("participantCode") == F.col("part_code"))
        .select("part_code_harm", F.struct("wave", "id").alias("survey"), F.col("datestamp").alias("at"))
        .distinct()
    )
    names = participant_variable.select(strip_object_id(F.col("participant")).alias("user_id"), "name").join(ov.accounts, "user_id").select(*key).distinct()
    asked = surveys.join(names, "part_code_harm")
    up_to_now = Window.partitionBy(*key).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    valid = changes.unionByName(asked, allowMissingColumns=True).withColumn("valid", F.max("change").over(up_to_now))
    return valid.filter(F.col("survey").isNotNull()).select("survey.wave", "survey.id", "name", "part_code_harm", "valid.value", "valid.changed_at")
