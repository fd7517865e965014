"""sensecov: phone-sensing and survey-coverage analytics on Spark.

The package turns raw iOS and Android event logs, survey exports and
coaching-platform exports into typed sensor tables, and measures data
coverage per account and per participant: spans, runs of consecutive days,
missing study days, survey compliance, a per-participant report and cohort
summaries. Every job is a DataFrame plan; nothing is collected to the driver.
"""

from sensecov.config import StudyConfig

__all__ = ["StudyConfig"]
