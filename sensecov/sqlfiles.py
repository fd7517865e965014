"""Reference SQL (DuckDB dialect) kept beside the jobs it restates.

Each ``.sql`` file computes, over the raw tables registered as views under
their own names, what one job returns; the tests run it and compare.
"""

from __future__ import annotations

from importlib import resources

REFERENCE_SQL = {
    "harmonize_participants": "operators/harmonized_participants.sql",
    "ema_timespan": "operators/ema_timespan.sql",
    "ema_windows": "operators/ema_windows.sql",
    "discharge_dates": "operators/discharge_dates.sql",
    "ema_compliance": "operators/ema_compliance.sql",
    "android_device_info": "operators/android_device_files.sql",
    "load_ema": "sources/stacked_surveys.sql",
    "localize_events": "sources/localized_events.sql",
    "read_phone_envelope": "sources/phone_envelope.sql",
    "pending_files": "plans/pending_files.sql",
}


def reference_sql(query: str) -> str:
    return resources.files("sensecov").joinpath(REFERENCE_SQL[query]).read_text()
