"""Study constants, kept as parameters.

The defaults describe the study the pipeline was built for: Zurich local time,
28-day windows that start on the date of a code's second survey row, 70
expected prompts after one tutorial survey, and study codes of the form
``MC_1234`` or ``BMC_1234``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Sensor tables whose records count as "core" sensing for day coverage.
CORE_STREAMS = ("LOCATION", "ACTIVITY", "WIFI_CONNECTED", "BLUETOOTH", "SCREEN")

# Every sensor table with a time column; DEVICE_INFO, HEART_BEAT and
# NOTIFICATIONS are not coverage streams.
COVERAGE_STREAMS = (
    "LOCATION",
    "LOCATION_MORE",
    "LOCATION_PING",
    "WIFI_CONNECTED",
    "WIFI_STATE",
    "WIFI_SCANNED",
    "BLUETOOTH",
    "STEPS_IOS",
    "STEPS",
    "CALL_LOG",
    "ACTIVITY",
    "BRIGHTNESS",
    "SCREEN",
    "BATTERY_STATE",
    "BATTERY_LEVEL",
    "SMS",
    "APP_USAGE",
)

# All tables an ingest can write.
ALL_TABLES = (
    "LOCATION",
    "LOCATION_MORE",
    "LOCATION_PING",
    "WIFI_CONNECTED",
    "WIFI_STATE",
    "WIFI_SCANNED",
    "BLUETOOTH",
    "STEPS_IOS",
    "STEPS",
    "DEVICE_INFO",
    "CALL_LOG",
    "HEART_BEAT",
    "ACTIVITY",
    "BRIGHTNESS",
    "SCREEN",
    "BATTERY_STATE",
    "BATTERY_LEVEL",
    "SMS",
    "APP_USAGE",
    "NOTIFICATIONS",
)


@dataclass(frozen=True)
class StudyConfig:
    """Parameters of one study; pass a changed copy to any job."""

    tz: str = "Europe/Zurich"
    study_days: int = 28
    start_rank: int = 2
    expected_prompts: int = 70
    tutorial_surveys: int = 1
    # A harmonised participant code: MC_ or BMC_ and four digits at the start of a nickname.
    code_pattern: str = r"^(MC_|BMC_)[0-9]{4}"
    core_streams: tuple[str, ...] = field(default=CORE_STREAMS)
    # Android app-usage times below this epoch (ms) are treated as unset.
    app_usage_floor_ms: int = 1696090012000
    # Log rows timed before this epoch (s) were recorded while the phone's clock was reset.
    clock_floor_s: float = 1_696_090_012.0
    # Characters of variable history kept when loading coaching exports.
    history_chars: int = 10_000


DEFAULT = StudyConfig()
