"""Business rules that must be consistent across all jobs in an environment."""

from dataclasses import dataclass

from wearmart.functions.metrics import LOW_BATTERY_THRESHOLD
from wearmart.operators.reports import REPORT_LIMIT


@dataclass(frozen=True)
class Rules:
    """Settings for the null placeholder, low-battery threshold and report row limit."""

    null_text: str = ""
    low_battery: int = LOW_BATTERY_THRESHOLD
    report_limit: int = REPORT_LIMIT
