"""Display formatting for scorecard values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import format_string, when

# Format strings by value type, and placeholders for null or very small values.
FORMATS = {
    "sum": "$%,.2f",
    "amount": "$%.2f",
    "lift": "%+.2f%%",
    "p_value": "%.3f",
    "probability": "%.1f%%",
}
NULL_PLACEHOLDER = "—"
BASELINE_LIFT = "0.00%"
MIN_DISPLAY_P_VALUE = 0.0001


def format_value(value: Column, kind: str) -> Column:
    """Format a value, e.g. ``$1,234.50``, ``+3.10%`` or ``<0.0001``. Null is shown as a dash."""
    if kind not in FORMATS:
        raise ValueError(f"kind must be one of {sorted(FORMATS)}, not {kind!r}")
    text = format_string(FORMATS[kind], value * 100 if kind == "probability" else value)
    if kind == "p_value":
        text = when(value < MIN_DISPLAY_P_VALUE, f"<{MIN_DISPLAY_P_VALUE}").otherwise(
            text
        )
    return when(value.isNull(), NULL_PLACEHOLDER).otherwise(text)
