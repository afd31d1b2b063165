"""Schemas of the input and stored tables, as mappings from column name to SQL type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from liftledger.columns import (
    ACQUISITION_DATE,
    ACQUISITIONS,
    AD,
    ARM,
    DAY,
    EVENT_NAME,
    EXPERIMENT,
    IAP,
    RECEIVED_AT,
    USER,
)

Schema = Mapping[str, str]

_ASSIGNMENT = {EXPERIMENT: "bigint", ARM: "bigint"}
_ATTRIBUTES = {
    "name": "string",
    "medium": "string",
    "country": "string",
    "mobile_model_name": "string",
    "operating_system_version": "string",
}
_PROGRESS = {"max_world": "bigint", "max_level": "bigint"}
USER_DAY = {DAY: "date", USER: "string"}
MEMBERS = {
    EXPERIMENT: "bigint",
    ACQUISITION_DATE: "date",
    USER: "string",
    ARM: "bigint",
}

USER_EVENTS = {
    **USER_DAY,
    EVENT_NAME: "string",
    **_ASSIGNMENT,
    **_ATTRIBUTES,
    RECEIVED_AT: "timestamp",
}
AD_EVENTS = {
    **USER_DAY,
    EVENT_NAME: "string",
    "ad_revenue": "double",
    "time_in_game": "double",
    "session_number": "bigint",
    **_PROGRESS,
    RECEIVED_AT: "timestamp",
}
CURRENCY_EVENTS = {
    **USER_DAY,
    "product_id": "string",
    "event_timestamp": "bigint",
    "price_usd": "double",
    RECEIVED_AT: "timestamp",
}
COVERAGE = {"dataset": "string", DAY: "date", "loaded_at": "timestamp"}
REPORT_ROWS = {
    **MEMBERS,
    "last_day": "int",
    "total_ad_revenue": "double",
    "total_iap_revenue": "double",
}
INPUT_SCHEMAS: Mapping[str, Schema] = {
    "user_events": USER_EVENTS,
    "ad_events": AD_EVENTS,
    "currency_events": CURRENCY_EVENTS,
    "loaded_days": COVERAGE,
    "experiment_titles": {EXPERIMENT: "bigint", "title": "string"},
    "planned_splits": {**_ASSIGNMENT, "share": "double"},
    "report_rows": REPORT_ROWS,
    "csv_files": {"file_id": "bigint", "path": "string", "header": "string"},
    "csv_lines": {"line_id": "bigint", "file_id": "bigint", "line": "string"},
}
# Source event table for each daily dataset.
EVENT_TABLES = {ACQUISITIONS: "user_events", AD: "ad_events", IAP: "currency_events"}

# A daily table's first column is its date partition. The rest, in order, form its CSV header.
DAILY_SCHEMAS: Mapping[str, Schema] = {
    ACQUISITIONS: {
        ACQUISITION_DATE: "date",
        USER: "string",
        **_ASSIGNMENT,
        **_ATTRIBUTES,
    },
    AD: {
        **USER_DAY,
        "revenue_sum": "double",
        "ad_impression_count": "bigint",
        "max_time_in_game": "double",
        "max_session_number": "bigint",
        **_PROGRESS,
    },
    IAP: {**USER_DAY, "total_usd_revenue": "double"},
}
PURCHASES = {
    **USER_DAY,
    "product_id": "string",
    "minute_bucket": "bigint",
    "price_usd": "double",
}
COHORTS = {**REPORT_ROWS, "total_revenue": "double"}
LEDGER = {
    EXPERIMENT: "bigint",
    ACQUISITION_DATE: "date",
    USER: "string",
    "age_day": "int",
    ARM: "bigint",
    "ad_revenue": "double",
    "iap_revenue": "double",
}
SRM_REPORT = {
    EXPERIMENT: "bigint",
    "groups": "array<bigint>",
    "counts": "array<bigint>",
    "p_value": "double",
    "srm_flag": "string",
    "first_seen": "date",
    "p99_seen": "date",
    "last_seen": "date",
    "delayed_users_found": "string",
    "delay_days": "int",
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def enforce_schema(df: DataFrame, schema: Schema, table_label: str) -> DataFrame:
    """Validate column names and types against ``schema``, then select its columns."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in schema.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaError(f"{table_label}: {'; '.join(mismatches)}")
    return df.select(*schema)
