"""Declared schemas, column widths and rule texts of the claims warehouse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The thirteen business columns of a claims export, in file order.
CLAIM_COLUMNS = (
    "claim_id",
    "patient_id",
    "provider_id",
    "payer_id",
    "cpt_code",
    "denial_code",
    "service_date",
    "submitted_date",
    "paid_date",
    "billed_amount",
    "allowed_amount",
    "paid_amount",
    "claim_status",
)

# Arrival metadata carried by the feed next to the business columns.
ARRIVAL_COLUMNS = ("received_at", "source_file")

RAW_CLAIMS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CLAIM_COLUMNS]
    + [
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

PAYERS_SCHEMA = T.StructType(
    [
        T.StructField("payer_id", T.IntegerType()),
        T.StructField("payer_name", T.StringType()),
        T.StructField("payer_type", T.StringType()),
    ]
)

PROVIDERS_SCHEMA = T.StructType(
    [
        T.StructField("provider_id", T.IntegerType()),
        T.StructField("provider_name", T.StringType()),
        T.StructField("specialty", T.StringType()),
        T.StructField("department", T.StringType()),
    ]
)

CPT_CODES_SCHEMA = T.StructType(
    [
        T.StructField("cpt_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

DENIAL_REASONS_SCHEMA = T.StructType(
    [
        T.StructField("denial_id", T.IntegerType()),
        T.StructField("denial_code", T.StringType()),
        T.StructField("denial_category", T.StringType()),
        T.StructField("denial_description", T.StringType()),
    ]
)

CALENDAR_DAYS_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.DateType()),
        T.StructField("day", T.ByteType()),
        T.StructField("month", T.ByteType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("quarter", T.ByteType()),
        T.StructField("year", T.ShortType()),
        T.StructField("weekday_name", T.StringType()),
        T.StructField("is_weekend", T.StringType()),
    ]
)

SOURCE_SCHEMAS = {
    "raw_claims": RAW_CLAIMS_SCHEMA,
    "payers": PAYERS_SCHEMA,
    "providers": PROVIDERS_SCHEMA,
    "cpt_codes": CPT_CODES_SCHEMA,
    "denial_reasons": DENIAL_REASONS_SCHEMA,
    "calendar_days": CALENDAR_DAYS_SCHEMA,
}
SOURCE_TABLES = tuple(SOURCE_SCHEMAS)
DIMENSION_SOURCES = SOURCE_TABLES[1:]

MONEY = T.DecimalType(10, 2)
MONEY_TOTAL = T.DecimalType(20, 2)
PERCENT = T.DecimalType(5, 2)

# Typed claim columns after standardization (before defaults).
TYPED_CLAIMS_SCHEMA = T.StructType(
    [
        T.StructField("claim_id", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("provider_id", T.IntegerType()),
        T.StructField("payer_id", T.IntegerType()),
        T.StructField("cpt_code", T.StringType()),
        T.StructField("denial_code", T.StringType()),
        T.StructField("service_date", T.DateType()),
        T.StructField("submitted_date", T.DateType()),
        T.StructField("paid_date", T.DateType()),
        T.StructField("billed_amount", MONEY),
        T.StructField("allowed_amount", MONEY),
        T.StructField("paid_amount", MONEY),
        T.StructField("claim_status", T.StringType()),
    ]
)

FACT_COLUMNS = ("claim_key",) + CLAIM_COLUMNS + ("is_denied",)

# Stored facts are partitioned by this column.
SERVICE_MONTH = "service_month"


def service_month(date: str = "service_date") -> Column:
    """A date's month as a number such as 202503."""
    return (F.year(date) * 100 + F.month(date)).cast("int")


REJECT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("claim_id", T.StringType()),
        T.StructField("rejection_reason", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)

# Claim statuses the warehouse recognizes, in their canonical spelling.
CLAIM_STATUSES = ("Paid", "Denied", "Pending", "Voided")

# Widths (characters) of the warehouse text columns.
CLAIM_WIDTHS = {
    "claim_id": 15,
    "patient_id": 15,
    "cpt_code": 10,
    "denial_code": 10,
    "claim_status": 10,
}
DIMENSION_WIDTHS = {
    "payers": {"payer_name": 100, "payer_type": 30},
    "providers": {"provider_name": 100, "specialty": 50, "department": 50},
    "cpt_codes": {"cpt_code": 10, "description": 150, "category": 30},
    "denial_reasons": {"denial_code": 10, "denial_category": 30, "denial_description": 150},
    "calendar_days": {"month_name": 10, "weekday_name": 10},
}

# Rejection reasons, in priority order: a failing claim carries the first.
REASON_SERVICE_DATE = "Missing or unparseable service_date"
REASON_BILLED_NON_NUMERIC = "Non-numeric billed_amount"
REASON_BILLED_NON_POSITIVE = "Non-positive billed_amount"
REASON_DATE_ORDER = "submitted_date before service_date"
REASON_STATUS = "Unrecognized claim_status"
REASON_SUBMITTED_DATE = "Missing or unparseable submitted_date"
REASON_REFERENCE = "Failed reference or width check"
REJECTION_REASONS = (
    REASON_SERVICE_DATE,
    REASON_BILLED_NON_NUMERIC,
    REASON_BILLED_NON_POSITIVE,
    REASON_DATE_ORDER,
    REASON_STATUS,
    REASON_SUBMITTED_DATE,
    REASON_REFERENCE,
)

# The sentinel denial reason that un-denied claims point at.
NOT_DENIED_CODE = "NONE"
NOT_DENIED_ROW = (0, NOT_DENIED_CODE, "Not Denied", "Claim was not denied")
