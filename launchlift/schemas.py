"""Declared schemas of the source tables and of the stored model tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


ACTIVITIES = _struct(
    ("activity_id", LongType()),
    ("entity_id", LongType()),
    ("requested_at", TimestampNTZType()),
    ("region", StringType()),
    ("status", StringType()),
    ("is_concierge", BooleanType()),
    ("payment", MONEY),
    ("is_program", BooleanType()),
    ("ds", StringType()),
)

ENTERPRISE = _struct(
    ("activity_id", LongType()),
    ("entity_id", LongType()),
    ("org_id", LongType()),
    ("requested_at", TimestampNTZType()),
    ("status", StringType()),
    ("ds", StringType()),
)

TAGS = _struct(
    ("activity_id", LongType()),
    ("profile_id", LongType()),
    ("program_type", StringType()),
    ("ds", StringType()),
)

FINANCIALS = _struct(
    ("activity_id", LongType()),
    ("bookings", MONEY),
    ("net_revenue", MONEY),
    ("margin", MONEY),
    ("ds", StringType()),
)

USERS = _struct(
    ("entity_id", LongType()),
    ("signup_at", TimestampNTZType()),
    ("first_activity_at", TimestampNTZType()),
)

PROFILE_EVENTS = _struct(
    ("profile_id", LongType()),
    ("event_type", StringType()),
    ("occurred_at", TimestampNTZType()),
    ("ds", StringType()),
)

ORGS = _struct(("org_id", LongType()), ("eligibility", StringType()))

LIFTS = _struct(
    ("week_num", IntegerType()),
    ("year_num", IntegerType()),
    ("week", DateType()),
    ("existing_lift", DoubleType()),
    ("converted_lift", DoubleType()),
    ("entered_at", TimestampNTZType()),
)

VOLUME_HISTORY = _struct(
    ("week", DateType()),
    ("week_num", IntegerType()),
    ("year_num", IntegerType()),
    ("cohort", StringType()),
    ("volume", LongType()),
)

SOURCES: dict[str, StructType] = {
    "activities": ACTIVITIES,
    "enterprise": ENTERPRISE,
    "tags": TAGS,
    "financials": FINANCIALS,
    "users": USERS,
    "profile_events": PROFILE_EVENTS,
    "orgs": ORGS,
    "lifts": LIFTS,
    "volume_history": VOLUME_HISTORY,
}

# Sources that carry a ``ds`` arrival-day column.
DAY_PARTITIONED = ("activities", "enterprise", "tags", "financials", "profile_events")

ARIMAX_MODEL = StructType(
    [
        StructField("p", IntegerType(), True),
        StructField("d", IntegerType(), True),
        StructField("intercept", DoubleType(), True),
        StructField("beta", DoubleType(), True),
        StructField("phi", ArrayType(DoubleType()), True),
        StructField("stderr", ArrayType(DoubleType()), True),
        StructField("sigma2", DoubleType(), True),
        StructField("loglik", DoubleType(), True),
        StructField("n_obs", LongType(), True),
        StructField("train_end", DateType(), True),
        StructField("tail_u", ArrayType(DoubleType()), True),
        StructField("status", StringType(), True),
    ]
)
