"""Source helpers: declared-schema reads, CSV round trip and parameterised SQL."""

from __future__ import annotations

import datetime as dt
import os

from launchlift.plans import lifts
from launchlift.schemas import LIFTS
from launchlift.sources import query_tables, read_csv, read_source, write_csv
from tests.conftest import data_dir


def test_lift_csv_round_trip_keeps_types(spark, scratch):
    stored = lifts.append_lifts_distinct(read_source(spark, data_dir("sf0.001"), "lifts"))
    out = os.path.join(scratch, "lifts-csv")
    write_csv(stored, out, order_by=["week", "entered_at"])
    back = read_csv(spark, out, LIFTS)
    assert back.schema == LIFTS
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, stored.collect()))


def test_query_tables_binds_parameters(spark):
    rides = read_source(spark, data_dir("sf0.001"), "activities")
    got = query_tables(
        spark,
        "SELECT count(*) AS n FROM {rides} WHERE ds >= :since AND status = :status",
        {"rides": rides},
        since="2025-01-01",
        status="finished",
    ).first().n
    expected = rides.where("ds >= '2025-01-01' AND status = 'finished'").count()
    assert got == expected


def test_declared_schema_is_applied(spark):
    users = read_source(spark, data_dir("sf0.001"), "users")
    assert [f.dataType.simpleString() for f in users.schema] == ["bigint", "timestamp_ntz", "timestamp_ntz"]
    assert isinstance(users.first().signup_at, (dt.datetime, type(None)))
