"""Ticket parsing, settlement order, onboarding and id assignment."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pyspark.sql.functions as F
from ledgerlake.schemas import SCHEMAS

D = Decimal
T0 = datetime(2025, 12, 20)


def frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def test_profiles_by_id_or_login(spark):
    from ledgerlake.operators.reports import user_profiles

    # Made-up accounts for the test.
    users = frame(spark, "users", [(1, "Zoë", "z@x", "h", 1, None), (2, "bob", "b@x", "h", 2, None),
                                   (3, "eve", "e@x", "h", 9, None)])
    assert [r.user_id for r in user_profiles(users, usernames=["ZOE"]).collect()] == [1]
    assert [r.role_name for r in user_profiles(users, ids=[2, 3]).collect()] == ["user"]
