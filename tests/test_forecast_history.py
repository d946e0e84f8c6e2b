"""Forecasts and date gaps from little information. The trips are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import people, trips


@pytest.mark.parametrize("days", [3, 8, 14, 20])
def test_short_histories_forecast_steady_demand(spark, scratch, days):
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(start + dt.timedelta(hours=h, minutes=5), 1.0, 2.0, "D1") for h in range(24 * (days + 7))]
    spark.createDataFrame(rows, "dt timestamp, lat double, lon double, base string").write.parquet(f"{scratch}/trips.parquet")
    found = trips.trip_demand_forecast(spark, scratch)
    total = found.agg(F.sum("trips"), F.sum("forecast"), F.max("forecast")).first()
    assert total[0] == 168 and total[1] == pytest.approx(168, rel=0.02) and total[2] == pytest.approx(1, rel=0.02)


def test_one_given_name_is_used(spark, sf0001):
    name = people.people(spark, sf0001).where("dob is not null").orderBy("line_id").offset(5).first()["full_name"]
    for found, column in ((people.people_day_gap(spark, sf0001, name_a=name), "name_a"), (people.people_day_gap(spark, sf0001, name_b=name), "name_b")):
        assert found.first()[column] == name
