"""Buildings hotter than their systems explain, and the weekly backtest."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from loomkit.plans.hvac_history import backtest, hot_model_backtest, hotter_than_expected, weekly_systems

READINGS = "reading_date string, reading_time string, building_id string, system int, system_age int, label double"


def test_buildings_are_compared_by_system_and_age(spark):
    rows = [("a", 1, 5, 1.0)] * 3 + [("a", 1, 5, 0.0)] + [("b", 1, 5, 0.0)] * 4 + [("c", 2, 5, 1.0), ("c", 2, 5, 0.0), ("d", 3, 1, 1.0)]
    df = spark.createDataFrame([("3/2/2026", "1:00:00", *r) for r in rows], READINGS)
    got = {r["building_id"]: tuple(r)[1:] for r in hotter_than_expected(df).collect()}
    # Three of eight readings of system 1 are hot.
    deviation = (4 * 3 / 8 * 5 / 8) ** 0.5
    assert got == {"a": (4, 3, 1.5, round(1.5 / deviation, 4)), "b": (4, 0, 1.5, round(-1.5 / deviation, 4)),
                   "c": (2, 1, 1.0, 0.0), "d": (1, 1, 1.0, None)}


def test_weeks_start_on_monday_in_utc(spark):
    rows = [("3/1/2026", "23:59:59", "a", 1, 1, 1.0), ("3/2/2026", "0:00:00", "a", 1, 1, 1.0), ("2/30/2026", "0:00:00", "a", 1, 1, 1.0)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = weekly_systems(spark.createDataFrame(rows, READINGS)).orderBy("week_start").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(r["week_start"], r["rows"]) for r in got] == [(dt.date(2026, 2, 23), 1), (dt.date(2026, 3, 2), 1)]


def test_past_of_one_label_gives_the_baseline(spark, scratch):
    weeks = [dt.date(2026, 3, 2), dt.date(2026, 3, 9), dt.date(2026, 3, 16)]
    rows = [(weeks[0], "1 5", 1.0, 4), (weeks[1], "1 5", 1.0, 1), (weeks[1], "2 5", 0.0, 3), (weeks[2], "2 5", 0.0, 2)]
    weekly = spark.createDataFrame(rows, "week_start date, document string, label double, rows bigint")
    first, second = backtest(weekly, f"{scratch}/three").orderBy("week_start").collect()
    assert tuple(first) == (weeks[1], 4, 4, 1, 0.75, 0.75)
    assert tuple(second)[:4] == (weeks[2], 8, 2, 0) and second["baseline_mse"] == pytest.approx((5 / 8) ** 2)
    assert second["model_mse"] < second["baseline_mse"]
    assert backtest(weekly.limit(0), f"{scratch}/none").collect() == []


def test_model_beats_the_baseline(spark, data_root):
    rows = hot_model_backtest(spark, os.path.join(data_root, "sf0.01")).collect()
    assert rows and all(0 <= r["model_mse"] < r["baseline_mse"] <= 1 for r in rows if r["past_readings"] > 1000)
