"""Overheating episodes against a plain Python version, on made-up readings."""

from __future__ import annotations

import datetime as dt
import random

from loomkit.operators.episodes import hot_episodes
from loomkit.operators.sequence import total_before
from loomkit.sources.readings import read_readings
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def episodes(readings):
    """``(building, system, start, last, moments, max excess)`` of runs of hot moments."""
    systems = {}
    for building, system, moment, excess in readings:
        moments = systems.setdefault((building, system), {})
        moments[moment] = max(excess, moments.get(moment, excess))
    out = set()
    for (building, system), moments in systems.items():
        run = []
        for moment in [*sorted(moments), None]:
            if moment is not None and moments[moment] > 0:
                run.append(moment)
            elif run:
                out.add((building, system, run[0], run[-1], len(run), max(moments[m] for m in run)))
                run = []
    return out


def as_lines(spark, texts):
    rows = [(f"hvac/{i % 3}.csv", i, text) for i, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def found(df):
    return {
        (r["building_id"], r["system"], r["started_at"].astimezone(UTC), r["last_hot_at"].astimezone(UTC),
         r["moments"], r["max_excess"])
        for r in df.collect()
    }


def test_episodes_equal_plain_version_for_any_order_and_repeats(spark):
    rng = random.Random(3)
    start = dt.datetime(2026, 3, 1, tzinfo=UTC)
    readings, texts = [], []
    for _ in range(3000):
        # Most readings belong to one building and system.
        building, system = ("1", 5) if rng.random() < 0.7 else (str(rng.randint(1, 4)), rng.randint(1, 3))
        moment = start + dt.timedelta(seconds=rng.randrange(20_000))
        target, excess = rng.randint(60, 70), rng.choice([-4, 0, 3, 9, 40])
        readings.append((building, system, moment, excess))
        texts.append(f"{moment.month}/{moment.day}/{moment.year},{moment.hour}:{moment:%M:%S},"
                     f"{target},{target + excess},{system},9,{building}")
    texts += rng.sample(texts, 500)
    rng.shuffle(texts)
    got = hot_episodes(read_readings(as_lines(spark, texts)))
    assert found(got) == episodes(readings)
    assert got.count() == len(found(got))


def test_only_real_times_count(spark):
    texts = ["02/03/2026,0:00:01,60,70,1,1,7", "2/30/2026,0:00:01,60,70,1,1,7", "2/3/2026,24:00:00,60,70,1,1,7",
             "2/3/2026,1:60:00,60,70,1,1,7", "2/3/26,1:00:00,60,70,1,1,7", "2/3/2026,01:00:00,60,61,1,1,7",
             "3/2/2026 ,x,60,70,1,1,7"]
    day = dt.datetime(2026, 2, 3, tzinfo=UTC)
    assert found(hot_episodes(read_readings(as_lines(spark, texts)))) == {
        ("7", 1, day + dt.timedelta(seconds=1), day + dt.timedelta(hours=1), 2, 10)
    }


def test_totals_carry_over_many_ranges(spark):
    rows = [("a" if i % 10 else "b", i, i % 7) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, i int, v int")
    got = {(r["g"], r["i"]): r["t"] for r in
           total_before(df, ["g"], "i", F.col("v"), "t", num_partitions=13).collect()}
    for g in "ab":
        total = 0
        for _, i, v in (r for r in rows if r[0] == g):
            assert got[g, i] == total
            total += v
