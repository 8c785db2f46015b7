"""The purchase funnel and retention against one user at a time."""

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime

from pyspark.sql import functions as F

from rillet.functions.json import strict_string_field
from rillet.plans import app_events
from tests.helpers import assert_same_rows


def day_of(ms):
    return datetime.fromtimestamp(ms // 1000, UTC).date()


def funnel(events):
    by_user, reached = defaultdict(list), defaultdict(lambda: [0, 0, 0, 0])
    for uid, ms, event in events:
        by_user[uid, day_of(ms)].append((ms, event))
    for (_, day), own in by_user.items():
        at = 0
        for i, step in enumerate(app_events.FUNNEL):
            times = [ms for ms, event in own if event == step and ms >= at]
            if not times:
                break
            at = min(times)
            reached[day][i] += 1
    return [(day, *counts) for day, counts in reached.items() if counts[0]]


def test_funnel_of_made_up_events(spark):
    rng = random.Random(6)
    steps = [*app_events.FUNNEL, "other", "Pay"]
    events = [(f"u{rng.randint(0, 60) // 2}", 1_780_272_000_000 + rng.randint(0, 40) * 5_400_000, rng.choice(steps)) for _ in range(900)]
    frame = spark.createDataFrame([*events, ("u1", 1_780_272_000_000, None)], "uid string, time_ms long, event string")
    expected = funnel(events)
    assert sum(r[4] for r in expected) > 3
    assert_same_rows(app_events.funnel_steps(frame).collect(), expected)


def test_funnel_within_minutes_and_at_equal_times(spark):
    """Made-up events, many of which share a minute or a time."""
    rng = random.Random(7)
    events = [(f"u{rng.randint(0, 40)}", 1_780_272_000_000 + rng.randint(0, 8) * 20_000, rng.choice([*app_events.FUNNEL])) for _ in range(300)]
    frame = spark.createDataFrame(events, "uid string, time_ms long, event string")
    assert_same_rows(app_events.funnel_steps(frame).collect(), funnel(events))


def test_funnel_joins_no_tables(spark, capsys):
    """Its rows only meet in groups, so nothing is gathered in one process to be sent to all."""
    frame = spark.createDataFrame([("u1", 1_780_272_000_000, "startup")], "uid string, time_ms long, event string")
    app_events.funnel_steps(frame).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "Join" not in plan and "Window" not in plan


def test_stored_events(spark, odd_dir):
    rows = app_events.user_events(app_events.app_records(spark, odd_dir), strict_string_field("_v", "event").alias("event"))
    events = [(r.uid, r.time_ms, r.event) for r in rows.where(F.col("time_ms").isNotNull()).collect()]
    assert_same_rows(app_events.purchase_funnel_daily(spark, odd_dir).collect(), funnel(events))

    active = defaultdict(set)
    for uid, ms, _ in events:
        active[uid].add(day_of(ms))
    cohorts = Counter(min(days) for days in active.values())
    users = Counter((min(days), day) for days in active.values() for day in days)
    assert_same_rows(app_events.app_user_retention(spark, odd_dir).collect(),
                     [(first, (day - first).days, cohorts[first], n) for (first, day), n in users.items()])
