"""Reports against plain loops over the same made-up rows."""

import os
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tidemark.operators.asof import with_value_as_of
from tidemark.plans import ingest, logs, reports


def test_value_as_of_equals_a_plain_search(spark):
    """One very busy key, ties, rows before the first change, keys without changes."""
    pick = random.Random(4)
    keys = ["busy"] * 20 + ["a", "b", "", "none"]
    changes = [(pick.choice(keys[:-1]), pick.randint(500, 9000), pick.choice([None, 1, 2, 3])) for _ in range(400)]
    rows = [(pick.choice(keys), pick.randint(0, 10_000), i) for i in range(900)] * 2
    found = with_value_as_of(spark.createDataFrame(rows, "k string, t long, n long"),
                             spark.createDataFrame(changes, "k string, t long, v long"), "k", "t", "v", slice_length=700)

    def value(key, time):
        known = [(t, v) for k, t, v in changes if k == key and t <= time and v is not None]
        return max(known)[1] if known else None

    assert Counter(map(tuple, found.collect())) == Counter((*r, value(*r[:2])) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def loaded(request, spark, data_root):
    """The event tables of a data folder, also as plain rows."""
    events = reports.loaded_tables(spark, os.path.join(data_root, request.param))
    return events, {e: [r.asDict() for r in t.collect()] for e, t in events.items()}


def once(rows):
    return [dict(r) for r in {tuple(r.items()) for r in rows}]


def test_recharges_by_level(loaded):
    events, rows = loaded
    want = defaultdict(lambda: [0, set(), Decimal(0)])
    for r in once(rows["role_recharge"]):
        known = [(u["event_time"], u["level_after"]) for u in rows["role_level_up"]
                 if u["role_id"] == r["role_id"] and u["event_time"] <= r["event_time"]]
        n = want[max(known)[1] if known else None]
        n[0] += 1
        n[1].add(r["user_id"])
        n[2] += r["recharge_amount"] or 0
    got = {r["level"]: (r["n_recharges"], r["n_payers"], r["recharge_amount"]) for r in reports.level_report(events).collect()}
    assert got == {level: (n, len(users), amount) for level, (n, users, amount) in want.items()}


def test_retention(loaded):
    events, rows = loaded
    dates = defaultdict(set)
    for table in rows.values():
        for r in table:
            dates[r["user_id"]].add(r["part_dt"])
    want = Counter((min(d), day) for d in dates.values() for day in d)
    got = {(r["first_date"], r["active_date"]): r["n_users"] for r in reports.retention_report(events).collect()}
    assert got == want
    assert sum(n for (first, day), n in got.items() if first == day) == len(dates)


def test_server_report(loaded):
    events, rows = loaded
    want = defaultdict(lambda: [set(), set(), set(), Decimal(0)])
    for event, table in rows.items():
        for r in once(table):
            own = want[r["part_dt"], r["server_id"]]
            own[0].add(r["user_id"])
            if event == "role_create":
                own[1].add(r["role_id"])
            if event == "role_recharge":
                own[2].add(r["user_id"])
                own[3] += r["recharge_amount"] or 0
    got = {tuple(r)[:2]: tuple(r)[2:] for r in reports.server_report(events).collect()}
    assert got == {k: (len(a), len(b), len(c), d) for k, (a, b, c, d) in want.items()}


def test_delivery_changes(spark, data_root):
    made_up = [("d1", 1, "x"), ("d1", 1, "x"), ("d1", 3, "x"), ("d1", 3, ""), ("d1", 4, ""), ("d1", 4, "X"), ("d2", 1, "y")]
    lines = spark.createDataFrame(made_up, "log_date string, attempt int, line string")
    assert sorted(map(tuple, reports.delivery_changes(lines).collect())) == [
        ("d1", 3, "", 0, 1), ("d1", 3, "x", 2, 1), ("d1", 4, "X", 0, 1), ("d1", 4, "x", 1, 0)]
    assert reports.delivery_changes(lines.where("attempt = 1")).collect() == []

    data_dir = os.path.join(data_root, "sf0.01")
    lines = logs.lines(spark, data_dir)
    sizes = {(r["log_date"], r["attempt"]): r["count"] for r in lines.groupBy("log_date", "attempt").count().collect()}
    grown = Counter()
    for r in reports.redelivery_changes(spark, data_dir).collect():
        grown[r["log_date"], r["attempt"]] += r["n_after"] - r["n_before"]
    assert grown and all(n == sizes[d, a] - sizes[d, a - 1] for (d, a), n in grown.items())
    assert {d for d, a in ingest.deliveries(lines) if a > 1} == {d for d, _ in grown}
