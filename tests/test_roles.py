"""Role snapshot and online counts against plain loops over the same rows."""

import os
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tidemark.operators.running import with_running_total
from tidemark.plans import ingest, logs, reports, roles
from tidemark.sources import tables


def test_running_total_equals_a_plain_sum(spark):
    """One very busy key, rows of the same time, a null key, repeated rows."""
    pick = random.Random(6)
    rows = [(pick.choice(["busy"] * 9 + ["a", None]), pick.randint(0, 5000), pick.choice([-1, 0, 1, 4])) for _ in range(700)] * 2
    found = with_running_total(spark.createDataFrame(rows, "k string, t long, n long"), ["k"], "t", "n", "total", 300)
    assert Counter(map(tuple, found.collect())) == Counter(
        (k, t, n, sum(m for q, u, m in rows if q == k and u <= t)) for k, t, n in rows)


def plain_peaks(logins):
    """Peak per (server, day), counting who is online at every second in which a session begins."""
    sessions = {(r["server_id"], r["role_id"], r["event_time"] - r["online_time"], r["event_time"])
                for r in logins if r["op_type"] == "logout" and 1 <= r["online_time"] <= r["event_time"]}
    by_server = defaultdict(list)
    for server, role, start, end in sessions:
        by_server[server].append((role, start, end))
    best = {}
    for server, own in by_server.items():
        for second in {start for _, start, _ in own}:
            n = len({role for role, start, end in own if start <= second < end})
            key = (server, second // 86_400)
            best[key] = max(best.get(key, (0, 0)), (n, -second))
    return {key: (n, -second) for key, (n, second) in best.items()}


def test_online_roles_of_made_up_sessions(spark):
    """Overlaps of one role, sessions that touch, last over days or never began."""
    pick = random.Random(8)
    rows = [(pick.choice([1, 1, 1, 2]), pick.choice("abcde") * pick.randint(0, 1), pick.choice(["logout"] * 5 + ["login", "Logout"]),
             pick.randint(0, 300_000), pick.choice([-5, 0, 1, 40, 3000, 90_000, 400_000])) for _ in range(400)]
    rows += [(3, "x", "logout", 200, 100), (3, "x", "logout", 300, 100), (3, "x", "logout", 300, 300)]
    logins = spark.createDataFrame(rows, "server_id long, role_id string, op_type string, event_time long, online_time long")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in roles.online_report(logins).collect()}
    assert got == plain_peaks([r.asDict() for r in logins.collect()])
    assert got[3, 0] == (1, 0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_snapshot_and_peaks_of_loaded_tables(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    registry, wh = logs.registry(spark, data_dir), ingest.new_warehouse(spark)
    snapshot = roles.backfill_with_snapshot(spark, tables.game_log_lines(spark, data_dir), registry, wh)
    rows = {e: [r.asDict() for r in wh.tables(spark, registry).read(e).collect()] for e in registry.names}
    want = defaultdict(lambda: {"server": [], "level": [], "amount": Decimal(0), "dates": set()})
    for event, table in rows.items():
        for r in (dict(items) for items in {tuple(r.items()) for r in table}):
            if "role_id" in r:
                role = want[r["role_id"]]
                role["server"].append((r["event_time"], r["server_id"]))
                role["dates"].add(r["part_dt"])
                if event == "role_level_up":
                    role["level"].append((r["event_time"], r["level_after"]))
                if event == "role_recharge":
                    role["amount"] += r["recharge_amount"] or 0
    got = {r["role_id"]: tuple(r)[1:] for r in snapshot.read().collect()}
    assert got == {role: (max(w["server"])[1], max(w["level"])[1] if w["level"] else None, w["amount"], max(w["dates"]))
                   for role, w in want.items()}
    online = roles.online_report(wh.tables(spark, registry).read("user_login"))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in online.collect()} == plain_peaks(rows["user_login"])

    # An update that is done again, as after a stop, counts nothing twice.
    date = snapshot.versions()[-1][1]
    again = roles.RoleSnapshot(spark, registry, wh)
    again.update(date)
    assert {r["role_id"]: tuple(r)[1:] for r in again.read().collect()} == got
