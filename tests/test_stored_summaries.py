"""Stored summaries, bucketed tables and dated schemas against plain loops."""

import json
import os
from collections import defaultdict

import pytest

from tests.reference_validator import verdict
from tidemark.operators.registry import DatedRegistry, Registry
from tidemark.plans import dns, ingest, networks, reports, users
from tidemark.session import fresh_dir
from tidemark.sources import tables


def test_weekly_networks_from_stored_summaries(spark, data_root):
    data_dir, folder = os.path.join(data_root, "sf0.01"), fresh_dir(spark, "networks-test")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in networks.weekly_prefix_estimates(spark, data_dir, folder).collect()}
    pairs = dns.watched_prefix_pairs(spark, data_dir).select("log_date", "target_ip", "client_prefix").collect()
    dates = sorted(r[0] for r in spark.read.parquet(f"{data_dir}/dns_lines.parquet").select("log_date").distinct().collect())
    want = defaultdict(lambda: [0, set()])
    for r in pairs:
        i = dates.index(r["log_date"])
        for day in dates[i : i + 7]:
            want[day, r["target_ip"]][0] += 1
            want[day, r["target_ip"]][1].add(r["client_prefix"])
    assert got == {k: (n, len(seen)) for k, (n, seen) in want.items()}

    # Storing a date again changes nothing; what is new is the difference of two ranges.
    lines, watch = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("dns_lines", "target_watchlist"))
    networks.store_summaries(lines.where(f"log_date = '{dates[3]}'"), watch, folder)
    stored = networks.read_summaries(spark, folder)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in networks.estimates_by_range(stored).collect()} == got
    new = defaultdict(set)
    for r in pairs:
        new[r["target_ip"], r["log_date"] >= dates[5]].add(r["client_prefix"])
    assert {r[0]: r[1] for r in networks.new_since(stored, dates[5]).collect()} == {
        t: len(new[t, True] - new[t, False]) for t in {t for t, _ in new}}


def test_funnel_reads_buckets_without_moving_rows(spark, data_root):
    events = reports.loaded_tables(spark, os.path.join(data_root, "sf0.001"))
    wh = ingest.new_warehouse(spark)
    spark.sql(f"CREATE DATABASE `{wh.database}` LOCATION '{wh.root}/db'")
    stored = users.store_by_user(events, wh.database, wh.root, buckets=4)
    rows = {e: [(r["user_id"], r["part_dt"]) for r in t.collect()] for e, t in events.items()}
    want = defaultdict(lambda: [0, 0, 0])
    for user in {u for u, _ in rows["game_create"]}:
        start = min(d for u, d in rows["game_create"] if u == user)
        roles = [d for u, d in rows["role_create"] if u == user and d >= start]
        n = want[start]
        n[0] += 1
        n[1] += bool(roles)
        n[2] += bool(roles) and any(u == user and d >= min(roles) for u, d in rows["role_recharge"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = users.funnel_report(stored)
        assert {r[0]: list(r)[1:] for r in report.collect()} == want
        plan = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert "hashpartitioning(start_date" in plan and "hashpartitioning(user_id" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_dated_schemas_judge_each_delivery_by_its_date(spark):
    old = {"e": [("event_name", "string"), ("event_time", "int")]}
    new = {"e": [("event_name", "string"), ("event_time", "long")]}
    table = [(start, "e", i, name, kind, name == "ver")
             for start, fields in (("", old["e"]), ("d2", [*new["e"], ("ver", "string")]))
             for i, (name, kind) in enumerate(fields)]
    registry = DatedRegistry.from_table(spark.createDataFrame(
        table, "valid_from string, event_name string, field_pos int, field_name string, field_type string, optional boolean"))
    assert [f.type for f in registry.fields("e")] == ["string", "long", "string"]
    # Made-up lines, the same for every date.
    event = lambda **more: json.dumps({"event_name": "e", **more})
    texts = [event(event_time=5), event(event_time=2**40), event(event_time=5, ver="1"), event(event_time=5, ver=1),
             event(event_time=5, ver=None), event(event_time=5, other="1"), event(ver="1"), ""]
    lines = [(date, attempt, text) for date, attempt in (("d1", 1), ("d1", 2), ("d2", 1), ("d3", 1)) for text in texts]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(lines)], "line_id long, log_date string, attempt int, line string")
    want = defaultdict(lambda: [0, 0, None])
    for date, attempt, text in lines:
        if (date, attempt) != ("d1", 1):
            value = json.loads(text) if text else {}
            schemas = old if date == "d1" else {"e": [*new["e"], ("ver", "string")]} if "ver" in value else new
            n = want[date, found := verdict(text, schemas)]
            n[0] += 1
            if found == "e":
                n[1] += "ver" in value
                n[2] = (n[2] or 0) + value["event_time"]
    got = {tuple(r)[:2]: list(r)[2:] for r in ingest.replay_by_date(spark, df, registry, "ver").collect()}
    assert got == want
    with pytest.raises(ValueError):
        DatedRegistry({"d2": Registry.from_dict(new)}).on("d1")
    with pytest.raises(ValueError):
        DatedRegistry({"a": Registry.from_dict(new), "b": Registry.from_dict({"e": [("event_time", "string")]})})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_players_behind_contacts(spark, data_root, folder):
    """Against a plain loop; loaded rows also get networks of real contacts, so that some match."""
    data_dir = os.path.join(data_root, folder)
    lines, watched = tables.dns_lines(spark, data_dir), tables.target_watchlist(spark, data_dir)
    targets = {r["target_ip"] for r in watched.collect()}
    contacts = defaultdict(set)
    for r in lines.collect():
        parts = r["line"].rstrip(",").split(",")
        if len(parts) >= 4 and parts[3] in targets and "." in parts[0]:
            contacts[r["log_date"], parts[0].rpartition(".")[0]].add(parts[3])
    # Made-up players: some share a network, one has no id, one no address.
    own = [(date, f"{prefix}.{i % 7}", f"u{i % 50}" * (i % 9 > 0)) for i, (date, prefix) in enumerate(sorted(contacts)[:300])]
    own += own[:40] + [("2026-01-01", own[0][1], "u1"), (own[0][0], "", "u2"), (own[0][0], own[0][1], "u3")]
    events = {"a": spark.createDataFrame(own, "part_dt string, client_ip string, user_id string"),
              "b": spark.createDataFrame([("x", "u")], "part_dt string, user_id string")}
    want = defaultdict(lambda: (set(), set()))
    for date, ip, user in own:
        for target in contacts.get((date, ip.rpartition(".")[0]), ()):
            want[date, target][0].add(user)
            want[date, target][1].add(ip.rpartition(".")[0])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in networks.players_report(lines, watched, events).collect()}
    assert got == {key: (len(users), len(nets)) for key, (users, nets) in want.items()}
