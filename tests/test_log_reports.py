"""Log reports against a line-at-a-time computation in plain Python."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.reference_validator import parse, verdict
from tidemark.plans import logs
from tidemark.operators.validate import ERROR_CODES


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def setup(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    reg = logs.registry(spark, path)
    spec = {e: [(f.name, f.type) for f in reg.fields(e)] for e in reg.names}
    rows = spark.read.parquet(f"{path}/game_log_lines.parquet").collect()
    latest = defaultdict(int)
    for r in rows:
        latest[r.log_date] = max(latest[r.log_date], r.attempt)
    verdicts = {r.line_id: verdict(r.line, spec) for r in rows}
    return path, spec, rows, latest, verdicts


def test_verdict_counts(spark, setup):
    path, spec, rows, latest, verdicts = setup
    want = Counter((r.log_date, r.attempt, verdicts[r.line_id]) for r in rows)
    got = {(r.log_date, r.attempt, r.verdict): r.n for r in logs.verdict_counts_by_date(spark, path).collect()}
    assert got == dict(want)


def test_filter_accepted(spark, setup):
    path, spec, rows, latest, verdicts = setup
    want = {i: v for i, v in verdicts.items() if v in spec}
    assert dict((r.line_id, r.verdict) for r in logs.filter_accepted(spark, path).collect()) == want


def test_unknown_keys(spark, setup):
    path, spec, rows, latest, verdicts = setup
    want = Counter()
    for r in rows:
        obj = parse(r.line)
        if not isinstance(obj, dict):
            continue
        ev = obj.get("event_name")
        if not isinstance(ev, str) or ev not in spec:
            continue
        names = [n for n, _ in spec[ev]]
        for k in obj:
            if k not in names:
                want[(ev, k, "extra")] += 1
        for n in names:
            if n not in obj:
                want[(ev, n, "missing")] += 1
    got = {(r.event_name, r.key, r.kind): r.n_lines for r in logs.unknown_keys_report(spark, path).collect()}
    assert got == dict(want)


def test_quarantine_report(spark, setup):
    path, spec, rows, latest, verdicts = setup
    groups = defaultdict(list)
    for r in rows:
        v = verdicts[r.line_id]
        if r.attempt == latest[r.log_date] and v in ERROR_CODES:
            groups[(r.log_date, v)].append(r)
    got = {(r.log_date, r.verdict): r for r in logs.quarantine_reason_report(spark, path).collect()}
    assert set(got) == set(groups)
    for k, members in groups.items():
        g = got[k]
        assert g.n_lines == len(members)
        assert g.n_distinct_texts == len({m.line for m in members})
        assert g.example_line_id in {m.line_id for m in members}


def test_late_events(spark, setup):
    path, spec, rows, latest, verdicts = setup
    want = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        v = verdicts[r.line_id]
        if r.attempt != latest[r.log_date] or v not in spec:
            continue
        seconds = int(parse(r.line)["event_time"].raw)
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)).date() if seconds < 253402300800 \
            else dt.date.max
        log_day = dt.date.fromisoformat(r.log_date)
        c = want[(r.log_date, v)]
        c[0] += 1
        c[1] += day < log_day
        c[2] += day > log_day
    got = {(r.log_date, r.event_name): [r.n_total, r.n_earlier, r.n_later]
           for r in logs.late_event_rows(spark, path).collect()}
    assert got == dict(want)


def _typed(value, ftype):
    if value is None:
        return None
    if ftype == "string":
        return value
    if ftype in ("int", "long"):
        return int(value.raw)
    d = Decimal(value.raw).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal("1e8") else None


def test_typed_scan_binds_by_name(spark, setup):
    path, spec, rows, latest, verdicts = setup
    fields = spec["role_recharge"]
    want = {}
    for r in rows:
        if verdicts[r.line_id] == "role_recharge":
            obj = parse(r.line)
            want[r.line_id] = tuple(_typed(obj[n], t) for n, t in fields)
    got = {r.line_id: tuple(r)[1:] for r in logs.scan_json_with_schema(spark, path).collect()}
    assert got == want
    with_dt = {r.line_id: tuple(r)[1:-1] for r in logs.add_partition_column(spark, path).collect()}
    assert with_dt == want


def test_reject_rate_by_collector(spark, setup):
    path, spec, rows, latest, verdicts = setup
    want = defaultdict(lambda: [0, 0])
    for r in rows:
        if r.attempt != latest[r.log_date]:
            continue
        c = want[(r.log_date, r.file_name.split("/")[1])]
        c[0] += 1
        c[1] += verdicts[r.line_id] not in spec
    got = {(r.log_date, r.collector): [r.n_lines, r.n_rejected]
           for r in logs.reject_rate_by_collector(spark, path).collect()}
    assert got == dict(want)


def test_quarantine_growth(spark, setup):
    path, spec, rows, latest, verdicts = setup
    counts = Counter((verdicts[r.line_id], r.log_date) for r in rows
                     if r.attempt == latest[r.log_date] and verdicts[r.line_id] not in spec)
    got = {(r.verdict, r.log_date): (r.n_rejected, r.n_previous, r.change)
           for r in logs.quarantine_growth_by_reason(spark, path).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(counts)
    for (v, d), (n, prev, change) in got.items():
        earlier = sorted(x for (vv, x) in counts if vv == v and x < d)
        want_prev = counts[(v, earlier[-1])] if earlier else None
        assert prev == want_prev
        assert change == n - (want_prev or 0)
