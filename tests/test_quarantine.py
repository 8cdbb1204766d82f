"""Reloading the quarantine: stopped after every step, run twice, and against the validator."""

import glob
import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.reference_validator import verdict
from tidemark.operators.registry import Registry
from tidemark.plans import ingest, logs, quarantine
from tidemark.sinks import staging

SCHEMAS = {"buy": [("event_name", "string"), ("event_time", "long"), ("user_id", "string")],
           "play": [("event_name", "string"), ("event_time", "long")]}


def event(name, **more):
    return json.dumps({"event_name": name, "event_time": 7, **({"user_id": "u"} if name == "buy" else {}), **more})


# Made-up deliveries. Lines with sdk_ver are rejected until the schemas know it.
LINES = [
    ("d1", 1, event("buy")), ("d1", 1, event("buy", sdk_ver="1")), ("d1", 1, event("buy", sdk_ver="1")),
    ("d1", 1, event("buy", sdk_ver=2)), ("d1", 1, event("play", sdk_ver="1")), ("d1", 1, "{"),
    ("d2", 1, event("buy", sdk_ver="replaced")), ("d2", 2, event("play")), ("d2", 2, event("play", other="1")),
    ("d3", 1, event("play", sdk_ver="1")),
]


def stored(spark, wh, registry):
    """All that a warehouse holds: table rows and quarantined lines."""
    target = wh.tables(spark, registry)
    rows = Counter((e, *map(str, r)) for e in registry.names for r in target.read(e).collect())
    return rows, Counter(tuple(r) for r in staging.read_quarantine(spark, wh.staging).select("part_dt", "verdict", "line").collect())


def test_reload_stopped_after_every_step(spark):
    lines = spark.createDataFrame([(i, *line) for i, line in enumerate(LINES)],
                                  "line_id long, log_date string, attempt int, line string")
    registry = Registry.from_dict(SCHEMAS)
    grown = registry.with_field("sdk_ver", "string")
    wh = ingest.new_warehouse(spark)
    ingest.backfill(spark, lines, registry, wh)

    class Stop(Exception):
        pass

    done = set()

    def stop(step):
        if step not in done:
            done.add(step)
            raise Stop

    for _ in range(20):
        try:
            quarantine.reload_lines(spark, wh, grown, "sdk", on_step=stop)
            break
        except Stop:
            pass
    assert done == {"judged", "loaded buy", "loaded play", "cleared d1", "cleared d3"}

    rows, rejected = stored(spark, wh, grown)
    assert rows == Counter({("buy", "buy", "7", "u", "None", "d1"): 1, ("buy", "buy", "7", "u", "1", "d1"): 2,
                            ("play", "play", "7", "1", "d1"): 1, ("play", "play", "7", "None", "d2"): 1,
                            ("play", "play", "7", "1", "d3"): 1})
    assert rejected == Counter({("d1", "JSON_FIELD_NUM_ERR", LINES[3][2]): 1, ("d1", "JSON_SYNTAX_ERR", "{"): 1,
                                ("d2", "JSON_FIELD_NUM_ERR", LINES[8][2]): 1})
    quarantine.reload_lines(spark, wh, grown, "sdk")
    assert stored(spark, wh, grown) == (rows, rejected)
    summary = {tuple(r) for r in quarantine.reload_summary(spark, wh, grown, "sdk").collect()}
    assert summary == {("buy", "d1", 3, 2), ("play", "d1", 1, 1), ("play", "d2", 1, 0), ("play", "d3", 1, 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reload_counts_equal_judging_every_line_twice(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    schemas = {e: [(f.name, f.type) for f in fs] for e, fs in logs.registry(spark, data_dir).events.items()}
    grown = {e: [*fs, ("sdk_ver", "string")] for e, fs in schemas.items()}
    want = {}
    for r in logs.latest_deliveries(logs.lines(spark, data_dir)).collect():
        first = verdict(r["line"], schemas)
        now = first if first in schemas else verdict(r["line"], grown)
        if now in schemas:
            n = want.setdefault((now, r["log_date"]), [0, 0])
            n[0] += 1
            n[1] += first not in schemas
    got = {tuple(r)[:2]: list(r)[2:] for r in quarantine.reload_quarantine(spark, data_dir).collect()}
    assert got == want


def test_recovered_lines_are_typed_by_several_tasks(spark):
    """Files of judged lines can be divided among tasks."""
    text = F.concat(*[F.sha2(F.concat(F.col("id").cast("string"), F.lit(f"-{i}")), 256) for i in range(6)])
    line = F.concat(F.lit('{"event_name":"play","event_time":7,"sdk_ver":"'), text, F.lit('"}'))
    lines = spark.range(80_000).select(F.col("id").alias("line_id"), line.alias("line"), F.lit("d1").alias("log_date"),
                                       F.lit(1).alias("attempt"))  # made-up lines, 35 MB in all
    registry = Registry.from_dict(SCHEMAS)
    wh = ingest.new_warehouse(spark)
    ingest.backfill(spark, lines, registry, wh)
    grown = registry.with_field("sdk_ver", "string")
    quarantine.reload_lines(spark, wh, grown, "sdk")
    assert wh.tables(spark, grown).read("play").where("sdk_ver is not null").count() == 80_000
    files = glob.glob(f"{wh.root.removeprefix('file:')}/reloads/sdk/lines/**/*.parquet", recursive=True)
    groups = [f.row_group(i).total_byte_size for f in (pq.ParquetFile(x).metadata for x in files) for i in range(f.num_row_groups)]
    assert max(groups) < 12e6
