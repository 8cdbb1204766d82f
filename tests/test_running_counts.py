"""Running counts of a stream over made-up lines: stops, repeated batches and compactions."""

from collections import Counter

import pytest

from tidemark.operators.registry import Registry
from tidemark.streaming import running_counts
from tidemark.streaming.running_counts import RunningCounts

SCHEMA = "line_id long, log_date string, attempt int, line string"
GOOD, BAD = '{"event_name":"e"}', "no json"
BATCHES = [
    [("d1", 1, BAD), ("d1", 1, BAD), ("d1", 1, GOOD), ("d2", 1, BAD)],
    [("d1", 1, "{}"), ("d3", 1, GOOD)],
    [("d1", 2, BAD), ("d1", 1, BAD)],  # a restart falls between two attempts of d1
    [("d2", 2, GOOD), ("d3", 1, BAD)],
]


def counts(df):
    return {tuple(r)[:-1]: r["n"] for r in df.collect()}


@pytest.mark.parametrize("compact_every", [None, 1, 2])
def test_counts_survive_stops_and_compactions(spark, tmp_path, compact_every):
    registry = Registry.from_dict({"e": [("event_name", "string")]})
    store = RunningCounts(f"{tmp_path}/counts")
    assert store.read(spark).collect() == []
    seen = Counter()
    for i, batch in enumerate(BATCHES):
        spark.createDataFrame([(i, *line) for line in batch], SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
        running_counts.verdict_counts(stream, registry, store, f"{tmp_path}/checkpoint", compact_every).stop()
        verdict = {GOOD: "e", BAD: "JSON_SYNTAX_ERR", "{}": "JSON_LACK_EVENT_NAME_ERR"}
        seen.update((d, a, verdict[line]) for d, a, line in batch)
        assert counts(store.read(spark)) == seen
    assert counts(running_counts.rejected_counts(store.read(spark))) == {
        ("d1", "JSON_SYNTAX_ERR"): 1, ("d3", "JSON_SYNTAX_ERR"): 1}


def test_half_written_and_repeated_work_is_not_counted(spark, tmp_path):
    store = RunningCounts(str(tmp_path), "word string")
    part = lambda n: spark.createDataFrame([("a", n), ("b", 1)], "word string, n bigint")
    for batch in (0, 1, 1, 2):
        store.add(part(10**batch), batch)
    store.compact(spark)
    assert store.sources(spark) == ([f"{tmp_path}/totals/2"], 2)
    store.add(part(100), 2)  # the batch is repeated although it is in the totals
    store.add(part(1000), 3)
    part(5).write.parquet(f"{tmp_path}/totals/3")  # a compaction that stopped before its end
    (tmp_path / "totals/3/_SUCCESS").unlink()
    assert counts(store.read(spark)) == {("a",): 1111, ("b",): 4}
    store.compact(spark)
    store.compact(spark)
    assert store.sources(spark) == ([f"{tmp_path}/totals/3"], 3)
    assert counts(store.read(spark)) == {("a",): 1111, ("b",): 4}
