"""Erasing a user: stopped after every step, and against a plain filter of the same lines."""

import os
from collections import Counter

import pytest

from tests.test_quarantine import stored
from tidemark.plans import erasure, ingest, logs
from tidemark.sinks import staging
from tidemark.sources import tables

USER = "u9000000001"


class Stop(Exception):
    pass


def staged(spark, wh):
    return Counter(tuple(r) for r in staging.read_staged(spark, wh.staging).select("part_dt", "verdict", "line_id", "line").collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_erasure_stopped_after_every_step(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    registry, wh = logs.registry(spark, data_dir), ingest.new_warehouse(spark)
    ingest.backfill(spark, tables.game_log_lines(spark, data_dir), registry, wh)
    rows, rejected = stored(spark, wh, registry)
    lines = staged(spark, wh)
    with pytest.raises(ValueError):
        erasure.erase_user(spark, registry, wh, "")

    done = set()

    def stop(step):
        if step not in done:
            done.add(step)
            raise Stop

    for _ in range(30):
        try:
            counts = erasure.erase_user(spark, registry, wh, USER, on_step=stop)
            break
        except Stop:
            pass
    users = {e: 1 + [f.name for f in registry.fields(e)].index("user_id") for e in registry.names}
    left_rows = Counter({r: n for r, n in rows.items() if r[users[r[0]]] != USER})
    left_rejected = Counter({r: n for r, n in rejected.items() if USER not in r[2]})
    assert stored(spark, wh, registry) == (left_rows, left_rejected)
    assert left_rows.total() < rows.total()

    before, after = Counter(), Counter()
    for found, event_rows, texts in ((before, rows, rejected), (after, left_rows, left_rejected)):
        for r, n in event_rows.items():
            found[r[-1], r[0]] += n
        for r, n in texts.items():
            found[r[0], r[1]] += n
    assert {tuple(r)[:2]: tuple(r)[2:] for r in counts.collect()} == {
        key: (n - after[key], after[key]) for key, n in before.items()}
    # Accepted lines go with their rows, and no other line goes.
    now = staged(spark, wh)
    assert Counter(r[:2] for r in now.elements()) == +after
    assert now <= lines

    assert erasure.erase_user(spark, registry, wh, "nobody").where("n_erased > 0").count() == 0
    assert staged(spark, wh) == now
