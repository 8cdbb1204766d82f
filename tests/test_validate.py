import os

import pytest

from tests.reference_validator import verdict as reference_verdict
from tidemark.operators import validate as V
from tidemark.operators.registry import Registry
from tidemark.plans import logs

BASE = ('{"plat_id":"p1","server_id":1,"channel_id":"c1","user_id":"u1","role_id":"r1",'
        '"role_name":"n1","event_time":1700000000,"order_id":"o1","acer_count":60,'
        '"recharge_amount":6.00,"order_status":1,"recharge_purpose":2,"event_name":"role_recharge"}')

RECHARGE = [("plat_id", "string"), ("server_id", "int"), ("channel_id", "string"),
            ("user_id", "string"), ("role_id", "string"), ("role_name", "string"),
            ("event_time", "int"), ("order_id", "string"), ("acer_count", "int"),
            ("recharge_amount", "decimal(10,2)"), ("order_status", "int"),
            ("recharge_purpose", "int"), ("event_name", "string")]


def _with(**changes):
    import json
    obj = json.loads(BASE, parse_float=str)
    obj["recharge_amount"] = "__AMOUNT__"
    for k, v in changes.items():
        if v is _DROP:
            obj.pop(k)
        else:
            obj[k] = v
    text = json.dumps(obj, separators=(",", ":"))
    return text.replace('"__AMOUNT__"', "6.00")


_DROP = object()

EDGE_CASES = [
    (BASE, "role_recharge"),
    (BASE.replace('"role_name":"n1"', '"role_name":""'), "role_recharge"),
    (BASE.replace("6.00", "6.505"), "role_recharge"),
    (BASE.replace("6.00", "123456789.12"), "role_recharge"),
    (BASE.replace("6.00", "9223372036854775808"), "role_recharge"),
    (BASE.replace("6.00", "1" * 38), "role_recharge"),
    (BASE.replace("6.00", "-" + "1" * 39), "role_recharge"),
    (BASE.replace("6.00", "1" * 400), "role_recharge"),
    (BASE.replace("6.00", "1." + "3" * 41), "role_recharge"),
    (BASE.replace("6.00", "1" * 40 + ".5"), "role_recharge"),
    (BASE.replace("6.00", "1" * 41 + "e0"), "JSON_FIELD_TYP_ERR"),
    (BASE.replace("6.00", "6E0"), "JSON_FIELD_TYP_ERR"),
    (BASE.replace('"acer_count":60', '"acer_count":' + "6" * 41), "JSON_FIELD_TYP_ERR"),
    ("", "JSON_SYNTAX_ERR"),
    (" ", "JSON_SYNTAX_ERR"),
    (BASE[:-1], "JSON_SYNTAX_ERR"),
    ("null", "JSON_SYNTAX_ERR"),
    ("[1]", "JSON_SYNTAX_ERR"),
    ('"text"', "JSON_SYNTAX_ERR"),
    ("42", "JSON_SYNTAX_ERR"),
    (BASE + " x", "JSON_SYNTAX_ERR"),
    (BASE + BASE, "JSON_SYNTAX_ERR"),
    (BASE + "]", "JSON_SYNTAX_ERR"),
    (BASE + ",0]", "JSON_SYNTAX_ERR"),
    (BASE + "}", "JSON_SYNTAX_ERR"),
    (BASE.replace('"', "'"), "JSON_SYNTAX_ERR"),
    (BASE.replace('{"plat_id":"p1"', '{"plat_id":"p1","plat_id":"p2"'), "JSON_SYNTAX_ERR"),
    ("  " + BASE.replace(",", " , ") + "  ", "role_recharge"),
    ("{}", "JSON_LACK_EVENT_NAME_ERR"),
    (BASE.replace('"event_name":"role_recharge"', '"event_name":""'), "JSON_LACK_EVENT_NAME_ERR"),
    (BASE.replace('"event_name":"role_recharge"', '"event_name":7'), "JSON_LACK_EVENT_NAME_ERR"),
    (BASE.replace('"event_name":"role_recharge"', '"event_name":null'), "JSON_LACK_EVENT_NAME_ERR"),
    (BASE.replace('"event_name":"role_recharge"', '"event_name":"ROLE_RECHARGE"'), "JSON_LACK_SCHEMA_ERR"),
    (BASE.replace('"event_name":"role_recharge"', '"event_name":"role_recharge "'), "JSON_LACK_SCHEMA_ERR"),
    (BASE.replace('"event_name":"role_recharge"', '"event_name":" "'), "JSON_LACK_SCHEMA_ERR"),
    (BASE[:-1] + ',"x":1}', "JSON_FIELD_NUM_ERR"),
    (BASE.replace('"order_id":"o1",', ""), "JSON_FIELD_NUM_ERR"),
    (BASE.replace('"order_id"', '"orderId"'), "JSON_FIELD_NAME_ERR"),
    (BASE.replace('"order_id":"o1"', '"order_id":null'), "JSON_FIELD_NAME_ERR"),
    (BASE.replace('"plat_id":"p1"', '"plat_id":5').replace('"order_id":"o1"', '"order_id":null'),
     "JSON_FIELD_NAME_ERR"),
    (BASE.replace('"plat_id":"p1"', '"plat_id":null').replace('"order_id":"o1"', '"order_id":5'),
     "JSON_FIELD_TYP_ERR"),
    (BASE.replace('"server_id":1', '"server_id":"1"'), "JSON_FIELD_TYP_ERR"),
    (BASE.replace('"event_time":1700000000', '"event_time":2147483648'), "JSON_FIELD_TYP_ERR"),
    (BASE.replace("6.00", "6"), "JSON_FIELD_TYP_ERR"),
    (BASE.replace("6.00", "6e0"), "JSON_FIELD_TYP_ERR"),
    (BASE.replace('"acer_count":60', '"acer_count":60.0'), "JSON_FIELD_TYP_ERR"),
    (BASE.replace('"order_id":"o1"', '"order_id":["o1"]'), "JSON_FIELD_TYP_ERR"),
    (BASE.replace('"order_id":"o1"', '"order_id":true'), "JSON_FIELD_TYP_ERR"),
    (BASE.replace('"order_id":"o1"', '"order_id":{"a":1}'), "JSON_FIELD_TYP_ERR"),
]


@pytest.fixture(scope="module")
def recharge_registry():
    return Registry.from_dict({"role_recharge": RECHARGE})


def test_edge_cases(spark, recharge_registry):
    rows = [(i, line) for i, (line, _) in enumerate(EDGE_CASES)]
    df = spark.createDataFrame(rows, "line_id long, line string")
    got = dict(V.classify(df, recharge_registry).select("line_id", "verdict").collect())
    for i, (line, expected) in enumerate(EDGE_CASES):
        assert got[i] == expected, (line, got[i], expected)
        assert reference_verdict(line, dict(recharge_registry_spec())) == expected, line


def recharge_registry_spec():
    return {"role_recharge": RECHARGE}.items()


def test_blank_code_only_for_empty_lines(spark, recharge_registry):
    df = spark.createDataFrame([(1, ""), (2, " "), (3, "{")], "line_id long, line string")
    got = dict(V.classify(df, recharge_registry, distinguish_blank=True).select("line_id", "verdict").collect())
    assert got == {1: "JSON_BLANK_ERR", 2: "JSON_SYNTAX_ERR", 3: "JSON_SYNTAX_ERR"}


def test_key_order_never_changes_a_verdict(spark, recharge_registry):
    import json
    obj = json.loads(BASE, parse_float=str)
    keys = list(obj)
    lines = []
    for shift in range(len(keys)):
        order = keys[shift:] + keys[:shift]
        text = "{" + ",".join(f'"{k}":' + (obj[k] if k == "recharge_amount" else json.dumps(obj[k]))
                              for k in order) + "}"
        lines.append((shift, text))
    df = spark.createDataFrame(lines, "line_id long, line string")
    assert {r.verdict for r in V.classify(df, recharge_registry).collect()} == {"role_recharge"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_brute_force_on_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    reg = logs.registry(spark, path)
    spec = {e: [(f.name, f.type) for f in reg.fields(e)] for e in reg.names}
    got = logs.classify_records(spark, path).collect()
    lines = dict(spark.read.parquet(f"{path}/game_log_lines.parquet").select("line_id", "line").collect())
    assert len(got) == len(lines)
    mismatches = [(r.line_id, r.verdict, reference_verdict(lines[r.line_id], spec))
                  for r in got if r.verdict != reference_verdict(lines[r.line_id], spec)]
    assert not mismatches, [(m, lines[m[0]][:200]) for m in mismatches[:5]]


def test_filter_on_verdict_parses_once(spark, data_root):
    plan = logs.check_field_types(spark, os.path.join(data_root, "sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parse_json") + plan.count("parseJson") <= 1


def test_typed_values_round_half_up_and_overflow_to_null(spark, recharge_registry):
    lines = [(1, BASE.replace("6.00", "6.505")), (2, BASE.replace("6.00", "123456789.12")),
             (3, BASE.replace("6.00", "6.004999"))]
    df = spark.createDataFrame(lines, "line_id long, line string")
    typed = V.typed_from_lines(df, recharge_registry, "role_recharge", keep=("line_id",))
    got = {r.line_id: r.recharge_amount for r in typed.collect()}
    from decimal import Decimal
    assert got == {1: Decimal("6.51"), 2: None, 3: Decimal("6.00")}
