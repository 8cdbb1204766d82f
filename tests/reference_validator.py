"""A line-at-a-time validator in plain Python, used only as an independent check."""

import json

EVENT_KEY = "event_name"


class _Dup(Exception):
    pass


class _Num:
    def __init__(self, raw, kind):
        self.raw, self.kind = raw, kind


def _pairs(items):
    seen = {}
    for k, v in items:
        if k in seen:
            raise _Dup(k)
        seen[k] = v
    return seen


def _bad_constant(name):
    raise ValueError(name)


def parse(line):
    try:
        return json.loads(
            line,
            object_pairs_hook=_pairs,
            parse_int=lambda s: _Num(s, "int"),
            parse_float=lambda s: _Num(s, "exp" if ("e" in s or "E" in s) else "frac"),
            parse_constant=_bad_constant,
        )
    except (ValueError, _Dup, RecursionError):
        return None


def fits(value, ftype):
    if ftype == "string":
        return isinstance(value, str)
    if not isinstance(value, _Num):
        return False
    if ftype in ("int", "long"):
        if value.kind != "int":
            return False
        bits = 31 if ftype == "int" else 63
        return -(2 ** bits) <= int(value.raw) < 2 ** bits
    if ftype.startswith("decimal"):
        return value.kind == "frac" or (value.kind == "int" and not -(2 ** 63) <= int(value.raw) < 2 ** 63)
    raise ValueError(ftype)


def verdict(line, registry, distinguish_blank=False):
    """registry: {event: [(field, type), ...]} in schema order."""
    obj = parse(line)
    if not isinstance(obj, dict):
        return "JSON_BLANK_ERR" if (distinguish_blank and line == "") else "JSON_SYNTAX_ERR"
    ev = obj.get(EVENT_KEY)
    if not isinstance(ev, str) or ev == "":
        return "JSON_LACK_EVENT_NAME_ERR"
    if ev not in registry:
        return "JSON_LACK_SCHEMA_ERR"
    spec = registry[ev]
    if len(obj) != len(spec):
        return "JSON_FIELD_NUM_ERR"
    result = ev
    for name, ftype in spec:
        if name not in obj or obj[name] is None:
            result = "JSON_FIELD_NAME_ERR"
        elif not fits(obj[name], ftype):
            result = "JSON_FIELD_TYP_ERR"
    return result
