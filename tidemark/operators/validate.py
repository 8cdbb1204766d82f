"""Record validation: give every raw log line one verdict.

A verdict is the line's event name when the line fits that event's registered
schema, else the error class that rejects it. The first rule that applies decides:

1. ``JSON_SYNTAX_ERR``: empty or blank, not valid JSON, anything after the value,
   a repeated key, or a top-level value that is not an object.
2. ``JSON_LACK_EVENT_NAME_ERR``: the discriminator key is absent, null, not a
   string, or the empty string.
3. ``JSON_LACK_SCHEMA_ERR``: the event name is not exactly a registered event.
4. ``JSON_FIELD_NUM_ERR``: the number of top-level keys differs from the schema's.
5. Otherwise the last failing field in schema order decides: ``JSON_FIELD_NAME_ERR``
   when its key is absent or null, ``JSON_FIELD_TYP_ERR`` when its kind mismatches.
6. Otherwise the verdict is the event name.

Everything is a column expression over one variant parse per line, so the whole
classification stays inside one whole-stage-codegen span with no shuffle; it scales
with the number of input partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json_kinds as jk
from tidemark.operators.registry import Registry

# The seven error codes of the log validator.
JSON_BLANK_ERR = "JSON_BLANK_ERR"
JSON_SYNTAX_ERR = "JSON_SYNTAX_ERR"
JSON_LACK_EVENT_NAME_ERR = "JSON_LACK_EVENT_NAME_ERR"
JSON_LACK_SCHEMA_ERR = "JSON_LACK_SCHEMA_ERR"
JSON_FIELD_NUM_ERR = "JSON_FIELD_NUM_ERR"
JSON_FIELD_NAME_ERR = "JSON_FIELD_NAME_ERR"
JSON_FIELD_TYP_ERR = "JSON_FIELD_TYP_ERR"

ERROR_CODES = (
    JSON_BLANK_ERR,
    JSON_SYNTAX_ERR,
    JSON_LACK_EVENT_NAME_ERR,
    JSON_LACK_SCHEMA_ERR,
    JSON_FIELD_NUM_ERR,
    JSON_FIELD_NAME_ERR,
    JSON_FIELD_TYP_ERR,
)

DEFAULT_KEY_FIELD = "event_name"

# Internal column names; they are dropped unless the caller asks to keep the object.
OBJ = "_obj"
EVENT = "_event"
_PROBE, _TAG, _EVENT_VALUE, _EVENT_KIND = "_probe", "_tag", "_event_value", "_event_kind"


def check_registry(registry: Registry) -> None:
    """Refuse a registry whose event names collide with an error code."""
    clash = set(registry.names) & set(ERROR_CODES)
    if clash:
        raise ValueError(f"event names collide with error codes: {sorted(clash)}")


def with_object(lines: DataFrame, line_col: str = "line", key_field: str = DEFAULT_KEY_FIELD) -> DataFrame:
    """Add the parsed top-level object ``_obj`` and the discriminator string ``_event``.

    ``_obj`` is null when the line is not exactly one JSON object; ``_event`` is null
    unless the discriminator holds a non-empty string. Each step is its own projection
    so that the parse is computed once per line and referenced, not repeated.
    """
    cols = [F.col(c) for c in lines.columns]
    line = F.col(line_col)
    df = lines.select(*cols, F.xxhash64(line).alias(_TAG))
    df = df.select(*cols, _TAG, jk.object_probe(line, F.col(_TAG)).alias(_PROBE))
    df = df.select(*cols, jk.object_from_probe(F.col(_PROBE), F.col(_TAG)).alias(OBJ))
    df = df.select(*cols, OBJ, F.try_element_at(F.col(OBJ), F.lit(key_field)).alias(_EVENT_VALUE))
    value = F.col(_EVENT_VALUE)
    event = F.when(jk.kind(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return df.select(*cols, OBJ, F.when(event != "", event).alias(EVENT))


# Per field of the event's (name, type) list, its error code or null: the value is
# looked up once, then tested. Kinds are read with schema_of_variant: strings are
# STRING, integer tokens BIGINT (DECIMAL(p,0) beyond 64 bits), fractions DECIMAL(p,s),
# exponents DOUBLE, JSON null VOID. Numbers of more than 38 digits are DOUBLE too, so where a
# decimal is due, only the number's own text tells whether it has an exponent.
_FIELD_CODES = """
transform(
  transform({spec}, f -> named_struct('v', try_element_at({obj}, f.name), 't', f.type, 'n', f.name)),
  e -> CASE
    WHEN e.v IS NULL OR is_variant_null(e.v) THEN '{name_err}'
    WHEN CASE e.t
           WHEN 'string' THEN schema_of_variant(e.v) != 'STRING'
           WHEN 'long' THEN schema_of_variant(e.v) != 'BIGINT'
           WHEN 'int' THEN schema_of_variant(e.v) != 'BIGINT' OR try_cast(e.v AS INT) IS NULL
           ELSE NOT startswith(schema_of_variant(e.v), 'DECIMAL') AND (
             schema_of_variant(e.v) != 'DOUBLE'
             OR NOT rlike({line}, concat({before_name}, e.n, {plain_number})))
         END THEN '{type_err}'
  END)"""


# A field and a number without exponent, as they stand in the line. Quotes within a JSON string
# are escaped, so this never matches inside a value.
_BEFORE_NAME, _PLAIN_NUMBER = r'(?<!\\)"\Q', r'\E"\s*:\s*-?[0-9]+(\.[0-9]+)?\s*[,}]'


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def registry_spec_sql(registry: Registry) -> str:
    """SQL literal map: event name -> array of (name, type, optional) in schema order."""
    entries = []
    for name in registry.names:
        fields = ", ".join(
            f"named_struct('name', {sql_string(f.name)}, 'type', {sql_string(f.type)}, 'optional', {f.optional})"
            for f in registry.fields(name)
        )
        entries.append(f"{sql_string(name)}, array({fields})")
    return f"map({', '.join(entries)})"


def registry_spec(registry: Registry) -> Column:
    """Literal map column: event name -> array of (name, type, optional) in schema order."""
    return F.expr(registry_spec_sql(registry))


def verdict_sql(registry: Registry, line: str, obj: str, event: str,
                distinguish_blank: bool = False) -> str:
    """The verdict as one SQL expression over the line, parsed-object and event columns.

    The field scan maps the event's field list to error codes and keeps the last
    one, so the expression stays the same size whatever the registry holds; being
    one SQL text, it is also built with a single call into the JVM.
    """
    check_registry(registry)
    names = ", ".join(sql_string(n) for n in registry.names)
    spec = f"try_element_at({registry_spec_sql(registry)}, {event})"
    if any(f.optional for fields in registry.events.values() for f in fields):
        spec = f"filter({spec}, f -> NOT f.optional OR map_contains_key({obj}, f.name))"
    codes = _FIELD_CODES.format(spec=spec, obj=obj, line=line, before_name=sql_string(_BEFORE_NAME),
                                plain_number=sql_string(_PLAIN_NUMBER), name_err=JSON_FIELD_NAME_ERR,
                                type_err=JSON_FIELD_TYP_ERR)
    syntax = f"'{JSON_SYNTAX_ERR}'"
    if distinguish_blank:
        syntax = f"CASE WHEN {line} = '' THEN '{JSON_BLANK_ERR}' ELSE '{JSON_SYNTAX_ERR}' END"
    return f"""CASE
  WHEN {obj} IS NULL THEN {syntax}
  WHEN {event} IS NULL THEN '{JSON_LACK_EVENT_NAME_ERR}'
  WHEN {event} NOT IN ({names}) THEN '{JSON_LACK_SCHEMA_ERR}'
  WHEN size({obj}) != size({spec}) THEN '{JSON_FIELD_NUM_ERR}'
  ELSE coalesce(try_element_at(filter({codes}, c -> c IS NOT NULL), -1), {event})
END"""


def classify(lines: DataFrame, registry: Registry, line_col: str = "line",
             key_field: str = DEFAULT_KEY_FIELD, distinguish_blank: bool = False,
             keep_object: bool = False) -> DataFrame:
    """Add a ``verdict`` column to a DataFrame of raw lines.

    With ``keep_object`` the parsed ``_obj`` map stays, so typed columns can be read
    from the same parse (see :func:`typed_columns`).
    """
    df = with_object(lines, line_col, key_field)
    verdict = F.expr(verdict_sql(registry, f"`{line_col}`", OBJ, EVENT, distinguish_blank))
    # The verdict comes out of a one-row generator. A filter on it then stays above
    # the classification; pushed below a plain projection it would be inlined into
    # the scan side and repeat the parse once per reference.
    rest = [c for c in df.columns if c not in (OBJ, EVENT)]
    outputs = [verdict.alias("verdict")] + ([F.col(OBJ).alias(OBJ)] if keep_object else [])
    return df.select(*rest, F.inline(F.array(F.struct(*outputs))))


def typed_columns(registry: Registry, event: str, obj: Column | None = None) -> list[Column]:
    """The event's schema fields, in order, typed from the parsed object by key name."""
    obj = F.col(OBJ) if obj is None else obj
    return [
        jk.typed_value(F.try_element_at(obj, F.lit(f.name)), f.sql_type).alias(f.name)
        for f in registry.fields(event)
    ]


def typed_from_lines(lines: DataFrame, registry: Registry, event: str, line_col: str = "line",
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Type lines already known to be valid ``event`` records (e.g. staged accepted lines).

    Values are bound by key name under the event's schema with ``from_json``, which
    reads straight into the typed columns; on validated lines it agrees with
    :func:`typed_columns` (decimals round half-up, and become null when they do not
    fit) and is cheaper than building a variant first.
    """
    parsed = F.from_json(F.col(line_col), registry.struct(event)).alias("_typed")
    names = [f.name for f in registry.fields(event)]
    return lines.select(*keep, parsed).select(*keep, *[F.col(f"_typed.`{n}`").alias(n) for n in names])
