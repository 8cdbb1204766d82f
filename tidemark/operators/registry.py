"""The schema registry: which fields, in which order and of which type, each event carries."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidemark.session import bounded_rows

# A registry describes schemas, not data; it never grows with the log volume.
MAX_REGISTRY_FIELDS = 100_000

_DECIMAL = re.compile(r"^decimal\((\d+),\s*(\d+)\)$")


@dataclass(frozen=True)
class Field:
    name: str
    type: str  # 'string', 'int' (32-bit), 'long' (64-bit) or 'decimal(p,s)'
    pos: int
    optional: bool = False  # counts as part of the schema only in lines that have its key

    def spark_type(self) -> T.DataType:
        if self.type == "string":
            return T.StringType()
        if self.type == "int":
            return T.IntegerType()
        if self.type == "long":
            return T.LongType()
        m = _DECIMAL.match(self.type)
        if m:
            return T.DecimalType(int(m.group(1)), int(m.group(2)))
        raise ValueError(f"unsupported field type {self.type!r} for field {self.name!r}")

    @property
    def sql_type(self) -> str:
        return self.spark_type().simpleString()


@dataclass(frozen=True)
class Registry:
    """Event name -> fields in schema order. Names compare exactly (case and spaces count)."""

    events: dict[str, tuple[Field, ...]]

    @classmethod
    def from_table(cls, df: DataFrame) -> "Registry":
        """Build a registry from rows (event_name, field_pos, field_name, field_type).

        Copies of a row are ignored; two different rows for the same position are refused.
        """
        # Copies of a row are dropped here rather than with a distributed distinct:
        # the table is small and bounded, so one scan job is all it needs.
        rows = bounded_rows(
            df.select("event_name", "field_pos", "field_name", "field_type"),
            MAX_REGISTRY_FIELDS,
            "schema registry",
        )
        by_event: dict[str, dict[int, Field]] = {}
        for r in rows:
            fields = by_event.setdefault(r["event_name"], {})
            f = Field(r["field_name"], r["field_type"].strip().lower(), int(r["field_pos"]))
            if f.pos in fields and fields[f.pos] != f:
                raise ValueError(f"registry has two fields at {r['event_name']}[{f.pos}]")
            fields[f.pos] = f
        events = {}
        for name, fields in by_event.items():
            ordered = tuple(fields[p] for p in sorted(fields))
            names = [f.name for f in ordered]
            if len(set(names)) != len(names):
                raise ValueError(f"registry repeats a field name in event {name!r}")
            for f in ordered:
                f.spark_type()
            events[name] = ordered
        return cls(events)

    @classmethod
    def from_dict(cls, spec: dict[str, list[tuple[str, str]]]) -> "Registry":
        """Build a registry from ``{event: [(field, type), ...]}`` in schema order."""
        return cls({e: tuple(Field(n, t, i) for i, (n, t) in enumerate(fs)) for e, fs in spec.items()})

    def with_field(self, name: str, type: str) -> "Registry":
        """The same events with one more field after the last of each."""
        return Registry({e: (*fs, Field(name, type, fs[-1].pos + 1 if fs else 0)) for e, fs in self.events.items()})

    def on(self, date: str) -> "Registry":
        """The schemas valid for a delivery of ``date``."""
        return self

    @property
    def names(self) -> list[str]:
        return sorted(self.events)

    def fields(self, event: str) -> tuple[Field, ...]:
        return self.events[event]

    def struct(self, event: str) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.spark_type(), True) for f in self.fields(event)])

    def table_struct(self, event: str) -> T.StructType:
        """The event table's layout: schema fields in order, then the string partition column."""
        return T.StructType(self.struct(event).fields + [T.StructField("part_dt", T.StringType(), True)])


class DatedRegistry(Registry):
    """Schemas that change from a date on, over one set of tables.

    As a registry it describes the tables: every field that any version has, in the wider of its
    integer types. Lines are judged by the version that is valid on their delivery date.
    """

    def __init__(self, versions: dict[str, Registry]):
        """``versions`` by the date from which they are valid, compared as text."""
        object.__setattr__(self, "versions", dict(sorted(versions.items())))
        events: dict[str, dict[str, Field]] = {}
        for registry in reversed(self.versions.values()):
            for event, fields in registry.events.items():
                merged = events.setdefault(event, {})
                for f in fields:
                    merged[f.name] = f if f.name not in merged else _wider(event, merged[f.name], f)
        super().__init__({e: tuple(fs.values()) for e, fs in events.items()})

    @classmethod
    def from_table(cls, df: DataFrame) -> "DatedRegistry":
        """Build a registry from rows (valid_from, event_name, field_pos, field_name, field_type,
        optional); each ``valid_from`` starts a complete version."""
        rows = bounded_rows(df, MAX_REGISTRY_FIELDS, "schema registry")
        versions: dict[str, dict[str, dict[int, Field]]] = {}
        for r in rows:
            f = Field(r["field_name"], r["field_type"].strip().lower(), int(r["field_pos"]), bool(r["optional"]))
            known = versions.setdefault(r["valid_from"], {}).setdefault(r["event_name"], {}).setdefault(f.pos, f)
            if known != f:
                raise ValueError(f"registry has two fields at {r['event_name']}[{f.pos}]")
        return cls({date: Registry({e: tuple(fs[p] for p in sorted(fs)) for e, fs in events.items()})
                    for date, events in versions.items()})

    def on(self, date: str) -> Registry:
        valid = [registry for start, registry in self.versions.items() if start <= date]
        if not valid:
            raise ValueError(f"no schemas are valid on {date}")
        return valid[-1]


def _wider(event: str, a: Field, b: Field) -> Field:
    """The one of two versions of a field that holds the values of both."""
    if a.type == b.type or (a.type, b.type) == ("long", "int"):
        return a
    if (a.type, b.type) == ("int", "long"):
        return b
    raise ValueError(f"{event}.{a.name} changes from {b.type} to {a.type}; one table can't hold both")
