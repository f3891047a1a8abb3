"""Writer schemas from the schema registry table.

The registry holds one row per registered schema version, so it is small
and bounded by how many schema versions exist, not by traffic. It is read
to the driver once per job (with a size guard) so that header checks can
be literal lookups inside the JVM and the body decoder knows each writer's
field order.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.contracts import TOPICS
from clickpulse.sources.landed import SCHEMA_REGISTRY, read_table

# Refuse registries larger than this: a sign of a wrong input, not of traffic.
MAX_SCHEMAS = 100_000

# Avro primitive types the body codec handles.
PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")


def _field_type(t) -> object:
    """A field type as a primitive name or ('union', [branch types])."""
    if isinstance(t, str):
        if t not in PRIMITIVES:
            raise ValueError(f"unsupported Avro type {t!r}")
        return t
    if isinstance(t, list):
        return ("union", [_field_type(b) for b in t])
    if isinstance(t, dict):
        return _field_type(t["type"])
    raise ValueError(f"unsupported Avro type {t!r}")


@dataclass(frozen=True)
class WriterSchema:
    schema_id: int
    subject: str
    version: int
    fields: tuple[tuple[str, object], ...]


class Registry:
    """Writer schemas by id, with subject lookups."""

    def __init__(self, schemas: list[WriterSchema]):
        self.by_id = {s.schema_id: s for s in schemas}

    @classmethod
    def from_frame(cls, frame: DataFrame) -> "Registry":
        rows = frame.select("schema_id", "subject", "version", "schema_type", "schema_text").limit(MAX_SCHEMAS + 1).collect()
        if len(rows) > MAX_SCHEMAS:
            raise ValueError(f"schema registry holds more than {MAX_SCHEMAS} schemas")
        subjects = {c.subject for c in TOPICS}
        schemas = []
        for r in rows:
            fields = ()
            if (r.schema_type or "AVRO").upper() == "AVRO":
                try:
                    doc = json.loads(r.schema_text)
                    fields = tuple((f["name"], _field_type(f["type"])) for f in doc.get("fields", []))
                except (ValueError, KeyError, TypeError, AttributeError):
                    # Other subjects may have any kind of schema; their ids still count as registered.
                    if r.subject in subjects:
                        raise
            schemas.append(WriterSchema(int(r.schema_id), r.subject, int(r.version), fields))
        return cls(schemas)

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Registry":
        return cls.from_frame(read_table(spark, root, SCHEMA_REGISTRY))

    def latest_id(self, subject: str) -> int:
        """Id of the highest version registered under ``subject``."""
        versions = [s for s in self.by_id.values() if s.subject == subject]
        if not versions:
            raise KeyError(f"no schema registered under {subject!r}")
        return max(versions, key=lambda s: s.version).schema_id

    def subject_of(self, schema_id: Column) -> Column:
        """The registered subject of a header id, null when the id is unknown."""
        if not self.by_id:
            return F.lit(None).cast("string")
        pairs = []
        for sid, s in sorted(self.by_id.items()):
            pairs += [F.lit(sid), F.lit(s.subject)]
        return F.try_element_at(F.create_map(*pairs), schema_id)

    def field_plan(self) -> dict[int, tuple[tuple[str, object], ...]]:
        """Writer field lists by id, shipped to the decoding tasks."""
        return {sid: s.fields for sid, s in self.by_id.items()}
