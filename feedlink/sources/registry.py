"""The schema registry: which schema ids a topic's keys and values may use.

The registry table has one row per registered schema version
(``schema_id, subject, version, schema_text, compatibility, registered_at``);
subjects are ``<topic>-key`` and ``<topic>-value``. It is metadata of a fixed,
small size, read once on the driver to build the decoders, the way a schema
string is handed to a codec.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlink.schemas import AVRO_FEEDS, RESULT_TOPIC
from feedlink.sources.topics import table_path

SCHEMA_TOPICS = [*AVRO_FEEDS.values(), RESULT_TOPIC]


@dataclass(frozen=True)
class WriterSchema:
    """A registered record schema: its fields in order as (name, type tag)."""

    schema_id: int
    subject: str
    version: int
    fields: tuple = field(default_factory=tuple)
    defaults: tuple = field(default_factory=tuple)


def _type_tag(avro_type) -> str:
    if isinstance(avro_type, str):
        if avro_type in ("string", "int", "long", "boolean"):
            return avro_type
    if isinstance(avro_type, dict):
        if avro_type.get("type") == "array" and avro_type.get("items") in ("int", "long"):
            return "array_int"
        if avro_type.get("type") in ("string", "int", "long", "boolean"):
            return avro_type["type"]
    raise ValueError(f"unsupported Avro field type: {avro_type!r}")


def parse_schema(schema_id: int, subject: str, version: int, text: str) -> WriterSchema:
    """Parse a record schema into the field layout the codec walks."""
    doc = json.loads(text)
    if doc.get("type") != "record":
        raise ValueError(f"schema {schema_id} is not a record")
    fields = tuple((f["name"], _type_tag(f["type"])) for f in doc["fields"])
    defaults = tuple((f["name"], f["default"]) for f in doc["fields"] if "default" in f)
    return WriterSchema(schema_id, subject, version, fields, defaults)


class Registry:
    """Registered schemas, looked up by id or by subject."""

    def __init__(self, schemas: list[WriterSchema]):
        self.by_id = {s.schema_id: s for s in schemas}

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Registry":
        rows = df.select("schema_id", "subject", "version", "schema_text").collect()
        return cls([parse_schema(r.schema_id, r.subject, r.version, r.schema_text) for r in rows])

    @classmethod
    def load(cls, spark: SparkSession, base: str) -> "Registry":
        """The schemas of the library's own topics, however many subjects the registry holds."""
        subjects = [f"{topic}-{part}" for topic in SCHEMA_TOPICS for part in ("key", "value")]
        return cls.from_frame(spark.read.parquet(table_path(base, "schema_subjects")).where(
            F.col("subject").isin(subjects)))

    def ids_for(self, subject: str) -> dict[int, WriterSchema]:
        """Every registered version of a subject, by schema id."""
        return {i: s for i, s in self.by_id.items() if s.subject == subject}

    def key_ids(self, topic: str) -> dict[int, WriterSchema]:
        return self.ids_for(f"{topic}-key")

    def value_ids(self, topic: str) -> dict[int, WriterSchema]:
        return self.ids_for(f"{topic}-value")

    def id_of(self, subject: str, version: int = 1) -> int:
        """The schema id of one version of a subject."""
        for s in self.by_id.values():
            if s.subject == subject and s.version == version:
                return s.schema_id
        raise KeyError(f"{subject} version {version} is not registered")

    def latest(self, subject: str) -> WriterSchema:
        versions = self.ids_for(subject).values()
        if not versions:
            raise KeyError(f"{subject} is not registered")
        return max(versions, key=lambda s: s.version)
