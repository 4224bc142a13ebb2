"""Landed feed responses: status gate and records.

A response is (fetched_at, status_code, body). Only status 200 with a body
that is valid JSON is ingested. A JSON array body gives one record per
element, a single object one record, ``[]`` none. Bodies are parsed once into
Spark's VARIANT type, so records keep every field whatever the schema, and
typed columns are pulled out afterwards.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from pollwise.functions.json import with_json

ACCEPTED_STATUS = 200

# Metadata of a schema's field: where it is in the record, if not at the top under its own name.
FIELD_PATH = "path"

# The issue record as the feed sends it (fields that are absent are null).
ISSUE_RECORD_SCHEMA = (
    "struct<id:bigint,name:string,slug:string,reason:string,script:string,"
    "categories:array<struct<name:string>>,contactAreas:array<string>,"
    "outcomeModels:array<struct<label:string,status:string>>,active:boolean,createdAt:string,"
    "stats:struct<calls:bigint>,meta:struct<source:struct<region:string>,priority:bigint>,urgency:bigint>"
)


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Each landed response once; responses landed twice are identical rows."""
    return responses.dropDuplicates()


def is_accepted(status: str = "status_code") -> Column:
    """True exactly for status 200; null and every other code give false."""
    return F.col(status).eqNullSafe(F.lit(ACCEPTED_STATUS))


def status_gate(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct responses into (accepted, rejected) by HTTP status only."""
    tagged = distinct_responses(responses).withColumn("accepted", is_accepted())
    return tagged.where("accepted"), tagged.where(~F.col("accepted"))


def with_payload(responses: DataFrame, body: str = "body") -> DataFrame:
    """Add ``payload``, the body parsed to VARIANT (null when not valid JSON)."""
    return with_json(responses, body, "payload")


def payload_records(payload: Column, text: Column) -> Column:
    """A parsed payload -> array of record variants; an object body is one record."""
    as_list = F.try_variant_get(payload, "$", "array<variant>")
    single = F.when(text.rlike(r"^\s*\{"), F.array(payload))
    return F.coalesce(as_list, single)


def triaged(responses: DataFrame) -> DataFrame:
    """Distinct responses with ``payload`` and ``reason``: null when ingestible,
    else bad_status (not 200, or no status) or invalid_json."""
    parsed = with_payload(distinct_responses(responses))
    reason = F.when(~is_accepted(), F.lit("bad_status")).when(F.col("payload").isNull(), F.lit("invalid_json"))
    return parsed.withColumn("reason", reason)


def ingestible(responses: DataFrame, already_triaged: bool = False) -> DataFrame:
    """Distinct accepted responses whose body is valid JSON, with ``payload``."""
    tagged = responses if already_triaged else triaged(responses)
    return tagged.where(F.col("reason").isNull()).drop("reason")


def rejected_responses(responses: DataFrame, already_triaged: bool = False) -> DataFrame:
    """Distinct responses not ingested, with the reason: bad_status or invalid_json."""
    tagged = responses if already_triaged else triaged(responses)
    return tagged.where(F.col("reason").isNotNull()).select("fetched_at", "status_code", "body", "reason")


def response_records(responses: DataFrame, stamp: str = "fetched_at", body: str = "body",
                     dedupe: bool = True) -> DataFrame:
    """One row per record of each ingestible response: (``stamp``, ``record`` variant).

    ``dedupe=False`` skips removing responses landed twice, for consumers
    (such as maxima) that a repeat cannot change; on a stream that avoids
    keeping every response seen in state.
    """
    source = distinct_responses(responses) if dedupe else responses
    good = with_payload(source).where(is_accepted() & F.col("payload").isNotNull())
    return good.select(F.col(stamp), F.explode(payload_records(F.col("payload"), F.col(body))).alias("record"))


def typed_record(record: Column | str = "record", schema: str | StructType = ISSUE_RECORD_SCHEMA) -> Column:
    """The record as a typed struct; missing fields are null, unknown fields are left out.

    Each top-level field is extracted on its own, so one field of an
    unexpected type yields null for that field only.
    """
    record = F.col(record) if isinstance(record, str) else record
    return F.struct(*[
        record_field(record, f.metadata.get(FIELD_PATH, [f.name]), _ddl(f.dataType)).alias(f.name)
        for f in _struct_type(schema).fields
    ])


def record_field(record: Column, path: list[str], ddl: str) -> Column:
    """The value at ``path`` of a record; names may hold any character."""
    for name in path[:-1]:
        record = record_field(record, [name], "variant")
    if re.fullmatch(r"[\w -]+", path[-1]):
        return F.try_variant_get(record, f"$['{path[-1]}']", ddl)
    members = F.try_variant_get(record, "$", "map<string,variant>")
    return F.try_variant_get(F.try_element_at(members, F.lit(path[-1])), "$", ddl)


def _ddl(data_type: DataType) -> str:
    """The type as DDL, with field names quoted."""
    if isinstance(data_type, StructType):
        quoted = (f"`{f.name.replace('`', '``')}`:{_ddl(f.dataType)}" for f in data_type.fields)
        return f"struct<{','.join(quoted)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{_ddl(data_type.elementType)}>"
    return data_type.simpleString()


def open_record_schema(records: DataFrame, record: str = "record", declared: str = ISSUE_RECORD_SCHEMA,
                       taken: Sequence[str] = ()) -> StructType:
    """``declared`` with a text field for every further field of the records, at any depth of nested objects.

    Lists are JSON text. Fields are text because batches are stored one after the
    other, and a type taken from one of them might not suit the next. An added field
    is named by its path, joined with ``_``. If a column can't have that name, because
    of its characters or because ``taken`` or a declared field has it already, a
    number made from the path is added. That number is the same in every batch.
    """
    text = records.agg(F.schema_of_variant_agg(record)).first()[0]
    seen = _struct_type(_variant_schema_to_ddl(text)) if text and text.startswith("OBJECT<") else StructType()
    known = _struct_type(declared)
    names = {"_".join(path).lower() for path in _leaf_paths(known)} | {name.lower() for name in taken}
    fields = list(known.fields)
    for path in sorted(_added_paths(known, seen)):
        plain = "_".join(path)
        name = re.sub(r"[^\w-]", "_", plain)
        if name != plain or not name or name.lower() in names:
            name += f"_{zlib.crc32(json.dumps(path).encode()):08x}"
        names.add(name.lower())
        fields.append(StructField(name, StringType(), metadata={FIELD_PATH: path}))
    return StructType(fields)


def _leaf_paths(schema: StructType) -> list[list[str]]:
    """The paths of all fields that aren't objects with fields of their own."""
    paths = []
    for f in schema.fields:
        below = _leaf_paths(f.dataType) if isinstance(f.dataType, StructType) else []
        paths += [[f.name, *path] for path in below] or [[f.name]]
    return paths


def _added_paths(declared: StructType, seen: StructType) -> list[list[str]]:
    """Paths of the fields ``seen`` that ``declared`` lacks."""
    known = {f.name: f.dataType for f in declared.fields}
    paths = []
    for f in seen.fields:
        if f.name not in known:
            paths += [[f.name, *path] for path in _leaf_paths(f.dataType)] if isinstance(f.dataType, StructType) and f.dataType.fields else [[f.name]]
        elif isinstance(f.dataType, StructType) and isinstance(known[f.name], StructType):
            paths += [[f.name, *path] for path in _added_paths(known[f.name], f.dataType)]
    return paths


def infer_record_schema(records: DataFrame, record: str = "record", declared: str | None = ISSUE_RECORD_SCHEMA) -> str:
    """The struct type of all records, as DDL, with ``declared`` fields' types laid over it.

    ``schema_of_variant_agg`` merges the shapes of every record in one
    aggregate (partial per task, a single row at the end). Fields never seen
    but declared (say, a field that appears later) are kept; fields seen but
    not declared are added with their inferred type, so nothing in the
    records is silently dropped. A field whose values are always null is
    typed as a string.
    """
    text = records.agg(F.schema_of_variant_agg(record)).first()[0]
    inferred = _struct_type(_variant_schema_to_ddl(text)) if text and text.startswith("OBJECT") else StructType()
    known = _struct_type(declared) if declared else StructType()
    fields = {f.name: f for f in inferred.fields}
    for f in known.fields:
        fields[f.name] = f
    ordered = [f for f in known.fields] + [f for name, f in fields.items() if name not in known.fieldNames()]
    return StructType(ordered).simpleString()


def _variant_schema_to_ddl(text: str) -> str:
    """schema_of_variant spells structs OBJECT<...> and all-null values VOID; quoted names stay as they are."""
    spelled = {"OBJECT": "STRUCT", "VOID": "STRING"}
    return re.sub(r"`(?:[^`]|``)*`|\bOBJECT(?=<)|\bVOID(?=[,>]|$)", lambda m: spelled.get(m[0], m[0]), text)


def _struct_type(schema: str | StructType) -> StructType:
    parsed = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    if not isinstance(parsed, StructType):
        raise ValueError(f"record schema must be a struct, got {schema}")
    return parsed


def field_json(record: Column | str, field: str) -> Column:
    """A record field re-encoded as JSON text; the text ``null`` for null or missing."""
    record = F.col(record) if isinstance(record, str) else record
    value = F.try_variant_get(record, f"$['{field}']", "variant")
    return F.coalesce(F.to_json(value), F.lit("null"))
