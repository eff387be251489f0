"""Decoding stream payloads into typed rows.

The payload is UTF-8 JSON in a binary column.  It is cast to text first
(``from_json`` does not take binary), invalid bytes becoming U+FFFD.  Fields
follow the declared payload schema: a value not of its field's JSON type or
range is NULL, unknown keys are ignored, and a payload that is not a JSON
object yields a row of NULLs, flagged in ``malformed``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlane import schemas


def payload_text(data: Column) -> Column:
    """The payload bytes as text, invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object and nothing else.

    Spark's parser stops after the first value.  So the text must also be the
    only element of an array and the only member of an object: text after the
    object fails one of the two, whatever bracket it begins with.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    member = F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone & member, F.lit(False))


def with_number_texts(text: Column, names: list[str]) -> Column:
    """JSON text in which the numbers of fields ``names`` are quoted.

    ``from_json`` reads a number into a text field by its value (1.50 becomes
    1.5); quoted, it keeps its characters.
    """
    if not names:
        return text
    return F.regexp_replace(text, rf'(?<!\\)("(?:{"|".join(map(re.escape, names))})"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '$1"$2"')


def typed_fields(df: DataFrame, text: Column, schema: StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """The fields of ``schema`` read from JSON ``text``, plus ``malformed``; ``keep`` names columns carried along."""
    texts = [f.name for f in schema.fields if f.dataType.typeName() == "string"]
    parsed = df.select(
        *keep,
        F.from_json(with_number_texts(text, texts), schema, {"allowNonNumericNumbers": "false"}).alias("_p"),
        (~is_json_object(text)).alias("malformed"),
    )
    fields = []
    for f in schema.fields:
        value = F.col(f"_p.{f.name}")
        # A number beyond the range of its type is read as infinite.
        fits = F.abs(value) < F.lit(float("inf")) if f.dataType.typeName() in ("float", "double") else F.lit(True)
        fields.append(F.when(~F.col("malformed") & fits, value).alias(f.name))
    return parsed.select(*keep, *fields, "malformed")


def decode(df: DataFrame, topic: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed payload fields of one entity's records, plus ``malformed``.

    ``keep`` names record columns (``sequence_number``, ``arrival_time``,
    ...) carried along.
    """
    return typed_fields(df, payload_text(F.col("data")), schemas.PAYLOADS[topic], keep)


def records_of(df: DataFrame, topic: str) -> DataFrame:
    """Records of one entity's stream."""
    return df.filter(F.col("stream_name") == schemas.STREAM_NAMES[topic])


# --------------------------------------------------------------------------
# DuckDB statements stating the decode rules over the stream_records table,
# for the tests: a field is read only when its JSON type fits the declared
# type (and an INT only within 32 bits); text fields take any JSON value's
# text; a payload that is not a JSON object gives NULL fields.

_RECORDS_SQL = """
SELECT *, CASE WHEN json_valid(decode(data)) AND json_type(decode(data)) = 'OBJECT' THEN decode(data) END AS obj
FROM stream_records WHERE stream_name = '{stream}'
"""


def _int_sql(field: str) -> str:
    v = f"json_extract_string(obj, '$.{field}')"
    return (
        f"CASE WHEN json_type(obj, '$.{field}') IN ('BIGINT', 'UBIGINT') "
        f"AND TRY_CAST({v} AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST({v} AS INTEGER) END"
    )


def _float_sql(field: str) -> str:
    return (
        f"CASE WHEN json_type(obj, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN CAST(CAST(json_extract_string(obj, '$.{field}') AS DOUBLE) AS FLOAT) END"
    )


def _text_sql(field: str) -> str:
    """A text, or the characters of a number."""
    number = f'"{field}"\\s*:\\s*(-?[0-9][0-9.eE+-]*)'
    return (
        f"CASE WHEN json_type(obj, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN regexp_extract(obj, '{number}', 1) "
        f"ELSE json_extract_string(obj, '$.{field}') END"
    )


# The lenient time rule of ``lenient_time`` for column {c}.
LENIENT_TIME_SQL = r"""CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?')
  THEN try_strptime(replace(substr({c}, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S')
       + to_microseconds(CAST(coalesce(nullif(rpad(substr(regexp_extract({c}, '\.([0-9]+)$', 1), 1, 6), 6, '0'), '000000'), '0') AS BIGINT))
  END"""


def _long_sql(field: str) -> str:
    v = f"json_extract_string(obj, '$.{field}')"
    return f"CASE WHEN json_type(obj, '$.{field}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({v} AS BIGINT) END"


def _double_sql(field: str) -> str:
    return f"CASE WHEN json_type(obj, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(obj, '$.{field}') AS DOUBLE) END"


_PARTS = {"int": _int_sql, "float": _float_sql, "text": _text_sql, "string": _text_sql, "bigint": _long_sql, "double": _double_sql}


def archived_feed_sql(topic: str) -> str:
    """A feed as its declared types read it from the stream's payloads."""
    fields = [f for f in schemas.FEEDS[topic].fields if f.name != "partition"]
    cols = ", ".join(f'{_PARTS[f.dataType.simpleString()](f.name)} AS "{f.name}"' for f in fields)
    return f"SELECT {cols} FROM ({_RECORDS_SQL.format(stream=schemas.STREAM_NAMES[topic])})"


def _decoded_sql(topic: str, fields: list[tuple[str, str]]) -> str:
    from feedlane.schemas import STREAM_NAMES

    cols = ", ".join(f"{_PARTS[kind](name)} AS \"{name}\"" for name, kind in fields)
    return (
        f"SELECT sequence_number, stream_name, shard_id, partition_key, CAST(arrival_time AS TIMESTAMP) AS arrival_time, "
        f"obj IS NULL AS malformed, {cols} FROM ({_RECORDS_SQL.format(stream=STREAM_NAMES[topic])})"
    )


DECODED_PIN_SQL = _decoded_sql(
    "pin",
    [("index", "int")]
    + [(f, "text") for f in ("unique_id", "title", "description", "poster_name", "follower_count", "tag_list",
                             "is_image_or_video", "image_src", "downloaded", "save_location", "category")],
)

DECODED_GEO_SQL = _decoded_sql(
    "geo", [("ind", "int"), ("timestamp", "text"), ("latitude", "float"), ("longitude", "float"), ("country", "text")]
)

DECODED_USER_SQL = _decoded_sql(
    "user", [("ind", "int"), ("first_name", "text"), ("last_name", "text"), ("age", "int"), ("date_joined", "text")]
)
