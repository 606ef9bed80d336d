"""Extraction of the seven log members the reports read, from one JSON parse per line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Output column and JSON member name of each field read from a log line.
# The member names are the exact spellings used by the order log producer.
LOG_FIELDS = (
    ("service_name", "serviceName"),
    ("interface_result", "interFacRst"),
    ("business_result", "bussinessRst"),
    ("charge_fee", "chargefee"),
    ("request_id", "requestId"),
    ("notify_time", "receiveNotifyTime"),
    ("province_code", "provinceCode"),
)

# A line is parsed as the first element of an array that ends in a mark: only a single whole document
# leaves the mark in second place.
_MARK = "end of log line"

# Every member is read as text: a JSON string gives its decoded text, a JSON number its digits.
_JSON_SCHEMA = T.ArrayType(
    T.StructType([*[T.StructField(member, T.StringType()) for _, member in LOG_FIELDS], T.StructField(_MARK, T.IntegerType())])
)

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    # Strict JSON: single-quoted strings are not JSON.
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# JSON whitespace around a document.
_JSON_SPACE = "\t\n\r "


def _document(value: Column) -> tuple[Column, Column]:
    """The parsed array of the JSON document and the mark, and whether the text is shaped like one object."""
    text = F.when(value.startswith("\ufeff"), F.substring(value, 2, 2**31 - 1)).otherwise(value)
    doc = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_MARK}":1}}]')), _JSON_SCHEMA, _JSON_OPTIONS)
    bare = F.btrim(text, F.lit(_JSON_SPACE))
    return doc, bare.startswith("{") & bare.endswith("}")


def _object(doc: Column, shape: Column) -> Column:
    """The document's members if it is a single object, else null."""
    return F.when((F.size(doc) == 2) & (F.get(doc, F.lit(1))[_MARK] == 1) & shape, F.get(doc, F.lit(0)))


def _fields(line: Column) -> Column:
    return F.struct(line.isNotNull().alias("parsed"), *[line[member].alias(name) for name, member in LOG_FIELDS])


def log_fields_struct(value: Column) -> Column:
    """A struct of ``parsed`` and the seven log fields, parsed from ``value``.

    ``parsed`` is true only when the text (after one optional leading U+FEFF) is a
    single JSON object. Null, empty or blank text, broken or truncated JSON, arrays
    and bare literals are not objects; their fields are all null. ``{}`` is an object
    whose fields are all null.
    """
    return _fields(_object(*_document(value)))


def with_log_fields(df, value_col: str = "value"):
    """Append ``parsed`` and the seven log fields to ``df``, parsing each line once.

    The JSON document is parsed into a column first; the fields are then unpacked
    by a one-element ``inline`` that reads only that column. The generator is a
    barrier the optimizer does not inline through, so filters and projections
    on the fields never copy the JSON parse: the plan holds one ``from_json``.
    """
    doc, shape = _document(F.col(value_col))
    staged = df.select("*", doc.alias("_doc"), shape.alias("_shape"))
    lines = staged.select(*df.columns, _object(F.col("_doc"), F.col("_shape")).alias("_line"))
    return lines.select("*", F.inline(F.array(_fields(F.col("_line"))))).drop("_line")
