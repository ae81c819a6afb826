"""Parsing raw log lines into typed events.

Every line falls in exactly one class:

* blank: empty or only white space; skipped;
* accepted: with outer white space trimmed, exactly one JSON object;
* rejected: anything else (truncated JSON, an object followed by more text,
  arrays, bare values such as NaN, HTML); kept in a quarantine table.

Accepted lines become one typed row each.  A JSON number is read as its text,
while JSON null, a missing field, an array or object where text belongs, and
a ``properties`` value that is not an object all give null.  ``product_list``
holds ``properties.product_id`` when it is an array.  ``received_at`` is set
only for the layout of :mod:`shoptrail.functions.times`.  Text is kept
exactly as sent; no trimming or case folding.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail import schema
from shoptrail.functions import json_fields as J
from shoptrail.functions.times import parse_received_at

# Line classes.
BLANK = "blank"
ACCEPTED = "accepted"
REJECTED = "rejected"

_OBJ = "$[0]"


def _parsed(lines: DataFrame) -> DataFrame:
    """Add ``_root`` (the parsed line) and ``line_class``."""
    line_class = (
        F.when(J.is_blank(F.col("line")), F.lit(BLANK))
        .when(J.single_object(F.col("line"), F.col("_root")), F.lit(ACCEPTED))
        .otherwise(F.lit(REJECTED))
    )
    return lines.withColumn("_root", J.wrapped_parse(F.col("line"))).withColumn("line_class", line_class)


def _evaluated_once(lines: DataFrame, *costly: str) -> DataFrame:
    """The same rows, with the ``costly`` columns evaluated once per row.

    The optimizer copies a column's expression into every later filter that
    reads it.  It never does so with the output of a generator, here a
    one-element ``inline``.
    """
    return lines.select(*[c for c in lines.columns if c not in costly], F.inline(F.array(F.struct(*costly))))


def may_hold(line: Column, *texts: str) -> Column:
    """Whether a raw line may hold one of ``texts`` as a JSON name or value.

    It does when the text stands in it, or when some character is escaped.  A
    job that needs only events with such a name or value can leave the other
    lines unparsed.
    """
    return reduce(or_, [line.contains(t) for t in texts], line.contains("\\"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_class`` to a raw line table."""
    return _evaluated_once(_parsed(lines).drop("_root"), "line_class")


# The fields the jobs read, converted in one call per level: the line's
# object to a struct of texts, then ``properties`` likewise (a ``properties``
# value that is not an object converts to null).  Casting to text turns an
# array or object into JSON text, so a field whose text starts with '[' or
# '{' is checked against its JSON type; no other field needs that lookup.
_TOP_FIELDS = "struct<anonymousId string, userId string, receivedAt string, event string, messageId string, properties variant>"
_PROPERTY_FIELDS = "struct<section string, product_id variant, product_type string>"


def _text(texts: Column, name: str, root: Column, path: str) -> Column:
    return J.guarded_text(texts[name], lambda: F.try_variant_get(root, path, "variant"))


def _event_fields(root: Column, top: Column, props: Column, pid_texts: Column, pid_text: Column) -> list[Column]:
    props_value = top["properties"]
    pid = props["product_id"]
    return [
        _text(top, "anonymousId", root, f"{_OBJ}.anonymousId").alias("anonymous_id"),
        _text(top, "userId", root, f"{_OBJ}.userId").alias("user_id"),
        F.col("received_at_text"),
        _text(top, "event", root, f"{_OBJ}.event").alias("event"),
        _text(props, "section", props_value, "$.section").alias("section"),
        J.guarded_text(pid_text, lambda: pid).alias("product_id"),
        J.guarded_text_list(pid_texts, pid).alias("product_list"),
        _text(props, "product_type", props_value, "$.product_type").alias("product_type"),
        _text(top, "messageId", root, f"{_OBJ}.messageId").alias("message_id"),
    ]


def classified_events(lines: DataFrame) -> DataFrame:
    """Every line with its ``line_class`` and, for accepted lines, the typed fields.

    One parse serves the events, the quarantine and the line checks.  The
    result holds no VARIANT column, so it can be cached or written.
    """
    # Each level is a column of its own, so that it is converted once and not once per field.
    read = _parsed(lines).withColumn("_top", F.try_variant_get(F.col("_root"), _OBJ, _TOP_FIELDS))
    read = read.withColumn("_props", F.try_variant_get(F.col("_top.properties"), "$", _PROPERTY_FIELDS))
    read = read.withColumn("received_at_text", _text(F.col("_top"), "receivedAt", F.col("_root"), f"{_OBJ}.receivedAt"))
    read = read.withColumn("received_at", parse_received_at(F.col("received_at_text")))
    read = _evaluated_once(read, "line_class", "_root", "_top", "_props", "received_at_text", "received_at")
    # Few filters read the ids, so they stay plain columns, which jobs without ids do not convert.
    read = read.withColumn("_ids", F.try_variant_get(F.col("_props.product_id"), "$", "array<string>"))
    read = read.withColumn("_id", F.when(F.col("_ids").isNull(), F.try_variant_get(F.col("_props.product_id"), "$", "string")))
    fields = _event_fields(*[F.col(c) for c in ("_root", "_top", "_props", "_ids", "_id")])
    return read.select("file_name", "line_no", "ingested_at", "line", "line_class", *fields, "received_at")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines as typed events, with the extra columns later jobs use.

    Output columns: the typed event columns of ``schema.EVENT_COLUMNS`` plus
    ``received_at_text`` (receivedAt as text), ``message_id``, ``ingested_at``
    and ``line`` (the raw text).
    """
    return accepted_of(classified_events(lines))


def events_and_rejected(lines: DataFrame) -> DataFrame:
    """What the events table and the quarantine need of :func:`classified_events`, small enough to cache: only rejected lines keep their text."""
    text = F.when(F.col("line_class") == REJECTED, F.col("line")).alias("line")
    return classified_events(lines).select(*schema.EVENT_COLUMNS, "line_class", text)


def accepted_of(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("line_class") == ACCEPTED).drop("line_class")


def rejected_of(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("line_class") == REJECTED).select("file_name", "line_no", "line")


def typed_events(parsed: DataFrame) -> DataFrame:
    """Only the typed event columns, in table order."""
    return parsed.select(*schema.EVENT_COLUMNS)


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank nor one JSON object, text unchanged."""
    return classify_lines(lines).where(F.col("line_class") == REJECTED).select("file_name", "line_no", "line")


def line_class_counts(lines: DataFrame) -> DataFrame:
    """Number of lines per class (blank, accepted, rejected)."""
    return classify_lines(lines).groupBy("line_class").agg(F.count(F.lit(1)).alias("lines"))
