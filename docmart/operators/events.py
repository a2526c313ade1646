"""Parsing raw click-event records.

Each record's body is JSON text. It is parsed once into a VARIANT, which
keeps the JSON type of every value, so a number in a string field or an
object in the timestamp field can be told apart from a valid value without
a Python UDF. Timestamps come in three forms: ISO-8601 text ending in ``Z``
or a numeric offset, ``{"$date": <ISO text>}`` and
``{"$date": {"$numberLong": <milliseconds>}}``.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRING_FIELDS = ("event_id", "event_type", "details")

# ISO-8601 date-time with a zone designator; seconds and fraction optional.
_ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"
_DIGITS = r"^-?\d{1,19}$"
_MAX_MILLIS = 9_223_372_036_854_775  # beyond it, microseconds overflow a long

_SPACE = re.compile(r"[\s:,]*")  # what stands between the tokens of an object

REASONS = ("not_object", "no_event_id", "no_timestamp", "bad_timestamp", "no_event_type")


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _type_of(value: Column) -> Column:
    return F.schema_of_variant(value)


def _present(value: Column) -> Column:
    """Present with a non-null JSON value."""
    return value.isNotNull() & ~F.is_variant_null(value)


def iso_timestamp(text: Column) -> Column:
    """The time that ISO-8601 text with a zone names; NULL for anything else."""
    ok = text.rlike(_ISO_PATTERN)
    # fill in seconds when the text stops at minutes, so the cast accepts it
    filled = F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(Z|[+-])", "$1:00$2")
    return F.when(ok, filled.try_cast("timestamp"))


def millis_timestamp(text: Column) -> Column:
    """The time that is so many milliseconds after 1970; NULL for anything else."""
    millis = F.when(text.rlike(_DIGITS), text.try_cast("long"))
    return F.timestamp_millis(F.when(millis.between(-_MAX_MILLIS, _MAX_MILLIS), millis))


def decode_timestamp(value: Column) -> Column:
    """Decode one of the three accepted date forms; NULL for anything else."""
    kind = _type_of(value)
    as_text = F.try_variant_get(value, "$", "string")
    date = F.variant_get(value, "$['$date']", "variant")
    date_kind = _type_of(date)
    date_text = F.try_variant_get(date, "$", "string")
    number_long = F.variant_get(date, "$['$numberLong']", "variant")
    nl_kind = _type_of(number_long)
    nl_text = F.try_variant_get(number_long, "$", "string")
    millis = F.when(
        (nl_kind == "STRING") & nl_text.rlike(_DIGITS), nl_text.try_cast("long")
    ).when(nl_kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), nl_text.try_cast("long"))
    return (
        F.when(kind == "STRING", iso_timestamp(as_text))
        .when(kind.startswith("OBJECT") & (date_kind == "STRING"), iso_timestamp(date_text))
        .when(kind.startswith("OBJECT") & date_kind.startswith("OBJECT"), F.timestamp_millis(F.when(millis.between(-_MAX_MILLIS, _MAX_MILLIS), millis)))
    )


def member_text(body: str, name: str) -> str | None:
    """The text of a JSON object's member as it stands in ``body``; the last one counts."""
    decoder, found = json.JSONDecoder(strict=False), None
    at = body.index("{") + 1
    while (at := _SPACE.match(body, at).end()) < len(body) and body[at] != "}":
        key, at = decoder.raw_decode(body, at)
        start = _SPACE.match(body, at).end()
        _, at = decoder.raw_decode(body, start)
        if key == name:
            found = body[start:at]
    return found


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed body and per-field diagnostics to every record.

    Output columns: the input columns, ``is_object``, the four event_logs
    columns and ``<field>_state`` for each field (``ok``, ``missing`` or
    ``invalid``; JSON null counts as missing). Lets the session's VARIANT parser
    accept repeated member names from then on. Records that are parsed already come
    back as they are, so several checks can share one stored parse.
    """
    if "is_object" in lines.columns:
        return lines
    # an object that repeats a member name is still an object; its last value counts
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = F.try_parse_json(F.col("body"))
    staged = lines.select("*", v.alias("_v"))
    vcol = F.col("_v")
    is_object = F.coalesce(_type_of(vcol).startswith("OBJECT"), F.lit(False))
    cols = [F.col(c) for c in lines.columns] + [is_object.alias("is_object")]
    for name in STRING_FIELDS:
        value = _field(vcol, name)
        state = (
            F.when(~_present(value), F.lit("missing"))
            .when(_type_of(value) == "STRING", F.lit("ok"))
            .otherwise(F.lit("invalid"))
        )
        cols.append(
            F.when(state == "ok", F.variant_get(value, "$", "string")).alias(name)
        )
        cols.append(F.when(is_object, state).alias(f"{name}_state"))
    ts_value = _field(vcol, "timestamp")
    decoded = decode_timestamp(ts_value)
    ts_state = (
        F.when(~_present(ts_value), F.lit("missing"))
        .when(decoded.isNotNull(), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )
    cols.append(decoded.alias("event_timestamp"))
    cols.append(F.when(is_object, ts_state).alias("timestamp_state"))
    return staged.select(*cols)


def failure_reason(parsed: DataFrame) -> Column:
    """The first rule a parsed record breaks, or NULL if it can be loaded."""
    return (
        F.when(~F.col("is_object"), F.lit("not_object"))
        .when(F.col("event_id_state") != "ok", F.lit("no_event_id"))
        .when(F.col("timestamp_state") == "missing", F.lit("no_timestamp"))
        .when(F.col("timestamp_state") == "invalid", F.lit("bad_timestamp"))
        .when(F.col("event_type_state") != "ok", F.lit("no_event_type"))
    )


def event_logs(lines: DataFrame) -> DataFrame:
    """One event_logs row per record whose body is a JSON object."""
    parsed = parse_event_lines(lines)
    return parsed.where("is_object").select(
        "event_id", "event_timestamp", "event_type", "details"
    )


def well_formed_events(lines: DataFrame) -> DataFrame:
    """Records that can become event rows, with their arrival columns."""
    parsed = parse_event_lines(lines)
    return parsed.where(failure_reason(parsed).isNull()).select(
        "event_id", "event_timestamp", "event_type", "details", "ingest_seq", "received_at"
    )


def first_arrivals(events: DataFrame) -> DataFrame:
    """Keep each event_id once: the copy with the smallest ingest_seq.

    An aggregate rather than a window, so partial aggregation on the map side
    collapses re-deliveries before the shuffle.
    """
    payload = F.struct("ingest_seq", "event_timestamp", "event_type", "details", "received_at")
    first = events.groupBy("event_id").agg(F.min(payload).alias("_first"))
    return first.select(
        "event_id",
        "_first.event_timestamp",
        "_first.event_type",
        "_first.details",
        "_first.ingest_seq",
        "_first.received_at",
    )
