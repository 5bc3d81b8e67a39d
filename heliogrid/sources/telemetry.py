"""Meter telemetry: landed topic messages to typed readings and a quarantine.

A message body is JSON, either flat
``{"guid", "Location", "eventTime", "consumed", "generated"}`` or nested with the
measures under ``payload.data``.  Each body is parsed once with a declared schema;
measures are declared as text so that numbers and quoted numbers read alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliogrid.functions.timekeys import parse_event_time

# A body is read as the only element of an array, so that text after the object is an error.
# The payload stays text: a message whose payload is no object is still a message.
MESSAGE_SCHEMA = ("array<struct<guid: string, Location: string, eventTime: string, "
                  "consumed: string, generated: string, payload: string>>")
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
# How a number, a truth value, an object or an array reads once it has become text.
MAYBE_NOT_TEXT = r"^([-0-9.eE+]+|true|false|[\[{].*)$"
PLAIN_NUMBER = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"

READING_COLUMNS = ("msg_id", "inst", "location", "event_time", "consumed", "generated", "received_at")

# Quarantine reasons, in the order they are tested.
NOT_OBJECT = "not_object"
MISSING_GUID = "missing_guid"
BAD_TIME = "bad_time"


def _measure(flat: Column, nested: Column) -> Column:
    """The top-level value when present and non-null, else the nested one, as a double."""
    value = F.coalesce(flat, nested)
    return F.when(value.rlike(PLAIN_NUMBER), value.try_cast("double"))


def parse_messages(raw: DataFrame) -> DataFrame:
    """Parse every landed message; ``reason`` is null for a readable reading.

    Input columns: ``msg_id, received_at, body``.  Output: the reading columns plus
    ``body`` and ``reason``.  Rows that repeat a msg_id are not removed here.
    """
    messages = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), MESSAGE_SCHEMA, JSON_OPTIONS)
    # The parse sits in a one-element Generate: filters on its fields (such as
    # the reason) are never pushed below it, so Catalyst cannot inline the
    # parse into a pushed-down condition and each body is parsed exactly once.
    # Landed messages always carry an id; stating it here keeps every use of the
    # parsed frame identical, so Spark can reuse its exchanges across branches.
    parsed = (raw.where(F.col("msg_id").isNotNull())
              .select("msg_id", "received_at", "body", F.explode(F.array(messages)).alias("all"))
              .select("msg_id", "received_at", "body", F.size("all").alias("n"), F.get("all", F.lit(0)).alias("m")))
    is_object = (F.col("n") == 1) & F.col("m").isNotNull()
    # Only an id that might have been something else is looked up with its type.
    typed = F.schema_of_variant(F.try_variant_get(F.try_parse_json("body"), "$.guid", "variant"))
    guid = F.when(~F.col("m.guid").rlike(MAYBE_NOT_TEXT) | (typed == "STRING"), F.col("m.guid"))
    event_time = parse_event_time(F.col("m.eventTime"))
    reason = (F.when(~is_object, F.lit(NOT_OBJECT))
              .when(guid.isNull() | (guid == ""), F.lit(MISSING_GUID))
              .when(event_time.isNull(), F.lit(BAD_TIME)))
    return parsed.select(
        "msg_id",
        guid.alias("inst"),
        F.col("m.Location").alias("location"),
        event_time.alias("event_time"),
        _measure(F.col("m.consumed"), F.get_json_object("m.payload", "$.data.consumed")).alias("consumed"),
        _measure(F.col("m.generated"), F.get_json_object("m.payload", "$.data.generated")).alias("generated"),
        "received_at",
        "body",
        reason.alias("reason"),
    )


def readings(parsed: DataFrame) -> DataFrame:
    """Readable readings, one row per msg_id (landed copies of a batch count once).

    Copies share a msg_id, so hashing on it spreads even a hot installation
    evenly.  The copies collapse before the readability filter: a filter on an
    aggregate's output stays above it, so each body is parsed exactly once
    instead of once per reference in the pushed-down condition.
    """
    return (parsed.select(*READING_COLUMNS, "reason")
            .dropDuplicates(["msg_id"])
            .where(F.col("reason").isNull())
            .drop("reason"))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Unreadable messages, once per msg_id, with the body and the first failing reason."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("msg_id", "received_at", "body", "reason")
            .dropDuplicates(["msg_id"]))


def require_readable(parsed: DataFrame) -> DataFrame:
    """Fail-fast mode: raise on the first unreadable message, else return ``parsed``."""
    bad = (parsed.where(F.col("reason").isNotNull())
           .select("msg_id", "reason").limit(1).collect())
    if bad:
        raise ValueError(f"unreadable telemetry message {bad[0]['msg_id']}: {bad[0]['reason']}")
    return parsed


def parse_telemetry(raw: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Typed readings from landed messages; ``on_error='fail'`` raises on a bad message."""
    parsed = parse_messages(raw)
    if on_error == "fail":
        require_readable(parsed)
    elif on_error != "quarantine":
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    return readings(parsed)
