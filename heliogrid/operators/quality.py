"""Telemetry audits: resent messages, per-installation health and the quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliogrid.functions.timekeys import hour_floor
from heliogrid.sources.telemetry import READING_COLUMNS, quarantine

# Event times before this are a device clock fault.
CLOCK_FLOOR = "2000-01-01 00:00:00"


def accepted_with_digest(parsed: DataFrame) -> DataFrame:
    """Readable readings, once per msg_id, with the SHA-256 digest of their body.

    Bodies are compared through the digest so that only narrow rows are shuffled.
    """
    # Every readable body has a digest; saying so keeps the branches that reuse
    # this frame identical, so Spark shares one parse between them.
    return (parsed.select(*READING_COLUMNS, F.sha2(F.col("body"), 256).alias("digest"), "reason")
            .dropDuplicates(["msg_id"])
            .where(F.col("reason").isNull() & F.col("digest").isNotNull())
            .drop("reason"))


def resend_originals(accepted: DataFrame) -> DataFrame:
    """Per repeated body: the original message (earliest received, then smallest id).

    The original is a decomposable ``min`` over a struct, so a body resent
    millions of times is still combined map-side.
    """
    return (accepted.groupBy("digest")
            .agg(F.min(F.struct("received_at", "msg_id")).alias("o"), F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select("digest", F.col("o.msg_id").alias("original_msg_id"),
                    F.col("o.received_at").alias("original_received_at")))


# One hot body may make up much of the topic, so its messages are dealt over this many
# partitions; only the originals of repeated bodies are copied to each of them.
BODY_SPLITS = 16


def _with_originals(accepted: DataFrame) -> DataFrame:
    """Every message whose body was sent more than once, with the original of that body."""
    splits = F.sequence(F.lit(0).cast("long"), F.lit(BODY_SPLITS - 1).cast("long"))
    originals = resend_originals(accepted).withColumn("split", F.explode(splits))
    dealt = accepted.withColumn("split", F.pmod(F.xxhash64("msg_id"), F.lit(BODY_SPLITS)))
    return dealt.join(originals, ["digest", "split"]).drop("split")


def resent_messages(parsed: DataFrame) -> DataFrame:
    """Messages whose body repeats another accepted message byte for byte.

    Each message joins its body's original; a hot body is spread over several tasks.
    """
    accepted = accepted_with_digest(parsed)
    delay = (F.unix_micros("received_at") - F.unix_micros("original_received_at")) / F.lit(1e6)
    return (_with_originals(accepted)
            .where(F.col("msg_id") != F.col("original_msg_id"))
            .select("msg_id", "original_msg_id", delay.cast("double").alias("delay_seconds")))


def installation_data_quality(parsed: DataFrame) -> DataFrame:
    """Per-installation health: volume, resends, late arrivals, missing measures, clock faults.

    A body names its installation and event time, so an installation's resends are its readings
    less its different bodies.  Readings are counted per body, then per hour, then per
    installation: no reading is joined, and only what is counted is shuffled.
    """
    fault = ((F.col("event_time") < F.lit(CLOCK_FLOOR).cast("timestamp"))
             | (F.col("event_time") > F.col("received_at") + F.expr("INTERVAL 1 DAY")))
    late = F.col("received_at") > F.col("event_time") + F.expr("INTERVAL 1 HOUR")
    flags = {"n_late": late, "n_null_consumed": F.col("consumed").isNull(),
             "n_null_generated": F.col("generated").isNull(), "n_clock_fault": fault}
    accepted = (parsed.select("msg_id", "inst", "event_time", F.unhex(F.sha2(F.col("body"), 256)).alias("digest"), "reason",
                              fault.alias("fault"), *[flag.alias(name) for name, flag in flags.items()])
                .dropDuplicates(["msg_id"])
                .where(F.col("reason").isNull()))

    good_time = F.when(~F.col("fault"), F.col("event_time"))
    bodies = accepted.groupBy("inst", hour_floor(F.col("event_time")).alias("hour_ts"), "digest").agg(
        F.count(F.lit(1)).alias("n_readings"), *[F.count_if(F.col(name)).alias(name) for name in flags],
        F.min(good_time).alias("first_event"), F.max(good_time).alias("last_event"))

    def combined(counts: DataFrame, *keys: str, **more) -> DataFrame:
        return counts.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in ("n_readings", *flags)], *[c.alias(name) for name, c in more.items()],
            F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event"))

    hours = combined(bodies, "inst", "hour_ts", n_bodies=F.count(F.lit(1)))
    return combined(hours, "inst", n_bodies=F.sum("n_bodies"), n_hours=F.count(F.lit(1))).select(
        "inst", "n_readings", (F.col("n_readings") - F.col("n_bodies")).alias("n_resent"), *flags, "n_hours",
        "first_event", "last_event")


def quarantine_summary(parsed: DataFrame) -> DataFrame:
    """Unreadable messages per reason, with the smallest msg_id as an example."""
    return (quarantine(parsed).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.min("msg_id").alias("example_msg_id")))
