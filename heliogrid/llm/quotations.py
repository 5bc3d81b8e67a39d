"""Rebuild conversations from messages that quote each other, with column expressions only.

A reply repeats what it answers behind ``>`` marks, one mark per level.  The own lines of
every message are indexed under hashes of their normalised text, the quoted lines of every
message look themselves up there, and the message that covers most of the directly quoted
text is the one replied to; where that is missing, the next deeper quotation decides.  Following these links upwards gives each message its
conversation and depth; the quotes themselves are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliogrid.llm.frames import let, stored
from heliogrid.llm.links import chain_roots

QUOTE_MARKS = r"^((?:[ \t]*>)+)[ \t]?"
# A line that only introduces a quotation, such as "On Monday Ana wrote:".
ATTRIBUTION = r"(?i)^\s*(on|el|le|am)\b.{0,200}\b(wrote|escribió|a écrit|schrieb)\s*:\s*$"


def quoted_lines(text: Column) -> Column:
    """The lines of a message as an array of ``level`` (0: own words) and ``body``."""
    def line(raw: Column) -> Column:
        marks = F.regexp_extract(raw, QUOTE_MARKS, 1)
        return F.struct(F.char_length(F.regexp_replace(marks, "[^>]", "")).alias("level"),
                        F.regexp_replace(raw, QUOTE_MARKS, "").alias("body"))
    return F.transform(F.split(text, r"\r?\n"), line)


def _normalised(lines: Column, level: int | Column) -> Column:
    """Lower-cased words of the non-blank lines at one level, line by line."""
    bodies = F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: F.trim(
        F.regexp_replace(F.lower(x["body"]), r"[\s\p{Punct}]+", " ")))
    return F.filter(bodies, lambda body: body != "")


def _quotes(lines: Column) -> Column:
    """The passage at every quote level with the passage it answers, one level deeper."""
    levels = F.array_distinct(F.transform(F.filter(lines, lambda x: x["level"] > 0), lambda x: x["level"]))
    return F.transform(levels, lambda level: F.struct(
        level.alias("level"), _normalised(lines, level).alias("quoted"), _normalised(lines, level + 1).alias("above")))


def _keys(lines: Column, above: Column) -> Column:
    """Hash keys of a passage: whole with the passage it answers, whole, and line by line.

    The weight is the length of text that a shared key covers; a whole passage outweighs
    its lines, and one in the same context outweighs both.
    """
    whole, context = F.array_join(lines, "\n"), F.array_join(above, "\n")
    size = F.char_length(whole).cast("long")
    each = F.transform(lines, lambda body: F.struct(
        F.xxhash64(F.lit("line"), body).alias("key"), F.char_length(body).cast("long").alias("weight")))
    blocks = F.array(F.struct(F.xxhash64(F.lit("context"), whole, context).alias("key"), (size * 4).alias("weight")),
                     F.struct(F.xxhash64(F.lit("whole"), whole).alias("key"), (size * 2).alias("weight")))
    return F.when(F.size(lines) > 0, F.concat(blocks, each)).otherwise(F.slice(blocks, 1, 0))


def _latest_originals(own: DataFrame, asked: DataFrame) -> DataFrame:
    """Join every asked key to the latest earlier message that has it.

    Both sides have ``message_id``, ``key`` and ``range``, which ascends with the id.  Ranges are
    searched apart and then told the last message before them, so a very common key is dealt
    over as many tasks as there are ranges.
    """
    rows = stored(own.unionByName(asked, allowMissingColumns=True), "originals")
    sent = F.when(F.col("weight").isNull(), F.col("message_id"))
    within = Window.partitionBy("key", "range").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("key", "range").agg(F.max(sent).alias("last")).select(
        "key", "range", F.max("last").over(before).alias("before"))
    return (rows.withColumn("latest", F.max(sent).over(within)).filter("weight IS NOT NULL").join(ranges, ["key", "range"])
            .withColumn("original_id", F.coalesce("latest", "before")).filter("original_id IS NOT NULL"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Find what each message replies to and return its own words in reply order.

    ``messages`` has ``message_id`` (ascending with the time sent) and ``text``; other columns
    are ignored.  Returns ``message_id``, ``conversation_id`` (the message that began it),
    ``parent_id`` (null there), ``depth`` (replies since then) and ``text`` without quotes and
    their introductions.  Ordering by ``conversation_id, depth, message_id`` reads a
    conversation so that every message follows the one it answers.

    Of equal texts the latest sent before the quotation is the original, so conversations that
    open alike stay apart.  A quotation whose original is missing or was
    sent later links to nothing; a message without any other quotation begins a conversation.  A null text counts as
    empty; rows without an id are left out; of rows repeating an id the greatest text stays.
    """
    unique = messages.filter("message_id IS NOT NULL").groupBy("message_id").agg(
        F.max(F.coalesce("text", F.lit(""))).alias("text"))
    parsed = stored(unique.select("message_id", let(quoted_lines(F.col("text")), lambda lines: F.struct(
        F.array_join(F.transform(F.filter(lines, lambda x: (x["level"] == 0) & ~x["body"].rlike(ATTRIBUTION)),
                                 lambda x: x["body"]), "\n").alias("own_text"),
        _normalised(F.filter(lines, lambda x: ~x["body"].rlike(ATTRIBUTION)), 0).alias("own"),
        _normalised(lines, 1).alias("quoted"),
        _quotes(lines).alias("quotes"))).alias("m")).select("message_id", "m.*")
        .repartitionByRange("message_id").withColumn("range", F.spark_partition_id()), "messages")

    own = parsed.select("message_id", "range", F.explode(_keys(F.col("own"), F.col("quoted"))).alias("k")).select(
        "message_id", "range", "k.key")
    asked = parsed.select("message_id", "range", F.explode("quotes").alias("q")).select(
        "message_id", "range", "q.level", F.explode(_keys(F.col("q.quoted"), F.col("q.above"))).alias("k")).select(
        "message_id", "range", "level", "k.key", "k.weight")
    covered = _latest_originals(own, asked).groupBy("message_id", "level", "original_id").agg(F.sum("weight").alias("covered"))
    parents = covered.groupBy("message_id").agg(
        F.min_by("original_id", F.struct("level", -F.col("covered"), -F.col("original_id"))).alias("parent_id"))

    linked = stored(parsed.select("message_id").join(parents, "message_id", "left"), "replies")
    chains = chain_roots(linked.select(F.col("message_id").alias("node"), F.col("parent_id").alias("parent")))
    return (parsed.select("message_id", F.trim("own_text").alias("text")).join(linked, "message_id")
            .join(chains.withColumnRenamed("node", "message_id"), "message_id")
            .select("message_id", F.col("root").alias("conversation_id"), "parent_id", "depth", "text"))
