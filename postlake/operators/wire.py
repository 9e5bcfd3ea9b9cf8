"""The topic's wire format: postings to keyless JSON messages and messages back to postings.

Decoding is one native ``from_json`` per message with the fixed posting
schema; values that are not one valid JSON object decode to nine NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import mark_numbers, object_ok, one_value, parse_object, parse_object_of, unmark_numbers, utf8_text
from postlake.schemas import CARD_FIELDS, FEED_RECORD_FIELDS, POSTING_FIELDS

POSTING = (
    "struct<jobId: string, title: string, company: string, location: string, skills: string, applyUrl: string, "
    "description: string, requirements: array<string>, applyLink: string>"
)
KEEP_NULLS = {"ignoreNullFields": "false"}
DEFAULT_TOPIC = "jobs"


def posting_payload(route: Column) -> Column:
    """The message text of a posting: six card keys, plus the three detail keys unless route is none."""
    card = F.to_json(F.struct(*[F.col(c) for c in CARD_FIELDS]), KEEP_NULLS)
    full = F.to_json(F.struct(*[F.col(c) for c in POSTING_FIELDS]), KEEP_NULLS)
    return F.when(route == F.lit("none"), card).otherwise(full)


def encode_posting_messages(postings: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One keyless UTF-8 message per enriched posting."""
    return postings.select(
        "jobId",
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(posting_payload(F.col("route")), "UTF-8").alias("value"),
    )


def decode(messages: DataFrame, *keep: str, value: str = "value") -> DataFrame:
    """The columns ``keep`` and the nine posting fields of each message; all nine NULL unless it is one JSON object.

    Spark's JSON reader rewrites numbers (1.50 becomes 1.5, long ones lose digits), so they
    are marked before and restored after each message is read.
    """
    read = messages.select(*keep, parse_object_of(mark_numbers(utf8_text(F.col(value))), POSTING).alias("_read"))
    fields = {f: unmark_numbers(F.col("_read")[f]) for f in POSTING_FIELDS}
    fields["requirements"] = F.transform(F.col("_read")["requirements"], unmark_numbers)
    return read.select(*keep, *[fields[f].alias(f) for f in POSTING_FIELDS])


def of_topic(envelopes: DataFrame, topic: str | None) -> DataFrame:
    return envelopes if topic is None else envelopes.where(F.col("topic") == F.lit(topic))


def decode_postings(envelopes: DataFrame, topic: str | None = DEFAULT_TOPIC, extra: tuple = ()) -> DataFrame:
    """One row per message: position and the nine posting fields."""
    return decode(of_topic(envelopes, topic), "topic", "partition", "offset", *extra)


def bad_reason(value: Column) -> Column:
    """Why a message is not a usable posting object, or NULL when it is one."""
    text = F.make_valid_utf8(value.cast("string"))
    read = parse_object_of(text, "struct<jobId: variant>")
    has_id = F.coalesce(F.schema_of_variant(read["jobId"]) == F.lit("STRING"), F.lit(False))
    return (
        F.when(value.isNull(), "null_value")
        .when(F.length(value) == 0, "empty")
        .when(~F.is_valid_utf8(value.cast("string")), "bad_utf8")
        .when(has_id, None)
        .when(read.isNotNull(), "no_job_id")
        .when(one_value(text), "not_object")
        .otherwise("bad_json")
    )


def quarantine_bad_messages(envelopes: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Messages that are not a usable posting object, verbatim, each with its first failing reason."""
    env = of_topic(envelopes, topic).withColumn("reason", bad_reason(F.col("value")))
    return env.where(F.col("reason").isNotNull())


def decode_feed_messages(envelopes: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Feed-shaped messages on the posting topic (a ``link`` key and no ``jobId`` key) as feed records."""
    env = of_topic(envelopes, topic)
    text = utf8_text(F.col("value"))
    keys = parse_object(text, "jobId variant, link variant")
    values = parse_object(text, ", ".join(f"{f} string" for f in FEED_RECORD_FIELDS))
    feed = object_ok(text, keys) & keys["link"].isNotNull() & keys["jobId"].isNull()
    return env.where(feed).select(
        "topic", "partition", "offset", *[values[f].alias(f) for f in FEED_RECORD_FIELDS]
    )
