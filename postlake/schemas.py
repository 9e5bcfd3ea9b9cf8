"""Schemas of the landed inputs and of the tables the jobs produce.

Field order and camelCase names of the posting are the wire format on the topic.
"""

from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()

POSTING_FIELDS = [
    "jobId", "title", "company", "location", "skills", "applyUrl",
    "description", "requirements", "applyLink",
]
CARD_FIELDS = POSTING_FIELDS[:6]
DETAIL_FIELDS = POSTING_FIELDS[6:]

POSTING = T.StructType(
    [T.StructField(n, S) for n in CARD_FIELDS]
    + [
        T.StructField("description", S),
        T.StructField("requirements", T.ArrayType(S)),
        T.StructField("applyLink", S),
    ]
)
BRONZE = T.StructType(POSTING.fields + [T.StructField("ingest_ts", T.TimestampType())])

ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", S),
    T.StructField("partition", I),
    T.StructField("offset", L),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", I),
])

FEED_RECORD_FIELDS = ["title", "company", "link", "published", "fetched_at"]
FEED_RECORD = T.StructType([T.StructField(n, S) for n in FEED_RECORD_FIELDS])

SEARCH_PAGES = T.StructType([
    T.StructField("crawl_id", L), T.StructField("page_no", I), T.StructField("status", I),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("html", S),
])
SEEN_IDS = T.StructType([T.StructField("jobId", S), T.StructField("run_id", L)])
FEEDS = T.StructType([
    T.StructField("poll_id", L), T.StructField("fetched_at", T.TimestampType()), T.StructField("xml", S),
])

CARD_FACT = T.StructType([
    T.StructField("urn", S), T.StructField("title", S), T.StructField("company", S),
    T.StructField("location", S), T.StructField("href", S), T.StructField("skills_raw", S),
])
CARD_FACTS = T.ArrayType(CARD_FACT)

HEADING = T.StructType([
    T.StructField("raw", S), T.StructField("tight", S), T.StructField("items", T.ArrayType(S)),
])
DETAIL_FACTS = T.StructType([
    T.StructField("nodes", T.ArrayType(S)),
    T.StructField("headings", T.ArrayType(HEADING)),
    T.StructField("first_list", T.ArrayType(S)),
    T.StructField("has_button", T.BooleanType()),
    T.StructField("button_href", S),
])

FEED_ITEM = T.StructType([
    T.StructField("item_pos", I), T.StructField("title", S), T.StructField("author", S),
    T.StructField("link", S), T.StructField("published", S),
])
FEED_ITEMS = T.ArrayType(FEED_ITEM)
