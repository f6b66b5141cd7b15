"""Explicit schemas for the landed feeds and the tables the loads write.

Reading with these schemas avoids an inference pass and keeps a column's type
stable whatever the data holds.
"""

from pyspark.sql import types as T

S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Business records decoded from landed JSON files, one row per landed line.
BUSINESS_FEED = _struct(
    ("business_id", S), ("name", S), ("full_address", S), ("city", S), ("state", S),
    ("latitude", D), ("longitude", D), ("stars", D), ("review_count", L), ("type", S),
    ("categories", T.ArrayType(S, True)), ("src_file", S), ("src_line", L),
)

# Tips decoded from landed JSON files, one row per landed line.
TIP_FEED = _struct(
    ("user_id", S), ("text", S), ("business_id", S), ("likes", L), ("date", S),
    ("type", S), ("src_file", S), ("src_line", L),
)

# Tips as they arrive on the message stream; value holds one JSON object.
TIP_MESSAGES = _struct(
    ("topic_partition", I), ("msg_offset", L), ("msg_key", S), ("value", S),
    ("ts", T.TimestampType()),
)

# Raw lines of landed business JSON files.
BUSINESS_LINES = _struct(("src_file", S), ("src_line", L), ("line", S))

# Stored business table: one row per business, latest record.
BUSINESS_COLUMNS = [
    "business_id", "full_address", "city", "review_count", "name", "longitude",
    "state", "stars", "latitude", "businesstype", "src_file", "src_line",
]

# Stored tip table: one row per landed line.
TIP_COLUMNS = [
    "user_id", "text", "business_id", "likes", "date", "type_1", "src_file", "src_line",
]

FEEDS = {
    "business_feed": BUSINESS_FEED,
    "tip_feed": TIP_FEED,
    "tip_messages": TIP_MESSAGES,
    "business_lines": BUSINESS_LINES,
    "guide_tips": TIP_FEED,
}
