"""Declared schemas of every input and output table.

Inputs are always read with these schemas, never inferred, so a file with a
drifted type fails loudly at the scan instead of deep inside a job.
"""

from pyspark.sql import types as T

FEED_ACTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("os", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

MESSAGE_ACTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("os", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

# The user-day table as the old append-only load stored it: ids and dates as
# text, attributes as unsigned integers with 0 / '' standing for "unknown".
USER_DAY_STORED = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("event_date", T.StringType()),
    T.StructField("gender", T.LongType()),
    T.StructField("age", T.LongType()),
    T.StructField("os", T.StringType()),
    T.StructField("likes", T.LongType()),
    T.StructField("views", T.LongType()),
    T.StructField("messages_sent", T.LongType()),
    T.StructField("users_sent", T.LongType()),
    T.StructField("messages_received", T.LongType()),
    T.StructField("users_received", T.LongType()),
])

# The typed per-user daily activity table.
USER_DAY = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("os", T.StringType()),
    T.StructField("likes", T.LongType()),
    T.StructField("views", T.LongType()),
    T.StructField("messages_sent", T.LongType()),
    T.StructField("users_sent", T.LongType()),
    T.StructField("messages_received", T.LongType()),
    T.StructField("users_received", T.LongType()),
])

METRIC_SERIES = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType()),
])

EXPORT_LINES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("query_kind", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SENT_MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("as_of", T.TimestampNTZType()),
    T.StructField("metric", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("sent_at", T.TimestampNTZType()),
])

# Texts waiting to be posted by the report and alert bots.
OUTBOX = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("as_of", T.TimestampNTZType()),
    T.StructField("metric", T.StringType()),
    T.StructField("text", T.StringType()),
])

INTRADAY = T.StructType([
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("date", T.DateType()),
    T.StructField("hm", T.StringType()),
    T.StructField("user_feed", T.LongType()),
    T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("cr", T.DoubleType()),
    T.StructField("user_message", T.LongType()),
    T.StructField("message", T.LongType()),
])

# The six measures of the user-day table, in their stored order.
MEASURES = ["likes", "views", "messages_sent", "users_sent", "messages_received", "users_received"]

# The three attributes a user-day row is sliced by.
ATTRIBUTES = ["gender", "os", "age"]

# The six 15-minute metrics, in the order the alert job checks them.
INTRADAY_METRICS = ["user_feed", "views", "likes", "cr", "user_message", "message"]
