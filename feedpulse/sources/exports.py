"""Parsing of archived extract responses: raw tab-separated bodies stored one
line per row (response_id, query_kind, fetched_at, line_no, line).

A body is usable iff its first line, less one trailing carriage return, is
exactly the feed or the message header.  Each later non-empty line of a
usable body becomes a typed row when it has the header's field count and
every field is well formed; otherwise it goes to the rejects with a reason.
Lines of unusable bodies (error texts, HTML) are rejected as 'not_data'.

The work is a join of every line with its body's header verdict (one row per
body, broadcast by adaptive execution when small) followed by column
expressions; no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column names of the two extract bodies, in the order their header lists them.
FEED_FIELDS = ["user_id", "event_date", "gender", "age", "os", "likes", "views"]
MESSAGE_FIELDS = ["user_id", "messages_sent", "users_sent", "messages_received", "users_received",
                  "gender", "os", "age", "event_date"]
KINDS = {"feed": FEED_FIELDS, "message": MESSAGE_FIELDS}

COUNT_FIELDS = ["likes", "views", "messages_sent", "users_sent", "messages_received", "users_received"]
NULL_TOKEN = "\\N"

PARSED_COLUMNS = ["response_id", "line_no", "kind", "user_id", "event_date", "gender", "age", "os",
                  *COUNT_FIELDS]


def _unsigned_long(text: Column) -> Column:
    """Decimal digits that fit a 64-bit integer column, else NULL."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def _optional_int(text: Column) -> tuple[Column, Column]:
    """(value, ok) for a field that is digits fitting an int or the NULL token."""
    value = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))
    ok = (text == F.lit(NULL_TOKEN)) | value.isNotNull()
    return value, ok


def _date(text: Column) -> Column:
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def unescape(text: Column) -> Column:
    """Decode the body escapes \\t, \\n and \\\\ in one left-to-right pass:
    split on escaped backslashes first, decode tabs and line feeds in each
    piece, then join the pieces with a single backslash."""
    pieces = F.split(text, r"\\\\", -1)
    decoded = F.transform(pieces, lambda p: F.replace(F.replace(p, F.lit("\\t"), F.lit("\t")),
                                                      F.lit("\\n"), F.lit("\n")))
    return F.array_join(decoded, "\\")


def _header_verdicts(lines: DataFrame) -> DataFrame:
    first = lines.where(F.col("line_no") == 1)
    kind = F.lit(None).cast("string")
    for name, fields in KINDS.items():
        kind = F.when(F.col("text") == F.lit("\t".join(fields)), F.lit(name)).otherwise(kind)
    return first.select("response_id", kind.alias("kind")).where(F.col("kind").isNotNull())


def classify_lines(export_lines: DataFrame) -> DataFrame:
    """Every line with its body kind (NULL if unusable), its typed fields and
    ``status``: 'header', 'empty', 'row', or a reject reason."""
    lines = export_lines.withColumn("text", F.regexp_replace("line", r"\r\z", ""))
    with_kind = lines.join(_header_verdicts(lines), "response_id", "left")
    fields = F.split(F.col("text"), "\t", -1)
    n = F.size(fields)

    def field(name: str) -> Column:
        """The named field of the line, by its position in the body's header."""
        pos = None
        for kind, names in KINDS.items():
            if name in names:
                cond, at = F.col("kind") == F.lit(kind), F.lit(names.index(name) + 1)
                pos = F.when(cond, at) if pos is None else pos.when(cond, at)
        return F.try_element_at(fields, pos)

    user_raw, date_raw = field("user_id"), field("event_date")
    gender_raw, age_raw, os_raw = field("gender"), field("age"), field("os")
    gender, gender_ok = _optional_int(gender_raw)
    age, age_ok = _optional_int(age_raw)
    parsed = {
        "user_id": _unsigned_long(user_raw),
        "event_date": _date(date_raw),
        "gender": gender,
        "age": age,
        "os": F.when(os_raw == F.lit(NULL_TOKEN), F.lit(None).cast("string")).otherwise(unescape(os_raw)),
    }
    ok = parsed["user_id"].isNotNull() & parsed["event_date"].isNotNull() & gender_ok & age_ok
    for name in COUNT_FIELDS:
        raw = field(name)
        parsed[name] = _unsigned_long(raw)
        ok = ok & (raw.isNull() | parsed[name].isNotNull())

    expected = F.when(F.col("kind") == "feed", F.lit(len(FEED_FIELDS))) \
        .when(F.col("kind") == "message", F.lit(len(MESSAGE_FIELDS)))
    status = (F.when(F.col("text") == "", F.lit("empty"))
              .when(F.col("kind").isNull(), F.lit("not_data"))
              .when(F.col("line_no") == 1, F.lit("header"))
              .when(n != expected, F.lit("field_count"))
              .when(F.coalesce(ok, F.lit(False)), F.lit("row"))
              .otherwise(F.lit("bad_value")))
    return with_kind.select("response_id", "query_kind", "fetched_at", "line_no", "line", "kind",
                            *[parsed[c].alias(c) for c in PARSED_COLUMNS[3:]], status.alias("status"))


def parsed_rows(classified: DataFrame) -> DataFrame:
    """Typed extract rows, NULL for the fields the row's kind lacks."""
    rows = classified.where(F.col("status") == "row")
    return rows.select(*PARSED_COLUMNS, "fetched_at")


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Non-empty lines that are neither a usable header nor a parsed row."""
    return (classified.where(~F.col("status").isin("row", "header", "empty"))
            .select("response_id", "line_no", "line", F.col("status").alias("reason")))
