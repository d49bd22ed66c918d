"""Read collection run logs: records, payloads, and searches recovered from replies.

A record line is 'dd/MM/yyyy hh:mm:ss AM|PM LEVEL message'; lines without a
leading time continue the previous record (array dumps, tracebacks) and carry
no payload. Payloads are Python-style objects with single-quoted strings,
which Spark's JSON reader accepts as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomrate.functions.stamps import LOG_RECORD_PATTERN, parse_log_time
from roomrate.operators.windows import events_until, forward_fill, nested_sequence
from roomrate.sources.replies import PRICE_ITEM, REQUEST, max_query_id

# Message prefixes and the record kind each one marks, longest first.
KINDS = [
    ("Generated random query: ", "random_query"),
    ("Generated query: ", "query"),
    ("Response status: ", "status"),
    ("Response: ", "response"),
    ("Saving ", "saving"),
]

PAYLOAD = T.StructType([
    T.StructField("avatar_name", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("date", T.IntegerType()),
    T.StructField("mobile", T.IntegerType()),
    T.StructField("request", REQUEST),
    T.StructField("prices", T.ArrayType(PRICE_ITEM)),
    T.StructField("detail", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
])

RECORD_COLUMNS = ["log_file", "line_no", "logged_at", "level", "kind", "payload",
                  "status_code"]


def _kind(message: Column) -> Column:
    expr = F.lit("other")
    for prefix, kind in reversed(KINDS):
        expr = F.when(message.startswith(prefix), F.lit(kind)).otherwise(expr)
    return expr


def _payload(message: Column, kind: Column) -> Column:
    expr = F.lit(None).cast("string")
    for prefix, name in reversed(KINDS):
        expr = F.when(kind == name, F.substring(message, len(prefix) + 1, 1 << 30)
                      ).otherwise(expr)
    return expr


def with_message(lines: DataFrame) -> DataFrame:
    """Lines with the time (UTC), level and message of their record.

    Continuation lines (no leading time) have none of the three.
    """
    part = lambda i: F.regexp_extract("line", LOG_RECORD_PATTERN, i)
    at = parse_log_time(F.nullif(part(1), F.lit("")))
    return lines.select("log_file", "line_no", at.alias("logged_at"), part(2).alias("_level"),
                        part(3).alias("_message")).select(
        "log_file", "line_no", "logged_at",
        *(F.when(F.col("logged_at").isNotNull(), F.col(f"_{c}")).alias(c) for c in ("level", "message")))


def parse_records(lines: DataFrame) -> DataFrame:
    """One row per record line: time (UTC), level, kind, payload text and status code.

    Continuation lines (no leading time) give no row. Pure column expressions,
    so this works on a streaming DataFrame as well.
    """
    records = with_message(lines).where(F.col("logged_at").isNotNull())
    kind = _kind(F.col("message"))
    payload = _payload(F.col("message"), kind)
    status = F.when(kind == "status", F.regexp_extract(payload, r"^\s*(\d+)", 1))
    return records.select(
        "log_file", "line_no", "logged_at", "level", kind.alias("kind"),
        payload.alias("payload"),
        F.when(status != "", status).cast("int").alias("status_code"))


def parse_payload(text: Column | str) -> Column:
    """Parse a logged object (single-quoted strings, any key order) into a struct."""
    col = F.col(text) if isinstance(text, str) else text
    return F.from_json(col, PAYLOAD, {"mode": "PERMISSIVE",
                                      "columnNameOfCorruptRecord": "_corrupt_record"})


def gives_search(payload: Column) -> Column:
    """Whether a parsed reply holds a request and a list of prices, which may be empty."""
    return (payload.isNotNull() & payload["_corrupt_record"].isNull()
            & payload["request"].isNotNull() & payload["prices"].isNotNull())


def payload_columns(records: DataFrame) -> DataFrame:
    """Typed fields of query, random-query and response records.

    ``parsed`` is 0 (and every field NULL) when the text does not parse.
    """
    rows = records.where(F.col("kind").isin("query", "random_query", "response"))
    p = F.col("_p")
    ok = p.isNotNull() & p["_corrupt_record"].isNull()

    def field(c: Column) -> Column:
        return F.when(ok, c)

    return rows.withColumn("_p", parse_payload("payload")).select(
        "log_file", "line_no", "kind", ok.cast("int").alias("parsed"),
        field(p["avatar_name"]).alias("avatar_name"),
        field(p["request"]["avatar_id"]).alias("avatar_id"),
        field(F.coalesce(p["language"], p["request"]["language"])).alias("language"),
        field(F.coalesce(p["city"], p["request"]["city"])).alias("city"),
        field(F.coalesce(p["date"], p["request"]["date"])).alias("lead_days"),
        field(F.coalesce(p["mobile"], p["request"]["mobile"])).alias("mobile"),
        field(F.when(p["prices"].isNotNull(), F.size(p["prices"]))).cast("int")
        .alias("n_prices"),
        field(p["detail"]).alias("detail"))


def recover_from_logs(lines: DataFrame, searches: DataFrame) -> DataFrame:
    """Searches and quotes rebuilt from logged replies, numbered after the stored ids.

    The search key comes from each reply's own request (a positional pairing of
    requests and replies breaks when a request is skipped). The avatar name comes
    from the nearest earlier 'Generated query' record of the same file, found
    with a skew-safe forward fill; replies are numbered by (log_file, line_no).
    """
    records = parse_records(lines)
    events = (records.where(F.col("kind").isin("query", "response"))
              .withColumn("_p", parse_payload("payload")))
    ok = F.col("_p").isNotNull() & F.col("_p._corrupt_record").isNull()
    marked = events.select(
        "log_file", "line_no", "kind", "_p",
        F.when((F.col("kind") == "query") & ok, F.col("_p.avatar_name")).alias("_query_name"),
        ((F.col("kind") == "response") & gives_search(F.col("_p"))).alias("_reply"))
    named = forward_fill(marked.withColumn(
        "_name_struct", F.when(F.col("kind") == "query",
                               F.struct(F.col("_query_name").alias("v")))),
        ["log_file"], "line_no", "_name_struct", "_last_query")
    replies = named.where("_reply")
    ids = nested_sequence(replies.select("log_file", "line_no"), "log_file", "line_no", "_pos")
    numbered = replies.join(ids, ["log_file", "line_no"], "inner")
    return numbered.select(
        (max_query_id(searches) + F.col("_pos") + 1).alias("query_id"),
        F.col("_last_query.v").alias("avatar_name"),
        F.col("_p.request.avatar_id").alias("avatar_id"),
        F.col("_p.request.language").alias("language"),
        F.col("_p.request.city").alias("city"),
        F.col("_p.request.date").alias("lead_days"),
        F.col("_p.request.mobile").alias("mobile"),
        F.explode_outer("_p.prices").alias("_item")).select(
        "query_id", "avatar_name", "avatar_id", "language", "city", "lead_days", "mobile",
        F.col("_item.hotel_id").alias("hotel_id"), F.col("_item.price").alias("price"),
        F.col("_item.stock").alias("stock"))


SKIPPED = "Generated query has already been submitted, need of generating a new one"


def run_report(lines: DataFrame, quota_days: int = 7) -> DataFrame:
    """One row per log file: its times, requests, refusals, skipped keys and yield.

    ``week_requests`` counts the requests of all files in the ``quota_days`` up to the end of
    the run, which is what the service's quota looks at. Lines are parsed once, into one
    small row per file and second; all further steps read those.
    """
    message, payload = F.col("message"), F.col("_p")
    status = F.regexp_extract("message", r"^Response status: (\d+)$", 1)
    reply = F.when(message.startswith("Response: "), F.substring(message, len("Response: ") + 1, 1 << 30))
    good = F.coalesce(gives_search(payload), F.lit(False))
    seconds = (with_message(lines).withColumn("_p", parse_payload(reply)).groupBy("log_file", "logged_at").agg(
        F.count_if(status != "").alias("requests"),
        F.count_if((status != "") & ~status.rlike("^0*200$")).alias("refused"),
        F.count_if(message == SKIPPED).alias("skipped"),
        F.count_if(good).alias("searches"),
        F.coalesce(F.sum(F.when(good, F.size(payload["prices"]))), F.lit(0)).alias("quotes"))
        .checkpoint())
    runs = seconds.groupBy("log_file").agg(
        F.min("logged_at").alias("started_at"), F.max("logged_at").alias("ended_at"),
        *(F.sum(c).alias(c) for c in ("requests", "refused", "skipped", "searches", "quotes")))
    window_start = F.col("ended_at") - F.make_dt_interval(F.lit(quota_days))
    bounds = runs.select(F.explode(F.array("ended_at", window_start)).alias("at"))
    total = events_until(seconds.select(F.col("logged_at").alias("at"), "requests"), bounds, "requests")
    runs = runs.withColumn("_from", window_start)
    return (runs.join(total.select(F.col("at").alias("ended_at"), F.col("requests").alias("_all")), "ended_at", "left")
            .join(total.select(F.col("at").alias("_from"), F.col("requests").alias("_before")), "_from", "left")
            .select("log_file", "started_at", "ended_at", "requests", "refused", "skipped", "searches",
                    "quotes", (F.col("_all") - F.col("_before")).alias("week_requests")))


def unparsed_replies(lines: DataFrame) -> DataFrame:
    """Reply records whose payload does not parse into a reply, for inspection."""
    records = parse_records(lines).where(F.col("kind") == "response")
    p = parse_payload("payload")
    return (records.withColumn("_p", p)
            .where(F.col("_p").isNull() | F.col("_p._corrupt_record").isNotNull())
            .select("log_file", "line_no", "payload"))


# ------------------------------------------------------- reference SQL (DuckDB views)

# Record lines of the logs with kind and payload text.
RECORDS_CTE = r"""
rec AS (
  SELECT log_file, line_no,
    regexp_extract(line, '^(\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AP]M) ([A-Z]+) ?(.*)$', 1) AS t,
    regexp_extract(line, '^(\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AP]M) ([A-Z]+) ?(.*)$', 2) AS level,
    regexp_extract(line, '^(\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AP]M) ([A-Z]+) ?(.*)$', 3) AS msg
  FROM run_logs),
rec2 AS (
  SELECT log_file, line_no, level, msg,
    CASE WHEN starts_with(msg, 'Generated random query: ') THEN 'random_query'
         WHEN starts_with(msg, 'Generated query: ') THEN 'query'
         WHEN starts_with(msg, 'Response status: ') THEN 'status'
         WHEN starts_with(msg, 'Response: ') THEN 'response'
         WHEN starts_with(msg, 'Saving ') THEN 'saving' ELSE 'other' END AS kind,
    strptime(t, '%d/%m/%Y %I:%M:%S %p') AS logged_at
  FROM rec WHERE t <> ''),
rec3 AS (
  SELECT *, CASE kind WHEN 'random_query' THEN substr(msg, 25) WHEN 'query' THEN substr(msg, 18)
    WHEN 'status' THEN substr(msg, 18) WHEN 'response' THEN substr(msg, 11)
    WHEN 'saving' THEN substr(msg, 8) END AS payload FROM rec2)
"""

STREAM_LOG_PAYLOADS_SQL = "WITH " + RECORDS_CTE + r"""
SELECT log_file, line_no, logged_at, level, kind, payload,
       CAST(nullif(regexp_extract(CASE WHEN kind = 'status' THEN payload END, '^\s*(\d+)', 1), '')
            AS INTEGER) AS status_code
FROM rec3
"""

PARSE_LOG_PAYLOADS_SQL = "WITH " + RECORDS_CTE + r""",
p AS (
  SELECT log_file, line_no, kind, replace(payload, '''', '"') AS js FROM rec3
  WHERE kind IN ('query', 'random_query', 'response')),
q AS (SELECT *, json_valid(js) AND json_type(CAST(js AS JSON)) = 'OBJECT' AS ok FROM p)
SELECT log_file, line_no, kind, CAST(ok AS INTEGER) AS parsed,
  CASE WHEN ok THEN json_extract_string(js, '$.avatar_name') END AS avatar_name,
  CASE WHEN ok THEN CAST(json_extract(js, '$.request.avatar_id') AS BIGINT) END AS avatar_id,
  CASE WHEN ok THEN coalesce(json_extract_string(js, '$.language'),
                             json_extract_string(js, '$.request.language')) END AS language,
  CASE WHEN ok THEN coalesce(json_extract_string(js, '$.city'),
                             json_extract_string(js, '$.request.city')) END AS city,
  CASE WHEN ok THEN CAST(coalesce(json_extract(js, '$.date'), json_extract(js, '$.request.date'))
                         AS INTEGER) END AS lead_days,
  CASE WHEN ok THEN CAST(coalesce(json_extract(js, '$.mobile'),
                                  json_extract(js, '$.request.mobile')) AS INTEGER) END AS mobile,
  CASE WHEN ok THEN CAST(json_array_length(js, '$.prices') AS INTEGER) END AS n_prices,
  CASE WHEN ok THEN json_extract_string(js, '$.detail') END AS detail
FROM q
"""

RECOVER_FROM_LOGS_SQL = "WITH " + RECORDS_CTE + r""",
p AS (
  SELECT log_file, line_no, kind, replace(payload, '''', '"') AS js FROM rec3
  WHERE kind IN ('query', 'response')),
q AS (SELECT *, json_valid(js) AND json_type(CAST(js AS JSON)) = 'OBJECT' AS ok FROM p),
named AS (
  SELECT *, (SELECT q2.js FROM q q2 WHERE q2.log_file = q.log_file AND q2.kind = 'query'
             AND q2.line_no < q.line_no ORDER BY q2.line_no DESC LIMIT 1) AS qjs
  FROM q),
rep AS (
  SELECT *, (SELECT coalesce(max(query_id), 0) FROM searches)
            + row_number() OVER (ORDER BY log_file, line_no) AS query_id
  FROM named
  WHERE kind = 'response' AND ok AND json_type(CAST(js AS JSON), '$.request') = 'OBJECT'
    AND json_type(CAST(js AS JSON), '$.prices') = 'ARRAY'),
items AS (
  SELECT r.*, unnest(CASE WHEN json_array_length(js, '$.prices') = 0 THEN [NULL::JSON]
                          ELSE CAST(json_extract(js, '$.prices') AS JSON[]) END) AS item
  FROM rep r)
SELECT CAST(query_id AS BIGINT) AS query_id,
  CASE WHEN json_valid(qjs) THEN json_extract_string(qjs, '$.avatar_name') END AS avatar_name,
  CAST(json_extract(js, '$.request.avatar_id') AS BIGINT) AS avatar_id,
  json_extract_string(js, '$.request.language') AS language,
  json_extract_string(js, '$.request.city') AS city,
  CAST(json_extract(js, '$.request.date') AS INTEGER) AS lead_days,
  CAST(json_extract(js, '$.request.mobile') AS INTEGER) AS mobile,
  CAST(json_extract(item, '$.hotel_id') AS BIGINT) AS hotel_id,
  CAST(json_extract(item, '$.price') AS DOUBLE) AS price,
  CAST(json_extract(item, '$.stock') AS INTEGER) AS stock
FROM items
"""

# Each file's own counts, and the requests of all files in the week before its last record.
COLLECTION_RUNS_SQL = "WITH " + RECORDS_CTE + r""",
marked AS (
  SELECT *, regexp_extract(msg, '^Response status: (\d+)$', 1) AS status,
    CASE WHEN kind = 'response' THEN replace(payload, '''', '"') END AS js FROM rec3),
replied AS (
  SELECT *, CASE WHEN json_valid(js) AND json_type(CAST(js AS JSON), '$.request') = 'OBJECT'
                  AND json_type(CAST(js AS JSON), '$.prices') = 'ARRAY'
                 THEN json_array_length(js, '$.prices') END AS items FROM marked),
runs AS (
  SELECT log_file, min(logged_at) AS started_at, max(logged_at) AS ended_at,
    count(*) FILTER (status <> '') AS requests,
    count(*) FILTER (TRY_CAST(status AS BIGINT) <> 200) AS refused,
    count(*) FILTER (msg = 'Generated query has already been submitted, need of generating a new one') AS skipped,
    count(items) AS searches, CAST(coalesce(sum(items), 0) AS BIGINT) AS quotes
  FROM (SELECT DISTINCT log_file FROM run_logs) LEFT JOIN replied USING (log_file) GROUP BY log_file)
SELECT *, CASE WHEN ended_at IS NOT NULL THEN (
    SELECT count(*) FROM marked m WHERE m.status <> '' AND m.logged_at <= r.ended_at
      AND m.logged_at > r.ended_at - INTERVAL 7 DAY) END AS week_requests
FROM runs r
"""
