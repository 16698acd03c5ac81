"""Jobs over raw access-log lines: parsing, hourly and daily reports, sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatterlens.functions.logs import referer_host
from chatterlens.operators import sessions as S
from chatterlens.operators import weblogs as W
from chatterlens.operators.ranking import top_k_per_group
from chatterlens.schemas import ACCESS_LINES
from chatterlens.session import scratch_path
from chatterlens.sources.posts import unique_lines
from chatterlens.sources.tables import read_table
from chatterlens.streaming.jobs import status_counts_with_watermark_stream


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "access_lines")


def _entries(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return W.log_entries(_lines(spark, base), *columns)


def _requests(spark: SparkSession, base: str, *extra: str) -> DataFrame:
    entries = _entries(spark, base, "ip", "ts", "request", *extra)
    return W.page_requests(entries).drop("request")


# Parsed, de-duplicated log entries in DuckDB (RE2 keeps the lazy-match semantics).
_PATTERN = r'(?s)\A(\d{1,3}(?:\.\d{1,3}){3})? ([^ ]+) ([^ ]+) \[(.*?)\] "(.*?)" (\d{3}) ([^ ]+) "(.*?)" "(.*?)"\z'
LINES_SQL = "SELECT DISTINCT source_file, byte_offset, value FROM access_lines"
ENTRIES_SQL = f"""
SELECT source_file, byte_offset,
  nullif(regexp_extract(value, '{_PATTERN}', 1), '') AS ip,
  regexp_extract(value, '{_PATTERN}', 2) AS client,
  regexp_extract(value, '{_PATTERN}', 3) AS remote_user,
  CASE WHEN strpos(regexp_extract(value, '{_PATTERN}', 4), ' ') > 0
       THEN try_strptime(split_part(regexp_extract(value, '{_PATTERN}', 4), ' ', 1), '%d/%b/%Y:%H:%M:%S') END AS ts,
  regexp_extract(value, '{_PATTERN}', 5) AS request,
  CAST(regexp_extract(value, '{_PATTERN}', 6) AS INTEGER) AS status,
  CASE WHEN regexp_full_match(regexp_extract(value, '{_PATTERN}', 7), '[0-9]+')
       THEN TRY_CAST(regexp_extract(value, '{_PATTERN}', 7) AS BIGINT) END AS bytes,
  regexp_extract(value, '{_PATTERN}', 8) AS referer,
  regexp_extract(value, '{_PATTERN}', 9) AS agent
FROM ({LINES_SQL}) WHERE regexp_full_match(value, '{_PATTERN}')
"""
REQUESTS_SQL = f"""
SELECT source_file, byte_offset, ip, ts,
  coalesce(string_split(rtrim(request, ' '), ' ')[2], '[error]') AS url, status, bytes
FROM ({ENTRIES_SQL}) WHERE ip IS NOT NULL AND ts IS NOT NULL
"""
SESSIONIZED_SQL = f"""
SELECT *, sum(new) OVER (PARTITION BY ip ORDER BY ts, url, source_file, byte_offset ROWS UNBOUNDED PRECEDING) AS session
FROM (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY ip ORDER BY ts, url, source_file, byte_offset) IS NULL
                      OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY ip ORDER BY ts, url, source_file, byte_offset)) > 1800000000
                     THEN 1 ELSE 0 END AS new
      FROM ({REQUESTS_SQL}))
"""
SESSIONS_SQL = f"""
SELECT ip, session, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS session_length,
  list(url ORDER BY ts, url)[1:10] AS clickstream,
  arg_min(url, (ts, url)) AS landing_url, arg_max(url, (ts, url)) AS exit_url
FROM ({SESSIONIZED_SQL}) GROUP BY ip, session
"""


def parse_access_logs(spark: SparkSession, base: str) -> DataFrame:
    """Typed nine-field entries of the lines that match the log grammar, one per line."""
    return _entries(spark, base, *W.ENTRY_COLUMNS)


PARSE_ACCESS_LOGS_SQL = ENTRIES_SQL


def visitor_click_totals(spark: SparkSession, base: str) -> DataFrame:
    """Every log line accounted for by visitor: its total requests and first ten pages, with
    unreadable lines under the visitor ``error`` (stream form:
    :func:`chatterlens.streaming.live.visitor_totals_stream`)."""
    return W.click_totals(unique_lines(W.visitor_requests(_lines(spark, base)), "visitor", "ts", "url"))


VISITOR_CLICK_TOTALS_SQL = f"""
WITH l AS (SELECT ip AS visitor, ts, coalesce(string_split(rtrim(request, ' '), ' ')[2], '[error]') AS url FROM ({ENTRIES_SQL})
           UNION ALL SELECT 'error', NULL, 'error' FROM ({LINES_SQL}) WHERE NOT regexp_full_match(value, '{_PATTERN}'))
SELECT visitor, count(*) AS requests, list(url ORDER BY ts NULLS LAST, url)[1:10] AS clickstream FROM l GROUP BY visitor
"""


def access_log_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Lines that do not match the log grammar, each once, with their raw value."""
    return W.access_log_rejects(unique_lines(_lines(spark, base), "value"))


ACCESS_LOG_REJECTS_SQL = f"SELECT source_file, byte_offset, value FROM ({LINES_SQL}) WHERE NOT regexp_full_match(value, '{_PATTERN}')"


def ingest_log_files(spark: SparkSession, base: str) -> DataFrame:
    """The landed line table: each ``(source_file, byte_offset)`` line exactly once.

    Table form of the folder-watching stream in
    :func:`chatterlens.streaming.jobs.ingest_log_files_stream`.
    """
    return unique_lines(_lines(spark, base), "value")


INGEST_LOG_FILES_SQL = LINES_SQL


def hourly_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Requests per status in one-hour event-time windows over all entries."""
    return W.status_counts(_entries(spark, base, "ts", "status"))


HOURLY_STATUS_COUNTS_SQL = f"""
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       status, count(*) AS count
FROM ({ENTRIES_SQL}) WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""


def log_rejects_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Per source file: lines, lines the grammar rejects, kept lines without a time."""
    lines = unique_lines(_lines(spark, base), "value")
    parsed = W.access_log_table(lines, keep=("source_file",))
    kept = parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("kept"), F.sum(F.col("ts").isNull().cast("long")).alias("no_time")
    )
    totals = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    return totals.join(kept, "source_file", "left").select(
        "source_file", "lines",
        (F.col("lines") - F.coalesce(F.col("kept"), F.lit(0))).alias("rejected"),
        F.coalesce(F.col("no_time"), F.lit(0)).cast("long").alias("no_time"),
        ((F.col("lines") - F.coalesce(F.col("kept"), F.lit(0))) / F.col("lines")).alias("reject_share"),
    )


LOG_REJECTS_BY_FILE_SQL = f"""
WITH l AS ({LINES_SQL}), e AS ({ENTRIES_SQL})
SELECT l.source_file, count(*) AS lines, count(*) - count(e.byte_offset) AS rejected,
  count(*) FILTER (WHERE e.byte_offset IS NOT NULL AND e.ts IS NULL) AS no_time,
  (count(*) - count(e.byte_offset))::DOUBLE / count(*) AS reject_share
FROM l LEFT JOIN e USING (source_file, byte_offset) GROUP BY l.source_file
"""


def hourly_error_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per hour: requests, client errors (4xx), server errors (5xx) and error rate."""
    entries = _entries(spark, base, "ts", "status").where(F.col("ts").isNotNull())
    status = F.col("status")
    return entries.groupBy(F.date_trunc("hour", "ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(status.between(400, 499).cast("long")).alias("client_errors"),
        F.sum(status.between(500, 599).cast("long")).alias("server_errors"),
    ).withColumn("error_rate", (F.col("client_errors") + F.col("server_errors")) / F.col("requests"))


HOURLY_ERROR_RATE_SQL = f"""
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS requests,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
  (count(*) FILTER (WHERE status BETWEEN 400 AND 599))::DOUBLE / count(*) AS error_rate
FROM ({ENTRIES_SQL}) WHERE ts IS NOT NULL GROUP BY 1
"""


def daily_bytes_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Per day and status: requests, bytes sent and entries with unknown bytes."""
    entries = _entries(spark, base, "ts", "status", "bytes").where(F.col("ts").isNotNull())
    return entries.groupBy(F.to_date("ts").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"),
        F.sum(F.col("bytes").isNull().cast("long")).alias("unknown_bytes"),
    )


DAILY_BYTES_BY_STATUS_SQL = f"""
SELECT CAST(ts AS DATE) AS day, status, count(*) AS requests, coalesce(sum(bytes), 0)::BIGINT AS bytes,
  count(*) FILTER (WHERE bytes IS NULL) AS unknown_bytes
FROM ({ENTRIES_SQL}) WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def busiest_ips_hourly(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The five addresses with most entries in each hour (null address its own group)."""
    entries = _entries(spark, base, "ts", "ip").where(F.col("ts").isNotNull())
    counts = entries.groupBy(F.date_trunc("hour", "ts").alias("hour_start"), "ip").agg(F.count(F.lit(1)).alias("entries"))
    ranked = top_k_per_group(counts, ["hour_start"], [F.desc("entries"), F.asc_nulls_last("ip")], k)
    return ranked.select("hour_start", F.col("rank").cast("int"), "ip", "entries")


BUSIEST_IPS_HOURLY_SQL = f"""
SELECT * FROM (
  SELECT hour_start, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY entries DESC, ip ASC NULLS LAST) AS INTEGER) AS rank,
         ip, entries
  FROM (SELECT date_trunc('hour', ts) AS hour_start, ip, count(*) AS entries FROM ({ENTRIES_SQL})
        WHERE ts IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 5
"""


def top_referer_hosts(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ten referring hosts with most entries each day."""
    entries = _entries(spark, base, "ts", "referer").where(F.col("ts").isNotNull())
    hosts = entries.select(F.to_date("ts").alias("day"), referer_host(F.col("referer")).alias("host")).where(
        F.col("host").isNotNull()
    )
    counts = hosts.groupBy("day", "host").agg(F.count(F.lit(1)).alias("entries"))
    ranked = top_k_per_group(counts, ["day"], [F.desc("entries"), F.asc("host")], k)
    return ranked.select("day", F.col("rank").cast("int"), "host", "entries")


TOP_REFERER_HOSTS_SQL = f"""
WITH h AS (SELECT CAST(ts AS DATE) AS day,
             CASE WHEN strpos(referer, '://') > 0
                  THEN nullif(lower(regexp_extract(substr(referer, strpos(referer, '://') + 3), '^([^/?:]*)', 1)), '') END AS host
           FROM ({ENTRIES_SQL}) WHERE ts IS NOT NULL)
SELECT * FROM (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, host) AS INTEGER) AS rank,
         host, count(*) AS entries
  FROM h WHERE host IS NOT NULL GROUP BY day, host) WHERE rank <= 10
"""


def daily_top_urls(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ten most requested pages of each day with their distinct visitors."""
    req = _requests(spark, base).select(F.to_date("ts").alias("day"), "url", "ip")
    per_ip = req.groupBy("day", "url", "ip").agg(F.count(F.lit(1)).alias("n"))
    counts = per_ip.groupBy("day", "url").agg(F.sum("n").cast("long").alias("requests"), F.count(F.lit(1)).alias("visitors"))
    ranked = top_k_per_group(counts, ["day"], [F.desc("requests"), F.asc("url")], k)
    return ranked.select("day", F.col("rank").cast("int"), "url", "requests", "visitors")


DAILY_TOP_URLS_SQL = f"""
SELECT * FROM (
  SELECT CAST(ts AS DATE) AS day,
         CAST(row_number() OVER (PARTITION BY CAST(ts AS DATE) ORDER BY count(*) DESC, url) AS INTEGER) AS rank,
         url, count(*) AS requests, count(DISTINCT ip) AS visitors
  FROM ({REQUESTS_SQL}) GROUP BY CAST(ts AS DATE), url) WHERE rank <= 10
"""


def visitor_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per address and day: requests, distinct pages, bytes, errors, first and last time."""
    req = _requests(spark, base, "status", "bytes").withColumn("day", F.to_date("ts"))
    per_url = req.groupBy("ip", "day", "url").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("bytes").alias("b"),
        F.sum((F.col("status") >= 400).cast("long")).alias("e"),
        F.min("ts").alias("f"),
        F.max("ts").alias("l"),
    )
    return per_url.groupBy("ip", "day").agg(
        F.sum("n").cast("long").alias("requests"),
        F.count(F.lit(1)).alias("distinct_urls"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("bytes"),
        F.sum("e").cast("long").alias("errors"),
        F.min("f").alias("first_seen"),
        F.max("l").alias("last_seen"),
    )


VISITOR_DAILY_SUMMARY_SQL = f"""
SELECT ip, CAST(ts AS DATE) AS day, count(*) AS requests, count(DISTINCT url) AS distinct_urls,
  coalesce(sum(bytes), 0)::BIGINT AS bytes, count(*) FILTER (WHERE status >= 400) AS errors,
  min(ts) AS first_seen, max(ts) AS last_seen
FROM ({REQUESTS_SQL}) GROUP BY 1, 2
"""


def approx_hourly_unique_visitors(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Per hour: exact requests and a HyperLogLog++ estimate of distinct addresses.

    Each hour's sketch has a fixed size set by ``rsd`` (about 2^14 registers at 1%),
    however many addresses it sees, and sketches merge across tasks.
    """
    entries = _entries(spark, base, "ip", "ts").where(F.col("ip").isNotNull() & F.col("ts").isNotNull())
    return entries.groupBy(F.date_trunc("hour", "ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("ip", rsd).cast("double").alias("visitors"),
    )


def closed_ip_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions per address cut at idle gaps of more than 30 minutes, with their
    request count and first ten pages."""
    return S.sessionize(_requests(spark, base))


CLOSED_IP_SESSIONS_SQL = f"SELECT ip, first_seen, last_seen, session_length, clickstream FROM ({SESSIONS_SQL})"


def clickstream_state_log(spark: SparkSession, base: str) -> DataFrame:
    """For every request, the visitor's session state after it: count so far and
    first ten pages."""
    return S.track_clickstreams(_requests(spark, base))


CLICKSTREAM_STATE_LOG_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY ip, session ORDER BY ts, url, source_file, byte_offset) AS request_count,
                  min(ts) OVER (PARTITION BY ip, session) AS session_start
           FROM ({SESSIONIZED_SQL})),
s AS ({SESSIONS_SQL})
SELECT r.source_file, r.byte_offset, r.ip, r.ts, r.session_start, r.request_count,
       s.clickstream[1:least(r.request_count, 10)] AS clickstream
FROM r JOIN s USING (ip, session)
"""


def ip_session_snapshot(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Live sessions at ``as_of`` (default: the latest request), one per address."""
    return S.session_snapshot(_requests(spark, base), as_of)


IP_SESSION_SNAPSHOT_SQL = f"""
WITH s AS ({SESSIONS_SQL}), a AS (SELECT max(ts) AS as_of FROM ({REQUESTS_SQL}))
SELECT ip, first_seen, last_seen, session_length, clickstream
FROM s, a
WHERE epoch_us(a.as_of) - epoch_us(last_seen) <= 1800000000
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY first_seen DESC) = 1
"""


def session_length_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Sessions per request count and their share of all sessions."""
    sessions = closed_ip_sessions(spark, base)
    hist = sessions.groupBy("session_length").agg(F.count(F.lit(1)).alias("sessions"))
    # one row per length that occurs, so the window over all of them stays small
    total = F.sum("sessions").over(Window.partitionBy())
    return hist.withColumn("share", F.col("sessions") / total.cast("double"))


SESSION_LENGTH_HISTOGRAM_SQL = f"""
SELECT session_length, count(*) AS sessions, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM ({SESSIONS_SQL}) GROUP BY session_length
"""


def landing_and_exit_pages(spark: SparkSession, base: str) -> DataFrame:
    """Per page: sessions that start on it and sessions that end on it."""
    cells = S.session_cells(_requests(spark, base), max_urls=1)
    sessions = S.sessions_from_cells(cells, max_urls=1)
    # one row per session end, so both counts come from a single aggregation
    ends = sessions.select(F.explode(F.array(
        F.struct(F.col("landing_url").alias("url"), F.lit(1).alias("l"), F.lit(0).alias("e")),
        F.struct(F.col("exit_url").alias("url"), F.lit(0).alias("l"), F.lit(1).alias("e")),
    )).alias("x"))
    return ends.groupBy(F.col("x.url").alias("url")).agg(
        F.sum("x.l").cast("long").alias("landings"), F.sum("x.e").cast("long").alias("exits")
    )


LANDING_AND_EXIT_PAGES_SQL = f"""
WITH s AS ({SESSIONS_SQL}),
l AS (SELECT landing_url AS url, count(*) AS landings FROM s GROUP BY 1),
e AS (SELECT exit_url AS url, count(*) AS exits FROM s GROUP BY 1)
SELECT coalesce(l.url, e.url) AS url, coalesce(landings, 0) AS landings, coalesce(exits, 0) AS exits
FROM l FULL OUTER JOIN e ON l.url = e.url
"""


def top_page_transitions(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The hundred most frequent moves from one page to the next within sessions."""
    counts = S.page_transitions(_requests(spark, base))
    return counts.orderBy(F.desc("count"), F.asc("from_url"), F.asc("to_url")).limit(k)


TOP_PAGE_TRANSITIONS_SQL = f"""
SELECT from_url, to_url, count(*) AS count FROM (
  SELECT url AS from_url, lead(url) OVER (PARTITION BY ip, session ORDER BY ts, url) AS to_url FROM ({SESSIONIZED_SQL}))
WHERE to_url IS NOT NULL GROUP BY 1, 2 ORDER BY count DESC, from_url, to_url LIMIT 100
"""


def status_counts_with_watermark(spark: SparkSession, base: str, delay: str = "30 minutes") -> DataFrame:
    """Hourly status counts of a stream that drops lines which come too late.

    The log is replayed to :func:`chatterlens.streaming.jobs.status_counts_with_watermark_stream`
    day by day, as its files (``...access-YYYYMMDD-HH.log``; others come first) arrived. A last
    line far in the future closes the windows that are still open.
    """
    folder = scratch_path(spark, "watermarked_counts")
    day = F.regexp_extract("source_file", r"access-(\d{8})-\d{2}", 1)
    ingest_log_files(spark, base).withColumn("day", F.concat(F.lit("d"), day)).write.partitionBy("day").parquet(f"{folder}/days")
    days = spark.read.schema(f"{ACCESS_LINES}, day string").parquet(f"{folder}/days")
    end = '0.0.0.0 - - [31/Dec/9998:00:00:00 +0000] "-" 400 - "-" "-"'
    spark.createDataFrame([], ACCESS_LINES).write.parquet(f"{folder}/arrived")
    stream = spark.readStream.schema(ACCESS_LINES).parquet(f"{folder}/arrived")
    query = status_counts_with_watermark_stream(stream, f"{folder}/checkpoint", delay, "parquet", None, path=f"{folder}/counts")
    try:
        for row in days.select("day").distinct().orderBy("day").collect():
            days.where(F.col("day") == row.day).drop("day").write.mode("append").parquet(f"{folder}/arrived")
            query.processAllAvailable()
        spark.createDataFrame([("end", 0, end)], ACCESS_LINES).write.mode("append").parquet(f"{folder}/arrived")
        query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.schema("window_start timestamp, window_end timestamp, status int, count bigint").parquet(f"{folder}/counts")


def daily_error_pages(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ten pages with most failed requests (status 400 and above) each day, with
    client and server errors split and the distinct addresses that hit them."""
    req = _requests(spark, base, "status").where(F.col("status") >= 400).select(
        F.to_date("ts").alias("day"), "url", "ip", "status")
    per_ip = req.groupBy("day", "url", "ip").agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("status") < 500).cast("long")).alias("c"))
    counts = per_ip.groupBy("day", "url").agg(
        F.sum("n").cast("long").alias("errors"), F.sum("c").cast("long").alias("client_errors"),
        F.count(F.lit(1)).alias("visitors"))
    counts = counts.withColumn("server_errors", F.col("errors") - F.col("client_errors"))
    ranked = top_k_per_group(counts, ["day"], [F.desc("errors"), F.asc("url")], k)
    return ranked.select("day", F.col("rank").cast("int"), "url", "errors", "client_errors", "server_errors", "visitors")


DAILY_ERROR_PAGES_SQL = f"""
SELECT * FROM (
  SELECT CAST(ts AS DATE) AS day,
         CAST(row_number() OVER (PARTITION BY CAST(ts AS DATE) ORDER BY count(*) DESC, url) AS INTEGER) AS rank,
         url, count(*) AS errors, count(*) FILTER (WHERE status < 500) AS client_errors,
         count(*) FILTER (WHERE status >= 500) AS server_errors, count(DISTINCT ip) AS visitors
  FROM ({REQUESTS_SQL}) WHERE status >= 400 GROUP BY CAST(ts AS DATE), url) WHERE rank <= 10
"""
