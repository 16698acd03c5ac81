"""Access-log tables and the hourly and daily reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.functions.logs import FIELDS, field_array, log_time, packed_fields, request_url
from chatterlens.functions import with_column_once
from chatterlens.operators.ranking import top_k_per_group
from chatterlens.sources.posts import unique_lines

ENTRY_COLUMNS = ["ip", "client", "remote_user", "ts", "request", "status", "bytes", "referer", "agent"]


def access_log_table(lines: DataFrame, apply_offset: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Combined-format lines -> typed entries; lines that do not match are dropped.

    The grammar's nine groups are captured together in one regex pass into an
    array column, which the typed fields then read. Columns in ``keep`` (such as
    ``source_file`` and ``byte_offset``) are carried through.
    """
    value = F.col("value")
    packed = lines.select(*keep, "value", packed_fields(value).alias("_packed"))
    split = with_column_once(packed, "_f", field_array(value, F.col("_packed"))).where(F.col("_f").isNotNull())
    f = {name: F.col("_f")[i] for i, name in enumerate(FIELDS)}
    bytes_text = f["bytes"]
    return split.select(
        *keep,
        F.nullif(f["ip"], F.lit("")).alias("ip"),
        f["client"].alias("client"),
        f["remote_user"].alias("remote_user"),
        log_time(f["time"], apply_offset).alias("ts"),
        f["request"].alias("request"),
        f["status"].cast("int").alias("status"),
        F.when(bytes_text.rlike(r"\A[0-9]+\z"), bytes_text.try_cast("bigint")).alias("bytes"),
        f["referer"].alias("referer"),
        f["agent"].alias("agent"),
    )


def access_log_rejects(lines: DataFrame) -> DataFrame:
    """Lines that do not match the grammar, with their key and raw value."""
    value = F.col("value")
    packed = lines.select("source_file", "byte_offset", "value", packed_fields(value).alias("_packed"))
    fields = with_column_once(packed, "_f", field_array(value, F.col("_packed")))
    return fields.where(F.col("_f").isNull()).select("source_file", "byte_offset", "value")


def log_entries(lines: DataFrame, *columns: str) -> DataFrame:
    """Parsed entries, each ``(source_file, byte_offset)`` once, with ``columns``.

    The projection happens before the de-duplicating shuffle, so only the key and
    the needed fields cross the network.
    """
    parsed = access_log_table(lines, keep=("source_file", "byte_offset"))
    return unique_lines(parsed, *columns)


def page_requests(entries: DataFrame) -> DataFrame:
    """Entries with an address and a time -> ``ip, ts, url`` (url from the request)."""
    return entries.where(F.col("ip").isNotNull() & F.col("ts").isNotNull()).withColumn("url", request_url(F.col("request")))


def visitor_requests(lines: DataFrame) -> DataFrame:
    """Every line as a request of a visitor: ``source_file, byte_offset, visitor, ts, url``.

    The visitor is the line's address (null if it has none). Lines that don't match the
    grammar belong to the visitor ``error`` and have the url ``error``, so none is left out.
    """
    value, key = F.col("value"), ["source_file", "byte_offset"]
    packed = lines.select(*key, "value", packed_fields(value).alias("_packed"))
    split = with_column_once(packed, "_f", field_array(value, F.col("_packed")))
    f = {name: F.col("_f")[i] for i, name in enumerate(FIELDS)}
    read = F.col("_f").isNotNull()
    return split.select(
        *key, F.when(read, F.nullif(f["ip"], F.lit(""))).otherwise("error").alias("visitor"),
        F.when(read, log_time(f["time"])).alias("ts"), F.when(read, request_url(f["request"])).otherwise("error").alias("url"))


def click_totals(requests: DataFrame, max_urls: int = 10) -> DataFrame:
    """``visitor, requests, clickstream``: all requests of each visitor counted, however long it
    pauses, and the urls of its first ``max_urls`` by time (unknown times last), then url."""
    totals = requests.groupBy("visitor").agg(F.count(F.lit(1)).alias("requests"))
    first = top_k_per_group(requests.select("visitor", "ts", "url"), ["visitor"], [F.asc_nulls_last("ts"), F.asc("url")], max_urls)
    first = first.groupBy(F.col("visitor").alias("_visitor")).agg(F.array_sort(F.collect_list(F.struct("rank", "url")))["url"].alias("clickstream"))
    return totals.join(first, F.col("visitor").eqNullSafe(F.col("_visitor"))).drop("_visitor")


def status_counts(entries: DataFrame, size: str = "1 hour") -> DataFrame:
    """Tumbling event-time count per HTTP status; entries without a time fall in no window."""
    return (
        entries.where(F.col("ts").isNotNull())
        .groupBy(F.window("ts", size).alias("w"), "status")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "status", "count")
    )


def with_log_time(entries: DataFrame, time_text: str = "time", apply_offset: bool = False) -> DataFrame:
    """Add ``ts`` from a bracketed log time text (wall clock read as UTC, offset
    ignored unless ``apply_offset``; null for text without a space or an invalid
    date-time)."""
    return entries.withColumn("ts", log_time(F.col(time_text), apply_offset))


def status_timeline(counts: DataFrame) -> DataFrame:
    """Status counts ordered by window and status (the order a complete-mode stream
    re-emits on every trigger)."""
    return counts.orderBy("window_start", "status")
