"""Per-visitor sessions of page requests, built to survive very busy addresses.

A single crawler may send a third of all requests, so nothing here partitions the
request table by address alone. Requests are first summarised per *cell* - an
address and a short time bucket - with partial aggregation and map-side top-k.
Sessions are then cut on the cell table, whose size per address is bounded by the
time span rather than by traffic: a cell no wider than the idle gap can never hold
a session break, so a break can only fall between consecutive non-empty cells.
Per-request results join back on ``(ip, cell)``, which spreads a busy address over
all of its cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.operators.ranking import top_k_per_group

GAP_SECONDS = 30 * 60

# A session begun before the given requests, as one cell that precedes all of theirs.
CARRIED = ("ip string, cell bigint, n bigint, first_ts timestamp, last_ts timestamp, last_url string, "
           "head array<struct<ts: timestamp, url: string>>")


def _cell(ts: str, cell_s: int):
    return F.floor(F.unix_micros(F.col(ts)) / (cell_s * 1_000_000)).cast("long")


def session_cells(requests: DataFrame, gap_s: int = GAP_SECONDS, max_urls: int = 10, cell_s: int | None = None,
                  carried: DataFrame | None = None) -> DataFrame:
    """Cells of ``(ip, ts, url)`` requests with their session assignment.

    Columns: ``ip, cell, n, first_ts, last_ts, head`` (the cell's first ``max_urls``
    ``(ts, url)`` in order), ``last_url``, ``session`` (1, 2... per ip), ``offset``
    (requests of the session before this cell) and ``session_start``. ``carried`` adds what
    :func:`carry_sessions` kept of earlier requests.
    """
    cell_s = cell_s or gap_s
    if cell_s > gap_s:
        raise ValueError("cells must not be wider than the idle gap")
    known = requests.where(F.col("ip").isNotNull() & F.col("ts").isNotNull())
    r = known.select("ip", "ts", "url").withColumn("cell", _cell("ts", cell_s))
    # partial (map-side) aggregation per cell; the last page is the greatest (ts, url)
    stats = [
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.max_by("url", F.struct("ts", "url")).alias("last_url"),
    ]
    if max_urls == 1:
        # the first page alone is the least (ts, url), so it needs no ranking and no join
        cells = r.groupBy("ip", "cell").agg(*stats, F.array(F.min(F.struct("ts", "url"))).alias("head"))
    else:
        heads = (
            top_k_per_group(r, ["ip", "cell"], [F.asc("ts"), F.asc("url")], max_urls, "_r")
            .groupBy("ip", "cell")
            .agg(F.array_sort(F.collect_list(F.struct("ts", "url"))).alias("head"))
        )
        # every cell has a head; as a left join, Spark leaves it out for callers that read no pages
        cells = r.groupBy("ip", "cell").agg(*stats).join(heads, ["ip", "cell"], "left")
    if carried is not None:
        cells = cells.unionByName(carried)
    along = Window.partitionBy("ip").orderBy("cell")
    gap_us = gap_s * 1_000_000
    prev_last = F.lag("last_ts").over(along)
    new_session = F.when(
        prev_last.isNull() | ((F.unix_micros("first_ts") - F.unix_micros(prev_last)) > gap_us), 1
    ).otherwise(0)
    cells = (
        cells.withColumn("_new", new_session)
        .withColumn("session", F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_before", F.coalesce(F.sum("n").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    )
    whole = Window.partitionBy("ip", "session")
    return (
        cells.withColumn("offset", (F.col("_before") - F.min("_before").over(whole)).cast("long"))
        .withColumn("session_start", F.min("first_ts").over(whole))
        .drop("_new", "_before")
    )


def _merge_cells(cells: DataFrame, max_urls: int) -> DataFrame:
    """The cells of each ``(ip, session)`` merged into one.

    Only cells that start within the first ``max_urls`` requests contribute heads,
    so a long session never gathers more than ``max_urls`` cells' heads.
    """
    heads = F.flatten(F.collect_list(F.when(F.col("offset") < max_urls, F.col("head"))))
    return cells.groupBy("ip", "session").agg(
        F.sum("n").cast("long").alias("n"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.max_by("last_url", "cell").alias("last_url"), F.slice(F.array_sort(heads), 1, max_urls).alias("head"),
    )


def sessions_from_cells(cells: DataFrame, max_urls: int = 10) -> DataFrame:
    """One row per ``(ip, session)``: first_seen, last_seen, session_length, clickstream
    (urls of the first ``max_urls`` requests by ts then url), landing and exit pages."""
    return _merge_cells(cells, max_urls).select(
        "ip", "session", F.col("first_ts").alias("first_seen"), F.col("last_ts").alias("last_seen"), F.col("n").alias("session_length"),
        F.transform("head", lambda x: x["url"]).alias("clickstream"),
        F.col("head")[0]["url"].alias("landing_url"),
        F.col("last_url").alias("exit_url"),
    )


def carry_sessions(requests: DataFrame, carried: DataFrame, until: int, gap_s: int = GAP_SECONDS, max_urls: int = 10) -> DataFrame:
    """What later requests need to know of ``requests``, all older than ``until`` (epoch
    microseconds), and of those already ``carried``: the session of each address that a request
    at ``until`` may still join. That is one row of fixed size, however long the session."""
    sessions = _merge_cells(session_cells(requests, gap_s, max_urls, carried=carried), max_urls)
    still = sessions.where(F.unix_micros("last_ts") + gap_s * 1_000_000 >= until)
    return still.select("ip", F.lit(-1).cast("long").alias("cell"), "n", "first_ts", "last_ts", "last_url", "head")


def sessionize(requests: DataFrame, gap_s: int = GAP_SECONDS, max_urls: int = 10, carried: DataFrame | None = None) -> DataFrame:
    """Cut ``(ip, ts, url)`` requests into sessions separated by more than ``gap_s``
    idle seconds (a gap of exactly ``gap_s`` stays inside)."""
    cells = session_cells(requests, gap_s, max_urls, carried=carried)
    return sessions_from_cells(cells, max_urls).select(
        "ip", "first_seen", "last_seen", "session_length", "clickstream"
    )


def track_clickstreams(requests: DataFrame, gap_s: int = GAP_SECONDS, max_urls: int = 10, carried: DataFrame | None = None) -> DataFrame:
    """Session state after every request: ``request_count`` so far in its session and
    the urls of the session's first ``min(request_count, max_urls)`` requests.

    Requests of an address are ordered by ts, url, source_file, byte_offset. Counts
    come from per-second cells: the requests of the session before the cell plus
    the rank inside the cell, so no task ever sorts a whole address.
    """
    cells = session_cells(requests, gap_s, max_urls, cell_s=1, carried=carried)
    # the session's first pages, gathered over its cells by a window on the cell table
    # (same partitioning as the offsets, so no extra shuffle or join)
    whole = Window.partitionBy("ip", "session")
    heads = F.collect_list(F.when(F.col("offset") < max_urls, F.col("head"))).over(whole)
    first_pages = F.transform(F.slice(F.array_sort(F.flatten(heads)), 1, max_urls), lambda x: x["url"])
    cell_info = cells.select("ip", "cell", "session", "offset", "session_start", first_pages.alias("clickstream"))
    r = requests.withColumn("cell", _cell("ts", 1)).join(cell_info.drop("session"), ["ip", "cell"])
    inside = Window.partitionBy("ip", "cell").orderBy("ts", "url", "source_file", "byte_offset")
    count = (F.col("offset") + F.row_number().over(inside)).cast("long")
    return r.withColumn("request_count", count).select(
        "source_file", "byte_offset", "ip", "ts", "session_start", "request_count",
        F.slice("clickstream", 1, F.least(F.col("request_count"), F.lit(max_urls)).cast("int")).alias("clickstream"),
    )


def page_transitions(requests: DataFrame, gap_s: int = GAP_SECONDS) -> DataFrame:
    """Counts of moves ``from_url -> to_url`` between consecutive requests of a session
    (order ts then url): pairs inside each cell of at most five minutes plus, across cells,
    the last page of a cell to the first page of the next cell of the same session."""
    cell_s = min(gap_s, 300)
    # dealt out by address and cell once, for the cells and for the pairs inside them
    r = requests.select("ip", "ts", "url").repartition("ip", _cell("ts", cell_s))
    cells = session_cells(r, gap_s, 1, cell_s)
    inside = Window.partitionBy("ip", "cell").orderBy("ts", "url")
    within = r.withColumn("cell", _cell("ts", cell_s)).select(
        F.col("url").alias("from_url"), F.lead("url").over(inside).alias("to_url")
    ).where(F.col("to_url").isNotNull())
    along = Window.partitionBy("ip").orderBy("cell")
    across = cells.select(
        "session",
        F.col("last_url").alias("from_url"),
        F.lead(F.col("head")[0]["url"]).over(along).alias("to_url"),
        F.lead("session").over(along).alias("_next_session"),
    ).where(F.col("_next_session") == F.col("session")).select("from_url", "to_url")
    return within.unionByName(across).groupBy("from_url", "to_url").agg(F.count(F.lit(1)).alias("count"))


def session_snapshot(requests: DataFrame, as_of=None, gap_s: int = GAP_SECONDS, max_urls: int = 10,
                     carried: DataFrame | None = None) -> DataFrame:
    """Live sessions at ``as_of`` (default: the latest request time): per ip its last
    session over requests up to ``as_of``, kept when idle for at most ``gap_s``."""
    if as_of is None:
        as_of = requests.agg(F.max("ts")).first()[0]
    if as_of is None:
        return sessionize(requests.limit(0), gap_s, max_urls)
    upto = requests.where(F.col("ts") <= F.lit(as_of))
    sessions = sessionize(upto, gap_s, max_urls, carried)
    latest = sessions.groupBy("ip").agg(
        F.max_by(F.struct("first_seen", "last_seen", "session_length", "clickstream"), "first_seen").alias("s")
    ).select("ip", "s.*")
    idle_us = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("last_seen")
    return latest.where(idle_us <= gap_s * 1_000_000)
