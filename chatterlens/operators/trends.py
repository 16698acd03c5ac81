"""Word counts, hashtag windows, trending ranks and running text statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.functions.text import as_text, code_points, hashtag_pieces
from chatterlens.operators.ranking import running_totals, top_k_per_group


def line_words(value: Column | str) -> Column:
    """Words of a line: trailing spaces dropped, split on single spaces, lower-cased,
    punctuation kept. An empty line is one empty word; a line of only spaces has none."""
    v = F.col(value) if isinstance(value, str) else value
    trimmed = F.rtrim(v)
    pieces = (
        F.when(v == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
    return F.transform(pieces, lambda w: F.lower(w))


def word_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """``(word, count)`` over all lines, repeats counted.

    A hash aggregate with map-side partial counts: a very frequent word (or the
    empty word of blank lines) is pre-counted in every task before the shuffle.
    """
    return lines.select(F.explode(line_words(value)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` most frequent words, ties broken by word (a bounded top-k, no full sort)."""
    return counts.orderBy(F.desc("count"), F.asc("word")).limit(k)


def corpus_file_stats(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank lines (empty or only spaces), words and code points."""
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((F.rtrim("value") == "").cast("long")).alias("blank_lines"),
        F.sum(F.size(line_words("value")).cast("long")).alias("words"),
        F.sum(F.length("value").cast("long")).alias("chars"),
    )


def hashtag_occurrences(posts: DataFrame, time: str = "created_at", text: str = "text") -> DataFrame:
    """One row per hashtag piece of each post's text: ``(ts, tag)``, every repeat kept."""
    return posts.select(F.col(time).alias("ts"), F.explode(hashtag_pieces(as_text(text))).alias("tag"))


def count_segments(events: DataFrame, key: str, time: str = "ts", size_s: int = 300, slide_s: int = 1) -> DataFrame:
    """Runs of window starts with a constant positive count per ``key``.

    Output: ``key, point, next, count``: every window starting in ``[point, next)``
    (in epoch seconds, step ``slide_s``) holds ``count`` events of ``key``. Events
    are counted per pane (one slide); each pane adds +c where its first window
    starts and -c after its last one, and a running sum along each key gives the
    runs. The per-key running window holds at most two rows per pane, a number
    bounded by the time span however many events a hot key has, and no run is
    longer than ``size_s``.
    """
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    pane = (F.floor(F.unix_micros(F.col(time)) / (slide_s * 1_000_000)) * slide_s).cast("long")
    panes = events.where(F.col(time).isNotNull()).groupBy(key, pane.alias("pane")).agg(F.count(F.lit(1)).alias("c"))
    deltas = panes.select(key, (F.col("pane") - (size_s - slide_s)).alias("point"), F.col("c").alias("d")).unionByName(
        panes.select(key, (F.col("pane") + slide_s).alias("point"), (-F.col("c")).alias("d"))
    )
    deltas = deltas.groupBy(key, "point").agg(F.sum("d").alias("d"))
    along = Window.partitionBy(key).orderBy("point")
    return (
        deltas.withColumn("count", F.sum("d").over(along.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("next", F.lead("point").over(along))
        .where(F.col("count") > 0)
        .select(key, "point", "next", F.col("count").cast("long").alias("count"))
    )


def _expand(df: DataFrame, key: str, start: str, end: str, slide_s: int, size_s: int) -> DataFrame:
    # The expansion multiplies rows by up to size/slide, so spread the (small) input
    # over a fixed number of tasks first; adaptive execution would otherwise merge
    # it into very few partitions ahead of the blow-up. Rows are dealt out by value, as
    # dealing them out in turn makes Spark sort them before.
    spread = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = F.explode(F.sequence(F.col(start), F.col(end) - slide_s, F.lit(slide_s).cast("long")))
    out = df.repartition(spread, start, key).withColumn("_start", starts)
    return out.withColumn("window_start", F.timestamp_seconds("_start")).withColumn(
        "window_end", F.timestamp_seconds(F.col("_start") + size_s)
    )


def sliding_counts(events: DataFrame, key: str, time: str = "ts", size_s: int = 300, slide_s: int = 1) -> DataFrame:
    """Count ``key`` values in windows of ``size_s`` seconds sliding by ``slide_s``.

    Output: ``window_start, window_end, <key>, count`` for every window with a
    positive count, expanded once from :func:`count_segments` instead of copying
    each event into size/slide windows and re-aggregating.
    """
    segments = count_segments(events, key, time, size_s, slide_s)
    return _expand(segments, key, "point", "next", slide_s, size_s).select("window_start", "window_end", key, "count")


def _contenders(spans: DataFrame, key: str, k: int, part_s: int) -> DataFrame:
    """Those runs that can be among the ``k`` highest of some window in their part.

    The lowest count of a key that is present in a whole part is one it never falls below
    there. A run behind the ``k``-th best of these, in the order of the ranking, has ``k``
    keys ahead of it in every window of the part.
    """
    lows = spans.groupBy("part", key).agg(F.min("count").alias("low"), F.sum(F.col("next") - F.col("point")).alias("covered"))
    ranked = top_k_per_group(lows.where(F.col("covered") == part_s), ["part"], [F.desc("low"), F.asc(key)], k)
    bars = ranked.where(F.col("rank") == k).select("part", F.struct(-F.col("low"), F.col(key)).alias("bar"))
    ahead = F.col("bar").isNull() | (F.struct(-F.col("count"), F.col(key)) <= F.col("bar"))
    return spans.join(bars, "part", "left").where(ahead).drop("bar")


def sliding_top_k(events: DataFrame, key: str, k: int = 10, time: str = "ts", size_s: int = 300, slide_s: int = 1) -> DataFrame:
    """The ``k`` most frequent ``key`` values of every sliding window, ranked by count
    then key: ``window_start, window_end, <key>, count, rank``.

    The runs of :func:`count_segments` are cut into parts of about a fifth of ``size_s``.
    Windows of one part share most of their events, so their counts change little and most
    keys drop out of a part as a whole (:func:`_contenders`). Counts of the others only
    change at the ends of their runs, so windows between two of these share one ranking,
    and only its top ``k`` rows are expanded to their windows.
    """
    segments = count_segments(events, key, time, size_s, slide_s)
    part_s = max(size_s // (5 * slide_s), 1) * slide_s
    begin = F.col("part") * part_s
    first, last = F.floor(F.col("point") / part_s), F.floor((F.col("next") - 1) / part_s)
    spans = segments.withColumn("part", F.explode(F.sequence(first, last))).select(
        "part", key, "count", F.greatest("point", begin).alias("point"), F.least("next", begin + part_s).alias("next"))
    # dealt out by part once, for all that follows up to the ranking
    spans = _contenders(spans.repartition("part"), key, k, part_s)
    points = spans.select("part", F.explode(F.array("point", "next")).alias("p")).distinct()
    bounds = points.withColumn("p_next", F.lead("p").over(Window.partitionBy("part").orderBy("p")))
    active = spans.join(bounds, "part").where((F.col("point") <= F.col("p")) & (F.col("p") < F.col("next")))
    ranked = top_k_per_group(active.select("part", key, "count", "p", "p_next"), ["part", "p"], [F.desc("count"), F.asc(key)], k)
    return _expand(ranked, key, "p", "p_next", slide_s, size_s).select(
        "window_start", "window_end", key, "count", F.col("rank").cast("int").alias("rank")
    )


def hashtag_counts(posts: DataFrame, size_s: int = 300, slide_s: int = 1, time: str = "created_at") -> DataFrame:
    """Sliding-window counts of the hashtag pieces of post texts (case kept)."""
    return sliding_counts(hashtag_occurrences(posts, time), "tag", "ts", size_s, slide_s)


def trending_hashtags(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used tags of each window, by count then tag, ranked 1..k, from
    per-window counts (used on streams, where windows arrive already counted)."""
    ranked = top_k_per_group(counts, ["window_start"], [F.desc("count"), F.asc("tag")], k)
    return ranked.select("window_start", "window_end", "tag", "count", F.col("rank").cast("int").alias("rank"))


def second_lengths(posts: DataFrame, time: str = "received_at", text: str = "text") -> DataFrame:
    """Posts with text and their code points per arrival second: ``batch_start, n, chars``."""
    return posts.where(F.col(text).isNotNull()).groupBy(F.date_trunc("second", F.col(time)).alias("batch_start")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(code_points(text).cast("long")).alias("chars"))


def running_means(lengths: DataFrame) -> DataFrame:
    """Running totals and their integer quotient over :func:`second_lengths`, whose seconds
    may come in several rows, also negative ones that take posts back."""
    batches = lengths.groupBy("batch_start").agg(F.sum("n").alias("n"), F.sum("chars").alias("chars")).where("n > 0")
    totals = running_totals(batches, "batch_start", {"n": "total_posts", "chars": "total_chars"})
    return totals.select(
        "batch_start", "total_posts", "total_chars",
        F.expr("total_chars div total_posts").cast("long").alias("average_length"),
    )


def running_length_stats(posts: DataFrame, time: str = "received_at", text: str = "text") -> DataFrame:
    """After each one-second batch holding a post with text: running post count,
    running code-point total and their integer quotient."""
    return running_means(second_lengths(posts, time, text))


def capped_batches(posts: DataFrame, cap: int = 1000, time: str = "received_at") -> DataFrame:
    """Posts of the one-second batches written by a capped archive.

    A batch is written when all earlier batches hold at most ``cap`` posts, so the
    batch that passes the cap is still written whole and later ones are not.
    """
    batched = posts.withColumn("batch_start", F.date_trunc("second", F.col(time)))
    sizes = batched.groupBy("batch_start").agg(F.count(F.lit(1)).alias("n"))
    totals = running_totals(sizes, "batch_start", {"n": "total"})
    # One scalar reaches the driver: the first batch that is no longer written.
    cutoff = totals.where(F.col("total") - F.col("n") > cap).agg(F.min("batch_start")).first()[0]
    if cutoff is None:
        return batched
    return batched.where(F.col("batch_start") < F.lit(cutoff))
