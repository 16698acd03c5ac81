"""Selections, filters and derived records of posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.functions.terms import term_anchor, text_pieces, text_tokens, whole_term_pattern
from chatterlens.functions.text import as_text, code_points, hashtag_pieces, hashtag_string, utf16_units

# Retweet-bait phrases that make a post spam (checked on the lower-cased text).
SPAM_PHRASES = ["rt and follow", "rt & follow", "rt+follow", "follow and rt", "follow & rt", "follow+rt"]

TWO_DAYS_MICROS = 2 * 24 * 3600 * 1_000_000


def select_fields(posts: DataFrame, *fields: str) -> DataFrame:
    """Project posts to ``fields`` (nested paths such as ``user.location`` allowed)."""
    return posts.select(*[F.col(f) for f in fields])


def filter_language(posts: DataFrame, *langs: str) -> DataFrame:
    """Keep posts whose source language tag equals one of ``langs`` exactly."""
    return posts.where(F.col("lang").isin(list(langs)))


def _listed(posts: DataFrame, values: DataFrame | list[str], name: str) -> DataFrame:
    """A list of strings as a one-column table whose small size Spark can tell."""
    if isinstance(values, DataFrame):
        return values.select(F.col(values.columns[0]).alias(name))
    array = F.array(*[F.lit(v) for v in values]).cast("array<string>")
    return posts.sparkSession.range(1).select(F.explode(array).alias(name))


def term_hits(posts: DataFrame, terms: DataFrame | list[str], text: str = "text") -> DataFrame:
    """Each post with every term that it mentions as a whole term in any case (column ``_hit``),
    at least once each.

    Terms (lower-cased, trimmed, distinct) are indexed by one token each. A post's tokens look
    that index up in a plain join, and only the terms found there are compared with the text.
    Spark broadcasts the index or shuffles both sides as its size demands. If it is
    broadcast, posts without any term end at the scan.
    """
    index = _listed(posts, terms, "_hit").select("_hit", term_anchor("_hit").alias("_token"), whole_term_pattern("_hit").alias("_pattern"))
    found = posts.select("*", F.explode(text_tokens(text)).alias("_token")).join(index, "_token")
    return found.where(F.regexp_like(F.lower(text), F.col("_pattern"))).drop("_token", "_pattern")


def gather_hits(hits: DataFrame, key: str = "post_id") -> DataFrame:
    """One row per ``key`` with its sorted distinct hits in ``matched``."""
    same = Window.partitionBy(key)
    return (
        hits.withColumn("matched", F.array_sort(F.collect_set("_hit").over(same)))
        .withColumn("_n", F.row_number().over(same.orderBy("_hit")))
        .where("_n = 1").drop("_n", "_hit")
    )


def track_keywords(posts: DataFrame, terms: DataFrame | list[str], text: str = "text", key: str = "post_id") -> DataFrame:
    """Keep posts mentioning any of ``terms`` as a whole term in any case, adding the
    sorted distinct ``matched`` terms. ``key`` identifies posts."""
    return gather_hits(term_hits(posts, terms, text), key)


def needle_hits(posts: DataFrame, needles: DataFrame | list[str], text: str = "text", gram: int = 3) -> DataFrame:
    """Each post with every lower-cased needle that its lower-cased text contains (column
    ``_hit``), at least once each. Empty needles are in no text.

    Needles are indexed by their first ``gram`` characters, shorter ones whole. The pieces
    of up to that length at every place of a text look the index up.
    """
    index = _listed(posts, needles, "_hit").select(F.lower("_hit").alias("_hit")).where("_hit <> ''").distinct()
    index = index.withColumn("_piece", F.substring("_hit", 1, gram))
    pieces = F.array(*[F.substring("_ahead", 1, n) for n in range(1, gram + 1)])
    places = posts.select("*", F.explode(text_pieces(text, gram)).alias("_ahead"))
    found = places.select("*", F.explode(pieces).alias("_piece")).join(index, "_piece")
    return found.where(F.contains(F.lower(text), F.col("_hit"))).drop("_ahead", "_piece")


def filter_contains(posts: DataFrame, needles: DataFrame | list[str], text: str = "text", key: str = "post_id") -> DataFrame:
    """Keep posts whose lower-cased text contains any lower-cased needle as a substring, adding
    the sorted distinct ``matched`` needles. ``key`` identifies posts."""
    return gather_hits(needle_hits(posts, needles, text), key)


def with_text_length(posts: DataFrame, unit: str = "chars", text: str = "text", name: str = "text_length") -> DataFrame:
    """Add the text length in code points (``chars``) or UTF-16 units (``utf16``)."""
    if unit == "chars":
        return posts.withColumn(name, code_points(text))
    if unit == "utf16":
        return posts.withColumn(name, utf16_units(text))
    raise ValueError(f"unknown unit {unit!r}")


def followers_ratio(user: str = "user") -> Column:
    """followers / friends as a double; null when friends is 0 or either is null."""
    friends = F.col(f"{user}.friends_count")
    return F.when(friends != 0, F.col(f"{user}.followers_count").cast("double") / friends.cast("double"))


def author_records(posts: DataFrame) -> DataFrame:
    """Flat author record of each post: copied author fields, follower ratio, sign-up
    time formatted as ``yyyy-MM-dd'T'HH:mm:ss.SSS+0000`` (UTC), text length and the
    space-joined hashtag pieces of the text."""
    return posts.select(
        "post_id",
        F.col("user.id").alias("user_id"),
        F.col("user.description").alias("user_description"),
        F.col("user.screen_name").alias("user_screen_name"),
        F.col("user.friends_count").alias("user_friends_count"),
        F.col("user.favourites_count").alias("user_favourites_count"),
        F.col("user.followers_count").alias("user_followers_count"),
        followers_ratio().alias("user_followers_ratio"),
        F.col("user.lang").alias("user_lang"),
        F.col("user.location").alias("user_location"),
        F.col("user.verified").alias("user_verification"),
        F.col("user.name").alias("user_name"),
        F.col("user.statuses_count").alias("user_status_count"),
        F.concat(F.date_format("user.created_at", "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit("+0000")).alias("user_created"),
        "text",
        code_points("text").alias("text_length"),
        hashtag_string("text").alias("hash_tags"),
    )


def plain_decimal(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, never in exponent form."""
    shortest = x.cast("string")
    expanded = F.regexp_replace(F.regexp_replace(x.cast("decimal(38,20)").cast("string"), "0+$", ""), r"\.$", "")
    text = F.when(shortest.contains("E"), expanded).otherwise(shortest)
    return F.regexp_replace(text, r"\.0$", "")


def geo_records(posts: DataFrame) -> DataFrame:
    """Add ``lat_lon`` ("latitude,longitude" when both are known), the author's
    location and the place name and country."""
    lat, lon = F.col("geo.latitude"), F.col("geo.longitude")
    return posts.select(
        "post_id",
        F.when(lat.isNotNull() & lon.isNotNull(), F.concat(plain_decimal(lat), F.lit(","), plain_decimal(lon))).alias("lat_lon"),
        F.col("user.location").alias("user_location"),
        F.col("place.name").alias("place_name"),
        F.col("place.country").alias("country"),
    )


def spam_rules(as_of: Column | None = None) -> dict[str, Column]:
    """The seven rules a clean post passes; a null input fails its rule.

    ``as_of`` is the time the account age is measured at, by default the post's
    creation time.
    """
    when = as_of if as_of is not None else F.col("created_at")
    text = as_text("text")
    lowered = F.lower(text)
    friends, followers = F.col("user.friends_count"), F.col("user.followers_count")
    age = F.unix_micros(when) - F.unix_micros(F.col("user.created_at"))
    no_phrase = ~F.greatest(*[lowered.contains(p) for p in SPAM_PHRASES])
    rules = {
        "age_ok": age >= TWO_DAYS_MICROS,
        "posts_ok": F.col("user.statuses_count") > 50,
        "ratio_ok": F.when(friends == 0, followers > 0).otherwise(followers.cast("double") / friends.cast("double") > 0.01),
        "description_ok": code_points("user.description") > 20,
        "tags_ok": F.size(hashtag_pieces("text")) < 5,
        "length_ok": F.length(text) > 20,
        "phrase_ok": no_phrase,
    }
    return {name: F.coalesce(rule, F.lit(False)) for name, rule in rules.items()}


def flag_spam(posts: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Add one boolean per rule and ``spam`` = not all rules hold."""
    rules = spam_rules(as_of)
    out = posts
    for name, rule in rules.items():
        out = out.withColumn(name, rule)
    clean = F.lit(True)
    for name in rules:
        clean = clean & F.col(name)
    return out.withColumn("spam", ~clean)


def as_json_lines(df: DataFrame, name: str = "value") -> DataFrame:
    """Each row as one JSON object (one line when written with ``write.text``)."""
    return df.select(F.to_json(F.struct(*df.columns)).alias(name))
