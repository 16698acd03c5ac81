"""Allow and block rules for urls, matched by a sort-merge range join."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.sources.tables import read_table

# Host (with its subdomains), start of the path, verdict.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased;
    empty without ``://`` and for null."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://`` and for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed_host(host: Column) -> Column:
    """``a.example.org`` as ``org.example.a.``: a host and its subdomains are one key prefix."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _splits(urls: DataFrame, parts: int) -> list[tuple[str, str, int]]:
    """Keys that cut ``urls`` into about equal ranges, from a random sample of some 40 per range."""
    share = 40 * parts / max(40 * parts, urls.count())
    sample = urls.select("host_key", "path", "_row").sample(share, seed=20240506)
    keys = sorted(tuple(r) for r in sample.collect())
    return sorted({keys[len(keys) * k // parts] for k in range(1, parts)}) if keys else []


def match_url_rules(df: DataFrame, rules: DataFrame, url: str = "url", key: str = "page_id", default: str = "allow",
                    parts: int = 64) -> DataFrame:
    """``key, host, path, rule, verdict`` for every row of ``df``.

    A rule (``host, path, verdict``) fits its host and all subdomains where the url's path
    starts with the rule's. The longest fitting rule (host and path together) decides, and
    ``default`` where none fits. Null and malformed urls have an empty host and path.

    With host labels reversed, a rule's hosts are an interval of keys. Urls and rules are
    sorted by key in ranges of about equal size, and a rule enters every range its interval
    meets. One sweep over a range keeps the stack of rules whose interval holds the key;
    intervals nest, so those that end are always on top. Only ``parts`` split keys pass
    through the driver. A busy host is cut between ranges by path and row.
    """
    urls = df.select(F.col(key), F.xxhash64(key, url).alias("_row"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    urls = urls.withColumn("host_key", _reversed_host(F.col("host")))
    splits = _splits(urls, parts)

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Range number of each url, or of each range that a rule's interval meets."""
        for batch in batches:
            at, numbers = [], []
            for k, (host, path, row) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("host_key", "path", "_row")))):
                rule = row is None
                first = bisect_right(splits, (host,) if rule else (host, path, row))
                last = bisect_right(splits, (host + "\U0010ffff",)) if rule else first
                at += [k] * (last - first + 1)
                numbers += range(first, last + 1)
            chosen = batch.take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), *chosen.columns[:-1]], ["range", *batch.schema.names[:-1]])

    marks = rules.dropna().select(
        F.lit(None).cast(urls.schema[key].dataType).alias(key), "host", "path", _reversed_host(F.lower("host")).alias("host_key"),
        F.lit(True).alias("is_rule"), F.col("verdict"), F.lit(None).cast("bigint").alias("_row"))
    rows = urls.select(key, "host", "path", "host_key", F.lit(False).alias("is_rule"), F.lit(None).cast("string").alias("verdict"), "_row")
    both = rows.unionByName(marks)
    dealt = both.mapInArrow(ranges, "range int, " + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in both.drop("_row").schema))
    kind = df.schema[key].dataType.simpleString()

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[tuple[str, dict[str, tuple[int, str, str]]]] = []  # host key, rules by path
        now = None
        for batch in batches:
            found, keep = [], []
            names = ("range", "is_rule", "host_key", "host", "path", "verdict")
            for k, (part, rule, key_, host, path, verdict) in enumerate(zip(*(batch.column(c).to_pylist() for c in names))):
                if part != now:
                    stack, now = [], part
                while stack and not key_.startswith(stack[-1][0]):
                    stack.pop()
                if rule:
                    if not stack or stack[-1][0] != key_:
                        stack.append((key_, {}))
                    stack[-1][1][path] = min(stack[-1][1].get(path, (len(host) + len(path), host + path, verdict)),
                                             (len(host) + len(path), host + path, verdict))
                    continue
                fitting = [r for _, own in stack for length in {len(p) for p in own} if (r := own.get(path[:length]))]
                best = max(fitting, default=(0, None, default))
                keep.append(k)
                found.append(best[1:])
            own = batch.take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [own.column(key), own.column("host"), own.column("path"), *(pa.array([f[i] for f in found], pa.string()) for i in (0, 1))],
                [key, "host", "path", "rule", "verdict"])

    return dealt.repartition(parts, "range").sortWithinPartitions("range", "host_key", F.desc("is_rule")).mapInArrow(
        sweep, f"`{key}` {kind}, host string, path string, rule string, verdict string")


def page_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Every page's host, path and verdict by the standing url rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return match_url_rules(read_table(spark, base, "pages").select("page_id", "url"), rules)
