"""Table and stream readers.

All readers take paths as arguments. Streams always get a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.schemas import POSTS, TABLE_SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base>/<name>.parquet``.

    Parquet keeps column pruning and predicate pushdown at the scan. The jobs report
    UTC hours and dates, so the session time zone is pinned to UTC.
    """
    pin_utc(spark)
    return spark.read.parquet(table_path(base, name))


def pin_utc(spark: SparkSession) -> None:
    """Make calendar functions (hours, dates) work in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_posts(spark: SparkSession, path: str, fmt: str = "parquet", streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Open posts as a table or as a stream with the declared post schema.

    ``fmt`` is any file format Spark reads (``parquet``, ``json``...). A message bus
    source can be parsed with ``from_json(value, POSTS)`` the same way.
    """
    if streaming:
        reader = spark.readStream.schema(POSTS).format(fmt)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.load(path)
    if fmt == "parquet":
        return spark.read.parquet(path)
    return spark.read.schema(POSTS).format(fmt).load(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file or folder as one row per line (``value string``)."""
    return spark.read.text(path)


def watch_lines(spark: SparkSession, folder: str, max_files_per_trigger: int = 1,
                fmt: str = "text", schema: str | None = None) -> DataFrame:
    """New files of a watched folder as a stream of lines.

    ``fmt="text"`` reads raw lines; structured line tables such as access-log line
    records (``source_file, byte_offset, value``) are read with their declared schema
    in ``parquet`` or ``json``. Only files not yet seen by the checkpoint are read,
    at most ``max_files_per_trigger`` per micro-batch.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "text":
        return reader.text(folder)
    if schema is None:
        raise ValueError("structured line files need a schema")
    return reader.schema(schema).format(fmt).load(folder)


def line_feed(spark: SparkSession, fmt: str, schema: str | None = None, **options: str) -> DataFrame:
    """A pushed feed of lines as a stream whose ``value`` column is a string.

    Works with any streaming source (files, a message bus...); the learners open two
    such feeds, one to train and one to score.
    """
    reader = spark.readStream.format(fmt)
    if schema:
        reader = reader.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    df = reader.load()
    return df.withColumn("value", F.col("value").cast("string"))


def table_schema(name: str) -> str:
    return TABLE_SCHEMAS[name]
