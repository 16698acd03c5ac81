"""A connector for an index of JSON documents on shared storage: ``format("documents")``.

It takes ``id bigint, kind string, document string`` from tables and streams. Each task
writes a part file; a batch becomes visible when its commit file, which lists the parts,
is in place. A repeated batch of a stream replaces its own commit, and of several
documents with one id the latest counts, so delivering again changes nothing.

Options: ``path`` (a folder or a URI that Arrow's file systems can open; created when
missing) and, for streams, ``stream``, a name that stays the same over restarts.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, DataSourceStreamArrowWriter, InputPartition, WriterCommitMessage,
)

DOCUMENTS = "id bigint, kind string, document string"


@dataclass
class Part(WriterCommitMessage):
    name: str


@dataclass
class CommittedPart(InputPartition):
    name: str
    version: int


class _Index:
    """The folder of an index: ``parts/`` and ``commits/``."""

    def __init__(self, options: dict):
        self.files, folder = fs.FileSystem.from_uri(options["path"])
        self.folder, self.stream = folder.rstrip("/"), options.get("stream", "stream")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Part:
        name = f"{uuid.uuid4().hex}.parquet"
        self.files.create_dir(f"{self.folder}/parts")
        with self.files.open_output_stream(f"{self.folder}/parts/{name}") as out:
            writer = None
            for batch in iterator:
                writer = writer or pq.ParquetWriter(out, batch.schema)
                writer.write_batch(batch)
            if writer:
                writer.close()
        return Part(name if writer else "")

    def publish(self, name: str, messages: list[Part | None]) -> None:
        commit = {"version": time.time_ns(), "parts": [m.name for m in messages if m and m.name]}
        self.files.create_dir(f"{self.folder}/commits")
        draft = f"{self.folder}/commits/.{uuid.uuid4().hex}"
        with self.files.open_output_stream(draft) as out:
            out.write(json.dumps(commit).encode())
        self.files.move(draft, f"{self.folder}/commits/{name}.json")

    def parts(self) -> list[CommittedPart]:
        found = self.files.get_file_info(fs.FileSelector(f"{self.folder}/commits", allow_not_found=True))
        commits = [json.loads(self.files.open_input_stream(f.path).read()) for f in found if f.path.endswith(".json")]
        return [CommittedPart(name, c["version"]) for c in commits for name in c["parts"]]


class _BatchWriter(_Index, DataSourceArrowWriter):
    def commit(self, messages: list[Part | None]) -> None:
        self.publish(uuid.uuid4().hex, messages)


class _StreamWriter(_Index, DataSourceStreamArrowWriter):
    def commit(self, messages: list[Part | None], batchId: int) -> None:
        self.publish(f"{self.stream}-{batchId}", messages)


class _Reader(_Index, DataSourceReader):
    def partitions(self) -> list[CommittedPart]:
        return self.parts() or [CommittedPart("", 0)]

    def read(self, partition: CommittedPart) -> Iterator[pa.RecordBatch]:
        if not partition.name:
            return
        with self.files.open_input_file(f"{self.folder}/parts/{partition.name}") as file:
            for batch in pq.ParquetFile(file).iter_batches(batch_size=10_000):
                version = pa.array([partition.version] * batch.num_rows, pa.int64())
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "kind", "document")), version],
                                                 ["id", "kind", "document", "version"])


class DocumentIndex(DataSource):
    @classmethod
    def name(cls) -> str:
        return "documents"

    def schema(self) -> str:
        return f"{DOCUMENTS}, version bigint"

    def reader(self, schema) -> _Reader:
        return _Reader(self.options)

    def writer(self, schema, overwrite: bool) -> _BatchWriter:
        return _BatchWriter(self.options)

    def streamWriter(self, schema, overwrite: bool) -> _StreamWriter:
        return _StreamWriter(self.options)


def as_documents(rows: DataFrame, kind: str, key: str = "post_id") -> DataFrame:
    """Each row as one document: a JSON object with all its columns as fields."""
    body = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
    return rows.select(F.col(key).cast("bigint").alias("id"), F.lit(kind).alias("kind"), body.alias("document"))


def deliver(documents: DataFrame, path: str) -> None:
    """Add a table of documents to the index at ``path``."""
    documents.sparkSession.dataSource.register(DocumentIndex)
    documents.write.format("documents").mode("append").option("path", path).save()


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents of an index, the latest of each id."""
    spark.dataSource.register(DocumentIndex)
    latest = F.max_by(F.struct("kind", "document"), "version").alias("d")
    return spark.read.format("documents").option("path", path).load().groupBy("id").agg(latest).select("id", "d.*")
