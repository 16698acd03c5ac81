"""The document index: every document once, whatever is repeated or fails."""

import json

import pytest
from pyspark.sql import functions as F

from chatterlens.plans import delivery
from chatterlens.sources.documents import DocumentIndex, _StreamWriter, as_documents, deliver, read_documents
from chatterlens.streaming import jobs as J
from tests.conftest import sf_dir
from tests.test_streaming import NOW, _rows, _run


def test_delivering_again_changes_nothing(spark, scratch_dir):
    base, index = sf_dir("sf0.001"), f"{scratch_dir}/index"
    first = delivery.search_index_delivery(spark, base, index)
    before = _rows(first, first.columns)
    assert _rows(delivery.search_index_delivery(spark, base, index), first.columns) == before and before


def test_texts_come_back_unchanged_and_the_latest_counts(spark, scratch_dir):
    # made-up texts with everything that JSON and lines can trip over
    texts = [' edge "quotes" \\ \n\r\n\t', "😂 ไทย", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "post_id bigint, text string")
    deliver(as_documents(rows, "a"), scratch_dir)
    back = {r.id: json.loads(r.document) for r in read_documents(spark, scratch_dir).collect()}
    assert back == {i: {"post_id": i, "text": t} for i, t in enumerate(texts)}
    deliver(as_documents(rows.where("post_id = 0").withColumn("text", F.lit("new")), "b"), scratch_dir)
    deliver(as_documents(rows.limit(0), "c"), scratch_dir)
    found = {r.id: (r.kind, json.loads(r.document)["text"]) for r in read_documents(spark, scratch_dir).collect()}
    assert found == {0: ("b", "new"), **{i: ("a", texts[i]) for i in (1, 2, 3)}}


def test_a_failed_batch_shows_nothing(spark, scratch_dir):
    assert read_documents(spark, scratch_dir).count() == 0
    rows = spark.range(100).select(F.col("id").alias("post_id"), F.when(F.col("id") == 99, F.raise_error(F.lit("made to fail"))).alias("x"))
    with pytest.raises(Exception, match="made to fail"):
        deliver(as_documents(rows.repartition(4), "a"), scratch_dir)
    assert read_documents(spark, scratch_dir).count() == 0


def test_stream_delivers_once_over_restarts_and_repeated_batches(spark, scratch_dir):
    watch, index = f"{scratch_dir}/in", f"{scratch_dir}/index"
    for i in range(2):
        spark.range(i * 50, i * 50 + 50, 1, 2).select(F.col("id").alias("post_id")).write.mode("append").parquet(watch)
        stream = spark.readStream.schema("post_id bigint").option("maxFilesPerTrigger", 1).parquet(watch)
        _run(J.index_stream(stream, "n", index, f"{scratch_dir}/c", "numbers", NOW))
    assert sorted(r.id for r in read_documents(spark, index).collect()) == list(range(100))
    writer = _StreamWriter({"path": index, "stream": "numbers"})
    batch = as_documents(stream_rows := spark.range(50).select(F.col("id").alias("post_id")), "n").toArrow().to_batches()
    writer.commit([writer.write(iter(batch))], 0)  # batch 0 once more, as after a crash before its end was noted
    raw = spark.read.format(DocumentIndex.name()).option("path", index).load()
    assert stream_rows.count() == 50 and read_documents(spark, index).count() == 100 and raw.select("id").distinct().count() == 100
