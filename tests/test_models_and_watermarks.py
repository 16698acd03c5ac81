"""The pretrained-sentence-model hook and the watermarked status counts."""

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from chatterlens.operators.sentiment import apply_sentence_model, fit_sentence_model, with_word_list_class
from chatterlens.plans import sentiment, weblogs
from tests.conftest import sf_dir


def test_sentence_model_meets_readers_labels_on_held_out_sentences(spark, capfd):
    got = sentiment.sentence_model_evaluation(spark, sf_dir("sf0.001")).toPandas()
    right = got.predicted == got.label
    assert right.mean() >= 0.6
    assert right.groupby(got.label).mean().min() >= 0.3 and set(got.label) == {0, 1, 2, 3, 4}
    assert right.mean() > (got.word_list_class == got.label).mean()
    assert "word_list_class" in capfd.readouterr().out


def test_word_list_class_is_the_sentence_rule(spark):
    base = sf_dir("sf0.001")
    sentences = sentiment.post_sentence_table(spark, base).withColumn("key", F.concat_ws("-", "post_id", "pos"))
    classed = with_word_list_class(sentences, sentiment.load_word_lists(spark, base), "key")
    assert classed.where("cls <> word_list_class").isEmpty() and classed.count() == sentences.count()


def test_saved_sentence_model_is_reused(spark, scratch_dir):
    # made-up labels: only the words can tell them apart
    rows = [(f"this is {word} no {i}", label) for i in range(30) for label, word in enumerate(["awful", "bad", "plain", "good", "great"])]
    df = spark.createDataFrame([*rows, ("awful", None), ("awful", 9)], "sentence string, label int")
    fit_sentence_model(df).write().save(f"{scratch_dir}/model")
    base = sf_dir("sf0.001")
    first, again = (sentiment.sentence_classes_pretrained(spark, base, f"{scratch_dir}/model") for _ in range(2))
    assert first.exceptAll(again.orderBy("sentence")).isEmpty()
    table = sentiment.post_sentence_table(spark, base).drop("cls")
    assert first.drop("cls").exceptAll(table).isEmpty() and first.count() == table.count()
    assert first.groupBy("sentence").agg(F.count_distinct("cls").alias("n")).where("n > 1").isEmpty()
    model = PipelineModel.load(f"{scratch_dir}/model")
    odd = spark.createDataFrame([("GREAT!",), ("awful",), (None,), ("",)], "sentence string")
    assert [r.cls for r in apply_sentence_model(odd, model).collect()][:2] == [4, 0]


def test_watermark_drops_only_lines_of_closed_windows(spark, scratch_dir):
    # made-up lines: (day of the file, hour, time of the request); the repeated line counts once
    arrived = [("06", "10", "06/May/2024:10:00:00"), ("06", "23", "06/May/2024:23:50:00"),
               ("07", "00", "06/May/2024:09:59:59"),  # its window closed when the day before ended
               ("07", "00", "06/May/2024:23:10:00"), ("07", "05", "07/May/2024:05:00:00"), ("08", "00", "07/May/2024:05:10:00")]
    rows = [(f"web00a/access-202405{day}-{hour}.log", i, f'10.0.0.1 - - [{time} +0000] "GET /x HTTP/1.1" 200 1 "-" "test"')
            for i, (day, hour, time) in enumerate(arrived)]
    lines = spark.createDataFrame([*rows, rows[0], ("other", 0, "unreadable")], "source_file string, byte_offset bigint, value string")
    lines.write.parquet(f"{scratch_dir}/access_lines.parquet")
    got = weblogs.status_counts_with_watermark(spark, scratch_dir)
    assert sorted((f"{r.window_start:%d %H}", r.status, r["count"]) for r in got.collect()) == [
        ("06 10", 200, 1), ("06 23", 200, 2), ("07 05", 200, 2)]
