"""Edge cases of tokens, word-list scores, sentences, labels, lengths and digests."""

import re

import pytest
from pyspark.sql import functions as F

from chatterlens.functions import sentiment as S
from chatterlens.functions.text import code_points, letter_words, score_digest, utf16_units
from chatterlens.operators.sentiment import lexicon_sentiment, rollup_sentiment, sentence_table
from chatterlens.sources.lexicon import load_lexicon

# A small test lexicon; "like" is both positive and a stop word.
WORD_LISTS = (
    [("positive", i, w) for i, w in enumerate(["good", "great", "love", "like"])]
    + [("negative", i, w) for i, w in enumerate(["bad", "awful", "hate"])]
    + [("stop", i, w) for i, w in enumerate(["the", "and", "this", "is", "not", "like"])]
)


@pytest.fixture()
def lexicon(spark):
    return load_lexicon(spark.createDataFrame(WORD_LISTS, "list_name string, line_no int, word string"))


def test_lexicon_polarity_and_exact_words(spark):
    rows = WORD_LISTS + [("negative", 9, "good"), ("positive", 9, "Good"), ("stop", 9, "the "), ("stop", 10, "")]
    lex = {r["word"]: (r["polarity"], r["is_stop"]) for r in load_lexicon(
        spark.createDataFrame(rows, "list_name string, line_no int, word string")).collect()}
    assert lex["good"] == (1, False)
    assert lex["Good"] == (1, False)
    assert lex["the "] == (0, True) and lex["the"] == (0, True)
    assert lex[""] == (0, True)
    assert lex["like"] == (1, True)


@pytest.mark.parametrize("text,score", [
    ("I LOVE this great game", 2),
    ("good good bad", 1),
    ("not good", 1),
    ("awful\nbad hate", -1),
    ("good bad", None),
    ("great!", None),
    ("like the", None),
    ("", None),
    (None, None),
])
def test_word_list_score(spark, lexicon, text, score):
    df = spark.createDataFrame([(1, text)], "post_id long, text string")
    rows = lexicon_sentiment(df, lexicon).collect()
    assert (rows[0]["score"] if rows else None) == score
    assert lexicon_sentiment(df, lexicon, drop_neutral=False).collect()[0]["score"] == (score or 0)


def test_letter_words_drop_not_trim(spark):
    df = spark.createDataFrame([("Great! day  ok\nno abc",)], "text string")
    assert df.select(letter_words("text").alias("w")).first()["w"] == ["day", "abc"]


def test_digest_pads_cuts_and_always_ends_with_dots(spark):
    long = "x" * 100 + "\nsecond line"
    df = spark.createDataFrame([(3, long), (-12, "short\nrest"), (0, "")], "score int, text string")
    got = [r[0] for r in df.select(score_digest("score", "text")).collect()]
    assert got == ["[  3 ] " + "x" * 80 + "...", "[ -12 ] short...", "[  0 ] ..."]


def test_lengths_in_code_points_and_utf16(spark):
    df = spark.createDataFrame([("a😀",), ("",), (None,), ("ไทย",)], "text string")
    got = [(r[0], r[1]) for r in df.select(code_points("text"), utf16_units("text")).collect()]
    assert got == [(2, 3), (0, 0), (0, 0), (3, 3)]


def test_sentence_cuts(spark):
    df = spark.createDataFrame([("Hi there. How are you?  Fine!\tok", ), ("no stop here",), ("  ",), ("a.b. c",)], "text string")
    got = [r[0] for r in df.select(S.split_sentences(F.col("text"))).collect()]
    assert got == [["Hi there.", "How are you?", "Fine!", "ok"], ["no stop here"], [], ["a.b.", "c"]]


@pytest.mark.parametrize("pairs,longest,mean,weighted,label,score", [
    ([], -1, -1.0, -1.0, "NOT_UNDERSTOOD", 0.0),
    ([(0, 10)], 0, 0.0, 0.0, "NOT_UNDERSTOOD", 0.0),
    ([(0, 10), (1, 10)], 0, 0.5, 0.5, "VERY_NEGATIVE", 1.0),
    ([(3, 10), (1, 30)], 1, 2.0, 1.5, "NEGATIVE", 2.0),
    ([(3, 10), (1, 10)], 3, 2.0, 2.0, "NEUTRAL", 3.0),
    ([(4, 90), (3, 10)], 4, 3.5, 3.9, "POSITIVE", 4.0),
    ([(4, 10)], 4, 4.0, 4.0, "VERY_POSITIVE", 5.0),
])
def test_rollup_and_label_table(spark, pairs, longest, mean, weighted, label, score):
    sentences = [{"sentence": "s", "length": n, "cls": c} for c, n in pairs]
    df = spark.createDataFrame([(1, sentences)], "post_id long, sentences array<struct<sentence:string,length:int,cls:int>>")
    r = rollup_sentiment(df).first()
    assert (r["longest_class"], r["mean_class"], round(r["weighted_mean"], 9), r["sentiment"], r["sentiment_score"]) == (
        longest, mean, weighted, label, score)


def test_sentence_classes_clamp_and_positions(spark, lexicon):
    df = spark.createDataFrame([(1, "good great love. bad awful hate! meh"), (2, None)], "post_id long, text string")
    rows = sentence_table(df.withColumn("text", F.coalesce("text", F.lit(""))), lexicon).orderBy("pos").collect()
    assert [(r["pos"], r["length"], r["cls"]) for r in rows] == [(0, 16, 4), (1, 15, 0), (2, 3, 2)]


def test_sentence_classes_equal_brute_force(spark):
    from chatterlens.functions.sentiment import split_sentences
    from chatterlens.operators.sentiment import with_sentences
    from chatterlens.plans import common as C
    from chatterlens.sources.lexicon import scoring_words
    from tests.conftest import sf_dir

    base = sf_dir("sf0.001")
    lexicon = C.lexicon(spark, base)
    polarity = {r["word"]: r["polarity"] for r in scoring_words(lexicon).collect()}
    posts = C.posts(spark, base).select("post_id", "text", split_sentences("text").alias("pieces"))
    rows = with_sentences(posts, lexicon).collect()
    assert rows
    for r in rows:
        scores = [sum(polarity.get(w, 0) for w in re.findall("[a-z]+", s.lower())) for s in r["pieces"]]
        assert [tuple(s) for s in r["sentences"]] == [(s, len(s), min(4, max(0, 2 + n))) for s, n in zip(r["pieces"], scores)]


def test_row_level_text_operators(spark, lexicon):
    from chatterlens.operators.text import hashtag_entities, hashtag_tokens, remove_stop_words, tokenize, word_polarity

    df = spark.createDataFrame([("the GOOD #Tag #tag! bad like", ["Tag", "TAG"])], "text string, hashtags array<string>")
    row = word_polarity(remove_stop_words(tokenize(df), lexicon), lexicon).first()
    assert row["words"] == ["good", "bad"] and row["polarities"] == [1, -1]
    row = hashtag_entities(hashtag_tokens(df, as_string=True)).first()
    assert row["hashtag_tokens"] == "#Tag #tag!" and row["tags"] == ["tag", "tag"]
    assert remove_stop_words(tokenize(spark.createDataFrame([("the like",)], "text string")), lexicon).count() == 0


def test_kmeans_assign_and_regression_predict(spark):
    import numpy as np

    from chatterlens.operators.online import kmeans_assign, regression_predict

    df = spark.createDataFrame([([0.0, 1.0],), ([9.0, 9.0],)], "features array<double>")
    assert [r["cluster"] for r in kmeans_assign(df, np.array([[0.0, 0.0], [10.0, 10.0]])).collect()] == [0, 1]
    assert [r["prediction"] for r in regression_predict(df, [2.0, 1.0], 0.5).collect()] == [1.5, 27.5]


def test_zero_can_count_as_very_negative(spark):
    from chatterlens.functions.sentiment import sentiment_label

    df = spark.createDataFrame([(0.0,), (-1.0,), (0.5,)], "w double")
    got = [r[0] for r in df.select(sentiment_label(F.col("w"), zero_is_very_negative=True)).collect()]
    assert got == ["VERY_NEGATIVE", "NOT_UNDERSTOOD", "VERY_NEGATIVE"]


def test_word_arrays_keep_order_and_repeats(spark, lexicon):
    from chatterlens.operators.text import remove_stop_words, tokenize, word_polarity

    df = spark.createDataFrame([(1, "the GOOD good bad like x"), (2, "the and"), (3, "hate"), (4, "hate"), (5, None)], "post_id long, text string")
    rows = lambda d: sorted((r["post_id"], r["words"], r["polarities"]) for r in d.collect())
    hate = (["hate"], [-1])
    assert rows(word_polarity(remove_stop_words(tokenize(df), lexicon), lexicon)) == [
        (1, ["good", "good", "bad", "x"], [1, 1, -1, 0]), (3, *hate), (4, *hate)]
    every = rows(word_polarity(remove_stop_words(tokenize(df), lexicon, drop_empty=False), lexicon))
    assert [r for r in every if r[0] in (2, 5)] == [(2, [], []), (5, [], [])]
