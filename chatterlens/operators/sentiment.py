"""Word-list and sentence-based sentiment of texts.

Both scorers look the words of a text up in the lexicon by a join. Spark broadcasts the
lexicon or shuffles the words as its size demands; only polar words are grouped by text. On
a stream they run on each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.functions import sentiment as S
from chatterlens.functions.text import code_points, letter_runs, letter_words, lower_tags, score_digest
from chatterlens.operators.posts import filter_language, track_keywords
from chatterlens.sources.lexicon import scoring_words


def lexicon_sentiment(df: DataFrame, lexicon: DataFrame, text: str = "text", drop_neutral: bool = True,
                      key: str = "post_id") -> DataFrame:
    """Add ``score``: tokens (single-space pieces, lower-cased, wholly a-z) minus stop
    words, polarities summed with repeats. With ``drop_neutral`` rows scoring 0 go.
    ``key`` identifies rows."""
    words = df.select(key, F.explode(letter_words(text)).alias("word"))
    sums = words.join(scoring_words(lexicon), "word").groupBy(key).agg(F.sum("polarity").cast("int").alias("score"))
    if drop_neutral:
        return df.join(sums.where("score <> 0"), key)
    return df.join(sums, key, "left").withColumn("score", F.coalesce("score", F.lit(0)))


def mood_batches(scored: DataFrame, every: str = "5 seconds", time: str = "received_at") -> DataFrame:
    """Scored posts (``post_id, score, digest``) per arrival batch: how many are positive and
    negative, and the digest lines of all that are not neutral, by post id."""
    lines = F.array_sort(F.collect_list(F.struct("post_id", "digest")))
    return scored.where("score <> 0").groupBy(F.window(time, every)["start"].alias("batch_start")).agg(
        F.count_if(F.col("score") > 0).alias("positive_posts"), F.count_if(F.col("score") < 0).alias("negative_posts"),
        lines["digest"].alias("digests"))


def with_word_list_class(df: DataFrame, lexicon: DataFrame, key: str, text: str = "sentence", name: str = "word_list_class") -> DataFrame:
    """Add the class 0..4 that the word lists, of any size, give a text taken as one sentence.
    ``key`` identifies rows."""
    words = df.select(key, F.explode(letter_runs(text)).alias("word")).join(scoring_words(lexicon), "word")
    scores = words.groupBy(key).agg(F.sum("polarity").alias("_score"))
    cls = F.greatest(F.lit(0), F.least(F.lit(4), F.lit(2) + F.coalesce("_score", F.lit(0)))).cast("int")
    return df.join(scores, key, "left").withColumn(name, cls).drop("_score")


def with_digest(scored: DataFrame, width: int = 80) -> DataFrame:
    """Add the ``digest`` report line of a scored text."""
    return scored.withColumn("digest", score_digest("score", "text", width))


def with_sentences(df: DataFrame, lexicon: DataFrame, text: str = "text", name: str = "sentences",
                   key: str = "post_id") -> DataFrame:
    """Add ``array<struct<sentence, length, cls>>``: non-blank sentences in text order,
    their code-point lengths and classes 0..4 from the word lists. ``key`` identifies rows.

    The class is a word-list stand-in for a pretrained sentence model; see
    :func:`classify_sentences_with_model` to plug a user's model in.
    """
    sentences = df.select(key, F.posexplode(S.split_sentences(text)).alias("pos", "_sentence"))
    words = sentences.select(key, "pos", F.explode(letter_runs("_sentence")).alias("word"))
    hits = words.join(scoring_words(lexicon), "word").groupBy(key).agg(F.collect_list(F.struct("pos", "polarity")).alias("_hits"))
    return df.join(hits, key, "left").withColumn(name, S.scored_sentences(text, "_hits")).drop("_hits")


def classify_sentences(df: DataFrame, lexicon: DataFrame | None = None, model=None, text: str = "text",
                       key: str = "post_id") -> DataFrame:
    """Sentence table with classes 0..4: from a user's pretrained Spark ML ``model``
    when given, else from the word-list stand-in."""
    if model is not None:
        sentences = df.select(key, F.posexplode(S.split_sentences(F.col(text))).alias("pos", "sentence"))
        sentences = sentences.withColumn("length", F.length("sentence").cast("int"))
        return apply_sentence_model(sentences, model)
    return sentence_table(df, lexicon, key, text)


def sentence_table(df: DataFrame, lexicon: DataFrame, key: str = "post_id", text: str = "text") -> DataFrame:
    """One row per sentence: ``key, pos, sentence, length, cls``; texts without
    sentences give no rows."""
    with_s = with_sentences(df, lexicon, text, key=key)
    return with_s.select(key, F.posexplode("sentences").alias("pos", "s")).select(
        key, F.col("pos").cast("int").alias("pos"), "s.sentence", "s.length", "s.cls"
    )


def rollup_sentiment(df: DataFrame, sentences: str = "sentences", zero_is_very_negative: bool = False) -> DataFrame:
    """Add longest_class, mean_class, weighted_mean, sentiment and sentiment_score
    from a sentence array column."""
    s = F.col(sentences)
    return label_sentiment(
        df.withColumn("longest_class", S.longest_class(s))
        .withColumn("mean_class", S.mean_class(s))
        .withColumn("weighted_mean", S.weighted_mean(s)),
        zero_is_very_negative=zero_is_very_negative,
    )


def label_sentiment(df: DataFrame, weighted: str = "weighted_mean", zero_is_very_negative: bool = False) -> DataFrame:
    """Map a weighted class mean to its label and numeric score."""
    w = F.col(weighted)
    return df.withColumn("sentiment", S.sentiment_label(w, zero_is_very_negative)).withColumn(
        "sentiment_score", S.sentiment_score(w, zero_is_very_negative))


def sentiment_records(posts: DataFrame, terms: DataFrame | list[str], lexicon: DataFrame, lang: str = "en",
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """Tracked posts of one language -> ``post_id, created_at, text, length_tweet, tags,
    sentiment, sentiment_score`` (plus ``carry`` columns such as ``matched`` or
    ``user``). The filter runs before any scoring."""
    return score_records(track_keywords(filter_language(posts, lang), terms), lexicon, carry)


def score_records(tracked: DataFrame, lexicon: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Sentence-based sentiment records of already selected posts."""
    scored = rollup_sentiment(with_sentences(tracked.withColumn("text", F.coalesce("text", F.lit(""))), lexicon))
    return scored.select(
        *carry,
        "post_id",
        "created_at",
        "text",
        code_points("text").alias("length_tweet"),
        lower_tags("hashtags").alias("tags"),
        "sentiment",
        "sentiment_score",
    )


def profile_sentiment(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add the author's location and description with the description's length and
    sentence-based label and score (no sentences: NOT_UNDERSTOOD, 0.0)."""
    described = posts.select(
        "post_id",
        F.col("user.location").alias("location"),
        F.col("user.description").alias("description"),
    )
    scored = rollup_sentiment(with_sentences(described, lexicon, text="description"))
    return scored.select(
        "post_id",
        "location",
        "description",
        code_points("description").alias("description_length"),
        F.col("sentiment").alias("description_sentiment"),
        F.col("sentiment_score").alias("description_score"),
    )


def classify_sentences_with_model(sentences: DataFrame, predict, text: str = "sentence") -> DataFrame:
    """Replace ``cls`` of a sentence table by a user's pretrained model.

    ``predict`` is a ``pandas.Series[str] -> pandas.Series[int]`` function (for
    example wrapping a loaded classifier). It runs as an Arrow-batched pandas UDF,
    so the model loads once per Python worker and never runs row at a time.
    Predictions are clamped to 0..4.
    """
    import pandas as pd

    @F.pandas_udf("int")
    def _classify(batch: pd.Series) -> pd.Series:
        return pd.Series(predict(batch)).astype("int64").clip(0, 4).astype("int32")

    return sentences.withColumn("cls", _classify(F.col(text)))


def fit_sentence_model(sentences: DataFrame, text: str = "sentence", label: str = "label", features: int = 1 << 16):
    """Fit a sentence classifier on readers' labels with Spark ML.

    Words, single and in pairs ("not happy"), are hashed to ``features`` columns that a
    multinomial logistic regression weighs; its L1 penalty drops those that tell nothing.
    Each optimiser step is one distributed pass. Only rows labelled 0..4 take part. The
    fitted ``PipelineModel`` can be saved and reloaded for :func:`apply_sentence_model`.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer

    stages = [
        RegexTokenizer(inputCol=text, outputCol="_words", pattern=r"[\p{L}\p{M}']+", gaps=False, toLowercase=True),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _tokens FROM __THIS__"),
        HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=features, binary=True),
        LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                           family="multinomial", maxIter=60, regParam=0.003, elasticNetParam=1.0),
    ]
    labelled = sentences.where(F.col(label).between(0, 4)).withColumn("_label", F.col(label).cast("double"))
    return Pipeline(stages=stages).fit(labelled)


def apply_sentence_model(sentences: DataFrame, model, text: str = "sentence", name: str = "cls") -> DataFrame:
    """Add (or replace) ``name``: the class 0..4 that a Spark ML ``PipelineModel`` predicts from
    column ``text``, which must be the one it was fitted on. Prediction runs in the JVM."""
    cls = F.greatest(F.lit(0), F.least(F.lit(4), F.col("_prediction").cast("int")))
    kept = [c for c in sentences.columns if c != name]
    return model.transform(sentences.withColumn(text, F.coalesce(text, F.lit("")))).select(*kept, cls.alias(name))


def classifier_report(scored: DataFrame, classifiers: list[str], label: str = "label") -> DataFrame:
    """How often each of the class columns ``classifiers`` meets the readers' ``label``: one row
    per label with its recall, and one with a null label for the accuracy over all rows."""
    right = [F.avg((F.col(c) == F.col(label)).cast("double")).alias(c) for c in classifiers]
    return scored.rollup(label).agg(F.count(F.lit(1)).alias("sentences"), *right).orderBy(F.col(label).asc_nulls_last())
