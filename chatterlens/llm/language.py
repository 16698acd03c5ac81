"""Languages of pages and documents from several kinds of evidence."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.llm.batches import utf8
from chatterlens.llm.storage import materialize
from chatterlens.sources.tables import read_table

BUCKETS = 1 << 16


def _grams(text: bytes) -> np.ndarray:
    """Hash buckets of the text's three-byte runs that hold a letter, ASCII case ignored."""
    raw = np.frombuffer(b" " + b" ".join(text.lower().split()) + b" ", np.uint8)
    letter = (raw >= 97) & (raw <= 122) | (raw >= 128)
    raw = np.where(letter, raw, 32).astype(np.uint16)
    grams = raw[:-2] * np.uint16(0x9E5B) + raw[1:-1] * np.uint16(0x85CB) + raw[2:] * np.uint16(0x2C1B)
    return grams[letter[1:-1]]


@dataclass
class LanguageModel:
    """Log-probabilities of n-gram buckets, one column per language."""

    languages: list[str]
    logs: np.ndarray

    def log_likelihoods(self, text: bytes) -> np.ndarray:
        grams = _grams(text)
        return sum((self.logs[part].sum(axis=0) for part in np.array_split(grams, len(grams) // 65536 + 1)), np.zeros(len(self.languages)))


def fit_languages(labelled: DataFrame, rows_per_language: int = 2_000) -> LanguageModel:
    """Count the n-grams of ``text`` per ``lang``, for every language that any row has.

    Each language is counted in a random sample of about ``rows_per_language`` of its rows (all,
    if there are no more), so that a rare one is known however large the table is. Rows without
    a language or text are left out. If none is left, the model knows no language.
    """
    rows = labelled.where("lang is not null and text is not null").select("text", "lang")
    sizes = dict(map(tuple, rows.groupBy("lang").count().collect()))
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)))
    sample = rows.sampleBy("lang", {lang: min(1.0, rows_per_language / n) for lang, n in sizes.items()}, seed=20240506)
    rows = materialize(sample.repartition(24), "language-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {lang: np.zeros(BUCKETS, np.int64) for lang in languages}
        for batch in batches:
            for text, lang in zip(utf8(batch), batch.column("lang").to_pylist()):
                held[lang] += np.bincount(_grams(text), minlength=BUCKETS)
        for lang, counts in held.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(counts[at])], ["lang", "bucket", "n"])

    sums = rows.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((BUCKETS, len(languages)), 0.5)
    counts[sums["bucket"], np.searchsorted(languages, sums["lang"])] += sums["n"]
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)))


def _normalized(logs: Column) -> Column:
    """Probabilities from log-weights, largest first subtracted so that none overflows."""
    powers = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(F.array(powers), lambda p: F.transform(p, lambda x: x / F.aggregate(p, F.lit(0.0), lambda a, b: a + b)))[0]


def with_language(df: DataFrame, model: LanguageModel, text: str = "text", declared: str | None = None, suffix: str | None = None,
                  levels: tuple[str, ...] = (), weight: float = 0.1, trust: float = 0.9, strength: float = 20.0,
                  least: float = 0.5) -> DataFrame:
    """Add ``language`` (null if undecided) and ``language_probability``.

    Bayes' rule joins, as independent evidence on each row's language,

    * the text's likelihood under ``model``, each n-gram counting for ``weight`` as
      neighbours overlap;
    * the language named in column ``declared`` and in ``suffix`` (of the address), either
      right with probability ``trust``; unknown names and nulls say nothing;
    * a prior for its host: ``levels`` names columns from the widest group to the host.
      Language shares are summed per group over all rows, and each level is smoothed with
      ``strength`` rows of the level above it; null is a group like any other.

    A row without a letter, or whose best language stays below ``least``, is undecided; all
    rows are if ``model`` knows no language.
    """
    if not model.languages:
        return df.drop("language", "language_probability").withColumns({
            "language": F.lit(None).cast("string"), "language_probability": F.lit(None).cast("double")})
    spark, names = df.sparkSession, model.languages
    shared = spark.sparkContext.broadcast(model)
    schema = df.drop("language", "language_probability").schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = [shared.value.log_likelihoods(t).tolist() for t in utf8(batch, text)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(logs, pa.list_(pa.float64()))], [*batch.schema.names, "_logs"])

    def evidence(rows: DataFrame) -> DataFrame:
        """Rows with ``_logs``: the log-weight of each language without the host's prior."""
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        scored = rows.mapInArrow(score, f"{fields}, _logs array<double>")
        told = F.lit(0.0)
        terms = []
        for k, name in enumerate(names):
            term = F.col("_logs")[k] * weight
            for column in (declared, suffix):
                if column:
                    named = F.lower(F.col(column))
                    odds = F.when(named == name, F.log(F.lit(trust))).when(named.isin(names), F.log(F.lit((1 - trust) / max(1, len(names) - 1))))
                    term = term + F.coalesce(odds, told)
            terms.append(term)
        return scored.withColumn("_none", F.forall("_logs", lambda x: x == 0)).withColumn("_logs", F.array(*terms))

    narrow = [c for c in dict.fromkeys([*levels, declared, suffix, text]) if c]
    shares = evidence(df.select(*narrow)).where("not _none").withColumn("_p", _normalized(F.col("_logs")))
    sums = [F.sum(F.col("_p")[k]).alias(f"_s{k}") for k in range(len(names))]
    groups = materialize(shares.groupBy(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(levels)]).agg(*sums), "language-hosts")
    total = groups.agg(*[F.sum(f"_s{k}") for k in range(len(names))]).first()
    counts = [float(x or 0) + 1 for x in total]
    priors = groups.withColumn("_prior", F.array(*[F.lit(c / sum(counts)) for c in counts]))
    for depth in range(len(levels)):
        keys = [f"_g{i}" for i in range(depth + 1)]
        level = groups.groupBy(*keys).agg(*[F.sum(f"_s{k}").alias(f"_t{k}") for k in range(len(names))])
        level = level.select(*[F.col(k).alias(f"_k{k}") for k in keys], F.array(*[f"_t{k}" for k in range(len(names))]).alias("_own"))
        same = [priors[k].eqNullSafe(level[f"_k{k}"]) for k in keys]
        rows = F.aggregate("_own", F.lit(0.0), lambda a, b: a + b)
        priors = priors.join(level, same).withColumn("_prior", F.zip_with(
            "_own", "_prior", lambda own, above: (own + strength * above) / (rows + strength))).drop("_own", *[f"_k{k}" for k in keys])
    priors = materialize(priors.select(*[f"_g{i}" for i in range(len(levels))], "_prior"), "language-priors")

    found = evidence(df.select(*schema.names))
    if levels:
        found = found.join(priors, [found[c].eqNullSafe(priors[f"_g{i}"]) for i, c in enumerate(levels)], "left")
    else:
        found = found.withColumn("_prior", F.lit(None).cast("array<double>"))
    prior = F.coalesce("_prior", F.array(*[F.lit(c / sum(counts)) for c in counts]))
    found = found.withColumn("_p", _normalized(F.zip_with("_logs", prior, lambda log, p: log + F.log(p))))
    best = F.array_max("_p")
    sure = ~F.col("_none") & (best >= least)
    named = F.element_at(F.array(*map(F.lit, names)), F.array_position("_p", best).cast("int"))
    return found.select(*schema.names, F.when(sure, named).alias("language"), F.when(~F.col("_none"), best).alias("language_probability"))


def in_known_language(documents: DataFrame) -> DataFrame:
    """``documents`` without those whose language can't be told, such as texts without letters.

    Their ``lang`` is taken as declared and their ``source`` as the host; the text model is
    fitted on a sample of them. If no document declares a language, all are kept.
    """
    model = fit_languages(documents)
    if not model.languages:
        return documents
    found = with_language(documents, model, declared="lang", levels=("source",))
    return found.where("language is not null").select(*documents.columns)


def page_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every web page: from its visible text, the language its markup declares,
    the language code in its address, and what its host, domain and top-level domain carry."""
    text = F.regexp_replace(F.col("html"), r"(?s)<script.*?</script>|<style.*?</style>|<!--.*?-->|<[^>]*>", " ")
    host = F.lower(F.regexp_extract("url", r"://([^/?#:]*)", 1))
    pages = read_table(spark, base, "pages").select(
        "page_id", text.alias("text"), F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-z]+)", 1).alias("declared"),
        F.regexp_extract("url", r"://[^/?#]*/([a-z]{2})(?:[/?#]|$)", 1).alias("suffix"), host.alias("host"),
        F.substring_index(host, ".", -2).alias("domain"), F.substring_index(host, ".", -1).alias("top"))
    model = fit_languages(read_table(spark, base, "documents").select("text", "lang"))
    found = with_language(pages, model, declared="declared", suffix="suffix", levels=("top", "domain", "host"))
    return found.select("page_id", "language", "language_probability", "declared", "suffix", "host")
