"""Language of texts from several kinds of evidence, combined by Bayes' rule.

The text speaks through its byte trigrams, the page or row through the language it declares,
and the address through a prior: how the languages of its host are spread, smoothed toward
those of the host's suffix, and these toward those of all texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateseries.llm.words import LOWER, bound_batches, text_slices
from rateseries.session import new_run_dir

LANGUAGES = ("de", "en", "es", "fr")
BINS = 1 << 14

#: Rows that a model is fitted on at most, about.
SAMPLE_ROWS = 5_000

#: Trigrams overlap and repeat each other: a text weighs as this many independent ones at most.
TEXT_WEIGHT = 50.0

#: How often a declared language is right, and how likely a text is in no known language.
DECLARED_RIGHT, UNKNOWN = 0.9, 0.001

#: Texts of a group that count as much as the prior of the group above it.
SMOOTHING = 5.0


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Bin of the three bytes that start at each byte but the last two."""
    data = LOWER[data].astype(np.uint32)
    joined = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    return (joined * np.uint32(2654435761)) >> np.uint32(18)


def fit(labelled: DataFrame, languages: Sequence[str] = LANGUAGES, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Log-likelihood of each trigram bin by language, from ``text`` and ``lang``.

    Fits on about ``sample_rows`` rows at most, chosen by their text's hash.
    """
    bound_batches(labelled.sparkSession)
    labelled = labelled.filter(F.col("lang").isin(*languages) & F.col("text").isNotNull())
    every = max(1, math.ceil(labelled.count() / sample_rows))
    sample = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(every)) == 0).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BINS), np.int64)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                data = np.frombuffer(text.encode(), np.uint8)
                if len(data) > 2:
                    counts[languages.index(lang)] += np.bincount(_trigrams(data), minlength=BINS)
        at = np.nonzero(counts)
        columns = [pa.array(x) for x in (*at, counts[at])]
        yield pa.RecordBatch.from_arrays(columns, names=["language", "bin", "n"])

    rows = sample.mapInArrow(count, "language long, bin long, n long").groupBy("language", "bin").agg(F.sum("n"))
    counts = np.full((len(languages), BINS), 0.1)
    for language, trigram, n in rows.collect():  # one row for each language and bin at most
        counts[language, trigram] += n
    return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def text_evidence(model: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Log-likelihoods of each text: one for each language, then that of random bytes. NaN if
    the text has fewer than three bytes."""
    parts = [np.zeros((0, len(model) + 1))]
    for _, _, data, offsets in text_slices(texts):
        bins = _trigrams(data)
        first, last = np.minimum(offsets[:-1], len(bins)), np.clip(offsets[1:] - 2, 0, len(bins))
        n = np.maximum(last - first, 0)
        scores = np.full((len(n), len(model) + 1), -math.log(BINS))
        for i, likelihood in enumerate(model):
            sums = np.concatenate([[0.0], np.cumsum(likelihood[bins], dtype=np.float64)])
            scores[:, i] = (sums[np.maximum(last, first)] - sums[first]) / np.maximum(n, 1)
        scores *= np.minimum(n, TEXT_WEIGHT)[:, None]
        scores[n == 0] = np.nan
        parts.append(scores)
    return np.concatenate(parts)


def declared_evidence(languages: Sequence[str], declared: pa.Array) -> np.ndarray:
    """The same of declared languages, such as ``de`` or ``de-AT``; unknown ones say nothing."""
    said = np.array([re.split("[-_]", (name or "").strip().lower())[0] for name in declared.to_pylist()], object)
    same = said[:, None] == np.array(languages, object)
    wrong = math.log((1 - DECLARED_RIGHT) / (len(languages) - 1))
    evidence = np.where(same, math.log(DECLARED_RIGHT), wrong) * same.any(axis=1, keepdims=True)
    return np.column_stack([evidence, np.zeros(len(said))])


def posterior(evidence: np.ndarray) -> np.ndarray:
    chances = np.exp(evidence - evidence.max(axis=1, keepdims=True, initial=-np.inf))
    return chances / chances.sum(axis=1, keepdims=True)


def smoothed(texts_of: np.ndarray, above: np.ndarray) -> np.ndarray:
    """How the languages of groups are spread, by the texts counted in each and the spread ``above`` them."""
    return (texts_of + SMOOTHING * above) / (texts_of.sum(axis=1, keepdims=True) + SMOOTHING)


def identify(
    texts: DataFrame,
    model: np.ndarray,
    declared: Column,
    host: Column,
    suffix: Column,
    languages: Sequence[str] = LANGUAGES,
) -> DataFrame:
    """``texts`` with ``language`` and ``confidence`` (its probability) added, in place of
    columns of those names.

    ``declared``, ``host`` and ``suffix`` are strings over the columns of ``texts``; null says
    nothing. ``language`` is null, and the text so rejected, if it has no text to judge or
    looks most like none of the ``languages``. Equal probabilities go to the earlier one. A text
    doesn't count toward the priors of its own host and suffix; rows that repeat count each.
    """
    spark, n = texts.sparkSession, len(languages)
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    def alone(evidence: np.ndarray) -> np.ndarray:
        return posterior(evidence + np.log([1 / n] * n + [UNKNOWN]))[:, :n]

    def shares(text: pa.Array, said: pa.Array) -> pa.Array:
        evidence = text_evidence(shared.value, text) + declared_evidence(languages, said)
        return pa.array([None if math.isnan(row[0]) else row for row in alone(evidence).tolist()], pa.list_(pa.float64()))

    def decide(text: pa.Array, said: pa.Array, of_host: pa.Array, of_suffix: pa.Array) -> pa.Array:
        evidence = text_evidence(shared.value, text) + declared_evidence(languages, said)
        known = ~np.isnan(evidence[:, 0])
        own = np.where(known[:, None], alone(evidence), 0)
        priors = np.array(overall)
        for texts_of in (of_suffix, of_host):
            others = np.array([x or [0.0] * n for x in texts_of.to_pylist()]).reshape(-1, n) - own  # none if not said
            priors = smoothed(np.maximum(others, 0), priors)
        chances = posterior(evidence + np.log(np.column_stack([priors, np.full(len(priors), UNKNOWN)])))
        best = np.where(known, np.nan_to_num(chances).argmax(axis=1), n)
        rows = [{"language": languages[i], "confidence": row[i]} if i < n else None for i, row in zip(best, chances.tolist())]
        return pa.array(rows, pa.struct([("language", pa.string()), ("confidence", pa.float64())]))

    rows = texts.drop("language", "confidence").withColumns(
        {
            "__said": declared.cast("string"),
            "__host": F.coalesce(F.lower(host), F.lit("")),
            "__suffix": F.coalesce(F.lower(suffix), F.lit("")),
        }
    )

    # how many texts of each host are in each language, as far as text and declaration tell
    names = [f"__n{i}" for i in range(n)]
    folder = new_run_dir(spark, "language_hosts")
    # called nondeterministic, so that the filter does not have Spark judge each text twice
    judged = F.arrow_udf(shares, "array<double>").asNondeterministic()
    (
        rows.select("__host", "__suffix", judged("text", "__said").alias("p"))
        .filter("p is not null")
        .groupBy("__host", "__suffix")
        .agg(*[F.sum(F.col("p")[i]).alias(name) for i, name in enumerate(names)])
        .write.parquet(folder)
    )
    hosts = spark.read.parquet(folder)
    total = hosts.agg(*[F.coalesce(F.sum(name), F.lit(0.0)) for name in names]).first()
    overall = [(x + 1) / (sum(total) + n) for x in total]

    counts = F.array(*names)
    suffixes = hosts.groupBy("__suffix").agg(*[F.sum(name).alias(name) for name in names])
    said = lambda name: F.when(F.col(name) != "", counts)
    groups = hosts.select("__host", "__suffix", said("__host").alias("__of_host")).join(
        suffixes.select("__suffix", said("__suffix").alias("__of_suffix")), "__suffix"
    )
    found = F.arrow_udf(decide, "struct<language: string, confidence: double>")("text", "__said", "__of_host", "__of_suffix")
    return (
        rows.join(groups, ["__host", "__suffix"], "left")
        .withColumn("__found", found)
        .select(*[c for c in texts.columns if c not in ("language", "confidence")], "__found.*")
    )
