"""Removing passages that an earlier document already has.

A passage is a window of ``length`` words. Shorter windows are tried first: of each window
the least (by hash) of its parts of one length stands for it, and only where that part
occurs in several documents does the window go on to parts of twice the length, until the
parts are the windows themselves or none is left. So the first shuffle carries a few parts
per hundred words, the later ones little but true repeats.

A passage that very many documents have would bring all of them to one task. A sample shows
which passages these are and an early document that has each; all documents after that one
are known to repeat it, so only those up to it have to meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateseries.llm.words import NOT_SPACE, Words, bound_batches, find_words, mix, text_slices, window_hashes, window_starts
from rateseries.session import new_run_dir, store

WINDOW_WORDS = 13

#: Documents read beforehand, about, and the parts told to all tasks at most, at 16 bytes each. Any
#: choice gives the same result.
SAMPLE_ROWS, MOST_COMMON = 2_000, 1 << 17


def part_lengths(length: int) -> list[int]:
    """The lengths tried: each twice the one before, the last cut to ``length``."""
    first = length
    while first > 13:
        first = (first + 1) // 2
    if first == length:
        first = (length + 1) // 2
    out = [first]
    while out[-1] < length:
        out.append(min(2 * out[-1], length))
    return out


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:])


def _parts(words: Words, length: int, part: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each window of ``length`` words: its first word, its text and the hash of its
    least part of ``part`` words."""
    starts, texts = window_starts(words.bounds, length)
    least = sliding_min(window_hashes(words.hashes, part), length - part + 1)
    return starts, texts, least[starts].view(np.int64)


def _known(texts: np.ndarray, parts: np.ndarray, hits: pa.Array) -> np.ndarray:
    """Which parts are among the ``hits`` of their text."""
    sizes = pc.fill_null(pc.list_value_length(hits), 0).to_numpy(zero_copy_only=False)
    out = np.zeros(len(parts), bool)
    some = sizes[texts] > 0
    wanted = np.asarray(pc.list_flatten(hits), np.int64)
    key = lambda text, part: mix(part.view(np.uint64) ^ mix(text.astype(np.uint64)))
    out[some] = np.isin(key(texts[some], parts[some]), key(np.repeat(np.arange(len(sizes)), sizes), wanted))
    return out


def _rows(
    documents: DataFrame, length: int, part: int, before: int, common: tuple[np.ndarray, np.ndarray] | None = None
) -> DataFrame:
    """One row per document and part of ``part`` words that stands for one of its windows still in
    question: ``doc_id``, ``part``, and ``alone``, which is the ``doc_id`` again if the ``common``
    parts tell that the document repeats this one, and else null."""
    shared = documents.sparkSession.sparkContext.broadcast(common) if common else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # leave out rows without id, and those without text or hits so far
            batch = batch.filter(pc.and_(pc.is_valid(batch.column(0)), pc.is_valid(batch.column(-1))))
            ids = np.asarray(batch.column(0), np.int64)
            for first, last, data, offsets in text_slices(batch.column(1)):
                words = find_words(data, offsets, NOT_SPACE)
                _, texts, parts = _parts(words, length, part)
                if before:
                    keep = _known(texts, _parts(words, length, before)[2], batch.column(2)[first:last])
                    texts, parts = texts[keep], parts[keep]
                fresh = np.ones(len(parts), bool)  # neighbours mostly share their least part
                fresh[1:] = (parts[1:] != parts[:-1]) | (texts[1:] != texts[:-1])
                texts, parts = texts[fresh], parts[fresh]
                order = np.lexsort((parts, texts))
                texts, parts = texts[order], parts[order]
                fresh = np.ones(len(parts), bool)
                fresh[1:] = (parts[1:] != parts[:-1]) | (texts[1:] != texts[:-1])
                parts, of = parts[fresh], ids[first:last][texts[fresh]]
                meets = np.ones(len(parts), bool)
                if shared and len(shared.value[0]):
                    values, least = shared.value
                    at = np.minimum(np.searchsorted(values, parts), len(values) - 1)
                    # several documents have a common part; the windows themselves also need the first of them
                    meets = (values[at] != parts) | ((of <= least[at]) if part == length else False)
                columns = [pa.array(of), pa.array(parts), pa.array(of, mask=meets)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "alone"])

    return documents.mapInArrow(run, "doc_id long, part long, alone long")


def _common_parts(sample: DataFrame, length: int, part: int) -> tuple[np.ndarray, np.ndarray]:
    """The parts that most documents of a sample have, sorted, and the smallest ``doc_id`` of each there."""
    found = _rows(sample, length, part, 0).groupBy("part")
    found = found.agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
    common = found.filter("least < last").orderBy(F.desc("n"), "part").limit(MOST_COMMON).toPandas().sort_values("part")
    return common["part"].to_numpy(np.int64), common["least"].to_numpy(np.int64)


def _repeats(rows: DataFrame, whole: bool) -> DataFrame:
    """Those of ``rows`` whose part another document has; of ``whole`` windows, one with a smaller id."""
    same = Window.partitionBy("part", "alone")
    met = rows.withColumn("first", F.min("doc_id").over(same))
    if whole:
        return met.filter("alone is not null or first < doc_id")
    return met.withColumn("last", F.max("doc_id").over(same)).filter("alone is not null or first < last")


KEPT = "struct<text: string, n_words: long, n_removed: long>"


def _without(texts: pa.Array, hits: pa.Array, lengths: pa.Array) -> pa.Array:
    length = lengths[0].as_py() if len(lengths) else 1
    kept, n_words, n_removed = [], [], []
    for first, last, data, offsets in text_slices(texts):
        words = find_words(data, offsets, NOT_SPACE)
        starts, of, windows = _parts(words, length, length)
        starts = starts[_known(of, windows, hits[first:last])]
        edges = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + length, -1)
        gone = np.cumsum(edges[:-1]) > 0
        before = np.concatenate([[0], np.cumsum(gone)])
        n_words.append(np.diff(words.bounds))
        n_removed.append(np.diff(before[words.bounds]))
        for i, (low, high) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            text = data[offsets[i] : offsets[i + 1]]
            if n_removed[-1][i]:
                # each removed word goes with the white space behind it
                size = np.diff(np.append(words.starts[low:high], offsets[i + 1]))
                lead = np.ones(words.starts[low] - offsets[i], bool)
                text = text[np.concatenate([lead, np.repeat(~gone[low:high], size)])]
            kept.append(text.tobytes())
    text = pa.array(kept, pa.binary()).cast(pa.string())
    counts = [pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (n_words, n_removed)]
    return pa.StructArray.from_arrays([text, *counts], names=["text", "n_words", "n_removed"])


def remove_repeats(documents: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` (``doc_id``, ``text`` and any other columns) without the words of each
    window of ``length`` words that also occurs in a document with a smaller ``doc_id``.

    Words are separated by ASCII white space. All windows are judged on the texts as given.
    Adds ``n_words`` and ``n_removed``, replacing columns of those names. A null text stays
    null and has no words; so does a text of fewer than ``length`` words stay whole. Rows
    that repeat a ``doc_id`` count as the same document; rows without one stay as they are.
    Intermediate tables go to the checkpoint folder.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    folder = new_run_dir(spark, "remove_repeats")
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    sample = texts.sample(min(1.0, SAMPLE_ROWS / max(1, texts.count())), seed=1)
    hits, before = None, 0
    for part in part_lengths(length):
        asked = texts if hits is None else texts.join(hits, "doc_id")
        rows = _repeats(_rows(asked, length, part, before, _common_parts(sample, length, part)), part == length)
        # stored, so that the shuffle files of one length are gone before the next
        hits = store(rows.groupBy("doc_id").agg(F.collect_list("part").alias("__hits")), f"{folder}/{part}")
        before = part
    joined = documents.withColumn("doc_id", F.col("doc_id").cast("long")).join(hits, "doc_id", "left")
    # called nondeterministic, so that a filter on the counts does not have Spark run it twice
    without = F.arrow_udf(_without, KEPT).asNondeterministic()
    result = joined.withColumn("__kept", without("text", "__hits", F.lit(length)))
    return result.withColumns(
        {
            "text": F.when(F.col("text").isNotNull(), F.col("__kept.text")),
            "n_words": F.col("__kept.n_words"),
            "n_removed": F.col("__kept.n_removed"),
        }
    ).drop("__kept", "__hits")
