"""How the sources of each language differ in the words they use.

A group is a source's texts in one language. Its word counts lie in sorted arrays of (term id,
count), cut into ranges of terms. Every two groups of a language are compared range by range: the
terms of the shorter array are searched in the longer one, and each term is priced as common,
one-sided or absent from both. A price is the term's smoothed share of the group's words, in
billionths, and the sum of the price differences is the divergence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from rateseries.llm.words import BATCH_BYTES, LETTERS, bound_batches, count_terms, text_slices
from rateseries.session import new_run_dir

#: Documents of a language that must have a term, and what is added to each term's count.
LEAST_DOCUMENTS, ADDED = 30, 5

#: Terms in a range, on average.
RANGE_TERMS = 1 << 16

#: Terms reported for each group.
TERMS = 50


def _counts(documents: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, how often (``n``) and in how many documents (``docs``); also
    a row without term for each group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(2), BATCH_BYTES):
                found = count_terms(data, offsets, LETTERS)
                langs, sources = (batch.column(i)[first:last].dictionary_encode() for i in (0, 1))
                groups = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
                rows = pa.table({"group": groups[found.text], "term": found.term, "n": found.count})
                rows = rows.group_by(["group", "term"]).aggregate([("n", "sum"), ("n", "count")])
                groups = np.unique(groups)
                of = np.concatenate([rows["group"].to_numpy(), groups])
                none = pa.nulls(len(groups), pa.int64())
                columns = [
                    langs.dictionary.take(pa.array(of // len(sources.dictionary))),
                    sources.dictionary.take(pa.array(of % len(sources.dictionary))),
                    found.terms.take(pa.concat_arrays([rows["term"].combine_chunks(), none])),
                    *[pa.concat_arrays([rows[name].combine_chunks(), none]) for name in ("n_sum", "n_count")],
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])

    named = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source")]
    rows = documents.select(*named, "text").mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return rows.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _price(count: Column, words: Column, terms: Column) -> Column:
    """``1 + floor(10^9 * (count + ADDED) / (words + ADDED * terms))``, exactly."""
    whole = (count + ADDED).cast("decimal(19,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return 1 + F.call_function("div", whole, (words + ADDED * terms).cast("decimal(19,0)"))


def _prices(counts: np.ndarray | int, words: int, terms: int) -> np.ndarray:
    """The same for arrays, by long division in base 1000."""
    total = words + ADDED * terms
    price, rest = np.divmod(counts + ADDED, total)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total)
        price = price * 1000 + digit
    return price + 1


def _compare(one: pa.Table, other: pa.Table) -> pa.Table:
    """The sum of all price differences between two groups in one range of terms."""
    short, long = sorted((one, other), key=lambda side: len(side["ids"].combine_chunks().values))
    (ids, counts), (long_ids, long_counts) = (
        [side[name].combine_chunks().flatten().to_numpy() for name in ("ids", "counts")] for side in (short, long)
    )

    def price(side: pa.Table, counts: np.ndarray | int) -> np.ndarray:
        return _prices(counts, side["words"][0].as_py(), side["terms"][0].as_py())

    at = np.searchsorted(long_ids, ids)
    common = np.append(long_ids, -1)[at] == ids
    alone = np.ones(len(long_ids), bool)
    alone[at[common]] = False
    absent = one["range_terms"][0].as_py() - len(ids) - int(alone.sum())
    value = (
        np.abs(price(short, counts[common]) - price(long, long_counts[at[common]])).sum()
        + np.abs(price(short, counts[~common]) - price(long, 0)).sum()
        + np.abs(price(short, 0) - price(long, long_counts[alone])).sum()
        + np.abs(price(short, 0) - price(long, 0)) * absent
    )
    return pa.table({"lang": one["lang"], "a": one["a"], "b": one["b"], "value": [int(value)]})


def source_divergence(documents: DataFrame, range_terms: int = RANGE_TERMS) -> DataFrame:
    """For each language and source of ``documents`` (``text``, ``lang``, ``source``) the other
    sources by how much their words differ, and the terms it uses more than the language does:
    ``lang``, ``source``, ``part`` (pair or term), ``item``, ``value``, ``rank``.

    Terms are runs of letters and non-ASCII characters, with only A-Z lower-cased; a language keeps
    those in at least 30 of its documents. Of a group with N words among V kept terms, a term with
    ``count`` has the price ``p = 1 + floor(10^9 * (count + 5) / (N + 5V))``.

    ``pair`` rows hold the sum of ``|p - q|`` over all kept terms for each other source, 0 without
    kept terms; ``term`` rows the 50 terms with the largest ``p - q`` above 0 that the source has,
    q being the whole language's price. Ranks go by falling value, then by item.

    Null texts, languages and sources count as empty, and sources without terms are groups too.
    Repeated rows count as often as they occur; other columns are ignored. Intermediate tables go
    to the checkpoint folder.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    folder = new_run_dir(spark, "source_divergence")

    def stored(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return stored(name)

    counts = kept(_counts(documents), "counts")
    common = (
        counts.filter("term is not null")
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
        .filter(F.col("docs") >= LEAST_DOCUMENTS)
    )
    sizes = common.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_words"))

    # number the terms within ranges of bounded size
    in_range = Window.partitionBy("lang", "range")
    terms = kept(
        common.join(sizes, "lang")
        .withColumn("range", F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / range_terms)))
        .withColumn("id", F.row_number().over(in_range.orderBy("term")).cast("long"))
        .withColumn("range_terms", F.count("*").over(in_range)),
        "terms",
    )
    used = counts.drop("docs").join(terms, ["lang", "term"])
    words = used.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    groups = kept(counts.select("lang", "source").distinct().join(words, ["lang", "source"], "left").fillna(0, "words"), "groups")

    # each group's counts in every range, also where it has none
    found = F.sort_array(F.collect_list(F.struct("id", "n")))
    arrays = used.groupBy("lang", "source", "range").agg(found.alias("found"))
    ranges = terms.select("lang", "range", "range_terms", "terms").distinct()
    none = F.array().cast("array<struct<id: long, n: long>>")
    every = groups.join(ranges, "lang").join(arrays, ["lang", "source", "range"], "left")
    every = every.withColumn("found", F.coalesce("found", none))
    kept(every.withColumns({"ids": F.col("found.id"), "counts": F.col("found.n")}).drop("found"), "arrays")

    def side(mine: str, other: str) -> GroupedData:
        """The arrays of one side of each pair ``a < b``."""
        others = stored("groups").select("lang", F.col("source").alias(other))
        sides = stored("arrays").withColumnRenamed("source", mine).join(others, "lang")
        return sides.filter("a < b").groupBy("lang", "a", "b", "range")

    compared = side("a", "b").cogroup(side("b", "a")).applyInArrow(_compare, "lang string, a string, b string, value long")
    both = F.array(*[F.struct(F.col(x).alias("source"), F.col(y).alias("item")) for x, y in ("ab", "ba")])
    values = compared.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")).select("lang", F.inline(both), "value")
    pairs = groups.select("lang", "source").join(stored("groups").select("lang", F.col("source").alias("item")), "lang")
    pairs = pairs.filter("source != item").join(values, ["lang", "source", "item"], "left").fillna(0, "value")

    more = _price(F.col("n"), F.col("words"), F.col("terms")) - _price(F.col("lang_n"), F.col("lang_words"), F.col("terms"))
    typical = used.join(groups, ["lang", "source"]).withColumn("value", more).filter("n > 0 and value > 0")

    def ranked(rows: DataFrame, part: str, item: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), item)
        return rows.select("lang", "source", F.lit(part).alias("part"), F.col(item).alias("item"), "value", F.row_number().over(order).alias("rank"))

    return ranked(pairs, "pair", "item").union(ranked(typical, "term", "term").filter(F.col("rank") <= TERMS))
