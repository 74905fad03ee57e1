"""Ranked search for the words of many items in many documents.

The terms are dealt out to a few owners, the rarest to the first. Each owner has its terms'
postings, in shards of documents. A bundle of items passes from owner to owner: where a shard's
bundle and postings meet, the owner adds what its terms contribute to the scores that the bundle
carries, and takes out documents that the later owners' terms can no longer bring among the best.
After the last owner each shard names its best documents, and the best of all shards win.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateseries.llm.words import ALPHANUMERIC, bound_batches, terms_of
from rateseries.session import new_run_dir

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Least term weight of each owner but the last. 1000 times the logarithm of 64, 16 and 4: terms
#: in less than about a 64th, a 16th and a quarter of the documents.
OWNERS = (4158, 2772, 1386)

#: Documents of a shard and items of a bundle, on average.
SHARD_DOCUMENTS, BUNDLE_ITEMS = 2_048, 512

#: How often a term occurs counts for less than this, times its weight.
FULL = 1_000_000

_BUNDLE = """bundle long, shard long, item long, item_id string, terms array<struct<owner: int, term: long, weight: long>>,
    rows array<long>, doc_ids array<long>, scores array<long>"""

_TERMS = pa.list_(pa.field("element", pa.struct([("owner", pa.int32()), ("term", pa.int64()), ("weight", pa.int64())])))


def _owner_adds(owner: int, k: int):
    """What ``owner`` does where a bundle meets its postings in one shard."""

    def run(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        postings = postings.sort_by("term")
        term, row, doc_id, value = (postings[name].to_numpy() for name in ("term", "row", "doc_id", "value"))
        carried = bundle["rows"].combine_chunks().flatten().to_numpy()
        rows, first = np.unique(np.concatenate([row, carried]), return_index=True)
        doc_ids = np.concatenate([doc_id, bundle["doc_ids"].combine_chunks().flatten().to_numpy()])[first]
        place = np.searchsorted(rows, row)
        found = []
        for item in bundle.select(["terms", "rows", "scores"]).to_batches():
            for terms, own, scores in zip(*item.columns):
                total = np.zeros(len(rows), np.int64)
                total[np.searchsorted(rows, own.values.to_numpy())] = scores.values.to_numpy()
                rest = 0
                for entry in terms.as_py():
                    if entry["owner"] == owner:
                        some = slice(*np.searchsorted(term, [entry["term"], entry["term"] + 1]))
                        total[place[some]] += value[some]  # a term has one posting for each document
                    elif entry["owner"] > owner:
                        rest += entry["weight"] * FULL
                if len(total) > k:
                    total[total + rest < np.partition(total, -k)[-k]] = 0
                found.append(np.flatnonzero(total))
                found.append(total[found[-1]])
        at, totals = found[::2], found[1::2]
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in at])]).astype(np.int32)
        at = np.concatenate([np.zeros(0, np.int64), *at])
        lists = [rows[at], doc_ids[at], np.concatenate([np.zeros(0, np.int64), *totals])]
        kept = [bundle[name] for name in ("bundle", "shard", "item", "item_id")] + [bundle["terms"].cast(_TERMS)]
        lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in lists]
        return pa.table([*kept, *lists], names=["bundle", "shard", "item", "item_id", "terms", "rows", "doc_ids", "scores"])

    return run


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """For each row of ``items`` (``item_id``, ``text``) the ``k`` rows of ``documents``
    (``doc_id``, ``text``) with the highest scores above 0 (all, if fewer): ``item_id``, ``rank``
    from 1, ``doc_id``, ``score``.

    Terms are runs of letters, digits and non-ASCII characters, with only A-Z lower-cased. Of N
    documents with terms, a term in df of them weighs ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``.
    A document with n terms, where all have L, has ``m = 10 + 90nN div L``; its score adds up
    ``w * (10^9 tf div (1000 tf + 8m))`` over the item's distinct terms, tf being how often it has
    each. Equal scores go to the smaller ``doc_id``.

    Null and empty texts have no terms: such items get no rows, such documents are never found.
    Rows that repeat an id are judged each on their own. Documents without an id count for the
    weights but are not found. Other columns are ignored. Intermediate tables go to the
    checkpoint folder.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    folder = new_run_dir(spark, "search")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    items = items.select(F.monotonically_increasing_id().alias("item"), F.col("item_id").cast("string"), "text")
    asked = kept(terms_of(items, ALPHANUMERIC).select("item", "item_id", F.col("term").alias("name")), "asked")
    names = kept(asked.select("name").distinct().withColumn("term", F.monotonically_increasing_id()), "names")

    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    found = terms_of(texts, ALPHANUMERIC).withColumnRenamed("term", "name").join(names, "name")
    postings = kept(found.select("term", "row", "doc_id", "length", "count"), "postings")

    words = documents.select(F.regexp_count("text", F.lit(TERM)).cast("long").alias("n")).filter("n > 0")
    n_documents, n_words = words.agg(F.count("*"), F.sum("n")).first()
    if not n_documents:
        return spark.createDataFrame([], "item_id string, rank int, doc_id long, score long")
    weight = F.floor(1000 * F.log((F.lit(2.0 * n_documents + 2)) / (2 * F.count("*") + 1)))
    weights = postings.groupBy("term").agg(weight.alias("weight")).filter("weight > 0")
    owner = sum((F.col("weight") < least).cast("int") for least in OWNERS)

    bundles = max(1, math.ceil(asked.select("item").distinct().count() / BUNDLE_ITEMS))
    shards = math.ceil(n_documents / SHARD_DOCUMENTS)
    terms = kept(
        asked.join(names, "name")
        .join(weights, "term")
        .select(F.pmod(F.xxhash64("item"), F.lit(bundles)).alias("bundle"), "item", "item_id", owner.alias("owner"), "term", "weight"),
        "terms",
    )
    bundle = terms.groupBy("bundle", "item", "item_id").agg(F.collect_list(F.struct("owner", "term", "weight")).alias("terms"))
    none = F.array().cast("array<long>")
    bundle = bundle.select(
        "bundle", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
        "item", "item_id", "terms", none.alias("rows"), none.alias("doc_ids"), none.alias("scores"),
    )

    m = f"(10 + (90 * length * {n_documents}) div {n_words})"
    value = F.expr(f"weight * ((1000000000 * count) div (1000 * count + 8 * {m}))")
    for step in range(len(OWNERS) + 1):
        owned = terms.filter(F.col("owner") == step).select(F.col("bundle").alias("asking"), "term", "weight").distinct()
        met = postings.filter("doc_id is not null").join(owned, "term").select(
            "asking", F.pmod(F.xxhash64("row"), F.lit(shards)).alias("part"), "term", "row", "doc_id", value.alias("value")
        )
        here = bundle.groupBy("bundle", "shard").cogroup(met.groupBy("asking", "part"))
        bundle = here.applyInArrow(_owner_adds(step, k), _BUNDLE)
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id", "row")
    return (
        bundle.select("item", "item_id", F.explode(F.arrays_zip("rows", "doc_ids", "scores")).alias("found"))
        .select("item", "item_id", F.col("found.rows").alias("row"), F.col("found.doc_ids").alias("doc_id"), F.col("found.scores").alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("item_id", "rank", "doc_id", "score")
    )
