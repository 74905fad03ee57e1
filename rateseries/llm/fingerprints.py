"""Groups of documents with nearly equal SimHash fingerprints.

Two fingerprints that differ in at most 4 bits have a value between them that differs from each
in at most 2. So every fingerprint stands for all its variants, those with up to 2 bits flipped,
and fingerprints that share a variant are compared.

Variants are shuffled by their leading bits. One fingerprint has 2081 of them but only a few
different beginnings, so it travels once for each beginning, and the task that gets it there
completes the variants. Where many fingerprints lie close together, their variants are told
apart by more leading bits, which keeps every task's share below ``variants``.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateseries.llm.links import components, merge
from rateseries.llm.words import LOWER, NOT_SPACE, bound_batches, text_slices, word_edges
from rateseries.session import new_run_dir

SHINGLE_WORDS = 4
BITS = 64

#: Bits in which linked fingerprints may differ, and bits flipped in a variant.
RADIUS = 4
FLIPS = RADIUS // 2

#: Variants that one task compares at once.
VARIANTS = 1 << 21

#: Shingles whose bits are counted at once, and most leading bits added in one step.
SOME_SHINGLES, MORE_BITS = 1 << 14, 16


def _fingerprint(text: bytes, starts: np.ndarray, ends: np.ndarray, length: int) -> int:
    """Bits set in over half of the hashes of all runs of ``length`` words."""
    n = max(1, len(starts) - length + 1)
    last = ends[min(length, len(ends)) - 1 :]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, SOME_SHINGLES):
        runs = zip(starts[at : min(n, at + SOME_SHINGLES)].tolist(), last[at : at + SOME_SHINGLES].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(text[a:b], 42) for a, b in runs], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes())


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row of ``documents`` (``doc_id``, ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                # words with one space behind each
                data = LOWER[data]
                inside = NOT_SPACE[data]
                starts, ends = word_edges(inside, offsets)
                bounds = np.searchsorted(starts, offsets)
                inside[ends[ends < len(data)]] = True
                data[~NOT_SPACE[data]] = 0x20
                places = np.concatenate([[0], np.cumsum(inside)])
                text = data[inside].tobytes()
                starts, ends = places[starts], places[ends]
                found = np.zeros(last - first, np.uint64)
                for i in np.flatnonzero(np.diff(bounds)):
                    words = slice(bounds[i], bounds[i + 1])
                    found[i] = _fingerprint(text, starts[words], ends[words], shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"]
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _flips(bits: int, most: int) -> np.ndarray:
    """All values of ``bits`` bits with at most ``most`` (0 to 2) of them set."""
    one = np.uint64(1) << np.arange(bits, dtype=np.uint64)
    some = [np.zeros(1, np.uint64), one, (one[:, None] | one)[np.triu_indices(bits, 1)]]
    return np.concatenate(some[: most + 1])


def _beginnings(rows: DataFrame, more: int) -> DataFrame:
    """Tell variants apart by ``more`` further leading bits."""
    flips = [(int(x), int(x).bit_count()) for x in _flips(more, FLIPS)]
    flips = F.array(*[F.struct(F.lit(x).cast("long").alias("x"), F.lit(n).alias("n")) for x, n in flips])
    known = F.col("known") + more
    part = F.expr(f"shiftrightunsigned(fingerprint, {BITS} - known - {more}) & {(1 << more) - 1}")
    return rows.withColumn("flip", F.explode(F.filter(flips, lambda flip: flip.n <= F.col("flips")))).select(
        "fingerprint",
        known.alias("known"),
        F.expr(f"shiftleft(beginning, {more})").bitwiseOR(part.bitwiseXOR(F.col("flip.x"))).alias("beginning"),
        (F.col("flips") - F.col("flip.n")).alias("flips"),
    )


def _variants(known, flips):
    """How many variants are left with ``flips`` bits to flip behind ``known`` leading bits."""
    rest = BITS - known
    return F.when(flips == 0, 1).when(flips == 1, 1 + rest).otherwise(1 + rest + rest * (rest - 1) / 2)


def _colliding(rows: pa.Table) -> pa.Table:
    """Links between the fingerprints of one beginning that share a variant: one from each to the
    least of those it is tied to."""
    fingerprint = rows["fingerprint"].to_numpy().view(np.uint64)
    flips, rest = rows["flips"].to_numpy(), BITS - rows["known"][0].as_py()
    low = fingerprint & np.uint64((1 << rest) - 1)
    variants, owners = [], []
    for most in range(FLIPS + 1):
        some, masks = np.flatnonzero(flips == most), _flips(rest, most)
        variants.append((low[some, None] ^ masks).ravel())
        owners.append(np.repeat(some, len(masks)))
    variants, owners = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variants)
    same = np.flatnonzero(np.diff(variants[order]) == 0)
    a, b = owners[order[same]], owners[order[same + 1]]
    pairs = np.unique(np.minimum(a, b) * len(low) + np.maximum(a, b))
    a, b = pairs // len(low), pairs % len(low)
    near = np.bitwise_count(fingerprint[a] ^ fingerprint[b]) <= RADIUS
    least = merge(a[near], b[near], len(low))
    tied = np.flatnonzero(least != np.arange(len(low)))
    return pa.table({"a": fingerprint[tied].view(np.int64), "b": fingerprint[least[tied]].view(np.int64)})


def near_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, variants: int = VARIANTS) -> DataFrame:
    """Per row of ``documents`` (``doc_id``, ``text``): ``doc_id``, ``fingerprint`` as 16 hex
    digits and ``component_id``, the smallest ``doc_id`` that links lead to.

    Documents are linked if their fingerprints differ in at most 4 bits. Words are separated by
    ASCII white space, A-Z lower-cased; a bit is set if over half of the hashes of all runs of
    ``shingle_words`` words have it. A text of fewer words is one run; a null or empty one has
    fingerprint zero and is linked like any other. Rows that repeat a ``doc_id`` are judged each
    on their own, rows without one give their group no id; other columns are ignored.
    Intermediate tables go to the checkpoint folder.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    folder = new_run_dir(spark, "near_fingerprints")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    found = kept(fingerprints(documents, shingle_words), "fingerprints")
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))

    # lengthen the beginnings until none has too many variants
    rows = distinct.select(
        "fingerprint", F.lit(0).alias("known"), F.lit(0).cast("long").alias("beginning"), F.lit(FLIPS).alias("flips")
    )
    beginning = ["known", "beginning"]
    ready = []
    while True:
        rows = kept(rows, f"beginnings{len(ready)}")
        shares = rows.groupBy(*beginning).agg(F.sum(_variants(F.col("known"), F.col("flips"))).alias("share"))
        crowded = shares.filter(F.col("share") > variants)
        most, known = crowded.agg(F.max("share"), F.max("known")).first()
        if most is None:
            break
        ready.append(rows.join(crowded, beginning, "left_anti"))
        more = min(MORE_BITS, BITS - known, 2 + int(log2(most / variants)))  # leaves a quarter to half of the limit
        rows = _beginnings(rows.join(crowded, beginning, "left_semi"), more)
    for part in ready:
        rows = rows.unionByName(part)
    links = rows.groupBy(*beginning).applyInArrow(_colliding, "a long, b long").distinct()

    groups = components(links, f"{folder}/groups").withColumnRenamed("node", "fingerprint")
    whole = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = whole.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = whole.join(least, "component").select("fingerprint", "component_id")
    return found.join(ids, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
