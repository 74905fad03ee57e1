"""Groups of documents whose sets of word shingles are similar (Jaccard), as connected
components.

1. Documents with equal sets become one node, known by the set's fingerprint.
2. Similar nodes meet in lists. Small sets enumerate their subsets of three quarters of the larger
   set's size and more: similar ones have such a subset in common. Large sets are entered in the
   inverted lists of their first shingles, a quarter of them and one more: in an order that all sets
   share, similar ones have one of these in common. Shingles of many documents come last in that
   order, so that few lists are long. What a sample of the texts says about list lengths sets the
   size from which lists cost less than subsets.
3. Within a list, short bit sketches tell apart sets that differ too much. They never part similar
   ones.
4. Every list is first scanned once, against its most central node. That links most of a
   large group at the cost of one comparison for each member, and leaves each member's
   difference from the centre, which is small for near copies.
5. Where nodes of one centre are still in different components, those outside the largest
   component are compared with the rest through inverted lists of the differences, in blocks
   of bounded size. Only links between components come out, never the pairs of a group.

Every link is decided on the whole sets, and none is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateseries.llm.links import components, merge
from rateseries.llm.words import NOT_SPACE, bound_batches, find_words, mix, text_slices, window_hashes, window_starts
from rateseries.operators.joins import broadcast_if_small
from rateseries.session import new_run_dir, store

SHINGLE_WORDS = 5
PERCENT = 75

#: One text in so many is read beforehand, to see which shingles are common; this many of them, at
#: most, are told to all tasks. Any choice gives the same groups.
SAMPLE, COMMON = 32, 1 << 16

#: Sets of up to this size may enumerate subsets.
MOST_SMALL = 15

#: Least bits of a sketch, nodes of a list up to which sketches are compared, and list entries of a task.
SKETCH_BITS, LIST_NODES, ENTRIES = 1_024, 256, 1 << 13

#: List entries that a task sorts, to see which lists hold several nodes.
SORTED_ENTRIES = 1 << 21

#: Documents whose ids are told to all tasks at most, at 16 bytes each.
MOST_TOLD = 1 << 20

#: Nodes of one centre that a task compares with as many others at once.
BLOCK_NODES = 1 << 14


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as hashes, and the text of each, in text order. A
    text of fewer than ``length`` words has one shingle, all of it; one without words none."""
    words = find_words(data, offsets, NOT_SPACE, lower=True)
    starts, texts = window_starts(words.bounds, length)
    hashes = [window_hashes(words.hashes, length)[starts]]
    owners = [texts]
    for size in range(1, length):
        short = np.flatnonzero(np.diff(words.bounds) == size)
        if len(short):
            owners.append(short)
            hashes.append(window_hashes(words.hashes, size)[words.bounds[short]])
    shingles, owner = np.concatenate(hashes), np.concatenate(owners)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[fresh], owner[fresh]


def _least_overlap(size: int) -> int:
    """Elements that a set has in common with any similar one of up to ``size`` elements, if either
    has that many."""
    return -(-size * PERCENT // 100)


def _first(size):
    """How many of its first elements a set is listed under."""
    return size - (size * PERCENT + 99) // 100 + 1


def _small_size(list_length: float) -> int:
    """The largest size at which a set's subsets are no more than the nodes that it would meet in
    inverted lists of ``list_length``."""
    sizes = range(1, MOST_SMALL + 1)
    subsets = {size: sum(comb(size, n) for n in range(_least_overlap(size), size + 1)) for size in sizes}
    return max(size for size in sizes if subsets[size] <= max(1, _first(size) * list_length))


def _subsets(shingles: np.ndarray) -> list[int]:
    """A hash of each subset that a small set enumerates."""
    elements = mix(shingles).tolist()
    sizes = range(_least_overlap(len(elements)), len(elements) + 1)
    return [hash((n, *some)) for n in sizes for some in combinations(elements, n)]


def _common_shingles(documents: DataFrame, length: int) -> tuple[np.ndarray, float]:
    """The most common shingles of a sample, the commonest last, and the mean length of the
    inverted lists that its documents share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                found = shingle_sets(data, offsets, length)[0].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found)], names=["shingle"])

    sample = documents.filter(F.pmod(F.xxhash64("text"), F.lit(SAMPLE)) == 0).select("text")
    counts = sample.mapInArrow(run, "shingle long").groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1")
    common = counts.orderBy(F.desc("n"), "shingle").limit(COMMON).toPandas()
    n = common["n"].to_numpy(np.float64)
    return common["shingle"].to_numpy(np.int64).view(np.uint64)[::-1], SAMPLE * (n**2).sum() / n.sum() if len(n) else 1.0


def _nodes(documents: DataFrame, length: int) -> DataFrame:
    """Per document: ``doc_id``, its text's hash as ``copy``, ``node`` (its set's fingerprint), the set's
    size, its sketch and the ``lists`` it is entered in; the last four are null if it has no words."""
    common, list_length = _common_shingles(documents, length)
    small = _small_size(list_length)
    by_value = np.argsort(common)
    common = documents.sparkSession.sparkContext.broadcast((common[by_value], by_value + 1))

    def commonness(shingles: np.ndarray) -> np.ndarray:
        values, ranks = common.value
        at = np.minimum(np.searchsorted(values, shingles), max(0, len(values) - 1))
        return np.where(values[at] == shingles, ranks[at], 0) if len(values) else np.zeros(len(shingles), int)

    def lists(shingles: np.ndarray, owner: np.ndarray, firsts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        order = np.lexsort((shingles, commonness(shingles), owner))
        of = np.repeat(np.arange(len(sizes)), sizes)
        listed = np.arange(len(order)) - firsts[of] < _first(sizes)[of]
        listed &= sizes[of] > small * PERCENT // 100  # smaller ones have small partners only
        keys, of = shingles[order][listed].view(np.int64), of[listed]
        few = np.flatnonzero(sizes <= small)
        subsets = [_subsets(shingles[firsts[i] : firsts[i] + sizes[i]]) for i in few]
        keys = np.concatenate([keys, np.array([x for some in subsets for x in some], np.int64)])
        of = np.concatenate([of, np.repeat(few, [len(some) for some in subsets]).astype(of.dtype)])
        order = np.argsort(of, kind="stable")
        bounds = np.searchsorted(of[order], np.arange(len(sizes) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(bounds, keys[order])

    def sketches(shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """For each set a power of two of bits, one or more for each element: whether an odd number of
        elements fall on it. Sets differ in at least as many elements as their sketches in bits."""
        bits = np.maximum(SKETCH_BITS, 1 << np.ceil(np.log2(sizes)).astype(np.int64))
        ends = np.cumsum(bits)
        of = np.repeat(np.arange(len(sizes)), sizes)
        at = (ends - bits)[of] + (mix(shingles) & (bits[of] - 1).astype(np.uint64)).astype(np.int64)
        odd = np.packbits((np.bincount(at, minlength=ends[-1]) & 1).astype(bool), bitorder="little")
        bounds = np.concatenate([[0], ends // 8]).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(odd)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                shingles, owner = shingle_sets(data, offsets, length)
                texts, firsts, sizes = np.unique(owner, return_index=True, return_counts=True)
                found = [pa.nulls(0, kind) for kind in (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))]
                if len(texts):
                    node = mix(np.add.reduceat(mix(shingles), firsts)).view(np.int64)
                    found = [
                        pa.array(node),
                        pa.array(sizes),
                        sketches(shingles, sizes),
                        lists(shingles, owner, firsts, sizes),
                    ]
                at = np.full(last - first, -1)
                at[texts] = np.arange(len(texts))
                at = pa.array(at, mask=at < 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], batch.column(2)[first:last], *[column.take(at) for column in found]],
                    names=["doc_id", "copy", "node", "size", "sketch", "lists"],
                )

    schema = "doc_id long, copy long, node long, size long, sketch binary, lists array<long>"
    return documents.select("doc_id", "text", F.xxhash64("text").alias("copy")).mapInArrow(run, schema)


def _folded(sketches: list[bytes]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length of sketches: where those of this length or longer are in the second array, which
    has them folded to it."""
    lengths = np.array([len(sketch) for sketch in sketches], np.int64)
    out = {}
    for length in np.unique(lengths):
        longer = np.flatnonzero(lengths >= length)
        parts = (np.frombuffer(sketches[i], np.uint64).reshape(-1, length // 8) for i in longer)
        place = np.zeros(len(sketches), np.int64)
        place[longer] = np.arange(len(longer))
        out[int(length)] = place, np.array([np.bitwise_xor.reduce(part) for part in parts])
    return out


def _plausible(entries: pa.Table) -> pa.Table:
    """The entries of whole lists, parted where sketches and sizes rule out that any two nodes on
    different sides are similar; nodes left alone go."""
    entries = entries.sort_by("list").combine_chunks()
    keys, sizes = entries["list"].to_numpy(), entries["size"].to_numpy()
    folded = _folded(entries["sketch"].to_pylist())
    lengths = pc.binary_length(entries["sketch"]).to_numpy()
    a, b = [], []
    for step in range(1, len(keys)):
        one = np.flatnonzero(keys[:-step] == keys[step:])
        if not len(one):
            break
        other = one + step
        together, least = sizes[one] + sizes[other], np.minimum(sizes[one], sizes[other])
        near = 100 * least >= PERCENT * (together - least)
        one, other, together = one[near], other[near], together[near]
        shorter = np.minimum(lengths[one], lengths[other])
        for length in np.unique(shorter):
            place, sketch = folded[int(length)]
            pairs = np.flatnonzero(shorter == length)
            x, y = one[pairs], other[pairs]
            differences = np.bitwise_count(sketch[place[x]] ^ sketch[place[y]]).sum(axis=1, dtype=np.int64)
            near = _similar((together[pairs] - differences) / 2, together[pairs])
            a.append(x[near])
            b.append(y[near])
    root = merge(np.concatenate([np.zeros(0, int), *a]), np.concatenate([np.zeros(0, int), *b]), len(keys))
    kept = np.bincount(root, minlength=len(keys))[root] > 1
    parted = mix(keys.view(np.uint64) ^ mix(entries["node"].to_numpy()[root].view(np.uint64))).view(np.int64)
    return pa.table({"node": entries["node"], "list": parted}).filter(pa.array(kept))


def _sets(texts: DataFrame, length: int) -> DataFrame:
    """``node`` and its ``shingles``, from the texts (``node``, ``text``) that have these nodes' sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                shingles, owner = shingle_sets(data, offsets, length)
                bounds = np.searchsorted(owner, np.arange(last - first + 1)).astype(np.int32)
                sets = pa.ListArray.from_arrays(bounds, shingles.view(np.int64))
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
                same = mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64) == np.asarray(batch.column(0)[first:last])
                found = pa.RecordBatch.from_arrays([batch.column(0)[first:last], sets], names=["node", "shingles"])
                yield found.filter(pa.array(same))

    return texts.mapInArrow(run, "node long, shingles array<long>")


def _similar(common, sizes):
    """Whether ``common`` elements suffice for two sets that have ``sizes`` together."""
    return 100 * common >= PERCENT * (sizes - common)


def _missed_links(block: pa.Table) -> pa.Table:
    """Links to other components from the nodes of a block that seek them.

    All nodes of a block were compared with one centre. With c the centre and each set given by
    what it lacks of c and has beyond it, two sets x and y have
    ``|c| - lacks(x) - lacks(y) + |difference(x) & difference(y)|`` in common.
    """
    centre, seeks = block["centre_size"][0].as_py(), block["seeks"]
    seekers, others = block.filter(seeks), block.filter(pc.invert(seeks))
    size, lacks, component = (others[name].to_numpy() for name in ("size", "lacks", "component"))

    def elements(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        difference = rows["difference"].combine_chunks()
        return difference.flatten().to_numpy(), difference.value_lengths().to_numpy(zero_copy_only=False)

    listed, lengths = elements(others)
    order = np.argsort(listed, kind="stable")
    listed, holders = listed[order], np.repeat(np.arange(len(size)), lengths)[order]
    sought, lengths = elements(seekers)
    starts, ends = np.searchsorted(listed, sought, "left"), np.searchsorted(listed, sought, "right")
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    found = set()
    for i, x in enumerate(seekers.select(["size", "lacks", "component"]).to_pylist()):
        lists = [holders[starts[e] : ends[e]] for e in range(bounds[i], bounds[i + 1])]
        shared = np.bincount(np.concatenate(lists), minlength=len(size)) if lists else 0
        common = centre - x["lacks"] - lacks + shared
        linked = _similar(common, x["size"] + size) & (component != x["component"])
        found |= {(x["component"], other) for other in np.unique(component[linked]).tolist()}
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _blocks(apart: DataFrame, block_nodes: int) -> DataFrame:
    """The nodes of each centre that has several components, in blocks (``row``, ``column``) of
    about ``block_nodes`` nodes and as many that seek links: those outside the centre's largest
    component. Each seeking node meets each other node of its centre in one block."""
    parts = apart.groupBy("centre", "component").agg(F.count("*").alias("n"))
    several = (
        parts.groupBy("centre")
        .agg(
            F.max_by("component", F.struct("n", "component")).alias("largest"),
            F.ceil(F.sum("n") / block_nodes).alias("rows"),
            F.ceil((F.sum("n") - F.max("n")) / block_nodes).alias("columns"),
        )
        .filter("columns > 0")
    )
    row = F.pmod(F.xxhash64("node"), "rows")
    column = F.pmod(F.xxhash64("node", F.lit("column")), "columns")

    def place(row, column, seeks: bool):
        return F.struct(row.alias("row"), column.alias("column"), F.lit(seeks).alias("seeks"))

    met = F.transform(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1), lambda c: place(row, c, False))
    seeking = F.transform(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1), lambda r: place(r, column, True))
    places = F.when(F.col("component") == F.col("largest"), met).otherwise(F.concat(met, seeking))
    return (
        apart.join(several, "centre")
        .withColumn("place", F.explode(places))
        .select("centre", "place.*", "component", "size", "centre_size", "lacks", "difference")
    )


def similar_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Per row of ``documents`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles`` (the size
    of its set) and ``component_id``, the smallest ``doc_id`` that links lead to.

    Two documents are linked if their sets have a Jaccard similarity of 0.75 or more. Words
    are separated by ASCII white space, A-Z lower-cased. A text of fewer than
    ``shingle_words`` words is one shingle; a null or empty one has none and is linked with
    nothing. Rows that repeat a ``doc_id`` are judged each on their own; other columns are
    ignored. Intermediate tables go to the checkpoint folder.
    """
    whole = _components(documents, shingle_words, block_nodes)
    least = whole.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return whole.join(least, "component", "left").select(
        "doc_id",
        F.coalesce("size", F.lit(0)).alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def keep_one_of_similar(documents: DataFrame) -> DataFrame:
    """``documents`` (``doc_id``, ``text`` and any other columns) with one row of each group of similar
    ones: that with the smallest ``doc_id``, rows without one last.

    Rows are judged as by ``similar_groups``, so texts that share a ``doc_id`` by mistake all stay if
    they differ. Of rows that repeat both ``doc_id`` and text, one stays.
    """
    spark, names = documents.sparkSession, ["__without_id", "__id", "__copy"]

    def row_key(copy: Column) -> list[Column]:
        parts = F.col("doc_id").isNull(), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), copy
        return [part.alias(name) for part, name in zip(parts, names)]

    rows = _components(documents, SHINGLE_WORDS, BLOCK_NODES)
    rows = rows.select("component", F.struct(*row_key(F.col("copy"))).alias("row"))
    first = rows.filter("component is not null").groupBy("component").agg(F.min("row").alias("first"))
    rows = rows.groupBy("row", "component").agg(F.count("*").alias("n")).join(first, "component", "left")
    goes = F.coalesce(F.col("row") != F.col("first"), F.lit(False)).alias("goes")
    folder = new_run_dir(spark, "keep_one_of_similar")
    found = store(rows.select("row.*", "n", goes).filter("goes or n > 1").drop("n"), folder)

    # mostly few rows: telling all tasks saves shuffling every text
    keyed = documents.select("*", *row_key(F.xxhash64("text")))
    once = keyed.join(broadcast_if_small(found.drop("goes")), names, "left_anti")
    repeated = keyed.join(broadcast_if_small(found.filter("not goes").drop("goes")), names, "left_semi")
    return once.unionByName(repeated.dropDuplicates(names)).select(documents.columns)


def _components(documents: DataFrame, shingle_words: int, block_nodes: int) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``copy`` (its text's hash), ``size`` (of its set) and
    ``component``, which rows share that links lead to. The last two are null if it has no words."""
    spark = documents.sparkSession
    bound_batches(spark)
    folder = new_run_dir(spark, "similar_groups")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        return store(rows, f"{folder}/{name}")

    documents = documents.select(F.col("doc_id").cast("long"), "text")
    nodes = kept(_nodes(documents, shingle_words), "nodes")
    known = nodes.filter("node is not null and doc_id is not null")
    distinct = known.groupBy("node").agg(F.min("doc_id").alias("doc_id"))

    # one document of each node; mostly few are copies, and telling all tasks which saves shuffling the lists
    copies = known.select("node", "doc_id").join(distinct, ["node", "doc_id"], "left_anti")
    copies = broadcast_if_small(kept(copies.distinct(), "copies"), MOST_TOLD)
    single = known.join(copies, ["node", "doc_id"], "left_anti")

    # lists that hold several nodes: most hold one, so their entries are shuffled once and go
    tasks = math.ceil((known.agg(F.sum(F.size("lists"))).first()[0] or 0) / SORTED_ENTRIES)
    listed = single.select("node", F.explode("lists").alias("list"))
    listed = listed.repartition(max(tasks, spark.sparkContext.defaultParallelism), "list")
    same = Window.partitionBy("list")
    held = listed.withColumns({"low": F.min("node").over(same), "high": F.max("node").over(same)})
    held = kept(held.filter("low < high").select("node", "list").distinct(), "held")

    # and of those with the same nodes one
    alike = [F.bit_xor(F.xxhash64("node")).alias("nodes"), F.min("node").alias("low"), F.max("node").alias("high")]
    several = held.groupBy("list").agg(F.count("*").alias("n"), *alike)
    several = several.groupBy("n", "nodes", "low", "high").agg(F.min("list").alias("list")).select("n", "list")
    entries = kept(held.join(several, "list"), "entries")

    few = F.col("n") <= LIST_NODES
    tasks = F.lit(math.ceil(entries.filter(few).count() / ENTRIES) or 1)
    sketched = entries.filter(few).join(single.select("node", "size", "sketch"), "node")
    parted = sketched.groupBy(F.pmod(F.xxhash64("list"), tasks)).applyInArrow(_plausible, "node long, list long")
    lists = kept(parted.union(entries.filter(~few).select("node", "list")).distinct(), "lists")

    # the centre of a list is the node that meets most others over all lists
    met = lists.join(lists.groupBy("list").agg(F.count("*").alias("n")), "list")
    weight = met.groupBy("node").agg(F.sum("n").alias("weight"))
    centres = lists.join(weight, "node").groupBy("list").agg(F.max_by("node", F.struct("weight", "node")).alias("centre"))
    scanned = lists.join(centres, "list").select("node", "centre").distinct()

    # mostly few documents: telling all tasks which saves shuffling every text
    wanted = broadcast_if_small(kept(lists.select("node").distinct().join(distinct, "node"), "wanted"), MOST_TOLD)
    sets = kept(_sets(documents.join(wanted, "doc_id").select("node", "text"), shingle_words), "sets")
    lacks, beyond = F.array_except("of_centre", "shingles"), F.array_except("shingles", "of_centre")
    compared = kept(
        scanned.join(sets, "node")
        .join(sets.select(F.col("node").alias("centre"), F.col("shingles").alias("of_centre")), "centre")
        .select(
            "node",
            "centre",
            F.size("shingles").alias("size"),
            F.size("of_centre").alias("centre_size"),
            F.size(lacks).alias("lacks"),
            F.concat(lacks, beyond).alias("difference"),
        ),
        "compared",
    )
    near = _similar(F.col("centre_size") - F.col("lacks"), F.col("size") + F.col("centre_size"))
    first = compared.filter(near & (F.col("node") != F.col("centre")))
    linked = components(first.select(F.col("node").alias("a"), F.col("centre").alias("b")), f"{folder}/first")

    # what the first scan left apart
    apart = compared.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    more = (
        _blocks(apart, block_nodes)
        .groupBy("centre", "row", "column")
        .applyInArrow(_missed_links, "a long, b long")
        .distinct()
    )
    joined = components(more, f"{folder}/rest").select(
        F.col("node").alias("component"), F.col("component").alias("whole")
    )

    return (
        nodes.select("doc_id", "copy", "node", "size")
        .join(linked, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .join(joined, "component", "left")
        .select("doc_id", "copy", "size", F.coalesce("whole", "component").alias("component"))
    )
