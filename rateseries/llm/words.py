"""Words of whole texts as arrays: where each word lies and a 64-bit hash of it.

Texts arrive as Arrow string columns, whose bytes numpy reads without making a Python
string per word. Separators are ASCII bytes, so splitting UTF-8 bytes splits characters
correctly. Work goes in slices of about ``SLICE_BYTES``, which bounds memory whatever the
batch holds; a single longer text makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SLICE_BYTES = 1 << 16

#: Texts that Spark hands to a Python worker at once, unless a single one is longer.
BATCH_BYTES = 4 << 20

#: Bytes that belong to words: everything but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes that belong to words: digits, lower-case letters and all non-ASCII bytes.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Bytes that belong to words: lower-case letters and all non-ASCII bytes.
LETTERS = ALPHANUMERIC.copy()
LETTERS[0x30:0x3A] = False

#: Each byte with A-Z lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_RADIX = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_RADIX), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def bound_batches(spark: SparkSession) -> None:
    """Have the session hand over texts by ``BATCH_BYTES``, however long they are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


class Words(NamedTuple):
    """Words of consecutive texts. Text i has words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray  # the texts' bytes, lower-cased if asked for
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    bounds: np.ndarray
    hashes: np.ndarray  # uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_tables: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    if not _tables or len(_tables[0]) < n:
        n = max(n, 4 * SLICE_BYTES)
        tables = [_powers(_RADIX, n), _powers(_INVERSE, n)]
        if n > 16 * SLICE_BYTES:  # one very long text: don't keep tables of its size
            return tables
        _tables[:] = tables
    return _tables


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, bytes, offsets)`` for runs of texts of about ``size`` bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8) if n and offsets[-1] else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_edges(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after it, where ``inside`` marks bytes of words and
    ``offsets`` the texts' ends."""
    padded = np.zeros(len(inside) + 2, bool)
    padded[1:-1] = inside
    cut = np.zeros(len(inside) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside & (~padded[:-2] | cut[:-1]))
    return starts, np.flatnonzero(inside & (~padded[2:] | cut[1:])) + 1


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Words, as runs of ``word_bytes``, of the texts that ``offsets`` delimits in ``data``."""
    if lower:
        data = LOWER[data]
    n = len(data)
    starts, ends = word_edges(word_bytes[data], offsets)
    up, down = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hashes)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` consecutive words that start at each word, in word order.

    Windows are not stopped at text ends; see ``window_starts``. There are
    ``len(hashes) - length + 1`` of them.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * _RADIX + hashes[i : i + n]
    return mix(out)


def window_starts(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Words at which a whole window of ``length`` starts, and the text of each."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) - before[text] + bounds[:-1][text], text


class Terms(NamedTuple):
    """How often each text has each of its terms, in text order."""

    terms: pa.StringArray  # the distinct terms of all texts
    text: np.ndarray
    term: np.ndarray  # index into ``terms``
    count: np.ndarray
    lengths: np.ndarray  # words of each text


def count_terms(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Terms:
    """Distinct words, with A-Z lower-cased, of the texts that ``offsets`` delimits in ``data``."""
    inside = word_bytes[LOWER[data]]
    starts, ends = word_edges(inside, offsets)
    edges = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=edges[1:])
    letters = LOWER[data[inside]]
    buffers = [None, pa.py_buffer(edges), pa.py_buffer(letters)]
    coded = pa.Array.from_buffers(pa.large_string(), len(starts), buffers).dictionary_encode()
    lengths = np.diff(np.searchsorted(starts, offsets))
    distinct = max(1, len(coded.dictionary))
    text = np.repeat(np.arange(len(lengths)), lengths)
    key, count = np.unique(text * distinct + coded.indices.to_numpy(), return_counts=True)
    return Terms(coded.dictionary.cast(pa.string()), key // distinct, key % distinct, count, lengths)


def terms_of(rows: DataFrame, word_bytes: np.ndarray) -> DataFrame:
    """For each row and each distinct term of its text, the last column: the other columns,
    ``length`` (the text's words), ``term`` and ``count`` (how often the text has it)."""
    others = rows.schema.fields[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(len(others)), BATCH_BYTES):
                found = count_terms(data, offsets, word_bytes)
                text = pa.array(found.text)
                columns = [batch.column(i)[first:last].take(text) for i in range(len(others))]
                columns += [pa.array(found.lengths[found.text]), found.terms.take(pa.array(found.term)), pa.array(found.count)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    added = [T.StructField("length", T.LongType()), T.StructField("term", T.StringType()), T.StructField("count", T.LongType())]
    schema = T.StructType([*others, *added])
    names = schema.fieldNames()
    return rows.mapInArrow(run, schema)
