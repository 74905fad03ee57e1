"""Finding and removing passages of benchmark items in training documents.

The items' words go into a generalised suffix automaton. Each document's words run through
it, which gives at every word the length of the longest item passage that ends there. A
window is ``window`` consecutive words of an item, or a whole shorter item; the words of
its occurrences are hit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateseries.llm.words import ALPHANUMERIC, Words, bound_batches, find_words, mix, text_slices

WINDOW_WORDS = 10

#: Words of items per automaton, about 100 MB in a worker. Larger benchmarks take several.
AUTOMATON_WORDS = 200_000

_FILTER_BITS = np.uint64((1 << 20) - 1)

HITS = "struct<n_words: long, spans: array<struct<first: long, last: long, from: long, to: long>>, items: array<string>>"
_SPAN = pa.struct([(name, pa.int64()) for name in ("first", "last", "from", "to")])
_HITS = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_SPAN)), ("items", pa.list_(pa.string()))])


def _pairs(tokens: np.ndarray) -> np.ndarray:
    return mix(tokens[:-1] * np.uint64(3) + tokens[1:])


class ItemAutomaton:
    """Generalised suffix automaton over the words of items, with the items of each window."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int = WINDOW_WORDS):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items_at: dict[tuple[int, int], set[str]] = {}  # by state and window length
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        for item, words in items:
            size = min(window, len(words))
            for end, (state, _) in enumerate(self.walk(words), 1):
                if end >= size > 0:
                    self.items_at.setdefault((self._holding(state, size), size), set()).add(item)
        self.sizes = sorted({size for _, size in self.items_at})
        self.words, self.pairs = np.zeros(int(_FILTER_BITS) + 1, bool), np.zeros(int(_FILTER_BITS) + 1, bool)
        for _, words in items:
            tokens = np.array(words, np.uint64)
            self.words[tokens & _FILTER_BITS] = True
            self.pairs[_pairs(tokens) & _FILTER_BITS] = True

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        state = self._add(self.length[last] + 1, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last < 0:
            self.link[state] = 0
        else:
            target = self.next[last][word]
            fits = self.length[target] == self.length[last] + 1
            self.link[state] = target if fits else self._split(last, word, target)
        return state

    def _add(self, length: int, edges: dict[int, int]) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(0)
        return len(self.next) - 1

    def _split(self, last: int, word: int, target: int) -> int:
        """Give the passages of ``target`` that continue those of ``last`` their own state."""
        copy = self._add(self.length[last] + 1, dict(self.next[target]))
        self.link[copy], self.link[target] = self.link[target], copy
        while last >= 0 and self.next[last].get(word) == target:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _holding(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of the passages of ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def walk(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """After each word: the state, and the length of the longest passage ending there."""
        state = matched = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            yield state, matched

    def runs(self, tokens: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches of ``tokens`` that may hold a window: every word, and every pair of
        neighbours if no window is a single word, seems to be in some item."""
        if not self.sizes:
            return
        least = self.sizes[0]
        seen = self.words[tokens & _FILTER_BITS] if least == 1 else self.pairs[_pairs(tokens) & _FILTER_BITS]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], seen, [False]])))
        starts, ends = edges[::2], edges[1::2] + (least > 1)
        keep = ends - starts >= least
        yield from zip(starts[keep].tolist(), ends[keep].tolist())

    def hits(self, tokens: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        """``(first word, word after the last, items)`` of each occurrence of a window."""
        for start, end in self.runs(tokens):
            for at, (state, matched) in enumerate(self.walk(tokens[start:end].tolist()), start + 1):
                for size in self.sizes:
                    if size > matched:
                        break
                    if items := self.items_at.get((self._holding(state, size), size)):
                        yield at - size, at, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans joined."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _text_hits(automaton: ItemAutomaton, words: Words, offsets: np.ndarray) -> Iterator[dict]:
    found: dict[int, tuple[list, set]] = {}
    for first, last, items in automaton.hits(words.hashes):
        text = int(np.searchsorted(words.bounds, first, "right")) - 1
        if last <= words.bounds[text + 1]:  # else it runs from one text into the next
            spans, ids = found.setdefault(text, ([], set()))
            spans.append((first, last))
            ids |= items
    for text, (low, high) in enumerate(pairwise(words.bounds.tolist())):
        spans, ids = found.get(text, ([], set()))
        yield {
            "n_words": high - low,
            "spans": [
                {
                    "first": first - low,
                    "last": last - low,
                    "from": int(words.starts[first] - offsets[text]),
                    "to": int(words.ends[last - 1] - offsets[text]),
                }
                for first, last in merged(spans)
            ],
            "items": sorted(ids),
        }


def item_words(text: str | None) -> list[int]:
    """The words of one text, as hashes, by the rule that documents follow."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    return find_words(data, np.array([0, len(data)]), ALPHANUMERIC, lower=True).hashes.tolist()


def automata(items: DataFrame, window: int, most_words: int = AUTOMATON_WORDS) -> Iterator[ItemAutomaton]:
    """Automata that together hold all ``items``, each of about ``most_words`` at most."""
    some, size = [], 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        words = item_words(text)
        if some and size + len(words) > most_words:
            yield ItemAutomaton(some, window)
            some, size = [], 0
        some.append(("" if item_id is None else str(item_id), words))
        size += len(words)
    yield ItemAutomaton(some, window)


def _matcher(shared: Broadcast):
    def match(texts: pa.Array) -> pa.Array:
        rows = []
        for _, _, data, offsets in text_slices(texts):
            words = find_words(data, offsets, ALPHANUMERIC, lower=True)
            rows.extend(_text_hits(shared.value, words, offsets))
        return pa.array(rows, _HITS)

    # called nondeterministic, so that a filter on the hits does not have Spark search twice
    return F.arrow_udf(match, HITS).asNondeterministic()


def contamination(text: Column, items: DataFrame, window: int = WINDOW_WORDS) -> Column:
    """Where ``text`` repeats ``items`` (``item_id``, ``text``): a struct of its number of
    words, the merged spans of hit words (as word and as byte positions, ends excluded) and
    the ids of the items they come from.

    Words are runs of digits, letters a-z (A-Z are lower-cased) and non-ASCII characters. A
    null or empty text has no words and no hits; an item without words has no windows; an
    item without an id counts under the empty id; repeated items count once.
    """
    bound_batches(items.sparkSession)
    context = items.sparkSession.sparkContext
    found = [_matcher(context.broadcast(automaton))(text) for automaton in automata(items, window)]
    return found[0] if len(found) == 1 else F.pandas_udf(_together, HITS)(F.array(*found))


def _together(parts: pd.Series) -> pd.DataFrame:
    """One struct for each text's structs from several automata."""

    def one(hits) -> dict:
        spans = merged([(s["first"], s["last"]) for x in hits for s in x["spans"]])
        ends = {s["first"]: s["from"] for x in hits for s in x["spans"]}, {s["last"]: s["to"] for x in hits for s in x["spans"]}
        return {
            "n_words": hits[0]["n_words"],
            "spans": [{"first": a, "last": b, "from": ends[0][a], "to": ends[1][b]} for a, b in spans],
            "items": sorted({item for x in hits for item in x["items"]}),
        }

    return pd.DataFrame([one(hits) for hits in parts], columns=["n_words", "spans", "items"])


def hit_words(hits: Column) -> Column:
    """How many words the spans of ``contamination`` cover."""
    return F.aggregate(hits["spans"], F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])


def _without(text: Column, spans: Column) -> Column:
    """``text`` without the byte ranges ``from`` to ``to`` of ``spans``, which begin and end with words."""
    starts = F.concat(F.array(F.lit(0).cast("long")), spans["to"])
    ends = F.concat(spans["from"], F.array(F.octet_length(text).cast("long")))

    def kept(data: Column) -> Column:
        piece = lambda a, b: F.substring(data, (a + 1).cast("int"), (b - a).cast("int")).cast("string")
        return F.array_join(F.zip_with(starts, ends, piece), "")

    # an array of one, so that the text becomes bytes once and not for each span
    return F.when(F.size(spans) > 0, F.transform(F.array(text.cast("binary")), kept)[0]).otherwise(text)


def remove_contamination(
    documents: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, most_coverage: float = 0.5
) -> DataFrame:
    """``documents`` without passages of ``items``: each span of at least one window is cut
    from the text, and a document of which more than ``most_coverage`` of the words are hit
    goes. The columns stay as they are; a null text is kept."""
    hits = "__hits"
    found = documents.withColumn(hits, contamination(F.col("text"), items, window))
    kept = found.filter(hit_words(F.col(hits)) <= most_coverage * F.col(hits)["n_words"])
    return kept.withColumn("text", _without(F.col("text"), F.col(hits)["spans"])).drop(hits)
