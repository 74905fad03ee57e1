"""Allow and block rules for addresses, by host and path.

A rule such as ``example.org/en/`` holds for its host and all hosts below it, where the path
starts with the rule's. Rules lie in a trie over host labels, last label first, and then path
segments; the longest rule that fits decides.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERDICT = "struct<rule: string, verdict: string>"


class RuleTrie:
    """Finds the longest fitting rule in one walk over labels and segments."""

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.root: dict = {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node.setdefault(("host", label), {})
            *whole, start = path.split("/")
            if slash:
                node = node.setdefault("path", {})
            for segment in whole:
                node = node.setdefault(("segment", segment), {})
            # of equal rules the block decides
            held = node.setdefault("starts", {}).get(start)
            node["starts"][start] = held if held and held[1] == "block" else (rule, verdict)

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        node, found = self.root, None
        for label in reversed(host.split(".")):
            node = node.get(("host", label))
            if node is None:
                break
            found = node.get("starts", {}).get("") or found
            if path.startswith("/") and "path" in node:
                found = self._in_path(node["path"], path[1:].split("/")) or found
        return found

    @staticmethod
    def _in_path(node: dict | None, segments: list[str]) -> tuple[str, str] | None:
        found = None
        for segment in segments:
            starts = node.get("starts", {})
            for end in range(min(len(segment), max(map(len, starts), default=-1)), -1, -1):
                if segment[:end] in starts:
                    found = starts[segment[:end]]
                    break
            node = node.get(("segment", segment))
            if node is None:
                break
        return found


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge(urls: DataFrame, rules: Iterable[tuple[str, str]], otherwise: str = "allow") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict`` of its ``url`` added, in
    place of columns of those names.

    ``rules`` are pairs of ``allow`` or ``block`` and a host with a path; they go to every
    task, so the list must fit a worker (about 1 kB a rule). A deeper host counts as longer
    than any path. Where no rule fits, as for a null ``url`` or one without ``://``, ``rule``
    is null and the verdict is ``otherwise``.
    """
    trie = urls.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def find(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = [trie.value.find(h, p) or (None, otherwise) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        return pa.array([{"rule": rule, "verdict": verdict} for rule, verdict in found], pa.struct([("rule", pa.string()), ("verdict", pa.string())]))

    rows = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    rows = rows.withColumn("__found", F.arrow_udf(find, VERDICT)("host", "path"))
    return rows.withColumns({"rule": F.col("__found.rule"), "verdict": F.col("__found.verdict")}).drop("__found")
