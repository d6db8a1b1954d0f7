"""URL filter over a sorted array of 64-bit digests.

The rule list is one file: the sorted xxhash digests of all rules, then their
verdicts and full strings. Spark hands it to every executor, whose workers map
it into memory and share its pages, so the list may be larger than a worker's
heap. All candidate rules of a batch of urls are looked up in one vectorised
binary search; the stored string then confirms each match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travelbill.llm.common import share_file

VERDICTS = ("allow", "block")


class RuleList:
    """A rule file mapped into memory."""

    def __init__(self, path: str):
        n = int(np.fromfile(path, "<u8", 1)[0])
        self.digests = np.memmap(path, "<u8", "r", 8, (n,)) if n else np.empty(0, "<u8")
        self.bounds = np.memmap(path, "<u8", "r", 8 + 8 * n, (n + 1,))
        self.verdicts = np.memmap(path, "u1", "r", 16 + 16 * n, (n,)) if n else np.empty(0, "u1")
        size = int(self.bounds[-1])
        self.text = np.memmap(path, "u1", "r", 16 + 17 * n, (size,)) if size else np.empty(0, "u1")

    @staticmethod
    def build(rules: Iterable[tuple[str, str]]) -> bytes:
        """File content for (rule, verdict) pairs; of equal rules the first counts."""
        first: dict[bytes, int] = {}
        for rule, verdict in rules:
            first.setdefault(rule.encode(), VERDICTS.index(verdict))
        texts = sorted(first, key=xxhash.xxh64_intdigest)
        bounds = np.cumsum([0, *map(len, texts)])
        parts = [
            np.array([len(texts)], "<u8"),
            np.array([xxhash.xxh64_intdigest(t) for t in texts], "<u8"),
            bounds.astype("<u8"),
            np.array([first[t] for t in texts], "u1"),
        ]
        return b"".join(p.tobytes() for p in parts) + b"".join(texts)

    def find(self, candidates: list[bytes]) -> np.ndarray:
        """Each candidate's place in the list, or -1."""
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, candidates), "<u8", len(candidates))
        places = np.searchsorted(self.digests, wanted)
        found = np.full(len(candidates), -1, np.int64)
        hits = np.flatnonzero(places < len(self.digests))
        for i in hits[self.digests[places[hits]] == wanted[hits]]:
            place = places[i]
            while place < len(self.digests) and self.digests[place] == wanted[i]:  # digests may collide
                if self.rule(place) == candidates[i]:
                    found[i] = place
                    break
                place += 1
        return found

    def rule(self, place: int) -> bytes:
        return self.text[int(self.bounds[place]) : int(self.bounds[place + 1])].tobytes()


def candidate_rules(host: str, path: str, path_sizes: list[int]) -> list[bytes]:
    """Every rule that would fit this host and path, longest first."""
    labels = host.split(".")
    hosts = [".".join(labels[i:]) for i in range(len(labels))]
    fits = [h + path[:size] for h in hosts for size in path_sizes if size <= len(path)]
    return [rule.encode() for rule in sorted(fits, key=len, reverse=True)]


def judge_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = "allow", id_column: str = "page_id"
) -> DataFrame:
    """Judge every url by the longest rule that fits it.

    A rule is a host and a path prefix in one string, such as ``net/es/``, with
    the verdict allow or block. It fits its host and all subdomains if the url's
    path starts with the rule's. Of equally long rules the one with the longer
    host wins. Urls without a rule get ``default``: the list names what to treat
    differently.

    Returns the id, host, path, rule (null if none) and verdict of each row. A
    null url, or one without ``://``, has an empty host and path. Repeated rows
    are each judged, other columns ignored, and an empty list or table is fine.
    """
    rules = list(rules)
    sizes = sorted({len(rule) - rule.find("/") if "/" in rule else 0 for rule, _ in rules})
    name = share_file(pages.sparkSession, "url-rules", RuleList.build(rules))
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    split = pages.select(
        F.col(id_column),
        F.translate(F.regexp_extract(url, parts, 1), upper, lower).alias("host"),
        F.regexp_extract(url, parts, 2).alias("path"),
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = RuleList(SparkFiles.get(name))
        for batch in batches:
            fits = [candidate_rules(h, p, sizes) for h, p in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            places = known.find([rule for own in fits for rule in own])
            found, verdicts, at = [], [], 0
            for own in fits:
                best = next((p for p in places[at : at + len(own)] if p >= 0), None)
                at += len(own)
                found.append(None if best is None else known.rule(best).decode())
                verdicts.append(default if best is None else VERDICTS[known.verdicts[best]])
            columns = [*batch.columns, pa.array(found, pa.string()), pa.array(verdicts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "rule", "verdict"])

    kind = split.schema[id_column].dataType.simpleString()
    return split.mapInArrow(judge, f"`{id_column}` {kind}, host string, path string, rule string, verdict string")
