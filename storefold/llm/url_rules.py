"""Allow and block rules for urls, held in cascades of Bloom filters.

A rule names a host, with all its subdomains, and the beginning of a path. The rules
of each verdict are kept as a cascade: the first Bloom filter holds the listed keys;
the second holds the keys of the collection that the first one takes by mistake; the
third the listed keys that the second one takes by mistake, and so on until no mistake
is left. The answer is exact for every key of the collection, and urls are judged
without a join.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.llm.common import table

# (host, beginning of the path, verdict)
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
# Verdict on urls that no rule fits.
OTHERWISE = "allow"

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Bloom:
    """A set of keys that may also take a share ``error`` of other keys."""

    def __init__(self, keys: Iterable[str], error: float, seed: int):
        keys = list(keys)
        self.probes = max(1, round(-math.log2(error)))
        self.n_bits = 64 + math.ceil(len(keys) * self.probes / math.log(2))
        self.bits, self.seed = np.zeros(self.n_bits, bool), seed
        for key in keys:
            self.bits[self._spots(key)] = True

    def _spots(self, key: str) -> list[int]:
        both = xxhash.xxh3_128_intdigest(key.encode(), self.seed)
        one, two = both >> 64, both & (1 << 64) - 1 | 1
        return [(one + i * two) % self.n_bits for i in range(self.probes)]

    def __contains__(self, key: str) -> bool:
        return bool(self.bits[self._spots(key)].all())


class Cascade:
    """Exact membership of listed keys among the keys that it was built for."""

    def __init__(self, first: Bloom, listed: set[str], mistaken: set[str]):
        self.levels = [first]
        inside, outside = mistaken, listed
        while inside:
            level = Bloom(inside, 0.5, len(self.levels))
            self.levels.append(level)
            inside, outside = {k for k in outside if k in level}, inside

    def __contains__(self, key: str) -> bool:
        for depth, level in enumerate(self.levels):
            if key not in level:
                return depth % 2 == 1
        return len(self.levels) % 2 == 1


class Shapes(NamedTuple):
    """Lengths of hosts and paths in the rules; other keys need no look."""
    hosts: dict[int, list[int]]

    @classmethod
    def of(cls, rules: Sequence[tuple[str, str, str]]) -> Shapes:
        hosts: dict[int, set[int]] = {}
        for host, path, _ in rules:
            hosts.setdefault(len(host), set()).add(len(path))
        return cls({h: sorted(p, reverse=True) for h, p in hosts.items()})

    def keys(self, host: str, path: str) -> list[str]:
        """Keys of the rules that could fit a url: the longest first, then the longest host."""
        found = []
        for n, paths in self.hosts.items():
            if n == len(host) or n < len(host) and host[-n - 1] == ".":
                found += [(n + m, n, host[-n:] + path[:m]) for m in paths if m <= len(path)]
        return [key for _, _, key in sorted(found, reverse=True)]


def with_host_and_path(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty without a ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    host = F.translate(F.regexp_extract(url, _URL, 1), string.ascii_uppercase,
                       string.ascii_lowercase)
    return pages.withColumns({"host": host, "path": F.regexp_extract(url, _URL, 2)})


def build_cascades(urls: DataFrame, rules: Sequence[tuple[str, str, str]]) -> dict[str, Cascade]:
    """One cascade per verdict, exact for all keys of ``urls`` (host, path).

    The first filter is made so precise that it takes about as many foreign keys as
    there are rules, however many urls there are. Only those come to the driver.
    """
    shapes = Shapes.of(rules)
    n_keys = max(1, urls.count() * len({(len(h), len(p)) for h, p, _ in rules}))
    listed: dict[str, set[str]] = {}
    for host, path, verdict in rules:
        listed.setdefault(verdict, set()).add(host + path)
    first = {v: Bloom(keys, min(0.5, len(keys) / n_keys), 0) for v, keys in listed.items()}

    def run(batches):
        for batch in batches:
            found = {(v, key)
                     for host, path in zip(*(c.to_pylist() for c in batch.columns))
                     for key in shapes.keys(host, path)
                     for v, bloom in first.items() if key not in listed[v] and key in bloom}
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[i] for f in found], pa.string()) for i in (0, 1)],
                names=["verdict", "key"])

    mistaken: dict[str, set[str]] = {v: set() for v in listed}
    for verdict, key in urls.mapInArrow(run, "verdict string, key string").distinct().collect():
        mistaken[verdict].add(key)
    return {v: Cascade(first[v], listed[v], mistaken[v]) for v in listed}


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: Sequence[tuple[str, str, str]] = RULES,
               otherwise: str = OTHERWISE) -> DataFrame:
    """(id, host, path, rule, verdict) for every row.

    A rule fits its host and all subdomains if the path begins with the rule's. The
    longest rule wins, and of equally long ones that with the longer host. Without a
    fitting rule, ``rule`` is null and the verdict is ``otherwise``; so it is for null
    urls. Repeated rows are each judged.
    """
    urls = with_host_and_path(pages.select(id_col, url_col), url_col).select(id_col, "host", "path")
    cascades, shapes = build_cascades(urls.select("host", "path"), rules), Shapes.of(rules)

    def judge(host: str, path: str) -> tuple[str | None, str]:
        for key in shapes.keys(host, path):
            for verdict, cascade in cascades.items():
                if key in cascade:
                    return key, verdict
        return None, otherwise

    def run(batches):
        for batch in batches:
            found = [judge(h, p) for h, p in zip(*(c.to_pylist() for c in batch.columns[1:]))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *[pa.array([f[i] for f in found], pa.string()) for i in (0, 1)]],
                names=[id_col, "host", "path", "rule", "verdict"])

    id_type = pages.schema[id_col].dataType.simpleString()
    return urls.mapInArrow(run, f"{id_col} {id_type}, host string, path string, "
                                "rule string, verdict string")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return judge_urls(table(spark, folder, "pages"))
