"""Near-duplicate documents by SimHash and a Gray-ordered hierarchical index.

Each document gets a 64-bit fingerprint. Fingerprints that differ in few bits
are found with an index in three parts:

* A node of the upper levels is a mask and the bits that its members share
  under it. If two fingerprints differ in at most d bits and the free bits are
  cut into d + 1 blocks, some block is equal in both, so they meet in a node.
  A node with too many members is split again over its free bits, until each
  is small enough for one task; that also splits huge groups of near copies.
* The members of a node are sorted by Gray rank, which puts fingerprints that
  share many bits side by side. Runs of neighbours form lower nodes, each with
  the bits on which all its members agree.
* The search goes down from the root and drops a lower node, with all its
  members, once the differences gathered on agreed bits exceed the limit.

Each node passes on one link per member, to the first member it is connected
with, so dense groups never become lists of all pairs and no connection is lost.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefold.llm.common import free_name, map_texts, saved, table
from storefold.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Members that one task searches at once; larger nodes are split first.
NODE_MEMBERS = 4096
# Neighbours in Gray order below one lower node.
FAN_OUT = 8
# (fingerprint, node) pairs looked at in one step.
STEP_PAIRS = 1 << 20

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_BYTE_SPOTS = np.arange(8, dtype=np.int64) * 256


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash of the A-Z lower-cased words of a text, as a signed number."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", n)
    spots = (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_SPOTS).ravel()
    seen = np.bincount(spots, minlength=2048).reshape(8, 256)
    ones = (seen @ _BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, print) for every document, from its whole text."""
    def make(texts):
        return [pa.array([text_fingerprint(t, shingle_words) for t in texts], pa.int64())]
    return map_texts(docs.select(id_col, text_col), text_col, make, [("print", "long")])


def _cut(mask: int, parts: int) -> list[int]:
    """Masks that add to ``mask`` one of ``parts`` equal blocks of its free bits."""
    free = [b for b in range(63, -1, -1) if not mask >> b & 1]
    edges = [len(free) * i // parts for i in range(parts + 1)]
    return [mask | sum(1 << b for b in free[i:j]) for i, j in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _gray_rank(code: Column) -> Column:
    """Place of a code in the order in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _merge(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give connected places the lowest label; a label is the place of its first member."""
    while len(i):
        a, b = labels[i], labels[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while True:
            onward = labels[labels]
            if np.array_equal(onward, labels):
                break
            labels[:] = onward


def search_nodes(codes: np.ndarray, node: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code, the place of the first code of its node that it is connected with.

    ``codes`` come sorted by node and Gray rank; ``node`` numbers the node of each.
    """
    n = len(codes)
    labels = np.arange(n)
    # Levels from the leaves up: agreed bits, their values, first child, node number.
    levels = []
    low, high, owner = codes, codes, node
    while True:
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        rank = np.arange(len(owner)) - np.repeat(first, np.diff(np.r_[first, len(owner)]))
        if levels and len(first) == len(owner):
            break
        starts = np.flatnonzero(rank % FAN_OUT == 0)
        low = np.bitwise_and.reduceat(low, starts)
        high = np.bitwise_or.reduceat(high, starts)
        levels.append((~(low ^ high), low, np.r_[starts, len(owner)]))
        owner = owner[starts]
    _, member_node, sizes = np.unique(node, return_inverse=True, return_counts=True)
    step = np.cumsum(sizes[member_node]) // STEP_PAIRS
    for lo, hi in zip(*(lambda e: (e[:-1], e[1:]))(np.r_[0, np.flatnonzero(np.diff(step)) + 1, n])):
        who = np.arange(lo, hi)
        at = member_node[lo:hi]
        for depth in range(len(levels) - 1, -1, -1):
            agreed, value, child = levels[depth]
            near = np.bitwise_count((codes[who] ^ value[at]) & agreed[at]) <= max_bits
            who, at = who[near], at[near]
            width = child[at + 1] - child[at]
            begin = np.repeat(child[at] - np.r_[0, np.cumsum(width)[:-1]], width)
            who, at = np.repeat(who, width), begin + np.arange(width.sum())
        linked = (at < who) & (np.bitwise_count(codes[who] ^ codes[at]) <= max_bits)
        _merge(labels, who[linked], at[linked])
    return labels


def _search(members: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) inside each node of (path, shared, print)."""
    def run(batches):
        rest = None
        for batch in _with_end(batches):
            if batch is None:
                rows, rest = rest, None
            else:
                new = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                rows = new if rest is None else np.concatenate([rest, new], axis=1)
                moves = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0))
                cut = moves[-1] + 1 if len(moves) else 0
                rows, rest = rows[:, :cut], rows[:, cut:]
            if rows is None or rows.shape[1] < 2:
                continue
            node = np.r_[0, np.cumsum((rows[:2, 1:] != rows[:2, :-1]).any(axis=0))]
            labels = search_nodes(rows[2].view(np.uint64), node, max_bits)
            moved = np.flatnonzero(labels != np.arange(len(labels)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[2][moved]), pa.array(rows[2][labels[moved]])], names=["a", "b"])

    dealt = members.repartition("path", "shared").sortWithinPartitions(
        "path", "shared", _gray_rank(F.col("print")))
    return dealt.mapInArrow(run, "a long, b long")


def _with_end(batches):
    yield from batches
    yield None


def near_links(prints: DataFrame, max_bits: int = MAX_BITS,
               node_members: int = NODE_MEMBERS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints up to ``max_bits`` apart.

    Two fingerprints are connected through the links exactly if a chain of
    fingerprints, each within ``max_bits`` of the next, leads from one to the other.
    """
    masks, links = [0], None
    members = prints.select("print", F.lit(0).alias("path"))
    while True:
        masks = [m for mask in masks for m in _cut(mask, max_bits + 1)]
        lookup = F.array(*[F.lit(_signed(m)).cast("long") for m in masks])
        members = (members.select("print", F.explode(F.array(*[
                       F.col("path") * (max_bits + 1) + i for i in range(max_bits + 1)]))
                       .alias("path"))
                   .withColumn("shared", F.col("print").bitwiseAND(lookup[F.col("path")]))
                   .select("path", "shared", "print"))
        large = saved(members.groupBy("path", "shared").count()
                      .where(F.col("count") > node_members).drop("count"), "large-nodes")
        if large.isEmpty():
            found = _search(members, max_bits)
            return found if links is None else links.union(found)
        small = _search(members.join(large, ["path", "shared"], "left_anti"), max_bits)
        links = small if links is None else links.union(small)
        members = saved(members.join(large, ["path", "shared"], "left_semi"), "large-members")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, print, component) for every document.

    ``component`` is the smallest id among the documents that can be reached
    over fingerprints at most ``max_bits`` apart. Null and blank texts have
    fingerprint 0 and are linked like any other. Repeated rows stay; a row
    without id belongs to a component but never names it. Other columns are ignored.
    """
    prints = saved(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    first = saved(prints.groupBy("print").agg(F.min(id_col).alias("first_id")), "first-ids")
    roots = connected_components(near_links(first, max_bits))
    rooted = saved(first.join(roots, F.col("print") == F.col("node"), "left")
                   .select("print", "first_id", F.coalesce("root", "print").alias("root")),
                   "rooted-prints")
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component")), "root")
    return prints.join(named.select("print", "component"), "print").select(
        id_col, "print", "component")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest id.

    Different texts may share an id: rows are told apart by id and a hash of the text.
    A row without id goes by that hash alone. Ids are whole numbers or text. All columns
    stay as they are.
    """
    key = free_name(docs, "group_key")
    kind = "long" if isinstance(docs.schema[id_col].dataType, T.IntegralType) else "string"
    keyed = docs.withColumn(key, F.struct(
        F.coalesce(F.col(id_col).cast(kind), F.xxhash64(text_col).cast(kind)).alias("id"),
        F.xxhash64(text_col).alias("text")))
    groups = near_duplicates(keyed, key, text_col, shingle_words, max_bits)
    first = groups.where(F.col(key) == F.col("component")).select(key).distinct()
    return keyed.join(first, key, "left_semi").dropDuplicates([key]).drop(key)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))
