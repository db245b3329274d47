"""Documents that share most of their word n-grams, found with signature trees.

Two documents link if their sets of 5-word shingles are similar enough (Jaccard).
The join is exact, and no pair of documents is looked at without a reason:

* The upper nodes of the tree are shingles. A document enters the nodes of its
  rarest shingles among a fixed part of its set, so many of them that similar
  documents meet in at least one. Documents that share too little with all others
  enter none.
* Below, the members of a node are put in order of size, and runs of neighbours form
  lower nodes. Each holds the token bitmaps of its members, OR-combined, and the range
  of their sizes.
* The search goes down from a pair of nodes to the pairs of their children, and drops
  a pair once the shingles its members can have in common are too few. What is left
  at the bottom is compared by the whole texts.

A first search links each document to its most promising partner. The second one looks
at all partners, but only between documents that are not connected yet, so that large
groups of near copies never become lists of all pairs. Two long texts can meet in hundreds
of upper nodes; they are paired in the lowest of these.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.llm.common import map_texts, saved, table
from storefold.llm.components import connected_components

SHINGLE_WORDS = 5
# Shared shingles in percent of all shingles that either document has.
SIMILARITY = 80
BITMAP_BITS = 1024
# Neighbours below one lower node.
FAN_OUT = 8
# Members of an upper node that one task searches at once; larger ones are cut into parts.
NODE_MEMBERS = 1024
# Pairs of nodes looked at in one step.
STEP_PAIRS = 1 << 16
# Upper nodes of each document in the first search.
FIRST_NODES = 3
# Lowest upper nodes of each document by which a pair that meets in many nodes is given in one.
HOME_NODES = 8

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text, A-Z lower-cased.

    A text with fewer words is one shingle; one without words has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    n, out = len(words) - width + 1, np.full(1, width, np.uint64)
    for i in range(width):
        out = (out ^ (out >> np.uint64(31))) * _FACTOR + hashes[i:i + n]
    return np.unique((out ^ (out >> np.uint64(29))) * _FACTOR)


def _sure_common(size):
    """Shingles, of a fixed part of the set, that a document shares with any it links to.

    The part holds as many more than the shingles that a link allows to differ.
    """
    return 1 + size // 20


def _least_partner(size: int, similarity: int) -> int:
    """Smallest size of a set that can link to one of ``size``."""
    return -(-size * similarity // 100)


def _prints(docs: DataFrame, text_col: str, shingle_words: int, similarity: int) -> DataFrame:
    """Replace the text by its number of shingles, a key of the set, bitmap and lowest hashes."""
    def make(texts):
        sets = [shingle_set(t, shingle_words) for t in texts]
        parts = [s[:len(s) - _least_partner(len(s), similarity) + _sure_common(len(s))] for s in sets]
        bitmaps = np.zeros((len(sets), BITMAP_BITS), bool)
        for row, s in zip(bitmaps, sets):
            row[(s % np.uint64(BITMAP_BITS)).astype(np.int64)] = True
        return [pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) if len(s) else 0 for s in sets],
                         pa.uint64()).view(pa.int64()),
                pa.array([r.tobytes() for r in np.packbits(bitmaps, axis=1)], pa.binary()),
                pa.ListArray.from_arrays(np.cumsum([0, *map(len, parts)]).astype(np.int32),
                                         np.concatenate([*parts, np.zeros(0, np.uint64)]).view(np.int64))]
    return map_texts(docs, text_col, make, [("size", "long"), ("key", "long"), ("bitmap", "binary"),
                                            ("part", "array<long>")])


def _upper_nodes(prints: DataFrame, similarity: int) -> DataFrame:
    """(key, nodes): the shingles under which each set is compared; sets without any are left out."""
    spread = prints.select("key", "size", F.explode("part").alias("token"))
    # A shingle of one set only, however many copies it has, leads nowhere.
    common = (spread.groupBy("token").agg(F.min("key").alias("a"), F.max("key").alias("b"),
                                          F.count("*").alias("n")).where("a <> b").select("token", "n"))
    held = (spread.join(common, "token").groupBy("key", "size")
            .agg(F.array_sort(F.collect_set(F.struct("n", "token")))["token"].alias("tokens")))
    least = F.ceil(F.col("size") * similarity / 100)
    # All but so many that one is left of those shared with a partner, whichever they are.
    n = F.size("tokens") - (1 + F.floor(least / 20)) + 1
    return held.where(n > 0).select("key", F.slice("tokens", F.lit(1), n.cast("int")).alias("nodes"))


def _popcount(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(axis=1, dtype=np.int64)


class SignatureTree:
    """Nodes over runs of members: OR-combined bitmaps, size ranges and most shingles hidden by equal bits.

    Members come sorted by group; every group has a root of its own.
    """

    def __init__(self, group: np.ndarray, size: np.ndarray, bitmap: np.ndarray, similarity: int):
        self.similarity = similarity
        hidden = size - _popcount(bitmap)
        # Per level, from the members up: bitmap, least size, greatest size, hidden, first child.
        self.levels = [(bitmap, size, size, hidden, None)]
        while True:
            first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            if len(first) == len(group) and len(self.levels) > 1:
                break
            rank = np.arange(len(group)) - np.repeat(first, np.diff(np.r_[first, len(group)]))
            starts = np.flatnonzero(rank % FAN_OUT == 0)
            bits, low, high, hidden, _ = self.levels[-1]
            self.levels.append((np.bitwise_or.reduceat(bits, starts, axis=0),
                                np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts),
                                np.maximum.reduceat(hidden, starts), np.r_[starts, len(group)]))
            group = group[starts]

    def _may_link(self, depth: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether members below two nodes can have enough in common, and how much at most."""
        bits, low, high, hidden, _ = self.levels[depth]
        most = np.minimum(_popcount(bits[a] & bits[b]) + np.minimum(hidden[a], hidden[b]),
                          np.minimum(high[a], high[b]))
        needed = self.similarity * (low[a] + low[b])
        return (100 + self.similarity) * most >= needed, most

    def pairs(self):
        """Pairs (a, b) of members, a before b, and the shingles they share at most; in steps."""
        roots = np.arange(len(self.levels[-1][1]))
        waiting = [(len(self.levels) - 1, roots, roots)]
        while waiting:
            depth, a, b = waiting.pop()
            if len(a) > STEP_PAIRS:
                waiting += [(depth, a[i:i + STEP_PAIRS], b[i:i + STEP_PAIRS])
                            for i in range(0, len(a), STEP_PAIRS)]
                continue
            near, most = self._may_link(depth, a, b)
            a, b = a[near], b[near]
            if not depth:
                apart = a < b
                yield a[apart], b[apart], most[near][apart]
                continue
            child = self.levels[depth][4]
            wide = child[b + 1] - child[b]
            times = (child[a + 1] - child[a]) * wide
            spot = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            wide = np.repeat(wide, times)
            a, b = np.repeat(child[a], times) + spot // wide, np.repeat(child[b], times) + spot % wide
            waiting.append((depth - 1, a[a <= b], b[a <= b]))


def _whole_cells(batches):
    """The rows of sorted Arrow batches, cut between cells (the first three columns)."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows]).combine_chunks()
        cell = np.stack([rows.column(i).to_numpy() for i in range(3)])
        moves = np.flatnonzero((cell[:, 1:] != cell[:, :-1]).any(axis=0))
        cut = int(moves[-1]) + 1 if len(moves) else 0
        if cut:
            yield rows.slice(0, cut), np.r_[0, np.cumsum((cell[:, 1:cut] != cell[:, :cut - 1]).any(axis=0))]
        rest = rows.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest, np.zeros(rest.num_rows, np.int64)


def _at_home(token: np.ndarray, homes_a: np.ndarray, homes_b: np.ndarray) -> np.ndarray:
    """Whether pairs belong to the node ``token`` in which they met.

    They do unless the lowest nodes of both members have another one in common.
    """
    shared = (homes_a[:, :, None] == homes_b[:, None, :]).any(axis=2)
    home = homes_a[np.arange(len(token)), shared.argmax(axis=1)]
    return ~shared.any(axis=1) | (home == token)


def _search(placed: DataFrame, signatures: DataFrame, similarity: int, best_only: bool) -> DataFrame:
    """Pairs (a, b) of keys in the same cell that may link, from a dual search of signature trees.

    With ``best_only``, each member gives one pair at most: that with its closest partner.
    Otherwise all partners in a node must meet, since most pairs are given in one node only.
    """
    def run(batches):
        for rows, cell in _whole_cells(batches):
            part, component, key, size = (rows.column(c).to_numpy() for c in ("part", "component", "key", "size"))
            own = rows.column("low").to_numpy() == rows.column("high").to_numpy()
            bitmap = np.frombuffer(b"".join(rows.column("bitmap").to_pylist()), np.uint64)
            tree = SignatureTree(cell, size, bitmap.reshape(len(size), -1), similarity)
            if not best_only:
                token = rows.column("token").to_numpy()
                homes = rows.column("homes").combine_chunks().flatten().to_numpy().reshape(len(size), -1)
            best, partner = np.zeros(len(size)), np.full(len(size), -1)
            for a, b, most in tree.pairs():
                new = (component[a] != component[b]) & (own[a] | (part[a] != part[b]))
                a, b, most = a[new], b[new], most[new]
                if best_only:
                    close = most / (size[a] + size[b])
                    order = np.lexsort((close, b))
                    last = order[np.r_[b[order][1:] != b[order][:-1], True][:len(order)]]
                    last = last[close[last] > best[b[last]]]
                    best[b[last]], partner[b[last]] = close[last], a[last]
                elif len(a):
                    home = _at_home(token[a], homes[a], homes[b])
                    a, b = a[home], b[home]
                    yield pa.RecordBatch.from_arrays([pa.array(key[a]), pa.array(key[b])], names=["a", "b"])
            if best_only:
                b = np.flatnonzero(partner >= 0)
                yield pa.RecordBatch.from_arrays([pa.array(key[partner[b]]), pa.array(key[b])], names=["a", "b"])

    cells = ["token", "low", "high"]
    known = ["size", "bitmap"] if best_only else ["size", "bitmap", "homes"]
    dealt = (placed.join(signatures.select("key", *known), "key")
             .select(*cells, "part", "component", "key", *known)
             .repartition(*cells).sortWithinPartitions(*cells, "size", "key"))
    return dealt.mapInArrow(run, "a long, b long")


def _mixed_nodes(held: DataFrame) -> DataFrame:
    """Per node with several components: members, and the component with most of them."""
    return (held.groupBy("token", "component").agg(F.count("*").alias("n"))
            .groupBy("token").agg(F.sum("n").alias("members"), F.count("*").alias("components"),
                                  F.max(F.struct("n", "component")).alias("main"))
            .where("components > 1").drop("components"))


def _in_parts(held: DataFrame, node_members: int) -> DataFrame:
    """Cut large nodes into parts by hash; members only meet others of their part."""
    parts = F.ceil(F.col("members") / node_members)
    part = F.pmod(F.xxhash64("token", "key"), parts).cast("int")
    return held.join(_mixed_nodes(held), "token").select(
        "token", "key", "component", part.alias("part"), part.alias("low"), part.alias("high"))


def _in_cells(held: DataFrame, node_members: int) -> DataFrame:
    """Cut large nodes into parts and let every two parts meet in a cell.

    The main component has parts of its own, which need not meet each other, so the
    work grows with the members outside of it.
    """
    large = F.col("members") > node_members
    n_main = F.when(large, F.ceil(F.col("main.n") / node_members)).otherwise(0)
    n_rest = F.when(large, F.ceil((F.col("members") - F.col("main.n")) / node_members)).otherwise(1)
    draw = F.xxhash64("key")
    part = F.when(large & (F.col("component") == F.col("main.component")),
                  F.col("n_rest") + F.pmod(draw, F.greatest("n_main", F.lit(1)))).otherwise(
                      F.pmod(draw, F.col("n_rest"))).cast("int")
    meets = F.transform(F.sequence(F.lit(0), (F.col("n_main") + F.col("n_rest") - 1).cast("int")),
                        lambda other: F.struct(F.least(other, "part").alias("low"),
                                               F.greatest(other, "part").alias("high")))
    return (held.join(_mixed_nodes(held), "token")
            .withColumn("n_main", n_main).withColumn("n_rest", n_rest).withColumn("part", part)
            .select("token", "key", "component", "part", F.inline(
                F.filter(meets, lambda cell: cell["low"] < F.col("n_rest")))))


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """The pairs whose whole texts are similar enough."""
    def run(batches):
        for batch in batches:
            good = []
            for x, y in zip(*(batch.column(i).cast(pa.binary()).to_pylist() for i in (2, 3))):
                x, y = shingle_set(x, shingle_words), shingle_set(y, shingle_words)
                common = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * common >= similarity * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    both = (pairs.distinct().join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b"))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def similar_sets(prints: DataFrame, texts: DataFrame, shingle_words: int, similarity: int,
                 node_members: int) -> DataFrame:
    """(node, root): the connected sets of shingles, by key, without the roots themselves."""
    nodes = saved(_upper_nodes(prints, similarity), "upper-nodes")
    # Always as many; the last one is repeated where there are fewer.
    homes = F.transform(F.sequence(F.lit(1), F.lit(HOME_NODES)),
                        lambda i: F.element_at(F.array_sort("nodes"), F.least(i, F.size("nodes"))))
    signatures = saved(
        prints.groupBy("key").agg(F.any_value("size").alias("size"), F.any_value("bitmap").alias("bitmap"),
                                  F.min("text_id").alias("text_id"))
        .join(nodes.select("key", homes.alias("homes")), "key"), "signatures")
    # Copies of a text are merged before they are dealt out.
    texts = saved(texts.groupBy("text_id").agg(F.any_value("text").alias("text"))
                  .join(signatures.select("key", "text_id"), "text_id").select("key", "text"), "texts")
    few = F.slice(F.array_sort(F.transform("nodes", lambda t: F.struct(F.xxhash64(t).alias("h"), t.alias("t")))),
                  1, FIRST_NODES)["t"]
    held = nodes.select("key", F.explode(few).alias("token"), F.col("key").alias("component"))
    links = saved(_confirmed(_search(_in_parts(held, node_members), signatures, similarity, best_only=True),
                             texts, shingle_words, similarity), "first-links")
    roots = connected_components(links)
    held = nodes.join(roots, F.col("key") == F.col("node"), "left").select(
        "key", F.explode("nodes").alias("token"), F.coalesce("root", "key").alias("component"))
    more = saved(_confirmed(_search(_in_cells(held, node_members), signatures, similarity, best_only=False),
                            texts, shingle_words, similarity), "more-links")
    return roots if more.isEmpty() else connected_components(links.union(more))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY,
                      node_members: int = NODE_MEMBERS) -> DataFrame:
    """(id, size, component) for every document.

    ``size`` counts the distinct shingles, and ``component`` is the smallest id that
    can be reached over links. Null and blank texts have no shingles and stand alone.
    Repeated rows stay; a row without id belongs to a component but never names it.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_id"),
                        F.col(text_col).alias("text"))
    prints = saved(_prints(texts, "text", shingle_words, similarity), "shingle-prints")
    filled = prints.where("size > 0")
    roots = similar_sets(filled, texts, shingle_words, similarity, node_members)
    rooted = saved(filled.groupBy("key").agg(F.min("id").alias("first_id"))
                   .join(roots, F.col("key") == F.col("node"), "left")
                   .select("key", "first_id", F.coalesce("root", "key").alias("root")), "rooted-sets")
    named = (rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component")), "root")
             .select("key", "component"))
    alone = prints.where("size = 0").select("id", "size", F.col("id").alias("component"))
    return filled.join(named, "key").select("id", "size", "component").union(alone).select(
        F.col("id").alias(id_col), "size", "component")


def ngram_components(spark: SparkSession, folder: str) -> DataFrame:
    """Number of shingles and group of similar documents, for every document."""
    return similar_documents(table(spark, folder, "documents")).select(
        "doc_id", F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))
