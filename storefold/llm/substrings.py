"""Remove long passages that an earlier document already has.

The collection is seen as a de Bruijn graph of its word sequences: every window of
50 words is an edge. Consecutive windows that share their smallest 10-word hash
(their minimizer) form a path, and equal paths of different documents become one.

* A minimizer with a single path does not branch: all its copies have the same
  windows, so the path is settled as a whole, by the smallest document id on it.
* Where paths branch, the windows of each distinct path are read from one document
  that has it, at the place that was noted for it, and settled one by one.

Only these windows are ever listed, not those of ordinary text, and copies of a
path count once. The results say which windows of a document begin in an earlier
one; all words under them are removed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.llm.common import saved, table

WINDOW_WORDS = 50
ANCHOR_WORDS = 10
_ODD = 0x9E3779B97F4A7C15


class _WordHashes(dict):
    """Hash of each word seen, so that frequent words are hashed once."""
    LIMIT = 1 << 19

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, built from runs of half the length."""
    done, out, power = 0, None, words
    size = 1
    while True:
        if width & size:
            out = power if out is None else _mixed(out[:len(power) - done] * np.uint64(_ODD)
                                                   + power[done:][:len(out)])
            done += size
        if done == width:
            return out
        power = _mixed(power[:-size] * np.uint64(_ODD) + power[size:])
        size *= 2


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def window_hashes(text: bytes | None, seen: dict) -> tuple[np.ndarray, np.ndarray]:
    """Hash and minimizer of every window of a text."""
    words = text.split() if text else []
    if len(words) < WINDOW_WORDS:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes = np.fromiter(map(seen.__getitem__, words), np.uint64, len(words))
    return (_run_hashes(hashes, WINDOW_WORDS),
            _lowest(_run_hashes(hashes, ANCHOR_WORDS), WINDOW_WORDS - ANCHOR_WORDS + 1))


def _paths(docs: DataFrame) -> DataFrame:
    """One row per path of each text: (id, key, anchor, path, start, n)."""
    def run(batches):
        seen = _WordHashes()
        turns = _mixed(np.arange(1, 4097, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            rows, parts = [], []
            for k, text in enumerate(batch.column(2).cast(pa.binary()).to_pylist()):
                windows, anchors = window_hashes(text, seen)
                if len(windows):
                    start = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
                    n = np.diff(np.r_[start, len(windows)])
                    turn = np.arange(len(windows)) - np.repeat(start, n)
                    # The order of the windows counts; very long paths are endless repeats.
                    mixed = _mixed(windows) * turns[turn % 4096] + (turn // 4096).astype(np.uint64)
                    parts.append((anchors[start], np.add.reduceat(mixed, start), start, n))
                    rows.append(np.full(len(start), k))
            if rows:
                which = pa.array(np.concatenate(rows))
                anchor, path, start, n = (np.concatenate(c) for c in zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(which), batch.column(1).take(which),
                     pa.array(anchor.view(np.int64)), pa.array(path.view(np.int64)),
                     pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))],
                    names=["id", "key", "anchor", "path", "start", "n"])
    return docs.select("id", "key", "text").mapInArrow(
        run, "id long, key long, anchor long, path long, start int, n int")


def _windows_at(docs: DataFrame, places: DataFrame) -> DataFrame:
    """(anchor, path, spot, window, first_id) for the windows of paths, read from their places."""
    wanted = places.groupBy("id", "key").agg(F.collect_list(
        F.struct("anchor", "path", "start", "n")).alias("paths"))
    texts = docs.join(wanted, ["id", "key"]).select("id", "text", "paths")

    def run(batches):
        seen = _WordHashes()
        for batch in batches:
            for row in range(batch.num_rows):
                windows, _ = window_hashes(batch.column(1)[row].as_py().encode(), seen)
                paths = batch.column(2).slice(row, 1).flatten()
                anchor, path, start, n = (paths.field(i).to_numpy() for i in range(4))
                total = int(n.sum())
                spot = np.arange(total) - np.repeat(np.cumsum(n) - n, n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(anchor, n)), pa.array(np.repeat(path, n)),
                     pa.array(spot.astype(np.int32)),
                     pa.array(windows[np.repeat(start, n) + spot].view(np.int64)),
                     pa.array(np.full(total, batch.column(0)[row].as_py(), np.int64))],
                    names=["anchor", "path", "spot", "window", "first_id"])
    return texts.mapInArrow(run, "anchor long, path long, spot int, window long, first_id long")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(id, key, marks): runs (start, n) of windows that begin in an earlier document.

    ``docs`` has (id, key, text); rows without id neither lose nor claim anything.
    """
    paths = saved(_paths(docs.where("id is not null and text is not null")), "paths")
    # The smallest id on each distinct path, and where that document has it.
    distinct = paths.groupBy("anchor", "path").agg(
        F.min(F.struct("id", "key", "start", "n")).alias("at"), F.max("id").alias("last_id"))
    branches = distinct.groupBy("anchor").agg(F.count("*").alias("n_paths"),
                                              F.min("at.id").alias("low"),
                                              F.max("last_id").alias("high"))
    # A minimizer found in one document only has nothing to remove.
    shared = saved(distinct.join(branches.where("low < high"), "anchor")
                   .select("anchor", "path", "at", "n_paths"), "shared-paths")
    windows = saved(_windows_at(docs, shared.where("n_paths > 1").select("anchor", "path", "at.*")),
                    "branching-windows")
    owner = windows.groupBy("anchor", "window").agg(F.min("first_id").alias("owner"))
    settled = (windows.join(owner, ["anchor", "window"]).groupBy("anchor", "path")
               .agg(F.array_sort(F.collect_list(F.struct("spot", "owner"))).alias("owners")))
    whole = shared.where("n_paths = 1").select(
        "anchor", "path", F.array(F.struct(F.lit(-1).alias("spot"), F.col("at.id").alias("owner")))
        .alias("owners"))
    settled = saved(whole.unionByName(settled), "settled-paths")
    hits = paths.join(settled, ["anchor", "path"])
    earlier = F.filter("owners", lambda x: x["owner"] < F.col("id"))
    marks = F.transform(earlier, lambda x: F.when(x["spot"] < 0, F.struct("start", "n")).otherwise(
        F.struct((F.col("start") + x["spot"]).alias("start"), F.lit(1).alias("n"))))
    return (hits.select("id", "key", marks.alias("marks")).where(F.size("marks") > 0)
            .groupBy("id", "key").agg(F.flatten(F.collect_list("marks")).alias("marks")))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_removed, kept, kept_sha256) for every row.

    ``kept`` holds the words that remain, joined by single spaces. Null and blank
    texts have no words; texts of fewer than 50 words stay whole. Rows that repeat
    an id keep what only they share. Other columns are ignored.
    """
    keyed = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("key"),
                        F.col(text_col).alias("text"))
    marked = keyed.join(repeated_windows(keyed), ["id", "key"], "left").select("id", "text", "marks")

    def run(batches):
        for batch in batches:
            rows = []
            marks = batch.column(2)
            for k, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
                words = text.split() if text else []
                n = len(words)
                if marks[k].is_valid:
                    runs = marks.slice(k, 1).flatten()
                    start, length = runs.field(0).to_numpy(), runs.field(1).to_numpy()
                    edge = np.zeros(n + 1, np.int64)
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + length + WINDOW_WORDS - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edge)[:n] == 0).tolist()]
                kept = b" ".join(words)
                rows.append((n, n - len(words), kept, hashlib.sha256(kept).hexdigest()))
            n_words, n_removed, kept, digest = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string()), pa.array(digest, pa.string())],
                names=[id_col, "n_words", "n_removed", "kept", "kept_sha256"])
    return marked.mapInArrow(run, f"{id_col} long, n_words long, n_removed long, kept string, "
                                  "kept_sha256 string")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once earlier passages are removed."""
    return without_repeats(table(spark, folder, "documents")).drop("kept")
