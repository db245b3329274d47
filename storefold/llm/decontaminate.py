"""Find benchmark passages in documents, even with some words changed.

Word hashes are combined under fixed masks that skip some positions (spaced
seeds), so a changed word leaves the seeds that skip it intact. Items too short for
the fixed masks get masks of their own length. Seeds of documents are looked up among
those of the benchmark; around each hit the two texts are laid
side by side and compared word by word.

The benchmark goes to the tasks in blocks of bounded size, each compared with all
documents, so that no text of a document is ever shuffled.
"""

from __future__ import annotations

import math
import string
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.llm.common import table

# Any 13 to 25 words with a fifth of them changed still have a seed under one of these,
# and every longer passage contains such a stretch.
MASKS = ("111001011", "101110011", "110100000101")
MIN_WORDS = 13
# A passage counts if at least this share of its words is equal, in place.
SIMILARITY = 0.8
# Benchmark text that goes to the tasks at once.
BLOCK_BYTES = 4 << 20

# Pairs of equal seeds that are looked at together; repetitive texts have very many.
PAIRS = 1 << 20

_PUNCTUATION = string.punctuation.encode()
_FILTER_BITS = 20
_HALF = np.uint64(32)


class Passage(NamedTuple):
    """Where a document repeats a benchmark item: word positions count from 0."""
    item: int
    start: int
    n_words: int
    n_equal: int


def _word_hashes(text: bytes) -> np.ndarray:
    """One hash per word, without case and ASCII punctuation; valid in this process only."""
    words = text.decode(errors="replace").lower().encode().translate(None, _PUNCTUATION).split()
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The combined hash of the unmasked words at each position."""
    n = len(words) - len(mask) + 1
    out = np.zeros(max(0, n), np.uint64)
    if n > 0:
        for i, bit in enumerate(mask):
            if bit == "1":
                out = out * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n]
                out ^= out >> np.uint64(32)
    return out


def _seeds_before(seeds: np.ndarray, start: int) -> np.ndarray:
    """Upper half of the seed before each one; ``start`` stands before the first."""
    return np.r_[np.full(min(1, len(seeds)), start, np.uint64), seeds[:-1] >> _HALF]


def _with_seed_before(rank: np.ndarray, before: np.ndarray) -> np.ndarray:
    return rank.astype(np.uint64) << _HALF | before


def _whole_item_masks(n_words: int, similarity: float) -> list[str]:
    """Masks as long as a short item; one of them skips all words that may be changed."""
    changed = n_words - math.ceil(n_words * similarity - 1e-9)
    blocks = changed + 2 if changed else 1
    return ["".join("0" if i * blocks // n_words in skipped else "1" for i in range(n_words))
            for skipped in combinations(range(blocks), changed)]


class SeedIndex:
    """Seeds of benchmark items, with the search for their passages in a text.

    Items with fewer than ``min_words`` words are only found as a whole.
    """

    def __init__(self, items: list[bytes | None], min_words: int = MIN_WORDS,
                 similarity: float = SIMILARITY):
        self.items = [_word_hashes(t or b"") for t in items]
        self.min_words, self.similarity = min_words, similarity
        self.tables = []
        short = sorted({len(words) for words in self.items if 0 < len(words) < min_words})
        masks = [(mask, None) for mask in MASKS]
        masks += [(mask, n) for n in short for mask in _whole_item_masks(n, similarity)]
        for mask, n_words in masks:
            seeds = [_seeds(words if n_words in (None, len(words)) else words[:0], mask)
                     for words in self.items]
            owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
            place = np.concatenate([np.arange(len(s)) for s in seeds] or [np.zeros(0, int)])
            values = np.concatenate(seeds or [np.zeros(0, np.uint64)])
            known = np.zeros(1 << _FILTER_BITS, bool)
            known[values >> np.uint64(64 - _FILTER_BITS)] = True
            distinct, rank = np.unique(values, return_inverse=True)
            keys = _with_seed_before(rank, np.concatenate([_seeds_before(s, 0) for s in seeds] or [values]))
            order = np.argsort(keys, kind="stable")
            self.tables.append((mask, distinct, keys[order], owner[order], place[order], known))

    def _hits(self, words: np.ndarray) -> list[tuple[int, int]]:
        """Distinct (item, shift) with a seed in common; shift is where the item would begin."""
        found = [np.zeros(0, np.int64)]
        # Items and shifts share one number; no shift goes further back than the longest item.
        back = max(map(len, self.items), default=0)
        span = back + len(words) + 1
        for mask, distinct, keys, owner, place, known in self.tables:
            seeds = _seeds(words, mask)
            at = np.flatnonzero(known[seeds >> np.uint64(64 - _FILTER_BITS)])
            rank = np.searchsorted(distinct, seeds[at])
            there = rank < len(distinct)
            there[there] = distinct[rank[there]] == seeds[at[there]]
            at, rank = at[there], rank[there]
            # Where the seeds before are equal, too, they give the same shift.
            same = _with_seed_before(rank, _seeds_before(seeds, 1)[at])
            first, skip_from, skip_to, end = (np.searchsorted(keys, k, side) for k, side in (
                (rank.astype(np.uint64) << _HALF, "left"), (same, "left"), (same, "right"),
                ((rank + 1).astype(np.uint64) << _HALF, "left")))
            ends = np.cumsum(end - first - (skip_to - skip_from))
            for begin in range(0, int(ends[-1]) if len(at) else 0, PAIRS):
                pair = np.arange(begin, min(begin + PAIRS, ends[-1]))
                hit = np.searchsorted(ends, pair, "right")
                which = first[hit] + pair - np.r_[0, ends][hit]
                which += np.where(which >= skip_from[hit], (skip_to - skip_from)[hit], 0)
                found.append(np.unique(owner[which] * span + at[hit] - place[which] + back))
        return [(int(k // span), int(k % span) - back) for k in np.unique(np.concatenate(found))]

    def _compare(self, words: np.ndarray, item: int, shift: int) -> Passage | None:
        """The longest stretch, in this alignment, that is similar enough."""
        other = self.items[item]
        begin, end = max(0, shift), min(len(words), shift + len(other))
        equal = words[begin:end] == other[begin - shift:end - shift]
        gain = np.r_[0.0, np.cumsum(equal - self.similarity)]
        # For each end, the first start from which the gain is not negative.
        start = np.searchsorted(-np.minimum.accumulate(gain), -gain - 1e-9)
        length = np.arange(len(gain)) - start
        stop = int(length.argmax())
        if length[stop] < min(self.min_words, len(other)):
            return None
        cut = equal[start[stop]:stop]
        return Passage(item, begin + int(start[stop]), len(cut), int(cut.sum()))

    def search(self, text: bytes | None) -> list[Passage]:
        """The longest passage of each item that the text repeats."""
        words = _word_hashes(text) if text else np.zeros(0, np.uint64)
        best: dict[int, Passage] = {}
        # Repetitive texts lay the same words beside an item again and again.
        seen = set()
        for item, shift in self._hits(words):
            if item in best and best[item].n_equal == len(self.items[item]):
                continue
            beside = (item, min(shift, 0),
                      hash(words[max(0, shift):shift + len(self.items[item])].tobytes()))
            if beside in seen:
                continue
            seen.add(beside)
            passage = self._compare(words, item, shift)
            if passage and (item not in best or passage.n_equal > best[item].n_equal):
                best[item] = passage
        return list(best.values())


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, block_bytes: int):
    """The benchmark as ids (an Arrow array) and texts, each time about ``block_bytes`` at most."""
    items = benchmark.select(F.col(id_col).alias("id"), F.encode(text_col, "UTF-8").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + total // block_bytes
    for block in range(n):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == block).toArrow()
        yield part["id"].combine_chunks(), [t or b"" for t in part["text"].to_pylist()]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id",
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(id, item, start, n_words, n_equal) for each benchmark item a document repeats.

    A passage has at least 13 words (or the whole item, if shorter), of which 80%
    are equal and in place; Case and ASCII punctuation don't matter. Null and blank
    texts have no passages. Repeated rows are each reported; other columns are ignored.
    """
    id_type, item_type = docs.schema[id_col].dataType, benchmark.schema[item_col].dataType
    schema = (f"{id_col} {id_type.simpleString()}, {item_col} {item_type.simpleString()}, "
              "start long, n_words long, n_equal long")
    found = None
    for ids, texts in _blocks(benchmark, item_col, "text", block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast((ids, texts))

        def run(batches, shared=shared):
            names, items = shared.value
            index = SeedIndex(items)
            for batch in batches:
                rows = [(k, p) for k, t in enumerate(batch.column(1).cast(pa.binary()).to_pylist())
                        for p in index.search(t)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array([k for k, _ in rows], pa.int64())),
                    names.take(pa.array([p.item for _, p in rows], pa.int64())),
                    *[pa.array([p[i] for _, p in rows], pa.int64()) for i in (1, 2, 3)],
                ], names=[id_col, item_col, "start", "n_words", "n_equal"])

        part = docs.select(id_col, text_col).mapInArrow(run, schema)
        found = part if found is None else found.union(part)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without the rows that repeat a benchmark passage, in all their columns.

    Only passages of ``MIN_WORDS`` words or more count: shorter items, such as a single
    word, turn up in many documents by chance. Null and blank texts stay.
    """
    spot = docs.columns.index(text_col)
    for _, texts in _blocks(benchmark, "text", "text", block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(texts)

        def run(batches, shared=shared):
            index = SeedIndex(shared.value)
            for batch in batches:
                yield batch.filter(pa.array(
                    [all(p.n_words < MIN_WORDS for p in index.search(t))
                     for t in batch.column(spot).cast(pa.binary()).to_pylist()], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
