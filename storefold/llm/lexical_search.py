"""Ranked search for short texts in all documents, without an index of the documents.

The terms of all items go into one Aho-Corasick automaton. Documents are read once:
letters are lower-cased, everything between terms becomes a space, and each term is
stored with a space on either side, so that the automaton reports whole terms and
never parts of longer ones. What it reports are the term frequencies of a document.
Term weights follow from the totals over all documents, and each task keeps only its
best documents per item.

Items are taken in blocks of bounded size; each block is one pass over the documents.
"""

from __future__ import annotations

import math
from collections import Counter
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefold.llm.common import saved, table

TOP = 50
# Item text that goes to the tasks at once.
BLOCK_BYTES = 1 << 18
# Documents that are scored in one step.
STEP_DOCUMENTS = 512

# Letters, digits and everything beyond ASCII make up terms; the rest separates them.
_FOLD = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20
              for b in range(256))


def folded(text: bytes | None) -> bytes:
    """UTF-8 text with A-Z lower-cased and every separator turned into a space."""
    return (text or b"").translate(_FOLD)


def guarded_automaton(terms: list[str]) -> ahocorasick.Automaton:
    """An automaton that reports the number of each term standing between two spaces."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, term in enumerate(terms):
        automaton.add_word(f" {term} ", number)
    automaton.make_automaton()
    return automaton


def term_counts(docs: DataFrame, terms: list[str], id_col: str, text_col: str) -> DataFrame:
    """(id, n, terms, counts): length of each document in terms, and the frequencies of ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        automaton = guarded_automaton(shared.value) if shared.value else None
        for batch in batches:
            lengths, numbers, counts = [], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                text = folded(text)
                lengths.append(len(text.split()))
                found = Counter(map(itemgetter(1), automaton.iter(f" {text.decode()} "))
                                if automaton else ())
                numbers.append(list(found))
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(lengths, pa.int64()), pa.array(numbers, pa.list_(pa.int32())),
                pa.array(counts, pa.list_(pa.int64()))], names=["id", "n", "terms", "counts"])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"id {id_type}, n long, terms array<int>, counts array<long>")


def term_weight(n_documents: int, holding: int) -> int:
    """Rare terms weigh more."""
    return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding + 1)))


def _best_of_batches(counted: DataFrame, weights: np.ndarray, holders: list[list[int]],
                     n_documents: int, n_terms: int, n_items: int, top: int) -> DataFrame:
    """(item, id, score): the best documents per item of every Arrow batch.

    ``holders`` lists the items that have each term.
    """
    shared = counted.sparkSession.sparkContext.broadcast((weights, holders))

    def run(batches):
        weights, holders = shared.value
        n_holders = np.array([len(h) for h in holders], np.int64)
        first = np.cumsum(n_holders) - n_holders
        owners = np.array([item for h in holders for item in h], np.int64)
        for batch in batches:
            # Equal scores go by id, so documents are looked at in that order.
            batch = batch.take(pc.sort_indices(batch.column(0), null_placement="at_end"))
            size = 100 - 50 + (50 * n_documents * batch.column(1).to_numpy()) // n_terms
            width = pc.list_value_length(batch.column(2)).to_numpy()
            row = np.repeat(np.arange(len(width)), width)
            term, count = (batch.column(i).flatten().to_numpy() for i in (2, 3))
            value = weights[term] * ((10**9 * count) // (1000 * count + 20 * size[row]))
            score = place = np.zeros((0, n_items), np.int64)
            for lo in range(0, batch.num_rows, STEP_DOCUMENTS):
                step = np.arange(lo, min(lo + STEP_DOCUMENTS, batch.num_rows))
                near = slice(*np.searchsorted(row, [lo, lo + STEP_DOCUMENTS]))
                times = n_holders[term[near]]
                spot = np.arange(times.sum()) + np.repeat(first[term[near]] - np.cumsum(times) + times, times)
                new = np.zeros((len(step), n_items), np.int64)
                np.add.at(new, (np.repeat(row[near] - lo, times), owners[spot]), np.repeat(value[near], times))
                score = np.concatenate([score, new])
                place = np.concatenate([place, np.broadcast_to(step[:, None], new.shape)])
                order = np.argsort(-score, axis=0, kind="stable")[:top]
                score, place = (np.take_along_axis(x, order, axis=0) for x in (score, place))
            at, item = np.nonzero(score > 0)
            yield pa.RecordBatch.from_arrays([
                pa.array(item.astype(np.int32)), batch.column(0).take(pa.array(place[at, item])),
                pa.array(score[at, item])], names=["item", "id", "score"])

    id_type = counted.schema["id"].dataType.simpleString()
    return counted.mapInArrow(run, f"item int, id {id_type}, score long")


def _blocks(items: DataFrame, item_col: str, text_col: str, block_bytes: int):
    """The items as lists of (item, set of terms), each of about ``block_bytes`` at most."""
    texts = items.select(F.col(item_col).alias("item"), F.encode(text_col, "UTF-8").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + total // block_bytes
    for block in range(n):
        part = texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == block).collect()
        yield [(r["item"], {term.decode() for term in folded(r["text"]).split()}) for r in part]


def ranked_search(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", top: int = TOP,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(item, rank, id, score): the ``top`` best documents of every item, best first.

    The score sums, over the terms of an item, the weight of the term times a share
    that grows with its frequency and falls with the length of the document. Equal
    scores rank by id, rows without id last. Null and blank texts match nothing, and
    an item without a match has no rows. Repeated documents and items are each ranked;
    other columns are ignored.
    """
    spark, found = docs.sparkSession, None
    item_type = items.schema[item_col].dataType.simpleString()
    for block in _blocks(items, item_col, item_text_col, block_bytes):
        terms = sorted(set().union(*(held for _, held in block)))
        counted = saved(term_counts(docs, terms, id_col, text_col), "term-counts")
        totals = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        # One row per term of the block.
        holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = np.array([term_weight(totals[0], holding.get(i, 0)) for i in range(len(terms))], np.int64)
        number = {term: i for i, term in enumerate(terms)}
        holders = [[] for _ in terms]
        for item, (_, held) in enumerate(block):
            for term in held:
                holders[number[term]].append(item)
        best = _best_of_batches(counted, weights, holders, totals[0], max(1, totals[1] or 0),
                                len(block), top)
        ranked = best.withColumn("rank", F.row_number().over(
            Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))))
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)],
                                      f"item int, name {item_type}")
        part = saved(ranked.where(F.col("rank") <= top).join(F.broadcast(names), "item").select(
            F.col("name").alias(item_col), "rank", F.col("id").alias(id_col), "score"), "ranked")
        found = part if found is None else found.union(part)
    return found


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranked_search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
