import random

import numpy as np
from pyspark.sql import functions as F

from storefold.llm.ngram_join import SignatureTree, _search, shingle_set, similar_documents


def shingles(text, width=5):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows):
    """(id, size, smallest id reachable), from a comparison of all pairs."""
    sets, root = [shingles(t) for _, t in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            if x and 100 * len(x & sets[j]) >= 80 * len(x | sets[j]):
                root[find(i)] = find(j)
    lowest = {}
    for i, (doc_id, _) in enumerate(rows):
        lowest[find(i)] = min(lowest.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(x), lowest[find(i)]) for i, ((doc_id, _), x) in enumerate(zip(rows, sets)))


def varied(draw, words, changes):
    out = list(words)
    for _ in range(changes):
        out[draw.randrange(len(out))] = f"n{draw.randrange(10**6)}"
    return out


def test_links_like_a_comparison_of_all_pairs(spark, documents):
    draw, texts = random.Random(5), []
    words = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    passage = words(60)
    for _ in range(40):
        base = words(draw.randrange(5, 300))
        # Copies on both sides of the limit, and chains of copies of copies.
        for _ in range(6):
            texts.append(base)
            base = varied(draw, base, draw.randrange(1 + len(base) // 20))
    texts += [words(40) + passage + words(20) for _ in range(60)]
    texts += [words(draw.randrange(1, 5)) for _ in range(10)] + [["Two", "words"], ["two", "WORDS"]]
    # One large group of near copies, larger than a node may be.
    base = words(150)
    texts += [varied(draw, base, draw.randrange(1, 4)) for _ in range(150)]
    draw.shuffle(texts)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(9000, None), (9001, ""), (9002, " \n"), (3, rows[3][1])]
    docs = documents(rows).withColumn("size", F.lit("own"))
    expected = brute_force(rows)
    assert len({c for _, _, c in expected}) < len(rows) - 150
    for node_members in (1024, 16):
        assert sorted(map(tuple, similar_documents(docs, node_members=node_members).collect())) == expected


def test_no_pair_in_reach_is_pruned():
    draw = random.Random(9)
    pool = [f"w{i}" for i in range(80)]
    sets = sorted((shingle_set(" ".join(draw.choices(pool, k=draw.randrange(5, 60))).encode(), 1)
                   for _ in range(300)), key=len)
    bits = np.zeros((len(sets), 1024), bool)
    for row, s in zip(bits, sets):
        row[(s % 1024).astype(int)] = True
    size = np.array([len(s) for s in sets])
    tree = SignatureTree(np.zeros(300, int), size, np.packbits(bits, axis=1).view(np.uint64), 80)
    found = {pair for a, b, _ in tree.pairs() for pair in zip(a.tolist(), b.tolist())}
    for j in range(300):
        for i in range(j):
            common = len(np.intersect1d(sets[i], sets[j]))
            if 100 * common >= 80 * (size[i] + size[j] - common):
                assert (i, j) in found


def test_a_pair_that_meets_in_many_nodes_is_given_once(spark):
    keys = spark.createDataFrame([(1,), (2,), (3,)], "key long")
    placed = keys.crossJoin(spark.range(100).toDF("token")).select(
        "token", "key", F.col("key").alias("component"), *[F.lit(0).alias(c) for c in ("part", "low", "high")])
    signatures = keys.select("key", F.lit(500).cast("long").alias("size"), F.lit(b"\xff" * 128).alias("bitmap"),
                             F.array([F.lit(i).cast("long") for i in range(8)]).alias("homes"))
    pairs = _search(placed, signatures, 80, best_only=False).collect()
    assert sorted(map(tuple, pairs)) == [(1, 2), (1, 3), (2, 3)]


def test_odd_tables(spark, documents):
    docs = documents([(None, "a b c d e f g"), (4, "A b c d e f g"), (None, None)])
    assert sorted(similar_documents(docs).collect(), key=str) == sorted(
        [(None, 3, 4), (4, 3, 4), (None, 0, None)], key=str)
    assert similar_documents(docs.limit(0)).count() == 0
