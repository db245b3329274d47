import math
import random
import re

from pyspark.sql import functions as F

from storefold.llm.lexical_search import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, top):
    """Every item against every document, straight from the definition of the score."""
    split = [(i, terms(t)) for i, t in docs]
    n_docs, n_terms = sum(bool(t) for _, t in split), sum(len(t) for _, t in split)
    found = []
    for item, text in items:
        scores = []
        for doc_id, words in split:
            m, score = 50 + 50 * len(words) * n_docs // n_terms, 0
            for term in set(terms(text)) & set(words):
                df, tf = sum(term in t for _, t in split), words.count(term)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (10**9 * tf // (1000 * tf + 20 * m))
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top])]
    return sorted(found)


def test_ranks_like_a_comparison_of_all_pairs(spark, documents):
    draw = random.Random(8)
    pieces = ["ab", "Ab", "abc", "c", "é", "Éa", "9", " ", " ", " ", "-", "_", "\n", " ", "\x7f", "bc "]
    text = lambda n: "".join(draw.choice(pieces) for _ in range(draw.randrange(n)))
    docs = [(i, text(60)) for i in range(300)] + [(300, None), (301, ""), (302, " - ")]
    items = [(i, text(12)) for i in range(25)] + [(25, None), (26, "nowhere")]
    table = documents(docs).withColumn("score", F.lit("own")).repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = brute_force(docs, items, 7)
    for block_bytes in (1 << 18, 60):
        found = ranked_search(table, benchmark, top=7, block_bytes=block_bytes).collect()
        assert sorted(map(tuple, found)) == expected


def test_repeated_rows_and_empty_tables(spark, documents):
    docs = documents([(1, "red fox"), (1, "red fox"), (None, "red fox"), (2, "x")])
    items = spark.createDataFrame([("a", "fox")], "item_id string, text string")
    assert [tuple(r)[:3] for r in ranked_search(docs, items).orderBy("rank").collect()] == [
        ("a", 1, 1), ("a", 2, 1), ("a", 3, None)]
    assert ranked_search(docs.limit(0), items).count() == 0
    assert ranked_search(docs, items.limit(0)).count() == 0
