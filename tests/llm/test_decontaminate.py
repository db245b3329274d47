import random
import resource
from itertools import combinations

from pyspark.sql import functions as F

from storefold.llm.decontaminate import SeedIndex, benchmark_passages, without_benchmark


def test_finds_items_of_any_length_wherever_a_fifth_of_the_words_is_changed():
    for n in range(1, 23):
        item = [b"w%d" % i for i in range(n)]
        index = SeedIndex([b" ".join(item), b"", None])
        for changed in combinations(range(n), n // 5):
            copy = [b"changed" if i in changed else w for i, w in enumerate(item)]
            found = index.search(b" ".join([b"before", *copy, b"after"]))
            assert [p.item for p in found] == [0], (n, changed)
        too_many = [b"changed" if i <= n // 5 else w for i, w in enumerate(item)]
        assert n > 13 or not index.search(b" ".join(too_many))


def test_finds_passages_with_changed_words_and_nothing_else(spark, documents):
    draw = random.Random(6)
    words = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    items = [words(draw.randrange(13, 50)) for _ in range(30)]
    rows, planted = [(i, " ".join(words(200))) for i in range(100)], set()
    for i in range(100, 250):
        item = draw.randrange(30)
        copy = list(items[item])
        # Any two words changed in a short item; one word in eight in a longer one.
        for k in range(2) if len(copy) < 20 else range(0, len(copy), 8):
            copy[draw.randrange(len(copy)) if len(copy) < 20 else k] = "Changed"
        rows.append((i, " ".join(words(40)) + " " + ", ".join(copy).upper() + " " + " ".join(words(40))))
        planted.add((i, item))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] +
                                      [(98, None), (99, "w1 w2 w3")], "item_id long, text string")
    docs = documents(rows + [(900, None), (901, "")]).withColumn("start", F.lit("own"))
    for block_bytes in (1 << 20, 2000):
        found = benchmark_passages(docs, benchmark, block_bytes=block_bytes)
        assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == planted
        clean = without_benchmark(docs, benchmark, block_bytes=block_bytes)
        assert clean.schema == docs.schema
        assert {r["doc_id"] for r in clean.collect()} == {*range(100), 900, 901}
    assert benchmark_passages(docs.limit(0), benchmark).count() == 0
    assert without_benchmark(docs, benchmark.limit(0)).count() == docs.count()


def test_finds_what_a_comparison_of_all_alignments_finds():
    draw = random.Random(8)
    words = lambda n: [draw.choice("abcd") for _ in range(n)]
    items = [words(draw.randrange(13, 30)) for _ in range(20)]
    index, hits = SeedIndex([" ".join(i).encode() for i in items]), 0

    def similar(text, item):
        for shift in range(13 - len(item), len(text) - 12):
            equal = [a == b for a, b in zip(text[max(0, shift):], item[max(0, -shift):])]
            if any(5 * sum(equal[i:j]) >= 4 * (j - i) for j in range(13, len(equal) + 1)
                   for i in range(j - 12)):
                return True
        return False

    for _ in range(60):
        text = words(40)
        if draw.random() < 0.5:
            copy = list(draw.choice(items))
            for _ in range(4):
                copy[draw.randrange(len(copy))] = "d"
            text[10:10 + len(copy)] = copy
        want = {i for i, item in enumerate(items) if similar(text, item)}
        assert {p.item for p in index.search(" ".join(text).encode())} == want
        hits += len(want)
    assert hits > 20


def test_a_very_long_repetitive_text_needs_little_memory():
    index = SeedIndex([b"same " * 200, b"same " * 150 + b"other"])
    text = b"same " * 1_000_000
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    found = index.search(text)
    assert [p.item for p in found] == [0, 1]
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 1 << 20


def test_short_items_are_reported_but_drop_no_document(spark, documents):
    benchmark = spark.createDataFrame([("q1", "yes"), ("q2", " ".join(map(str, range(20))))],
                                      "item_id string, text string")
    docs = documents([(1, "yes it is"), (2, " ".join(map(str, range(30)))), (3, None)])
    assert {(r[0], r[1]) for r in benchmark_passages(docs, benchmark).collect()} == {(1, "q1"), (2, "q2")}
    assert {r[0] for r in without_benchmark(docs, benchmark).collect()} == {1, 3}
