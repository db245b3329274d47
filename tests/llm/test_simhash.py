import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from storefold.llm.simhash import near_duplicates, near_links, one_per_group, text_fingerprint
from storefold.llm.components import connected_components


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(
        {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_its_definition():
    for text in ("", " \n", "One", "One two", "Ärger UND Äpfel", "a b c d e f\tg\x1ch " * 9):
        assert text_fingerprint(text.encode(), 3) % (1 << 64) == slow_fingerprint(text)
    assert text_fingerprint(None, 3) == 0


def groups_by_force(codes, bits):
    root = list(range(len(codes)))
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(codes):
        for j, b in enumerate(codes[:i]):
            if (a ^ b).bit_count() <= bits:
                root[max(find(i), find(j))] = min(find(i), find(j))
    return [find(i) for i in range(len(codes))]


def test_links_connect_what_all_pairs_connect(spark):
    # Clusters around a few centres, so that large nodes are split several times.
    draw = random.Random(5)
    centres = [draw.getrandbits(64) for _ in range(4)]
    codes = sorted({draw.choice(centres) ^ sum(1 << draw.randrange(40) for _ in range(draw.randrange(5)))
                    for _ in range(600)} | {draw.getrandbits(64) for _ in range(100)})
    codes = [c & (1 << 64) - 1 for c in codes]
    signed = [int(np.uint64(c).view(np.int64)) for c in codes]
    prints = spark.createDataFrame([(c,) for c in signed], "print long")
    want = groups_by_force(codes, 2)
    assert len(set(want)) > 50
    for members in (4096, 40):
        roots = {r["node"]: r["root"] for r in
                 connected_components(near_links(prints, 2, members)).collect()}
        found = {}
        for code, group in zip(signed, want):
            found.setdefault(group, set()).add(roots.get(code, code))
        assert all(len(names) == 1 for names in found.values())
        assert len({min(names) for names in found.values()}) == len(found)


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 80)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {
        **{i: 0 for i in range(1, 61)}, **{100 + i: 100 for i in range(1, 80)}}


def test_odd_documents(spark, documents):
    same = "the same words in both of these texts"
    docs = documents([(5, same), (3, same.upper()), (3, same), (None, same), (8, None), (7, " "),
                      (9, "something else entirely is written here")]).withColumn("print", F.lit(1))
    found = {(r["doc_id"], r["component"]) for r in near_duplicates(docs).collect()}
    assert found == {(5, 3), (3, 3), (None, 3), (8, 7), (7, 7), (9, 9)}
    kept = one_per_group(docs)
    assert kept.schema == docs.schema
    assert near_duplicates(docs.limit(0)).count() == 0
    assert kept.where("doc_id is not null").count() <= 3 and kept.count() == 3


def test_different_texts_with_one_id_both_count(spark, documents):
    first, second = "a story about ships on the northern sea", "how to bake bread without any yeast"
    docs = documents([(1, first), (5, first.upper()), (5, second), (5, second), (7, second)])
    assert sorted((r["doc_id"], r["text"]) for r in one_per_group(docs).collect()) == [
        (1, first), (5, second)]


def test_one_per_group_with_text_ids(spark):
    docs = spark.createDataFrame([("b", "one two three four"), ("a", "one two three four"),
                                  ("c", "quite another text than that"), (None, "a third text without id")],
                                 "name string, text string")
    kept = one_per_group(docs, id_col="name").collect()
    assert sorted(str(r["name"]) for r in kept) == ["None", "a", "c"]
