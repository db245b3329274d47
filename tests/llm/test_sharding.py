import zlib

from pyspark.sql import functions as F

from storefold.llm.sharding import balanced_shards, shard_rows, text_facts


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark, documents):
    rows = [(i, f"text {i} " * (1 + i % 9)) for i in range(1500)]
    rows += [(2000 + i, f"copied {i % 40} " * 5) for i in range(400)]
    found = shard_rows(documents(rows)).collect()
    texts = dict(rows)
    sizes, slots, homes = {}, {}, {}
    for r in found:
        text = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        homes.setdefault(text, set()).add(r["shard"])
    assert sorted(sizes) == list(range(8)) and len(found) == 1900
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in found)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # Only groups at one of the seven cuts may be split.
    assert sum(len(h) > 1 for h in homes.values()) <= 7


def test_a_group_larger_than_a_shard_is_split(spark, documents):
    found = shard_rows(documents([(i, "same text" if i % 2 else f"other {i:04}") for i in range(800)]))
    sizes = [r[1] for r in found.groupBy("shard").agg(F.sum("size")).collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 24


def test_small_groups_stay_whole_beside_a_large_one(spark, documents):
    rows = [(i, f"group {i % 1000:04}") for i in range(4000)]
    rows += [(10000 + i, "large text") for i in range(2000)]
    texts, homes = dict(rows), {}
    for r in shard_rows(documents(rows)).collect():
        homes.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert len(homes.pop("large text")) > 1
    assert sum(len(h) > 1 for h in homes.values()) <= 7


def test_more_rounds_bring_more_neighbours_together(spark, documents):
    facts = text_facts(documents([(i, f"group {i % 300:03}" if i < 1500 else f"single {i}")
                                  for i in range(3000)]))
    split = []
    for rounds in (0, 1, 8):
        found = balanced_shards(facts, rounds=rounds)
        sizes = [r[1] for r in found.groupBy("shard").agg(F.sum("size")).collect()]
        assert len(sizes) == 8 and max(sizes) - min(sizes) <= 30
        split.append(found.groupBy("link").agg(F.count_distinct("shard").alias("n")).where("n > 1").count())
    assert split[0] > 250 > split[1] and split[2] == 0


def test_odd_rows(spark, documents):
    docs = documents([(1, None), (1, None), (None, ""), (None, "ä")]).withColumn("shard", F.lit("x"))
    found = shard_rows(docs).collect()
    assert sorted((r["size"], r["text_crc32"]) for r in found) == [
        (1, 0), (1, 0), (1, 0), (3, zlib.crc32("ä".encode()))]
    assert shard_rows(docs.limit(0)).count() == 0
