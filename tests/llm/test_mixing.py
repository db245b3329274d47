from pyspark.sql import functions as F

from storefold.llm.mixing import mix_documents, mixing_plan, source_targets, times_taken, with_plan


def targets(spark, rows, **options):
    df = spark.createDataFrame(rows, "source string, source_size long")
    return {r["source"]: r["target"] for r in source_targets(df, **options).collect()}


def test_targets_follow_weights_until_a_source_is_full(spark):
    # 1.5 x 1600 words: a is full at 200; b and c share the other 2200 as 2 : 1, but c
    # stops at 600, and b takes what is left.
    found = targets(spark, [("a", 100), ("b", 1200), ("c", 300)])
    assert found == {"a": 200.0, "b": 1600.0, "c": 600.0}
    # The names decide the weights, and null comes last.
    found = targets(spark, [(None, 1000), ("B", 1000), ("a", 1000)], budget=0.8)
    assert found == {"B": 1500.0, "a": 600.0, None: 300.0}


def test_targets_of_no_words(spark):
    assert targets(spark, []) == {}
    assert targets(spark, [("a", 0), ("b", 0)]) == {"a": 0.0, "b": 0.0}


def test_words_taken_come_near_the_target(spark, documents):
    docs = documents([(i, "word " * (1 + i % 50), f"s{i % 3}" if i % 7 else None)
                      for i in range(3000)])
    sized, plan = mixing_plan(docs)
    rows = with_plan(sized, plan).withColumn("taken", F.col("size") * times_taken("draw_key"))
    assert rows.where("taken > 2 * size").count() == 0
    for r in rows.groupBy("source").agg(F.sum("taken").alias("taken"),
                                        F.first("target").alias("target")).collect():
        assert abs(r["taken"] - r["target"]) < 0.02 * r["target"]


def test_mixed_documents_keep_their_columns_and_repeat(spark, documents):
    docs = documents([(1, "a b c", "x"), (2, None, "x"), (3, "", None), (3, "", None),
                      (None, "d e", "y")]).withColumn("plan_rate", F.lit("own"))
    mixed = mix_documents(docs)
    assert mixed.schema == docs.schema
    assert mixed.exceptAll(mix_documents(docs)).count() == 0
    counts = {(r["doc_id"], r["text"]): r["count"] for r in mixed.groupBy("doc_id", "text").count()
              .collect()}
    assert set(counts) <= {(1, "a b c"), (2, None), (3, ""), (None, "d e")}
    assert all(n <= 4 for n in counts.values())
    assert mix_documents(docs.limit(0)).count() == 0
