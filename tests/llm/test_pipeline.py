import os

import corpus_pipeline
from storefold.llm.common import saved


def test_stages_keep_their_promises(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = saved(stage(spark, docs, odd), "stage")
        assert after.columns == docs.columns
        if name != "source mix":
            assert after.exceptAll(docs).count() == 0
        docs = after
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    dealt = saved(corpus_pipeline.deal_shards(spark, docs, odd), "stage")
    assert dealt.columns == [*docs.columns, "shard", "slot"]
    whole = dealt.drop("shard", "slot")
    assert whole.exceptAll(docs).count() == 0 and whole.count() == counts[4]
    assert dealt.select("shard", "slot").distinct().count() == counts[4]
