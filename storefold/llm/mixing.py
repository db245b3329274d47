"""Mix text sources to target weights by repeating or thinning their documents.

The words of each source are added up and a target is set for it. Target over
size is the source's repetition rate: each document is taken floor(rate) times,
and once more if a draw seeded by its own hash falls below the fraction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.llm.common import count_words, free_name, numbered, saved, table

# Sources in code-point order weigh these in turn.
WEIGHTS = (5, 2, 1)
# Words of the mix as a share of all words.
BUDGET = 1.5
# No source is repeated more often than this.
MAX_RATE = 2.0
# Seeds tried per source; the draw whose words come nearest to the target is used.
SEEDS = 16


def _draw(key: Column | str, seed: int | Column) -> Column:
    """A number in [0, 1) that depends only on the document and the seed."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.pmod(F.xxhash64(key, seed), F.lit(1 << 53)) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   budget: float = BUDGET, max_rate: float = MAX_RATE) -> DataFrame:
    """Add ``target`` to a table of (source, source_size).

    Sources take ``weights`` in turn by code point, null last, and share
    ``budget`` times all words by weight. A target stops at ``max_rate`` times
    the source's size; what is left over is shared again by weight among the
    other sources, until no target is above its limit. An empty source gets 0.
    """
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        (F.col("row") % len(weights) + 1).cast("int"))
    ranked = numbered(sizes.withColumn("nameless", F.col("source").isNull()),
                      ["nameless", "source"], [], "ranked-sources")
    ranked = saved(ranked.select("source", "source_size", turn.alias("weight"),
                                 (F.col("source_size") * max_rate).alias("most")), "weights")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    per_weight = 0.0
    while True:
        # Sources that are full at this level stay full: the level only rises.
        full = F.col("most") <= F.col("weight") * per_weight
        taken, open_weight = ranked.agg(
            F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        level = (total * budget - taken) / open_weight if open_weight else per_weight
        if level <= per_weight:
            break
        per_weight = level
    return ranked.select("source", "source_size",
                         F.least("most", F.col("weight") * per_weight).alias("target"))


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: Sequence[float] = WEIGHTS,
                budget: float = BUDGET, max_rate: float = MAX_RATE) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and one row per source that says how to repeat them.

    The first table has (id, source, size, draw_key), the second (source,
    source_size, target, rate, seed).
    """
    sized = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              count_words(text_col).alias("size"),
                              F.xxhash64(id_col, text_col).alias("draw_key")), "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rated = saved(source_targets(sizes, weights, budget, max_rate).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
        .otherwise(0.0)), "rates")
    part = F.col("rate") - F.floor("rate")
    extra = with_plan(sized, rated).groupBy("source").agg(F.array(*[
        F.sum(F.when(_draw("draw_key", s) < part, F.col("size")).otherwise(0))
        for s in range(SEEDS)]).alias("extra"))
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    # The nearest draw comes first; equal ones by their number.
    nearest = F.array_min(F.transform("extra", lambda x, i: F.struct(
        F.abs(x - wanted).alias("off"), i.alias("seed"))))["seed"]
    plan = with_plan(extra, rated).select("source", "source_size", "target", "rate",
                                          nearest.alias("seed"))
    return sized, saved(plan, "mixing-plan")


def with_plan(rows: DataFrame, plan: DataFrame, source_col: str = "source") -> DataFrame:
    """Join rows with the row of their source; null is a source of its own."""
    return (rows.join(plan.withColumnRenamed("source", "plan_source"),
                      F.col(source_col).eqNullSafe(F.col("plan_source"))).drop("plan_source"))


def times_taken(draw_key: Column | str, rate: str = "rate", seed: str = "seed") -> Column:
    """How often the mix takes a document, from the rate and seed of its source."""
    again = _draw(draw_key, F.col(seed)) < F.col(rate) - F.floor(rate)
    return (F.floor(rate) + again.cast("int")).cast("int")


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source", weights: Sequence[float] = WEIGHTS,
                  budget: float = BUDGET, max_rate: float = MAX_RATE) -> DataFrame:
    """The mixed collection: ``docs`` with each row as often as the mix takes it.

    Documents without words follow the rate of their source as well. Rows with
    equal id and text are taken equally often. All columns stay as they are.
    """
    _, plan = mixing_plan(docs, id_col, text_col, source_col, weights, budget, max_rate)
    mine = [free_name(docs, c) for c in ("plan_rate", "plan_seed", "plan_source_name")]
    rows = docs.join(plan.select(F.col("rate").alias(mine[0]), F.col("seed").alias(mine[1]),
                                 F.col("source").alias(mine[2])),
                     docs[source_col].eqNullSafe(F.col(mine[2])))
    copies = times_taken(F.xxhash64(id_col, text_col), mine[0], mine[1])
    copy = free_name(docs, "copy_no")
    return (rows.withColumn(copy, F.explode(F.array_repeat(F.lit(0), copies)))
            .select(*[docs[c] for c in docs.columns]))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    sized, plan = mixing_plan(table(spark, folder, "documents"))
    taken = with_plan(sized, plan).withColumn("copies", times_taken("draw_key"))
    return taken.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")
