"""Even shards that keep linked documents together: balanced label propagation.

Documents that share a link key are neighbours. Each starts in a shard drawn
from its id. In every round, the bytes of each link key are added up per shard,
and neighbours that are apart ask to move to the shard that holds most of them. A
shard takes newcomers up to its quota: what leaves it in the same round plus its
free room. Neighbours that find a shard full ask for another one in the next round.
At the end only what a shard holds beyond the mean moves on to shards with room left:
single documents before linked ones, and small before large.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefold.llm.common import free_name, numbered, saved, table

SHARDS = 8
# Rounds end sooner if no neighbours are apart any more.
ROUNDS = 8
# A shard may outgrow the mean by this share in the rounds; the last step evens it out.
SLACK = 0.1


def _draw(*cols) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 53)) / F.lit(float(1 << 53))


def _sizes(df: DataFrame, size: str, shards: int) -> list[int]:
    """Total size per shard."""
    found = {r[0]: r[1] for r in df.groupBy("shard").agg(F.sum(size)).collect()}
    return [found.get(s, 0) for s in range(shards)]


def _pick(values: Sequence, shard: str) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), F.col(shard) + 1)


def _wishes(parts: DataFrame, is_open: list[bool]) -> DataFrame:
    """(link, wish) of the neighbours that are apart.

    They choose the shard that holds most of their bytes among those with room, or
    else one drawn by the link key.
    """
    free = [s for s, o in enumerate(is_open) if o]
    drawn = F.element_at(F.array(*map(F.lit, free)), F.pmod(F.xxhash64("link"), F.lit(len(free))).cast("int") + 1)
    held = parts.groupBy("link", "shard").agg(F.sum("held").alias("held"))
    # Equal sizes are decided by a draw per link key, so that ties spread.
    most = F.max(F.struct(_pick(is_open, "shard").alias("open"), "held", F.xxhash64("link", "shard"), "shard"))
    return (held.groupBy("link").agg(most.alias("most"), F.count("*").alias("places"))
            .where("places > 1")
            .select("link", F.when(F.col("most.open"), F.col("most.shard")).otherwise(drawn).alias("wish")))


def _gather(parts: DataFrame, others: list[int], rounds: int) -> DataFrame:
    """Move neighbours towards each other; ``others`` is the size of what stays in each shard."""
    shards = len(others)
    for turn in range(rounds):
        now = [a + b for a, b in zip(others, _sizes(parts, "held", shards))]
        room = sum(now) / shards * (1 + SLACK)
        wishes = saved(_wishes(parts, [n <= room for n in now]), "wishes")
        asked = saved(parts.join(wishes, "link", "left").withColumn("wish", F.coalesce("wish", "shard")), "asked")
        # At most shards x shards rows.
        flows = asked.where("shard <> wish").groupBy("shard", "wish").agg(F.sum("held")).collect()
        if not flows:
            break
        out, into = ([sum(f[2] for f in flows if f[end] == s) for s in range(shards)] for end in (0, 1))
        quota = [min(1.0, max(0.0, room - n + o) / i) if i else 1.0 for n, o, i in zip(now, out, into)]
        # Neighbours share the draw of their link key and so move together.
        moves = _draw("link", F.lit(turn)) < _pick(quota, "wish")
        parts = saved(asked.withColumn("shard", F.when(moves, F.col("wish")).otherwise(F.col("shard")))
                      .drop("wish"), "parts")
    return parts


def _even_out(placed: DataFrame, shards: int) -> DataFrame:
    """Move what shards hold beyond the mean to those below it, and number the rows of each shard.

    The rows of each shard stand in line, the ones to keep first. The ends beyond the
    mean, put together, fill the free room of the other shards one after the other.
    """
    sizes = _sizes(placed, "size", shards)
    mean = sum(sizes) / shards
    starts = [0, *accumulate(sizes)][:-1]
    surplus = [0.0, *accumulate(max(0.0, s - mean) for s in sizes)][:-1]
    filled = list(accumulate(max(0.0, mean - s) for s in sizes))
    line = numbered(placed, ["shard", "spare", F.desc("size"), "link", "id"], ["size"], "lined-up") \
        .withColumnRenamed("shard", "came_from")
    # The middle of a document decides, so each cut falls on the nearest border.
    beyond = F.col("size_before") + F.col("size") / 2 - _pick(starts, "came_from") - F.lit(mean)
    spot = beyond + _pick(surplus, "came_from")
    free = [s for s in range(shards) if sizes[s] < mean] or [0]
    to = F.lit(free[-1])
    for s in reversed(free[:-1]):
        to = F.when(spot < filled[s], s).otherwise(to)
    cut = saved(line.withColumn("shard", F.when(beyond > 0, to).otherwise(F.col("came_from"))), "evened-out")
    # Rows with the same old and new shard are neighbours in line: at most shards x shards runs.
    runs = cut.groupBy("came_from", "shard").agg(F.min("row").alias("first_row"), F.count("*").alias("n"))
    ahead = Window.partitionBy("shard").orderBy("came_from").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("ahead", F.coalesce(F.sum("n").over(ahead), F.lit(0))).drop("n")
    return cut.join(F.broadcast(runs), ["came_from", "shard"]).withColumn(
        "slot", F.col("row") - F.col("first_row") + F.col("ahead"))


def balanced_shards(docs: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Add ``shard`` and ``slot`` to a table of (id, link, size).

    Shard sizes differ by a few of the smaller documents; slots number the rows of a
    shard from 0 without gaps. Documents with the same non-null ``link`` are
    neighbours; null links join nothing. Neighbours too large for one shard stay
    spread over all. Repeated rows are placed like any other.
    """
    started = docs.withColumn("start", F.floor(_draw("id", "link", F.lit(-1)) * shards).cast("int"))
    sizes = _sizes(started.withColumnRenamed("start", "shard"), "size", shards)
    parts = saved(started.where("link IS NOT NULL").groupBy("link", "start").agg(
        F.sum("size").alias("held"), F.count("*").alias("n")), "held")
    groups = parts.groupBy("link").agg(F.sum("n").alias("n"), F.sum("held").alias("held")).where(
        (F.col("n") > 1) & (F.col("held") <= sum(sizes) / shards))
    parts = saved(parts.join(groups.select("link"), "link").select(
        "link", "start", F.col("start").alias("shard"), "held"), "parts")
    others = [a - b for a, b in zip(sizes, _sizes(parts, "held", shards))]
    gathered = _gather(parts, others, rounds).select("link", "start", "shard")
    placed = started.join(gathered, ["link", "start"], "left").select(
        *docs.columns, F.coalesce("shard", "start").alias("shard"), F.col("shard").isNull().alias("spare"))
    return _even_out(saved(placed, "placed"), shards).select(*docs.columns, "shard", "slot")


def text_facts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               *kept: str) -> DataFrame:
    """(id, link, size, crc): equal texts share a link key; null counts as empty text.

    Size is the number of UTF-8 bytes plus 1. Columns ``kept`` are added as they are.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("link"),
                       (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("crc"), *kept)


def sharded_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` in all their columns, with the ``shard`` and ``slot`` of every row.

    Underscores are added to these names where ``docs`` already has them.
    """
    key = free_name(docs, "row_key")
    # Written once, so that the keys of the rows stay the same.
    keyed = saved(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")
    places = balanced_shards(saved(text_facts(keyed, id_col, text_col, key), "text-facts"))
    return keyed.join(places.select(key, *[F.col(c).alias(free_name(docs, c))
                                           for c in ("shard", "slot")]), key).drop(key)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with shards of nearly equal bytes."""
    return shard_rows(table(spark, folder, "documents"))


def shard_rows(docs: DataFrame) -> DataFrame:
    """Place documents in shards by bytes and report where each one lies."""
    return balanced_shards(saved(text_facts(docs), "text-facts")).select(
        F.col("id").alias("doc_id"), "size", F.col("crc").alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
