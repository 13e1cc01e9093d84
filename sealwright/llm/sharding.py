"""Sharding by balanced label propagation: copies of a text gather in one shard while shards stay even."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sealwright.llm.common import checkpointed, with_rank

#: Requests to move into a shard are admitted in this many hash buckets.
BUCKETS = 1024
#: At most about this many rows of a group are numbered in one task.
ROWS_PER_BUCKET = 20_000


def _loads(cells: DataFrame, capacity: DataFrame) -> DataFrame:
    """Free places of each shard: one row per shard."""
    used = cells.groupBy("shard").agg(F.sum("n").alias("used"))
    return capacity.join(F.broadcast(used), "shard", "left").select("shard", (F.col("places") - F.coalesce("used", F.lit(0))).alias("free"))


def _propagate(cells: DataFrame, free: DataFrame) -> DataFrame:
    """One round: each group's documents ask for the open shard that holds most of the group; quotas decide.

    ``cells`` counts documents by group and shard, so a group has at most one row per shard.  Both ``free``
    and the totals by bucket are bounded by the number of shards and are broadcast.
    """
    group = Window.partitionBy("group")
    weight = F.struct("n", F.xxhash64("group", "shard").alias("tie"), "shard")
    known = cells.join(F.broadcast(free), "shard").withColumn("weight", weight)
    known = known.withColumn("best", F.max(F.when(F.col("free") > 0, F.col("weight"))).over(group))
    moves = F.col("best").isNotNull() & (F.col("best") > F.col("weight"))
    asked = known.select(
        "group", "shard", "n", F.when(moves, F.col("best.shard")).alias("to"), F.pmod(F.xxhash64("group"), F.lit(BUCKETS)).alias("bucket")
    )
    order = Window.partitionBy("to").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    quotas = asked.filter("to is not null").groupBy("to", "bucket").agg(F.sum("n").alias("wanted"))
    quotas = quotas.withColumn("before", F.coalesce(F.sum("wanted").over(order), F.lit(0)))
    quotas = quotas.join(F.broadcast(free.withColumnRenamed("shard", "to")), "to")
    quotas = quotas.select("to", "bucket", "wanted", F.greatest(F.lit(0), F.least("wanted", F.col("free") - F.col("before"))).alias("admitted"))
    inside = Window.partitionBy("to", "bucket").orderBy("n", "group", "shard").rowsBetween(Window.unboundedPreceding, -1)
    asked = asked.withColumn("ahead", F.coalesce(F.sum("n").over(inside), F.lit(0)))
    moved = F.when(F.col("admitted") > F.col("ahead"), F.least("n", F.col("admitted") - F.col("ahead"))).otherwise(0)
    asked = asked.join(F.broadcast(quotas), ["to", "bucket"], "left").withColumn("moved", moved)
    parts = F.array(
        F.struct(F.col("shard"), (F.col("n") - F.col("moved")).alias("n")), F.struct(F.col("to").alias("shard"), F.col("moved").alias("n"))
    )
    return (
        asked.select("group", F.explode(parts).alias("part")).select("group", "part.*").filter("n > 0")
        .groupBy("group", "shard").agg(F.sum("n").alias("n"))
    )


def _starting_ends(places: list[int], linked: int, large: int) -> list[int]:
    """How many linked documents start in each shard and those before it.

    The first shards are filled with the ``large`` documents whose groups exceed a shard; the others get even
    parts of the rest and keep room for groups to gather.
    """
    ends = list(accumulate(places))
    full = next((e for e in ends if e >= large), 0) if large else 0
    rest, room = max(0, linked - full), max(1, ends[-1] - full)
    return [min(e, linked) if e <= full else min(full, linked) + rest * (e - full) // room for e in ends]


def balanced_shards(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    The law is ``rows``: shards hold equally many documents, or one more.  Documents with equal texts are
    linked.  Linked documents start group by group: groups larger than a shard fill as many as they need, and
    the others are dealt evenly.  Groups cut between shards then move by label propagation towards the shard
    that holds most of them, as far as it has room, until a round moves nothing.  Unlinked documents take the
    free places.

    ``size`` is the text's UTF-8 bytes plus 16.  A null text has size 16, the checksum of no bytes, and no
    links.  Rows with a repeated id are placed one by one.  An empty table gives no rows.
    """
    text = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    rows = checkpointed(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.when(F.col(text_col).isNotNull(), F.md5(text)).alias("group"),
    ))
    spark, total = docs.sparkSession, rows.count()
    per_task = max(1, -(-total // ROWS_PER_BUCKET))
    places = [total // shards + (s < total % shards) for s in range(shards)]
    capacity = spark.range(shards).select(
        F.col("id").cast("int").alias("shard"), (F.lit(total // shards) + (F.col("id") < total % shards).cast("long")).alias("places")
    )

    groups = rows.filter("group is not null").groupBy("group").agg(F.count("*").alias("copies")).filter("copies > 1")
    large = F.col("copies") > total // shards
    groups = checkpointed(groups.withColumn("part", F.when(large, -1).otherwise(F.pmod(F.xxhash64("group"), F.lit(per_task)))))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    parts = groups.groupBy("part").agg(F.sum("copies").alias("in_part"))
    parts = parts.withColumn("start", F.coalesce(F.sum("in_part").over(earlier(Window.orderBy("part"))), F.lit(0)))
    start = F.col("start") + F.coalesce(F.sum("copies").over(earlier(Window.partitionBy("part").orderBy("group"))), F.lit(0))
    sums = groups.agg(F.coalesce(F.sum("copies"), F.lit(0)), F.coalesce(F.sum(F.when(large, F.col("copies"))), F.lit(0))).first()
    stops = _starting_ends(places, *sums)
    line = lambda numbers: F.array(*[F.lit(e).cast("long") for e in numbers])
    passed = lambda place: F.size(F.filter(line(stops), lambda e: e <= place))
    cells = groups.join(parts, "part").withColumn("start", start).withColumn("stop", F.col("start") + F.col("copies"))
    cells = cells.withColumn("shard", F.explode(F.sequence(passed(F.col("start")), passed(F.col("stop") - 1))))
    inside = F.least("stop", F.get(line(stops), F.col("shard"))) - F.greatest("start", F.get(line([0, *stops[:-1]]), F.col("shard")))
    cells = checkpointed(cells.select("group", "shard", inside.alias("n")).filter("n > 0"))
    # Every move brings a group closer together, which the sum of squares tells.
    gathered = lambda: cells.agg(F.sum(F.col("n").cast("decimal(38,0)") * F.col("n"))).first()[0]
    before, now = None, gathered()
    while now != before:
        cells = checkpointed(_propagate(cells, _loads(cells, capacity)))
        before, now = now, gathered()

    free = {r["shard"]: r["free"] for r in _loads(cells, capacity).collect()}  # one row per shard
    ends = [sum(free[s] for s in range(k + 1)) for k in range(shards)]
    placed = cells.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("shard", "n"))).alias("cells"), F.sum("n").alias("copies"))
    linked = rows.join(checkpointed(placed), "group", "left")  # stored, so that Spark can split it for a common text
    buckets = F.greatest(F.lit(1), F.ceil(F.coalesce("copies", F.lit(total)) / ROWS_PER_BUCKET))
    key = F.when(F.col("copies").isNotNull(), F.col("group"))
    linked = checkpointed(linked.withColumn("group", key))
    ranked = with_rank(linked, ["group"], "doc_id", buckets, "rank")
    by_cell = F.aggregate(
        "cells", F.struct(F.col("rank").alias("left"), F.lit(-1).alias("shard")),
        lambda a, c: F.struct((a["left"] - c["n"]).alias("left"), F.when((a["left"] >= 0) & (a["left"] < c["n"]), c["shard"]).otherwise(a["shard"]).alias("shard")),
    )["shard"]
    by_place = F.size(F.filter(line(ends), lambda e: e <= F.col("rank")))
    sharded = checkpointed(ranked.select("doc_id", "size", "text_crc32", F.when(F.col("group").isNull(), by_place).otherwise(by_cell).cast("int").alias("shard")))
    return with_rank(sharded, ["shard"], "doc_id", max(1, per_task // shards), "slot").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
