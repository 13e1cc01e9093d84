"""Mixing sources to target weights: how many copies of each document a training mix takes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sealwright.llm.common import WORD_PATTERN, checkpointed

#: Documents whose fractions one step of the reduction tree combines.
FAN_IN = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, weigh ``weights`` in turn and share ``share`` times all sizes.
    No target exceeds ``most`` times its source's size; the excess goes to the other sources by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    weighted = weighted.withColumn("most", most * F.col("source_size"))
    # Sources fill up in order of most / weight; one is full if an even share of what is left would exceed its most.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    weighted = weighted.withColumn("level", left / open_weight)
    weighted = weighted.withColumn("full", F.col("level") * F.col("weight") >= F.col("most"))
    level = F.min_by(F.when(~F.col("full"), F.col("level")), F.when(~F.col("full"), F.col("most") / F.col("weight"))).over(everything)
    return weighted.withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(level * F.col("weight"))).select("source", "source_size", "target")


def _combine(state: Column, unit: Column, seed: int) -> Column:
    """Pivotal step: move mass between the open unit and the next one until one of them is integral.

    Mass is moved in words (size times probability), so the expected copies of each unit and the words of
    both together stay the same.
    """
    a, b = state["open"], unit
    up_a = F.least(1 - a["p"], b["p"] * b["size"] / a["size"])
    down_a = F.least(a["p"], (1 - b["p"]) * b["size"] / a["size"])
    drawn = F.pmod(F.xxhash64(a["id"], b["id"], F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    change = F.when(drawn * (up_a + down_a) < down_a, up_a).otherwise(-down_a)
    unit_of = lambda u, p: F.struct(u["size"].alias("size"), u["id"].alias("id"), u["whole"].alias("whole"), p.alias("p"))
    near = lambda p: F.when(p < 1e-9, F.lit(0.0)).when(p > 1 - 1e-9, F.lit(1.0)).otherwise(p)
    new_a, new_b = unit_of(a, near(a["p"] + change)), unit_of(b, near(b["p"] - change * a["size"] / b["size"]))
    settled = new_a["p"].isin(0.0, 1.0)
    return F.struct(
        F.when(settled, new_b).otherwise(new_a).alias("open"),
        F.array_append(state["done"], F.when(settled, new_a).otherwise(new_b)).alias("done"),
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken, copies``.

    ``size`` counts the words of the text (null: 0).  Each document of a source should be taken
    ``target / source_size`` times: the whole part for certain, the fraction by pivotal dependent rounding.
    Fractions are combined along a reduction tree of groups of about ``FAN_IN`` documents, a level per
    job; each group leaves one open fraction for the next level.  A source's last open fraction is rounded
    to the nearer whole number, so its words differ from its target by at most half of one document.
    Draws are hashes of the ids and ``seed``: reruns agree.  Documents without words are taken 0 times.
    A null source is a source of its own.  An empty table gives no rows.
    """
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    rows = checkpointed(docs.select(F.col(id_col).alias("doc_id"), words.alias("size"), F.col(source_col).alias("source")))
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum((F.col("size") > 0).cast("long")).alias("n"))
    targets = source_targets(sources.drop("n"), weights, share, most).withColumnRenamed("source", "name")
    targets = checkpointed(targets.join(sources.select(F.col("source").alias("s"), "n"), F.col("name").eqNullSafe(F.col("s"))).drop("s"))
    rate = F.col("target") / F.col("source_size")
    sized = rows.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    empty = sized.filter("size = 0").select("doc_id", "size", "source", F.lit(0).cast("long").alias("copies"))

    unit = F.struct("size", F.col("doc_id").alias("id"), F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("p"))
    units = sized.filter("size > 0").select("source", "n", unit.alias("unit"))
    largest = targets.agg(F.max("n")).first()[0] or 0
    settled, level = [], 0
    while True:
        level += 1
        groups = F.ceil(F.col("n") / FAN_IN)
        units = units.withColumn("group", F.pmod(F.xxhash64("unit.id", F.lit(seed + level)), groups))
        gathered = units.groupBy("source", "group").agg(F.sort_array(F.collect_list("unit"), asc=False).alias("units"), F.first("n").alias("n"))
        start = F.struct(F.element_at("units", 1).alias("open"), F.slice("units", 1, 0).alias("done"))
        folded = F.aggregate(F.slice("units", 2, F.size("units")), start, lambda state, unit: _combine(state, unit, seed + level))
        folded = checkpointed(gathered.select("source", "n", folded.alias("state")))
        settled.append(folded.select("source", F.explode("state.done").alias("unit")))
        units = folded.select("source", F.ceil(F.col("n") / FAN_IN).alias("n"), F.col("state.open").alias("unit"))
        if largest <= FAN_IN:
            break
        largest = -(-largest // FAN_IN)
    settled.append(units.select("source", "unit"))
    done = reduce(DataFrame.unionByName, settled)
    done = done.select(F.col("unit.id").alias("doc_id"), F.col("unit.size").alias("size"), "source", (F.col("unit.whole") + F.round("unit.p").cast("long")).alias("copies"))
    return done.unionByName(empty).join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )
