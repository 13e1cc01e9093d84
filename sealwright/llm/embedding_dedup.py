"""Near-duplicate vectors: tiles ordered by principal component, compared until a bound rules pairs out."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealwright.llm.common import checkpointed
from sealwright.llm.components import connected_components

#: Vectors in a tile, at most; two tiles are compared in one task.
TILE = 4096
#: Dimensions added at a time.
STEP = 16
#: What single precision may add to or take from a cosine; closer pairs are computed in double precision.
SLACK = 1e-5


def _unit(vectors: np.ndarray) -> np.ndarray:
    exact = vectors.astype(np.float64)
    exact = exact / np.abs(exact).max(1, keepdims=True)  # squares of very large or small numbers stay finite
    return exact / np.sqrt((exact * exact).sum(1, keepdims=True))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Axes of the unit vectors, the one with the most weight first; sums of products come from all rows."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            unit = _unit(_matrix(batch.column(0))) if batch.num_rows else np.zeros((0, width))
            total += unit.T @ unit
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.reshape(-1))], ["place", "value"])

    parts = vectors.select("embedding").mapInArrow(products, "place long, value double")
    sums = np.zeros(width * width)
    for row in parts.groupBy("place").agg(F.sum("value").alias("value")).collect():  # width squared rows
        sums[row["place"]] = row["value"]
    values, axes = np.linalg.eigh(sums.reshape(width, width))
    return axes[:, np.argsort(-values, kind="stable")]


def _tiles(vectors: DataFrame, axes: np.ndarray, count: int) -> DataFrame:
    """Vectors in order of their first coordinate, packed as tiles with the ranges of all coordinates."""
    leading = axes[:, 0].tolist()
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    first = F.aggregate(F.zip_with("embedding", F.array(*map(F.lit, leading)), lambda x, a: x * a), F.lit(0.0), lambda s, x: s + x) / norm

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        table = pa.Table.from_batches(rows).combine_chunks() if rows else None
        for k in range(0, table.num_rows if rows else 0, TILE):
            part = table.slice(k, TILE).combine_chunks()
            raw = _matrix(part["embedding"].combine_chunks())
            turned = _unit(raw) @ axes
            packed = [part["key"].to_numpy().tobytes(), part["copies"].to_numpy().tobytes(), raw.tobytes()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part["key"][0].as_py()]), *[pa.array([x], pa.binary()) for x in packed], pa.array([turned.min(0).tolist()]), pa.array([turned.max(0).tolist()])],
                ["tile", "ids", "copies", "vectors", "low", "high"],
            )

    ranged = vectors.withColumn("first", first).repartitionByRange(count, "first", "key").sortWithinPartitions("first", "key")
    schema = "tile long, ids binary, copies binary, vectors binary, low array<double>, high array<double>"
    return ranged.select("key", "copies", "embedding").mapInArrow(pack, schema)


def linked_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs with a cosine of ``least`` or more.

    Products are summed over leading dimensions first.  What the others can add is at most the product of
    the norms of both remainders; pairs that cannot reach ``least`` any more are dropped.
    """
    exact = _unit(left), _unit(right)
    turned = [(x @ axes).astype(np.float32) for x in exact]
    rest = [np.sqrt(np.maximum(np.cumsum((x * x)[:, ::-1], 1)[:, ::-1], 0)) for x in turned]
    rest = [np.concatenate([r, np.zeros((len(r), 1), np.float32)], 1) for r in rest]
    width, done = axes.shape[0], 0
    sums, pairs = np.zeros((len(left), len(right)), np.float32), None
    while done < width:
        upto = min(done + STEP, width)
        if pairs is None:
            sums += turned[0][:, done:upto] @ turned[1][:, done:upto].T
            reach = np.float32(least - SLACK) - np.outer(rest[0][:, upto], rest[1][:, upto])
            open_pairs = sums >= reach
            if upto == width or np.count_nonzero(open_pairs) < open_pairs.size // 50:
                pairs = np.nonzero(open_pairs)
                sums = sums[pairs]
        else:
            sums = sums + np.einsum("ij,ij->i", turned[0][pairs[0], done:upto], turned[1][pairs[1], done:upto])
            keep = sums >= np.float32(least - SLACK) - rest[0][pairs[0], upto] * rest[1][pairs[1], upto]
            pairs, sums = (pairs[0][keep], pairs[1][keep]), sums[keep]
        done = upto
    close = np.flatnonzero(np.abs(sums - least) <= 2 * SLACK)
    precise = np.ones(len(sums), bool)
    raw = left.astype(np.float64), right.astype(np.float64)
    for k in range(0, len(close), 1 << 16):
        some = close[k : k + (1 << 16)]
        a, b = raw[0][pairs[0][some]], raw[1][pairs[1][some]]
        norms = np.sqrt(np.einsum("ij,ij->i", a, a)) * np.sqrt(np.einsum("ij,ij->i", b, b))
        precise[some] = np.einsum("ij,ij->i", a, b) / norms >= least
    return pairs[0][precise], pairs[1][precise]


def _smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that links ``a``-``b`` lead to."""
    label = np.arange(n)
    while len(a):
        before = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if (label == before).all():
            break
    return label


def _compare_tiles(axes: np.ndarray, least: float):
    """Compare the two tiles of a group: how many links each vector has there, and links that connect them."""

    def compare(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["side"])
        sides = [(np.frombuffer(r["ids"], np.int64), np.frombuffer(r["copies"], np.int64), np.frombuffer(r["vectors"], np.float32).reshape(-1, len(axes))) for r in rows]
        same = len(sides) == 1
        (ids, copies, left), (other_ids, other_copies, right) = sides[0], sides[-1]
        a, b = linked_pairs(left, right, axes, least)
        if same:
            a, b = a[a < b], b[a < b]
            everyone, weights, b_place = ids, copies, b
        else:
            everyone, weights, b_place = np.concatenate([ids, other_ids]), np.concatenate([copies, other_copies]), b + len(ids)
        n = len(everyone)
        links = np.bincount(a, weights[b_place], n) + np.bincount(b_place, weights[a], n)
        label = _smallest_reachable(n, a, b_place)
        linked = np.flatnonzero(links)
        return pa.table({"key": everyone[linked], "other": everyone[label[linked]], "n": links[linked].astype(np.int64)})

    return compare


def near_vectors(vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Vectors with a cosine of ``least`` or more, in double precision, are linked.  ``component_id`` is the
    smallest id reachable over links, itself included; the vector with that id is kept.  Vectors that are
    null, all zero, or hold null or non-finite numbers have no links, and vectors of different lengths have
    none with each other.  A vector without an id counts as any other, but is never the smallest, and its
    ``kept`` is null.  An empty table gives no rows.

    Equal vectors form a class, which is compared once, under a key of its own.  Every pair of tiles is
    compared unless the ranges of their coordinates lie too far apart.  Tasks return counts and connecting
    links only, so a crowd of similar vectors never leaves a task as pairs.  The work still grows with the
    square of the number of distinct vectors.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<float>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter(F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)))
    classes = usable.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    classes = checkpointed(classes.withColumn("key", F.monotonically_increasing_id()))
    compared = None
    for width, count in classes.groupBy(F.size("embedding")).count().collect():  # one row per length
        own = classes.filter(F.size("embedding") == width).select("key", "copies", "embedding")
        found = _links_of_width(own, width, count, least)
        compared = found if compared is None else compared.unionByName(found)
    if compared is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    compared = checkpointed(compared)
    counts = compared.groupBy("key").agg(F.sum("n").alias("n"))
    components = checkpointed(connected_components(compared.select(F.col("key").alias("a"), F.col("other").alias("b"))))
    smallest = components.join(classes.select("key", "first_id"), F.col("id") == F.col("key")).groupBy("component").agg(F.min("first_id").alias("smallest"))
    named = components.join(smallest, "component").select(F.col("id").alias("key"), "smallest")
    placed = classes.join(counts, "key", "left").join(named, "key", "left")
    placed = placed.select("embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("smallest", "first_id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(placed, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def _links_of_width(vectors: DataFrame, width: int, count: int, least: float) -> DataFrame:
    """``key, other, n`` for vectors of one length, from every pair of tiles that can hold links."""
    axes = principal_axes(vectors, width)
    tiles = checkpointed(_tiles(vectors, axes, -(-count // TILE)))
    # Linked vectors differ by at most ``reach`` in their first coordinate, so their tiles meet in a cell of it.
    reach = (2 - 2 * least + SLACK) ** 0.5
    cell = lambda ends, k: F.floor(F.element_at(ends, 1) / reach) + k
    ranges = tiles.select("tile", "low", "high", F.explode(F.sequence(cell("low", 0), cell("high", 0))).alias("cell"))
    partners = tiles.select(F.col("tile").alias("i"), F.col("low").alias("low_i"), F.col("high").alias("high_i"), F.explode(F.sequence(cell("low", -1), cell("high", 1))).alias("cell"))
    gap = F.zip_with(F.arrays_zip("low", "high"), F.arrays_zip("low_i", "high_i"), lambda x, y: F.greatest(x["low"] - y["high_i"], y["low_i"] - x["high"], F.lit(0.0)))
    apart = F.aggregate(gap, F.lit(0.0), lambda s, g: s + g * g)
    near = ranges.join(partners, "cell").filter("i <= tile").filter(apart <= reach**2).select("i", "tile").distinct()
    sides = F.when(F.col("i") == F.col("tile"), F.array(F.col("i"))).otherwise(F.array("i", "tile"))
    wanted = near.select("i", F.col("tile").alias("j"), F.posexplode(sides).alias("side", "tile"))
    return wanted.join(tiles.drop("low", "high"), "tile").groupBy("i", "j").applyInArrow(_compare_tiles(axes, least), "key long, other long, n long")
