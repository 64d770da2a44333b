"""SMOTE: synthetic minority rows interpolated toward near minority neighbours.

Neighbours are exact.  A k-d tree, grown on a sample, puts every minority row
into a box of similar rows; splits on one-hot slots part the categories and
splits on numeric slots part the values.  Each box finds its rows' nearest
neighbours locally with NumPy (``applyInPandas`` per box).  A row then searches
only those other boxes that lie within the distance of its k-th local
neighbour, and the merged lists give the exact k nearest.  No pair list is ever
emitted: a task returns at most k + 1 candidates per row and box.

New rows are drawn from ``spark.range``: each draw index is hashed with the
seed into (row, neighbour, u), so the result does not depend on partitioning.
"""

from __future__ import annotations

import itertools
import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credrisk.functions.columns import seeded_hash, seeded_int, seeded_uniform
from credrisk.operators.ordered import rank_rows
from credrisk.session import stored

# The per-box search functions travel to executors by value, so workers need
# only NumPy and pandas (shipping the package with --py-files works as well).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEIGHBOURS = 5
ROWS_PER_BOX = 1000
# The tree is grown on about this many rows; a box with 10 of them or fewer is not cut again.
SAMPLE_ROWS = 100_000
# Rows that search one box are split over tasks of this size.
SEARCHES_PER_TASK = 20_000


def _grow(x: np.ndarray, size: float, numbers):
    """A k-d tree over the rows of x: (slot, cut, tree up to the cut, tree above it), or a box number.

    Slots of two values (categories) come first: their cut leaves a gap between the boxes on either side.
    """
    if len(x) > size:
        two_values = ((x == x.min(axis=0)) | (x == x.max(axis=0))).all(axis=0)
        slot = int(np.argmax(x.var(axis=0) * np.where(two_values, 100, 1)))
        values = x[:, slot]
        cut = float(np.median(values))
        if cut >= values.max():
            cut = float(values.mean())
        low = values <= cut
        if 0 < low.sum() < len(x):
            return slot, cut, _grow(x[low], size, numbers), _grow(x[~low], size, numbers)
    return next(numbers)


def _boxes(tree, x: np.ndarray) -> np.ndarray:
    """The box number of each row of x."""
    out = np.zeros(len(x), np.int32)
    todo = [(tree, np.arange(len(x)))]
    while todo:
        node, rows = todo.pop()
        if isinstance(node, int):
            out[rows] = node
        else:
            slot, cut, below, above = node
            low = x[rows, slot] <= cut
            todo += [(below, rows[low]), (above, rows[~low])]
    return out


def _outside(low: np.ndarray, high: np.ndarray, box_low: np.ndarray, box_high: np.ndarray) -> np.ndarray:
    """Distance between boxes; a row is a box whose low and high corners are the same."""
    gap = np.maximum(0.0, np.maximum(box_low - high, low - box_high))
    return np.sqrt((gap * gap).sum(axis=-1))


def _nearest(queries: np.ndarray, within: np.ndarray, points: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest points of each query up to a distance, ordered by (query, exact distance, id, index).

    Squared distances are first taken in the fast form |q|^2 + |p|^2 - 2 q.p
    (a matrix product).  Every point within the k-th fast distance plus a
    margin far above that form's rounding error is then measured exactly, so
    the shortlist always holds the true k nearest, ties included.
    """
    points = points.sort_values(["id", "_idx"])
    x = np.stack(points["features"])
    x_sq = np.einsum("ij,ij->i", x, x)
    last = min(k, len(x)) - 1
    found = []
    chunk = max(1, 8_000_000 // len(x))
    for start in range(0, len(queries), chunk):
        some = queries[start:start + chunk]
        some_sq = np.einsum("ij,ij->i", some, some)
        fast = some_sq[:, None] + x_sq[None, :] - 2.0 * (some @ x.T)
        limit = np.minimum(np.partition(fast, last, axis=1)[:, last], within[start:start + chunk] ** 2)
        query, point = np.nonzero(fast <= (limit + 1e-9 * (some_sq + x_sq.max()) + 1e-12)[:, None])
        diff = x[point] - some[query]
        dist = np.sqrt(np.einsum("ij,ij->i", diff, diff))
        order = np.lexsort((point, dist, query))
        query, point, dist = query[order], point[order], dist[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        found.append(pd.DataFrame({"at": query[best] + start, "dist": dist[best],
                                   "nb_id": points["id"].to_numpy()[point[best]],
                                   "nb": points["_idx"].to_numpy()[point[best]]}))
    return pd.concat(found)


def _search_own_box(k: int, low: np.ndarray, high: np.ndarray):
    """Search each distinct vector's own box, and list the other boxes that may hold nearer rows."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        own = int(rows["_box"].iloc[0])
        queries = rows[rows["_place"] == 1]
        x = np.stack(queries["features"])
        found = _nearest(x, np.full(len(x), math.inf), rows, k)
        lists = {c: list(found[c].to_numpy().reshape(len(x), -1)) for c in ("dist", "nb_id", "nb")}
        radius = np.array([d[-1] * (1 + 1e-9) if len(d) == k else math.inf for d in lists["dist"]])
        others = np.flatnonzero(_outside(low[own], high[own], low, high) <= radius.max())
        others = others[others != own]
        hits = np.zeros((len(x), len(others)), bool)
        for i, box in enumerate(others):
            hits[:, i] = _outside(x, x, low[box], high[box]) <= radius
        return pd.DataFrame({"q": queries["_idx"].to_numpy(), "features": queries["features"].to_numpy(), **lists,
                             "radius": radius, "others": [others[hit] for hit in hits]})
    return run


def _search_other_box(k: int):
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({"q": [], "dist": [], "nb_id": [], "nb": []})
        found = _nearest(np.stack(queries["features"]), queries["radius"].to_numpy(), rows, k)
        return found.assign(q=queries["q"].to_numpy()[found["at"]])[["q", "dist", "nb_id", "nb"]]
    return run


def search_boxes(points: DataFrame, k: int, rows_per_box: int, rows: int) -> tuple[DataFrame, DataFrame]:
    """Put rows into boxes and search each box for its own rows.

    Returns the boxed rows, and per distinct vector its k nearest rows in its box (itself included) with
    the other boxes left to search.  Of equal vectors only the first k rows by (id, index) can be among
    anyone's k nearest, so the others are not searched.
    """
    first = Window.partitionBy("features").orderBy("id", "_idx")
    few = (points.select("_idx", F.coalesce("id", F.lit(2 ** 63 - 1)).alias("id"), "features")
           .withColumn("_place", F.row_number().over(first)).where(F.col("_place") <= k))
    share = min(1.0, SAMPLE_ROWS / rows)
    sample = [r["features"] for r in points.select("features").sample(share, seed=0).collect()]
    tree = _grow(np.array(sample), max(10, rows_per_box * share), itertools.count()) if sample else 0

    def place(batches):
        for batch in batches:
            yield batch.assign(_box=_boxes(tree, np.stack(batch["features"])) if len(batch) else [])

    boxed = few.mapInPandas(place, "_idx long, id long, features array<double>, _place int, _box int").checkpoint()
    slots = [F.col("features")[i] for i in range(len(points.select("features").first()[0]))]
    corners = boxed.groupBy("_box").agg(F.array(*map(F.min, slots)).alias("low"),
                                        F.array(*map(F.max, slots)).alias("high")).collect()
    low = np.full((max(r["_box"] for r in corners) + 1, len(slots)), np.inf)  # a box without rows is never near
    high = low.copy()
    for r in corners:
        low[r["_box"]], high[r["_box"]] = r["low"], r["high"]
    found = boxed.groupBy("_box").applyInPandas(
        _search_own_box(k, low, high), "q long, features array<double>, dist array<double>, nb_id array<long>, "
                                       "nb array<long>, radius double, others array<int>")
    return boxed, found.checkpoint()


def nearest_neighbours(points: DataFrame, k: int = NEIGHBOURS, rows_per_box: int = ROWS_PER_BOX,
                       rows: int | None = None) -> DataFrame:
    """Exact k nearest other rows of every row: ``_idx``, ``nb`` (their indices), ``dist``.

    ``points`` has ``_idx`` (unique long), ``id`` and ``features`` (ARRAY<DOUBLE>);
    ``rows`` is their number when the caller knows it.  Ties in distance are
    broken by id, then by index.
    """
    boxed, own = search_boxes(points, k + 1, rows_per_box, rows if rows is not None else points.count())
    searches = own.select("q", "features", "radius", F.explode("others").alias("_box"))
    # One row per box, and there are no more boxes than sampled rows.
    parts = F.broadcast(searches.groupBy("_box").agg(F.ceil(F.count("q") / SEARCHES_PER_TASK).alias("_parts")))
    searches = searches.join(parts, "_box").withColumn("_part", F.pmod(F.xxhash64("q"), "_parts")).drop("_parts")
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))
    targets = boxed.join(parts, "_box").withColumn("_part", every_part).drop("_parts")
    others = (searches.groupBy("_box", "_part").cogroup(targets.groupBy("_box", "_part"))
              .applyInPandas(_search_other_box(k + 1), "q long, dist double, nb_id long, nb long"))
    near = (own.select("q", F.inline(F.arrays_zip("dist", "nb_id", "nb"))).unionByName(others)
            .select("q", F.struct("dist", "nb_id", "nb").alias("c"))
            .groupBy("q").agg(F.slice(F.array_sort(F.collect_list("c")), 1, k + 1).alias("near")))
    by_vector = own.select("q", "features").join(near, "q").select("features", "near")
    top = F.slice(F.filter("near", lambda c: c["nb"] != F.col("_idx")), 1, k)
    return (points.select("_idx", "features").join(by_vector, "features").select("_idx", top.alias("top"))
            .select("_idx", F.col("top.nb").alias("nb"), F.col("top.dist").alias("dist")))


def smote(df: DataFrame, label: str = "default_flg", features: str = "features", seed: int = 42,
          k: int = NEIGHBOURS, store_new: bool = False) -> DataFrame:
    """Every input row (``synthetic`` false) plus M - m synthetic minority rows (``synthetic`` true, id null).

    Input columns: id, ``label``, ``features`` and optionally ``_rk``.  Each
    new row is x + u * (y - x) for a minority row x, one of its k nearest
    minority neighbours y, and one u in [0, 1].  Fewer than k + 1 minority
    rows is an error.  ``store_new`` writes the new rows to the shared folder,
    for callers that go over the result more than once.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    out_cols = ["id", label, features]
    original = df.select(*out_cols, F.lit(False).alias("synthetic"))
    if len(counts) < 2:
        raise ValueError("oversampling needs both classes")
    minority = min(counts, key=lambda c: (counts[c], c))
    m, big = counts[minority], max(counts.values())
    if m < k + 1:
        raise ValueError(f"oversampling needs at least {k + 1} minority rows, found {m}")
    draws = big - m
    if draws == 0:
        return original
    base = df.where(F.col(label) == minority)
    key = "_rk" if "_rk" in base.columns else None
    base = base.withColumn("_h", seeded_hash(seed, "smote", *([key] if key else ["id", features])))
    ranked = rank_rows(base, [], "_h", ["id", features]).select(F.col("_rank").alias("_idx"), "id", features)
    # Reused by the neighbour search and both draw joins; a reliable checkpoint cuts the lineage.
    ranked = ranked.checkpoint()
    nbs = nearest_neighbours(ranked, k, rows=m)
    spark = df.sparkSession
    parts = max(1, min(spark.sparkContext.defaultParallelism * 4, math.ceil(draws / 50_000)))
    d = spark.range(0, draws, numPartitions=parts).select(
        seeded_int(seed, "row", 0, m - 1, "id").cast("long").alias("_idx"),
        seeded_int(seed, "neighbour", 1, k, "id").alias("_j"),
        seeded_uniform(seed, "gap", "id").alias("_u"))
    x = ranked.join(nbs, "_idx").select("_idx", F.col(features).alias("_x"), "nb")
    picked = d.join(x, "_idx").select(F.element_at("nb", F.col("_j")).alias("_nb"), "_x", "_u")
    y = ranked.select(F.col("_idx").alias("_nb"), F.col(features).alias("_y"))
    between = F.zip_with("_x", "_y", lambda x, y: x + F.col("_u") * (y - x))
    new = picked.join(y, "_nb").select(
        F.lit(None).cast("long").alias("id"), F.lit(minority).cast("int").alias(label),
        between.alias(features), F.lit(True).alias("synthetic"))
    return original.unionByName(stored(new, "synthetic-rows") if store_new else new)
