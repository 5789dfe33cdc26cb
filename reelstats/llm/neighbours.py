"""Nearest vectors by Euclidean distance, found on shifted space-filling curves.

Every vector is projected on a few directions and takes its place on several
Hilbert curves, each with directions and a shift of its own. Vectors that are
near each other are mostly near on one of the curves, so a query is compared
with the windows around its places. The distance of the last neighbour found
there is the query's reach. An exact step follows: stretches of the first curve
that lie beyond a query's reach are left out, and the others are searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.tables import read_table, stored
from reelstats.operators.ranking import top_k_per_group
from reelstats.operators.recommend import global_row_number

NEIGHBOURS = 10

#: Curves, directions that each projects on, and bits of a place in every direction.
CURVES = 4
DIRECTIONS = 8
BITS = 7

#: Neighbours on a curve that meet in a window, at most; each window also meets the next one.
WINDOW = 1_000

#: Vectors in a stretch of the first curve, and stretches at most (larger ones then), since
#: their centres are sent to every task.
STRETCH = 50_000
MAX_STRETCHES = 10_000

#: Queries that visit a stretch together.
TOGETHER = 20_000

FOUND = "query long, query_id long, row long, vec_id long, score double"


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The places on a Hilbert curve of grid cells, one row each, with ``bits`` bits in every direction."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | axis >> bit & 1
    return place


def curve_places(vectors: np.ndarray, spread: float) -> np.ndarray:
    """The place of each vector on each of the curves; ``spread`` is a typical size of a component."""
    rng = np.random.default_rng(11)
    places = []
    for _ in range(CURVES):
        directions = np.linalg.qr(rng.normal(size=(vectors.shape[1], min(DIRECTIONS, vectors.shape[1]))))[0]
        shift = rng.random(directions.shape[1])
        # The arc tangent brings any number into a fixed range, and half of the range is left for the shift.
        unit = (np.arctan(vectors @ directions / spread) / math.pi + 0.5 + shift) / 2
        places.append(hilbert_index((unit * (1 << BITS)).astype(np.int64), BITS))
    return np.stack(places, 1)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors in double precision, short ones filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def _closest(asking: pd.DataFrame, rows: pd.DataFrame, k: int, width: int) -> pd.DataFrame:
    """The k vectors of ``rows`` nearest to each one of ``asking``, none beyond its ``reach``."""
    points, own_rows, ids = _matrix(rows["embedding"], width), rows["row"].to_numpy(), rows["vec_id"].to_numpy()
    squares, found = (points**2).sum(1), []
    for start in range(0, len(asking), 128):
        part = asking[start : start + 128]
        centres = _matrix(part["embedding"], width)
        own = (centres**2).sum(1)
        near = own[:, None] + squares[None, :] - 2 * (centres @ points.T)
        near[part["row"].to_numpy()[:, None] == own_rows[None, :]] = np.inf
        # Matrix products are rounded, so a little more than needed is measured exactly.
        slack = 1e-9 * (own + squares.max(initial=0))
        limit = np.minimum(part["reach"].to_numpy() ** 2, np.partition(near, k - 1, 1)[:, k - 1] if len(ids) > k else np.inf) + slack
        for query, query_id, centre, squared, most in zip(part["row"], part["vec_id"], centres, near, limit, strict=True):
            chosen = np.flatnonzero((squared <= most) & (squared < np.inf))
            score = np.sqrt(((points[chosen] - centre) ** 2).sum(1))
            best = np.lexsort((own_rows[chosen], ids[chosen], score))[:k]
            chosen = chosen[best]
            found.append(pd.DataFrame({"query": query, "query_id": query_id, "row": own_rows[chosen], "vec_id": ids[chosen], "score": score[best]}))
    return pd.concat(found) if found else pd.DataFrame({name: [] for name in ("query", "query_id", "row", "vec_id", "score")})


def _window_search(batches: Iterator[pd.DataFrame], k: int, width: int) -> Iterator[pd.DataFrame]:
    """Compare the queries of each window with the window itself and the ones before and after it.

    Rows come in the order of the curves.
    """
    before = None
    for rows in batches:
        for start in range(0, len(rows), WINDOW):
            window = rows[start : start + WINDOW]
            both = window if before is None else pd.concat([before, window])
            for curve, part in both.groupby("curve"):
                asking = part[part["is_query"]]
                yield _closest(asking.assign(reach=np.inf), part, k, width)
            before = window


def _nearest_of(found: DataFrame, k: int) -> DataFrame:
    """The k nearest of each query with their rank; a row found several times counts once."""
    once = found.groupBy("query", "query_id", "row", "vec_id").agg(F.min("score").alias("score"))
    return top_k_per_group(once, ["query"], (F.col("score").asc(), F.col("vec_id").asc(), F.col("row").asc()), k)


def _bounds(key: tuple, rows: pd.DataFrame, width: int) -> pd.DataFrame:
    """The centre of a stretch and the distance of its farthest vector."""
    points = _matrix(rows["embedding"], width)
    centre = points.mean(0)
    return pd.DataFrame({"stretch": [key[0]], "centre": [centre], "radius": [np.sqrt(((points - centre) ** 2).sum(1)).max()]})


def usable_vector(embedding: str | Column) -> Column:
    """Whether a vector has only finite components and one that isn't zero."""
    numbers = F.transform(embedding, lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(math.inf)))
    return F.coalesce(finite & F.exists(numbers, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest other vectors of every query, all of them if there are fewer.

    Takes vec_id and embedding (an array of numbers); ``is_query`` tells from
    the vec_id which rows are queries. Returns query_id, rank (from 1), vec_id
    and score, the Euclidean distance in double precision; among equal
    distances the smaller vec_id comes first. Vectors that are null, zero or
    hold a null or a number that isn't finite take no part, nor do rows
    without a vec_id. Shorter vectors count as filled up with zeros. Rows that
    share a vec_id are asked and found each on its own.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & usable_vector("embedding"))
    rows = usable.select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query")
    )
    rows = stored(rows, "vectors")
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    total, width, mean_square = rows.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1)), F.avg(squares)).first()
    spread = math.sqrt((mean_square or 1.0) / width)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(places=list(curve_places(_matrix(batch["embedding"], width), spread)))

    fields = f"row long, vec_id long, embedding {rows.schema['embedding'].dataType.simpleString()}"
    placed = stored(rows.mapInPandas(place, f"{fields}, is_query boolean, places array<long>"), "curve-places")

    on_curves = placed.select("row", "vec_id", "embedding", "is_query", F.posexplode("places").alias("curve", "place"))
    in_order = on_curves.repartitionByRange("curve", "place", "row").sortWithinPartitions("curve", "place", "row")
    windows = stored(in_order.mapInPandas(lambda batches: _window_search(batches, k, width), FOUND), "window-neighbours")
    nearby = _nearest_of(windows, k)
    reach = nearby.where(F.col("rank") == k).select(F.col("query").alias("row"), F.col("score").alias("reach"))

    length = max(STRETCH, -(-total // MAX_STRETCHES))
    first = placed.select("row", "vec_id", "embedding", F.col("places")[0].alias("place"))
    numbered = global_row_number(first, [F.col("place").asc(), F.col("row").asc()], "number")
    stretches = numbered.select("row", "vec_id", "embedding", F.floor((F.col("number") - 1) / length).alias("stretch"))
    bounds = stretches.groupBy("stretch").applyInPandas(
        lambda key, part: _bounds(key, part, width), "stretch long, centre array<double>, radius double"
    )
    known = vectors.sparkSession.sparkContext.broadcast(bounds.toPandas())
    asking = placed.where("is_query").select("row", "vec_id", "embedding").join(reach, "row", "left").fillna(math.inf, ["reach"])

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centres, radius = _matrix(known.value["centre"], width), known.value["radius"].to_numpy()
        for batch in batches:
            nearest = [np.sqrt(((centres - point) ** 2).sum(1)) - radius for point in _matrix(batch["embedding"], width)]
            inside = [known.value["stretch"].to_numpy()[n <= r + 1e-9 * (1 + r)] for n, r in zip(nearest, batch["reach"], strict=True)]
            yield batch.assign(stretches=inside)

    groups = max(1, -(-asking.count() // TOGETHER))
    visits = asking.mapInPandas(visit, f"{fields}, reach double, stretches array<long>").select(
        "row", "vec_id", "embedding", "reach", F.explode("stretches").alias("stretch"), F.pmod(F.xxhash64("row"), F.lit(groups)).alias("together")
    )
    searched = stretches.withColumn("together", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    exact = (
        searched.groupBy("stretch", "together")
        .cogroup(visits.groupBy("stretch", "together"))
        .applyInPandas(lambda points, queries: _closest(queries, points, k, width), FOUND)
    )
    return _nearest_of(windows.unionByName(exact), k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
