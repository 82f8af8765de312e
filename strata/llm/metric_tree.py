"""Exact top-k search by inner product in an M-tree.

Inner products are no metric, so every vector gets one more coordinate that brings it to a common
length; then the nearest points of a query are those of the largest inner products. Points are dealt to
the nearest of a few routing points, and each such group becomes a tree: pages of neighbouring points,
and over them the pages' centres. Centres have a covering radius, and points and centres store their
distance to the centre above. A query opens the most promising tree and page first. By the triangle
inequality, stored distances rule out most of what cannot reach its k best results before any distance
is computed.

Spark builds the trees side by side and stores each as one file in the shared folder, which tasks
map into memory to search. Queries are searched in blocks, each by a task of its own.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.array_files import map_arrays, write_arrays
from strata.session import shared_dir

#: Points of a tree, on average; a larger group around one routing point becomes several trees.
TREE_ROWS = 50_000
#: Points of a page.
PAGE_ROWS = 256
#: Queries searched together.
BLOCK_QUERIES = 1024
#: Score and id that stand for a result not found yet.
NO_SCORE, NO_ID = -2**62, 2**63 - 1


def whole_components(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``v``, floor(scale * x) of every component; vectors with null or non-finite ones go."""
    x = F.transform("embedding", lambda c: c.cast("double"))
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(usable).select("vec_id", F.transform(x, lambda c: F.floor(c * scale).cast("double")).alias("v"))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; shorter vectors end in zeros, which add nothing to a product."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    size = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(size), width))
    out[np.arange(width) < size[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two integer-valued matrices, exact as long as they fit 64 bits."""
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    return (a @ b.T if most < 2**53 else a.astype(np.int64) @ b.astype(np.int64).T).astype(np.int64)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(square, 0))


def lift(v: np.ndarray, length: float) -> np.ndarray:
    """Points of one common length: the last coordinate makes up what a vector lacks."""
    return np.column_stack([v, np.sqrt(np.maximum(length * length - (v * v).sum(1), 0))])


def split_pages(points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Divide rows into pages of neighbours: around two far points, again and again, in equal halves."""
    if len(rows) <= PAGE_ROWS:
        yield rows
        return
    x = points[rows]
    one = x[distances(x, x[:1])[:, 0].argmax()]
    other = x[distances(x, one[None])[:, 0].argmax()]
    order = np.argsort(x @ (one - other), kind="stable")
    yield from split_pages(points, rows[order[:len(rows) // 2]])
    yield from split_pages(points, rows[order[len(rows) // 2:]])


def build_tree(ids: np.ndarray, v: np.ndarray, length: float) -> dict[str, np.ndarray]:
    """The arrays of one tree; page p holds the points ``first[p]`` to ``first[p + 1]``."""
    points = lift(v, length)
    pages = list(split_pages(points, np.argsort(ids, kind="stable")))
    order = np.concatenate(pages)
    first = np.cumsum([0, *map(len, pages)])
    centres = np.stack([points[p].mean(0) for p in pages])
    to_centre = np.concatenate([distances(points[p], c[None])[:, 0] for p, c in zip(pages, centres)])
    root = points.mean(0)
    return {"ids": ids[order], "v": v[order], "first": first, "centres": centres, "to_centre": to_centre,
            "radius": np.maximum.reduceat(to_centre, first[:-1]), "to_root": distances(centres, root[None])[:, 0],
            "root": root, "root_radius": distances(points, root[None]).max(0)}


class Search:
    """The k best results so far of a block of queries."""

    def __init__(self, ids: np.ndarray, v: np.ndarray, k: int, length: float) -> None:
        self.ids, self.v, self.k, self.length = ids, v, k, length
        self.points = np.column_stack([v, np.zeros(len(v))])
        self.square = (v * v).sum(1) + length * length
        self.best_score = np.full((len(v), k), NO_SCORE)
        self.best_id = np.full((len(v), k), NO_ID)
        self.reach = np.full(len(v), np.inf)  # distance of the k-th result, rounding allowed for
        self.slack = 1e-6 * (1 + length + np.sqrt(self.square))

    def look(self, who: np.ndarray, ids: np.ndarray, v: np.ndarray) -> None:
        """Compare the queries ``who`` with vectors; a query never finds itself."""
        score = products(self.v[who], v)
        ids = np.broadcast_to(ids, score.shape)
        own = ids == self.ids[who][:, None]
        score = np.concatenate([self.best_score[who], np.where(own, NO_SCORE, score)], axis=1)
        ids = np.concatenate([self.best_id[who], np.where(own, NO_ID, ids)], axis=1)
        if score.shape[1] > 4 * self.k:  # all that reach the k-th best score, ties too, then only these in order
            least = -np.partition(-score, self.k - 1, axis=1)[:, self.k - 1:self.k]
            width = int((score >= least).sum(1).max())
            some = np.argpartition(-score, min(width, score.shape[1]) - 1, axis=1)[:, :width]
            score, ids = np.take_along_axis(score, some, 1), np.take_along_axis(ids, some, 1)
        order = np.lexsort((ids, -score))[:, :self.k]
        self.best_score[who] = score = np.take_along_axis(score, order, 1)
        self.best_id[who] = np.take_along_axis(ids, order, 1)
        worst = score[:, -1]
        far = np.sqrt(np.maximum(self.square[who] - 2 * worst.astype(float), 0)) + self.slack[who]
        self.reach[who] = np.where(worst == NO_SCORE, np.inf, far)

    def visit_page(self, tree: dict[str, np.ndarray], page: int, who: np.ndarray, to_centre: np.ndarray) -> None:
        """Compare queries with the points of a page that their distance to its centre does not rule out."""
        a, b = tree["first"][page:page + 2]
        near = np.abs(to_centre[:, None] - tree["to_centre"][a:b]) <= self.reach[who][:, None]
        some, who = np.flatnonzero(near.any(0)), who[near.any(1)]
        if len(some) and len(who):
            self.look(who, tree["ids"][a:b][some], tree["v"][a:b][some])

    def visit_tree(self, tree: dict[str, np.ndarray], who: np.ndarray, to_root: np.ndarray) -> None:
        """Open a tree's pages: first the best one of each query, then the rest, most promising first."""
        least = np.abs(to_root[:, None] - tree["to_root"]) - tree["radius"]
        pages = np.flatnonzero((least <= self.reach[who][:, None]).any(0))
        if not len(pages):
            return
        to_centre = distances(self.points[who], tree["centres"][pages])
        least = to_centre - tree["radius"][pages]
        favourite = least.argmin(1)
        for p in np.unique(favourite):
            at = np.flatnonzero(favourite == p)
            self.visit_page(tree, pages[p], who[at], to_centre[at, p])
        for p in np.argsort(least.min(0)):
            at = np.flatnonzero((least[:, p] <= self.reach[who]) & (favourite != p))
            if len(at):
                self.visit_page(tree, pages[p], who[at], to_centre[at, p])


def build_trees(vectors: DataFrame, folder: str, width: int, length: float, rows: int) -> DataFrame:
    """Store ``vectors`` (``vec_id``, ``v``) as trees; returns a line per tree: its file, centre and radius."""
    routing = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(1, rows // TREE_ROWS)).select("v").toArrow()
    routing = lift(matrix(routing["v"], width), length)

    def nearest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = distances(lift(matrix(batch.column(1), width), length), routing).argmin(1)
            yield batch.append_column("cell", pa.array(at, pa.int64()))

    celled = vectors.mapInArrow(nearest, "vec_id long, v array<double>, cell long")
    # One routing point may attract most points, such as copies of one vector.
    slices = celled.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / TREE_ROWS).alias("slices"))
    dealt = celled.join(F.broadcast(slices), "cell").withColumn("slice", F.pmod(F.xxhash64("vec_id"), "slices"))

    def store(table: pa.Table) -> pa.Table:
        tree = build_tree(table["vec_id"].to_numpy(), matrix(table["v"], width), length)
        path = f"{folder}/{uuid.uuid4().hex}.arrow"
        write_arrays(path, tree)
        return pa.table({"path": [path], "root": [tree["root"]], "radius": [float(tree["root_radius"][0])]})

    return dealt.groupBy("cell", "slice").applyInArrow(store, "path string, root array<double>, radius double")


def open_tree(path: str, width: int) -> dict[str, np.ndarray]:
    """The arrays of a stored tree of vectors with ``width`` components."""
    tree = map_arrays(path, {"ids": np.int64, "first": np.int64}, np.float64)
    return tree | {"v": tree["v"].reshape(-1, width), "centres": tree["centres"].reshape(-1, width + 1)}


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for every row of ``queries``, never itself.

    Both have ``vec_id`` and ``v``, an array of whole numbers. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; of equal scores the smaller ``vec_id`` comes first. With fewer than k other
    vectors, all are returned. Vectors of different lengths are compared over the shorter one.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score long"
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    size = vectors.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("v")).alias("width"), F.max(square).alias("square")).first()
    asked = queries.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("v")).alias("width")).first()
    if not size.rows or not asked.rows:
        return spark.createDataFrame([], schema)
    width, length = max(size.width, asked.width, 1), math.sqrt(size.square)
    folder = f"{shared_dir(spark)}/trees-{uuid.uuid4().hex}"
    trees = build_trees(vectors, folder, width, length, size.rows).toArrow()  # a line for tens of thousands of rows
    paths, radius = trees["path"].to_pylist(), trees["radius"].to_numpy()
    roots = matrix(trees["root"], width + 1)

    def search(table: pa.Table) -> pa.Table:
        block = Search(table["vec_id"].to_numpy(), matrix(table["v"], width), k, length)
        to_root = distances(block.points, roots)
        least = to_root - radius
        for t in np.argsort(least.min(0)):
            who = np.flatnonzero(least[:, t] <= block.reach)
            if len(who):
                block.visit_tree(open_tree(paths[t], width), who, to_root[who, t])
        query, rank = np.nonzero(block.best_score > NO_SCORE)
        return pa.table({"query_id": block.ids[query], "rank": (rank + 1).astype(np.int32),
                         "vec_id": block.best_id[query, rank], "score": block.best_score[query, rank]})

    blocks = -(-asked.rows // BLOCK_QUERIES)
    return queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).applyInArrow(search, schema)


def nearest_embeddings(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` best matches of every vector whose ``vec_id`` is divisible by ``every``, among all others."""
    usable = whole_components(vectors.select("vec_id", "embedding"))
    return top_products(usable, usable.where(F.col("vec_id") % every == 0), k)
