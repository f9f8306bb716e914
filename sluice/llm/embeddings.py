"""Near-duplicate vectors by a PCA-ordered comparison of tiles.

Unit vectors are rotated so that the leading coordinates carry most variance.
Tiles of vectors are then compared coordinate group by coordinate group: the
dot product so far plus the product of the remaining norms bounds the cosine,
and a pair is dropped as soon as that bound falls below the threshold.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import stored
from sluice.llm.components import connected_components

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE = 2048  # vectors in a tile at most, on average
STEP = 16    # coordinates added between two looks at the bound
TILE_KEY = ["label", "size", "cell_x", "cell_y", "chunk"]


def unit_rows(vectors):
    """An Arrow list column of finite non-zero vectors as unit rows."""
    import numpy as np

    rows = np.array(vectors.to_pylist(), np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # no overflow in the squares
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(folded: DataFrame) -> dict:
    """For each vector length, an orthogonal matrix whose columns are the axes
    of the second-moment matrix of all unit vectors, largest variance first."""
    def moments(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        sums: dict = {}
        for batch in batches:
            sizes = np.asarray(batch.column(0))
            for size in np.unique(sizes).tolist():
                rows = unit_rows(batch.column(1).filter(pa.array(sizes == size)))
                sums[size] = sums.get(size, 0) + rows.T @ rows
        for size, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(size * size, size), pa.int32()),
                 pa.array(np.arange(size * size), pa.int32()), pa.array(total.ravel())],
                names=["size", "cell", "total"])

    import numpy as np

    cells = (folded.select("size", "embedding")
             .mapInArrow(moments, "size int, cell int, total double")
             .groupBy("size", "cell").agg(F.sum("total").alias("total")).toPandas())
    axes = {}
    for size, part in cells.groupby("size"):
        matrix = part.sort_values("cell")["total"].to_numpy().reshape(size, size)
        axes[int(size)] = np.linalg.eigh(matrix)[1][:, ::-1].copy()
    return axes


def _placed(folded: DataFrame, axes: dict, width: float) -> DataFrame:
    """Adds the grid cell of each vector over the two leading coordinates."""
    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            sizes = np.asarray(batch.column("size"))
            cells = np.zeros((len(sizes), 2), np.int32)
            for size in np.unique(sizes).tolist():
                mine = sizes == size
                lead = unit_rows(batch.column("embedding").filter(pa.array(mine))) @ axes[size][:, :2]
                cells[mine, :lead.shape[1]] = np.floor(lead / width)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cells[:, 0]), pa.array(cells[:, 1])],
                names=[*batch.schema.names, "cell_x", "cell_y"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in folded.schema)
    return folded.mapInArrow(run, f"{schema}, cell_x int, cell_y int")


def _tile_pairs(tiles: DataFrame) -> DataFrame:
    """Each unordered pair of tiles that can hold a link, once: tiles of the
    same cell or of touching cells, as a cell is as wide as a link can reach."""
    near = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
    offsets = F.explode(F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"))
                                  for x, y in near])).alias("o")
    left = tiles.select(F.struct(*TILE_KEY).alias("a"), "*", offsets).select(
        "a", "label", "size", (F.col("cell_x") + F.col("o.x")).alias("cell_x"),
        (F.col("cell_y") + F.col("o.y")).alias("cell_y"))
    right = tiles.select(F.struct(*TILE_KEY).alias("b"), *TILE_KEY[:4])
    return left.join(right, TILE_KEY[:4]).where("a <= b").select("a", "b")


def _compare(axes: dict, threshold: float):
    """Links inside one pair of tiles: per vector the number of vectors that it
    is linked with, and the smallest node that it reaches inside the pair."""
    def run(table):
        import numpy as np
        import pyarrow as pa

        side = np.asarray(table.column("side"))
        nodes, copies = np.asarray(table.column("node")), np.asarray(table.column("copies"))
        unit = unit_rows(table.column("embedding").combine_chunks())
        turned = unit @ axes[unit.shape[1]]
        squares = np.cumsum(turned[:, ::-1] ** 2, axis=1)[:, ::-1]
        rest = np.sqrt(np.concatenate([squares, np.zeros((len(unit), 1))], axis=1))
        single = not side.any()
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == (0 if single else 1))
        found = []
        for at in range(0, len(left), 256):
            rows = left[at:at + 256]
            dots = turned[rows, :STEP] @ turned[right, :STEP].T
            reach = dots + rest[rows, min(STEP, unit.shape[1])][:, None] * rest[
                right, min(STEP, unit.shape[1])][None, :]
            i, j = np.nonzero(reach >= threshold - 1e-9)
            dots, i, j = dots[i, j], rows[i], right[j]
            if single:
                dots, i, j = dots[i < j], i[i < j], j[i < j]
            for k in range(STEP, unit.shape[1], STEP):
                dots = dots + np.einsum("nd,nd->n", turned[i, k:k + STEP], turned[j, k:k + STEP])
                end = min(k + STEP, unit.shape[1])
                open_ = dots + rest[i, end] * rest[j, end] >= threshold - 1e-9
                dots, i, j = dots[open_], i[open_], j[open_]
            exact = np.einsum("nd,nd->n", unit[i], unit[j]) >= threshold
            found.append((i[exact], j[exact]))
        i, j = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int),) * 2
        links = (np.bincount(i, copies[j], len(unit)) + np.bincount(j, copies[i], len(unit)))
        least, before = nodes.copy(), None
        while before is None or (before != least).any():
            before = least.copy()
            np.minimum.at(least, i, before[j])
            np.minimum.at(least, j, before[i])
        linked = links > 0
        return pa.table({"node": nodes[linked], "links": links[linked].astype(np.int64),
                         "least": least[linked]})

    return run


def link_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine reaches ``threshold``.

    Takes vec_id, embedding and label (more columns are ignored) and returns
    one row per vector: vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable) and kept (vec_id is that id).
    Vectors without a label, of different length, null, zero, or with null or
    non-finite components link with nothing.  Equal vectors are folded into one
    with a count before any comparison, so copies cost nothing.
    """
    source = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"),
                            F.col("label"))
    usable = F.coalesce(
        F.col("label").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(math.inf)))
        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    folded = stored(
        source.where(usable).groupBy("label", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"))
        .select(F.monotonically_increasing_id().alias("node"), "vec_id", "copies", "label",
                F.size("embedding").alias("size"), "embedding"), "vectors")
    axes = principal_axes(folded)
    width = math.sqrt(2 - 2 * threshold) + 1e-9
    placed = _placed(folded, axes, width)
    cells = placed.groupBy(*TILE_KEY[:4]).agg(F.count("*").alias("n"))
    tiled = stored(placed.join(cells, TILE_KEY[:4]).withColumn(
        "chunk", F.pmod(F.hash("node"), F.ceil(F.col("n") / TILE).cast("int"))).drop("n"), "tiles")
    pairs = stored(_tile_pairs(tiled.select(*TILE_KEY).distinct()), "tile-pairs")
    sides = pairs.select("a", "b", F.lit(0).alias("side"), F.col("a").alias("tile")).unionByName(
        pairs.where("a <> b").select("a", "b", F.lit(1).alias("side"), F.col("b").alias("tile")))
    found = stored(
        tiled.select("node", "copies", "embedding", F.struct(*TILE_KEY).alias("tile"))
        .join(sides, "tile").drop("tile").groupBy("a", "b")
        .applyInArrow(_compare(axes, threshold), "node long, links long, least long"), "vector-links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    known = (folded.join(counts, "node", "left").join(groups, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    names = known.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    result = known.join(names, "component").select(
        "label", "embedding", "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = source.where(usable).join(result, ["label", "embedding"]).select(
        "vec_id", "n_links", "component_id")
    alone = source.where(~usable).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
