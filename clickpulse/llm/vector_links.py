"""Find near copies among embeddings by lattice hashing.

A table projects each vector at random into a few spaces of eight dimensions
and finds the nearest point of the lattice E8 in each. The points together
name a cell. Every vector is listed in its own cell and in the neighbouring
cells that it almost fell into, in several tables, so that near copies meet
in at least one cell.

Lists hold ids only. Groups of near copies are folded before any pairs are
made: a vector joins the smallest id that it meets and is close to. Two
groups that meet in a cell, and each group with itself, are then compared in
tiles, one matrix product each, which return counts and not pairs. Every
pair of vectors is compared once at most, in double precision.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.common import materialise, numbered, small
from clickpulse.llm.components import components
from clickpulse.session import table_path

DIM = 8
# Production parameters: of pairs with a cosine of 0.95, 99% meet; of pairs with 0.985, all but one in a million.
TABLES, SPACES, SCALE, NEIGHBOURS = 8, 3, 0.5, 4
TILE = 512


def shortest_vectors() -> np.ndarray:
    """The 240 steps from a point of E8 to its nearest neighbours."""
    whole = [v for v in itertools.product((-1, 0, 1), repeat=DIM) if sum(map(abs, v)) == 2]
    half = [v for v in itertools.product((-0.5, 0.5), repeat=DIM) if sum(x < 0 for x in v) % 2 == 0]
    return np.array(whole + half)


def _even_point(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates and an even sum."""
    point = np.rint(x)
    rest = x - point
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    worst = np.abs(rest[odd]).argmax(axis=1)
    point[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
    return point


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest points of E8: coordinates all whole or all halves between, with an even sum."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def cells(vectors: np.ndarray, table: int, spaces: int, scale: float, neighbours: int) -> np.ndarray:
    """Per vector, the number of its cell in one table and those of the neighbouring cells nearest to it."""
    rng = np.random.default_rng([table, spaces, vectors.shape[1]])
    placed = vectors @ rng.normal(scale=scale, size=(vectors.shape[1], spaces * DIM))
    names = rng.integers(1, 2**63, spaces * DIM, dtype=np.int64)
    steps = shortest_vectors()
    points = np.concatenate([nearest_point(part) for part in np.split(placed, spaces, axis=1)], axis=1)
    own = (2 * points).astype(np.int64) @ names + table
    toward = np.concatenate([part @ steps.T for part in np.split(placed - points, spaces, axis=1)], axis=1)
    best = np.argpartition(-toward, neighbours, axis=1)[:, :neighbours]
    moved = ((2 * steps).astype(np.int64) @ names.reshape(spaces, DIM).T).T.ravel()
    return np.concatenate([own[:, None], own[:, None] + moved[best]], axis=1)


def _matrix(vectors, width: int) -> np.ndarray:
    """Vectors as rows of length one, in double precision."""
    rows = np.asarray(vectors, dtype=np.float64).reshape(-1, width)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _listed(tables: int, spaces: int, scale: float, neighbours: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, same in batch.groupby(batch["vector"].str.len()):
                unit = _matrix(np.concatenate(same["vector"].to_list()), int(width))
                for table in range(tables):
                    found = cells(unit, table, spaces, scale, neighbours)
                    yield pd.DataFrame({"node": same["node"].to_numpy().repeat(found.shape[1]), "cell": found.ravel()})

    return run


def _close(least: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, same in batch.groupby(batch["vector"].str.len()):
                same = same[same["other"].str.len() == width]
                a, b = (_matrix(np.concatenate([*same[c], []]), int(width)) for c in ("vector", "other"))
                yield same.loc[(a * b).sum(axis=1) >= least, ["node", "low"]]

    return run


def _counted(least: float):
    """Links between the vectors of two tiles, or inside one: per vector, the copies that it is linked with."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(np.empty(0, np.int64),) * 3]
            for pair in batch.itertuples(index=False):
                if pair.width != pair.o_width:
                    continue
                linked = _matrix(pair.vectors, pair.width) @ _matrix(pair.o_vectors, pair.width).T >= least
                inside = pair.group == pair.o_group and pair.tile == pair.o_tile
                if inside:
                    np.fill_diagonal(linked, False)
                # Most pairs met by chance and hold no link.
                if linked.any():
                    sides = [(pair.nodes, linked @ pair.o_copies, pair.o_group), (pair.o_nodes, pair.copies @ linked, pair.group)]
                    found += [(nodes, links, np.full(len(nodes), other)) for nodes, links, other in sides[: 1 if inside else 2]]
            made = pd.DataFrame(dict(zip(("node", "links", "other"), map(np.concatenate, zip(*found)))))
            yield made[made["links"] > 0]

    return run


def _folded(shared: DataFrame, vectors: DataFrame, least: float) -> DataFrame:
    """Vectors that join the group of a smaller one: ``node``, ``group``.

    A group's first vector is in no other group, and all others are linked with it.
    """
    met = materialise(shared.filter("node > low").select("node", "low").distinct(), "met")
    both = met.join(vectors.select("node", "vector"), "node")
    both = both.join(vectors.select(F.col("node").alias("low"), F.col("vector").alias("other")), "low")
    near = materialise(both.select("node", "low", "vector", "other").mapInPandas(_close(least), "node long, low long"), "near")
    first = near.join(near.select(F.col("node").alias("low")).distinct(), "low", "left_anti")
    return materialise(first.groupBy("node").agg(F.min("low").alias("group")), "folded")


def count_links(vectors: DataFrame, shared: DataFrame, least: float) -> DataFrame:
    """Links of the ``vectors`` (``node``, ``vector``, ``copies``) that meet in ``shared`` cells.

    Returns ``node``, its ``group``, the ``other`` group and the ``links`` into it.
    """
    folded = _folded(shared, vectors, least)
    group = F.coalesce("group", "node")
    in_cell = shared.select("cell", "node").join(folded, "node", "left").select("cell", group.alias("group")).distinct()
    in_cell = materialise(in_cell, "groups-in-cells")
    pairs = in_cell.join(in_cell.withColumnRenamed("group", "o_group"), "cell").filter("group < o_group")
    own = folded.select("group", F.col("group").alias("o_group"))
    pairs = materialise(pairs.select("group", "o_group").unionByName(own).distinct(), "group-pairs")

    taking_part = pairs.select("group").union(pairs.select("o_group")).distinct()
    sizes = folded.groupBy("group").agg(F.ceil((F.count("*") + 1) / TILE).alias("tiles"))
    sizes = materialise(taking_part.join(sizes, "group", "left").fillna(1, ["tiles"]), "group-sizes")
    member = vectors.join(folded, "node", "left").withColumn("group", group).join(sizes, "group")
    tile = F.pmod(F.xxhash64("node"), "tiles").alias("tile")
    rows = F.sort_array(F.collect_list(F.struct("node", "copies", "vector"))).alias("rows")
    tiles = member.groupBy("group", tile, F.size("vector").alias("width")).agg(rows)
    tiles = tiles.select("group", "tile", "width", F.col("rows.node").alias("nodes"), F.col("rows.copies").alias("copies"), F.flatten("rows.vector").alias("vectors"))
    tiles = materialise(tiles, "vector-tiles")
    others = tiles.select(*(F.col(c).alias(f"o_{c}") for c in tiles.columns))

    steps = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    wanted = pairs.join(sizes, "group").join(sizes.select(F.col("group").alias("o_group"), F.col("tiles").alias("o_tiles")), "o_group")
    wanted = wanted.withColumn("tile", steps("tiles")).withColumn("o_tile", steps("o_tiles"))
    wanted = wanted.filter("group < o_group or tile <= o_tile").select("group", "o_group", "tile", "o_tile")
    found = wanted.join(tiles, ["group", "tile"]).join(others, ["o_group", "o_tile"])
    found = found.mapInPandas(_counted(least), "node long, links long, other long")
    links = found.groupBy("node", "other").agg(F.sum("links").alias("links")).join(folded, "node", "left")
    return materialise(links.select("node", group.alias("group"), "other", "links"), "link-counts")


def link_vectors(
    embeddings: DataFrame,
    least: float = 0.95,
    tables: int = TABLES,
    spaces: int = SPACES,
    scale: float = SCALE,
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Link vectors whose cosine is at least ``least``, and group what is linked.

    ``embeddings`` has ``vec_id`` and ``embedding``; other columns take no
    part. Returns a row per vector: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest id reachable by links)
    and ``kept``, true for the first of each group. Vectors that are null or
    zero or hold a null, an infinity or no number link with nothing, and
    vectors of different lengths don't link. Rows that repeat an id count as
    vectors of their own. More ``spaces`` make cells smaller, for larger
    tables; more ``tables`` and ``neighbours`` then find as many links.
    """
    whole = F.col("embedding")
    bad = F.exists(whole, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vector = F.when(~bad & F.exists(whole, lambda x: x != 0), whole)
    rows = embeddings.select("vec_id", vector.alias("vector"))
    # Two hashes tell vectors apart, so that copies are counted without moving them.
    rows = rows.withColumns({"one": F.xxhash64("vector"), "two": F.xxhash64(F.lit(1), "vector")})
    rows = numbered(rows, ["vec_id", "one", "two"], "node")
    valid = rows.filter("vector is not null")
    copied = valid.groupBy("one", "two").agg(F.min("node").alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    copied = materialise(copied, "copied")
    rows = rows.join(small(copied), ["one", "two"], "left").select(
        "node", "vec_id", "vector", F.coalesce("first", "node").alias("first"), F.coalesce("copies", F.lit(1)).alias("copies")
    )
    rows = materialise(rows, "vectors")
    vectors = rows.filter("vector is not null and node = first").select("node", "vector", "copies")

    lists = materialise(vectors.select("node", "vector").mapInPandas(_listed(tables, spaces, scale, neighbours), "node long, cell long"), "cells")
    met = materialise(lists.groupBy("cell").agg(F.min("node").alias("low"), F.count("*").alias("_met")).filter("_met > 1").drop("_met"), "met-cells")
    shared = materialise(lists.join(met, "cell"), "shared-cells")
    links = count_links(vectors, shared, least)

    parts = components(links.filter("group <> other").select(F.col("group").alias("a"), F.col("other").alias("b")))
    found = links.groupBy("node", "group").agg(F.sum("links").alias("links"))
    found = found.join(parts.withColumnRenamed("node", "group"), "group", "left")
    found = found.withColumn("component", F.coalesce("component", "group")).join(
        rows.select(F.col("node").alias("component"), F.col("vec_id").alias("component_id")), "component"
    )
    found = materialise(found.select(F.col("node").alias("first"), "links", "component_id"), "found")
    first_id = rows.filter("copies > 1 and node = first").select("first", F.col("vec_id").alias("first_id"))
    result = rows.join(found, "first", "left").join(small(first_id), "first", "left")
    component = F.coalesce("component_id", "first_id", "vec_id")
    return result.select(
        "vec_id",
        F.when(F.col("vector").isNull(), 0).otherwise(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def link_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near copies of the whole ``embeddings`` table; see ``link_vectors``."""
    return link_vectors(spark.read.parquet(table_path(root, "embeddings")))
