"""Exact top-k search by inner product, in tiles.

Queries and candidates are packed into tiles of a fixed number of vectors.
Each pair of a query tile and a candidate tile is one matrix product, from
which only every query's best ``k`` go on. These partial lists are merged
in a tree, a fixed number of tiles at a time, so no task ever holds all
candidates of a query. Work grows with queries times candidates, as exact
search must; memory does not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clickpulse.llm.common import materialise
from clickpulse.session import table_path

TILE = 2048
MERGE = 16
_LISTS = "query_id long, vec_id long, score long, tile long"


def quantised(vector: Column, scale: int) -> Column:
    """Components as whole numbers, floor(scale * x); null if the vector can't take part.

    Sums of whole numbers don't depend on their order, so scores are equal
    on every machine. Vectors that are null or hold a null, an infinity or
    no number take no part.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return F.when(vector.isNotNull() & ~bad, whole)


def tiles(vectors: DataFrame, ids: str, size: int) -> DataFrame:
    """Pack (id, vector) rows into ``tile``, ``dim``, ``ids`` and ``vectors``, of about ``size`` rows each."""
    count = vectors.count()
    tile = F.pmod(F.xxhash64(F.lit(5), ids), F.lit(max(1, -(-count // size))))
    pair = F.struct(F.col(ids).alias("id"), "vector")
    return (
        vectors.groupBy(tile.alias("tile"), F.size("vector").alias("dim"))
        .agg(F.sort_array(F.collect_list(pair)).alias("rows"))
        .select("tile", "dim", F.col("rows.id").alias("ids"), F.flatten("rows.vector").alias("vectors"))
    )


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Whole-number inner products of two matrices of whole numbers, exact while they fit 64 bits."""
    bound = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1]
    if bound < 2**53:
        return (queries @ candidates.T).astype(np.int64)
    return queries.astype(np.int64) @ candidates.astype(np.int64).T


def _best_of_tiles(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                q_ids, ids = np.asarray(row.q_ids), np.asarray(row.ids)
                scores = products(
                    np.asarray(row.q_vectors).reshape(len(q_ids), -1), np.asarray(row.vectors).reshape(len(ids), -1)
                )
                # Ids ascend, so a stable sort leaves equal scores with the smaller id first.
                keep = min(k + 1, len(ids))
                least = -np.partition(-scores, keep - 1, axis=1)[:, keep - 1 : keep]
                at, found = np.nonzero(scores >= least)
                ranked = np.lexsort((found, -scores[at, found], at))
                at, found = at[ranked], found[ranked]
                first = np.searchsorted(at, np.arange(len(q_ids)))
                top = np.arange(len(at)) - first[at] < keep
                at, found = at[top], found[top]
                other = q_ids[at] != ids[found]
                at, found = at[other], found[other]
                yield pd.DataFrame(
                    {"query_id": q_ids[at], "vec_id": ids[found], "score": scores[at, found], "tile": row.tile}
                )

    return run


def top_matches(queries: DataFrame, candidates: DataFrame, k: int, tile: int = TILE) -> DataFrame:
    """Every query's ``k`` best candidates by inner product, ties to the smaller id.

    Both tables have ``vec_id`` and ``vector`` (whole numbers as doubles).
    A query never matches the candidate of its own id, nor one of another
    length. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    shards = materialise(tiles(candidates, "vec_id", tile), "vector-tiles")
    asked = tiles(queries, "vec_id", tile).select(
        F.col("tile").alias("q_tile"), "dim", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors")
    )
    asked = materialise(asked, "query-tiles")
    # Each shard meets the query tiles in turn: pairs of tiles are dealt evenly over tasks.
    pairs = (
        shards.select("tile", "dim")
        .join(asked.select("q_tile", "dim"), "dim")
        .repartition("tile", "q_tile")
        .join(shards, ["tile", "dim"])
        .join(asked, ["q_tile", "dim"])
    )
    lists = materialise(pairs.select("tile", "ids", "vectors", "q_ids", "q_vectors").mapInPandas(_best_of_tiles(k), _LISTS), "tile-bests")
    width = (shards.agg(F.max("tile")).first()[0] or 0) + 1
    best = [F.desc("score"), F.asc("vec_id")]
    while width > 1:
        lists = lists.withColumn("tile", F.floor(F.col("tile") / MERGE))
        place = F.row_number().over(W.partitionBy("query_id", "tile").orderBy(*best))
        lists = lists.withColumn("place", place).filter(F.col("place") <= k).drop("place")
        width = -(-width // MERGE)
    place = F.row_number().over(W.partitionBy("query_id").orderBy(*best))
    return lists.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, root: str, k: int = 20, every: int = 20, scale: int = 64) -> DataFrame:
    """Nearest neighbours of a standing query set: the vectors whose id is divisible by ``every``.

    Searches the whole ``embeddings`` table; see ``top_matches``.
    """
    vectors = spark.read.parquet(table_path(root, "embeddings"))
    vectors = vectors.select("vec_id", quantised(F.col("embedding"), scale).alias("vector")).filter("vector is not null")
    vectors = materialise(vectors, "vectors")
    return top_matches(vectors.filter(F.col("vec_id") % every == 0), vectors, k)
