"""A Merkle manifest of a dataset, with a proof for every row.

Every row has a digest, its leaf. The leaves of one group of rows form a
tree by their order: eight neighbours give the digest of their parent, until
one node is left. The tops of all groups form one last tree, whose top is the
root of the dataset. A proof lists the digests beside a row's path to the
root, so anyone who knows the root can check one row without the others.

Proofs are made for whole blocks of neighbouring leaves. A block lists the
nodes that its own leaves can't give, which are few and lie near the top,
fetches them once, derives all nodes between, and writes down each leaf's
proof. Levels are built the same way, four at a time.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import materialise, numbered, small

FAN_OUT = 8
BLOCK_LEVELS = 4
BLOCK = FAN_OUT**BLOCK_LEVELS
HEX = 64
# The number of the tree over the tops of all others, which count from 0.
TOP_TREE = -1

_NODES = "tree long, size long, level int, place long, digest string"
_GAPS = "tree long, block long, of long, level int, place long"
_PROOFS = "id string, leaf string, found string, subroot string, root string, before array<string>, after array<string>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: every value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode("ascii")).hexdigest()


def _subtrees(level: int):
    """The nodes above one block of neighbouring nodes of ``level``."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        tree, size, place = int(block["tree"].iloc[0]), int(block["size"].iloc[0]), int(block["place"].iloc[0])
        digests, width, made = block["digest"].tolist(), -(-size // FAN_OUT**level), []
        for up in range(level + 1, level + BLOCK_LEVELS + 1):
            if width == 1:
                break
            digests = [_digest("".join(digests[i : i + FAN_OUT])) for i in range(0, len(digests), FAN_OUT)]
            place, width = place // FAN_OUT, -(-width // FAN_OUT)
            made += [(tree, size, up, place + i, d) for i, d in enumerate(digests)]
        return pd.DataFrame(made, columns=["tree", "size", "level", "place", "digest"])

    return run


def _grown(leaves: DataFrame) -> DataFrame:
    """All nodes above ``leaves`` (``tree``, ``size``, ``place``, ``digest``)."""
    level, nodes = 0, None
    while True:
        blocks = leaves.groupBy("tree", F.expr(f"place div {BLOCK}").alias("block"))
        made = materialise(blocks.applyInPandas(_subtrees(level), _NODES), "nodes")
        nodes = made if nodes is None else nodes.unionByName(made)
        level += BLOCK_LEVELS
        leaves = made.filter((F.col("level") == level) & (F.col("size") > FAN_OUT**level))
        if leaves.isEmpty():
            return nodes


@dataclass
class Manifest:
    """``leaves``: a row per leaf; ``nodes``: all nodes above them; ``trees``: the number of groups."""

    leaves: DataFrame
    nodes: DataFrame
    trees: int


def build(rows: DataFrame) -> Manifest:
    """Build the trees over ``rows``: ``tree_key``, ``id``, ``leaf`` and ``found``.

    Leaves are ordered by ``id``, null first; rows that repeat an id by their
    digests. Groups are ordered by ``tree_key``, null first. ``found`` is
    carried along: the row's digest as it is now, to be checked later.
    """
    keyed = rows.withColumn("tree_key", F.coalesce(F.concat(F.lit("="), "tree_key"), F.lit("")))
    # Dealing by range reads the rows twice: write them first, so that texts are hashed once.
    keyed = materialise(keyed.select("tree_key", "id", "leaf", "found"), "row-digests")
    keyed = numbered(keyed, ["tree_key", "id", "leaf", "found"], "row")
    groups = keyed.groupBy("tree_key").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    groups = numbered(groups, ["tree_key"], "tree")
    leaves = keyed.join(small(groups), "tree_key").select(
        "tree", "size", (F.col("row") - F.col("first")).alias("place"), F.col("id").cast("string").alias("id"), "leaf", "found"
    )
    below = leaves.select("tree", "size", "place", F.col("leaf").alias("digest"))
    nodes = _grown(below)
    tops = below.filter("size = 1").unionByName(nodes.filter(f"size <= power({FAN_OUT}, level)").select(below.columns))
    count = groups.count()
    tops = tops.select(F.lit(TOP_TREE).cast("long").alias("tree"), F.lit(count).cast("long").alias("size"), F.col("tree").alias("place"), "digest")
    tops = materialise(tops, "tops")
    last = _grown(tops).unionByName(tops.withColumn("level", F.lit(0)))
    return Manifest(leaves, nodes.unionByName(last), count)


def missing_nodes(places: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per level, the nodes that a tree of ``size`` leaves needs beside those known from ``places``."""
    known, level = np.unique(places), 0
    while size > 1:
        parents = np.unique(known // FAN_OUT)
        children = (parents[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
        yield level, np.setdiff1d(children[children < size], known, assume_unique=True)
        known, size, level = parents, -(-size // FAN_OUT), level + 1


def _gaps(trees: int):
    def run(asked: pd.DataFrame) -> pd.DataFrame:
        tree, size, block = int(asked["tree"].iloc[0]), int(asked["size"].iloc[0]), int(asked["place"].iloc[0]) // BLOCK
        wanted = [(tree, x) for x in missing_nodes(asked["place"].to_numpy(), size)]
        wanted += [(TOP_TREE, x) for x in missing_nodes(np.array([tree]), trees)]
        rows = [(tree, block, of, level, int(place)) for of, (level, places) in wanted for place in places]
        return pd.DataFrame(rows, columns=["tree", "block", "of", "level", "place"])

    return run


def _expand(trees: int):
    """Proofs of one block's leaves from themselves and the fetched nodes."""

    def run(asked: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
        tree, count = int(asked["tree"].iloc[0]), len(asked)
        given = defaultdict(dict)
        for of, level, place, digest in zip(fetched["of"], fetched["level"], fetched["place"], fetched["digest"]):
            given[of, level][place] = digest
        before, after, tops = [[] for _ in range(count)], [[] for _ in range(count)], []
        at = asked["place"].tolist()
        known = dict(zip(at, asked["leaf"]))
        for of, size in ((tree, int(asked["size"].iloc[0])), (TOP_TREE, trees)):
            level = 0
            while size > 1:
                nodes = known | given[of, level]
                runs = {
                    p: "".join(nodes[c] for c in range(p * FAN_OUT, min(p * FAN_OUT + FAN_OUT, size)))
                    for p in {c // FAN_OUT for c in known}
                }
                for i, place in enumerate(at):
                    run, own = runs[place // FAN_OUT], place % FAN_OUT * HEX
                    before[i].append(run[:own])
                    after[i].append(run[own + HEX :])
                at = [place // FAN_OUT for place in at]
                known = {p: _digest(run) for p, run in runs.items()}
                size, level = -(-size // FAN_OUT), level + 1
            tops += known.values()
            at, known = [tree] * count, {tree: tops[0]}
        own = asked[["id", "leaf", "found"]]
        return own.assign(subroot=tops[0], root=tops[1], before=before, after=after)

    return run


def prove(manifest: Manifest, asked: DataFrame) -> DataFrame:
    """Proofs of the leaves ``asked``: all rows of ``manifest.leaves`` or some of them.

    Returns ``id``, ``leaf``, ``found``, the top of the row's tree (``subroot``),
    the ``root``, and the proof: per level, the digests ``before`` and
    ``after`` the path, each as one string.
    """
    block = F.expr(f"place div {BLOCK}").alias("block")
    gaps = asked.select("tree", "size", "place").groupBy("tree", block).applyInPandas(_gaps(manifest.trees), _GAPS)
    gaps = materialise(gaps, "gaps")
    # Whole blocks know their lower levels, so that only the few nodes near the top are read.
    lowest = gaps.filter(F.col("of") != TOP_TREE).agg(F.min("level")).first()[0]
    known = manifest.nodes.filter((F.col("tree") == TOP_TREE) | (F.col("level") >= (lowest or 0)))
    known = known.select(F.col("tree").alias("of"), "level", "place", "digest")
    if lowest == 0:
        leaves = manifest.leaves.select(F.col("tree").alias("of"), F.lit(0).alias("level"), "place", F.col("leaf").alias("digest"))
        known = known.unionByName(leaves)
    fetched = gaps.join(known, ["of", "level", "place"]).groupBy("tree", "block")
    return asked.groupBy("tree", block).cogroup(fetched).applyInPandas(_expand(manifest.trees), _PROOFS)


def folded(leaf: Column, before: Column, after: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(
        F.arrays_zip(before.alias("before"), after.alias("after")),
        leaf,
        lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256),
    )


def verify_documents(docs: DataFrame, found: Column) -> DataFrame:
    """Record ``docs`` in a manifest and check texts ``found`` later against it.

    ``docs`` has ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``;
    ``found`` gives each document's text as it reads now. Per language, leaves
    ascend by ``doc_id``. Nulls have a digest of their own, other columns
    take no part, and an empty table gives no row. ``verified`` tells whether
    the text found leads to the recorded root.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    rows = docs.select(
        F.col("lang").alias("tree_key"),
        F.col("doc_id").alias("id"),
        row_digest(*fields, F.col("text")).alias("leaf"),
        row_digest(*fields, found).alias("found"),
    )
    manifest = build(rows)
    proofs = prove(manifest, manifest.leaves)
    now = proofs.withColumn("folded_root", folded(F.col("found"), F.col("before"), F.col("after")))
    beside = F.array_join(F.zip_with("before", "after", lambda b, a: F.concat(b, a)), "")
    return now.select(
        F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        F.sha2(beside, 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
