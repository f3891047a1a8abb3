"""The manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from clickpulse.llm import manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string, tree long, leaf string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str], at: int) -> tuple[str, list[str]]:
    """The top above ``nodes`` and the siblings of node ``at`` on the way."""
    beside = []
    while len(nodes) > 1:
        first = at // 8 * 8
        beside += [n for i, n in enumerate(nodes[first : first + 8], first) if i != at]
        nodes, at = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], at // 8
    return nodes[0], beside


@pytest.fixture(scope="module")
def rows():
    """Made-up documents in groups of 1, 9 and 600, a group without a language, nulls and a repeated row."""
    langs = ["aa"] + ["é"] * 9 + ["b"] * 600 + [None] * 70
    rows = [(i * 7 - 300, f"s{i % 3}", lang, i, f"Text {i} ü" * (i % 4)) for i, lang in enumerate(langs)]
    rows += [(None, None, "b", None, None), (5000, "s", "b", 1, "x"), (5000, "s", "b", 1, "x"), (2**60 + 1, "s", "b", 1, "Long " * 50_000)]
    return rows


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda k: (k is not None, (k or "").encode()))
    leaves = {k: [row_digest(r) for r in sorted(groups[k], key=lambda r: (r[0] is not None, r[0]))] for k in order}
    tops = [climb(leaves[k], 0)[0] for k in order]
    found = []
    for number, key in enumerate(order):
        root, above = climb(tops, number)
        for at, row in enumerate(sorted(groups[key], key=lambda r: (r[0] is not None, r[0]))):
            found.append((row[0], leaves[key][at], tops[number], root, digest(*climb(leaves[key], at)[1], *above)))
    return found


def listed(df):
    return sorted(df.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.proof_sha256))


def test_proofs_as_in_plain_python(spark, rows):
    docs = spark.createDataFrame([(*r, 7, "extra") for r in rows], DOCS).repartition(5)
    changed = F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))
    found = listed(manifest.verify_documents(docs, changed))
    wanted = sorted(expected(rows), key=lambda r: (r[0] is not None, r[0] or 0, r[4]))
    assert [tuple(r)[:5] for r in found] == wanted
    texts = {r[0]: r[4] for r in rows}
    for r in found:
        same = r.doc_id is None or r.doc_id % 2 or texts[r.doc_id] == texts[r.doc_id].lower()
        assert r.verified == bool(same) == (r.folded_root == r.root)


def test_some_rows_are_proved_alone(spark, rows):
    docs = spark.createDataFrame([(*r, 7, "extra") for r in rows], DOCS)
    leaf = manifest.row_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")))
    made = manifest.build(docs.select(F.col("lang").alias("tree_key"), F.col("doc_id").alias("id"), leaf.alias("leaf"), leaf.alias("found")))
    asked = made.leaves.filter("id % 5 = 0 and id < 2000")
    proofs = manifest.prove(made, asked).withColumn("folded", manifest.folded(F.col("leaf"), F.col("before"), F.col("after"))).collect()
    assert len(proofs) == asked.count() > 50
    assert {r.folded for r in proofs} == {expected(rows)[0][3]}


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, "s", None, 1, "x", 0, "")], DOCS)
    (row,) = manifest.verify_documents(docs, F.col("text")).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == digest()
    assert manifest.verify_documents(docs.limit(0), F.col("text")).collect() == []


def test_trees_of_several_blocks(spark):
    rows = [(i, None, "b" if i % 9 else "a", None, str(i)) for i in range(2 * manifest.BLOCK)]
    docs = spark.createDataFrame([(*r, 7, "extra") for r in rows], DOCS).repartition(3)
    found = {r.doc_id: r for r in manifest.verify_documents(docs, F.col("text")).collect()}
    leaves = {key: [row_digest(r) for r in rows if r[2] == key] for key in "ab"}
    tops = [climb(leaves[key], 0)[0] for key in "ab"]
    assert {(r.root, r.verified) for r in found.values()} == {(climb(tops, 0)[0], True)} and len(found) == len(rows)
    for at in (0, 4095, 4096, len(leaves["b"]) - 1):
        row = [r for r in rows if r[2] == "b"][at]
        assert found[row[0]].proof_sha256 == digest(*climb(leaves["b"], at)[1], *climb(tops, 1)[1])
