"""Join texts whose word n-grams overlap, exactly, and group them.

Two texts link when the Jaccard similarity of their n-gram sets reaches a
threshold. N-grams have one global order, that of their hashes. Linked
texts must share n-grams among each one's first few in this order (prefix
filter), so only texts that do are looked at further.

For long texts the order is then cut into fragments (vertical partitioning): a pair's
overlap is counted in every fragment separately, and the counts are summed.
A long text is thus spread over tasks, and no task needs whole sets.

Groups of copies don't become all their pairs. Texts with equal sets are
compared once. Of texts that share an n-gram, each is first compared with
the one that has the fewest n-grams of its own, mostly their origin. Pairs
are listed only across the groups that these links leave apart, and only
where a link is still possible: n-grams that nobody else has can't overlap,
and two texts that differ from one origin in their own ways differ from each
other by both ways.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.common import id_map, materialise, mostly_in, read_documents
from clickpulse.llm.components import components

WORDS = 4
PERCENT = 85
# Fragments are as many as the longest text needs, up to a limit.
FRAGMENTS = 8
NGRAMS_PER_FRAGMENT = 20_000
DOCUMENTS_PER_BUCKET = 4000
# Bytes of text hashed at once; the arrays for it take about 60 times as much.
_CHUNK = 1 << 20

# Texts that a Python process holds at once.
TEXTS_PER_BATCH = 2000
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]
_BASE = 0x100000001B3


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * _MIX[1]
    h = (h ^ (h >> np.uint64(27))) * _MIX[2]
    return h ^ (h >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class NGrams:
    """Hashes of word n-grams, for many texts at once."""

    def __init__(self, words: int = WORDS):
        self.words = words
        self.up = self.down = np.zeros(0, np.uint64)

    def sets(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The sorted distinct n-gram hashes of every text, A-Z lower-cased.

        A text of fewer words than an n-gram has one, the whole sequence; a
        text without words has none.
        """
        chunk: list[bytes] = []
        size = 0
        for text in texts:
            chunk.append((text or "").encode("utf-8", "replace").lower())
            size += len(chunk[-1]) + 1
            if size > _CHUNK:
                yield from self._sets(chunk)
                chunk, size = [], 0
        if chunk:
            yield from self._sets(chunk)

    def _sets(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
        if len(self.up) < len(data) + 1:
            self.up = _powers(_BASE, len(data) + 1)
            self.down = _powers(pow(_BASE, -1, 2**64), len(data) + 1)
        gap = (data == 32) | ((data >= 9) & (data <= 13))
        starts = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
        ends = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
        sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)])])
        hashes = _mixed((sums[ends] - sums[starts]) * self.down[starts])
        after = np.cumsum([len(t) + 1 for t in texts])
        bounds = np.concatenate([[0], np.searchsorted(starts, after + 1)])
        grams = np.zeros(max(0, len(hashes) - self.words + 1), np.uint64)
        for k in range(self.words):
            grams = (grams + hashes[k : k + len(grams)]) * _MIX[0]
        grams = _mixed(grams)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= self.words:
                yield np.unique(grams[a : b - self.words + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for h in hashes[a:b]:
                    whole = np.uint64((int(whole) + int(h)) * int(_MIX[0]) % 2**64)
                yield np.array([whole])
            else:
                yield np.zeros(0, np.uint64)


def _extra(n):
    """How many n-grams beyond the shortest prefix a text shows; pairs share one more than this."""
    return n * 3 // 100


def _posted(words: int, percent: int, buckets: int):
    """First n-grams of every text by range of hash; those shared inside a batch go straight on."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ngrams = NGrams(words)
        for number, batch in enumerate(batches):
            # Copies, as a slice would keep its whole set in memory.
            firsts = [s[: len(s) - -(-len(s) * percent // 100) + 1 + _extra(len(s))].copy() for s in ngrams.sets(list(batch["text"]))]
            docs = np.repeat(batch["doc_id"].to_numpy(np.int64), [len(f) for f in firsts])
            grams = np.concatenate([*firsts, np.zeros(0, np.uint64)])
            order = np.argsort(grams, kind="stable")
            grams, docs = grams[order], docs[order]
            first = np.ones(len(grams), bool)
            first[1:] = grams[1:] != grams[:-1]
            group = np.cumsum(first) - 1
            shared = (np.bincount(group) > 1)[group] if len(group) else first
            # One of each shared n-gram also goes to its range, to meet those of other batches.
            for kind, chosen in ((0, first & ~shared), (1, first & shared), (2, shared)):
                g, d = grams[chosen], docs[chosen]
                if kind == 2:
                    parts = np.array_split(np.arange(len(g)), -(-len(g) // 20_000) or 1)
                    where = [(number * 7919 + int(batch["doc_id"].iloc[0]) + i) % buckets for i in range(len(parts))]
                else:
                    cuts = np.searchsorted(g, [np.uint64(2**64 * b // buckets) for b in range(1, buckets)])
                    parts, where = np.split(np.arange(len(g)), cuts), range(buckets)
                used = [(b, p) for b, p in zip(where, parts, strict=True) if len(p)]
                yield pd.DataFrame(
                    {
                        "bucket": [b for b, _ in used],
                        "kind": kind,
                        "grams": [g[p].tobytes() for _, p in used],
                        "docs": [d[p].tobytes() for _, p in used],
                    }
                )

    return run


def _shared(bucket: pd.DataFrame) -> pd.DataFrame:
    """Of one range of n-grams, those that more than one text shows, with these texts."""
    sizes = bucket["docs"].map(len) // 8
    grams = np.frombuffer(b"".join(bucket["grams"]), np.uint64)
    docs = np.frombuffer(b"".join(bucket["docs"]), np.int64)
    kind = np.repeat(bucket["kind"].to_numpy(), sizes)
    ranged = np.flatnonzero(kind < 2)
    _, group, count = np.unique(grams[ranged], return_inverse=True, return_counts=True)
    met = ranged[(count[group] > 1) & (kind[ranged] == 0)]
    keep = np.concatenate([met, np.flatnonzero(kind == 2)])
    return pd.DataFrame({"gram": grams[keep].view(np.int64), "doc_id": docs[keep]})


def _counted(words: int):
    """The size of every text's set of n-grams, with a digest of the whole set."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ngrams = NGrams(words)
        for batch in batches:
            sets = [(len(s), f"{len(s)}-{int(s.sum()):x}-{int(_mixed(s).sum()):x}") for s in ngrams.sets(list(batch["text"]))]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [n for n, _ in sets], "digest": [d for _, d in sets]})

    return run


def _fragments(words: int, count: int):
    """Every text's n-grams by fragment of the order, of ``count`` fragments."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ngrams = NGrams(words)
        edges = np.array([2**64 * f // count for f in range(1, count)], np.uint64)
        for batch in batches:
            out = []
            for doc_id, s in zip(batch["doc_id"], ngrams.sets(list(batch["text"])), strict=True):
                for f, part in enumerate(np.split(s.view(np.int64), np.searchsorted(s, edges))):
                    if len(part):
                        out.append((doc_id, f, part))
            yield pd.DataFrame(out, columns=["doc_id", "fragment", "grams"])

    return run


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand texts to Python processes in batches of TEXTS_PER_BATCH, so that whole ones fit beside each other."""
    before = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, TEXTS_PER_BATCH)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_ROWS, before)


def _of(docs: DataFrame, ids: DataFrame, run: Callable, schema: str) -> DataFrame:
    """Apply ``run`` to the documents in ``ids`` and few others.

    They are picked in the Python process that also runs ``run``; a filter
    before it would need a second one for every task.
    """
    place, known = id_map(ids)

    def picked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chosen = (batch[known(batch["place"])] for batch in batches)
        return run(batch for batch in chosen if len(batch))

    return docs.withColumn("place", place("doc_id")).mapInPandas(picked, schema)


def _only(table: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``table`` whose ``doc_id`` is in ``ids``, for a table that holds few others.

    Most rows are told from the others by a map of bits where they are. Only
    the doubtful ones are shuffled, to be joined with ``ids``.
    """
    others = materialise(table.select("doc_id").distinct().join(ids, "doc_id", "left_anti"), "other-ids")
    doubtful = mostly_in(others)("doc_id")
    return table.filter(~doubtful).unionByName(table.filter(doubtful).join(ids, "doc_id", "left_semi"))


def _can_link(overlap: Column, percent: int) -> Column:
    """Whether an overlap of n-grams suffices for texts of ``n`` and ``m`` n-grams."""
    return overlap * (100 + percent) >= (F.col("n") + F.col("m")) * percent


def _rest(n: Column, percent: int) -> Column:
    """How many of its ``n`` n-grams a text doesn't show first."""
    return F.greatest(F.ceil(n * percent / 100) - 1 - F.floor(n * 3 / 100), F.lit(0))


def _overlaps(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """Add ``overlap`` to ``pairs`` (``a``, ``n``, ``b``, ``m``), counted per fragment; pairs without any go."""
    pairs = materialise(pairs, "pairs")
    left = fragments.filter(mostly_in(pairs.select("a").distinct())("doc_id")).select(F.col("doc_id").alias("a"), "fragment", F.col("grams").alias("a_grams"))
    right = fragments.filter(mostly_in(pairs.select("b").distinct())("doc_id")).select(F.col("doc_id").alias("b"), "fragment", F.col("grams").alias("b_grams"))
    overlap = F.size(F.array_intersect("a_grams", "b_grams"))
    return (
        pairs.join(left, "a")
        .join(right, ["b", "fragment"])
        .groupBy("a", "b", "n", "m")
        .agg(F.sum(overlap).alias("overlap"))
    )


def similar_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents (``doc_id``, ``text``) that link, directly or through others.

    Returns ``doc_id``, ``n_shingles`` (distinct n-grams) and
    ``component_id``, the smallest id of the group. Texts that are null or
    without words link with nothing. Rows that share an id are one node.
    """
    docs = docs.select("doc_id", "text")
    with _small_batches(docs.sparkSession):
        sizes = materialise(docs.mapInPandas(_counted(words), "doc_id long, n_shingles long, digest string"), "ngram-counts")
    firsts = sizes.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
    sets = materialise(sizes.join(firsts, "digest").select("doc_id", F.col("n_shingles").alias("n"), "first"), "ngram-sets")
    # Rows with one id may differ in size; what the size says about the first n-grams then isn't used.
    distinct = materialise(sets.filter("doc_id = first").groupBy("doc_id").agg(F.min("n").alias("n"), (F.min("n") == F.max("n")).alias("single")), "distinct-sets")

    # Of texts with equal sets, one goes on.
    buckets = max(1, -(-distinct.count() // DOCUMENTS_PER_BUCKET))
    posted = _of(docs, distinct.select("doc_id"), _posted(words, percent, buckets), "bucket long, kind int, grams binary, docs binary")
    with _small_batches(docs.sparkSession):
        shared = materialise(posted.groupBy("bucket").applyInPandas(_shared, "gram long, doc_id long"), "shared-ngrams")
    # A pair shares one n-gram more than the smaller text's extra; that text has ``percent`` of the other at least.
    enough = F.floor(F.floor(F.col("n") * percent / 100) * 3 / 100) + 1
    likely = materialise(
        shared.groupBy("doc_id").count().join(distinct, "doc_id").filter(F.col("count") >= enough).select("doc_id", "n", "single"), "likely-sets"
    )
    longest = sets.agg(F.max("n")).first()[0] or 0
    count = min(FRAGMENTS, 1 + longest // NGRAMS_PER_FRAGMENT)
    fragments = _of(docs, likely.select("doc_id"), _fragments(words, count), "doc_id long, fragment int, grams array<long>")
    with _small_batches(docs.sparkSession):
        fragments = materialise(fragments, "ngram-fragments")

    held = _only(fragments, likely.select("doc_id")).select("doc_id", F.explode("grams").alias("gram"))
    # Each half of the n-grams by itself, so that a task holds half as many at once.
    low, high = (
        held.filter(half).groupBy("gram").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")).filter("doc_id = last")
        for half in ("gram < 0", "gram >= 0")
    )
    own = low.unionByName(high).groupBy("doc_id").agg(F.count("*").alias("own"))
    bounded = likely.join(own, "doc_id", "left").select("doc_id", "n", "single", (F.col("n") - F.coalesce("own", F.lit(0))).alias("common"))
    bounded = materialise(bounded.filter(F.col("common") * 100 >= F.col("n") * percent), "open-sets")
    shown = materialise(shared.filter(mostly_in(bounded.select("doc_id"))("doc_id")).distinct().join(bounded, "doc_id"), "ngram-postings")

    origin = shown.groupBy("gram").agg(F.min(F.struct((-F.col("common") / F.col("n")).alias("rank"), "doc_id", "n", "common")).alias("o"))
    room = _can_link(F.least("common", "other"), percent)
    near = (
        shown.select("gram", F.col("doc_id").alias("b"), F.col("n").alias("m"), F.col("common").alias("other"))
        .join(origin.select("gram", F.col("o.doc_id").alias("a"), F.col("o.n").alias("n"), F.col("o.common").alias("common")), "gram")
        .filter("a <> b")
        .filter(room)
        .select("a", "n", "b", "m")
        .distinct()
    )
    near = materialise(_overlaps(near, fragments), "near-overlaps")
    linked = _can_link(F.col("overlap"), percent)
    links = near.filter(linked).select("a", "b")
    groups = materialise(components(links), "near-groups")
    # Every text's closest origin, and in how many n-grams they differ.
    apart = (F.col("n") + F.col("m") - 2 * F.col("overlap")).alias("apart")
    origins = near.groupBy("b").agg(F.max(F.struct("overlap", -F.col("a"), F.col("a").alias("origin"), apart)).alias("o"))

    placed = (
        shown.join(groups, F.col("doc_id") == F.col("node"), "left")
        .join(origins, F.col("doc_id") == F.col("b"), "left")
        .select(
            "gram",
            "doc_id",
            "n",
            "single",
            "common",
            F.coalesce("component", "doc_id").alias("group"),
            F.coalesce("o.origin", "doc_id").alias("origin"),
            F.coalesce("o.apart", F.lit(0)).alias("apart"),
        )
    )
    apart = placed.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("gram")
    placed = materialise(placed.join(apart, "gram"), "open-postings")
    own_ways = F.greatest(F.lit(0), F.col("apart") - F.col("n") + F.col("common"))
    placed = placed.withColumn("shareable", own_ways)
    # Differences from a common origin that both must have for a link.
    needed = F.col("x.apart") + F.col("y.apart") - (F.col("x.n") + F.col("y.n")) * ((100 - percent) / (100 + percent)) - 1e-6
    possible = (F.col("x.origin") != F.col("y.origin")) | (2 * F.least("x.shareable", "y.shareable") >= needed)
    enough_common = F.least("x.common", "y.common") * (100 + percent) >= (F.col("x.n") + F.col("y.n")) * percent
    far = (
        placed.alias("x")
        .join(placed.alias("y"), F.col("x.gram") == F.col("y.gram"))
        .filter((F.col("x.doc_id") < F.col("y.doc_id")) & (F.col("x.group") != F.col("y.group")))
        .filter(enough_common & possible)
        .groupBy(F.col("x.doc_id").alias("a"), F.col("x.n").alias("n"), F.col("y.doc_id").alias("b"), F.col("y.n").alias("m"))
        .agg(F.count("*").alias("count"), F.min(F.col("x.single") & F.col("y.single")).alias("single"))
        # Of the text whose first n-grams end earlier, those that the other doesn't show aren't in it at all.
        .filter(~F.col("single") | _can_link(F.greatest(_rest(F.col("n"), percent), _rest(F.col("m"), percent)) + F.col("count"), percent))
        .select("a", "n", "b", "m")
    )
    far = _overlaps(far, fragments).filter(linked).select("a", "b")
    equal = sets.filter("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    groups = components(links.unionByName(far).unionByName(equal))
    return sizes.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group near copies in the whole ``documents`` table; see ``similar_groups``."""
    return similar_groups(read_documents(spark, root))
