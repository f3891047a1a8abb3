"""Remove passages that documents share, by content-defined chunks of lines.

Texts are read as lines: a line ends at a line break or after punctuation,
so that a passage in the middle of a paragraph has lines of its own. A
rolling hash over the hashes of two neighbouring lines decides where a chunk
of lines ends. As only the text around a place decides, a passage is cut
alike wherever it stands, whatever precedes it.

A chunk that several documents hold stays in the one with the smallest id.
In the others it is compared with that copy byte by byte, the match is
extended into the lines around it as far as they agree, and neighbouring
matches are joined. Such a passage is removed if it is long enough; common
phrases and short notices stay. What near copies of one text share with each
other is left in them, for deduplication by document to decide on; passages
from elsewhere go from all of them alike, so that they stay near copies. An
excerpt of a longer document, or a text put together from several others, is
nobody's near copy and is cleaned however much of it repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clickpulse.llm.common import discard, materialise, read_documents
from clickpulse.llm.components import components

# Words that a removed passage has at least.
PASSAGE_WORDS = 40
# Share of common words, of all words in either, from which two documents are near copies.
COPY_SHARE = 0.8

_STOPS = r".,;:!?\n。！？，、；："
# Places between lines: after a run of stops and one space, if there is any.
_LINE_END = f"(?:(?<=[{_STOPS}] )|(?<=[{_STOPS}])(?![{_STOPS} ]))(?!\\z)"
_KEY = ["doc_id", "version"]


def line_chunks(text: Column) -> Column:
    """The chunks of a text that isn't empty, in order; joined, they give the text again."""
    lines = F.split(text, _LINE_END)

    def chunks(both: Column) -> Column:
        size = F.size(both.hashes)
        ends = F.filter(
            F.sequence(F.lit(1), size),
            lambda i: (i == size) | (F.pmod(F.xxhash64(F.get(both.hashes, i - 2), F.get(both.hashes, i - 1)), F.lit(3)) > 0),
        )
        return F.transform(F.array(F.struct(both.lines.alias("lines"), ends.alias("ends"))), _cut)[0]

    # A one-element array names the intermediate results, so each is computed once.
    hashed = F.transform(F.array(lines), lambda x: F.struct(x.alias("lines"), F.transform(x, lambda line: F.xxhash64(line)).alias("hashes")))
    return F.transform(hashed, chunks)[0]


def _cut(parts: Column) -> Column:
    def chunk(end: Column, k: Column) -> Column:
        before = F.coalesce(F.get(parts.ends, k - 1), F.lit(0))
        return F.array_join(F.slice(parts.lines, before + 1, end - before), "")

    return F.transform(parts.ends, chunk)


def _words(text: Column) -> Column:
    return F.size(F.split(F.trim(text), "[ \n]+"))


def common_start(a: Column, b: Column) -> Column:
    """Characters that two texts share from their start, up to 255, by halving steps."""

    def longer(n: Column, step: Column) -> Column:
        part = F.substr(a, n + 1, step)
        return n + F.when((F.length(part) == step) & (part == F.substr(b, n + 1, step)), step).otherwise(0)

    return F.coalesce(F.aggregate(F.array(*[F.lit(2**k) for k in range(7, -1, -1)]), F.lit(0), longer), F.lit(0))


def _whole_words(text: Column) -> Column:
    """What two texts share, less a last word that may go on differently, and the gap before it."""
    return F.regexp_replace(text, r"[ \n]?[^ \n]*\z", "")


def _near_copies(pairs: DataFrame, found: DataFrame, sizes: DataFrame, copy_share: float) -> DataFrame:
    """Groups of near copies among ``pairs`` of a document and a ``keeper``: ``node``, ``component``.

    A pair's common words are counted over all chunks that both hold, also
    those that a third document keeps.
    """
    others = sizes.select(F.col("doc_id").alias("keeper"), F.col("all_words").alias("keeper_words"))
    alike = pairs.join(sizes, _KEY).join(others, "keeper").filter(
        F.least("all_words", "keeper_words") >= F.greatest("all_words", "keeper_words") * copy_share
    )
    held = materialise(alike.join(found.select(*_KEY, "hash", "words"), _KEY), "alike-chunks")
    kept = found.join(held.select(F.col("keeper").alias("doc_id")).distinct(), "doc_id").select(F.col("doc_id").alias("keeper"), "hash").distinct()
    common = F.col("common")
    kept = materialise(kept, "alike-keepers")
    near = (
        held.join(kept, ["keeper", "hash"])
        .groupBy(*_KEY, "keeper", "all_words", "keeper_words")
        .agg(F.sum("words").alias("common"))
        .filter(common >= (F.col("all_words") + F.col("keeper_words") - common) * copy_share)
    )
    groups = components(near.select(F.col("doc_id").alias("a"), F.col("keeper").alias("b")))
    discard(held, kept)
    return groups


def repeated_passages(texts: DataFrame, least: int = PASSAGE_WORDS, copy_share: float = COPY_SHARE) -> DataFrame:
    """Passages to remove: per document, ``spans`` of chunks in order.

    ``texts`` has ``doc_id``, ``version`` and ``text``. A span covers the
    chunks ``first`` to ``last``, the last ``left`` characters before them
    and the first ``right`` characters after them.
    """
    pieces = materialise(
        texts.select(*_KEY, F.posexplode(F.transform(line_chunks(F.col("text")), lambda c: F.struct(F.xxhash64(c).alias("hash"), _words(c).alias("words")))).alias("k", "c")).select(
            *_KEY, "k", "c.hash", "c.words"
        ),
        "line-chunks",
    )
    # Written first: Spark splits a skewed join only where both sides come straight from a shuffle.
    shared = materialise(
        pieces.groupBy("hash")
        .agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
        .filter("keeper < last")
        .select("hash", "keeper"),
        "shared-hashes",
    )
    found = materialise(pieces.join(shared, "hash"), "shared-chunks")
    discard(shared)
    again = F.col("doc_id") != F.col("keeper")
    sizes = materialise(pieces.groupBy(*_KEY).agg(F.sum("words").alias("all_words")), "chunked-sizes")
    discard(pieces)
    pairs = found.filter(again).groupBy(*_KEY, "keeper").agg(F.sum("words").alias("repeated"))
    enough = F.sum("repeated").over(W.partitionBy(*_KEY)) >= least / 4
    pairs = materialise(pairs.withColumn("enough", enough).filter("enough").select(*_KEY, "keeper", "repeated"), "shared-pairs")
    groups = materialise(_near_copies(pairs.drop("repeated"), found, sizes, copy_share), "copy-groups")
    partly = (
        pairs.join(groups.select(F.col("node").alias("doc_id"), F.col("component").alias("own")), "doc_id", "left")
        .join(groups.select(F.col("node").alias("keeper"), F.col("component").alias("other")), "keeper", "left")
        .filter(F.coalesce(F.col("own") != F.col("other"), F.lit(True)))
        .withColumn("enough", enough)
        .filter("enough")
        .select(*_KEY, "keeper")
    )
    copied = materialise(found.filter(again).join(partly, [*_KEY, "keeper"]).select(*found.columns), "copied-chunks")
    discard(sizes, pairs, groups)
    kept = found.filter(~again).join(copied.select("hash").distinct(), "hash").withColumns({"opens": F.lit(True), "closes": F.lit(True)})
    # A match is extended only where its neighbour isn't one, so only there the text around it is needed.
    inside = W.partitionBy(*_KEY).orderBy("k")
    before, after = F.coalesce(F.lag("k").over(inside), F.lit(-2)), F.coalesce(F.lead("k").over(inside), F.lit(-2))
    # Documents that come twice have every chunk twice; each of these may begin or end a match.
    opens = (before != F.col("k") - 1) | (after == F.col("k"))
    closes = (after != F.col("k") + 1) | (before == F.col("k"))
    hit = F.struct("k", "hash", "keeper", "opens", "closes")
    hits = copied.withColumns({"opens": opens, "closes": closes}).unionByName(kept)
    hits = materialise(hits.groupBy(*_KEY).agg(F.sort_array(F.collect_list(hit)).alias("hits")), "chunk-hits")
    discard(found, copied)
    chunked = texts.join(hits, _KEY).select(*_KEY, "hits", line_chunks(F.col("text")).alias("chunks"))
    candidates = materialise(
        chunked.select(*_KEY, "chunks", F.explode("hits").alias("hit")).select(
            *_KEY,
            "hit.k",
            "hit.hash",
            "hit.keeper",
            F.get("chunks", F.col("hit.k")).alias("text"),
            F.when(F.col("hit.opens"), F.substr(F.reverse(F.get("chunks", F.col("hit.k") - 1)), F.lit(1), F.lit(255))).alias("before"),
            F.when(F.col("hit.closes"), F.substr(F.get("chunks", F.col("hit.k") + 1), F.lit(1), F.lit(255))).alias("after"),
        ),
        "repeated-chunks",
    )
    discard(hits)
    originals = materialise(
        candidates.filter("doc_id = keeper")
        .groupBy("hash")
        .agg(F.min(F.struct("k", "text", "before", "after")).alias("o"))
        .select("hash", F.col("o.text").alias("o_text"), F.col("o.before").alias("o_before"), F.col("o.after").alias("o_after")),
        "original-chunks",
    )
    left = _whole_words(F.substr("before", F.lit(1), common_start(F.col("before"), F.col("o_before"))))
    right = _whole_words(F.substr("after", F.lit(1), common_start(F.col("after"), F.col("o_after"))))
    matches = (
        candidates.filter("doc_id <> keeper")
        .join(originals, "hash")
        .filter("text = o_text")
        .select(*_KEY, "k", _words(F.col("text")).alias("words"), F.coalesce(left, F.lit("")).alias("left"), F.coalesce(right, F.lit("")).alias("right"))
    )
    run = F.col("k") - F.row_number().over(W.partitionBy(*_KEY).orderBy("k"))
    spans = (
        matches.withColumn("run", run)
        .groupBy(*_KEY, "run")
        .agg(F.sum("words").alias("words"), F.min(F.struct("k", "left")).alias("from"), F.max(F.struct("k", "right")).alias("to"))
        .withColumn("words", F.col("words") + _words(F.col("from.left")) + _words(F.col("to.right")) - 2)
    )
    span = F.struct(F.col("from.k").alias("first"), F.col("to.k").alias("last"), F.length("from.left").alias("left"), F.length("to.right").alias("right"))
    spans = spans.filter(F.col("words") >= least).groupBy(*_KEY).agg(F.sort_array(F.collect_list(span)).alias("spans"))
    spans = materialise(spans, "passages")
    discard(candidates, originals)
    return spans


def _without(parts: Column) -> Column:
    """A text without its spans; ``parts`` has ``chunks`` and ``spans``."""
    size = F.size(parts._spans)

    def kept(i: Column) -> Column:
        last, span = F.get(parts._spans, i - 1), F.get(parts._spans, i)
        begin = F.coalesce(last.last + 1, F.lit(0))
        end = F.coalesce(span.first, F.size(parts.chunks))
        text = F.array_join(F.slice(parts.chunks, begin + 1, F.greatest(end - begin, F.lit(0))), "")
        skip = F.coalesce(last.right, F.lit(0))
        return F.substr(text, skip + 1, F.greatest(F.length(text) - skip - F.coalesce(span.left, F.lit(0)), F.lit(0)))

    return F.array_join(F.transform(F.sequence(F.lit(0), size), kept), "")


def remove_passages(docs: DataFrame) -> DataFrame:
    """Remove repeated passages from documents (``doc_id``, ``text`` and any other columns).

    Returns the same rows and columns with ``text`` as cleaned. Null and
    empty texts stay as they are; no document is dropped.
    """
    keyed = docs.withColumn("_version", F.hash("text"))
    texts = keyed.select("doc_id", F.col("_version").alias("version"), "text")
    parts = F.array(F.struct(line_chunks(F.col("text")).alias("chunks"), "_spans"))
    passages = repeated_passages(texts.filter("text <> ''")).select("doc_id", F.col("version").alias("_version"), F.col("spans").alias("_spans"))
    cleaned = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.transform(parts, _without)[0])
    return keyed.join(passages, ["doc_id", "_version"], "left").withColumn("text", cleaned).select(*docs.columns)


def clean_documents(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table without repeated passages: ``doc_id``, ``text``; see ``remove_passages``."""
    return remove_passages(read_documents(spark, root).select("doc_id", "text"))
