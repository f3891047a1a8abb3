"""Mix document sources to target weights along a low-discrepancy schedule.

Every source's documents form one shuffled stream of words, cut into blocks
of equal length. The mix is a sequence of slots, one block each. Slot ``j``
of ``T`` takes the point ``j * g mod T`` with ``g`` close to ``T`` divided by
the golden ratio; the points are laid over the sources' cumulative shares,
so any stretch of the mix holds the sources close to their weights, and in
all every source gets exactly its number of slots. A source's slots are
ranked and take its blocks in order, starting over at its end.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clickpulse.llm.common import SPACE, count_runs, materialise, read_documents, running_total, small, spread

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_EPOCHS = 2.0
BLOCK_WORDS = 1024


def source_targets(sizes: DataFrame, weights=WEIGHTS, share=SHARE, most=MOST_EPOCHS) -> DataFrame:
    """Words to take per source: ``source``, ``source_no``, ``source_size``, ``target``.

    Sources in code-point order (null last) get the weights in turn, over and
    over. Together they take ``share`` of all words. No target exceeds
    ``most`` times its source; what is cut off goes to the others by weight.
    With sources sorted by cap per weight, the level that just spends the
    total is the highest of (total - caps before) / (weights from here on).
    """
    places = F.row_number().over(W.orderBy(F.asc_nulls_last("source"))) - 1
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", places)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1))
        .withColumn("cap", F.col("source_size") * most)
    )
    by_need = W.orderBy(F.col("cap") / F.col("weight"), "source_no")
    everything = W.partitionBy()
    level = (
        F.lit(share) * F.sum("source_size").over(everything)
        - F.coalesce(F.sum("cap").over(by_need.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    ) / F.sum("weight").over(by_need.rowsBetween(0, W.unboundedFollowing))
    return (
        sources.withColumn("level", level)
        .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_no", "source_size", "target")
    )


def slot_schedule(targets: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """The mix as slots: ``slot`` (place in the mix), ``source_no``, ``block``, ``words``.

    ``targets`` has ``source_no``, ``source_size`` and ``target``. The last
    slot of a source may take only the first words of its block, so that the
    source ends at its target, rounded to a word.
    """
    spark = targets.sparkSession
    wanted, size = F.round("target").cast("long"), F.col("source_size")
    shares = (
        targets.filter("source_size > 0")
        .select("source_no", size, wanted.alias("wanted"), F.ceil(size / block).alias("blocks"))
        .withColumn("epochs", F.floor(F.col("wanted") / size))
        .withColumn("rest", F.col("wanted") - F.col("epochs") * size)
        .withColumn("slots", F.col("epochs") * F.col("blocks") + F.ceil(F.col("rest") / block))
        .withColumn("to", F.sum("slots").over(W.orderBy("source_no")))
        .filter("slots > 0")
    )
    shares = materialise(shares, "mix-shares")
    total = shares.agg(F.max("to")).first()[0] or 0
    step = next((g for g in range(max(1, round(total * 0.6180339887498949)), 2 * total + 2) if gcd(g, total) == 1), 1)
    # Slots meet their source's interval of points by equal cells, not by a range join.
    cell = max(1, total // 1024)
    start = F.col("to") - F.col("slots")
    cells = shares.withColumn("cell", F.explode(F.sequence(F.floor(start / cell), F.floor((F.col("to") - 1) / cell))))
    point = F.pmod(F.col("slot").cast("decimal(20,0)") * F.lit(step).cast("decimal(18,0)"), F.lit(max(1, total)).cast("decimal(38,0)"))
    slots = (
        spark.range(total)
        .select(F.col("id").alias("slot"))
        .withColumn("point", point.cast("long"))
        .withColumn("cell", F.floor(F.col("point") / cell))
        .join(small(cells), "cell")
        .filter((F.col("point") >= start) & (F.col("point") < F.col("to")))
        .withColumn("one", F.lit(1))
    )
    turn = F.col("turn")
    ranked = running_total(slots, "source_no", ["slot"], "one", "turn", total)
    full = F.least(F.lit(block).cast("long"), F.col("source_size") - F.col("block") * block)
    last = F.when(turn < F.col("epochs") * F.col("blocks"), full).otherwise(
        F.least(full, F.col("rest") - F.col("block") * block)
    )
    return ranked.withColumn("block", turn % F.col("blocks")).select("slot", "source_no", "block", last.alias("words"))


def mix(sizes: DataFrame, targets: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """What each slot of the mix takes: ``slot``, ``row``, ``first`` word and ``words``.

    ``sizes`` has ``row`` (a unique long), ``source``, ``size`` and ``order``,
    a hash of the document by which it is shuffled, so that reruns agree
    however the files are split; ``targets`` comes from ``source_targets``.
    """
    sized = sizes.filter("size > 0").join(
        small(targets.select(F.col("source").alias("_source"), "source_no")), F.col("source").eqNullSafe(F.col("_source"))
    )
    shuffled = sized.select("row", "source_no", "size", "order")
    streams = running_total(shuffled, "source_no", ["order", "row"], "size", "start", sizes.count())
    covered = F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))
    pieces = streams.withColumn("block", F.explode(covered))
    begin = F.greatest("start", F.col("block") * block)
    end = F.least(F.col("start") + F.col("size"), F.col("block") * block + F.col("words"))
    return (
        pieces.join(slot_schedule(targets, block), ["source_no", "block"])
        .withColumn("first", begin - F.col("start"))
        .withColumn("words", end - begin)
        .filter("words > 0")
        .select("slot", "row", "first", "words")
    )


def _sized(docs: DataFrame, *columns: Column) -> DataFrame:
    """Documents with a row number of their own, their hash and their word count, written once."""
    measured = docs.select(
        "doc_id",
        "source",
        spread("doc_id", "source", "text").alias("order"),
        count_runs(F.col("text"), SPACE).alias("size"),
        *columns,
    )
    return materialise(measured.withColumn("row", F.monotonically_increasing_id()), "document-sizes")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (of its source)
    and ``taken``, repeats counted. A document taken nowhere has 0; rows that
    share an id are mixed as documents of their own.
    """
    sizes = _sized(read_documents(spark, root))
    targets = materialise(source_targets(sizes), "source-targets")
    taken = mix(sizes, targets).groupBy("row").agg(F.sum("words").alias("taken"))
    named = targets.select(F.col("source").alias("_source"), "source_size", "target")
    return (
        sizes.join(taken, "row", "left")
        .join(small(named), F.col("source").eqNullSafe(F.col("_source")))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def mixed_texts(docs: DataFrame) -> DataFrame:
    """The mix as documents with the columns of ``docs``, a row for each time one is taken.

    A document that the mix takes once and a half gives its whole text and
    then the words of the second round. Documents taken nowhere, and those
    without words, are not part of the mix.
    """
    sizes = _sized(docs, F.struct("*").alias("doc"))
    targets = materialise(source_targets(sizes), "source-targets")
    taken = mix(sizes, targets).groupBy("row").agg(F.sum("words").alias("taken"))
    size, copy = F.col("size"), F.col("copy")
    words = F.least(size, F.col("taken") - copy * size)
    between = f"(?<=[{SPACE}])(?=[^{SPACE}])"
    trimmed = F.regexp_replace("doc.text", f"^[{SPACE}]+", "")
    part = F.array_join(F.slice(F.split(trimmed, between), F.lit(1), words.cast("int")), "")
    return (
        sizes.join(taken, "row")
        .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("taken") / size) - 1)))
        .select(F.col("doc").withField("text", F.when(words == size, F.col("doc.text")).otherwise(part)).alias("doc"))
        .select("doc.*")
    )
