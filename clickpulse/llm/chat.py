"""Format reply trees as conversations for chat training.

Messages form trees: each answers a parent message. A tree may branch, so
one tree holds many root-to-leaf paths. Paths are found by self-joins that
double their reach each time (1, 2, 4 ... ancestors), so a thread of a
thousand turns takes ten joins. Branches are ranked by the sum of their
messages' scores, and each chosen path becomes one training text.

Template of one turn::

    <|role|>
    text</s>

Strings that this template or common chat tokenizers use as controls are
escaped inside roles and texts by a backslash behind their first character
(``</s>`` becomes ``<\\/s>``); one more is added where backslashes already
stand there, so that every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clickpulse.llm.common import materialise
from clickpulse.session import table_path

TURN_END = "</s>\n"
LEARNED_ROLE = "assistant"

# Control strings <|  <s>  </s>  [INST]  [/INST]: first character, then the rest.
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _escape_role(role: Column) -> Column:
    return F.regexp_replace(escape(role), r"\|(\\*)>", r"|\\$1>")


def _unescape_role(role: Column) -> Column:
    return unescape(F.regexp_replace(role, r"\|\\(\\*)>", "|$1>"))


def reply_paths(messages: DataFrame, keep: int = 1) -> DataFrame:
    """The ``keep`` best root-to-leaf paths of every tree.

    ``messages`` has ``tree``, ``node`` (unique in its tree), ``parent`` and
    ``score`` (null: 0). Returns a row per path and message: ``tree``,
    ``leaf`` (names the path), ``node`` and ``up``, its distance from the
    leaf. Equal scores go to the smaller leaf. A message whose parent is
    missing starts a tree of its own branch; messages whose parents form a
    circle lie on no path from a root and are left out.
    """
    nodes = messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("total"))
    known = nodes.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    jump = materialise(
        nodes.join(known, ["tree", "parent"], "left").select(
            "tree", "node", F.when(F.col("known"), F.col("parent")).alias("ancestor"), "total"
        ),
        "reply-links",
    )
    parents = jump.filter("ancestor is not null").select("tree", F.col("ancestor").alias("node"))
    leaves = jump.select("tree", "node").join(parents, ["tree", "node"], "left_anti")
    longest = jump.count()
    jumps = []
    while (2 ** len(jumps)) <= longest and not jump.filter("ancestor is not null").isEmpty():
        jumps.append(jump)
        further = jump.select(
            "tree", F.col("node").alias("ancestor"), F.col("ancestor").alias("next"), F.col("total").alias("more")
        )
        # Messages that have reached their root are done; only the others are joined again.
        longer = jump.filter("ancestor is not null").join(further, ["tree", "ancestor"]).select(
            "tree", "node", F.col("next").alias("ancestor"), (F.col("total") + F.col("more")).alias("total")
        )
        jump = materialise(jump.filter("ancestor is null").unionByName(longer), "reply-links")
    best = W.partitionBy("tree").orderBy(F.desc("total"), "node")
    paths = (
        jump.filter("ancestor is null")
        .join(leaves, ["tree", "node"])
        .withColumn("_rank", F.row_number().over(best))
        .filter(F.col("_rank") <= keep)
        .select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("up"))
    )
    for k in reversed(range(len(jumps))):
        above = paths.join(jumps[k].filter("ancestor is not null"), ["tree", "node"]).select(
            "tree", "leaf", F.col("ancestor").alias("node"), (F.col("up") + 2**k).alias("up")
        )
        paths = materialise(paths.unionByName(above), "reply-paths")
    return paths


def format_paths(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """One training text per path: ``tree``, ``leaf``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` lists (start, length) in code points of the assistant
    texts inside ``formatted``, which are what a model learns to write.
    Null roles and texts count as empty.
    """
    role = _escape_role(F.coalesce("role", F.lit("")))
    turns = paths.join(messages.select("tree", "node", "role", "text"), ["tree", "node"]).select(
        "tree",
        "leaf",
        "up",
        F.concat(F.lit("<|"), role, F.lit("|>\n")).alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"),
        F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False)).alias("learned"),
    )
    size = F.length("head") + F.length("body") + len(TURN_END)
    before = W.partitionBy("tree", "leaf").orderBy(F.desc("up")).rowsBetween(W.unboundedPreceding, -1)
    placed = turns.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head"))
    turn = F.struct(
        (-F.col("up")).alias("at"),
        F.concat("head", "body", F.lit(TURN_END)).alias("piece"),
        F.struct("start", F.length("body").cast("long").alias("length")).alias("span"),
        "learned",
    )
    return (
        placed.groupBy("tree", "leaf")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "tree",
            "leaf",
            F.array_join(F.col("turns.piece"), "").alias("formatted"),
            F.transform(F.filter("turns", lambda t: t.learned), lambda t: t.span).alias("loss_spans"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text), unescaped."""
    parts = F.filter(F.split(formatted, TURN_END), lambda p: p != "")

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "|>\n", 1)
        return F.struct(
            _unescape_role(F.substr(head, F.lit(3))).alias("role"),
            unescape(F.substr(part, F.length(head) + 4)).alias("text"),
        )

    return F.transform(parts, turn)


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, unescaped, as an array."""
    return F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s.start + 1, s.length)))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format whole conversations and describe what each training text holds, read back from it.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Every
    row is one turn, ordered by ``turn`` (null last; equal ones by role and
    text), and answers the turn before it. Rows without ``conv_id`` belong to no
    conversation and are left out. Returns ``conv_id``, ``n_turns``,
    ``turns_sha256``, ``loss_chars``, ``loss_sha256``, ``formatted_chars``.
    """
    order = W.partitionBy("tree").orderBy(F.asc_nulls_last("turn"), "role", "text")
    messages = materialise(
        conversations.select(F.col("conv_id").alias("tree"), "turn", "role", "text")
        .withColumn("node", F.row_number().over(order).cast("long"))
        .select("tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text")
        .withColumn("score", F.lit(0.0)),
        "conversation-messages",
    )
    texts = format_paths(reply_paths(messages), messages)
    turns = read_turns(F.col("formatted"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return (
        texts.withColumn("turns", turns)
        .withColumn("learned", F.array_join(read_learned(F.col("formatted"), F.col("loss_spans")), ""))
        .select(
            F.col("tree").alias("conv_id"),
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(said, 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2(F.col("learned"), 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def format_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Format every conversation of the ``conversations`` table; see ``conversation_digests``."""
    return conversation_digests(spark.read.parquet(table_path(root, "conversations")))
