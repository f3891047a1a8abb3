"""Find licence notices by an exact containment join against short templates.

A text block (a line with the lines that a notice starting in it can reach)
matches a template when it holds at least ``THRESHOLD`` of the template's
distinct words, so a notice is found however its lines are wrapped. All words are put in one
global order, rarest in the corpus first, and three exact filters spare most
comparisons: a matching block must hold one of the template's first few
words (prefix), enough template words at all (length), and enough of them
from the first common one on (position). Survivors are compared in full.
Fixed phrases are also located word by word.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.common import ascii_lower, count_runs, materialise, read_documents

THRESHOLD = 0.9
# Words that may stand between those of a notice: a stretch of this many times its length is searched.
LOOSENESS = 1.5

# Phrases located word by word, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Usual one-line notices and their labels.
TEMPLATES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
}

# What stands between words: ASCII characters other than letters and digits.
_GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def words_of(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and all characters beyond ASCII."""
    return F.filter(F.split(ascii_lower(text), f"[{_GAP}]+"), lambda w: w != "")


def _strings(values) -> Column:
    return F.array(*map(F.lit, values)) if values else F.array().cast("array<string>")


def word_order(blocks: DataFrame, templates: dict[str, str]) -> list[str]:
    """The templates' words, the rarest in ``blocks`` (column ``words``) first."""
    vocabulary = sorted({w for t in templates for w in t.split()})
    counted = (
        blocks.select(F.explode(F.array_intersect("words", _strings(vocabulary))).alias("word")).groupBy("word").count()
    )
    counts = {r["word"]: r["count"] for r in counted.collect()}  # one row per template word at most
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def _closest(words: Column, template: Column, reach: Column) -> Column:
    """The most words of a template that stand within ``reach`` words of each other."""
    starts = F.filter(F.transform(words, lambda word, i: F.when(F.array_contains(template, word), i)), lambda i: i.isNotNull())
    return F.array_max(F.transform(starts, lambda i: F.size(F.array_intersect(F.slice(words, i + 1, reach), template))))


def contained_templates(blocks: DataFrame, templates: dict[str, str], threshold: float = THRESHOLD) -> DataFrame:
    """Join ``blocks`` (with an array ``words``) to every template they contain.

    Adds ``label`` and ``containment`` (share of the template's distinct
    words, at least ``threshold``); a row per block and matching template.
    The words must stand in a stretch little longer than the template.
    """
    order = word_order(blocks, templates)
    rank = {w: i for i, w in enumerate(order)}
    rows = []
    for text, label in sorted(templates.items()):
        ranked = sorted(set(text.split()), key=rank.get)
        least = ceil(threshold * len(ranked) - 1e-9)
        for at, word in enumerate(ranked[: len(ranked) - least + 1]):
            rows.append((word, at, ranked, least, ceil(len(text.split()) * LOOSENESS), label))
    prefixes = blocks.sparkSession.createDataFrame([], "word string, at int, template array<string>, least int, reach int, label string")
    if rows:
        row = [F.struct(F.lit(w).alias("word"), F.lit(a).alias("at"), _strings(t).alias("template"), F.lit(n).alias("least"), F.lit(r).alias("reach"), F.lit(b).alias("label")) for w, a, t, n, r, b in rows]
        prefixes = blocks.sparkSession.range(1).select(F.inline(F.array(*row)))
    first_words = _strings(sorted({r[0] for r in rows}))
    known = F.array_intersect(_strings(order), F.col("words"))  # in global order
    return (
        blocks.filter(F.arrays_overlap("words", first_words))
        .withColumn("known", known)
        .select("*", F.posexplode("known").alias("place", "word"))
        .join(F.broadcast(prefixes), "word")  # a constant of the library, a few rows per template
        .filter(F.size("known") >= F.col("least"))
        .filter(F.least("place", "at") + F.least(F.size("known") - F.col("place"), F.size("template") - F.col("at")) >= F.col("least"))
        .filter(F.size(F.array_intersect("known", "template")) >= F.col("least"))
        .withColumn("common", _closest(F.col("words"), F.col("template"), F.col("reach")))
        .filter(F.col("common") >= F.col("least"))
        .withColumn("containment", F.col("common") / F.size("template"))
        .drop("known", "place", "word", "at", "template", "least", "reach", "common")
        .distinct()
    )


def phrase_places(words: Column, phrases: dict[str, str]) -> Column:
    """Where phrases stand in an array of words: array of (at, label), words counted from 0."""

    def here(word: Column, at: Column) -> Column:
        label = F.lit(None).cast("string")
        for phrase, name in phrases.items():
            parts = phrase.split()
            match = word == parts[0]
            for k, part in enumerate(parts[1:], 1):
                match &= F.get(words, at + k) == part
            label = F.when(match, name).otherwise(label)
        return F.struct(at.cast("long").alias("at"), label.alias("label"))

    return F.filter(F.transform(words, here), lambda p: p.label.isNotNull())


def _phrase_pattern(phrases: dict[str, str]) -> str:
    """Finds texts that hold a phrase, in any case and with any gaps between its words."""
    return "(?i)(" + "|".join(f"[{_GAP}]+".join(p.split()) for p in phrases) + ")"


def _needed_words(templates: dict[str, str], threshold: float) -> list[str]:
    """Words of which every block that can match a template holds one.

    A block that lacks more words than the threshold allows can't match, so
    it must hold one of any so many; the longest ones are the quickest to rule out.
    """
    needed = set()
    for template in templates:
        words = sorted(set(template.split()), key=lambda w: (-len(w), w))
        needed.update(words[: len(words) - ceil(threshold * len(words) - 1e-9) + 1])
    return sorted(needed)


def text_blocks(text: Column, longest: int) -> Column:
    """The words of every line and of the lines after it that a notice of ``longest`` words can reach.

    Whole lines between a notice's first and last one hold nothing else, so
    they have at most ``longest`` - 2 words. A line without words ends a block.
    """

    def block(lines: Column, line: Column, i: Column) -> Column:
        def reach(state: Column, after: Column) -> Column:
            goes_on = state.open & (F.size(after) > 0) & (state.words <= longest - 2)
            return F.struct((state.words + F.size(after)).alias("words"), (state.lines + goes_on.cast("int")).alias("lines"), goes_on.alias("open"))

        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines"), (F.size(line) > 0).alias("open"))
        more = F.aggregate(F.slice(lines, i + 2, F.lit(longest)), start, reach).lines
        return F.flatten(F.slice(lines, i + 1, more + 1))

    # A one-element array names the lines' words, so they are split once.
    lines = F.array(F.transform(F.split(text, "\n"), words_of))
    return F.transform(lines, lambda all_lines: F.transform(all_lines, lambda line, i: block(all_lines, line, i)))[0]


def scan_documents(docs: DataFrame, phrases=PHRASES, templates=TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """Licence labels of every document (``doc_id``, ``text``; a null text is empty).

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of fixed phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, else
    null), ``base_labels`` and ``labels`` (those of matching templates too;
    sorted, comma-joined) and ``score``: 1 if a phrase stands in the text,
    else the best containment of a template, else 0.
    """
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<at:bigint,label:string>>")
    places = F.when(text.rlike(_phrase_pattern(phrases)), phrase_places(words_of(text), phrases)).otherwise(none)
    needed = _needed_words(templates, threshold)
    longest = max((len(t.split()) for t in templates), default=1)
    blocks = F.filter(text_blocks(text, longest), lambda block: F.arrays_overlap(block, _strings(needed)))
    rows = materialise(
        docs.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            count_runs(text, _GAP).alias("n_words"),
            places.alias("places"),
            F.when(text.rlike("(?i)(" + "|".join(needed) + ")"), blocks).alias("blocks"),
        ),
        "licence-blocks",
    )
    blocks = rows.select("row", F.explode("blocks").alias("words"))
    found = (
        contained_templates(blocks, templates, threshold)
        .groupBy("row")
        .agg(F.collect_set("label").alias("found"), F.max("containment").alias("containment"))
    )
    base = F.array_distinct(F.col("places.label"))
    starts = F.col("places.at")
    return rows.join(found, "row", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("found", _strings([])))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of the whole ``documents`` table; see ``scan_documents``."""
    return scan_documents(read_documents(spark, root))
