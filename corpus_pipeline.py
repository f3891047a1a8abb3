"""From raw documents to packed training sequences, as five stages.

``run(spark, root)`` applies STAGES to the ``documents`` table below
``root``. Each stage gets what the one before it kept and is written as
Parquet on shared storage before the next one starts, so a failed stage can
be repeated on its own. The first four return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import langid, line_dedup, mixing, ngram_join, packing
from clickpulse.llm.common import materialise, read_documents

# Texts with less confidence than this in any language go.
LEAST_CONFIDENCE = 0.3
# Near copies: five words, similarity of 0.8.
COPY_WORDS, COPY_PERCENT = 5, 80


def _measured(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without letters or without a recognisable language."""
    net = langid.train_languages(docs)
    if net is None:
        return docs
    return docs.withColumn("_lang", langid.predicted(net, F.col("text"))).filter(
        (F.col("_lang.lang") != langid.UNKNOWN) & (F.col("_lang.score") >= LEAST_CONFIDENCE)
    ).drop("_lang")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages out of documents that others hold too."""
    return _measured(line_dedup.remove_passages(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    groups = ngram_join.similar_groups(docs, COPY_WORDS, COPY_PERCENT)
    return docs.join(groups.filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take every source by its weight; a document taken twice has two rows."""
    return _measured(mixing.mixed_texts(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the mix and place it in training sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_passages),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over the ``documents`` table and return the packed pieces."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, root), f"stage-{name}")
    return docs
