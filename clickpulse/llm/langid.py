"""Language identification by a small convolutional network over bytes.

A text is cut into windows of fixed length. Filters of several widths slide
over a window's bytes, each keeps its strongest response (max pooling), and
a softmax over these turns them into language probabilities. A text's
language is the one with the highest mean probability over all its windows.

The network is trained in numpy on a bounded sample of labelled texts. A
filter's response is a sum of one weight per byte under it, so applying the
network needs table lookups only: weights of two neighbouring bytes are
added up beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clickpulse.llm.common import read_documents

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8

# The training sample: windows per language, and in all.
SAMPLE_PER_LANGUAGE = 2000
SAMPLE = 40_000

UNKNOWN = "und"


def window_bytes(text: str | None) -> np.ndarray:
    """A text's UTF-8 bytes as rows of WINDOW, the last one filled up with spaces."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    padded = np.full(max(1, -(-len(raw) // WINDOW)) * WINDOW, 32, np.uint8)
    padded[: len(raw)] = raw
    return padded.reshape(-1, WINDOW)


class ByteConvNet:
    """Weights of the network: ``filters[w][k][byte]`` per width, then a softmax layer."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = {w: rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        self.out = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)
        self.pairs: dict[tuple[int, int], np.ndarray] = {}

    def responses(self, windows: np.ndarray, width: int) -> np.ndarray:
        """Every filter of one width at every place: (windows, places, FILTERS)."""
        weights, places = self.filters[width], WINDOW - width + 1
        total = 0
        for k in range(0, width - 1, 2):
            if (width, k) not in self.pairs:
                self.pairs[width, k] = (weights[k][:, None] + weights[k + 1][None]).reshape(-1, FILTERS)
            pair = windows[:, k : k + places].astype(np.intp) * 256 + windows[:, k + 1 : k + 1 + places]
            total = total + self.pairs[width, k].take(pair, axis=0)
        if width % 2:
            total = total + weights[-1].take(windows[:, width - 1 :], axis=0)
        return total

    def pooled(self, windows: np.ndarray) -> np.ndarray:
        return np.concatenate([self.responses(windows, w).max(axis=1) for w in WIDTHS], axis=1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of every window."""
        return self._softmax(np.maximum(self.pooled(windows), 0))

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.out + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def train(self, windows: np.ndarray, labels: np.ndarray, rounds: int = 12, batch: int = 128, seed: int = 7) -> None:
        """Adam on cross-entropy; ``labels`` are places in ``languages``."""
        rng = np.random.default_rng(seed)
        parameters = [*(self.filters[w] for w in WIDTHS), self.out, self.bias]
        mean, square = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
        step = 0
        for _ in range(rounds):
            order = rng.permutation(len(labels))
            for at in range(0, len(order), batch):
                rows = order[at : at + batch]
                seen = windows[rows]
                self.pairs.clear()
                peaks, tops = [], []
                for w in WIDTHS:
                    response = self.responses(seen, w)
                    peak = response.argmax(axis=1)
                    peaks.append(peak)
                    tops.append(np.take_along_axis(response, peak[:, None], axis=1)[:, 0])
                raw = np.concatenate(tops, axis=1)
                features = np.maximum(raw, 0)
                error = self._softmax(features)
                error[np.arange(len(rows)), labels[rows]] -= 1
                error /= len(rows)
                back = (error @ self.out.T) * (raw > 0)
                gradients = []
                for i, w in enumerate(WIDTHS):
                    gradient = np.zeros_like(self.filters[w])
                    part = back[:, i * FILTERS : (i + 1) * FILTERS]
                    for k in range(w):
                        under = np.take_along_axis(seen, peaks[i] + k, axis=1)
                        np.add.at(gradient[k], (under, np.arange(FILTERS)[None]), part)
                    gradients.append(gradient)
                gradients += [features.T @ error, error.sum(axis=0)]
                step += 1
                for p, g, m, s in zip(parameters, gradients, mean, square, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
        self.pairs.clear()


def held_out(doc_id: Column) -> Column:
    """One document in four is kept out of training, chosen by the CRC-32 of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def train_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, most: int = SAMPLE) -> ByteConvNet | None:
    """Train on one window of each sampled text; None if no text is labelled.

    ``docs`` has ``doc_id``, ``text`` and ``lang``. The sample is drawn by a
    hash of the id, so it is the same each time.
    """
    order = F.xxhash64(F.lit(11), "doc_id")
    room = F.greatest(F.lit(1), F.length("text") - WINDOW + 1)
    place = (F.pmod(F.xxhash64(F.lit(12), "doc_id"), room) + 1).cast("int")
    rows = (
        docs.filter("lang is not null and text is not null")
        .select("lang", order.alias("order"), F.substr("text", place, F.lit(WINDOW)).alias("text"))
        .withColumn("n", F.row_number().over(W.partitionBy("lang").orderBy("order", "text")))
        .filter(F.col("n") <= per_language)
        .orderBy("n", "lang")
        .limit(most)
        .collect()
    )
    if not rows:
        return None
    languages = sorted({r["lang"] for r in rows})
    net = ByteConvNet(languages)
    windows = np.concatenate([window_bytes(r["text"])[:1] for r in rows])
    net.train(windows, np.array([languages.index(r["lang"]) for r in rows]))
    return net


def predicted(net: ByteConvNet | None, text: Column, most: int = 1024) -> Column:
    """A text's language as a struct of ``lang`` and ``score``, the mean probability.

    A text that is null or has no letter gets ``und`` and 0. ``most``
    windows go through the network at a time.
    """

    @F.pandas_udf("lang string, score double")
    def network(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            if net is None or texts.empty:
                yield pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
                continue
            windows = [window_bytes(t) for t in texts]
            counts = np.array([len(w) for w in windows])
            rows = np.concatenate(windows)
            found = np.concatenate([net.probabilities(rows[a : a + most]) for a in range(0, len(rows), most)])
            means = np.add.reduceat(found, np.cumsum(counts) - counts, axis=0) / counts[:, None]
            languages = np.array(net.languages, object)[means.argmax(axis=1)]
            yield pd.DataFrame({"lang": languages, "score": means.max(axis=1).clip(0, 1).astype(float)})

    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(lettered, network(text)).otherwise(unknown)


def identify(docs: DataFrame, net: ByteConvNet | None) -> DataFrame:
    """Language of every text (``doc_id``, ``text``), from the text alone.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``; see ``predicted``.
    """
    found = docs.select("doc_id", predicted(net, F.col("text")).alias("found"))
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Train on three quarters of the ``documents`` table and label all of it; see ``identify``."""
    docs = read_documents(spark, root)
    return identify(docs, train_languages(docs.filter(~held_out(F.col("doc_id")))))
