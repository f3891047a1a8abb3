"""Pack tokenized documents into training sequences by bulk-synchronous best fit.

Documents become token pieces of at most one sequence. Pieces and the gaps
left in open sequences are sorted by length. In each step the longest
pieces still waiting sweep the gaps for their successor, the smallest gap
that holds them; pieces that ask for the same gap are served by rank, one
per gap; the gaps shrink, and the next step begins. What finds no gap opens
a sequence.

Lengths are whole numbers up to the sequence length, so the sorted lists
are kept as runs: how many pieces have a length, which range of sequences
has a gap. A sweep handles runs, whose number depends on the sequence
length alone, not on the data. Everything per document (tokenizing, ranking
within a length, taking the assigned place) runs on Spark.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.common import materialise, read_documents, running_total, spread

SEQUENCE = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"

_PIECES = "doc_id long, row long, piece int, start long, length long, ids_crc32 long"
# How the byte-level vocabulary splits a text before it merges bytes.
_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


class ByteTokenizer:
    """Token ids of a byte-level BPE vocabulary, given as a file of the tokenizers library.

    Its merges run in tiktoken, which takes a quarter of the time for the
    same ids. Texts that hold a special token's string are left to the
    tokenizers library, which knows such tokens.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.special = re.compile("|".join(map(re.escape, added)) if added else r"(?!)")
        # The vocabulary writes bytes as printable characters; those that aren't printable come after 255.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in vocabulary.items() if t not in added}
        self.merges = tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without any around it."""
        if self.special.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self.merges.encode_ordinary(text), np.uint32)


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Tokenize ``doc_id``, ``row`` and ``text``, close each text by ``end_id`` and cut long ones.

    Cuts count from the end, so only a document's first piece can be shorter
    than ``size``. A null text is empty and gives the closing token alone.
    ``ids_crc32`` is taken of a piece's ids as little-endian 32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = ByteTokenizer(tokenizer)
        for batch in batches:
            out: list[list] = [[] for _ in range(6)]
            for doc, row, text in zip(batch["doc_id"].to_pylist(), batch["row"].to_pylist(), batch["text"], strict=True):
                ids = np.append(tokens.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                first = len(ids) % size or size
                starts = [0, *range(first, len(ids), size)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    for column, value in zip(out, (doc, row, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())), strict=True):
                        column.append(value)
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "row", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types, strict=True)], names)

    return docs.select("doc_id", "row", "text").mapInArrow(run, _PIECES)


def best_fit(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Assign runs of equally long pieces to runs of sequences.

    ``counts`` tells how many pieces have each length. Returns (length,
    first rank, pieces, first sequence, offset): piece ``first rank + i`` of
    that length goes to sequence ``first sequence + i``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: runs of sequences as (first, number)
    sizes: list[int] = []  # the gaps there are, sorted
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, waiting = 0, counts[length]
        while waiting:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, number = gaps[gap].pop()
                if number > waiting:
                    gaps[gap].append((first + waiting, number - waiting))
                    number = waiting
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, first, number = size, opened, waiting // max(1, size // length) or 1
                opened += number
            plan.append((length, rank, number, first, size - gap))
            rank, waiting = rank + number, waiting - number
            if gap > length:
                if gap - length not in gaps:
                    insort(sizes, gap - length)
                gaps.setdefault(gap - length, []).append((first, number))
    return plan


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Give every piece a place: adds ``sequence_id`` and ``offset``.

    ``pieces`` has ``row``, ``piece`` (together unique) and ``length`` from 1
    to ``size``. Sequences are filled from 0 without gaps between pieces.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    plan = best_fit(counts, size)
    schema = "length long, first_rank long, number long, first_sequence long, offset long"
    # Ranges of ranks meet their pieces by cells, as equal keys.
    cell = max(1, max(counts.values(), default=1) // 256)
    runs = (
        spark.createDataFrame(plan, schema)
        .withColumn("last_rank", F.col("first_rank") + F.col("number") - 1)
        .withColumn("cell", F.explode(F.sequence(F.floor(F.col("first_rank") / cell), F.floor(F.col("last_rank") / cell))))
    )
    ranked = running_total(
        pieces.withColumn("order", spread("row", "piece")).withColumn("one", F.lit(1)),
        "length",
        ["order", "row", "piece"],
        "one",
        "rank",
        sum(counts.values()),
    )
    return (
        ranked.withColumn("cell", F.floor(F.col("rank") / cell))
        .join(F.broadcast(runs), ["length", "cell"])  # bounded by the sequence length
        .filter(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
        .withColumn("sequence_id", F.col("first_sequence") + F.col("rank") - F.col("first_rank"))
        .drop("order", "one", "rank", "cell", "first_rank", "last_rank", "number", "first_sequence")
    )


def pack_texts(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE) -> DataFrame:
    """Tokenize and pack documents (``doc_id``, ``text``).

    Returns a row per piece: ``doc_id``, ``piece``, ``start`` (its document's
    ids before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. Rows that share an id are packed as documents of their own.
    ``tokenizer`` is a file in the format of the tokenizers library; it
    defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    rows = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    pieces = materialise(token_pieces(rows, tokenizer, size), "token-pieces")
    return pack(pieces, size).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 1024 tokens; see ``pack_texts``."""
    return pack_texts(read_documents(spark, root))
