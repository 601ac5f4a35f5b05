"""Pack tokenized documents into training sequences that keep the source mixture."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.corpus import staged, table
from starmart.llm.tokens import default_tokenizer, token_ids, transducer
from starmart.operators.scans import exclusive_prefix


def stored_ids(ids: np.ndarray) -> bytes:
    """32-bit token ids as compressed byte planes: the upper bytes, mostly zero, cost next to nothing."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return pa.compress(planes, codec="zstd", asbytes=True)


def loaded_ids(data: bytes, n: int) -> np.ndarray:
    """The ``n`` token ids that :func:`stored_ids` stored."""
    planes = np.frombuffer(pa.decompress(data, 4 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<u4")[:, 0]


def _tokenized(text: str, tokenizer: str, end_id: int) -> Column:
    @F.pandas_udf("n long, ids binary")
    def tokenize(texts: pd.Series) -> pd.DataFrame:
        compiled, rows = transducer(tokenizer), []
        for text in texts:
            ids = np.append(token_ids(text, compiled), np.uint32(end_id))
            rows.append((len(ids), stored_ids(ids)))
        return pd.DataFrame(rows, columns=["n", "ids"])
    return tokenize(text)


def round_robin(queues: DataFrame, window: int, packet: int, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """Pieces of every document in the windows of one stream, by deficit round-robin.

    ``queues`` has ``row_id``, ``source`` and ``n`` (tokens).  Each source is a
    queue of shuffled documents in packets of at most ``packet`` tokens.  Each
    round grants a source its share of a window; it sends packets while its
    credit lasts and carries the rest to the next round.  As credit only adds
    up, a packet is sent in round ceil(tokens queued up to its end / grant),
    which every task works out on its own; only running totals cross
    partitions.  The packets, in order of round and source, form one stream
    without gaps, cut into windows.

    Shares follow ``weights`` by source, or else the tokens of each source, so
    that all queues run dry together.  A source without a weight, or with
    weight 0, gets a token a window, so most of it follows the others.
    """
    key = F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col("source").cast("string")))
    rows = queues.select("row_id", "n", key.alias("queue"), F.xxhash64("row_id").alias("place"))
    totals = rows.groupBy("queue").agg(F.sum("n").alias("weight"), F.count("*").alias("rows"))
    size = totals.agg(F.sum("weight").alias("n"), F.sum("rows").alias("rows")).first()
    if weights:
        given = F.create_map(*[F.lit(x) for s, w in weights.items() for x in ("1" if s is None else f"0{s}", float(w))])
        size_of_weights = float(sum(weights.values())) or 1.0
        # A grant of at least one token a round, or a queue would never be served.
        totals = totals.select("queue", F.greatest(F.element_at(given, F.col("queue")), F.lit(size_of_weights / window)).alias("weight"))
    else:
        size_of_weights = float(size.n or 1)
    grants = totals.select("queue", (F.col("weight") / size_of_weights * window).alias("grant"))
    blocks = max(64, (size.rows or 0) // 5000)
    queued = exclusive_prefix(rows, "queue", ["place", "row_id"], {"queued": ("sum", F.col("n"))},
                              F.floor((F.col("place") / F.lit(2.0 ** 63) + 1) / 2 * blocks)).join(grants, "queue")
    packets = (queued.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(packet).cast("long"))))
               .withColumn("length", F.least(F.lit(packet), F.col("n") - F.col("start")))
               .select("row_id", "queue", "start", "length", (F.col("queued") + F.col("start")).alias("queued"),
                       F.ceil((F.col("queued") + F.col("start") + F.col("length")) / F.col("grant")).alias("round")))
    rounds = (size.n or 0) / window
    at = exclusive_prefix(staged(packets, "packets"), [], ["round", "queue", "queued"], {"at": ("sum", F.col("length"))},
                          F.floor(F.col("round") / max(8, math.isqrt(int(rounds)) // 16)))
    cut = (at.withColumn("sequence_id", F.explode(F.sequence(
        F.floor(F.col("at") / window), F.floor((F.col("at") + F.col("length") - 1) / window))))
        .withColumn("from", F.greatest("at", F.col("sequence_id") * window))
        .select("row_id", "sequence_id", (F.col("start") + F.col("from") - F.col("at")).alias("start"),
                (F.least(F.col("at") + F.col("length"), (F.col("sequence_id") + 1) * window) - F.col("from")).alias("length"),
                (F.col("from") - F.col("sequence_id") * window).alias("offset")))
    # Packets of a document that follow each other in a window are one piece.
    return (cut.repartition("row_id").groupBy("row_id", "sequence_id", (F.col("offset") - F.col("start")).alias("shift"))
            .agg(F.min("start").alias("start"), F.sum("length").alias("length"))
            .select("row_id", "sequence_id", "start", "length", (F.col("start") + F.col("shift")).alias("offset")))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per piece, with the checksum of its ids."""
    for batch in batches:
        rows = []
        for doc_id, n, data, pieces in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n", "ids", "pieces"))):
            ids = loaded_ids(data, n)
            rows += [(doc_id, p["start"], p["length"], zlib.crc32(ids[p["start"]:p["start"] + p["length"]]), n,
                      p["sequence_id"], p["offset"]) for p in pieces]
        columns = zip(*rows) if rows else [[]] * 7
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                         ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])


def pack(docs: DataFrame, tokenizer: str | None = None, window: int = 2048, packet: int = 512, end_id: int = 1,
         weights: Mapping[str | None, float] | None = None) -> tuple[DataFrame, DataFrame]:
    """Tokenized documents and the pieces that pack them into sequences of ``window`` tokens.

    The first frame has ``row_id``, ``doc_id``, ``source``, ``n`` (tokens,
    ``end_id`` included) and ``ids`` (see :func:`loaded_ids`); the second has
    ``row_id``, ``sequence_id``, ``start`` (in the document), ``length`` and
    ``offset`` (in the sequence).  Every token lies in one piece and every
    sequence but the last is full.  NULL and empty texts are the end token
    alone; NULL is a source like any other; repeated rows are packed each; an
    empty table gives no rows.
    """
    tokenized = staged(docs.select("doc_id", "source", F.monotonically_increasing_id().alias("row_id"),
                                   _tokenized("text", tokenizer or default_tokenizer(), end_id).alias("t"))
                       .select("row_id", "doc_id", "source", "t.n", "t.ids"), "token-ids")
    return tokenized, round_robin(tokenized.select("row_id", "source", "n"), window, packet, weights)


def packed_pieces(docs: DataFrame, tokenizer: str | None = None, window: int = 2048) -> DataFrame:
    """One row per piece of :func:`pack`, with the CRC-32 of its ids as little-endian 32-bit numbers."""
    tokenized, pieces = pack(docs, tokenizer, window)
    of_row = pieces.groupBy("row_id").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("pieces"))
    kind = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return (tokenized.select("row_id", F.col("doc_id").cast("long"), "n", "ids").join(of_row, "row_id")
            .select("doc_id", "n", "ids", "pieces").mapInArrow(_digests, kind))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All of ``documents`` packed into sequences of 2048 tokens, each near the corpus's source mixture."""
    return packed_pieces(table(spark, folder, "documents"))
