"""Best-fit packing of documents into training sequences, planned on a length histogram.

How full each sequence gets depends only on how many pieces there are of each length, so
best-fit decreasing runs over those counts (at most one per possible length) instead of over
documents.  Its plan says which ranks of a length go to which sequences; documents then take
their places by joining on their rank within their length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.llm.tokenizing import TextEncoder, portions
from repopulse.session import cut_lineage

RANK_BLOCK = 4096
PLAN_SCHEMA = ("length int, first_rank long, pieces long, per_sequence long, "
               "first_sequence long, offset int")


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over ``{length: count}``; rows as in ``PLAN_SCHEMA``.

    Sequences with the same free space stand together as (first number, how many).  A row puts
    ``per_sequence`` pieces into each of consecutive sequences, at ``offset`` and after.
    """
    plan, opened = [], 0
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)
    free: list[int] = []

    def put(space: int, first: int, number: int) -> None:
        if space and number:
            if not groups[space]:
                insort(free, space)
            groups[space].append((first, number))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(free, length)
            if at < len(free):
                space = free[at]
                first, number = groups[space].pop()
                if not groups[space]:
                    free.pop(at)
            else:
                space, first, number = capacity, opened, -(-left // (capacity // length))
                opened += number
            each = min(space // length, left)
            used = min(number, left // each)
            plan.append((length, rank, used * each, each, first, capacity - space))
            put(space - each * length, first, used)
            put(space, first + used, number - used)
            left -= used * each
            rank += used * each
    return plan


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of every document, with their places among equally long ones of a partition.

    ``docs`` has (doc_id, text); a null text is empty and has only the end id.  Documents of
    more than ``capacity`` ids are cut; columns: doc_id, piece, start, length, ids_crc32 (of
    the ids as little-endian 32-bit integers), part, place.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.load(source.value)
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        for whole in batches:
            for batch in portions(whole):
                texts = [t or "" for t in batch.column(1).to_pylist()]
                rows = []
                for row, ids in enumerate(encoder.encode(texts)):
                    data = np.append(np.frombuffer(ids, encoder.id_type), end_id).astype("<u4").tobytes()
                    for piece, start in enumerate(range(0, len(data), 4 * capacity)):
                        block = data[start:start + 4 * capacity]
                        length = len(block) // 4
                        rows.append((row, piece, start // 4, length, zlib.crc32(block), part, seen[length]))
                        seen[length] += 1
                row, *columns = zip(*rows)
                kinds = (pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), *map(pa.array, columns, kinds)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length int, ids_crc32 long, part int, place long")


def place_pieces(spark: SparkSession, pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with sequence_id and offset; ``pieces`` must give the same rows when read again.

    Ranks within a length are numbered partition by partition, so a length that most documents
    share is never gathered.  The plan is joined by length and block of ranks.
    """
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut_lineage(sizes.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0))))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_best_fit(counts, capacity), PLAN_SCHEMA)
    block = F.floor(F.col("rank") / RANK_BLOCK)
    blocks = plan.select("*", F.explode(F.sequence(
        F.floor(F.col("first_rank") / RANK_BLOCK),
        F.floor((F.col("first_rank") + F.col("pieces") - 1) / RANK_BLOCK))).alias("block"))
    ranked = (pieces.join(sizes.drop("n"), ["length", "part"])
              .withColumn("rank", F.col("earlier") + F.col("place")).withColumn("block", block))
    index = F.col("rank") - F.col("first_rank")
    return (ranked.join(blocks, ["length", "block"]).where((index >= 0) & (index < F.col("pieces")))
            .withColumn("sequence_id", F.col("first_sequence") + F.floor(index / F.col("per_sequence")))
            .withColumn("offset", F.col("offset") + index % F.col("per_sequence") * F.col("length"))
            .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                    "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Every document's pieces with their sequence and place in it, in as few sequences as
    best-fit decreasing needs.

    ``docs`` has (doc_id, text), ``tokenizer`` is the contents of a tokenizer file.  Columns:
    doc_id, piece, start, length, ids_crc32, sequence_id, offset.  Repeated rows and ids are
    packed as often as they occur; an empty table gives no rows.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer, end_id, capacity))
    return place_pieces(docs.sparkSession, pieces, capacity)
