"""Best-fit packing of documents into sequences of a fixed length.

The plan is made over a histogram, not over documents: at most one count for
each length reaches the driver, whatever the size of the corpus. Best fit runs
over these counts, longest first, and gives out slots in runs ("the next 500
pieces of 312 tokens go to sequences 7,000 to 7,499 at offset 1,736"). Pieces
then take their slots by a join on their rank among pieces of equal length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoheat.llm.common import documents, slices, stored
from geoheat.llm.tokens import chunk_encoder, tokenizer_path

CAPACITY = 2048
END_ID = 0
#: A table of ranks up to this many rows (about 40 MB) is broadcast, a larger one is joined by a shuffle.
BROADCAST_ROWS = 1_000_000

_SLOTS = "length int, rank_from long, n long, first_sequence long, per_sequence long, first_offset long"


def cut(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """(start, length) of a document's pieces: all full, but for the first."""
    first = length % capacity or min(length, capacity)
    if first:
        yield 0, first
    for start in range(first, length, capacity):
        yield start, capacity


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise ``doc_id, text`` and cut the ids, with ``end_id`` after each document, into pieces.

    ``task, task_rank`` tell the pieces of one length apart: the writing task
    and the piece's place among those of its length there.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen, end = TaskContext.get().partitionId(), Counter(), np.uint32(end_id).tobytes()
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                texts = [t or "" for t in part.column("text").to_pylist()]
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), chunk_encoder(tokenizer).encode(texts)):
                    ids += end
                    for k, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                        rows.append((doc_id, k, start, length, ids[4 * start : 4 * (start + length)], task, seen[length]))
                        seen[length] += 1
                columns = [pa.array(c) for c in zip(*rows)]
                columns[0] = columns[0].cast(part.schema.field("doc_id").type)
                for k, kind in ((1, pa.int32()), (3, pa.int32()), (5, pa.int32())):
                    columns[k] = columns[k].cast(kind)
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids", "task", "task_rank"])

    return docs.select("doc_id", "text").mapInArrow(
        pieces, f"doc_id {id_type}, piece int, start long, length int, ids binary, task int, task_rank long")


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first, over ``{length: pieces}``.

    Returns runs of slots ``(length, rank_from, n, first_sequence,
    per_sequence, first_offset)``: the piece of rank ``rank_from + i`` goes to
    sequence ``first_sequence + i // per_sequence``, ``i % per_sequence``
    lengths after ``first_offset``. The runs depend on the lengths in use, not
    on the number of pieces.
    """
    open_runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room left: (first, sequences)
    slots, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left, room = 0, counts[length], length
        while left:
            while room < capacity and not open_runs[room]:
                room += 1
            if room < capacity:
                first, n = open_runs[room].pop()
            else:
                first, n = sequences, -(-left // (capacity // length))
                sequences += n
            # In the fullest sequence that has room, pieces follow each other until it is full.
            each = room // length
            full = min(n, left // each)
            for used, per in ((full, each), (min(n - full, 1), left - full * each if full < n else 0)):
                if used and per:
                    slots.append((length, rank, used * per, first, per, capacity - room))
                    open_runs[room - per * length].append((first, used))
                    rank, left, first, n = rank + used * per, left - used * per, first + used, n - used
            if n:
                open_runs[room].append((first, n))
    return slots


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``token_pieces``.

    Every piece gets a place; places in a sequence follow each other without
    a gap from offset 0. No pieces give an empty result.
    """
    spark = pieces.sparkSession
    by_task = stored(pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(plan_slots(counts, capacity), _SLOTS)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    if by_task.count() <= BROADCAST_ROWS:
        ranks = F.broadcast(ranks)
    placed = pieces.join(ranks, ["task", "length"]).withColumn("rank", F.col("earlier") + F.col("task_rank"))
    slot = F.col("rank") - F.col("rank_from")
    return (
        placed.join(F.broadcast(slots.withColumnRenamed("length", "slot_length")),
                    (F.col("length") == F.col("slot_length")) & (slot >= 0) & (slot < F.col("n")))
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(slot / F.col("per_sequence")))
        .withColumn("offset", F.col("first_offset") + slot % F.col("per_sequence") * F.col("length"))
        .select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id, piece, start, length, ids, sequence_id,
    offset``, with ``ids`` as little-endian unsigned 32-bit integers. Only
    documents longer than a sequence are cut. Null and empty texts hold the
    end id alone. Columns other than ``doc_id`` and ``text`` are not used;
    repeated rows are packed each.
    """
    return pack(stored(token_pieces(docs, tokenizer, capacity, end_id), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's pieces lie, with a checksum of their ids."""
    packed = pack_documents(documents(spark, tables_dir), tokenizer_path("byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
