"""Token ids in files that give quick access to single documents.

A store is a folder with two Parquet tables. ``dictionary`` holds one zstd
dictionary, trained on id arrays, and its hash. ``blocks`` holds runs of
documents in ascending id order: their ids, each document's ids compressed on
its own with the shared dictionary, and the index of where each begins. One
document is read by its block's id range and its entry in the index, without
decompressing its neighbours. Spark's writer commits the files, so a task that
is lost or runs twice leaves no part of a block behind.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoheat.llm.common import documents, slices
from geoheat.llm.tokens import chunk_encoder, tokenizer_path
from geoheat.sources.storage import job_dir

END_ID = 2
#: The dictionary is trained on at most this many documents and this many ids of each.
SAMPLE_DOCUMENTS, SAMPLE_IDS = 2_000, 4_096
DICTIONARY_BYTES = 64 << 10
LEVEL = 3


def _encoded(part: pa.RecordBatch, tokenizer: str, end_id: int) -> list[bytes]:
    end = np.uint32(end_id).tobytes()
    return [ids + end for ids in chunk_encoder(tokenizer).encode([t or "" for t in part.column("text").to_pylist()])]


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int) -> bytes:
    """A zstd dictionary from a bounded sample of the documents; empty if they are too few to train on."""
    import zstandard

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_pydict({"ids": [x[: 4 * SAMPLE_IDS] for x in _encoded(part, tokenizer, end_id)]})

    share = min(1.0, 2 * SAMPLE_DOCUMENTS / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    sample = [bytes(r["ids"]) for r in chosen.select("text").limit(SAMPLE_DOCUMENTS).mapInArrow(sampled, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Tokenise ``doc_id, text`` and write the ids, ``end_id`` after each document, in ascending id order.

    Null and empty texts hold the end id alone. Null ids come first; rows that
    repeat an id are ordered by text and stored each. An empty table gives an
    empty store. Other columns are not stored.
    """
    import zstandard

    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    dictionary = train_dictionary(docs, tokenizer, end_id)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "hash string, dictionary binary").coalesce(1).write.parquet(
        posixpath.join(path, "dictionary"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        shard, written = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, "text"):
                encoded = _encoded(part, tokenizer, end_id)
                lengths = [len(x) // 4 for x in encoded]
                packed = [compressor.compress(x) for x in encoded]
                ids = part.column("doc_id")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard], pa.int32()), pa.array([written], pa.int64()), pa.array([sum(lengths)], pa.int64()),
                     ids[:1], ids[-1:], pa.array([ids.to_pylist()], pa.list_(ids.type)), pa.array([lengths], pa.list_(pa.int64())),
                     pa.array([np.cumsum([0, *map(len, packed)])], pa.list_(pa.int64())), pa.array([digest]),
                     pa.array([b"".join(packed)], pa.binary())],
                    ["shard", "ids_before", "n_ids", "first_doc", "last_doc", "doc_ids", "lengths", "index", "dictionary_hash", "payload"])
                written += sum(lengths)

    docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        blocks, f"shard int, ids_before long, n_ids long, first_doc {id_type}, last_doc {id_type}, doc_ids array<{id_type}>, "
                "lengths array<long>, index array<long>, dictionary_hash string, payload binary",
    ).write.parquet(posixpath.join(path, "blocks"))


def _decompressed(spark: SparkSession, path: str, blocks: DataFrame, wanted: frozenset | None = None) -> DataFrame:
    import zstandard

    row = spark.read.parquet(posixpath.join(path, "dictionary")).first()
    digest, dictionary = row["hash"], bytes(row["dictionary"])
    id_type = blocks.schema["first_doc"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        for batch in batches:
            for k in range(batch.num_rows):
                block = {name: batch.column(name)[k] for name in batch.schema.names}
                if block["dictionary_hash"].as_py() != digest:
                    raise ValueError(f"{path}: a block was written with another dictionary")
                doc_ids, lengths = block["doc_ids"].as_py(), np.asarray(block["lengths"].values)
                index, payload = np.asarray(block["index"].values), memoryview(block["payload"].as_buffer())
                starts = block["start"].as_py() + np.cumsum(lengths) - lengths
                take = [i for i, d in enumerate(doc_ids) if wanted is None or d in wanted]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_ids[i] for i in take], batch.schema.field("first_doc").type), pa.array(starts[take], pa.int64()),
                     pa.array([decompressor.decompress(payload[index[i] : index[i + 1]]) for i in take], pa.binary())],
                    ["doc_id", "start", "ids"])

    return blocks.mapInArrow(read, f"doc_id {id_type}, start long, ids binary")


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``start``, the number of ids in the store before each."""
    blocks = spark.read.parquet(posixpath.join(path, "blocks"))
    # One row for each task that wrote, so the running sum and the broadcast stay small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    return blocks.join(F.broadcast(shards), "shard").withColumn("start", F.col("shard_start") + F.col("ids_before"))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All documents: ``doc_id``, ``start`` (ids before it) and ``ids`` (little-endian unsigned 32-bit)."""
    return _decompressed(spark, path, _blocks(spark, path))


def read_documents(spark: SparkSession, path: str, doc_ids: list) -> DataFrame:
    """A few documents by id: only blocks whose range holds one are read, only these documents are decompressed."""
    ranges = F.lit(False)
    for doc_id in doc_ids:
        ranges = ranges | F.lit(doc_id).between(F.col("first_doc"), F.col("last_doc"))
    return _decompressed(spark, path, _blocks(spark, path).where(ranges), frozenset(doc_ids))


def stored_tokens(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the token ids of all documents to a store and read them back, one row per document."""
    path = path or posixpath.join(job_dir(spark, "token-store"), uuid.uuid4().hex)
    write_store(documents(spark, tables_dir), path, tokenizer_path("word_bpe_49k.json"))
    return read_store(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
