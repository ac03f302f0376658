"""Exact duplicates, found with two passes over a counting Bloom filter.

Pass one sets two filter positions for the hash of each row and keeps the
positions that at least two rows set. Pass two tests each row: if either of
its positions was set once, no other row has its hash, and the row passes
straight through. Only the remaining rows (repeats and a few false alarms)
are shuffled and grouped by hash.

The filter is a table of 4 KB bitmaps, at most ``MAX_FILTER_BITS`` in all, so
it can be broadcast whatever the size of the corpus. A corpus that overfills
it raises more false alarms and shuffles more rows; the answer stays the same.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from geoheat.llm.common import documents, stored

MAX_FILTER_BITS = 1 << 28
BITS_PER_ROW = 16

_BITMAP_BITS = 8 * 4096  # of Spark's bitmap functions


@F.arrow_udf(StringType())
def normalised_sha256(texts: pa.Array) -> pa.Array:
    """Hex digest of each text in UTF-8 after lower-casing A-Z only; null is the empty text.

    ``bytes.lower`` changes A-Z and nothing else. Spark's ``lower`` also changes
    other letters, and its ``translate`` takes ten times as long.
    """
    raw = texts.cast(pa.binary())
    return pa.array([hashlib.sha256((x.as_py() or b"").lower()).hexdigest() for x in raw], pa.string())


def _positions(digest: F.Column, bits: int) -> list[F.Column]:
    """Two filter positions, one in each half, counted from 1."""
    half = bits // 2
    return [F.pmod(F.xxhash64(digest, F.lit(k)), F.lit(half)) + F.lit(k * half + 1) for k in range(2)]


def repeat_filter(rows: DataFrame, digest: str, bits: int) -> DataFrame:
    """Bitmaps ``(bucket, bitmap)`` of the positions that two or more rows set."""
    return (
        rows.select(F.explode(F.array(*_positions(F.col(digest), bits))).alias("position"))
        .groupBy("position").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        .groupBy(F.bitmap_bucket_number("position").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("position")).alias("bitmap"))
    )


def _with_repeat_flag(rows: DataFrame, digest: str, flag: str, repeats: DataFrame, bits: int) -> DataFrame:
    """Add whether both filter positions of a row are set."""
    columns = rows.columns
    tests = []
    for k, position in enumerate(_positions(F.col(digest), bits)):
        side = F.broadcast(repeats.select(F.col("bucket").alias(f"__bucket{k}"), F.col("bitmap").alias(f"__bitmap{k}")))
        rows = rows.join(side, F.bitmap_bucket_number(position) == F.col(f"__bucket{k}"), "left")
        bit = F.bitmap_bit_position(position)
        byte = F.conv(F.hex(F.substring(F.col(f"__bitmap{k}"), (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        tests.append(F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)))
    return rows.select(*columns, (tests[0] & tests[1]).alias(flag))


def _flag_repeats(rows: DataFrame, digest: str, max_filter_bits: int) -> DataFrame:
    """Add ``__repeat``: false only where no other row has the same ``digest``."""
    wanted = max(_BITMAP_BITS * 2, BITS_PER_ROW * rows.count())
    bits = min(max_filter_bits, 1 << (wanted - 1).bit_length())
    repeats = stored(repeat_filter(rows, digest, bits), "repeat-filter")
    return _with_repeat_flag(rows, digest, "__repeat", repeats, bits)


def mark_repeats(rows: DataFrame, digest: str, id_column: str = "doc_id",
                 max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row.

    Rows with equal ``digest`` form a group; the row with the largest id stays.
    Ids that are null lose against any other, and of rows that repeat the
    winning id itself, one stays. An empty table gives an empty result. Input
    columns with the names of the added ones are replaced.
    """
    rows = rows.drop("keep_id", "group_size", "kept")
    columns = rows.columns
    flagged = _flag_repeats(rows, digest, max_filter_bits)

    alone = flagged.where("not __repeat").select(
        *columns, F.col(id_column).alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"))
    maybe = flagged.where("__repeat").drop("__repeat")
    groups = maybe.groupBy(F.col(digest).alias("__digest")).agg(
        F.max(id_column).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    joined = maybe.join(groups, F.col(digest) == F.col("__digest")).drop("__digest")
    winner = F.col(id_column).eqNullSafe(F.col("keep_id"))
    losers = joined.where(~winner).withColumn("kept", F.lit(False))
    # Rows that repeat the winning id are the only ties; all else is settled without a sort.
    winners = joined.where(winner)
    first = F.row_number().over(Window.partitionBy(digest).orderBy(digest)) == 1
    return alone.unionByName(losers).unionByName(winners.withColumn("kept", first))


def drop_exact_duplicates(docs: DataFrame, max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """Keep one row of each group of equal texts, with the columns of ``docs``.

    The filter tests a hash of the text in Spark's lower case, which is equal
    wherever texts are equal but for A-Z. So only possible repeats go to Python,
    once, to be told apart by their digest.
    """
    hashed = docs.withColumn("__hash", F.xxhash64(F.lower(F.coalesce("text", F.lit("")))))
    flagged = _flag_repeats(hashed, "__hash", max_filter_bits)
    columns = [F.col(f"`{c}`") for c in docs.columns]
    maybe = flagged.where("__repeat").select(*columns, normalised_sha256(F.col("text")).alias("__sha256"))
    place = F.row_number().over(Window.partitionBy("__sha256").orderBy(F.desc_nulls_last("doc_id")))
    first = maybe.withColumn("__place", place).where("__place = 1")
    return flagged.where("not __repeat").select(*columns).unionByName(first.select(*columns))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document: which document of its group of equal texts stays."""
    hashed = stored(documents(spark, tables_dir).select("doc_id", normalised_sha256(F.col("text")).alias("text_sha256")),
                    "text-hashes")
    return mark_repeats(hashed, "text_sha256").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
