"""Language identification by compression.

Each language gets a zstandard dictionary of raw text. A text is compressed
with every dictionary, and the language whose dictionary gives the fewest
bytes wins. Where the runner-up comes close, or a text has no letters, the
document is rejected. Long texts are compressed in chunks, so that every part
is set against the dictionary and not against the text before it. Case is folded
first, as a text in capitals shares no bytes with ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoheat.llm.common import documents, give_back

UNDETERMINED = "und"
#: A dictionary holds up to SAMPLE_DOCUMENTS excerpts of EXCERPT characters of its language.
SAMPLE_DOCUMENTS, EXCERPT = 128, 2_000
CHUNK_BYTES = 4_096
#: Least saving over the runner-up, as a share of its bytes.
MIN_MARGIN = 0.002


def train(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary text for each language, from a bounded sample of ``doc_id, text, lang``.

    Rows without text or language are left out. A share of each language's
    documents is taken by a hash of the id, so large and small languages give
    samples of one size, and only excerpts of these reach the driver.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    shares = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).select(
        "lang", (F.lit(4.0 * SAMPLE_DOCUMENTS * (1 << 30)) / F.col("n")).alias("below"))
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - EXCERPT, F.lit(1))).cast("int") + 1
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place", "excerpt"))
    sample = (
        labelled.join(F.broadcast(shares), "lang").withColumn("place", place).where("place < below")
        .select("lang", "place", F.substring("text", start, F.lit(EXCERPT)).alias("excerpt"))
        .withColumn("rank", rank).where(F.col("rank") <= SAMPLE_DOCUMENTS)
    )
    texts: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "rank").collect():
        texts.setdefault(row["lang"], []).append(row["excerpt"])
    return {lang: "\n".join(parts).lower().encode() for lang, parts in texts.items()}


class Classifier:
    """Compressed sizes of a text under each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        import zstandard

        # Words are short: matches of four bytes, well searched for, tell languages apart.
        settings = zstandard.ZstdCompressionParameters(
            compression_level=6, min_match=4, strategy=zstandard.STRATEGY_LAZY2,
            write_content_size=False, write_checksum=False, write_dict_id=False)
        self._compressors = {}
        for lang, content in sorted(dictionaries.items()):
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(compression_params=settings)
            self._compressors[lang] = zstandard.ZstdCompressor(compression_params=settings, dict_data=data)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The best language and its margin: the share of the runner-up's bytes that it saves.

        ``und`` and 0 if there is no text, no letter in it, or no language to choose.
        """
        if not text or not self._compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        raw = text.lower().encode()
        chunks = [raw[k : k + CHUNK_BYTES] for k in range(0, len(raw), CHUNK_BYTES)]
        sizes = sorted((sum(len(c.compress(x)) for x in chunks), lang) for lang, c in self._compressors.items())
        if len(sizes) == 1:
            return sizes[0][1], 1.0
        return sizes[0][1], 1 - sizes[0][0] / sizes[1][0]


def identify(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """Add ``lang_pred, score, accepted`` to ``docs``, replacing columns of these names.

    ``score`` is the margin over the runner-up, from 0 to 1. Texts that are
    null or without letters are ``und``; they and texts with a margin under
    ``min_margin`` are not accepted.
    """
    docs = docs.drop("lang_pred", "score", "accepted")
    made = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<lang string, score double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        give_back(state=True)
        classifier = Classifier(dictionaries)
        for texts in batches:
            found = [classifier.predict(text.as_py()) for text in texts]
            yield pa.array([{"lang": lang, "score": score} for lang, score in found], made)
        # The process may stay idle beside others for long.
        del classifier
        give_back()

    return docs.withColumn("__lang", predicted("text")).select(
        *[F.col(f"`{c}`") for c in docs.columns], F.col("__lang.lang").alias("lang_pred"), F.col("__lang.score").alias("score"),
        ((F.col("__lang.lang") != UNDETERMINED) & (F.col("__lang.score") >= min_margin)).alias("accepted"))


def _fold() -> F.Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning, to measure accuracy on."""
    docs = documents(spark, tables_dir)
    dictionaries = train(docs.where(_fold() != 2))
    return identify(docs.select("doc_id", "text"), dictionaries).select(
        "doc_id", (_fold() == 2).alias("held_out"), "lang_pred", "score", "accepted")
