"""Language of a text by compression: the language whose sample shrinks it most.

Per language, passages of labelled texts form a raw-content zstandard dictionary.
A whole text, reduced to lower-case letters, is compressed in short pieces with
every dictionary; the smallest total wins.  When the runner-up is nearly as small
the answer is marked as rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.folds import held_out, share_sampled

UNKNOWN = "und"
#: Passages per language (about), characters per passage, and bytes per dictionary.
PASSAGES, PASSAGE_CHARS, DICTIONARY_BYTES = 150, 2000, 32 << 10
PIECE_BYTES = 4096

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> bytes:
    """Lower-case words of letters with single blanks between; empty if there are none."""
    kept = _NOT_LETTERS.sub(" ", (text or "").lower())
    return kept.encode() if any(map(str.isalpha, kept)) else b""


def dictionaries(labelled: DataFrame, passages: int = PASSAGES) -> dict[str, bytes]:
    """Sample text of each language from rows of ``lang`` and ``text``.

    About ``passages`` rows per language are drawn by hash, and of each one passage of
    at most ``PASSAGE_CHARS`` characters from a drawn place, so what reaches the
    driver is bounded per language however many rows there are.  The table of group sizes,
    one row per language, is broadcast, so no text is shuffled.
    """
    rows = labelled.select("lang", "text").where("lang is not null and length(text) > 0")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("rows"))
    place = F.pmod(F.xxhash64(F.lit("place"), "text"), F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(1)))
    drawn = (rows.join(F.broadcast(sizes), "lang").where(share_sampled(passages, F.col("rows"), "text"))
             .select("lang", F.substring("text", place.cast("int") + 1, F.lit(PASSAGE_CHARS)).alias("passage")))
    found: dict[str, list[bytes]] = {}
    # In an order by hash, copies of a text do not fill the dictionary side by side.
    for lang, passage in sorted(drawn.distinct().collect(), key=lambda r: (r[0], crc32(r[1].encode()), r[1])):
        found.setdefault(lang, []).append(letters(passage))
    return {lang: sample for lang, parts in found.items() if (sample := b" ".join(parts)[-DICTIONARY_BYTES:]).strip()}


def predict_language(docs: DataFrame, samples: dict[str, bytes], min_margin: float = 0.01,
                     softness: float = 4.0) -> DataFrame:
    """The likeliest language of every text: one row per input row.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``lang_pred`` (``und`` for a text without letters, or when nothing was
    learned), ``score`` (0 to 1; it halves about every ``softness`` bytes that a
    rival comes nearer) and ``rejected`` (the runner-up's total is within
    ``min_margin`` of the best).  Equal totals go to the first language by name.
    """
    langs = sorted(samples)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Matches of three bytes count, as short texts share little more with a sample.
        settings = zstandard.ZstdCompressionParameters.from_level(
            3, source_size=PIECE_BYTES, dict_size=DICTIONARY_BYTES, min_match=3,
            strategy=zstandard.STRATEGY_GREEDY, write_content_size=0, write_dict_id=0)
        compressors = [zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(samples[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            compression_params=settings) for lang in langs]
        for batch in batches:
            names, scores, rejected = [], [], []
            for text in batch.column(1):
                content = letters(text.as_py())
                if not content or not langs:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    rejected.append(True)
                    continue
                pieces = [content[k:k + PIECE_BYTES] for k in range(0, len(content), PIECE_BYTES)]
                totals = np.array([sum(len(c.compress(piece)) for piece in pieces) for c in compressors], float)
                best = int(totals.argmin())
                rivals = np.delete(totals, best)
                names.append(langs[best])
                scores.append(float(1 / np.exp2((totals[best] - totals) / softness).sum()))
                rejected.append(bool(len(rivals) and rivals.min() <= totals[best] * (1 + min_margin)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(rejected, pa.bool_())], ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select("doc_id", "text").mapInArrow(
        classify, "doc_id long, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    samples = dictionaries(docs.where(~held_out(3, 1)))
    return predict_language(docs, samples).select(
        "doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score", "rejected")
