"""Removal of passages that repeat across documents, by content-defined chunks.

A gear rolling hash over the words, joined by one blank each, decides after which words a
chunk ends, so equal passages are cut alike wherever they stand, also behind inserted
words.  From every chunk on, the chunks that make up at least ``ANCHOR_WORDS`` words form an
anchor with one digest.  An anchor belongs to the document with the smallest id that has
it; in all others, and at later places in the same document, it marks a repeat.  Where a
run of repeats begins or ends, it is extended word by word to where the two texts differ.
Runs of at least ``PASSAGE_WORDS`` words are cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isotherm.llm.words import IN_WORD, LETTER_VALUES, mix, powers, text_blocks, word_hashes, word_spans
from isotherm.session import fresh_dir

#: Words that a cut run has at least, words of an anchor, and words of a chunk on average.
PASSAGE_WORDS, ANCHOR_WORDS, CHUNK_WORDS = 16, 8, 4
#: Words beside an anchor by which a run is extended at most; chunks are rarely as long.
BESIDE_WORDS = 24
#: Bits of the map that tells tasks which anchors may repeat (16 MB).
MAP_BITS = 27
#: The gear hash forgets a byte after as many steps as it has bits.
GEAR_BITS = 16
GEAR = (mix(LETTER_VALUES + np.uint64(5)) >> np.uint64(48)).astype(np.uint16)
_BASE = 0xA0761D6478BD642F | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the last bytes' gears, each doubled once per step since."""
    h = GEAR[data]
    for shift in (1, 2, 4, 8):
        older = h[:-shift] << np.uint16(shift)
        h = h.copy()
        h[shift:] += older
    return h


class Anchors(NamedTuple):
    """Anchors of a run of texts, in order, and the words that they are made of."""

    digest: np.ndarray
    #: Index of the text, first word and last word of each anchor.
    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    #: Two bytes of every word's hash, never 0, and where its bytes start and end.
    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: The first word of each text, and one entry more.
    bounds: np.ndarray


def passages(data: np.ndarray, offsets: np.ndarray) -> Anchors:
    """The anchors of a run of texts."""
    starts, ends, bounds = word_spans(data, offsets)
    n = len(starts)
    if not n:
        none = np.zeros(0, np.int64)
        return Anchors(none.astype(np.uint64), none, none, none, none.astype(np.uint16), none, none, bounds)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    sizes = ends - starts + 1
    line = np.full(sizes.sum() + n, ord(" "), np.uint8)  # the words with one blank after each
    letters = data[IN_WORD[data]]
    line[np.arange(len(letters)) + np.repeat(np.arange(n), sizes)] = letters
    line_ends = np.cumsum(sizes + 1) - 2
    line_starts = line_ends - sizes + 1
    closes = gear_hashes(line)[line_ends] < (1 << GEAR_BITS) // CHUNK_WORDS
    closes &= line_ends - line_starts[bounds[text]] >= GEAR_BITS
    closes[bounds[1:][np.diff(bounds) > 0] - 1] = True
    last = np.flatnonzero(closes)
    first = np.concatenate(([0], last[:-1] + 1))
    reach = np.searchsorted(last, first + ANCHOR_WORDS - 1)
    fits = reach < len(last)
    first, until = first[fits], last[reach[fits]]
    same = text[first] == text[until]
    first, until = first[same], until[same]
    words = word_hashes(data, starts, ends)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers(_BASE, n)[:n], dtype=np.uint64)))
    digest = mix((sums[until + 1] - sums[first]) * powers(_INVERSE, n)[first])
    return Anchors(digest, text[first], first, until, (words >> np.uint64(48)).astype(np.uint16) | np.uint16(1), starts, ends, bounds)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct anchors of every document."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for row, data, offsets in text_blocks(batch.column(1)):
            digest, text, *_ = passages(data, offsets)
            order = np.lexsort((digest, text))
            digest, text = digest[order], text[order]
            new = np.ones(len(digest), bool)
            new[1:] = (digest[1:] != digest[:-1]) | (text[1:] != text[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(ids[row + text[new]], pa.int64()),
                                              pa.array(digest[new].view(np.int64))], ["doc_id", "digest"])


def _repeat_map(repeated: DataFrame) -> np.ndarray:
    """One bit per possible start of a repeated anchor's digest; its size does not depend on the data."""
    place = F.shiftrightunsigned("digest", 64 - MAP_BITS) + 1
    parts = repeated.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    found = np.zeros((1 << MAP_BITS) // 8, np.uint8)
    for part, bits in parts:
        found[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return found


def _edges(repeats: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The words beside those anchors that begin or end a run of anchors that may repeat."""
    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, offsets in text_blocks(batch.column(1)):
                found = passages(data, offsets)
                place = (found.digest >> np.uint64(64 - MAP_BITS)).astype(np.int64)
                may = (repeats[place >> 3] >> (place & 7) & 1).astype(bool)
                same = found.text[1:] == found.text[:-1]
                inner = np.zeros(len(may), bool)
                inner[1:-1] = may[:-2] & may[2:] & same[:-1] & same[1:]
                picked = np.flatnonzero(may & ~inner)
                before, after = [], []
                for k in picked:
                    begin, end = found.bounds[found.text[k]:found.text[k] + 2]
                    before.append(found.words[max(begin, found.first[k] - BESIDE_WORDS):found.first[k]].tobytes())
                    after.append(found.words[found.last[k] + 1:min(end, found.last[k] + 1 + BESIDE_WORDS)].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row + found.text[picked]], pa.int64()), pa.array(found.digest[picked].view(np.int64)),
                     pa.array(before, pa.binary()), pa.array(after, pa.binary())], ["owner", "digest", "before", "after"])
    return edges


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many entries are equal from the start on."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def _repeated_words(found: Anchors, k: int, known: np.ndarray, beside: dict[int, tuple[bytes, bytes]]) -> np.ndarray:
    """Which words of text ``k`` are in a repeated run of at least ``PASSAGE_WORDS`` words."""
    begin, end = found.bounds[k:k + 2]
    a, b = np.searchsorted(found.text, (k, k + 1))
    digest, first, last, words = found.digest[a:b], found.first[a:b] - begin, found.last[a:b] - begin, found.words[begin:end]
    repeated = np.zeros(end - begin + 1, np.int32)
    _, earliest, same = np.unique(digest, return_index=True, return_inverse=True)
    earlier = earliest[same]
    own = earlier < np.arange(len(digest))
    again = own | np.isin(digest, known)
    for i in np.flatnonzero(again):
        x, y = int(first[i]), int(last[i]) + 1
        if i and again[i - 1] and i + 1 < len(again) and again[i + 1]:
            pass  # within a run, whose ends are extended
        elif own[i]:
            u, v = int(first[earlier[i]]), int(last[earlier[i]]) + 1
            x, y = (x - _common(words[max(0, x - BESIDE_WORDS):x][::-1], words[max(0, u - BESIDE_WORDS):u][::-1]),
                    y + _common(words[y:y + BESIDE_WORDS], words[v:v + BESIDE_WORDS]))
        elif int(digest[i]) in beside:
            before, after = (np.frombuffer(side, np.uint16) for side in beside[int(digest[i])])
            x, y = x - _common(words[max(0, x - BESIDE_WORDS):x][::-1], before[::-1]), y + _common(words[y:y + BESIDE_WORDS], after)
        repeated[x] += 1
        repeated[y] -= 1
    inside = np.cumsum(repeated[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
    for x, y in zip(edges[::2], edges[1::2]):
        if y - x < PASSAGE_WORDS:
            inside[x:y] = False
    return inside


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, cut_words, spans = [], [], []
        old, repeated, beside = batch.column("text"), batch.column("repeated"), batch.column("beside")
        for row, data, offsets in text_blocks(old):
            found = passages(data, offsets)
            for k in range(len(offsets) - 1):
                known, near = repeated[row + k], beside[row + k].as_py() or []
                inside = _repeated_words(found, k, known.values.to_numpy().view(np.uint64) if known.is_valid else
                                         np.zeros(0, np.uint64), {x["digest"] & (1 << 64) - 1: (x["before"], x["after"]) for x in near})
                edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])))) + found.bounds[k]
                cut = [(int(found.starts[x] - offsets[k]), int(found.ends[y - 1] + 1 - offsets[k]))
                       for x, y in zip(edges[::2], edges[1::2])]
                raw, at, kept = data[offsets[k]:offsets[k + 1]].tobytes(), 0, []
                for a, b in cut:
                    kept.append(raw[at:a])
                    at = b
                texts.append((b"".join(kept) + raw[at:]).decode() if old[row + k].is_valid else None)
                cut_words.append(int(inside.sum()))
                spans.append([{"start": a, "end": b} for a, b in cut])
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        new = {"text": pa.array(texts, pa.string()), "cut_words": pa.array(cut_words, pa.int64()),
               "spans": pa.array(spans, span)}
        columns = {name: batch.column(name) for name in batch.schema.names if name not in ("repeated", "beside")} | new
        yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])


def cut_repeated_passages(docs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Every text without the passages that an earlier document has: one row per input row.

    ``docs`` needs ``doc_id`` (long) and ``text``; of other columns only ``carried`` ones
    are kept.  Returns ``doc_id``, ``text``, those, ``cut_words`` (words cut) and ``spans``
    (the cut byte ranges of the old text).  Case and white space between words do not matter when comparing.

    A null text stays null.  Rows that share an id count as one document and keep equal
    passages.  Rows with a null id lose only what repeats within themselves.  Carried columns
    must not be named ``repeated``, ``beside``, ``cut_words`` or ``spans``.
    """
    spark = docs.sparkSession
    written = fresh_dir(spark, "repeats")
    texts = docs.select("doc_id", "text", *carried)
    identified = texts.select("doc_id", "text").where("doc_id is not null")
    found = identified.mapInArrow(_digests, "doc_id long, digest long")
    (found.groupBy("digest").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
     .where("owner < last").select("digest", "owner").write.parquet(written))
    owners = spark.read.parquet(written)
    edges = (identified.mapInArrow(_edges(_repeat_map(owners)), "owner long, digest long, before binary, after binary")
             .join(owners, ["digest", "owner"], "left_semi").groupBy("digest")
             .agg(F.min(F.struct("before", "after")).alias("near")))
    known = owners.join(edges, "digest", "left")
    near = F.struct("digest", "near.before", "near.after")
    repeated = (found.join(known, "digest").where("doc_id > owner").groupBy("doc_id")
                .agg(F.collect_set("digest").alias("repeated"),
                     F.collect_set(F.when(F.col("near").isNotNull(), near)).alias("beside")).checkpoint())
    added = StructType.fromDDL("cut_words long, spans array<struct<start:long,end:long>>")
    return texts.join(repeated, "doc_id", "left").mapInArrow(_cut, StructType([*texts.schema.fields, *added.fields]))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table's texts without repeated passages."""
    return cut_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
