"""Fill-in-the-middle rewriting of texts, and its exact reversal.

A text is cut at two random places into prefix, middle and suffix.  Sentinels go in
front of the three parts, and parts are exchanged so that the middle comes last: a
model trained on the result learns to fill gaps.  All of it happens in one byte buffer:
a scan finds the cuts, sentinels are inserted there, and neighbouring blocks change
places by three reversals.  The same rotation the other way round restores the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Bytes that one step of a scan looks at.
STEP = 1 << 20


def rotate(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Exchanges the blocks ``start:cut`` and ``cut:end`` in place by three reversals."""
    view = np.frombuffer(buffer, np.uint8)
    for block in (view[start:cut], view[cut:end], view[start:end]):
        block[:] = block[::-1]


def _code_points(text: bytes) -> int:
    data = np.frombuffer(text, np.uint8)
    return sum(int(np.count_nonzero((data[k:k + STEP] & 0xC0) != 0x80)) for k in range(0, len(data), STEP))


def _places(text: bytes, units: list[int]) -> list[int]:
    """The byte at which each numbered code point begins; numbers ascend, the last may be the text's length."""
    data, found, seen = np.frombuffer(text, np.uint8), [], 0
    for k in range(0, len(data), STEP):
        begins = np.flatnonzero((data[k:k + STEP] & 0xC0) != 0x80)
        while len(found) < len(units) and units[len(found)] < seen + len(begins):
            found.append(k + int(begins[units[len(found)] - seen]))
        seen += len(begins)
    return found + [len(data)] * (len(units) - len(found))


def move_middle(text: bytes, cuts: list[int], form: str) -> bytearray:
    """The text with its parts in the order of ``form``; ``cuts`` are byte places."""
    buffer, (a, b) = bytearray(text), cuts
    for place, sentinel in ((b, SUFFIX), (a, MIDDLE), (0, PREFIX)):
        buffer[place:place] = sentinel
    middle, suffix = a + len(PREFIX), b + len(PREFIX) + len(MIDDLE)
    rotate(buffer, middle, suffix, len(buffer))
    if form == "spm":
        rotate(buffer, 0, middle, middle + len(buffer) - suffix)
    return buffer


def move_back(output: bytes, form: str) -> bytearray:
    """The text that ``move_middle`` was given."""
    buffer = bytearray(output)
    if form == "spm":
        rotate(buffer, 0, buffer.index(PREFIX), buffer.index(MIDDLE))
    suffix, middle = buffer.index(SUFFIX), buffer.index(MIDDLE)
    rotate(buffer, suffix, middle, len(buffer))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        place = buffer.index(sentinel)
        del buffer[place:place + len(sentinel)]
    return buffer


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (x.as_buffer().to_pybytes() if x.is_valid else b"" for x in column.cast(pa.large_binary()))


def fill_in_middle(docs: DataFrame, seed: int = 1, moved_pct: int = 90, suffix_first_pct: int = 20) -> DataFrame:
    """Every text cut and rearranged for fill-in-the-middle training: one row per input row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``,
    ``n`` (code points), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.  Forms are
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix first, for ``suffix_first_pct`` of the
    texts moved) and ``plain`` (as it was, without part sizes).

    The draws depend on ``seed`` and ``doc_id`` only, so reruns agree.  A null text counts as
    empty, a null id as an id without digits.  Empty texts and texts that contain a sentinel
    stay plain.
    """
    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(
        "n long, form string, prefix_chars long, middle_chars long, output string")])

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, drawn in zip(_texts(batch.column(1)), batch.column(2).to_pylist()):
                first, second, moved, order = (int(drawn[k:k + 8], 16) for k in range(0, 32, 8))
                n = _code_points(text)
                if not n or moved % 100 >= moved_pct or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
                    rows.append((n, "plain", None, None, text))
                    continue
                a, b = sorted((first % (n + 1), second % (n + 1)))
                form = "spm" if order % 100 < suffix_first_pct else "psm"
                rows.append((n, form, a, b - a, bytes(move_middle(text, _places(text, [a, b]), form))))
            n, form, prefix, middle, output = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.binary()).view(pa.string())], schema.names)

    return docs.select("doc_id", "text", draws.alias("draws")).mapInArrow(rearrange, schema)


def restore_texts(rearranged: DataFrame) -> DataFrame:
    """Adds ``restored``, the text before ``fill_in_middle``, from ``output`` and ``form``.

    A column ``restored`` that is there already is replaced.
    """
    rows = rearranged.drop("restored")
    schema = StructType([*rows.schema.fields, StructField("restored", StringType())])

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text if form == "plain" else bytes(move_back(text, form))
                     for text, form in zip(_texts(batch.column("output")), batch.column("form").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary()).view(pa.string())],
                                             schema.names)

    return rows.mapInArrow(restore, schema)


def infill_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forms, part sizes and digests of the rearranged and restored ``documents`` texts."""
    rows = restore_texts(fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet")))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
