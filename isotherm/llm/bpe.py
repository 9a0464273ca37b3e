"""Byte-level BPE encoding that encodes every distinct word once, and decoding.

Texts are split into pre-tokens ("words" here).  A block of texts is kept as numbers: the
place of each word, in order, in the list of the block's distinct words.  Those lists are
dealt out over the cluster by word, so each distinct word is encoded once.  The ids go back
to the blocks, which put them together by position.  The texts themselves are not shuffled,
and the tokenizer's work grows with the vocabulary instead of the text.

Decoding looks every id up in the table of token bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from isotherm.llm.words import text_blocks

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Bytes of text in a block, and in what is split at a time; a longer text is one of its own.
BLOCK_BYTES, SPLIT_BYTES = 1 << 24, 1 << 21
#: Words or tokens of whole texts that are put together at a time.
AT_ONCE = 1 << 18
#: Words whose ids a task remembers.
REMEMBERED = 1 << 20

SPACE, LETTER, NUMBER, OTHER, END = range(5)
ENDINGS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
#: Stands behind every text; no code point has this number.
BETWEEN = 0x110000


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: token bytes and id on every line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every code point, by the character tables of the tokenizer library."""
    kinds = np.full(BETWEEN + 1, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, BETWEEN)]))
    single_bytes = {bytes([k]): k for k in range(256)}
    for kind, pattern in ((SPACE, r"\s"), (LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        matches = tiktoken.Encoding("kind", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        found = bytes(matches.encode_ordinary(every)).decode()
        kinds[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    kinds[BETWEEN] = END
    return kinds


def word_starts(points: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where words begin in the code points of texts that each end with ``BETWEEN``.

    A word is one of ``ENDINGS``; or letters, or numbers, or other characters, with a blank in
    front if there is one; or white space, whose last character stands alone if the text
    goes on.  ``BETWEEN`` is a word of its own.
    """
    kind = kinds[points]
    start = np.ones(len(points), bool)
    start[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == END)
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & (kind[1:] != END))
    start[last] = True
    start[last[points[last] == ord(" ")] + 1] = False
    padded = np.concatenate((points, np.full(2, BETWEEN, points.dtype)))
    quotes = np.flatnonzero(start & (points == ord("'")))
    for ending in ENDINGS:
        found = quotes
        for k, letter in enumerate(ending[1:], 1):
            found = found[padded[found + k] == ord(letter)]
        start[found + 1] = False
        start[found + len(ending)] = True
    return np.flatnonzero(start)


def _words(texts: list[str], kinds: np.ndarray) -> pa.Array:
    """The words of texts in order, with an empty one behind each text."""
    joined = "".join(texts)
    points = np.insert(np.frombuffer(joined.encode("utf-32-le"), np.uint32), np.cumsum([*map(len, texts)]), BETWEEN)
    size = 1 + (points > 0x7F).astype(np.uint8) + (points > 0x7FF) + (points > 0xFFFF)
    size[points == BETWEEN] = 0
    begins = np.concatenate(([0], np.cumsum(size, dtype=np.int64)))
    offsets = np.append(begins[word_starts(points, kinds)], begins[-1])
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1,
                                            [None, pa.py_buffer(offsets), pa.py_buffer(joined.encode())])


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers below 2 ** 32, compressed byte by byte of their digits."""
    planes = np.ascontiguousarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 4 * n, codec="zstd"), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _runs(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of whole texts of about ``AT_ONCE`` items; text k has the items ``bounds[k]:bounds[k + 1]``."""
    a = 0
    while a < len(bounds) - 1:
        b = max(a + 1, int(np.searchsorted(bounds, bounds[a] + AT_ONCE, "right")) - 1)
        yield a, b
        a = b


def _blocks(batches: Iterator[pa.RecordBatch], parts: int, kinds: np.ndarray) -> Iterator[tuple]:
    """Per block: its name, its documents' ids, distinct words, first word of each part, word numbers.

    The name holds the position and a digest of ids and texts, so that a list of words can
    only meet the numbers it was made with.
    """
    position = 0
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column(1), BLOCK_BYTES):
            ids, n = batch.column(0).slice(row, len(offsets) - 1), len(offsets) - 1
            seen = hashlib.blake2b(repr(ids.to_pylist()).encode(), digest_size=12)
            seen.update(data)
            words = []
            for _, some, places in text_blocks(batch.column(1).slice(row, n), SPLIT_BYTES):
                raw = some.tobytes()
                words.append(_words([raw[a:b].decode(errors="replace") for a, b in zip(places[:-1], places[1:])],
                                    kinds).dictionary_encode())
            words = pa.chunked_array(words).unify_dictionaries().chunks
            distinct = words[0].dictionary
            part = np.fromiter((zlib.crc32(word) % parts for word in distinct.to_pylist()), np.int32, len(distinct))
            order = np.argsort(part, kind="stable")
            number = np.empty(len(order), np.uint32)
            number[order] = np.arange(len(order))
            yield (f"{TaskContext.get().partitionId()}-{position}-{seen.hexdigest()}", ids, distinct.take(pa.array(order)),
                   np.searchsorted(part[order], np.arange(parts + 1)),
                   np.concatenate([number[some.indices.to_numpy()] for some in words]))
            position += 1


class TokenBytes:
    """The table of every id's bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens: list[bytes | None] = [None] * (max(ranks.values(), default=-1) + 2)  # the last place is for unknown ids
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array([token or b"" for token in tokens], pa.large_binary())
        self.missing = np.array([token is None for token in tokens])

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The joined bytes of every list; null for a null list or one with an id that has no token."""
        bounds = lists.offsets.to_numpy().astype(np.int64)
        ids = lists.values.slice(bounds[0], bounds[-1] - bounds[0]).fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids >= len(self.tokens)), len(self.tokens) - 1, ids)
        _, offsets, data = self.tokens.take(pa.array(ids)).buffers()
        inner = bounds - bounds[0]
        joined = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [
            None, pa.py_buffer(np.frombuffer(offsets, np.int64)[inner]), data])
        unknown = np.diff(np.concatenate(([0], np.cumsum(self.missing[ids])))[inner]) > 0
        valid = pc.and_(lists.is_valid(), pa.array(~unknown))
        return pc.if_else(valid, joined, pa.scalar(None, pa.large_binary())).cast(pa.binary())


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], decode: bool = False) -> DataFrame:
    """The token ids of every text: ``doc_id`` and ``ids``, one row per input row.

    With ``decode``, the ids are decoded again at once, as ``decode_ids`` does it, but without a
    second Python process per task.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty text has
    no ids.  Special tokens in a text are ordinary text.  ``docs`` is read twice and has to come
    in the same order, as rows read from files do; otherwise the job fails.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts, id_type = docs.select("doc_id", "text"), docs.schema["doc_id"].dataType
    kinds = character_kinds()  # one byte per code point, so it can go to every task
    numbered = StructType.fromDDL("block string, numbers binary").add("doc_ids", ArrayType(id_type))
    result = StructType().add("doc_id", id_type).add("ids", ArrayType(IntegerType()))
    if decode:
        result.add("decoded", "binary")

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, words, begins, _ in _blocks(batches, parts, kinds):
            filled = np.flatnonzero(np.diff(begins))
            lists = pa.ListArray.from_arrays(pa.array(np.append(begins[filled], begins[-1]), pa.int32()),
                                             words.cast(pa.binary()))
            yield pa.RecordBatch.from_arrays([pa.array([block] * len(filled)), pa.array(filled, pa.int32()), lists],
                                             ["block", "part", "words"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tiktoken.Encoding("words", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        once = lru_cache(REMEMBERED)(lambda word: tokenizer.encode_ordinary(word.decode()))
        for batch in batches:
            for block, part, words in zip(*(column.to_pylist() for column in batch.columns)):
                found = [once(word) for word in words]
                lengths = np.fromiter(map(len, found), np.int64, len(found))
                ids = np.fromiter((k for word in found for k in word), np.int64, int(lengths.sum()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.array([part], pa.int32()), pa.array([_pack(lengths)]), pa.array([_pack(ids)])],
                    ["block", "part", "lengths", "ids"])

    def word_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, _, _, numbers in _blocks(batches, parts, kinds):
            lists = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([_pack(numbers)]), lists], numbered.names)

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenBytes(ranks) if decode else None
        for batch in batches:
            for k in range(len(batch)):
                answers = batch.column("answers")[k].as_py()
                if answers is None:
                    raise ValueError("the texts came in another order when they were read again; store them first")
                lengths = np.concatenate([_unpack(x["lengths"]) for x in answers])
                ids = np.concatenate([_unpack(x["ids"]) for x in answers]).view(np.int32)
                begins = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
                numbers = _unpack(batch.column("numbers")[k].as_py())
                # The only word without ids is the empty one behind each text.
                text_ends = np.concatenate(([0], np.flatnonzero(lengths[numbers] == 0) + 1))
                for a, b in _runs(text_ends):
                    words = numbers[text_ends[a]:text_ends[b]]
                    sizes = lengths[words].astype(np.int64)
                    ends = np.cumsum(sizes)
                    # Where in ``ids`` a token is: its word's first place plus the step within the word.
                    places = np.arange(ends[-1]) + np.repeat(begins[words] - ends + sizes, sizes)
                    lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends[sizes == 0]), pa.int32()),
                                                     pa.array(ids[places]))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_ids")[k].values.slice(a, b - a), lists,
                         *([tokens.decode(lists)] if decode else [])], result.names)

    answers = (texts.mapInArrow(distinct_words, "block string, part int, words array<binary>").repartition(parts, "part")
               .mapInArrow(encode, "block string, part int, lengths binary, ids binary")
               .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "lengths", "ids"))).alias("answers")))
    return texts.mapInArrow(word_numbers, numbered).join(answers, "block", "left").mapInArrow(reassemble, result)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``decoded``, the bytes that ``ids`` stand for; a column of that name is replaced.

    Null ids, or an id without a token, give null.
    """
    rows = encoded.drop("decoded")
    schema = StructType([*rows.schema.fields]).add("decoded", "binary")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenBytes(ranks)
        for batch in batches:
            bounds = batch.column("ids").offsets.to_numpy()
            for a, b in _runs(bounds):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns, tokens.decode(part.column("ids"))], schema.names)

    return rows.mapInArrow(decode, schema)


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` texts, with digests of their ids and of the text decoded from them."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    rows = encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks, decode=True)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
