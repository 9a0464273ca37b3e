"""Quality classifier: random-indexed word vectors and a small calibrated network.

Every word has a sparse random index vector given by its hash.  The vector of a word
sums the index vectors of the words around it, over all its places in the corpus, so
words used alike get similar vectors.  Only words above a fixed share of the corpus have
such a vector, which bounds their number at any corpus size; rarer words count by their
own index vectors and by those of their shapes (letters, capitals, digits and marks, each
run written once).  A two-layer network trained on labelled texts reads the means over a
text, and its outputs are divided by a temperature fitted on texts that the training left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from isotherm.llm.folds import held_out, share_sampled
from isotherm.llm.words import LETTER_VALUES, mix, text_blocks, word_hashes, word_spans
from isotherm.session import fresh_dir

#: Entries of a pooled vector per kind of token, and labelled rows (about) per label.
DIMENSIONS, LABELLED_ROWS = 256, 4000
#: Entries of a word's vector, words to each side that shape it, and the share of all words from which a word has one.
WORD_DIMENSIONS, REACH, MIN_SHARE = 64, 2, 1 / 50_000
#: Words that a task counts before it hands the counts on.
COUNTED_AT_ONCE = 1 << 21
WIDTH = 3 * DIMENSIONS + WORD_DIMENSIONS + 1
HIDDEN, STEPS, RATE, DECAY = 24, 600, 0.01, 1e-3


def _shape_values() -> np.ndarray:
    """Byte numbers that tell capitals, small letters, digits and each mark apart."""
    kinds = np.arange(256, dtype=np.uint64)
    for first, last in (("a", "z"), ("A", "Z"), ("0", "9")):
        kinds[ord(first):ord(last) + 1] = ord(first)
    kinds[128:] = ord("a")
    values = mix(kinds + np.uint64(977)) | np.uint64(1)
    values[LETTER_VALUES == 0] = 0
    return values


SHAPE_VALUES = _shape_values()


def _shapes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words' shapes: bytes like the one before are left out.

    The bytes left are hashed by their places in ``data``, at which their numbers stand.
    """
    values = SHAPE_VALUES[data]
    new = np.ones(len(data), bool)
    new[1:] = values[1:] != values[:-1]
    new[starts] = True
    place = np.cumsum(new) - 1
    return word_hashes(np.flatnonzero(new), place[starts], place[ends], values) if len(starts) else starts


@dataclass
class WordVectors:
    """Vectors of words by their sorted hashes; the last row, all zero, is for other words."""

    hashes: np.ndarray
    vectors: np.ndarray

    def places(self, words: np.ndarray) -> np.ndarray:
        """Row of each word, -1 for words without a vector."""
        if not len(self.hashes):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, at, -1)

    def means(self, words: np.ndarray, text: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The mean vector of each text's words; ``text`` numbers the text of each word."""
        sums = np.zeros((len(counts), WORD_DIMENSIONS), np.float32)
        places = self.places(words)
        for k in range(0, len(words), 1 << 16):  # bounds the memory that a very long text takes
            own = text[k:k + (1 << 16)]
            first = np.flatnonzero(np.diff(own, prepend=-1))
            sums[own[first]] += np.add.reduceat(self.vectors[places[k:k + (1 << 16)]], first)
        return sums / np.maximum(counts, 1)[:, None]


def _add_contexts(sums: np.ndarray, places: np.ndarray, words: np.ndarray, text: np.ndarray) -> None:
    """Adds to the row of each word the index vectors of the words near it in its text."""
    flat = sums.reshape(-1)
    for step in range(1, REACH + 1):
        same = text[step:] == text[:-step]
        for row, near in ((places[step:], words[:-step]), (places[:-step], words[step:])):
            chosen = same & (row >= 0)
            for shift in (0, 20):
                bits = near[chosen] >> np.uint64(shift)
                at = row[chosen] * WORD_DIMENSIONS + (bits % np.uint64(WORD_DIMENSIONS)).astype(np.int64)
                np.add.at(flat, at, (1.0 - 2.0 * ((bits >> np.uint64(12)) & np.uint64(1))).astype(np.float32))


def _words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of blocks of whole texts, with the number of each word's text."""
    for batch in batches:
        for _, data, offsets in text_blocks(batch.column(0)):
            starts, ends, bounds = word_spans(data, offsets)
            yield word_hashes(data, starts, ends), np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def word_vectors(docs: DataFrame, min_share: float = MIN_SHARE) -> WordVectors:
    """Vectors of all words that make up at least ``min_share`` of the words of ``docs``.

    No more than ``1 / min_share`` words can do so.  Sums are whole numbers, so the same
    texts give the same vectors however they are split.  Each vector has length one before
    the mean of all vectors, which holds what every context has in common, is taken off.
    """
    texts = docs.select("text")

    def counted(blocks: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(blocks), return_counts=True)
        everything = np.arange(len(found) + 1) == 0  # the null word counts all words
        return pa.RecordBatch.from_arrays(
            [pa.array(np.append(np.uint64(0), found).view(np.int64), mask=everything),
             pa.array(np.append(counts.sum(), counts).astype(np.int64))], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for words, _ in _words_of(batches):
            held.append(words)
            if sum(map(len, held)) >= COUNTED_AT_ONCE:
                yield counted(held)
                held = []
        if held:
            yield counted(held)

    path = fresh_dir(docs.sparkSession, "word-counts")
    texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    total = sum(r.n for r in counts.where("word is null").collect())
    frequent = counts.where(F.col("word").isNotNull() & (F.col("n") >= min_share * total)).select("word").toArrow()
    hashes = np.sort(frequent["word"].to_numpy().astype(np.int64).view(np.uint64))
    known = WordVectors(hashes, np.zeros((len(hashes) + 1, WORD_DIMENSIONS), np.float32))
    if not len(hashes):
        return known
    entries = [f"e{k}" for k in range(WORD_DIMENSIONS)]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(hashes), WORD_DIMENSIONS), np.float32)
        for words, text in _words_of(batches):
            _add_contexts(sums, known.places(words), words, text)
        seen = np.flatnonzero(sums.any(axis=1))
        for k in range(0, len(seen), 4096):
            part = seen[k:k + 4096]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), *map(pa.array, sums[part].T.copy())],
                                             ["place", *entries])

    sums = (texts.mapInArrow(gather, "place long, " + ", ".join(f"{e} float" for e in entries))
            .groupBy("place").agg(*[F.sum(e).alias(e) for e in entries]).toArrow())
    vectors = np.zeros((len(hashes), WORD_DIMENSIONS))
    vectors[sums["place"].to_numpy()] = np.column_stack([sums[e].to_numpy() for e in entries])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1), 1)[:, None]
    known.vectors[:-1] = vectors - vectors.mean(axis=0)
    return known


def pooled(column: pa.Array, known: WordVectors) -> np.ndarray:
    """One vector per text: means of its tokens' index vectors and word vectors, and its length."""
    rows = np.zeros((len(column), WIDTH), np.float32)
    for first, data, offsets in text_blocks(column):
        starts, ends, bounds = word_spans(data, offsets)
        if not len(starts):
            continue
        counts = np.diff(bounds)
        text = np.repeat(np.arange(len(counts)), counts)
        own = word_hashes(data, starts, ends)
        shape = _shapes(data, starts, ends)
        same = np.zeros(len(own), np.uint64)
        same[1:] = (own[1:] == own[:-1]) & (text[1:] == text[:-1])
        pair = np.concatenate(([np.uint64(0)], shape[:-1])) * np.uint64(31) + shape + same
        n = len(counts)
        for k, tokens in enumerate((own, shape, mix(pair))):
            sums = np.zeros(n * DIMENSIONS, np.float32)
            for shift in (0, 20):  # two entries of each index vector are set, to 1 or -1
                bits = tokens >> np.uint64(shift)
                at = text * DIMENSIONS + (bits % np.uint64(DIMENSIONS)).astype(np.int64)
                sign = 1.0 - 2.0 * ((bits >> np.uint64(12)) & np.uint64(1))
                sums += np.bincount(at, sign, n * DIMENSIONS).astype(np.float32)
            part = sums.reshape(n, DIMENSIONS) / np.maximum(counts, 1)[:, None]
            rows[first:first + n, k * DIMENSIONS:(k + 1) * DIMENSIONS] = part
        rows[first:first + n, 3 * DIMENSIONS:-1] = known.means(own, text, counts)
        rows[first:first + n, -1] = np.log1p(counts) / 10
    return rows


@dataclass
class Network:
    """Two layers and a temperature; without labelled rows it answers 0.5."""

    scale: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x * self.scale @ self.inner + self.inner_bias) @ self.outer + self.outer_bias

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, seed: int = 7) -> Network:
    """Train on four fifths of the rows, both labels weighing alike, and calibrate on the rest."""
    rng = np.random.default_rng(seed)
    width = x.shape[1] if x.ndim == 2 else WIDTH
    if len(set(y.tolist())) < 2:
        known = float(y[0]) if len(y) else 0.5
        return Network(np.ones(width, np.float32), np.zeros((width, 1), np.float32), np.zeros(1), np.zeros(1),
                       (known - 0.5) * 6)
    rest = rng.permutation(len(y)) % 5 == 0
    train_x, train_y = x[~rest], y[~rest]
    scale = 1 / (train_x.std(axis=0) + 0.02)
    weight = np.where(train_y == 1, 0.5 / max(1, (train_y == 1).sum()), 0.5 / max(1, (train_y == 0).sum()))
    params = [rng.normal(0, 1 / np.sqrt(width), (width, HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN), np.zeros(1)]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    scaled = train_x * scale
    for step in range(1, STEPS + 1):
        hidden = np.tanh(scaled @ params[0] + params[1])
        error = weight * (1 / (1 + np.exp(-np.clip(hidden @ params[2] + params[3], -30, 30))) - train_y)
        back = np.outer(error, params[2]) * (1 - hidden ** 2)
        grads = [scaled.T @ back + DECAY * params[0], back.sum(axis=0), hidden.T @ error + DECAY * params[2],
                 np.array([error.sum()])]
        for p, g, m, v in zip(params, grads, means, squares):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    net = Network(scale.astype(np.float32), params[0].astype(np.float32), params[1], params[2], float(params[3][0]))
    if rest.any():
        logits, truth = net.logits(x[rest]), y[rest]
        losses = {t: np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean()
                  for t in np.geomspace(0.25, 8, 31)}
        net.temperature = float(min(losses, key=losses.get))
    return net


@dataclass
class QualityModel:
    """Word vectors, and the network that reads them."""

    words: WordVectors
    network: Network

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.network.scores(pooled(texts, self.words))


def train_quality(docs: DataFrame, labels: DataFrame, rows_per_label: int = LABELLED_ROWS,
                  words: WordVectors | None = None) -> QualityModel:
    """A model from the documents that have a 0 or 1 in ``labels.quality``.

    Word vectors are learned from all of ``docs`` unless given as ``words``.
    At most about ``rows_per_label`` rows of each label are drawn by hash, so the
    sample that reaches the driver is bounded, as pooled vectors and not as texts.  That
    bound also lets the drawn ids be broadcast, so no text is shuffled to find them.
    """
    marked = (labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .join(docs.select("doc_id"), "doc_id", "left_semi"))  # labels of other documents must not thin the sample
    sizes = marked.groupBy("quality").agg(F.count("*").alias("rows"))
    drawn = marked.join(sizes, "quality").where(share_sampled(rows_per_label, F.col("rows"), "doc_id"))
    words = words or word_vectors(docs)
    texts = docs.select("doc_id", "text").join(
        F.broadcast(drawn.select("doc_id", "quality")), "doc_id").select("doc_id", "quality", "text")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [row.tobytes() for row in pooled(batch.column(2), words).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1).cast(pa.int32()),
                                              pa.array(packed, pa.binary())], ["doc_id", "quality", "vector"])

    rows = sorted(map(tuple, texts.mapInArrow(vectors, "doc_id long, quality int, vector binary").collect()))
    x = np.array([np.frombuffer(v, np.float16) for _, _, v in rows], np.float32)
    return QualityModel(words, fit(x, np.array([q for _, q, _ in rows])))


def add_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All columns of ``docs`` and ``score`` (0 to 1, higher: likelier good).

    ``docs`` needs ``text``.  A null or empty text gets the score of a text without words.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            parts = [model.scores(texts.slice(k, 512)) for k in range(0, batch.num_rows, 512)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate([*parts, np.zeros(0)]), pa.float64())],
                [*batch.schema.names, "score"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row; columns but ``doc_id`` and ``text`` are ignored."""
    return add_quality(docs.select("doc_id", "text"), model).select("doc_id", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones.

    Word vectors need no labels and are learned from all documents.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = train_quality(docs.where(~held_out(4, 2)), labels, words=word_vectors(docs))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
