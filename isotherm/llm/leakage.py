"""Benchmark items inside documents, found by greedy string tiling.

Documents and items that share runs of ``SEED_WORDS`` words are paired by joining on the
runs' hashes, if they share enough of them for the tiles to cover enough of the item.
Each pair is tiled: the longest common run of unmarked words is marked in both texts,
again and again, until none of ``SEED_WORDS`` words is left.  An item of which the tiles
cover enough words is in the document, whatever the order of its parts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.words import shingle_hashes, text_blocks, word_hashes, word_spans
from isotherm.session import shared_dir

SEED_WORDS = 5
#: Items of fewer words than this are found only where they are a whole text.
SHORTEST_INSIDE = 3
MIN_COVERAGE = 0.5
#: Bits of the table that tells tasks which runs cannot be in any item (16 MB).
FILTER_BITS = 24


def _hashed(column: pa.Array, size: int = SEED_WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per run of texts: first row, word hashes and bounds, hashes and bounds of runs of ``size`` words."""
    for row, data, offsets in text_blocks(column):
        starts, ends, bounds = word_spans(data, offsets)
        words = word_hashes(data, starts, ends)
        yield row, words, bounds, *shingle_hashes(words, bounds, size)


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run hashes of each item in order; an item of few words is one run."""
    for batch in batches:
        found, words = [], []
        for _, _, bounds, hashes, at in _hashed(batch.column("text")):
            found += [hashes[a:b].view(np.int64) for a, b in zip(at[:-1], at[1:])]
            words += np.diff(bounds).tolist()
        yield pa.RecordBatch.from_arrays(
            [batch.column("item"), pa.array(words, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
            ["item", "words", "seeds"])


def _text_seeds(possible: np.ndarray, short: list[int]):
    """Distinct run hashes of each text that can be an item's; texts without one are left out.

    ``short`` are the numbers of words, below ``SEED_WORDS``, for which there are items.
    """
    def padded(hashes: np.ndarray, words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words as an item of that length has them, and their texts."""
        runs = np.maximum(np.diff(bounds) - size + 1, 0)
        text = np.repeat(np.arange(len(runs)), runs)
        begin = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + bounds[:-1][text]
        picked = words[begin[:, None] + np.arange(size)].ravel()
        return shingle_hashes(picked, np.arange(len(text) + 1) * size, SEED_WORDS)[0], text

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, words, bounds, hashes, at in _hashed(batch.column("text")):
                parts = [(hashes, np.repeat(np.arange(len(at) - 1), np.diff(at)))]
                parts += [padded(hashes, words, bounds, size) for size in short]
                hits = [possible[(h >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] for h, _ in parts]
                seed = np.concatenate([h[hit] for (h, _), hit in zip(parts, hits)])
                text = np.concatenate([t[hit] for (_, t), hit in zip(parts, hits)])
                order = np.lexsort((seed, text))
                seed, text = seed[order], text[order]
                new = np.ones(len(seed), bool)
                new[1:] = (seed[1:] != seed[:-1]) | (text[1:] != text[:-1])
                seed, text = seed[new].view(np.int64), text[new]
                begin = np.flatnonzero(np.diff(text, prepend=-1))
                rows += (row + text[begin]).tolist()
                found += np.split(seed, begin[1:]) if len(begin) else []
            kept = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(found, pa.list_(pa.int64()))],
                                             [*batch.schema.names, "seeds"])
    return seeds


def tiles(item: np.ndarray, text: np.ndarray, item_runs: np.ndarray, text_runs: np.ndarray) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs, longest first: (place in item, place in text, words).

    ``item`` and ``text`` are word hashes, the others the hashes of their runs of
    ``SEED_WORDS`` words (all words of a shorter item), by which common runs are found and
    extended.
    """
    places: dict[int, list[int]] = {}
    for i, run in enumerate(item_runs.tolist()):
        places.setdefault(run, []).append(i)
    hits = np.flatnonzero(np.isin(text_runs, item_runs))
    open_runs: dict[int, list[int]] = {}
    heap: list[tuple[int, int, int]] = []
    size = min(SEED_WORDS, len(item), len(text))
    for j, run in zip(hits.tolist(), text_runs[hits].tolist()):
        for i in places[run]:
            current = open_runs.get(j - i)
            if current and current[1] == j - 1:
                current[1] = j
            else:
                if current:
                    heap.append((current[0] - current[1] - size, current[0] - (j - i), current[0]))
                open_runs[j - i] = [j, j]
    heap += [(a - b - size, a - shift, a) for shift, (a, b) in open_runs.items()]
    heapq.heapify(heap)
    in_item, in_text, chosen = np.zeros(len(item), bool), np.zeros(len(text), bool), []
    while heap:
        length, i, j = heapq.heappop(heap)
        length = -length
        taken = in_item[i:i + length] | in_text[j:j + length]
        if not taken.any():
            in_item[i:i + length] = in_text[j:j + length] = True
            chosen.append((i, j, length))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([1], taken.astype(np.int8), [1]))))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if b - a >= size:
                heapq.heappush(heap, (a - b, i + a, j + a))
    return chosen


def _tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        covered, counts, first, last = [], [], [], []
        for k in range(batch.num_rows):
            (_, item, _, item_runs, _), = _hashed(batch.column("item_text").slice(k, 1))
            size = min(SEED_WORDS, len(item))
            if size < SEED_WORDS:
                (_, item, _, item_runs, _), = _hashed(batch.column("item_text").slice(k, 1), size)
            (_, text, _, text_runs, _), = _hashed(batch.column("text").slice(k, 1), size)
            found = tiles(item, text, item_runs, text_runs)
            covered.append(sum(n for _, _, n in found) / max(1, len(item)))
            counts.append(len(found))
            first.append(min((j for _, j, _ in found), default=None))
            last.append(max((j + n - 1 for _, j, n in found), default=None))
        yield pa.RecordBatch.from_arrays(
            [*batch.select(["mark", "doc_id", "item_id"]).columns, pa.array(covered, pa.float64()),
             pa.array(counts, pa.int64()), pa.array(first, pa.int64()), pa.array(last, pa.int64())],
            ["mark", "doc_id", "item_id", "coverage", "n_tiles", "first_word", "last_word"])


def row_mark():
    """Identifies a document row by id and text, also when either is null."""
    return F.xxhash64("doc_id", "text")


def leaked_items(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``docs`` needs ``doc_id`` (long) and ``text``, ``benchmark`` needs ``item_id`` and ``text``;
    other columns are ignored.  Returns ``mark`` (see ``row_mark``), ``doc_id``, ``item_id``,
    ``coverage`` (share of the item's words in tiles), ``n_tiles``, and the first and last
    word of the tiles in the text.

    Null and empty texts are in no pair; equal rows give one pair.  An item of fewer
    than ``SEED_WORDS`` words has to be there whole; one of fewer than ``SHORTEST_INSIDE`` words
    is found only where it is a whole text.

    A tile of n words holds n - 4 of the item's runs, which is a fifth of n at least.  So a
    pair that shares fewer runs than a fifth of the words to be covered is left out untiled.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    kind = dict(benchmark.dtypes)["item_id"]
    items = (benchmark.select("item_id", F.col("text").alias("item_text")).where("item_text is not null").distinct()
             .withColumn("item", F.xxhash64("item_id", "item_text")))
    runs = (items.select("item", F.col("item_text").alias("text"))
            .mapInArrow(_item_seeds, "item long, words long, seeds array<long>").checkpoint())
    seeds = (runs.select("item", "words", F.explode("seeds").alias("seed"))
             .groupBy("item", "words", "seed").agg(F.count("*").alias("places")))
    possible = np.zeros(1 << FILTER_BITS, bool)
    slots = seeds.select(F.shiftrightunsigned("seed", 64 - FILTER_BITS).cast("int").alias("slot")).distinct()
    possible[slots.toPandas()["slot"].to_numpy(np.int64)] = True
    short = sorted(r["words"] for r in runs.where(F.col("words").between(SHORTEST_INSIDE, SEED_WORDS - 1))
                   .select("words").distinct().collect())
    hits = (docs.select(row_mark().alias("mark"), "doc_id", "text")
            .mapInArrow(_text_seeds(possible, short), "mark long, doc_id long, text string, seeds array<long>").checkpoint())
    pairs = (hits.select("mark", F.explode("seeds").alias("seed")).join(seeds, "seed")
             .groupBy("mark", "item", "words").agg(F.sum("places").alias("shared"))
             .where(F.col("shared") * SEED_WORDS >= F.col("words") * min_coverage).select("mark", "item"))
    return (pairs.join(items, "item").join(hits.select("mark", "doc_id", "text").dropDuplicates(["mark"]), "mark")
            .select("mark", "doc_id", "item_id", "item_text", "text")
            .mapInArrow(_tile, f"mark long, doc_id long, item_id {kind}, coverage double, n_tiles long, "
                               "first_word long, last_word long")
            .where(F.col("coverage") >= min_coverage))


def leaked_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the ``documents`` table."""
    return leaked_items(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                        spark.read.parquet(f"{tables_dir}/benchmark.parquet")).drop("mark")
