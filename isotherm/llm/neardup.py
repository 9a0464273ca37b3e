"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

Two documents are linked when their sets of five-word shingles overlap by at
least the threshold (intersection over union), and linked documents form groups.

How: every document gets ``ROWS`` minima per band, of which only the low eight bits
are kept.  Documents with equal shingle sets are folded into one representative
first.  Representatives that agree on all rows of a band meet in a bucket, where
each is paired with the bucket's smallest id only, never with all others.  The
packed signatures give a similarity corrected for chance agreement of eight-bit
values; pairs that may reach the threshold are confirmed on their whole sets.
Members not linked to their bucket's smallest id are then compared with the rest
of the bucket, block against block and by longer signatures, unless they are in its
group already, so no link found by the bands is lost.  There are as many bands as it
takes to miss a pair at the threshold with a probability below 0.00001.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.components import connected_components
from isotherm.llm.words import mix, shingle_hashes, text_blocks, word_hashes, word_spans
from isotherm.session import shared_dir

SHINGLE_WORDS = 5
ROWS, MISSED = 5, 0.00001
#: Minima per document for comparing the rest of a bucket, and documents per block there.
LONG_SIGNATURE, BLOCK_ROWS = 512, 250

_seeds = mix(np.arange(1, 2 * LONG_SIGNATURE + 1, dtype=np.uint64))
_FACTORS = (_seeds[::2] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (_seeds[1::2] >> np.uint64(32)).astype(np.uint32)


def _sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per run of texts: its first row, all shingle hashes, and each text's first one."""
    for row, data, offsets in text_blocks(column):
        starts, ends, bounds = word_spans(data, offsets)
        yield row, *shingle_hashes(word_hashes(data, starts, ends), bounds, SHINGLE_WORDS)


def bands_for(threshold: float) -> int:
    """Bands that miss a pair at the threshold less often than ``MISSED``, as far as signatures reach."""
    return min(ceil(log(MISSED) / log(1 - min(threshold, 0.99) ** ROWS)), LONG_SIGNATURE // ROWS)


def _minima(hashes: np.ndarray, at: np.ndarray, samples: int) -> np.ndarray:
    """Low eight bits of ``samples`` minima per text."""
    full = np.flatnonzero(np.diff(at))
    minima = np.zeros((len(at) - 1, samples), np.uint8)
    if len(full):
        high = (hashes >> np.uint64(32)).astype(np.uint32)
        for k, (factor, shift) in enumerate(zip(_FACTORS[:samples], _SHIFTS)):
            minima[full, k] = np.minimum.reduceat(high * factor + shift, at[full]) & np.uint32(255)
    return minima


def _sign_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [row.tobytes() for _, hashes, at in _sets(batch.column(1))
                  for row in _minima(hashes, at, LONG_SIGNATURE)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["id", "signature"])


def _sign(bands: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for _, hashes, at in _sets(batch.column(1)):
                minima = _minima(hashes, at, bands * ROWS)
                for k, (i, j) in enumerate(zip(at[:-1], at[1:])):
                    own = np.unique(hashes[i:j])
                    sizes.append(len(own))
                    digests.append(blake2b(own.tobytes(), digest_size=16).digest())
                    signatures.append(minima[k].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "digest", "signature"])
    return sign


def signatures(docs: DataFrame, bands: int) -> DataFrame:
    """``doc_id``, set size, digest of the set, and packed low bits of the minima, per row."""
    return docs.select("doc_id", "text").mapInArrow(
        _sign(bands), "doc_id long, n_shingles long, digest binary, signature binary")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated overlap of signatures, less what eight-bit values agree on by chance."""
    chance = 1 / 256
    return ((a == b).mean(axis=-1) - chance) / (1 - chance)


def lowest_estimate(threshold: float, samples: int) -> float:
    """The estimate that a pair at the threshold exceeds but for one case in a million."""
    return threshold - 5 * (threshold * (1 - threshold) / samples) ** 0.5


def _likely(threshold: float):
    least = lowest_estimate(threshold, bands_for(threshold) * ROWS)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                close = similarity(_matrix(batch.column("sa")), _matrix(batch.column("sb"))) >= least
                yield batch.select(["a", "b"]).filter(pa.array(close))
    return keep


def _pack_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [np.unique(hashes[i:j]).tobytes() for _, hashes, at in _sets(batch.column(1))
                  for i, j in zip(at[:-1], at[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.large_binary()).cast(pa.binary())],
                                         ["doc_id", "shingles"])


def _confirm(threshold_pct: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("xa"), batch.column("xb")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate((x, y)), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                linked.append(100 * common >= threshold_pct * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return keep


def _confirmed(pairs: DataFrame, docs: DataFrame, threshold_pct: int) -> DataFrame:
    """The pairs whose whole shingle sets overlap enough; only their texts are read again."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = (docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
            .mapInArrow(_pack_sets, "doc_id long, shingles binary").dropDuplicates(["doc_id"]))
    return (pairs.join(sets.toDF("b", "xb"), "b").join(sets.toDF("a", "xa"), "a").select("a", "b", "xa", "xb")
            .mapInArrow(_confirm(threshold_pct), "a long, b long").checkpoint())


def _first_band(a: np.ndarray, b: np.ndarray, bands: int) -> np.ndarray:
    """The first band on whose rows a signature agrees with each of others."""
    return (a == b)[:, :bands * ROWS].reshape(len(b), bands, ROWS).all(axis=2).argmax(axis=1)


def _across(threshold: float):
    """Compares two blocks of a bucket; keeps likely pairs of different groups.

    A pair that meets in several bands is kept in the first of them only.
    """
    least, bands = lowest_estimate(threshold, LONG_SIGNATURE), bands_for(threshold)

    def unpack(members: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (np.array([m["id"] for m in members]), np.array([m["component"] for m in members]),
                np.frombuffer(b"".join(m["signature"] for m in members), np.uint8).reshape(len(members), -1))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for band, left, right in zip(batch.column("band").to_pylist(), batch.column("unlinked"),
                                         batch.column("members")):
                others, groups, theirs = unpack(right.as_py())
                for own, group, signature in zip(*unpack(left.as_py())):
                    near = others[(groups != group) & (similarity(signature, theirs) >= least)
                                  & (_first_band(signature, theirs, bands) == band)]
                    a.append(np.minimum(near, own))
                    b.append(np.maximum(near, own))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])
    return keep


def near_duplicate_groups(docs: DataFrame, threshold_pct: int = 85) -> DataFrame:
    """Groups of linked documents: one row per input row.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (the
    smallest id reachable over links, itself included) and ``kept`` (whether that is
    the row's own id).

    A text without words, or null, has an empty set and is linked with nothing.  Rows
    that share an id count as one document.  A row with a null id takes part in no
    link but that with equal sets; its component is then theirs, else null.
    """
    threshold = threshold_pct / 100
    n_bands = bands_for(threshold)
    shared_dir(docs.sparkSession)
    signed = signatures(docs, n_bands).checkpoint()
    folded = (signed.where("n_shingles > 0").groupBy("digest", "signature")
              .agg(F.min("doc_id").alias("id")).checkpoint())
    nodes = folded.where("id is not null").select("id", "signature")
    bands = nodes.select("id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(n_bands - 1)), lambda k: F.substring("signature", k * ROWS + 1, F.lit(ROWS))))
        .alias("band", "part"))
    buckets = (bands.groupBy("band", "part").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1"))
    met = bands.join(buckets, ["band", "part"]).where("id > a").checkpoint()

    def likely(pairs: DataFrame) -> DataFrame:
        return (pairs.join(nodes.toDF("a", "sa"), "a").join(nodes.toDF("b", "sb"), "b")
                .select("a", "b", "sa", "sb").mapInArrow(_likely(threshold), "a long, b long"))

    links = _confirmed(likely(met.select("a", F.col("id").alias("b")).distinct()).checkpoint(), docs, threshold_pct)
    groups = connected_components(links)

    # Rows that their bucket's smallest id did not draw in, against the rest of the bucket.
    grouped = (met.where("n > 2").join(groups.withColumnRenamed("node", "id"), "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    apart = (grouped.groupBy("band", "part").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("band", "part"))
    rest = grouped.join(apart, ["band", "part"]).checkpoint()
    long = (docs.select(F.col("doc_id").alias("id"), "text").join(rest.select("id").distinct(), "id", "left_semi")
            .mapInArrow(_sign_long, "id long, signature binary").dropDuplicates(["id"]).checkpoint())

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        block = F.pmod(F.hash("id"), F.ceil(F.col("n") / BLOCK_ROWS)).alias("block")
        return (rows.join(long, "id").groupBy("band", "part", block)
                .agg(F.collect_list(F.struct("id", "component", "signature")).alias(name)).drop("block"))

    unlinked = rest.join(links.select("a", F.col("b").alias("id")), ["a", "id"], "left_anti")
    more = (blocks(unlinked, "unlinked").join(blocks(rest, "members"), ["band", "part"])
            .select("band", "unlinked", "members").mapInArrow(_across(threshold), "a long, b long").distinct().checkpoint())
    if not more.isEmpty():
        groups = connected_components(links.unionAll(_confirmed(more, docs, threshold_pct)))

    of_set = (folded.join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("digest", F.coalesce("component", "id").alias("component_id")))
    return (signed.join(of_set, "digest", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
