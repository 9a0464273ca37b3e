"""Language-model scores by logistic mixing of bit predictors over whole texts.

A text is read as its words in lower case with a blank after each, and one more blank
as its end.  Every bit of it is predicted by several predictors, which know how often
each bit followed the last one to six bytes in all texts learned from.  These bytes
reach back over word bounds, so the order of words counts.  The predictions are
combined in the logistic domain with weights chosen by how often a context has been
seen, and the mixed prediction is refined by an adaptive table of what really followed.

All that a prediction depends on is a run: a byte and the six before it.  So runs are
counted and scored once each.  Groups of documents send their distinct runs to parts,
dealt by the last three bytes of context; a part holds all runs of its contexts, gives
exact counts, and answers every group with the scores of its runs.  Contexts of one and
two bytes are at most 2**24 runs at any corpus size, and go to every part.  Weights and
refinement are learned in all parts from all runs and averaged.

Word frequencies go the same way, as 62-bit hashes; only the base score uses them.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.folds import held_out
from isotherm.llm.words import IN_WORD, mix, text_blocks, word_hashes, word_spans
from isotherm.session import fresh_dir

#: Bytes before the next one that each predictor sees, and the one whose counts choose the weights.
PREDICTORS, GATE_PREDICTOR = (1, 2, 3, 4, 6), 3
LONGEST = max(PREDICTORS)
#: Predictors whose counts go to every part; the others' contexts lie within one part.
SHORT = 2
GATES, STEPS_OF_REFINEMENT = 8, 33
#: Distinct runs per online step.
STEP_RUNS = 4_000
#: Bytes of text in a group of documents (about), the unit that one task holds, and in a block of it.
GROUP_BYTES, BLOCK_BYTES = 24 << 20, 1 << 20
#: Counts that a task gathers before it adds them up.
PENDING = 1_000_000
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
#: Stands for the end of a text among the hashes of words.
END = 0


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every byte of the texts with the six before it as one number, and every word and end as a hash.

    Returns runs, runs per text, words (ends last) and the text of each word.  Before a text stand blanks.
    """
    starts, ends, bounds = word_spans(data, offsets)
    n, sizes = len(offsets) - 1, ends - starts + 1
    text = np.repeat(np.arange(n), np.diff(bounds))
    letters = LOWER[data[IN_WORD[data]]]
    before = np.arange(len(starts)) + text * (LONGEST + 1) + LONGEST
    line = np.full(len(letters) + len(starts) + n * (LONGEST + 1), ord(" "), np.uint8)
    line[np.arange(len(letters)) + np.repeat(before, sizes)] = letters
    length = np.bincount(text, sizes + 1, n).astype(np.int64) + 1
    real = np.ones(len(line), bool)
    first = np.cumsum(length + LONGEST) - length - LONGEST
    real[(first[:, None] + np.arange(LONGEST)).ravel()] = False
    runs = np.zeros(len(line) - LONGEST, np.int64)
    for k in range(LONGEST + 1):
        runs <<= 8
        runs |= line[k:k + len(runs)]
    words = (word_hashes(data, starts, ends) >> np.uint64(2)).astype(np.int64)
    return (runs[real[LONGEST:]], length, np.concatenate((words, np.full(n, END))),
            np.concatenate((text, np.arange(n))))


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of ``n`` of each."""
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[first], np.add.reduceat(n, first) if len(first) else n


def _tally(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with how many of each are ``known``."""
    both = np.sort(keys << 1 | known)
    keys = both >> 1
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[first], np.add.reduceat(both & 1, first)


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed differences, bytes of equal weight side by side."""
    return zlib.compress(np.diff(values, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int64).ravel())


class Places:
    """Finds the places of keys in an array of distinct ones, by open addressing in a table twice its size."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.bits = keys, (2 * len(keys)).bit_length()
        self.table = np.full(1 << self.bits, -1, np.int32)
        left, slot = np.arange(len(keys), dtype=np.int32), self._slots(keys)
        while len(left):
            free = self.table[slot] < 0
            self.table[slot[free]] = left[free]
            out = self.table[slot] != left
            left, slot = left[out], (slot[out] + 1) & (len(self.table) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).view(np.int64)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Every one of ``keys`` must be known."""
        slot = self._slots(keys)
        found = self.table[slot]
        wrong = np.flatnonzero(self.keys[found] != keys)
        while len(wrong):
            slot[wrong] = (slot[wrong] + 1) & (len(self.table) - 1)
            found[wrong] = self.table[slot[wrong]]
            wrong = wrong[self.keys[found[wrong]] != keys[wrong]]
        return found


def _count_group(parts: int) -> Callable[[pa.Table], pa.Table]:
    """Counts of a group's distinct runs and words in texts to learn from, one row per part."""
    def count(table: pa.Table) -> pa.Table:
        known = ~table.column("held_out").to_numpy()
        found: tuple[list, list] = ([], [])
        for row, data, offsets in text_blocks(table.column("text"), BLOCK_BYTES):
            runs, length, words, text = _runs(data, offsets)
            own = known[row:row + len(length)]
            for tallies, new in zip(found, (_tally(runs, np.repeat(own, length)), _tally(words, own[text]))):
                tallies.append(new)
                if sum(len(keys) for keys, _ in tallies[1:]) > PENDING:
                    tallies[:] = [_summed(*map(np.concatenate, zip(*tallies)))]
        rows = {"group": [table.column("group")[0].as_py()] * parts, "part": range(parts)}
        for name, tallies in zip(("runs", "words"), found):
            keys, n = _summed(*map(np.concatenate, zip(*tallies)))
            part = (mix((keys >> 8 & 0xFFFFFF if name == "runs" else keys).astype(np.uint64)) % np.uint64(parts)).astype(np.uint16)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(1, parts))
            rows[name] = list(map(_pack, np.split(keys[order], cuts)))
            rows[f"{name}_n"] = list(map(_pack, np.split(n[order], cuts)))
        return pa.table({name: pa.array(v, pa.binary() if k > 1 else pa.int64()) for k, (name, v) in enumerate(rows.items())})
    return count


def followed(runs: np.ndarray, n: np.ndarray, context: int) -> np.ndarray:
    """Per run: how often its last ``context`` bytes were followed by its byte's first 0 to 8 bits."""
    own = runs & ((1 << 8 * (context + 1)) - 1)
    order = np.argsort(own, kind="stable")
    own, n, out = own[order], n[order], np.zeros((9, len(runs)))
    for bits in range(9 if len(runs) else 0):
        first = np.flatnonzero(np.diff(own >> (8 - bits), prepend=-1))
        out[bits, order] = np.repeat(np.add.reduceat(n, first), np.diff(first, append=len(own)))
    return out


@dataclass
class Mixer:
    """Counts of the short contexts, mixing weights per gate, and the refinement table."""

    short_runs: np.ndarray
    short_n: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.full((GATES, len(PREDICTORS)), 0.3))
    refined: np.ndarray | None = None

    def _counts(self, runs: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What followed each context of all runs of a part."""
        at = np.searchsorted(self.short_runs, runs & 0xFFFFFF)
        short = [followed(self.short_runs, self.short_n, k)[:, at] for k in PREDICTORS[:SHORT]]
        return np.stack([*short, *(followed(runs, n, k) for k in PREDICTORS[SHORT:])])

    def _inputs(self, runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stretched predictions, gate and bit, for the eight bits of each run's byte."""
        bits = runs >> np.arange(7, -1, -1)[:, None] & 1
        same, other = counts[:, 1:], counts[:, :-1] - counts[:, 1:]
        gate = np.minimum(np.log2(1 + counts[GATE_PREDICTOR, :-1]).astype(np.int64), GATES - 1)
        return np.log((same + 0.05) / (other + 0.05)) * (2 * bits - 1), gate, bits

    def _mixed(self, stretched: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return np.clip(sum(s * w[gate] for s, w in zip(stretched, self.weights.T)), -12, 12)

    def _new(self, runs: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Steps through the known runs in mixed order, each predicted as if it were new."""
        counts, known = self._counts(runs, n), np.flatnonzero(n)
        known = known[np.argsort(mix(runs[known].astype(np.uint64)))]
        for k in range(0, len(known), STEP_RUNS):
            at = known[k:k + STEP_RUNS]
            yield *self._inputs(runs[at], counts[:, :, at] - 1), np.broadcast_to(n[at], (8, len(at)))

    def learn_weights(self, runs: np.ndarray, n: np.ndarray, rate: float = 0.2) -> np.ndarray:
        """Weights adapted online to a part's runs, times the bits seen per gate, and those bits."""
        own, seen = Mixer(self.short_runs, self.short_n, self.weights.copy()), np.zeros(GATES)
        for stretched, gate, bits, often in own._new(runs, n):
            error = often * (bits - 1 / (1 + np.exp(-own._mixed(stretched, gate))))
            total = np.bincount(gate.ravel(), often.ravel(), GATES)
            for p, s in enumerate(stretched):
                own.weights[:, p] += rate * np.bincount(gate.ravel(), (error * s).ravel(), GATES) / (total + 50)
            seen += total
        return np.column_stack((own.weights * seen[:, None], seen)).ravel()

    def outcomes(self, runs: np.ndarray, n: np.ndarray) -> np.ndarray:
        """How often a 0 and a 1 followed each step of the mixed prediction."""
        hits = np.zeros((2, GATES * STEPS_OF_REFINEMENT))
        for stretched, gate, bits, often in self._new(runs, n):
            step = np.rint((self._mixed(stretched, gate) + 12) * (STEPS_OF_REFINEMENT - 1) / 24).astype(np.int64)
            at = (gate * STEPS_OF_REFINEMENT + step).ravel()
            hits += np.stack([np.bincount(at, (often * (bits == b)).ravel(), hits.shape[1]) for b in (0, 1)])
        return hits.ravel()

    def refine(self, outcomes: np.ndarray) -> None:
        hits = outcomes.reshape(2, -1)
        prior = 1 / (1 + np.exp(-np.tile(np.linspace(-12, 12, STEPS_OF_REFINEMENT), GATES)))
        share = (hits[1] + 20 * prior) / (hits.sum(axis=0) + 20)
        self.refined = np.log(share / (1 - share))

    def log10_probability(self, runs: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Of each run's byte after the bytes before it; ``runs`` are all of a part."""
        counts, scores = self._counts(runs, n), np.zeros(len(runs))
        for k in range(0, len(runs), STEP_RUNS):
            stretched, gate, bits = self._inputs(runs[k:k + STEP_RUNS], counts[:, :, k:k + STEP_RUNS])
            mixed = self._mixed(stretched, gate)
            if self.refined is not None:
                at = (mixed + 12) * (STEPS_OF_REFINEMENT - 1) / 24
                low = np.minimum(at.astype(np.int64), STEPS_OF_REFINEMENT - 2)
                cell = gate * STEPS_OF_REFINEMENT + low
                mixed = (mixed + self.refined[cell] * (low + 1 - at) + self.refined[cell + 1] * (at - low)) / 2
            scores[k:k + STEP_RUNS] = -np.logaddexp(0, np.where(bits == 1, -mixed, mixed)).sum(axis=0)
        return scores / np.log(10)


def _whole(sent: list[dict], name: str) -> tuple[np.ndarray, np.ndarray]:
    """A part's distinct runs or words with their counts over all groups."""
    return _summed(*(np.concatenate([_unpack(row[key]) for row in sent]) for key in (name, f"{name}_n")))


def _sum_over(parts: DataFrame, measure: Callable[[list[dict]], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sums by key of what ``measure`` gives for every part, in order of the keys."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sent in batch.column("sent"):
                keys, values = measure(sent.as_py())
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(values, pa.float64())], ["key", "value"])

    sums = parts.mapInArrow(measured, "key long, value double").groupBy("key").agg(F.sum("value").alias("value")).toArrow()
    keys, values = sums["key"].to_numpy(), sums["value"].to_numpy()
    order = np.argsort(keys)
    return keys[order], values[order]


def train_mixer(parts: DataFrame) -> Mixer:
    """Counts, weights and refinement from the runs of all parts."""
    def short(sent: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        runs, n = _whole(sent, "runs")
        return _summed(runs & 0xFFFFFF, n)

    def dense(measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        def numbered(sent: list[dict]) -> tuple[np.ndarray, np.ndarray]:
            values = measure(*_whole(sent, "runs"))
            return np.arange(len(values)), values
        return _sum_over(parts, numbered)[1]

    mixer = Mixer(*_sum_over(parts, short))
    if len(mixer.short_runs):
        learned = dense(mixer.learn_weights).reshape(GATES, -1)
        seen = learned[:, -1:]
        mixer.weights = np.where(seen > 0, learned[:, :-1] / np.maximum(seen, 1), mixer.weights)
        mixer.refine(dense(mixer.outcomes))
    return mixer


def written(table: DataFrame, name: str) -> DataFrame:
    """The table as compressed files in the shared folder, which cuts its lineage."""
    path = fresh_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def score_texts(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Log10 probability of every text, by the model and by word frequency alone.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  The model
    learns from rows where ``learn_from`` is true.  Returns ``doc_id``, ``held_out`` (not
    learned from), ``n_tokens`` (words and one end), ``n_known`` (tokens seen in what was
    learned from), ``train_tokens``, ``base_score`` (by frequency), ``score`` (by the model)
    and ``bits_per_byte`` of the model.  A null text is empty: it has just its end.
    """
    rows = docs.select("doc_id", "text", (~F.coalesce(learn_from, F.lit(False))).alias("held_out"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = int(total // GROUP_BYTES) + 1
    n_parts = min(16 * (isqrt(groups - 1) + 1), 1 << 16)
    grouped = rows.withColumn("group", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)))
    counted = grouped.groupBy("group").applyInArrow(
        _count_group(n_parts), "group long, part long, runs binary, runs_n binary, words binary, words_n binary")
    parts = written(counted.repartition(n_parts, "part").groupBy("part").agg(
        F.collect_list(F.struct("group", "runs", "runs_n", "words", "words_n")).alias("sent")), "runs-by-part")

    def word_totals(sent: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        _, n = _whole(sent, "words")
        return np.arange(2), np.array([n.sum(), np.count_nonzero(n)])

    tokens, distinct = map(int, [*_sum_over(parts, word_totals)[1], 0, 0][:2])
    mixer = train_mixer(parts)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sent in batch.column("sent"):
                sent = sent.as_py()
                runs, n = _whole(sent, "runs")
                words, words_n = _whole(sent, "words")
                scores = mixer.log10_probability(runs, n).astype(np.float32)
                for row in sent:
                    row["scores"] = scores[np.searchsorted(runs, _unpack(row["runs"]))].tobytes()
                    row["words_n"] = _pack(words_n[np.searchsorted(words, _unpack(row["words"]))])
                yield pa.RecordBatch.from_pylist([{k: row[k] for k in ("group", "runs", "scores", "words", "words_n")}
                                                  for row in sent])

    answers = parts.mapInArrow(answer, "group long, runs binary, scores binary, words binary, words_n binary")

    def score_group(texts: pa.Table, replies: pa.Table) -> pa.Table:
        def joined(name: str, unpack: Callable[[bytes], np.ndarray] = _unpack) -> np.ndarray:
            return np.concatenate([unpack(packed) for packed in replies.column(name).to_pylist()])

        run_at, run_scores = Places(joined("runs")), joined("scores", lambda packed: np.frombuffer(packed, np.float32))
        word_at, words_n = Places(joined("words")), joined("words_n")
        base = np.log10((words_n + 0.5) / (tokens + 0.5 * (distinct + 1)))
        out = []
        for _, data, offsets in text_blocks(texts.column("text"), BLOCK_BYTES):
            runs, length, words, text = _runs(data, offsets)
            score = np.add.reduceat(run_scores[run_at.of(runs)], np.cumsum(length) - length, dtype=np.float64)
            at = word_at.of(words)
            out.append((np.bincount(text), np.bincount(text, words_n[at] > 0).astype(np.int64), np.full(len(length), tokens),
                        np.bincount(text, base[at]), score, -score * np.log2(10) / length))
        names = ["n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]
        return pa.table({"doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"),
                         **{name: pa.array(np.concatenate(values)) for name, values in zip(names, zip(*out))}})

    return grouped.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(
        score_group, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                     "base_score double, score double, bits_per_byte double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document, by a model of four fifths of them."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), ~held_out(5, 1))
