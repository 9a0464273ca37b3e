"""Quality rules as a ledger of failure bits, with policies applied afterwards.

``rule_ledger`` measures every text once and stores the measurements and one bit
per failed rule.  ``apply_policy`` decides from the bits alone, so a new policy
version needs no second look at the texts, and ``ablations`` tells what each rule
of a policy costs by combining bits.  Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_GAPS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Low bits that hold a window's place; no text has 2 ** 30 words.
PLACE_BITS = 30
PLACE_MASK = (1 << PLACE_BITS) - 1
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Each rule fails a text when its expression over the measurements is true.  A rule
#: keeps its place for good, since the place is its bit; new rules go to the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_dup_lines > 3 AND 10 * n_dup_lines > 3 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 30 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A named version: the rules of which any failure rejects a text."""

    version: str
    rejects: tuple[str, ...] = field(default_factory=tuple)

    @property
    def mask(self) -> int:
        names = list(RULES)
        return sum(1 << names.index(rule) for rule in set(self.rejects))


BASE = Policy("base", ("too_few_words", "repeated_phrases"))
DEFAULT = Policy("2", tuple(RULES))


def _with(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words that lie in three-word windows found at least twice in the text.

    Each window becomes one number, the high bits of its hash above its place, so that
    sorting numbers makes likely repeats neighbours.  Most texts have none and end
    there.  The likely repeats are compared by their full hashes; the places of true
    ones are sorted, and each adds the words that the one before has left it.
    """
    def window(i: Column) -> Column:
        return F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))

    low = F.lit(PLACE_MASK)
    numbers = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                                       lambda i: window(i).bitwiseAND(F.lit(~PLACE_MASK)).bitwiseOR(i)))

    def near(a: Column, b: Column) -> Column:
        return F.coalesce(F.shiftright(a.bitwiseXOR(b), PLACE_BITS) == 0, F.lit(False))

    def covered(s: Column) -> Column:
        likely = F.transform(
            F.filter(s, lambda x, k: near(x, F.get(s, k + 1)) | near(F.get(s, k - 1), x)),
            lambda x: F.struct(window(x.bitwiseAND(low).cast("int")).alias("h"), x.bitwiseAND(low).alias("i")))
        places = _with(F.sort_array(likely), lambda t: F.sort_array(F.transform(F.filter(
            t, lambda x, k: F.coalesce(F.get(t, k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(t, k + 1)["h"] == x["h"], F.lit(False))), lambda x: x["i"])))
        return F.aggregate(
            places, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last")),
            lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")))["n"]

    none = F.lit(0).cast("long")
    return F.when(F.size(words) > 3, _with(numbers, lambda s: F.when(
        F.size(F.filter(s, lambda x, k: near(x, F.get(s, k + 1)))) > 0, covered(s)).otherwise(none))).otherwise(none)


def _measured(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split(text, WORD_GAPS), "")
    return F.struct(
        _with(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), _repeat_words(w).alias("n_repeat_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"))).alias("w"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _with(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("l"))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Measurements and failure bits of every row: one row per input row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``n_lines`` (lines with a word) and ``failed`` (bit k is set
    if rule k of ``RULES`` fails).  A null text has no words.
    """
    measured = docs.select("doc_id", F.inline(F.array(_measured(F.coalesce("text", F.lit("")))))).select(
        "doc_id", "w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words", "l.n_lines")
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(0) for k, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def fails(policy: Policy) -> Column:
    """Whether a ledger row breaks any rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) != 0


def apply_policy(ledger: DataFrame, policy: Policy) -> DataFrame:
    """The ledger with ``kept`` and ``policy`` (the version that decided)."""
    return ledger.withColumns({"kept": ~fails(policy), "policy": F.lit(policy.version)})


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy: texts that fail it, and texts that only it rejects.

    Rows are grouped by their failure bits first, so at most 2 ** len(RULES) rows are
    shuffled per task.  A rule that no text fails has zeros.
    """
    names = [(rule, 1 << list(RULES).index(rule)) for rule in RULES if rule in policy.rejects]
    counts = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("bits")).count()
    sums = counts.agg(*[F.coalesce(F.sum(F.when(test, F.col("count"))), F.lit(0)).alias(f"{kind}{k}")
                        for k, (_, bit) in enumerate(names)
                        for kind, test in (("f", F.col("bits").bitwiseAND(F.lit(bit)) != 0),
                                           ("o", F.col("bits") == bit))])
    return sums.select(F.inline(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(f"f{k}").alias("n_failed"), F.col(f"o{k}").alias("n_only"))
        for k, (rule, _) in enumerate(names)])))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, base verdict and default policy's verdict of every document."""
    ledger = rule_ledger(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return apply_policy(ledger, DEFAULT).select(
        "doc_id", *MEASURES, fails(BASE).alias("base_failed"), "kept", "failed", "policy")
