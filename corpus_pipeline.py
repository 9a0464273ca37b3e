"""From raw documents to a training mix, one stage after another.

Every stage takes the documents that its predecessor kept, as written and read again,
and returns a DataFrame.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.leakage import leaked_items, row_mark
from isotherm.llm.mixing import mix_sources
from isotherm.llm.neardup import near_duplicate_groups
from isotherm.llm.passages import cut_repeated_passages
from isotherm.llm.quality import add_quality, train_quality
from isotherm.session import fresh_dir

#: Documents below this quality score go; see the classifier for its meaning.
MIN_QUALITY = 0.5
#: Documents that share at least this much of their five-word runs are near duplicates.
SIMILAR_PCT = 80


def _renamed(docs: DataFrame) -> DataFrame:
    """``docs`` with columns that the stages do not know named by place, so none can clash."""
    known = ("doc_id", "text")
    return docs.toDF(*[name if name in known else f"column{k}" for k, name in enumerate(docs.columns)])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    plain = _renamed(docs)
    network = train_quality(plain, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return add_quality(plain, network).where(F.col("score") >= MIN_QUALITY).select(plain.columns).toDF(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near duplicates."""
    others = near_duplicate_groups(docs, SIMILAR_PCT).where("not kept").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; drops documents left without words."""
    plain = _renamed(docs)
    cut = cut_repeated_passages(plain, tuple(c for c in plain.columns if c not in ("doc_id", "text")))
    left = cut.where((F.col("cut_words") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    out = left.select(plain.columns).toDF(*docs.columns)
    if "n_chars" in out.columns:
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.coalesce(size, "n_chars"))
    return out


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark."""
    plain = _renamed(docs)
    leaked = leaked_items(plain, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("mark").distinct()
    return (plain.withColumn("mark", row_mark()).join(leaked, "mark", "left_anti")
            .select(plain.columns).toDF(*docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How much of every document goes into the mix."""
    return mix_sources(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeats),
    ("benchmark_leaks", drop_leaks),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
