"""From raw documents to token ids: a corpus pipeline in stages.

Each stage takes the documents that the one before it kept, decides on all of
them, and is written as Parquet before the next one reads it, so that a failed
stage or a lost executor costs only that stage. All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listkeeper.llm.byte_bpe import encode_texts
from listkeeper.llm.corpus import read_table
from listkeeper.llm.decontamination import without_contamination
from listkeeper.llm.jobs import vocabulary
from listkeeper.llm.near_duplicates import near_duplicates
from listkeeper.llm.repeated_lines import drop_repeated_lines
from listkeeper.llm.toxicity import fit_toxicity, without_toxic
from listkeeper.session import fresh_run_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not read as toxic; the model learns from the folder's labels."""
    return without_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines of passages that occur earlier in the corpus."""
    clean = drop_repeated_lines(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Documents without words are in no group and stay.
    """
    dropped = near_duplicates(docs, width=5, percent=80).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, exact or edited."""
    return without_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them."""
    return encode_texts(docs, vocabulary("byte_bpe_multi_50k.tiktoken"))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_passages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's table stays in the shared folder."""
    folder = fresh_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
