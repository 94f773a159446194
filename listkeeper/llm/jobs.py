"""Jobs over a folder of corpus tables, each ``(spark, folder) -> DataFrame``.

The folder holds ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings`` as Parquet.
Vocabulary files come from ``tokenizers``, a folder that defaults to the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listkeeper.llm.byte_bpe import round_trip_digests
from listkeeper.llm.centroids import cluster_vectors
from listkeeper.llm.corpus import read_table
from listkeeper.llm.decontamination import find_contamination
from listkeeper.llm.fingerprints import fingerprint_edits
from listkeeper.llm.importance import importance_sample
from listkeeper.llm.languages import fit_languages, identify_languages
from listkeeper.llm.manifest import audit_copies
from listkeeper.llm.near_duplicates import near_duplicates
from listkeeper.llm.repeated_lines import drop_repeated_lines
from listkeeper.llm.secret_scan import secret_digests
from listkeeper.llm.token_counts import count_tokens
from listkeeper.llm.toxicity import fit_toxicity, score_toxicity
from listkeeper.llm.url_filters import ALLOW, BLOCK, judge_urls

#: Which sites and parts of sites may be crawled; the longest rule that fits decides.
URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def vocabulary(name: str, tokenizers: str | None = None) -> str:
    """Path of a vocabulary file."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """The document's fold, by which training and held-out documents are told apart."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document under the English byte-level vocabulary."""
    return count_tokens(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json", tokenizers))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier place already has."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, count_col="dropped_lines")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, exact or edited, with the passage."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    return fingerprint_edits(read_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return round_trip_digests(read_table(spark, folder, "documents"),
                              vocabulary("byte_bpe_multi_50k.tiktoken", tokenizers))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), width=3, percent=85)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials, without the credentials."""
    return secret_digests(read_table(spark, folder, "documents"))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's importance weight towards good text, and whether it is sampled."""
    return importance_sample(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, by a model fitted on three of four folds."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, fit_languages(docs.where(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a model fitted on the labels of two of three folds."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, folder, "labels").where(_fold(3) != 1)))
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def manifest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Checks every document against the dataset's manifest after some were tampered with.

    A seventh of the documents, chosen by their ids, arrive with one more character counted.
    """
    tampered = F.when(_fold(7) == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    return audit_copies(read_table(spark, folder, "documents"), {"n_chars": tampered})


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url may be crawled, and by which rule."""
    rules = spark.createDataFrame(list(URL_RULES.items()), "rule string, verdict string")
    return judge_urls(read_table(spark, folder, "pages"), rules)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings, with how tight they are."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
