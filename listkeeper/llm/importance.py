"""Resampling a corpus towards good text by importance weights.

Two bag-of-n-gram models over hashed buckets, one of text labelled good and one
of the whole corpus, give every document a log ratio: how much likelier the good
model is to write it. Adding Gumbel noise to the log weights and keeping the
largest sums draws a sample without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listkeeper.llm.corpus import id_and_text
from listkeeper.llm.hashing import shingle_hashes, word_hashes
from listkeeper.llm.samples import labelled_sample
from listkeeper.session import shared_dir

BUCKETS = 10_000


def _buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and word pair, and the row of each."""
    words, rows = word_hashes(column)
    pairs, at = shingle_hashes(words, rows, 2)
    grams = np.concatenate([words, pairs]) % np.uint64(BUCKETS)
    owner = np.concatenate([np.repeat(np.arange(len(r) - 1), np.diff(r)) for r in (rows, at)])
    return grams.astype(np.int64), owner


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """Uses of every bucket over all texts; the driver receives one number a bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            total += np.bincount(_buckets(batch.column(0))[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "uses"])

    counts = np.zeros(BUCKETS)
    for row in docs.select("text").mapInArrow(count, "bucket long, uses long").groupBy("bucket").agg(F.sum("uses")).collect():
        counts[row[0]] = row[1]
    return counts


def importance_sample(docs: DataFrame, labels: DataFrame, share: float = 0.8, target_docs: int = 20_000,
                      seed: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's log importance weight and whether the sample keeps it.

    ``labels`` has ``doc_id`` and ``quality``; the target model is fitted on at
    most ``target_docs`` documents of quality 1, the corpus model on all
    documents. The sample holds the given ``share`` of the rows (to within a
    ten-thousandth, and all rows tied at its edge). One row per input row:
    ``doc_id``, ``log_weight``, ``noisy_weight`` and ``kept``. ``log_weight`` is
    the whole text's log ratio, so a long text is judged more firmly than a
    short one. Texts without words, and null texts, have 0: both models are as
    likely to write them. Without good documents all weights are equal.
    """
    shared_dir(docs.sparkSession)
    docs = id_and_text(docs, id_col, text_col)
    good = labels.where("quality = 1").select("doc_id", F.lit(1).alias("label"))
    target = bucket_counts(labelled_sample(docs, good, target_docs, 1 << 20)) + 0.5
    corpus = bucket_counts(docs) + 0.5
    ratio = np.log(target / target.sum()) - np.log(corpus / corpus.sum()) if target.sum() > BUCKETS else np.zeros(BUCKETS)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, owner = _buckets(batch.column(1))
            weights = np.bincount(owner, ratio[grams], batch.num_rows).astype(float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights)], ["doc_id", "log_weight"])

    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = (docs.mapInArrow(weigh, "doc_id long, log_weight double")
               .withColumn("noisy_weight", F.col("log_weight") - F.log(-F.log(uniform))).checkpoint())
    edge = weighed.agg(F.percentile_approx("noisy_weight", 1 - share, 10_000)).first()[0]
    return weighed.withColumn("kept", F.col("noisy_weight") >= F.lit(edge))
