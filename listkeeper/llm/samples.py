"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SLICES = 256


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, max_chars: int) -> DataFrame:
    """At most ``per_label`` whole texts of each label, none longer than ``max_chars``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``label``. The choice depends only on the ids. Null ids, texts and labels
    are left out; an id with several labels counts under its largest one. Only
    ids are ranked, after a first cut by their hashes that leaves a few times
    ``per_label``. For that cut a label's rows are dealt over ``_SLICES`` keys,
    since one label may hold most of them.
    """
    usable = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(
        F.max("label").alias("label")).withColumn("rank", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)))
    sizes = usable.groupBy("label").agg(F.count("*").alias("size"))
    slices = sizes.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(_SLICES - 1))))
    sliced = usable.withColumn("slice", F.pmod("rank", F.lit(_SLICES)).cast("int"))
    likely = sliced.join(slices, ["label", "slice"]).where(
        F.col("rank") <= (2 * per_label + 100) / F.col("size") * float(1 << 40))
    order = Window.partitionBy("label").orderBy("rank", "doc_id")
    picked = likely.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label)
    return (docs.where(F.length("text") <= max_chars)
            .join(F.broadcast(picked.select("doc_id", "label")), "doc_id").select("doc_id", "label", "text"))
