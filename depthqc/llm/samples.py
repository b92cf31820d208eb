"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def chosen_labels(labels: DataFrame, label: str, most: int, learn_from: Column) -> DataFrame:
    """``(doc_id, label)`` of at most ``most`` labelled documents.

    They are those with the least hashes of their ids, among those for which
    ``learn_from`` holds: the same on every run, and chosen without regard to
    text or label.  Null labels and ids are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & learn_from)
    return known.groupBy("doc_id").agg(F.max(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
