"""Which documents a classifier may learn from, and the logistic function."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """True for the quarter of documents that is kept for testing; a null id is not held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """``(doc_id, label)`` of the labelled documents that are not held out.

    Repeated labels of a document count once; if they differ, the larger holds.
    Rows without a label or an id are left out.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    return known.groupBy("doc_id").agg(F.max(label).alias("label"))


def training_rows(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``(doc_id, text, label)`` of all documents that ``training_labels`` names.

    Labels grow with the collection, so they are joined by a shuffle at any size.
    """
    own = docs.select("doc_id", "text").where(~held_out())
    return own.join(training_labels(labels, label).hint("merge"), "doc_id")


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
