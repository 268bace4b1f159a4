"""Bounded labelled samples that classifiers are fitted on, and the rows held out from them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(row_id: Column, folds: int, fold: int) -> Column:
    """True for rows whose id falls in the fold that no classifier learns from; false for a null id."""
    return F.coalesce(F.pmod(F.crc32(row_id.cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, rows: int) -> DataFrame:
    """Whole texts with a 0/1 ``label``: ``rows`` documents at most, none of them held out.

    The sample takes the ids with the smallest hashes, so it keeps the labels'
    shares and does not depend on row order. Only its ids are sent to the scan
    of ``documents``. Null ids, labels and texts are left out; of rows that
    share an id, one text counts.
    """
    value, row_id = F.col(label).cast("int"), F.col("doc_id")
    known = labels.where(value.isin(0, 1) & row_id.isNotNull() & ~held_out(row_id, folds, fold))
    drawn = (known.select("doc_id", value.alias("label"), F.xxhash64("doc_id").alias("draw")).distinct()
             .orderBy("draw", "doc_id", "label").limit(rows).drop("draw"))
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull())
    return texts.join(F.broadcast(drawn), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def fit_logistic(feature: np.ndarray, label: np.ndarray, penalty: float = 1e-2) -> tuple[float, float]:
    """Slope and intercept of the chance of label 1 for a single feature, by Newton's method."""
    x = np.column_stack([feature, np.ones(len(feature))])
    weights = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - label) + penalty * weights
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + penalty * np.eye(2)
        weights = weights - np.linalg.solve(curve, slope)
    return float(weights[0]), float(weights[1])


def excerpts(text: Column, count: int, width: int) -> Column:
    """Up to ``count`` passages of ``width`` characters spread evenly from the start to the end of a text."""
    length = F.length(text)
    step = F.greatest(F.lit(width), F.ceil((length - width) / F.lit(max(1, count - 1)))).cast("int")
    return F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda i: F.substr(text, i * step + 1, F.lit(width)))
