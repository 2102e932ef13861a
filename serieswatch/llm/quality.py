"""Quality scores of documents by a factorisation machine.

A document is a sparse vector: one feature per hashed word and one per statistic
of its form.  The machine adds a weight per feature and the interaction of every
two features, the inner product of their factors.  The sum over all pairs is half
the square of the sum less the sum of squares, so scoring takes linear time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serieswatch.llm.hashing import U64, word_hashes
from serieswatch.llm.labelled import held_out, logistic, training_labels

WORD_FEATURES = 1 << 16
FORM_FEATURES = 13
FACTORS = 6
# A model of this size is settled by a few thousand texts; more rows only take longer.
SAMPLE_ROWS = 6_000
EPOCHS = 4


def form(text: str, words: np.ndarray) -> np.ndarray:
    """Statistics of a text's form, each between 0 and about 1."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    n = max(1, len(data))
    of = np.bincount(data, minlength=256)
    share = lambda chars: of[np.frombuffer(chars, np.uint8)].sum() / n
    lines = text.splitlines()
    return np.array(
        [
            1.0,
            np.log1p(len(data)) / 12,
            share(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
            share(b"0123456789"),
            min(1.0, 5 * share(b".,;:'\"()-")),
            min(1.0, 5 * share(b"!?")),
            min(1.0, 5 * share(b"#$%&*+/<=>@[]\\^_`{|}~")),
            min(1.0, 5 * share(b"\n\r")),
            share(b" \t"),
            len(np.unique(words)) / max(1, len(words)),
            len(set(lines)) / max(1, len(lines)),
            min(1.0, len(words) / n * 4),
            (words[1:] == words[:-1]).mean() if len(words) > 1 else 0.0,
        ]
    )


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text; null counts as empty."""
    text = text or ""
    words = word_hashes(text)
    number = np.concatenate([(words % U64(WORD_FEATURES)).astype(np.int32), WORD_FEATURES + np.arange(FORM_FEATURES, dtype=np.int32)])
    value = np.full(len(number), 1 / max(1, len(words)) ** 0.5, np.float32)
    value[len(words) :] = form(text, words)
    return number, value


class FactorisationMachine:
    """Weights and factors of all features, in one row per feature."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.table = rng.normal(0, 0.05, (WORD_FEATURES + FORM_FEATURES, FACTORS + 1)).astype(np.float32)
        self.table[:, 0] = 0

    def score(self, number: np.ndarray, value: np.ndarray) -> tuple[float, np.ndarray]:
        """Raw score of one text and the sums its gradient needs."""
        part = self.table[number] * value[:, None]
        total = part.sum(axis=0)
        return float(total[0] + 0.5 * (total[1:] @ total[1:] - np.einsum("ij,ij->", part[:, 1:], part[:, 1:]))), total

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rate: float = 0.1) -> None:
        """Follow the gradient of the log loss, with a step per weight that shrinks with use."""
        seen = np.full(self.table.shape, 1e-4, np.float32)
        for epoch in range(EPOCHS):
            for i in np.random.default_rng(epoch).permutation(len(rows)):
                number, value = rows[i]
                raw, total = self.score(number, value)
                off = float(logistic(np.array(raw)) - labels[i])
                step = off * value[:, None] * (total - self.table[number] * value[:, None])
                step[:, 0] = off * value
                kinds, at = np.unique(number, return_inverse=True)
                change = np.stack([np.bincount(at, step[:, f]) for f in range(FACTORS + 1)], axis=1) + 1e-5 * self.table[kinds]
                seen[kinds] += change**2
                self.table[kinds] -= rate * change / np.sqrt(seen[kinds])


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Learn from up to ``sample_rows`` labelled texts, picked by a hash of their id.

    Held-out documents are never used.  Without labelled texts every score is 0.5.
    """
    chosen = training_labels(labels, "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            number, value = zip(*map(features, batch["text"]))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "number": number, "value": value})

    schema = "doc_id BIGINT, label INT, number ARRAY<INT>, value ARRAY<FLOAT>"
    picked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = picked.mapInPandas(run, schema).toArrow().to_pandas().sort_values("doc_id", kind="stable")
    model = FactorisationMachine()
    if len(rows):
        model.fit(list(zip(rows["number"], rows["value"])), rows["label"].to_numpy())
    else:
        model.table[:] = 0
    return model


def quality_score(spark: SparkSession, model: FactorisationMachine) -> Callable[[str], Column]:
    """The score of a text column, as a column function."""
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(logistic(np.array([sent.value.score(*features(t))[0] for t in texts])))

    return score


def score_quality(docs: DataFrame, model: FactorisationMachine, threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs(doc_id, text)``.

    ``score`` estimates the probability of good quality from the whole text;
    ``predicted`` is 1 from ``threshold`` on.  Null texts are scored as empty
    ones, repeated rows are kept, and other columns are ignored.
    """
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(docs.sparkSession, model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
