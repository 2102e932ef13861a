"""Tells the language of documents by error-correcting output codes.

Every language has a codeword of signs.  One binary classifier per place of the code
learns from byte n-grams whether a text belongs to the languages with a plus there.  A
text gets the language whose codeword costs the least, each place weighted by how well
its classifier knows the language, so a few wrong places do no harm.  If another
codeword costs about as little, the text is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serieswatch.llm.hashing import MULTIPLIER, U64
from serieswatch.llm.labelled import held_out, logistic

FEATURES = 1 << 16
GRAMS = (2, 3, 4)
# The classifiers are settled by a few thousand texts; more rows only take longer.
SAMPLE_ROWS = 3_000
EPOCHS = 4
BLOCK_BYTES = 1_000_000
# All codes of up to so many languages are used; beyond that, the best of some random ones.
FULL_CODES = 6
CERTAIN = 0.8
UNKNOWN = "und"
# Bytes beyond ASCII count as letters; digits, signs and white space are all the same.
LETTER_OR_SPACE = np.array([c if c >= 128 or chr(c).isalpha() else ord(" ") for c in range(256)], np.uint8)


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte n-grams of the whole lower-cased text: their numbers, and values of length 1 in all."""
    data = LETTER_OR_SPACE[np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)]
    counts = np.zeros(FEATURES, np.int64)
    for start in range(0, len(data), BLOCK_BYTES):
        block = data[start : start + BLOCK_BYTES + max(GRAMS) - 1].astype(U64)
        for size in GRAMS:
            n = min(BLOCK_BYTES, len(block) - size + 1)
            if n > 0:
                code = sum(block[i : i + n] << U64(8 * i) for i in range(size)) + U64(size << 40)
                counts += np.bincount((code * U64(MULTIPLIER) >> U64(48)).astype(np.int64), minlength=FEATURES)
    number = np.flatnonzero(counts)
    value = np.sqrt(counts[number])
    return number.astype(np.int32), (value / max(1.0, np.sqrt((value**2).sum()))).astype(np.float32)


def codewords(languages: int, seed: int = 5) -> np.ndarray:
    """A row of signs per language, with rows far apart and no two columns alike for few languages."""
    if languages <= FULL_CODES:
        # The first language has a plus everywhere, so no column is the reverse of another.
        places = np.arange((1 << max(0, languages - 1)) - 1)
        rest = [np.where(places >> i & 1, 1, -1) for i in range(languages - 1)]
        return np.stack([np.ones(len(places), int), *rest])[:languages]
    rng = np.random.default_rng(seed)
    bits = int(np.ceil(10 * np.log2(languages)))

    def closest(code: np.ndarray) -> int:
        alike = code @ code.T
        return int((bits - alike[~np.eye(languages, dtype=bool)].max()) // 2)

    return max((rng.choice([-1, 1], (languages, bits)) for _ in range(50)), key=closest)


@dataclass
class LanguageModel:
    """Languages, their codewords, the weight of each place for each, and a classifier per place."""

    languages: list[str]
    code: np.ndarray
    weight: np.ndarray
    table: np.ndarray

    def margins(self, number: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Signed answers of all classifiers."""
        return value @ self.table[number]

    def decode(self, margins: np.ndarray) -> tuple[str, float]:
        """The language of least weighted loss, and its share among all languages' likelihoods."""
        loss = (self.weight * np.logaddexp(0, -self.code * margins)).sum(axis=1)
        share = np.exp(loss.min() - loss)
        best = int(loss.argmin())
        return self.languages[best], float(share[best] / share.sum())


def fit(rows: list[tuple[np.ndarray, np.ndarray]], languages: list[str]) -> LanguageModel:
    """Learn from the features and languages of texts; classifiers follow the gradient of the log loss."""
    names = sorted(set(languages))
    code = codewords(len(names))
    of = np.searchsorted(names, languages)
    model = LanguageModel(names, code, np.ones(code.shape), np.zeros((FEATURES, code.shape[1]), np.float32))
    seen = np.full(model.table.shape, 1e-6, np.float32)
    for epoch in range(EPOCHS):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            number, value = rows[i]
            wanted = code[of[i]]
            change = np.outer(value, -wanted * logistic(-wanted * model.margins(number, value)))
            seen[number] += change**2
            model.table[number] -= 0.5 * change / np.sqrt(seen[number])
    # How often each place is right for each language; one wrong text is added, so none counts fully.
    right = np.array([code[l] * model.margins(*row) > 0 for l, row in zip(of, rows)], float).reshape(len(rows), code.shape[1])
    for l in range(len(names)):
        own = right[of == l]
        model.weight[l] = own.sum(axis=0) / (len(own) + 1)
    model.weight /= np.maximum(model.weight.mean(axis=1, keepdims=True), 1e-9)
    return model


def fit_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from up to ``sample_rows`` texts with a language, spread evenly over the languages.

    Texts are picked by a hash of their id; held-out documents, null texts and null
    languages are never used.  Without any text no language is known.
    """
    labelled = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    # Only texts with low hashes, about twice as many per language as are needed, reach the
    # window.  There is a row per language, of which the model has a codeword each.
    sizes = F.broadcast(labelled.groupBy("lang").agg(F.count("*").alias("n")))
    low = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5 <= F.lit(2.0 * sample_rows) / F.col("n")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = labelled.select("doc_id", "lang").join(sizes, "lang").where(low)
    ids = ids.withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample_rows)
    chosen = ids.orderBy("place", "lang").limit(sample_rows).select("doc_id", "lang").distinct()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            number, value = zip(*map(features, batch["text"]))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang": batch["lang"], "number": number, "value": value})

    picked = labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
    # Rows that repeat an id count once.
    picked = picked.groupBy("doc_id", "lang").agg(F.min("text").alias("text"))
    schema = "doc_id BIGINT, lang STRING, number ARRAY<INT>, value ARRAY<FLOAT>"
    rows = picked.mapInPandas(run, schema).toArrow().to_pandas().sort_values(["doc_id", "lang"], kind="stable")
    return fit(list(zip(rows["number"], rows["value"])), rows["lang"].tolist())


def language_of(spark: SparkSession, model: LanguageModel) -> Callable[[str], Column]:
    """Language and score of a text column, as a column function that gives a struct."""
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred STRING, score DOUBLE")
    def tell(texts: pd.Series) -> pd.DataFrame:
        own = sent.value

        def one(text: str | None) -> tuple[str, float]:
            if not own.languages or text is None or not any(map(str.isalpha, text)):
                return UNKNOWN, 0.0
            return own.decode(own.margins(*features(text)))

        return pd.DataFrame([one(t) for t in texts], columns=["lang_pred", "score"])

    return tell


def tell_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, ambiguous`` for every row of ``docs(doc_id, text)``.

    ``score`` is the share of the predicted language, ``ambiguous`` is true where it is
    below ``CERTAIN``.  Texts that are null or have no letter get ``und`` and a score of
    0, as does everything if no language is known.  Repeated rows are kept, and other
    columns are ignored.
    """
    told = language_of(docs.sparkSession, model)("text")
    rows = docs.select("doc_id", held_out().alias("held_out"), told.alias("told"))
    return rows.select("doc_id", "held_out", "told.lang_pred", "told.score", (F.col("told.score") < CERTAIN).alias("ambiguous"))
