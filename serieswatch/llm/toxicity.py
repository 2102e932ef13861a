"""Toxicity scores from two Kneser-Ney language models of words.

One model knows the words of toxic texts, the other those of ordinary ones.
Both predict a word byte by byte from the bytes before.  Their counts are apart
for the longest context only; shorter contexts share one set of backoff counts,
so that a word seen in neither class is equally likely in both and a new form of
a known insult is still recognised by its stem.  A word's log-likelihoods are
compared per byte over short runs, so that an
ending does not hide a stem, and a document is judged by its strongest words and its mean.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serieswatch.llm.hashing import U64, WORD_BYTE, mix, span_hashes
from serieswatch.llm.labelled import held_out, logistic, training_rows
from serieswatch.llm.lookup import HashTable
from serieswatch.llm.store import saved

# Bytes of a gram: the predicted one and its longest context.
ORDER = 6
# Taken from each count for the shorter context.  What one text of a class alone
# has says nothing about the class, so its models discount a whole text.
SHARED_DISCOUNT, CLASS_DISCOUNT = 0.75, 1.0
CALIBRATION_ROWS = 20_000
BLOCK_CHARS = 1_000_000
WORD_END = 1
TOXIC, ORDINARY, SHARED = range(3)
GRAM, FOLLOWED, FOLLOWERS = range(3)


def slots(model: int, kind: int, order: int, key: np.ndarray) -> np.ndarray:
    """Slot of each key in the table of one count; no two counts share one.

    A key has ``ORDER`` bytes, and the name of the count fits into the two above.
    """
    return mix(key | U64((model * 100 + kind * 10 + order) << 8 * ORDER)).view(np.int64)


class Counts:
    """The count of each slot, 0 for one without any.

    Slots are sorted and spread evenly, so their first bits tell where to look.
    """

    def __init__(self, slot: np.ndarray, n: np.ndarray):
        slot = slot.view(U64)
        order = np.argsort(slot)
        self.slots, self.n = slot[order], n[order].astype(np.float32)
        self.bits = max(1, len(slot).bit_length())
        sizes = np.bincount((self.slots >> U64(64 - self.bits)).astype(np.int64), minlength=1 << self.bits)
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.uint32 if len(slot) < 1 << 32 else np.int64)

    def __getitem__(self, slot: np.ndarray) -> np.ndarray:
        wanted = slot.view(U64)
        near = (wanted >> U64(64 - self.bits)).astype(np.int64)
        at, end = self.starts[near].astype(np.int64), self.starts[near + 1].astype(np.int64)
        out, left = np.zeros(len(slot)), np.flatnonzero(at < end)
        while len(left):
            hit = self.slots[at[left]] == wanted[left]
            out[left[hit]] = self.n[at[left[hit]]]
            left = left[~hit]
            at[left] += 1
            left = left[at[left] < end[left]]
        return out


class Words:
    """The words of a block of texts: distinct ones, and which text has which."""

    def __init__(self, texts: list[str | None]):
        joined = "\n".join((t or "").lower() for t in texts) + "\n"
        self.data = np.frombuffer(joined.encode("utf-8", "replace"), np.uint8)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], WORD_BYTE[self.data], [False]]).astype(np.int8)))
        self.starts, self.ends = edges[::2], edges[1::2]
        sizes = [len((t or "").lower().encode("utf-8", "replace")) + 1 for t in texts]
        self.text = np.searchsorted(np.cumsum(sizes), self.starts, side="right")
        self.hashes = span_hashes(self.data, self.starts, self.ends) | U64(1)

    def grams(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All grams of the given words, and which of them each belongs to.

        A gram packs ``ORDER`` bytes into an integer; zeros stand before a word
        and one ``WORD_END`` after it.
        """
        sizes = self.ends[which] - self.starts[which] + 1
        word = np.repeat(np.arange(len(which)), sizes)
        place = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = self.starts[which][word] + place
        out = np.zeros(len(word), U64)
        for back in range(ORDER):
            byte = np.where(place >= back, self.data[np.maximum(at - back, 0)], 0).astype(U64)
            if back == 0:
                byte[place == sizes[word] - 1] = WORD_END
            out |= byte << U64(8 * back)
        return out, word


def blocks(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in runs of about ``BLOCK_CHARS`` characters."""
    at = 0
    while at < len(texts):
        end, chars = at, 0
        while end < len(texts) and chars < BLOCK_CHARS:
            chars += len(texts[end] or "")
            end += 1
        yield texts[at:end]
        at = end


def count_grams(rows: DataFrame) -> DataFrame:
    """``(gram, toxic, ordinary)``: in how many texts of each class the words with a gram occur."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for texts in blocks(batch["text"].tolist()):
                toxic = batch["label"].to_numpy()[at : at + len(texts)] > 0
                at += len(texts)
                words = Words(texts)
                once = np.unique(mix(words.hashes + words.text.astype(U64)), return_index=True)[1]
                _, first, of = np.unique(words.hashes[once], return_index=True, return_inverse=True)
                counts = [np.bincount(of, toxic[words.text[once]] == x, len(first)) for x in (True, False)]
                grams, word = words.grams(once[first])
                keys, at_key = np.unique(grams, return_inverse=True)
                sums = [np.bincount(at_key, n[word], len(keys)).astype(np.int64) for n in counts]
                yield pd.DataFrame({"gram": keys.view(np.int64), "toxic": sums[0], "ordinary": sums[1]})

    counted = rows.select("text", "label").mapInPandas(run, "gram BIGINT, toxic BIGINT, ordinary BIGINT")
    return counted.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _slot_counts(grams: DataFrame) -> DataFrame:
    """``(slot, n)``: all counts of the three models, summed by slot.

    The class models count texts.  The shared models count, for every shorter
    gram, the different bytes that come before it.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            key, order = batch["gram"].to_numpy().view(U64), int(batch["size"].iloc[0]) if len(batch) else 0
            for order in np.unique(batch["size"]).tolist():
                rows = batch["size"].to_numpy() == order
                for model, name in ((TOXIC, "toxic"), (ORDINARY, "ordinary")) if order == ORDER else ((SHARED, "toxic"),):
                    n = batch[name].to_numpy()[rows]
                    gram, n = key[rows][n > 0], n[n > 0]
                    slot = [slots(model, kind, order, gram >> U64(8 * (kind > 0))) for kind in (GRAM, FOLLOWED, FOLLOWERS)]
                    slot, at = np.unique(np.concatenate(slot), return_inverse=True)
                    yield pd.DataFrame({"slot": slot, "n": np.bincount(at, np.concatenate([n, n, np.ones(len(n))]))})

    every = grams.withColumn("size", F.lit(ORDER))
    longer = grams.select("gram")
    for size in range(ORDER - 1, 0, -1):
        shorter = longer.select(F.col("gram").bitwiseAND(F.lit((1 << 8 * size) - 1)).alias("gram"))
        counted = shorter.groupBy("gram").agg(F.count("*").alias("toxic"))
        every = every.unionByName(counted.withColumn("ordinary", F.lit(0).cast("bigint")).withColumn("size", F.lit(size)))
        longer = counted.select("gram")
    return every.mapInPandas(run, "slot BIGINT, n DOUBLE").groupBy("slot").agg(F.sum("n").alias("n"))


class ToxicityModel:
    """Counts of grams, and the weights that turn a text's statistics into a probability."""

    def __init__(self, counts: Counts, weights: np.ndarray):
        self.counts, self.weights = counts, weights
        self.known: HashTable | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": None}

    def _likelihood(self, grams: np.ndarray, model: int, order: int, lower: np.ndarray) -> np.ndarray:
        key = grams & U64((1 << 8 * order) - 1)
        gram = self.counts[slots(model, GRAM, order, key)]
        context = key >> U64(8)
        followed = np.maximum(self.counts[slots(model, FOLLOWED, order, context)], 1e-9)
        followers = self.counts[slots(model, FOLLOWERS, order, context)]
        discount = SHARED_DISCOUNT if model == SHARED else CLASS_DISCOUNT
        known = np.maximum(gram - discount, 0) / followed + np.minimum(discount * followers / followed, 1) * lower
        return np.where(followed >= 1, known, lower)

    def compare(self, words: Words, which: np.ndarray) -> np.ndarray:
        """Toxic less ordinary log-likelihood per byte, over the ``ORDER`` bytes of each word where it is largest."""
        grams, word = words.grams(which)
        lower = np.full(len(grams), 1 / 256)
        for order in range(1, ORDER):
            lower = self._likelihood(grams, SHARED, order, lower)
        toxic, ordinary = (np.log(self._likelihood(grams, m, ORDER, lower)) for m in (TOXIC, ORDINARY))
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        total = np.concatenate([[0.0], np.cumsum(toxic - ordinary)])
        end = np.arange(1, len(grams) + 1)
        run = total[end] - total[np.maximum(end - ORDER, starts[word])]
        return np.maximum.reduceat(run, starts) / ORDER if len(starts) else run

    def statistics(self, texts: list[str | None]) -> np.ndarray:
        """Per text: 1, its strongest and its second strongest word, and the mean of all words."""
        if self.known is None:
            self.known, self.values = HashTable(1_000_000), np.zeros(1_000_000)
        out = []
        for block in blocks(texts):
            words = Words(block)
            distinct, first, of = np.unique(words.hashes, return_index=True, return_inverse=True)
            row = self.known.find(distinct)
            value = self.values[np.maximum(row, 0)]
            new = np.flatnonzero(row < 0)
            value[new] = self.compare(words, first[new])
            if self.known.size + len(new) > self.known.room:
                self.known.clear()
            if len(new) <= self.known.room:
                self.values[self.known.add(distinct[new])] = value[new]
            value = value[of]
            found = np.zeros((len(block), 4))
            found[:, 0] = 1
            ends = np.searchsorted(words.text, np.arange(len(block) + 1))
            for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
                if b > a:
                    own = value[a:b]
                    top = np.partition(own, -2)[-2:] if b - a > 1 else np.array([0.0, own[0]])
                    found[i, 1:] = top[1], top[0], own.mean()
            out.append(found)
        return np.concatenate(out) if out else np.zeros((0, 4))


def _fit_weights(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a small ridge."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = logistic(x @ weights)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
        weights -= np.linalg.solve(curve, x.T @ (p - y) + 0.1 * weights)
    return weights


def _statistics(rows: DataFrame, model: ToxicityModel, columns: str) -> DataFrame:
    sent = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(x=list(sent.value.statistics(batch["text"].tolist())))

    return rows.mapInPandas(run, f"{columns}, x ARRAY<DOUBLE>")


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from all labelled documents that are not held out.

    Four fifths of them give the counts.  The rest, up to
    ``CALIBRATION_ROWS``, give the weights.  Without labelled texts every score
    is 0.5.
    """
    rows = training_rows(docs, labels, "toxic").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(5)))
    grams = saved(count_grams(rows.where("part > 0")), "grams")
    found = _slot_counts(grams).toArrow().to_pandas()
    model = ToxicityModel(Counts(found["slot"].to_numpy(np.int64), found["n"].to_numpy(np.float64)), np.zeros(4))
    rest = rows.where("part = 0").select("doc_id", "label", "text")
    sample = _statistics(rest, model, "doc_id BIGINT, label INT").orderBy(F.xxhash64("doc_id")).limit(CALIBRATION_ROWS).toArrow().to_pandas()
    if len(sample):
        model.weights = _fit_weights(np.stack(sample["x"]), sample["label"].to_numpy(np.float64))
    return model


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Callable[[str], Column]:
    """The score of a text column, as a column function."""
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(logistic(sent.value.statistics(texts.tolist()) @ sent.value.weights))

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs(doc_id, text)``.

    ``score`` estimates the probability that the whole text is toxic;
    ``predicted`` is 1 from ``threshold`` on.  Null texts and texts without words
    are scored as empty ones, repeated rows are kept, other columns are ignored.
    """
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(docs.sparkSession, model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
