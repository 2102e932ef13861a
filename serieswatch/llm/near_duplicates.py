"""Near-duplicate classes of documents by weighted shingle overlap.

Texts that are equal form one class at once, and one of them stands for all.
The others get a signature whose bands put similar texts into common buckets.
Inside a bucket nobody is paired with everybody.  One leader is compared with the
rest, which joins a group of copies at once.  Only buckets that still hold several
classes are looked at again.  Small ones get more leaders, which settles all pairs.

The texts of large ones, such as forms with much text in common, are joined by their
rarest shingles.  In an order from rare to common, two texts of equal length and a
similarity of 0.8 share one of their first ninth.  Forms that differ by more than that
begin with words of their own and hardly ever meet.

Every text has a sketch, a few bits per register of its signature and the number of
its shingles, so that the join with the leaders gives only pairs that may be similar.
These are settled by the exact overlap of the shingle counts of both whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieswatch.llm.bagminhash import signatures
from serieswatch.llm.components import components
from serieswatch.llm.hashing import MULTIPLIER, U64, mix, shingle_hashes, word_hashes
from serieswatch.llm.store import saved

# A pair at 0.8 shares 13 of the 32 bands on average; it shares none with a
# probability of 5e-8 and fewer than four with one of 1e-4.
BANDS, BAND_ROWS = 32, 4
BLOCK_CHARS = 2_000_000
# Signing a text takes memory as for so many characters, however short it is.
TEXT_CHARS = 1_000
LEADERS = 8
# Shingles are ordered by how many texts have one of the same slot.  Where slots are
# shared, the order is less telling, which costs time but no pair.
SLOT_BITS = 20
# Registers differ with the probability of the distance, and most of those that do
# also differ in some of these bits.  Pairs that differ in more registers than the
# threshold allows, by this many standard deviations, are not read in full.
SKETCH_BITS = 2
DEVIATIONS = 4.5


def shingle_counts(text: str | None, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text and how often each occurs."""
    return np.unique(shingle_hashes(word_hashes(text or ""), size), return_counts=True)


def overlap(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags of shingles; 0 if both are empty."""
    _, i, j = np.intersect1d(one[0], two[0], assume_unique=True, return_indices=True)
    common = int(np.minimum(one[1][i], two[1][j]).sum())
    return common / max(1, int(one[1].sum() + two[1].sum()) - common)


def _sign(texts: list[str | None], size: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """Band hashes and sketch of each text; no bands for a text without words."""
    at = 0
    while at < len(texts):
        bags, chars, start = [], 0, at
        while at < len(texts) and chars < BLOCK_CHARS:
            bags.append(shingle_counts(texts[at], size))
            chars += TEXT_CHARS + len(texts[at] or "")
            at += 1
        bag = np.repeat(np.arange(at - start), [len(x) for x, _ in bags])
        element, weight = np.concatenate([x for x, _ in bags]), np.concatenate([n for _, n in bags])
        signs = signatures(bag, element, weight, at - start, BANDS * BAND_ROWS)
        rows = signs.reshape(-1, BANDS, BAND_ROWS)
        code = np.broadcast_to(np.arange(BANDS, dtype=U64), rows.shape[:2])
        for i in range(BAND_ROWS):
            code = mix(code * U64(MULTIPLIER) + rows[:, :, i])
        # The low bits of a register only say which one it is.
        mixed = mix(signs)
        sketches = np.hstack([np.packbits(mixed >> U64(i) & U64(1) > 0, axis=1).view(np.int64) for i in range(SKETCH_BITS)])
        for bands, sketch, (words, counts) in zip(code.view(np.int64), sketches, bags):
            yield (bands if len(words) else bands[:0]), np.append(sketch, counts.sum())


def _signed(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bands, sketches = zip(*_sign(batch["text"].tolist(), size))
            yield pd.DataFrame({"id": batch["id"], "text_key": batch["text_key"], "bands": bands, "sketch": sketches})

    return docs.mapInPandas(run, "id BIGINT, text_key BINARY, bands ARRAY<BIGINT>, sketch ARRAY<BIGINT>")


def _may_match(threshold: float) -> Column:
    """Whether the columns ``sketch`` and ``sketch_b`` allow a similarity of ``threshold``."""
    registers, share = BANDS * BAND_ROWS, (1 - threshold) * (1 - 0.5**SKETCH_BITS)
    most = registers * share + DEVIATIONS * (registers * share * (1 - share)) ** 0.5
    words = registers // 64
    differ = [F.col("sketch")[i].bitwiseXOR(F.col("sketch_b")[i]) for i in range(SKETCH_BITS * words)]
    close = sum(F.bit_count(reduce(Column.bitwiseOR, differ[i::words])) for i in range(words)) <= most
    sizes = F.col("sketch")[len(differ)], F.col("sketch_b")[len(differ)]
    return close & (F.least(*sizes) >= threshold * F.greatest(*sizes))


def _similar(pairs: DataFrame, texts: DataFrame, size: int, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` whose whole texts overlap by ``threshold`` or more."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leader, bag = None, None
        for batch in batches:
            keep = []
            for b, text_a, text_b in zip(batch["b"], batch["text_a"], batch["text_b"]):
                if b != leader:
                    leader, bag = b, shingle_counts(text_b, size)
                keep.append(overlap(shingle_counts(text_a, size), bag) >= threshold)
            yield batch.loc[keep, ["a", "b"]]

    one = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b").mapInPandas(run, "a BIGINT, b BIGINT")


def _rooted(members: DataFrame, classes: DataFrame | None) -> DataFrame:
    """Members with the class ``root`` that they belong to by now."""
    own = members.withColumn("root", F.col("id"))
    if classes is None:
        return own
    found = own.drop("root").join(classes.withColumnRenamed("node", "id"), "id", "left")
    return found.withColumn("root", F.coalesce("root", "id"))


def _mixed(members: DataFrame) -> DataFrame:
    """Members of the buckets that hold several classes, with the ``size`` of the bucket."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"), F.min("root").alias("low"), F.max("root").alias("high"))
    return members.drop("size").join(sizes.where("low < high").select("bucket", "size"), "bucket")


def _led(members: DataFrame, signed: DataFrame, threshold: float, leaders: int) -> DataFrame:
    """Pairs ``(a, b)`` of each text with those leaders ``b`` of its buckets that may be similar.

    A bucket of up to ``leaders`` + 1 texts has ``leaders``, which settles all of
    its pairs; a larger one has a single leader.
    """
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("reach"), "id"))
    ahead = members.withColumn("rank", rank).where(F.col("rank") <= leaders)
    ahead = ahead.where(f"rank = 1 OR size <= {leaders + 1}")
    sketches = signed.select("id", "sketch")
    ahead = ahead.join(sketches, "id").select("bucket", F.col("id").alias("b"), F.col("root").alias("root_b"), F.col("sketch").alias("sketch_b"))
    led = members.select("id", "bucket", "root").join(sketches, "id").join(ahead, "bucket").where((F.col("root") != F.col("root_b")) & _may_match(threshold))
    pair = led.select(F.col("id").alias("a"), "b", F.least("id", "b").alias("low"), F.greatest("id", "b").alias("high"))
    return pair.dropDuplicates(["low", "high"]).select("a", "b")


def elements(counts: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The shingles of a bag as a set, in which the k-th repeat of a shingle is an element of its own."""
    shingles, times = counts
    repeat = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return mix(np.repeat(shingles, times) + repeat.astype(U64) * U64(MULTIPLIER))


def rarest_first(own: np.ndarray, texts_with: np.ndarray, threshold: float) -> np.ndarray:
    """The rarest elements of a text, as many as it may need to meet a similar one.

    ``texts_with`` has the number of texts for each slot.  Texts of ``n`` and ``m`` elements
    reach ``threshold`` t only with ``c = t / (1 + t) * (n + m)`` elements in common, and then
    share one of the first ``n - c + 1`` and ``m - c + 1`` in any order that both keep.
    """
    order = np.lexsort((own, texts_with[_slots(own)]))
    return own[order[: len(own) - int(np.ceil(threshold * len(own) - 1e-9)) + 1]].view(np.int64)


def _slots(elements: np.ndarray) -> np.ndarray:
    return (elements >> U64(64 - SLOT_BITS)).astype(np.int64)


def _sharing_rare(crowd: DataFrame, size: int, threshold: float) -> DataFrame:
    """Pairs ``(a, b)`` of different classes of ``crowd(id, root, text)`` that share a rare element.

    Pairs of similar texts are surely among them.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total[np.unique(_slots(elements(shingle_counts(text, size))))] += 1
        slot = np.flatnonzero(total)
        yield pd.DataFrame({"slot": slot, "n": total[slot]})

    found = crowd.select("text").mapInPandas(count, "slot BIGINT, n BIGINT").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    texts_with = np.zeros(1 << SLOT_BITS, np.int64)
    texts_with[found["slot"].to_numpy(np.int64)] = found["n"]
    sent = crowd.sparkSession.sparkContext.broadcast(texts_with)

    def rare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bags = [elements(shingle_counts(text, size)) for text in batch["text"]]
            rarest = [rarest_first(bag, sent.value, threshold) for bag in bags]
            own = batch[["id", "root"]].assign(n=[len(bag) for bag in bags]).loc[np.repeat(batch.index, [len(r) for r in rarest])]
            yield own.assign(place=np.concatenate([np.arange(len(r)) for r in rarest]), element=np.concatenate(rarest))

    rows = saved(crowd.mapInPandas(rare, "id BIGINT, root BIGINT, n BIGINT, place BIGINT, element BIGINT"), "rare_elements")
    # Of two classes one is not the largest with this element, so a large class is never joined with itself.
    classes = rows.groupBy("element", "root").agg(F.count("*").alias("members"))
    largest = classes.groupBy("element").agg(F.max_by("root", F.struct("members", "root")).alias("largest"), F.count("*").alias("classes"))
    shared = rows.join(largest.where("classes > 1"), "element").drop("classes")
    one = shared.where("root <> largest").select("element", *[F.col(c).alias(f"{c}_a") for c in ("id", "root", "n", "place")])
    common = threshold / (1 + threshold) * (F.col("n_a") + F.col("n")) - 1e-9
    early = (F.col("place_a") <= F.col("n_a") - common) & (F.col("place") <= F.col("n") - common)
    pairs = one.join(shared, "element").where((F.col("root_a") != F.col("root")) & early)
    return pairs.select(F.greatest("id_a", "id").alias("a"), F.least("id_a", "id").alias("b")).distinct()


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """``(doc_id, class_id)`` for every row of ``docs(doc_id, text)``.

    Documents are in one class when a chain of pairs leads from one to the
    other, each pair with a weighted Jaccard similarity of at least
    ``threshold`` over runs of ``shingle_words`` words.  ``class_id`` is the
    smallest ``doc_id`` of the class.

    Texts shorter than a shingle count as one shingle.  Equal texts are always
    together, also empty ones and those without words; a null text is alone, as
    is a null ``doc_id``, whose class is null.  Repeated rows are kept.
    """
    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").alias("id"), "text")
    keyed = rows.withColumn("text_key", F.unhex(F.substring(F.sha2("text", 256), 1, 32)))
    marked = saved(_signed(keyed.select("id", "text_key", "text"), shingle_words), "signatures")
    equal = marked.groupBy("text_key").agg(F.min("id").alias("id"))
    first = marked.join(equal, ["text_key", "id"], "left_semi").dropDuplicates(["id"])
    members = saved(_mixed(_rooted(first.select("id", F.explode("bands").alias("bucket")), None)), "buckets")
    reach = members.groupBy("id").agg(F.sum("size").alias("reach"))
    signed = saved(first.select("id", "bands", "sketch").join(reach, "id"), "candidates")
    members = members.join(signed.select("id", "reach"), "id")
    texts = saved(rows.join(signed.select("id"), "id", "left_semi").dropDuplicates(["id"]), "candidate_texts")

    links, classes = None, None

    def settle(pairs: DataFrame) -> None:
        nonlocal links, classes
        found = saved(_similar(saved(pairs, "pairs"), texts, shingle_words, threshold), "similar")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            classes = saved(components(links), "classes")

    settle(_led(members, signed, threshold, 1))
    left = saved(_mixed(_rooted(members, classes)), "mixed_buckets")
    # Chance decides who leads from here on, so that other texts get their turn.
    settle(_led(left.where(F.col("size") <= LEADERS + 1).withColumn("reach", F.xxhash64("bucket", "id")), signed, threshold, LEADERS))
    crowd = _rooted(left.where(F.col("size") > LEADERS + 1).select("id").distinct(), classes)
    pairs = _sharing_rare(saved(crowd.join(texts, "id"), "crowd"), shingle_words, threshold)
    one, two = (signed.select(F.col("id").alias(name), F.col("sketch").alias(sketch)) for name, sketch in (("a", "sketch"), ("b", "sketch_b")))
    settle(pairs.join(one, "a").join(two, "b").where(_may_match(threshold)).select("a", "b"))

    stands = marked.select(F.col("id").alias("doc_id"), "text_key").join(equal, "text_key")
    if classes is not None:
        stands = stands.join(classes.withColumnRenamed("node", "id"), "id", "left").withColumn("id", F.coalesce("root", "id"))
    alone = docs.where("doc_id IS NULL OR text IS NULL").select("doc_id", F.col("doc_id").alias("class_id"))
    return stands.select("doc_id", F.col("id").alias("class_id")).unionAll(alone)
