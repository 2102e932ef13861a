"""Sampling of documents so that sources, languages and topics meet target shares.

Tokens are summed by source, language and topic.  Iterative proportional fitting
rakes these sums: it scales them to the target shares of one dimension after the
other, never above what a cell has, until all three hold.  What is left of a cell
is the probability with which its documents are kept.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieswatch.llm.hashing import U64, word_hashes
from serieswatch.llm.store import saved

DIMENSIONS = ("source", "lang", "topic")
# Up to so many cells are raked in memory, more of them as a table.
LOCAL_CELLS = 200_000
TOPIC_BITS = 3
POWER = 0.7


def with_topics(docs: DataFrame) -> DataFrame:
    """Add ``tokens``, the number of words, and ``topic``, a code of the vocabulary.

    Each bit of the code is the majority of one hash bit over the words, so texts
    with much the same words get the same topic.
    """

    @F.pandas_udf("tokens BIGINT, topic STRING")
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = word_hashes(text or "")
            bits = [int(2 * ((words >> U64(60 - b)) & U64(1)).sum() > len(words)) for b in range(TOPIC_BITS)]
            rows.append((len(words), "".join(map(str, bits))))
        return pd.DataFrame(rows, columns=["tokens", "topic"])

    # The row is kept as one value, so its columns may have any names.
    described = docs.select(F.struct("*").alias("doc"), describe("text").alias("described"))
    return described.select("doc.*", "described.tokens", "described.topic")


def tempered(shares: pd.Series, power: float = POWER) -> pd.Series:
    """Shares raised to ``power`` and scaled to 1, which lifts the rare and curbs the common."""
    raised = shares.astype(float) ** power
    return raised / raised.sum()


def rake(cells: pd.DataFrame, targets: Mapping[str, pd.Series], budget: float, rounds: int = 1000) -> np.ndarray:
    """Share of each row of ``cells`` to keep, so that ``budget`` of all ``tokens`` meets the target shares.

    Where the cells cannot fill a target, they are kept whole and it is missed.
    """
    have = cells["tokens"].to_numpy(float)
    weight = have * budget
    coded = [(*pd.factorize(cells[name]), target) for name, target in targets.items()]
    for _ in range(rounds):
        before = weight
        for code, values, target in coded:
            now = np.bincount(code, weight, len(values))
            wanted = target.reindex(values).fillna(0).to_numpy() * budget * have.sum()
            weight = weight * np.divide(wanted, now, out=np.ones(len(values)), where=now > 0)[code]
        weight = np.minimum(weight, have)
        if np.allclose(weight, before, rtol=1e-9, atol=0):
            break
    return np.divide(weight, have, out=np.ones(len(have)), where=have > 0)


def rake_table(cells: DataFrame, targets: Mapping[str, DataFrame], budget: float, rounds: int = 1000) -> DataFrame:
    """``cells`` with the ``probability`` that ``rake`` gives, for any number of cells and categories.

    ``targets`` has a table of each column's categories and their ``share``.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    found = cells.withColumn("weight", F.col("tokens") * F.lit(float(budget)))
    for _ in range(rounds):
        found = found.withColumn("before", F.col("weight"))
        for name, target in targets.items():
            now = found.groupBy(name).agg(F.sum("weight").alias("now")).join(target, name, "left")
            factor = F.when(F.col("now") > 0, F.coalesce("share", F.lit(0.0)) * F.lit(float(budget * total)) / F.col("now")).otherwise(1.0)
            found = found.join(now.select(name, factor.alias("factor")), name).withColumn("weight", F.col("weight") * F.col("factor")).drop("factor")
        found = saved(found.withColumn("weight", F.least("weight", F.col("tokens").cast("double"))), "raked")
        if found.where("abs(weight - before) > 1e-9 * before").isEmpty():
            break
    share = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(1.0)
    return found.select(*cells.columns, share.alias("probability"))


def _target_table(cells: DataFrame, name: str, given: Mapping[str, float] | None) -> DataFrame:
    """``(name, share)``: the given shares, or the tempered own ones."""
    if given:
        shares = cells.sparkSession.createDataFrame([(k, float(v)) for k, v in given.items()], f"{name} STRING, share DOUBLE")
    else:
        shares = cells.groupBy(name).agg(F.sum("tokens").alias("n")).where("n > 0").select(name, (F.col("n") ** POWER).alias("share"))
    shares = saved(shares, "shares")
    total = shares.agg(F.sum("share")).first()[0] or 1.0
    return shares.withColumn("share", F.col("share") / F.lit(total))


def mix_sources(
    docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, budget: float = 0.5, seed: int = 0
) -> DataFrame:
    """Sample ``budget`` of the tokens of ``docs(doc_id, text, source, lang, ...)`` to target shares.

    ``targets`` gives the shares of the categories of ``source``, ``lang`` and
    ``topic``; a dimension without any gets its tempered own shares.  Returns the
    sampled rows with ``tokens``, ``topic`` and ``probability`` in addition;
    columns of these names in the input are replaced.

    A null category is one of its own.  Texts without words weigh nothing and
    are kept.  Equal rows share one draw, since it depends on id and text alone.
    """
    own = docs.drop("tokens", "topic", "probability")
    described = with_topics(own)
    names = [f"_{n}" for n in DIMENSIONS]
    keys = [F.coalesce(F.col(n).cast("string"), F.lit("(null)")).alias(f"_{n}") for n in DIMENSIONS]
    keyed = described.select(F.struct("*").alias("doc"), F.col("tokens"), *keys)
    cells = saved(keyed.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "cells")
    given = {f"_{name}": (targets or {}).get(name) for name in DIMENSIONS}
    if cells.count() > LOCAL_CELLS:
        chosen = rake_table(cells, {name: _target_table(cells, name, wanted) for name, wanted in given.items()}, budget).drop("tokens")
    else:
        found = cells.toPandas()
        if found.empty:
            return described.withColumn("probability", F.lit(1.0))
        shares = {}
        for name, wanted in given.items():
            total = found.groupby(name)["tokens"].sum()
            shares[name] = pd.Series(dict(wanted), dtype=float) / sum(wanted.values()) if wanted else tempered(total[total > 0])
        found["probability"] = rake(found, shares, budget)
        chosen = docs.sparkSession.createDataFrame(found[[*names, "probability"]], ", ".join(f"{n} STRING" for n in names) + ", probability DOUBLE")
        # At most LOCAL_CELLS rows, so no text is shuffled to meet them.
        chosen = F.broadcast(chosen)
    draw = F.pmod(F.xxhash64("doc.doc_id", "doc.text", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    drawn = keyed.join(chosen, names).where((F.col("tokens") == 0) | (draw < F.col("probability")))
    return drawn.select("doc.*", "probability")
