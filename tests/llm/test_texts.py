"""Text operators on small made-up rows against brute force, round trips and odd input."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from serieswatch.llm import bpe, mixing, near_duplicates, personal_data, quality, repeated_passages, token_files, toxicity
from serieswatch.llm.bagminhash import signatures
from serieswatch.llm.bwt import repeated_starts
from serieswatch.llm.hashing import mix
from serieswatch.llm.store import fresh_path

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, score DOUBLE, id BIGINT, tokens STRING"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words(seed: int, n: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdefghij"), rng.integers(2, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: copies, near copies, empty and null ones, a very long one and rare characters."""
    long = " ".join(words(1, 300))
    near = long.split()
    near[150] = "changed"
    return [
        *(long, long, " ".join(near), " ".join(words(2, 200)), None, None, "", "", "   ", "!!!", "a"),
        *("x" * 40_000, " ".join(words(3, 30_000)), "<|endoftext|> ½ ٣ 日本語\x1c it's 'll  \n\n b", "é́\U0001f600 " * 30),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts as documents, with repeated rows, a null id and columns of clashing names."""
    ids = [*range(len(texts) - 1), None]
    rows = [(i, t, "en", f"s{(i or 0) % 3}", None, 0.5, 7, "t") for i, t in zip(ids, texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_equals_the_tokenizer(docs, nothing):
    own = Tokenizer.from_file(VOCABULARY)
    found = Counter((r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in bpe.round_trip(docs, VOCABULARY).collect())
    expected = Counter()
    for row in docs.collect():
        ids = own.encode(row.text or "", add_special_tokens=False).ids
        digests = (np.array(ids, "<u4").tobytes(), own.decode(ids, skip_special_tokens=False).encode())
        expected[row.doc_id, len(ids), *(hashlib.sha256(d).hexdigest() for d in digests)] += 1
    assert found == expected
    assert bpe.encode_documents(nothing, VOCABULARY).count() == 0


def test_token_files_give_back_all_ids(spark, docs, nothing):
    own, path = Tokenizer.from_file(VOCABULARY), fresh_path(spark, "test")
    token_files.write_token_files(docs, VOCABULARY, path)
    found = sorted((r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_token_files(spark, path).collect())
    expected, start = [], 0
    for row in sorted(docs.collect(), key=lambda r: (-1 if r.doc_id is None else r.doc_id, r.text or "")):
        ids = [*own.encode(row.text or "", add_special_tokens=False).ids, 0]
        expected.append((start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == expected
    empty = fresh_path(spark, "test")
    token_files.write_token_files(nothing, VOCABULARY, empty)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_planes_round_trip():
    ids = np.random.default_rng(0).integers(0, 1 << 32, 150_000).astype(np.uint32)
    assert (token_files.from_planes(token_files.to_planes(ids), len(ids)) == ids).all()


def test_signatures_estimate_weighted_similarity():
    one, two = np.array([7, 1, 1, 0, 3] * 4), np.array([2, 1, 0, 6, 3] * 4)
    agree = []
    for trial in range(80):
        names = mix(np.arange(20, dtype=np.uint64) + np.uint64(1000 * trial))
        bag = np.repeat([0, 1], [(one > 0).sum(), (two > 0).sum()])
        signs = signatures(bag, np.concatenate([names[one > 0], names[two > 0]]), np.concatenate([one[one > 0], two[two > 0]]), 2, 128)
        agree.append((signs[0] == signs[1]).mean())
    assert abs(np.mean(agree) - np.minimum(one, two).sum() / np.maximum(one, two).sum()) < 0.03


def test_sketches_tell_similar_from_other_texts(spark):
    one = words(5, 400)
    near = [*one[:390], *words(6, 10)]
    half = [*one[:200], *words(7, 200)]
    sketches = [s.tolist() for _, s in near_duplicates._sign([" ".join(t) for t in (one, near, half, words(8, 400), one[:300])], 5)]
    rows = spark.createDataFrame([(sketches[0], s) for s in sketches], "sketch ARRAY<BIGINT>, sketch_b ARRAY<BIGINT>")
    assert [r[0] for r in rows.select(near_duplicates._may_match(0.8)).collect()] == [True, True, False, False, False]


def test_near_duplicates(docs, nothing):
    found = near_duplicates.near_duplicate_classes(docs).collect()
    classes = {r.doc_id: r.class_id for r in found}
    assert len(found) == docs.count()
    assert [classes[i] for i in range(12)] == [0, 0, 0, 3, 4, 5, 6, 6, 8, 9, 10, 11]
    assert classes[None] is None
    assert near_duplicates.near_duplicate_classes(nothing).count() == 0


@pytest.mark.parametrize("size", [600, 6_000])
def test_near_copies_inside_a_family_of_forms(spark, monkeypatch, size):
    # Made-up forms share most of their words; some pairs also share a part of their own words.
    form, rows = words(20, 85), []
    for i in range(size):
        rows.append((i, " ".join([*form, *words(10_000 + i // 2, 5), *words(20_000 + i, 10)])))
    bags = [near_duplicates.shingle_counts(text, 5) for _, text in rows[:600]]
    pairs = [i for i in range(0, 600, 2) if near_duplicates.overlap(bags[i], bags[i + 1]) >= 0.8]
    assert len(pairs) == 300 and near_duplicates.overlap(bags[0], bags[2]) < 0.8
    met, sharing = [], near_duplicates._sharing_rare
    monkeypatch.setattr(near_duplicates, "_sharing_rare", lambda *given: met.append(sharing(*given)) or met[0])
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i // 2 * 2 for i in range(size)}
    assert met[0].count() < 3 * size


def test_classes_equal_brute_force(spark):
    """Made-up families whose members lie on both sides of the threshold, some with repeated words."""
    rng, rows = np.random.default_rng(9), []
    for i in range(360):
        own = words(i % 6, 150) + ["again and again"] * (i % 6)
        for at in rng.choice(150, int(rng.integers(0, 9)), replace=False):
            own[at] = f"new{i}x{at}"
        rows.append((i, " ".join(own[: int(rng.integers(120, 200))])))
    bags = [near_duplicates.shingle_counts(text, 5) for _, text in rows]
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if root[i] != root[j] and near_duplicates.overlap(bags[i], bags[j]) >= 0.8:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(root))


def test_similar_bags_share_a_rare_element():
    rng = np.random.default_rng(2)
    texts_with = rng.integers(0, 50, 1 << near_duplicates.SLOT_BITS)
    names, similar = mix(np.arange(400, dtype=np.uint64)), 0
    for _ in range(2000):
        one = rng.integers(0, 4, int(rng.integers(1, 60)))
        two = np.maximum(0, one + rng.choice([-1, 0, 0, 0, 0, 0, 0, 1], len(one)))
        bags = [(names[: len(x)][x > 0], x[x > 0]) for x in (one, two) if x.sum()]
        if len(bags) == 2 and near_duplicates.overlap(*bags) >= 0.8:
            similar += 1
            one, two = (near_duplicates.rarest_first(near_duplicates.elements(b), texts_with, 0.8).tolist() for b in bags)
            common = int(np.ceil(0.8 / 1.8 * sum(b[1].sum() for b in bags) - 1e-9))
            first = [set(own[: b[1].sum() - common + 1]) for own, b in zip((one, two), bags)]
            assert first[0] & first[1]
    assert similar > 200


def test_repeated_starts_by_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(100):
        n, length = int(rng.integers(20, 300)), int(rng.integers(1, 12))
        text = rng.integers(0, 3, n)
        strings = [tuple(np.take(text, range(i, i + length), mode="wrap")) for i in range(n)]
        count = Counter(strings)
        assert repeated_starts(text, length).tolist() == [count[s] > 1 for s in strings]


@pytest.mark.parametrize("group_bytes", [8_000_000, 500])
def test_repeated_passages_by_brute_force(docs, nothing, group_bytes):
    length, rows = 60, docs.where("length(text) < 5000 OR text IS NULL")
    data = [(r.text or "").encode() for r in rows.collect()]
    count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    expected = Counter()
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            gone[i : i + length] |= count[d[i : i + length]] > 1
        expected[int(gone.sum()), bytes(np.frombuffer(d, np.uint8)[~gone])] += 1
    found = repeated_passages.remove_repeated_passages(rows, length, group_bytes).collect()
    assert Counter((r.n_removed, bytes(r.kept)) for r in found) == expected
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


def test_personal_data(spark, docs, nothing):
    # The address, numbers and names are made up for this test.
    text = "call +49 (30) 123-4567, again 301234567 or 9999999999; Bob.a@x.co.uk, bob.a@localhost, 1.2.3.4, 1.2.3.400, 4111 1111 1111 1111"
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id INT, text STRING")).first()
    assert (found.n_email, found.n_ip, found.n_card, found.n_phone) == (1, 1, 1, 1)
    spans = {text[int(a) : int(b)] for _, a, b in (s.split(":") for s in found.spans.split(","))}
    assert spans == {"+49 (30) 123-4567", "301234567", "Bob.a@x.co.uk", "bob.a@localhost", "1.2.3.4", "4111 1111 1111 1111"}
    assert personal_data.find_personal_data(docs).count() == docs.count()
    assert personal_data.find_personal_data(nothing).count() == 0


def test_long_addresses_and_chains_of_mentions(spark):
    # The addresses and numbers are made up for this test.
    name = "bob." * 30
    chain = "; ".join(["+49 30 1234567"] + ["0301234567"] * 400)
    text = f"{name}a@x.com, {name}a@{'host' * 80}"
    docs = spark.createDataFrame([(1, text), (2, chain)], "doc_id INT, text STRING")
    found = {r.doc_id: r.spans.split(",") for r in personal_data.find_personal_data(docs).collect()}
    assert [s.partition(":")[0] for s in found[1]] == ["email", "email"] and found[1][1].endswith(str(len(text)))
    assert len(found[2]) == 401


def test_personal_data_among_many_plain_numbers(spark):
    # All numbers and addresses are made up for this test.
    text = "301234567, call +49 (30) 123-4567, again 301234567 or 301234567; bob@x.com, bob@localhost, 9999999999"
    plain = [(i, "; ".join(f"{7_000_000_000 + 300 * i + j}; u{j}@localhost" for j in range(300))) for i in range(2, 302)]
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text), *plain], "doc_id INT, text STRING")).where("spans <> ''").collect()
    assert [r.doc_id for r in found] == [1]
    spans = [text[int(a) : int(b)] for _, a, b in (s.split(":") for s in found[0].spans.split(","))]
    assert sorted(spans) == ["+49 (30) 123-4567", "301234567", "301234567", "301234567", "bob@localhost", "bob@x.com"]


def test_classifiers_on_held_out_texts(spark, docs, nothing):
    # Toxic texts hold an invented insult in changing forms; poor ones repeat a word.
    rows, labels = [], []
    for i in range(600):
        own = words(i, 40)
        toxic, poor = i % 5 == 0, i % 7 == 0
        own = own[:5] + [own[5]] * 30 if poor else own
        rows.append((i, " ".join([*own, "zzkro" + own[0]] if toxic else own)))
        labels.append((i, int(not poor), int(toxic)))
    many = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    known = spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT")
    for fit, score, column in (
        (toxicity.fit_toxicity, toxicity.score_toxicity, 2),
        (quality.fit_quality, quality.score_quality, 1),
    ):
        model = fit(many, known)
        right = [r.predicted == labels[r.doc_id][column] for r in score(many, model).where("held_out").collect()]
        assert np.mean(right) > 0.95
        odd = score(docs, model).collect()
        assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
        assert score(nothing, fit(nothing, known.limit(0))).count() == 0


def test_every_gram_has_a_count_of_its_own():
    grams = np.arange(1_000_000, dtype=np.uint64)
    found = np.concatenate([toxicity.slots(toxicity.TOXIC, kind, order, grams) for kind in (0, 1) for order in (5, 6)])
    assert len(np.unique(found)) == len(found)
    counts = toxicity.Counts(found[::2], np.arange(len(found))[::2])
    assert (counts[found] == np.where(np.arange(len(found)) % 2, 0, np.arange(len(found)))).all()
    assert (toxicity.Counts(found[:0], found[:0])[found[:9]] == 0).all()


def test_mixing_meets_target_shares(spark, docs, nothing):
    rows = [(i, " ".join(words(i, 20)), "en", "big" if i % 4 else "small") for i in range(4000)]
    many = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING")
    kept = mixing.mix_sources(many, {"source": {"big": 0.6, "small": 0.4}}, budget=0.5).groupBy("source").sum("tokens").collect()
    tokens = {r[0]: r[1] for r in kept}
    assert abs(tokens["small"] / sum(tokens.values()) - 0.4) < 0.03
    assert abs(sum(tokens.values()) / 80_000 - 0.5) < 0.03
    assert mixing.mix_sources(docs).columns == [*(c for c in docs.columns if c != "tokens"), "tokens", "topic", "probability"]
    assert mixing.mix_sources(nothing).count() == 0


def test_mixing_keeps_columns_of_any_name(docs):
    clashing = docs.selectExpr("*", "1 AS described", "2 AS _source", "3 AS _lang", "4 AS _topic", "5 AS doc", "6 AS topic")
    mixed = mixing.mix_sources(clashing)
    assert mixed.columns == [*(c for c in clashing.columns if c not in ("tokens", "topic")), "tokens", "topic", "probability"]
    assert [tuple(r) for r in mixed.select("described", "_source", "_lang", "_topic", "doc").distinct().collect()] == [(1, 2, 3, 4, 5)]
    assert mixed.count() == mixing.mix_sources(docs).count()


def test_mixing_keeps_the_target_of_every_source(spark):
    rows = [(i, f"w{i} " * 20, "en", f"s{i}") for i in range(2100)] + [(3000, "rare words", "en", "rare")]
    many = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING")
    kept = mixing.mix_sources(many, {"source": {"s1": 0.5, "rare": 0.5}}).select("source").collect()
    assert "rare" in {r.source for r in kept}


def test_mixing_gives_the_same_shares_as_a_table(spark):
    rng = np.random.default_rng(3)
    cells = pd.DataFrame([(f"s{i}", f"l{j}", int(rng.integers(0, 1000))) for i in range(30) for j in range(3)], columns=["_source", "_lang", "tokens"])
    table = spark.createDataFrame(cells, "_source STRING, _lang STRING, tokens BIGINT")
    given = {"_source": None, "_lang": {"l0": 2, "l1": 1}}
    shares = {"_source": mixing.tempered(cells.groupby("_source")["tokens"].sum()), "_lang": pd.Series({"l0": 2 / 3, "l1": 1 / 3})}
    expected = cells.assign(probability=mixing.rake(cells, shares, 0.5, rounds=3))
    found = mixing.rake_table(table, {n: mixing._target_table(table, n, g) for n, g in given.items()}, 0.5, rounds=3).toPandas()
    both = expected.merge(found, on=["_source", "_lang"])
    assert len(both) == len(cells) and np.allclose(both["probability_x"], both["probability_y"])
