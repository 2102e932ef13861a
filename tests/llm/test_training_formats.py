"""Rearranged, aligned and language-tagged texts on small made-up rows against plain calculations."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from serieswatch.llm import alignment, fill_in_middle, language

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, output STRING, form STRING, n BIGINT"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: empty, null, very long, with sentinels and rare characters; repeated rows and clashing columns."""
    texts = [
        *("Some words, and more of them.", "", None, "naïve café 日本語 \U0001f600 don't\n\n", "has <P> inside", "<", "P>a<", "aaaa", "...."),
        *(f"text number {i}: it's {i}% <s> ▁ \t end\r\n" for i in range(80)),
        *("word " * 50_000, "x" * 100_000, None),
    ]
    ids = [*range(len(texts) - 1), None]
    rows = [(i, t, "en", "o", "f", 1) for i, t in zip(ids, texts)]
    return spark.createDataFrame([*rows, rows[0], rows[0]], SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def rearranged(doc_id: int | None, text: str) -> tuple:
    """The same rules on plain strings."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    spm = h[3] % 100 < 20
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), "spm" if spm else "psm", len(prefix), len(middle), output


def test_fill_in_middle_equals_plain_strings_and_restores_them(docs, nothing):
    arranged = fill_in_middle.fill_in_middle(docs)
    found = arranged.withColumn("text", fill_in_middle.restored_text()("output", "form"))
    found = found.withColumn("digest", fill_in_middle.restored_sha256()("output", "form")).collect()
    source = docs.collect()
    key = str
    assert sorted((tuple(r[:6]) for r in found), key=key) == sorted((rearranged(r.doc_id, r.text or "") for r in source), key=key)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert sorted(((r.doc_id, r.text) for r in found), key=key) == sorted(((r.doc_id, r.text or "") for r in source), key=key)
    for r in found:
        assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
        assert r.digest == hashlib.sha256(r.text.encode()).hexdigest()
    assert fill_in_middle.fill_in_middle(nothing).count() == 0


def plainly_aligned(texts: list[str | None], files: tuple[str, str]) -> list[tuple]:
    """Counts and groups of every text, by comparing all pairs of tokens."""
    one, two = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    one.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    all_links, rows = [], []
    for text in texts:
        a = one.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        bytes_a = [bytes(byte_of[c] for c in one.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("\u2581", " ").encode() for i in b]
        if not text or b"".join(bytes_a) != f" {text}".encode() or b"".join(bytes_b) != f" {text}".encode():
            a, b, bytes_a, bytes_b = [], [], [], []
        links, groups, i, j, at, bt = [], [], 0, 0, 0, 0
        group = ([], [])
        while i < len(a) and j < len(b):
            links.append((a[i], b[j]))
            end_a, end_b = at + len(bytes_a[i]), bt + len(bytes_b[j])
            if end_a <= end_b:
                group[0].append(a[i])
                i, at = i + 1, end_a
            if end_b <= end_a:
                group[1].append(b[j])
                j, bt = j + 1, end_b
            if end_a == end_b:
                groups.append("|".join(",".join(map(str, side)) for side in group))
                group = ([], [])
        all_links.append(links)
        rows.append((len(a), len(b), len(groups), len(links), ";".join(groups)))
    count = Counter(pair for links in all_links for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    return [(*row, sum(count[p] == most[p[0]] for p in links), sum(count[p] for p in links)) for row, links in zip(rows, all_links)]


@pytest.mark.parametrize("frequent_pairs", [5, 1000])
def test_alignment_equals_a_walk_over_both_token_lists(docs, nothing, frequent_pairs):
    files = tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    known = alignment.read_vocabularies(*files)
    found = alignment.link_documents(alignment.saved(alignment.align_tokens(docs, known), "test"), known, frequent_pairs)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    source = docs.collect()
    expected = [(r.doc_id, *row) for r, row in zip(source, plainly_aligned([r.text for r in source], files))]
    assert sorted(map(tuple, found.select(columns).collect()), key=str) == sorted(expected, key=str)
    assert alignment.align_tokens(nothing, known).count() == 0


@pytest.mark.parametrize("languages", [1, 2, 4, 9, 60])
def test_codewords_are_far_apart(languages):
    code = language.codewords(languages)
    apart = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
    assert set(np.unique(code)) <= {-1, 1} and code.shape[0] == languages
    assert min(apart, default=9) >= (1 if languages == 2 else code.shape[1] / 4)


@pytest.mark.parametrize("count", [4, 9])
def test_languages_of_held_out_texts(spark, docs, nothing, count):
    # Each invented language prefers its own syllables; a few texts name a wrong one.
    rng = np.random.default_rng(0)
    syllables = np.array(["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyzéüñ"), 3)) for _ in range(60)])
    taste = rng.dirichlet(np.full(60, 0.5), count)
    rows, truth = [], {}
    for i in range(1200):
        own = int(rng.integers(count))
        words = ["".join(rng.choice(syllables, 2, p=taste[own])) for _ in range(int(rng.integers(5, 60)))]
        truth[i] = f"l{own}"
        rows.append((i, " ".join(words), f"l{(own + (i % 25 == 0)) % count}"))
    many = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")
    model = language.fit_languages(many)
    held = language.tell_languages(many, model).where("held_out").collect()
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.97
    odd = {r.doc_id: r for r in language.tell_languages(docs, model).collect()}
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert [odd[i].lang_pred for i in (1, 2, 8)] == ["und"] * 3 and odd[3].lang_pred in model.languages
    assert language.tell_languages(docs, language.fit_languages(nothing)).where("lang_pred <> 'und'").count() == 0


def test_long_texts_are_read_in_blocks(monkeypatch):
    text = "Some words in two languages, zwei Sprachen. " * 20
    whole = language.features(text)
    monkeypatch.setattr(language, "BLOCK_BYTES", 7)
    assert all((a == b).all() for a, b in zip(whole, language.features(text)))
