"""Personal data in texts: patterns, and a skip-chain random field around them.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  People also
write the same number or address again in a form that no pattern accepts, such as
a phone number without its country sign.  Every mention of a text is therefore a
node of a conditional random field.  Neighbouring mentions are linked, and so are
distant ones that read alike; loopy message passing then makes the labels of a
document consistent.  What a mention looks like by itself speaks for or against
each label, by how often the patterns accept such a form in the whole corpus.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
NUMBER = re.compile(r"[0-9](?:[\x20().-]{0,2}[0-9])+")
BESIDE_AT = re.compile(r"""[^\s@,;<>()"']+""")
ALIKE_DIGITS = 7
SHAPES = 4096
# Log-weights of the field: a pattern's own label, like mentions, neighbours.
# A pattern's label stands, however many other mentions are linked with it.
OBSERVED, ALIKE, NEIGHBOUR = 1e9, 6.0, 0.2
# The most that a form speaks against a label, however often the corpus has it
# without one.  It is less than ALIKE, so that one like match is enough.
AGAINST = 4.0
# Messages pass along every chain of mentions, or until they hardly change.
ROUNDS, SETTLED = 12, 1e-6
Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    """Check digit of card numbers: every second digit from the right counts double."""
    twice = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + twice) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of all pattern matches, by kind and start, in code points."""
    out, last, at = [], 0, text.find("@")
    while at >= 0:
        start = len(text[last:at].rstrip(LOCAL_PART)) + last
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            out.append((0, start, found.end()))
        last = found.end() if found else at + 1
        at = text.find("@", last)
    if not DIGIT.search(text):
        return out
    out += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            out.append((2, *m.span()))
    out += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGIT.findall(m[0])) <= 15]
    return out


def _shape(mention: str) -> int:
    """Number of a mention's form: letters and digits by class, runs shortened."""
    form = re.sub(r"(a|9)\1+", r"\1\1", re.sub(r"[^\W\d_]", "a", re.sub(r"\d", "9", mention)))
    return int.from_bytes(hashlib.blake2b(form.encode("utf-8", "replace"), digest_size=4).digest(), "little") % SHAPES


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Places of everything that looks like a name, an @ and a place, of any length."""
    last, at = 0, text.find("@")
    while at >= 0:
        name, place = BESIDE_AT.match(text[last:at][::-1]), BESIDE_AT.match(text, at + 1)
        if name and place:
            yield at - name.end(), place.end()
        last = place.end() if name and place else at + 1
        at = text.find("@", last)


def mentions(text: str, found: list[Span]) -> list[Span]:
    """Pattern matches, and the numbers and addresses that none of them touches (kind -1)."""
    if "@" not in text and not DIGIT.search(text):
        return found
    taken = sorted((a, b) for _, a, b in found)
    starts = np.array([a for a, _ in taken])
    ends = np.maximum.accumulate([b for _, b in taken]) if taken else starts
    rest = [m.span() for m in NUMBER.finditer(text) if len(DIGIT.findall(m[0])) >= ALIKE_DIGITS]
    rest += addresses(text)
    free, last = [], 0
    for a, b in sorted(rest):
        i = int(np.searchsorted(starts, b))
        if a >= last and (i == 0 or ends[i - 1] <= a):
            free.append((-1, a, b))
            last = b
    return sorted(found + free, key=lambda s: s[1:])


def _likeness(mention: str) -> str:
    """Mentions with the same value read alike: the last digits, or the name before the @."""
    if "@" in mention:
        return mention.partition("@")[0].lower()
    return "".join(DIGIT.findall(mention))[-ALIKE_DIGITS:]


def field_spans(text: str, found: list[Span], shapes: np.ndarray) -> list[Span]:
    """Spans that message passing adds to the pattern matches of one text.

    ``shapes`` has a row per form with the counts of no label and of each kind.
    """
    nodes = mentions(text, found)
    if not found or len(nodes) == len(found):
        return []
    count = np.array([shapes[_shape(text[a:b])] for _, a, b in nodes]) + 0.5
    own = np.maximum(np.log(count / count.sum(axis=1, keepdims=True)), -AGAINST)
    for i, (kind, _, _) in enumerate(nodes):
        if kind >= 0:
            own[i, kind + 1] += OBSERVED
    # Each mention is linked with the one before it and one that reads alike: a match, or else the last one.
    alike = [_likeness(text[a:b]) for _, a, b in nodes]
    matched = {like: i for i, (like, (kind, _, _)) in enumerate(zip(alike, nodes)) if kind >= 0}
    links, seen = [], {}
    for i, (like, (_, a, _)) in enumerate(zip(alike, nodes)):
        other = matched.get(like, seen.get(like, i))
        if other != i:
            links.append((other, i, ALIKE))
        if i and a - nodes[i - 1][2] <= 2:
            links.append((i - 1, i, NEIGHBOUR))
        seen[like] = i
    if not links:
        return []
    one, two, weight = (np.array(x) for x in zip(*links))
    source, target = np.concatenate([one, two]), np.concatenate([two, one])
    back = np.roll(np.arange(len(source)), len(one))
    bonus = np.expm1(np.concatenate([weight, weight]))[:, None]
    message = np.zeros((len(source), len(KINDS) + 1))
    for _ in range(max(ROUNDS, len(nodes))):
        belief = own.copy()
        np.add.at(belief, target, message)
        sent = belief[source] - message[back]
        sent = np.exp(sent - sent.max(axis=1, keepdims=True))
        # A link favours equal labels: all labels sum up, the same one weighs more.
        new = np.log(sent.sum(axis=1, keepdims=True) + bonus * sent)
        new = 0.5 * message + 0.5 * (new - new.max(axis=1, keepdims=True))
        settled = np.abs(new - message).max() < SETTLED
        message = new
        if settled:
            break
    belief = own.copy()
    np.add.at(belief, target, message)
    best = belief.argmax(axis=1)
    return [(int(k) - 1, a, b) for k, (kind, a, b) in zip(best, nodes) if kind < 0 and k > 0]


def learn_shapes(docs: DataFrame) -> np.ndarray:
    """How often mentions of each form carry no label or a kind, over all texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            count = np.zeros((SHAPES, len(KINDS) + 1), np.int64)
            for text in batch["text"].dropna():
                for kind, a, b in mentions(text, pattern_spans(text)):
                    count[_shape(text[a:b]), kind + 1] += 1
            shape, label = np.nonzero(count)
            yield pd.DataFrame({"shape": shape, "label": label, "n": count[shape, label]})

    counted = docs.select("text").mapInPandas(run, "shape INT, label INT, n BIGINT").groupBy("shape", "label").agg(F.sum("n").alias("n"))
    out = np.zeros((SHAPES, len(KINDS) + 1))
    for row in counted.collect():
        out[row["shape"], row["label"]] = row["n"]
    return out


def listed(spans: list[Span]) -> str:
    """``kind:start:end`` of each span by kind and start, joined by commas."""
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row of ``docs(doc_id, text)``.

    Returns ``doc_id``, the number of pattern matches of each kind, a digest of
    their list, and ``spans`` with the spans of the random field added.  Null
    texts have none; repeated rows are kept; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(learn_shapes(docs))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = pattern_spans(text or "")
                number = [sum(k == kind for k, _, _ in found) for kind in range(len(KINDS))]
                digest = hashlib.sha256(listed(found).encode()).hexdigest()
                rows.append((*number, digest, listed(found + field_spans(text or "", found, sent.value))))
            out = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    schema = "doc_id BIGINT, n_email BIGINT, n_ip BIGINT, n_card BIGINT, n_phone BIGINT, base_sha256 STRING, spans STRING"
    return docs.select("doc_id", "text").mapInPandas(run, schema)


def redaction(spark: SparkSession, shapes: np.ndarray) -> Callable[[str], Column]:
    """A column function that puts ``<EMAIL>``, ``<IP>``, ``<CARD>`` or ``<PHONE>`` for each span."""
    sent = spark.sparkContext.broadcast(shapes)

    def redact(text: str | None) -> str | None:
        found = pattern_spans(text or "")
        out, last = [], 0
        for a, b, kind in sorted((a, b, k) for k, a, b in found + field_spans(text or "", found, sent.value)):
            if a >= last:
                out += [text[last:a], f"<{KINDS[kind].upper()}>"]
            last = max(last, b)
        return "".join([*out, text[last:]]) if out else text

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(t) for t in texts], dtype=object)

    return run
