"""Personal data by fixed patterns and a semi-Markov conditional random field.

Fixed patterns find e-mail addresses, IP addresses, card numbers and phone numbers in
their standard notation. The random field adds the same kinds in other notations, such as a
number without its country code or an address with "(at)". It scores whole spans: the
shape of a span, its digits, its check sum and whether it is glued to its neighbours. A dynamic program over the tokens
chooses the spans and their kinds together, with a bound on the length of a span.

The field learns from the pattern matches in a bounded sample of texts, each also
rewritten in other notations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A number is entered at its first digit only: a later start would fail where the first one did.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|[^\w\s]|_")
ANCHOR = re.compile(r"[0-9@]|[(\[](?:at|dot)[)\]]")
SPAN_TOKENS = 16
"""The most tokens that a span of the random field has."""

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a digit string passes the check sum of card numbers."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [d * 2 - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_byte(digits: str) -> bool:
    """Whether a number is at most 255, however many zeros it begins with."""
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or "0") < 256


def pattern_spans(text: str) -> list[Span]:
    """Standard notations, leftmost first and without overlap within a kind; offsets count characters."""
    found: list[Span] = []
    end = at = 0
    while (at := text.find("@", at)) >= 0:
        begin = at
        while begin > end and (text[begin - 1].isascii() and (text[begin - 1].isalnum() or text[begin - 1] in "._%+-")):
            begin -= 1
        match = DOMAIN.match(text, at) if begin < at else None
        if match:
            found.append(("email", begin, end := match.end()))
        at = match.end() if match else at + 1
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(_is_byte(p) for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = digits_of(m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return found


def regions(text: str, around: int = 2) -> list[tuple[int, int]]:
    """Stretches of text near a digit, an at sign or a spelled-out one, as character offsets.

    Spans need one of these, so the best labelling has none outside the stretches.
    """
    out: list[list[int]] = []
    if not ANCHOR.search(text):
        return []
    words = [m.span() for m in re.finditer(r"\S+", text)]
    last = -1
    for i, (a, b) in enumerate(words):
        if ANCHOR.search(text, a, b):
            first = max(0, i - around)
            if out and first <= last + 1:
                out[-1][1] = words[min(i + around, len(words) - 1)][1]
            else:
                out.append([words[first][0], words[min(i + around, len(words) - 1)][1]])
            last = min(i + around, len(words) - 1)
    return [(a, b) for a, b in out]


def span_features(text: str, begin: int, end: int) -> list[str]:
    """What the random field sees of a whole span."""
    span = text[begin:end]
    digits = digits_of(span)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]+", "9", span))
    runs = "-".join(str(min(len(r), 20)) for r in re.findall("[0-9]+", span))
    before = text[max(0, begin - 1): begin]
    glued = (before.isalnum() or before == "@") + 2 * text[end: end + 1].isalnum()
    parts = re.findall("[0-9]+", span)
    bytes_ = len(parts) == 4 and all(len(p) < 4 and int(p) < 256 for p in parts)
    return [f"shape={shape[:24]}", f"runs={runs[:24]}", f"digits={len(digits)}", f"glued={glued}",
            f"luhn={13 <= len(digits) <= 19 and luhn(digits)}", f"bytes={bytes_ and shape.count('9') == 4}",
            f"at={bool(re.search(r'@|[(\[]at[)\]]', span))}", f"letters={bool(re.search(r'[^\W\d_]', span))}",
            f"edges={shape[:1]}{shape[-1:]}"]


@dataclass
class SpanField:
    """Weights of (kind, feature) pairs. Text outside spans scores 0."""

    weights: dict[tuple[str, str], float]

    def candidates(self, text: str, tokens: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[str]]]:
        """Spans of up to ``SPAN_TOKENS`` tokens that hold an anchor and no wide gap."""
        for i in range(len(tokens)):
            for j in range(i + 1, min(i + SPAN_TOKENS, len(tokens)) + 1):
                if j > i + 1 and tokens[j - 1][0] - tokens[j - 2][1] > 1:
                    break
                if ANCHOR.search(text, tokens[i][0], tokens[j - 1][1]):
                    yield i, j, span_features(text, tokens[i][0], tokens[j - 1][1])

    def score(self, kind: str, features: list[str]) -> float:
        return sum(self.weights.get((kind, f), 0.0) for f in features)

    def spans(self, text: str) -> list[Span]:
        """The best choice of spans and kinds in a stretch of text."""
        tokens = [m.span() for m in TOKEN.finditer(text)]
        ending: dict[int, list[tuple[int, str, float]]] = {}
        for i, j, features in self.candidates(text, tokens):
            value, kind = max((self.score(k, features), k) for k in KINDS)
            if value > 0:
                ending.setdefault(j, []).append((i, kind, value))
        best, back = [0.0], [None]
        for j in range(1, len(tokens) + 1):
            value, choice = best[j - 1], None
            for i, kind, gain in ending.get(j, ()):
                if best[i] + gain > value:
                    value, choice = best[i] + gain, (i, kind)
            best.append(value)
            back.append(choice)
        out, j = [], len(tokens)
        while j:
            if back[j]:
                i, kind = back[j]
                out.append((kind, tokens[i][0], tokens[j - 1][1]))
                j = i
            else:
                j -= 1
        return out[::-1]


PLAIN = ("it was on 2015-01-02 that", "from 01/02/2015 to 03/04/2016", "in version 1.2.3 of it", "chapter 10.5 has 12 parts",
         "at 10:45 or 11.30 we", "about 1,250,000 of 300 in 1999", "pages 100-120 of 400", "costs 19.99 or 1.299,00 now",
         "number 12345678 of 99", "id 550e8400-e29b-41d4 here", "50% of 3.5 million")
"""Numbers that are no personal data, made up to learn from."""


def rewritten(kind: str, span: str) -> list[str]:
    """Other notations of a match, to learn from. They are made up from the match."""
    digits = digits_of(span)
    if kind == "email":
        user, _, host = span.partition("@")
        user = "".join(chr(97 + int(c)) if c.isdigit() else c for c in user)
        return [f"{user}@{host}", f"{user} (at) {host}", f"{user} [at] {host}", f"{user}(at){host.replace('.', '(dot)')}",
                f"{user} [at] {host.replace('.', ' [dot] ')}"]
    if kind == "ip":
        return [span.replace(".", "[.]"), span.replace(".", "(dot)")]
    if kind == "card":
        return [".".join(digits[i: i + 4] for i in range(0, len(digits), 4)),
                "/".join(digits[i: i + 4] for i in range(0, len(digits), 4))]
    local = digits[-10:]
    return [f"({local[:3]}) {local[3:6]}-{local[6:]}", f"{local[:3]}-{local[3:6]}-{local[6:]}",
            f"{local[:3]}.{local[3:6]}.{local[6:]}", f"00{digits[:-10]} {local[:3]} {local[3:6]} {local[6:]}"]


def learn_field(stretches: list[str], *, rounds: int = 12, rate: float = 0.2, decay: float = 1e-4) -> SpanField:
    """Fit the weights by the gradient of the conditional likelihood, one stretch at a time.

    Forward and backward sums over all segmentations give the expected features of each stretch.
    """
    names: dict[str, int] = {}
    examples = []
    versions = [(text, []) for text in PLAIN]
    for text in stretches:
        found = pattern_spans(text)
        versions.append((text, found))
        for kind, a, b in found if len(found) == 1 else []:
            versions += [(text[:a] + new + text[b:], [(kind, a, a + len(new))]) for new in rewritten(kind, text[a:b])]
    for text, spans in versions:
        tokens = [m.span() for m in TOKEN.finditer(text)]
        right = {(a, b): KINDS.index(k) for k, a, b in spans}
        segments = list(SpanField({}).candidates(text, tokens))
        if segments:
            features = np.array([[names.setdefault(f, len(names)) for f in s[2]] for s in segments])
            gold = np.zeros((len(segments), len(KINDS)))
            for row, (i, j, _) in enumerate(segments):
                if (kind := right.get((tokens[i][0], tokens[j - 1][1]))) is not None:
                    gold[row, kind] = 1
            examples.append((len(tokens), [s[:2] for s in segments], features, gold))
    weights = np.zeros((len(names), len(KINDS)))
    order = np.random.default_rng(7)
    for step in range(rounds):
        pace = rate / (1 + step / 4)
        for e in order.permutation(len(examples)):
            n, segments, features, gold = examples[e]
            values = np.clip(weights[features].sum(axis=1), -30, 30)  # so that products over a stretch stay finite
            expected = _expected(n, segments, np.exp(values))
            np.add.at(weights, features, pace * ((gold - expected)[:, None, :] - decay * weights[features]))
    return SpanField({(k, f): float(weights[i, c]) for f, i in names.items() for c, k in enumerate(KINDS)
                      if abs(weights[i, c]) > 1e-3})


def _expected(n: int, segments: list[tuple[int, int]], values: np.ndarray) -> np.ndarray:
    """The probability of each segment and kind, by sums over all segmentations before and after it."""
    totals = values.sum(axis=1).tolist()
    forward, backward = [1.0] + [0.0] * n, [0.0] * n + [1.0]
    into: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
    out: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
    for (i, j), value in zip(segments, totals, strict=True):
        into[j].append((i, value))
        out[i].append((j, value))
    for j in range(1, n + 1):
        forward[j] = forward[j - 1] + sum(forward[i] * v for i, v in into[j])
    for i in range(n - 1, -1, -1):
        backward[i] = backward[i + 1] + sum(backward[j] * v for j, v in out[i])
    around = np.array([forward[i] * backward[j] for i, j in segments]) / forward[n]
    return values * around[:, None]


def fit_field(docs: DataFrame, text_col: str = "text", *, sample: int = 300) -> SpanField:
    """Learn a field from at most ``sample`` stretches of text with digits or at signs, in the order of a hash.

    Stretches of 400 characters or more are not learned from; they are searched like all others.
    """

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [t[a:b] for t in part.text for a, b in regions(t) if b - a < 400]
            yield pd.DataFrame({"stretch": found}, dtype=object)

    near = (docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike("[0-9@]"))
            .mapInPandas(cut, "stretch string"))
    rows = near.distinct().orderBy(F.xxhash64("stretch")).limit(sample).collect()
    return learn_field([r.stretch for r in rows])


def personal_data(docs: DataFrame, field: SpanField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in every whole text.

    Returns one row per input row: ``(id_col, base, spans)``, both arrays of ``(kind, start, stop)`` with character
    offsets, by kind and start. ``base`` has the matches of the fixed patterns, and ``spans`` adds those of the field
    that overlap none of them. A null text is empty.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    place = {kind: i for i, kind in enumerate(KINDS)}

    def search(text: str | None) -> tuple[list[Span], list[Span]]:
        if not text or not ANCHOR.search(text):
            return [], []
        base = sorted(pattern_spans(text), key=lambda s: (place[s[0]], *s[1:]))
        more = [(k, a + lo, b + lo) for lo, hi in regions(text) for k, a, b in field.spans(text[lo:hi])]
        more = [s for s in more if all(s[2] <= b[1] or s[1] >= b[2] for b in base)]
        return base, sorted(base + more, key=lambda s: (place[s[0]], *s[1:]))

    def find(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [search(t) for t in part.text]
            named = [[[dict(zip(("kind", "start", "stop"), s, strict=True)) for s in spans] for spans in pair] for pair in found]
            yield pd.DataFrame({"id": part.id, "base": [n[0] for n in named], "spans": [n[1] for n in named]})

    spans = "array<struct<kind: string, start: int, stop: int>>"
    return (rows.mapInPandas(find, f"id {rows.schema['id'].dataType.simpleString()}, base {spans}, spans {spans}")
            .withColumnRenamed("id", id_col))


def personal_data_digests(docs: DataFrame) -> DataFrame:
    """Per document the matches of each fixed pattern, a SHA-256 of them, and all spans as text."""
    found = personal_data(docs, fit_field(docs))
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")
    counts = [F.expr(f"size(filter(base, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
