"""A semi-Markov conditional random field for personal data that has no fixed pattern.

The model scores whole spans of up to MAX_TOKENS tokens by features of the span and of what stands
beside it. Decoding chooses the boundaries and types of a stretch of text together.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from functools import lru_cache

TYPES = ["account", "secret", "local_phone"]
MAX_TOKENS = 7
TOKEN = re.compile(r"\w+|[^\w\s]")

Segment = tuple[int, int, str]  # first token, end, type


def tokens_of(text: str) -> list[tuple[int, int]]:
    return [match.span() for match in TOKEN.finditer(text)]


def _size(n: int) -> int:
    """Lengths in classes: exact up to 3, then by doublings and halves between."""
    return n if n < 4 else int(2 * math.log2(n))


def features(text: str, tokens: list[tuple[int, int]], first: int, end: int) -> list[str] | None:
    """Features of a span of tokens; None if it cannot be personal data."""
    span = text[tokens[first][0] : tokens[end - 1][1]]
    digits = sum(map(str.isdigit, span))
    if not digits or not (span[0].isalnum() or span[0] == "(") or not span[-1].isalnum():
        return None
    letters = sum(map(str.isalpha, span))
    around = [text[a:b].lower() for a, b in tokens[max(0, first - 3) : first]]
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(span, span[1:], strict=False))
    return [
        f"digits {_size(digits)}", f"letters {_size(letters)}", f"mixed {letters > 0} {_size(changes)}",
        f"marks {''.join(sorted({c for c in span if not c.isalnum()}))}", f"parts {end - first}",
        f"groups {[b - a for a, b in tokens[first:end]]}" if letters == 0 else "worded",
        f"before {around[-1] if around else ''}", *(f"near {word}" for word in around if word.isalpha())]


class SpanModel:
    def __init__(self, weights: dict[tuple[str, str], float] | None = None):
        self.weights = weights or {}

    def segments(self, text: str, tokens: list[tuple[int, int]]) -> Iterator[tuple[int, int, str, list[str], float]]:
        """Every span that may be one of the types, with its score, in the order of their ends."""
        for end in range(1, len(tokens) + 1):
            for first in range(max(0, end - MAX_TOKENS), end):
                found = features(text, tokens, first, end)
                for kind in TYPES if found else []:
                    yield first, end, kind, found, sum(self.weights.get((kind, f), 0.0) for f in found)

    def decode(self, text: str) -> list[tuple[int, int, str]]:
        """(start, end, type) of the most probable spans; tokens outside them score 0."""
        tokens = tokens_of(text)
        best: list[tuple[float, Segment | None]] = [(0.0, None)] + [(-math.inf, None)] * len(tokens)
        done = 0
        for first, end, kind, _, score in self.segments(text, tokens):
            while done < end:
                done += 1
                best[done] = best[done - 1][0], None
            if best[first][0] + score > best[end][0]:
                best[end] = best[first][0] + score, (first, end, kind)
        while done < len(tokens):
            done += 1
            best[done] = best[done - 1][0], None
        found, at = [], len(tokens)
        while at:
            segment = best[at][1]
            if segment:
                found.append((tokens[segment[0]][0], tokens[segment[1] - 1][1], segment[2]))
            at = segment[0] if segment else at - 1
        return found[::-1]

    def learn(self, text: str, spans: list[tuple[int, int, str]], rate: float) -> None:
        """One step up the log-likelihood of the text's true spans."""
        tokens = tokens_of(text)
        segments = list(self.segments(text, tokens))
        forward, backward = [0.0] + [-math.inf] * len(tokens), [-math.inf] * len(tokens) + [0.0]
        by_end: dict[int, list] = {}
        by_first: dict[int, list] = {}
        for segment in segments:
            by_end.setdefault(segment[1], []).append(segment)
            by_first.setdefault(segment[0], []).append(segment)
        for at in range(1, len(tokens) + 1):
            forward[at] = _log_sum([forward[at - 1], *(forward[s[0]] + s[4] for s in by_end.get(at, []))])
        for at in range(len(tokens) - 1, -1, -1):
            backward[at] = _log_sum([backward[at + 1], *(backward[s[1]] + s[4] for s in by_first.get(at, []))])
        for first, end, kind, found, score in segments:
            expected = math.exp(min(0.0, forward[first] + score + backward[end] - forward[-1]))
            true = (tokens[first][0], tokens[end - 1][1], kind) in spans
            for feature in found if abs(true - expected) > 1e-4 else []:
                self.weights[kind, feature] = self.weights.get((kind, feature), 0.0) + rate * (true - expected)


def _log_sum(values: list[float]) -> float:
    most = max(values)
    return most + math.log(sum(math.exp(v - most) for v in values))


def made_up_examples(count: int, seed: int) -> Iterator[tuple[str, list[tuple[int, int, str]]]]:
    """Invented sentences for training, with their spans; none holds anyone's data."""
    rng = random.Random(seed)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda: "".join(rng.choices("aeinorstlhdu", k=rng.randint(2, 9)))
    coded = lambda letters, n: rng.choice("abcdef") + digits(2) + "".join(rng.choices(letters, k=n - 3))
    hexadecimal, mixed = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    makers = {
        "account": [lambda: digits(rng.randint(12, 19)), lambda: " ".join(digits(4) for _ in range(4)), lambda: "-".join(digits(4) for _ in range(4))],
        "secret": [lambda: coded(hexadecimal, rng.randint(16, 64)), lambda: "AKIA" + digits(1) + "".join(rng.choices(mixed, k=15)),
                   lambda: coded(mixed + mixed.lower(), rng.randint(16, 48))],
        "local_phone": [lambda: f"({digits(3)}) {digits(3)}-{digits(4)}", lambda: f"{digits(3)}-{digits(3)}-{digits(4)}", lambda: f"{digits(3)}.{digits(3)}.{digits(4)}"],
        "": [lambda: digits(rng.randint(1, 6)), lambda: f"{digits(4)}-{digits(2)}-{digits(2)}", lambda: f"{digits(2)}:{digits(2)}", lambda: f"{digits(1)}.{digits(2)}",
             lambda: word() + digits(rng.randint(1, 3)), lambda: f"{digits(3)},{digits(3)}", lambda: f"{digits(2)} {word()}"],
    }
    cues = {"secret": ["token = ", "password=", "key: ", "secret = ", ""], "account": ["card ", "account no. ", "", ""], "local_phone": ["phone ", "call ", "", ""], "": ["", "", "in ", "page "]}
    for _ in range(count):
        kind = rng.choice([*makers, ""])
        quote = rng.choice(['"', "", ""]) if kind == "secret" else ""
        before = " ".join(word() for _ in range(rng.randint(0, 3))) + " " + rng.choice(cues[kind]) + quote
        value = rng.choice(makers[kind])()
        text = before + value + quote + rng.choice(["", ".", ",", "!!"]) + " " + " ".join(word() for _ in range(rng.randint(0, 2)))
        yield text, [(len(before), len(before) + len(value), kind)] if kind else []


@lru_cache(maxsize=1)
def trained_model(count: int = 1500, seed: int = 3) -> SpanModel:
    model = SpanModel()
    for step, (text, spans) in enumerate(made_up_examples(count, seed)):
        model.learn(text, spans, rate=0.5 / (1 + step / 300))
    return model
