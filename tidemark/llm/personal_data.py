"""Personal data in text: strict patterns, and a semi-Markov conditional random field.

Strict patterns find e-mail addresses, IPv4 addresses, payment cards and
international phone numbers.  The random field adds what they leave: secrets
(passwords, keys and tokens) and numbers of persons (phones, cards, identification).
It scores whole candidate spans -- their length, alphabet and what stands around
them -- and dynamic programming over a window's tokens, with spans of bounded length,
chooses boundaries and kinds together.  Windows surround digits, words that announce
a secret and long words in mixed case; other text costs one scan.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("secret", "number")

Span = tuple[str, int, int]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never begins inside a run of digits: the run's start would match too.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield "email", start, free
        at = text.find("@", free)


def base_spans(text: str) -> list[Span]:
    """Strict matches by kind, then place.  Kinds may overlap each other."""
    found = list(_emails(text))
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


_TOKEN = re.compile(r"[A-Za-z0-9_]+|[^\sA-Za-z0-9_]")
# Words that announce a secret or a number, and words that announce an innocent one.
_CUES = {
    **dict.fromkeys("token secret key apikey api_key password passwd passwort passphrase pwd auth bearer credential credentials "
                    "access_key secret_key private_key client_secret mot contraseña clave".split(), "secret"),
    **dict.fromkeys("ssn social phone tel telephone mobile cell fax call text ring passport licence account iban card tax id".split(), "number"),
    **dict.fromkeys("commit sha sha1 sha256 md5 hash checksum revision digest isbn issn doi uuid build version chapter page pages item "
                    "order part article year population".split(), "innocent"),
}
# Where a window opens: at digits, at a word that announces a secret, and at long words in mixed case.
_OPENS = re.compile(r"[0-9]|(?=.{16})[A-Za-z]*[a-z][A-Z]")
_SECRET_CUES = "|".join(cue for cue, kind in _CUES.items() if kind == "secret")
_PLACES = re.compile(rf"[0-9]|[a-z][A-Z]|(?<![A-Za-z0-9_])(?i:{_SECRET_CUES})(?![A-Za-z0-9_])")
_GAP = re.compile(r"\s|\Z")
# Tokens that a window holds around such a place, and in a span at most; and the
# characters around it that are split into tokens, up to the next white space.
AROUND, LONGEST, NEARBY = 6, 9, 150
DIGIT, LOWER, UPPER, BEYOND_HEX, SIGN, SPACE = 1, 2, 4, 8, 16, 32
_SIZES = (3, 5, 7, 9, 10, 11, 12, 15, 19, 23, 31, 40, 64)

Signature = tuple[int, int, int, str, str, bool]


def _flags(word: str) -> int:
    if not word.isascii() or not (word.isalnum() or "_" in word):
        return SIGN
    found = BEYOND_HEX if word.strip("0123456789abcdefABCDEF") else 0
    for c in set(word):
        found |= DIGIT if c.isdigit() else LOWER if c.islower() else UPPER if c.isupper() else 0
    return found


class Window:
    """A run of tokens in which spans are looked for."""

    def __init__(self, text: str, tokens: list[tuple[int, int]]):
        self.text, self.tokens = text, tokens
        words = [text[a:b] for a, b in tokens]
        self.flags = list(map(_flags, words))
        cues = [_CUES.get(w.lower(), "") for w in words]
        # The nearest announcement among the four tokens before each one, and the sign right before it.
        self.cue = [next((c for c in reversed(cues[max(0, i - 4):i]) if c), "") for i in range(len(words))]
        self.said = [words[i - 1] if i and words[i - 1] in tuple(":=\"'(#") else "" for i in range(len(words))]

    def _joined(self, begin: int, end: int) -> bool:
        """Whether the characters around a span make it a part of something longer."""
        before, after = self.text[begin - 1:begin] or " ", self.text[end:end + 2] + "  "
        return (before.isalnum() or before in "@_/.-+$" or after[0].isalnum() or after[0] in "@_/%"
                or after[0] in "-.,:" and after[1].isalnum())

    def spans(self, j: int) -> Iterator[tuple[int, Signature]]:
        """The first token and the signature of every candidate span that ends before token ``j``.

        A span begins and ends with a word or a bracket of a number.
        """
        if self.flags[j - 1] == SIGN:
            return
        flags, length, end = 0, 0, self.tokens[j - 1][1]
        for i in range(j - 1, max(0, j - LONGEST) - 1, -1):
            a, b = self.tokens[i]
            flags |= self.flags[i] | (SPACE if i < j - 1 and b < self.tokens[i + 1][0] else 0)
            length += b - a if self.flags[i] != SIGN else 0
            if flags & SPACE and flags & (LOWER | UPPER):
                return  # only numbers are written in groups
            if self.flags[i] != SIGN or self.text[a] in "(+":
                size = next((k for k, n in enumerate(_SIZES) if length <= n), len(_SIZES))
                yield i, (flags, size, min(j - i, 6), self.cue[i], self.said[i], self._joined(a, end))


def _features(signature: Signature) -> tuple[str, ...]:
    flags, size, tokens, cue, said, joined = signature
    kind = flags & ~(SIGN | SPACE)
    return ("span", f"kind {kind}", f"kind {kind} size {size}", f"kind {kind} cue {cue}", f"cue {cue} said {said}", f"joined {joined}",
            f"kind {kind} size {size} cue {cue}", f"kind {kind} cue {cue} said {said}", f"flags {flags} tokens {tokens}",
            f"flags {flags} size {size} tokens {tokens}")


def _neighbourhoods(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of text around all places that can open a window."""
    begin = end = -1
    place = _PLACES.search(text)
    while place:
        start = max(0, place.start() - NEARBY)
        if start > end:
            if end >= 0:
                yield begin, end
            begin = max(text.rfind(" ", 0, start), text.rfind("\n", 0, start)) + 1 if start else 0
        end = _GAP.search(text, min(place.end() + NEARBY, len(text))).start()
        # Places nearer than that change nothing but the end.
        place = _PLACES.search(text, max(place.end(), end - NEARBY))
    if end >= 0:
        yield begin, end


def windows(text: str) -> Iterator[Window]:
    """Runs of tokens around the places that open one; windows that would touch are one."""
    for begin, end in _neighbourhoods(text):
        yield from _windows_in(text, begin, end)


def _windows_in(text: str, begin: int, end: int) -> Iterator[Window]:
    held: list[tuple[int, int]] = []  # the last tokens, of which the newest ``since`` follow the last opening
    since = None
    for m in _TOKEN.finditer(text, begin, end):
        held.append(m.span())
        if _OPENS.search(m[0]) or _CUES.get(m[0].lower()) == "secret":
            since = 0
        elif since is None:
            del held[:-AROUND]
        else:
            since += 1
            if since == 2 * AROUND:
                yield Window(text, held[:-AROUND])
                held, since = held[-AROUND:], None
    if since is not None:
        yield Window(text, held)


class SpanField:
    """A semi-Markov conditional random field: a weight per feature of a span and kind."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights
        self._known: dict[Signature, tuple[float, int]] = {}

    def _best_kind(self, signature: Signature) -> tuple[float, int]:
        """The higher score of the kinds, and which it is; there are few different signatures."""
        if signature not in self._known:
            scores = sum((self.weights[f] for f in _features(signature) if f in self.weights), np.zeros(len(ADDED_KINDS)))
            self._known[signature] = (float(scores.max()), int(scores.argmax()))
        return self._known[signature]

    def best(self, window: Window) -> list[tuple[str, int, int]]:
        """The most likely labelling: spans of at most ``LONGEST`` tokens, the rest unlabelled."""
        n = len(window.tokens)
        total, back = [0.0] * (n + 1), [None] * (n + 1)
        for j in range(1, n + 1):
            total[j] = total[j - 1]
            for i, signature in window.spans(j):
                score, kind = self._best_kind(signature)
                if total[i] + score > total[j]:
                    total[j], back[j] = total[i] + score, (ADDED_KINDS[kind], i)
        spans, j = [], n
        while j:
            if back[j]:
                kind, i = back[j]
                spans.append((kind, i, j))
                j = i
            else:
                j -= 1
        return spans[::-1]


def _expected(n: int, ends: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """The probability of each kind of each span (``ends``, by last token) under the field."""
    forward, backward = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    forward[0] = backward[n] = 0.0
    either = np.logaddexp.reduce(scores, axis=1)
    k = 0
    for j in range(1, n + 1):
        forward[j] = forward[j - 1]
        while k < len(ends) and ends[k][1] == j:
            forward[j] = np.logaddexp(forward[j], forward[ends[k][0]] + either[k])
            k += 1
    by_start: dict[int, list[int]] = {}
    for k, (i, _) in enumerate(ends):
        by_start.setdefault(i, []).append(k)
    for i in range(n - 1, -1, -1):
        backward[i] = backward[i + 1]
        for k in by_start.get(i, ()):
            backward[i] = np.logaddexp(backward[i], backward[ends[k][1]] + either[k])
    starts, stops = np.array(ends).T
    return np.exp(forward[starts, None] + scores + backward[stops, None] - forward[n])


def trained_field(turns: int = 12, rate: float = 0.5, penalty: float = 1e-3) -> SpanField:
    """Weights that make the examples' labellings most likely, by gradient ascent on their
    conditional likelihood; sums over all labellings of a window come from ``_expected``."""
    number: dict[str, int] = {}
    cases = []
    for window, right in _examples():
        spans = [((i, j), signature) for j in range(1, len(window.tokens) + 1) for i, signature in window.spans(j)]
        if spans:
            used = np.array([[number.setdefault(f, len(number)) for f in _features(signature)] for _, signature in spans])
            target = np.array([[(kind, *place) in right for kind in ADDED_KINDS] for place, _ in spans], float)
            cases.append((len(window.tokens), [place for place, _ in spans], used, target))
    weights = np.zeros((len(number), len(ADDED_KINDS)))
    seen = np.full_like(weights, 1e-6)
    for _ in range(turns):
        for n, ends, used, target in cases:
            change = target - _expected(n, ends, weights[used].sum(axis=1))
            slope = np.zeros_like(weights)
            np.add.at(slope, used, change[:, None, :])
            slope -= penalty * weights
            seen += slope**2
            weights += rate * slope / np.sqrt(seen)
    return SpanField({f: weights[k] for f, k in number.items()})


def _examples() -> list[tuple[Window, list[tuple[str, int, int]]]]:
    """Made-up sentences that show what is and what is not a secret or a number.

    The middle part is the span, of the kind before it; values are drawn at random.
    """
    draw = random.Random(11)
    some = lambda alphabet, n: "".join(draw.choice(alphabet) for _ in range(n))
    digits = lambda n: some(string.digits, n)
    hexes = lambda n: "a1" + some("0123456789abcdef", n - 2)
    key = lambda n: "aB3" + some(string.ascii_letters + string.digits, n - 3)
    word = lambda: some("aeiou", 1).join(some("bcdfghklmnprstvw", 1) for _ in range(draw.randint(3, 5)))
    long_word = lambda: word() + word()
    cases = []
    for _ in range(16):
        cue = draw.choice(("token", "secret", "api_key", "key", "auth", "TOKEN", "Secret"))
        login = draw.choice(("password", "Password", "passwd", "pwd", "passphrase"))
        hex_value = hexes(draw.choice((24, 31, 32, 36, 39, 40, 64)))
        cases += [
            (f'the {cue} = "', "secret", hex_value, '" of that'), (f"{cue}: ", "secret", hex_value.upper(), " and more"),
            (f"{cue}=", "secret", key(draw.randint(16, 44)), f" {word()}"), (f"{word()} ", "secret", key(draw.randint(20, 44)), f" {word()}"),
            (f"use ", "secret", f"{draw.choice(('sk', 'pk', 'rk'))}_{draw.choice(('live', 'test'))}_{key(24)}", " for it"),
            (f"{word()} ", "secret", f"{draw.choice(('AK', 'AS'))}IA{some(string.ascii_uppercase + string.digits, 15)}7", f", {word()}"),
            (f"{login}: ", "secret", draw.choice((word(), long_word())), f" {word()}"), (f'{login} = "', "secret", long_word(), '"'),
            (f"{login}: ", "secret", word() + digits(draw.randint(1, 4)), " ok"), (f"{login}=", "secret", key(draw.randint(8, 14)), f" {word()}"),
            (f"{word()} ", "number", digits(draw.choice((13, 14, 15, 16, 16, 17, 18, 19))), f" {word()} {word()}"),
            (f"{word()} ", "number", " ".join(digits(4) for _ in range(4)), f", {word()}"),
            (f"{draw.choice(('SSN', 'ssn:', 'tax id'))} ", "number", f"{digits(3)}-{digits(2)}-{digits(4)}", f" {word()}"),
            (f"{draw.choice(('call', 'tel', 'phone:', word()))} ", "number", f"{digits(3)}-{digits(3)}-{digits(4)}", f" {word()}"),
            (f"{draw.choice(('call', 'tel', 'phone:', word()))} ", "number", f"({digits(3)}) {digits(3)}-{digits(4)}", "."),
            (f"{draw.choice(('commit', 'revision', 'sha1', 'checksum', 'hash'))} ", None, hexes(draw.choice((7, 12, 32, 40, 64))), f" {word()}"),
            (f"{draw.choice(('ISBN', 'isbn:'))} ", None, f"978-{digits(1)}-{digits(3)}-{digits(5)}-{digits(1)}", f" {word()}"),
            (f"{draw.choice(('ISBN', 'isbn:'))} ", None, f"978{digits(10)}", f", {word()}"),
            (f"the {cue} ", None, word(), f" {word()} {word()}"), (f"a {login} ", None, f"{word()} {word()}", f" {word()}"),
            (f"{word()} {cue} ", None, "of", f" {long_word()} {word()}"), (f"{word()}, {long_word()} ", None, digits(draw.randint(1, 9)), f" {word()}"),
            (f"{word()} ", None, f"{word()}{some(string.ascii_uppercase, 1)}{long_word()}{some(string.ascii_uppercase, 1)}{word()}", f" {word()}"),
            ("in the year ", None, digits(4), " they came"), ("version ", None, f"{digits(1)}.{digits(1)}", ". Next"),
            ("under CC BY-NC ", None, "4.0", "."), ("write to a.", None, f"{digits(2)}@mail{digits(1)}.example.com", " or ask"),
            ("from ", None, ".".join(digits(draw.choice((2, 3))) for _ in range(4)), " and"),
            (f"{word()} ", None, f"20{digits(2)}-0{digits(1)}-1{digits(1)}", f" {word()}"), (f"{word()} ", None, f"{digits(4)}-{digits(4)}", f" {word()}"),
            ("chapter ", None, f"{digits(1)}, {digits(2)} and {digits(2)}", " are long"), (f"{word()} ", None, f"{digits(4)} {digits(4)}", f" {word()}"),
            (f"{word()} ", None, hexes(6), f" {word()}"), (f"{word()} ", None, f"{digits(2)}/{digits(2)}/{digits(4)}", f" {word()}"),
            (f"{word()} ", None, f"{digits(1)},{digits(3)},{digits(3)}", f" {word()}"), (f"{word()} ", None, word() + digits(2), f" {word()}"),
        ]
    out = []
    for before, kind, value, after in cases:
        text = before + value + after
        for window in windows(text):
            inside = [k for k, (a, b) in enumerate(window.tokens) if a >= len(before) and b <= len(before) + len(value)]
            out.append((window, [(kind, inside[0], inside[-1] + 1)] if kind and inside else []))
    return out


def all_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """Strict spans, and the field's spans that overlap none of them."""
    base = base_spans(text)
    added, taken, at = [], sorted((a, b) for _, a, b in base), 0
    for window in windows(text):
        for kind, i, j in field.best(window):
            a, b = window.tokens[i][0], window.tokens[j - 1][1]
            while at < len(taken) and taken[at][1] <= a:
                at += 1
            if not any(x < b and a < y for x, y in taken[at:at + 5]):
                added.append((kind, a, b))
    added.sort(key=lambda s: (ADDED_KINDS.index(s[0]), s[1]))
    return base, added


SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``base`` and ``added`` spans.

    Spans are in characters, the end excluded, ordered by kind and start.  A
    null or empty text has none.
    """
    field = docs.sparkSession.sparkContext.broadcast(trained_field())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_spans(t.as_py() or "", field.value) for t in batch["text"]]
            columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in f[k]] for f in found], _SPANS) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", "base", "added"])

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, base {SPANS}, added {SPANS}")


def without_personal_data(text: str, field: SpanField) -> str:
    """``text`` with every span replaced by its kind, as in ``<email>``; overlapping spans become one."""
    base, added = all_spans(text, field)
    out, at = [], 0
    for kind, a, b in sorted(base + added, key=lambda s: (s[1], -s[2])):
        if a >= at:
            out += [text[at:a], f"<{kind}>"]
        at = max(at, b)
    return "".join(out) + text[at:]
