"""Replacing personal data and secrets with surrogates of the same kind.

Each detected value is replaced by another of its type and format: digits by digits,
letters by letters of the same case and kind, a given name by one of the same gender and
script, a card number by one with the same validity. The replacement is a keyed
permutation of all values of that format, so one value has the same surrogate in every
document and two values never share one. Nothing has to be looked up or exchanged
between documents.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Given names by script and gender. A name is replaced by another of its own list.
GIVEN_NAMES = {
    ("latin", "f"): """Alice Amelia Anna Anne Barbara Camille Carla Carmen Caroline Catherine Charlotte Chloe Claire
        Clara Elena Elizabeth Emily Emma Eva Florence Hannah Heidi Helen Ines Ingrid Isabel Jane Jennifer Jessica Julia
        Karen Katharina Laura Lena Linda Lisa Louise Lucia Margaret Maria Marie Marta Mary Monika Nancy Nicole Olivia
        Patricia Petra Pilar Sabine Sandra Sarah Sofia Sophie Susan Ursula Victoria""".split(),
    ("latin", "m"): """Adam Alexander Andreas Andrew Anthony Antonio Benjamin Bernd Carlos Charles Christopher Daniel
        David Diego Edward Emil Felix Fernando Francisco Frank George Hans Henry Hugo Jack James Javier Jean John Jorge
        Joseph Juan Jules Karl Klaus Kevin Lars Louis Lucas Luis Manuel Matthew Michael Miguel Nicolas Oliver Oscar
        Pablo Patrick Paul Pedro Peter Philippe Pierre Richard Robert Stefan Thomas Walter William""".split(),
    ("cyrillic", "f"): "Анна Вера Галина Елена Ирина Лариса Людмила Мария Наталья Нина Ольга Светлана Татьяна".split(),
    ("cyrillic", "m"): "Алексей Андрей Борис Виктор Владимир Дмитрий Иван Михаил Николай Олег Павел Сергей Юрий".split(),
    ("greek", "f"): "Άννα Βασιλική Ελένη Ειρήνη Κατερίνα Μαρία Σοφία".split(),
    ("greek", "m"): "Ανδρέας Γιώργος Δημήτρης Κώστας Μιχάλης Νίκος Παναγιώτης".split(),
}
_NAME_LIST = {name: kind for kind, names in GIVEN_NAMES.items() for name in names}

# Letters are replaced within their class, so that words stay pronounceable in their script.
_CLASSES = ("aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "áéíóúàèìòùâêîôûäëïöüãõ", "çñß",
            "ÁÉÍÓÚÀÈÌÒÙÂÊÎÔÛÄËÏÖÜÃÕ", "ÇÑ", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
            "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ", "άέήίόύώ", "ΆΈΉΊΌΎΏ", "0123456789")
_CLASS_OF = {ch: cls for cls in _CLASSES for ch in cls}
_SYMBOLS = "!#$%&()*+-./<=>?@[]^_{|}~"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_NAMES = "|".join(sorted(_NAME_LIST, key=len, reverse=True))
_LETTER, _CAPITALS = r"[^\W\d_]", "A-ZÀ-ÖØ-ÞА-ЯΆ-Ώ"
_FAMILY = rf"[{_CAPITALS}]{_LETTER}+(?:(?!['’]s\b)['’-]{_LETTER}+)*"
# A given name, then initials or further given names, then one or two family names.
_PERSON = (rf"\b(?=[{_CAPITALS}])(?:{_NAMES})(?: (?:[{_CAPITALS}]\.|(?:{_NAMES})(?= [{_CAPITALS}])))*"
           rf" {_FAMILY}(?: {_FAMILY})?")
ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in {
    "email": r"(?<![\w.+-])[\w+-]+(?:\.[\w+-]+)*@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}",
    "aws": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    "secret": r"(?i:\b(?:pass(?:word|wd)?|pwd|secret|token|api[_-]?key|access[_-]?key|auth)\b[\"']?\s*[:=]\s*)"
              r"(?:\"[^\"\s]{4,}\"|'[^'\s]{4,}'|[^\s\"',;]{6,})",
    "hex": r"\b(?=[0-9a-f]*\d)(?=[0-9a-f]*[a-f])[0-9a-f]{32,}\b",
    "ip": rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\w]|\.\d)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w.+-])\d(?:[ -]?\d){12,18}(?![\w-]|\.\d)",
    "phone": r"(?<!\w)(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
             r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)",
    "person": _PERSON,
}.items()))
# Only texts with one of these characters can hold anything but a name.
_TELLING = re.compile(r"[\d@=:]")
_PERSON_ONLY = re.compile(f"(?P<person>{_PERSON})")
_NAME = re.compile(rf"\b{_FAMILY}")


def entities(text: str | None) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of the private values of a text in order.

    Once a person is named in full, each of their names counts wherever it stands alone.
    """
    text = text or ""
    found = [(m.lastgroup, *m.span()) for m in (ENTITY if _TELLING.search(text) else _PERSON_ONLY).finditer(text)]
    names = {part for kind, start, end in found if kind == "person" for part in text[start:end].split(" ") if part[-1] != "."}
    last = 0
    for kind, start, end in [*found, ("", len(text), len(text))]:
        if names:
            for m in _NAME.finditer(text, last, start):
                if m[0] in names:
                    yield "person", *m.span()
        if kind:
            yield kind, start, end
        last = end


class Surrogates:
    """Keyed replacement of single values. Two objects with the same key agree."""

    def __init__(self, key: str):
        self.key = key.encode()

    def _number(self, *parts: str) -> int:
        return int.from_bytes(hmac.digest(self.key, "\x1f".join(parts).encode(), hashlib.sha256), "big")

    def _shift(self, text: str, label: str) -> str:
        """A permutation of all texts with the same class of character at each place.

        Four rounds move each half by an amount that the key and the other half decide, as
        in a Feistel network; each round can be undone, so no two texts meet.
        """
        places = [i for i, ch in enumerate(text) if ch in _CLASS_OF]
        chars = list(text)
        halves = (places[::2], places[1::2])
        shape = "".join(_CLASS_OF[text[i]][0] if i in set(places) else text[i] for i in range(len(text)))
        for step in range(4):
            moved, other = halves[step % 2], halves[1 - step % 2]
            amount = self._number(label, shape, str(step), "".join(chars[i] for i in other))
            for i in moved:
                cls = _CLASS_OF[chars[i]]
                amount, by = divmod(amount, len(cls)) if amount else (0, 0)
                chars[i] = cls[(cls.index(chars[i]) + by) % len(cls)]
                if not amount:
                    amount = self._number(label, shape, str(step), str(i), "".join(chars[j] for j in other))
        return "".join(chars)

    def _walk(self, value: str, step, good=lambda x: True) -> str:
        """Apply the permutation until its result is well formed and new; stays one to one."""
        out = step(value)
        for _ in range(1000):
            if good(out) and out != value:
                break
            out = step(out)
        return out

    def _card(self, value: str) -> str:
        """The last digit keeps its distance from the checksum, so valid numbers stay valid."""
        at = max(i for i, ch in enumerate(value) if ch.isdigit())
        body = self._shift(value[:at], "card")
        off = int(value[at]) - _check_digit(value[:at])
        return body + str((_check_digit(body) + off) % 10) + value[at + 1:]

    def _ip(self, value: str) -> str:
        number = 0
        for part in value.split("."):
            number = number << 8 | int(part)
        high, low = number >> 16, number & 0xFFFF
        for step in range(4):
            high, low = low, high ^ self._number("ip", str(step), str(low)) & 0xFFFF
        return ".".join(map(str, (high >> 8, high & 255, low >> 8, low & 255)))

    def _symbol(self, at: int, ch: str) -> str:
        """Another symbol for one of a secret without letters and digits; different ones stay different."""
        if ch not in _SYMBOLS:
            return ch
        by = 1 + self._number("symbol", str(at)) % (len(_SYMBOLS) - 1)
        return _SYMBOLS[(_SYMBOLS.index(ch) + by) % len(_SYMBOLS)]

    def _given(self, name: str) -> str:
        names = sorted(GIVEN_NAMES[_NAME_LIST[name]], key=lambda x: self._number("given", x))
        return names[(names.index(name) + 1) % len(names)]

    def _name(self, name: str) -> str:
        """One part of a person's name; the same whether it stands alone or in the full name."""
        return self._given(name) if name in _NAME_LIST else self._walk(name, lambda x: self._shift(x, "family"))

    def replace(self, kind: str, value: str) -> str:
        """The surrogate of one value of the given kind."""
        if kind == "person":
            return " ".join(map(self._name, value.split(" ")))
        if kind == "ip":
            return self._walk(value, self._ip)
        if kind == "card":
            return self._walk(value, self._card)
        if kind == "email":
            local, _, host = value.rpartition("@")
            name, dot, top = host.rpartition(".")
            return (self._walk(local, lambda x: self._shift(x, "local")) + "@" + self._shift(name, "host") + dot + top)
        if kind == "aws":
            return value[:4] + self._walk(value[4:], lambda x: self._shift(x, "aws"))
        if kind == "secret":  # the label before the value stays
            at = re.match(r"(?s)[^:=]*[:=]\s*[\"']?", value).end()
            if any(ch in _CLASS_OF for ch in value[at:]):
                return value[:at] + self.replace("hex", value[at:])
            return value[:at] + "".join(map(self._symbol, range(len(value) - at), value[at:]))
        if kind == "hex" and re.fullmatch(r"[0-9a-f]+[\"']?", value):
            body = value.rstrip("\"'")
            return self._walk(body, self._hex) + value[len(body):]
        if kind == "phone" and value[0] == "+":  # the country code stays
            at = re.match(r"\+\d{1,3}(?=\D)|\+\d\d?", value).end()
            return value[:at] + self._walk(value[at:], lambda x: self._shift(x, "phone"))
        return self._walk(value, lambda x: self._shift(x, kind))

    def _hex(self, value: str) -> str:
        half = len(value) // 2
        a, b = value[:half], value[half:]
        for step in range(4):
            mask = self._number("hex", str(len(value)), str(step), a) % 16 ** len(b)
            a, b = f"{int(b, 16) ^ mask:0{len(b)}x}" if b else "", a
        return a + b if len(a) == half else b + a


def _check_digit(body: str) -> int:
    """The digit that makes the card number `body` + digit valid."""
    total = 0
    for i, ch in enumerate(reversed([c for c in body if c.isdigit()])):
        d = int(ch) * (2 - i % 2)
        total += d - 9 * (d > 9)
    return -total % 10


def replace_private(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace the private values in `text`; add `entities`, a list of (kind, start, length, surrogate).

    `key` is the secret that picks the surrogates: the same key gives the same ones in
    every run. Text around the values stays as it is. start and length are code points in
    the input. A null text stays null with an empty list, as does a text without such
    values. All rows and other columns stay; a column already named entities is replaced.
    """
    @F.pandas_udf("text string, entities array<struct<kind:string,start:int,length:int,surrogate:string>>")
    def change(texts: pd.Series) -> pd.DataFrame:
        by, seen = Surrogates(key), {}

        def one(body):
            out, found, last = [], [], 0
            for kind, start, end in entities(body):
                what = (kind, body[start:end])
                if what not in seen:
                    if len(seen) > 100_000:
                        seen.clear()
                    seen[what] = by.replace(*what)
                out += [body[last:start], seen[what]]
                last = end
                found.append({"kind": kind, "start": start, "length": end - start, "surrogate": seen[what]})
            return (body if not found else "".join(out) + body[last:]), found

        return pd.DataFrame([one(t) for t in texts], columns=["text", "entities"])

    out = docs.withColumn("_new", change(F.col(text)))
    return out.select(*(F.col("_new.text").alias(text) if c == text else F.col(c) for c in docs.columns
                        if c != "entities"), F.col("_new.entities").alias("entities"))
