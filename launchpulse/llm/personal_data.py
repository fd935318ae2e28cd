"""Personal data in texts, found from short anchors that are expanded to the exact span.

One Aho-Corasick pass over a text reports every anchor: at-signs, dotted or plain digits, plus-signs, address schemes and
words that announce an identifier, such as ``IBAN`` or ``token``.  Only around an anchor does a small parser look for the
boundaries of the e-mail address, network address, number or account, and checks it.  A text without anchors costs one pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds of personal data, in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "login", "contact", "account")
SPANS = "array<struct<kind: string, start: long, end: long>>"

#: Words that announce an identifier, in English, German, French and Spanish.
CUES = ("iban", "account", "acct", "konto", "compte", "cuenta", "passport", "reisepass", "passeport", "pasaporte", "ssn",
        "token", "password", "passwort", "api key", "api_key")
SCHEMES = ("mailto:", "tel:", "sms:", "sip:")

# Anchors are looked up in lower-case text with every digit written as 0, which keeps all positions.
PLAIN = {c: c + 32 for c in range(65, 91)} | {c: 48 for c in range(49, 58)}
CARD_ANCHOR_DIGITS = 6

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DIGITS = frozenset("0123456789")
SCHEME_SIGNS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+.-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
FOUR_PARTS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
DIGIT_CHAIN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
AUTHORITY = re.compile(r"[^\s/?#\"'<>@]+@[^\s/?#\"'<>@]+")
CONTACT = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]*[A-Za-z0-9]|\+?[0-9](?:[ ().-]*[0-9]){4,}")
ANNOUNCED = re.compile(r"\s*(?:number|no|nr|id)?\.?\s*[:=#]\s*[\"']?([A-Za-z0-9](?:[A-Za-z0-9_-]|[ ](?=[A-Z0-9]{2,4}\b))*)")
MIN_ACCOUNT_SIGNS, MIN_ACCOUNT_DIGITS = 6, 4


def anchors() -> ahocorasick.Automaton:
    """Automaton of all anchors; each carries its parser's name and its length."""
    found = ahocorasick.Automaton()
    chains = ("0" + "".join(gap + "0" for gap in gaps) for gaps in product(("", " ", "-"), repeat=CARD_ANCHOR_DIGITS - 1))
    for kind, words in (("email", "@"), ("ip", ("0.0",)), ("card", chains), ("phone", ("+0",)), ("login", ("://",)),
                        ("contact", SCHEMES), ("account", CUES)):
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def _back(text: str, at: int, least: int, signs: frozenset) -> int:
    """Start of the run of ``signs`` that ends before ``at``, not before ``least``."""
    while at > least and text[at - 1] in signs:
        at -= 1
    return at


def passes_luhn(digits: str) -> bool:
    """The check sum of payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(2 * int(d) - 9 * (d > "4") for d in digits[-2::-2])
    return total % 10 == 0


def _account_end(text: str, at: int) -> tuple[int, int] | None:
    """Span of the identifier that a cue ending at ``at`` announces with a colon, an equals sign or a number sign."""
    match = ANNOUNCED.match(text, at)
    if not match:
        return None
    start, value = match.start(1), match[1]
    if " " in value:
        joined = value.replace(" ", "")
        checked = re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", joined)
        if not checked or int("".join(str(int(c, 36)) for c in joined[4:] + joined[:4])) % 97 != 1:
            value = value.split(" ")[0]
    value = value.rstrip("-_")
    if len(value) < MIN_ACCOUNT_SIGNS or sum(c in DIGITS for c in value) < MIN_ACCOUNT_DIGITS:
        return None
    return start, start + len(value)


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of all personal data in a text, in order; positions count code points.

    Spans of one kind never overlap: the leftmost comes first and is as long as it can be, as in a search for the kind's
    pattern from left to right.  ``done`` tells how far each kind has been read, so no sign is parsed twice.
    """
    spans, done = [], dict.fromkeys(KINDS, 0)

    def add(kind: str, start: int, end: int) -> None:
        spans.append((start, KINDS.index(kind), end))
        done[kind] = end

    for last, (kind, length) in automaton.iter(text.translate(PLAIN)):
        at, after = last + 1 - length, last + 1
        if at < done[kind]:
            continue
        if kind == "email":
            start, domain = _back(text, at, done[kind], LOCAL_PART), DOMAIN.match(text, after)
            if start < at and domain:
                add(kind, start, domain.end())
        elif kind == "card":
            chain = DIGIT_CHAIN.match(text, at)
            digits = chain[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                add(kind, at, chain.end())
            done[kind] = chain.end()
        elif kind == "ip":
            start = _back(text, at, done[kind], DIGITS)
            while parts := FOUR_PARTS.match(text, start):
                if all(len(p) < 4 and int(p) < 256 for p in (p.lstrip("0") or "0" for p in parts[0].split("."))):
                    add(kind, start, parts.end())
                done[kind] = parts.end()
                start = parts.end() + 1 if text.startswith(".", parts.end()) else parts.end()
        elif kind == "phone":
            number = PHONE.match(text, at)
            if number:
                if 9 <= sum(c in DIGITS for c in number[0]) <= 15:
                    add(kind, at, number.end())
                done[kind] = number.end()
        elif kind == "login":
            start, place = _back(text, at, done[kind], SCHEME_SIGNS), AUTHORITY.match(text, after)
            if start < at and place:
                add(kind, start, place.end())
        elif not (at and text[at - 1].isalnum()):
            if kind == "contact":
                value = CONTACT.match(text, after)
                span = value and value.span()
            else:
                span = _account_end(text, after)
            if span:
                add(kind, *span)
    return sorted(spans)


def masked_text(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span replaced by its kind in angle brackets; of spans that overlap, the first names the place."""
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def find_personal_data(docs: DataFrame, mask: bool = False) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end; end exclusive) of every document, and its ``masked`` text if wanted.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Kinds are e-mail addresses, network addresses,
    payment card and phone numbers, and what follows an address scheme or an announcing word: logins in addresses, contacts
    and accounts.  A NULL or empty text has no spans and an empty masked text; repeated rows each give a row, an empty table
    none.  Whole texts are read in one pass, one at a time, so a task holds one batch of texts and its results.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans {SPANS}" + ", masked string" * mask

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = anchors()
        for batch in batches:
            spans, masked = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                found = find_spans(text, automaton)
                spans.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in found])
                if mask:
                    masked.append(masked_text(text, found))
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            columns = {"doc_id": batch.column("doc_id"), "spans": pa.array(spans, kind)}
            yield pa.record_batch(columns | ({"masked": pa.array(masked, pa.string())} if mask else {}))

    return docs.select("doc_id", "text").mapInArrow(search, schema)
