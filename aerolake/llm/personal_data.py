"""Personal data in texts: patterns propose, checksums confirm, context scores.

Patterns find e-mail and IP addresses, payment cards and international phone numbers.
A card must pass the Luhn check and an IP address have parts up to 255. Two further
kinds need more evidence than their form: bank account numbers (IBAN), confirmed by
their mod-97 checksum, and phone numbers without a country code, which count only when
a word such as "phone" stands nearby. Every span has a score: the weight of its kind,
raised by nearby context words.

All patterns take time in proportion to the text, also on long runs of one character.
"""

from __future__ import annotations

import re
from bisect import bisect

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "local_phone")
BASE_KINDS = KINDS[:4]

#: Score of a confirmed span of each kind, what a context word adds, and the least score reported.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "local_phone": 0.3}
CONTEXT_BONUS, LEAST_SCORE, CONTEXT_REACH = 0.3, 0.5, 40

#: Words in English, French, German and Spanish that announce a kind.
CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|mail|courriel|correo)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|adresse|host|server|serveur|servidor)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|credit|carte|karte|kreditkarte|tarjeta)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|call|mobile|fax|telefon|téléphone|teléfono|anruf)\b", re.I),
    "iban": re.compile(r"\b(?:iban|account|bank|konto|compte|cuenta)\b", re.I),
}
CONTEXT["local_phone"] = CONTEXT["phone"]

#: Characters of an account number by the country code it starts with.
IBAN_LENGTHS = {
    code: length
    for length, codes in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for code in codes.split()
}

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))")
_WORD_END = re.compile(r"(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]++(?:[ ().-]{1,2}[0-9]++){1,5}")


def luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod_97(account: str) -> bool:
    """The checksum of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> list[tuple[int, int]]:
    """Addresses, found from each ``@`` outwards, so that long words cost nothing."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL_PART.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        at = text.find("@", max(at + 1, free))
    return found


def _ibans(text: str) -> list[tuple[int, int]]:
    """Account numbers, each cut to its country's length, so that words behind it do not count.

    For a country without a known length it is the longest run of whole words that
    passes the checksum."""
    found, free = [], 0
    for m in _IBAN.finditer(text):
        start, end = m.span(1)
        if start < free:
            continue
        ends = [at + 1 for at in range(start, end) if text[at] != " "]
        length = IBAN_LENGTHS.get(text[start : start + 2])
        for stop in ends[length - 1 : length] if length else ends[:13:-1]:
            if _WORD_END.match(text, stop) and mod_97(text[start:stop].replace(" ", "")):
                free = stop
                found.append((start, stop))
                break
    return found


def find_spans(text: str) -> list[tuple[int, int, str, float]]:
    """Start, end, kind and score of all personal data, in order of start and kind."""
    found = [(*span, "email") for span in _emails(text)]
    if re.search("[0-9]", text):
        found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
        if "+" in text:
            found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
        found += [(*span, "iban") for span in _ibans(text)]
        taken = sorted(span[:2] for span in found)
        for m in _LOCAL_PHONE.finditer(text):
            before = bisect(taken, (m.end() - 1, len(text)))
            if 7 <= len(_digits(m[0])) <= 12 and not any(end > m.start() for _, end in taken[max(0, before - len(KINDS)) : before]):
                found.append((*m.span(), "local_phone"))
    scored = []
    for start, end, kind in sorted(found, key=lambda s: (s[0], KINDS.index(s[2]))):
        near = text[max(0, start - CONTEXT_REACH) : start] + " " + text[end : end + CONTEXT_REACH]
        score = min(1.0, SCORES[kind] + CONTEXT_BONUS * bool(CONTEXT[kind].search(near)))
        if score >= LEAST_SCORE:
            scored.append((start, end, kind, round(score, 2)))
    return scored


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data of each whole text, one row per input row.

    Returns ``doc_id`` and ``spans``, an array of ``start`` and ``end`` (code points, end
    exclusive), ``kind`` and ``score``. Null and empty texts have none; spans of different
    kinds may overlap; other columns are ignored."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("score", pa.float64())]))

    def search(batches):
        names = ("start", "end", "kind", "score")
        for batch in batches:
            spans = [[dict(zip(names, span)) for span in find_spans(text.as_py() or "")] for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        search, "doc_id long, spans array<struct<start: long, end: long, kind: string, score: double>>"
    )


def personal_data_summary(documents: DataFrame) -> DataFrame:
    """Counts per kind and the spans as text, ``kind:start:end`` joined by commas."""

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return find_personal_data(documents).select(
        "doc_id", *map(number, BASE_KINDS), F.sha2(F.encode(joined(base), "UTF-8"), 256).alias("base_sha256"), joined(spans).alias("spans"),
        F.transform(spans, lambda s: s["score"]).alias("scores"),
    )
