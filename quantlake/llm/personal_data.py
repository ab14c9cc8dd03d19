"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score.

Four kinds are always reported where a plain rule finds them: e-mail addresses, IPv4 addresses,
payment cards (Luhn) and international telephone numbers.  Numbers that stand next to each other
often melt into one match that fails its check.  The groups of digits inside such a match are
then proposed one by one.  Bank accounts (IBAN, mod 97), national telephone numbers and US social
security numbers are proposed as well.  Each of these further spans starts from a score for its
form; words nearby, such as "call" or "order no.", raise or lower it, and only spans from
``LEAST_SCORE`` on are reported.  They never overlap one another or a span of the plain rules.

All searches take time in proportion to the text, however it is made up.  A null or empty text
has no spans.  Rows that repeat give repeated results, a null doc_id stays null, and further
columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Spans that start at the same place are listed in this order.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
LEAST_SCORE = 0.5
#: Characters before and after a span in which context words count.
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20

_SCHEMA = "doc_id long, spans array<struct<kind:string, start:long, stop:long, score:double, plain:boolean>>"
_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64()),
                            ("score", pa.float64()), ("plain", pa.bool_())]))

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_NATIONAL_PHONE = re.compile(r"(?<![0-9+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ /.-])[0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9])")

# Words that make a kind likelier, in English, German, French and Spanish.
CONTEXT = {
    "card": "card credit debit visa mastercard amex karte kreditkarte carte tarjeta",
    "phone": "phone call tel telephone mobile cell fax whatsapp telefon anrufen handy téléphone appeler teléfono llamar móvil",
    "iban": "iban account bank konto compte cuenta",
    "ssn": "ssn social security",
}
# Words before numbers that are no personal data.
NUMBERING = "order invoice isbn issn version build serial part item no nr bestellung rechnung commande facture pedido factura"
_NEAR = {k: re.compile(rf"\b(?:{'|'.join(w.split())})\b", re.I) for k, w in {**CONTEXT, "": NUMBERING}.items()}


class Span(NamedTuple):
    kind: str
    start: int
    stop: int
    score: float
    plain: bool


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    twice = digits[-2::-2].translate(str.maketrans("0123456789", "0246813579"))
    return (sum(map(int, digits[::-2])) + sum(map(int, twice))) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Whether the two check digits of an IBAN are right."""
    plain = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        local = _LOCAL_PART.match(text[free:at][::-1])
        domain = _DOMAIN.match(text, at + 1) if local else None
        free = at + 1
        if domain:
            yield at - local.end(), domain.end()
            free = domain.end()
        at = text.find("@", at + 1)


def _only_digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _card_parts(groups: list[re.Match]) -> Iterator[tuple[int, int]]:
    """Card numbers among groups of digits: one group, or several written as on a card."""
    sizes = [g.end() - g.start() for g in groups]
    i = 0
    while i < len(groups):
        step = 1
        for n in (1, 3, 4, 5) if sizes[i] == 4 else (1,):
            part = groups[i:i + n]
            if len(part) == n and 14 <= sum(sizes[i:i + n]) <= 19 and passes_luhn("".join(g[0] for g in part)):
                yield part[0].start(), part[-1].end()
                step = n
                break
        i += step


def _phone_part(groups: list[re.Match]) -> Iterator[tuple[int, int]]:
    """The first groups of digits that make up a whole telephone number."""
    n = 0
    for g in groups:
        n += len(g[0])
        if n >= 10:
            if n <= 15:
                yield groups[0].start() - 1, g.end()
            return


def _context(text: str, kind: str, start: int, stop: int) -> float:
    before, after = text[max(0, start - CONTEXT_BEFORE):start], text[stop:stop + CONTEXT_AFTER]
    return 0.3 * bool(_NEAR[kind].search(before) or _NEAR[kind].search(after)) - 0.3 * bool(_NEAR[""].search(before))


def find_spans(text: str | None) -> list[Span]:
    """All personal data in a text, by start."""
    if not text:
        return []
    plain = [("email", *s, 0.9) for s in _emails(text)]
    further = []
    if _DIGITS.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in m[0].split(".")):
                plain.append(("ip", *m.span(), 0.7))
        for m in _CARD.finditer(text):
            digits = _only_digits(m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                plain.append(("card", *m.span(), 0.7))
            elif len(digits) > 14:
                further += [("card", *s, 0.6) for s in _card_parts(list(_DIGITS.finditer(text, *m.span())))]
        for m in _PHONE.finditer(text):
            if 10 <= len(_only_digits(m[0])) <= 15:
                plain.append(("phone", *m.span(), 0.8))
            else:
                further += [("phone", *s, 0.7) for s in _phone_part(list(_DIGITS.finditer(text, *m.span())))]
        further += [("iban", *m.span(), 0.9) for m in _IBAN.finditer(text) if passes_mod97(m[0])]
        further += [("ssn", *m.span(), 0.3) for m in _SSN.finditer(text)]
        further += [("phone", *m.span(), 0.2) for m in _NATIONAL_PHONE.finditer(text) if 7 <= len(_only_digits(m[0])) <= 12]
    found = [Span(k, a, b, min(1.0, score + max(0, _context(text, k, a, b) if k in CONTEXT else 0)), True)
             for k, a, b, score in plain]
    scored = (Span(k, a, b, min(1.0, score + _context(text, k, a, b)), False) for k, a, b, score in further)
    return sorted(found + _without_overlaps([s for s in scored if s.score >= LEAST_SCORE], found),
                  key=lambda s: (s.start, KINDS.index(s.kind)))


def _without_overlaps(candidates: list[Span], taken: list[Span]) -> list[Span]:
    """The best-scored candidates that touch neither a taken span nor one another."""
    used = {i for s in taken for i in range(s.start, s.stop)} if candidates else set()
    kept = []
    for s in sorted(candidates, key=lambda s: (-s.score, s.start, KINDS.index(s.kind))):
        places = range(s.start, s.stop)
        if used.isdisjoint(places):
            used.update(places)
            kept.append(s)
    return kept


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document: doc_id and its spans (kind, start, stop in code points, score, plain)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[s._asdict() for s in find_spans(t.as_py())] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, _TYPE)], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _SCHEMA)
