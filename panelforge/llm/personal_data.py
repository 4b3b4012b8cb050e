"""Personal data in texts: patterns propose spans, checks confirm them, nearby words weigh in.

Everything is a Spark SQL expression over one row. The patterns match what their plain forms would,
but never scan a run of characters twice, so an unbroken text of any length takes linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEARBY = 40  # characters before and after a span in which context words count
SCORE_LIMIT = 0.5
CONTEXT_BONUS = 0.3
BLOCK_BITS = 8
ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPAN = "array<struct<start:int,end:int,text:string>>"
ACCOUNT_COUNTRIES = {  # by length without spaces: registered countries and those that use the form unregistered
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV", 22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU"}
ACCOUNT = "|".join(rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}+(?![A-Za-z0-9])"
                   for length, countries in ACCOUNT_COUNTRIES.items())


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _digits_between(text: Column, least: int, most: int) -> Column:
    return F.length(_digits(text)).between(least, most)


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def part(place: Column) -> Column:
        digit = digits.substr(-place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return _sum(F.transform(F.sequence(F.lit(1), F.length(digits)), part)) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an account number without spaces has a remainder of 1 by ISO 7064 mod 97-10."""
    def step(rest: Column, place: Column) -> Column:
        at = (place + 3) % F.length(account) + 1
        value = F.instr(F.lit(ALPHABET), account.substr(at, F.lit(1))) - 1
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(account)), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``sign`` must occur in a text for ``pattern`` to match there.

    A span is the pattern's group ``group``. One that looks ahead can reach beyond the match, so
    that a span that turns out invalid doesn't hide another that begins inside it."""

    name: str
    sign: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    group: int = 0


KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda text: F.lit(True), 0.7, "mail|contact|write|kontakt|correo|courriel"),
    Kind("ip", ".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
         lambda text: ~text.rlike(r"(?<![0-9])0*+(?:[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])"),
         0.6, "address|host|server|client|login|adresse"),
    Kind("card", "", r"[0-9](?:[\x20-]?[0-9])++",
         lambda text: F.when(_digits_between(text, 12, 19), _let(_digits(text), luhn))
         .otherwise(False), 0.7, "card|credit|debit|visa|payment|karte|carte|tarjeta"),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda text: _digits_between(text, 9, 15), 0.6, "phone|tel|call|fax|mobil|whatsapp"),
    Kind("iban", "", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=({ACCOUNT}))[A-Z]{{2}}[0-9]{{2}}",
         lambda text: _let(F.replace(text, F.lit(" "), F.lit("")), mod_97), 0.7,
         "iban|account|bank|konto|compte|cuenta", group=1),
    Kind("ssn", "-", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         lambda text: F.lit(True), 0.3, "ssn|social|security|insurance"),
)


def _matches(text: Column, pattern: str, group: int) -> Column:
    """A group of all matches with their places in code points: the lengths of matches and of what lies
    between them, summed up in blocks so that many matches take little time."""
    def placed(found: Column) -> Column:
        hits, gaps, steps = found["hits"], found["gaps"], found["steps"]
        block = 1 << BLOCK_BITS
        sums = F.transform(F.sequence(F.lit(0), F.shiftright(F.size(hits) - 1, BLOCK_BITS)),
                           lambda b: _sum(F.slice(steps, b * block + 1, F.lit(block))))

        def place(sums: Column) -> Column:
            def span(hit: Column, i: Column) -> Column:
                whole = F.shiftright(i, BLOCK_BITS)
                start = (_sum(F.slice(sums, F.lit(1), whole)) + F.length(gaps[i])
                         + _sum(F.slice(steps, whole * block + 1, i % block)))
                return _let(start, lambda start: F.struct(
                    start.alias("start"), (start + F.length(hit)).alias("end"), hit.alias("text")))

            return F.transform(found["spans"], span)

        return _let(sums, place)

    def split(hits: Column) -> Column:
        steps = lambda gaps: F.zip_with(
            hits, gaps, lambda hit, gap: F.coalesce(F.length(hit), F.lit(0)) + F.length(gap))
        return F.when(F.size(hits) > 0, _let(F.split(text, pattern, -1), lambda gaps: _let(
            F.struct(hits.alias("hits"), gaps.alias("gaps"), steps(gaps).alias("steps"),
                     (every(group) if group else hits).alias("spans")), placed)))

    every = lambda group: F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    found = _let(every(0), split)
    return F.coalesce(found, F.array().cast(SPAN))


def _spans(text: Column, rank: int, kind: Kind) -> Column:
    def scored(span: Column) -> Column:
        before = F.greatest(span["start"] - NEARBY, F.lit(0))
        around = F.concat_ws(" ", text.substr(before + 1, span["start"] - before),
                             text.substr(span["end"] + 1, F.lit(NEARBY)))
        bonus = F.when(F.lower(around).rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(span["start"].alias("start"), F.lit(rank).alias("rank"),
                        F.lit(kind.name).alias("kind"), span["end"].alias("end"),
                        span["text"].alias("text"), (F.lit(kind.score) + bonus).alias("score"))

    spans = F.transform(F.filter(_matches(text, kind.pattern, kind.group),
                                 lambda span: kind.valid(span["text"])), scored)
    likely = F.filter(spans, lambda span: span["score"] >= SCORE_LIMIT)
    return F.when(F.contains(text, F.lit(kind.sign)), likely)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``.

    A span has ``start`` and ``end`` (code points, end exclusive), ``rank`` and ``kind`` (see
    ``KINDS``), ``text`` and ``score``; spans are in the order of start and rank, and those of
    different kinds may overlap. Spans below ``SCORE_LIMIT`` are left out, which befalls only kinds
    without a checksum or a clear form. Null and empty texts have no spans."""
    text = F.coalesce("text", F.lit(""))
    found = F.filter(F.array(*(_spans(text, i, kind) for i, kind in enumerate(KINDS))),
                     lambda spans: spans.isNotNull())
    return docs.select("doc_id", F.array_sort(F.flatten(found)).alias("spans"))
