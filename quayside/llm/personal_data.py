"""Personal data in texts: patterns propose, checksums confirm, context scores.

Everything is built from column functions, so texts never leave the engine.
Each pattern starts only where a run of its characters starts and never gives
characters back, so the time for a text grows with its length alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``score`` is the trust in a confirmed span; ``context`` words within 40
    characters before it add ``CONTEXT_GAIN``. Spans below ``MIN_SCORE`` are
    not reported.
    """

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str


CONTEXT_CHARS, CONTEXT_GAIN, MIN_SCORE = 40, 0.3, 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    return F.call_function("luhn_check", _digits(value))


def _mod_97(value: Column) -> Column:
    """ISO 7064: first four characters moved to the end, letters as 10 to 35, remainder 1."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(step(rest, c))) == 1


#: Countries by the length of their account numbers.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers of each country's own length, so that no word after one is taken into it."""

    def rest(length: int) -> str:
        fours, odd = divmod(length - 4, 4)
        return f"(?: ?[A-Z0-9]{{4}}){{{fours}}}" + (f" ?[A-Z0-9]{{{odd}}}" if odd else "")

    each = (f"(?:{names.replace(' ', '|')})[0-9]{{2}}{rest(length)}" for length, names in _IBAN_COUNTRIES.items())
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(each)})(?![A-Za-z0-9])"


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        0.9,
        "mail|contact|write",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(rf"\A{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}\z"),
        0.6,
        "ip|address|host|server",
    ),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
        _luhn,
        0.7,
        "card|visa|credit|pay",
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_digits(value)).between(9, 15),
        0.7,
        "phone|call|tel|mobile",
    ),
    Kind(
        "iban",
        _iban_pattern(),
        _mod_97,
        0.8,
        "iban|account|bank",
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda value: ~value.rlike(r"\A(?:000|666|9)|-00-|-0000\z"),
        0.3,
        "ssn|social security",
    ),
)


def _scored(kind: Kind, value: Column, before: Column) -> Column:
    near = F.lower(F.right(before, F.lit(CONTEXT_CHARS))).rlike(rf"(?:^|[^a-z])(?:{kind.context})")
    score = F.least(F.lit(1.0), F.lit(kind.score) + F.when(near, CONTEXT_GAIN).otherwise(0.0))
    return F.when(kind.confirmed(value), score).otherwise(0.0)


def _cut(text: Column, kind: Kind) -> Column:
    """The text as an array: what precedes each match, the match, and its score; last the rest."""
    between = F.split(text, kind.pattern, -1)
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return F.zip_with(
        between,
        found,
        lambda before, value: F.struct(
            before.alias("before"), value.alias("value"), F.when(value.isNotNull(), _scored(kind, value, before)).alias("score")
        ),
    )


def _spans(text: Column, kind: Kind) -> Column:
    nothing = "array<struct<kind:string,start:int,end:int,score:double>>"

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["before"])
        end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), piece["score"].alias("score"))
        more = F.when(piece["score"] >= MIN_SCORE, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), more.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(nothing).alias("spans"))
    walked = F.aggregate(_cut(text, kind), start, add, lambda state: state["spans"])
    return F.when(text.rlike(kind.pattern), walked).otherwise(F.array().cast(nothing))


def personal_data(text: Column | str) -> Column:
    """Spans of personal data: ``kind``, ``start``, ``end`` (code points, end exclusive), ``score``.

    Ordered by kind as in ``KINDS``, then by start. Matches of one kind never
    overlap; a match that its checksum or length refuses is dropped. Null and
    empty texts have none.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.concat(*(_spans(text, kind) for kind in KINDS))


def redacted(text: Column | str) -> Column:
    """The text with each confirmed span replaced by its kind, as ``[EMAIL]``; null stays null."""
    text = F.col(text) if isinstance(text, str) else text
    for kind in KINDS:
        # A lambda's argument is worked out once, however often the lambda names it.
        text = F.transform(F.array(text), _redacted_kind(kind))[0]
    return text


def _redacted_kind(kind: Kind) -> Callable[[Column], Column]:
    def redact(text: Column) -> Column:
        shown = F.array_join(F.transform(_cut(text, kind), _masked(kind)), "")
        return F.when(text.rlike(kind.pattern), shown).otherwise(text)

    return redact


def _masked(kind: Kind) -> Callable[[Column], Column]:
    mark = F.lit(f"[{kind.name.upper()}]")

    def shown(piece: Column) -> Column:
        value = F.when(piece["score"] >= MIN_SCORE, mark).otherwise(F.coalesce(piece["value"], F.lit("")))
        return F.concat(piece["before"], value)

    return shown
