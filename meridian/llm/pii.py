"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything runs as Spark expressions.  A text is split at a pattern's matches, and
the lengths of the parts give the matches' places in characters.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.session import read_table

CONTEXT_CHARS = 40  # text before a match that may speak for it
CONTEXT_BONUS = 0.4
IBAN_COUNTRIES = {  # by the length of their account numbers, spaces left out
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}


def _digits(match: Column) -> Column:
    return F.char_length(F.regexp_replace(match, "[^0-9]", ""))


def is_ip(match: Column) -> Column:
    part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return match.rlike(rf"^{part}(?:\.{part}){{3}}$")


def is_card(match: Column) -> Column:
    return _digits(match).between(16, 19) & F.call_function("luhn_check", F.regexp_replace(match, "[^0-9]", ""))


def is_phone(match: Column) -> Column:
    return _digits(match).between(8, 15)


def is_iban(match: Column) -> Column:
    """Whether the number formed by moving the first four characters to the end, letters as 10 to 35, is 1 mod 97."""
    compact = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substr(compact, F.lit(5)), F.substring(compact, 1, 4))
    value = F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), lambda rest, c: F.when(
        c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97))
    return value == 1


def _iban_pattern() -> str:
    """Account numbers of exactly their country's length, so that capitals and digits after one stay outside."""
    lengths = "|".join(rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
                       for length, codes in IBAN_COUNTRIES.items())
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{lengths})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """``pattern`` finds leftmost non-overlapping matches and never backtracks through a long run of characters;
    matches that fail ``confirm`` are dropped.  A match is reported from a score of ``least`` on."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    least: float = 0.0


# A match starts where a run of its characters starts or where the match before ended (\G), which is where the
# leftmost match starts anyway; the possessive "++" takes runs that the rest of the pattern could not share.
BASE_KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.6, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", is_ip, 0.5, "address|host|server|ip"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){15,}+", is_card, 0.6, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", is_phone, 0.5, "phone|tel|call|mobile|fax"),
)
MORE_KINDS = (
    Kind("iban", _iban_pattern(), is_iban, 0.6, "iban|account|bank"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: F.lit(True), 0.4,
         "ssn|social|security|insurance", least=0.7),
)


def _spans(text: Column, matches: Column, kind: Kind) -> Column:
    """``array<struct<kind, start, end, score>>`` of the confirmed matches, ``end`` exclusive."""
    found = "array<struct<kind:string,start:int,end:int,score:double>>"
    gaps = F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(matches))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["gap"])
        end = start + F.char_length(part["match"])
        near = F.lower(F.right(part["gap"], F.lit(CONTEXT_CHARS))).rlike(kind.context)
        score = F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)
        own = F.array(F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"),
                               score.alias("score")))
        keep = kind.confirm(part["match"]) & (score >= kind.least)
        return F.struct(end.alias("at"), F.when(keep, F.concat(done["spans"], own)).otherwise(done["spans"])
                        .cast(found).alias("spans"))

    none = F.array().cast(found)
    parts = F.arrays_zip(gaps.alias("gap"), matches.alias("match"))
    folded = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(F.size(matches) > 0, folded).otherwise(none)


def find_personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "spans",
                       kinds: Sequence[Kind] = BASE_KINDS + MORE_KINDS) -> DataFrame:
    """``docs`` with ``spans_col``, the personal data in each whole text: kind, start, end (in characters,
    exclusive) and score, by kind as listed and then by start.  Spans of different kinds may overlap.
    Null and empty texts have none."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    proposed = docs.select("*", *[F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)).alias(f"_pii_{k.name}")
                                  for k in kinds])
    spans = F.concat(*[_spans(text, F.col(f"_pii_{k.name}"), k) for k in kinds])
    return proposed.select(*docs.columns, spans.alias(spans_col))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in ``text_col`` replaced by its kind in brackets, as in ``[email]``.

    Overlapping spans become one, named for the first.  A null text stays null."""
    text = F.col(text_col)
    by_place = F.array_sort(F.transform("_spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def step(done: Column, span: Column) -> Column:
        apart = span["start"] >= done["at"]
        more = F.array(F.substring(text, done["at"] + 1, span["start"] - done["at"]),
                       F.concat(F.lit("["), span["kind"], F.lit("]")))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(apart, F.concat(done["parts"], more)).otherwise(done["parts"])
                        .cast("array<string>").alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate(by_place, start, step, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substr(text, done["at"] + 1)))
    found = find_personal_data(docs, text_col, "_spans")
    return found.select(*[(F.when(F.size("_spans") > 0, masked).otherwise(text) if c == text_col else F.col(c)).alias(c)
                          for c in docs.columns])


def _of_kinds(*names: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*names))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: counts of the base kinds, and all spans as ``kind:start:end`` lists."""
    names = [kind.name for kind in BASE_KINDS]
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    counts = [F.size(_of_kinds(name)).cast("bigint").alias(f"n_{name}") for name in names]
    return found.select("doc_id", *counts, F.sha2(_listed(_of_kinds(*names)), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
