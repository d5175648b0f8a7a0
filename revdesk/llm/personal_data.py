"""Find personal data: patterns propose spans, checksums confirm them, nearby words adjust their score.

All work is done by column expressions.  Matching a pattern gives the matches
in order; splitting at it gives the texts between them, so running sums of
both lengths place every match, and the ends of the texts between are its
context.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
LEAST_SCORE = 0.5
_SPAN = "array<struct<start:int,kind_no:int,end:int,kind:string,score:double>>"


class Finder(NamedTuple):
    """A pattern, the check its matches must pass, and the score before context.

    ``hint`` is a string that every match holds; texts without it are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    hint: str = ""


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digits_between(least: int, most: int) -> Callable[[Column], Column]:
    return lambda match: F.length(_digits(match)).between(least, most)


def _is_card(least: int, most: int) -> Callable[[Column], Column]:
    return lambda match: _digits_between(least, most)(match) & F.call_function("luhn_check", _digits(match))


def _is_ip(match: Column) -> Column:
    return F.regexp_like(match, F.lit(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$"))


def _is_iban(match: Column) -> Column:
    """The first four characters moved to the end, letters as 10 to 35, leave 1 modulo 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    code = lambda c: F.when(c < "A", F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    step = lambda acc, c: (acc * F.when(c < "A", 10).otherwise(100) + code(c)) % 97
    turned = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    return F.length(plain).between(15, 34) & (F.aggregate(F.split(turned, "(?!^)(?!$)"), F.lit(0), step) == 1)


#: The base kinds.  Look-behinds and possessive repeats keep the leftmost longest matches and make long runs linear.
BASE = (
    Finder("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), 0.9, "@"),
    Finder("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip, 0.8, "."),
    Finder("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])", _is_card(14, 19), 0.8),
    Finder("phone", r"\+[0-9][ ().0-9-]+[0-9]", _digits_between(10, 15), 0.8, "+"),
)
#: Further spans: numbers that stand beside other digits, local phone numbers near a telling word, and bank accounts.
MORE = (
    Finder("card", r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])", _is_card(16, 16), 0.7),
    Finder("phone", r"\+[0-9]{1,3}[ .-]?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])", _digits_between(10, 15), 0.7, "+"),
    Finder("phone", r"(?<![0-9+(.-])(?<![0-9] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])", _digits_between(10, 10), 0.3),
    Finder("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", _is_iban, 0.9),
)
KINDS = ("email", "ip", "card", "phone", "iban")
#: Words near a span that make its kind likelier; words that tell of numbers of another sort.
TELLING = {
    "email": "e-?mail|contact|write",
    "ip": r"\bip\b|address|server|host",
    "card": "card|credit|visa|payment",
    "phone": "phone|call|mobile|fax|contact|whatsapp",
    "iban": "iban|bank|account|transfer",
}
OTHER_SORT = "version|invoice|order no|isbn|serial|part no"


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_<kind> per base kind, base_sha256, spans, found) of every row of ``docs``.

    ``base_sha256`` is the SHA-256 of the base spans and ``spans`` lists all
    spans, both as kind:start:end in code points, end exclusive, joined by
    commas in order of start and kind.  ``found`` holds the same spans with
    their scores.  Base spans are always reported, further ones from a score of
    ``LEAST_SCORE`` on.  Null and empty texts have no spans.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    names = {}
    for group, finders in (("base", BASE), ("more", MORE)):
        for i, finder in enumerate(finders):
            names[f"{group}_{i}"] = finder
    has = lambda f: F.contains("text", F.lit(f.hint)) if f.hint else F.lit(True)
    matches = {f"m_{n}": F.when(has(f), F.regexp_extract_all("text", F.lit(f.pattern), F.lit(0))) for n, f in names.items()}
    gaps = {f"g_{n}": F.when(F.size(f"m_{n}") > 0, F.split("text", f.pattern)) for n, f in names.items()}
    rows = rows.withColumns(matches).withColumns(gaps)
    rows = rows.select("id", *(_spans(f, f"m_{n}", f"g_{n}").alias(n) for n, f in names.items()))
    joined = lambda group: F.flatten(F.array(*(n for n in names if n.startswith(group))))
    rows = rows.select("id", F.array_sort(joined("base")).alias("base"), joined("more").alias("more"))
    place = lambda s: F.struct(s["start"], s["kind_no"], s["end"])
    new = F.filter("more", lambda s: (s["score"] >= LEAST_SCORE) & ~F.array_contains(F.transform("base", place), place(s)))
    rows = rows.withColumn("found", F.when(F.size("more") > 0, F.array_sort(F.array_distinct(F.concat("base", new)))).otherwise(F.col("base")))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.select(
        F.col("id").alias(id_col), *(count(f.kind) for f in BASE), F.sha2(text("base"), 256).alias("base_sha256"), text("found").alias("spans"), "found"
    )


def _spans(finder: Finder, matches: str, gaps: str) -> Column:
    """The valid matches of one pattern with their places and scores."""
    near = lambda i: F.lower(F.concat(F.right(F.get(gaps, i), F.lit(CONTEXT_CHARS)), F.lit(" "), F.left(F.get(gaps, i + 1), F.lit(CONTEXT_CHARS))))
    told = lambda i, words: F.regexp_like(near(i), F.lit(words)).cast("double")
    score = lambda i: F.lit(finder.score) + 0.3 * told(i, TELLING[finder.kind]) - 0.3 * told(i, OTHER_SORT)
    parts = F.transform(
        matches,
        lambda m, i: F.struct(F.length(F.get(gaps, i)).alias("skip"), F.length(m).alias("size"), finder.is_valid(m).alias("valid"), score(i).alias("score")),
    )
    span = lambda acc, p: F.struct(
        (acc["at"] + p["skip"]).alias("start"),
        F.lit(KINDS.index(finder.kind)).alias("kind_no"),
        (acc["at"] + p["skip"] + p["size"]).alias("end"),
        F.lit(finder.kind).alias("kind"),
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), p["score"])).alias("score"),
    )
    empty = F.array().cast(_SPAN)
    step = lambda acc, p: F.struct(
        (acc["at"] + p["skip"] + p["size"]).alias("at"), F.when(p["valid"], F.concat(acc["spans"], F.array(span(acc, p)).cast(_SPAN))).otherwise(acc["spans"]).alias("spans")
    )
    placed = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step)["spans"]
    return F.when(F.size(matches) > 0, placed).otherwise(empty)
