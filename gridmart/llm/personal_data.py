"""Find personal data with patterns, checksums and context, in SQL functions.

Regular expressions propose spans.  Validators then decide: address parts must
be at most 255, card numbers pass the Luhn test, account numbers (IBAN) the
mod-97 test.  An account number is as long as its country prescribes, whatever
follows it, and is looked for at every word, also within a number that fails.  Secrets have no checksum; words such as "password" shortly before
a span raise its score, and only spans with a high enough score count.

The patterns use possessive quantifiers and start only where a run of their
characters starts or the last match ended, so that long texts take linear time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm.texts import read_table

#: Countries by the characters of their account numbers.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{c.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_COUNTRIES.items())

PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Takes one letter, so that the search goes on within the number, which is group 1.
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=((?:{_IBAN})(?![A-Za-z0-9])))[A-Z]",
    "secret": r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{12,}+(?![A-Za-z0-9_+/-])",
}
BASE = ("email", "ip", "card", "phone")
CONTEXT = "(?i)(?:password|passwd|token|secret|api.?key|credential)[^\\n]{0,12}$"
CONTEXT_CHARACTERS = 30
CLOUD_KEY = "^(?:AKIA|ASIA)[A-Z0-9]{16}$"
MIN_SCORE = 0.5


def _matches(kind: str, gaps: Column, values: Column) -> Column:
    """The ``values`` of a kind that pass its test, with their ``start``, which
    follows from the texts between the matches.  Only these are gathered, so a text
    full of other matches takes linear time."""
    def step(acc, x):
        start, value = acc.at + F.length(x.gaps), x["values"]
        taken = F.lit(1) if kind == "iban" else F.length(value)
        match = F.array(F.struct(start.alias("start"), value.alias("value")))
        return F.struct((start + F.when(value.isNull(), 0).otherwise(taken)).alias("at"),
                        F.when(value.isNotNull() & _valid(kind, value), F.concat(acc.found, match)).otherwise(acc.found).alias("found"))
    none = F.array().cast("array<struct<start:int,value:string>>")
    return F.aggregate(F.arrays_zip(gaps.alias("gaps"), values.alias("values")), F.struct(F.lit(0).alias("at"), none.alias("found")), step,
                       lambda acc: acc.found)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))
    def add(total, i):
        d = F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + d - F.when(d > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _mod97(value: Column) -> Column:
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    def add(rest, i):
        n = F.conv(F.substring(turned, i, F.lit(1)), 36, 10).cast("int")
        return (rest * F.when(n > 9, 100).otherwise(10) + n) % 97
    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def _apart(spans: Column) -> Column:
    """``spans`` without those that begin before the end of the last one taken."""
    def add(taken, s):
        return F.when(F.coalesce(F.try_element_at(taken, F.lit(-1)).end <= s.start, F.lit(True)), F.concat(taken, F.array(s))).otherwise(taken)
    return F.aggregate(spans, F.slice(spans, 1, 0), add)


def _mixed(value: Column) -> Column:
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(13, 19), _luhn(value)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    if kind == "iban":
        return _mod97(value)
    return F.lit(True) if kind == "email" else _mixed(value) | value.rlike(CLOUD_KEY)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``found``, which replaces one of this name: an
    array of ``kind``, ``start`` and ``end`` (characters, end exclusive),
    ``value`` and ``score``, by kind as in :data:`PATTERNS`, then start.

    Null and empty texts have none.  Spans of different kinds may overlap.
    """
    out = docs.drop("found", *(f"_{kind}" for kind in PATTERNS))
    text, needs = F.coalesce(F.col("text"), F.lit("")), {"email": "@", "phone": "+", "ip": "."}
    none = F.array().cast("array<string>")
    found = {k: F.regexp_extract_all(text, F.lit(p), F.lit(int(k == "iban"))) for k, p in PATTERNS.items()}
    out = out.withColumns({f"_{k}": F.when(text.contains(needs[k]), v).otherwise(none) if k in needs else v
                           for k, v in found.items()})
    nothing = F.array().cast("array<struct<start:int,value:string>>")
    out = out.withColumns({f"_{k}": F.when(F.size(f"_{k}") > 0, _matches(k, F.split(text, p, -1), F.col(f"_{k}"))).otherwise(nothing)
                           for k, p in PATTERNS.items()})
    spans = []
    for kind in PATTERNS:
        def span(match):
            start, value = match.start, match.value
            score = F.lit(1.0)
            if kind == "secret":
                low = F.greatest(start - CONTEXT_CHARACTERS, F.lit(0))
                near = _mixed(value) & F.substring(text, low + 1, start - low).rlike(CONTEXT)
                score = F.least(F.when(_mixed(value), 0.2).otherwise(0.0) + F.when(near, 0.6).otherwise(0.0)
                                + F.when(value.rlike(CLOUD_KEY), 0.6).otherwise(0.0), F.lit(1.0))
            return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"),
                            value.alias("value"), score.alias("score"))
        valid = F.filter(F.transform(f"_{kind}", span), lambda s: s.score >= MIN_SCORE)
        spans.append(_apart(valid) if kind == "iban" else valid)
    return out.withColumn("found", F.concat(*spans)).drop(*(f"_{kind}" for kind in PATTERNS))


def find_personal_data_job(spark, root: str) -> DataFrame:
    """Counts and places of personal data per document of ``documents``."""
    out = find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return out.select("doc_id", *(count(kind) for kind in BASE),
                      F.sha2(places(F.filter("found", lambda s: s.kind.isin(*BASE))).cast("binary"), 256).alias("base_sha256"),
                      places(F.col("found")).alias("spans"))
