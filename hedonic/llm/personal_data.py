"""Personal data and secrets in texts: regular expressions, checksums and context words.

A regular expression proposes spans for each kind of data, a validator confirms
or drops each of them (Luhn for payment cards, mod-97 for bank accounts, digit
counts and value ranges for the rest), and words shortly before a span raise its
score. Everything is a column expression, so texts never leave the JVM.

Odd rows: a null text is an empty text and has no spans; repeated rows each get
their own result; other columns are passed through untouched by :func:`redact`
and left out by :func:`find_spans`. Spans of different kinds may overlap.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: how it is proposed, confirmed and scored.

    ``hint`` is a cheap test that a text can hold the kind at all. ``score`` is
    what a confirmed span gets; a context word within ``CONTEXT_CHARS`` before it
    adds ``CONTEXT_BONUS``. Spans below ``MIN_SCORE`` are dropped.
    """

    name: str
    pattern: str
    hint: str
    score: float
    context: str


CONTEXT_CHARS = 48
CONTEXT_BONUS = 0.3
MIN_SCORE = 0.5

# How many characters a bank account has in all, by the country code it starts with.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
# The length ends the match, so that a capital or a digit after the account is not taken for a part of it.
ACCOUNT = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
                   for length, codes in ACCOUNT_LENGTHS.items())

# Keys that services issue with a mark of their own, signed web tokens, private keys, and long
# values with a digit that are assigned to a name such as api_key.
SECRET = "|".join((
    r"(?<![A-Za-z0-9])(?:A(?:KIA|SIA)[0-9A-Z]{16}(?![0-9A-Za-z])|AIza[0-9A-Za-z_-]{35}|gh[opsru]_[0-9A-Za-z]{36,}+"
    r"|github_pat_[0-9A-Za-z_]{22,}+|glpat-[0-9A-Za-z_-]{20,}+|xox[abprs]-[0-9A-Za-z-]{10,}+|sk_(?:live|test)_[0-9A-Za-z]{16,}+"
    r"|sk-[0-9A-Za-z_-]{20,}+|eyJ[0-9A-Za-z_-]{13,}+\.eyJ[0-9A-Za-z_-]{8,}+\.[0-9A-Za-z_-]{8,}+)",
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[0-9A-Za-z+/=\s]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    r"(?<=(?i:key|secret|token|password)[\"']?[ ]{0,2}[:=][ ]{0,2}[\"']?)(?=[A-Za-z+/_-]{0,40}[0-9])[0-9A-Za-z+/_-]{16,}+=*+",
))

# Quantifiers are possessive where the next character class cannot give anything
# back: the matches stay the same, and a long run of digits or letters costs
# linear time and no stack. An address may start where the one before it ended.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", 0.9, r"e-?mail|contact|write to"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", 0.6, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", r"[0-9]", 0.8, r"card|visa|master|credit|debit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", 0.7, r"phone|call|tel\b|mobile|fax"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{ACCOUNT})(?![A-Za-z0-9])", r"[A-Z]{2}[0-9]{2}",
         0.8, r"iban|bank|account|transfer"),
    Kind("tax_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"[0-9]-[0-9]{2}-[0-9]",
         0.3, r"ssn|social security|tax"),
    Kind("secret", SECRET, r"(?<![0-9A-Za-z+/_-])[0-9A-Za-z+/_-]{16}",  # all of them hold a run that long
         0.8, r"key|secret|token|password|credential"),
)
BASE_KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int")
        doubled = F.when(place % 2 == 1, digit * 2).otherwise(digit)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _mod97(account: Column) -> Column:
    """Whether an account number leaves 1 modulo 97 once its letters are numbers (A is 10) and its head is last."""
    compact = F.replace(account, F.lit(" "))
    turned = F.concat(F.substring(compact, F.lit(5), F.length(compact)), F.substring(compact, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.regexp_extract_all(turned, F.lit("."), F.lit(0)), F.lit(0), add) == 1


def _confirmed(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        parts = F.transform(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(999)) <= 255))
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "iban":
        return _mod97(match)
    return F.lit(True)


def _spans_of(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind, in code points, the end exclusive.

    Splitting a text at a pattern and extracting the pattern give alternating
    pieces; adding up their lengths gives every match's position in one pass.
    """
    pieces = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match"))

    def step(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        before = F.substring(text, F.greatest(start - CONTEXT_CHARS, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT_CHARS)))
        score = F.lit(kind.score) + F.when(F.lower(before).rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
        span = F.array(F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"),
                                F.least(score, F.lit(1.0)).alias("score")))
        valid = F.when(piece["match"].isNull(), False).otherwise(_confirmed(kind.name, piece["match"]))
        found = F.when(valid, F.concat(seen["found"], span)).otherwise(seen["found"])
        return F.struct(F.coalesce(end, start).alias("at"), found.alias("found"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))
    found = F.aggregate(pieces, none, step)["found"]
    likely = F.filter(found, lambda s: s["score"] >= MIN_SCORE)
    return F.when(text.rlike(kind.hint), likely).otherwise(F.array().cast(SPANS))


def spans(text: Column) -> Column:
    """All confirmed spans of a text: by kind in the order of ``KINDS``, then by start."""
    whole = F.coalesce(text, F.lit(""))
    return F.concat(*[_spans_of(whole, kind) for kind in KINDS])


def find_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``spans`` of each row of ``docs``."""
    return docs.select("doc_id", spans(F.col("text")).alias("spans"))


def redacted(text: Column, found: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one mark."""
    by_start = F.array_sort(F.transform(found, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        mark = F.concat(done["out"], gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], mark).otherwise(done["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(by_start, start, step,
                       lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by marks such as ``[EMAIL]``.

    Texts without a span, null ones included, stay as they are. ``n_chars``, where
    there is one, follows the new text.
    """
    # One pass through an array of one element binds the spans, so that they are found once.
    found = F.array(spans(F.col("text")))
    clean = F.transform(found, lambda s: F.when(F.size(s) > 0, redacted(F.col("text"), s)).otherwise(F.col("text")))
    out = docs.withColumn("text", clean[0])
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts of the base kinds, a digest of their spans, and all spans as text."""
    found = find_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def listed(items: Column) -> Column:
        return F.array_join(F.transform(items, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
