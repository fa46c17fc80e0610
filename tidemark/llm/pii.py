"""Finding personal data in texts.

Patterns propose spans, checks confirm them (value ranges, the Luhn sum of card
numbers, the mod-97 sum of bank account numbers), and telling words shortly
before a span raise its score.  Kinds that no checksum confirms, such as social
security numbers, count only with such a word.  All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.spans import SPANS, count_of, joined, spans
from tidemark.sources.tables import read_table

# The looks behind keep a long run of characters from being tried from each of
# its places: all of them lead to the same end.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z][0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])"
SSN = r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])"

IP_VALUES = r"\A0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}\z"

#: Words that make a kind likelier when they stand before the span.
CONTEXT = {
    "email": "mail|contact|address",
    "ip": r"\bip\b|host|server|address|login",
    "card": "card|visa|credit|payment|account",
    "phone": "phone|call|tel|mobile|fax|contact",
    "iban": "iban|bank|account|konto|transfer",
    "ssn": r"\bssn\b|social security|tax id",
}
CHECKED, MATCHED, NEARBY = 0.8, 0.5, 0.2
MIN_SCORE = 0.5


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(text: Column) -> Column:
    """Whether the digits of ``text`` pass the Luhn sum."""
    digits = F.split(F.reverse(_digits(text)), "")
    values = F.transform(digits, lambda d, i: (F.ascii(d) - 48) * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def mod97(text: Column) -> Column:
    """Whether an account number's letters and digits leave 1 when divided by 97."""
    plain = F.regexp_replace(text, r"\x20", "")
    turned = F.split(F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4))), "")
    codes = F.transform(turned, lambda c: F.ascii(c) - F.when(c >= "A", 55).otherwise(48))
    return F.aggregate(codes, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


def _score(kind: str, base: float, valid: Column, before: Column) -> Column:
    near = F.lower(before).rlike(CONTEXT[kind])
    score = F.lit(base) + F.when(near, NEARBY).otherwise(0.0)
    return F.when(valid, F.when(score >= MIN_SCORE, score))


def personal_data(text: Column) -> Column:
    """All spans of personal data in ``text``; a null text has none.

    Kinds: email, ip, card, phone, iban, ssn.  Spans of one kind don't overlap;
    those of different kinds may.
    """
    text = F.coalesce(text, F.lit(""))
    return F.concat(
        spans(text, EMAIL, "email", 0, lambda hit, near: _score("email", MATCHED, F.lit(True), near), "@"),
        spans(text, IP, "ip", 1, lambda hit, near: _score("ip", MATCHED, hit.rlike(IP_VALUES), near), r"[0-9]\.[0-9]"),
        spans(text, CARD, "card", 2, lambda hit, near: F.when(
            F.length(_digits(hit)).between(14, 19), _score("card", CHECKED, luhn(hit), near)), "[0-9]"),
        spans(text, PHONE, "phone", 3, lambda hit, near: _score(
            "phone", MATCHED, F.length(_digits(hit)).between(10, 15), near), r"\+[0-9]"),
        spans(text, IBAN, "iban", 4, lambda hit, near: _score("iban", CHECKED, mod97(hit), near), "[A-Z][0-9]{2}"),
        spans(text, SSN, "ssn", 5, lambda hit, near: _score("ssn", MATCHED - NEARBY, F.lit(True), near), "[0-9]-[0-9]"),
    ).cast(SPANS)


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with an array column ``found`` of scored spans, which replaces one of that name."""
    return docs.withColumn("found", personal_data(F.col(text_col)))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the personal data it holds: counts, positions and scores."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    plain = F.filter("found", lambda x: x["rank"] < 4)
    return found.select(
        "doc_id",
        *(count_of(F.col("found"), kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")),
        F.sha2(joined(plain), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
        F.transform(F.array_sort("found"), lambda x: x["score"]).alias("scores"),
    )
