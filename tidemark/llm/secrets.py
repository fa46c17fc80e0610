"""Finding secrets: known forms by pattern, unknown ones by how random they look.

Two character Markov models, one of random strings and one of ordinary
identifiers, give the likelihood of each next character.  A long string whose
characters are far likelier under the first is taken for a key or a password.
The models are counted from labelled samples.  All of it is column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.spans import SPANS, apart_from, count_of, joined, spans
from tidemark.sources.tables import read_table

ASSIGNED = (
    r"(?=[PpSsTtAa])(?i:(password|passwd|secret|token|api_?key))"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = r"AKIA[A-Z0-9]+"
# The looks behind let a run of characters be tried from its first place only.
HEX = r"[0-9a-f](?<![0-9a-f]{2})[0-9a-f]{15,}+"
#: Strings that the Markov models judge.
CANDIDATE = r"[A-Za-z0-9+/_=-](?<![A-Za-z0-9+/_=-]{2})[A-Za-z0-9+/_=-]{19,}+"
IDENTIFIER = r"[A-Za-z_]{6,}"

#: Documents that the models are counted from by default, spread over the table by hash.
TRAINING_DOCS = 3_000
#: Mean log-likelihood ratio of a character from which a string counts as random.
MIN_RATIO = 0.7
_CHARS = 128


def known_secrets(text: Column) -> Column:
    """Spans of assigned values of 12 or more characters, access keys of 18 or more, and hex runs of 16 or more."""
    found = F.lit(1.0)
    return F.concat(
        spans(text, ASSIGNED, "assign", 0, lambda hit, _: F.when(
            F.length(F.regexp_extract(hit, ASSIGNED, 2)) >= 12, found), "[:=]"),
        spans(text, ACCESS_KEY, "access", 1, lambda hit, _: F.when(F.length(hit) >= 18, found), "AKIA"),
        spans(text, HEX, "hex", 2, lambda hit, _: found),
    ).cast(SPANS)


def labelled_strings(docs: DataFrame, limit: int = TRAINING_DOCS, text_col: str = "text") -> DataFrame:
    """Training strings (value, secret) out of about ``limit`` documents.

    Values in the known forms of secrets are the positive samples, words of
    letters the negative ones.
    """
    share = min(1.0, limit / max(docs.count(), 1))
    text = F.col(text_col)
    some = docs.where(F.pmod(F.xxhash64(text), F.lit(1 << 20)) < int(share * (1 << 20)))
    secret = F.concat(
        F.regexp_extract_all(text, F.lit(ASSIGNED), F.lit(2)),
        F.regexp_extract_all(text, F.lit(ACCESS_KEY), F.lit(0)),
        F.regexp_extract_all(text, F.lit(HEX), F.lit(0)),
    )
    plain = F.regexp_extract_all(text, F.lit(rf"(?<![0-9A-Za-z_]){IDENTIFIER}(?![0-9A-Za-z_])"), F.lit(0))
    both = F.array(
        F.struct(F.lit(True).alias("secret"), F.filter(secret, lambda x: F.length(x) >= 12).alias("values")),
        F.struct(F.lit(False).alias("secret"), plain.alias("values")),
    )
    return some.select(F.inline(both)).select("secret", F.explode("values").alias("value"))


def _transitions(value: Column) -> Column:
    """Each pair of neighbouring characters of an ASCII string as one number."""
    codes = F.transform(F.split(value, ""), lambda c: F.least(F.ascii(c), F.lit(_CHARS - 1)))
    return F.zip_with(
        F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: a * _CHARS + b
    )


def markov_ratios(samples: DataFrame) -> list[float]:
    """For each pair of characters, how much likelier the second follows the first in random strings.

    ``samples`` has value (string) and secret (boolean).  The table has 128 x 128
    logarithms.  Without samples of both labels nothing is likelier: all are 0.
    """
    pairs = samples.where("length(value) >= 2").select("secret", F.explode(_transitions(F.col("value"))).alias("pair"))
    counts = {True: [0.0] * _CHARS**2, False: [0.0] * _CHARS**2}
    for row in pairs.where("secret IS NOT NULL").groupBy("secret", "pair").count().collect():
        counts[row["secret"]][row["pair"]] = row["count"]
    if not all(map(any, counts.values())):
        return [0.0] * _CHARS**2
    tables = {}
    for label, cells in counts.items():
        rows = [cells[i : i + _CHARS] for i in range(0, len(cells), _CHARS)]
        total = sum(cells)
        # a character's share overall stands in where a pair was seldom seen
        overall = [(sum(column) + 0.5) / (total + 0.5 * _CHARS) for column in zip(*rows, strict=True)]
        tables[label] = [(n + 5 * p) / (sum(row) + 5) for row in rows for n, p in zip(row, overall, strict=True)]
    return [math.log(a / b) for a, b in zip(tables[True], tables[False], strict=True)]


def find_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text", min_ratio: float = MIN_RATIO) -> DataFrame:
    """``docs`` with an array column ``found`` of scored spans, which replaces one of that name.

    Kinds: assign, access, hex, and random for strings that only the models give
    away.  Spans of known forms come first; random ones never overlap them.  A
    null text has none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")

    def judge(hit: Column, _: Column) -> Column:
        total = F.aggregate(_transitions(hit), F.lit(0.0), lambda acc, pair: acc + F.get(table, pair))
        mean = total / (F.length(hit) - 1)
        return F.when(mean >= min_ratio, mean)

    known = docs.withColumn("found", known_secrets(text)).withColumn("_random", spans(text, CANDIDATE, "random", 3, judge))
    return known.withColumn("found", F.concat("found", apart_from(F.col("_random"), F.col("found")))).drop("_random")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the secrets it holds: counts, positions and scores."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, markov_ratios(labelled_strings(docs)))
    plain = F.filter("found", lambda x: x["rank"] < 3)
    return found.select(
        "doc_id",
        *(count_of(F.col("found"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(joined(plain), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
        F.transform(F.array_sort("found"), lambda x: x["score"]).alias("scores"),
    )
