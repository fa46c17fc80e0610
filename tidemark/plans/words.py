"""Word count over ready-made (word, frequency) records.

Words are grouped exactly as stored: case, padding and Unicode form matter,
and NULL words form one group.  The aggregation is partial on the map side,
so a Zipf-skewed word costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table


def word_totals(words: DataFrame) -> DataFrame:
    """Per word: total ``frequency`` (64-bit) and the number of records."""
    return words.groupBy("word").agg(
        F.sum(F.col("frequency").cast("bigint")).alias("frequency"),
        F.count(F.lit(1)).alias("records"),
    )


def words_with_total(words: DataFrame, total: int) -> DataFrame:
    """Words whose summed frequency equals ``total`` (a HAVING filter)."""
    sums = words.groupBy("word").agg(F.sum(F.col("frequency").cast("bigint")).alias("frequency"))
    return sums.filter(F.col("frequency") == F.lit(total))


def word_frequency_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total frequency and record count per word of the ``word_freq`` table."""
    return word_totals(read_table(spark, data_dir, "word_freq"))


def word_count_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of ``word_freq`` whose frequencies add up to exactly 2."""
    return words_with_total(read_table(spark, data_dir, "word_freq"), 2)


# SQL statements of the two word-count jobs over a view named word_freq, used as test oracles.
WORD_FREQUENCY_TOTALS_SQL = """
SELECT word, CAST(SUM(frequency) AS BIGINT) AS frequency, COUNT(*) AS records
FROM word_freq GROUP BY word
"""

WORD_COUNT_HAVING_SQL = """
SELECT word, CAST(SUM(frequency) AS BIGINT) AS frequency
FROM word_freq GROUP BY word HAVING SUM(frequency) = 2
"""
