"""City population updates: CSV parsing, per-city totals and top-two rankings.

Landed files hold ``city,state,update_year,population_diff`` lines in RFC 4180
quoting; a city's first line holds its population and later lines yearly
changes, which may be negative.  Jobs here parse the lines (quarantining the
ones that do not parse), total each city, rank the two most populous cities
of each state, and keep both results current as yearly batches arrive,
emitting their changes as change rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.csv import quote_rfc4180, rfc4180_fields
from tidemark.functions.text import strict_int
from tidemark.operators.evaluate import with_parsed
from tidemark.operators.ranking import lateral_top_n, top_n_per_group
from tidemark.session import job_dir
from tidemark.sinks.tables import quarantine, result_table
from tidemark.sources.tables import read_table

TOP_N = 2


def parse_population_lines(lines: DataFrame) -> DataFrame:
    """Attach typed fields and a ``valid`` flag to each landed line.

    A valid line has exactly four RFC 4180 fields, an integer year and an
    integer or empty difference (empty becomes NULL).
    """
    matches, fields = rfc4180_fields(F.col("line"), 4)
    names = ["city", "state", "year", "diff"]
    split = F.struct(matches.alias("matches"), *(f.alias(n) for f, n in zip(fields, names, strict=True)))
    # every later use of a field reads it from the parsed column
    lines = with_parsed(lines.select("seq", "file_name", "line"), "_csv", split)
    city, state, year_text, diff_text = (F.col("_csv")[n] for n in names)
    year = strict_int(year_text)
    diff = F.when(diff_text == "", F.lit(None).cast("int")).otherwise(strict_int(diff_text))
    valid = F.col("_csv")["matches"] & year.isNotNull() & ((diff_text == "") | diff.isNotNull())
    return lines.select(
        "seq",
        "file_name",
        "line",
        city.alias("city"),
        state.alias("state"),
        year.alias("update_year"),
        diff.alias("population_diff"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def valid_rows(parsed: DataFrame) -> DataFrame:
    """The typed rows of valid lines: seq, city, state, update_year, population_diff."""
    return parsed.filter("valid").select("seq", "city", "state", "update_year", "population_diff")


def population_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_rows(parse_population_lines(read_table(spark, data_dir, "population_csv")))


def city_totals(rows: DataFrame) -> DataFrame:
    """Per (city, state): latest update year and 64-bit sum of non-NULL differences."""
    return rows.groupBy("city", "state").agg(
        F.max("update_year").alias("latest_year"),
        F.sum(F.col("population_diff").cast("bigint")).alias("population"),
    )


def state_totals(cities: DataFrame) -> DataFrame:
    """Per state: number of cities and their summed population."""
    return cities.groupBy("state").agg(
        F.count(F.lit(1)).alias("cities"),
        F.sum("population").alias("population"),
    )


def rank_order() -> list:
    """Most populous first (NULL last), then latest year, then city by UTF-8 bytes."""
    return [F.col("population").desc_nulls_last(), F.col("latest_year").desc(), F.col("city").asc()]


def top_per_state(cities: DataFrame, n: int = TOP_N, extra_group: list[str] | None = None) -> DataFrame:
    """The ``n`` highest-ranked cities of each state (per ``extra_group`` too).

    A per-partition group limit runs before the shuffle, so only ``n`` rows
    per state and task cross the network.  NULL states are not ranked.
    """
    return top_n_per_group(cities, (extra_group or []) + ["state"], rank_order(), n)


def top_cities_by_state(cities: DataFrame, n: int = TOP_N) -> DataFrame:
    """For each distinct state, its ``n`` most populous cities, as a lateral top-N."""
    states = cities.select("state").distinct()
    return lateral_top_n(states, cities, ["state"], rank_order(), n)


def refuse_retractions(rows: DataFrame) -> DataFrame:
    """Fail if ``rows`` is a change frame that retracts rows.

    Yearly totals use ``MAX``, which cannot be taken back, so the updating
    jobs accept insert-only input.  The check runs inside the job (no data
    reaches the driver): it sits in the columns that every total reads, so it
    is never optimised away.
    """
    if "kind" not in rows.columns:
        return rows
    bad = F.col("kind").isin("-U", "-D")
    refused = F.raise_error(F.lit("input retracts rows; only inserts are accepted"))
    checked = {c: F.when(bad, refused).otherwise(F.col(c)) for c in ("update_year", "population_diff")}
    return rows.withColumns(checked)


def city_updates(rows: DataFrame) -> DataFrame:
    """Changes of per-city totals when yearly batches are applied in order.

    Batch ``y`` holds the rows with ``update_year = y``; a city touched in
    batch ``y`` emits ``+I`` if it is new, else ``-U`` with its previous
    totals and ``+U`` with the new ones.  A city changes exactly in the years
    it has rows, so the job is one aggregation per (city, year) and a window
    per city over its years.
    """
    rows = refuse_retractions(rows)
    yearly = rows.groupBy("city", "state", "update_year").agg(
        F.sum(F.col("population_diff").cast("bigint")).alias("_dy")
    )
    w = Window.partitionBy("city", "state").orderBy("update_year")
    running = yearly.withColumn(
        "population", F.sum("_dy").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    running = running.withColumn("_prev_year", F.lag("update_year").over(w))
    running = running.withColumn("_prev_pop", F.lag("population").over(w))
    new = F.struct(F.lit("+U").alias("kind"), F.col("update_year").alias("latest_year"), F.col("population").alias("population"))
    old = F.struct(F.lit("-U").alias("kind"), F.col("_prev_year").alias("latest_year"), F.col("_prev_pop").alias("population"))
    ins = F.struct(F.lit("+I").alias("kind"), F.col("update_year").alias("latest_year"), F.col("population").alias("population"))
    changes = F.when(F.col("_prev_year").isNull(), F.array(ins)).otherwise(F.array(old, new))
    return running.select(
        F.col("update_year").alias("batch_year"), "city", "state", F.inline(changes)
    ).select("batch_year", "kind", "city", "state", "latest_year", "population")


def ranking_changes(rows: DataFrame, n: int = TOP_N) -> DataFrame:
    """Rows leaving (``-D``) and entering (``+I``) the top ``n`` per state, per yearly batch.

    Every city stays a candidate: a city's totals after each of its update
    years are valid until its next update, so its version is carried to
    every batch in between, and each batch ranks all cities of each
    state.  The ranking before and after each batch are compared by a
    signed count per ranking row, an aggregation instead of a join.
    """
    rows = refuse_retractions(rows)
    # batches are numbered, so that years without updates cost nothing
    years = rows.select(F.col("update_year").alias("batch_year")).distinct()
    years = years.withColumn("_batch", F.row_number().over(Window.orderBy("batch_year")))
    batches = years.select(F.max("_batch")).scalar()
    versions = city_updates(rows).filter(F.col("kind") != "-U").drop("kind").join(years, "batch_year")
    vw = Window.partitionBy("city", "state").orderBy("_batch")
    versions = versions.withColumn("_until", F.coalesce(F.lead("_batch").over(vw), batches + 1))
    carried = versions.select(
        "city",
        "state",
        "latest_year",
        "population",
        F.explode(F.sequence(F.col("_batch"), F.col("_until") - 1)).alias("_batch"),
    ).join(years, "_batch").drop("_batch")
    ranking = top_per_state(carried, n, ["batch_year"])
    next_year = years.select("batch_year").withColumn("_next", F.lead("batch_year").over(Window.orderBy("batch_year")))
    before = ranking.join(next_year, "batch_year").select(
        F.col("_next").alias("batch_year"), "state", "city", "latest_year", "population", F.lit(-1).alias("_w")
    ).filter(F.col("batch_year").isNotNull())
    after = ranking.select("batch_year", "state", "city", "latest_year", "population", F.lit(1).alias("_w"))
    keys = ["batch_year", "state", "city", "latest_year", "population"]
    net = before.unionByName(after).groupBy(*keys).agg(F.sum("_w").alias("_net"))
    return net.filter(F.col("_net") != 0).select(
        "batch_year",
        F.when(F.col("_net") > 0, F.lit("+I")).otherwise(F.lit("-D")).alias("kind"),
        "state",
        "city",
        "latest_year",
        "population",
    )


# ---- jobs ----------------------------------------------------------------


def population_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed population lines; invalid lines go to a quarantine folder."""
    parsed = parse_population_lines(read_table(spark, data_dir, "population_csv"))
    quarantine(spark, parsed.filter(~F.col("valid")).select("seq", "file_name", "line"), "population_csv")
    return valid_rows(parsed)


def city_population_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current population and latest update year per city."""
    return city_totals(population_rows(spark, data_dir))


def state_population_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of cities and total current population per state."""
    return state_totals(city_totals(population_rows(spark, data_dir)))


def top_cities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The end-to-end population job: parse, quarantine, total, rank, write."""
    parsed = parse_population_lines(read_table(spark, data_dir, "population_csv"))
    quarantine(spark, parsed.filter(~F.col("valid")).select("seq", "file_name", "line"), "population_csv")
    top = top_cities_by_state(city_totals(valid_rows(parsed)))
    return result_table(spark, top.select("state", "city", "latest_year", "population"), "top-cities")


def city_population_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and update-before/update-after rows of per-city totals, per yearly batch."""
    return city_updates(population_rows(spark, data_dir))


def top_cities_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows leaving and entering the two-per-state ranking, per yearly batch."""
    return ranking_changes(population_rows(spark, data_dir))


def repeated_population_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts landed two or more times, with their count and first sequence number."""
    lines = read_table(spark, data_dir, "population_csv")
    grouped = lines.groupBy("line").agg(F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"))
    return grouped.filter(F.col("copies") >= 2)


def write_population_csv(rows: DataFrame, folder: str) -> None:
    """Append rows as headerless RFC 4180 CSV text files to ``folder``.

    Fields with commas, quotes or edge spaces are quoted; a NULL difference
    is written as an empty field.  Returns when the write has committed.
    """
    line = F.concat_ws(
        ",",
        quote_rfc4180(F.col("city")),
        quote_rfc4180(F.col("state")),
        F.col("update_year").cast("string"),
        F.coalesce(F.col("population_diff").cast("string"), F.lit("")),
    )
    rows.select(line.alias("value")).write.mode("append").option("lineSep", "\n").text(folder)


def read_population_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a headerless population CSV folder with the declared schema.

    A quoted field may hold line breaks, so a file is read as a whole by one task.
    """
    schema = "city string, state string, update_year int, population_diff int"
    rows = spark.read.schema(schema).options(multiLine=True, lineSep="\n", quote='"', escape='"').csv(folder)
    return rows.withColumns({c: F.coalesce(c, F.lit("")) for c in ("city", "state")})


def population_csv_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all valid population rows to a new CSV table folder and read it back."""
    folder = job_dir(spark, "population-table")
    write_population_csv(population_rows(spark, data_dir), folder)
    return read_population_csv(spark, folder)


# SQL statement of the repeated-lines report over the population_csv table, used as a test oracle.
REPEATED_POPULATION_LINES_SQL = """
SELECT line, COUNT(*) AS copies, MIN(seq) AS first_seq
FROM population_csv GROUP BY line HAVING COUNT(*) >= 2
"""


def apply_yearly(job, rows: DataFrame) -> None:
    """Feed ``rows`` to a :class:`tidemark.streaming.ranking_job.RankingJob` one update year at a time.

    The batches are the distinct years, in ascending order; only the list of
    years reaches the driver.
    """
    rows = refuse_retractions(rows)
    years = [r["update_year"] for r in rows.select("update_year").distinct().orderBy("update_year").collect()]
    for year in years:
        job.process(rows.filter(F.col("update_year") == year), year)
