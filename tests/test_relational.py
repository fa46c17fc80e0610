"""Word count, the two-stream union and the population jobs on hand-built rows."""

import os

from tidemark.functions.csv import rfc4180_fields
from tidemark.plans import baskets, population, words
from pyspark.sql import functions as F


def test_word_count_having(spark):
    df = spark.createDataFrame([("Hello", 1), ("Ciao", 1), ("Hello", 1), (None, 1), (None, 1), ("hello", 2)], "word string, frequency bigint")
    got = sorted(tuple(r) for r in words.words_with_total(df, 2).collect() if r["word"] is not None)
    assert got == [("Hello", 2), ("hello", 2)]
    assert words.words_with_total(df, 2).filter("word IS NULL").count() == 1


def test_filtered_union_keeps_duplicates(spark):
    cols = "seq bigint, stream string, user bigint, product string, amount int"
    a = spark.createDataFrame([(1, "A", 1, "beer", 3), (2, "A", 1, "diaper", 4), (3, "A", 3, "rubber", 2)], cols)
    b = spark.createDataFrame([(4, "B", 2, "pen", 3), (5, "B", 2, "rubber", 3), (6, "B", 4, "beer", 1), (7, "B", None, "beer", -5)], cols)
    got = sorted((tuple(r) for r in baskets.filtered_union(a, b).collect()), key=lambda r: r[0])
    assert [(r[0], r[4]) for r in got] == [(1, 3), (2, 4), (6, 1), (7, -5)]
    assert got[-1][2] is None


# Population updates of seven cities, inserted city by city, years ascending.
CITIES = [
    ("Los Angeles", "CA", [13106100, 72600, 72300]),
    ("Chicago", "IL", [9553270, 11340, -6730]),
    ("Houston", "TX", [6330660, 172960, 172940]),
    ("Phoenix", "AZ", [4404680, 86740, 89700]),
    ("San Antonio", "TX", [2280580, 49180, 50870]),
    ("San Francisco", "CA", [4521310, 65940, 62290]),
    ("Dallas", "TX", [6817520, 137740, 154020]),
]


def population_rows(spark):
    rows, seq = [], 0
    for city, state, diffs in CITIES:
        for year, diff in zip((2013, 2014, 2015), diffs):
            rows.append((seq, city, state, year, diff))
            seq += 1
    return spark.createDataFrame(rows, "seq bigint, city string, state string, update_year int, population_diff int")


def test_top_cities_per_state(spark):
    top = population.top_per_state(population.city_totals(population_rows(spark)))
    got = sorted((r["state"], r["city"], r["latest_year"], r["population"]) for r in top.collect())
    assert got == [
        ("AZ", "Phoenix", 2015, 4581120),
        ("CA", "Los Angeles", 2015, 13251000),
        ("CA", "San Francisco", 2015, 4649540),
        ("IL", "Chicago", 2015, 9557880),
        ("TX", "Dallas", 2015, 7109280),
        ("TX", "Houston", 2015, 6676560),
    ]


def test_top_cities_changelog_trace(spark):
    changes = population.ranking_changes(population_rows(spark))
    la = sorted(
        (r["batch_year"], r["kind"], r["latest_year"], r["population"])
        for r in changes.filter("city = 'Los Angeles'").collect()
    )
    assert la == [
        (2013, "+I", 2013, 13106100),
        (2014, "+I", 2014, 13178700),
        (2014, "-D", 2013, 13106100),
        (2015, "+I", 2015, 13251000),
        (2015, "-D", 2014, 13178700),
    ]
    # Applying the changes in batch order gives the final ranking.
    final = {}
    for r in changes.orderBy("batch_year", F.col("kind").desc()).collect():
        key = (r["state"], r["city"], r["latest_year"], r["population"])
        final[key] = final.get(key, 0) + (1 if r["kind"] == "+I" else -1)
    kept = sorted(k for k, v in final.items() if v > 0)
    top = population.top_per_state(population.city_totals(population_rows(spark)))
    assert kept == sorted((r["state"], r["city"], r["latest_year"], r["population"]) for r in top.collect())


def test_falling_leader_is_replaced_by_a_candidate(spark):
    rows = [
        (0, "a", "S", 2001, 100), (1, "b", "S", 2001, 90), (2, "c", "S", 2001, 80),
        (3, "a", "S", 2002, -95),
    ]
    df = spark.createDataFrame(rows, "seq bigint, city string, state string, update_year int, population_diff int")
    got = sorted(tuple(r) for r in population.ranking_changes(df).filter("batch_year = 2002").collect())
    assert got == [(2002, "+I", "S", "c", 2001, 80), (2002, "-D", "S", "a", 2001, 100)]


def test_city_updates_kinds(spark):
    got = population.city_updates(population_rows(spark)).filter("city = 'Chicago'").collect()
    got = sorted((r["batch_year"], r["kind"], r["latest_year"], r["population"]) for r in got)
    assert got == [
        (2013, "+I", 2013, 9553270),
        (2014, "+U", 2014, 9564610),
        (2014, "-U", 2013, 9553270),
        (2015, "+U", 2015, 9557880),
        (2015, "-U", 2014, 9564610),
    ]


def test_rfc4180_lines(spark):
    # Made-up landed lines covering quoting rules.
    cases = {
        'Belgalne,AZ,2011,7600': ("Belgalne", "AZ", "2011", "7600"),
        '"Comma, City",CA,2012,-5': ("Comma, City", "CA", "2012", "-5"),
        '"Say ""hi""", NY,2012,': ('Say "hi"', " NY", "2012", ""),
        'a,b,c': None,
        'a,b"x,2012,1': None,
        '"open,CA,2012,1': None,
        'a,b,2012,1,9': None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    ok, fields = rfc4180_fields(F.col("line"), 4)
    for r in df.select("line", ok.alias("ok"), *[f.alias(f"f{i}") for i, f in enumerate(fields)]).collect():
        want = cases[r["line"]]
        assert r["ok"] == (want is not None), r["line"]
        if want:
            assert (r["f0"], r["f1"], r["f2"], r["f3"]) == want


def test_population_csv_round_trip(spark, folder):
    rows = [(0, 'Comma, "Q" City', " CA", 2011, None), (1, "Plain", "TX", 2012, -3)]
    df = spark.createDataFrame(rows, "seq bigint, city string, state string, update_year int, population_diff int")
    out = os.path.join(folder, "table")
    population.write_population_csv(df, out)
    back = sorted(tuple(r) for r in population.read_population_csv(spark, out).collect())
    assert back == sorted([r[1:] for r in rows], key=str)
