from pyspark.sql import functions as F

from helpers import city_rows
from metrolens.operators import health as he

VITAL_SCHEMA = ("row_id long, source_file string, line_no int, layout string, city string, year string, "
                "births_male long, births_female long, total_births long, municipal_births long, "
                "births_reported long, births_registered long, deaths_male long, deaths_female long, "
                "deaths_others long, total_deaths long, municipal_deaths long, deaths_reported long, "
                "deaths_registered long, infant_deaths long, crude_death_rate double, "
                "crude_birth_rate_per_1000 double, crude_death_rate_per_1000 double, partial_year string, "
                "data_source string")
ANCHOR_SCHEMA = "anchor_id int, city_name string, year int, population long"


def vital(row_id, layout, city, year, **kw):
    cols = [c.split()[0] for c in VITAL_SCHEMA.split(", ")]
    base = dict(row_id=row_id, source_file="f.csv", line_no=row_id, layout=layout, city=city, year=year)
    base.update(kw)
    return tuple(base.get(c) for c in cols)


def test_interpolation_cases(spark):
    cities = city_rows(spark)
    anchors = spark.createDataFrame([
        (1, "Mumbai", 2011, 8440000), (2, "Mumbai", 2024, 14000000),
        (3, "Pune", 1981, 1690000), (4, "Pune", 2011, 3120000),
        (5, "Delhi", 2018, 10900000), (6, "Delhi", 2024, 11500000),
        (7, "Chennai", 2011, 4600000),
    ], ANCHOR_SCHEMA)
    pairs = spark.createDataFrame([("Mumbai", 2012), ("Pune", 2000), ("Pune", 1975), ("Delhi", 2025),
                                   ("Chennai", 1990), ("Hyderabad", 2015), ("Mumbai", 2024), ("Pune", 2011)],
                                  "city_name string, year int")
    got = {(r.city_name, r.year): r.pop_estimate for r in he.population_for(pairs, anchors, cities).collect()}
    assert got == {("Mumbai", 2012): 8867692, ("Pune", 2000): 2595666, ("Pune", 1975): 1404000,
                   ("Delhi", 2025): 11600000, ("Chennai", 1990): 4600000, ("Hyderabad", 2015): None,
                   ("Mumbai", 2024): 14000000, ("Pune", 2011): 3120000}


def test_extrapolation_floor_of_one(spark):
    cities = city_rows(spark)
    anchors = spark.createDataFrame([(1, "Pune", 2000, 100), (2, "Pune", 2001, 1000)], ANCHOR_SCHEMA)
    pairs = spark.createDataFrame([("Pune", 1990)], "city_name string, year int")
    assert he.population_for(pairs, anchors, cities).first().pop_estimate == 1


def test_health_summary_layouts(spark):
    cities = city_rows(spark)
    anchors = spark.createDataFrame([(1, "Mumbai", 2010, 1000000), (2, "Mumbai", 2020, 2000000)], ANCHOR_SCHEMA)
    rows = [
        vital(1, "municipal_split", " mumbai ", " 2011", total_births=108999, total_deaths=44528),
        vital(2, "registration", "MUMBAI", "2012.0", births_reported=500, deaths_reported=0),
        vital(3, "sex_split", "Mumbai", "2013", births_male=10, births_female=12, deaths_male=5,
              deaths_female=None, partial_year=" Yes "),
        vital(4, "rates_given", "Mumbai", "2014", total_births=50, total_deaths=20,
              crude_birth_rate_per_1000=float("nan"), crude_death_rate_per_1000=8.3, data_source="synthetic"),
        vital(5, "component_deaths", "Nowhere", "2015", total_births=1, total_deaths=1),
        vital(6, "municipal_split", "Mumbai", "20x5", total_births=1, total_deaths=1),
    ]
    v = spark.createDataFrame(rows, VITAL_SCHEMA)
    out = {r.row_id: r for r in he.health_summary(v, anchors, cities).collect()}
    assert set(out) == {1, 2, 3, 4}
    r1 = out[1]
    assert (r1.city_name, r1.year, r1.pop_estimate, r1.data_source, r1.partial_year) == (
        "Mumbai", 2011, 1100000, "real", False)
    assert abs(r1.death_birth_ratio - 44528 / 108999) < 1e-15
    assert abs(r1.crude_birth_rate_per_1000 - 108999 / 1100000 * 1000) < 1e-12
    assert (out[2].total_births, out[2].total_deaths, out[2].death_birth_ratio) == (500, 0, 0.0)
    assert (out[3].total_births, out[3].total_deaths, out[3].partial_year) == (22, None, True)
    assert (out[4].crude_birth_rate_per_1000, out[4].crude_death_rate_per_1000) == (None, 8.3)
    rejects = {r.row_id: r.reasons for r in he.vital_rejects(he.conform_vitals(v, cities)).collect()}
    assert rejects == {5: ["unknown_city"], 6: ["bad_year"]}


def test_latest_rows_and_year_over_year(spark):
    h = spark.createDataFrame([
        (1, "A", 2019, 100, 10, False), (2, "A", 2020, 110, 0, False), (3, "A", 2021, 121, 5, False),
        (4, "A", 2023, 130, 5, False), (5, "A", 2024, 10, 1, True), (6, "A", 2021, 999, 9, False),
    ], "row_id long, city_name string, year int, total_births long, total_deaths long, partial_year boolean")
    latest = he.latest_rows(he.complete_periods(h), 1).first()
    assert (latest.year, latest.row_id) == (2023, 4)
    yoy = {r.year: (r.births_change_pct, r.deaths_change_pct) for r in he.year_over_year(h).collect()}
    assert yoy[2019] == (None, None)
    assert abs(yoy[2020][0] - 10.0) < 1e-9 and abs(yoy[2020][1] + 100.0) < 1e-9
    assert abs(yoy[2021][0] - 10.0) < 1e-9 and yoy[2021][1] is None
    assert yoy[2023] == (None, None)


def test_estimate_missing_vitals(spark):
    cities = city_rows(spark)
    v = spark.createDataFrame([vital(1, "registration", "Pune", "2011")], VITAL_SCHEMA)
    out = he.estimate_missing_vitals(cities, v)
    assert out.select("city_name").distinct().count() == 5
    h = {r.year: r for r in out.where(F.col("city_name") == "Hyderabad").collect()}
    assert sorted(h) == list(range(2018, 2025))
    assert (h[2018].total_births, h[2018].births_male, h[2018].births_female) == (75200, 38728, 36472)
    assert h[2019].total_births == round(75200 * (1 + 0.021))
    assert abs(h[2020].crude_death_rate - (5.0 + 0.1)) < 1e-12
    assert abs(h[2018].crude_birth_rate - 13.4) < 1e-12
