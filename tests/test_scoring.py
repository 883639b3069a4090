import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import SIX, city_rows
from metrolens.operators import scoring as sc
from metrolens.plans.scoring import check_requests, score_requests
from metrolens.operators import requests as rq

REQ_SCHEMA = ("request_id long, cities array<string>, persona string, user_monthly_income double, "
              "years_experience int, has_children boolean, submitted_at timestamp")
T0 = dt.datetime(2024, 1, 1)

# Worked scores: (income, affordability, healthcare, environment, career, family, composite).
ALL_SIX_EARLY = {
    "Hyderabad": (100.00, 100.00, 58.59, 76.18, 63.31, 50.65, 81.84),
    "Bengaluru": (56.99, 61.24, 27.82, 91.80, 100.00, 50.45, 68.83),
    "Pune": (52.40, 80.55, 65.61, 92.36, 23.28, 76.40, 57.27),
    "Chennai": (42.65, 85.76, 0.00, 66.67, 0.00, 45.00, 38.87),
    "Delhi": (29.41, 51.02, 71.11, 0.00, 30.40, 17.78, 34.63),
    "Mumbai": (0.00, 0.00, 59.69, 43.42, 36.54, 29.92, 20.94),
}
FAMILY_ALL = {"Pune": 73.57, "Hyderabad": 71.27, "Bengaluru": 55.00, "Chennai": 43.80, "Delhi": 37.42,
              "Mumbai": 30.41}
BUDGET_ALL = {"Hyderabad": 86.79, "Pune": 68.91, "Bengaluru": 67.32, "Chennai": 53.47, "Delhi": 37.64,
              "Mumbai": 17.98}


def scores_of(row):
    return tuple(row[c] for c in ["income_score", "affordability_score", "healthcare_score", "environment_score",
                                  "career_growth_score", "family_fit_score", "adjusted_life_score"])


def test_all_cities_worked_scores(spark):
    out = sc.score_all_cities(city_rows(spark), children=False).collect()
    early = {r.city_name: scores_of(r) for r in out if r.persona == "early_career"}
    assert early == ALL_SIX_EARLY
    assert {r.city_name: r.adjusted_life_score for r in out if r.persona == "family_focused"} == FAMILY_ALL
    assert {r.city_name: r.adjusted_life_score for r in out if r.persona == "budget_focused"} == BUDGET_ALL


def run_requests(spark, rows, max_cities=3):
    cities = city_rows(spark)
    req = spark.createDataFrame(rows, REQ_SCHEMA)
    checked = check_requests(req, cities, max_cities)
    scored = sc.drivers(score_requests(checked)).collect()
    rejected = {r.request_id: r.reasons for r in rq.rejected_requests(checked).collect()}
    return scored, rejected


def test_subsets_are_scaled_within_the_request(spark):
    rows = [
        (1, ["hyderabad ", " BENGALURU", "Pune"], "early_career", 1000.0, 3, False, T0),
        (2, ["Pune", "Mumbai"], "family_focused", 1000.0, 3, True, T0),
        (3, ["Pune", "pune"], "family_focused", 1000.0, 3, None, T0),
    ]
    scored, rejected = run_requests(spark, rows)
    by = {(r.request_id, r.city_name): r for r in scored}
    assert scores_of(by[(1, "Hyderabad")]) == (100.00, 100.00, 75.45, 37.50, 51.83, 31.72, 75.84)
    assert scores_of(by[(1, "Bengaluru")]) == (9.64, 0.00, 0.00, 86.67, 100.00, 20.00, 37.56)
    assert scores_of(by[(1, "Pune")]) == (0.00, 44.50, 72.50, 40.00, 0.00, 78.12, 24.06)
    assert [by[(1, c)].rank for c in ["Hyderabad", "Bengaluru", "Pune"]] == [1, 2, 3]
    assert by[(1, "Bengaluru")].position == 2
    assert scores_of(by[(2, "Pune")]) == (100.00, 100.00, 60.00, 100.00, 0.00, 80.00, 84.00)
    assert scores_of(by[(2, "Mumbai")]) == (0.00, 0.00, 40.00, 0.00, 100.00, 15.00, 14.50)
    assert (by[(1, "Hyderabad")].top_driver, by[(1, "Hyderabad")].bottom_driver) == (
        "Income vs. Cost of Living", "Family Fit")
    assert (by[(2, "Pune")].top_driver, by[(2, "Pune")].bottom_driver) == ("Family Fit", "Income vs. Cost of Living")
    assert (by[(2, "Mumbai")].top_driver, by[(2, "Mumbai")].bottom_driver) == (
        "Healthcare Access", "Income vs. Cost of Living")
    # A case-only repeat is the same city: rejected after matching.
    assert rejected[3] == ["duplicate_city"]


def test_single_city_set_scores_fifty(spark):
    scored, rejected = run_requests(spark, [(9, ["Pune"], "family_focused", 10.0, 1, False, T0)], max_cities=3)
    assert rejected[9] == ["bad_city_count"]
    cities = city_rows(spark).where(F.col("city_name") == "Pune").withColumn("persona", F.lit("family_focused"))
    one = sc.score_sets(cities.withColumn("set_id", F.lit(1)), ["set_id"]).first()
    assert scores_of(one) == (50.0, 50.0, 50.0, 50.0, 50.0, 42.5, 47.75)


def test_rejection_reasons_in_rule_order(spark):
    rows = [
        (1, ["Pune", "Atlantis"], "early_career", 100.0, 3, False, T0),
        (2, [], "Early_Career", -1.0, 60, False, T0),
        (3, ["Pune", "Delhi", "Mumbai", "Chennai"], None, 100.0, 3, False, T0),
        (4, None, "budget_focused", 100.0, 3, False, T0),
    ]
    scored, rejected = run_requests(spark, rows)
    assert scored == []
    assert rejected == {
        1: ["unknown_city"],
        2: ["unknown_persona", "bad_income", "bad_experience", "bad_city_count"],
        3: ["unknown_persona", "bad_city_count"],
        4: ["bad_city_count"],
    }


def test_constant_and_null_columns_give_fifty(spark):
    rows = [("A", 10), ("B", 10), ("C", None)]
    df = spark.createDataFrame([(1, n, None if v is None else float(v), None) for n, v in rows],
                               "s int, city_name string, x double, y double")
    out = {r.city_name: (r.x, r.y) for r in sc.minmax_normalise(df, ["s"], ["x", "y", "absent"]).collect()}
    assert out == {"A": (50.0, 50.0), "B": (50.0, 50.0), "C": (50.0, 50.0)}
    df2 = spark.createDataFrame([(1, "A", 1.0), (1, "B", 3.0), (1, "C", None)], "s int, city_name string, x double")
    out2 = {r.city_name: r.x for r in sc.minmax_normalise(df2, ["s"], ["x"]).collect()}
    assert out2 == {"A": 0.0, "B": 100.0, "C": None}


def test_ties_rank_by_name_and_nulls_last(spark):
    df = spark.createDataFrame([(1, "b", 50.0), (1, "a", 50.0), (1, "c", None), (1, "d", 70.0)],
                               "s int, city_name string, adjusted_life_score double")
    ranked = {r.city_name: r.rank for r in sc.rank_in_set(df, ["s"]).collect()}
    assert ranked == {"d": 1, "a": 2, "b": 3, "c": 4}
    best = sc.best_in_set(df, ["s"]).first()
    assert (best.winner, best.adjusted_life_score) == ("d", 70.0)
    allnull = spark.createDataFrame([(2, "x", None)], "s int, city_name string, adjusted_life_score double")
    assert sc.best_in_set(allnull, ["s"]).count() == 0


def test_score_grid_flags_and_percentiles(spark):
    df = spark.createDataFrame(
        [(1, "a", 70.01, 1.0, 1.0, 1.0, 1.0, 1.0, 44.99), (1, "b", 70.0, 1.0, 1.0, 1.0, 1.0, 1.0, 45.0),
         (1, "c", None, 1.0, 1.0, 1.0, 1.0, 1.0, 45.0)],
        "s int, city_name string, income_score double, affordability_score double, healthcare_score double, "
        "environment_score double, career_growth_score double, family_fit_score double, adjusted_life_score double")
    g = {(r.city_name, r.score_name): r for r in sc.score_grid(df, ["s"]).collect()}
    assert g[("a", "income")].is_best and not g[("b", "income")].is_best
    assert g[("a", "income")].band == "green" and g[("c", "income")].band is None
    assert g[("a", "composite")].band == "red" and g[("b", "composite")].band == "amber"
    assert g[("b", "composite")].is_best and g[("c", "composite")].is_best
    assert g[("a", "composite")].pct_rank == 0.0 and g[("b", "composite")].pct_rank == 0.5


@pytest.mark.parametrize("persona", ["early_career", "family_focused", "budget_focused"])
def test_scores_stay_within_bounds(spark, persona):
    out = sc.score_all_cities(city_rows(spark), children=None).where(F.col("persona") == persona).collect()
    for r in out:
        assert all(0.0 <= v <= 100.0 for v in scores_of(r))
