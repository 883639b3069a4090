"""Weights learnt from choices.  Cities and choices are made up for the tests."""

import numpy as np
from helpers import city_rows

from metrolens.operators import choices as ch

QUERY = "query_id long, persona string, compared_cities string, selected_city string"


def test_sets_leave_out_queries_that_cannot_count(spark):
    rows = [(1, "early_career", " Pune |delhi|PUNE", "Delhi"), (2, "early_career", "Delhi|Pune", "pune "), (3, "early_career", "Pune|Delhi", None),
            (4, "early_career", "Pune|Atlantis", "Pune"), (5, "early_career", "Pune|pune", "Pune"), (6, "early_career", "Pune|Delhi", "Mumbai"),
            (7, "unknown", "Pune|Delhi", "Pune"), (8, "budget_focused", "Pune|Delhi|Mumbai", "Mumbai")]
    sets = ch.choice_sets(spark.createDataFrame(rows, QUERY), city_rows(spark)).collect()
    assert sorted((r.persona, sorted(r.chosen), len(r.scores)) for r in sets) == [("budget_focused", [0.0, 0.0, 1.0], 18), ("early_career", [1.0, 1.0], 12)]


def test_the_fit_is_the_maximum(spark):
    pick = np.random.default_rng(5)
    true = np.array([3.0, -2.0, 0.0, 1.0, 0.5, -1.0])
    rows = []
    for _ in range(400):
        x = pick.random((pick.integers(2, 5), 6))
        odds = np.exp(x @ true)
        chosen = np.bincount(pick.choice(len(x), pick.integers(1, 4), p=odds / odds.sum()), minlength=len(x))
        rows.append(("early_career", chosen.astype(float).tolist(), x.ravel().tolist()))
    found = ch.fit_weights(spark.createDataFrame(rows, "persona string, chosen array<double>, scores array<double>").repartition(3))
    count, weights = found["early_career"]
    assert count == sum(sum(r[1]) for r in rows) and list(found) == ["early_career"]
    assert np.abs(weights - true).max() < 1.2

    def goal(w):
        total = 0.0
        for _, chosen, scores in rows:
            value = np.array(scores).reshape(-1, 6) @ w
            total += np.array(chosen) @ (value - np.log(np.exp(value).sum()))
        return total / count - ch.RIDGE * w @ w

    best = goal(weights)
    assert all(goal(weights + 0.01 * way) < best for way in [*np.eye(6), *-np.eye(6), np.ones(6)])


def test_no_choices(spark):
    assert ch.fit_weights(ch.choice_sets(spark.createDataFrame([], QUERY), city_rows(spark))) == {}
