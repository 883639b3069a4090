import datetime as dt

from helpers import city_rows
from metrolens.operators import salary as sa

SAL_SCHEMA = ("request_id long, source_city string, target_city string, persona string, current_salary double, "
              "submitted_at timestamp")
T0 = dt.datetime(2024, 1, 1)


def test_conversions_and_rejections(spark):
    reqs = spark.createDataFrame([
        (1, "Mumbai", "Pune", None, 2000000.0, T0),
        (2, " pune ", "MUMBAI", "x", 1400000.0, T0),
        (3, "Hyderabad", "Delhi", None, 1000000.0, T0),
        (4, "Pune", "pune", None, 10.0, T0),
        (5, "Pune", None, None, 10.0, T0),
        (6, "Pune", "Atlantis", None, 10.0, T0),
        (7, "Pune", "Delhi", None, 0.0, T0),
    ], SAL_SCHEMA)
    checked = sa.check_salary_requests(reqs, city_rows(spark))
    ans = {r.request_id: r for r in sa.answer_salary_requests(checked).collect()}
    assert ans[1].equivalent_salary == 1500000.00 and ans[1].multiplier == 0.75
    assert ans[2].equivalent_salary == 1866666.67 and ans[2].target_city == "Mumbai"
    assert ans[3].equivalent_salary == 1352941.18
    rej = {r.request_id: r.reasons for r in checked.where("not valid").collect()}
    assert rej == {4: ["same_city"], 5: ["unknown_target"], 6: ["unknown_target"], 7: ["bad_salary"]}
    report = {r.request_id: r for r in sa.salary_delta_report(sa.answer_salary_requests(checked)).collect()}
    assert report[1].verdict == "saving" and report[1].current_text == "20,00,000"
    assert report[1].equivalent_text == "15,00,000" and report[2].verdict == "more_needed"


def test_matrix_and_grid(spark):
    cities = city_rows(spark)
    m = {(r.source_city, r.target_city): r.required for r in sa.salary_matrix(cities).collect()}
    assert len(m) == 36 and m[("Pune", "Pune")] == 100000.0
    assert m[("Mumbai", "Pune")] == 75000.0
    grid = sa.salary_training_grid(cities)
    assert grid.count() == 30 * 6
    r = grid.where("source_city = 'Mumbai' and target_city = 'Pune' and k = 2").first()
    assert (r.salary, r.persona, r.label) == (138000.0, "family_focused", 103500.0)
