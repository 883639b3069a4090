import os
import tempfile

import pytest
from helpers import city_rows

from metrolens.operators.quality import MissingColumnsError
from metrolens.plans import health, quality, relocation, scoring
from metrolens.sources.sinks import insert_if_absent
from metrolens.sources.tables import Tables


def test_flows_count_pairs_and_net_them(spark):
    # (user, current city, chosen city); the last two aren't kept.
    rows = [(1, " pune", "Delhi"), (1, "Pune", "Delhi"), (2, "PUNE", "Pune"), (3, "Delhi", "Pune"),
            (4, "Pune", "Nowhere"), (5, "Pune", None)]
    outcomes = spark.createDataFrame(rows, "user_id long, current_city string, selected_city string")
    got = {(r.origin, r.destination): r for r in relocation.flows(outcomes, city_rows(spark)).collect()}
    assert {k: (r.moves, r.users, r.net_moves) for k, r in got.items()} == {
        ("Pune", "Delhi"): (2, 1, 1), ("Pune", "Pune"): (1, 1, 0), ("Delhi", "Pune"): (1, 1, -1)}
    assert got["Pune", "Delhi"].share == pytest.approx(2 / 3)
    assert got["Pune", "Delhi"].cost_ratio == pytest.approx(92 / 75)


def test_report_members_keep_first_places_and_name_reasons(spark):
    def profile(user, current, targets, age=30):
        return user, age, current, targets, "early_career", 5000.0, 0, "a", "b", "c", 3, "yes"

    profiles = spark.createDataFrame(
        [profile(1, " pune ", "Delhi||PUNE|Chennai|delhi"), profile(2, "Pune", "Atlantis|Delhi"),
         profile(3, "Pune", "pune"), profile(4, "Pune", "Delhi", age=5)],
        "user_id long, age int, current_city string, target_cities string, persona string, monthly_income double, "
        "dependents_count int, priority_1 string, priority_2 string, priority_3 string, years_experience int, "
        "has_children string")
    rows = relocation.report_members(profiles, city_rows(spark)).collect()
    assert sorted((r.position, r.city_name) for r in rows if r.user_id == 1) == [(1, "Pune"), (2, "Delhi"), (3, "Chennai")]
    assert {r.user_id: r.reasons for r in rows if r.position == 1} == {
        1: [], 2: ["unknown_city"], 3: ["one_city"], 4: ["bad_age"]}


def test_jobs_write_what_they_return_and_what_they_reject(spark, sf0001):
    out = tempfile.mkdtemp(prefix="out-")
    scored = scoring.compare_requests_batch(spark, sf0001, out_dir=f"{out}/a")
    assert spark.read.parquet(f"{out}/a/scored").count() == scored.count()
    answered = {r.request_id for r in scored.select("request_id").distinct().collect()}
    rejected = {r.request_id for r in spark.read.parquet(f"{out}/a/rejected").collect()}
    every = {r.request_id for r in Tables(spark, sf0001).compare_requests.collect()}
    assert answered | rejected == every and not answered & rejected

    report = relocation.relocation_report(spark, sf0001, out_dir=f"{out}/b")
    told = {r.user_id for r in report.collect()}
    untold = {r.user_id for r in spark.read.parquet(f"{out}/b/without_report").collect()}
    assert told | untold == {r.user_id for r in Tables(spark, sf0001).user_profiles.collect()} and not told & untold


def test_second_load_adds_nothing(spark, sf0001):
    out = tempfile.mkdtemp(prefix="wh-")
    first = quality.health_warehouse_load(spark, sf0001, f"{out}/health").collect()
    again = quality.health_warehouse_load(spark, sf0001, f"{out}/health").collect()
    for a, b in zip(first, again, strict=True):
        assert a.source_rows == a.rejected + a.skipped + a.inserted and a.inserted == a.total_rows > 0
        assert (b.inserted, b.total_rows) == (0, a.total_rows)
        assert spark.read.parquet(f"{out}/health/{a.table_name}").columns == a.stored_columns

    moved = health.score_refresh(spark, sf0001, out_dir=f"{out}/scores")
    health.score_refresh(spark, sf0001, out_dir=f"{out}/scores")
    assert spark.read.parquet(f"{out}/scores/city_scores").count() == moved.count()
    assert {r["sum(rank_change)"] for r in moved.groupBy("persona").sum("rank_change").collect()} == {0}


def test_chosen_columns_are_stored_without_the_order_column(spark):
    target = tempfile.mkdtemp(prefix="wh-") + "/t"
    batch = spark.createDataFrame([(2, "a", "late"), (1, "a", "first")], "ord long, k string, v string")
    assert insert_if_absent(spark, batch, target, ["k"], "ord", ["k", "v"]) == (2, 1, 1)
    assert [tuple(r) for r in spark.read.parquet(target).collect()] == [("a", "first")]


def test_reading_a_table_names_its_missing_columns(spark):
    folder = tempfile.mkdtemp(prefix="in-")
    spark.createDataFrame([(1, "x")], "line_no int, text string").write.parquet(os.path.join(folder, "report_lines.parquet"))
    with pytest.raises(MissingColumnsError, match="report_lines.*file_path"):
        health.control_totals(spark, folder)


def test_offer_gap(spark, tmp_path):
    # Made-up users: padded and repeated targets, an unknown one, an unknown home and a rejected profile.
    who = ("user_id long, age int, current_city string, target_cities string, monthly_income double, years_experience double, dependents_count int, "
           "has_children string, persona string, priority_1 string, priority_2 string, priority_3 string, created_at timestamp")
    rest = (5.0, 0, "no", "early_career", "a", "b", "c", None)
    users = [(1, 30, " pune", "Delhi| delhi |PUNE|Atlantis|Mumbai", 75000.0, *rest), (2, 30, "Atlantis", "Delhi", 1000.0, *rest),
             (3, 12, "Pune", "Delhi", 1000.0, *rest), (4, 30, "Chennai", "Hyderabad", 100.0, *rest)]
    spark.createDataFrame(users, who).write.parquet(f"{tmp_path}/user_profiles.parquet")
    city_rows(spark).write.parquet(f"{tmp_path}/city_master.parquet")
    months = [("Delhi", f"{2022 + m // 12}-{m % 12 + 1:02}", 1000.0 if m < 3 else 92000.0, 23000.0) for m in range(15)] + [("Mumbai", "2024-01", 0.0, 5.0)]
    spark.createDataFrame(months, "city_name string, year_month string, avg_salary_offered double, avg_rent_2bhk double").selectExpr(
        "*", "1L AS record_id", "1 AS city_id", "0D AS avg_aqi", "0D AS avg_rent_1bhk", "0D AS job_postings_index", "0D AS cost_of_living_index",
        "0D AS hospital_utilization_rate", "'' AS disease_outbreak_flag", "0D AS rainfall_mm", "0D AS temperature_avg").write.parquet(
        f"{tmp_path}/city_months.parquet")
    got = sorted(tuple(r) for r in relocation.offer_gap(spark, str(tmp_path)).collect())
    assert got == [(1, "Delhi", 92000.0, 92000.0, 0.0, True, 0.25), (1, "Mumbai", 100000.0, 0.0, -100.0, False, None),
                   (4, "Hyderabad", 94.44, None, None, None, None)]
