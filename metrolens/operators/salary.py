"""Salary equivalence between cities by cost-of-living index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens import config
from metrolens.functions import indian_grouping, norm_key, round_dp, safe_div


def equivalent(salary: Column, source_index: Column, target_index: Column) -> Column:
    """``salary * (target / source)`` rounded to 2 dp; null if the source index is 0."""
    return round_dp(salary * safe_div(target_index, source_index), 2)


def _index_lookup(cities: DataFrame, prefix: str) -> DataFrame:
    return cities.select(norm_key("city_name").alias(f"_{prefix}_key"),
                         F.col("city_name").alias(f"{prefix}_city"),
                         F.col("cost_of_living_index").cast("double").alias(f"{prefix}_index"))


def check_salary_requests(requests: DataFrame, cities: DataFrame) -> DataFrame:
    """Requests with canonical cities, indices, ``reasons`` and ``valid``.

    Rejected when the salary is not above zero, a city is null or unknown,
    or both name the same city.  Two broadcast lookups of the city table.
    """
    r = (requests.withColumn("_source_key", norm_key("source_city"))
         .withColumn("_target_key", norm_key("target_city"))
         .withColumnsRenamed({"source_city": "source_typed", "target_city": "target_typed"}))
    r = r.join(_index_lookup(cities, "source"), "_source_key", "left")
    r = r.join(_index_lookup(cities, "target"), "_target_key", "left")
    rules = [
        ("bad_salary", ~F.coalesce(F.col("current_salary") > 0, F.lit(False))),
        ("unknown_source", F.col("source_city").isNull()),
        ("unknown_target", F.col("target_city").isNull()),
        ("same_city", F.coalesce(F.col("source_city") == F.col("target_city"), F.lit(False))),
    ]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(code)) for code, c in rules]))
    return r.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def answer_salary_requests(checked: DataFrame) -> DataFrame:
    ok = checked.where(F.col("valid"))
    eq = equivalent(F.col("current_salary"), F.col("source_index"), F.col("target_index"))
    ok = ok.withColumn("equivalent_salary", eq)
    return ok.withColumn("multiplier", round_dp(F.col("equivalent_salary") / F.col("current_salary"), 4))


def salary_matrix(cities: DataFrame, base: float = config.MATRIX_BASE,
                  targets: list[str] | None = None) -> DataFrame:
    """Salary needed in each target city to match ``base`` in each source
    city, long form; the diagonal is exactly ``base``.

    The result has one row per ordered city pair, so its size is the square
    of the (bounded) city dimension; pass ``targets`` to restrict the
    target side.
    """
    src = cities.select(F.col("city_name").alias("source_city"),
                        F.col("cost_of_living_index").cast("double").alias("_s"))
    tgt = cities.select(F.col("city_name").alias("target_city"),
                        F.col("cost_of_living_index").cast("double").alias("_t"))
    if targets is not None:
        tgt = tgt.where(F.lower("target_city").isin([t.strip().lower() for t in targets]))
    pairs = src.crossJoin(tgt)
    req = F.when(F.col("source_city") == F.col("target_city"), F.lit(base)).otherwise(
        equivalent(F.lit(base), F.col("_s"), F.col("_t")))
    return pairs.select("source_city", "target_city", req.alias("required"))


def salary_training_grid(cities: DataFrame) -> DataFrame:
    """Every ordered pair of different cities at six salaries, labelled by
    the exact conversion; persona cycles through the sorted persona list."""
    src = cities.select(F.col("city_name").alias("source_city"),
                        F.col("cost_of_living_index").cast("double").alias("source_cost_index"))
    tgt = cities.select(F.col("city_name").alias("target_city"),
                        F.col("cost_of_living_index").cast("double").alias("target_cost_index"))
    pairs = src.join(tgt, F.col("source_city") != F.col("target_city"))
    grid = pairs.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(config.GRID_STEPS - 1))))
    grid = grid.withColumn("k", F.col("k").cast("int"))
    salary = F.lit(config.GRID_BASE_SALARY) + F.lit(config.GRID_SALARY_STEP) * F.col("k").cast("double")
    personas = F.array(*[F.lit(p) for p in config.PERSONAS])
    return grid.select(
        "source_city", "target_city", "k", salary.alias("salary"),
        F.element_at(personas, (F.col("k") % len(config.PERSONAS)) + 1).alias("persona"),
        "source_cost_index", "target_cost_index",
        equivalent(salary, F.col("source_cost_index"), F.col("target_cost_index")).alias("label"))


def with_delta(rows: DataFrame, current: str, needed: str) -> DataFrame:
    """Add ``delta_pct``, the percent by which ``needed`` differs from
    ``current``, and its ``verdict``; both null where an amount is."""
    now, then = F.col(current), F.col(needed)
    rows = rows.withColumn("delta_pct", F.when(now == 0, F.lit(0.0)).otherwise((then - now) / now * F.lit(100.0)))
    delta, band = F.col("delta_pct"), config.DELTA_SAME_BAND
    return rows.withColumn("verdict", F.when(delta > band, "more_needed").when(delta < -band, "saving")
                           .when(delta.isNotNull(), "same"))


def salary_delta_report(answers: DataFrame) -> DataFrame:
    """Percent difference from the current salary, a verdict and amounts
    grouped the Indian way."""
    out = with_delta(answers, "current_salary", "equivalent_salary")
    return out.select("request_id", "delta_pct", "verdict",
                      indian_grouping(F.col("current_salary")).alias("current_text"),
                      indian_grouping(F.col("equivalent_salary")).alias("equivalent_text"))
