"""Persona-weighted city scores within comparison sets.

A *comparison set* is any group of cities scored together: all cities for a
persona, or the cities of one user request.  Every attribute is min-max
scaled within its set, so scores can never be computed once per city and
filtered afterwards.  All functions take a long table with one row per set
member and a list of set-key columns; windows are partitioned by those keys,
so one hash exchange on the set key serves normalisation, ranking and
drivers.  Sets are small (a request names at most a handful of cities); the
one large set, "all cities", is scored by `score_all_cities` with a grouped
aggregate and a one-row-per-persona broadcast instead of an unpartitioned
window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens import config
from metrolens.functions import nan_to_null, round_dp

def _name(col: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + col.replace("`", "``") + "`"


def _num(x: float) -> str:
    """A double literal in SQL text."""
    return f"{float(x)!r}D"


def _div_sql(num: str, den: str) -> str:
    """SQL twin of `safe_div`: null on a zero or null denominator."""
    return (f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN CAST(NULL AS DOUBLE) "
            f"ELSE CAST(({num}) AS DOUBLE) / CAST(({den}) AS DOUBLE) END")


def _quantity_sql(persona: str) -> dict[str, str]:
    """The 13 scored quantities as SQL text.  Expressions are written as SQL
    text so that each becomes one parsed expression rather than a long chain
    of column calls; the plan is the same."""
    salary = f"CASE WHEN {_name(persona)} = 'early_career' THEN avg_salary_fresher ELSE avg_salary_3yr_exp END"
    return {
        "income_ratio": _div_sql(salary, "cost_of_living_index"),
        "rent_burden": _div_sql("avg_monthly_rent_2bhk", "avg_salary_3yr_exp"),
        "cost_of_living_index": "cost_of_living_index",
        "hospital_beds_per_lakh": "hospital_beds_per_lakh",
        "health_centres_per_lakh": "health_centres_per_lakh",
        "crude_death_rate": "crude_death_rate",
        "pollution_aqi_avg": "pollution_aqi_avg",
        "green_space_index": "green_space_index",
        "tech_job_count_index": "tech_job_count_index",
        "startup_ecosystem_score": "startup_ecosystem_score",
        "growth_ratio": _div_sql("avg_salary_3yr_exp", "avg_salary_fresher"),
        "school_quality_index": "school_quality_index",
        "crime_index": "crime_index",
    }


QUANTITIES = ["income_ratio", "rent_burden", "cost_of_living_index", "hospital_beds_per_lakh",
              "health_centres_per_lakh", "crude_death_rate", "pollution_aqi_avg",
              "green_space_index", "tech_job_count_index", "startup_ecosystem_score",
              "growth_ratio", "school_quality_index", "crime_index"]


def clean_city_attributes(cities: DataFrame) -> DataFrame:
    """City rows with NaN in any scored attribute turned into null."""
    return cities.withColumns({c: nan_to_null(F.col(c).cast("double")) for c in config.SCORED_ATTRIBUTES})


def scaled(x: Column, lo: Column, hi: Column) -> Column:
    """Min-max scaling to 0-100 given the set's bounds.

    A set whose bounds are equal or absent (all null) gives 50 on every row,
    nulls included; otherwise a null value stays null.
    """
    return F.when(hi.isNull() | lo.isNull() | (hi == lo), F.lit(50.0)).otherwise(
        ((x - lo) / (hi - lo)) * F.lit(100.0))


def _scaled_sql(x: str, lo: str, hi: str) -> str:
    """SQL twin of `scaled`."""
    return (f"CASE WHEN {hi} IS NULL OR {lo} IS NULL OR {hi} = {lo} THEN {_num(50)} "
            f"ELSE (({x} - {lo}) / ({hi} - {lo})) * {_num(100)} END")


def minmax_normalise(df: DataFrame, set_cols: list[str], columns: list[str]) -> DataFrame:
    """Replace each listed column by its 0-100 scaling within the set.

    Unknown column names are skipped.
    """
    w = Window.partitionBy(*set_cols)
    present = [c for c in columns if c in df.columns]
    return df.withColumns({
        c: scaled(F.col(c).cast("double"), F.min(c).over(w), F.max(c).over(w)) for c in present})


def _dimension_sql(n: dict[str, str], has_children: str) -> dict[str, str]:
    """The six dimension scores as SQL text over the scaled quantities."""
    inv = {k: f"({_num(100)} - {v})" for k, v in n.items()}
    income = n["income_ratio"]
    affordability = f"({inv['rent_burden']} * {_num(0.5)} + {inv['cost_of_living_index']} * {_num(0.5)})"
    healthcare = (f"({n['hospital_beds_per_lakh']} * {_num(0.40)} + {n['health_centres_per_lakh']} * {_num(0.30)}"
                  f" + {inv['crude_death_rate']} * {_num(0.30)})")
    environment = f"({inv['pollution_aqi_avg']} * {_num(0.60)} + {n['green_space_index']} * {_num(0.40)})"
    career = (f"({n['tech_job_count_index']} * {_num(0.50)} + {n['startup_ecosystem_score']} * {_num(0.30)}"
              f" + {n['growth_ratio']} * {_num(0.20)})")
    bonus = f"CASE WHEN {has_children} THEN {_num(config.CHILDREN_BONUS)} ELSE {_num(0)} END"
    family_raw = (f"({n['school_quality_index']} * {_num(0.30)} + {inv['crime_index']} * {_num(0.30)}"
                  f" + {healthcare} * {_num(0.25)} + {bonus})")
    family = (f"CASE WHEN {family_raw} IS NULL THEN CAST(NULL AS DOUBLE) "
              f"ELSE least(greatest({family_raw}, {_num(0)}), {_num(100)}) END")
    return {
        "income_score": income,
        "affordability_score": affordability,
        "healthcare_score": healthcare,
        "environment_score": environment,
        "career_growth_score": career,
        "family_fit_score": family,
    }


def _weight_sql(persona: str, dim_index: int) -> str:
    arms = " ".join(f"WHEN {_name(persona)} = '{p}' THEN {_num(ws[dim_index])}"
                    for p, ws in config.PERSONA_WEIGHTS.items())
    return f"CASE {arms} END"


def persona_weight(persona: str, dim_index: int) -> Column:
    """The persona's weight of one dimension, as a CASE expression (null for
    an unknown persona)."""
    return F.expr(_weight_sql(persona, dim_index))


def _composite_sql(persona: str) -> str:
    """Weighted sum of the unrounded dimension columns."""
    return " + ".join(f"{_name(col)} * ({_weight_sql(persona, i)})"
                      for i, (_, col, _) in enumerate(config.DIMENSIONS))


def _with_scores(df: DataFrame, persona: str, has_children: str, keep_normalised: bool) -> DataFrame:
    """Add the seven scores given the set bounds of each quantity, held in
    columns ``_lo_<quantity>`` and ``_hi_<quantity>``."""
    q = _quantity_sql(persona)
    df = df.withColumns({f"_q_{k}": F.expr(v) for k, v in q.items()})
    df = df.withColumns({f"_n_{k}": F.expr(_scaled_sql(_name(f"_q_{k}"), _name(f"_lo_{k}"), _name(f"_hi_{k}")))
                         for k in q})
    dims = _dimension_sql({k: _name(f"_n_{k}") for k in q}, has_children)
    df = df.withColumns({c: F.expr(v) for c, v in dims.items()})
    df = df.withColumn("adjusted_life_score", F.expr(_composite_sql(persona)))
    df = df.withColumns({c: round_dp(c, 2) for c in config.SCORE_COLUMNS})
    drop = [f"_q_{k}" for k in q]
    if not keep_normalised:
        drop += [f"_n_{k}" for k in q]
    return df.drop(*drop)


def score_sets(members: DataFrame, set_cols: list[str], persona: str = "persona",
               has_children: str | None = None, keep_normalised: bool = False) -> DataFrame:
    """Score each member city within its set.

    ``members`` holds one row per set and city with the 13 scored attributes,
    a persona column and optionally a boolean children column (null is
    false).  Adds the six dimension scores and ``adjusted_life_score``, all
    rounded to 2 dp; the composite weighs the unrounded dimensions.
    """
    kids = f"coalesce({_name(has_children)}, false)" if has_children else "false"
    w = Window.partitionBy(*set_cols)
    q = _quantity_sql(persona)
    staged = members.withColumns({f"_q_{k}": F.expr(v) for k, v in q.items()})
    staged = staged.withColumns({f"_lo_{k}": F.min(f"_q_{k}").over(w) for k in q}
                                | {f"_hi_{k}": F.max(f"_q_{k}").over(w) for k in q})
    out = _with_scores(staged.drop(*[f"_q_{k}" for k in q]), persona, kids, keep_normalised)
    return out.drop(*[f"_lo_{k}" for k in q], *[f"_hi_{k}" for k in q])


def personas_frame(spark) -> DataFrame:
    """The three personas as a literal three-row table."""
    return spark.createDataFrame([(p,) for p in config.PERSONAS], "persona string")


def score_all_cities(cities: DataFrame, children: bool | None = False,
                     keep_normalised: bool = False) -> DataFrame:
    """Every city for every persona, scaled over the whole city table.

    The bounds come from one grouped aggregate per persona (a three-row
    result), broadcast back onto the city rows: no window without a
    partition key, so the city table may be of any size.  ``children`` None
    scores both with and without the family bonus (column ``has_children``).
    """
    spark = cities.sparkSession
    cities = clean_city_attributes(cities)
    members = cities.join(F.broadcast(personas_frame(spark)), how="cross")
    if children is None:
        kids = spark.createDataFrame([(False,), (True,)], "has_children boolean")
        members = members.join(F.broadcast(kids), how="cross")
    else:
        members = members.withColumn("has_children", F.lit(children))
    q = _quantity_sql("persona")
    members = members.withColumns({f"_q_{k}": F.expr(v) for k, v in q.items()})
    aggs = [F.min(f"_q_{k}").alias(f"_lo_{k}") for k in q] + [F.max(f"_q_{k}").alias(f"_hi_{k}") for k in q]
    bounds_df = members.groupBy("persona").agg(*aggs)
    joined = members.drop(*[f"_q_{k}" for k in q]).join(F.broadcast(bounds_df), "persona")
    out = _with_scores(joined, "persona", "has_children", keep_normalised)
    return out.drop(*[f"_lo_{k}" for k in q], *[f"_hi_{k}" for k in q])


def rank_in_set(scored: DataFrame, set_cols: list[str], score: str = "adjusted_life_score",
                name: str = "city_name", rank_col: str = "rank") -> DataFrame:
    """Rank 1..n by score descending, ties by name; null scores rank last.

    Ranks are never shared.
    """
    w = Window.partitionBy(*set_cols).orderBy(F.col(score).desc_nulls_last(), F.col(name).asc())
    return scored.withColumn(rank_col, F.row_number().over(w).cast("int"))


def _dimension_array(persona: str, weighted: bool) -> Column:
    """Array of (ordinal, label, score, contribution) for the scored dimensions."""
    items = []
    for i, (_, col, label) in enumerate(config.DIMENSIONS):
        w = persona_weight(persona, i)
        contribution = F.col(col) * w if weighted else F.col(col)
        items.append(F.struct(
            F.lit(i).alias("ord"), F.lit(label).alias("label"), F.col(col).alias("score"),
            contribution.alias("contribution"), w.alias("weight")))
    return F.array(*items)


def drivers(scored: DataFrame, persona: str = "persona") -> DataFrame:
    """Add top and bottom drivers of each scored row.

    Contribution is the rounded dimension score times the persona weight,
    over dimensions with a non-zero weight (all dimensions, unweighted, when
    every weight is zero).  Ties go to the earliest dimension; null scores
    are skipped.  The driver score is the unweighted rounded score.
    """
    arr = _dimension_array(persona, weighted=True)
    nonzero = F.filter(arr, lambda s: (s["weight"] != 0) & s["score"].isNotNull())
    raw = F.filter(_dimension_array(persona, weighted=False), lambda s: s["score"].isNotNull())
    any_weight = F.exists(arr, lambda s: s["weight"] != 0)
    cand = F.when(any_weight, nonzero).otherwise(raw)
    top = F.array_min(F.transform(cand, lambda s: F.struct(
        (-s["contribution"]).alias("k"), s["ord"].alias("o"), s["label"].alias("label"),
        s["score"].alias("score"))))
    bottom = F.array_min(F.transform(cand, lambda s: F.struct(
        s["contribution"].alias("k"), s["ord"].alias("o"), s["label"].alias("label"),
        s["score"].alias("score"))))
    return (scored.withColumn("_top", top).withColumn("_bottom", bottom)
            .withColumn("top_driver", F.col("_top.label"))
            .withColumn("top_driver_score", F.col("_top.score"))
            .withColumn("bottom_driver", F.col("_bottom.label"))
            .withColumn("bottom_driver_score", F.col("_bottom.score"))
            .drop("_top", "_bottom"))


def extreme_dimension_names(scored: DataFrame) -> DataFrame:
    """Strongest and weakest unweighted rounded dimension (short names),
    ties to the earliest dimension, null scores skipped."""
    items = [F.struct(F.lit(i).alias("o"), F.lit(name).alias("name"), F.col(col).alias("s"))
             for i, (name, col, _) in enumerate(config.DIMENSIONS)]
    arr = F.filter(F.array(*items), lambda s: s["s"].isNotNull())
    hi = F.array_min(F.transform(arr, lambda s: F.struct((-s["s"]).alias("k"), s["o"].alias("o"),
                                                          s["name"].alias("name"))))
    lo = F.array_min(F.transform(arr, lambda s: F.struct(s["s"].alias("k"), s["o"].alias("o"),
                                                          s["name"].alias("name"))))
    return scored.withColumn("strongest", hi["name"]).withColumn("weakest", lo["name"])


def best_in_set(scored: DataFrame, set_cols: list[str], score: str = "adjusted_life_score",
                name: str = "city_name") -> DataFrame:
    """One row per set: the member with the highest non-null score, ties to
    the alphabetically first name.  Sets whose scores are all null vanish.

    Uses the rank window of `rank_in_set`, which shares the set-key exchange
    of the scoring windows, so picking the winner adds no shuffle.
    """
    ranked = scored if "rank" in scored.columns else rank_in_set(scored, set_cols, score, name)
    return (ranked.where((F.col("rank") == 1) & F.col(score).isNotNull())
            .select(*set_cols, F.col(name).alias("winner"), F.col(score)))


def band(score: Column) -> Column:
    return (F.when(score.isNull(), F.lit(None).cast("string"))
            .when(score >= config.BAND_GREEN, F.lit("green"))
            .when(score >= config.BAND_AMBER, F.lit("amber"))
            .otherwise(F.lit("red")))


def score_grid(scored: DataFrame, set_cols: list[str]) -> DataFrame:
    """Long table of the seven scores per member with best-in-set flag
    (the set maximum, compared in whole hundredths), colour band and percentile rank
    ((rank - 1) / (n - 1), ties sharing the lowest rank; 0 for one member)."""
    names = [("income", "income_score"), ("affordability", "affordability_score"),
             ("healthcare", "healthcare_score"), ("environment", "environment_score"),
             ("career_growth", "career_growth_score"), ("family_fit", "family_fit_score"),
             ("composite", "adjusted_life_score")]
    long = scored.select(*set_cols, "city_name", F.explode(F.array(*[
        F.struct(F.lit(n).alias("score_name"), F.col(c).alias("score")) for n, c in names])).alias("_s"))
    long = long.select(*set_cols, "city_name", "_s.score_name", "_s.score")
    w = Window.partitionBy(*set_cols, "score_name")
    wo = w.orderBy(F.col("score").asc_nulls_first())
    return (long
            .withColumn("is_best", F.round((F.max("score").over(w) - F.col("score")) * 100) < 1)
            .withColumn("band", band(F.col("score")))
            .withColumn("pct_rank", F.percent_rank().over(wo).cast("double")))
