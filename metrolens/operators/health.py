"""Vital statistics: harmonising five file layouts, population estimates,
rates, ratios and per-city summaries.

Vital rows are annual (one per city, year and source line), so per-city
windows stay small; population anchors are a few per city and are gathered
into one sorted array per city, joined on the city key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens import config
from metrolens.functions import clean_flag, nan_to_null, norm_key, safe_div, strip_ws, trunc_long
from metrolens.operators.reports import report_vitals_summary

COUNT_COLUMNS = [
    "births_male", "births_female", "total_births", "municipal_births", "births_reported",
    "births_registered", "deaths_male", "deaths_female", "deaths_others", "total_deaths",
    "municipal_deaths", "deaths_reported", "deaths_registered", "infant_deaths",
]
RATE_COLUMNS = ["crude_death_rate", "crude_birth_rate_per_1000", "crude_death_rate_per_1000"]


def parse_year(c: Column) -> Column:
    """Year typed as text (' 2011', '2011.0') as an integer; null if it is no
    whole number."""
    text = strip_ws(c)
    return F.when(text.rlike(r"^[+-]?[0-9]+(\.0*)?$"), trunc_long(text.try_cast("double")).try_cast("int"))


def canonical_city(df: DataFrame, cities: DataFrame, raw_col: str, out_col: str = "city_name") -> DataFrame:
    """Attach the canonical city name of a raw spelling (stripped, case
    ignored) through a broadcast lookup; unknown names give null."""
    dim = cities.select(norm_key("city_name").alias("_ck"), F.col("city_name").alias(out_col))
    return df.withColumn("_ck", norm_key(raw_col)).join(dim, "_ck", "left").drop("_ck")


def layout_totals(layout: Column) -> tuple[Column, Column]:
    """Annual birth and death totals by layout."""
    births = deaths = None
    for name, (b, d) in config.LAYOUT_TOTALS.items():
        if b is None:
            bt = F.col("births_male") + F.col("births_female")
            dt = F.col("deaths_male") + F.col("deaths_female")
        else:
            bt, dt = F.col(b), F.col(d)
        births = F.when(layout == name, bt) if births is None else births.when(layout == name, bt)
        deaths = F.when(layout == name, dt) if deaths is None else deaths.when(layout == name, dt)
    return births.cast("long"), deaths.cast("long")


def anchors_by_city(anchors: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per canonical city: its anchors as an array sorted by year.

    A city holds a handful of census anchors, so each array is small.
    A repeated (city, year) keeps the anchor with the largest id.
    """
    a = canonical_city(anchors, cities, "city_name", "_city").where(F.col("_city").isNotNull())
    a = (a.groupBy("_city", "year").agg(F.max_by("population", "anchor_id").alias("population")))
    return (a.groupBy(F.col("_city").alias("city_name"))
            .agg(F.array_sort(F.collect_list(F.struct(
                F.col("year").cast("int").alias("y"), F.col("population").cast("long").alias("p")))).alias("anchors")))


def interpolate(anchors: Column, year: Column) -> Column:
    """Population in ``year`` from a sorted anchor array.

    Between neighbouring anchors: ``int(p0 + ((y - y0) / (y1 - y0)) * (p1 - p0))``.
    At or beyond an end anchor the end segment is extended:
    ``max(int(p_end + slope * (y - y_end)), 1)``.  One anchor gives its
    population; none gives null.  Evaluated in doubles in this order, since
    truncation exposes float rounding.
    """
    n = F.size(anchors)
    first, second = F.element_at(anchors, 1), F.element_at(anchors, 2)
    last, before_last = F.element_at(anchors, -1), F.element_at(anchors, -2)
    y = year.cast("double")

    def slope(a: Column, b: Column) -> Column:
        return (b["p"] - a["p"]).cast("double") / (b["y"] - a["y"]).cast("double")

    def extend(end: Column, s: Column) -> Column:
        return F.greatest(trunc_long(end["p"].cast("double") + s * (y - end["y"].cast("double"))), F.lit(1).cast("long"))

    lo = F.element_at(F.filter(anchors, lambda a: a["y"] <= year), -1)
    hi = F.element_at(F.filter(anchors, lambda a: a["y"] > year), 1)
    frac = (y - lo["y"].cast("double")) / (hi["y"] - lo["y"]).cast("double")
    between = trunc_long(lo["p"].cast("double") + frac * (hi["p"] - lo["p"]).cast("double"))
    return (F.when(anchors.isNull() | (n == 0), F.lit(None).cast("long"))
            .when(n == 1, first["p"])
            .when(year <= first["y"], extend(first, slope(first, second)))
            .when(year >= last["y"], extend(last, slope(before_last, last)))
            .otherwise(between)).cast("long")


def population_for(pairs: DataFrame, anchors: DataFrame, cities: DataFrame,
                   year_col: str = "year") -> DataFrame:
    """Add ``pop_estimate`` to rows keyed by canonical ``city_name`` and year."""
    by_city = anchors_by_city(anchors, cities)
    return (pairs.join(by_city, "city_name", "left")
            .withColumn("pop_estimate", interpolate(F.col("anchors"), F.col(year_col)))
            .drop("anchors"))


def conform_vitals(vitals: DataFrame, cities: DataFrame) -> DataFrame:
    """Parsed vital rows: canonical city, integer year, layout totals,
    part-year flag and data source.  Rows whose city or year does not parse
    keep null ``city_name`` or ``year`` (see `vital_rejects`)."""
    v = canonical_city(vitals, cities, "city")
    v = v.withColumn("year", parse_year(F.col("year")))
    v = v.withColumns({c: nan_to_null(F.col(c).cast("double")) for c in RATE_COLUMNS})
    births, deaths = layout_totals(F.col("layout"))
    return (v.withColumn("total_births", births).withColumn("total_deaths", deaths)
            .withColumn("partial_year", (F.col("layout") == "sex_split") & clean_flag("partial_year"))
            .withColumn("data_source", F.coalesce(F.col("data_source"), F.lit("real"))))


def vital_rejects(conformed: DataFrame, keys: Sequence[str] = ("row_id", "source_file", "line_no")) -> DataFrame:
    """Rows whose city matches no known city or whose year is not a number."""
    return conformed.where(F.col("city_name").isNull() | F.col("year").isNull()).select(
        *keys,
        F.array_compact(F.array(F.when(F.col("city_name").isNull(), F.lit("unknown_city")),
                                F.when(F.col("year").isNull(), F.lit("bad_year")))).alias("reasons"))


def reported_infant_deaths(parsed: DataFrame, lines: DataFrame, cities: DataFrame) -> DataFrame:
    """city_name, year and infant_deaths from the departmental reports that have
    such a line; of several reports for a city and year, the smallest file path counts."""
    has_line = parsed.where(F.col("subject") == "Infant deaths").select("file_path").distinct()
    found = report_vitals_summary(parsed, lines).join(has_line, "file_path", "left_semi")
    return canonical_city(found, cities, "city").where("city_name IS NOT NULL").groupBy("city_name", "year").agg(
        F.min_by("infant_deaths", "file_path").alias("infant_deaths"))


def health_summary(vitals: DataFrame, anchors: DataFrame, cities: DataFrame) -> DataFrame:
    """The conformed city-year health table: one row per parsed vital row
    with population estimate, rates per 1,000 and death-birth ratio.  Rows
    of the rates_given layout keep their supplied rates."""
    v = conform_vitals(vitals, cities).where(F.col("city_name").isNotNull() & F.col("year").isNotNull())
    v = population_for(v, anchors, cities)
    given = F.col("layout") == "rates_given"

    def per_1000(c: str) -> Column:
        return safe_div(F.col(c), F.col("pop_estimate")) * F.lit(1000.0)

    return v.select(
        "row_id", "city_name", "year", "layout", "total_births", "total_deaths",
        F.col("infant_deaths").cast("long").alias("infant_deaths"), "pop_estimate",
        F.when(given, F.col("crude_birth_rate_per_1000")).otherwise(per_1000("total_births"))
        .alias("crude_birth_rate_per_1000"),
        F.when(given, F.col("crude_death_rate_per_1000")).otherwise(per_1000("total_deaths"))
        .alias("crude_death_rate_per_1000"),
        safe_div(F.col("total_deaths"), F.col("total_births")).alias("death_birth_ratio"),
        "partial_year", "data_source")


def complete_periods(health: DataFrame) -> DataFrame:
    """Rows of complete years only; part-year rows stay stored."""
    return health.where(~F.col("partial_year"))


def latest_rows(df: DataFrame, n: int, part: str = "city_name", year: str = "year",
                tie: str = "row_id", seq: str = "seq") -> DataFrame:
    """The ``n`` newest rows per city (ties by smallest ``tie``), numbered 1
    for the newest.  Top-k per partition lets Spark limit each partition
    before the exchange."""
    w = Window.partitionBy(part).orderBy(F.col(year).desc(), F.col(tie).asc())
    return df.withColumn(seq, F.row_number().over(w).cast("int")).where(F.col(seq) <= n)


def vital_ratios(vitals: DataFrame) -> DataFrame:
    """Coverage, completeness and sex ratios, each only on the layout that
    supplies its inputs; null on a zero or null denominator."""
    lay = F.col("layout")

    def only(name: str, c: Column) -> Column:
        return F.when(lay == name, c)

    return vitals.select(
        "row_id",
        only("municipal_split", safe_div(F.col("municipal_births"), F.col("total_births"))).alias("municipal_birth_share"),
        only("municipal_split", safe_div(F.col("municipal_deaths"), F.col("total_deaths"))).alias("municipal_death_share"),
        only("registration", safe_div(F.col("births_registered"), F.col("births_reported"))).alias("births_completeness"),
        only("registration", safe_div(F.col("deaths_registered"), F.col("deaths_reported"))).alias("deaths_completeness"),
        only("component_deaths", safe_div(F.col("deaths_male"), F.col("total_deaths"))).alias("male_death_share"),
        only("sex_split", safe_div(F.col("births_female"), F.col("births_male")) * F.lit(1000.0)).alias("female_per_1000_male"),
    )


def vitals_summary(health: DataFrame) -> DataFrame:
    """Per city: rows, year range, sums and mean ratio over complete years,
    and the number of part-year rows."""
    full = ~F.col("partial_year")
    return health.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.sum(F.when(full, F.col("total_births"))).cast("long").alias("sum_births"),
        F.sum(F.when(full, F.col("total_deaths"))).cast("long").alias("sum_deaths"),
        F.avg(F.when(full, F.col("death_birth_ratio"))).alias("mean_death_birth_ratio"),
        F.count_if(F.col("partial_year")).cast("long").alias("partial_years"))


def component_sum_check(vitals: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city: checked rows (all four death counts present) and rows where
    male + female + others differ from the total.  A warning only."""
    parts = ["deaths_male", "deaths_female", "deaths_others", "total_deaths"]
    v = canonical_city(vitals.where(F.col("layout") == "component_deaths"), cities, "city")
    checked = v.where(F.col("city_name").isNotNull())
    for c in parts:
        checked = checked.where(F.col(c).isNotNull())
    mismatch = (F.col("deaths_male") + F.col("deaths_female") + F.col("deaths_others")) != F.col("total_deaths")
    return checked.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("checked"), F.count_if(mismatch).cast("long").alias("mismatched"))


def estimate_missing_vitals(cities: DataFrame, vitals: DataFrame) -> DataFrame:
    """Seven labelled estimate years for every city with no vital rows,
    projected from its static death rate (halves round to even)."""
    have = canonical_city(vitals, cities, "city").where(F.col("city_name").isNotNull()).select("city_name")
    missing = cities.join(have, "city_name", "left_anti")
    b0, bg, bm, bf = config.VITAL_ESTIMATE_BIRTHS
    d0, dg, dm, df_ = config.VITAL_ESTIMATE_DEATHS
    i = F.col("i").cast("double")
    base = nan_to_null(F.col("crude_death_rate").cast("double"))
    out = missing.select("city_name", base.alias("base"),
                         F.explode(F.sequence(F.lit(0), F.lit(config.VITAL_ESTIMATE_YEARS - 1))).alias("i"))
    out = out.withColumns({
        "year": (F.lit(config.VITAL_ESTIMATE_FIRST_YEAR) + F.col("i")).cast("int"),
        "total_births": F.rint(F.lit(b0) * (F.lit(1.0) + F.lit(bg) * i)).cast("long"),
        "total_deaths": F.rint(F.lit(d0) * (F.lit(1.0) + F.lit(dg) * i)).cast("long"),
    })
    return out.select(
        "city_name", "year", "total_births",
        F.rint(F.col("total_births") * F.lit(bm)).cast("long").alias("births_male"),
        F.rint(F.col("total_births") * F.lit(bf)).cast("long").alias("births_female"),
        "total_deaths",
        F.rint(F.col("total_deaths") * F.lit(dm)).cast("long").alias("deaths_male"),
        F.rint(F.col("total_deaths") * F.lit(df_)).cast("long").alias("deaths_female"),
        (F.col("base") + F.lit(config.VITAL_ESTIMATE_DEATH_RATE_STEP) * i).alias("crude_death_rate"),
        (F.col("base") + F.lit(config.VITAL_ESTIMATE_BIRTH_RATE_OFFSET)
         + F.lit(config.VITAL_ESTIMATE_BIRTH_RATE_STEP) * i).alias("crude_birth_rate"),
        F.lit("estimate").alias("data_source"), F.lit(False).alias("partial_year"))


def year_over_year(health: DataFrame) -> DataFrame:
    """Percent change of births and deaths against exactly the previous
    year, over complete years (one row per city and year, smallest row id)."""
    full = complete_periods(health)
    w1 = Window.partitionBy("city_name", "year").orderBy("row_id")
    full = full.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") == 1).drop("_r")
    w = Window.partitionBy("city_name").orderBy("year")
    prev_year = F.lag("year").over(w)

    def change(c: str) -> Column:
        prev = F.lag(c).over(w)
        return F.when((prev_year == F.col("year") - 1) & prev.isNotNull() & (prev != 0) & F.col(c).isNotNull(),
                      (F.col(c).cast("double") / prev.cast("double") - F.lit(1.0)) * F.lit(100.0))

    return full.select("city_name", "year", change("total_births").alias("births_change_pct"),
                       change("total_deaths").alias("deaths_change_pct"))
