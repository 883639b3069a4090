"""Request tables: validation, city-name resolution and fingerprints.

A request row names cities as typed.  Resolution explodes the list with its
positions (a narrow step, so a request's cities stay in its partition),
looks names up in the city dimension through a broadcast join on the
stripped, lowercased name, and gathers per-request facts with windows
partitioned by request id.  A request holds a bounded number of names, so no
window partition grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens import config
from metrolens.functions import norm_key, split_pipe, strip_ws


def city_lookup(cities: DataFrame) -> DataFrame:
    """City dimension keyed by stripped, lowercased name (``_key``)."""
    return cities.withColumn("_key", norm_key("city_name"))


def resolve_names(requests: DataFrame, cities: DataFrame, id_col: str = "request_id",
                  list_col: str = "cities", keep: list[str] | None = None,
                  city_cols: list[str] | None = None) -> DataFrame:
    """One row per request and listed name: ``position`` (1-based),
    ``typed_name`` and canonical ``city_name`` (null if unknown), plus the
    request columns in ``keep`` and dimension columns in ``city_cols``.

    Requests with an empty or null list keep one row with null position so
    that they can still be rejected with a reason.
    """
    keep = keep or []
    city_cols = city_cols or []
    exploded = requests.select(
        id_col, *keep, F.coalesce(F.size(list_col), F.lit(0)).alias("n_listed"),
        F.posexplode_outer(list_col).alias("_pos", "typed_name"))
    exploded = (exploded.withColumn("position", (F.col("_pos") + 1).cast("int"))
                .drop("_pos").withColumn("_key", norm_key("typed_name")))
    dim = city_lookup(cities).select("_key", "city_name", *city_cols)
    return exploded.join(dim, "_key", "left").drop("_key")


def request_reasons(resolved: DataFrame, id_col: str = "request_id",
                    max_cities: int = config.MAX_COMPARED,
                    min_cities: int = config.MIN_COMPARED) -> DataFrame:
    """Add ``reasons`` (array of rule codes, empty when valid) and ``valid``.

    Rules in order: unknown_persona (persona not exactly one of the three),
    bad_income (income not above zero), bad_experience (not 0 to 50),
    bad_city_count (fewer than ``min_cities`` or more than ``max_cities``
    names), unknown_city (a name matches no city), duplicate_city (two names
    match the same city).
    """
    w = Window.partitionBy(id_col)
    unknown = F.sum(F.when(F.col("position").isNotNull() & F.col("city_name").isNull(), 1)
                    .otherwise(0)).over(w)
    distinct = F.size(F.collect_set("city_name").over(w))
    matched = F.count("city_name").over(w)
    lo, hi = config.EXPERIENCE_RANGE
    rules = [
        ("unknown_persona", ~F.coalesce(F.col("persona").isin(list(config.PERSONA_WEIGHTS)), F.lit(False))),
        ("bad_income", ~F.coalesce(F.col("user_monthly_income") > 0, F.lit(False))),
        ("bad_experience", ~F.coalesce(F.col("years_experience").between(lo, hi), F.lit(False))),
        ("bad_city_count", (F.col("n_listed") < min_cities) | (F.col("n_listed") > max_cities)),
        ("unknown_city", unknown > 0),
        ("duplicate_city", distinct < matched),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in rules]))
    return resolved.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def rejected_requests(checked: DataFrame, id_col: str = "request_id") -> DataFrame:
    """One row per rejected request with its reasons (the quarantine table)."""
    return (checked.where(~F.col("valid") & (F.col("position").isNull() | (F.col("position") == 1)))
            .select(id_col, "reasons"))


def fingerprint(cols: list[Column]) -> Column:
    """SHA-256 hex digest of the JSON of the given columns; equal content
    (order and case counting, null equal to null) gives an equal digest."""
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def comparison_dedup(requests: DataFrame) -> DataFrame:
    """Fingerprint each request's content and flag repeats.

    ``first_request_id`` is the smallest request id with the same
    fingerprint, found by a grouped minimum joined back: partial
    aggregation keeps the exchange to one row per fingerprint and
    partition.  The join has a key of its own, so that both its sides are
    exchanged and Spark can split the rows of a content that repeats millions of
    times over several tasks.
    """
    content = [F.col("cities"), F.col("persona"), F.col("user_monthly_income"),
               F.col("years_experience"), F.col("has_children")]
    fp = requests.select("request_id", fingerprint(content).alias("fingerprint"))
    firsts = fp.groupBy("fingerprint").agg(F.min("request_id").alias("first_request_id"))
    firsts = firsts.select(F.reverse("fingerprint").alias("_key"), "first_request_id")
    return (fp.withColumn("_key", F.reverse("fingerprint")).join(firsts, "_key")
            .select("request_id", "fingerprint", "first_request_id",
                    (F.col("request_id") != F.col("first_request_id")).alias("is_repeat")))


def candidate_lists(profiles: DataFrame) -> DataFrame:
    """Compared-city list per profile: current city first, then the targets
    with every case-insensitive match of the current city removed."""
    current = strip_ws("current_city")
    targets = split_pipe("target_cities")
    rest = F.filter(targets, lambda t: F.lower(t) != F.lower(current))
    compared = F.concat(F.array(current), rest)
    return profiles.select("user_id", compared.alias("compared"),
                           F.array_join(compared, "|").alias("compared_text"))


def profile_reasons(profiles: DataFrame) -> DataFrame:
    """One row per profile: ``accepted`` and ``reasons`` in rule order."""
    a_lo, a_hi = config.PROFILE_AGE
    d_lo, d_hi = config.PROFILE_DEPENDENTS
    e_lo, e_hi = config.EXPERIENCE_RANGE

    def blank(c: Column) -> Column:
        return F.coalesce(strip_ws(c) == "", F.lit(True))

    rules = [
        ("unknown_persona", ~F.coalesce(F.col("persona").isin(list(config.PERSONA_WEIGHTS)), F.lit(False))),
        ("bad_age", ~F.coalesce(F.col("age").between(a_lo, a_hi), F.lit(False))),
        ("no_current_city", blank(F.col("current_city"))),
        ("no_targets", F.size(split_pipe("target_cities")) == 0),
        ("bad_income", ~F.coalesce(F.col("monthly_income") > 0, F.lit(False))),
        ("bad_dependents", ~F.coalesce(F.col("dependents_count").between(d_lo, d_hi), F.lit(False))),
        ("missing_priority", blank(F.col("priority_1")) | blank(F.col("priority_2")) | blank(F.col("priority_3"))),
        ("bad_experience", ~F.coalesce(F.col("years_experience").between(e_lo, e_hi), F.lit(False))),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in rules]))
    return profiles.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)
