"""What users' choices say about the score dimensions: a conditional logit model.

The chance that a user picks a city of a compared set is proportional to the
exponential of its weighted dimension scores.  The weights are fitted by Newton's
method.  Each step is one aggregation over the choices, and only its sums, a few
dozen numbers per persona, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens import config
from metrolens.functions import norm_key, split_pipe
from metrolens.operators import scoring as sc

RIDGE = 0.001
NEUTRAL_SCORE = 50.0  # stands for a missing score
TOLERANCE = 1e-12
MAX_STEPS = 100
SIZE = len(config.DIMENSIONS)


def choice_sets(queries: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per persona and compared set: chosen (how often each city was
    selected) and scores (the dimension scores of each city, in hundredths).

    Queries count if all their cities are known, at least two differ and the
    selected one is among them.  Equal sets are scored once.
    """
    known = cities.select(norm_key("city_name").alias("_key"), "city_id")
    named = queries.where(F.col("persona").isin(config.PERSONAS)).select(
        "query_id", "persona", norm_key("selected_city").alias("selected"),
        F.array_distinct(F.transform(split_pipe("compared_cities"), F.lower)).alias("keys"))
    named = named.where("array_contains(keys, selected) AND size(keys) > 1").groupBy("persona", "keys", "selected").count()
    sets = named.groupBy("persona", F.array_sort("keys").alias("keys"), "selected").agg(F.sum("count").alias("count"))
    # Every city of a set, with how often it was selected.
    members = sets.groupBy("persona", "keys").agg(F.map_from_entries(F.collect_list(F.struct("selected", "count"))).alias("counts"))
    members = members.withColumn("_key", F.explode("keys")).join(known, "_key").withColumn(
        "chosen", F.coalesce(F.try_element_at("counts", "_key"), F.lit(0)))
    scored = sc.score_sets(members.join(sc.clean_city_attributes(cities), "city_id"), ["persona", "keys"])
    scores = F.array(*(F.coalesce(column, F.lit(NEUTRAL_SCORE)) / 100 for _, column, _ in config.DIMENSIONS))
    return scored.groupBy("persona", "keys").agg(
        F.collect_list(F.struct(F.col("chosen").cast("double").alias("chosen"), scores.alias("scores"))).alias("cities")).where(
        "size(cities) = size(keys)").select("persona", "cities.chosen", F.flatten("cities.scores").alias("scores"))


def moments(batch: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
    """Choices, log-likelihood, its gradient and curvature at ``weights``, summed over the sets."""
    first = batch.column("chosen").offsets.to_numpy()[:-1]
    chosen = batch.column("chosen").values.to_numpy()
    x = batch.column("scores").values.to_numpy().reshape(-1, SIZE)
    owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(chosen))))
    value = x @ weights
    value -= np.maximum.reduceat(value, first)[owner]
    total = np.add.reduceat(np.exp(value), first)
    chance = np.exp(value) / total[owner]
    count = np.add.reduceat(chosen, first)
    mean = np.add.reduceat(chance[:, None] * x, first)
    likelihood = chosen @ (value - np.log(total)[owner])
    spread = (count[owner] * chance) * x.T @ x - (count * mean.T) @ mean
    return np.concatenate([[count.sum(), likelihood], chosen @ x - count @ mean, spread.ravel()])


def fit_weights(sets: DataFrame) -> dict[str, tuple[int, np.ndarray]]:
    """Choices and best weights of each persona: the maximum of the mean
    log-likelihood less RIDGE times the sum of squared weights.

    ``sets`` is used once for every step, so store it first.
    """
    weights: dict[str, np.ndarray] = {}
    step: dict[str, np.ndarray] = {}
    reached: dict[str, float] = {}
    choices: dict[str, int] = {}
    for _ in range(MAX_STEPS):
        current = dict(weights)

        def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for persona in config.PERSONAS:
                    own = batch.filter(pc.equal(batch.column("persona"), persona))
                    if len(own):
                        sums = moments(own, current.get(persona, np.zeros(SIZE)))
                        yield pa.RecordBatch.from_arrays([pa.array([persona] * len(sums)), pa.array(np.arange(len(sums))), pa.array(sums)],
                                                         ["persona", "place", "value"])

        found = sets.mapInArrow(add_up, "persona string, place long, value double").groupBy("persona", "place").agg(F.sum("value")).collect()
        sums = {p: np.zeros(2 + SIZE + SIZE ** 2) for p in {r.persona for r in found}}
        for persona, place, value in found:
            sums[persona][place] = value
        moving = False
        for persona, own in sums.items():
            w = weights.get(persona, np.zeros(SIZE))
            choices[persona] = round(own[0])
            goal = own[1] / own[0] - RIDGE * w @ w
            if goal < reached.get(persona, -np.inf) - TOLERANCE:
                # The last step went too far: take half of it.
                step[persona] = step[persona] / 2
                weights[persona] = w - step[persona]
                moving = True
                continue
            reached[persona] = goal
            slope = own[2:2 + SIZE] / own[0] - 2 * RIDGE * w
            curve = own[2 + SIZE:].reshape(SIZE, SIZE) / own[0] + 2 * RIDGE * np.eye(SIZE)
            step[persona] = np.linalg.solve(curve, slope)
            weights[persona] = w + step[persona]
            moving |= bool(np.abs(step[persona]).max() > 1e-10)
        if not moving:
            break
    return {p: (choices[p], weights[p]) for p in weights}
