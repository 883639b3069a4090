"""Document rates that bring a corpus to target token shares by domain.

A classifier trained on a labelled table gives every document a posterior over
the domains, so a document may count towards several.  Nonnegative rates are
then fitted by projected gradient descent on the squared distance between the
expected tokens of each domain and its target.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.common import stored, text_slices, words_by_text
from metrolens.llm.subword_model import label_sample, train_subword_model
from metrolens.sources.tables import read_table

# Target share of tokens by domain of the labels table: fewer toxic and poor
# tokens, yet some of both, so that most documents stay in the mix.
TARGETS = {"plain": 0.88, "toxic": 0.07, "poor": 0.05}
# Posteriors are kept in steps of 1/100.  All documents with the same posterior
# have the same gradient, so three domains need at most 5,151 rates.
STEPS = 100
MAX_ITERATIONS = 60
TOLERANCE = 1e-3
# Domains that posteriors hardly tell apart make the plain descent crawl, so the
# totals are decorrelated first, up to this share of their overall curvature.
DAMPING = 0.03


def label_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, label): the number of the domain in TARGETS that a labelled document belongs to."""
    domain = F.when(F.col("toxic") == 1, 1).when(F.col("quality") == 0, 2).when(F.col("quality") == 1, 0)
    return labels.select("doc_id", domain.alias("label")).dropna()


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: int) -> DataFrame:
    """doc_id, tokens (words between white space) and posterior (hundredths per domain) of every document."""
    model = train_subword_model(label_sample(docs, labelled), domains)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = model.probabilities(batch.column("text"))
            # Round the running total, so that the steps of a row add up.
            steps = np.diff(np.rint(np.cumsum(shares, axis=1) * STEPS), axis=1, prepend=0).astype(np.int32)
            tokens = [np.bincount(words_by_text(data, offsets)[2], minlength=len(offsets) - 1)
                      for _, _, data, offsets in text_slices(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(tokens) if tokens else [], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(steps) + 1) * domains, pa.int32()), pa.array(steps.ravel()))],
                ["doc_id", "tokens", "posterior"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, tokens long, posterior array<int>")


def _rates(steps: list[tuple[float, list[float]]]) -> Column:
    """The last two rates (``now``, ``before``) of a posterior after the given
    (momentum, gradient) steps, from 1 on and never below 0."""
    start = "named_struct('now', 1D, 'before', 1D)"
    if not steps:
        return F.expr(start)
    moves = ", ".join(f"struct({m!r}D AS m, array({', '.join(f'{x!r}D' for x in g)}) AS g)" for m, g in steps)
    return F.expr(
        f"aggregate(array({moves}), {start}, (rate, step) -> named_struct('now', greatest(0D, "
        "rate.now + step.m * (rate.now - rate.before) - "
        "aggregate(zip_with(posterior, step.g, (p, s) -> p * s), 0D, (a, b) -> a + b)), 'before', rate.now))")


def held_down(targets: np.ndarray, present: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Targets of at most ``most`` times the present shares; what that frees goes to the other domains."""
    limits = np.multiply(most, present, where=np.isfinite(most), out=np.full(len(most), np.inf))
    low = np.minimum(targets, limits)
    free = np.where(targets <= limits, targets, 0)
    return low + free / free.sum() * (targets.sum() - low.sum()) if free.sum() else targets


def fit_rates(cells: DataFrame, targets: list[float], most: list[float]) -> DataFrame:
    """posterior and rate for ``cells`` (posterior, tokens).

    Each iteration is one Spark aggregation over the cells.  It works out the
    current rates from the steps so far, so nothing is kept between iterations.
    The descent has momentum, which starts anew whenever the distance grows.
    """
    k = len(targets)
    share = [F.get("posterior", F.lit(i)) / STEPS for i in range(k)]
    mass = cells.agg(*[F.coalesce(F.sum(F.col("tokens") * a * b), F.lit(0.0)) for a in share for b in share],
                     F.coalesce(F.sum("tokens"), F.lit(0))).first()
    total = float(mass[k * k]) or 1.0
    curvature = np.array(mass[:k * k], float).reshape(k, k) / total
    # The posteriors of a document add up to 1, so each row adds up to a domain's share.
    weights = held_down(np.array(targets), curvature.sum(axis=1), np.array(most))
    scale = np.linalg.inv(curvature + max(DAMPING * float(np.trace(curvature)), 1e-9) * np.eye(k))
    steps: list[tuple[float, list[float]]] = []
    age, last = 0, np.inf
    for _ in range(MAX_ITERATIONS):
        sums = cells.withColumn("rate", _rates(steps)).agg(
            *[F.coalesce(F.sum(F.col(f"rate.{at}") * F.col("tokens") * s), F.lit(0.0))
              for at in ("now", "before") for s in share]).first()
        now, before = np.array(sums, float).reshape(2, k) / total
        gap = now - weights
        if np.abs(gap).max() < TOLERANCE:
            break
        distance = float(gap @ scale @ gap)
        age = age + 1 if distance <= last else 0
        last = distance
        momentum = max(age - 1, 0) / (age + 2)
        steps.append((momentum, [float(x) for x in scale @ (gap + momentum * (now - before)) / STEPS]))
    return cells.select("posterior", _rates(steps)["now"].alias("rate"))


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float],
                   most: dict[str, float] | None = None) -> DataFrame:
    """Rate and copies of every document in a mix with the target token shares.

    ``labelled`` has doc_id and label (a number into ``targets``).  ``most`` can
    limit a domain to so many times its present share, which holds an unwanted
    domain down also where it is rarer than its target.  Returns one
    row per document: doc_id, tokens, one expected share per domain, rate and
    copies.  copies is the rate rounded up or down at random by doc_id, so
    that the mean is the rate; 0 leaves the document out.

    The total number of tokens stays as it is.  A target that the corpus has no
    tokens for is approached as far as nonnegative rates allow.  A null text
    counts as empty.  An empty table gives an empty result.  Repeated rows each
    count, and rows with the same doc_id are rounded alike.
    """
    scored = stored(domain_posteriors(docs, labelled, len(targets)), "posteriors")
    cells = stored(scored.groupBy("posterior").agg(F.sum("tokens").alias("tokens")).coalesce(1), "posterior-cells")
    # The table of rates is bounded by the number of different posteriors.
    rates = F.broadcast(fit_rates(cells, list(targets.values()), [(most or {}).get(name, np.inf) for name in targets]))
    luck = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    return scored.join(rates, "posterior").select(
        "doc_id", "tokens", *[(F.get("posterior", F.lit(i)) / STEPS).alias(name) for i, name in enumerate(targets)],
        "rate", F.floor(F.col("rate") + luck).cast("int").alias("copies"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return mix_to_targets(read_table(spark, base_dir, "documents"), label_domains(read_table(spark, base_dir, "labels")), TARGETS)
