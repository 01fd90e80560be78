"""Resample a corpus to target domain weights, using soft (probabilistic) domain assignments.

A document with `n` tokens, posterior `p` and sampling rate `r` contributes `r * n * p[d]` expected tokens
to domain `d`. The rates minimise the squared error between those totals and the targets, using accelerated
projected gradient descent. Each step is one aggregation over all documents, and only per-domain totals are
collected to the driver: a document's rate is recomputed by replaying the short step history.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.llm.domains import DomainClassifier
from basketlift.llm.tables import join_lookup
from basketlift.operators.salting import repartition_without_coalescing
from basketlift.sources.scratch import materialize_table
from basketlift.sources.tally import ObservedMetrics

log = logging.getLogger(__name__)

# Documents with more copies than this are replicated across several tasks.
MAX_LOCAL_COPIES = 64


@dataclass(frozen=True)
class SamplingRates:
    """Sampling rates as a function of the posterior: a uniform initial rate plus (momentum, gradient) steps."""

    start: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def of(self, posterior: Column) -> Column:
        """Return the sampling rate of a document with the given posterior."""
        return self.replayed(posterior)["rate"]

    def replayed(self, posterior: Column) -> Column:
        """Replay the steps and return a struct of the final `rate` and the last projected gradient step, `move`."""
        start = float(self.start)
        max_rate = self.max_rate
        steps = self.steps

        @F.arrow_udf("rate double, move double")
        def replay_steps(posteriors: pa.Array) -> pa.Array:
            probs = (
                posteriors.flatten().to_numpy().reshape(len(posteriors), -1).T.copy()
            )
            rate = prev_rate = start
            for momentum, gradient in steps:
                lookahead = rate + momentum * (rate - prev_rate)
                rate, prev_rate = (
                    np.clip(
                        lookahead - sum(map(np.multiply, probs, gradient)), 0, max_rate
                    ),
                    rate,
                )
            return pa.StructArray.from_arrays(
                [rate, rate - lookahead], ["rate", "move"]
            )

        initial_state = F.struct(F.lit(start).alias("rate"), F.lit(0.0).alias("move"))
        return replay_steps(posterior) if steps else initial_state


@dataclass(frozen=True)
class DomainMix:
    """A fitted domain mix. A document's copy count depends only on its own id and text."""

    classifier: DomainClassifier
    rates: SamplingRates
    scored: DataFrame
    key: Column

    def table(self) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `posterior` by domain, `rate` and sampled `copies` for each fitted row."""
        domains = F.lit(list(self.classifier.domains)).cast("array<string>")
        posterior_map = F.map_from_arrays(domains, "posterior").alias("posterior")
        return self._drawn().select(
            "key.doc_id", "n_tokens", posterior_map, "rate", "copies"
        )

    def resample(self, docs: DataFrame) -> DataFrame:
        """Repeat each row `copies` times. Rows that were not seen during fitting are kept once."""
        copy_counts = (
            self._drawn()
            .groupBy("key")
            .agg(F.max("copies").alias("copies"))
            .filter("copies <> 1")
        )
        metrics = ObservedMetrics(copy_counts, most=F.max("copies"))
        keyed_df = docs.select(F.struct("*").alias("row"), self.key.alias("key"))
        joined_df = join_lookup(
            keyed_df,
            F.col("key"),
            materialize_table(metrics.rows),
            "copies",
            F.col("key"),
        )
        joined_df = joined_df.fillna({"copies": 1})
        if (metrics["most"] or 1) > MAX_LOCAL_COPIES:
            is_local = F.col("copies") <= MAX_LOCAL_COPIES
            joined_df = joined_df.filter(is_local).unionByName(
                _distribute_copies(joined_df.filter(~is_local))
            )
        return joined_df.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        ).select("row.*")

    def _drawn(self) -> DataFrame:
        rates_df = self.scored.withColumn("rate", self.rates.of(F.col("posterior")))
        uniform_draw = F.pmod("key.ticket", F.lit(2**32)) / 2**32
        return rates_df.withColumn(
            "copies", F.floor(F.col("rate") + uniform_draw).cast("int")
        )


def _distribute_copies(df: DataFrame) -> DataFrame:
    """Split each row's `copies` across ceil(sqrt(copies)) rows and repartition them over all tasks."""
    split_df = df.selectExpr("*", "int(ceil(sqrt(copies))) AS pieces")
    split_df = split_df.selectExpr("*", "explode(sequence(0, pieces - 1)) AS piece")
    copies = F.expr("int((copies + piece) div pieces)")
    return (
        repartition_without_coalescing(split_df, "key", "piece")
        .withColumn("copies", copies)
        .select(df.columns)
    )


def fit_domain_mix(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    *,
    total_tokens: float | None = None,
    max_rate: float = np.inf,
    tolerance: float = 1e-3,
    max_steps: int = 1000,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    n_tokens: Column | None = None,
) -> DomainMix:
    """Fit a sampling rate for every document so that the expected tokens per domain match `weights`.

    `n_tokens` gives each document's token count, e.g. from a tokenizer, and defaults to its word count.
    `total_tokens` is the token budget and defaults to the corpus size. The weight of a domain unknown to the
    classifier is redistributed to the others. Rates are nonnegative and have no upper bound unless `max_rate`
    is set, so a low-resource domain is upsampled as much as its weight requires.

    The fit converges when every domain is within `tolerance` times the budget of its target or, for infeasible
    targets, at the optimum: when the projected gradient is within `tolerance` of zero, relative to the
    residual. Finishing off target logs a warning, and meeting neither criterion within `max_steps` raises
    an error.

    A null text has no tokens and does not affect the fit. Rows with the same id and text are each counted and
    get the same result; ids may be null. If there are no tokens or no weighted domains, every rate is 1. The
    input may be empty.
    """
    if min(weights.values(), default=0) < 0:
        raise ValueError("weights cannot be negative")
    sampling_hash = F.xxhash64(F.lit(seed), id_column, text_column)
    key = F.struct(F.col(id_column).alias("doc_id"), sampling_hash.alias("ticket"))
    token_count = F.lit(None) if n_tokens is None else F.coalesce(n_tokens, F.lit(0))
    passthrough = F.struct(key.alias("key"), token_count.cast("long").alias("n_tokens"))
    columns = (
        "carried.key",
        "coalesce(carried.n_tokens, n_words) AS n_tokens",
        "posterior",
    )
    scored_df = materialize_table(
        classifier.classify(docs, passthrough, text_column).selectExpr(*columns)
    )
    if unknown_domains := [
        name
        for name, weight in weights.items()
        if weight and name not in classifier.domains
    ]:
        log.warning(
            "the classifier knows no %s, so their weight goes to the other domains",
            unknown_domains,
        )
    domain_weights = np.array(
        [weights.get(domain, 0.0) for domain in classifier.domains]
    )
    rates = _fit_rates(
        scored_df, domain_weights, total_tokens, max_rate, tolerance, max_steps
    )
    return DomainMix(classifier, rates, scored_df, key)


def _fit_rates(
    scored_df: DataFrame,
    domain_weights: np.ndarray,
    total_tokens: float | None,
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> SamplingRates:
    def evaluate_rates(rates: SamplingRates) -> tuple[np.ndarray, float]:
        """Return the expected tokens per domain and the squared norm of the last projected gradient."""
        rates_df = scored_df.select(
            "n_tokens", "posterior", rates.replayed(F.col("posterior")).alias("last")
        )
        sum_exprs = [
            f"sum(last.rate * n_tokens * posterior[{domain}])"
            for domain in range(len(domain_weights))
        ]
        totals_row = rates_df.selectExpr(
            *sum_exprs, "sum(last.move * last.move * n_tokens)"
        ).first()
        *tokens, grad_norm_sq = (total or 0.0 for total in totals_row)
        return np.array(tokens), grad_norm_sq

    unit_rates = SamplingRates(1.0, 1.0)
    if (
        not domain_weights.any()
        or not (available_tokens := evaluate_rates(unit_rates)[0]).any()
    ):
        return unit_rates
    budget = available_tokens.sum() if total_tokens is None else total_tokens
    targets = budget * domain_weights / domain_weights.sum()
    # Scaling residuals by the available tokens bounds the gradient's Lipschitz constant by 1, so a unit step is safe.
    scale = np.maximum(available_tokens, tolerance * available_tokens.sum())

    rates = SamplingRates(min(budget / available_tokens.sum(), max_rate), max_rate)
    totals = prev_totals = available_tokens * rates.start
    steps_since_restart = 0
    while np.abs(totals - targets).max() > tolerance * budget:
        if len(rates.steps) == max_steps:
            raise ArithmeticError(
                f"the mix has not converged in {max_steps} steps: {totals} for {targets}"
            )
        momentum = steps_since_restart / (steps_since_restart + 3)
        gradient = (totals + momentum * (totals - prev_totals) - targets) / scale
        rates = replace(rates, steps=(*rates.steps, (momentum, gradient)))
        (totals, grad_norm_sq), prev_totals = evaluate_rates(rates), totals
        loss, prev_loss = (
            ((tokens - targets) ** 2 / scale).sum() for tokens in (totals, prev_totals)
        )
        if grad_norm_sq <= tolerance**2 * loss:
            break
        steps_since_restart = steps_since_restart + 1 if loss < prev_loss else 0
    max_error = np.abs(totals - targets).max()
    level = logging.WARNING if max_error > tolerance * budget else logging.INFO
    message = "after %d steps, expected tokens are %s for targets %s, a gap of %.0f"
    log.log(level, message, len(rates.steps), totals, targets, max_error)
    return rates
