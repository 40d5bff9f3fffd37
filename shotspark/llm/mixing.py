"""Resample a corpus to target domain weights, with soft assignment of documents to domains.

A document with ``w`` tokens, posteriors ``p`` and sampling rate ``r`` contributes an expected
``r * w * p[d]`` tokens to domain ``d``. The rates are fitted by accelerated projected gradient
descent, minimizing the squared error against the targets with rates bounded below by 0 and above
by ``max_rate``, if set.

A rate's gradient is its posteriors times the per-domain residuals, so the rates are never stored.
Each task recomputes them from the residuals of the previous steps, and each step is one scan of the
posteriors that returns one number per domain.
"""

import logging
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    arrow_udf,
    col,
    explode,
    floor,
    get,
    lit,
    shiftrightunsigned,
    struct,
)

from shotspark.functions.values import alias_columns, seeded_hash
from shotspark.llm.domains import DomainClassifier
from shotspark.llm.ragged import Ragged
from shotspark.storage import materialize

log = logging.getLogger(__name__)

# Warn about any domain whose relative error against its target exceeds this.
_SHARE_ERROR_TOLERANCE = 0.01


@dataclass(frozen=True)
class MixSettings:
    """Settings for the target mixture and the optimizer.

    ``weights`` are the domains' relative shares; unlisted domains get 0. If omitted, a domain's
    weight is its token count to the power of 1 / ``temperature``. The mixture holds ``size`` times
    the tokens of the corpus. A rare domain's documents are oversampled as much as its target
    requires, up to ``max_rate``.

    Fitting converges once the largest error is at most ``tolerance`` times the mixture's tokens, or
    no total changes by more than ``tolerance`` times that error. Exceeding ``max_steps`` raises.
    """

    weights: Mapping[str, float] | None = None
    temperature: float = 2.0
    size: float = 1.0
    max_rate: float = math.inf
    tolerance: float = 1e-5
    max_steps: float = math.inf
    seed: int = 0

    def targets(self, domains: tuple[str, ...], tokens: np.ndarray) -> np.ndarray:
        """Return each domain's target token count, given its ``tokens`` in the corpus."""
        if self.weights is None:
            weights = tokens ** (1 / self.temperature)
        elif unknown := set(self.weights) - set(domains):
            raise ValueError(f"no labelled text is of these domains: {sorted(unknown)}")
        else:
            weights = np.array([self.weights.get(domain, 0.0) for domain in domains])
        if weights.min() < 0 or weights.sum() == 0:
            raise ValueError("weights must not be negative, and one must be positive")
        return self.size * tokens.sum() * weights / weights.sum()


@dataclass(frozen=True)
class _DescentPath:
    """Gradient descent history: the initial rate ``start``, and the residuals of all ``steps``."""

    start: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    @staticmethod
    def ahead(step: int, current: np.ndarray, previous: np.ndarray) -> np.ndarray:
        """Return the Nesterov lookahead of the rates or totals, where the next step starts."""
        return current + step / (step + 3) * (current - previous)

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Replay all steps and return the documents' final sampling rates."""
        current = previous = np.full(len(posteriors), self.start)
        for step, residuals in enumerate(self.steps):
            updated = self.ahead(step, current, previous) + posteriors @ residuals
            current, previous = updated.clip(0, self.max_rate), current
        return current

    def totals(self, members: DataFrame, num_domains: int) -> np.ndarray:
        """Sum each domain's expected tokens over all documents, at the final rates."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(num_domains)
            for batch in batches:
                posteriors = _posterior_matrix(batch[0])
                tokens = batch[0].field("tokens").to_numpy()
                sums += (self.rates(posteriors) * tokens) @ posteriors
            yield pa.record_batch({"tokens": pa.array([sums], pa.list_(pa.float64()))})

        partials = members.select("membership").mapInArrow(
            sum_partition, "tokens array<double>"
        )
        sums = partials.agg(
            array(*(F.sum(partials.tokens[domain]) for domain in range(num_domains)))
        )
        return np.array([total or 0.0 for total in sums.first()[0]])


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with each domain's original, target and expected token counts."""

    classifier: DomainClassifier
    members: DataFrame
    descent: _DescentPath
    seed: int
    tokens: np.ndarray
    targets: np.ndarray
    expected: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        classifier: DomainClassifier,
        settings: MixSettings = MixSettings(),
    ) -> "Mixture":
        """Classify each full text and fit its rate, minimizing the error if targets are infeasible.

        Every row is a document, including duplicates, and identical texts get the same rate. A null
        or empty text has no tokens, and its rate is based on the prior memberships. With no domains
        or no tokens, as in an empty table, all rates are ``size``. Other columns are ignored.
        A warning lists the domains whose expected tokens miss their targets.
        """
        membership = classifier.membership(docs.sparkSession).alias("membership")
        members = materialize(docs.select(col("doc_id").cast("bigint"), membership))
        num_domains = len(classifier.domains)
        tokens = _DescentPath(1.0, 1.0).totals(members, num_domains)
        descent = _DescentPath(
            float(min(settings.size, settings.max_rate)), settings.max_rate
        )
        if not tokens.any():
            return cls(
                classifier, members, descent, settings.seed, tokens, tokens, tokens
            )

        targets = settings.targets(classifier.domains, tokens)
        current = previous = descent.start * tokens
        for step in count():
            if step >= settings.max_steps:
                raise RuntimeError(f"the mixture was still moving after {step} steps")
            # With residuals scaled by 1 / the domain's tokens, a step size of 1 never overshoots.
            lookahead = descent.ahead(step, current, previous)
            residuals = (targets - lookahead) / np.maximum(tokens, 1)
            descent = replace(descent, steps=(*descent.steps, residuals))
            current, previous = descent.totals(members, num_domains), current
            # Totals also stall when momentum reverses, so the gradient step must be small too.
            max_change = np.abs(current - [previous, lookahead]).max()
            max_error = np.abs(current - targets).max()
            if (
                max_error <= settings.tolerance * targets.sum()
                or max_change <= settings.tolerance * max_error
            ):
                break
        allowed_error = np.maximum(
            _SHARE_ERROR_TOLERANCE * targets, settings.tolerance * targets.sum()
        )
        missed_targets = [
            f"{classifier.domains[domain]} gets {current[domain]:.0f} of {targets[domain]:.0f} tokens"
            for domain in np.flatnonzero(np.abs(current - targets) > allowed_error)
        ]
        if missed_targets:
            log.warning("the mixture misses its targets: %s", ", ".join(missed_targets))
        return cls(
            classifier, members, descent, settings.seed, tokens, targets, current
        )

    def rates(self) -> DataFrame:
        """Return one row per fitted document.

        The columns are ``doc_id``, ``n_tokens``, ``posteriors``, the most likely ``domain`` (ties
        broken by name), ``rate``, and the number of ``copies`` that :meth:`sample` produces.
        """
        posteriors = col("membership.posteriors")
        top_domain_index = (
            array_position(posteriors, array_max(posteriors)).cast("int") - 1
        )
        with_rates = self.members.select(
            "doc_id",
            *alias_columns(n_tokens=col("membership.tokens"), posteriors=posteriors),
            get(lit([*self.classifier.domains, ""]), top_domain_index).alias("domain"),
            self._rate(col("membership")).alias("rate"),
        )
        return with_rates.withColumn("copies", self._copies())

    def sample(self, docs: DataFrame) -> DataFrame:
        """Resample ``docs`` at the fitted rates without a shuffle, keeping all columns.

        A row's number of copies is its rate, stochastically rounded by a draw that depends only on
        the seed and ``doc_id``. Rows with the same id share a draw, as do all rows with a null id.
        """
        rate = self._rate(self.classifier.membership(docs.sparkSession))
        doc_id = col("doc_id").cast("bigint")
        with_rates = docs.select(
            *alias_columns(row=struct("*"), doc_id=doc_id, rate=rate)
        )
        copies = explode(array_repeat(lit(True), self._copies()))
        return with_rates.select("row", copies).select("row.*")

    def _rate(self, membership: Column) -> Column:
        descent = self.descent

        @arrow_udf("double")
        def sampling_rate(memberships: pa.Array) -> pa.Array:
            return pa.array(descent.rates(_posterior_matrix(memberships)))

        return sampling_rate(membership)

    def _copies(self) -> Column:
        uniform_draw = (
            shiftrightunsigned(seeded_hash(["doc_id"], self.seed), 32) / 2**32
        )
        return floor(col("rate") + uniform_draw).cast("int")


def _posterior_matrix(memberships: pa.StructArray) -> np.ndarray:
    posteriors = Ragged.of_lists(memberships.field("posteriors"))
    return posteriors.values.reshape(len(posteriors), posteriors.lengths.max(initial=0))
