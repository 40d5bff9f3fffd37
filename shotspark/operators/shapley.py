"""Exact Shapley values for a model with low-cardinality inputs.

The value of a coalition of factors is the model's mean prediction over the data with those factors
fixed to a row's values (Lundberg and Lee, 2017). Given a prediction and a row count for every
combination, each coalition value is a weighted sum over a tensor. No sampling is needed, and the
cost is independent of the number of underlying rows.
"""

import math
from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shotspark.schemas import BIGINT, DOUBLE, struct, columns_of_type


def shapley_effects(
    df: DataFrame, factors: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Add the ``base`` value and a ``<factor>_effect`` per factor, which together sum to ``value``.

    ``base`` is the value of the empty coalition. ``df`` must have one row for every combination of
    factor values, with no nulls, and is scanned three times. The first factor may have high
    cardinality: it is the grouping key, and each group holds all combinations of the other factors.
    """
    group_key = factors[0]
    other_factors = list(factors[1:])
    output_cols = ["base", *(f"{name}_effect" for name in factors)]
    totals = (
        df.groupBy(*other_factors)
        .sum(weight)
        .toArrow()
        .to_pandas()
        .sort_values(other_factors)
    )
    shape = tuple(totals[other_factors].nunique())
    total_weight = max(totals.iloc[:, -1].sum(), 1)
    marginal_probs = totals.iloc[:, -1].to_numpy().reshape(shape) / total_weight

    def to_tensor(group: pd.DataFrame, name: str) -> np.ndarray:
        return group[name].to_numpy().reshape(shape)

    def compute_partial_values(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(other_factors)
        values = _coalition_values(
            to_tensor(group, value), to_tensor(group, weight) / total_weight
        ).ravel()
        return pd.DataFrame({"place": np.arange(len(values)), "worth": values})

    partials_df = df.groupBy(group_key).applyInPandas(
        compute_partial_values, struct(place=BIGINT, worth=DOUBLE)
    )
    flat_indices, summed_values = (
        partials_df.groupBy("place").sum("worth").toArrow().columns
    )
    values_without_key = np.zeros([size + 1 for size in shape])
    values_without_key.flat[flat_indices.to_numpy()] = summed_values.to_numpy()

    def compute_effects(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(other_factors)
        values = np.stack(
            [
                _coalition_values(to_tensor(group, value), marginal_probs),
                values_without_key,
            ]
        )
        columns = [
            values.flat[-1],
            *(effect.ravel() for effect in _shapley_values(values)),
        ]
        return group.assign(**dict(zip(output_cols, columns, strict=True)))

    schema = StructType([*df.schema, *struct(**columns_of_type(output_cols, DOUBLE))])
    return df.groupBy(group_key).applyInPandas(compute_effects, schema)


def _block(coalition: Sequence[bool]) -> tuple[slice, ...]:
    """Return a coalition's tensor slices. An axis's last entry marginalizes that factor out."""
    return tuple(
        slice(None, -1) if is_member else slice(-1, None) for is_member in coalition
    )


def _coalition_values(predictions: np.ndarray, probs: np.ndarray) -> np.ndarray:
    values = np.empty([size + 1 for size in predictions.shape])
    for coalition in product([False, True], repeat=predictions.ndim):
        fixed_axes, free_axes = (
            tuple(np.flatnonzero(np.equal(coalition, flag))) for flag in (True, False)
        )
        weighted = predictions * probs.sum(axis=fixed_axes, keepdims=True)
        values[_block(coalition)] = weighted.sum(axis=free_axes, keepdims=True)
    return values


def _shapley_values(coalition_values: np.ndarray) -> np.ndarray:
    """Return each factor's marginal contribution, averaged over all permutations of the factors."""
    num_factors = coalition_values.ndim
    effects = np.zeros([num_factors, *(size - 1 for size in coalition_values.shape)])
    for coalition in product([False, True], repeat=num_factors):
        for factor in np.flatnonzero(np.logical_not(coalition)):
            with_factor = (*coalition[:factor], True, *coalition[factor + 1 :])
            gain = (
                coalition_values[_block(with_factor)]
                - coalition_values[_block(coalition)]
            )
            effects[factor] += gain / (
                num_factors * math.comb(num_factors - 1, sum(coalition))
            )
    return effects
