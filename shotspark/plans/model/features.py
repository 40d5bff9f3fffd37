"""Feature encoding for the shot model, with feature types inferred from the input data."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    coalesce,
    concat,
    count,
    inline,
    lit,
    struct,
    when,
)

from shotspark import league
from shotspark.functions.text import parse_decimal
from shotspark.functions.values import (
    all_of,
    alias_columns,
    safe_divide,
    recode,
    sum_where,
)
from shotspark.operators.expand import repeat_rows
from shotspark.plans.model.matrix import MATRIX_KEY, unpivot_by_result
from shotspark.plans.shots.cleaning import LABEL_CODES
from shotspark.plans.shots.counts import unpivot_by_shot_type
from shotspark.plans.shots.positions import join_buckets_to_positions
from shotspark.storage import join_path, materialize, resolve_output_folder, write_table

log = logging.getLogger(__name__)

# Input columns common to all shot tables.
INPUT_COLUMNS = ("pos", "quarter", "attempt_type", *league.LABEL_COLUMNS)
_CENTRE_INDICATOR = f"pos_{league.CENTRE}"


@dataclass(frozen=True)
class TypedFeatures:
    """Feature encoder for ``inputs``, a mapping of input name to string column.

    An input is numeric if all its values parse as decimals, so a single unknown label makes a
    context column categorical. Over the rows with no null inputs, numeric inputs are min-max scaled
    to [0, 1] and categorical inputs are one-hot encoded, dropping the first category. ``pos`` is
    always categorical, and ``pos_C`` is set when no guard or forward indicator is set.

    ``census`` holds the row count per value. It stays a DataFrame to support high-cardinality
    inputs; encoding only needs ``kinds``, which holds one row of statistics per input.
    """

    inputs: Mapping[str, Column]
    census: DataFrame
    kinds: Mapping[str, Row]

    @classmethod
    def fit(
        cls, df: DataFrame, inputs: Mapping[str, Column], weight: Column
    ) -> "TypedFeatures":
        """Infer each input's type and range. Each row represents ``weight`` shots."""
        input_structs = [
            struct(*alias_columns(input=name, category=col))
            for name, col in inputs.items()
        ]
        row_cols = alias_columns(weight=weight, complete=_is_complete(inputs))
        values_df = df.select(*row_cols, inline(array(*input_structs))).filter(
            "category IS NOT NULL"
        )
        complete_rows = sum_where("weight", F.col("complete"))
        count_aggs = alias_columns(
            all_rows=F.sum("weight"), complete_rows=complete_rows
        )
        value_counts = materialize(
            values_df.groupBy("input", "category").agg(*count_aggs)
        )

        number = parse_decimal(F.col("category"))
        has_complete_rows = F.col("complete_rows") > 0
        stats_df = value_counts.groupBy("input").agg(
            bool_and(number.isNotNull() & (F.col("input") != "pos")).alias("numeric"),
            *alias_columns(
                low=F.min(when(has_complete_rows, number)),
                high=F.max(when(has_complete_rows, number)),
            ),
            F.min(when(has_complete_rows, F.col("category"))).alias("first"),
        )
        default_stats = dict.fromkeys(inputs, Row(numeric=False, first=None))
        return cls(
            inputs,
            value_counts,
            default_stats | {row.input: row for row in stats_df.collect()},
        )

    @property
    def is_complete(self) -> Column:
        """Whether all of a row's inputs are non-null."""
        return _is_complete(self.inputs)

    def encoded(self) -> Column:
        """Return a complete row's non-zero features as an array of (``feature``, ``value``)."""
        features = concat(
            *(self._features(name, col) for name, col in self.inputs.items())
        )
        return F.filter(features, lambda feature: feature["value"] != 0)

    def totals(self) -> DataFrame:
        """Return the source ``input``, ``total`` and ``nonzero_rows`` for each ``feature``."""
        features_by_input = (
            when(F.col("input") == name, self._features(name, F.col("category")))
            for name in self.inputs
        )
        values_df = self.census.filter("complete_rows > 0").select(
            "*", inline(coalesce(*features_by_input))
        )
        row_count = F.col("complete_rows")
        value = F.col("value")
        sums = alias_columns(
            total=F.sum(row_count * value),
            nonzero_rows=sum_where(row_count, value != 0),
        )
        return values_df.groupBy("feature").agg(F.min("input").alias("input"), *sums)

    def write_report(self, path: str) -> None:
        """Write and log each input's type, row counts and feature count."""
        types = {
            name: "numeric" if stats.numeric else "text"
            for name, stats in self.kinds.items()
        }
        sums = {name: F.sum(name) for name in ("all_rows", "complete_rows")}
        type_col = recode("input", types).alias("type")
        row_counts = self.census.groupBy("input", type_col).agg(*alias_columns(**sums))
        feature_counts = (
            self.totals().groupBy("input").agg(count("*").alias("features"))
        )
        for row in write_table(
            row_counts.join(feature_counts, "input", "left").fillna(0), path
        ).collect():
            log.info("%s", row)

    def _features(self, name: str, col: Column) -> Column:
        def build_feature(feature_name: Column | str, value: Column) -> Column:
            return struct(
                *alias_columns(feature=feature_name, value=value.cast("double"))
            )

        stats = self.kinds[name]
        if stats.numeric:
            # Halve the values so that high - low cannot overflow to infinity.
            low, high = (
                lit(bound).cast("double") / 2 for bound in (stats.low, stats.high)
            )
            number = col.try_cast("double") / 2
            return array(build_feature(name, safe_divide(number - low, high - low)))
        indicator_name = concat(lit(f"{name}_"), col)
        has_indicator = ~col.eqNullSafe(stats.first) & (
            indicator_name != _CENTRE_INDICATOR
        )
        features = [when(has_indicator, build_feature(indicator_name, lit(1)))]
        if name == "pos":
            has_non_centre_indicator = has_indicator & col.isin(
                *league.GUARDS_AND_FORWARDS
            )
            features.append(build_feature(_CENTRE_INDICATOR, ~has_non_centre_indicator))
        return array_compact(array(*features))


def _is_complete(inputs: Mapping[str, Column]) -> Column:
    return all_of(col.isNotNull() for col in inputs.values())


def encode_features_by_type(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the non-zero features of each shot that has no null inputs.

    Numeric inputs are scaled and categorical inputs are one-hot encoded; see :class:`TypedFeatures`.
    Each input's type, row counts and feature count are written to ``feature_inputs``.
    """
    recoded = {
        name: recode(name, mapping, keep_unmapped=True)
        for name, mapping in LABEL_CODES.items()
    }
    counts = unpivot_by_shot_type(join_buckets_to_positions(spark, input_dir))
    counts = counts.withColumns(recoded).withColumnRenamed("period", "quarter")
    inputs = {name: F.col(name).cast("string") for name in INPUT_COLUMNS}
    encoder = TypedFeatures.fit(counts, inputs, F.col("shots"))
    encoder.write_report(
        join_path(resolve_output_folder(spark, output_dir), "feature_inputs")
    )

    encoded = counts.filter(encoder.is_complete).select("*", inline(encoder.encoded()))
    shots = repeat_rows(unpivot_by_result(encoded), "shots", "shot_no")
    return shots.select(*MATRIX_KEY, "feature", "value")


JOBS = (encode_features_by_type,)
