import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import tan

from shotspark.operators.columns import melt
from shotspark.operators.correlation import (
    correlation_matrix,
    count_high_correlations,
    prune_correlated,
)
from shotspark.operators.distribution import (
    approximate_box_stats,
    exact_box_stats,
    histogram,
)
from shotspark.operators.metrics import (
    accuracy,
    classification_report,
    confusion_matrix,
)
from shotspark.operators.pca import PrincipalComponents
from shotspark.operators.profile import check_variance_threshold, select_by_variance
from shotspark.operators.scaling import Scaler
from tests.comparing import assert_rows
from tests.leagues import INF, NAN


def table(spark, **values):
    doubles = [
        [x if x is None else float(x) for x in col_values]
        for col_values in values.values()
    ]
    rows = zip(*doubles, strict=True)
    return spark.createDataFrame(rows, ", ".join(f"{name} double" for name in values))


def column(df, name):
    return [row[name] for row in df.collect()]


def test_variance_threshold_uses_population_variance(spark):
    df = table(spark, x=[1, 2, 3, 6, NAN], empty=[None] * 5)
    assert_rows(
        check_variance_threshold(df, df.columns, 3),
        [("x", 4, 3.5, True), ("empty", 0, None, False)],
    )
    assert select_by_variance(df, df.columns, 4) == []


def test_scaler_maps_constants_to_zero_and_missing_values_to_null(spark, tmp_path):
    df = table(spark, x=[1, 2, 3, 6, INF], same=[0.1, 0.1, 0.1, None, 0.1])
    standardized_df = Scaler.fit_standard(df, df.columns).apply(df)
    assert column(standardized_df, "x") == pytest.approx(
        [-1.069045, -0.5345225, 0, 1.6035675, None]
    )
    assert column(standardized_df, "same") == [0, 0, 0, None, 0]

    Scaler.fit_min_max(df, df.columns).save(spark, str(tmp_path))
    min_max_df = Scaler.load(spark, str(tmp_path)).apply(
        table(spark, x=[0, 6, 11], same=[5, 5, 5])
    )
    assert_rows(min_max_df, [(-0.2, 0.0), (1.0, 0.0), (2.0, 0.0)])


class TestCorrelation:
    def test_uses_pairwise_complete_rows(self, spark, configured):
        rng = np.random.default_rng(3)
        values = rng.normal(size=(400, 4)) @ rng.normal(size=(4, 4)) + [0, 1e6, 0, 0]
        values[rng.random(values.shape) < 0.2] = NAN
        pdf = pd.DataFrame(values, columns=list("abcd"))
        pdf["flat_with_a"] = np.where(pdf.a.isna(), pdf.c, 0.1)
        pdf["wild_without_a"] = np.where(pdf.a.isna(), 1e15, pdf.d)
        pdf["single"] = [1.0] + [NAN] * 399
        with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
            pairs = correlation_matrix(table(spark, **pdf), list(pdf), 0.9).toPandas()

        def pivot_to_matrix(value_col):
            matrix = pairs.pivot(
                index="feature_a", columns="feature_b", values=value_col
            )
            return matrix.loc[pdf.columns, pdf.columns]

        not_null = pdf.notna().astype(int)
        np.testing.assert_array_equal(
            pivot_to_matrix("pair_rows"), not_null.T @ not_null
        )
        np.testing.assert_allclose(pivot_to_matrix("r"), pdf.corr(), atol=1e-9)

    def test_counts_exclude_negative_and_include_self_correlations(self, spark):
        df = table(
            spark, a=[1, 2, 4], minus=[-1, -2, -4], twice=[2, 4, 8], flat=[1, 1, 1]
        )
        expected = [("a", 2, 1), ("twice", 2, 2), ("minus", 1, 3), ("flat", 0, 4)]
        assert_rows(count_high_correlations(df, df.columns, 0.9), expected)

    def test_pruning_keeps_column_with_most_high_correlations(self, spark):
        signal, noise = np.random.default_rng(0).normal(size=(2, 300))
        df = table(
            spark,
            a=signal + 0.4 * noise,
            b=signal - 0.4 * noise,
            hub=signal,
            noise=noise,
        )
        expected = [("a", False, "hub"), ("b", False, "hub"), ("hub", True, None)]
        pruned_df = prune_correlated(df, df.columns, 0.9).drop("r")
        assert_rows(pruned_df, [*expected, ("noise", True, None)])


class TestDistribution:
    def test_histogram_includes_upper_edge_and_empty_bins(self, spark):
        bins = histogram(table(spark, x=[0, 8, 9, NAN, None]), "x", 3)
        assert_rows(bins, [(0, 0.0, 3.0, 1), (1, 3.0, 6.0, 0), (2, 6.0, 9.0, 2)])

    def test_histogram_pads_range_of_constant_column(self, spark):
        assert_rows(
            histogram(table(spark, x=[2, 2]), "x", 2),
            [(0, 1.5, 2.0, 0), (1, 2.0, 2.5, 2)],
        )

    def test_exact_quartiles_interpolate(self, spark, configured):
        df = table(spark, x=[1, 2, 3, 10], tied=[5, 5, 5, None])
        expected = [("x", 4, 1.75, 2.5, 4.75, 1.0, 3.0, 1), ("tied", 3, *[5.0] * 5, 0)]
        with configured({"spark.sql.adaptive.enabled": "false"}):
            assert_rows(exact_box_stats(melt(df, df.columns)), expected)

    def test_approximate_quartiles_are_within_tolerance_and_whiskers_are_exact(
        self, spark
    ):
        df = spark.range(200_000).select(tan("id").alias("x"))
        values = df.toPandas().x
        box = approximate_box_stats(melt(df, ["x"])).first()
        for estimate, p in zip(
            (box.q1, box.median, box.q3), (0.25, 0.5, 0.75), strict=True
        ):
            assert (values <= estimate).mean() == pytest.approx(p, abs=0.001)
        fence_offset = 1.5 * (box.q3 - box.q1)
        inliers = values[values.between(box.q1 - fence_offset, box.q3 + fence_offset)]
        assert box[-3:] == (inliers.min(), inliers.max(), len(values) - len(inliers))


class TestPrincipalComponents:
    def test_sign_convention_constant_columns_and_zero_padded_scores(
        self, spark, tmp_path
    ):
        df = table(spark, b=[1, 2, 3], a=[6, 4, 2], flat=[7, 7, 7])
        PrincipalComponents.fit(df, df.columns).save(spark, str(tmp_path))
        model = PrincipalComponents.load(spark, str(tmp_path))
        assert model.variance_ratios() == pytest.approx([1, 0, 0], abs=0, rel=1e-12)
        assert model.components[0] == pytest.approx([-(0.5**0.5), 0.5**0.5, 0])
        scores = model.project(
            table(spark, b=[1], a=[6], flat=[99]), ["p", "q", "r", "s"]
        )
        assert scores.first()[3:] == pytest.approx((3**0.5, 0, 0, 0))

    def test_zero_variance_yields_empty_variance_ratios(self, spark):
        df = table(spark, x=[1, 1])
        assert PrincipalComponents.fit(df, ["x"]).variance_ratios() == []
        assert column(PrincipalComponents.fit(df, []).project(df, ["p"]), "p") == [0, 0]


def test_metrics_for_always_positive_classifier(spark):
    df = spark.createDataFrame([("y", "y")] * 3 + [("n", "y")], ["truth", "said"])
    assert df.agg(accuracy("truth", "said")).first()[0] == 0.75
    expected = [
        ("n", "n", 0, 0.0),
        ("n", "y", 1, 1.0),
        ("y", "n", 0, 0.0),
        ("y", "y", 3, 1.0),
    ]
    assert_rows(confusion_matrix(df, "truth", "said", ["n", "y"]), expected)
    report = classification_report(df, "truth", "said", ["n", "y"])
    assert {label: values for label, *values in report.collect()} == {
        "n": [0, 0, 0, 1],
        "y": pytest.approx([0.75, 1, 6 / 7, 3]),
        "accuracy": [None, None, 0.75, 4],
        "macro avg": pytest.approx([0.375, 0.5, 3 / 7, 4]),
        "weighted avg": pytest.approx([0.5625, 0.75, 9 / 14, 4]),
    }
