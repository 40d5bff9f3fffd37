from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import NumericType, StringType

from shotspark.operators import columns
from shotspark.operators.bloom import bloom_prefilter
from shotspark.operators.dedup import first_per_key, last_per_key
from shotspark.operators.encoding import one_hot_encode
from shotspark.operators.expand import CountPair, expand_outcomes, repeat_rows
from shotspark.operators.joins import (
    BROADCAST_BYTES_CONF_KEY,
    lookup_join,
    join_lookup_by_role,
    salted_join,
)
from shotspark.operators.ordering import (
    number_rows,
    preview,
    sample_per_group,
    top_k_by_score,
)
from shotspark.operators.split import split_holdout
from tests.comparing import assert_rows, get_physical_plan

DISABLE_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}


def largest_partition_share(df):
    sizes = Counter(row[0] for row in df.select(spark_partition_id()).collect())
    return max(sizes.values()) / sizes.total()


class TestColumns:
    @pytest.fixture
    def df(self, spark):
        return spark.createDataFrame(
            [(1, "a", 0.5, True)], ["id", "name", "FG%.1", "flag"]
        )

    def test_selects_by_name_position_and_type(self, df):
        assert columns.select_by_name(df, ["FG%.1", "id"]).first() == (0.5, 1)
        assert columns.drop_by_name(
            df, columns.column_names_at(df, [0, 2])
        ).columns == ["name", "flag"]
        assert columns.reorder_columns(df, ["flag"], ["id"]).first() == (
            True,
            "a",
            0.5,
            1,
        )
        assert columns.column_names_of_type(df, NumericType) == ["id", "FG%.1"]
        assert columns.column_names_of_type(df, StringType) == ["name"]

    def test_unknown_column_raises_schema_error(self, df):
        with pytest.raises(columns.SchemaError, match="typo"):
            columns.drop_by_name(df, ["typo"])

    def test_exclude_where_keeps_rows_with_null_condition(self, spark):
        df = spark.createDataFrame([(-1,), (0,), (None,)], "x int")
        assert_rows(columns.exclude_where(df, col("x") < 0), [(0,), (None,)])

    def test_union_aligns_by_name(self, spark):
        dfs = [spark.sql("SELECT 1 a, 2 b"), spark.sql("SELECT 3 b, 4 c")]
        assert_rows(columns.union_by_name(dfs), [(1, 2, None), (None, 3, 4)])

    def test_one_hot_drops_first_category(self, spark):
        df = spark.createDataFrame(
            enumerate(["PG", "C", "C-PF", None]), "id int, Pos string"
        )
        encoded = one_hot_encode(df, "Pos")
        true_cells = {(0, "Pos_PG"), (2, "Pos_C-PF")}
        cells = [(key, name) for key in range(4) for name in ("Pos_C-PF", "Pos_PG")]
        assert_rows(
            encoded.drop("Pos"), [(*cell, cell in true_cells) for cell in cells]
        )


def test_deduplication_respects_order_column(spark):
    df = spark.createDataFrame(
        [(4, 1, "d"), (3, 1, None), (2, None, "b"), (1, None, "a")]
    )
    assert_rows(first_per_key(df, ["_2"], ["_1"]), [(1, None, "a"), (3, 1, None)])
    latest = last_per_key(df, ["_2"], ["_1"], rows=F.count("*"))
    assert_rows(latest, [(2, None, "b", 2), (4, 1, "d", 2)])


class TestLookupJoin:
    @pytest.fixture
    def facts(self, spark):
        key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
        return spark.range(6_000).selectExpr("id", key_expr)

    @pytest.fixture
    def lookup(self, spark):
        return spark.range(4_000).selectExpr(
            "nullif(id % 3000, 0) AS key", "string(id) AS name"
        )

    @pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
    def test_salted_join_matches_plain_join(
        self, facts, lookup, how, without_broadcasts
    ):
        expected = facts.join(lookup, "key", how).collect()
        assert_rows(lookup_join(facts, lookup, ["key"], how), expected)

    def test_hot_and_null_keys_do_not_cause_skew(
        self, facts, lookup, configured, without_broadcasts
    ):
        with configured(DISABLE_AQE_CONF):
            assert largest_partition_share(facts.join(lookup, "key", "left")) > 0.5
            assert largest_partition_share(lookup_join(facts, lookup, ["key"])) < 0.3

    def test_identical_rows_do_not_cause_skew(
        self, spark, lookup, configured, without_broadcasts
    ):
        facts = spark.range(10**6, numPartitions=1).selectExpr(
            "7L AS key", "map(1, 'a') AS tags"
        )
        with configured(DISABLE_AQE_CONF):
            joined = lookup_join(facts, lookup, ["key"])
            sizes = [
                count
                for _, count in joined.groupBy(spark_partition_id()).count().collect()
            ]
        assert (
            sum(sizes) == 2_000_000 and len(sizes) > 4 and max(sizes) < sum(sizes) / 3
        )

    def test_partition_assignment_is_independent_of_row_order(
        self, spark, lookup, configured
    ):
        def count_by_partition(kind_expr):
            facts = spark.range(900, numPartitions=1).selectExpr(
                "7L AS key", f"{kind_expr} AS kind"
            )
            joined = salted_join(facts, lookup, ["key"])
            return sorted(
                joined.groupBy("kind", spark_partition_id()).count().collect()
            )

        with configured(
            DISABLE_AQE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ):
            interleaved = count_by_partition("id % 3")
            assert (
                interleaved == count_by_partition("id DIV 300")
                and len(interleaved) > 12
            )

    @pytest.mark.parametrize("how", ["left", "left_anti"])
    def test_large_lookup_is_pruned_to_fact_keys(self, spark, facts, configured, how):
        lookup = spark.range(300_000).selectExpr("int(id) AS key", "string(id) AS name")
        with configured({BROADCAST_BYTES_CONF_KEY: "1000000"}):
            joined = lookup_join(facts, lookup, ["key"], how, prune=True)
        assert_rows(joined, facts.join(lookup, "key", how).collect())
        assert 2_001 <= spark.read.parquet(*joined.inputFiles()).count() < 2_020
        assert "_salt" not in get_physical_plan(joined)

    def test_small_lookup_skips_pruning(self, facts, lookup):
        joined = lookup_join(facts, lookup, ["key"], prune=True)
        assert facts.sparkSession.read.parquet(*joined.inputFiles()).count() == 4_000

    @pytest.mark.parametrize("words", [1, 500])
    def test_saturated_bloom_filter_has_no_false_negatives(self, facts, lookup, words):
        keys = facts.withColumn("name", col("key").cast("string"))
        filtered = bloom_prefilter(lookup, keys, ["key", "name"], words).collect()
        assert set(filtered) >= set(
            lookup.join(keys, ["key", "name"], "left_semi").collect()
        )
        assert len(filtered) == 4_000 if words == 1 else len(filtered) < 1_100

    @pytest.mark.parametrize(
        ("limit", "salted"), [("1000000", False), ("100000", True)]
    )
    def test_measured_lookup_size_selects_join_strategy(
        self, facts, lookup, configured, limit, salted
    ):
        with configured(
            {
                BROADCAST_BYTES_CONF_KEY: limit,
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            }
        ):
            assert (
                "_salt" in get_physical_plan(lookup_join(facts, lookup, ["key"]))
            ) == salted

    @pytest.mark.parametrize(("null_safe", "name"), [(False, None), (True, "nobody")])
    def test_null_keys_match_only_when_null_safe(self, spark, null_safe, name):
        lookup = spark.createDataFrame([(None, "nobody")], "id int, name string")
        joined = lookup_join(lookup.select("id"), lookup, ["id"], null_safe=null_safe)
        assert_rows(joined, [(None, name)])

    def test_joins_same_lookup_on_two_foreign_keys(self, spark):
        games = spark.createDataFrame([(1, 2), (2, 3)], "home int, away int")
        teams = spark.createDataFrame([(1, "Owls"), (2, "Bats")], "id int, name string")
        joined = join_lookup_by_role(
            games, teams, "id", "name", {"home": "host", "away": "guest"}
        )
        assert_rows(joined.select("host", "guest"), [("Owls", "Bats"), ("Bats", None)])


class TestExpansion:
    # Maps (successes, attempts) to the expected (success, failure) row counts.
    CASES = {
        (2, 5): (2, 3),
        (0, 3): (0, 3),
        (3, 3): (3, 0),
        (4, 3): (4, 0),
        (-1, 2): (0, 3),
        (0, 0): (0, 0),
        (2, 0): (0, 0),
        (-9, -5): (0, 0),
        (None, 3): (0, 0),
        (1, None): (0, 0),
    }

    @pytest.mark.parametrize("slice_rows", [2, 100])
    def test_expands_count_pairs_into_numbered_outcomes(self, spark, slice_rows):
        counts = [(i, *pair) for i, pair in enumerate(self.CASES)]
        df = spark.createDataFrame(counts, "i int, m int, a int")
        output_cols = ("kind", "outcome", "number")
        expanded = expand_outcomes(
            df, [CountPair("k", "m", "a")], output_cols, ("yes", "no"), slice_rows
        )
        expected = [
            (i, "k", outcome, number)
            for i, outcome_counts in enumerate(self.CASES.values())
            for outcome, count in zip(("yes", "no"), outcome_counts, strict=True)
            for number in range(1, count + 1)
        ]
        assert_rows(expanded, expected)

    def test_single_large_count_is_split_across_partitions(self, spark):
        df = spark.createDataFrame(
            [(20_001,), (2,), (0,), (-1,), (None,)], "times bigint"
        )
        repeated = repeat_rows(df, "times", "number", slice_rows=100)
        assert sorted(row.number for row in repeated.collect()) == sorted(
            [*range(1, 20_002), 1, 2]
        )
        assert largest_partition_share(repeated) < 0.3

    def test_many_equal_large_counts_are_split_across_partitions(self, spark):
        df = spark.range(0, 200, numPartitions=1).withColumn("times", lit(11))
        assert (
            largest_partition_share(repeat_rows(df, "times", "number", slice_rows=10))
            < 0.3
        )


class TestOrdering:
    @pytest.mark.parametrize("weight", [None, "w"])
    @pytest.mark.parametrize("at_most", [None, 500])
    def test_rows_are_numbered_across_blocks(self, spark, configured, weight, at_most):
        rows = [
            (i, ["a", "a", "b", None][i % 4], i * 7 % 11 or None, i % 3)
            for i in range(500)
        ]
        expected, offsets = [], Counter()
        for row in sorted(rows, key=lambda row: (row[2] or 99, row[0])):
            expected.append((*row, offsets[row[1]]))
            offsets[row[1]] += row[3] if weight else 1
        df = spark.createDataFrame(rows, "id int, part string, x int, w int")
        with configured(DISABLE_AQE_CONF):
            assert_rows(
                number_rows(df, ["x", "id"], "n", ["part"], weight, at_most), expected
            )

    @pytest.mark.parametrize(
        ("size", "shown"), [(1, [0]), (3, [0, 1, 2]), (9, [0, 1, 7, 8])]
    )
    def test_preview_returns_head_and_tail_without_duplicates(self, spark, size, shown):
        assert_rows(
            preview(spark.range(10, 10 + size), ["id"], 2), [(i, 10 + i) for i in shown]
        )

    def test_top_k_breaks_ties_by_name(self, spark):
        df = spark.createDataFrame(
            [("b", 2), ("a", 2), ("c", 5), ("d", None)], ["name", "score"]
        )
        assert_rows(top_k_by_score(df, "score", "name", 2), [("c", 5, 1), ("a", 2, 2)])

    def test_sample_is_limited_before_shuffle(self, spark):
        df = spark.range(3_000).selectExpr("id", "id < 5 AS rare")
        sampled = sample_per_group(df, ["rare"], ["id"], 200, seed=1)
        assert "Partial" in get_physical_plan(sampled)
        common_ids = [row.id for row in sampled.collect() if not row.rare]
        assert (sampled.count(), len(common_ids)) == (205, 200)
        assert 1_250 < sum(common_ids) / 200 < 1_750


class TestHoldOut:
    def held_out(self, df, **options):
        holdout = split_holdout(df, ["id"], **{"share": 0.2, "seed": 42} | options)
        test_ids = {row.id for row in df.filter(holdout.is_test).collect()}
        assert (holdout.train_rows, holdout.test_rows) == (
            df.count() - len(test_ids),
            len(test_ids),
        )
        return test_ids

    @pytest.mark.parametrize(
        ("rows", "held"), [(0, 0), (1, 1), (15, 3), (16, 4), (10_001, 2_001)]
    )
    def test_holds_out_20_percent_rounded_up(self, spark, rows, held):
        assert len(self.held_out(spark.range(rows))) == held

    def test_split_depends_on_seed_not_partitioning(self, spark):
        df = spark.range(30_000)
        baseline_ids = self.held_out(df)
        assert self.held_out(df.repartition(3), sorted_rows=0) == baseline_ids
        assert 1_000 < len(self.held_out(df, seed=43) & baseline_ids) < 1_400
