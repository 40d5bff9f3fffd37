"""Test that a lookup with as many rows as its fact table is not broadcast."""

from shotspark.operators.joins import BROADCAST_BYTES_CONF_KEY, lookup_join
from tests.comparing import assert_rows, get_physical_plan


def test_peer_join_shuffles_lookup_that_would_otherwise_be_broadcast(spark, configured):
    facts = spark.range(1_000)
    lookup = spark.range(1, 1_000).selectExpr("id", "-id AS value")
    with configured(
        {
            BROADCAST_BYTES_CONF_KEY: "100000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    ):
        assert "Broadcast" in get_physical_plan(lookup_join(facts, lookup, ["id"]))
        joined = lookup_join(facts, lookup, ["id"], peer=True)
        assert "Broadcast" not in get_physical_plan(joined)
        assert_rows(joined, [(i, -i or None) for i in range(1_000)])
