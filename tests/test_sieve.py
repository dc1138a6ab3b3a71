"""Bloom-filtered joins match regular joins, regardless of filter saturation."""

import pytest

from tallyhouse.operators.sieve import BloomFilteredTable
from tallyhouse.session import configured
from tallyhouse.sources.scratch import BROADCAST_ROWS_SETTING
from tests.support import NO_BROADCAST_CONF, shown


@pytest.mark.parametrize(
    ("keys", "most"),
    [(1000, 1000), (1000, 999), (1000, -1), (0, -1)],
    ids=["broadcast", "roomy sieve", "one slot", "no keys"],
)
def test_matches_regular_join_with_null_and_duplicate_keys(spark, keys, most):
    lookup_df = spark.range(keys).selectExpr(
        "string(nullif(id % 900 * 7, 0)) AS key", "id AS value"
    )
    probe_df = spark.range(8000).selectExpr("string(nullif(id % 5000, 1)) AS key", "id")
    with configured(spark, NO_BROADCAST_CONF | {BROADCAST_ROWS_SETTING: str(most)}):
        bloom_table = BloomFilteredTable(lookup_df, "key")
        assert shown(bloom_table.inner_join_to(probe_df)) == shown(
            probe_df.join(lookup_df, "key")
        )
        assert shown(bloom_table.left_join_to(probe_df)) == shown(
            probe_df.join(lookup_df, "key", "left")
        )
