"""Check that lookup joins avoid partition skew when the lookup table is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from patronlens import execution
from patronlens.operators.joins import lookup_join
from tests.support import assert_same_rows, collect_rows


def max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize(
    ("keys", "how"), [(["customer"], "left"), (["customer", "shop"], "left_anti")]
)
def test_null_join_keys_do_not_match_or_cause_skew(scattered, keys, how):
    facts = scattered.range(4000).selectExpr(
        "IF(id % 10 = 0, id, NULL) AS customer", "1 AS shop", "id"
    )
    lookup = scattered.range(2000).selectExpr(
        "nullif(id, 5) AS customer", "1 AS shop", "-id AS score"
    )
    lookup = lookup.select(*keys, "score")
    joined = lookup_join(facts, lookup, keys, how)
    assert_same_rows(collect_rows(joined), collect_rows(facts.join(lookup, keys, how)))
    assert max_partition_size(joined) < 2000


def test_partition_count_scales_with_fact_table_size(scattered, monkeypatch):
    monkeypatch.setattr(execution, "_ROWS_PER_TASK", 100)
    joined = lookup_join(
        scattered.range(4000),
        scattered.range(100).selectExpr("id", "-id AS score"),
        ["id"],
        "left",
    )
    assert max_partition_size(joined) < 200
