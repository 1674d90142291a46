"""Test that the trailing-day window keeps the rows per task bounded as the table grows."""

import re

from chartlab.analytics.titles import compute_trailing_day_stats
from chartlab.operators.skew import get_shuffle_partitions
from chartlab.session import settings
from tests.support import get_physical_plan


def test_window_partition_count_scales_with_row_count(spark):
    def get_window_partitioning(n_rows):
        df = spark.range(n_rows).selectExpr(
            "id AS row_seq",
            "id % 50 AS chart_id",
            "string(id % 999) AS title",
            "'2024-01-01 00:00:00' AS date_time",
            "1 AS position",
        )
        return re.findall(
            r"hashpartitioning\(.*, (\d+)\), (\w+)",
            get_physical_plan(compute_trailing_day_stats(df)),
        )

    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert get_window_partitioning(1_000_000) == [("4", "REPARTITION_BY_NUM")]
        assert get_window_partitioning(3_000_000) == [("12", "REPARTITION_BY_NUM")]
        assert get_shuffle_partitions(spark) == 2
