"""Results must not depend on how many partitions the shuffles use."""

import pytest

from compare import rows_of_spark
from wxrollup.plans import climate, quality


@pytest.mark.parametrize("job", [quality.retry_outcomes, climate.wettest_locations_top10,
                                 quality.hourly_gap_fill, climate.longest_dry_spell])
def test_same_rows_with_3_and_29_partitions(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "29"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(rows_of_spark(job(spark, sf001)), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] and results[0]
