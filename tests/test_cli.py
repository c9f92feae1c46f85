import math

from msgledger.__main__ import job, main
from msgledger.session import (INITIAL_PARTITIONS_KEY, shuffle_partitions, size_shuffles,
                               snapshot_bytes)


def test_run_writes_result(spark, sf_small, scratch_dir):
    try:
        main(["run", "monthly_volume", sf_small, "--out", f"{scratch_dir}/mv"])
        assert spark.read.parquet(f"{scratch_dir}/mv").count() == 1
    finally:
        spark.conf.unset(INITIAL_PARTITIONS_KEY)


def test_shuffles_are_sized_from_the_snapshot_unless_set(spark, sf_small):
    total = snapshot_bytes(spark, sf_small)
    assert total > 0
    try:
        count = size_shuffles(spark, sf_small, bytes_per_partition=1024)
        assert count == max(8, math.ceil(total / 1024)) == shuffle_partitions(spark)
        spark.conf.set(INITIAL_PARTITIONS_KEY, "5")
        assert size_shuffles(spark, sf_small, bytes_per_partition=1) == 5
    finally:
        spark.conf.unset(INITIAL_PARTITIONS_KEY)
    assert shuffle_partitions(spark) == 8
    assert size_shuffles(spark, sf_small) == 8
    spark.conf.unset(INITIAL_PARTITIONS_KEY)
