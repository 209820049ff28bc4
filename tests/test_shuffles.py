"""A larger table gets more tasks, not larger ones."""

from trafficlens.sources import tables


def test_partitions_grow_with_the_table(spark, sf001, monkeypatch):
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(name, None)
    try:
        monkeypatch.setattr(tables, "PARTITION_BYTES", 1000)
        tables.read_table(spark, sf001, "web_pageviews")
        large = int(spark.conf.get(name))
        assert large > int(spark.conf.get("spark.sql.shuffle.partitions"))
        tables.read_table(spark, sf001, "web_orders")
        assert int(spark.conf.get(name)) == large
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def test_limits_of_a_task_are_only_lowered(spark, sf001):
    file_bytes, merged_bytes, _ = names = list(tables.TASK_BYTES)
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name in names:
            spark.conf.set(name, "1g")
        spark.conf.set(merged_bytes, "64k")
        tables.read_table(spark, sf001, "web_pageviews")
        assert spark.conf.get(file_bytes) == str(tables.TASK_BYTES[file_bytes])
        assert spark.conf.get(merged_bytes) == "64k"
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
