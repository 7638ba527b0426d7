from pyspark.sql import functions as F

from kgspark.operators.linking import split_join


def test_a_common_key_is_joined_by_several_tasks(spark):
    left = spark.range(2000).select(
        F.when(F.col("id") % 2 == 0, "garcia").otherwise(F.concat(F.lit("n"), "id")).alias("k"), F.col("id").alias("a"))
    right = spark.range(60).select(
        F.when(F.col("id") % 3 == 0, "garcia").otherwise(F.concat(F.lit("n"), "id")).alias("k"), F.col("id").alias("b"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.shuffle.partitions": "16"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = split_join(left, right, ["k"], "a", most=100).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    expected = left.join(right, "k").collect()
    assert sorted((r.k, r.a, r.b) for r in found) == sorted((r.k, r.a, r.b) for r in expected)
    assert len({r.task for r in found if r.k == "garcia"}) > 4
