import pytest
from pyspark.sql.functions import col, count, spark_partition_id, when

from panelcast.operators import skew
from panelcast.session import session_settings

LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize("salted", ["totals", "join"])
def test_salting_spreads_hot_key_across_partitions(spark, salted):
    df = spark.range(3000).withColumn(
        "key", when(col("id") < 2000, -1).otherwise(col("id"))
    )
    with session_settings(spark, LARGE_DATA_SETTINGS):
        if salted == "totals":
            counts_df = skew.with_group_totals(df, ["key"], "id", count=count("*"))
        else:
            counts_df = skew.salted_join(df, df.groupBy("key").count(), ["key"], "id")
        result = counts_df.withColumn("task", spark_partition_id()).toPandas()
    assert result.sort_values("id")["count"].tolist() == [2000] * 2000 + [1] * 1000
    assert result[result.key == -1].task.nunique() > 1
