"""Test that table size affects only the plan of a lookup join, never its result."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, rows, settings
from tillroll.llm import joins
from tillroll.session import BROADCAST_BYTES

SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_skewed_df(spark):
    return spark.range(3000).selectExpr("id", "nullif(if(id % 3 = 0, 7, id), 1) AS key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("sieve_words", [0, 10])
def test_lookup_above_broadcast_threshold_matches_plain_join(
    spark, monkeypatch, how, sieve_words
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", sieve_words)
    lookup_df = spark.range(100).selectExpr("id * 7 AS key", "string(id) AS value")
    with settings(spark, {BROADCAST_BYTES: "1000"}):
        joined_df = joins.lookup_join(make_skewed_df(spark), lookup_df, ["key"], how)
    assert_rows_equal(
        joined_df, rows(make_skewed_df(spark).join(lookup_df, "key", how))
    )


def test_bloom_filter_has_few_false_positives(spark):
    candidates_df, _ = joins._split_by_bloom_filter(
        spark.range(101_000), spark.range(1000), ["id"], words=500
    )
    assert 1000 <= candidates_df.count() < 1500


def test_group_minima_distribute_hot_key_across_partitions(spark):
    with settings(spark, {**SHUFFLE_JOIN_CONF, "spark.sql.shuffle.partitions": "30"}):
        result_df = joins.with_group_minima(
            make_skewed_df(spark).dropna(), "key", first=F.col("id")
        )
        result_pdf = result_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert (
        result_pdf["first"] == result_pdf.groupby("key")["id"].transform("min")
    ).all()
    assert len(result_pdf) == 2999 and result_pdf["task"].value_counts().max() < 300
