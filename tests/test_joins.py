"""Size-checked broadcasts of key tables."""

from __future__ import annotations

from pyspark.sql import types as T

from vacupan.operators import joins


def test_row_width_estimate_grows_with_collections():
    narrow = T.StructType([T.StructField("k", T.LongType()),
                           T.StructField("s", T.StringType())])
    wide = T.StructType([*narrow.fields, T.StructField(
        "names", T.ArrayType(T.StringType()))])
    assert joins.estimated_row_bytes(narrow) < joins.estimated_row_bytes(wide)


def test_broadcast_only_within_the_bound(spark, capsys):
    small = spark.range(0, 10).withColumnRenamed("id", "k")
    big = spark.range(0, 1000).withColumnRenamed("id", "k")
    joins.join_on_keys(big, small, ["k"], max_rows=10).explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        joins.join_on_keys(big, small, ["k"], max_rows=5).explain()
        assert "BroadcastHashJoin" not in capsys.readouterr().out
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert joins.join_on_keys(big, small, ["k"], max_rows=5).count() == 10
