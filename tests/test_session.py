"""Session helpers: shared folder, fresh output paths, written tables, small frames."""

from __future__ import annotations

from pyspark.sql import types as T

from tollgate.session import local_frame, materialize, new_output_dir, shared_dir


def test_output_dirs_are_fresh_and_shared(spark):
    base = shared_dir(spark)
    a, b = new_output_dir(spark, "x"), new_output_dir(spark, "x")
    assert a != b and a.startswith(base) and b.startswith(base)


def test_materialize_round_trip(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    back = materialize(df, "round_trip")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_local_frame_small_and_large(spark):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.DoubleType())])
    small = [("a", 1.5), ("b", None)]
    large = [(str(i), float(i) / 3) for i in range(200)]
    assert [tuple(r) for r in local_frame(spark, small, schema).collect()] == small
    assert sorted(tuple(r) for r in local_frame(spark, large, schema).collect()) == sorted(large)
    assert local_frame(spark, [], schema).count() == 0
