"""Session helpers: work folders, sibling stream sessions and JVM-side small frames."""

from pyspark.sql import functions as F

from tidepool.operators.lateness import running_max_before
from tidepool.session import checkpoint_root, empty_frame, one_row, run_folder, streaming_session


def test_run_folders_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_streaming_session_has_its_own_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    sibling = streaming_session(spark, partitions=3)
    assert sibling.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert sibling.sparkContext is spark.sparkContext


def test_small_frames(spark):
    assert empty_frame(spark, "a string, b long").schema.simpleString() == "struct<a:string,b:bigint>"
    assert empty_frame(spark, "a string").count() == 0
    assert [tuple(r) for r in one_row(spark, x=F.lit(5).cast("long"), y="t").collect()] == [(5, "t")]


def test_prefix_scan_orders_ranges_and_not_all_rows(spark):
    df = spark.range(0, 500).select(F.col("id").alias("seq"), (F.col("id") * 7 % 101).alias("v"))
    plan = running_max_before(df, "seq", F.col("v"), "m")._jdf.queryExecution().executedPlan().toString()
    single = plan[plan.index("Exchange SinglePartition"):]
    assert plan.count("Exchange SinglePartition") == 1 and "partial_max" in single
