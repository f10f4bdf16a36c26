import re

from pyspark.sql import functions as F

from foldsafe.operators.splits import freeze_folds, stratified_kfold, stratified_split


def test_rows_do_not_move_by_class_label_alone(spark):
    """Class tables reach the rows as broadcasts even where sizes are unknown to the planner."""
    rows = spark.range(400).select("id", (F.col("id") % 4 == 0).cast("int").alias("label"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for split in (stratified_kfold(rows, "id", "label"), stratified_split(rows, "id", "label"), freeze_folds(rows, "id", "label")):
            plan = split._jdf.queryExecution().executedPlan().toString()
            assert not re.search(r"hashpartitioning\(coalesce\(label#\d+, 0\), isnull\(label#\d+\), \d+\)", plan)
            assert split.select("id").distinct().count() == 400
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
