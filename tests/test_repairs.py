"""Repaired labels: which spellings count as one, and what the repair changes in weekly volumes."""

from pyspark.sql import functions as F

from launchlift import jobs
from launchlift.plans import repairs
from launchlift.sources.tables import Sources
from launchlift.study import Study
from tests.conftest import data_dir


def test_spellings_that_mean_a_label(spark):
    texts = {
        "finished": "finished", " FINISHED　": "finished", " Manual Expense \n": "manual expense", "eligible": "Eligible",
        "manual  expense": "manual  expense", "orgAnic ": "organic", "İ": "İ", "Ineligible ": "Ineligible ", "": "", None: None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "status string")
    once = rows.select("status", repairs.repaired("status").alias("label")).collect()
    assert {r.status: r.label for r in once} == texts
    twice = rows.withColumn("status", repairs.repaired("status")).select("status", repairs.repaired("status").alias("label"))
    assert twice.where(~F.col("status").eqNullSafe(F.col("label"))).isEmpty()


def test_repair_impact_equals_a_report_on_repaired_tables(spark, tmp_path):
    root = data_dir("sf0.01")
    found = jobs.label_repair_impact(spark, root, f"{tmp_path}/spellings").collect()
    assert len(found) == 3 * 22 and any(r.difference for r in found)
    for name in ("activities", "enterprise", "tags", "orgs", "users"):
        repairs.repaired_sources(Sources(spark, root)).table(name).write.parquet(f"{tmp_path}/{name}.parquet")
    whole = Study(Sources(spark, str(tmp_path))).cohort_volumes().collect()
    assert {(r.week, r.cohort): r.repaired_volume for r in found} == {(r.week, r.cohort): r.volume for r in whole}
    assert all(r.difference == r.repaired_volume - r.volume for r in found)
    spellings = {(r.table, r.spelling): r.label for r in spark.read.parquet(f"{tmp_path}/spellings").collect()}
    assert spellings["tags", "AUTOPAY"] == "autopay" and spellings["orgs", "Eligible "] == "Eligible"
    assert repairs.repaired_spellings(Sources(spark, str(tmp_path))).isEmpty()
