"""Physical plans: one shuffle per bar query, hash aggregation, no Python evaluation."""

from __future__ import annotations

from pyspark.sql import functions as F

from barsmith.operators.records import classify_records
from barsmith.plans import table_queries as TQ
from barsmith.schemas import RECORDS
from tests.conftest import tables_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_bars_is_one_hash_aggregation_over_one_parse(spark):
    plan = plan_of(TQ.daily_bars(spark, tables_dir("sf0.01")))
    assert "SortAggregate" not in plan
    assert plan.count("HashAggregate") == 2
    assert plan.count("StructField(prices") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_on_verdicts_do_not_work_them_out_again(spark, tmp_path):
    spark.createDataFrame([(1, "EUR_USD", "{}", None)], RECORDS).write.parquet(f"{tmp_path}/records")
    verdicts = classify_records(spark.read.schema(RECORDS).parquet(f"{tmp_path}/records"))
    timely = verdicts.where(F.col("reason").isNull()).where(F.col("minute_ts") <= F.col("arrived_at"))
    assert plan_of(timely).count("^USD_") == plan_of(verdicts).count("^USD_") > 0


def test_rollup_uses_hash_aggregation(spark):
    plan = plan_of(TQ.rollup_all_days.__globals__["B"].daily_bars(
        TQ.read_ticks_csv(spark, tables_dir("sf0.01")), tie_break="price"))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(TQ.daily_bars(spark, tables_dir("sf0.01")))
    assert "ReadSchema: struct<seq:bigint,data:string>" in TQ.daily_bars(
        spark, tables_dir("sf0.01"))._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "partition_key" not in plan.split("FileScan")[-1].split("\n")[0]


def test_no_query_uses_python_udfs(spark):
    for name in ["minute_mean", "late_arrival_report", "answer_daily_requests", "validate_requests",
                 "last_24_hours", "extract_quote"]:
        plan = plan_of(getattr(TQ, name)(spark, tables_dir("sf0.001")))
        assert "EvalPython" not in plan, name
