"""Physical plans: filters and projections reach the scan; scoring stays on the JVM."""

from __future__ import annotations

from ovenbird.plans import credit_reports, sensor_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_normal_filter_is_pushed_into_the_scan(spark, data_dir):
    plan = _plan(sensor_reports.filter_normal_from_tables(spark, str(data_dir / "sf0.001")))
    assert "PushedFilters: [IsNotNull(temperature), LessThan(temperature,100.0)]" in plan


def test_pending_filter_and_pruning_reach_the_scan(spark, data_dir):
    plan = _plan(credit_reports.pending_customers_from_tables(spark, str(data_dir / "sf0.001")))
    assert "IsNull(credit_score)" in plan
    assert "ReadSchema: struct<user_id:string,income:int,loan_amt:int,credit_score:int>" in plan


def test_scoring_has_no_python_and_no_shuffle(spark, data_dir):
    plan = _plan(credit_reports.credit_score_from_tables(spark, str(data_dir / "sf0.001")))
    assert "Python" not in plan and "Exchange" not in plan
    assert "ReadSchema: struct<user_id:string,income:int>" in plan


def test_lookback_reads_only_its_date(spark, data_dir):
    df = sensor_reports.run_date_lookback_from_tables(spark, str(data_dir / "sf0.001"),
                                                      ds="2026-04-20")
    assert "EqualTo(ds,2026-04-13)" in _plan(df)


def test_per_sensor_stats_aggregate_partially(spark, data_dir):
    df = sensor_reports.sensor_daily_stats_from_tables(spark, str(data_dir / "sf0.001"))
    df.collect()
    plan = _plan(df)
    assert plan.count("HashAggregate") >= 2
