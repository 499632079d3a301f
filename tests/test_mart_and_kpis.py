"""The order mart counts each id once; the KPI tables equal the single reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from contrail.operators.drift import column_drift
from contrail.operators.kpis import KPIS
from contrail.plans import build, reports
from contrail.sources.feeds import Feeds
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import scale_dir


def test_mart_has_one_row_per_order_id(spark):
    root = scale_dir("odd")
    mart = build.build_order_mart(spark, root)
    ids = Feeds.load(spark, root).orders.select("order_id").where("order_id IS NOT NULL").distinct()
    assert mart.count() == ids.count() == mart.select("order_id").distinct().count()


def test_kpi_tables_equal_the_reports(spark):
    root = scale_dir("odd")
    build.publish_kpi_tables(spark, root)
    for name in KPIS:
        report = getattr(reports, name)(spark, root)
        table = spark.table(f"kpi.{name}")
        assert dict(table.dtypes) == dict(report.dtypes), name
        assert_same_rows(rows_of_spark(table.select(*report.columns)), rows_of_spark(report), name)


def test_new_values_add_up_to_the_distinct_values(spark):
    trips = Feeds.load(spark, scale_dir("odd")).trips.where("_loaded_at IS NOT NULL")
    drift = column_drift(trips).groupBy("column_name").agg(F.sum("new_values").alias("n"))
    got = {r.column_name: r.n for r in drift.collect()}
    columns = [c for c in trips.columns if c != "_loaded_at"]
    assert got == trips.agg(*[F.count_distinct(c).alias(c) for c in columns]).first().asDict()
