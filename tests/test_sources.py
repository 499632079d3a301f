"""Sources and sinks round-trip through fresh folders, keeping values and types."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.specs import LOOKUP_COLUMNS, flatten_model_specs, lookup_from_flat
from contrail.plans import build
from contrail.sources.catalog import table_location
from contrail.sources.feeds import Feeds
from contrail.sources.files import load_seed, read_csv_source, read_json_source, read_parquet_source
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import scale_dir

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("manufacturer", T.StringType()),
        T.StructField("airplane_model", T.StringType()),
        T.StructField("max_seats", T.IntegerType()),
        T.StructField("max_weight", T.IntegerType()),
        T.StructField("max_distance", T.IntegerType()),
        T.StructField("engine_type", T.StringType()),
    ]
)


def test_csv_seed_and_json_lookup_agree(spark, scratch):
    specs = flatten_model_specs(Feeds.load(spark, scale_dir("sf0.01")).model_specs)
    folder = os.path.join(scratch, "seed-csv")
    specs.coalesce(1).write.option("header", True).csv(folder)
    seeded = load_seed(spark, folder, LOOKUP_SCHEMA, "model_seed")
    assert seeded.columns == LOOKUP_COLUMNS
    assert_same_rows(rows_of_spark(lookup_from_flat(seeded)), rows_of_spark(specs), "seed")
    assert spark.table("star.model_seed").count() == specs.count()


def test_json_and_parquet_readers_round_trip(spark, scratch):
    df = Feeds.load(spark, scale_dir("sf0.001")).orders
    jpath, ppath, cpath = (os.path.join(scratch, f"orders-{k}") for k in ("json", "parquet", "csv"))
    df.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(jpath)
    df.write.parquet(ppath)
    df.write.option("header", True).csv(cpath)
    want = rows_of_spark(df)
    assert_same_rows(rows_of_spark(read_json_source(spark, jpath, df.schema)), want, "json")
    assert_same_rows(rows_of_spark(read_parquet_source(spark, ppath, df.schema)), want, "parquet")
    csv = read_csv_source(spark, cpath, df.schema)
    assert csv.schema == df.schema and csv.count() == df.count()


def test_register_raw_sources_is_repeatable(spark):
    root = scale_dir("sf0.001")
    first = {r.source_name: r.row_count for r in build.register_raw_sources(spark, root).collect()}
    where = table_location(spark, "raw.order_feed")
    again = {r.source_name: r.row_count for r in build.register_raw_sources(spark, root).collect()}
    assert first == again and len(first) == 7
    assert table_location(spark, "raw.order_feed") == where
    assert spark.table("raw.trip_feed").schema["start_timestamp"].dataType == T.StringType()


def test_fact_is_stored_by_month(spark):
    fact = build.build_fct_orders(spark, scale_dir("sf0.001"))
    where = table_location(spark, "star.fct_orders").replace("file:", "")
    months = [d for d in os.listdir(where) if d.startswith("order_month=")]
    assert months
    stored = spark.table("star.fct_orders")
    mismatched = stored.where(~F.col("order_month").eqNullSafe(F.trunc("order_date", "month")))
    assert mismatched.count() == 0
    from contrail.operators.star import Star

    built = Star.load(spark, scale_dir("sf0.001")).fct_orders.count()
    assert built > 0 and fact.count() == built and stored.count() == built


def test_replacing_a_table_keeps_its_name_in_the_catalog(spark):
    from contrail.sources.catalog import publish_table

    publish_table(spark.range(3), "replaced", database="test_publish")
    spark.sql("ALTER TABLE test_publish.replaced SET TBLPROPERTIES ('owner_note' = 'kept')")
    assert publish_table(spark.range(5), "replaced", database="test_publish").count() == 5
    # Dropping the table would have lost its properties.
    assert spark.sql("SHOW TBLPROPERTIES test_publish.replaced ('owner_note')").first()["value"] == "kept"
    months = spark.range(4).withColumn("month", F.col("id") % 2)
    for _ in range(2):
        stored = publish_table(months, "replaced", database="test_publish", partition_by=["month"])
        assert_same_rows(rows_of_spark(stored.select("id", "month")), rows_of_spark(months), "partitioned")
    assert publish_table(months.select("id"), "replaced", database="test_publish").columns == ["id"]


def test_register_csv_source_with_declared_schema(spark, scratch):
    from contrail.sources.catalog import register_source

    customers = Feeds.load(spark, scale_dir("sf0.001")).customers
    folder = os.path.join(scratch, "customers-csv")
    customers.write.option("header", True).csv(folder)
    name = register_source(spark, "customer_csv", folder, "csv", customers.schema, database="raw_csv")
    again = register_source(spark, "customer_csv", folder, "csv", customers.schema, database="raw_csv")
    assert name == again == "raw_csv.customer_csv"
    table = spark.table(name)
    assert table.schema == customers.schema
    assert table.count() == customers.count()


def test_command_line_runs_a_job(spark, scratch, capsys):
    from contrail.__main__ import main

    out = os.path.join(scratch, "cli-out")
    assert main(["orders_by_price_category", scale_dir("sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["price_category", "seats", "revenue"] and written.count() >= 1
    assert main(["customers_by_type", scale_dir("sf0.001"), "--show", "3"]) == 0
    assert "customer_type" in capsys.readouterr().out
