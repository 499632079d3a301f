"""Check jobs: declared data-quality checks, reports, validation and the gated nightly build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators import quality as Q
from contrail.operators.drift import column_drift
from contrail.operators.star import Star
from contrail.session import checkpoint_dir, split_shuffles, use_utc
from contrail.sources.catalog import new_table_path, publish_snapshot
from contrail.sources.feeds import LOADED_FEEDS, ORDER_FEED, Feeds

# Default check times of the nightly run over the landed feeds, which end on 2025-06-30: recent-window checks
# look back from midnight after the last load day, freshness is judged at noon.  A scheduled run passes its own
# run time as ``as_of``; a fixed default keeps a rerun over the same landing folder repeatable.
NIGHTLY_AS_OF = "2025-07-01 00:00:00"
FRESHNESS_AS_OF = "2025-07-01 12:00:00"

ORDER_KEYS = ("order_id", "customer_id", "trip_id")


def _feeds(spark: SparkSession, root: str) -> Feeds:
    use_utc(spark)
    return Feeds.load(spark, root)


def check_order_keys_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Landed order rows missing an order, customer or trip id: one row per row and missing id column."""
    return Q.check_not_null(_feeds(spark, root).orders, ORDER_KEYS)


def check_unique_order_ids(spark: SparkSession, root: str) -> DataFrame:
    """Order ids on more than one landed order row (exact repeats and versions alike), with their row counts."""
    return Q.check_unique(_feeds(spark, root).orders, "order_id")


def check_accepted_order_status(spark: SparkSession, root: str) -> DataFrame:
    """Status texts outside Booked, Finished and Cancelled (exact match), with their row counts."""
    return Q.check_accepted_values(_feeds(spark, root).orders, "status", Q.ORDER_STATUSES)


def check_accepted_group_type(spark: SparkSession, root: str) -> DataFrame:
    """Customer group types outside Company, Private Group and Organisation (exact match), with their row counts."""
    return Q.check_accepted_values(_feeds(spark, root).groups, "type", Q.GROUP_TYPES)


def check_order_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Order customer and trip ids that no customer or trip row carries, with their order rows."""
    f = _feeds(spark, root)
    customers = Q.check_relationships(f.orders, "customer_id", f.customers, "customer_id").select(
        F.lit("customer").alias("relation"), "missing_id", "n_records"
    )
    trips = Q.check_relationships(f.orders, "trip_id", f.trips, "trip_id").select(
        F.lit("trip").alias("relation"), "missing_id", "n_records"
    )
    return customers.unionByName(trips)


def check_trip_plane_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Plane ids named by trips (read as whole numbers) that no landed plane carries, with trip row counts."""
    f = _feeds(spark, root)
    trips = f.trips.select(F.col("airplane_id").try_cast("bigint").alias("airplane_id"))
    return Q.check_relationships(trips, "airplane_id", f.planes, "airplane_id").select(
        F.col("missing_id").alias("airplane_id"), "n_records"
    )


def check_customer_group_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Customer group ids that no landed group row carries, with the customer rows naming them.

    Such customers count as Individual in the customer dimension, so a
    growing list here means group records are not landing.
    """
    f = _feeds(spark, root)
    return Q.check_relationships(f.customers, "customer_group_id", f.groups, "id").select(
        F.col("missing_id").alias("customer_group_id"), "n_records"
    )


def check_positive_fact_price(spark: SparkSession, root: str) -> DataFrame:
    """Order fact rows priced at or below zero; NULL prices pass."""
    use_utc(spark)
    fact = Star.load(spark, root).fct_orders
    return Q.check_positive(fact, "price_eur").select("order_id", "trip_key", "customer_key", "price_eur", "_loaded_at")


def check_trip_timestamp_format(spark: SparkSession, root: str) -> DataFrame:
    """Trip departure and arrival texts without timestamp shape, one row per row and column."""
    return Q.check_timestamp_format(_feeds(spark, root).trips, ["start_timestamp", "end_timestamp"], keep=["trip_id"])


def check_order_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Load dates whose order row count is below one (a date without rows forms no group)."""
    return Q.check_row_count(_feeds(spark, root).orders, min_value=1)


def check_missing_order_load_days(spark: SparkSession, root: str) -> DataFrame:
    """Dates between the first and last order load date on which no order row landed."""
    return Q.check_missing_load_days(_feeds(spark, root).orders)


def detect_order_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Daily order loads against the mean of the previous fourteen days, flagging five-fold jumps or drops."""
    return Q.check_volume_anomaly(_feeds(spark, root).orders, lookback_days=14, threshold=5.0)


def recent_null_order_keys(spark: SparkSession, root: str, as_of: str = NIGHTLY_AS_OF) -> DataFrame:
    """Order rows landed in the 24 hours before ``as_of`` that miss an order, customer or trip id."""
    return Q.check_recent_not_null(_feeds(spark, root).orders, ORDER_KEYS, hours=24, as_of=as_of)


def recent_duplicate_order_ids(spark: SparkSession, root: str, as_of: str = NIGHTLY_AS_OF) -> DataFrame:
    """Order ids repeated among rows landed in the 24 hours before ``as_of`` (NULL counts as a value)."""
    return Q.check_recent_unique(_feeds(spark, root).orders, "order_id", hours=24, as_of=as_of)


def recent_order_orphans(spark: SparkSession, root: str, as_of: str = NIGHTLY_AS_OF) -> DataFrame:
    """Recent order rows whose customer or trip id has no parent row."""
    f = _feeds(spark, root)
    parts = []
    for relation, col, parent, field in (("customer", "customer_id", f.customers, "customer_id"), ("trip", "trip_id", f.trips, "trip_id")):
        orphans = Q.check_recent_relationships(f.orders, col, parent, field, hours=24, as_of=as_of)
        parts.append(orphans.select(F.lit(relation).alias("relation"), "order_id", F.col(col).alias("missing_id")))
    return parts[0].unionByName(parts[1])


def fact_recent_checks(spark: SparkSession, root: str, as_of: str = NIGHTLY_AS_OF) -> DataFrame:
    """Missing keys and repeated order ids among fact rows loaded in the 72 hours before ``as_of``."""
    use_utc(spark)
    return Q.fact_recent_checks(Star.load(spark, root).fct_orders, hours=72, as_of=as_of)


def source_freshness(spark: SparkSession, root: str, as_of: str = FRESHNESS_AS_OF) -> DataFrame:
    """Newest load time per feed, its age at ``as_of`` and pass, warn (over 12 h) or error (over 24 h)."""
    f = _feeds(spark, root).by_name()
    return Q.source_freshness({name: f[name] for name in LOADED_FEEDS}, as_of=as_of)


def source_quality_report(spark: SparkSession, root: str, as_of: str = NIGHTLY_AS_OF) -> DataFrame:
    """The nightly suite over the five landed feeds: one row per declared check."""
    f = _feeds(spark, root).by_name()
    return Q.quality_report(Q.source_checks(f, mode="recent", as_of=as_of))


def monitor_feed_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, column and month of load: rows, share of NULLs now and before, distinct and never seen values."""
    feeds = _feeds(spark, root).by_name()
    parts = [column_drift(feeds[name]).select(F.lit(name).alias("feed_name"), "*") for name in LOADED_FEEDS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def star_tables(star: Star) -> dict[str, DataFrame]:
    """The dimensions and fact that the declared output checks look at, by table name."""
    return {
        "dim_customer": star.dim_customer,
        "dim_aeroplane": star.dim_aeroplane,
        "dim_location": star.dim_location,
        "dim_trip": star.dim_trip,
        "fct_orders": star.fct_orders,
    }


def weekly_full_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every declared check on feeds, dimensions and fact, over all rows."""
    use_utc(spark)
    s = Star.load(spark, root)
    split_shuffles(s.feeds.orders)
    checks = Q.source_checks(s.feeds.by_name(), mode="full") + Q.star_checks(star_tables(s), mode="full")
    return Q.quality_report(checks)


# Reasons a landed order row is quarantined, in the order they are reported (ascending).
ORDER_REASONS = (
    "bad_status",
    "non_positive_price",
    "null_customer_id",
    "null_order_id",
    "null_trip_id",
    "unknown_customer",
    "unknown_trip",
)


def order_reasons(orders: DataFrame, customers: DataFrame, trips: DataFrame) -> DataFrame:
    """Every landed order row with the sorted list of checks it fails.

    Only the unknown parent ids matter: the distinct ids the orders name are
    matched against the parents first (both sides reduced to distinct ids,
    combined map-side), and the ids no parent carries are checkpointed.  That
    set is normally small, and adaptive execution then broadcasts it by its
    measured size.  Each order row meets at most one unknown-id row.
    """
    from contrail.functions import parse_price

    # both id kinds in one pass: (kind, id) pairs the orders name, minus those a parent carries
    pair = F.explode(
        F.array(
            F.struct(F.lit("customer").alias("kind"), F.col("customer_id").alias("id")),
            F.struct(F.lit("trip").alias("kind"), F.col("trip_id").alias("id")),
        )
    )
    named = orders.select(pair.alias("p")).select("p.*").where(F.col("id").isNotNull()).distinct()
    known = (
        customers.select(F.lit("customer").alias("kind"), F.col("customer_id").alias("id"))
        .unionByName(trips.select(F.lit("trip").alias("kind"), F.col("trip_id").alias("id")))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    checkpoint_dir(orders.sparkSession)
    unknown = named.join(known, ["kind", "id"], "left_anti").checkpoint()
    cust = unknown.where(F.col("kind") == "customer").select(F.col("id").alias("_cid"))
    trip = unknown.where(F.col("kind") == "trip").select(F.col("id").alias("_tid"))
    rows = orders.join(cust, orders["customer_id"] == cust["_cid"], "left")
    rows = rows.join(trip, rows["trip_id"] == trip["_tid"], "left")
    price = parse_price("price_eur")
    flags = [
        F.when(F.col("status").isNotNull() & ~F.col("status").isin(*Q.ORDER_STATUSES), F.lit("bad_status")),
        F.when(price <= 0, F.lit("non_positive_price")),
        F.when(F.col("customer_id").isNull(), F.lit("null_customer_id")),
        F.when(F.col("order_id").isNull(), F.lit("null_order_id")),
        F.when(F.col("trip_id").isNull(), F.lit("null_trip_id")),
        F.when(F.col("_cid").isNotNull(), F.lit("unknown_customer")),
        F.when(F.col("_tid").isNotNull(), F.lit("unknown_trip")),
    ]
    return rows.select(*orders.columns, F.array_compact(F.array(*flags)).alias("reasons"))


def validate_order_batch(spark: SparkSession, root: str) -> DataFrame:
    """Split landed orders into valid rows and a quarantine with reasons; return the quarantine.

    One pass writes both: rows are stored partitioned by outcome, so each
    feed row lands in exactly one of the catalog tables ``star.valid_orders``
    and ``star.order_quarantine``, which later sessions can read.
    """
    f = _feeds(spark, root)
    tagged = order_reasons(f.orders, f.customers, f.trips).withColumn(
        "outcome", F.when(F.size("reasons") == 0, F.lit("valid")).otherwise(F.lit("quarantine"))
    )
    path = new_table_path(spark, "order_validation")
    tagged.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    landed = ORDER_FEED.fields
    publish_snapshot(spark, "valid_orders", path, T.StructType(landed), where="outcome = 'valid'")
    flagged = T.StructType([*landed, tagged.schema["reasons"]])
    return publish_snapshot(spark, "order_quarantine", path, flagged, where="outcome = 'quarantine'")


def nightly_gated_build(spark: SparkSession, root: str, as_of: str = NIGHTLY_AS_OF, freshness_as_of: str = FRESHNESS_AS_OF) -> DataFrame:
    """Freshness and source checks gate the star build; the outputs are then checked.

    The gate passes when no feed is stale past the error limit and every
    source check passes.  Only then are the six star tables built and stored
    and their declared checks run.  Returns one row per step and check:
    ``stage`` is freshness, source, build or output.
    """
    from contrail.plans.build import full_star_build

    use_utc(spark)
    f = Feeds.load(spark, root).by_name()
    fresh = Q.source_freshness({n: f[n] for n in LOADED_FEEDS}, as_of=freshness_as_of).select(
        F.lit("freshness").alias("stage"),
        F.col("source_name").alias("table_name"),
        F.lit("freshness").alias("check_name"),
        F.lit("_loaded_at").alias("column_name"),
        F.lit(None).cast("bigint").alias("failures"),
        F.when(F.col("status") == "error", F.lit("fail")).otherwise(F.col("status")).alias("status"),
    )
    source = Q.quality_report(Q.source_checks(f, mode="recent", as_of=as_of)).select(F.lit("source").alias("stage"), "*")
    gate = fresh.unionByName(source)
    gate_rows = gate.collect()  # the check report: one row per check
    passed = all(r["status"] != "fail" for r in gate_rows)
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in gate.schema.fields])
    report = spark.createDataFrame(gate_rows, schema)
    if not passed:
        skipped = spark.createDataFrame(
            [("build", "star", "gate", None, None, "skipped")], report.schema
        )
        return report.unionByName(skipped)
    counts = full_star_build(spark, root)
    built = counts.select(
        F.lit("build").alias("stage"),
        F.col("table_name"),
        F.lit("row_count").alias("check_name"),
        F.lit(None).cast("string").alias("column_name"),
        F.col("row_count").alias("failures"),
        F.lit("done").alias("status"),
    )
    stored = {name: spark.table(f"star.{name}") for name in ("dim_customer", "dim_aeroplane", "dim_location", "dim_trip", "fct_orders")}
    output = Q.quality_report(Q.star_checks(stored, mode="recent", as_of=as_of)).select(F.lit("output").alias("stage"), "*")
    return report.unionByName(built).unionByName(output)
