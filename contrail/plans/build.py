"""Build jobs: raw namespace, staging views, the model lookup, the star and its refreshes."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import staging
from contrail.operators.activity import daily_sketches
from contrail.operators.activity import rolling_active_users as activity_windows
from contrail.operators.anonymise import anonymise
from contrail.operators.history import gazetteer_coverage
from contrail.operators.incremental import (
    REPLACED,
    finish_merge,
    increment,
    merge_into_partitioned_table,
    replace_rows,
)
from contrail.operators import specs as model_specs
from contrail.operators.kpis import KPIS, kpi_figures, kpi_table, long_figures
from contrail.operators.mart import ORDER_MART_COLUMNS, last_load, mart_changes, order_mart
from contrail.operators.metrics import StarTables, reduced_fact
from contrail.operators.places import match_names
from contrail.operators.star import (
    DIM_AEROPLANE_COLUMNS,
    DIM_CUSTOMER_COLUMNS,
    DIM_DATE_COLUMNS,
    DIM_LOCATION_COLUMNS,
    DIM_TRIP_COLUMNS,
    FACT_IDS,
    FACT_KEYS,
    FCT_ORDERS_COLUMNS,
    Star,
    dim_date,
    dim_trip,
    fct_orders,
)
from contrail.operators.timelines import record_history
from contrail.session import checkpoint_dir, split_shuffles, use_utc
from contrail.sources.catalog import (
    DEFAULT_DATABASE,
    publish_table,
    publish_view,
    register_source,
    write_clustered,
)
from contrail.sources.feeds import LOADED_FEEDS, SCHEMAS, Feeds, feed_path

FACT_PARTITION = "order_month"
FACT_CLUSTER = ("order_date", "customer_key")
MART_CLUSTER = ("order_date", "order_id")
KPI_DATABASE = "kpi"
ACTIVITY = "daily_activity"
SANDBOX_DATABASE = "sandbox"
# Personal values of the feeds, and what stands in their place in anonymised copies.
PERSONAL = {
    "customer_feed": {"name": "Customer {}", "email": "{}@example.com", "phone_number": "phone {}"},
    "customer_group_feed": {"name": "Group {}", "registry_number": "registry {}"},
}
# Table property: the newest load time that a stored order mart has seen.
SEEN = "contrail.loaded_until"


def store_fact(fact: DataFrame, name: str = "fct_orders", database: str = DEFAULT_DATABASE) -> DataFrame:
    """Store the fact partitioned by month of order date, clustered by date and customer.

    A fact that keeps the ids of ``FACT_IDS`` is shuffled without its keys; the ids are not stored.
    """
    ids = {key: id for key, id in FACT_IDS.items() if id in fact.columns}
    stored = write_clustered(
        fact,
        name,
        by=FACT_CLUSTER,
        partition_col=FACT_PARTITION,
        partition_value=F.trunc("order_date", "month"),
        database=database,
        keys=FACT_KEYS,
        ids=ids,
    )
    return stored.select(*FCT_ORDERS_COLUMNS)


def store_mart(mart: DataFrame, name: str = "order_mart", database: str = DEFAULT_DATABASE) -> DataFrame:
    """Store the order mart by month of departure, clustered by date, which dashboards filter by."""
    stored = write_clustered(
        mart,
        name,
        by=MART_CLUSTER,
        partition_col=FACT_PARTITION,
        partition_value=F.trunc("order_date", "month"),
        database=database,
    )
    return stored.select(*ORDER_MART_COLUMNS)


# --- raw namespace and staging ---------------------------------------------------


def register_raw_sources(spark: SparkSession, root: str, namespace: str = "raw") -> DataFrame:
    """Register the seven landed tables in ``namespace`` with declared schemas; repeatable.

    Returns the rows readable under each registered name.
    """
    parts = []
    for name, schema in SCHEMAS.items():
        qualified = register_source(spark, name, feed_path(root, name), "parquet", schema, database=namespace)
        parts.append(spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("source_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def normalize_customer_headers(spark: SparkSession, root: str) -> DataFrame:
    """The customer feed under snake-case column names, every value kept."""
    return staging.normalize_columns(Feeds.load(spark, root).customers)


def _stage(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    star = Star.load(spark, root)
    return publish_view(getattr(star, name), name)


def stage_customer(spark: SparkSession, root: str) -> DataFrame:
    """Staged customers, exposed as the view ``stage_customer``."""
    return _stage(spark, root, "stage_customer")


def stage_customer_group(spark: SparkSession, root: str) -> DataFrame:
    """Staged customer groups under prefixed names, exposed as the view ``stage_customer_group``."""
    return _stage(spark, root, "stage_customer_group")


def stage_aeroplane(spark: SparkSession, root: str) -> DataFrame:
    """Staged planes with a typed id, exposed as the view ``stage_aeroplane``."""
    return _stage(spark, root, "stage_aeroplane")


def stage_trip(spark: SparkSession, root: str) -> DataFrame:
    """Staged trips with times read as UTC instants, exposed as the view ``stage_trip``."""
    return _stage(spark, root, "stage_trip")


def stage_order(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders with the price as a two-decimal amount, exposed as the view ``stage_order``."""
    return _stage(spark, root, "stage_order")


def flatten_model_specs(spark: SparkSession, root: str) -> DataFrame:
    """Flatten the landed spec lines into the model lookup and store it."""
    lookup = model_specs.flatten_model_specs(Feeds.load(spark, root).model_specs)
    return publish_table(lookup, "model_lookup")


# --- dimensions and fact ------------------------------------------------------------


def build_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the customer dimension: customers with group details, hashed key and type."""
    use_utc(spark)
    s = Star.load(spark, root)
    return publish_table(s.dim_customer, "dim_customer").select(*DIM_CUSTOMER_COLUMNS)


def build_dim_aeroplane(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the plane dimension: planes with model specs, hashed key and size band."""
    use_utc(spark)
    s = Star.load(spark, root)
    return publish_table(s.dim_aeroplane, "dim_aeroplane").select(*DIM_AEROPLANE_COLUMNS)


def build_dim_location(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the location dimension: every trip city, hashed, with gazetteer geography."""
    use_utc(spark)
    s = Star.load(spark, root)
    return publish_table(s.dim_location, "dim_location").select(*DIM_LOCATION_COLUMNS)


def build_dim_trip(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the trip dimension: plane and location keys, UTC times, whole-hour duration, haul band."""
    use_utc(spark)
    s = Star.load(spark, root)
    return publish_table(s.dim_trip, "dim_trip").select(*DIM_TRIP_COLUMNS)


def build_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The calendar 2020-01-01 to 2030-12-31 with each day's month; it reads no feed."""
    use_utc(spark)
    return publish_table(dim_date(spark), "dim_date").select(*DIM_DATE_COLUMNS)


def build_fct_orders(spark: SparkSession, root: str) -> DataFrame:
    """Build the order fact in full and store it by month, clustered by date and customer."""
    use_utc(spark)
    s = Star.load(spark, root)
    split_shuffles(s.feeds.orders)
    return store_fact(fct_orders(s.stage_order, s.dim_trip, s.dim_customer, keep=tuple(FACT_IDS.values())))


def build_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Build and store every version of every customer record, with the period in which it was current."""
    use_utc(spark)
    customers = Feeds.load(spark, root).customers.withColumnRenamed("name", "customer_name")
    values = ["customer_name", "customer_group_id", "email", "phone_number"]
    return publish_table(record_history(customers, "customer_id", "_loaded_at", values), "customer_history")


def build_order_mart(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the flat order table for dashboards, in which every order, trip, customer and plane counts once."""
    use_utc(spark)
    return store_new_mart(Feeds.load(spark, root))


def store_new_mart(feeds: Feeds, name: str = "order_mart", database: str = DEFAULT_DATABASE) -> DataFrame:
    """Build the order mart from ``feeds`` and store it with a note of what it has seen, for later refreshes."""
    split_shuffles(feeds.orders)
    seen = last_load(feeds)
    mart = store_mart(order_mart(feeds), name, database)
    remember_load(mart.sparkSession, f"{database}.{name}", seen)
    return mart


def remember_load(spark: SparkSession, table: str, moment: int | None) -> None:
    """Note on a stored order mart that it has seen all rows loaded up to ``moment``."""
    if moment is not None:
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{SEEN}' = '{moment}')")


def refresh_order_mart(
    spark: SparkSession, root: str, table: str = "order_mart", database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Bring a stored order mart up to date with all feeds, and return the rows that are new or changed.

    Orders are worked out again only if they, their trip, plane, customer or group landed since the last refresh, and
    only the months with a changed order are rewritten. Repeating the refresh, also after a failure, is safe: it
    returns and changes nothing once the mart is up to date.
    """
    use_utc(spark)
    feeds = Feeds.load(spark, root)
    split_shuffles(feeds.orders)
    name = f"{database}.{table}"
    checkpoint_dir(spark)
    finish_merge(spark, name, FACT_PARTITION)
    properties = {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    seen = int(properties[SEEN]) if SEEN in properties else None
    newest = last_load(feeds)  # read first: rows that land from here on are left to the next refresh
    changes = mart_changes(spark.table(name), feeds, seen).checkpoint()
    if not changes.isEmpty():
        replace_rows(name, changes.drop("change"), MART_CLUSTER, FACT_PARTITION, lambda day: F.trunc(day, "month"))
    remember_load(spark, name, newest)
    return changes.drop(REPLACED)


def anonymise_feeds(
    spark: SparkSession, root: str, secret: bytes | None = None, database: str = SANDBOX_DATABASE
) -> DataFrame:
    """Store copies of the five business feeds for sandboxes, with every personal value replaced; returns the customers.

    Rows, ids, gaps and repeats stay. Without a ``secret``, a new one is drawn and forgotten, so nobody can trace a
    value back. Give the same one again if copies of different days must match; it is stored in no table, but Spark's
    own logs of query plans show it, so keep those away from the sandbox.
    """
    use_utc(spark)
    secret = secret or secrets.token_bytes(32)
    feeds = Feeds.load(spark, root).by_name()
    copies = {
        name: publish_table(anonymise(feeds[name], PERSONAL.get(name, {}), secret), name, database=database)
        for name in LOADED_FEEDS
    }
    return copies["customer_feed"]


def match_unknown_cities(spark: SparkSession, root: str) -> DataFrame:
    """Find and store the gazetteer city that each unplaced trip city most likely means."""
    feeds = Feeds.load(spark, root)
    unplaced = gazetteer_coverage(feeds.trips, feeds.gazetteer)
    matches = match_names(unplaced, feeds.gazetteer)
    return publish_table(matches, "city_matches")


def add_activity(spark: SparkSession, orders: DataFrame, star: Star, database: str = DEFAULT_DATABASE) -> None:
    """Add the activity of newly landed ``orders`` to the stored daily summaries; earlier orders aren't read."""
    activity = fct_orders(staging.stage_order(orders), star.dim_trip, star.dim_customer)
    daily_sketches(activity).write.insertInto(f"{database}.{ACTIVITY}")


def rolling_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Store a small summary of each day's ordering customers, and read the active users of 1, 7 and 30 days from them."""
    use_utc(spark)
    s = Star.load(spark, root)
    tables = StarTables(None, dim_trip=s.dim_trip, dim_customer=s.dim_customer, stage_order=s.stage_order)
    activity = reduced_fact(tables, [], keep_order_id=False, keep_trip_key=False, keep_order_date=True)
    return activity_windows(publish_table(daily_sketches(activity), ACTIVITY))


def publish_kpi_tables(spark: SparkSession, root: str) -> DataFrame:
    """Replace the ten KPI tables in one pass over the orders, and return every figure in one long table."""
    use_utc(spark)
    s = Star.load(spark, root)
    tables = StarTables(None, s.dim_trip, s.dim_customer, s.dim_aeroplane, s.dim_location, s.stage_order)
    checkpoint_dir(spark)
    # A few rows per country, band and calendar day: one file is enough.
    figures = kpi_figures(tables).repartition(1).checkpoint()
    for name in KPIS:
        publish_table(kpi_table(figures, name), name, database=KPI_DATABASE)
    return long_figures(figures)


def full_star_build(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Build and store all six star tables from the landed feeds.

    Dimensions are stored first and the fact is built from the stored trip
    and customer dimensions, so each is computed once.  Returns the row count
    of each stored table.
    """
    use_utc(spark)
    s = Star.load(spark, root)
    split_shuffles(s.feeds.orders)
    customers = publish_table(s.dim_customer, "dim_customer", database=database)
    planes = publish_table(s.dim_aeroplane, "dim_aeroplane", database=database)
    locations = publish_table(s.dim_location, "dim_location", database=database)
    trips = publish_table(dim_trip(s.stage_trip, planes), "dim_trip", database=database)
    dates = publish_table(dim_date(spark), "dim_date", database=database)
    fact = store_fact(fct_orders(s.stage_order, trips, customers, keep=tuple(FACT_IDS.values())), database=database)
    tables = {
        "dim_customer": customers,
        "dim_aeroplane": planes,
        "dim_location": locations,
        "dim_trip": trips,
        "dim_date": dates,
        "fct_orders": fact,
    }
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- incremental refresh --------------------------------------------------------------


def refresh_fact(
    orders: DataFrame, trips: DataFrame, customers: DataFrame, target: DataFrame | None = None
) -> DataFrame:
    """The fact after folding in orders loaded after ``target``'s mark (a full build without one).

    ``orders`` are landed rows; the increment keeps each order's newest
    version and the result replaces every fact row of a changed order.
    """
    from contrail.operators.incremental import upsert

    if target is None:
        return fct_orders(staging.stage_order(orders), trips, customers)
    changes = fct_orders(staging.stage_order(increment(orders, target)), trips, customers)
    return upsert(target.select(*FCT_ORDERS_COLUMNS), changes, "order_id")


def refresh_stored_fact(
    spark: SparkSession, root: str, table: str = "fct_orders", database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Refresh a stored order fact with the orders landed after its high-water mark.

    ``table`` is a fact stored by ``store_fact``.  The refresh reads its mark
    (the newest ``_loaded_at``), takes the newer landed orders, keeps each
    order's newest version, and merges them on ``order_id`` into the month
    partitions, rewriting every month an order moved into or out of.  Other
    months are not touched.  Running it again with nothing new landed
    changes nothing, and a refresh that was interrupted is finished first.
    Returns the stored fact after the merge.
    """
    use_utc(spark)
    s = Star.load(spark, root)
    name = f"{database}.{table}"
    checkpoint_dir(spark)
    finish_merge(spark, name, FACT_PARTITION)
    stored = spark.table(name)
    changes = fct_orders(staging.stage_order(increment(s.feeds.orders, stored)), s.dim_trip, s.dim_customer).checkpoint()
    merge_into_partitioned_table(
        name,
        changes,
        "order_id",
        FACT_PARTITION,
        F.trunc("order_date", "month"),
        cluster_by=FACT_CLUSTER,
        keys=FACT_KEYS,
    )
    return spark.table(name).select(*FCT_ORDERS_COLUMNS)
