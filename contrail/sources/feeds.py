"""The seven landed tables, with declared schemas.

Every feed is read with the schema below; nothing is inferred.  A feed lives
at ``{root}/{name}.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_FEED = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("trip_id", T.LongType()),
        T.StructField("price_eur", T.StringType()),
        T.StructField("seat_no", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("_loaded_at", T.TimestampType()),
    ]
)

TRIP_FEED = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("origin_city", T.StringType()),
        T.StructField("destination_city", T.StringType()),
        T.StructField("airplane_id", T.StringType()),
        T.StructField("start_timestamp", T.StringType()),
        T.StructField("end_timestamp", T.StringType()),
        T.StructField("_loaded_at", T.TimestampType()),
    ]
)

CUSTOMER_FEED = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("customer_group_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("_loaded_at", T.TimestampType()),
    ]
)

CUSTOMER_GROUP_FEED = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("registry_number", T.StringType()),
        T.StructField("_loaded_at", T.TimestampType()),
    ]
)

AEROPLANE_FEED = T.StructType(
    [
        T.StructField("airplane_id", T.LongType()),
        T.StructField("airplane_model", T.StringType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("_loaded_at", T.TimestampType()),
    ]
)

MODEL_SPEC_FEED = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("record", T.StringType()),
    ]
)

CITY_GAZETTEER = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("continent", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "order_feed": ORDER_FEED,
    "trip_feed": TRIP_FEED,
    "customer_feed": CUSTOMER_FEED,
    "customer_group_feed": CUSTOMER_GROUP_FEED,
    "aeroplane_feed": AEROPLANE_FEED,
    "model_spec_feed": MODEL_SPEC_FEED,
    "city_gazetteer": CITY_GAZETTEER,
}

# The five feeds that carry a load time and are checked for freshness.
LOADED_FEEDS = ("order_feed", "trip_feed", "customer_feed", "customer_group_feed", "aeroplane_feed")


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(feed_path(root, name))


@dataclass(frozen=True)
class Feeds:
    """Lazy handles on the seven landed tables of one landing root."""

    orders: DataFrame
    trips: DataFrame
    customers: DataFrame
    groups: DataFrame
    planes: DataFrame
    model_specs: DataFrame
    gazetteer: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Feeds":
        return cls(
            orders=read_feed(spark, root, "order_feed"),
            trips=read_feed(spark, root, "trip_feed"),
            customers=read_feed(spark, root, "customer_feed"),
            groups=read_feed(spark, root, "customer_group_feed"),
            planes=read_feed(spark, root, "aeroplane_feed"),
            model_specs=read_feed(spark, root, "model_spec_feed"),
            gazetteer=read_feed(spark, root, "city_gazetteer"),
        )

    def loaded(self) -> list[DataFrame]:
        """The five feeds that carry a load time."""
        return [df for name, df in self.by_name().items() if name in LOADED_FEEDS]

    def loaded_before(self, moment: datetime) -> "Feeds":
        """The feeds as of a moment: without rows loaded later or without a load time; the lookups stay whole."""
        then = {
            name: getattr(self, name).where(F.col("_loaded_at") < F.lit(moment))
            for name in ("orders", "trips", "customers", "groups", "planes")
        }
        return replace(self, **then)

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "order_feed": self.orders,
            "trip_feed": self.trips,
            "customer_feed": self.customers,
            "customer_group_feed": self.groups,
            "aeroplane_feed": self.planes,
            "model_spec_feed": self.model_specs,
            "city_gazetteer": self.gazetteer,
        }
