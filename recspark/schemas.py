"""Declared schemas, column lists and the fixed names the jobs share."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ADS_VIEWS = "ads_views"
PRODUCT_VIEWS = "product_views"
LOGS = (ADS_VIEWS, PRODUCT_VIEWS)

# Declared column order of each log's CSV header, as the landing process writes it.
LOG_COLUMNS = {
    ADS_VIEWS: ("advertiser_id", "product_id", "type", "date"),
    PRODUCT_VIEWS: ("advertiser_id", "product_id", "date"),
}

# Event types the CTR model counts; any other value (including other casings) is ignored.
IMPRESSION = "impression"
CLICK = "click"

# Model labels written to the store.
TOP_CTR = "TopCTR"
TOP_PRODUCT = "TopProduct"
MODELS = (TOP_CTR, TOP_PRODUCT)

# Default list length of both models.
TOP_N = 20

# A slot of the store: one position of one list.
SLOT_KEY = ("advertiser_id", "model", "date", "rank")
# The same columns in the order by which the store's files are sorted.
SLOT_ORDER = ("date", "advertiser_id", "model", "rank")
STORE_COLUMNS = ("advertiser_id", "model", "product_id", "rank", "date")

STORE_SCHEMA = StructType(
    [
        StructField("advertiser_id", StringType()),
        StructField("model", StringType()),
        StructField("product_id", StringType()),
        StructField("rank", IntegerType()),
        StructField("date", DateType()),
    ]
)

ADVERTISERS_SCHEMA = StructType([StructField("advertiser_id", StringType())])

ADS_VIEWS_SCHEMA = StructType(
    [
        StructField("advertiser_id", StringType()),
        StructField("product_id", StringType()),
        StructField("type", StringType()),
        StructField("date", DateType()),
        StructField("file_path", StringType()),
        StructField("file_time", TimestampType()),
    ]
)

PRODUCT_VIEWS_SCHEMA = StructType(
    [
        StructField("advertiser_id", StringType()),
        StructField("product_id", StringType()),
        StructField("date", DateType()),
        StructField("file_path", StringType()),
        StructField("file_time", TimestampType()),
    ]
)

LANDED_FILES_SCHEMA = StructType(
    [
        StructField("file_path", StringType()),
        StructField("log", StringType()),
        StructField("folder_date", DateType()),
        StructField("file_time", TimestampType()),
        StructField("header", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "advertisers": ADVERTISERS_SCHEMA,
    ADS_VIEWS: ADS_VIEWS_SCHEMA,
    PRODUCT_VIEWS: PRODUCT_VIEWS_SCHEMA,
    "landed_files": LANDED_FILES_SCHEMA,
    "recommendations": STORE_SCHEMA,
}

LOG_SCHEMAS = {ADS_VIEWS: ADS_VIEWS_SCHEMA, PRODUCT_VIEWS: PRODUCT_VIEWS_SCHEMA}
