"""Column names, event names and Spark types shared by every job."""

from pyspark.sql import types as T

# Event names the jobs recognise.  Matching is exact: case and spaces matter.
PRODUCT_VIEWED = "product_viewed"
PRODUCT_ADDED_TO_CART = "product_added_to_cart"
PRODUCT_ORDERED = "product_ordered"
PLP_SCROLLED = "plp_scrolled"
KNOWN_EVENTS = (PRODUCT_VIEWED, PRODUCT_ADDED_TO_CART, PRODUCT_ORDERED, PLP_SCROLLED)

# Tables the jobs read from a tables folder, each stored as <name>.parquet.
TRACK_LINES = "track_lines"
REPLAY_LINES = "replay_lines"
PRODUCTS = "products"
ENGAGEMENT_TOTALS = "engagement_totals"

# Columns of a raw log table: one row per line as the collector wrote it.
LINE_COLUMNS = ("file_name", "line_no", "ingested_at", "line")

# Columns of the typed events table, in order.
EVENT_COLUMNS = (
    "file_name",
    "line_no",
    "anonymous_id",
    "user_id",
    "received_at",
    "event",
    "section",
    "product_id",
    "product_list",
    "product_type",
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("anonymous_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("event", T.StringType()),
        T.StructField("section", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_list", T.ArrayType(T.StringType())),
        T.StructField("product_type", T.StringType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# One step of a browse path, and a path as an ordered list of steps.
STEP_TYPE = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("in_cart", T.BooleanType()),
    ]
)
STEPS_TYPE = T.ArrayType(STEP_TYPE)

COUNTER_COLUMNS = (
    "impression_count",
    "product_view_count",
    "added_to_cart_count",
    "product_order_count",
)
