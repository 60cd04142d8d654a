"""Declared schemas of the raw inputs and of the published tables.

Jobs read with these schemas instead of inferring them, which saves a full
pass over the input and keeps the types stable when a batch happens to have
only empty arrays or no value at all in a field.
"""

from pyspark.sql import types as T

ADDRESS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("zip", T.StringType()),
])

CONTACT = T.StructType([
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("address", ADDRESS),
])

TRANSACTION = T.StructType([
    T.StructField("txn_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("status", T.StringType()),
])

PREFERENCES = T.StructType([
    T.StructField("newsletter", T.BooleanType()),
    T.StructField("channels", T.ArrayType(T.StringType())),
])

# One customer document as the customer API delivers it.
CUSTOMER_DOCUMENT = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("signup_date", T.StringType()),
    T.StructField("contact", CONTACT),
    T.StructField("transactions", T.ArrayType(TRANSACTION)),
    T.StructField("preferences", PREFERENCES),
])

DEVICE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("app_version", T.StringType()),
])

SESSION = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("device", DEVICE),
    T.StructField("duration_sec", T.LongType()),
    T.StructField("pages_viewed", T.ArrayType(T.StringType())),
    T.StructField("date", T.StringType()),
])

LOYALTY = T.StructType([
    T.StructField("tier", T.StringType()),
    T.StructField("points", T.LongType()),
    T.StructField("last_updated", T.StringType()),
])

# One loyalty and session record per customer, as landed.
ENGAGEMENT_RECORD = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("sessions", T.ArrayType(SESSION)),
    T.StructField("loyalty", LOYALTY),
])

# One invoice line of the retail export, with the raw column names.
RETAIL_LINE = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.DoubleType()),
    T.StructField("country", T.StringType()),
])

RETAIL_COLUMNS = [f.name for f in RETAIL_LINE.fields]

# The eight headers of the invoice export, in canonical order, and the raw
# column each one lands in.
RETAIL_HEADERS = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}

# One workbook row: cells as text in sheet column order, row 0 holds headers.
SHEET_ROW = T.StructType([
    T.StructField("workbook", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_num", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

# One recorded HTTP response of the customer API.
API_RESPONSE = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

# The declared curated customer table: column names, order and types, with the
# partition column last.
CURATED_TABLE_COLUMNS = [
    ("customer_id", "string"),
    ("name", "string"),
    ("signup_date", "string"),
    ("email", "string"),
    ("city", "string"),
    ("country", "string"),
    ("txn_id", "string"),
    ("txn_amount", "double"),
    ("txn_currency", "string"),
    ("txn_category", "string"),
    ("txn_status", "string"),
    ("txn_timestamp", "string"),
    ("newsletter_opt_in", "boolean"),
    ("loyalty_tier", "string"),
    ("loyalty_points", "int"),
    ("total_sessions", "bigint"),
    ("total_engagement_sec", "bigint"),
    ("avg_pages_per_session", "double"),
    ("engagement_score", "double"),
    ("is_high_value", "boolean"),
    ("load_timestamp", "timestamp"),
    ("region", "string"),
]
