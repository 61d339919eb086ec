"""The order-line schema shared by all jobs."""

# (column name, data type, CSV export header) for each order-line column.
LINE_LAYOUT = (
    ("row_id", "bigint", "Row ID"),
    ("order_id", "string", "Order ID"),
    ("order_date", "string", "Order Date"),
    ("ship_date", "string", "Ship Date"),
    ("ship_mode", "string", "Ship Mode"),
    ("customer_id", "string", "Customer ID"),
    ("customer_name", "string", "Customer Name"),
    ("segment", "string", "Segment"),
    ("state_province", "string", "State/Province"),
    ("postal_code", "string", "Postal Code"),
    ("region", "string", "Region"),
    ("product_id", "string", "Product ID"),
    ("category", "string", "Category"),
    ("sub_category", "string", "Sub-Category"),
    ("product_name", "string", "Product Name"),
    ("sales", "double", "Sales"),
    ("quantity", "bigint", "Quantity"),
    ("discount", "double", "Discount"),
    ("profit", "double", "Profit"),
    ("year", "bigint", "Year"),
    ("month", "bigint", "Month"),
    ("shipping_days", "bigint", "Shipping Days"),
)
LINE_COLUMNS = tuple(name for name, _, _ in LINE_LAYOUT)
LINE_TYPES = {name: data_type for name, data_type, _ in LINE_LAYOUT}
LINE_HEADERS = {name: header for name, _, header in LINE_LAYOUT}
LINE_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in LINE_TYPES.items())

# Each change feed record holds a complete new version of an order line.
FEED_SCHEMA = f"feed_id bigint, changed_at timestamp_ntz, {LINE_SCHEMA}"
# Sort key for the versions of an order line; the highest is the latest.
VERSION_COLUMNS = ("changed_at", "feed_id")

DATE_COLUMNS = ("order_date", "ship_date")
CUSTOMER_KEYS = ("customer_id", "customer_name", "segment")

# Source columns required for customer segmentation.
ESSENTIAL_COLUMNS = (
    *CUSTOMER_KEYS,
    "sales",
    "profit",
    "quantity",
    "discount",
    "order_id",
)
