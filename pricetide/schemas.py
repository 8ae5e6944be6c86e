"""Column lists and explicit schemas for the input tables."""

FEED_COLUMNS = (
    "snapshot_date",
    "country_code",
    "sku",
    "product_name",
    "category",
    "subcategory",
    "gender_segment",
    "currency",
    "price_local",
    "sale_price_local",
    "discount_pct",
    "size_count",
    "available_size_count",
    "record_source",
)

# Feed columns used only for exploratory analysis; the warehouse can be built without them.
OPTIONAL_COLUMNS = ("discount_pct", "size_count", "available_size_count")
REQUIRED_COLUMNS = tuple(name for name in FEED_COLUMNS if name not in OPTIONAL_COLUMNS)
NUMERIC_COLUMNS = ("price_local", "sale_price_local", *OPTIONAL_COLUMNS)

OBSERVATION_KEY = ("snapshot_date", "country_code", "sku")
LISTING_KEY = ("country_code", "sku")
PRODUCT_ATTRIBUTES = ("product_name", "category", "subcategory", "gender")

FEED_SCHEMA = ", ".join(f"{name} string" for name in FEED_COLUMNS)
UPDATE_SCHEMA = f"update_id bigint, delivered_at timestamp, {FEED_SCHEMA}"
RATE_SCHEMA = "currency_code string, to_usd_rate double"
PAYLOAD_SCHEMA = "fetch_id bigint, fetched_at timestamp, payload string"
FILE_SCHEMA = "file_name string, header_line string"
RECORD_SCHEMA = "record_id bigint, file_name string, record_text string"
REQUEST_SCHEMA = "request_id bigint, categories array<string>, genders array<string>"
