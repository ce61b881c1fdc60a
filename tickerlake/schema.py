"""Types, constants and the declared schemas of the instrument catalog.

The catalog is an append-only table of financial instruments with 30 columns. A row's identity
is seven of them; rows are never updated, so a changed identity is a new row and ``added`` is
the date an identity was first stored.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The asset types a search can ask for, in the order jobs iterate them by default.
ASSET_TYPES: tuple[str, ...] = (
    "equity",
    "etf",
    "mutualfund",
    "index",
    "cryptocurrency",
    "currency",
    "future",
)

# Characters of generated search terms: lower-case letters, digits, dot and hyphen (38 in all).
SEARCH_ALPHABET: str = "abcdefghijklmnopqrstuvwxyz0123456789.-"

# Columns that make a catalog row distinct from an already stored one.
IDENTITY_COLUMNS: tuple[str, ...] = (
    "symbol",
    "exchange",
    "type",
    "short_name",
    "long_name",
    "market",
    "underlying_symbol",
)

# Hive-style partition columns of the Parquet catalog, outermost first.
PARTITION_COLUMNS: tuple[str, ...] = ("type", "market", "exchange")

DEFAULT_QUERY_LENGTH = 2
DEFAULT_BATCH_SIZE = 1000
# Largest number of keys a single request to a fetch provider may carry.
MAX_KEYS_PER_REQUEST = 500
# Calls a retrying fetch makes at most before it reports the keys still missing.
MAX_FETCH_CALLS = 4
# Writer limits of the Parquet catalog.
MAX_ROWS_PER_FILE = 1_000_000
MAX_ROWS_PER_ROW_GROUP = 100_000

_S = T.StringType()
_L = T.LongType()

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("symbol", _S),
        T.StructField("exchange", _S),
        T.StructField("first_trade_date", T.TimestampNTZType()),
        T.StructField("gmt_off_set_milliseconds", _L),
        T.StructField("long_name", _S),
        T.StructField("short_name", _S),
        T.StructField("timezone", _S),
        T.StructField("underlying_symbol", _S),
        T.StructField("currency", _S),
        T.StructField("market", _S),
        T.StructField("exchange_data_delay", _L),
        T.StructField("exchange_name", _S),
        T.StructField("address1", _S),
        T.StructField("address2", _S),
        T.StructField("city", _S),
        T.StructField("country", _S),
        T.StructField("fax", _S),
        T.StructField("full_time_employees", _L),
        T.StructField("industry", _S),
        T.StructField("industry_disp", _S),
        T.StructField("industry_key", _S),
        T.StructField("phone", _S),
        T.StructField("sector", _S),
        T.StructField("sector_disp", _S),
        T.StructField("sector_key", _S),
        T.StructField("state", _S),
        T.StructField("website", _S),
        T.StructField("zip", _S),
        T.StructField("added", T.DateType()),
        T.StructField("type", _S),
    ]
)
CATALOG_COLUMNS: tuple[str, ...] = tuple(f.name for f in CATALOG_SCHEMA.fields)

# Catalog columns filled by each fetch module; ``symbol``, ``exchange``, ``type`` and ``added``
# come from several modules or from the load itself.
MODULE_COLUMNS: dict[str, tuple[str, ...]] = {
    "quote_type": (
        "first_trade_date",
        "gmt_off_set_milliseconds",
        "long_name",
        "short_name",
        "timezone",
        "underlying_symbol",
    ),
    "quotes": ("currency", "market", "exchange_data_delay", "exchange_name"),
    "profile": (
        "address1",
        "address2",
        "city",
        "country",
        "fax",
        "full_time_employees",
        "industry",
        "industry_disp",
        "industry_key",
        "phone",
        "sector",
        "sector_disp",
        "sector_key",
        "state",
        "website",
        "zip",
    ),
}

_TS = T.TimestampType()

LOOKUP_HITS_SCHEMA = T.StructType(
    [
        T.StructField("term", _S),
        T.StructField("requested_type", _S),
        T.StructField("symbol", _S),
        T.StructField("exchange", _S),
        T.StructField("shortName", _S),
        T.StructField("quoteType", _S),
        T.StructField("score", T.DoubleType()),
        T.StructField("response_rank", T.IntegerType()),
        T.StructField("run_id", _L),
        T.StructField("batch", T.IntegerType()),
        T.StructField("fetched_at", _TS),
        T.StructField("landed_at", _TS),
    ]
)

VALIDATIONS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", _S),
        T.StructField("valid", T.BooleanType()),
        T.StructField("run_id", _L),
        T.StructField("validated_at", _TS),
    ]
)

QUOTE_TYPE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", _S),
        T.StructField("exchange", _S),
        T.StructField("quote_type", _S),
        T.StructField("short_name", _S),
        T.StructField("long_name", _S),
        T.StructField("underlying_symbol", _S),
        T.StructField("time_zone_full_name", _S),
        T.StructField("time_zone_short_name", _S),
        T.StructField("first_trade_date_epoch_utc", _L),
        T.StructField("gmt_off_set_milliseconds", _L),
        T.StructField("uuid", _S),
        T.StructField("message_board_id", _S),
        T.StructField("run_id", _L),
        T.StructField("fetched_at", _TS),
    ]
)

QUOTES_SCHEMA = T.StructType(
    [
        T.StructField("symbol", _S),
        T.StructField("exchange", _S),
        T.StructField("quote_type", _S),
        T.StructField("currency", _S),
        T.StructField("market", _S),
        T.StructField("full_exchange_name", _S),
        T.StructField("exchange_data_delayed_by", _L),
        T.StructField("two_hundred_day_average_change_percent", T.DoubleType()),
        T.StructField("run_id", _L),
        T.StructField("fetched_at", _TS),
    ]
)

OFFICER_SCHEMA = T.StructType(
    [
        T.StructField("name", _S),
        T.StructField("title", _S),
        T.StructField("year_born", T.IntegerType()),
    ]
)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", _S),
        T.StructField("address1", _S),
        T.StructField("address2", _S),
        T.StructField("city", _S),
        T.StructField("state", _S),
        T.StructField("zip", _S),
        T.StructField("country", _S),
        T.StructField("phone", _S),
        T.StructField("fax", _S),
        T.StructField("website", _S),
        T.StructField("industry", _S),
        T.StructField("industry_disp", _S),
        T.StructField("industry_key", _S),
        T.StructField("sector", _S),
        T.StructField("sector_disp", _S),
        T.StructField("sector_key", _S),
        T.StructField("full_time_employees", T.DoubleType()),
        T.StructField("company_officers", T.ArrayType(OFFICER_SCHEMA)),
        T.StructField("industry_dips", _S),
        T.StructField("first_trade_date_epoch_utc", _L),
        T.StructField("long_business_summary", _S),
        T.StructField("run_id", _L),
        T.StructField("fetched_at", _TS),
    ]
)

INGEST_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", _L),
        T.StructField("types", _S),
        T.StructField("lookup_queries", _S),
        T.StructField("symbols", _S),
        T.StructField("query_length", T.IntegerType()),
        T.StructField("batch_size", T.IntegerType()),
        T.StructField("requested_at", _TS),
    ]
)

BATCH_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("type", _S),
        T.StructField("batch", T.IntegerType()),
        T.StructField("lookup_queries", _L),
        T.StructField("new_data", _L),
    ]
)

# Source tables a catalog job receives, by the name they are stored under.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "lookup_hits": LOOKUP_HITS_SCHEMA,
    "validations": VALIDATIONS_SCHEMA,
    "quote_type_responses": QUOTE_TYPE_SCHEMA,
    "quote_responses": QUOTES_SCHEMA,
    "profile_responses": PROFILE_SCHEMA,
    "catalog_rows": CATALOG_SCHEMA,
    "ingest_requests": INGEST_REQUESTS_SCHEMA,
}
