"""tickerlake: build and maintain a catalog of financial instruments with Spark.

Search responses are resolved to symbols, symbols already stored are skipped, the rest are
validated, and their quote-type, quote and company-profile answers are merged into one
append-only, partitioned catalog. Every step is a DataFrame operator; jobs compose them into
lazy plans that Spark optimises and distributes.
"""

from tickerlake.schema import ASSET_TYPES, CATALOG_COLUMNS, CATALOG_SCHEMA, IDENTITY_COLUMNS

__all__ = ["ASSET_TYPES", "CATALOG_COLUMNS", "CATALOG_SCHEMA", "IDENTITY_COLUMNS"]
