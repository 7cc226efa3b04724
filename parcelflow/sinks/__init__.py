"""Writers for crawl outputs: per-city listing CSVs and versioned tables."""

from parcelflow.sinks.files import listing_records, write_listings_csv
from parcelflow.sinks.tables import latest_version, read_latest, write_new_version

__all__ = ["latest_version", "listing_records", "read_latest", "write_listings_csv", "write_new_version"]
