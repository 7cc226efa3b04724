"""parcelflow: property-listing extraction from captured web pages, on Spark.

Turns tables (or streams) of already-captured portal pages into clean listing tables:
search frontiers, link discovery and deduplication, detail-page field extraction under three
crawl profiles, completeness and reject reports, request-log filters, and CSV export.
"""

__version__ = "0.1.0"
