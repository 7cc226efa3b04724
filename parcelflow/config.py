"""Crawl profiles: the portal's URL shapes, link markers and keyword lists.

Three profiles read the same captures differently: ``structured`` trusts JSON-LD first,
``deep`` reads labelled lines of the rendered text, ``cards`` reads result cards of
card-view search pages. The host is a job parameter and has no default.
"""

from __future__ import annotations

from dataclasses import dataclass, field

PROFILES = ("structured", "deep", "cards")

# Search URL templates per profile, in the order they are tried.
SEARCH_TEMPLATES = {
    "deep": (
        "{host}/property-in-{slug}-ffid{suffix}",
        "{host}/property-for-sale-in-{slug}-ffid{suffix}",
    ),
    "structured": ("{host}/property-in-{slug}-ffid{suffix}",),
    "cards": ("{host}/search/property/buy/{city}{suffix}?city=1&preference=S&res_com=R",),
}

# Substrings that mark a detail-page link.
LINK_MARKERS = ("-spid-", "-npxid-")

# JSON-LD @type values that describe a property.
PROPERTY_TYPES = ("Apartment", "House", "SingleFamilyResidence", "LandParcel", "Accommodation")

# Contact roles (a role line is exactly one of these, in any case).
ROLES = ("Owner", "Dealer", "Agent", "Builder", "Promoter")

# Area labels read by the deep profile: specific ones first, then the generic one.
SPECIFIC_AREA_LABELS = ("Plot area", "Super Built-up Area", "Built-up Area", "Carpet Area")
GENERIC_AREA_LABEL = "Area"

CURRENCY = "₹"

# Page verdict phrases (compared in lower case).
BLOCKED_PHRASE = "access denied"
REJECTED_TITLE_PHRASES = ("400 error", "404 not found")
MISSING_TITLE_PHRASE = "404 not found"
MISSING_BODY_PHRASE = "this page does not exists"

# Output headers of the listing CSV, in column order.
CSV_HEADERS = {
    "city": "City",
    "price": "Price",
    "location": "Location",
    "size": "Size (sqft)",
    "contact": "Contact Info",
    "url": "URL",
}
MISSING = "N/A"
FIELDS = ("price", "location", "size", "contact")


@dataclass(frozen=True)
class CrawlConfig:
    """Parameters of one crawl job."""

    host: str
    link_markers: tuple = LINK_MARKERS
    templates: dict = field(default_factory=lambda: dict(SEARCH_TEMPLATES))

    def template_sql(self, profile: str) -> list[str]:
        """The profile's templates as ``format_string`` patterns over (slug|city, suffix)."""
        out = []
        for t in self.templates[profile]:
            t = t.replace("%", "%%").replace("{host}", self.host)
            out.append(t.replace("{slug}", "%1$s").replace("{city}", "%1$s").replace("{suffix}", "%2$s"))
        return out
