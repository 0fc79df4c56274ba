"""Reference codes shared by source systems and providers, and the row filters built from them."""

# The source system whose books, channels, exceptions and effective-dated mappings apply to every load.
PRIMARY_SYSTEM = "TOME"

# Each provider's trade feed, and each feed's landing table.
PROVIDER_FEEDS = {"LAKE": "lake", "OTIS": "direct"}
FEED_TABLES = {"lake": "landing_lake", "direct": "landing_direct"}

# Fallback product for trades that match no mapping rule.
DEFAULT_PRODUCT_ID = 1

IS_PRIMARY = f"src_system_cd = '{PRIMARY_SYSTEM}'"
IS_VALID = "error_cd = '0'"
IS_READY = "status = 'Y'"


def get_provider_feeds(provider: str | None) -> list[str]:
    """Return the feeds to load: the feed for ``provider`` if it is known, otherwise all feeds."""
    return (
        [PROVIDER_FEEDS[provider]] if provider in PROVIDER_FEEDS else list(FEED_TABLES)
    )
