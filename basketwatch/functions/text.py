"""Text normalisation and display labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketwatch.functions import ColumnOrName, as_column

# Matches one Unicode whitespace character, including non-breaking spaces.
WHITE_SPACE = r"\p{IsWhite_Space}"

# Display labels for socioeconomic zones in charts and filters.
ZONE_LABELS = {"wealthy": "Alta", "middle": "Media", "popular": "Popular"}


def lower_trim(text: ColumnOrName) -> Column:
    """Lowercase text and trim surrounding spaces, for comparing zones and promotions."""
    return F.lower(F.trim(text))


def normalize_text(text: ColumnOrName) -> Column:
    """Collapse each run of whitespace to a single space, then apply ``lower_trim``."""
    return lower_trim(F.regexp_replace(text, f"{WHITE_SPACE}+", " "))


def map_lookup(mapping: Mapping, key: ColumnOrName) -> Column:
    """Look up ``key`` in a literal map, returning null if it is missing."""
    map_col = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.try_element_at(map_col, as_column(key))


def zone_label(zone: ColumnOrName) -> Column:
    """Return the display label for a lowercased, trimmed zone; unknown zones are returned unchanged."""
    return F.coalesce(map_lookup(ZONE_LABELS, zone), zone)


def platform_key(platform: ColumnOrName) -> Column:
    """Convert a platform name to the slug used in file and directory names."""
    return F.translate(F.lower(platform), " ", "_")
