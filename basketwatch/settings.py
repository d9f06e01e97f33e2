"""Default job settings. Each job accepts the ones it uses as keyword arguments."""

from datetime import UTC, datetime

# The platform whose position is analysed; every other one is a competitor.
FOCAL_PLATFORM = "Brincala"

# A trial collection is limited to the first N addresses in the list.
DEFAULT_ADDRESS_CAP = 3

# Maps each heat map platform to its column name.
HEAT_MAP_COLUMNS = {
    "Brincala": "brincala",
    "Zorvi Bites": "zorvi_bites",
    "Quelmo Meals": "quelmo_meals",
    "Ñandrú Va Ya": "nandru_va_ya",
    "Tolvexa": "tolvexa",
}

# Default dashboard filters. All products are selected.
DASHBOARD_PLATFORMS = ("Brincala", "Zorvi Bites", "Quelmo Meals")
DASHBOARD_CITIES = ("Ciudad Orvalle", "Puerto Zalimar", "Xocotlén")
DASHBOARD_ZONES = ("wealthy", "popular")

# Arrival-time boundaries that split the history into batches for the current quotes table.
QUOTE_BATCH_CUTS = (
    datetime(2025, 9, 22, tzinfo=UTC),
    datetime(2025, 10, 13, tzinfo=UTC),
)

# The daily summary refresh treats records received at or after this cutoff as new.
SUMMARY_REFRESH_CUT = datetime(2025, 10, 20, tzinfo=UTC)

# Train/test split cutoffs: models are trained on earlier data and evaluated on the rest.
TRAINING_CUT = datetime(2025, 10, 20, tzinfo=UTC)
LABEL_TRAINING_CUT = datetime(2025, 10, 29, tzinfo=UTC)
