"""Platform comparisons by product, city and zone, and the focal platform's competitive position."""
