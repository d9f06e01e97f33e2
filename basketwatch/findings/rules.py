"""The seven rule definitions. Each compares a focal platform metric with a baseline and may produce a finding.

Rules use the same rounded group means as the comparison tables, so every finding can be verified
manually against those tables. Competitor averages weight each group equally. Only the price rule
averages over individual records, via the competitive position.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from basketwatch.functions.numbers import SIMILAR_PRICE_PCT

PRIORITIES = ("high", "medium", "low")


class Outcome(NamedTuple):
    name: str
    priority: str


class RuleMetric(NamedTuple):
    """A filtered aggregate over the rows at the rule's aggregation level."""

    aggregate: str
    where: str


@dataclass(frozen=True)
class Rule:
    """A rule defined by SQL expressions, which may reference its metrics (``figures``) and the competitive position."""

    seq: int
    category: str
    level: str
    focal_value: str
    other_value: str
    diff: str
    threshold: float
    above: Outcome
    # Outcome when the tested value is below ``-threshold``.
    below: Outcome | None = None
    # Fallback outcome when both focal and competitor records exist and neither threshold is crossed.
    between: Outcome | None = None
    figures: Mapping[str, RuleMetric] = field(default_factory=dict)
    entity: str = "NULL"
    # Expression compared with the threshold; defaults to ``diff``.
    tested: str | None = None


PRICE_POSITION = Rule(
    seq=1,
    category="pricing",
    level="platform",
    focal_value="focal_price",
    other_value="competitor_price",
    diff="price_difference_pct",
    tested="price_gap",
    threshold=SIMILAR_PRICE_PCT,
    above=Outcome("more_expensive", "high"),
    below=Outcome("cheaper", "medium"),
    between=Outcome("similar", "medium"),
)

DELIVERY_TIME = Rule(
    seq=2,
    category="operations",
    level="platform",
    figures={
        "own_minutes": RuleMetric("max(minutes)", "is_focal"),
        "fastest": RuleMetric(
            "min(struct(minutes, platform))", "NOT is_focal AND minutes IS NOT NULL"
        ),
    },
    focal_value="own_minutes",
    other_value="fastest.minutes",
    diff="own_minutes - fastest.minutes",
    entity="fastest.platform",
    threshold=3,
    above=Outcome("slower", "high"),
    below=Outcome("faster", "medium"),
)

_FOCAL_FEES = "own_fee + coalesce(own_service, 0)"
_COMPETITOR_FEES = "rival_fee + coalesce(rival_service, 0)"

FEE_STRUCTURE = Rule(
    seq=3,
    category="pricing",
    level="platform",
    figures={
        "own_fee": RuleMetric("max(fee)", "is_focal"),
        "own_service": RuleMetric("max(service)", "is_focal"),
        "rival_fee": RuleMetric("avg(fee)", "NOT is_focal"),
        "rival_service": RuleMetric("avg(service)", "NOT is_focal"),
    },
    focal_value=_FOCAL_FEES,
    other_value=_COMPETITOR_FEES,
    diff=f"try_divide({_FOCAL_FEES} - ({_COMPETITOR_FEES}), {_COMPETITOR_FEES}) * 100",
    threshold=5,
    above=Outcome("higher", "high"),
    below=Outcome("lower", "medium"),
)

PROMOTIONS = Rule(
    seq=4,
    category="marketing",
    level="platform",
    figures={
        "own_rate": RuleMetric("max(promotion_rate)", "is_focal"),
        "rival_rate": RuleMetric("avg(promotion_rate)", "NOT is_focal"),
    },
    focal_value="own_rate",
    other_value="rival_rate",
    diff="own_rate - rival_rate",
    threshold=5,
    above=Outcome("more", "low"),
    below=Outcome("fewer", "medium"),
)

GEO_SPREAD = Rule(
    seq=5,
    category="strategy",
    level="city",
    figures={
        "dearest": RuleMetric(
            "min(struct(-price AS rank, item, price))", "is_focal AND price IS NOT NULL"
        ),
        "cheapest": RuleMetric(
            "min(struct(price, item))", "is_focal AND price IS NOT NULL"
        ),
        "city_mean": RuleMetric("avg(price)", "is_focal"),
        "cities": RuleMetric("count(price)", "is_focal"),
    },
    focal_value="dearest.price",
    other_value="cheapest.price",
    diff="try_divide(dearest.price - cheapest.price, city_mean) * 100",
    entity="concat(dearest.item, '|', cheapest.item)",
    threshold=10,
    above=Outcome("wide_spread", "medium"),
)

TOTAL_COST = Rule(
    seq=6,
    category="strategy",
    level="product_name",
    figures={
        "own_total": RuleMetric("avg(total)", "is_focal"),
        "rival_total": RuleMetric("avg(total)", "NOT is_focal"),
    },
    focal_value="own_total",
    other_value="rival_total",
    diff="try_divide(own_total - rival_total, rival_total) * 100",
    threshold=3,
    above=Outcome("higher", "high"),
    below=Outcome("lower", "high"),
)

ZONE_FEES = Rule(
    seq=7,
    category="operations",
    level="zone_type",
    figures={
        "popular_fee": RuleMetric("max(fee)", "is_focal AND item = 'popular'"),
        "wealthy_fee": RuleMetric("max(fee)", "is_focal AND item = 'wealthy'"),
    },
    focal_value="popular_fee",
    other_value="wealthy_fee",
    diff="popular_fee - wealthy_fee",
    threshold=0,
    above=Outcome("popular_pays_more", "high"),
)

RULES = (
    PRICE_POSITION,
    DELIVERY_TIME,
    FEE_STRUCTURE,
    PROMOTIONS,
    GEO_SPREAD,
    TOTAL_COST,
    ZONE_FEES,
)
