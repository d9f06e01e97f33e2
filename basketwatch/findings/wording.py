"""Report text templates for each rule outcome."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketwatch.functions.numbers import rounded
from basketwatch.functions.text import map_lookup


class FindingTemplate(NamedTuple):
    """Text templates for a finding, which may use the placeholders defined in ``render_finding``."""

    title: str
    message: str
    impact: str
    recommendation: str


FINDING_TEMPLATES = {
    (1, "more_expensive"): FindingTemplate(
        "Menu prices are above the market",
        "{focal} lists products at ${own} on average, {size}% above the competitors' ${other}.",
        "Shoppers who compare apps see the higher price before any fee is added.",
        "Find the products with the widest gap and renegotiate their markup with the restaurants.",
    ),
    (1, "cheaper"): FindingTemplate(
        "Menu prices are below the market",
        "{focal} lists products at ${own} on average, {size}% below the competitors' ${other}.",
        "The lead attracts price-minded shoppers, but only if they know about it.",
        "Advertise the lead, and check that it does not cost more margin than it brings in orders.",
    ),
    (1, "similar"): FindingTemplate(
        "Menu prices are level with the market",
        "{focal} lists products at ${own} on average, with no clear gap to the competitors' ${other}.",
        "Menu prices give shoppers no reason to prefer one app.",
        "Compete on fees, speed and promotions, and keep watching for price moves.",
    ),
    (2, "slower"): FindingTemplate(
        "A competitor delivers sooner",
        "{focal} promises {own_short} minutes, {size} more than {first} with {other_short}.",
        "Customers in a hurry will order where the wait is shortest.",
        "Look at courier supply and pickup waits in the hours and cities with the longest estimates.",
    ),
    (2, "faster"): FindingTemplate(
        "No competitor delivers as soon",
        "{focal} promises {own_short} minutes, {size} fewer than the runner-up {first} with {other_short}.",
        "Speed can win orders even where prices are no lower.",
        "Show the delivery estimate prominently and keep the courier capacity behind it.",
    ),
    (3, "higher"): FindingTemplate(
        "Fees are above the competitors'",
        "{focal} adds ${own} in delivery and service fees, {size}% more than the competitors' ${other}.",
        "Fees appear at checkout, where a surprise makes people abandon the basket.",
        "Try lower fees in a few cities and measure whether completed orders make up for them.",
    ),
    (3, "lower"): FindingTemplate(
        "Fees are below the competitors'",
        "{focal} adds ${own} in delivery and service fees, {size}% less than the competitors' ${other}.",
        "Small orders, where fees weigh most, are cheapest here.",
        "Show the fees early in the order, and confirm that they cover the cost of delivery.",
    ),
    (4, "fewer"): FindingTemplate(
        "Competitors promote more often",
        "{focal} shows a promotion on {own_short}% of listings, the competitors on {other_short}%.",
        "Bargain hunters get used to opening another app first.",
        "Add promotions on the products and in the cities where competitors run theirs.",
    ),
    (4, "more"): FindingTemplate(
        "Promotions are more frequent than elsewhere",
        "{focal} shows a promotion on {own_short}% of listings, the competitors on {other_short}%.",
        "Some discounts probably go to orders that would have been placed anyway.",
        "Withhold promotions from a control group to learn which of them pay.",
    ),
    (5, "wide_spread"): FindingTemplate(
        "Prices differ widely between cities",
        "{focal} averages ${own} in {first} and ${other} in {second}, a spread of {size}% of the mean.",
        "One national position hides cities that are far dearer or cheaper.",
        "Compare the two cities with their local competitors before changing prices everywhere.",
    ),
    (6, "higher"): FindingTemplate(
        "An order costs more in total",
        "With fees, {focal} charges ${own} across products, {size}% more than the competitors' ${other}.",
        "The checkout total is what customers remember and compare.",
        "Work out how much of the gap is menu price and how much is fees, and start with the larger part.",
    ),
    (6, "lower"): FindingTemplate(
        "An order costs less in total",
        "With fees, {focal} charges ${own} across products, {size}% less than the competitors' ${other}.",
        "Customers who compare checkout totals have a reason to stay.",
        "Lead with the all-in price in campaigns.",
    ),
    (7, "popular_pays_more"): FindingTemplate(
        "Low-income zones pay more for delivery",
        "{focal} charges ${own} for delivery in low-income zones and ${other} in wealthy ones.",
        "The higher fee falls on the customers who are most sensitive to it.",
        "Check whether longer trips explain the gap, and try a fee cap in those zones.",
    ),
}


def render_finding(finding: Column, focal: str, *fields: str) -> list[Column]:
    """Render the requested template ``fields`` with the values from a finding struct."""

    def format_number(value: Column, digits: int) -> Column:
        return F.when(
            value.isNotNull(), F.format_string(f"%.{digits}f", rounded(value, digits))
        ).otherwise("n/a")

    placeholders = {
        "focal": F.lit(focal),
        "own": format_number(finding["focal_value"], 2),
        "other": format_number(finding["other_value"], 2),
        "own_short": format_number(finding["focal_value"], 1),
        "other_short": format_number(finding["other_value"], 1),
        "size": format_number(F.abs(finding["diff"]), 1),
        "first": F.substring_index(finding["entity"], "|", 1),
        "second": F.substring_index(finding["entity"], "|", -1),
    }
    format_specifiers = {
        name: f"%{position}$s" for position, name in enumerate(placeholders, 1)
    }
    template_key = F.concat_ws(":", finding["rule_seq"], finding["outcome"])

    def render_field(field: str) -> Column:
        templates = {
            f"{seq}:{outcome}": getattr(template, field)
            .replace("%", "%%")
            .format(**format_specifiers)
            for (seq, outcome), template in FINDING_TEMPLATES.items()
        }
        return F.printf(map_lookup(templates, template_key), *placeholders.values())

    return [render_field(field) for field in fields]
