"""Extract prices, promotions, fees and delivery times by applying each field's rules in priority order.

``page`` is the name of the page ID column, so the same code handles snapshots and archived pages.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch.extraction.captures import (
    Captures,
    join_nodes_to_visits,
    with_restaurant,
)
from basketwatch.extraction.selectors import Selectors
from basketwatch.functions.readings import (
    order_total,
    read_fee,
    read_minutes,
    read_price,
)
from basketwatch.operators.joins import salted_join, union_all
from basketwatch.sources.workspace import materialize

CARD_FIELDS = ("product", "price", "promo")
DELIVERY_FIELDS = ("time", "fee", "service")


class MatchedPages:
    """Selector matches for a set of pages, materialized once and reused to extract every field.

    Nodes must include their page's ``platform`` and ``restaurant``. A 'product' match yields one row for each of
    that restaurant's products named in its text. The text is then dropped, since it can be an entire menu.
    """

    def __init__(
        self, nodes: DataFrame, rules: DataFrame, products: DataFrame, page: str
    ):
        self._selectors = Selectors(rules)
        self._products = products
        self._page = page

        is_card = F.col("field") == "product"
        product_names = products.selectExpr(
            "restaurant AS seller", "product_id", "lower(product_name) AS name"
        )
        self._matches = materialize(
            self._selectors.matches(nodes)
            .withColumns(
                {
                    "restaurant": F.when(is_card, F.col("restaurant")),
                    "card_text": F.when(is_card, F.lower("text")),
                    "card_end": F.when(is_card, F.greatest("ordinal", "last_ordinal")),
                    "text": F.when(~is_card, F.col("text")),
                }
            )
            .join(
                product_names,
                F.expr("restaurant = seller AND contains(card_text, name)"),
                "left",
            )
            .filter(~is_card | F.col("product_id").isNotNull())
            .select(
                page,
                "field",
                "priority",
                "ordinal",
                "visible",
                "text",
                "product_id",
                "card_end",
            )
        )

    @classmethod
    def of_snapshots(cls, captures: Captures) -> "MatchedPages":
        """Build from visit snapshots. Snapshots from unknown runs yield delivery terms but no basket products."""
        nodes = join_nodes_to_visits(
            captures.nodes, captures.visits, "platform", "run_id"
        )
        return cls(
            with_restaurant(nodes, captures.runs, "left"),
            captures.rules,
            captures.products,
            "visit_id",
        )

    def cards(self) -> DataFrame:
        """Return one row per page and product whose card is found.

        The card is the first 'product' candidate that contains the product name. Within the card, the price is
        the first candidate containing a number, and the promotion is the first candidate regardless of its text.
        """
        cards = materialize(
            self._matches.filter("field = 'product'")
            .groupBy(self._page, "product_id")
            .agg(
                self._selectors.offers("product", "ordinal AS card_ordinal", "card_end")
            )
            .select(self._page, "product_id", F.inline(F.slice("product_offers", 1, 1)))
            .drop("priority")
        )
        price_promo_matches = self._matches.filter("field IN ('price', 'promo')").drop(
            "product_id", "card_end"
        )
        match_card_pairs = salted_join(
            price_promo_matches, cards, [self._page], "ordinal"
        )
        matches_in_cards = match_card_pairs.filter(
            "ordinal > card_ordinal AND ordinal <= card_end"
        )
        card_keys = [self._page, "product_id", "card_ordinal", "card_end"]
        # Union in the card rows to retain cards with no price or promotion matches.
        return (
            union_all([matches_in_cards, cards])
            .groupBy(*card_keys)
            .agg(
                *(
                    self._selectors.offers(field, "text", "ordinal")
                    for field in ("price", "promo")
                )
            )
            .withColumn("price", first_parsed_value("price_offers", read_price))
            .selectExpr(
                *card_keys,
                "price.value AS product_price",
                "price.priority AS price_priority",
                "price.ordinal AS price_ordinal",
                "get(promo_offers, 0).text AS active_promotions",
                "get(promo_offers, 0).priority AS promo_priority",
                "get(promo_offers, 0).ordinal AS promo_ordinal",
                "size(price_offers) > 0 AS price_offered",
            )
        )

    def delivery_terms(self) -> DataFrame:
        return delivery_terms(self._matches, self._selectors, self._page)

    def basket_quotes(self, pages: DataFrame) -> DataFrame:
        """Return the extracted values and total per page and product of its ``restaurant``, even if not found."""
        return (
            pages.join(self.delivery_terms(), self._page, "left")
            .join(
                self._products.select("restaurant", "product_id", "product_name"),
                "restaurant",
            )
            .join(self.cards(), [self._page, "product_id"], "left")
            .withColumns(
                {
                    "found": F.col("card_ordinal").isNotNull(),
                    "total_final_price": order_total(),
                    "scrape_success": F.col("product_price").isNotNull(),
                }
            )
        )

    def coverage(self, pages: DataFrame) -> DataFrame:
        """Count extraction attempts, attempts with a candidate, and parsed values per ``platform`` and field."""
        prices = pages.join(self.cards(), self._page).selectExpr(
            "platform",
            "'price' AS field",
            "price_offered AS offered",
            "product_price AS value",
        )
        terms = pages.join(self.delivery_terms(), self._page, "left").selectExpr(
            "platform",
            """stack(3, 'time', time_offered, double(estimated_delivery_minutes),
                        'fee', fee_offered, delivery_fee,
                        'service', service_offered, service_fee) AS (field, offered, value)""",
        )
        return (
            union_all([prices, terms])
            .groupBy("platform", "field")
            .agg(
                F.count("*").alias("attempts"),
                F.count_if("offered").alias("offered"),
                F.count("value").alias("parsed"),
            )
            .withColumn("parsed_pct", F.expr("try_divide(100 * parsed, offered)"))
        )


def delivery_terms(matches: DataFrame, selectors: Selectors, page: str) -> DataFrame:
    """Return one row per page on which a time, fee or service rule matches.

    Fallback behavior differs by field. Delivery time uses the first parseable candidate. The delivery
    fee uses the first candidate with non-null text, and the service fee always uses the first candidate,
    so for both fees unparseable text yields null instead of falling back to the next rule.
    """
    return (
        matches.filter(F.col("field").isin(*DELIVERY_FIELDS))
        .groupBy(page)
        .agg(*(selectors.offers(field, "text", "ordinal") for field in DELIVERY_FIELDS))
        .withColumns(
            {
                "time": first_parsed_value("time_offers", read_minutes),
                "fee": F.expr(
                    "get(filter(fee_offers, offer -> offer.text IS NOT NULL), 0)"
                ),
                "service": F.get("service_offers", 0),
            }
        )
        .select(
            page,
            F.col("time.value").alias("estimated_delivery_minutes"),
            F.col("time.priority").alias("time_priority"),
            read_fee("fee.text").alias("delivery_fee"),
            F.col("fee.priority").alias("fee_priority"),
            read_price("service.text").alias("service_fee"),
            F.col("service.priority").alias("service_priority"),
            *(
                F.col(f"{field}.ordinal").alias(f"{field}_ordinal")
                for field in DELIVERY_FIELDS
            ),
            *(
                F.expr(f"size({field}_offers) > 0 AS {field}_offered")
                for field in DELIVERY_FIELDS
            ),
        )
    )


def parse_node_texts(nodes: DataFrame) -> DataFrame:
    """Return each distinct leaf node text with its node count and its parsed price, fee and minutes."""
    return (
        nodes.filter("last_ordinal = ordinal AND text IS NOT NULL")
        .groupBy("text")
        .agg(F.count_distinct("visit_id", "ordinal").alias("nodes"))
        .withColumns(
            {
                "price": read_price("text"),
                "fee": read_fee("text"),
                "minutes": read_minutes("text"),
            }
        )
    )


def first_parsed_value(
    candidates_column: str, parse: Callable[[Column], Column]
) -> Column:
    """Return the first candidate struct whose text ``parse`` can parse, with the result added as ``value``."""
    parsed = F.transform(
        candidates_column,
        lambda candidate: candidate.withField("value", parse(candidate["text"])),
    )
    return F.get(F.filter(parsed, lambda candidate: candidate["value"].isNotNull()), 0)
