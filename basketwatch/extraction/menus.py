"""Full-menu analysis: find entries shared across platforms, match name variants to dishes and compare prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch.extraction.captures import (
    NODE_KEY,
    join_nodes_to_visits,
    get_visits_with_snapshots,
    with_restaurant,
)
from basketwatch.extraction.page_quotes import first_parsed_value
from basketwatch.extraction.selectors import Selectors
from basketwatch.functions.numbers import percent_change
from basketwatch.functions.readings import read_price
from basketwatch.functions.text import normalize_text
from basketwatch.operators.intervals import interval_join
from basketwatch.operators.joins import salted_join
from basketwatch.operators.medians import describe
from basketwatch.operators.ranking import greatest_per_key
from basketwatch.operators.spelling import match_within_one_edit
from basketwatch.sources.workspace import materialize

MIN_PLATFORMS = 2

# Tokens ignored when matching dish names. 'sin' (without) is not a stop word because it changes the dish.
STOP_WORDS = ("a", "al", "con", "de", "del", "el", "en", "la", "las", "los", "y", "1pz")

# Maps each canonical unit to a regex for its spellings after a number.
UNIT_PATTERNS = {
    "pz": "piezas?|pzas?|pzs?|pcs?",
    "ml": "ml",
    "l": "litros?|lts?|l",
    "g": "gramos|grs?|g",
}

ACCENTED, PLAIN = "áéíóúüñ", "aeiouun"

# In shorter names, a one-character difference is too often a different dish rather than a typo.
MIN_LENGTH_FOR_TYPOS = 8


def extract_menu_entries(
    nodes: DataFrame, visits: DataFrame, runs: DataFrame
) -> DataFrame:
    """Extract visible dish headings from the snapshots of known runs, lowercased and with whitespace normalized."""
    headings = nodes.filter("tag = 'h3' AND visible").select(
        "visit_id", "ordinal", "text"
    )
    return (
        with_restaurant(
            join_nodes_to_visits(
                headings, visits, "run_id", "platform", "address_label"
            ),
            runs,
        )
        .withColumn("entry", normalize_text("text"))
        .filter("entry <> ''")
    )


def find_shared_entries(
    nodes: DataFrame, visits: DataFrame, runs: DataFrame, products: DataFrame
) -> DataFrame:
    """Return non-basket entries listed on multiple platforms, with their platform, address and page coverage."""
    basket = products.select(
        "restaurant", normalize_text("product_name").alias("entry")
    )
    pages = with_restaurant(get_visits_with_snapshots(visits, nodes, "run_id"), runs)
    page_counts = pages.groupBy("restaurant").agg(F.count("*").alias("all_pages"))
    return (
        extract_menu_entries(nodes, visits, runs)
        .join(basket, ["restaurant", "entry"], "left_anti")
        .groupBy("restaurant", "entry")
        .agg(
            F.count_distinct("platform").alias("platforms"),
            F.count_distinct("address_label").alias("addresses"),
            F.count_distinct("visit_id").alias("pages"),
        )
        .filter(F.col("platforms") >= MIN_PLATFORMS)
        .join(page_counts, "restaurant")
        .withColumn("page_share_pct", F.expr("100 * pages / all_pages"))
        .drop("all_pages")
    )


def dish_key(entry: Column) -> Column:
    """Build a match key from an entry's sorted tokens, removing accents, punctuation and stop words."""
    text = F.regexp_replace(F.translate(entry, ACCENTED, PLAIN), r"\p{M}", "")
    for unit, pattern in UNIT_PATTERNS.items():
        text = F.regexp_replace(text, rf"(?<=[0-9]) ?(?:{pattern})\b", unit)
    tokens = F.regexp_extract_all(text, F.lit(r"[0-9]+\.[0-9]+\p{L}*|[\p{L}\p{N}]+"), 0)
    key_tokens = F.sort_array(F.array_except(tokens, F.lit(list(STOP_WORDS))))
    return F.coalesce(F.nullif(F.array_join(key_tokens, " "), F.lit("")), entry)


def match_entries_to_dishes(entries: DataFrame) -> DataFrame:
    """Map each distinct restaurant and entry from ``extract_menu_entries`` to a canonical ``dish``.

    Entries with the same key form one dish, named after the most frequent variant. A key used by a single
    platform is also merged into a dish that is one edit away, has the same numbers, and is listed on
    multiple platforms, not including that one.
    """
    variants = _aggregate_distinct_entries(entries)
    dishes = (
        variants.withColumn("platform", F.explode("platforms"))
        .groupBy("restaurant", "key")
        .agg(
            F.expr("min(struct(-pages, entry)).entry AS dish"),
            F.count_distinct("entry").alias("dish_wordings"),
            F.count_distinct("platform").alias("dish_platforms"),
        )
    )
    return salted_join(variants, dishes, ["restaurant", "key"], "entry").select(
        "restaurant",
        "entry",
        "dish",
        F.array_join("platforms", "|").alias("platforms"),
        "pages",
        "dish_wordings",
        "dish_platforms",
    )


def extract_priced_entries(
    nodes: DataFrame, visits: DataFrame, runs: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return one row per heading, with the ``price`` extracted from its card (the innermost enclosing node)."""
    page_keys = ["visit_id"]
    card_keys = ["visit_id", "card_ordinal"]
    entries = extract_menu_entries(nodes, visits, runs)
    headings = materialize(
        entries.select(*NODE_KEY, "restaurant", "platform", "entry").distinct()
    )
    node_intervals = nodes.selectExpr(
        "visit_id", "ordinal AS card_ordinal", "last_ordinal AS card_end"
    )
    ancestors = interval_join(
        headings.select(*NODE_KEY),
        node_intervals,
        page_keys,
        "ordinal",
        "card_ordinal",
        "card_end",
    )
    cards = materialize(greatest_per_key(ancestors, NODE_KEY, ["card_ordinal"]))

    selectors = Selectors(rules.filter("field = 'price'"))
    matches = selectors.matches(join_nodes_to_visits(nodes, visits, "platform")).drop(
        "platform", "last_ordinal"
    )
    distinct_cards = cards.drop("ordinal").distinct()
    prices = (
        interval_join(
            materialize(matches),
            distinct_cards,
            page_keys,
            "ordinal",
            "card_ordinal",
            "card_end",
        )
        .groupBy(*card_keys)
        .agg(selectors.offers("price", "text"))
        .select(
            *card_keys,
            first_parsed_value("price_offers", read_price)["value"].alias("price"),
        )
    )
    return headings.join(
        salted_join(cards, materialize(prices), card_keys, "ordinal").select(
            *NODE_KEY, "price"
        ),
        NODE_KEY,
        "left",
    )


def compare_dish_prices(priced_entries: DataFrame, focal: str) -> DataFrame:
    """Compute the median price per restaurant, dish and platform, and the focal platform's percentage gap to it.

    Each dish is named after its lexicographically first variant. Non-positive prices are ignored.
    """
    priced_entries = materialize(
        priced_entries.withColumn("price", F.expr("if(price > 0, price, NULL)"))
    )
    dish_columns = ["restaurant", "dish"]
    variants = _aggregate_distinct_entries(priced_entries)
    dishes = variants.groupBy("restaurant", "key").agg(F.min("entry").alias("dish"))
    entry_to_dish = salted_join(
        variants, dishes, ["restaurant", "key"], "entry"
    ).select(*dish_columns, "entry")
    headings = salted_join(
        priced_entries, entry_to_dish, ["restaurant", "entry"], "visit_id"
    ).withColumn("headings", F.lit(1))
    medians = materialize(
        describe(headings, [*dish_columns, "platform"], "price", sums=["headings"])
    )
    focal_prices = medians.filter(F.col("platform") == focal).selectExpr(
        *dish_columns, "median AS focal_price"
    )
    comparison = medians.join(focal_prices, dish_columns, "left").selectExpr(
        *dish_columns,
        "platform",
        "headings",
        "count AS priced",
        "median AS median_price",
        "focal_price",
    )
    return comparison.withColumn(
        "gap_pct", percent_change("focal_price", "median_price")
    )


def _aggregate_distinct_entries(entries: DataFrame) -> DataFrame:
    """Return each restaurant's distinct entries with their typo-corrected dish ``key``, platforms and page count."""
    listings = materialize(
        entries.groupBy("restaurant", "entry", "platform")
        .agg(F.count_distinct("visit_id").alias("pages"))
        .withColumn("key", dish_key(F.col("entry")))
    )
    return materialize(
        salted_join(
            listings,
            _find_typo_corrections(listings),
            ["restaurant", "key"],
            "entry",
            "left",
        )
        .groupBy("restaurant", "entry", F.coalesce("meant", "key").alias("key"))
        .agg(
            F.sort_array(F.collect_set("platform")).alias("platforms"),
            F.sum("pages").alias("pages"),
        )
    )


def _find_typo_corrections(listings: DataFrame) -> DataFrame:
    """Return misspelled keys with their corrections in the ``meant`` column."""
    keys = (
        listings.filter(F.length("key") >= MIN_LENGTH_FOR_TYPOS)
        .groupBy("restaurant", F.col("key").alias("text"))
        .agg(
            F.sort_array(F.collect_set("platform")).alias("platforms"),
            F.sum("pages").alias("pages"),
        )
        .withColumn(
            "numbers",
            F.array_join(F.regexp_extract_all("text", F.lit(r"\S*[0-9]\S*"), 0), " "),
        )
    )
    is_multi_platform = F.size("platforms") >= MIN_PLATFORMS
    reference_keys = keys.filter(is_multi_platform).withColumn(
        "entry", F.expr("struct(-pages AS rank, text, platforms)")
    )
    single_platform_keys = keys.filter(~is_multi_platform)
    return (
        match_within_one_edit(
            single_platform_keys, reference_keys, ["restaurant", "numbers"]
        )
        .join(single_platform_keys, ["restaurant", "text"])
        .filter("NOT arrays_overlap(platforms, entry.platforms)")
        .selectExpr("restaurant", "text AS key", "entry.text AS meant")
    )
