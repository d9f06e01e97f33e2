"""Jobs for planning scrape runs and extracting data from the captured pages."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwatch.extraction import audit, markup, menus, page_quotes, planning
from basketwatch.extraction.assembly import assemble_observations
from basketwatch.extraction.captures import (
    Captures,
    join_nodes_to_visits,
    filter_visits_by_runs,
    get_visits_with_snapshots,
    with_restaurant,
)
from basketwatch.extraction.page_quotes import (
    CARD_FIELDS,
    DELIVERY_FIELDS,
    MatchedPages,
)
from basketwatch.extraction.selectors import Selectors, aggregate_matches
from basketwatch.settings import DEFAULT_ADDRESS_CAP, FOCAL_PLATFORM
from basketwatch.sources.exports import export_records
from basketwatch.sources.outputs import OutputFolder, collect_partition_values
from basketwatch.sources.tables import read_list, read_observations, read_table
from basketwatch.sources.workspace import materialize

ARCHIVE_QUOTE_COLUMNS = (
    "page_id",
    "product_id",
    "platform",
    "address_label",
    "captured_at",
    "found",
    "product_price",
    "active_promotions",
    "delivery_fee",
    "service_fee",
    "estimated_delivery_minutes",
    "total_final_price",
    "scrape_success",
)


def expected_grid(
    spark: SparkSession, data_dir: str, *, address_cap: int = DEFAULT_ADDRESS_CAP
) -> DataFrame:
    """Return one row per address, enabled platform and product, flagging the first ``address_cap`` addresses."""
    addresses = planning.flag_first_addresses(
        read_table(spark, data_dir, "addresses"), address_cap, "in_default_run"
    )
    platforms = read_table(spark, data_dir, "platforms")
    products = read_table(spark, data_dir, "products")
    return planning.build_collection_grid(addresses, platforms, products).selectExpr(
        "platform",
        "label AS address_label",
        "product_id",
        "city",
        "zone_type",
        "product_name",
        "restaurant",
        "in_default_run",
    )


def resume_worklist(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the pending visits of unfinished runs so they can resume without repeating an attempt."""
    pending_visits = planning.get_pending_visits(
        read_list(spark, data_dir, "scrape_runs"),
        read_table(spark, data_dir, "platforms"),
        read_table(spark, data_dir, "addresses"),
        read_table(spark, data_dir, "visits"),
        read_observations(spark, data_dir),
    )
    return (
        OutputFolder(spark, output_dir)
        .published("worklist")
        .replace(pending_visits)
        .read()
    )


def normalize_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct leaf node text as a price, fee and delivery time, for auditing the parsers."""
    return page_quotes.parse_node_texts(read_table(spark, data_dir, "page_nodes"))


def selector_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each selector rule's matches on each snapshot of its platform."""
    visits, nodes = _read_visits_and_nodes(spark, data_dir)
    selectors = Selectors(read_list(spark, data_dir, "selector_rules"))
    return aggregate_matches(
        selectors.matches(join_nodes_to_visits(nodes, visits, "platform"))
    )


def product_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the card, price and promotion of each basket product from each snapshot."""
    captures = Captures.read(spark, data_dir)
    card_rules = captures.rules.filter(F.col("field").isin(*CARD_FIELDS))
    cards = MatchedPages.of_snapshots(replace(captures, rules=card_rules)).cards()
    return (
        with_restaurant(
            get_visits_with_snapshots(captures.visits, captures.nodes, "run_id"),
            captures.runs,
        )
        .join(captures.products, "restaurant")
        .join(cards, ["visit_id", "product_id"], "left")
        .select(
            "visit_id",
            "product_id",
            "card_ordinal",
            "product_price",
            "price_priority",
            "active_promotions",
        )
    )


def delivery_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each snapshot's delivery time, delivery fee and service fee, with the priority of each rule used."""
    visits, nodes = _read_visits_and_nodes(spark, data_dir)
    selectors = Selectors(
        read_list(spark, data_dir, "selector_rules").filter(
            F.col("field").isin(*DELIVERY_FIELDS)
        )
    )
    matches = selectors.matches(join_nodes_to_visits(nodes, visits, "platform"))
    terms = page_quotes.delivery_terms(matches, selectors, "visit_id")
    audit_columns = (
        f"{field}_{suffix}"
        for field in DELIVERY_FIELDS
        for suffix in ("offered", "ordinal")
    )
    return get_visits_with_snapshots(visits, nodes).join(
        terms.drop(*audit_columns), "visit_id", "left"
    )


def parse_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage per platform and field, separating values absent from the page from parse failures."""
    captures = Captures.read(spark, data_dir)
    return MatchedPages.of_snapshots(captures).coverage(
        get_visits_with_snapshots(captures.visits, captures.nodes, "platform")
    )


def collection_run(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build observations from the captured visits and write them as a table, JSON, CSV and per-platform JSON.

    All four outputs are partitioned by run: reprocessing a run overwrites it and leaves other runs unchanged.
    """
    captures = Captures.read(spark, data_dir)
    run_ids = collect_partition_values(
        filter_visits_by_runs(captures.visits, captures.runs), "run_id"
    )
    folder = OutputFolder(spark, output_dir)
    table = folder.published("observations", partition_by=["run_id"])
    records = table.replace_partitions(assemble_observations(captures), run_ids).read(
        run_ids
    )
    export_records(records, folder, per_platform=True, runs=run_ids)
    return records


def page_elements(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the elements of all archived pages as a table, with attributes formatted as 'name=value'."""
    elements = markup.elements(
        read_table(spark, data_dir, "page_archive").select("page_id", "html")
    )
    formatted = elements.withColumn(
        "attrs", F.expr("transform(attrs, attr -> concat(attr.name, '=', attr.value))")
    )
    return (
        OutputFolder(spark, output_dir)
        .published("page_elements")
        .replace(formatted)
        .read()
    )


def archive_replay(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply the current selector rules to the archived HTML and write the quotes and any pages without elements."""
    archive = read_table(spark, data_dir, "page_archive")
    pages = archive.drop("html").distinct()
    nodes = materialize(
        markup.elements(archive.select("page_id", "platform", "restaurant", "html"))
    )
    rules = read_list(spark, data_dir, "selector_rules")
    products = read_list(spark, data_dir, "products")
    quotes = (
        MatchedPages(nodes, rules, products, "page_id")
        .basket_quotes(pages)
        .select(*ARCHIVE_QUOTE_COLUMNS)
    )
    empty_pages = pages.join(nodes.filter("ordinal = 0"), "page_id", "left_anti")
    tables = {"archive_quotes": quotes, "pages_without_elements": empty_pages}
    return OutputFolder(spark, output_dir).replace_all(tables)["archive_quotes"].read()


def basket_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find menu entries that appear on at least two platforms and could be added to the basket."""
    visits, nodes = _read_visits_and_nodes(spark, data_dir)
    runs = read_list(spark, data_dir, "scrape_runs")
    products = read_list(spark, data_dir, "products")
    return menus.find_shared_entries(nodes, visits, runs, products)


def menu_entry_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each restaurant's menu entries to canonical dishes so full menus can be compared across platforms."""
    visits, nodes = _read_visits_and_nodes(spark, data_dir)
    return menus.match_entries_to_dishes(
        menus.extract_menu_entries(
            nodes, visits, read_list(spark, data_dir, "scrape_runs")
        )
    )


def full_menu_comparison(
    spark: SparkSession, data_dir: str, *, focal: str = FOCAL_PLATFORM
) -> DataFrame:
    """Compute each captured dish's median price per platform and the focal platform's percentage gap to it."""
    visits, nodes = _read_visits_and_nodes(spark, data_dir)
    runs = read_list(spark, data_dir, "scrape_runs")
    rules = read_list(spark, data_dir, "selector_rules")
    return menus.compare_dish_prices(
        menus.extract_priced_entries(nodes, visits, runs, rules), focal
    )


def extraction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each selector rule selects the manually labeled element, and how often all rules miss it."""
    visits, nodes = _read_visits_and_nodes(spark, data_dir)
    lookup_tables = (
        read_list(spark, data_dir, name)
        for name in ("selector_rules", "scrape_runs", "products")
    )
    return audit.count_extraction_verdicts(
        nodes, read_table(spark, data_dir, "node_labels"), visits, *lookup_tables
    )


def _read_visits_and_nodes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "visits"), read_table(
        spark, data_dir, "page_nodes"
    )
