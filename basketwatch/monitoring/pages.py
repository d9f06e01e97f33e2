"""Detection of selector drift and layout changes in a platform's pages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwatch.extraction.captures import (
    join_nodes_to_visits,
    get_visits_with_snapshots,
)
from basketwatch.extraction.markup import elements
from basketwatch.extraction.selectors import Selectors, aggregate_matches
from basketwatch.functions.times import utc_week
from basketwatch.operators.joins import salted_join
from basketwatch.sources.workspace import materialize

# Minimum sample size, both in a run and across earlier runs, for flagging a rule as broken.
MIN_PAGES = 5


def detect_rule_drift(
    nodes: DataFrame, visits: DataFrame, rules: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count the pages where each rule's first match is visible, per run and across all earlier runs.

    A rule is ``broken`` if its historical hit rate is at least 50% and the run's hit rate is less than half of that.
    """
    rule_keys = ["platform", "field", "priority"]
    page_counts = (
        get_visits_with_snapshots(visits, nodes, "run_id", "platform")
        .groupBy("run_id", "platform")
        .agg(F.count("*").alias("pages"))
        .join(runs.select("run_id", "started_at"), "run_id")
    )
    matches = Selectors(rules).matches(
        join_nodes_to_visits(nodes, visits, "run_id", "platform")
    )
    page_matches = aggregate_matches(matches, "run_id", "platform")
    hit_counts = page_matches.groupBy("run_id", *rule_keys).agg(
        F.count_if("first_visible").alias("hits")
    )
    history_window = (
        Window.partitionBy(*rule_keys)
        .orderBy("started_at", "run_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        page_counts.join(rules.select(*rule_keys), "platform")
        .join(hit_counts, ["run_id", *rule_keys], "left")
        .select(
            "run_id",
            *rule_keys,
            "pages",
            F.zeroifnull("hits").alias("hits"),
            *(
                F.zeroifnull(F.sum(metric).over(history_window)).alias(
                    f"earlier_{metric}"
                )
                for metric in ("pages", "hits")
            ),
        )
        .selectExpr(
            "*",
            f"""least(pages, earlier_pages) >= {MIN_PAGES} AND 2 * earlier_hits >= earlier_pages
                AND 2BD * hits * earlier_pages < 1BD * earlier_hits * pages AS broken""",
        )
    )


def detect_css_class_changes(archive: DataFrame) -> DataFrame:
    """Find CSS classes that appear on most of a platform's pages in exactly one of two consecutive weeks."""
    period_keys = ["platform", "week"]
    pages = archive.select(
        "page_id", "platform", utc_week("captured_at").alias("week"), "html"
    )
    # An empty class name is a sentinel for the page itself, so one pass counts both pages and classes.
    classes_expr = "array_join(array_append(filter(attrs, attr -> attr.name = 'class').value, ''), ' ')"
    counts = materialize(
        elements(pages)
        .select(
            *period_keys,
            "page_id",
            F.explode(F.split(F.expr(classes_expr), r"[\t\n\f\r ]")).alias(
                "class_name"
            ),
        )
        .groupBy(*period_keys, "class_name")
        .agg(F.count_distinct("page_id").alias("pages"))
        .selectExpr(
            "platform",
            "class_name",
            "stack(2, week, pages, 0L, date_add(week, 7), 0L, pages) AS (week, pages, previous_pages)",
        )
        .groupBy(*period_keys, "class_name")
        .agg(
            F.sum("pages").alias("pages"),
            F.sum("previous_pages").alias("previous_pages"),
        )
    )
    totals = counts.filter(
        "class_name = '' AND pages > 0 AND previous_pages > 0"
    ).selectExpr(
        *period_keys, "pages AS all_pages", "previous_pages AS all_previous_pages"
    )
    return (
        salted_join(counts, totals, period_keys, "class_name")
        .filter("(2 * pages > all_pages) <> (2 * previous_pages > all_previous_pages)")
        .withColumn("change", F.expr("if(2 * pages > all_pages, 'rose', 'fell')"))
        .select(*period_keys, "class_name", "change", "pages", "previous_pages")
    )
