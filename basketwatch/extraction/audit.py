"""Evaluate the nodes chosen by the selector rules against manual ground-truth labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.extraction.captures import (
    NODE_KEY,
    get_labelled_nodes,
    join_nodes_to_visits,
    get_visits_with_snapshots,
    with_restaurant,
)
from basketwatch.extraction.page_quotes import DELIVERY_FIELDS, MatchedPages
from basketwatch.operators.joins import salted_join, union_all
from basketwatch.sources.workspace import materialize

# Fields extracted from within a product card; other fields are matched against the whole page.
CARD_VALUE_FIELDS = ("price", "promo")


def count_extraction_verdicts(
    nodes: DataFrame,
    labels: DataFrame,
    visits: DataFrame,
    rules: DataFrame,
    runs: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Count extraction attempts on labelled pages per platform, field, matching rule priority and verdict.

    A match is 'right', 'wrong' or 'unlabelled' depending on its node's label. An unmatched attempt has priority 0
    and is 'missed' if a visible node in its search scope is labelled as the field, or 'absent' otherwise.
    """
    labelled_visits = visits.join(
        labels.select("visit_id").distinct(), "visit_id", "left_semi"
    )
    visits = materialize(
        get_visits_with_snapshots(labelled_visits, nodes, "platform", "run_id")
    )
    audit_nodes = with_restaurant(
        join_nodes_to_visits(nodes, visits, "platform", "run_id"), runs, "left"
    )
    attempts = materialize(
        _get_extraction_attempts(
            MatchedPages(audit_nodes, rules, products, "visit_id"), visits
        )
    )

    attempt_key = ["visit_id", "field", "product_id"]
    expected = get_labelled_nodes(
        nodes.filter("visible").select(*NODE_KEY), labels.filter("node_role <> 'other'")
    )
    unmatched = attempts.filter("ordinal IS NULL").select(
        *attempt_key, "card_ordinal", "card_end"
    )
    missed = (
        salted_join(
            expected.withColumnRenamed("node_role", "field"),
            unmatched,
            ["visit_id", "field"],
            "ordinal",
        )
        .filter(
            "card_ordinal IS NULL OR (ordinal > card_ordinal AND ordinal <= card_end)"
        )
        .selectExpr(*attempt_key, "true AS missed")
        .distinct()
    )
    verdict_expr = """
        CASE WHEN ordinal IS NULL THEN if(missed, 'missed', 'absent')
             WHEN node_role IS NULL THEN 'unlabelled'
             ELSE if(node_role = field, 'right', 'wrong') END AS verdict
    """
    return (
        attempts.join(missed, attempt_key, "left")
        .join(labels, NODE_KEY, "left")
        .groupBy(
            "platform",
            "field",
            F.zeroifnull("priority").alias("priority"),
            F.expr(verdict_expr),
        )
        .agg(
            F.count("*").alias("attempts"), F.min("visit_id").alias("example_visit_id")
        )
        .selectExpr(
            "* EXCEPT (example_visit_id)",
            "100 * attempts / sum(attempts) OVER (PARTITION BY platform, field) AS share_pct",
            "example_visit_id",
        )
    )


def _get_extraction_attempts(pages: MatchedPages, visits: DataFrame) -> DataFrame:
    """Return one row per extraction attempt, with the ``priority`` and ``ordinal`` of its match, if any."""

    def build_unpivot_expr(fields: tuple[str, ...]) -> str:
        entries = ", ".join(
            f"'{field}', {field}_priority, {field}_ordinal" for field in fields
        )
        return f"stack({len(fields)}, {entries}) AS (field, priority, ordinal)"

    card_attempts = visits.join(pages.cards(), "visit_id").selectExpr(
        "visit_id",
        "platform",
        "product_id",
        "card_ordinal",
        "card_end",
        build_unpivot_expr(CARD_VALUE_FIELDS),
    )
    page_attempts = visits.join(pages.delivery_terms(), "visit_id", "left").selectExpr(
        "visit_id", "platform", "'' AS product_id", build_unpivot_expr(DELIVERY_FIELDS)
    )
    return union_all([card_attempts, page_attempts])
