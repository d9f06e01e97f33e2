"""Rule evaluation in a single scan and one chain of rollups, regardless of the number of rules and groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwatch.comparison.measures import (
    SEGMENT_COLUMNS,
    aggregate_by_level,
    filter_successful,
)
from basketwatch.comparison.position import (
    mark_focal,
    side_mean_aggregates,
    with_position,
)
from basketwatch.findings.rules import PRIORITIES, RULES, Outcome, Rule
from basketwatch.functions.numbers import above, below
from basketwatch.functions.times import utc_week

TOP_FINDINGS = 5
FINDING_COLUMNS = (
    "rule_seq",
    "outcome",
    "category",
    "priority",
    "focal_value",
    "other_value",
    "diff",
    "entity",
)


def assess(
    measures: DataFrame,
    focal: str,
    by: Sequence[str] = (),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Evaluate the rules and return one row of report data per group.

    Each row contains the ``records`` and ``successes`` counts, the competitive position, the rule
    metrics, and a ``findings`` array sorted by priority (highest first), then by rule order.
    """
    levels = [
        level for level in SEGMENT_COLUMNS if any(rule.level == level for rule in rules)
    ]
    metric_exprs = [
        F.expr(
            f"{metric.aggregate} FILTER (WHERE level = '{rule.level}' AND {metric.where}) AS {name}"
        )
        for rule in rules
        for name, metric in rule.figures.items()
    ]
    aggregated_df = (
        mark_focal(aggregate_by_level(measures, levels, by), focal)
        .groupBy(*by)
        .agg(
            F.expr(
                "coalesce(sum(records) FILTER (WHERE level IN ('platform', 'failed')), 0) AS records"
            ),
            F.expr(
                "coalesce(sum(records) FILTER (WHERE level = 'platform'), 0) AS successes"
            ),
            *side_mean_aggregates("level = 'platform'"),
            *metric_exprs,
        )
    )
    return with_position(aggregated_df).withColumn(
        "findings",
        F.sort_array(F.array_compact(F.array(*map(_build_finding_struct, rules)))),
    )


def rank_findings(
    assessment: DataFrame, by: Sequence[str] = (), limit: int = TOP_FINDINGS
) -> DataFrame:
    """Explode each group's top ``limit`` findings into rows with a 1-based ``insight_number``."""
    exploded_df = assessment.select(
        *by, F.posexplode(F.slice("findings", 1, limit)).alias("index", "finding")
    )
    return exploded_df.selectExpr(
        *by,
        "index + 1 AS insight_number",
        *(f"finding.{name}" for name in FINDING_COLUMNS),
    )


def detect_weekly_changes(measures: DataFrame, focal: str) -> DataFrame:
    """Return the rules whose outcome changed from the previous calendar week, per city.

    Only weeks in which the city has successful records are compared. A rule that does not fire has outcome 'none'.
    """
    weekly_df = assess(
        filter_successful(measures).withColumn("week", utc_week("scrape_timestamp")),
        focal,
        ["city", "week"],
    )
    city_window = Window.partitionBy("city").orderBy("week")
    change_expr = "CASE WHEN previous_outcome = 'none' THEN 'opened' WHEN outcome = 'none' THEN 'closed' ELSE 'changed' END"
    return (
        weekly_df.selectExpr(
            "city",
            "week",
            "map_from_arrays(findings.rule_seq, findings.outcome) AS outcomes",
        )
        .withColumns(
            {
                "earlier": F.lag("outcomes").over(city_window),
                "earlier_week": F.lag("week").over(city_window),
            }
        )
        .filter("datediff(week, earlier_week) = 7")
        .withColumn(
            "rule_seq",
            F.expr("explode(array_union(map_keys(outcomes), map_keys(earlier)))"),
        )
        .selectExpr(
            "city",
            "week",
            "rule_seq",
            "coalesce(try_element_at(earlier, rule_seq), 'none') AS previous_outcome",
            "coalesce(try_element_at(outcomes, rule_seq), 'none') AS outcome",
        )
        .filter("outcome <> previous_outcome")
        .withColumn("change", F.expr(change_expr))
    )


def _build_finding_struct(rule: Rule) -> Column:
    """Build the rule's finding as a struct that sorts by priority, or null if the rule does not fire."""

    def build_outcome_struct(outcome: Outcome) -> Column:
        return F.expr(f"""
            struct({PRIORITIES.index(outcome.priority)} AS urgency, {rule.seq} AS rule_seq,
                   '{outcome.name}' AS outcome, '{rule.category}' AS category, '{outcome.priority}' AS priority,
                   {rule.focal_value} AS focal_value, {rule.other_value} AS other_value, {rule.diff} AS diff,
                   string({rule.entity}) AS entity)
        """)

    tested_value = F.expr(rule.tested or rule.diff)
    finding = F.when(
        above(tested_value, rule.threshold), build_outcome_struct(rule.above)
    )
    if rule.below:
        finding = finding.when(
            below(tested_value, -rule.threshold), build_outcome_struct(rule.below)
        )
    if rule.between:
        finding = finding.when(F.col("comparable"), build_outcome_struct(rule.between))
    return finding
