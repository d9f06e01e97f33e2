"""Selector rule proposals for labelled nodes that the current rules no longer match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.extraction.captures import (
    NODE_KEY,
    get_labelled_nodes,
    join_nodes_to_visits,
)
from basketwatch.extraction.selectors import Selectors
from basketwatch.operators.joins import union_all
from basketwatch.operators.ranking import top_per_key
from basketwatch.sources.workspace import materialize

TARGET_KEYS = ["platform", "field"]
RULE_PREDICATE_COLUMNS = ["tag", "attr", "attr_op", "attr_values", "text_contains"]

# Labels are noisy, so a proposal must recover more than one node but does not need perfect precision.
MIN_RECOVERED = 2
MIN_PRECISION = 0.8

# Generate every simple rule that would match a node: its tag alone, or with one class name, one other attribute
# or one word of its own text. ``sturdiness`` breaks ties in favour of attribute rules over text rules.
_CANDIDATE_RULES_EXPR = r"""
    inline(array_distinct(concat(
        flatten(transform(coalesce(attrs, array()), a -> transform(
            filter(if(a.name = 'class', split(coalesce(a.value, ''), '\\s+'), array(a.value)), v -> v <> ''),
            v -> struct(2 AS sturdiness, a.name AS attr, if(a.name = 'class', 'contains', 'equals') AS attr_op,
                        v AS value, string(NULL) AS word)))),
        transform(
            regexp_extract_all(lower(if(ordinal = last_ordinal, coalesce(text, ''), '')), '\\p{L}{3,}|[$%]', 0),
            w -> struct(1 AS sturdiness, string(NULL) AS attr, string(NULL) AS attr_op, string(NULL) AS value,
                        w AS word)),
        array(struct(0 AS sturdiness, string(NULL) AS attr, string(NULL) AS attr_op, string(NULL) AS value,
                     string(NULL) AS word))
    )))
"""


def propose_rules(
    nodes: DataFrame,
    labels: DataFrame,
    visits: DataFrame,
    rules: DataFrame,
    per_field: int,
) -> DataFrame:
    """Return the best new rules per platform and field, as rule table columns followed by evaluation metrics.

    A node is missed if it is visible and labelled with a field but matches none of that field's rules.
    Rules are selected greedily, scored by the remaining missed nodes they recover minus their false positives
    (matched nodes of other roles). They are then evaluated on all labelled nodes with the production matcher
    to compute ``matched_nodes``, ``precision`` and ``recovered_nodes``.
    """
    labelled = materialize(
        join_nodes_to_visits(
            get_labelled_nodes(nodes.filter("visible"), labels), visits, "platform"
        )
    )
    labelled = _update_missed_flag(
        labelled.withColumn("missed", F.expr("node_role <> 'other'")), rules
    )
    max_priorities = rules.groupBy(*TARGET_KEYS).agg(
        F.max("priority").alias("last_priority")
    )
    selected, remaining = [], labelled
    while True:
        best_candidates = _select_best_candidates(remaining).join(
            max_priorities, TARGET_KEYS, "left"
        )
        priority_expr = f"coalesce(last_priority, 0) + {len(selected) + 1} AS priority"
        selected.append(
            materialize(
                best_candidates.selectExpr(
                    *TARGET_KEYS, priority_expr, *RULE_PREDICATE_COLUMNS
                )
            )
        )
        if len(selected) >= per_field or selected[-1].isEmpty():
            break
        remaining = _update_missed_flag(remaining, selected[-1])

    proposals = union_all(selected)
    metrics = (
        Selectors(proposals)
        .matches(labelled)
        .groupBy(*TARGET_KEYS, "priority")
        .agg(
            F.expr("count(*) AS matched_nodes"),
            F.expr("count_if(node_role = field) / count(*) AS precision"),
            F.expr("count_if(missed AND node_role = field) AS recovered_nodes"),
            F.expr(
                "count(DISTINCT if(missed AND node_role = field, visit_id, NULL)) AS recovered_pages"
            ),
        )
    )
    missed_counts = (
        labelled.filter("missed")
        .groupBy("platform", F.col("node_role").alias("field"))
        .count()
    )
    return (
        proposals.join(metrics, [*TARGET_KEYS, "priority"])
        .join(missed_counts.withColumnRenamed("count", "missed_nodes"), TARGET_KEYS)
        .filter(
            (F.col("precision") >= MIN_PRECISION)
            & (F.col("recovered_nodes") >= MIN_RECOVERED)
        )
    )


def _update_missed_flag(labelled: DataFrame, rules: DataFrame) -> DataFrame:
    """Clear ``missed`` on nodes matched by a rule for their own role."""
    matched = (
        Selectors(rules)
        .matches(labelled)
        .filter("field = node_role")
        .selectExpr(*NODE_KEY, "true AS found")
        .distinct()
    )
    updated = labelled.join(matched, NODE_KEY, "left").withColumn(
        "missed", F.expr("missed AND found IS NULL")
    )
    return materialize(updated.drop("found"))


def _select_best_candidates(labelled: DataFrame) -> DataFrame:
    candidate_keys = [
        "platform",
        "sturdiness",
        "tag",
        "attr",
        "attr_op",
        "value",
        "word",
    ]
    scored = (
        labelled.selectExpr(
            "platform", "tag", "node_role AS field", "missed", _CANDIDATE_RULES_EXPR
        )
        .groupBy(*candidate_keys, "field")
        .agg(F.count("*").alias("right"), F.count_if("missed").alias("recovered"))
        .withColumn(
            "matched",
            F.expr(f"sum(right) OVER (PARTITION BY {', '.join(candidate_keys)})"),
        )
        .filter(f"recovered >= {MIN_RECOVERED} AND right >= {MIN_PRECISION} * matched")
    )
    rank_order = [
        F.expr("recovered - (matched - right)").desc(),
        F.desc("sturdiness"),
        *candidate_keys,
    ]
    return top_per_key(scored, TARGET_KEYS, rank_order, 1).selectExpr(
        "*",
        "nvl2(value, array(value), NULL) AS attr_values",
        "nvl2(word, array(word), NULL) AS text_contains",
    )
