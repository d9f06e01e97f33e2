"""Evaluate selector rules by joining page nodes with the rule table.

Supporting a new or redesigned platform only requires new rows in that table, with no code changes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Selectors:
    """Selector rules that can each match on a node's tag, one attribute (case-sensitive) and text (case-insensitive).

    Rule values are matched literally, and a null value skips that condition.
    """

    def __init__(self, rules: DataFrame):
        self._rules = rules
        self._shape = rules.selectExpr(
            "coalesce(max(array_size(attr_values)), 0) AS most_values",
            "coalesce(max(array_size(text_contains)), 0) AS most_texts",
            "sort_array(collect_set(struct(field, priority))) AS priorities",
        ).first()

    def matches(self, nodes: DataFrame) -> DataFrame:
        """Return one row per node and matching rule for its ``platform``, with the rule's ``field`` and ``priority``.

        The attribute name is part of the join key, so a node is only compared with rules that test one of
        its attributes or have no attribute condition.
        """
        # Flatten the arrays into columns, since a higher-order function would disable codegen for the join.
        value_exprs = {
            f"value_{n}": f"nvl2(attr, get(attr_values, {n}), NULL)"
            for n in range(self._shape.most_values)
        }
        text_exprs = {
            f"text_{n}": f"lower(get(text_contains, {n}))"
            for n in range(self._shape.most_texts)
        }
        flattened_rules = self._rules.selectExpr(
            "platform AS rule_platform",
            "field",
            "priority",
            "tag AS wanted_tag",
            "attr",
            "attr_op <=> 'equals' AS exactly",
            *(f"{expr} AS {name}" for name, expr in (value_exprs | text_exprs).items()),
        )
        conditions = [
            "platform = rule_platform AND attr_name <=> attr",
            "wanted_tag IS NULL OR tag = wanted_tag",
            *(
                f"{name} IS NULL OR if(exactly, attr_value = {name}, contains(attr_value, {name}))"
                for name in value_exprs
            ),
            *(
                f"{name} IS NULL OR contains(lower(text), {name})"
                for name in text_exprs
            ),
        ]
        matched = _explode_attributes(nodes).join(
            flattened_rules, [F.expr(condition) for condition in conditions]
        )
        return matched.select(*nodes.drop("tag", "attrs").columns, "field", "priority")

    def offers(self, field: str, *columns: str) -> Column:
        """Build an aggregate over matches that collects the candidate nodes for ``field`` in priority order.

        A rule's candidate is its first match, provided that node is visible. Each priority gets its own aggregate
        expression, so partial aggregation reduces any number of matches to one row before the shuffle.
        """
        candidate_expr = f"if(visible, struct(priority, {', '.join(columns)}), NULL)"
        priorities = [
            rule.priority for rule in self._shape.priorities if rule.field == field
        ]
        # Use an always-false filter for a field without rules, so its empty array still has an element type.
        conditions = [
            f"field = '{field}' AND priority = {priority}" for priority in priorities
        ] or ["false"]
        agg_exprs = ", ".join(
            f"min_by({candidate_expr}, ordinal) FILTER (WHERE {condition})"
            for condition in conditions
        )
        return F.expr(f"array_compact(array({agg_exprs}))").alias(f"{field}_offers")


def aggregate_matches(matches: DataFrame, *visit_columns: str) -> DataFrame:
    """Return the match count and the first match's ordinal and visibility per visit and rule.

    Any ``visit_columns`` are added to the grouping key so they appear in the output.
    """
    return matches.groupBy("visit_id", *visit_columns, "field", "priority").agg(
        F.count_distinct("ordinal").alias("matches"),
        F.min("ordinal").alias("first_ordinal"),
        F.expr("min_by(visible, ordinal) IS TRUE AS first_visible"),
    )


def _explode_attributes(nodes: DataFrame) -> DataFrame:
    """Explode each node into a null-attribute row plus each attribute's first occurrence, if its value is non-null."""
    return (
        nodes.selectExpr(
            "*",
            "posexplode(array_prepend(coalesce(attrs, array()), NULL)) AS (place, attribute)",
        )
        .filter(
            "place = 0 OR (attribute.value IS NOT NULL AND array_position(attrs.name, attribute.name) = place)"
        )
        .selectExpr("*", "attribute.name AS attr_name", "attribute.value AS attr_value")
    )
