"""Migration of legacy collector records, which have 'place, city' labels, short product names and no product id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.functions.readings import order_total
from basketwatch.functions.text import lower_trim
from basketwatch.operators.joins import salted_join
from basketwatch.operators.spelling import match_within_one_edit
from basketwatch.sources.schemas import TABLE_SCHEMAS


def match_records(
    observations: DataFrame, addresses: DataFrame, products: DataFrame
) -> DataFrame:
    """Match distinct records without a product id to current addresses and products, and normalize ``zone_type``.

    ``new_label`` is the known address within an edit distance of one, and ``edits`` is that distance.
    ``new_product_id`` is the unique product whose name starts with the record's product name, restricted to
    the record's restaurant if it has one. Labels and product names are matched case-insensitively.
    """
    legacy = observations.filter("product_id IS NULL")
    reordered_label = F.regexp_replace("address_label", r"(?s)\A(.*), (.*)\z", "$2-$1")
    legacy = legacy.withColumns(
        {"text": F.lower(reordered_label), "zone_type": lower_trim("zone_type")}
    )
    known_labels = addresses.select(
        F.lower("label").alias("text"), F.struct("ordinal", "label").alias("entry")
    )
    label_matches = match_within_one_edit(legacy, known_labels).selectExpr(
        "text", "entry.label AS new_label", "edits"
    )

    # Generate every name prefix, with and without the restaurant, so that prefix matching becomes an equi-join.
    prefixes = (
        products.withColumn(
            "length", F.expr("explode(sequence(0, length(lower(product_name))))")
        )
        .withColumn("named_restaurant", F.expr("explode(array(restaurant, NULL))"))
        .groupBy(
            F.expr("left(lower(product_name), length) AS beginning"), "named_restaurant"
        )
        .agg(
            F.count("*").alias("fitting"),
            F.expr("min(struct(product_id, product_name)) AS product"),
        )
        .filter("fitting = 1")
    )
    return (
        salted_join(legacy, label_matches, ["text"], "record_id", "left")
        .join(
            prefixes,
            F.expr(
                "lower(product_name) = beginning AND restaurant_name <=> named_restaurant"
            ),
            "left",
        )
        .selectExpr(
            *observations.columns,
            "new_label",
            "edits",
            "product.product_id AS new_product_id",
            "product.product_name AS new_product_name",
        )
        .distinct()
    )


def migrate_matched_records(matched: DataFrame) -> DataFrame:
    """Convert fully matched records to the current collector format, including the service fee in the total."""
    column_updates = {
        "address_label": F.col("new_label"),
        "product_id": F.col("new_product_id"),
        "product_name": F.col("new_product_name"),
        "total_final_price": order_total(),
    }
    fully_matched = matched.filter(
        "new_label IS NOT NULL AND new_product_id IS NOT NULL"
    )
    return fully_matched.withColumns(column_updates).select(
        *TABLE_SCHEMAS["observations"]
    )


def get_unresolved_records(matched: DataFrame) -> DataFrame:
    """Return the records that need manual review, with the failed lookups named in ``unmatched``."""
    unmatched_expr = "concat_ws(' and ', nvl2(new_label, NULL, 'address'), nvl2(new_product_id, NULL, 'product'))"
    return matched.withColumn("unmatched", F.expr(unmatched_expr)).filter(
        "unmatched <> ''"
    )
