"""Raw tables written by the collectors, and the reference tables needed to interpret them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketwatch.operators.joins import salted_join
from basketwatch.sources.tables import read_list, read_table

# The composite key of a node in a page snapshot.
NODE_KEY = ["visit_id", "ordinal"]


@dataclass(frozen=True)
class Captures:
    visits: DataFrame
    nodes: DataFrame
    addresses: DataFrame
    rules: DataFrame
    runs: DataFrame
    platforms: DataFrame
    products: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Captures":
        large_tables = (
            read_table(spark, data_dir, name)
            for name in ("visits", "page_nodes", "addresses")
        )
        reference_table_names = (
            "selector_rules",
            "scrape_runs",
            "platforms",
            "products",
        )
        return cls(
            *large_tables,
            *(read_list(spark, data_dir, name) for name in reference_table_names)
        )


def with_restaurant(df: DataFrame, runs: DataFrame, how: str = "inner") -> DataFrame:
    """Add the run's target ``restaurant`` to visits or their nodes."""
    return df.join(runs.select("run_id", "restaurant"), "run_id", how)


def filter_visits_by_runs(visits: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the visits that belong to the given runs."""
    return visits.join(runs, "run_id", "left_semi")


def get_visits_with_snapshots(
    visits: DataFrame, nodes: DataFrame, *columns: str
) -> DataFrame:
    """Return distinct rows of ``visit_id`` and ``columns`` for visits that have a snapshot."""
    return (
        visits.select("visit_id", *columns)
        .distinct()
        .join(nodes.select("visit_id").distinct(), "visit_id")
    )


def join_nodes_to_visits(
    nodes: DataFrame, visits: DataFrame, *columns: str
) -> DataFrame:
    """Join nodes to their visit's ``columns``. The join is salted to spread very large pages across tasks."""
    return salted_join(
        nodes, visits.select("visit_id", *columns).distinct(), ["visit_id"], "ordinal"
    )


def get_labelled_nodes(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the distinct labelled nodes with their ``node_role``."""
    return salted_join(nodes, labels, NODE_KEY, "ordinal").distinct()
