"""Classify page nodes by role using logistic regression on their tag, text and attributes.

Pages are generated from templates, so once numbers are masked, most nodes have the same features as many
others. Training and inference therefore run on distinct feature combinations rather than individual nodes.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.operators.joins import salted_join
from basketwatch.sources.workspace import materialize

ROLES = ["other", "price", "promo", "time", "fee", "service"]
FEATURE_SLOTS = 2**13

# The model's input features, all non-null. Numbers in the text are masked as 9, and counts are bucketed by log2.
_NODE_FEATURE_EXPRS = {
    "tag": "tag",
    "shown": "visible IS NOT FALSE",
    "descendants": "ceil(log2(greatest(bigint(last_ordinal) - ordinal, 0) + 1))",
    "wording": "regexp_replace(coalesce(text, ''), '[0-9]+(?:[.,][0-9]+)*+', '9')",
    "attributes": "concat_ws(' ', attrs.value)",
}

# Content tokens: unigrams and bigrams of words and symbols. Each is prefixed with a text length bucket, because a
# standalone monetary amount means something different from one inside the text of a whole card.
_WORDS_EXPR = r"regexp_extract_all(lower(wording), '\\p{L}+|[^\\p{IsWhite_Space}]', 0)"
_CONTENT_TOKENS_EXPR = """
    array_distinct(concat(
        array(concat('shown:', shown), concat('length:', length_class), concat('text:', array_join(words, ' '))),
        transform(words, word -> concat('word:', length_class div 4, ':', word)),
        transform(words, (word, index) ->
            concat('pair:', length_class div 4, ':', coalesce(get(words, index - 1), ''), ' ', word))))
"""
# Shape tokens describe the node's DOM structure; markup tokens come from its attribute values.
_SHAPE_TOKENS_EXPR = """
    array(concat('tag:', tag), concat('shown:', tag, ':', shown), concat('descendants:', descendants),
          concat('words:', tag, ':', length_class))
"""
_MARKUP_TOKENS_EXPR = """
    array_distinct(transform(
        regexp_extract_all(lower(regexp_replace(attributes, '(?<=[a-z])(?=[A-Z])', ' ')), '[a-z0-9]+', 0),
        part -> concat('attr:', part)))
"""


def fit(labelled_df: DataFrame) -> PipelineModel:
    """Train a ``node_role`` classifier on deduplicated nodes.

    Each feature combination yields three examples, weighted by its node count: all tokens, no attribute tokens, and
    content tokens only. This augmentation makes the model robust to redesigns that rename classes or change nesting.
    """
    feature_counts_df = (
        _with_node_features(labelled_df.filter(F.col("node_role").isin(ROLES)))
        .groupBy(*_NODE_FEATURE_EXPRS, "node_role")
        .count()
    )
    examples_df = _with_tokens(feature_counts_df).select(
        F.expr(
            "explode(array(content, content || shape, content || shape || markup)) AS tokens"
        ),
        (F.array_position(F.lit(ROLES), F.col("node_role")) - 1).alias("label"),
        F.col("count").cast("double").alias("weight"),
    )
    # Add a low-weight placeholder example per role so that fitting succeeds even if some or all roles have no labels.
    priors_df = labelled_df.sparkSession.range(len(ROLES), numPartitions=1).selectExpr(
        "array('') AS tokens", "id AS label", "if(id = 0, 2e-3, 1e-3) AS weight"
    )
    stages = [
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=FEATURE_SLOTS,
            binary=True,
        ),
        LogisticRegression(
            family="multinomial",
            weightCol="weight",
            regParam=1e-3,
            maxIter=25,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages).fit(materialize(examples_df.unionByName(priors_df)))


def with_predicted_role(nodes_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a ``predicted_role`` column to ``nodes_df``."""
    features_df = _with_node_features(nodes_df)
    tokens_df = _with_tokens(
        features_df.select(*_NODE_FEATURE_EXPRS).distinct()
    ).withColumn("tokens", F.concat("content", "shape", "markup"))
    role = F.get(F.lit(ROLES), F.col("prediction").cast("int"))
    feature_hash = F.unhex(F.md5(F.to_json(F.struct(*_NODE_FEATURE_EXPRS)))).alias(
        "look"
    )
    roles_df = materialize(
        model.transform(tokens_df).select(feature_hash, role.alias("predicted_role"))
    )
    return salted_join(
        features_df.select(*nodes_df.columns, feature_hash),
        roles_df,
        ["look"],
        "visit_id",
    ).drop("look")


def compute_precision_recall(scored_df: DataFrame) -> DataFrame:
    """Compute precision and recall per role over the labelled nodes."""
    return (
        scored_df.filter("node_role IS NOT NULL")
        .withColumn(
            "role", F.expr("explode(array_distinct(array(node_role, predicted_role)))")
        )
        .groupBy("role")
        .agg(
            F.expr("count_if(node_role = role) AS labelled"),
            F.expr("count_if(predicted_role = role) AS predicted"),
            F.expr("count_if(node_role = predicted_role) AS right"),
        )
        .selectExpr(
            "*",
            "try_divide(right, predicted) AS precision",
            "try_divide(right, labelled) AS recall",
        )
    )


def _with_node_features(nodes_df: DataFrame) -> DataFrame:
    return nodes_df.withColumns(
        {name: F.expr(expr) for name, expr in _NODE_FEATURE_EXPRS.items()}
    )


def _with_tokens(features_df: DataFrame) -> DataFrame:
    words_df = features_df.withColumn("words", F.expr(_WORDS_EXPR)).withColumn(
        "length_class", F.expr("ceil(log2(size(words) + 1))")
    )
    return words_df.withColumns(
        {
            "content": F.expr(_CONTENT_TOKENS_EXPR),
            "shape": F.expr(_SHAPE_TOKENS_EXPR),
            "markup": F.expr(_MARKUP_TOKENS_EXPR),
        }
    )
