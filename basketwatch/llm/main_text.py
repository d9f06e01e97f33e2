"""Main text extraction from web pages using a conditional random field (CRF) over each page's DOM tree.

Each node is either content or boilerplate. Its features define a unary potential, and a pairwise potential links it
to its parent. Sum-product belief propagation computes each node's exact marginal probability of being content, so
a short line inside the article is kept while a long one in a sidebar is dropped. Each task passes messages for
many pages at once, level by level, with no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.llm.arrays import rebatch_by_bytes
from basketwatch.llm.corpus import sanitize_text
from basketwatch.llm.page_trees import FEATURES, TEXT, DomForest
from basketwatch.operators.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Training is regularized toward this prior, which determines any parameters the examples leave unconstrained.
PRIOR_WEIGHTS = {
    "constant": -1.5,
    "in_furniture": -9.0,
    "in_article": 5.0,
    "beside_article": -2.0,
    "in_named_content": 0.5,
    "in_densest": 2.5,
    "is_headline": 4.0,
    "is_paragraph": 0.5,
    "length": 1.0,
    "link_share": -3.0,
}
PRIOR_COUPLING = ((0.5, -0.5), (-0.5, 0.5))
PRIOR_STRENGTH = 10.0

# Log odds used to clamp a block to its label.
LABEL_LOG_ODDS = {True: 1e3, False: -1e3, None: 0.0}

TRAINING_STEPS = 40
LEARNING_RATE = 0.3


@dataclass(frozen=True)
class TreeModel:
    """CRF log potentials: per-feature content weights and a pairwise table indexed by parent and child state."""

    weights: np.ndarray
    coupling: np.ndarray

    @classmethod
    def prior(cls) -> "TreeModel":
        return cls(
            np.array([PRIOR_WEIGHTS[name] for name in FEATURES]),
            np.array(PRIOR_COUPLING),
        )


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Extract blocks with content probability above 0.5, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace is collapsed, and blocks are joined in page order with single
    spaces. Null or empty ``html`` and pages without content produce empty text. Pages are parsed in full regardless
    of length or depth, and malformed markup is tolerated. Returns one row per input row, including duplicates and
    rows with a null id or URL. Other columns are ignored, and empty input gives empty output.
    """

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "html"):
            forest = DomForest(batch["html"].to_pylist())
            content_probs, _ = compute_marginals(
                forest, forest.features() @ model.weights, model.coupling
            )
            yield batch.drop_columns("html").append_column(
                "text", pa.array(forest.page_texts(content_probs > 0.5))
            )

    sanitized = pages.select("page_id", "url", sanitize_text("html"))
    extracted = sanitized.mapInArrow(
        extract_batches, sanitized.withColumnRenamed("html", "text").schema
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Build training examples from pages that mark their content with ``article`` or ``main``, dropping other pages.

    Returns the ``html``, its text ``blocks`` and one ``is_content`` label per block, which an annotator may correct.
    """

    def label_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "html"):
            forest = DomForest(batch["html"].to_pylist())
            leaves = np.flatnonzero(forest.kind == TEXT)
            feature_masks = dict(zip(FEATURES, forest.features()[leaves].T > 0))
            offsets = np.searchsorted(forest.page[leaves], np.arange(len(batch) + 1))
            blocks = pa.array(
                [forest.texts[leaf].strip() for leaf in leaves], pa.string()
            )
            labels = pa.array(
                feature_masks["in_article"] & ~feature_masks["in_furniture"]
            )
            list_columns = [
                pa.ListArray.from_arrays(offsets, values) for values in (blocks, labels)
            ]
            yield pa.record_batch(
                [batch["html"], *list_columns], ["html", "blocks", "is_content"]
            )

    schema = "html string, blocks array<string>, is_content array<boolean>"
    return (
        pages.select(sanitize_text("html"))
        .mapInArrow(label_batches, schema)
        .filter("array_contains(is_content, true)")
    )


def sample_pages(
    pages: DataFrame, max_pages: int, max_page_bytes: int = 200_000
) -> DataFrame:
    """Return a deterministic pseudo-random sample of up to ``max_pages`` pages, each at most ``max_page_bytes``."""
    return (
        pages.filter(F.octet_length("html") <= max_page_bytes)
        .orderBy(F.xxhash64("html"))
        .limit(max_pages)
    )


def fit_tree_model(labelled: DataFrame, max_pages: int = 200) -> TreeModel:
    """Fit the CRF by maximizing the label likelihood of up to ``max_pages`` pages in ``label_by_markup`` format.

    Element nodes and blocks with null labels are marginalized out. Each page is also used with its semantic tags and
    classes masked, so the model generalizes to pages without them. Returns the prior if there are no examples.
    """
    examples = sample_pages(
        labelled.filter("is_content IS NOT NULL").select("html", "is_content"),
        max_pages,
    ).collect()
    if not examples:
        return TreeModel.prior()
    return _fit(
        DomForest(page.html for page in examples),
        [label for page in examples for label in page.is_content],
    )


def _fit(forest: DomForest, labels: list[bool | None]) -> TreeModel:
    """Run gradient ascent on the log-likelihood, whose gradient is the label-clamped minus the model expectation."""
    model = TreeModel.prior()
    prior = TreeModel.prior()
    evidence = np.zeros(len(forest.kind))
    evidence[forest.kind == TEXT] = [LABEL_LOG_ODDS[label] for label in labels]

    feature_views = (forest.features(), forest.features(blind=True))
    squared_grad_sums = [1e-9, 1e-9]
    for _ in range(TRAINING_STEPS):
        gradients = [
            PRIOR_STRENGTH * (prior.weights - model.weights),
            PRIOR_STRENGTH * (prior.coupling - model.coupling),
        ]
        for features in feature_views:
            scores = features @ model.weights
            (clamped_probs, clamped_edge_counts), (model_probs, model_edge_counts) = (
                compute_marginals(forest, scores + label_log_odds, model.coupling)
                for label_log_odds in (evidence, 0)
            )
            gradients[0] += (clamped_probs - model_probs) @ features
            gradients[1] += clamped_edge_counts - model_edge_counts
        # AdaGrad avoids having to tune the learning rate to the number of nodes.
        for index, parameters in enumerate((model.weights, model.coupling)):
            squared_grad_sums[index] += gradients[index] ** 2
            parameters += (
                LEARNING_RATE * gradients[index] / np.sqrt(squared_grad_sums[index])
            )
    return model


def compute_marginals(
    forest: DomForest, scores: np.ndarray, coupling: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's content probability and the expected edge count for each (parent, child) state pair.

    States are binary, so each message is a scalar: the log odds added to the receiving node.
    """
    belief = scores.astype(float)
    upward_messages = np.zeros(len(scores))
    parent_log_odds = np.zeros(len(scores))
    for level in reversed(forest.levels):
        upward_messages[level] = _compute_message(belief[level], coupling.T)
        np.add.at(belief, forest.parent[level], upward_messages[level])
    subtree_log_odds = belief.copy()
    for level in forest.levels:
        parent_log_odds[level] = belief[forest.parent[level]] - upward_messages[level]
        belief[level] += _compute_message(parent_log_odds[level], coupling)

    parent_log_odds = parent_log_odds[forest.parent >= 0]
    subtree_log_odds = subtree_log_odds[forest.parent >= 0]
    edge_beliefs = coupling.reshape(4, 1) + np.array(
        [
            np.zeros(len(parent_log_odds)),
            subtree_log_odds,
            parent_log_odds,
            parent_log_odds + subtree_log_odds,
        ]
    )
    edge_beliefs = np.exp(edge_beliefs - edge_beliefs.max(axis=0))
    return (1 + np.tanh(belief / 2)) / 2, (edge_beliefs / edge_beliefs.sum(axis=0)).sum(
        axis=1
    ).reshape(2, 2)


def _compute_message(log_odds: np.ndarray, coupling: np.ndarray) -> np.ndarray:
    """Marginalize the sender out of ``coupling[sender, receiver]``, given its log odds without the receiver's message."""
    return np.logaddexp(coupling[0, 1], coupling[1, 1] + log_odds) - np.logaddexp(
        coupling[0, 0], coupling[1, 0] + log_odds
    )
