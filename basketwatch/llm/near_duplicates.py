"""Near-duplicate detection using weighted MinHash with improved consistent weighted sampling (Ioffe, ICDM 2010).

1. Deduplicate identical texts so that each is counted and processed only once.
2. Shuffle the distinct shingles of each block of texts to shards, which compute corpus-wide document frequencies
   and return each shingle's inverse document frequency (IDF).
3. Sample each text under both TF-IDF and TF weights, and hash the samples into LSH bands.
4. Verify texts that share a band using exact weighted Jaccard similarity, and link the matches into clusters.

TF-IDF finds duplicates that differ in boilerplate. However, the more near duplicates a text has, the less its shared
content weighs relative to their edits, so TF-IDF alone would fragment large clusters. TF is independent of the rest
of the corpus, and a match under either weighting is sufficient.

Document frequencies also give each text's ``novelty``, the fraction of its shingles found in no other text. These
have the highest IDF, so novelty bounds both similarities and prunes comparisons without changing the result.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch.llm.arrays import (
    GOLDEN,
    pack_binary_array,
    run_start_mask,
    flatten_bytes,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    sorted_unique_per_row,
    hash_words,
)
from basketwatch.llm.corpus import run_multi_pass, sanitize_text
from basketwatch.llm.verification import WeightedSets, verify_groups
from basketwatch.operators.components import connected_components
from basketwatch.operators.joins import salted_join
from basketwatch.operators.sieves import bloom_split_by_keys
from basketwatch.operators.tasks import pickle_module_by_value
from basketwatch.sources.workspace import materialize

pickle_module_by_value(__name__)

# Target bytes of text per block. Shard and block counts are equal, so each handles about the same number of shingles.
BLOCK_BYTES = 4 << 20

# Hash bytes that identify a shingle within its shard. The collision rate is below one in a million.
SHINGLE_BYTES = 5

# The three random variates are precomputed in lookup tables, each indexed by different bits of the shingle hash.
VARIATE_BITS = 12
SHINGLES_PER_STEP = 1_024

# Tolerance added to the novelty bounds so that rounding never prunes a pair exactly at the threshold.
SLACK = 1e-9


@dataclass(frozen=True)
class WeightedMinHash:
    """Near-duplicate settings. With 20 bands of 5, a pair at similarity 0.8 shares a band with probability 0.9996."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 20
    band_samples: int = 5
    seed: int = 0

    @property
    def max_novelty(self) -> float:
        """Novelty cutoff above which a text cannot match any other text."""
        return 1 - self.threshold + SLACK

    @property
    def max_mutual_novelty(self) -> float:
        """Pairwise novelty cutoff: two texts that both exceed it cannot match each other."""
        return (1 - self.threshold) / (1 + self.threshold) + SLACK


def cluster_duplicates(
    documents: DataFrame, config: WeightedMinHash = WeightedMinHash()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``class_id`` and ``kept`` for each distinct document.

    Clusters are connected components of similar texts. ``class_id`` is the lowest id in the cluster, and ``kept``
    flags that document. Texts are compared by lowercased word shingles, each weighted by its count times
    ``1 + ln((1 + corpus size) / (1 + document frequency))``, computed over distinct texts. Texts also match if they
    reach the threshold on counts alone, so adding more duplicates cannot separate such a pair.

    A text shorter than a shingle forms one shingle. Null, empty and blank texts are duplicates of each other, and
    long texts are never truncated. Rows with the same id and text are treated as one document. Different texts with
    the same id are clustered independently, so that id may label several clusters; within a cluster, the lowest
    digest breaks the tie. Rows with a null id cannot be referenced and are dropped. Other columns are ignored, and
    empty input gives empty output.
    """
    return _cluster_with_digests(documents, config).drop("digest")


def drop_near_duplicates(
    documents: DataFrame, config: WeightedMinHash = WeightedMinHash()
) -> DataFrame:
    """Return one row, with all its columns, for each document that ``cluster_duplicates`` marks as ``kept``."""
    join_keys = ["doc_id", "digest"]
    representatives = (
        _cluster_with_digests(documents, config).filter("kept").select(join_keys)
    )
    keyed_docs = documents.select(
        F.col("doc_id").cast("long"),
        _digest(sanitize_text()),
        F.struct("*").alias("row"),
    )
    # Deduplicate first, map-side, so that a heavily repeated row does not skew the join.
    return (
        keyed_docs.dropDuplicates(join_keys)
        .join(representatives, join_keys, "left_semi")
        .select("row.*")
    )


def _cluster_with_digests(documents: DataFrame, config: WeightedMinHash) -> DataFrame:
    """Return the ``cluster_duplicates`` result with each text's ``digest`` included."""
    sanitized = documents.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), sanitize_text()
    )
    digest = _digest(F.col("text"))
    size = F.octet_length("text").alias("bytes")

    def build_clusters() -> DataFrame:
        distinct_texts = sanitized.groupBy("text").agg(
            F.min("doc_id").alias("first_id")
        )
        texts = _assign_text_ids(
            materialize(distinct_texts.select("first_id", digest, "text", size), "zstd")
        )
        components = connected_components(
            _find_verified_edges(
                texts, materialize(_compute_signatures(texts, config), "zstd"), config
            )
        )
        text_clusters = texts.join(
            components.toDF("id", "component"), "id", "left"
        ).selectExpr("digest", "first_id", "coalesce(component, id) AS component")
        text_clusters = _assign_class_ids(materialize(text_clusters))
        members = materialize(sanitized.select("doc_id", digest).distinct())
        return salted_join(members, text_clusters, ["digest"], "doc_id").selectExpr(
            "doc_id", "digest", "class_id", "leads AND doc_id = class_id AS kept"
        )

    return run_multi_pass(documents.sparkSession, build_clusters)


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 224)).alias("digest")


def _assign_text_ids(texts: DataFrame) -> DataFrame:
    """Set each text's ``id`` to its lowest document id, falling back to a hash when several texts share that id."""
    shared_ids = materialize(texts.groupBy("first_id").count().filter("count > 1"))
    if shared_ids.isEmpty():
        return texts.withColumn("id", F.col("first_id"))
    with_counts = salted_join(texts, shared_ids, ["first_id"], "digest", "left")
    return materialize(
        with_counts.withColumn(
            "id", F.expr("if(count IS NULL, first_id, xxhash64(digest))")
        ),
        "zstd",
    )


def _assign_class_ids(texts: DataFrame) -> DataFrame:
    """Return each text's ``class_id`` and whether it is the cluster representative (``leads``)."""
    representative = F.min(F.struct("first_id", "digest")).alias("first")
    representatives = (
        texts.groupBy("component")
        .agg(representative, F.count("*").alias("texts"))
        .filter("texts > 1")
    )
    return salted_join(
        texts, materialize(representatives), ["component"], "digest", "left"
    ).selectExpr(
        "digest",
        "coalesce(first.first_id, first_id) AS class_id",
        "coalesce(first.digest = digest, true) AS leads",
    )


def _compute_signatures(texts: DataFrame, config: WeightedMinHash) -> DataFrame:
    """Compute LSH band keys and shingle IDFs (in hash order) for each text within the novelty cutoff."""
    corpus_size, corpus_bytes = texts.agg(F.count("*"), F.sum("bytes")).first()
    num_blocks = max(math.ceil((corpus_bytes or 0) / BLOCK_BYTES), 1)
    blocks = texts.select(
        F.pmod(F.xxhash64("digest"), num_blocks).alias("block"), "id", "digest", "text"
    )
    blocks = blocks.repartition("block").groupBy("block")
    idf_requests = blocks.applyInArrow(
        lambda block: _build_idf_requests(block, num_blocks, config),
        "shard long, block long, shingles binary, counts binary",
    )
    idf_responses = idf_requests.groupBy("shard").applyInArrow(
        lambda shard: _build_idf_responses(shard, corpus_size),
        "shard long, block long, idf binary",
    )
    return blocks.cogroup(idf_responses.groupBy("block")).applyInArrow(
        lambda block, responses: _compute_block_signatures(
            block, responses, corpus_size, config
        ),
        "id long, digest binary, size long, novelty double, idf binary, bands array<long>",
    )


def _find_verified_edges(
    texts: DataFrame, signatures: DataFrame, config: WeightedMinHash
) -> DataFrame:
    """Return verified edges that span every cluster. Buckets with the same leader are verified as one group.

    A bucket's leader is its lowest-novelty text, which is the most likely to match the others and resolve them early.
    """
    signatures = signatures.withColumn("place", F.struct("novelty", "id"))
    banded = signatures.select("id", "place", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(
        F.min("place")["id"].alias("leader"), F.count("*").alias("texts")
    )
    shared_buckets = materialize(buckets.filter("texts > 1"))
    members = materialize(
        salted_join(banded, shared_buckets, ["band"], "id")
        .select("leader", "id")
        .distinct()
    )
    candidate_signatures = signatures.join(members, "id", "left_semi")
    candidates = bloom_split_by_keys(texts, ["id"], members.select("id")).caught
    items = materialize(
        candidates.join(candidate_signatures, ["id", "digest"]).select(
            "id", "size", "place", "text", "idf"
        )
    )
    build_sets = partial(_build_weighted_sets, shingle_words=config.shingle_words)
    high_novelty_expr = f"place.novelty > {config.max_mutual_novelty}D"
    verified = verify_groups(
        members,
        items,
        build_sets,
        config.threshold,
        settled="root = leader",
        fringe=high_novelty_expr,
    )
    return verified.selectExpr("id AS a", "root AS b")


def _hash_shingles(
    texts: pa.Array, words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, their counts, and the per-text offsets."""
    hashes, offsets = hash_words(texts)
    pad_sizes = np.maximum(words - np.diff(offsets), 0)
    hashes = np.insert(hashes, np.repeat(offsets[1:], pad_sizes), 0)
    offsets = offsets + sizes_to_offsets(pad_sizes)
    windows = np.zeros(len(hashes) - words + 1, np.uint64)
    for position in range(words):
        windows = windows * GOLDEN + hashes[position : position + len(windows)]
    sizes = np.diff(offsets) - words + 1
    return sorted_unique_per_row(
        mix64(windows[concat_ranges(offsets[:-1], sizes)]), sizes_to_offsets(sizes)
    )


def _build_idf_requests(
    block: pa.Table, shards: int, config: WeightedMinHash
) -> pa.Table:
    """Count the block's texts per shingle. Shards are range-partitioned by hash, so responses preserve hash order."""
    shingles, counts = np.unique(
        _hash_shingles(block["text"], config.shingle_words)[0], return_counts=True
    )
    shard = ((shingles >> 32) * np.uint64(shards) >> 32).astype(np.int64)
    offsets = np.append(np.flatnonzero(run_start_mask(shard)), len(shard))
    return pa.table(
        {
            "shard": shard[offsets[:-1]],
            "block": pa.repeat(block["block"][0], len(offsets) - 1),
            "shingles": pack_binary_array(
                shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SHINGLE_BYTES],
                offsets,
            ),
            "counts": pack_binary_array(counts.astype(np.int32), offsets),
        }
    )


def _build_idf_responses(shard: pa.Table, corpus_size: int) -> pa.Table:
    packed, offsets = flatten_bytes(shard["shingles"])
    shingles = np.zeros((len(packed) // SHINGLE_BYTES, 8), np.uint8)
    shingles[:, :SHINGLE_BYTES] = packed.reshape(-1, SHINGLE_BYTES)
    _, codes = np.unique(shingles.view("<u8").ravel(), return_inverse=True)
    doc_frequency = np.bincount(codes, flatten_bytes(shard["counts"])[0].view(np.int32))
    idf = _idf(doc_frequency, corpus_size)
    return shard.select(["shard", "block"]).append_column(
        "idf", pack_binary_array(idf[codes], offsets // SHINGLE_BYTES)
    )


def _idf(doc_frequency: np.ndarray | float, corpus_size: int) -> np.ndarray:
    return (1 + np.log((1 + corpus_size) / (1 + doc_frequency))).astype(np.float32)


def _compute_block_signatures(
    block: pa.Table, idf_responses: pa.Table, corpus_size: int, config: WeightedMinHash
) -> pa.Table:
    shingles, counts, offsets = _hash_shingles(block["text"], config.shingle_words)
    idf = flatten_bytes(idf_responses.sort_by("shard")["idf"])[0].view(np.float32)[
        np.unique(shingles, return_inverse=True)[1]
    ]
    sizes = np.add.reduceat(counts, offsets[:-1])
    in_one_text = idf > _idf(1.5, corpus_size)
    novelty = np.add.reduceat(counts * in_one_text, offsets[:-1]) / sizes
    text_stats = pa.table(
        {
            "id": block["id"],
            "digest": block["digest"],
            "size": sizes,
            "novelty": novelty,
            "idf": pack_binary_array(idf, offsets),
        }
    )

    selected = np.flatnonzero(novelty <= config.max_novelty)
    num_samples = config.bands * config.band_samples
    log_weightings = np.log([counts * idf, counts]).astype(np.float32)
    samples = np.empty((len(selected), len(log_weightings) * num_samples), np.uint64)
    sampler = ConsistentSampler(num_samples, config.seed)
    for row, (start, stop) in enumerate(zip(offsets[selected], offsets[selected + 1])):
        samples[row] = np.concatenate(
            [
                sampler.sample(shingles[start:stop], log_weights[start:stop])
                for log_weights in log_weightings
            ]
        )
    salted = mix64(samples + mix64(np.arange(samples.shape[1], dtype=np.uint64)))
    band_keys = salted.reshape(-1, config.band_samples).sum(axis=1).view(np.int64)
    bands = pa.ListArray.from_arrays(
        np.arange(len(selected) + 1) * len(log_weightings) * config.bands, band_keys
    )
    return text_stats.take(selected).append_column("bands", bands)


class ConsistentSampler:
    """Consistent weighted sampler: two sets share a sample with probability equal to their weighted Jaccard similarity."""

    def __init__(self, num_samples: int, seed: int):
        rng = np.random.default_rng(seed)
        shape = (1 << VARIATE_BITS, num_samples)
        self._r = rng.standard_gamma(2, shape, np.float32)
        self._log_c = np.log(rng.standard_gamma(2, shape, np.float32))
        self._beta = rng.random(shape, np.float32)
        self._draws = np.arange(num_samples)
        self._step = max(SHINGLES_PER_STEP, 4 * num_samples)

    def sample(self, elements: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
        """Return one hash per sample, combining the selected element and its quantized log weight."""
        while len(elements) > self._step:
            chunks = (
                slice(start, start + self._step)
                for start in range(0, len(elements), self._step)
            )
            candidates = np.unique(
                [
                    chunk.start + self._winners(elements[chunk], log_weights[chunk])[0]
                    for chunk in chunks
                ]
            )
            elements, log_weights = elements[candidates], log_weights[candidates]
        min_indices, levels = self._winners(elements, log_weights)
        return elements[min_indices] + levels.astype(np.int64).view(np.uint64) * GOLDEN

    def _winners(
        self, elements: np.ndarray, log_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        table_indices = elements.view(np.uint16).reshape(-1, 4) >> (16 - VARIATE_BITS)
        r = self._r.take(table_indices[:, 0], axis=0)
        beta = self._beta.take(table_indices[:, 1], axis=0)
        log_a = self._log_c.take(table_indices[:, 2], axis=0)
        # t = floor(ln w / r + beta) and ln a = ln c - r (t - beta + 1), computed in place.
        t = log_weights[:, None] / r
        np.floor(np.add(t, beta, out=t), out=t)
        beta -= t
        beta -= 1
        log_a += np.multiply(r, beta, out=r)
        min_indices = log_a.argmin(axis=0)
        return min_indices, t[min_indices, self._draws]


def _build_weighted_sets(items: pa.RecordBatch, shingle_words: int) -> WeightedSets:
    """Expand each shingle occurrence into a distinct element, so set intersection yields the minimum of two counts."""
    shingles, counts, offsets = _hash_shingles(items["text"], shingle_words)
    occurrences = (
        np.repeat(shingles, counts)
        + concat_ranges(0, counts).astype(np.uint64) * GOLDEN
    )
    idf = np.repeat(
        flatten_bytes(items["idf"])[0].view(np.float32).astype(np.float64), counts
    )
    return WeightedSets(
        occurrences,
        np.stack([idf, np.ones_like(idf)]),
        sizes_to_offsets(counts)[offsets],
    )
