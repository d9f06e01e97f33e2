"""Line-level deduplication using an exact set-similarity join (PPJoin; Xiao, Wang, Lin and Yu, WWW 2008).

1. Compute corpus-wide word frequencies and sort each line's distinct words from rarest to most frequent.
2. Deduplicate lines with identical word sets, keeping the first occurrence.
3. Bucket each set by its first few words, since similar sets must share one of them (prefix filter). Within a
   bucket, keep only pairs whose sizes allow enough overlap from that word's position onward (length and
   positional filters) and whose parity bitmaps are close enough in Hamming distance.
4. Split the buckets of frequent words on a second word, which similar sets must share at most one position later.
5. Verify the remaining candidates against the original lines.

The filters produce no false negatives. Pairs are generated only inside tasks, in bounded chunks.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.llm.arrays import (
    PORTION_BYTES,
    pack_binary_array,
    run_start_mask,
    flatten_bytes,
    mix64,
    sizes_to_offsets,
    rebatch_by_bytes,
    concat_ranges,
    sorted_unique_per_row,
    iter_chunk_bounds,
    hash_words,
)
from basketwatch.llm.corpus import (
    enrich_documents,
    run_multi_pass,
    sanitize_text,
    remove_lines,
)
from basketwatch.llm.verification import WeightedSets, verify_groups
from basketwatch.operators.components import union_edges
from basketwatch.operators.joins import salted_join
from basketwatch.operators.sieves import bloom_split_by_keys
from basketwatch.operators.tasks import pickle_module_by_value
from basketwatch.sources.workspace import materialize

pickle_module_by_value(__name__)

# Number of hash slots for word counts, which fixes the broadcast size. Collisions overestimate word frequencies.
# That can slow the join but never loses a match, because any consistent word order is correct.
SLOTS = 1 << 20
SLOT_RANGES = 32

# Maps bitmap width (in 64-bit words) to the largest set size it can still distinguish from an unrelated set.
LARGEST_SET = {1: 40, 2: 140, 4: 360, 8: 850, 16: 1_850, 32: math.inf}

ENTRIES_PER_SHARD = 400_000
PREFIX_BYTES_PER_STEP = 1 << 18
PAIRS_PER_STEP = 200_000

# Buckets with more sets than this are split to avoid task skew. A sub-bucket that still exceeds the limit,
# usually a group of near duplicates, skips filtering and is verified in chunks.
HOT_BUCKET = 20_000

# Splitting can square a set's bucket count, so large sets with wider bitmaps go straight to verification instead.
WIDEST_SPLIT = 2

# Floating-point tolerance that keeps integer-valued bounds from rounding the wrong way.
SLACK = 1e-6

SKETCH_SCHEMA = "doc_id long, content long, number long, id long, size long, width long, bitmap binary, prefix binary"


def remove_similar_lines(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove lines from ``text`` whose Jaccard similarity to an earlier line is at least ``threshold``.

    Lines are compared as sets of lowercased words and ordered by ``doc_id``, then line number. The earlier line
    may itself be removed. Adds ``removed_lines`` (zero-based line numbers) and ``n_removed_lines``.

    Returns one row per input row, so empty input gives empty output. Null texts, empty texts and blank lines are
    unchanged, and long texts and lines are never truncated. Rows with the same id and text are treated as one
    document and get the same result. Null ids sort first, and different texts with the same id are ordered by
    hash. Other columns pass through unless their names collide with an added column.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and not above 1")
    key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("content"),
    )
    texts = documents.select(key.alias("key"), sanitize_text())

    def find_removals() -> DataFrame:
        sketches = materialize(_build_line_sketches(texts, threshold))
        sets = materialize(
            sketches.groupBy("id", "size", "width", "bitmap", "prefix").agg(
                F.min("place").alias("place"), F.count("*").alias("copies")
            )
        )
        duplicates = _find_exact_duplicates(sketches, sets).union(
            _find_near_duplicates(sets, texts, threshold)
        )
        return duplicates.groupBy("place.key").agg(
            F.sort_array(F.collect_set("place.number")).alias("numbers")
        )

    removals = run_multi_pass(documents.sparkSession, find_removals)
    columns = {
        "text": remove_lines(F.col("row.text"), F.col("numbers")),
        "removed_lines": F.coalesce("numbers", F.array()),
        "n_removed_lines": F.coalesce(F.array_size("numbers"), F.lit(0)).cast("long"),
    }
    # Use a Bloom filter to avoid shuffling documents with no lines to remove.
    candidates, unchanged = bloom_split_by_keys(
        documents, [key], removals.select("key")
    )
    return enrich_documents(candidates, key, removals, **columns).union(
        enrich_documents(unchanged, key, removals.limit(0), **columns)
    )


def _build_line_sketches(texts: DataFrame, threshold: float) -> DataFrame:
    """Return each line's position (``place``) and the hash (``id``), size, prefix and bitmap of its word set."""
    counts = _count_slots(
        texts.select("text"), "text", lambda batch: hash_words(batch["text"])[0] >> 8
    )
    commonness = np.minimum(6 * np.log2(1 + counts - counts.min()), 255).astype(
        np.uint8
    )
    sketch_fn = partial(
        _sketch_batches,
        commonness=texts.sparkSession.sparkContext.broadcast(commonness),
        threshold=threshold,
    )
    position = F.struct(
        F.struct("doc_id", "content").alias("key"),
        F.col("number").cast("int").alias("number"),
    )
    sketches = texts.select("key.*", "text").mapInArrow(sketch_fn, SKETCH_SCHEMA)
    return sketches.withColumn("place", position).drop("doc_id", "content", "number")


def _find_exact_duplicates(sketches: DataFrame, sets: DataFrame) -> DataFrame:
    first_occurrences = materialize(
        sets.filter("copies > 1").selectExpr("id", "bitmap", "place AS first_place")
    )
    lines = bloom_split_by_keys(
        sketches.select("id", "bitmap", "place"), ["id"], first_occurrences.select("id")
    ).caught
    return (
        salted_join(lines, first_occurrences, ["id", "bitmap"], "place")
        .filter("place <> first_place")
        .select("place")
    )


def _find_near_duplicates(
    sets: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    members = materialize(_find_candidate_groups(sets, threshold))
    candidates = materialize(
        sets.select("id", "size", "place").join(members, "id", "left_semi").distinct()
    )
    lines = texts.select(
        "key", F.posexplode(F.split("text", "\n")).alias("number", "text")
    )
    lines = lines.select(F.struct("key", "number").alias("place"), "text")
    items = materialize(
        bloom_split_by_keys(lines, ["place"], candidates.select("place")).caught.join(
            candidates, "place"
        )
    ).distinct()
    verified = verify_groups(
        members, materialize(items), _build_word_sets, threshold, settled="matched"
    )
    return verified.filter("matched").select("place")


def _find_candidate_groups(sets: DataFrame, threshold: float) -> DataFrame:
    """Return candidate groups as (``leader``, ``id``) rows. Every similar pair shares at least one group."""
    split_mask, num_entries = _find_hot_slots(sets, np.zeros(SLOTS, dtype=bool))
    hot_mask, num_entries = (
        _find_hot_slots(sets, split_mask)
        if split_mask.any()
        else (split_mask, num_entries)
    )
    slot_masks = sets.sparkSession.sparkContext.broadcast((split_mask, hot_mask))
    shard_fn = partial(
        _shard_buckets,
        shards=num_entries // ENTRIES_PER_SHARD + 1,
        marks=slot_masks,
        threshold=threshold,
    )
    sharded = sets.drop("place", "copies").mapInArrow(
        shard_fn, "width long, shard long, entries binary"
    )
    grouped = sharded.groupBy("width", "shard")
    return grouped.applyInArrow(
        lambda shard: _filter_pairs(shard, threshold), "leader long, id long"
    ).distinct()


def _find_hot_slots(sets: DataFrame, split_mask: np.ndarray) -> tuple[np.ndarray, int]:
    """Return a mask of slots with hot buckets and the total entry count, after splitting the ``split_mask`` slots."""
    broadcast_mask = sets.sparkSession.sparkContext.broadcast(split_mask)
    prefixes = sets.select("width", "prefix")
    counts = _count_slots(
        prefixes,
        "prefix",
        lambda batch: _assign_buckets(batch, broadcast_mask.value).bucket,
        PREFIX_BYTES_PER_STEP,
    )
    return counts > np.median(counts) + HOT_BUCKET, int(counts.sum())


def _count_slots(
    df: DataFrame,
    column: str,
    hash_fn: Callable[[pa.RecordBatch], np.ndarray],
    batch_bytes: int = PORTION_BYTES,
) -> np.ndarray:
    """How many of all the hashes fall into each slot. The tasks' tables are added up range by range."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in rebatch_by_bytes(batches, column, batch_bytes):
            np.add.at(counts, (hash_fn(batch) % SLOTS).astype(np.int64), 1)
        if counts.any():
            offsets = np.arange(SLOT_RANGES + 1) * (SLOTS // SLOT_RANGES)
            yield pa.record_batch(
                {
                    "part": np.arange(SLOT_RANGES),
                    "counts": pack_binary_array(counts, offsets),
                }
            )

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                sums[part] = sums.get(part, 0) + np.frombuffer(
                    counts.as_buffer(), np.int64
                )
        for part, counts in sums.items():
            yield pa.record_batch({"part": [part], "counts": [counts.tobytes()]})

    schema = "part long, counts binary"
    totals = np.zeros((SLOT_RANGES, SLOTS // SLOT_RANGES), np.int64)
    for part, counts in (
        df.mapInArrow(count_partition, schema)
        .repartition("part")
        .mapInArrow(merge_counts, schema)
        .collect()
    ):
        totals[part] = np.frombuffer(counts, np.int64)
    return totals.ravel()


def _sketch_batches(
    batches: Iterable[pa.RecordBatch], commonness: Broadcast, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Sketch each line at the bitmap width for its own size and at the widths of any larger sets it could match."""
    for batch in rebatch_by_bytes(batches, "text"):
        lines = pc.split_pattern(batch["text"], "\n")
        line_counts = lines.value_lengths().to_numpy()
        doc_indices = np.repeat(np.arange(len(batch)), line_counts)
        line_numbers = concat_ranges(0, line_counts)
        hashes, offsets = hash_words(lines.flatten())
        hashes >>= 8
        frequency_bins = commonness.value[(hashes % SLOTS).astype(np.int64)].astype(
            np.uint64
        )
        words, _, offsets = sorted_unique_per_row(
            (frequency_bins << 56) | hashes, offsets
        )
        all_sizes, prev_max_size = np.diff(offsets), 0
        for width, max_size in LARGEST_SET.items():
            selected = np.flatnonzero(
                (all_sizes <= max_size)
                & (all_sizes / threshold + SLACK >= prev_max_size + 1)
            )
            sizes = all_sizes[selected]
            selected_words = words[concat_ranges(offsets[selected], sizes)]
            starts = sizes_to_offsets(sizes)[:-1]
            # A set included only to match larger sets needs more overlap, so its prefix is shorter.
            min_overlap = (
                np.where(
                    sizes > prev_max_size, threshold, 2 * threshold / (1 + threshold)
                )
                * sizes
            )
            prefix_sizes = (
                sizes + 1 - np.ceil(min_overlap - SLACK).astype(np.int64).clip(1)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices[selected]),
                    "content": batch["content"].take(doc_indices[selected]),
                    "number": line_numbers[selected],
                    "id": np.add.reduceat(mix64(selected_words), starts).view(np.int64),
                    "size": sizes,
                    "width": np.full(len(sizes), width),
                    "bitmap": pack_binary_array(
                        _build_parity_bitmaps(selected_words, sizes, width),
                        np.arange(len(sizes) + 1),
                    ),
                    "prefix": _build_prefixes(
                        selected_words, sizes, prefix_sizes, width
                    ),
                }
            )
            prev_max_size = max_size


def _build_prefixes(
    words: np.ndarray, sizes: np.ndarray, prefix_sizes: np.ndarray, width: int
) -> pa.Array:
    """Pack each set's prefix plus the next word (0 if there is none), salting the word hashes with ``width``."""
    offsets = sizes_to_offsets(sizes)
    padded_words = np.insert((words + width).astype(np.uint32), offsets[1:], 0)
    starts = offsets[:-1] + np.arange(len(sizes))
    return pack_binary_array(
        padded_words[concat_ranges(starts, prefix_sizes + 1)],
        sizes_to_offsets(prefix_sizes + 1),
    )


def _build_parity_bitmaps(
    words: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Build bitmaps by flipping one bit per word, so Hamming distance is a lower bound on the words that differ."""
    bitmaps = np.zeros(len(sizes) * width, np.uint64)
    indices = np.repeat(np.arange(len(sizes)) * width, sizes) + (
        (words >> 38) & (width - 1)
    ).astype(np.int64)
    np.bitwise_xor.at(bitmaps, indices, np.uint64(1) << ((words >> 32) & 63))
    return bitmaps.reshape(-1, width)


class _BucketAssignments(NamedTuple):
    """Set-to-bucket assignments, each derived from one prefix ``word``."""

    row: np.ndarray
    word: np.ndarray
    bucket: np.ndarray
    # Minimum number of this set's words missing from another set, if this is their first shared bucket.
    skipped: np.ndarray


def _assign_buckets(sets: pa.RecordBatch, split_mask: np.ndarray) -> _BucketAssignments:
    """Assign each set to one bucket per prefix word, or one per (word, later word) pair if that bucket is split."""
    data, byte_offsets = flatten_bytes(sets["prefix"])
    words = data.view(np.uint32)
    offsets = byte_offsets // 4
    prefix_sizes = np.diff(offsets) - 1
    rows, first_indices = np.repeat(np.arange(len(sets)), prefix_sizes), concat_ranges(
        offsets[:-1], prefix_sizes
    )
    is_split = split_mask[words[first_indices] % SLOTS] & (
        sets["width"].to_numpy()[rows] <= WIDEST_SPLIT
    )

    counts = np.where(is_split, offsets[rows + 1] - first_indices - 1, 1)
    rows, word, is_split = (
        np.repeat(values, counts) for values in (rows, words[first_indices], is_split)
    )
    second_indices = concat_ranges(first_indices + 1, counts)
    bucket = word.copy()
    bucket[is_split] = (
        mix64(
            (word[is_split].astype(np.uint64) << 32) | words[second_indices[is_split]]
        )
        >> 32
    )
    return _BucketAssignments(rows, word, bucket, second_indices - 1 - offsets[rows])


def _entry_dtype(width: int) -> np.dtype:
    """Return the bucket entry dtype. ``reach`` is the largest set size it can match if no earlier bucket is shared."""
    return np.dtype(
        [
            ("bucket", "u4"),
            ("size", "u4"),
            ("reach", "u4"),
            ("id", "i8"),
            ("bitmap", "u8", (width,)),
        ]
    )


def _shard_buckets(
    batches: Iterable[pa.RecordBatch], shards: int, marks: Broadcast, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Assign each bucket to a shard. A word's hot sub-buckets are merged and spread across negative shard ids."""
    split_mask, hot_mask = marks.value
    for batch in rebatch_by_bytes(batches, "prefix", PREFIX_BYTES_PER_STEP):
        for width in pc.unique(batch["width"]).to_pylist():
            sets = batch.filter(pc.equal(batch["width"], width))
            assignments = _assign_buckets(sets, split_mask)
            sizes = sets["size"].to_numpy()[assignments.row]
            is_hot = hot_mask[assignments.bucket % SLOTS]

            entries = np.empty(len(sizes), _entry_dtype(width))
            entries["bucket"], entries["size"] = (
                np.where(is_hot, assignments.word, assignments.bucket),
                sizes,
            )
            entries["reach"] = (
                (sizes - assignments.skipped) * (1 + threshold) / threshold
                - sizes
                + SLACK
            )
            entries["id"] = sets["id"].to_numpy()[assignments.row]
            entries["bitmap"] = (
                flatten_bytes(sets["bitmap"])[0]
                .view(np.uint64)
                .reshape(-1, width)
                .take(assignments.row, 0)
            )

            keep_mask = ~is_hot
            keep_mask[is_hot] = run_start_mask(
                assignments.row[is_hot]
            ) | run_start_mask(assignments.word[is_hot])
            shard = np.where(
                is_hot,
                -1 - entries["id"] % shards,
                entries["bucket"].astype(np.int64) % shards,
            )
            order = np.flatnonzero(keep_mask)[np.argsort(shard[keep_mask])]
            offsets = np.append(
                np.flatnonzero(run_start_mask(shard[order])), len(order)
            )
            yield pa.record_batch(
                {
                    "width": np.full(len(offsets) - 1, width),
                    "shard": shard[order[offsets[:-1]]],
                    "entries": pack_binary_array(entries.take(order), offsets),
                }
            )


def _filter_pairs(shard: pa.Table, threshold: float) -> pa.Table:
    """Group each bucket's sets into the connected components of the pairs that pass the filters."""
    width = shard["width"][0].as_py()
    entries = flatten_bytes(shard["entries"])[0].view(_entry_dtype(width))
    if shard["shard"][0].as_py() < 0:
        return pa.table(
            {"leader": entries["bucket"].astype(np.int64), "id": entries["id"].copy()}
        )

    keys = (entries["bucket"].astype(np.uint64) << 32) | entries["size"]
    order = np.argsort(keys)
    keys = keys[order]
    ids = entries["id"][order]
    bitmaps = entries["bitmap"][order]
    sizes, max_match_sizes = (
        entries[field][order].astype(np.uint64) for field in ("size", "reach")
    )
    pair_counts = (
        np.searchsorted(keys, keys - sizes + max_match_sizes, "right")
        - np.arange(1, len(keys) + 1)
    ).clip(0)
    tolerance = sizes * (1 - threshold) / (1 + threshold) + SLACK

    roots = np.arange(len(keys))
    for start, stop in iter_chunk_bounds(pair_counts, PAIRS_PER_STEP):
        rows = np.arange(start, stop)
        counts = pair_counts[start:stop]
        smaller = np.repeat(rows, counts)
        larger = concat_ranges(rows + 1, counts)
        hamming_distances = np.bitwise_count(
            bitmaps.take(smaller, 0) ^ bitmaps.take(larger, 0)
        ) @ np.ones(width, np.float32)
        candidates = np.flatnonzero(
            hamming_distances <= tolerance[smaller] + tolerance[larger]
        )
        candidates = candidates[
            sizes[smaller[candidates]] <= max_match_sizes[larger[candidates]]
        ]
        union_edges(roots, smaller[candidates], larger[candidates])

    leaders = ids.copy()
    np.minimum.at(leaders, roots, ids)
    is_grouped = np.bincount(roots)[roots] > 1
    return pa.table({"leader": leaders[roots[is_grouped]], "id": ids[is_grouped]})


def _build_word_sets(items: pa.RecordBatch) -> WeightedSets:
    words, _, offsets = sorted_unique_per_row(*hash_words(items["text"]))
    return WeightedSets(words, np.ones(len(words)), offsets)
