"""Pack documents into training sequences using best-fit decreasing (Ding et al., ICML 2024).

Documents are hash-partitioned into pools of bounded size, and each pool is tokenized and packed by one task. A few
thousand documents per pool are enough to eliminate almost all padding. The output is independent of input order and
partitioning, so task retries are deterministic.
"""

import json
import math
import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketwatch.llm.arrays import pack_binary_array, sizes_to_offsets, concat_ranges
from basketwatch.llm.corpus import sanitize_text
from basketwatch.llm.lexicon import Lexicon, WordTokenTable, pretokenize
from basketwatch.operators.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

POOL_BYTES = 6 << 20

# Fixed per-row overhead, which caps a pool's row count even when its documents are empty.
ROW_BYTES = 32

WORDS_PER_CALL = 4_096
ID_BYTES = 4

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    documents: DataFrame,
    tokenizer_path: Path | str,
    window: int = 2_048,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and pack into sequences of at most ``window`` tokens.

    Only documents longer than the context window are split, into full windows plus a remainder. Returns one row per
    piece: ``doc_id``, ``start`` (within the document), ``length``, ``ids`` (little-endian uint32 token ids),
    ``doc_tokens``, ``sequence_id`` (unique but not consecutive) and ``offset`` (within the sequence).

    Null or empty text produces only ``end_id``, and special-token strings are encoded as ordinary text. Every row is
    packed, including rows with a null id and any number of duplicates. Pieces of equal length are placed in
    ``doc_id`` order. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    pools = _assign_pools(
        documents.select(F.col("doc_id").cast("long"), sanitize_text())
    ).groupBy("pool")
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    return pools.applyInArrow(
        lambda table: _pack_pool(table, tokenizer_bc, window, end_id), PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2_048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence: ``sequence_id``, ``n_tokens`` and ``ids``.

    Sequences are padded to ``window`` unless their length is a power of two.
    """
    sorted_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(sorted_ids, F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
    )
    padded = F.rpad(
        "ids", window * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded)
    )


def best_fit_decreasing(
    lengths: Sequence[int], window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece, longest first, to the fullest bin it fits in. Return the bin ids and offsets."""
    bin_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    open_bins, n_bins = CapacitySegmentTree(window), 0
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        bin_id, capacity = open_bins.take_tightest(lengths[piece]) or (n_bins, window)
        n_bins = max(n_bins, bin_id + 1)
        bin_ids[piece], offsets[piece] = bin_id, window - capacity
        if capacity > lengths[piece]:
            open_bins.put(bin_id, capacity - lengths[piece])
    return bin_ids, offsets


class CapacitySegmentTree:
    """Segment tree with one leaf per remaining capacity. Each node stores the largest available in its subtree."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._with_room = [[] for _ in range(window + 1)]

    def put(self, number: int, capacity: int) -> None:
        self._with_room[capacity].append(number)
        self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` and return its id and remaining capacity, or None if no bin fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        capacity = node - self._leaves
        bin_id = self._with_room[capacity].pop()
        self._refresh(capacity)
        return bin_id, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = capacity if self._with_room[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


class _CachingTokenizer:
    """Tokenizer with a per-word cache. Falls back to whole texts unless it pre-tokenizes like plain byte-level BPE."""

    def __init__(self, definition: str):
        # Each task has one core, and every extra thread would hold its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        byte_level_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        self._by_words = (
            byte_level_config.items() <= (config["pre_tokenizer"] or {}).items()
            and config["normalizer"] is None
            and all(token["special"] for token in config["added_tokens"])
        )
        self._lexicon = Lexicon()
        self._spellings = WordTokenTable()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = (
            pretokenize(texts) if self._by_words else (texts, np.arange(len(texts) + 1))
        )
        codes, first_code, new_words = self._lexicon.number(words)
        for start in range(0, len(new_words) or 1, WORDS_PER_CALL):
            batch = new_words.slice(start, WORDS_PER_CALL).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            self._spellings.add(
                first_code + start,
                pa.array([enc.ids for enc in encodings], pa.list_(pa.uint32())),
            )
        return self._spellings.spell(codes, offsets)


def _assign_pools(texts: DataFrame) -> DataFrame:
    """Assign each row a ``pool`` and a ``copies`` count. Duplicates that exceed one pool overflow into the next."""
    row_size = F.octet_length("text") + ROW_BYTES
    max_copies = F.greatest(F.floor(POOL_BYTES / row_size), F.lit(1))
    hashed = texts.withColumns(
        {
            "draw": F.xxhash64("doc_id", "text"),
            "weight": row_size,
            "per_pool": max_copies,
        }
    )
    copy_counts = hashed.groupBy("draw", "weight", "per_pool").count()
    corpus_bytes, has_overflow = copy_counts.selectExpr(
        "coalesce(sum(weight * count), 1)", "any(count > per_pool)"
    ).first()
    n_pools = math.ceil(corpus_bytes / POOL_BYTES)
    # Grouping on the full text costs another shuffle, and without overflow it would not change any pool.
    if not has_overflow:
        return hashed.selectExpr(
            "doc_id", "text", f"pmod(draw, {n_pools}) AS pool", "1L AS copies"
        )
    row_counts = hashed.groupBy(hashed.columns).count()
    return row_counts.selectExpr(
        "*", "posexplode(sequence(0L, count - 1, per_pool)) AS (step, placed)"
    ).selectExpr(
        "doc_id",
        "text",
        f"(pmod(draw, {n_pools}) + step) % {n_pools} AS pool",
        "least(count - placed, per_pool) AS copies",
    )


def _pack_pool(
    table: pa.Table, tokenizer_bc: Broadcast, window: int, end_id: int
) -> pa.Table:
    order = pc.sort_indices(
        table, [("doc_id", "ascending"), ("text", "ascending")]
    ).to_numpy()
    table = table.take(np.repeat(order, table["copies"].to_numpy()[order]))
    # Python workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    encoder = tokenizer_bc.value.pop("encoder", None) or _CachingTokenizer(
        tokenizer_bc.value["definition"]
    )
    ids, offsets = encoder.encode(table["text"].combine_chunks())
    tokenizer_bc.value["encoder"] = encoder
    pa.default_memory_pool().release_unused()

    doc_tokens = np.diff(offsets) + 1
    piece_counts = -(-doc_tokens // window)
    doc_index = np.repeat(np.arange(len(table)), piece_counts)
    start = concat_ranges(0, piece_counts) * window
    length = np.minimum(doc_tokens[doc_index] - start, window)
    sequence_index, offset = best_fit_decreasing(length.tolist(), window)
    return pa.table(
        {
            "doc_id": table["doc_id"].take(doc_index),
            "start": start,
            "length": length,
            "ids": pack_binary_array(
                np.insert(ids, offsets[1:], end_id).astype("<u4"),
                sizes_to_offsets(length),
            ),
            "doc_tokens": doc_tokens[doc_index],
            "sequence_id": (table["pool"][0].as_py() << 32) + sequence_index,
            "offset": offset,
        }
    )
