"""Byte-level BPE in Spark expressions: merges fold over each word's bytes, using ranks embedded as a plan literal.

Each task dictionary-encodes its texts, runs BPE only on unseen words, and expands the dictionary codes into token
ids. There is no shuffle, so the work scales linearly with the corpus and frequent words cannot become hot keys.
"""

import base64
import json
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from basketwatch.llm.arrays import (
    pack_binary_array,
    run_start_mask,
    flatten_bytes,
    rebatch_by_bytes,
)
from basketwatch.llm.corpus import let, sanitize_text
from basketwatch.llm.lexicon import Lexicon, WordTokenTable, pretokenize
from basketwatch.operators.sizing import estimate_size_bytes
from basketwatch.operators.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# The GPT-2 pre-tokenization pattern. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Small partitions are coalesced up to this size, because every task has to re-encode the common words.
TASK_BYTES = 128 << 20
PORTION_BYTES = 4 << 20
WORDS_PER_ROW = 2_000

# Sentinels: the rank of an adjacent pair that is not in the vocabulary, and the marker for a fully merged word.
NO_MERGE = (1 << 31) - 1
FINISHED = -1

# Above this many parts, it is faster to apply all merges of the same rank in one step.
LONG_WORD = 256

# Each task emits two kinds of rows: new words with codes starting at ``first_code``, then the texts that use them.
CODED = pa.schema(
    {
        "doc_id": pa.int64(),
        "codes": pa.binary(),
        "first_code": pa.int64(),
        "words": pa.list_(pa.list_(pa.string())),
    }
)


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    fields = Path(path).read_bytes().split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2], strict=True)
    }


def encode_documents(documents: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Tokenize ``text`` without truncation or special tokens, returning ``doc_id`` and token ``ids``.

    Null or empty text yields no ids. Each input row produces one output row, including duplicates and rows with a
    null id; empty input produces empty output. Ties in rank merge the leftmost pair first. Texts and words may have
    any length; the cost per word is its length times its number of distinct merges. Other columns are ignored.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("Every single byte needs a rank")
    texts = documents.select(F.col("doc_id").cast("long"), sanitize_text())
    n_tasks = max(
        estimate_size_bytes(documents) // TASK_BYTES + 1,
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    dict_encoded = texts.coalesce(min(n_tasks, np.iinfo(np.int32).max)).mapInArrow(
        _dictionary_encode_texts, from_arrow_schema(CODED)
    )

    def encode_words(rank_map: Column) -> Column:
        def encode_matches(matches: Column) -> Column:
            return F.flatten(
                F.transform(
                    matches.cast("array<binary>"),
                    lambda word: _BytePairMerger(word, rank_map).ids(),
                )
            )

        return F.transform("words", encode_matches)

    tokenized = dict_encoded.withColumn("words", let(_rank_map(ranks), encode_words))
    return tokenized.mapInArrow(_expand_codes_to_tokens, "doc_id long, ids array<int>")


def decode(ids: Column, ranks: Mapping[bytes, int]) -> Column:
    """Decode token ids to bytes. Null input returns null; null or unknown ids are skipped."""
    tokens_by_id = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens_by_id[rank] = base64.b64encode(token).decode()
    # Spark can join strings in one step, but not binaries. The bytes are preserved even for partial UTF-8 characters.
    vocab = F.from_json(F.lit(json.dumps(tokens_by_id)), "array<binary>").cast(
        "array<string>"
    )
    return F.array_join(
        F.transform(ids, lambda token_id: F.get(vocab, token_id)), ""
    ).cast("binary")


def _rank_map(ranks: Mapping[bytes, int]) -> Column:
    """Build a literal rank lookup, hash-bucketed into small maps because Spark map lookups are linear scans."""
    buckets = [{} for _ in range(len(ranks) // 2)]
    for token, rank in ranks.items():
        buckets[zlib.crc32(token) % len(buckets)][token.hex().upper()] = rank
    return F.from_json(
        F.lit(json.dumps(buckets, separators=",:")), "array<map<string, int>>"
    )


class _BytePairMerger:
    """Merges a word's bytes into tokens, lowest-ranked pair first, until no adjacent pair is in the vocabulary.

    The state holds one long per part, plus one for the end of the word. The high 32 bits are the rank of merging the
    part with the next and the low 32 bits are its start offset, so the minimum value identifies the next merge.
    """

    def __init__(self, word: Column, rank_map: Column):
        self._word = word
        self._length = F.length(word)
        self._rank_map = rank_map

    def ids(self) -> Column:
        def init_part(start: Column) -> Column:
            return _pack_part(
                start,
                F.when(
                    start + 2 <= self._length,
                    self._rank(self._word.substr(start + 1, F.lit(2))),
                ),
            )

        byte_parts = F.transform(F.sequence(F.lit(0), self._length), init_part)
        state = F.aggregate(
            F.array_repeat(F.lit(0), self._length),
            byte_parts,
            lambda parts, _: self._step(parts),
        )
        token_ids = F.slice(state, 2, self._length).cast("array<int>")
        return let(
            self._rank(self._word),
            lambda rank: F.when(rank.isNull(), token_ids).otherwise(F.array(rank)),
        )

    def _step(self, parts: Column) -> Column:
        """Apply the next merge. If none remains, the state becomes ``FINISHED`` followed by the token ids."""

        def merge_or_finish(index: Column) -> Column:
            rank = F.shiftright(parts[index], 32)
            use_bulk_merge = (F.size(parts) > LONG_WORD) & self._keeps_its_turn(
                parts, rank
            )
            return (
                F.when(
                    rank == NO_MERGE,
                    F.transform(
                        parts, lambda _, position: self._id_before(parts, position)
                    ),
                )
                .when(use_bulk_merge, self._merge_every(parts, rank))
                .otherwise(self._merge_at(parts, index))
            )

        merge_index = (F.array_position(parts, F.array_min(parts)) - 1).cast("int")
        return F.when(parts[0] == FINISHED, parts).otherwise(
            let(merge_index, merge_or_finish)
        )

    def _merge_at(self, parts: Column, index: Column) -> Column:
        """Merge the pair at ``index``. Unique start offsets allow removal by value, which is cheaper than slicing."""

        def update_rank(remaining: Column, first: Column) -> Column:
            updated_part = _pack_part(
                _part_start(parts, first), self._span(parts, first, 3)
            )
            return F.array_insert(
                F.array_remove(remaining, parts[first]), first + 1, updated_part
            )

        merged = update_rank(F.array_remove(parts, parts[index + 1]), index)
        return F.when(index == 0, merged).otherwise(update_rank(merged, index - 1))

    def _keeps_its_turn(self, parts: Column, rank: Column) -> Column:
        """Check that no merge of this rank can create a lower-ranked pair, which would have to merge first."""

        def creates_lower_rank(part: Column, index: Column) -> Column:
            new_rank = F.least(
                self._span(parts, index - 1, 3),
                self._span(parts, index, 3),
                self._span(parts, index, 4),
            )
            return (F.shiftright(part, 32) == rank) & (new_rank < rank)

        return F.size(F.filter(parts, creates_lower_rank)) == 0

    def _merge_every(self, parts: Column, rank: Column) -> Column:
        """Apply all merges of one rank left to right, avoiding a step per merge in long runs of one character."""

        def has_rank(part: Column) -> Column:
            return F.shiftright(part, 32) == rank

        def update_ranks(merged: Column) -> Column:
            def update_rank(part: Column, index: Column) -> Column:
                affected = has_rank(part) | has_rank(F.get(merged, index + 1))
                return F.when(
                    affected,
                    _pack_part(
                        _part_start(merged, index), self._span(merged, index, 2)
                    ),
                ).otherwise(part)

            return F.transform(merged, update_rank)

        merge_flags = F.array_join(
            F.transform(parts, lambda part: F.when(has_rank(part), "d").otherwise("-")),
            "",
        )
        drop_flags = F.split(F.regexp_replace(merge_flags, "d.", "-a"), "")
        return let(
            let(
                drop_flags,
                lambda flags: F.filter(parts, lambda _, index: flags[index] != "a"),
            ),
            update_ranks,
        )

    def _id_before(self, parts: Column, index: Column) -> Column:
        return (
            F.when(index == 0, FINISHED)
            .otherwise(self._span(parts, index - 1, 1))
            .cast("long")
        )

    def _span(self, parts: Column, first: Column, count: int) -> Column:
        """Return the rank of ``count`` concatenated parts, or null if out of vocabulary or out of bounds."""
        start = _part_start(parts, first)
        stop = _part_start(parts, first + count)
        return let(self._word.substr(start + 1, stop - start), self._rank)

    def _rank(self, piece: Column) -> Column:
        return F.try_element_at(
            self._rank_map[(F.crc32(piece) % F.size(self._rank_map)).cast("int")],
            F.hex(piece),
        )


def _pack_part(start: Column, rank: Column) -> Column:
    return F.shiftleft(F.coalesce(rank, F.lit(NO_MERGE)).cast("long"), 32) + start


def _part_start(parts: Column, index: Column) -> Column:
    return F.get(parts, index).bitwiseAND(0xFFFFFFFF).cast("int")


def _dictionary_encode_texts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    lexicon = Lexicon()
    find_matches = regex.compile(SPLIT_PATTERN).findall
    for batch in rebatch_by_bytes(batches, "text", PORTION_BYTES):
        words, offsets = pretokenize(batch["text"])
        codes, first_code, new_words = lexicon.number(words)
        for start in range(0, len(new_words) or 1, WORDS_PER_ROW):
            word_matches = [
                find_matches(word)
                for word in new_words.slice(start, WORDS_PER_ROW).to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(
                [{"first_code": first_code + start, "words": word_matches}], CODED
            )
        null_columns = [
            pa.nulls(len(batch), CODED.field(name).type)
            for name in ("first_code", "words")
        ]
        yield pa.record_batch(
            [batch["doc_id"], pack_binary_array(codes, offsets), *null_columns], CODED
        )


def _expand_codes_to_tokens(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    token_table = WordTokenTable()
    for batch in batches:
        is_text = batch["codes"].is_valid().to_numpy(zero_copy_only=False)
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(is_text)), len(batch)]
        ):
            rows = batch.slice(start, stop - start)
            if is_text[start]:
                codes, offsets = flatten_bytes(rows["codes"])
                ids, offsets = token_table.spell(codes.view(np.int32), offsets // 4)
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "ids": pa.ListArray.from_arrays(offsets, ids),
                    }
                )
            else:
                for first_code, word_tokens in zip(
                    rows["first_code"].to_pylist(), rows["words"]
                ):
                    token_table.add(first_code, word_tokens.values)
