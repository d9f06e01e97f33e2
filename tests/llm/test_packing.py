import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketwatch.llm import jobs, lexicon, packing
from basketwatch.llm.corpus import resolve_tokenizer_path
from basketwatch.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from tests.builders import load
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text


def expected_pieces(
    rows, window: int, tokenizer_name: str = jobs.PACKING_TOKENIZER
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    pieces = []
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        pieces += [
            (doc_id, start, token_ids[start : start + window].tobytes(), len(token_ids))
            for start in range(0, len(token_ids), window)
        ]
    return pieces


def sequence_lengths(pieces) -> dict[int, int]:
    lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        pieces, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return lengths


@pytest.mark.parametrize("window", [1, 7, 64, 100])
def test_best_fit_decreasing_matches_brute_force(window):
    lengths = random.Random(window).choices(range(1, window + 1), k=400)
    bin_ids, offsets = best_fit_decreasing(lengths, window)
    bin_loads = defaultdict(int)
    for piece in sorted(range(400), key=lambda piece: -lengths[piece]):
        best_fit_load = max(
            (used for used in bin_loads.values() if used + lengths[piece] <= window),
            default=0,
        )
        assert offsets[piece] == bin_loads[bin_ids[piece]] == best_fit_load
        bin_loads[bin_ids[piece]] += lengths[piece]


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_every_token_is_packed_exactly_once(frame, monkeypatch, name):
    monkeypatch.setattr(packing, "POOL_BYTES", 60_000)
    monkeypatch.setattr(lexicon, "LEXICON_BYTES", 500)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30_000), " a" * 63, " a" * 64]),
        (3, "one"),
        (None, "no id"),
    ]
    documents_df = frame(
        [(*row, "x", "y") for row in rows],
        "doc_id long, text string, pool string, ids string",
    )
    pieces = pack_documents(
        documents_df, resolve_tokenizer_path(name), window=64
    ).toArrow()
    assert_rows_equal(
        collect_sorted_rows(pieces, "doc_id", "start", "ids", "doc_tokens"),
        expected_pieces(rows, 64, name),
    )
    assert max(sequence_lengths(pieces).values()) == 64


@pytest.mark.parametrize("repeated", [(7, generate_text(7, 50)), (None, None)])
def test_duplicate_rows_are_distributed_across_pools(frame, monkeypatch, repeated):
    monkeypatch.setattr(packing, "POOL_BYTES", 4_000)
    rows = [repeated] * 501 + [
        (doc_id, generate_text(doc_id, 50)) for doc_id in range(10, 200)
    ]
    pieces = pack_documents(
        frame(rows), resolve_tokenizer_path(jobs.PACKING_TOKENIZER), window=512
    ).toArrow()
    assert_rows_equal(
        collect_sorted_rows(pieces, "doc_id", "start", "ids", "doc_tokens"),
        expected_pieces(rows, 512),
    )
    assert max(sequence_lengths(pieces).values()) <= 512

    assignments = collect_sorted_rows(pieces, "doc_id", "sequence_id")
    duplicates_per_pool = Counter(
        sequence_id >> 32
        for doc_id, sequence_id in assignments
        if doc_id == repeated[0]
    )
    assert (
        max(duplicates_per_pool.values()) * (len(repeated[1] or "") + packing.ROW_BYTES)
        <= 4_000
    )


def test_sequences_are_padded_unless_length_is_power_of_two(frame):
    pieces_df = pack_documents(
        frame([(1, " a" * 12), (2, " a" * 7), (3, "")]),
        resolve_tokenizer_path(jobs.PACKING_TOKENIZER),
        16,
    )
    sequence_rows = assemble_sequences(pieces_df, 16).collect()
    sequences = {
        row.n_tokens: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    assert sequences == {14: [257] * 12 + [1, 1, 0, 0], 8: [257] * 7 + [1]}


def test_empty_input_returns_no_rows(frame):
    assert pack_documents(
        frame([]), resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
    ).isEmpty()


def test_job_achieves_high_packing_efficiency(spark, small_data_dir):
    rows = [(row["doc_id"], row["text"]) for row in load(small_data_dir, "documents")]
    expected = [
        (doc_id, start, zlib.crc32(token_bytes), doc_tokens)
        for doc_id, start, token_bytes, doc_tokens in expected_pieces(rows, 2_048)
    ]
    pieces = jobs.packed_pieces(spark, small_data_dir).toArrow()
    assert_rows_equal(
        collect_sorted_rows(pieces, "doc_id", "start", "ids_crc32", "doc_tokens"),
        expected,
    )
    assert 0.98 * 2_048 < np.mean([*sequence_lengths(pieces).values()]) <= 2_048
