import hashlib
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from basketwatch.llm import byte_pairs, jobs, lexicon
from basketwatch.llm.byte_pairs import (
    SPLIT_PATTERN,
    decode,
    encode_documents,
    read_ranks,
)
from basketwatch.llm.corpus import resolve_tokenizer_path
from tests.builders import load
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return read_ranks(resolve_tokenizer_path(jobs.MULTILINGUAL_RANKS))


def make_reference_encoder(ranks: dict[bytes, int]):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_round_trip(documents_df, rows, ranks) -> None:
    encoded_df = encode_documents(documents_df, ranks)
    reference_encode = make_reference_encoder(ranks)
    assert_rows_equal(
        collect_sorted_rows(
            encoded_df.withColumn("decoded", decode(F.col("ids"), ranks))
        ),
        [
            (doc_id, reference_encode(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(frame, monkeypatch, ranks):
    monkeypatch.setattr(byte_pairs, "PORTION_BYTES", 50)
    monkeypatch.setattr(lexicon, "LEXICON_BYTES", 200)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 3_000) * 40,
        "a" * 100_001,
        " " * 30_000 + "x",
        "中文" * 5_000,
        "ab" * 20_000,
    ]
    rows = [
        *enumerate([*texts, generate_text(2, 1_000).replace(" ", "")]),
        (3, "one"),
        (None, "no id"),
    ]
    documents_df = frame(
        [(*row, "x", "y") for row in rows],
        "doc_id long, text string, ids string, words string",
    )
    assert_round_trip(documents_df, rows, ranks)


def test_encoding_respects_arbitrary_merge_ranks(frame):
    rng = random.Random(3)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randrange(2, 7))).encode() for _ in range(60)}
    )
    rng.shuffle(tokens)
    rows = [(n, "".join(rng.choices("aab", k=1 + n % 90))) for n in range(600)]
    assert_round_trip(
        frame(rows),
        rows,
        SINGLE_BYTE_RANKS | {token: 256 + n for n, token in enumerate(tokens)},
    )


def test_decode_skips_unknown_token_ids(frame):
    token_ids_df = frame(
        [(1, [104, -1, None, 999, 105]), (2, None)], "n int, ids array<int>"
    )
    assert collect_sorted_rows(
        token_ids_df.select("n", decode(F.col("ids"), SINGLE_BYTE_RANKS).alias("bytes"))
    ) == [(1, b"hi"), (2, None)]


def test_encode_accepts_empty_input_and_rejects_missing_byte_ranks(frame):
    assert encode_documents(frame([]), SINGLE_BYTE_RANKS).isEmpty()
    with pytest.raises(ValueError, match="single byte"):
        encode_documents(frame([]), {b"a": 0})


def test_job_digests_match_tiktoken(spark, small_data_dir, ranks):
    reference_encode = make_reference_encoder(ranks)
    expected = []
    for row in load(small_data_dir, "documents"):
        token_ids = reference_encode(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), row["text"])
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert_rows_equal(
        collect_sorted_rows(jobs.byte_pair_round_trip(spark, small_data_dir)), expected
    )
