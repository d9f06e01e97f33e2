import pytest

import corpus_pipeline
from basketwatch.llm.corpus import TABLE_SCHEMAS
from tests.compare import collect_sorted_rows
from tests.llm.samples import replace_random_words, generate_text

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_each_stage_filters_expected_documents(spark, frame, tmp_path):
    def wrap_text(text: str, words_per_line: int) -> str:
        words = text.split()
        return "\n".join(
            " ".join(words[start : start + words_per_line])
            for start in range(0, len(words), words_per_line)
        )

    clean_texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(10)}
    texts = {doc_id: f"{text}\nShare this page" for doc_id, text in clean_texts.items()}
    texts |= {20: "too short", 21: None, 22: "again and " * 40}
    texts |= {
        30: " ".join(map(str, range(1_000, 1_050))),
        31: generate_text(31, 50, "абвгдеж"),
    }
    texts |= {
        40: f"{replace_random_words(clean_texts[1], 1, 5)}\n{generate_text(40, 30)}",
        41: clean_texts[2],
    }
    texts |= {50: wrap_text(replace_random_words(clean_texts[3], 1, 1), 20)}
    rows = [
        (doc_id, text, None if doc_id == 31 else "xx", "site", 0)
        for doc_id, text in texts.items()
    ]
    frame(rows, TABLE_SCHEMAS["documents"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    retained_df = frame((clean_texts | {40: generate_text(40, 30)}).items())
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path))
    ) == collect_sorted_rows(corpus_pipeline.pack(spark, retained_df, ""))


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("quality_rules", [1, 1, 4, None]),
        ("language_id", [1, 1, 4, None]),
        ("line_dedup", [1, 1, 4, None]),
        ("near_dedup", [1, 2, 4]),
        ("packing", [1, 1, 2, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, frame, name, staying):
    texts = [
        (1, generate_text(1, 40)),
        (1, generate_text(1, 40)),
        (2, None),
        (3, ""),
        (4, generate_text(4, 30_000)),
        (None, generate_text(5, 40)),
    ]
    rows = [(doc_id, text, None, None, None, "x", "y", "z") for doc_id, text in texts]
    documents_df = frame(
        rows, f"{TABLE_SCHEMAS['documents']}, kept string, score string, key string"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, documents_df, "")
    if name == "packing":
        result_df = result_df.filter("start = 0")
    else:
        assert result_df.columns == COLUMNS
    assert [doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")] == staying


def test_empty_input_returns_no_rows(spark, frame, tmp_path):
    frame([], TABLE_SCHEMAS["documents"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
