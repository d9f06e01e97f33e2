import pytest

from basketwatch.operators import sieves
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize(("words", "caught_rows"), [(sieves.WORDS, 602), (1, 2_302)])
def test_bloom_filter_flags_all_duplicates_even_when_saturated(
    spark, tiny_shards, monkeypatch, words, caught_rows
):
    monkeypatch.setattr(sieves, "WORDS", words)
    df = (
        spark.range(2_000)
        .union(spark.range(300))
        .union(spark.range(2).selectExpr("bigint(NULL)"))
    )
    candidates_df, unique_df = sieves.bloom_split_duplicates(df, ["id"])
    assert collect_sorted_rows(candidates_df.union(unique_df)) == collect_sorted_rows(
        df
    )
    assert unique_df.filter("id IS NULL OR id < 300").isEmpty()
    assert candidates_df.count() == caught_rows
