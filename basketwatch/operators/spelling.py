"""Fuzzy string matching within an edit distance of one, implemented as an equi-join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A pattern is either a full text or the prefix and suffix around a wildcard. Its hash is the join key.
_EXACT_HASH = "xxhash64(text)"
_SUBSTITUTION_HASH = "xxhash64(place, left(text, place), substr(text, place + 2))"
_INSERTION_HASH = "xxhash64(place, left(text, place), substr(text, place + 1))"
_DELETION_HASH = "xxhash64(concat(left(text, place), substr(text, place + 2)))"


def match_within_one_edit(
    texts: DataFrame, lookup: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """For each distinct ``text``, return the ``entry`` of the closest lookup ``text`` and its ``edits``, 0 or 1.

    Texts only match if their ``keys`` columns are equal. Ties go to the lowest entry, and unmatched
    texts are dropped. Each lookup text is indexed by its exact value and by every pattern that replaces
    one character with a wildcard. Each pattern keeps only its lowest entry, so the join is
    many-to-one however similar the lookup texts are.
    """
    pattern_index = (
        _explode_char_positions(lookup.select(*keys, "text", "entry"))
        .groupBy(
            F.expr(
                f"if(place = length(text), {_EXACT_HASH}, {_SUBSTITUTION_HASH}) AS pattern"
            ),
            *keys,
        )
        .agg(F.min(F.struct("entry", "text")).alias("known"))
    )
    # Pattern generation is quadratic in text length, so skip texts that are too long to match.
    can_match = F.length("text") <= lookup.agg(F.max(F.length("text")) + 1).scalar()
    return (
        _explode_char_positions(
            texts.select(*keys, "text").filter(can_match).distinct()
        )
        .withColumn(
            "pattern",
            F.expr(
                f"explode(array({_SUBSTITUTION_HASH}, {_INSERTION_HASH}, {_DELETION_HASH}))"
            ),
        )
        # Spark's size estimates ignore explode, so without the hint it would broadcast millions of patterns.
        .join(pattern_index.hint("merge"), ["pattern", *keys])
        .withColumn("edits", F.levenshtein("text", "known.text", threshold=1))
        .filter("edits >= 0")
        .groupBy(*keys, "text")
        .agg(F.min(F.struct("edits", "known.entry")).alias("closest"))
        .select(*keys, "text", "closest.*")
    )


def _explode_char_positions(df: DataFrame) -> DataFrame:
    """Emit a row per character position (``place``) in ``text``, plus the end position, where deletion is a no-op."""
    return df.withColumn("place", F.explode(F.sequence(F.lit(0), F.length("text"))))
