import re
from itertools import pairwise

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from basketwatch.llm.arrays import hash_words
from basketwatch.llm.byte_pairs import SPLIT_PATTERN
from basketwatch.llm.corpus import WORD_PATTERN
from basketwatch.llm.lexicon import pretokenize


@settings(deadline=None, database=None)
@given(st.lists(st.text("aaaaaaaAbé\0 \n\t", max_size=60), min_size=1))
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hash_words(pa.array(texts))
    expected = [re.findall(WORD_PATTERN, text.lower()) for text in texts]
    assert [stop - start for start, stop in pairwise(offsets)] == [
        len(words) for words in expected
    ]
    all_words = [word for words in expected for word in words]
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.text("ast'7,.!é中  \n\t\x1c\x85\xa0\u2003\u3000", max_size=30), min_size=1
    )
)
def test_pretokenize_preserves_split_pattern_matches(texts):
    pieces, offsets = pretokenize(pa.array(texts))
    for text, (start, stop) in zip(texts, pairwise(offsets)):
        matches = [
            match
            for piece in pieces[start:stop].to_pylist()
            for match in regex.findall(SPLIT_PATTERN, piece)
        ]
        assert matches == regex.findall(SPLIT_PATTERN, text)
