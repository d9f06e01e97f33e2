"""Dictionary encoding for text, so that a task tokenizes each distinct word only once."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketwatch.llm.arrays import pack_binary_array, flatten_bytes, sizes_to_offsets
from basketwatch.operators.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# The lexicon is reset once it exceeds this size.
LEXICON_BYTES = 24 << 20

# UTF-8 lead bytes of the non-ASCII whitespace characters.
WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed boundaries of the standard byte-level pattern. Return the words and per-text offsets.

    Splits occur before the last whitespace preceding a visible character, and between an ASCII letter and a comma
    or full stop. A word may contain several pattern matches, which are the same in isolation as in the full text.
    """
    data, offsets = flatten_bytes(texts)
    is_visible = data > 32
    for lead_byte in WIDE_SPACE_LEADS:
        is_visible &= data != lead_byte
    # The first character of a text must not cause a split in the previous text's trailing whitespace.
    is_visible[offsets[offsets < len(data)]] = False
    is_letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[:-2] = ((data == ord(" ")) | (data == ord("\n")))[:-1] & is_visible[1:]
    is_boundary[1:-1] |= ((data == ord(",")) | (data == ord(".")))[1:] & is_letter[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class Lexicon:
    """Assigns dictionary codes to words in order of first appearance."""

    def __init__(self):
        self._known = pa.array([], pa.string())

    def number(self, words: pa.Array) -> tuple[np.ndarray, int, pa.Array]:
        """Return each word's code, the first newly assigned code, and the newly added words."""
        known_words = (
            self._known
            if self._known.nbytes <= LEXICON_BYTES
            else pa.array([], pa.string())
        )
        encoded = words.dictionary_encode()
        batch_codes = (
            pc.index_in(known_words, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        codes = np.full(len(encoded.dictionary), -1, np.int32)
        codes[batch_codes[batch_codes >= 0]] = np.flatnonzero(batch_codes >= 0)
        new_indices = np.flatnonzero(codes < 0)
        codes[new_indices] = len(known_words) + np.arange(len(new_indices))
        new_words = encoded.dictionary.take(new_indices)
        self._known = pa.concat_arrays([known_words, new_words])
        return codes[encoded.indices.to_numpy()], len(known_words), new_words


class WordTokenTable:
    """Lookup table from lexicon codes to token ids."""

    def __init__(self):
        self._parts = []

    def add(self, first_code: int, ids: pa.ListArray) -> None:
        """Append the token ids for consecutive codes. A ``first_code`` of 0 means the lexicon was reset."""
        self._parts = [*self._parts, ids] if first_code else [ids]

    def spell(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand dictionary-encoded texts into a flat array of token ids and per-text offsets."""
        if len(self._parts) > 1:
            self._parts = [pa.concat_arrays(self._parts)]
        word_tokens = self._parts[0].take(codes)
        return (
            word_tokens.flatten().to_numpy(),
            sizes_to_offsets(word_tokens.value_lengths().to_numpy())[offsets],
        )
