"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a random vector of +1 and -1. A trigram is the product of its letters' vectors, each rotated by
its position, a text is the sum of its trigrams, and a language is the sum of its texts. Letter vectors are
hashes of the code point, so any script works without a predefined alphabet. All sums are integers, so the
profiles are independent of partitioning.
"""

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch.llm.arrays import GOLDEN, mix64, rebatch_by_bytes
from basketwatch.llm.corpus import sanitize_text
from basketwatch.operators.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

UNDETERMINED = "und"

# The profiles are broadcast, so their number is capped. ISO 639-3 lists fewer languages than this.
MAX_LANGUAGES = 8_192

# Batch sizes for counting trigrams (in characters and texts) and for building trigram vectors.
WINDOW_CHARACTERS = 1 << 18
WINDOW_TEXTS = 64
TRIGRAMS_PER_STEP = 256

SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """Languages in alphabetical order, each with an L2-normalized prototype vector."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_profiles(labelled: DataFrame, dimensions: int = 2_048) -> LanguageProfiles:
    """Fit one prototype per ``lang`` by summing the trigram vectors of each full ``text``.

    Rows with a null language or no letters are ignored, and duplicate rows count once per occurrence.
    Input with no usable rows yields empty profiles.
    """
    if dimensions % 64 or dimensions < 256:
        raise ValueError("The dimensions must be a multiple of 64, and at least 256")
    examples = labelled.filter("lang IS NOT NULL").select("lang", sanitize_text())
    sum_partition = partial(_sum_vectors_by_language, dimensions=dimensions)
    partial_sums = examples.mapInArrow(sum_partition, "lang string, sums array<long>")
    sums = (
        partial_sums.select("lang", F.posexplode("sums"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
    )
    vectors = sums.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("pos", "total")))["total"]
    )
    by_lang = dict(sorted(vectors.limit(MAX_LANGUAGES + 1).collect()))
    if len(by_lang) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages")
    return LanguageProfiles(
        tuple(by_lang),
        _l2_normalize(np.array([*by_lang.values()], float).reshape(-1, dimensions)),
    )


def identify_language(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred``, the language nearest to the full ``text``, and ``score``, its prototype's cosine similarity.

    The result is ``und`` with score 0 if the text is null or has no letters, or the profiles are empty. Negative
    similarities are clipped to 0, and ties are broken alphabetically. Each input row, including duplicates, produces
    one output row. Other columns pass through unchanged, but existing ``lang_pred`` and ``score`` are overwritten.
    """
    prediction = _prediction_column(documents, profiles)
    return documents.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def keep_languages(
    documents: DataFrame,
    profiles: LanguageProfiles,
    allowlist: Sequence[str] | None = None,
    min_score: float = 0.15,
) -> DataFrame:
    """Filter to rows whose predicted language is in ``allowlist`` with a score of at least ``min_score``.

    All fitted languages are allowed by default. Text in an unknown language scores about ``1 / sqrt(dimensions)``,
    while a few words in a fitted language score about 0.3.
    """
    prediction = _prediction_column(documents, profiles)
    languages = set(profiles.languages if allowlist is None else allowlist) - {
        UNDETERMINED
    }
    return documents.filter(
        prediction["lang_pred"].isin(sorted(languages))
        & (prediction["score"] >= min_score)
    )


def _prediction_column(documents: DataFrame, profiles: LanguageProfiles) -> Column:
    prototypes = documents.sparkSession.sparkContext.broadcast(profiles.prototypes)
    labels = [*profiles.languages, UNDETERMINED]

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        label_idx, scores = zip(
            *(
                _find_nearest_prototypes(batch["text"], prototypes.value)
                for batch in _rebatch_texts([_to_record_batch(texts)])
            )
        )
        columns = [
            pa.array(labels).take(np.concatenate(label_idx)),
            pa.array(np.concatenate(scores)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return predict(sanitize_text())


def _to_record_batch(texts: pa.Array) -> pa.RecordBatch:
    return pa.record_batch({"text": texts})


def _rebatch_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return rebatch_by_bytes(
        batches,
        "text",
        WINDOW_CHARACTERS * 7 // 8,
        WINDOW_CHARACTERS // WINDOW_TEXTS // 2,
    )


def _find_nearest_prototypes(
    texts: pa.Array, prototypes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language index, or ``len(prototypes)`` if undetermined, and its score."""
    if not len(prototypes):
        return np.zeros(len(texts), np.int64), np.zeros(len(texts))
    vectors = sum_trigram_vectors(texts, np.arange(len(texts)), prototypes.shape[1])
    cosines = (_l2_normalize(vectors) @ prototypes.T).round(12)
    return np.where(
        vectors.any(axis=1), cosines.argmax(axis=1), len(prototypes)
    ), cosines.max(axis=1).clip(0, 1)


def _sum_vectors_by_language(
    batches: Iterable[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    sums = {}
    for batch in _rebatch_texts(batches):
        languages = batch["lang"].dictionary_encode()
        vectors = sum_trigram_vectors(
            batch["text"], languages.indices.to_numpy().astype(np.int64), dimensions
        )
        for language, vector in zip(languages.dictionary.to_pylist(), vectors):
            sums[language] = sums.get(language, 0) + vector
    for language, vector in sums.items():
        if vector.any():
            yield pa.record_batch({"lang": [language], "sums": [vector]})


def sum_trigram_vectors(
    texts: pa.Array, group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum trigram vectors by group, where ``group_ids`` gives each text's row in the result."""
    code_points, text_indices = _extract_code_points(texts)
    vectors = np.zeros((group_ids.max() + 1, dimensions), np.int64)
    for start in range(0, len(code_points) - 2, WINDOW_CHARACTERS):
        window = slice(start, start + WINDOW_CHARACTERS + 2)
        chars = code_points[window].astype(np.int64)
        window_text_indices = text_indices[window]
        within_text = window_text_indices[:-2] == window_text_indices[2:]
        encoded = pa.array(
            ((chars[:-2] << 42) | (chars[1:-1] << 21) | chars[2:])[within_text]
        ).dictionary_encode()
        trigrams = encoded.dictionary.to_numpy()
        flat_indices = (
            encoded.indices.to_numpy() * len(vectors)
            + group_ids[window_text_indices[2:][within_text]]
        )
        counts = np.zeros((len(trigrams), len(vectors)), np.float32)
        np.add.at(counts.ravel(), flat_indices, np.float32(1))

        # A set bit represents -1, so each sum is the trigram count minus twice the number of set bits.
        packed = _encode_trigrams(trigrams, dimensions)
        set_bits = np.zeros(vectors.shape, np.float32)
        for offset in range(0, len(trigrams), TRIGRAMS_PER_STEP):
            chunk = slice(offset, offset + TRIGRAMS_PER_STEP)
            set_bits += counts[chunk].T @ np.unpackbits(
                packed[chunk].view(np.uint8), axis=1
            ).astype(np.float32)
        vectors += (counts.sum(axis=0)[:, None] - 2 * set_bits).astype(np.int64)
    return vectors


def _extract_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the lowercased words, with one space around each word, and their text indices."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    lengths = np.array([len(text) for text in padded])
    starts = np.cumsum(lengths) - lengths

    categories = np.zeros(code_points.max() + 1, "S1")
    unique_code_points = pc.unique(pa.array(code_points)).to_pylist()
    categories[unique_code_points] = [
        unicodedata.category(chr(code_point))[0] for code_point in unique_code_points
    ]
    is_letter = (categories == b"L").take(code_points)
    is_mark = (categories == b"M").take(code_points)
    in_word = is_letter | (
        is_mark & np.repeat(np.logical_or.reduceat(is_letter, starts), lengths)
    )

    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[starts] = True
    text_indices = np.repeat(np.arange(len(padded), dtype=np.int32), lengths)
    return np.where(in_word, code_points, SPACE)[keep_mask], text_indices[keep_mask]


def _encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as bit-packed vectors, where element-wise multiplication is XOR."""
    n_blocks = dimensions // 64
    packed = np.zeros((len(trigrams), n_blocks), np.uint64)
    for position in range(3):
        code_points, inverse = np.unique(
            (trigrams >> (21 * position)) & 0x1FFFFF, return_inverse=True
        )
        letter_vectors = mix64(
            (code_points[:, None] * n_blocks + np.arange(n_blocks)).astype(np.uint64)
            * GOLDEN
        )
        packed ^= np.roll(letter_vectors, position, axis=1)[inverse]
    return packed


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1)
