"""Language identification by rank-order profiles of character n-grams.

See Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists the most frequent n-grams of
one to three lowercase letters, with a space marking a word boundary. Each document is assigned the language whose
profile has the smallest out-of-place distance from the document's profile.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.functions.names import unused_name
from shelflens.llm.batches import map_texts, lengths_to_offsets, text_slices
from shelflens.operators.ranking import top_per_group

UNDETERMINED = "und"
PROFILE_SIZE = 300
MAX_LANGUAGES = 10_000
MIN_SCORE = 0.1

Profiles = Mapping[str, Sequence[str]]

# Each n-gram is packed into one integer key: 18 bits per character (enough for any letter) and 9 for its group id.
_CHARACTER_BITS = 18
_NGRAM_BITS = 3 * _CHARACTER_BITS
_MAX_GROUPS_PER_SLICE = 512
_WORD_BOUNDARY = ord(" ")
_CHARACTERS_PER_CHUNK = 1 << 18


def _encode_ngram(ngram: str) -> int:
    return sum(
        ord(character) << _CHARACTER_BITS * i
        for i, character in enumerate(reversed(ngram))
    )


def _decode_ngram(code: int) -> str:
    code_points = (
        code >> _CHARACTER_BITS * i & (2**_CHARACTER_BITS - 1) for i in (2, 1, 0)
    )
    return "".join(chr(code_point) for code_point in code_points if code_point)


def _normalise_code_points(text: str) -> np.ndarray:
    """Return the code points of a text, lowercasing letters and mapping everything else to a word boundary."""
    code_points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.int64)
    lookup = np.bincount(code_points)
    for code_point in np.flatnonzero(lookup):
        lookup[code_point] = (
            ord(chr(code_point).lower()[0])
            if chr(code_point).isalpha()
            else _WORD_BOUNDARY
        )
    return lookup[code_points]


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count n-grams per group of texts. Returns group ids, codes and counts, sorted by group id and code."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    joined = "".join(padded) + "  "
    offsets = lengths_to_offsets(list(map(len, padded)))
    chunk_counts = []
    for start in range(0, offsets[-1], _CHARACTERS_PER_CHUNK):
        stop = min(start + _CHARACTERS_PER_CHUNK, offsets[-1])
        code_points = _normalise_code_points(joined[start : stop + 2])
        group_prefix = np.repeat(
            group_ids.astype(np.int64) << _NGRAM_BITS,
            np.diff(offsets.clip(start, stop)),
        )
        first = code_points[:-2]
        second = code_points[1:-1]
        third = code_points[2:]
        bigrams = first << _CHARACTER_BITS | second
        first_is_letter = first != _WORD_BOUNDARY
        second_is_letter = second != _WORD_BOUNDARY
        keys = (
            (group_prefix | first)[first_is_letter],
            (group_prefix | bigrams)[first_is_letter | second_is_letter],
            (group_prefix | bigrams << _CHARACTER_BITS | third)[second_is_letter],
        )
        chunk_counts.append(np.unique(np.concatenate(keys), return_counts=True))
    keys, counts = map(np.concatenate, zip(*chunk_counts))
    keys, key_indices = np.unique(keys, return_inverse=True)
    return (
        keys >> _NGRAM_BITS,
        keys & (2**_NGRAM_BITS - 1),
        np.bincount(key_indices, counts).astype(np.int64),
    )


def _count_ngrams_per_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch["text"], max_rows=_MAX_GROUPS_PER_SLICE):
            languages = batch["lang"][rows].dictionary_encode()
            language_ids, codes, counts = _count_ngrams(
                batch["text"][rows], languages.indices.to_numpy()
            )
            yield pa.record_batch(
                {
                    "lang": languages.dictionary.take(language_ids),
                    "code": codes,
                    "uses": counts,
                }
            )


def learn_profiles(
    docs: DataFrame, size: int = PROFILE_SIZE, max_languages: int = MAX_LANGUAGES
) -> Profiles:
    """Return the ``size`` most frequent n-grams per ``lang`` across all full texts, as JSON-serialisable data.

    Ties are broken by shorter n-gram, then by code point order. Rows with no language or no letters are ignored, and
    rows are not deduplicated. Raises ``ValueError`` above ``max_languages``, since profiles are sent with every task.
    """
    labelled = docs.filter(F.col("lang") != UNDETERMINED).select("lang", "text")
    counts = labelled.mapInArrow(
        _count_ngrams_per_language, "lang string, code long, uses long"
    )
    totals = counts.groupBy("lang", "code").agg(F.sum("uses").alias("uses"))
    top_ngrams = top_per_group(totals, ["lang"], [F.desc("uses"), "code"], size)
    profiles = top_ngrams.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("place", "code")))["code"]
    )
    profile_rows = profiles.orderBy("lang").take(max_languages + 1)
    if len(profile_rows) > max_languages:
        raise ValueError(
            f"the documents are labelled with more than {max_languages} languages"
        )
    return {
        language: [_decode_ngram(code) for code in codes]
        for language, codes in profile_rows
    }


class _LanguageClassifier:
    """Classifier backed by a language-by-n-gram rank matrix (-1 if absent). The last column is for unknown n-grams."""

    def __init__(self, profiles: Profiles, size: int):
        self.languages, self.size = sorted(profiles), size
        profile_codes = [
            [_encode_ngram(ngram) for ngram in profiles[language][:size]]
            for language in self.languages
        ]
        self.codes = np.array(
            [
                *sorted({code for codes in profile_codes for code in codes}),
                2**_NGRAM_BITS,
            ]
        )
        self.ranks = np.full((len(profile_codes), len(self.codes)), -1, dtype=np.int32)
        for ranks, codes in zip(self.ranks, profile_codes):
            ranks[self.codes.searchsorted(codes)] = np.arange(len(codes))

    def __call__(self, texts: pa.Array) -> pa.Array:
        text_ids, codes, text_ranks = self._own_profiles(texts)
        columns = self.codes.searchsorted(codes)
        columns[self.codes[columns] != codes] = -1
        max_distance = np.bincount(text_ids, minlength=len(texts)) * self.size
        min_distance = np.where(max_distance > 0, np.inf, 0)
        nearest = np.full(len(texts), len(self.languages))
        for language_id, ranks in enumerate(self.ranks):
            lang_ranks = ranks[columns]
            distance = np.bincount(
                text_ids,
                np.where(lang_ranks < 0, self.size, np.abs(lang_ranks - text_ranks)),
                len(texts),
            )
            nearest[distance < min_distance] = language_id
            min_distance = np.minimum(min_distance, distance)
        score = np.maximum(max_distance - min_distance, 0) / np.maximum(max_distance, 1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(nearest)
        return pa.StructArray.from_arrays([labels, pa.array(score)], ["lang", "score"])

    def _own_profiles(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, code and rank of each text's most frequent n-grams."""
        text_ids, codes, counts = _count_ngrams(texts, np.arange(len(texts)))
        order = np.argsort((text_ids << 32) - counts, kind="stable")
        ranks = (
            np.arange(len(text_ids))
            - lengths_to_offsets(np.bincount(text_ids))[text_ids]
        )
        in_profile = ranks < self.size
        return text_ids[in_profile], codes[order[in_profile]], ranks[in_profile]


def _predict_language(profiles: Profiles, size: int) -> Column:
    return map_texts(
        _LanguageClassifier(profiles, size),
        "struct<lang: string, score: double>",
        "text",
        max_rows=_MAX_GROUPS_PER_SLICE,
    )


def identify_languages(
    docs: DataFrame, profiles: Profiles, size: int = PROFILE_SIZE
) -> DataFrame:
    """Add the predicted language (``lang_pred``) and its score (``lang_score``), based on each full text.

    An n-gram missing from a profile adds ``size`` to the distance. The score is 1 for identical profiles and 0 for
    disjoint ones. Ties are broken alphabetically by language. Null texts and texts without letters get ``und`` with
    score 0, as do all texts if there are no profiles. Predictions depend only on a row's text, even for duplicates.
    """
    prediction_col = unused_name("_guess", docs)
    columns = {
        "lang_pred": F.col(prediction_col)["lang"],
        "lang_score": F.col(prediction_col)["score"],
    }
    return (
        docs.withColumn(prediction_col, _predict_language(profiles, size))
        .withColumns(columns)
        .drop(prediction_col)
    )


def filter_by_language(
    docs: DataFrame,
    profiles: Profiles,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
    size: int = PROFILE_SIZE,
) -> DataFrame:
    """Keep documents classified as one of ``languages`` (default: any with a profile) with at least ``min_score``.

    The default threshold rejects other scripts but accepts even a single word of a known language.
    """
    prediction = _predict_language(profiles, size)
    return docs.filter(
        prediction["lang"].isin(list(profiles if languages is None else languages))
        & (prediction["score"] >= min_score)
    )
