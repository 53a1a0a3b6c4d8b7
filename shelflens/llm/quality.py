"""Score document quality when only positive examples are labelled.

Each text is represented by structural features: character class ratios, word and line lengths, and repetition.
These are independent of language and topic. :mod:`shelflens.llm.pu_learning` then learns to distinguish the
trusted documents from the corpus as a whole.
"""

import math
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.functions.names import unused_name
from shelflens.llm import pu_learning
from shelflens.llm.batches import as_bytes, map_texts
from shelflens.llm.pu_learning import PuModel
from shelflens.operators.skew import skew_join
from shelflens.storage.folders import materialize

# ASCII character classes whose ratios are used as features; lowercase letters and non-ASCII form the remainder.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:?'\"()-",
    "!",
    "|",
    "#$%&*+/<=>@[\\]^_`{}~",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHARACTER_CLASSES],
    dtype=float,
)
_SHORT_WORD, _OVERLONG_WORD = 3, 25


def _extract_text_features(text: bytes) -> list[float] | None:
    words = text.split()
    if not words:
        return None
    lines = [line for line in text.splitlines() if line]
    word_counts = Counter(words)
    trigrams = set(zip(words, words[1:], words[2:]))
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ratios = [
        *_BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
        / len(text),
        np.count_nonzero(lengths <= _SHORT_WORD) / len(words),
        np.count_nonzero(lengths >= _OVERLONG_WORD) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        1 - len(word_counts) / len(words),
        (max(len(words) - 2, 0) - len(trigrams)) / len(words),
        1 - len(set(lines)) / len(lines),
    ]
    sizes = (len(words), lengths.mean(), len(words) / len(lines))
    # Square roots make a linear model sensitive to even small defect ratios.
    return [*ratios, *map(math.sqrt, ratios), *map(math.log, sizes)]


def _extract_batch_features(texts: pa.Array) -> pa.Array:
    return pa.array(
        [_extract_text_features(text) for text in as_bytes(texts)],
        pa.list_(pa.float64()),
    )


def text_features(text: Column | str) -> Column:
    """Return the feature vector of the full text, or null if the text is null or blank."""
    return map_texts(_extract_batch_features, "array<double>", text)


def build_feature_table(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id`` and ``features``, so that the texts are read only once."""
    return materialize(docs.select("doc_id", text_features("text").alias("features")))


def train_quality_model(
    feature_table: DataFrame, trusted: DataFrame, prior: float | None = None
) -> PuModel:
    """Train on the output of :func:`build_feature_table`, using rows whose ``doc_id`` is in ``trusted`` as positives.

    The trusted documents should be a representative sample of the good ones. Blank texts are ignored, rows are not
    deduplicated, and rows with a null id are unlabelled. If no document is trusted, every non-blank text scores 0.5.
    """
    trusted_ids = materialize(
        trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    )
    joined = skew_join(
        feature_table.filter("features IS NOT NULL"), trusted_ids, ["doc_id"], "left"
    )
    return pu_learning.fit(
        materialize(joined.selectExpr("features", "trusted IS NOT NULL AS trusted")),
        prior,
    )


def predict_quality(features: Column, model: PuModel) -> Column:
    """Return the probability that a text with these features is high quality. Null or blank texts score 0."""
    return F.when(features.isNull(), 0.0).otherwise(model.probability(features))


def score_quality(docs: DataFrame, model: PuModel) -> DataFrame:
    """Add a ``quality`` column using :func:`predict_quality`. Scores depend only on the text, so duplicates tie."""
    features_col = unused_name("_features", docs)
    with_features = docs.withColumn(features_col, text_features("text"))
    return with_features.withColumn(
        "quality", predict_quality(F.col(features_col), model)
    ).drop(features_col)
