"""Tests for pre-tokenization (splitting text into pieces) against reference regex engines."""

import sys
from itertools import product

import pyarrow as pa
import pytest
import regex
import tiktoken

from shelflens.llm.byte_bpe import ByteBpe
from shelflens.llm.splitting import SPLIT_PATTERN, make_splitter
from tests.llm.corpora import EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def split():
    split_array = make_splitter()
    return lambda texts: split_array(pa.array(texts, pa.string())).to_pylist()


def find_regex_matches(texts):
    pattern = regex.compile(SPLIT_PATTERN)
    return [pattern.findall(text or "") for text in texts]


def test_split_matches_regex_for_all_short_texts(split):
    texts = [
        "".join(characters)
        for length in range(6)
        for characters in product("'slre1é \n　", repeat=length)
    ]
    assert split(texts) == find_regex_matches(texts)


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [None],
        [""],
        EDGE_CASE_TEXTS,
        ["it'", "s", "we'l", "l", "a  ", "b"],
        ["I'm he'd don't we've THEY'RE ''s 's!'t"],
    ],
    ids=[
        "no texts",
        "null",
        "empty",
        "odd",
        "no piece spans two texts",
        "contractions",
    ],
)
def test_split_matches_regex_for_edge_case_batches(split, texts):
    assert split(texts) == find_regex_matches(texts)


def test_unicode_character_classes_match_tiktoken():
    # In this vocabulary, "a" or "!" merges with the next byte if and only if both are in the same piece.
    tokens = [
        prefix + bytes([byte]) for prefix in (b"", b"a", b"!") for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    characters = (
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    text = "".join(f"a{character}!{character}" for character in characters)
    reference_encoding = tiktoken.Encoding(
        "kinds", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert (
        ByteBpe(ranks)
        .encode(pa.array([text]))
        .flatten()
        .equals(pa.array(reference_encoding.encode_ordinary(text), pa.int32()))
    )


def test_supports_custom_patterns_and_rejects_capturing_groups():
    assert make_splitter(r"\d{1,3}|\D+")(pa.array(["12345 ab", None])).to_pylist() == [
        ["123", "45", " ab"],
        [],
    ]
    with pytest.raises(ValueError, match="capturing"):
        make_splitter(r"(a)|b")
