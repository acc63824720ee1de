"""Tests that the vectorized BPE encoder matches the reference `tokenizers` library."""

import json
import random
import sys
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airledger.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, token_counts
from airledger.llm.tokens import BpeEncoder, count_tokens, get_tokenizer_path
from tests.llm.corpus import documents, random_sentence, read_sample_table

TOKENIZER_NAMES = [COUNTING_TOKENIZER, PACKING_TOKENIZER]
FRAGMENTS = [
    *(
        "a",
        "aa",
        "The",
        "'s",
        "'LL",
        "é",
        "e\u0301",
        "İ",
        "Σ",
        "ß",
        "日本",
        "7",
        "½",
        "😀",
    ),
    *(" ", " ", "\n", "\r", "\t", "\xa0", "\x85", "\x1c", "\u3000", "\u2028", "\x00"),
    *(".", ",", "!", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|"),
]


@cache
def load_encoder_and_tokenizer(name: str) -> tuple[BpeEncoder, Tokenizer]:
    return BpeEncoder(get_tokenizer_path(name)), Tokenizer.from_file(
        get_tokenizer_path(name)
    )


def assert_same_ids(name: str, texts: list[str]) -> None:
    encoder, tokenizer = load_encoder_and_tokenizer(name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, lengths = encoder.encode(pa.array(texts))
    assert ids.tolist() == [token for row in expected for token in row]
    assert (
        lengths.tolist()
        == encoder.count(pa.array(texts)).tolist()
        == list(map(len, expected))
    )


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_token_ids_match_reference_for_arbitrary_texts(name, texts):
    assert_same_ids(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_token_ids_match_reference_for_unicode_scripts_and_long_words(name):
    code_points = [
        *range(0x900),
        *range(0x900, 0xD800, 13),
        *range(0xE000, sys.maxunicode, 997),
    ]
    assert_same_ids(
        name, [f"x{char} {char}{char}\n{char}." for char in map(chr, code_points)]
    )
    assert_same_ids(
        name,
        [
            "a" * 30_001,
            "=" * 9_999,
            random_sentence(1, 2_000).replace(" ", ""),
            " " * 999,
        ],
    )


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_long_words_are_merged_correctly_in_bounded_steps(name, monkeypatch):
    encoder, tokenizer = load_encoder_and_tokenizer(name)
    vocab = sorted(
        token for token in tokenizer.get_vocab() if token.isascii() and token.isalpha()
    )
    rng = random.Random(3)
    alphabets = [vocab, "ACGT", "абвгдеиклмнопрст", "日本語のはをにです"]
    long_words = ["".join(rng.choices(alphabet, k=40_000)) for alphabet in alphabets]
    assert_same_ids(name, long_words)

    calls, original_ranks = [], encoder._ranks
    monkeypatch.setattr(
        encoder, "_ranks", lambda *args: calls.append(1) or original_ranks(*args)
    )
    encoder.count(pa.array(long_words))
    assert len(calls) < 500


def test_token_counts_match_reference_on_sample(spark, sample_dir):
    expected = []
    for row in read_sample_table(sample_dir).to_pylist():
        n_tokens = len(
            load_encoder_and_tokenizer(COUNTING_TOKENIZER)[1].encode(
                row["text"], add_special_tokens=False
            )
        )
        expected.append(
            (row["doc_id"], len(row["text"].encode()), n_tokens, n_tokens > 1024)
        )
    assert sorted(token_counts(spark, sample_dir).collect()) == sorted(expected)


def test_handles_nulls_long_texts_duplicates_column_collisions_and_empty_input(spark):
    path = get_tokenizer_path(COUNTING_TOKENIZER)
    rows = [(None, None), (1, ""), (2, "é"), (2, "é"), (3, " the" * 2_200_000)]
    counts = count_tokens(documents(spark, rows, "n_tokens"), path).select(
        "n_bytes", "n_tokens"
    )
    assert sorted(counts.collect()) == [
        (0, 0),
        (0, 0),
        (2, 1),
        (2, 1),
        (8_800_000, 2_200_000),
    ]
    assert count_tokens(documents(spark, []), path).collect() == []


def test_unsupported_tokenizer_config_is_rejected(tmp_path):
    spec = json.loads(
        Path(get_tokenizer_path(COUNTING_TOKENIZER)).read_text(encoding="utf-8")
    )
    spec["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level BPE"):
        BpeEncoder(str(tmp_path / "other.json"))
