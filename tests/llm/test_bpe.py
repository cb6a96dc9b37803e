"""Tests that streaming BPE matches the tokenizers library regardless of chunk boundaries."""

import os
import random
import sys
from itertools import batched, count, islice, product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_physical_plan,
    with_conflicting_columns,
)
from wearmart.llm import bpe
from wearmart.llm.bpe.transducers import TOKEN_DTYPE, Decoder, Encoder
from wearmart.llm.bpe.vocabulary import DEFAULT_FILE, Vocabulary, required_lookahead

FRAGMENTS = ["'", "s", "re", "ll", " ", "\n", "the", "é", "中", "\U0001f9be", "7", "="]
FRAGMENTS += ["\x1c", "\x85", "<|endoftext|>", "<|end", "’", "\u2003", "\u088f"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


def encode_in_chunks(encoder, text, chunk_size):
    token_bytes = b"".join(encoder.run(map("".join, batched(text, chunk_size))))
    return np.frombuffer(token_bytes, TOKEN_DTYPE).tolist()


def expected_ids(tokenizer, text):
    return tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.sampled_from(FRAGMENTS), st.integers(1, 6))),
    st.integers(1, 40),
)
def test_encoding_is_independent_of_chunk_boundaries(
    encoder, library, runs, chunk_size
):
    text = "".join(fragment * repeats for fragment, repeats in runs)
    assert encode_in_chunks(encoder, text, chunk_size) == expected_ids(library, text)


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoinshr", "-=", "0123456789", " \n", "日本語é"]
)
def test_encodes_pretoken_much_longer_than_lookahead(encoder, library, alphabet):
    text = (
        "".join(random.Random(0).choices(alphabet, k=12 * encoder.lookahead)) + " end"
    )
    assert encode_in_chunks(encoder, text, 97) == encode_in_chunks(encoder, text, 10**6)
    assert encode_in_chunks(encoder, text, 97) == expected_ids(library, text)


def test_encoding_matches_reference_across_unicode(encoder, library):
    codes = (
        code for code in range(0, sys.maxunicode, 53) if not 0xD800 <= code < 0xE000
    )
    text = "".join(
        f"{chr(code)}'s " for code in [*range(0x900), *range(0x2000, 0x2100), *codes]
    )
    assert encode_in_chunks(encoder, text, 64) == expected_ids(library, text)


def test_emits_tokens_incrementally_for_unbounded_word(encoder):
    chunk_counter = count()
    tokens = filter(None, encoder.run("ab" for _ in chunk_counter))
    assert (
        len(list(islice(tokens, 3))) == 3
        and 2 * next(chunk_counter) < 5 * encoder.lookahead
    )


def test_lookahead_covers_chained_merges():
    # A trailing "e" merges with "d", which frees "c" to merge with "b" and leaves "a" unmerged.
    assert (
        required_lookahead([(b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")])
        == 4
    )
    assert required_lookahead([(b"a", b"b"), (b"b", b"c"), (b"c", b"d")]) == 1
    with pytest.raises(ValueError, match="out of order"):
        required_lookahead([(b"ab", b"c"), (b"a", b"b")])


def apply_merges_sequentially(merges, text):
    delimited = b"".join(b" %c " % byte for byte in text)
    for left, right in merges:
        delimited = delimited.replace(
            b" %b  %b " % (left, right), b" %b " % (left + right)
        )
    return delimited.split()


@pytest.mark.parametrize("seed", range(10))
def test_tokens_before_lookahead_window_are_stable(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 5:
        if b"".join(pair := tuple(rng.choices(tokens, k=2))) not in tokens:
            merges.append(pair)
            tokens.append(b"".join(pair))
    lookahead = required_lookahead(merges)
    for _ in range(30):
        text = bytes(rng.choices(b"ab", k=lookahead + 8))
        stable = apply_merges_sequentially(merges, text)
        while len(b"".join(stable)) > len(text) - lookahead:
            stable.pop()
        for suffix in map(bytes, product(b"ab", repeat=5)):
            assert (
                apply_merges_sequentially(merges, text + suffix)[: len(stable)]
                == stable
            )


def test_decoding_arbitrary_ids_matches_reference(vocabulary, library):
    rng = random.Random(0)
    decoder = Decoder(vocabulary)
    for _ in range(300):
        ids = rng.choices([*range(90, 256), 50256, 60000, 447, 8582], k=8)
        text = "".join(decoder.run(np.array([token]) for token in ids))
        assert text == library.decode(ids, skip_special_tokens=False)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_edge_case_rows_round_trip_and_are_encoded_once(spark, vocabulary, library):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "token_ids n_tokens"
    ).coalesce(1)
    encoded_df = bpe.encode_documents(docs, vocabulary)
    decoded_df = encoded_df.withColumn("decoded", bpe.decode("token_ids", vocabulary))
    assert get_physical_plan(decoded_df).count("as binary") == 1
    for row, (_, text, _) in zip(decoded_df.collect(), EDGE_CASE_ROWS, strict=True):
        assert row.token_ids == expected_ids(library, text or "")
        assert (row.n_tokens, row.decoded) == (len(row.token_ids), text or "")
    assert bpe.encode_documents(docs.limit(0), vocabulary).collect() == []


def test_decode_skips_null_ids(spark, vocabulary):
    ids = when(col("id") == 0, lit([64, None, 65]))
    assert spark.range(0, 2, 1, 1).select(bpe.decode(ids, vocabulary)).collect() == [
        ("ab",),
        ("",),
    ]
