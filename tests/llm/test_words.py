"""Tests that the vectorised helpers match simple reference implementations."""

import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, generate_text
from tests.support import frame
from tillflow.llm.batches import rebatch_by_group
from tillflow.llm.sampling import sample_by_label
from tillflow.llm.words import tokenize_alphanumeric, split, encode_ngrams


def decode_words(words) -> list[list[str]]:
    return [words.spell(start, stop) for start, stop in pairwise(words.bounds)]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é😀\n\t\x00 "), max_size=6))
def test_split_matches_reference_regex(texts):
    sliced = pa.array(["left out", *texts])[1:]
    assert decode_words(split(sliced)) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts
    ]


def test_tokenize_alphanumeric_ignores_case_and_punctuation():
    texts = pa.array(["«Größe»—GRÖSSE, it's 2 x", "漢字です", ""])
    assert decode_words(tokenize_alphanumeric(texts)) == [
        ["grösse", "grösse", "it", "s", "2", "x"],
        ["漢", "字", "で", "す"],
        [],
    ]


def test_ngram_encoding_avoids_overflow_collisions():
    tokens = generate_text(1, 3_000).split() * 2
    codes, _ = encode_ngrams(split(pa.array([" ".join(tokens)])), 12)
    ngrams = [tuple(tokens[start : start + 12]) for start in range(len(tokens) - 11)]
    assert len(set(zip(codes, ngrams))) == len(set(ngrams)) == len(set(codes))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_rebatching_does_not_split_groups(keys, batch_size):
    keys = sorted(keys)
    batches = [
        pa.record_batch({"key": keys[start : start + batch_size]})
        for start in range(0, len(keys), batch_size)
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")]
    assert sum(rebatched, []) == keys and all(
        previous[-1] != current[0] for previous, current in pairwise(rebatched)
    )


def test_sampling_respects_size_limits_and_favours_rare_labels(spark):
    corpus = documents(spark, ["x" * 10] * 1_000)
    labels = frame(
        spark, [(n, int(n < 20)) for n in range(2_000)], "doc_id bigint, label int"
    )
    row_limited = sample_by_label(corpus, labels, 100, 10**6)
    byte_limited = sample_by_label(corpus, labels, 100, 305)
    assert (
        len(row_limited.texts),
        row_limited.labels.sum(),
        round(row_limited.weights.sum()),
    ) == (100, 20, 1_000)
    assert len(byte_limited.texts) == 30
