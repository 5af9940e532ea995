"""Text statistics used by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm.segments import segment_ids, segment_sums
from tillflow.llm.words import (
    NON_WHITESPACE_BYTES,
    NON_NEWLINE_BYTES,
    Words,
    match_byte_class,
    build_byte_class,
    deduplicate_per_text,
    factorize,
    split,
    to_utf8_buffer,
    encode_ngrams,
)

STATISTICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "the characters # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in runs of three that occur more than once in the text",
    "n_lines": "lines with a word",
    "n_capital_words": "words with several capitals and no small letter",
    "n_letterless_words": "words without a letter",
    "n_plain_words": "words of letters, with at most one capital in front and one other character at each end",
    "n_punctuation": "ASCII punctuation characters",
}

_SYMBOLS = build_byte_class(rb"[#*$%&|<>]")
_PUNCTUATION_BYTES = build_byte_class(rb"[!-/:-@\[-`{-~]")
_ALL_CAPS_WORD_PATTERN = r"^[^\p{Ll}\p{Lu}]*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$"
_PLAIN_WORD_PATTERN = r"^\PL?\pL[\p{Ll}\p{Lo}\pM'’-]*\PL?$"
_REPEAT_NGRAM_SIZE = 3


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute every metric in `STATISTICS` over each full text."""
    words = split(texts)
    vocab_bytes, word_bounds = to_utf8_buffer(words.vocabulary)
    line_counts, distinct_line_counts = _count_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.total(
            segment_sums(match_byte_class(vocab_bytes, _SYMBOLS), word_bounds)
        ),
        "n_dup_lines": line_counts - distinct_line_counts,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": line_counts,
        "n_capital_words": words.total(
            pc.match_substring_regex(words.vocabulary, _ALL_CAPS_WORD_PATTERN)
        ),
        "n_letterless_words": words.counts
        - words.total(pc.match_substring_regex(words.vocabulary, r"\pL")),
        "n_plain_words": words.total(
            pc.match_substring_regex(words.vocabulary, _PLAIN_WORD_PATTERN)
        ),
        "n_punctuation": words.total(
            segment_sums(match_byte_class(vocab_bytes, _PUNCTUATION_BYTES), word_bounds)
        ),
    }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = split(texts, NON_NEWLINE_BYTES)
    vocab_bytes, line_bounds = to_utf8_buffer(lines.vocabulary)
    has_word = (
        segment_sums(match_byte_class(vocab_bytes, NON_WHITESPACE_BYTES), line_bounds)
        > 0
    )
    distinct_codes, bounds = deduplicate_per_text(lines.codes, lines.bounds)
    return lines.total(has_word), segment_sums(has_word[distinct_codes], bounds)


def _count_repeated_words(words: Words) -> np.ndarray:
    codes, bounds = encode_ngrams(words, _REPEAT_NGRAM_SIZE)
    per_text_codes = factorize(segment_ids(bounds) * len(codes) + codes)
    starts = words.windows(_REPEAT_NGRAM_SIZE)[0][
        np.bincount(per_text_codes)[per_text_codes] > 1
    ]
    in_repeated_ngram = np.zeros(len(words.codes), bool)
    for offset in range(_REPEAT_NGRAM_SIZE):
        in_repeated_ngram[starts + offset] = True
    return segment_sums(in_repeated_ngram, words.bounds)
