from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from contractflow.llm.arrays import Words

SPACES = [chr(code) for code in range(0x110000) if chr(code).isspace()]
LETTERS = [
    "a",
    "A",
    "é",
    "É",
    "\0",
    "\x1b",
    "\u200b",
    "世",
    "\U0001f600",
    "abcdefgh",
    "12345678",
]
TEXTS = st.lists(st.sampled_from(LETTERS) | st.sampled_from(SPACES)).map("".join)


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(TEXTS, max_size=5))
def test_ngram_hashes_match_iff_tokens_match(texts):
    tokenized = [text.lower().split() for text in texts]
    words = Words.of(pa.array(["sliced off", *texts])[1:])
    assert words.counts.tolist() == list(map(len, tokenized))
    for n in (1, 3):
        ngrams = [
            tuple(tokens[max(0, end - n) : end])
            for tokens in tokenized
            for end in range(1, len(tokens) + 1)
        ]
        hashes = words.grams(n).tolist()
        assert (
            len(set(ngrams))
            == len(set(hashes))
            == len(set(zip(ngrams, hashes, strict=True)))
        )
