"""The encoder against the tokenizer's own engine."""

import base64
import os
import random

import pytest
import tiktoken

from vectorframe.llm import bpe


@pytest.fixture(scope="module")
def engines():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return ranks, tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encoded(encoder, texts):
    ids, counts = encoder.encode(texts)
    ids, found = ids.tolist(), []
    for n in counts.tolist():
        found.append(ids[:n])
        ids = ids[n:]
    return found


def test_letters_and_digits_are_those_of_the_engine(engines):
    ranks, engine = engines
    codes = [*range(0x3000), *range(0xA600, 0xAC00), *range(0x10E00, 0x12600), *range(0x16E00, 0x17000)]
    texts = [f"a{chr(c)}a {chr(c)}1{chr(c)} ,{chr(c)}" for c in codes]
    assert encoded(bpe.TextEncoder(ranks), texts) == engine.encode_ordinary_batch(texts)


@pytest.mark.parametrize("letters", ["a", "ab", "etaoinshr", "éßñ東京abc"])
def test_long_words_merge_like_short_ones(engines, monkeypatch, letters):
    ranks, engine = engines
    rng = random.Random(1)
    monkeypatch.setattr(bpe, "LONG", 1)
    short = ["".join(rng.choices(letters, k=n)) for n in range(1, 80)]
    texts = [*short, "".join(rng.choices(letters, k=30_000))]
    assert encoded(bpe.TextEncoder(ranks), texts) == [engine.encode_ordinary(t) for t in texts]
