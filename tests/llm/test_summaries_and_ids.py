"""Summaries that rule out pairs of sets, and token ids against the tokenizer file's own library."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgertax.llm.byte_bpe import vocabulary_path
from ledgertax.llm.near_copies import linked, possible, parity
from ledgertax.llm.public_tokenizer import TOKENIZER, encoder


@pytest.mark.parametrize("threshold, left", [(0.8, 0.15), (0.4, 0.25)])  # a lower threshold allows more differences
def test_summaries_lose_no_link_and_rule_out_most_others(threshold, left):
    rng = np.random.default_rng(3)
    fresh = lambda n: rng.integers(0, 2**32, n, dtype=np.uint32)
    sets = []
    for size in (1, 2, 9, 31, 32, 60, 64, 130, 500, 3000):
        base = fresh(size)
        sets += [np.unique(s) for s in (base, *(np.concatenate([base[: int(size * keep)], fresh(int(size * new))]) for keep, new in ((1, 0.24), (0.9, 0.02), (0.89, 0.1), (0.8, 0), (0.45, 0), (0.5, 0.5)))) if len(s)]
    near = linked(sets, threshold)
    maybe = possible(np.array([len(s) for s in sets]), [parity(s) for s in sets], threshold)
    assert near.sum() > 20 and not (near & ~maybe).any()
    assert maybe.sum() < near.sum() + left * len(sets) ** 2


def test_ids_are_those_of_the_tokenizer_file():
    path = vocabulary_path()
    library = Tokenizer.from_file(os.path.join(os.path.dirname(path), TOKENIZER))
    texts = ["a<|endoftext|>b", "x <|endoftext|> y", "<|endoftext|>", "", " ", "a  b \n\n c\t d", "don't  stop '1990s'", "\0 nul \0", "ñandú 😀 漢字 " * 30, "< |endoftext|>"]
    encode = encoder(path)
    for text in texts * 2:  # the second time from memory
        assert list(encode(text)) == library.encode(text, add_special_tokens=False).ids
