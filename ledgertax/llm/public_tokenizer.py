"""Token ids of whole texts by installed tokenizer libraries."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import tiktoken
from tokenizers import Tokenizer

from .byte_bpe import SPAN, SPLIT_PATTERN, read_ranks

#: The tokenizer file beside the ranks of the same vocabulary.
TOKENIZER = "byte_bpe_50k.json"
#: Runs of characters whose ids a task remembers: about 60 MB.
REMEMBERED = 200_000
LONGEST_REMEMBERED = 40


@lru_cache(maxsize=2)
def _libraries(path: str) -> tuple[tiktoken.Encoding, Tokenizer, tuple[str, ...]]:
    """Both libraries' tokenizers of one vocabulary, and the texts of its added tokens."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core already
    file = os.path.join(os.path.dirname(path), TOKENIZER)
    with open(file, encoding="utf-8") as content:
        added = tuple(token["content"] for token in json.load(content)["added_tokens"])
    ranks = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    return ranks, Tokenizer.from_file(file), added


def encoder(path: str) -> Callable[[str], list[int]]:
    """Encodes a text with the vocabulary whose rank file is at ``path``, adding no special tokens.

    A text that holds an added token, such as ``<|endoftext|>``, is encoded as the tokenizer
    file says.  All others have the same ids by their ranks, which takes a third of the time.
    Words repeat, so the ids of runs that begin with a space are remembered, up to a fixed
    number and for as long as the encoder is in use; such a run is always encoded by itself
    (see ``byte_bpe``).
    """
    ranks, library, added = _libraries(path)
    encode = ranks.encode_ordinary
    seen: dict[str, tuple[int, ...]] = {}

    def ids_of(text: str) -> list[int]:
        if any(token in text for token in added):
            return library.encode(text, add_special_tokens=False).ids
        if "\0" in text or SPAN.search(text):
            return encode(text)
        runs = text.replace(" ", "\0 ").split("\0")
        found = list(map(seen.get, runs))
        if None in found:
            if len(seen) > REMEMBERED:
                seen.clear()
            for at, ids in enumerate(found):
                if ids is None:
                    run = runs[at]
                    found[at] = ids = tuple(encode(run))
                    if len(run) <= LONGEST_REMEMBERED:
                        seen[run] = ids
        return list(chain.from_iterable(found))

    return ids_of
