"""Byte-level BPE encoding and decoding by a rank queue.

A text is cut by the vocabulary's split pattern, and the pieces are encoded one
by one.  Within a piece, every pair of neighbouring tokens that the vocabulary
can merge waits in the bucket of its merge rank.  A two-level bitmap marks the
buckets in use: finding its first set bit gives the next rank, however long the
piece is, and entries that an earlier merge has made stale are skipped.  Encoding
takes time close to proportional to a piece's length, so that a word of a million
letters is no special case.

Pieces repeat a great deal, so a task remembers the ones it has seen, up to a
fixed number of entries.

Defined cases: a null text counts as empty and has no tokens; repeated rows give
repeated results; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
REMEMBERED = 800_000
LONGEST_REMEMBERED = 40
BORDER = "\u0100"
#: Space between two white-space characters: only there may a piece span the cut before a space.
SPAN = re.compile(r"\s \s|\s  ")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_pieces(pieces: list[str], ranks: dict[str, int]) -> list[list[int]]:
    """Token ids of each piece (bytes as Latin-1 characters): merges the lowest rank, leftmost first.

    The pieces lie behind one another, with a character between them that is in no
    token, so one queue serves them all and nothing merges across a border.
    """
    text = BORDER.join(pieces) + BORDER
    n = len(text)
    get = ranks.get
    end = list(range(1, n + 1))  # of the token that starts here; the next one starts there
    before = list(range(-1, n))
    joined = list(map(get, map(str.__add__, text, text[1:])))  # rank of the token joined with the next one
    joined.append(None)
    buckets: dict[int, list[int]] = {}
    for i, rank in enumerate(joined):
        if rank is not None:
            if rank in buckets:
                buckets[rank].append(i)
            else:
                buckets[rank] = [i]
    leaves: dict[int, int] = {}
    top = 0
    for rank in buckets:
        leaves[rank >> 8] = leaves.get(rank >> 8, 0) | 1 << (rank & 255)
        top |= 1 << (rank >> 8)
    while top:
        group = (top & -top).bit_length() - 1
        leaf = leaves[group]
        rank = group << 8 | (leaf & -leaf).bit_length() - 1
        leaves[group] = leaf & (leaf - 1)
        if not leaf & (leaf - 1):
            top &= top - 1
        bucket = buckets.pop(rank)
        bucket.sort()
        for at, i in enumerate(bucket):
            if joined[i] != rank:
                continue
            middle = end[i]
            after = end[middle]
            joined[middle] = None
            end[i] = after
            before[after] = i
            joined[i] = new = get(text[i : end[after]]) if after < n else None
            lowest = rank
            if new is not None:
                if new in buckets:
                    buckets[new].append(i)
                else:
                    buckets[new] = [i]
                    leaves[new >> 8] = leaves.get(new >> 8, 0) | 1 << (new & 255)
                    top |= 1 << (new >> 8)
                    lowest = min(lowest, new)
            left = before[i]
            if left >= 0:
                joined[left] = new = get(text[left:after])
                if new is not None:
                    if new in buckets:
                        buckets[new].append(left)
                    else:
                        buckets[new] = [left]
                        leaves[new >> 8] = leaves.get(new >> 8, 0) | 1 << (new & 255)
                        top |= 1 << (new >> 8)
                        lowest = min(lowest, new)
            if lowest < rank and at + 1 < len(bucket):  # a lower rank goes first; the rest waits
                buckets[rank] = bucket[at + 1 :]
                leaves[group] |= 1 << (rank & 255)
                top |= 1 << group
                break
    out, ids, i = [], [], 0
    while i < n:
        token = text[i : end[i]]
        if token == BORDER:
            out.append(ids)
            ids = []
        else:
            ids.append(ranks[token])
        i = end[i]
    return out


class ByteBpe:
    """Encodes and decodes whole texts with one vocabulary."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        by_bytes = read_ranks(path)
        self.ranks = {token.decode("latin-1"): rank for token, rank in by_bytes.items()}
        self.tokens = {rank: token for token, rank in by_bytes.items()}
        self.pieces = regex.compile(pattern).findall
        self.seen: dict[str, tuple[int, ...]] = {}

    def _learn(self, runs: set[str]) -> dict[str, tuple[int, ...]]:
        """The ids of runs not seen before."""
        cut = {run: (run,) if run[0] == " " and run[1:].isalpha() else self.pieces(run) for run in runs}
        pieces = list({piece for parts in cut.values() for piece in parts})
        ids = dict(zip(pieces, merge_pieces([piece.encode().decode("latin-1") for piece in pieces], self.ranks)))
        return {run: tuple(ids[parts[0]]) if len(parts) == 1 else tuple(i for part in parts for i in ids[part]) for run, parts in cut.items()}

    def encode(self, text: str) -> list[int]:
        """Token ids of a text.

        A space that follows anything but white space, or precedes a word, always
        starts a new piece, so texts are cut there first and the runs looked up.
        """
        if not text:
            return []
        if SPAN.search(text) or "\0" in text:
            runs = [text]
        else:
            runs = text.replace(" ", "\0 ").split("\0")
            if not runs[0]:
                del runs[0]
        found = list(map(self.seen.get, runs))
        if None in found:
            new = {run for run, ids in zip(runs, found) if ids is None}
            learnt = self._learn(new)
            if len(self.seen) + len(new) > REMEMBERED:
                self.seen = {}
            self.seen.update((run, ids) for run, ids in learnt.items() if len(run) <= LONGEST_REMEMBERED)
            found = [learnt[run] if ids is None else ids for run, ids in zip(runs, found)]
        return list(chain.from_iterable(found))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def tokenizer(path: str) -> ByteBpe:
    """The tokenizer of a vocabulary file, one per process."""
    return ByteBpe(path)


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_and_decode(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """Per document: number of tokens, a digest of its ids and one of the bytes decoded from them."""
    path = vocabulary_path(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(path)
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for value in batch.column("text"):
                ids = bpe.encode(value.as_py())
                counts.append(len(ids))
                encoded.append(hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
