"""BPE with word ends, encoded by dynamic programming over prefixes.

Every prefix of a word has one encoding, and the encoding of a longer prefix is that of a shorter
one plus one last token. So it is enough to find the last token of each prefix: of all tokens that
end there (found by an automaton over the vocabulary), exactly one stays apart from the last token
of the prefix before it. The back-pointers, followed from the end of the word, give the ids that
merging pair by pair would give, without merging anything.

Two neighbours stay apart if no pair across their border would have merged while both of its parts
existed. That is read off the merge list by taking the two tokens apart, latest merge first.

Null texts count as empty; an empty or blank text has no tokens; equal texts get equal tokens.
Very long texts are encoded whole: time grows with their length, and memory too.
"""

from __future__ import annotations

import hashlib
import json
import re
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from featurelens.llm.texts import map_texts

#: Stands for the end of a word; no symbol of the vocabulary uses it.
END = "\n"
NEVER = 1 << 40
#: White space that bytes are not split at, but that may separate words.
OTHER_SPACE = re.compile(r"[^\S\n]")
#: Words, and pairs of neighbours, that each worker remembers before it starts afresh.
REMEMBERED = 300_000


def read_vocabulary(file: str) -> str:
    """The tokenizer file: vocabulary, merge list, special tokens and how texts are normalised and split."""
    with open(file, encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Last tokens of prefixes for one vocabulary.

    The tokenizer file says how a text is normalised and split into words; its rules run as they
    stand, on each distinct word once. Everything after that is done here.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        rules = Tokenizer.from_str(vocabulary)
        self.normalise, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        ids, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t.encode() for t, i in [*ids.items(), *self.special.items()]}
        self.rank = dict.fromkeys(ids.values(), -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.joint: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            made, pair = ids[left + right], (ids[left], ids[right])
            self.rank[made], self.parts[made], self.joint[pair] = rank, pair, rank
        self.first = set()  # tokens that are their own encoding and can therefore begin a word
        self.matches = ahocorasick.Automaton()
        for token, i in sorted(ids.items(), key=lambda t: self.rank[t[1]]):
            a, b = self.parts.get(i, (None, None))
            if a is None or (a in self.first and b in self.first and self.stay_apart(a, b, self.rank[i])):
                self.first.add(i)
            symbols = token.removesuffix(suffix) + END if token.endswith(suffix) else token
            self.matches.add_word(symbols, (i, len(symbols)))
        self.matches.make_automaton()
        self.apart: dict[tuple[int, int], bool] = {}
        self.words: dict[str, list[int]] = {}
        self.known: dict[bytes, tuple[int, ...]] = {}

    def stay_apart(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether no pair across the border of two tokens merges before rank ``until``."""
        rank, joint = self.rank, self.joint
        left_ends = right_ends = until  # ranks at which the parts at the border go up in larger ones
        while True:
            merge = joint.get((left, right), NEVER)
            # Of equal pairs the leftmost merges first: the left token's own one, then the one across the border.
            if merge < left_ends and merge <= right_ends and merge != until:
                return False
            if rank[left] > rank[right]:
                left_ends, left = rank[left], self.parts[left][1]
            elif rank[right] >= 0:
                right_ends, right = rank[right], self.parts[right][0]
            else:
                return True

    def encode_word(self, symbols: str) -> list[int]:
        """Token ids of one word in the symbols of the vocabulary."""
        apart, size = self.apart, len(symbols) + 1
        last, lengths = [-1] * (size + 1), [0] * (size + 1)  # last token of each prefix, and its length
        for end, (token, length) in self.matches.iter(symbols + END):
            if last[end + 1] >= 0:  # only one token can be the last
                continue
            before = last[end + 1 - length]
            if before >= 0:
                fits = apart.get((before, token))
                if fits is None:
                    fits = apart[before, token] = self.stay_apart(before, token)
            else:
                fits = length == end + 1 and token in self.first
            if fits:
                last[end + 1], lengths[end + 1] = token, length
        found, at = [], size
        while at:
            found.append(last[at])
            at -= lengths[at]
        return found[::-1]

    def encode_known(self, word: str) -> list[int]:
        """The same, remembered: many pieces share a word and differ in case or punctuation."""
        ids = self.words.get(word)
        if ids is None:
            ids = self.words[word] = self.encode_word(word)
        return ids

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of text without white space, special tokens included."""
        found, rest = [], piece.decode()
        while rest:
            at, special = min(((rest.find(s), s) for s in self.special if s in rest), default=(len(rest), ""))
            for word, _ in self.split(self.normalise(rest[:at])):
                found += self.encode_known(word)
            found += [self.special[special]] if special else []
            rest = rest[at + len(special):]
        return tuple(found)

    def encode_pieces(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Token ids of several pieces, normalised and split together where that cannot mix them up."""
        joined = b"\n".join(pieces).decode()
        if OTHER_SPACE.search(joined) or any(s in joined for s in self.special):
            return [self.encode_piece(p) for p in pieces]
        text = self.normalise(joined)
        sizes = iter(map(len, text.split(" ")))
        found, end = [[]], next(sizes)
        for word, (start, _) in self.split(text):
            while start > end:
                found.append([])
                end += 1 + next(sizes)
            found[-1] += self.encode_known(word)
        return [*map(tuple, found)]

    def encode(self, text: bytes) -> list[int]:
        """Token ids of a text. No token spans white space, so the pieces between are encoded once each."""
        for memory in (self.known, self.words, self.apart):
            if len(memory) > REMEMBERED:
                memory.clear()
        known, pieces = self.known, text.split()
        new = [*set(pieces).difference(known)]
        if new:
            known.update(zip(new, self.encode_pieces(new)))
        return [*chain.from_iterable(map(known.__getitem__, pieces))]

    def decode(self, ids: list[int]) -> bytes:
        """The tokens as the vocabulary writes them, separated by spaces."""
        return b" ".join(map(self.tokens.__getitem__, ids))


@lru_cache(2)
def encoder(vocabulary: str) -> Encoder:
    """One encoder for each vocabulary and worker."""
    return Encoder(vocabulary)


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, token_ids) of every text."""

    def run(texts: list[bytes]) -> dict:
        return {"token_ids": pa.array([encoder(vocabulary).encode(t) for t in texts], pa.list_(pa.int32()))}

    return map_texts(docs, run, "token_ids array<int>")


def check_round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) after encoding and decoding every text."""

    def run(texts: list[bytes]) -> dict:
        use = encoder(vocabulary)
        ids = [use.encode(t) for t in texts]
        return {"n_tokens": pa.array(map(len, ids), pa.int64()),
                "ids_sha256": [hashlib.sha256(np.array(row, "<u4").tobytes()).hexdigest() for row in ids],
                "decoded_sha256": [hashlib.sha256(use.decode(row)).hexdigest() for row in ids]}

    return map_texts(docs, run, "n_tokens long, ids_sha256 string, decoded_sha256 string")
