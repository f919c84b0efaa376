"""Byte-level BPE encoding and decoding.

Texts are first cut where the split pattern of the vocabulary would cut them, without a regex:
code points become classes (letter, digit, space, ...), each class is a function from the state
before a character to the state after it, and the functions of many characters are composed at
once, which works in any grouping because composition is associative. The state before a
character tells whether a token starts there. The resulting slices are merged pair by pair by
rank; merged slices are remembered, since words repeat.

``encode`` keeps the end of every slice and of its tokens, so any range of tokens can be traced
back to the text. Null texts count as empty; an empty text has no tokens. Equal texts get equal
tokens. Decoding returns exactly the bytes that were encoded.
"""

from __future__ import annotations

import base64
import hashlib
import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from featurelens.llm.texts import map_texts

# Classes of code points. A contraction is an apostrophe followed by s, t, m, d (short) or re, ve, ll (long).
LETTER, DIGIT, OTHER, SHORT, LONG, LAST_SPACE, LAST_BLANK, BLANK, BREAK = range(9)
# What the open token is: a run of letters, digits, others or white space; a space that joins what
# follows; a contraction that still takes one or two letters; or nothing that can go on.
LETTERS, DIGITS, OTHERS, JOINING, BLANKS, TAKES_ONE, TAKES_TWO, CLOSED = range(8)

#: State after a class, by the state before it; states not listed lead to the default.
STEPS = {
    LETTER: (LETTERS, {TAKES_ONE: CLOSED, TAKES_TWO: TAKES_ONE}),
    DIGIT: (DIGITS, {}),
    OTHER: (OTHERS, {}),
    SHORT: (TAKES_ONE, {OTHERS: OTHERS, JOINING: OTHERS}),
    LONG: (TAKES_TWO, {OTHERS: OTHERS, JOINING: OTHERS}),
    LAST_SPACE: (JOINING, {}),
    LAST_BLANK: (CLOSED, {}),
    BLANK: (BLANKS, {}),
    BREAK: (CLOSED, {}),
}
#: States that a class continues; from any other, a token starts.
GOES_ON = {LETTER: (LETTERS, JOINING, TAKES_ONE, TAKES_TWO), DIGIT: (DIGITS, JOINING), OTHER: (OTHERS, JOINING),
           SHORT: (OTHERS, JOINING), LONG: (OTHERS, JOINING), BLANK: (BLANKS,)}
#: Characters of each row that the scan goes through in step with the other rows.
SCAN = 512
#: Slices remembered by each worker before it starts afresh.
REMEMBERED = 300_000


@lru_cache(1)
def _kinds() -> np.ndarray:
    """Class of every code point, as far as it does not depend on what follows."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for code in range(sys.maxunicode + 1):
        major = unicodedata.category(chr(code))[0]
        if major in "LN":
            kinds[code] = LETTER if major == "L" else DIGIT
    # White space by Unicode: controls, the spaces, and the line and paragraph separators.
    kinds[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = BLANK
    return kinds


@lru_cache(1)
def _functions() -> tuple[np.ndarray, np.ndarray]:
    """All functions that sequences of classes amount to: (their states after, their compositions)."""
    known = [tuple(STEPS[c][1].get(s, STEPS[c][0]) for s in range(8)) for c in range(9)]
    # The default of a class may hide that classes share a function; numbers of classes stay first.
    index = {f: i for i, f in reversed(list(enumerate(known)))}
    for f in known:
        for g in known[:9]:
            made = tuple(g[s] for s in f)
            if made not in index:
                index[made] = len(known)
                known.append(made)
    compose = np.array([[index[tuple(g[s] for s in f)] for g in known] for f in known], np.uint8)
    return np.array(known, np.uint8), compose


def _classes(codes: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Classes of the code points; ``breaks`` are the places of the separators between texts."""
    classes = _kinds()[codes]
    classes[breaks] = BREAK
    following = np.append(classes[1:], BREAK)
    blank = (classes == BLANK) & (following != BLANK) & (following != BREAK)
    classes[blank] = np.where(codes[blank] == 32, LAST_SPACE, LAST_BLANK)
    at = np.flatnonzero(codes == ord("'"))
    ahead = np.append(codes, [0, 0])
    one, two = ahead[at + 1], ahead[at + 2]
    classes[at[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    long = np.isin(one, [ord(c) for c in "rv"]) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    classes[at[long]] = LONG
    return classes


def token_starts(codes: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Whether a slice starts at each code point; separators always do."""
    after, compose = _functions()
    classes = _classes(codes, breaks)
    rows = -(-len(classes) // SCAN)
    padded = np.full(rows * SCAN, BREAK, np.uint8)
    padded[: len(classes)] = classes
    steps = np.ascontiguousarray(padded.reshape(rows, SCAN).T)
    for i in range(1, SCAN):  # functions from the start of each row
        steps[i] = compose[steps[i - 1], steps[i]]
    entry = np.empty(rows, np.uint8)  # state at the start of each row
    state = CLOSED
    for i, whole in enumerate(steps[-1].tolist()):
        entry[i] = state
        state = after[whole, state]
    before = np.concatenate([entry[None], after[steps[:-1], entry]]).T.reshape(-1)[: len(classes)]
    goes_on = np.zeros((9, 8), bool)
    for c, states in GOES_ON.items():
        goes_on[c, list(states)] = True
    return ~goes_on[classes, before]


def slices(texts: list[bytes]) -> list[list[bytes]]:
    """Each text cut into the slices that are encoded separately."""
    joined = "\0".join(t.decode() for t in texts) + "\0"
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    widths = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
    ends = np.cumsum([len(t) + 1 for t in texts])
    places = np.cumsum(widths)
    breaks = np.searchsorted(places, ends)
    starts = np.flatnonzero(token_starts(codes, breaks))
    at = (places[starts] - widths[starts])
    first = np.searchsorted(at, np.append(0, ends))
    data, at = joined.encode(), at.tolist()
    return [[data[a:b] for a, b in zip(at[i:j - 1], at[i + 1:j])] for i, j in zip(first[:-1].tolist(), first[1:].tolist())]


def read_ranks(file: str) -> bytes:
    """The rank file's lines, each a base64 token and its rank."""
    with open(file, "rb") as f:
        return f.read()


class Encoder:
    """Merges slices by rank and remembers the result."""

    def __init__(self, lines: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.known: dict[bytes, tuple[int, ...]] = {}

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one slice: the neighbours with the lowest joint rank merge first, the leftmost of equals."""
        ranks = self.ranks
        if piece in ranks:
            return (ranks[piece],)
        if len(piece) > 200:
            return self._merge_long(piece)
        parts = [piece[i:i + 1] for i in range(len(piece))]
        joint = [ranks.get(a + b, 1 << 30) for a, b in zip(parts, parts[1:])]
        while joint and (lowest := min(joint)) < 1 << 30:
            i = joint.index(lowest)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del joint[i]
            if i < len(joint):
                joint[i] = ranks.get(parts[i] + parts[i + 1], 1 << 30)
            if i:
                joint[i - 1] = ranks.get(parts[i - 1] + parts[i], 1 << 30)
        return tuple(ranks[p] for p in parts)

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        """The same by a heap over linked parts, for slices where rescanning would take too long."""
        import heapq

        n, ranks = len(piece), self.ranks
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            j = end[i]
            if j is None or j >= n or end[j] != stop:
                continue
            end[i], end[j] = stop, None
            if stop < n:
                before[stop] = i
                if (r := ranks.get(piece[i:end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if before[i] >= 0 and (r := ranks.get(piece[before[i]:stop])) is not None:
                heapq.heappush(heap, (r, before[i], stop))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i:end[i]]])
            i = end[i]
        return tuple(ids)

    def encode(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        if len(self.known) > REMEMBERED:
            self.known = {}
        known = self.known
        for piece in set(pieces).difference(known):
            known[piece] = self.merge(piece)
        return [known[p] for p in pieces]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(2)
def encoder(lines: bytes) -> Encoder:
    """One encoder for each vocabulary and worker."""
    return Encoder(lines)


def _encode(texts: list[bytes], lines: bytes) -> tuple[list[list[int]], list[list[int]]]:
    """Per text: token ids, and how many tokens each slice has."""
    use = encoder(lines)
    merged = [use.encode(pieces) for pieces in slices(texts)]
    return [[i for ids in text for i in ids] for text in merged], [list(map(len, text)) for text in merged]


def encode(docs: DataFrame, lines: bytes) -> DataFrame:
    """(doc_id, token_ids, token_ends): ids, and the byte of the text after each token."""

    def run(texts: list[bytes]) -> dict:
        tokens = encoder(lines).tokens
        ids, _ = _encode(texts, lines)
        ends = [np.cumsum([len(tokens[i]) for i in row], dtype=np.int32) for row in ids]
        return {"token_ids": pa.array(ids, pa.list_(pa.int32())), "token_ends": pa.array(ends, pa.list_(pa.int32()))}

    return map_texts(docs, run, "token_ids array<int>, token_ends array<int>")


def check_round_trip(docs: DataFrame, lines: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) after encoding and decoding every text."""

    def run(texts: list[bytes]) -> dict:
        ids, _ = _encode(texts, lines)
        use = encoder(lines)
        return {"n_tokens": pa.array(map(len, ids), pa.int64()),
                "ids_sha256": [hashlib.sha256(" ".join(map(str, row)).encode()).hexdigest() for row in ids],
                "decoded_sha256": [hashlib.sha256(use.decode(row)).hexdigest() for row in ids]}

    return map_texts(docs, run, "n_tokens long, ids_sha256 string, decoded_sha256 string")
