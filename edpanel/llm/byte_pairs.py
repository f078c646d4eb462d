"""Byte-pair encoding and decoding as a streaming transducer.

The vocabulary file is the JSON format of the tokenizers library with a
byte-level model.  Text is cut into pieces by the model's split pattern.  A
piece no longer than the lookahead is merged at once.  A longer one is streamed: for each
prefix its last token is found, and tokens are given out as soon as every way
in which the piece can go on agrees on them.  No continuation reaches back
further than the longest token, which is the lookahead that the merge list
needs, so memory doesn't grow with a piece that has no white space.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Contractions, then letters, digits or signs with one space before, then white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pieces kept with their ids, and their greatest length.
CACHE_ENTRIES = 600_000
CACHED_CHARS = 64
#: Tokens that the decoder takes at a time.
DECODE_STEP = 1 << 16


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in the file: printable ones for themselves, the rest from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class _Pieces(dict):
    """Encoded ids, as int32 bytes, of the pieces that a process has met.

    When half of the entries are new, those that haven't been used since the last time are dropped.
    """

    def __init__(self, encode_piece, entries: int):
        super().__init__()
        self.encode_piece = encode_piece
        self.entries = entries
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        found = self.older.get(piece) or self.encode_piece(piece)
        if len(piece) <= CACHED_CHARS:
            if 2 * len(self) >= self.entries:
                self.older = self.copy()
                self.clear()
            self[piece] = found
        return found


class BytePairCodec:
    def __init__(self, model_json: str, cache_entries: int = CACHE_ENTRIES):
        model = json.loads(model_json)
        alphabet = byte_alphabet()
        ids = {bytes(alphabet[c] for c in token): i for token, i in model["model"]["vocab"].items()}
        self.specials = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.ids = ids
        self.tokens = [b""] * (max([*ids.values(), *self.specials.values()]) + 1)
        for token, i in [*ids.items(), *((t.encode(), i) for t, i in self.specials.items())]:
            self.tokens[i] = token
        self.of_byte = [ids[bytes([b])] for b in range(256)]
        #: Pairs of ids: rank * size + merged id, so that the smallest value is the merge that goes first.
        self.merges: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            a, b = (bytes(alphabet[c] for c in x) for x in (pair.split(" ") if isinstance(pair, str) else pair))
            self.merges[ids[a], ids[b]] = rank * len(self.tokens) + ids[a + b]
        self.no_merge = len(self.merges) * len(self.tokens)
        self.lookahead = max(map(len, ids))
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) + ")") if self.specials else None
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.pieces = _Pieces(self._encode_piece, cache_entries)
        self.neighbours: dict[tuple[int, int], bool] = {}
        #: Merges short pieces in compiled code, by token ids instead of the merge list; that is the same if ids follow the list.
        self.merger = None
        merged = [*self.of_byte, *(value % len(self.tokens) for value in self.merges.values())]
        if merged[256:] == sorted(set(merged[256:])) and len(set(merged)) == len(ids) and max(self.of_byte) < min(merged[256:], default=256):
            self.merger = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ids, special_tokens={})

    def merge(self, piece: bytes) -> list[int]:
        """Apply the lowest-ranked merge, leftmost first, until none is left."""
        ids = [self.of_byte[b] for b in piece]
        find, none = self.merges.get, self.no_merge
        order = [find(pair, none) for pair in zip(ids, ids[1:])]
        while order and (best := min(order)) < none:
            i = order.index(best)
            ids[i:i + 2] = [best % len(self.tokens)]
            del order[i]
            if i:
                order[i - 1] = find((ids[i - 1], ids[i]), none)
            if i < len(order):
                order[i] = find((ids[i], ids[i + 1]), none)
        return ids

    def _can_follow(self, a: int, b: int) -> bool:
        known = self.neighbours.get((a, b))
        if known is None:
            if len(self.neighbours) >= CACHE_ENTRIES:
                self.neighbours.clear()
            known = self.neighbours[a, b] = self.merge(self.tokens[a] + self.tokens[b]) == [a, b]
        return known

    def stream(self, piece: bytes) -> Iterator[list[int]]:
        """Token ids of a piece in lists, each given out once no later byte can change it."""
        last: dict[int, tuple[int, int]] = {}  # end of a prefix: its last token and where that begins
        given = 0

        def until(end: int) -> list[int]:
            out = []
            while end > given:
                token, end = last[end]
                out.append(token)
            return out[::-1]

        for end in range(1, len(piece) + 1):
            for start in range(max(given, end - self.lookahead), end):
                token = self.ids.get(piece[start:end])
                if token is not None and (start == given or self._can_follow(last[start][0], token)):
                    last[end] = token, start
                    break
            if end % self.lookahead == 0 and end - given >= 2 * self.lookahead:
                live = set(range(end - self.lookahead + 1, end + 1))
                while len(live) > 1:
                    live.add(last[newest][1]) if (newest := max(live)) > given else None
                    live.discard(newest)
                stable = live.pop()
                if stable > given:
                    yield until(stable)
                    for old in range(given + 1, stable):
                        last.pop(old, None)
                    given = stable
        yield until(len(piece))

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        if len(data) <= self.lookahead:
            return array("i", self.merger.encode_ordinary(piece) if self.merger else self.merge(data)).tobytes()
        return b"".join(array("i", stable).tobytes() for stable in self.stream(data))

    def _encode_plain(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def encode(self, text: str) -> bytes:
        """Token ids of a text as int32 bytes; strings of special tokens become those tokens."""
        if self.special is None or not any(s in text for s in self.specials):
            return self._encode_plain(text)
        return b"".join(np.int32(self.specials[part]).tobytes() if part in self.specials else self._encode_plain(part)
                        for part in self.special.split(text) if part)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included; broken UTF-8 gives U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        out = [state.decode(b"".join(map(self.tokens.__getitem__, ids[i:i + DECODE_STEP].tolist())))
               for i in range(0, len(ids), DECODE_STEP)]
        return "".join(out) + state.decode(b"", final=True)


_loaded: dict[str, BytePairCodec] = {}


def _codec(model_json: str, digest: str, cache_entries: int) -> BytePairCodec:
    """The codec that this process keeps between tasks; one at a time."""
    if digest not in _loaded or _loaded[digest].pieces.entries != cache_entries:
        _loaded.clear()
        _loaded[digest] = BytePairCodec(model_json, cache_entries)
    return _loaded[digest]


def _read_model(path: str) -> tuple[str, str]:
    with open(path, encoding="utf-8") as file:
        model = file.read()
    return model, hashlib.sha256(model.encode()).hexdigest()


def encode_text(text: Column | str, model_path: str, cache_entries: int = CACHE_ENTRIES) -> Column:
    """Token ids (array of int) of each whole text; a null text counts as empty.

    The session's driver reads the vocabulary file and sends it with the task.  Each
    worker process keeps up to `cache_entries` encoded pieces, of about 170 bytes each; jobs with
    other memory needs on the same workers should keep fewer, in encoding and decoding alike.
    """
    model, digest = _read_model(model_path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(model, digest, cache_entries)
        parts = [codec.encode(t.as_py() or "") for t in texts]
        offsets = np.zeros(len(parts) + 1, dtype=np.int64)
        np.cumsum([len(p) // 4 for p in parts], out=offsets[1:])
        values = np.frombuffer(b"".join(parts), dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))

    return encode(F.col(text) if isinstance(text, str) else text)


def decode_ids(ids: Column | str, model_path: str, cache_entries: int = CACHE_ENTRIES) -> Column:
    """The text of an array of token ids; null ids give an empty text."""
    model, digest = _read_model(model_path)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        codec = _codec(model, digest, cache_entries)
        return pa.array([codec.decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else "" for x in lists], pa.string())

    return decode(F.col(ids) if isinstance(ids, str) else ids)
