"""A SentencePiece model as a weighted finite-state transducer over the tropical semiring.

The ids of a text are the output of the shortest path through ``text ∘ N ∘ L ∘ M``:

- N, the `Normalizer`, rewrites characters and spaces. It is deterministic, so composing with it is running it.
- L, the lexicon, is a trie that returns to its root with a piece's id and weight. A character
  without a piece of its own has a fallback arc to its bytes, or to the unknown piece.
- M, the `MergeAcceptor`, is needed for BPE models only. Their scores are merge ranks, whose sum means
  nothing. But BPE yields a sequence exactly if it yields each neighbouring pair in it (Berglund and
  van der Merwe, 2023), so M gives every other pair an infinite weight, and one path remains.

The composition is lazy: only states that an input reaches are ever built.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Collection
from itertools import groupby, pairwise
from math import inf

import numpy as np

from cardvigil.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)

_FALLBACK_PENALTY = 10.0
_REMEMBERED, _REMEMBERED_LENGTH = 1 << 19, 64
_ACCEPT = ""
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class _BoundedCache(dict):
    """Memoizes a function for short keys. The cache is cleared when full to bound memory use."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        result = self._compute(key)
        if len(self) >= _REMEMBERED:
            self.clear()
        if len(key) <= _REMEMBERED_LENGTH:
            self[key] = result
        return result


class Normalizer:
    """Applies the model's character map, stored as a double-array trie over bytes, and its whitespace rules."""

    def __init__(self, model: PieceModel, reserved: re.Pattern | None):
        trie_bytes = int.from_bytes(model.character_map[:4], "little")
        self._model, self._reserved = model, reserved
        self._units = np.frombuffer(
            model.character_map[4 : 4 + trie_bytes], "<u4"
        ).tolist()
        self._outputs = model.character_map[4 + trie_bytes :]

    def __call__(self, text: str) -> str:
        model = self._model
        if not text:
            return ""
        if self._units:
            parts = self._reserved.split(text) if self._reserved else [text]
            text = "".join(
                part if i % 2 else self._rewrite(part.encode())
                for i, part in enumerate(parts)
            )
        if model.removes_extra_spaces:
            text = " ".join(filter(None, text.split(" ")))
        text = (" " * model.adds_dummy_prefix + text).replace(" ", model.space)
        return text.rstrip(model.space) if model.removes_extra_spaces else text

    def _rewrite(self, data: bytes) -> str:
        """Replace the longest mapped sequence at each position."""
        units = self._units
        result = bytearray()
        position = 0
        while position < len(data):
            state = _child_offset(units[0])
            stop = position + 1
            output = data[position : position + 1]
            for lookahead in range(position, len(data)):
                state ^= data[lookahead]
                if (unit := units[state]) & 0x800000FF != data[lookahead] or not data[
                    lookahead
                ]:
                    break
                state ^= _child_offset(unit)
                if unit & 0x100:
                    start = units[state] & 0x7FFFFFFF
                    stop = lookahead + 1
                    output = self._outputs[start : self._outputs.index(0, start)]
            result += output
            position = stop
        return result.decode()


def _child_offset(unit: int) -> int:
    """Return the offset from a double-array trie unit to its children."""
    return unit >> 10 << ((unit & 0x200) >> 6)


class MergeAcceptor:
    """Accepts the piece sequences that rank-ordered BPE merges produce. Its state is the last piece read."""

    def __init__(self, ranks: dict[str, float]):
        self._ranks, self._stages = ranks, _BoundedCache(self._assemble)
        self.allows = _BoundedCache(self._stay_apart)

    def _assemble(self, piece: str) -> list[tuple[float, str, str]]:
        """Run BPE on a piece's characters and return (next merge rank, first symbol, last symbol) for each stage."""
        symbols, stages = list(piece), []
        while True:
            merges = (
                (self._ranks.get(left + right, inf), i)
                for i, (left, right) in enumerate(pairwise(symbols))
            )
            rank, i = min(merges, default=(inf, 0))
            stages.append((rank, symbols[0], symbols[-1]))
            if rank == inf:
                return stages
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Return whether BPE forms the second piece and never merges across the boundary. The leftmost merge wins ties."""
        previous, piece = pair
        right_stages = self._stages[piece]
        if not previous or right_stages[-1][1] != piece:
            return right_stages[-1][1] == piece
        left_stages, i, j = self._stages[previous], 0, 0
        while True:
            (left_rank, _, left_symbol), (right_rank, right_symbol, _) = (
                left_stages[i],
                right_stages[j],
            )
            boundary_rank = self._ranks.get(left_symbol + right_symbol, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == inf:
                return True
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)


class Transducer:
    """A compiled model. It caches the shortest path per segment, so reuse one instance across texts."""

    def __init__(self, model: PieceModel):
        self._model = model
        reserved = sorted(
            (piece.text for piece in model.pieces if piece.kind == USER_DEFINED),
            key=len,
            reverse=True,
        )
        self._reserved = (
            re.compile(f"({'|'.join(map(re.escape, reserved))})") if reserved else None
        )
        self._normalize = Normalizer(model, self._reserved)
        self._ids = {
            piece.text: piece_id for piece_id, piece in enumerate(model.pieces)
        }
        self._unknown = next(
            piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == UNKNOWN
        )

        weights = {
            piece.text: -piece.score for piece in model.pieces if piece.kind == NORMAL
        }
        self._allows = None
        if model.algorithm == BPE:
            self._allows = MergeAcceptor(weights).allows
            weights = dict.fromkeys(weights, 1.0)
        self._fallback_weight = max(weights.values(), default=0.0) + _FALLBACK_PENALTY
        self._root: dict = {}
        for text, weight in weights.items():
            state = self._root
            for char in text:
                state = state.setdefault(char, {})
            state[_ACCEPT] = text, weight, array("i", [self._ids[text]]).tobytes()

        self._segments = _segment_pattern(weights, model.space).findall
        self._paths = _BoundedCache(self._shortest_path)
        self._surfaces = np.array(
            [_decode_piece(model, piece_id) for piece_id in range(len(model.pieces))],
            object,
        )
        self._is_byte = np.array([piece.kind == BYTE for piece in model.pieces])

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids. User-defined symbols are never split."""
        normalized, outputs = self._normalize(text), []
        for i, part in enumerate(
            self._reserved.split(normalized) if self._reserved else [normalized]
        ):
            outputs += (
                [array("i", [self._ids[part]])]
                if i % 2
                else map(self._paths.__getitem__, self._segments(part))
            )
        ids = np.frombuffer(b"".join(outputs), np.int32)
        if self._model.byte_fallback or not len(ids):
            return ids
        return ids[
            np.append(True, (ids[1:] != self._unknown) | (ids[:-1] != self._unknown))
        ]

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text. Out-of-range ids map to the unknown piece, and invalid UTF-8 bytes to U+FFFD."""
        model = self._model
        ids = np.where((ids >= 0) & (ids < len(model.pieces)), ids, self._unknown)
        surfaces = self._surfaces[ids].tolist()
        if model.adds_dummy_prefix or model.removes_extra_spaces:
            for i, piece in enumerate(model.pieces[piece_id] for piece_id in ids):
                if piece.text.startswith("▁") and piece.kind != CONTROL:
                    surfaces[i] = surfaces[i][1:]
                if (
                    surfaces[i]
                    or piece.kind != CONTROL
                    and not model.removes_extra_spaces
                ):
                    break
        try:
            if all(surfaces[1:]):
                return b"".join(surfaces).decode()
        except UnicodeDecodeError:
            pass
        # Only adjacent byte pieces can combine into a multi-byte character.
        runs = groupby(
            zip(self._is_byte[ids].tolist(), surfaces, strict=True),
            key=lambda pair: pair[0],
        )
        texts = (
            b"".join(surface for _, surface in run).decode(errors="surrogateescape")
            for _, run in runs
        )
        return _ESCAPED_BYTE.sub("\ufffd", "".join(texts))

    def _fallback(self, char: str) -> tuple[str, float, bytes]:
        ids = (
            [self._ids[f"<0x{byte:02X}>"] for byte in char.encode()]
            if self._model.byte_fallback
            else [self._unknown]
        )
        return char, self._fallback_weight, array("i", ids).tobytes()

    def _shortest_path(self, text: str) -> bytes:
        """Return the packed ids on the minimum-weight path. The composed graph is acyclic, so one pass relaxes every arc.

        M accepts only one sequence per prefix, so the text position alone identifies the state.
        """
        size = len(text)
        root = self._root
        allows = self._allows
        distances = [0.0] + [inf] * size
        best_arcs = [("", 0.0, b"")] * (size + 1)
        for start, char in enumerate(text):
            distance = distances[start]
            previous = best_arcs[start][0]
            state = root.get(char, {})
            arc = state.get(_ACCEPT) or self._fallback(char)
            stop = start + 1
            while True:
                if (
                    arc
                    and distance + arc[1] < distances[stop]
                    and (allows is None or allows[previous, arc[0]])
                ):
                    distances[stop], best_arcs[stop] = distance + arc[1], arc
                if stop == size or (state := state.get(text[stop])) is None:
                    break
                arc, stop = state.get(_ACCEPT), stop + 1
        outputs = []
        while size:
            piece, _, output = best_arcs[size]
            outputs.append(output)
            size -= len(piece)
        return b"".join(reversed(outputs))


def _segment_pattern(pieces: Collection[str], space: str) -> re.Pattern:
    """Build a regex that splits text only at boundaries no piece spans, so segments can be encoded independently.

    Characters are grouped into classes that no piece mixes, such as Latin letters and punctuation, and most
    models have spaces only at the start of a piece. A segment is any leading spaces plus a run of one class.
    """
    char_classes: dict[str, frozenset[str]] = {}
    for body in (piece.lstrip(space) for piece in pieces):
        if space in body:
            return re.compile("(?s).+")
        if len(body) > 1 and not char_classes.get(body[0], frozenset()).issuperset(
            body
        ):
            char_class = frozenset(body).union(
                *(char_classes.get(char, ()) for char in body)
            )
            char_classes |= dict.fromkeys(char_class, char_class)
    runs = "".join(
        f"[{re.escape(''.join(char_class))}]++|"
        for char_class in dict.fromkeys(char_classes.values())
    )
    return re.compile(f"(?s){space}*+(?:{runs}.)|{space}++")


def _decode_piece(model: PieceModel, piece_id: int) -> bytes:
    """Return the bytes that a piece decodes to."""
    text, _, kind = model.pieces[piece_id]
    if kind == BYTE:
        return bytes([int(text[1:-1], 16)])
    return (
        {CONTROL: "", UNKNOWN: model.unknown_text}
        .get(kind, text.replace("▁", " "))
        .encode()
    )
