"""A SentencePiece model as a weighted finite-state transducer from characters to piece ids.

Weights are in the tropical semiring: they add along a path, and the minimum-weight path is selected. Three transducers
are composed:

* The normaliser replaces each space with the space marker and, if the model requires it, adds one as a dummy prefix.
* The lexicon is a trie that emits an id and returns to its root wherever a piece ends. An out-of-vocabulary character
  takes a fallback arc, which emits the ids of its UTF-8 bytes.
* The grammar's state is the previous piece. For a unigram model every transition has zero weight, so only the piece
  scores matter. For a BPE model a transition has infinite weight if a merge would have crossed the boundary between
  the two pieces. A sequence is the BPE encoding if and only if it has no such adjacent pair (Berglund and van der
  Merwe, "Formalizing BPE Tokenization", 2023), so the shortest path is exactly the BPE segmentation.

The first two are composed when the model is compiled. The grammar has an arc for every pair of pieces, so its arcs are
computed lazily.
"""

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadledger.llm.arrays import (
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    offsets_to_row_indices,
    run_start_mask,
)
from roadledger.llm.piece_model import PieceType, Piece, PieceModel
from roadledger.llm.segments import SegmentEncoder

SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "
_FALLBACK_PENALTY = 10.0
_NO_PIECE = ""
_INVALID_BYTE = 0xFF
_STEP_CACHE_SIZE = 1 << 17

# Maps each of Python's surrogate escapes for undecodable bytes to one replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")

# An arc back to the lexicon root: (output ids, weight, next grammar state).
_Exit = tuple[tuple[int, ...], float, str]


class PieceTransducer:
    def __init__(self, model: PieceModel):
        self._model = model
        self._scores = {
            piece.text: piece.score
            for piece in model.pieces
            if piece.kind == PieceType.NORMAL
        }
        surfaces = [_piece_to_bytes(piece) for piece in model.pieces]
        self._byte_ids = {
            surfaces[piece_id][0]: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == PieceType.BYTE
        }
        self._fallback_weight = _FALLBACK_PENALTY - min(
            self._scores.values(), default=0.0
        )
        self._arcs: list[dict[str, int]] = [{}]
        self._exits: dict[int, _Exit] = {}
        # Byte pairs that are adjacent on some lexicon path. Between any other pair, all paths are at the root.
        self._joined = np.zeros((256, 256), bool)
        for piece_id, piece in enumerate(model.pieces):
            if piece.kind == PieceType.NORMAL:
                self._add_piece(piece_id, piece)

        # When decoding, one extra sentinel id represents all out-of-vocabulary ids.
        surfaces.append(_UNKNOWN_TEXT.encode())
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_silent = np.array([not surface for surface in surfaces])
        self._continues = np.array(
            [b"\x80" <= surface[:1] < b"\xc0" for surface in surfaces]
        )
        self._is_marked = np.array(
            [piece.text.startswith(SPACE_MARK) for piece in model.pieces] + [False]
        )
        self._merges = lru_cache(maxsize=None)(self._trace_merges)
        self._step_weight = lru_cache(maxsize=_STEP_CACHE_SIZE)(self._grammar_weight)
        self._encode = SegmentEncoder(
            self._at_root, lambda segments: map(self.shortest_path, segments)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as ids, splitting it where all paths converge and joining the segments' shortest paths."""
        texts = texts.cast(pa.string()).fill_null("")
        if self._model.squeezes_spaces:
            texts = pc.replace_substring_regex(
                pc.utf8_rtrim(pc.utf8_ltrim(texts, " "), f" {SPACE_MARK}"), "  +", " "
            )
        if self._model.adds_prefix:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        return self._encode(texts)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text by applying the inverse transducer, which has only one path."""
        id_offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._model.pieces)), ids, len(self._model.pieces)
        )
        # A control id emits nothing, but a multi-byte character cannot span it.
        ids[1:][self._is_silent[ids[:-1]] & self._continues[ids[1:]]] = self._byte_ids[
            _INVALID_BYTE
        ]
        data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        prefix_lengths = np.zeros(len(id_lists), np.int64)
        if self._model.adds_prefix:
            non_empty = np.flatnonzero(np.diff(byte_offsets))
            rows = offsets_to_row_indices(id_offsets)[non_empty]
            is_first = run_start_mask(rows)
            prefix_lengths[rows[is_first]] = self._is_marked[ids[non_empty[is_first]]]
        contents = unflatten_bytes(data, byte_offsets[id_offsets]).to_pylist()
        return pa.array(
            [
                _decode_utf8(content[skip:])
                for content, skip in zip(contents, prefix_lengths)
            ],
            pa.string(),
        )

    def shortest_path(self, text: str) -> list[int]:
        """Compose the transducers with ``text`` and return the output ids of the minimum-weight path.

        The composition is acyclic, so a single left-to-right Viterbi pass is enough. Its states at the lexicon root
        are (text position, previous piece) pairs, and each stores its distance and the arc that reached it.
        """
        arcs = self._arcs
        exits = self._exits
        transition_weight = self._step_weight
        lattice: list[dict[str, tuple]] = [{} for _ in range(len(text) + 1)]
        lattice[0][_NO_PIECE] = (0.0, (), None)
        for start in range(len(text)):
            predecessors, state = lattice[start].items(), 0
            for end in range(start + 1, len(text) + 1):
                state = arcs[state].get(text[end - 1])
                if exit_arc := exits.get(state) or (
                    end == start + 1 and self._fallback(text[start])
                ):
                    output, weight, piece = exit_arc
                    for prev_piece, path in predecessors:
                        distance = (
                            path[0] + weight + transition_weight(prev_piece, piece)
                        )
                        if distance < (
                            lattice[end][piece][0]
                            if piece in lattice[end]
                            else math.inf
                        ):
                            lattice[end][piece] = (distance, output, path)
                if state is None:
                    break
        path, ids = min(lattice[-1].values(), key=lambda path: path[0]), []
        while path:
            ids.extend(reversed(path[1]))
            path = path[2]
        return ids[::-1]

    def _add_piece(self, piece_id: int, piece: Piece) -> None:
        state, prev_bytes = 0, []
        for character in piece.text:
            inputs = (" ", SPACE_MARK) if character == SPACE_MARK else (character,)
            if character not in self._arcs[state]:
                self._arcs[state].update(dict.fromkeys(inputs, len(self._arcs)))
                self._arcs.append({})
                for symbol in inputs:
                    for byte in prev_bytes:
                        self._joined[byte, symbol.encode()[0]] = True
            state = self._arcs[state][character]
            prev_bytes = [symbol.encode()[-1] for symbol in inputs]
        self._exits[state] = (
            (piece_id,),
            -piece.score,
            piece.text if self._model.merges_pairs else _NO_PIECE,
        )

    def _fallback(self, character: str) -> _Exit:
        utf8_bytes = character.replace(" ", SPACE_MARK).encode()
        return (
            tuple(self._byte_ids[byte] for byte in utf8_bytes),
            self._fallback_weight,
            _NO_PIECE,
        )

    def _at_root(self, data: np.ndarray) -> np.ndarray:
        starts_character = data[1:] & 0xC0 != 0x80
        return (
            starts_character
            & ~self._joined.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
        )

    def _grammar_weight(self, left: str, right: str) -> float:
        """Return 0 if BPE can produce ``left`` followed by ``right``, and infinity otherwise.

        Replays both pieces' merges, highest score first and leftmost on ties, to detect a merge across their boundary.
        """
        if left == _NO_PIECE or right == _NO_PIECE:
            return 0.0 if right == _NO_PIECE or self._merges(right) else math.inf
        left_merges = self._merges(left)
        right_merges = self._merges(right)
        left_index = right_index = 0
        while left_index < len(left_merges) and right_merges:
            (left_score, _, last_symbol), (right_score, first_symbol, _) = (
                left_merges[left_index],
                right_merges[right_index],
            )
            boundary_score = self._scores.get(last_symbol + first_symbol)
            if (
                boundary_score is not None
                and boundary_score > left_score
                and boundary_score >= right_score
            ):
                break
            if left_score >= right_score:
                left_index += 1
            else:
                right_index += 1
        return 0.0 if left_index == len(left_merges) else math.inf

    def _trace_merges(self, piece: str) -> list[tuple[float, str, str]]:
        """Return the BPE merges that build ``piece``, or an empty list if it is unreachable.

        Each entry holds the merge's score and the first and last symbols before that merge.
        """
        symbols, trace = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            if max(scores) == -math.inf:
                return []
            best = scores.index(max(scores))
            trace.append((scores[best], symbols[0], symbols[-1]))
            symbols[best : best + 2] = [symbols[best] + symbols[best + 1]]
        return [*trace, (-math.inf, piece, piece)]


def _piece_to_bytes(piece: Piece) -> bytes:
    match piece.kind:
        case PieceType.BYTE:
            return bytes([int(piece.text[1:-1], 16)])
        case PieceType.CONTROL:
            return b""
        case PieceType.UNKNOWN:
            return _UNKNOWN_TEXT.encode()
    return piece.text.replace(SPACE_MARK, " ").encode()


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
