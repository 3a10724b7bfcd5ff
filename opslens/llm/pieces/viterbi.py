"""Streaming Viterbi segmentation that emits ids while it is still reading the input.

The search keeps only the boundaries where a piece could still start, so the window never exceeds
the length of the longest piece. Each boundary has a path of backpointers. Everything before the
common ancestor of those paths is final, so its ids are committed and its memory is freed.

A unigram model scores a piece by its log probability. BPE scores are merge ranks, and maximizing
their sum does not reproduce BPE. However, the BPE output is the only segmentation in which every
adjacent pair of pieces is also the BPE encoding of that pair's text. Scoring a transition 0 for
such pairs and negative infinity otherwise lets the same search find exactly the BPE ids.
"""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import inf
from operator import add

import numpy as np

from opslens.llm.pieces.model import PieceType, SentencePieceModel

# Subtracted from the lowest piece score to score an out-of-vocabulary character.
UNKNOWN_PENALTY = 10.0
PAIR_CACHE_SIZE = 2**18

# Maps the next character to the piece it completes (empty if none) and its child trie.
type Trie = dict[str, tuple[str, Trie]]


@dataclass(slots=True, eq=False)
class Boundary:
    """A lattice node: the score, last piece and backpointer of the best path to a position."""

    place: int
    score: float
    piece: str
    before: "Boundary | None"


class StreamingViterbi:
    """Streaming Viterbi encoder for one model. Input text must already be normalised."""

    def __init__(self, model: SentencePieceModel) -> None:
        vocab = {
            model.pieces[piece_id].text: piece_id
            for piece_id in model.ids_of(PieceType.NORMAL)
        }
        self._ids = vocab
        self._scores = {
            text: model.pieces[piece_id].score for text, piece_id in vocab.items()
        }
        self._trie = _trie(vocab)
        self._byte_ids = {
            model.pieces[i].surface[0]: i for i in model.ids_of(PieceType.BYTE)
        }
        self._unknown_ids = model.ids_of(PieceType.UNKNOWN)
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._best_step = 0.0 if model.is_bpe else max(self._scores.values())
        cached_merge_step = lru_cache(PAIR_CACHE_SIZE)(self._merge_step)
        self._step = cached_merge_step if model.is_bpe else self._unigram_step

    def encode(self, characters: Iterable[str]) -> Iterator[int]:
        """Encode a character stream, yielding each id as soon as later input cannot change it."""
        root = self._trie
        score_step = self._step
        max_step_score = self._best_step
        committed = latest = Boundary(0, 0.0, "", None)
        window: list[tuple[Trie, Boundary]] = []
        for position, character in enumerate(characters, 1):
            best_score = -inf
            last_piece = character
            backpointer = latest
            next_window = []
            for node, start in window:
                if character in node:
                    piece, children = node[character]
                    if piece and start.score + max_step_score > best_score:
                        if (
                            score := start.score + score_step(start.piece, piece)
                        ) > best_score:
                            best_score = score
                            last_piece = piece
                            backpointer = start
                    if children:
                        next_window.append((children, start))
            # A single character is always a candidate, even if it is out of vocabulary.
            if latest.score + max_step_score > best_score:
                if (
                    score := latest.score + score_step(latest.piece, character)
                ) > best_score:
                    best_score = score
                    last_piece = character
                    backpointer = latest
            if character in root:
                next_window.append((root[character][1], latest))
            latest = Boundary(position, best_score, last_piece, backpointer)
            window = next_window
            if not window or window[0][1] is not committed:
                if (ancestor := _find_common_ancestor(latest, window)) is not committed:
                    committed = ancestor
                    yield from self._commit(ancestor)
        yield from self._commit(latest)

    def safe_cuts(self) -> np.ndarray:
        """Return a mask of the byte pairs no piece or character spans, where all paths converge."""
        cuts = np.ones((256, 256), bool)
        cuts[:, 0x80:0xC0] = False
        for text in self._ids:
            piece_bytes = list(text.encode())
            cuts[piece_bytes[:-1], piece_bytes[1:]] = False
        return cuts

    def _commit(self, end: Boundary) -> list[int]:
        """Return the ids from the last commit up to ``end``, then clear its backpointer."""
        ids, boundary = [], end
        while boundary.before:
            if boundary.piece in self._ids:
                ids.append(self._ids[boundary.piece])
            elif self._byte_ids:
                ids += map(self._byte_ids.get, reversed(boundary.piece.encode()))
            else:
                ids += self._unknown_ids
            boundary = boundary.before
        end.before = None
        return ids[::-1]

    def _unigram_step(self, _: str, piece: str) -> float:
        return self._scores.get(piece, self._unknown_score)

    def _merge_step(self, previous: str, piece: str) -> float:
        """Return 0 if BPE-encoding the two pieces' text ends in ``piece``, otherwise ``-inf``.

        Merges are applied highest score first, with ties going to the leftmost pair.
        """
        symbols = list(previous + piece)
        while len(symbols) > 1:
            scores = [
                self._scores.get(pair, -inf) for pair in map(add, symbols, symbols[1:])
            ]
            if (best_score := max(scores)) == -inf:
                break
            merge_index = scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return 0.0 if symbols[-1] == piece else -inf


def _trie(pieces: Collection[str]) -> Trie:
    root: Trie = {}
    for piece in pieces:
        node = root
        for length, character in enumerate(piece, 1):
            prefix_piece = piece[:length] if piece[:length] in pieces else ""
            _, node = node.setdefault(character, (prefix_piece, {}))
    return root


def _find_common_ancestor(
    latest: Boundary, window: list[tuple[Trie, Boundary]]
) -> Boundary:
    """Return the lowest common ancestor of ``latest`` and every boundary in the window."""
    ancestor = latest
    for _, other in window:
        while other is not ancestor:
            if other.place > ancestor.place:
                other = other.before
            else:
                ancestor = ancestor.before
    return ancestor
