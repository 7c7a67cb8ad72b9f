"""Subword segmentation with a single Viterbi pass that reuses work across common prefixes.

Iterating over sorted words is a depth-first traversal of a trie. The stack of forward scores is truncated
to the common prefix of the current and previous words, so only the remaining suffix is scored.

A unigram model scores each transition by its piece. BPE scores are merge ranks, so summing them is
meaningless. However, a sequence is a valid BPE encoding if and only if every adjacent pair of pieces is
unchanged when re-encoded in isolation. A transition therefore scores 0 for such a pair and -inf otherwise,
and the only path with a finite score gives the token IDs that the model was trained on.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from itertools import pairwise
from math import inf

from tidemark.llm.piece_model import PieceModel

# Unknown characters score this much below the lowest-scoring piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0
_MAX_CACHE_ENTRIES = 500_000


class _BoundedCache(dict):
    """Size-limited memoization cache that is cleared when full. A hit costs only a dict lookup."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        self[key] = value = self._compute(key)
        return value


class Segmenter:
    """Segments words into pieces using the given model. `steps_taken` counts the trie nodes scored so far."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._beginnings = {
            piece[:length] for piece in model.ids for length in range(len(piece) + 1)
        }
        self._unknown_score = (
            min(model.scores[id_] for id_ in model.ids.values()) - _UNKNOWN_PENALTY
        )
        self._endings = _BoundedCache(self._pieces_ending)
        self._step_scores = _BoundedCache(
            self._merge_score if model.is_bpe else self._piece_score
        )
        self.steps_taken = 0

    def segment(self, words: Iterable[str]) -> tuple[list[int], list[int]]:
        """Return the flattened token IDs and the token count per word. Sort `words` to maximize prefix reuse."""
        suffix_matches = self._endings
        transition_scores = self._step_scores
        vocab_size = len(self._model.scores)
        # One entry per prefix: (best score, last piece ID, last piece length, longest suffix that can start a piece).
        stack = [(0.0, self._model.unknown_id, 0, "")]
        token_ids, token_counts, prev_word = [], [], ""
        for word in words:
            prefix_length = 0
            for prev_char, curr_char in zip(prev_word, word):
                if prev_char != curr_char:
                    break
                prefix_length += 1
            del stack[prefix_length + 1 :]
            suffix = stack[-1][3]
            for char in word[prefix_length:]:
                suffix, candidates = suffix_matches[suffix + char]
                best_score = -inf
                best_piece_id = candidates[-1][1]
                best_length = 1
                for length, piece_id in candidates:
                    prev_state = stack[-length]
                    score = (
                        prev_state[0]
                        + transition_scores[prev_state[1] * vocab_size + piece_id]
                    )
                    if score > best_score:
                        best_score = score
                        best_piece_id = piece_id
                        best_length = length
                stack.append((best_score, best_piece_id, best_length, suffix))
            path = self._trace_back(word, stack)
            token_ids += path
            token_counts.append(len(path))
            self.steps_taken += len(word) - prefix_length
            prev_word = word
        return token_ids, token_counts

    def _trace_back(self, word: str, stack: list[tuple]) -> list[int]:
        unknown_id = self._model.unknown_id
        byte_ids = self._model.byte_ids
        path, end = [], len(word)
        while end:
            _, piece_id, length, _ = stack[end]
            end -= length
            if piece_id != unknown_id:
                path.append(piece_id)
            elif byte_ids:
                path += [byte_ids[byte] for byte in reversed(word[end].encode())]
            elif path[-1:] != [unknown_id]:
                path.append(unknown_id)
        path.reverse()
        return path

    def _pieces_ending(self, text: str) -> tuple[str, tuple[tuple[int, int], ...]]:
        """Return the longest suffix of `text` that is a piece prefix, and (length, ID) for each piece ending `text`."""
        piece_ids = self._model.ids
        suffixes = [text[start:] for start in range(len(text) + 1)]
        multi_char_matches = [
            (len(suffix), piece_ids[suffix])
            for suffix in suffixes[:-2]
            if suffix in piece_ids
        ]
        longest_suffix = next(
            suffix for suffix in suffixes if suffix in self._beginnings
        )
        return longest_suffix, (
            *multi_char_matches,
            (1, piece_ids.get(text[-1], self._model.unknown_id)),
        )

    def _piece_score(self, transition: int) -> float:
        piece_id = transition % len(self._model.scores)
        return (
            self._unknown_score
            if piece_id == self._model.unknown_id
            else self._model.scores[piece_id]
        )

    def _merge_score(self, transition: int) -> float:
        model = self._model
        pieces = [
            model.surfaces[id_].decode()
            for id_ in divmod(transition, len(model.scores))
            if id_ != model.unknown_id
        ]
        symbols = list("".join(pieces))
        while merges := [
            (-model.scores[model.ids[left + right]], index)
            for index, (left, right) in enumerate(pairwise(symbols))
            if left + right in model.ids
        ]:
            index = min(merges)[1]
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return 0.0 if symbols == pieces else -inf
