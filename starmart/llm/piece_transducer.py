"""A SentencePiece model compiled to a cascade of weighted finite-state transducers.

A text's token ids are the output of the shortest path, in the tropical semiring, through

    text  o  Normaliser  o  Lexicon  o  MergeGrammar

The normaliser rewrites bytes. The lexicon has a weighted path for every piece and a high-cost
fallback arc for every byte. A unigram model needs only these two stages. BPE scores are merge
ranks, so they cannot be summed as path weights. However, a segmentation is the canonical BPE
tokenization if and only if every pair of adjacent pieces is canonical, so an acceptor of such pairs
leaves only that path. See Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA" (2024). All compositions are lazy, and traversal is vectorised across words.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    texts_to_bytes,
)
from starmart.llm.piece_model import BYTE, NORMAL, SPACE_MARKER, PieceModel
from starmart.llm.word_cache import EncodedBatch, encode_by_word

# Sentinel byte that never occurs in UTF-8. Prepended to each word as its lattice's start state.
START_MARKER = 0xFF
FALLBACK_WEIGHT = 1e6
# With fewer words than this remaining, a scalar loop is faster than the vectorised path.
SMALL_BATCH_WORDS = 24
WORDS_PER_BATCH = 30_000


class Normaliser:
    """Applies the model's character map (longest match first) and whitespace rules."""

    def __init__(self, model: PieceModel):
        self.adds_space = model.adds_leading_space
        self.squeezes = model.squeezes_spaces
        # Character map layout: trie size, double-array trie, null-terminated replacement strings.
        trie_size = int.from_bytes(model.character_map[:4], "little")
        self.units = np.frombuffer(
            model.character_map[4 : 4 + trie_size], "<u4"
        ).astype(np.int64)
        self.outputs = model.character_map[4 + trie_size :]

    def _rewrite(self, text: bytes) -> bytes:
        def get_base(units: np.ndarray) -> np.ndarray:
            return units >> 10 << ((units & 0x200) >> 6)

        data = np.frombuffer(text + bytes([START_MARKER]), np.uint8)
        starts, matches = np.flatnonzero(data), {}
        ends, states = starts, get_base(self.units[0])
        while len(starts):
            states = states ^ data[ends]
            units = self.units[states]
            active = (
                (units & 0x800000FF == data[ends])
                & (data[ends] != 0)
                & (data[ends] != START_MARKER)
            )
            starts, ends, units = starts[active], ends[active] + 1, units[active]
            states = states[active] ^ get_base(units)
            is_final = units & 0x100 > 0
            outputs = self.units[states[is_final]] & 0x7FFFFFFF
            matches.update(
                zip(
                    starts[is_final].tolist(),
                    zip(ends[is_final].tolist(), outputs.tolist()),
                )
            )
        parts, cursor = [], 0
        for start, (end, output) in sorted(matches.items()):
            if start >= cursor:
                parts += [
                    text[cursor:start],
                    self.outputs[output : self.outputs.index(0, output)],
                ]
                cursor = end
        return b"".join([*parts, text[cursor:]])

    def __call__(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        has_text = pc.greater(pc.binary_length(texts), 0)
        if len(self.units):
            texts = pa.array(map(self._rewrite, texts.to_pylist()), pa.large_binary())
        if self.squeezes:
            texts = pc.replace_substring_regex(texts, b"  +", b" ").cast(
                pa.large_string()
            )
            texts = pc.utf8_rtrim(pc.utf8_ltrim(texts, " "), f" {SPACE_MARKER}")
            has_text = pc.greater(pc.binary_length(texts), 0)
        texts = pc.replace_substring(
            texts.cast(pa.large_binary()), SPACE_MARKER.encode(), b" "
        )
        if self.adds_space:
            texts = pc.if_else(
                has_text, pc.binary_replace_slice(texts, 0, 0, b" "), texts
            )
        return texts


class Lexicon:
    """Trie of all pieces. Per-piece arrays end with a sentinel entry for id -1 (no piece)."""

    def __init__(self, model: PieceModel):
        vocab = list(zip(model.surfaces, model.types))
        ids = {
            surface: i
            for i, (surface, piece_type) in enumerate(vocab)
            if piece_type == NORMAL
        }
        prefixes = dict.fromkeys(
            piece[:size] for piece in ids for size in range(1, len(piece) + 1)
        )
        state_ids = {b"": -1} | {prefix: i for i, prefix in enumerate(prefixes)}
        # Arc i is keyed by its source state and input byte, and leads to state i.
        self.arcs = pd.Index(
            [state_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self.output = np.array([ids.get(prefix, -1) for prefix in prefixes])
        self.sizes = np.array([*map(len, model.surfaces), 0])

        def find_longest_suffix(piece: bytes) -> int:
            return next(
                (ids[piece[i:]] for i in range(1, len(piece)) if piece[i:] in ids), -1
            )

        self.next_shorter = np.array([*map(find_longest_suffix, model.surfaces), -1])
        self.weights = (
            np.ones(len(vocab)) if model.merges_pairs else -np.array(model.scores)
        )
        byte_ids = {
            surface[0]: i
            for i, (surface, piece_type) in enumerate(vocab)
            if piece_type == BYTE
        }
        self.fallback = np.array([byte_ids[byte] for byte in range(256)])

    def compose(self, data: np.ndarray) -> np.ndarray:
        """Return the longest piece ending at each byte. Follow ``next_shorter`` for the others."""
        longest = np.full(len(data), -1)
        ends = np.arange(len(data))
        states = -1
        while len(ends):
            states = self.arcs.get_indexer(states * 256 + data[ends].astype(np.int64))
            active = np.flatnonzero(states >= 0)
            ends, states = ends[active], states[active]
            pieces = self.output[states]
            matched = np.flatnonzero(pieces >= 0)
            longest[ends[matched]] = pieces[matched]
            ends += 1
        return longest


class MergeGrammar:
    """Acceptor of canonical BPE pairs. Its state is the last piece; arcs are computed lazily."""

    _CACHE_BITS = 20

    def __init__(self, model: PieceModel):
        vocab = list(zip(model.surfaces, model.scores, model.types))
        self.spellings = [
            piece.decode() if piece_type == NORMAL else ""
            for piece, _, piece_type in vocab
        ]
        self.ranks = {
            piece.decode(): -score
            for piece, score, piece_type in vocab
            if piece_type == NORMAL
        }
        self.histories, self.cache = {}, None

    def _history(self, piece: int) -> list[tuple[float, str, str]]:
        """Return (next merge rank, first symbol, last symbol) for each BPE step of a piece."""
        if piece not in self.histories:
            symbols, steps = list(self.spellings[piece]), []
            while True:
                ranks = [
                    self.ranks.get(a + b, math.inf)
                    for a, b in zip(symbols, symbols[1:])
                ]
                steps.append((min(ranks, default=math.inf), symbols[0], symbols[-1]))
                if steps[-1][0] == math.inf:
                    break
                merge_idx = ranks.index(steps[-1][0])
                symbols[merge_idx : merge_idx + 2] = [
                    symbols[merge_idx] + symbols[merge_idx + 1]
                ]
            self.histories[piece] = steps
        return self.histories[piece]

    def allows(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the two pieces' concatenated text as the same two pieces.

        Rank ties are broken in favour of the leftmost merge.
        """
        right_history = self._history(right)
        if right_history[-1][1] != self.spellings[right]:
            return False
        if not self.spellings[left]:
            return True
        left_history, i, j = self._history(left), 0, 0
        while True:
            (left_rank, _, last), (right_rank, first, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_rank = self.ranks.get(last + first, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)

    def allows_each(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorised ``allows``, using a fixed-size cache with the result in the low bit."""
        if self.cache is None:
            self.cache = np.full(1 << self._CACHE_BITS, -1)
        pairs = left << 24 | right
        slots = (pairs * 0x2545F4914F6CDD1D >> 64 - self._CACHE_BITS) & len(
            self.cache
        ) - 1
        entries = self.cache[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            allowed = [
                self.allows(*divmod(pair, 1 << 24)) for pair in new_pairs.tolist()
            ]
            entries[misses] = self.cache[slots[misses]] = (new_pairs << 1 | allowed)[
                inverse
            ]
        return entries & 1 == 1


class PieceTransducer:
    """Encodes text with the full transducer cascade and decodes token ids back to text."""

    def __init__(self, model: PieceModel):
        self.normaliser = Normaliser(model)
        self.lexicon = Lexicon(model)
        self.grammar = MergeGrammar(model) if model.merges_pairs else None
        self.is_normal = np.array(model.types) == NORMAL
        self.surfaces, self.surface_bounds = texts_to_bytes(pa.array(model.surfaces))
        # A byte pair found in no piece is a safe split point: every path is in the start state.
        self.separable = np.ones(1 << 16, bool)
        normal_pieces = (
            piece
            for piece, piece_type in zip(model.surfaces, model.types)
            if piece_type == NORMAL
        )
        self.separable[
            [a << 8 | b for piece in normal_pieces for a, b in zip(piece, piece[1:])]
        ] = False

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode full texts, returning flattened token ids and per-text offsets."""

        def is_separable(
            left: np.ndarray, right: np.ndarray, _: np.ndarray
        ) -> np.ndarray:
            return self.separable.take(left.astype(np.uint16) << 8 | right)

        def encode_words(data: np.ndarray, offsets: np.ndarray) -> EncodedBatch:
            ids = [np.zeros(0, np.int32)]
            counts = [np.zeros(0, np.int64)]
            for start in range(0, len(offsets) - 1, WORDS_PER_BATCH):
                batch_offsets = offsets[start : start + WORDS_PER_BATCH + 1]
                lattice = _Lattice(
                    self,
                    data[batch_offsets[0] : batch_offsets[-1]],
                    batch_offsets - batch_offsets[0],
                )
                for results, batch_result in zip(
                    (ids, counts), lattice.shortest_paths()
                ):
                    results.append(batch_result)
            return np.concatenate(ids), sizes_to_offsets(np.concatenate(counts))

        normalised = texts_to_bytes(self.normaliser(texts))
        return encode_by_word(*normalised, is_separable, encode_words)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode lists of valid token ids to text. Invalid UTF-8 bytes become U+FFFD."""
        sizes = self.lexicon.sizes[ids]
        starts = self.surface_bounds[ids]
        if self.normaliser.adds_space or self.normaliser.squeezes:
            # Strip the leading space added by encoding from each text's first non-empty piece.
            non_empty = np.append(np.flatnonzero(sizes), len(ids))
            first = non_empty[np.searchsorted(non_empty, offsets[:-1])]
            first = first[first < offsets[1:]]
            first = first[
                self.is_normal[ids[first]] & (self.surfaces[starts[first]] == ord(" "))
            ]
            starts[first] += 1
            sizes[first] -= 1
        texts = to_binary_array(
            self.surfaces[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[offsets],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


class _Lattice:
    """Segmentation lattice of words composed with the cascade, with one state after each byte.

    Each state stores its shortest ``distance`` and the ``last`` piece on that path. The grammar
    accepts one segmentation of any prefix, so that piece is also the only grammar state there.
    """

    def __init__(
        self, transducer: PieceTransducer, data: np.ndarray, offsets: np.ndarray
    ):
        self.lexicon = transducer.lexicon
        self.grammar = transducer.grammar
        self.data = np.insert(data, offsets, START_MARKER)
        self.origins = offsets + np.arange(len(offsets))
        self.longest = self.lexicon.compose(self.data)
        self.last, self.distance = self.lexicon.fallback[self.data], np.zeros(
            len(self.data)
        )

    def _relax(self, states: np.ndarray) -> None:
        """Relax the incoming arcs of one state per word, vectorised across words."""
        lexicon, distance = self.lexicon, self.distance
        distance[states] = distance[states - 1] + FALLBACK_WEIGHT
        pieces = self.longest[states]
        while len(pending_arcs := np.flatnonzero(pieces >= 0)):
            states = states[pending_arcs]
            pieces = pieces[pending_arcs]
            sources = states - lexicon.sizes[pieces]
            costs = distance[sources] + lexicon.weights[pieces]
            improved = costs < distance[states]
            if self.grammar:
                improved &= self.grammar.allows_each(self.last[sources], pieces)
            improved = np.flatnonzero(improved)
            distance[states[improved]], self.last[states[improved]] = (
                costs[improved],
                pieces[improved],
            )
            pieces = lexicon.next_shorter[pieces]
            if self.grammar:
                pieces[improved] = -1

    def _relax_in_turn(self, states: range) -> None:
        """Scalar version of ``_relax`` for consecutive states of one long word."""
        lexicon = self.lexicon
        allows = self.grammar.allows if self.grammar else None
        distance, last, longest = map(
            memoryview, (self.distance, self.last, self.longest)
        )
        sizes = memoryview(lexicon.sizes)
        weights = memoryview(lexicon.weights)
        next_shorter = memoryview(lexicon.next_shorter)
        for state in states:
            distance[state], piece = (
                distance[state - 1] + FALLBACK_WEIGHT,
                longest[state],
            )
            while piece >= 0:
                source = state - sizes[piece]
                cost = distance[source] + weights[piece]
                if cost < distance[state] and (
                    not allows or allows(last[source], piece)
                ):
                    distance[state], last[state] = cost, piece
                piece = next_shorter[piece]

    def shortest_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids on each word's shortest path and the piece count per word."""
        states = self.origins[:-1] + 1
        stops = self.origins[1:]
        while len(states) >= SMALL_BATCH_WORDS:
            self._relax(states)
            unfinished = states + 1 < stops
            states = states[unfinished] + 1
            stops = stops[unfinished]
        for state, stop in zip(states.tolist(), stops.tolist()):
            self._relax_in_turn(range(state, stop))

        backpointers = np.arange(len(self.data)) - self.lexicon.sizes[self.last]
        on_path = np.zeros(len(self.data), bool)
        states = self.origins[1:] - 1
        while len(states):
            on_path[states] = True
            states = backpointers[states]
            states = states[self.data[states] != START_MARKER]
        path_states = np.flatnonzero(on_path)
        return self.last[path_states].astype(np.int32), np.diff(
            np.searchsorted(path_states, self.origins)
        )
