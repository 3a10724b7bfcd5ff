"""A tokenizer as a deterministic transducer from (state, code point) to (next state, count).

Each state combines a splitter state and a counter state. The state space is finite but far larger
than any corpus visits, so transitions are compiled lazily. They are cached in an open-addressing
hash table that supports vectorized NumPy lookups for thousands of text positions at once.
"""

from array import array

import numpy as np

from opslens.llm.arrays import GOLDEN_GAMMA
from opslens.llm.token_counts.automata import (
    ADDED_TOKEN,
    MergeCounter,
    SplitState,
    WordSplitter,
)

# Sentinel that follows the last code point of a text and resets the transducer to the start state.
END_OF_TEXT = 0x110000
START_STATE = 0

SYMBOL_BITS = 21
_EMPTY_SLOT = -1


class CountingTransducer:
    """Counts tokens in bounded memory by evicting cached transitions and states.

    Transitions are evicted when they would fill more than half of the ``2 ** table_bits`` slots.
    States are evicted by :meth:`make_room`.
    """

    def __init__(
        self, splitter: WordSplitter, counter: MergeCounter, table_bits: int = 22
    ) -> None:
        self._splitter = splitter
        self._counter = counter
        self._table_bits = table_bits
        self._table = np.empty((2**table_bits, 2), np.int64)
        self._keys, self._outcomes = self._table.T
        self._split_states = [SplitState()]
        self._split_numbers = {SplitState(): 0}
        self._forget_states()

    def run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of symbols from its state and return the final states and token counts."""
        counts = np.zeros(len(states), np.int64)
        for column in np.ascontiguousarray(symbols.T):
            outcomes = self._look_up(states << SYMBOL_BITS | column)
            states = outcomes & 0xFFFFFFFF
            counts += outcomes >> 32
        return states, counts

    def make_room(self, state_id: int) -> int:
        """Evict all other states if the cache is full, and return this state's current id."""
        if len(self._states) < len(self._table) // 6:
            return state_id
        packed_state = self._states[state_id]
        self._forget_states()
        return self._number(packed_state)

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        if self._transitions + len(keys) > len(self._table) // 2:
            self._forget_transitions()
        hashes = keys.view(np.uint64) * GOLDEN_GAMMA
        slots = (hashes >> np.uint64(64 - self._table_bits)).view(np.int64)
        pending = np.flatnonzero(self._keys[slots] != keys)
        while len(pending):
            misses = pending[self._keys[slots[pending]] == _EMPTY_SLOT]
            if len(misses):
                self._keys[slots[misses]] = keys[misses]
                new_slots = np.unique(slots[misses])
                self._outcomes[new_slots] = list(
                    map(self._compile, self._keys[new_slots].tolist())
                )
                self._transitions += len(new_slots)
                pending = pending[self._keys[slots[pending]] != keys[pending]]
            slots[pending] = (slots[pending] + 1) % len(self._table)
            pending = pending[self._keys[slots[pending]] != keys[pending]]
        return self._outcomes[slots]

    def _compile(self, key: int) -> int:
        """Compile a transition, packing its count (high 32 bits) and next state (low 32 bits)."""
        split_state, *merge_state = array("i", self._states[key >> SYMBOL_BITS])
        split_state, output = self._split(split_state, key & (2**SYMBOL_BITS - 1))
        count = 0
        for symbol in output:
            if symbol >= 0:
                merge_state, delta = self._counter.step(merge_state, symbol)
            else:
                merge_state = MergeCounter.WORD_START
                delta = symbol == ADDED_TOKEN
            count += delta
        return count << 32 | self._number(
            array("i", [split_state, *merge_state]).tobytes()
        )

    def _split(self, state_id: int, symbol: int) -> tuple[int, list[int]]:
        if (state_id, symbol) not in self._splits:
            character = "" if symbol == END_OF_TEXT else chr(symbol)
            state, output = self._splitter.step(self._split_states[state_id], character)
            if state not in self._split_numbers:
                self._split_numbers[state] = len(self._split_states)
                self._split_states.append(state)
            self._splits[state_id, symbol] = self._split_numbers[state], output
        return self._splits[state_id, symbol]

    def _number(self, packed_state: bytes) -> int:
        state_id = self._numbers.setdefault(packed_state, len(self._states))
        if state_id == len(self._states):
            self._states.append(packed_state)
        return state_id

    def _forget_states(self) -> None:
        self._states: list[bytes] = []
        self._numbers: dict[bytes, int] = {}
        self._number(array("i", [0, *MergeCounter.WORD_START]).tobytes())
        self._forget_transitions()

    def _forget_transitions(self) -> None:
        self._keys[:] = _EMPTY_SLOT
        self._transitions = 0
        self._splits: dict[tuple[int, int], tuple[int, list[int]]] = {}
