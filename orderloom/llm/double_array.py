"""A double-array trie (Aoe, 1989) over byte strings, with matching vectorized across start positions."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping

import numpy as np

ROOT = 0
NONE = -1


class DoubleArrayTrie:
    """A trie in which ``state`` transitions to ``base[state] + byte`` if ``check`` at that index equals ``state``.

    ``value[state]`` is the value of the key that ends at that state. Values must be non-negative and keys non-empty.
    """

    def __init__(self, values: Mapping[bytes, int]):
        base, check, value = {}, {}, {}
        occupied = bytearray(b"\x01" * 256 + bytes(512))
        queue = deque([(ROOT, 0, list(values))])
        while queue:
            state, depth, keys = queue.popleft()
            children = defaultdict(list)
            for key in keys:
                if len(key) == depth:
                    value[state] = values[key]
                else:
                    children[key[depth]].append(key)
            if children:
                base[state] = _allocate_slots(occupied, sorted(children))
                for byte, child_keys in children.items():
                    check[base[state] + byte] = state
                    queue.append((base[state] + byte, depth + 1, child_keys))
        self.base = _to_dense_array(base, len(occupied), 0)
        self.check = _to_dense_array(check, len(occupied), NONE)
        self.value = _to_dense_array(value, len(occupied), NONE)

    def find_all(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and value of every match that begins at one of ``starts`` and ends within its limit."""
        matches = [(starts[:0], starts[:0], self.value[:0])]
        states, depth = np.full(len(starts), ROOT), 0
        while len(starts):
            next_states = self.base[states] + data[starts + depth]
            depth += 1
            has_transition = self.check[next_states] == states
            is_match = has_transition & (self.value[next_states] != NONE)
            matches.append(
                (
                    starts[is_match],
                    starts[is_match] + depth,
                    self.value[next_states[is_match]],
                )
            )
            active = np.flatnonzero(has_transition & (starts + depth < limits))
            starts = starts[active]
            limits = limits[active]
            states = next_states[active]
        return tuple(map(np.concatenate, zip(*matches)))


def _allocate_slots(occupied: bytearray, child_bytes: list[int]) -> int:
    """Reserve a slot for each child at the first base where all are free, and return that base.

    The last 256 slots always stay free. Only single-child nodes search for gaps far from the end of the array, since
    multiple children would rarely fit there.
    """
    slot = occupied.find(0, 0 if len(child_bytes) == 1 else max(0, len(occupied) - 768))
    while any(occupied[slot - child_bytes[0] + byte] for byte in child_bytes):
        slot = occupied.find(0, slot + 1)
    base = slot - child_bytes[0]
    for byte in child_bytes:
        occupied[base + byte] = 1
    occupied.extend(bytes(max(0, base + child_bytes[-1] + 513 - len(occupied))))
    return base


def _to_dense_array(entries: dict[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
