"""A Levenshtein automaton over a trie of terms, run on many words at once.

States of the automaton are sets of (trie node, edits so far), so one pass over a word
compares it with every term. Reachable states are numbered once, when the automaton is
built; matching is then a table lookup per character, done for all words together.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

NONE, EXACT, CLOSE = 0, 1, 2


@dataclass
class TermAutomaton:
    """`steps[state, class]` is the next state, `verdicts[state]` the kind of match."""

    classes: np.ndarray
    steps: np.ndarray
    verdicts: np.ndarray

    @classmethod
    def build(cls, words: Sequence[str], stems: Sequence[str], edit_length: int = 5) -> TermAutomaton:
        """Match `words` and everything that begins with one of `stems`.

        Words of at least `edit_length` bytes also match with one byte inserted, left out,
        replaced, or swapped with the next. So does whatever begins with a stem of that
        length that has one such edit.
        """
        children: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        whole: set[int] = set()
        long_stems: set[int] = set()
        for term, is_stem in [*((w, False) for w in words), *((s, True) for s in stems)]:
            node = 0
            for byte in term.encode():
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            if is_stem:
                whole.add(node)
                if len(term.encode()) >= edit_length:
                    long_stems.add(node)
            else:
                ends[node] = max(ends.get(node, 0), len(term.encode()))
        letters = sorted({byte for edges in children for byte in edges})
        classes = np.zeros(256, np.int64)
        classes[letters] = np.arange(1, len(letters) + 1)

        # An item is a node, the edits used and, after a swap began, the byte still due.
        # This one stands for a stem that was reached with an edit; it stays to the word's end.
        near_stem = (0, 1, -2)

        def closed(items: set[tuple[int, int, int]]) -> frozenset[tuple[int, int, int]]:
            skipped = {(child, 1, -1) for node, edits, due in items if edits == 0 and due < 0 for child in children[node].values()}
            items = items | skipped
            if any(item == near_stem or (item[0] in long_stems and item[1:] == (1, -1)) for item in items):
                # Other items with an edit could only say the same.
                items = {item for item in items if item[1] == 0} | {near_stem}
            return frozenset(items)

        def step(state: frozenset[tuple[int, int, int]], byte: int) -> frozenset[tuple[int, int, int]]:
            after: set[tuple[int, int, int]] = set()
            for node, edits, due in state:
                if node in whole and edits == 0 and due < 0:
                    return frozenset({(node, 0, -1)})
                if (node, edits, due) == near_stem:
                    after.add(near_stem)
                    continue
                if due >= 0:
                    if byte == due:
                        after.add((node, 1, -1))
                    continue
                if byte in children[node]:
                    after.add((children[node][byte], edits, -1))
                if edits == 0:
                    after.add((node, 1, -1))
                    for first, child in children[node].items():
                        after.add((child, 1, -1))
                        if byte in children[child] and first != byte:
                            after.add((children[child][byte], 1, first))
            return closed(after)

        def verdict(state: frozenset[tuple[int, int, int]]) -> int:
            found = NONE
            for node, edits, due in state:
                if due >= 0:
                    continue
                if edits == 0 and (node in whole or node in ends):
                    return EXACT
                if edits == 1 and (due == -2 or ends.get(node, 0) >= edit_length):
                    found = CLOSE
            return found

        start = closed({(0, 0, -1)})
        numbers, queue, rows = {start: 0}, [start], []
        for state in queue:
            row = []
            for byte in [-1, *letters]:
                after = step(state, byte)
                if after not in numbers:
                    numbers[after] = len(numbers)
                    queue.append(after)
                row.append(numbers[after])
            rows.append(row)
        return cls(classes, np.array(rows, np.int32), np.array([verdict(state) for state in queue], np.int8))

    def match(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """NONE, EXACT or CLOSE for each run data[starts[i]:ends[i]]."""
        order = np.argsort(starts - ends, kind="stable")
        first, lengths = starts[order], (ends - starts)[order]
        states = np.zeros(len(order), np.int32)
        active = len(order)
        for at in range(int(lengths[0]) if len(lengths) else 0):
            active = int(np.searchsorted(-lengths[:active], -at, side="left"))
            states[:active] = self.steps[states[:active], self.classes[data[first[:active] + at]]]
        result = np.zeros(len(order), np.int8)
        result[order] = self.verdicts[states]
        return result
