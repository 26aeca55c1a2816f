"""A word-to-number lexicon as a minimal acyclic transducer.

Words that share a beginning share the path from the start, and words that
share an ending share their last states, so a large lexicon stays small. Every
transition carries a number; their sum along a word's path is the word's place
in sorted order. All of it is one array of integers that can be saved and
memory-mapped, so the processes of one machine share one copy.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def compile_words(words: Sequence[bytes]) -> np.ndarray:
    """The transducer of sorted, distinct, non-empty ``words``, as one int64 array.

    Layout: the number of transitions, the start state, then four equally long
    runs: sorted keys (state * 256 + byte), target states, outputs, and whether
    the target ends a word.
    """
    register: dict[tuple, int] = {}
    frozen: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    reachable: list[int] = []  # words that can be completed from each frozen state

    def freeze(final: bool, edges: list[tuple[int, int]]) -> int:
        key = (final, tuple(edges))
        state = register.get(key)
        if state is None:
            state = register[key] = len(frozen)
            frozen.append(key)
            reachable.append(final + sum(reachable[target] for _, target in edges))
        return state

    path: list[list] = [[False, []]]  # states of the latest word, which can still gain transitions
    latest = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, edges = path.pop()
            path[-1][1].append((latest[len(path) - 1], freeze(final, edges)))

    for word in words:
        shared = 0
        while shared < len(latest) and shared < len(word) and latest[shared] == word[shared]:
            shared += 1
        close(shared)
        path.extend([False, []] for _ in range(len(word) - shared))
        path[-1][0] = True
        latest = word
    close(0)
    start = freeze(*path[0])

    rows = []
    for state, (final, edges) in enumerate(frozen):
        output = int(final)
        for byte, target in edges:
            rows.append((state * 256 + byte, target, output, frozen[target][0]))
            output += reachable[target]
    table = np.array(rows, dtype=np.int64).reshape(-1, 4)  # keys rise with the state and, within it, the byte
    return np.concatenate([[len(table), start], table.T.ravel()]).astype(np.int64)


def look_up(table: np.ndarray, words: Sequence[bytes]) -> np.ndarray:
    """The place of every word in the sorted lexicon, or -1; all words advance together."""
    size, state0 = int(table[0]), int(table[1])
    keys, targets, outputs, ends = (table[2 + i * size : 2 + (i + 1) * size] for i in range(4))
    found = np.full(len(words), -1, dtype=np.int64)
    if not size or not len(words):
        return found
    text = np.frombuffer(b"".join(words), dtype=np.uint8)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    starts = np.cumsum(lengths) - lengths
    alive = np.flatnonzero(lengths)
    state = np.full(len(alive), state0, dtype=np.int64)
    total = np.zeros(len(alive), dtype=np.int64)
    step = 0
    while len(alive):
        key = state * 256 + text[starts[alive] + step]
        at = np.minimum(np.searchsorted(keys, key), size - 1)
        fits = keys[at] == key
        alive, at = alive[fits], at[fits]
        state, total = targets[at], total[fits] + outputs[at]
        step += 1
        done = lengths[alive] == step
        ended = done & (ends[at] == 1)
        found[alive[ended]] = total[ended]
        alive, state, total = alive[~done], state[~done], total[~done]
    return found
