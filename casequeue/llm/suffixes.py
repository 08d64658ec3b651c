"""Order of byte strings by deep-shallow sorting.

Multikey quicksort orders strings to a shallow depth, eight bytes a step, and
groups that still agree there are ordered by a blind trie.  The trie stores
only the positions where strings part, so a string goes down it without
comparing the long prefix it shares with the others, and one comparison with
the string found at the end tells where it belongs.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 48


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix of two strings of equal length."""
    apart = int.from_bytes(a, "big") ^ int.from_bytes(b, "big")
    return len(a) - (apart.bit_length() + 7) // 8


def blind_trie_order(strings: list[bytes]) -> list[int]:
    """Indexes of distinct strings of equal length, in ascending order."""
    # A node is the depth where its strings part and its children by their byte there; a leaf is an index.
    root: int | list = 0
    for new, text in enumerate(strings[1:], 1):
        node = root
        while not isinstance(node, int):
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
            node = node - 1 if isinstance(node, int) else node
        depth = _common(text, strings[node])
        above, node = None, root
        while not isinstance(node, int) and node[0] < depth:
            above, node = node, node[1][text[node[0]]]
            node = node - 1 if isinstance(node, int) else node
        if not isinstance(node, int) and node[0] == depth:
            node[1][text[depth]] = new + 1
            continue
        # Leaves are kept one higher inside nodes, so that none is 0.
        other = node
        while not isinstance(other, int):
            other = next(iter(other[1].values()))
            other = other - 1 if isinstance(other, int) else other
        split = [depth, {text[depth]: new + 1, strings[other][depth]: node + 1 if isinstance(node, int) else node}]
        if above is None:
            root = split
        else:
            above[1][text[above[0]]] = split
    order, stack = [], [root + 1 if isinstance(root, int) else root]
    while stack:
        node = stack.pop()
        if isinstance(node, int):
            order.append(node - 1)
        else:
            stack += [child for _, child in sorted(node[1].items(), reverse=True)]
    return order


def suffix_order(strings: np.ndarray, shallow: int = SHALLOW) -> tuple[np.ndarray, np.ndarray]:
    """Ascending order of the rows of a byte matrix, and the common prefix of each with the row before it in that order."""
    count, width = strings.shape
    words = np.zeros((count, -(-width // 8) * 8), np.uint8)
    words[:, :width] = strings
    words = words.view(">u8").astype(np.uint64)
    order = np.arange(count)
    tied = np.ones(count, bool)
    start = np.zeros(count, np.int64)
    for step in range(min(shallow // 8, words.shape[1])):
        # Only strings that agree so far are sorted by their next word, each within its group.
        at = np.flatnonzero(tied)
        if not len(at):
            break
        rows = order[at]
        sort = np.lexsort((words[rows, step], start[at]))
        order[at] = rows[sort]
        word = words[order[at], step]
        new = np.concatenate([[True], (word[1:] != word[:-1]) | (start[at][1:] != start[at][:-1])])
        start[at] = at[np.flatnonzero(new)][np.cumsum(new) - 1]
        size = np.bincount(np.cumsum(new) - 1)
        tied[at] = np.repeat(size, size) > 1
    at = np.flatnonzero(tied)
    if len(at) and shallow < width:
        for rows in np.split(at, np.flatnonzero(start[at][1:] != start[at][:-1]) + 1):
            found: dict[bytes, list[int]] = {}
            for row in order[rows].tolist():
                found.setdefault(strings[row].tobytes(), []).append(row)
            if len(found) > 1:
                distinct = list(found)
                order[rows] = [row for i in blind_trie_order(distinct) for row in found[distinct[i]]]
    common = np.zeros(count, np.int64)
    for a in range(1, count, 65536):
        b = min(a + 65536, count)
        apart = strings[order[a:b]] != strings[order[a - 1 : b - 1]]
        common[a:b] = np.where(apart.any(1), apart.argmax(1), width)
    return order, common
