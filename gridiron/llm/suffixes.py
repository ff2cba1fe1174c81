"""Deep-shallow sorting of suffixes, vectorised over many suffixes at once."""

from __future__ import annotations

import numpy as np

_FIRST, _NEXT = 8, 5  # bytes compared by the first and the second shallow pass


def _every_word(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one little-endian number."""
    words = np.zeros(len(text), np.uint64)
    for i in range(8):
        own = text[i : i + (len(text) - i) // 8 * 8].view("<u8")
        words[i : i + 8 * len(own) : 8] = own
    return words


def _common(words: np.ndarray, a: np.ndarray, b: np.ndarray, done: int, depth: int) -> np.ndarray:
    """Length of the common prefix, up to ``depth``, of suffixes that share ``done`` bytes."""
    length = np.full(len(a), depth, np.int64)
    left = np.arange(len(a))
    for at in range(done, depth, 8):
        bits = words[a + at] ^ words[b + at]
        differ = bits != 0
        if differ.any():
            bits = bits[differ]
            equal_bytes = np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1)) // 8
            length[left[differ]] = np.minimum(at + equal_bytes.astype(np.int64), depth)
            left, a, b = left[~differ], a[~differ], b[~differ]
            if not len(left):
                break
    return length


def sort_suffixes(text: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes of ``text`` at ``starts`` by their first ``depth`` bytes.

    Also returns, for each place in that order, whether its suffix equals the one
    before over ``depth`` bytes. ``text`` is an array of bytes with at least
    ``depth`` + 8 bytes behind every start, and has fewer than 2 ** 24 starts.

    A multikey quicksort on the first bytes leaves groups with a long common
    prefix. Each is ordered like a blind trie: all members are compared with one
    of them and branch off where they first differ from it, so shared bytes
    are skipped and only the branching byte counts.
    """
    words = _every_word(text)
    key = words[starts].byteswap()  # as a number, sorts like the bytes
    order = np.argsort(key)
    same = np.zeros(len(starts), bool)
    slots = np.arange(len(starts))  # places in ``order`` that are still open, group after group
    key = key[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])[: len(key)]

    def open_groups(slots: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        group = np.cumsum(new) - 1
        several = np.bincount(group)[group] > 1 if len(group) else group.astype(bool)
        return slots[several], np.cumsum(new[several]) - 1

    slots, group = open_groups(slots, new)
    shallow = True
    shared = _FIRST
    while len(slots):
        members = order[slots]
        if shallow:
            branch = (words[starts[members] + shared].byteswap() >> np.uint64(64 - 8 * _NEXT)).astype(np.int64)
        else:
            head = np.flatnonzero(np.diff(group, prepend=-1))[group]
            pivot = members[head]
            common = _common(words, starts[members], starts[pivot], shared, depth)
            own, its = (text[starts[x] + common].astype(np.int64) for x in (members, pivot))
            equal = common >= depth
            # Smaller ones stand before the pivot, the earlier they leave it the farther away.
            branch = np.where(own < its, common << 8 | own, (3 * depth - common) << 8 | own)
            branch[equal] = depth << 8
        rank = np.argsort(group << 40 | branch)
        order[slots] = members[rank]
        branch = branch[rank]  # groups keep their slots
        new = np.concatenate([[True], (branch[1:] != branch[:-1]) | (group[1:] != group[:-1])])
        if shallow:
            shallow, shared = False, _FIRST + _NEXT
        else:
            tied = branch == depth << 8
            same[slots[tied & ~new]] = True
            slots, new = slots[~tied], new[~tied]
        slots, group = open_groups(slots, new)
    return order, same
