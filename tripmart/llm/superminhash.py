"""SuperMinHash signatures of many sets at once.

Each element of a set walks through its own random permutation of the slots
and offers slot number ``p[j]`` the value ``j + r`` with ``r`` in [0, 1); a
slot keeps the smallest offer.  All offers of step ``j`` are below those of
step ``j + 1``, so the elements of all sets take their steps together, and a
set stops as soon as every slot has an offer.  Slots are filled without
replacement, which makes the similarity estimate less scattered than that of
independent minima.
"""

from __future__ import annotations

import numpy as np

from tripmart.llm.words import mix

_STEP = 0xA0761D6478BD642F


def _offers(elements: np.ndarray, step: int, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """For each element: the position whose slot it takes at this step, and the value it offers there."""
    drawn = mix(elements + np.uint64((step + 1) * _STEP % (1 << 64)))
    position = step + (drawn & np.uint64(0xFFFFFFFF)) % np.uint64(slots - step)
    return position.astype(np.int16), np.uint64(step << 56) | (mix(drawn) >> np.uint64(8))


def signatures(elements: np.ndarray, first: np.ndarray, slots: int) -> np.ndarray:
    """One row of ``slots`` values for each set; set i has the elements from ``first[i]`` up to ``first[i + 1]``.

    The row of an empty set holds the largest value everywhere.  ``slots`` is 256 at most.
    """
    sets = len(first) - 1
    empty = np.uint64(np.iinfo(np.uint64).max)
    signature = np.full(sets * slots, empty)
    owner = np.repeat(np.arange(sets), np.diff(first))
    taken: list[np.ndarray] = []  # the positions of earlier steps
    for step in range(slots):
        if not len(elements):
            break
        position, value = _offers(elements, step, slots)
        slot = position
        for earlier in range(step - 1, -1, -1):  # undo the swaps that put another slot at this position
            slot = np.where(taken[earlier] == slot, np.int16(earlier), slot)
        np.minimum.at(signature, owner * slots + slot, value)
        taken.append(position)
        going = (signature.reshape(sets, slots) == empty).any(axis=1)[owner]
        if not going.all():
            elements, owner, taken = elements[going], owner[going], [t[going] for t in taken]
    return signature.reshape(sets, slots)


def bands(signature: np.ndarray, rows: int) -> np.ndarray:
    """Hash each run of ``rows`` slots of a signature; sets that agree on a whole run share its hash."""
    count = signature.shape[1] // rows
    hashed = np.zeros((len(signature), count), np.uint64)
    for i in range(rows):
        hashed = mix(hashed + signature[:, i::rows][:, :count])
    return hashed
