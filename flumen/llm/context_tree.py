"""A byte model of text by context-tree weighting.

Each byte is eight binary decisions, most significant bit first. A decision is
known by the bits of its byte so far and by the bytes before it, none to
``DEPTH`` of them. Every such node has counts of zeros and ones and their
Krichevsky-Trofimov estimate. How far back to look is not chosen: a node's
estimate is mixed with those of the longer contexts below it, weighted by how
well either side would have coded the training text.

The nodes of at most two bytes of context are the trunk: there are few, whatever
the text. All longer contexts with the same three bytes before the decision form
a branch. A branch needs nothing from the others but the trunk, so branches are
grown apart from each other, on as many machines as there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 5
#: Ends every text, and stands before its first byte.
EDGE = 0
_BYTES = DEPTH + 1
#: Bytes of context from which nodes belong to a branch.
BRANCH = 3
#: A node's number holds the place of its bit from here on, so nodes are in order bit by bit.
_BIT = 56
#: Counts whose logarithms are looked up.
_SMALL = 4096
_LN10 = np.log(10.0)


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the DEPTH bytes before it, as one number, and where each text begins. The end of a text counts as a byte."""
    joined = b"".join(bytes([EDGE]) * DEPTH + t + bytes([EDGE]) for t in texts)
    data = np.frombuffer(joined, np.uint8).astype(np.int64)
    total = np.zeros(max(len(data) - DEPTH, 0), np.int64)
    for i in range(_BYTES):
        total = total << 8 | data[i : i + len(total)]
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    begins = np.cumsum(np.append(0, sizes[:-1])) if len(sizes) else sizes
    inside = np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)) * DEPTH, sizes)
    return total[inside], begins


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, for x of at least 1/2."""
    shift = np.zeros(len(x))
    for i in range(8):
        shift += np.log(x + i)
    x = x + 8
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - shift


_SMALL_GAMMAS = {above: _log_gamma(np.arange(_SMALL) + above) for above in (0.5, 1.0)}


def _log_gamma_above(count: np.ndarray, above: float) -> np.ndarray:
    """The same for a whole number and 1/2 or 1 more."""
    out = _SMALL_GAMMAS[above][np.minimum(count, _SMALL - 1)]
    large = np.flatnonzero(count >= _SMALL)
    out[large] = _log_gamma(count[large] + above)
    return out


def _nodes(gram: np.ndarray, depth: int, bit: int) -> np.ndarray:
    """The node in which the given bit of the last byte is decided, after so many bytes of context."""
    return bit << _BIT | (gram & ((1 << 8 * (depth + 1)) - 1)) >> (8 - bit)


def _above(nodes: np.ndarray, depth: int) -> np.ndarray:
    """The same decisions after one byte of context less."""
    bit = nodes >> _BIT
    return bit << _BIT | nodes & ((np.int64(1) << (8 * (depth - 1) + bit)) - 1)


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct value begins."""
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))[: len(ordered)])


def _code_length(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability that a node's estimates gave to its decisions."""
    return _log_gamma_above(zeros, 0.5) + _log_gamma_above(ones, 0.5) - _log_gamma_above(zeros + ones, 1.0) - np.log(np.pi)


@dataclass(frozen=True)
class _Levels:
    """Nodes of successive depths in order, with their counts, and where each stands in the depth above."""

    nodes: list[np.ndarray]
    zeros: list[np.ndarray]
    ones: list[np.ndarray]
    up: list[np.ndarray]

    def weights(self, deeper: np.ndarray | None) -> tuple[list[np.ndarray], np.ndarray]:
        """Per depth the weight of looking no further back, and the first depth's mixed code lengths. ``deeper``: those below the last depth."""
        stop: list[np.ndarray] = []
        for depth in reversed(range(len(self.nodes))):
            below = _code_length(self.zeros[depth], self.ones[depth])
            if deeper is None:
                stop.insert(0, np.ones(len(below)))
            else:
                mixed = np.logaddexp(below, deeper)
                stop.insert(0, np.exp(below - mixed))
                below = mixed - np.log(2)
            if depth:
                deeper = np.bincount(self.up[depth], below, len(self.nodes[depth - 1]))
        return stop, below

    def chances(self, stop: list[np.ndarray], so_far: np.ndarray, rest: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Per depth the chance of a one, and what the last depth hands on. ``so_far`` and ``rest``: what the first is handed."""
        chance = []
        for depth in range(len(self.nodes)):
            if depth:
                so_far, rest = so_far[self.up[depth]], rest[self.up[depth]]
            estimate = (self.ones[depth] + 0.5) / (self.zeros[depth] + self.ones[depth] + 1)
            chance.append(so_far + rest * estimate)
            so_far, rest = so_far + rest * stop[depth] * estimate, rest * (1 - stop[depth])
        return chance, so_far, rest


def _branch_levels(gram: np.ndarray, count: np.ndarray) -> _Levels:
    nodes, zeros, ones = [], [], []
    for depth in range(DEPTH, BRANCH - 1, -1):
        gram = gram & ((1 << 8 * (depth + 1)) - 1)
        order = np.argsort(gram)
        gram, count = gram[order], count[order]
        first = _runs(gram)
        gram, count = gram[first], np.add.reduceat(count, first)
        # Both values of a bit stand side by side, so one pass over what the next bit left gives its nodes.
        value, total, by_bit = gram, count, []
        for bit in range(7, -1, -1):
            first = _runs(value >> 1)
            one = np.add.reduceat(total * (value & 1), first)
            value, total = value[first] >> 1, np.add.reduceat(total, first)
            by_bit.insert(0, (bit << _BIT | value, total - one, one))
        for levels, parts in zip((nodes, zeros, ones), zip(*by_bit, strict=True), strict=True):
            levels.insert(0, np.concatenate(parts))
    up = [np.empty(0, np.int64)] + [np.searchsorted(nodes[i - 1], _above(nodes[i], BRANCH + i)) for i in range(1, len(nodes))]
    return _Levels(nodes, zeros, ones, up)


@dataclass(frozen=True)
class Trunk:
    """Per depth below BRANCH the nodes in order and the chance of a one in each, and what the last depth hands on to branches."""

    nodes: list[np.ndarray]
    ones: list[np.ndarray]
    so_far: np.ndarray
    rest: np.ndarray


def branch_sums(gram: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What whole branches add to the trunk's last nodes: these nodes, their zeros, ones and the code lengths below."""
    levels = _branch_levels(gram, count)
    below = levels.weights(None)[1]
    node, back = np.unique(_above(levels.nodes[0], BRANCH), return_inverse=True)
    return (node, *(np.bincount(back, x, len(node)) for x in (levels.zeros[0], levels.ones[0], below)))


def grow_trunk(node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> Trunk:
    """The trunk from the sums over all branches, by node in order."""
    nodes, counts, up = [node], [(zeros.astype(np.int64), ones.astype(np.int64))], []
    for depth in range(BRANCH - 1, 0, -1):
        shorter, back = np.unique(_above(nodes[0], depth), return_inverse=True)
        counts.insert(0, tuple(np.bincount(back, x, len(shorter)).astype(np.int64) for x in counts[0]))
        nodes.insert(0, shorter)
        up.insert(0, back)
    levels = _Levels(nodes, *(list(x) for x in zip(*counts, strict=True)), [np.empty(0, np.int64), *up])
    chance, so_far, rest = levels.chances(levels.weights(below)[0], np.zeros(len(nodes[0])), np.ones(len(nodes[0])))
    return Trunk(levels.nodes, chance, so_far, rest)


@dataclass(frozen=True)
class ContextTree:
    """Per depth the nodes in order and the chance of a one in each, with all shorter contexts mixed in."""

    nodes: list[np.ndarray]
    ones: list[np.ndarray]

    def scores(self, gram: np.ndarray) -> np.ndarray:
        """log10 of each byte's probability."""
        out = np.zeros(len(gram))
        for bit in range(8):
            one, left = np.full(len(gram), 0.5), np.arange(len(gram))
            for depth in range(DEPTH, -1, -1):  # the longest context that training has seen
                if not len(self.nodes[depth]):
                    continue
                node = _nodes(gram[left], depth, bit)
                at = np.minimum(np.searchsorted(self.nodes[depth], node), len(self.nodes[depth]) - 1)
                found = self.nodes[depth][at] == node
                one[left[found]] = self.ones[depth][at[found]]
                left = left[~found]
            out += np.log(np.where(gram >> (7 - bit) & 1, one, 1 - one))
        return out / _LN10


def grow_branches(trunk: Trunk, gram: np.ndarray, count: np.ndarray) -> ContextTree:
    """The trunk with the branches of distinct grams. It scores grams of these branches only; they have to be whole."""
    levels = _branch_levels(gram, count)
    up = np.searchsorted(trunk.nodes[-1], _above(levels.nodes[0], BRANCH))
    chance = levels.chances(levels.weights(None)[0], trunk.so_far[up], trunk.rest[up])[0]
    return ContextTree(trunk.nodes + levels.nodes, trunk.ones + chance)


def train(gram: np.ndarray, count: np.ndarray) -> ContextTree:
    """The whole tree of distinct grams with their counts."""
    return grow_branches(grow_trunk(*branch_sums(gram, count)), gram, count)
