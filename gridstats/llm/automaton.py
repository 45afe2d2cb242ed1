"""Regular expressions over bytes, compiled together into one minimal deterministic automaton.

The expressions use literals, classes, groups, alternatives and repeats.
Python's own regex parser reads them; the automaton comes from a subset
construction over their joint position graph, then partition refinement.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as C
from re import _parser

ALL = (1 << 256) - 1


class Graph:
    """Nondeterministic automaton: byte-set edges and empty moves between numbered states."""

    def __init__(self) -> None:
        self.edges: list[list[tuple[int, int]]] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.empty.append([])
        return len(self.edges) - 1

    def add(self, parsed, start: int, fold: bool = False) -> int:
        """Append a parsed expression after ``start`` and return its end state."""
        for op, arg in parsed:
            if op is C.LITERAL or op is C.IN:
                end = self.state()
                self.edges[start].append((_bytes(op, arg, fold), end))
                start = end
            elif op is C.SUBPATTERN:
                start = self.add(arg[3], start, fold or bool(arg[1] & C.SRE_FLAG_IGNORECASE))
            elif op is C.BRANCH:
                end = self.state()
                for part in arg[1]:
                    self.empty[self.add(part, start, fold)].append(end)
                start = end
            elif op is C.MAX_REPEAT:
                low, high, part = arg
                for _ in range(low):
                    start = self.add(part, start, fold)
                end = self.state()
                self.empty[start].append(end)
                if high is C.MAXREPEAT:
                    again = self.state()
                    self.empty[start].append(again)
                    self.empty[self.add(part, again, fold)].extend((again, end))
                else:
                    for _ in range(high - low):
                        start = self.add(part, start, fold)
                        self.empty[start].append(end)
                start = end
            else:
                raise ValueError(f"unsupported in a byte rule: {op}")
        return start

    def reversed(self) -> Graph:
        other = Graph()
        for _ in self.edges:
            other.state()
        for a, edges in enumerate(self.edges):
            for mask, b in edges:
                other.edges[b].append((mask, a))
            for b in self.empty[a]:
                other.empty[b].append(a)
        return other

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for b in self.empty[todo.pop()]:
                if b not in seen:
                    seen.add(b)
                    todo.append(b)
        return frozenset(seen)


def _bytes(op, arg, fold: bool) -> int:
    mask = 0
    for kind, x in [(op, arg)] if op is C.LITERAL else arg:
        if kind is C.LITERAL:
            mask |= 1 << x
        elif kind is C.RANGE:
            mask |= sum(1 << b for b in range(x[0], x[1] + 1))
        elif kind is C.NEGATE:
            mask |= 1 << 256
        else:
            raise ValueError(f"unsupported in a byte class: {kind}")
    if fold:
        for low in range(97, 123):
            pair = (1 << low) | (1 << (low - 32))
            mask |= pair if mask & pair else 0
    return ALL & ~mask if mask >> 256 else mask


@dataclass
class Automaton:
    """``rows[state][byte]`` is the next state; states from ``accepting`` on end a match of the kinds in ``kinds[state]``."""

    rows: list[list[int]]
    kinds: list[tuple[int, ...]]
    accepting: int
    start: int
    dead: int


def determinise(graph: Graph, start: frozenset[int], ends: dict[int, int]) -> Automaton:
    """Subset construction from ``start``, then minimisation; ``ends`` maps end states to their kind."""
    cuts = _classes({mask for edges in graph.edges for mask, _ in edges})
    numbers, subsets, moves = {start: 0}, [start], []
    for subset in subsets:
        out = []
        for probe in cuts:
            to = graph.closure({b for a in subset for mask, b in graph.edges[a] if mask & probe})
            if to not in numbers:
                numbers[to] = len(subsets)
                subsets.append(to)
            out.append(numbers[to])
        moves.append(out)
    kinds = [tuple(sorted({ends[s] for s in subset if s in ends})) for subset in subsets]
    block = _minimise(moves, kinds)
    order = sorted(dict.fromkeys(block), key=lambda b: bool(kinds[block.index(b)]))
    number = {b: i for i, b in enumerate(order)}
    first = {b: block.index(b) for b in order}
    of_byte = [next(i for i, probe in enumerate(cuts) if _members[probe] >> byte & 1) for byte in range(256)]
    rows = [[number[block[moves[first[b]][of_byte[byte]]]] for byte in range(256)] for b in order]
    own = [kinds[first[b]] for b in order]
    dead = next((i for i, row in enumerate(rows) if not own[i] and set(row) == {i}), -1)
    return Automaton(rows, own, next((i for i, k in enumerate(own) if k), len(own)), number[block[0]], dead)


#: For the lowest byte of each class of bytes that no rule tells apart: all bytes of the class.
_members: dict[int, int] = {}


def _classes(masks: set[int]) -> list[int]:
    groups = [ALL]
    for mask in masks:
        groups = [part for g in groups for part in (g & mask, g & ~mask) if part]
    probes = [g & -g for g in groups]
    _members.update(zip(probes, groups))
    return probes


def _minimise(moves: list[list[int]], kinds: list[tuple[int, ...]]) -> list[int]:
    """Split states by what they accept and where they lead until nothing splits."""
    names = {k: i for i, k in enumerate(dict.fromkeys(kinds))}
    block, count = [names[k] for k in kinds], len(names)
    while True:
        seen: dict[tuple, int] = {}
        block = [seen.setdefault((block[s], *(block[t] for t in out)), len(seen)) for s, out in enumerate(moves)]
        if len(seen) == count:
            return block
        count = len(seen)


class Rules:
    """All rules in one automaton for the scan; per rule one to search on its own, and one each way for the extent of a match."""

    def __init__(self, patterns: list[str]) -> None:
        self.joint = _searching(patterns)
        self.single, self.forward, self.backward = [], [], []
        for pattern in patterns:
            parsed = _parser.parse(pattern)
            self.single.append(_searching([pattern]))
            own = Graph()
            a = own.state()
            b = own.add(parsed, a)
            self.forward.append(determinise(own, own.closure({a}), {b: 0}))
            back = own.reversed()
            self.backward.append(determinise(back, back.closure({b}), {a: 0}))

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """(kind, start, end) of the leftmost longest matches of each rule, not overlapping within a rule.

        One pass over the bytes finds where matches end. It relies on a match
        never starting inside an unfinished match of the same rule. The joint
        automaton also follows what starts inside a finished match. Once that
        ends somewhere, the rule is searched on its own from the end of its
        last match on, so each byte is read a fixed number of times.
        """
        rows, accepting, state = self.joint.rows, self.joint.accepting, self.joint.start
        done, found = [0] * len(self.forward), []
        alone: dict[int, tuple[int, int]] = {}  # rule -> its state and how far it has read
        for at, byte in enumerate(data):
            state = rows[state][byte]
            if state >= accepting:
                for kind in self.joint.kinds[state]:
                    if at < done[kind] or (kind in alone and not self._ends_alone(kind, data, at, alone)):
                        continue
                    start = _longest(self.backward[kind], data[done[kind] : at + 1][::-1])
                    if start:
                        start = at + 1 - start
                        done[kind] = end = start + _longest_from(self.forward[kind], data, start)
                        found.append((kind, start, end))
                        alone.pop(kind, None)
                    else:
                        alone[kind] = self.single[kind].start, done[kind]
        return found

    def _ends_alone(self, kind: int, data: bytes, at: int, alone: dict[int, tuple[int, int]]) -> bool:
        """Read on to ``at``; whether a match that started after the last one ends there."""
        machine, (state, upto) = self.single[kind], alone[kind]
        for i in range(upto, at + 1):
            state = machine.rows[state][data[i]]
        alone[kind] = state, at + 1
        return state >= machine.accepting


def _searching(patterns: list[str]) -> Automaton:
    """One automaton that finds the ends of all matches of all patterns, wherever they start."""
    graph, ends = Graph(), {}
    root = graph.state()
    graph.edges[root].append((ALL, root))
    for kind, pattern in enumerate(patterns):
        head = graph.state()
        graph.empty[root].append(head)
        ends[graph.add(_parser.parse(pattern), head)] = kind
    return determinise(graph, graph.closure({root}), ends)


def _longest(machine: Automaton, data: bytes) -> int:
    return _longest_from(machine, data, 0)


def _longest_from(machine: Automaton, data: bytes, start: int) -> int:
    state, best = machine.start, 0
    for at in range(start, len(data)):
        state = machine.rows[state][data[at]]
        if state == machine.dead:
            break
        if state >= machine.accepting:
            best = at + 1 - start
    return best
