"""Combine regular expressions over bytes into one minimal deterministic automaton."""

from __future__ import annotations

import re

#: Sets of characters that a rule can name between square brackets, with ranges.
_RANGE = re.compile(r"(.)-(.)|(.)", re.DOTALL)


class _Parser:
    """Builds a nondeterministic automaton from literals, [sets], (a|b), ?, *, + and {n}."""

    def __init__(self, pattern: str, any_case: bool, edges: list, empty: list):
        self.text, self.at, self.any_case = pattern, 0, any_case
        self.edges, self.empty = edges, empty  # per state: (characters, next state), and next states without a character

    def state(self) -> int:
        self.edges.append([])
        self.empty.append([])
        return len(self.edges) - 1

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def choice(self, start: int) -> int:
        end = self.state()
        while True:
            here = start
            while self.peek() not in ("", "|", ")"):
                here = self.item(here)
            self.empty[here].append(end)
            if self.peek() != "|":
                return end
            self.at += 1

    def item(self, start: int) -> int:
        begin = self.at
        end = self.atom(start)
        after = self.at
        mark = self.peek()
        if mark == "{":
            times = int(self.text[self.at + 1 : self.text.index("}", self.at)])
            for _ in range(times - 1):
                self.at = begin
                end = self.atom(end)
            self.at = self.text.index("}", after) + 1
            mark = self.peek()
        if mark and mark in "?*+":
            self.at += 1
            if mark in "*+":
                back = self.state()
                self.empty[end].append(back)
                last, self.at = self.at, begin
                self.empty[self.atom(back)].append(back)
                self.at, end = last, back
            if mark in "?*":
                self.empty[start].append(end)
        return end

    def atom(self, start: int) -> int:
        char = self.peek()
        self.at += 1
        if char == "(":
            inner = self.state()
            self.empty[start].append(inner)
            end = self.choice(inner)
            self.at += 1
            return end
        if char == "[":
            close = self.text.index("]", self.at)
            found = _RANGE.findall(self.text[self.at : close])
            chars = {c for a, b, one in found for c in (range(ord(a), ord(b) + 1) if a else [ord(one)])}
            self.at = close + 1
        else:
            chars = {ord(char)}
        if self.any_case:
            chars |= {ord(f(chr(c))) for c in chars if chr(c).isalpha() for f in (str.lower, str.upper)}
        end = self.state()
        self.edges[start].append((frozenset(chars), end))
        return end


def _turned(edges: list, empty: list) -> tuple[list, list]:
    back: list = [[] for _ in edges]
    free: list = [[] for _ in empty]
    for s, (moves, jumps) in enumerate(zip(edges, empty, strict=True)):
        for chars, t in moves:
            back[t].append((chars, s))
        for t in jumps:
            free[t].append(s)
    return back, free


class Automaton:
    """All rules in one table of transitions.

    A rule can begin at any byte. ``table[state]`` gives the next state for each byte and,
    at 256 + r, the state in which rule r has begun anew while the others go on. The states
    from ``first_final`` on are those in which a rule has matched; ``final`` names the rules.
    """

    def __init__(self, rules: list[tuple[str, bool]], backwards: bool = False):
        """``backwards``: the automaton reads from the end of a match to its start, and matches only there."""
        edges: list = []
        empty: list = []
        starts, ends, first = [], [], [0]
        for pattern, any_case in rules:
            parser = _Parser(pattern, any_case, edges, empty)
            starts.append(parser.state())
            ends.append(parser.choice(starts[-1]))
            first.append(len(edges))

        if backwards:
            edges, empty = _turned(edges, empty)
            starts, ends = ends, starts

        def closure(states: set[int]) -> frozenset[int]:
            found, todo = set(states), list(states)
            while todo:
                for s in empty[todo.pop()]:
                    if s not in found:
                        found.add(s)
                        todo.append(s)
            return frozenset(found)

        always = set() if backwards else set(starts)
        begin = closure(set(starts))
        number, sets, table = {begin: 0}, [begin], []
        while len(table) < len(sets):  # subset construction
            here = sets[len(table)]
            moves = [(chars, end) for s in here for chars, end in edges[s]]
            known: dict[frozenset, int] = {}
            row = []
            for symbol in range(256 + len(rules)):
                if symbol < 256:
                    reached = frozenset(end for chars, end in moves if symbol in chars)
                else:
                    r = symbol - 256
                    reached = frozenset({s for s in here if not first[r] <= s < first[r + 1]} | {starts[r], -1 - r})
                if reached not in known:
                    subset = closure({s for s in reached if s >= 0} | (always if symbol < 256 else set()))
                    if subset not in number:
                        number[subset] = len(sets)
                        sets.append(subset)
                    known[reached] = number[subset]
                row.append(known[reached])
            table.append(row)

        done = [tuple(r for r, end in enumerate(ends) if end in subset) for subset in sets]
        part = [sorted(set(done)).index(d) for d in done]
        while True:  # minimisation: split classes until their members agree on every move
            marks: dict[tuple, int] = {}
            split = [marks.setdefault((part[s], *[part[t] for t in table[s]]), len(marks)) for s in range(len(table))]
            if len(marks) == len(set(part)):
                break
            part = split
        members = {c: s for s, c in reversed(list(enumerate(part)))}
        order = sorted(members, key=lambda c: (bool(done[members[c]]), members[c]))
        place = {c: i for i, c in enumerate(order)}
        self.table = [[place[part[t]] for t in table[members[c]]] for c in order]
        self.final = [done[members[c]] for c in order]
        self.start = place[part[0]]
        self.first_final = next((i for i, f in enumerate(self.final) if f), len(order))
