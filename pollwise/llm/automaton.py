"""One deterministic automaton for many patterns, run over bytes in bulk.

Patterns are compiled by subset construction and merged into one minimal
transition table. State after state, the table says which patterns match at a
byte, so one pass over a text serves them all.

Patterns may use literals, classes such as ``[A-Za-z0-9_-]``, groups,
alternatives, and the repeats ``? * + {n} {n,}``. A backslash makes the next
character literal.
"""

from __future__ import annotations

import numpy as np


class _Parser:
    """Builds a nondeterministic automaton: ``steps`` by byte set and ``free`` moves of each state."""

    def __init__(self) -> None:
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def add(self, pattern: str, start: int) -> int:
        """Add ``pattern`` from state ``start``; returns the state at its end."""
        self.text, self.at = pattern, 0
        end = self._alternatives(start)
        if self.at != len(pattern):
            raise ValueError(f"unexpected {pattern[self.at]!r} at {self.at} in {pattern!r}")
        return end

    def reverse(self) -> None:
        """Turn every move around, which makes the patterns match texts read from their end."""
        steps, free = self.steps, self.free
        self.steps, self.free = [[] for _ in steps], [[] for _ in free]
        for state, moves in enumerate(steps):
            for chosen, end in moves:
                self.steps[end].append((chosen, state))
        for state, ends in enumerate(free):
            for end in ends:
                self.free[end].append(state)

    def _peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def _alternatives(self, start: int) -> int:
        end = self.state()
        while True:
            at = start
            while self._peek() and self._peek() not in "|)":
                at = self._repeated(at)
            self.free[at].append(end)
            if self._peek() != "|":
                return end
            self.at += 1

    def _repeated(self, start: int) -> int:
        begin = self.at
        end = self._one(start)
        mark = self._peek()
        if mark not in ("?", "*", "+", "{"):
            return end
        part_end = self.at
        self.at += 1
        least, most = {"?": (0, 1), "*": (0, None), "+": (1, None), "{": (0, None)}[mark]
        if mark == "{":
            close = self.text.index("}", self.at)
            low, comma, _ = self.text[self.at : close].partition(",")
            self.at, least, most = close + 1, int(low), None if comma else int(low)
        after = self.at

        def again(state: int) -> int:
            self.at = begin
            state = self._one(state)
            self.at = after
            return state

        assert part_end > begin
        for _ in range(least - 1):
            end = again(end)
        if most is None:
            loop = self.state()
            self.free[end if least else start].append(loop)
            self.free[again(loop)].append(loop)
            return loop
        if not least:
            self.free[start].append(end)
        return end

    def _one(self, start: int) -> int:
        char = self._peek()
        self.at += 1
        if char == "(":
            inner = self.state()
            self.free[start].append(inner)
            end = self._alternatives(inner)
            self.at += 1
            return end
        if char == "[":
            close = self.text.index("]", self.at)
            chosen, body = set(), self.text[self.at : close]
            self.at = close + 1
            while body:
                if len(body) > 2 and body[1] == "-":
                    chosen.update(range(ord(body[0]), ord(body[2]) + 1))
                    body = body[3:]
                else:
                    chosen.add(ord(body[0]))
                    body = body[1:]
        else:
            if char == "\\":
                char = self._peek()
                self.at += 1
            chosen = {ord(char)}
        end = self.state()
        self.steps[start].append((frozenset(chosen), end))
        return end


class Automaton:
    """Minimal automaton that tells, after each byte, which patterns match there (pattern n as bit n).

    By default a match may begin anywhere before. With ``anchored`` it begins
    where reading does. With ``backwards`` texts are read from their end, so the
    places found are those where matches begin.
    """

    #: Bytes that one lane reads on its own.
    LANE = 256

    def __init__(self, patterns: list[str], anchored: bool = False, backwards: bool = False) -> None:
        parser = _Parser()
        starts = [parser.state() for _ in patterns]
        ends = [parser.add(pattern, start) for pattern, start in zip(patterns, starts, strict=True)]
        if backwards:
            parser.reverse()
            starts, ends = ends, starts
        self.backwards = backwards
        edges = {frozenset(range(256))} | {chosen for steps in parser.steps for chosen, _ in steps}
        # Bytes that no pattern tells apart form one class.
        signatures = [tuple(b in chosen for chosen in edges) for b in range(256)]
        classes = {signature: n for n, signature in enumerate(dict.fromkeys(signatures))}
        self.classes = np.array([classes[s] for s in signatures], np.uint8)
        samples = [signatures.index(signature) for signature in classes]

        def closed(states: set[int]) -> frozenset[int]:
            todo, done = list(states), set(states)
            while todo:
                for nxt in parser.free[todo.pop()]:
                    if nxt not in done:
                        done.add(nxt)
                        todo.append(nxt)
            return frozenset(done)

        first = closed(set(starts))
        always = set() if anchored else set(starts)
        numbers, todo, table = {first: 0}, [first], []
        for states in todo:
            row = []
            for byte in samples:
                nxt = closed(always | {end for s in states for chosen, end in parser.steps[s] if byte in chosen})
                if nxt not in numbers:
                    numbers[nxt] = len(todo)
                    todo.append(nxt)
                row.append(numbers[nxt])
            table.append(row)
        marks = [sum(1 << n for n, end in enumerate(ends) if end in states) for states in todo]
        self._minimise(np.array(table), np.array(marks), numbers.get(frozenset()))

    def _minimise(self, table: np.ndarray, marks: np.ndarray, dead: int | None) -> None:
        """Join states that no text tells apart: split by marks, then by where bytes lead, until nothing changes."""
        block = np.unique(marks, return_inverse=True)[1]
        while True:
            _, finer = np.unique(np.column_stack((block, block[table])), axis=0, return_inverse=True)
            finer = finer.reshape(-1)
            if finer.max() == block.max():
                break
            block = finer
        _, first = np.unique(block, return_index=True)
        self.start = int(block[0])
        self.width = len(table[0])
        self.table = (block[table[first]] * self.width).astype(np.int32).ravel()  # states as offsets of their rows
        self.marks = marks[first].astype(np.uint8)
        #: The table in plain Python types, for reading single matches, and the state that nothing leads out of.
        self._steps = (self.table.tolist(), self.classes.tolist(), self.marks.tolist())
        self._dead = -1 if dead is None else int(block[dead]) * self.width

    def places(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of ``data`` at which patterns end (begin, if backwards), ascending, and which. Texts lie between ``offsets``."""
        if not self.backwards:
            return self._read(data, offsets[:-1])
        places, marks = self._read(data[::-1], len(data) - offsets[1:])
        return len(data) - 1 - places[::-1], marks[::-1]

    def longest(self, data: memoryview, start: int, stop: int, patterns: int) -> list[int]:
        """Where the longest match from ``start`` ends, for each of the first ``patterns``; ``start`` if there is none."""
        table, classes, marks = self._steps
        state, ends = self.start * self.width, [start] * patterns
        for at in range(start, stop):
            state = table[state + classes[data[at]]]
            if state == self._dead:
                break
            mark = marks[state // self.width]
            for n in range(patterns):
                if mark >> n & 1:
                    ends[n] = at + 1
        return ends

    def _read(self, data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places with a match, and of which patterns. Nothing matches across ``breaks``, the starts of texts.

        The bytes are cut into lanes that are read side by side, each from a
        guessed state. A lane whose guess was wrong, because something was under
        way at the cut, is read again from the right one until all guesses hold.
        """
        lanes = -(-len(data) // self.LANE)
        codes = np.zeros(lanes * self.LANE, np.uint8)
        codes[: len(data)] = self.classes[data]
        codes = np.ascontiguousarray(codes.reshape(lanes, self.LANE).T)
        fresh = np.zeros(lanes * self.LANE, bool)
        fresh[breaks[breaks < len(data)]] = True
        fresh = np.ascontiguousarray(fresh.reshape(lanes, self.LANE).T)
        resets = fresh.any(axis=1)
        marks = np.zeros((self.LANE, lanes), np.uint8)
        begin = np.full(lanes, self.start * self.width, np.int32)
        finish = begin.copy()
        todo = np.arange(lanes)
        while len(todo):
            state = begin[todo]
            part = codes if len(todo) == lanes else codes[:, todo]
            for t in range(self.LANE):
                if resets[t]:
                    state = np.where(fresh[t, todo], self.start * self.width, state)
                state = self.table[state + part[t]]
                marks[t, todo] = self.marks[state // self.width]
            finish[todo] = state
            right = np.concatenate((begin[:1], finish[:-1]))
            todo = np.flatnonzero(right != begin)
            begin = right
        marks = marks.T.ravel()[: len(data)]
        places = np.flatnonzero(marks)
        return places, marks[places]
