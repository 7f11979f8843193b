"""A generalised suffix automaton (Blumer et al., 1985) for matching benchmark item n-grams in a stream of words."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence


class WindowAutomaton:
    """Suffix automaton that accepts every word-level substring of any item, using at most two states per word.

    An item's windows are its n-grams of ``window`` words, or the whole item if it is shorter.
    """

    def __init__(self, items: Iterable[tuple[str | None, Sequence[int]]], window: int):
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        paths = [(item_id, self._add(symbols)) for item_id, symbols in items if symbols]
        states_by_length = sorted(
            range(1, len(self._moves)), key=self._longest.__getitem__
        )
        self.shortest_window = min([window, *(len(path) for _, path in paths)])

        # Map each state to the state for the last ``window`` words of its substrings, or to itself if they are shorter.
        window_state = list(range(len(self._moves)))
        for state in states_by_length:
            if self._longest[self._link[state]] >= window:
                window_state[state] = window_state[self._link[state]]
        state_items = defaultdict(set)
        for item_id, path in paths:
            for state in path[min(window, len(path)) - 1 :]:
                state_items[window_state[state]].add(item_id)

        # The windows that can be a suffix of each state's substrings, at most one per length.
        self._endings: list[tuple[tuple[int, frozenset], ...]] = [()] * len(self._moves)
        for state in states_by_length:
            matches = (
                ((min(window, self._longest[state]), frozenset(state_items[state])),)
                if state in state_items
                else ()
            )
            self._endings[state] = self._endings[self._link[state]] + matches

    def occurrences(
        self, symbols: Iterable[int]
    ) -> Iterator[tuple[int, int, frozenset]]:
        """Yield ``(start, end, item_ids)`` for every item window found in ``symbols``.

        Runs in a single pass, tracking the longest substring that ends at the current word and occurs in an item.
        """
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        endings = self._endings
        state = match_length = 0
        for end, symbol in enumerate(symbols, 1):
            while state and symbol not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                match_length = match_length + 1
                for size, item_ids in endings[state]:
                    if size <= match_length:
                        yield end - size, end, item_ids

    def _add(self, symbols: Sequence[int]) -> list[int]:
        """Insert one item and return the state for each of its prefixes."""
        path = [0]
        for symbol in symbols:
            last = path[-1]
            path.append(
                self._split(last, symbol)
                if symbol in self._moves[last]
                else self._extend(last, symbol)
            )
        return path[1:]

    def _extend(self, state: int, symbol: int) -> int:
        new_state = self._new_state({}, 0, self._longest[state] + 1)
        while state >= 0 and symbol not in self._moves[state]:
            self._moves[state][symbol] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._split(state, symbol)
        return new_state

    def _split(self, state: int, symbol: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``symbol``, cloning the target if needed."""
        target = self._moves[state][symbol]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._new_state(
            dict(self._moves[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(symbol) == target:
            self._moves[state][symbol] = clone
            state = self._link[state]
        return clone

    def _new_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
