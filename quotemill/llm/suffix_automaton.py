"""The minimal automaton that accepts every substring of a set of word sequences (Blumer et al., 1987)."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """A generalized suffix automaton. State 0 is the initial state.

    Each state represents substrings with the same end positions. `longest` is the length of its longest substring,
    and `link` (the suffix link) points to the longest suffix that also ends elsewhere. Substrings never span sequences.
    """

    def __init__(self, sequences: Iterable[Sequence[Hashable]]):
        self.moves: list[dict] = [{}]
        self.link = [-1]
        self.longest = [0]
        for sequence in sequences:
            state = 0
            for word in sequence:
                state = self._extend(state, word)

    def stream(
        self, words: Iterable[Hashable], limit: int | None = None
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word, capped at `limit` words."""
        transitions = self.moves
        link = self.link
        longest = self.longest
        state = length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = link[state]
                length = longest[state]
            state = transitions[state].get(word, 0)
            length = length + 1 if state else 0
            if limit is not None and length > limit:
                length = limit
                if longest[link[state]] == limit:
                    state = link[state]
            yield state, length

    def _extend(self, last: int, word: Hashable) -> int:
        if word in self.moves[last]:
            return self._exact_successor(last, word)
        new_state = self._add_state({}, 0, self.longest[last] + 1)
        while last >= 0 and word not in self.moves[last]:
            self.moves[last][word] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._exact_successor(last, word)
        return new_state

    def _exact_successor(self, state: int, word: Hashable) -> int:
        """Return the state whose longest substring is that of `state` plus `word`, cloning the target if needed."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _add_state(self, transitions: dict, link: int, longest: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.moves) - 1
