"""Find the lexicon terms within a maximum edit distance of a word."""

from collections.abc import Mapping

# A term ending in this character is a prefix pattern that accepts any suffix.
WILDCARD = "*"
_WILDCARD_KEY = "any ending"


class _AutomatonState(dict):
    """The reachable trie nodes and their edit distances. Maps a character to the next state."""

    __slots__ = ("edits", "matches")


class FuzzyTrie:
    """A lexicon trie intersected with Levenshtein automata (Schulz and Mihov, 2002).

    A word's automaton has the states (characters read, edits), so the intersection has the states
    (trie node, characters read, edits). They are explored one character at a time, and a branch is
    pruned once it exceeds the edit limit of every term below it. Visited state sets and their
    transitions are cached, up to `max_states`, so most characters cost a single dictionary lookup.
    A prefix pattern ends in a wildcard node that consumes any character at no edit cost.
    """

    def __init__(self, max_edits: Mapping[str, int], max_states: int = 50_000):
        self._children: list[dict[str, int]] = [{}]
        self._allowance = [max(max_edits.values(), default=0)]
        self._terms: dict[int, tuple[str, int]] = {}
        for term, edit_limit in max_edits.items():
            self._terms[self._insert(term, edit_limit)] = (term, edit_limit)
        self._endings = {
            node for node, (term, _) in self._terms.items() if term.endswith(WILDCARD)
        }
        self._alphabet = set("".join(max_edits))
        self._max_states = max_states
        self._states: dict[frozenset, _AutomatonState] = {}
        self._start = self._state_of({0: 0})

    def search(self, word: str) -> tuple[tuple[str, int], ...]:
        """Return (term, distance) for each term within its edit limit of `word`, sorted by term."""
        state = self._start
        for character in word:
            next_state = state.get(character)
            state = self._step(state, character) if next_state is None else next_state
            if not state.edits:
                break
        return state.matches

    def _insert(self, term: str, edit_limit: int) -> int:
        node = 0
        for label in [*term[:-1], _WILDCARD_KEY] if term.endswith(WILDCARD) else term:
            node = self._children[node].setdefault(label, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._allowance.append(0)
            self._allowance[node] = max(self._allowance[node], edit_limit)
        return node

    def _step(self, state: _AutomatonState, character: str) -> _AutomatonState:
        if character and character not in self._alphabet:
            # All characters outside the lexicon's alphabet share one transition.
            return state[""] if "" in state else self._step(state, "")
        if len(self._states) >= self._max_states:
            self._states.clear()
            self._start = self._state_of({0: 0})
        distances: dict[int, int] = {}
        for node, edits in state.edits:
            self._reach(distances, node, edits + (node not in self._endings))
            for label, child in self._children[node].items():
                self._reach(distances, child, edits + (label != character))
        state[character] = self._state_of(distances)
        return state[character]

    def _state_of(self, distances: dict[int, int]) -> _AutomatonState:
        """Return the state for these nodes and all nodes reachable by deleting term characters."""
        pending = list(distances)
        while pending:
            node = pending.pop()
            for child in self._children[node].values():
                if self._reach(
                    distances, child, distances[node] + (child not in self._endings)
                ):
                    pending.append(child)
        key = frozenset(distances.items())
        if key not in self._states:
            state = self._states[key] = _AutomatonState()
            candidates = (
                (*self._terms[node], n) for node, n in key if node in self._terms
            )
            state.edits = key
            state.matches = tuple(
                sorted((term, n) for term, limit, n in candidates if n <= limit)
            )
        return self._states[key]

    def _reach(self, distances: dict[int, int], node: int, edits: int) -> bool:
        improved = edits < distances.get(node, self._allowance[node] + 1)
        if improved:
            distances[node] = edits
        return improved
