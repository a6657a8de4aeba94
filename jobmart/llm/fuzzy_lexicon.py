"""Match words to lexicon terms within a maximum edit distance.

The Levenshtein automata of all terms are built over a single trie, so terms with a common prefix
share states. A state is the set of trie nodes reachable from the input so far, each with its minimum
edit distance. States are built lazily and cached, after which each character costs one lookup. Most
words reach the dead state within a few characters.
"""

from collections.abc import Mapping

MAX_STATES = 100_000


class _TrieNode:
    """A prefix in the trie, with the largest edit distance allowed by any term that starts with it."""

    def __init__(self):
        self.children: dict[str, _TrieNode] = {}
        self.term: str | None = None
        self.budget = 0


class FuzzyLexicon:
    """A fuzzy matcher in which each term has its own maximum Levenshtein distance."""

    def __init__(self, max_edits_by_term: Mapping[str, int]):
        self._budgets = max_edits_by_term
        self._root = _TrieNode()
        for term, max_edits in max_edits_by_term.items():
            node = self._root
            for char in term:
                node.budget = max(node.budget, max_edits)
                node = node.children.setdefault(char, _TrieNode())
            node.term, node.budget = term, max(node.budget, max_edits)
        self._restart()

    def _restart(self) -> None:
        self._states = {}
        self._start = self._state([(self._root, 0)])

    def _state(self, frontier: list[tuple[_TrieNode, int]]) -> tuple | None:
        """Expand deletions and return ``(transitions, edits per node, best match)``.

        Returns None for the dead state.
        """
        min_edits = {}
        while frontier:
            node, cost = frontier.pop()
            if cost < min_edits.get(node, node.budget + 1):
                min_edits[node] = cost
                if cost < node.budget:
                    frontier += [(child, cost + 1) for child in node.children.values()]
        if not min_edits:
            return None
        key = frozenset(min_edits.items())
        if key not in self._states:
            matches = ((cost, node.term) for node, cost in key if node.term is not None)
            best_match = min(
                (match for match in matches if match[0] <= self._budgets[match[1]]),
                default=None,
            )
            self._states[key] = ({}, key, best_match)
        return self._states[key]

    def _step(self, state: tuple, char: str) -> tuple | None:
        frontier = []
        for node, cost in state[1]:
            if cost < node.budget:
                frontier.append((node, cost + 1))
                frontier += [(child, cost + 1) for child in node.children.values()]
            if char in node.children:
                frontier.append((node.children[char], cost))
        return self._state(frontier)

    def nearest(self, word: str) -> tuple[int, str] | None:
        """Return ``(edits, term)`` for the closest match, or None. Ties are broken lexicographically."""
        if len(self._states) > MAX_STATES:
            self._restart()
        state = self._start
        for char in word:
            transitions = state[0]
            if char not in transitions:
                transitions[char] = self._step(state, char)
            state = transitions[char]
            if state is None:
                return None
        return state[2]
