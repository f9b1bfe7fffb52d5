"""Fuzzy matching of words against a lexicon.

Terms are stored in a trie. Its product with the Levenshtein automaton is an NFA with one state per
trie node, mask count and edit count, which is converted lazily to a DFA by subset construction.
Once its transitions are cached, a word costs one lookup per character regardless of lexicon size.

A *mask* is a digit or symbol substituted for a single letter of a term.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

# A term ending in this wildcard is a stem, and matches any suffix of one or more letters.
STEM_WILDCARD = "*"
NO_MATCH = -1
# Symbols substituted for letters to evade word filters.
MASKING_SYMBOLS = "*@$!#"

_MASK_CHARS = MASKING_SYMBOLS + string.digits
_ROOT_NODE = 0
_DEAD, _START = 0, 1


def allowed_edits(term: str) -> int:
    """Return the maximum number of edits allowed for a term.

    Short terms, and especially short stems, allow none because they are too close to benign words.
    """
    effective_length = len(term) - 3 if term.endswith(STEM_WILDCARD) else len(term)
    return (effective_length >= 5) + (effective_length >= 9)


def allowed_masks(term: str) -> int:
    """Return the maximum number of masks allowed for a term, where an edit counts as two masks.

    A word with well over half its letters masked is too ambiguous to match.
    """
    return (len(term) - 1 if term.endswith(STEM_WILDCARD) else len(term) + 1) // 2


class Lexicon:
    """Fuzzy matcher for lowercase terms.

    A term's first letter may be masked, but not otherwise substituted or deleted.
    """

    def __init__(self, terms: Iterable[str]):
        self._children: list[dict[str, int]] = [{}]
        # Per-node (masks, edits) limits: the maximum over all terms passing through the node, and
        # the limits of the term that ends at it.
        self._budget, self._accepts = [(0, 0)], {}
        # Stem wildcards are nodes too: any character enters them, and they then loop on any input.
        self._endings: set[int] = set()
        for term in terms:
            self._add(term)
        self._most_masks = max(self._budget)[0]
        self._numbers: dict[frozenset, int] = {}
        self._states: list[frozenset] = []
        self._moves: list[dict[str, int]] = []
        # Per DFA state: the match distance without masks, and with masks allowed.
        self._results: list[tuple[int, int]] = []
        self._state_of([])
        self._state_of([(_ROOT_NODE, 0, 0)])

    def edits(self, word: str) -> int:
        """Return the minimum number of masks plus edits to match any term, or ``NO_MATCH``."""
        if word.isalpha():
            return self._read(word)[False]
        distances = {
            self._read(variant)[_may_be_masked(variant)]
            for variant in self._readings(word)
        }
        return min(distances - {NO_MATCH}, default=NO_MATCH)

    def _readings(self, word: str) -> Iterator[str]:
        """Yield variants of a word, treating surrounding symbols as either masks or punctuation.

        Trailing exclamation marks and paired emphasis asterisks are always punctuation.
        """
        core_start = len(word) - len(word.lstrip(MASKING_SYMBOLS))
        core_end = len(word.rstrip(MASKING_SYMBOLS))
        word = word.rstrip("!")
        emphasis_length = len(word) - max(len(word.lstrip("*")), len(word.rstrip("*")))
        word = word[: len(word) - emphasis_length].rstrip("!")
        for start in range(
            max(emphasis_length, core_start - self._most_masks), core_start + 1
        ):
            for end in range(core_end, min(len(word), core_end + self._most_masks) + 1):
                yield word[start:end]

    def _read(self, word: str) -> tuple[int, int]:
        state = _START
        for char in word:
            transitions = self._moves[state]
            if char not in transitions:
                transitions[char] = self._step(state, char)
            state = transitions[char]
            if state == _DEAD:
                break
        return self._results[state]

    def _add(self, term: str) -> None:
        node = _ROOT_NODE
        limits = (allowed_masks(term), allowed_edits(term))
        for char in term:
            if char not in self._children[node]:
                self._children[node][char] = len(self._children)
                self._children.append({})
                self._budget.append((0, 0))
            node = self._children[node][char]
            self._budget[node] = tuple(map(max, self._budget[node], limits))
        self._accepts[node] = limits
        if term.endswith(STEM_WILDCARD):
            self._endings.add(node)

    def _step(self, state: int, char: str) -> int:
        """Return the next state, reading ``char`` as a suffix, insertion, match, substitution or mask."""
        successors = []
        for (node, masks), edits in self._states[state]:
            successors.append((node, masks, edits + (node not in self._endings)))
            for expected, child in self._children[node].items():
                if expected == char or node != _ROOT_NODE:
                    successors.append(
                        (child, masks, edits + (expected not in (char, STEM_WILDCARD)))
                    )
                if char in _MASK_CHARS and expected.isalpha():
                    successors.append((child, masks + 1, edits))
        return self._state_of(successors)

    def _state_of(self, pending: list[tuple[int, int, int]]) -> int:
        """Get or create the DFA state for these NFA states and their closure under deletions."""
        min_edits: dict[tuple[int, int], int] = {}
        while pending:
            node, masks, edits = pending.pop()
            is_better = edits < min_edits.get((node, masks), edits + 1)
            if is_better and _is_within_limits(masks, edits, *self._budget[node]):
                min_edits[node, masks] = edits
                if node != _ROOT_NODE:
                    pending += [
                        (child, masks, edits + 1)
                        for child in self._children[node].values()
                    ]
        nfa_states = frozenset(min_edits.items())
        if nfa_states not in self._numbers:
            self._numbers[nfa_states] = len(self._states)
            self._states.append(nfa_states)
            self._moves.append({})
            match_costs = [
                (masks, edits)
                for (node, masks), edits in nfa_states
                if node in self._accepts
                and _is_within_limits(masks, edits, *self._accepts[node])
            ]
            unmasked_distance = min(
                (edits for masks, edits in match_costs if not masks), default=NO_MATCH
            )
            self._results.append(
                (unmasked_distance, min(map(sum, match_costs), default=NO_MATCH))
            )
        return self._numbers[nfa_states]


def _is_within_limits(masks: int, edits: int, max_masks: int, max_edits: int) -> bool:
    return edits <= max_edits and masks + 2 * edits <= max_masks


def _may_be_masked(word: str) -> bool:
    """Return whether a word's digits and symbols may be treated as masks.

    A leading or trailing number that makes up at least half the word (19th, h264) is literal.
    """
    stripped = min(
        word.lstrip("$#" + string.digits), word.rstrip(string.digits), key=len
    )
    return 2 * len(stripped) > len(word) or not any(map(str.isdigit, word))
