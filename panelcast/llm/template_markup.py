"""Compile license templates into word-level nondeterministic finite automata (NFAs).

Templates use SPDX license template markup:

- ``<<beginOptional>>`` ... ``<<endOptional>>`` marks an optional section. Sections can be nested.
- ``<<var;name="...";match="...">>`` marks replaceable text. Its ``match`` is either a wildcard (``.+``, ``.*``
  or ``.{m,n}``, where the bounds count words) or a regex for a finite set of strings, built from ``|``,
  ``?``, groups and character classes, such as ``(the )?licen[sc]ors?|authors?``.

All other text is mandatory and must match word for word, ignoring case, punctuation and whitespace.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass

TAG_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
MATCH_ATTRIBUTE_PATTERN = re.compile(r';\s*match="(.*?)"', re.DOTALL)
WILDCARD_PATTERN = re.compile(r"\.(?:(?P<some>\+)|\*|\{(?P<least>\d+),(?P<most>\d*)\})")
INNERMOST_GROUP_PATTERN = re.compile(r"\((?P<choices>[^()]*)\)(?P<optional>\?)?")
# Rules that rewrite regex shorthand as plain groups. Escaped punctuation acts only as a word separator.
REGEX_REWRITES = (
    (r"\\[ -/:-@\[-`{-~]", " "),
    (r"\(\?:", "("),
    (r"\\s\*", "( )?"),
    (r"\\s\+?", " "),
    (r"\[(-?[^][()|^-]+-?)\]", lambda match: f"({'|'.join(match[1])})"),
    (r"([^()|?])\?", r"(\1)?"),
)
MAX_EXPANSIONS = 4096
# Lowercases ASCII letters and maps non-alphanumeric ASCII characters to spaces.
NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
START_STATE = 0
ANY_WORD = b""


@dataclass(frozen=True)
class Automaton:
    """Word-level NFA. ``moves[state][word]`` lists the next states; every match contains all ``mandatory`` words."""

    moves: list[dict[bytes, list[int]]]
    accepting: frozenset[int]
    mandatory: frozenset[bytes]

    def spans(self, words: Iterable[bytes]) -> list[tuple[int, int]]:
        """Find the (start, end) span of every match in a single pass, merging overlapping matches."""
        matches, active_states, start_transitions = [], {}, self.moves[START_STATE]
        for position, word in enumerate(words):
            if active_states or word in start_transitions:
                active_states = self._advance(
                    {**active_states, START_STATE: position}, word
                )
                if accepted := self.accepting.intersection(active_states):
                    start = min(active_states[state] for state in accepted)
                    while matches and matches[-1][1] > start:
                        start = min(start, matches.pop()[0])
                    matches.append((start, position + 1))
        return matches

    def _advance(self, active_states: dict[int, int], word: bytes) -> dict[int, int]:
        """Advance the map of states to match start positions by one word, keeping the earliest start per state."""
        next_states = {}
        for state, start in active_states.items():
            transitions = self.moves[state]
            for next_state in (
                *transitions.get(word, ()),
                *transitions.get(ANY_WORD, ()),
            ):
                next_states.setdefault(next_state, start)
        return next_states


def compile_template(markup: str) -> Automaton:
    """Compile a template into an automaton with one state per word. Raise ``ValueError`` for invalid markup."""
    builder, mandatory = _AutomatonBuilder(), set()
    frontier, optional_stack = {START_STATE}, []
    for index, part in enumerate(TAG_PATTERN.split(markup)):
        tag = part.split(";")[0].strip() if index % 2 else None
        if tag is None:
            frontier = builder.spell(frontier, _words(part))
            mandatory.update(() if optional_stack else _words(part))
        elif tag == "beginOptional":
            optional_stack.append(frontier)
        elif tag == "endOptional" and optional_stack:
            frontier = frontier | optional_stack.pop()
        elif tag == "var" and (match := MATCH_ATTRIBUTE_PATTERN.search(part)):
            frontier = builder.replace(frontier, match[1])
        else:
            raise ValueError(f"unexpected <<{part}>>")
    if optional_stack or START_STATE in frontier:
        raise ValueError(
            "a template must close its optional regions and have mandatory wording"
        )
    return Automaton(builder.moves, frozenset(frontier), frozenset(mandatory))


class _AutomatonBuilder:
    """Incremental NFA builder. Each method adds transitions from the ``frontier`` states and returns the new frontier."""

    def __init__(self) -> None:
        self.moves: list[dict[bytes, list[int]]] = [{}]

    def spell(self, frontier: set[int], words: Iterable[bytes]) -> set[int]:
        for word in words:
            for state in frontier:
                self.moves[state].setdefault(word, []).append(len(self.moves))
            frontier = {len(self.moves)}
            self.moves.append({})
        return frontier

    def replace(self, frontier: set[int], pattern: str) -> set[int]:
        if not (wildcard := WILDCARD_PATTERN.fullmatch(pattern)):
            return set().union(
                *(self.spell(frontier, words) for words in _expand_pattern(pattern))
            )
        min_words = int(wildcard["least"] or bool(wildcard["some"]))
        # A wildcard never starts a match, because it would match any text preceding the template.
        tail_states = self.spell(frontier - {START_STATE}, [ANY_WORD] * min_words)
        frontier = tail_states | (frontier & {START_STATE})
        for _ in range(int(wildcard["most"] or min_words + 1) - min_words):
            tail_states = self.spell(tail_states, [ANY_WORD])
            frontier |= tail_states
        if not wildcard["most"]:
            self.moves[-1][ANY_WORD] = list(tail_states)
        return frontier


def _expand_pattern(pattern: str) -> list[tuple[bytes, ...]]:
    """Return every word sequence that a finite pattern matches by expanding its groups."""
    rewritten = pattern
    for shorthand, replacement in REGEX_REWRITES:
        rewritten = re.sub(shorthand, replacement, rewritten)
    pending, expansions = [rewritten], []
    while pending:
        current = pending.pop()
        if group := INNERMOST_GROUP_PATTERN.search(current):
            choices = group["choices"].split("|") + [""] * bool(group["optional"])
            pending += [
                current[: group.start()] + choice + current[group.end() :]
                for choice in choices
            ]
        elif re.search(r"[][(){}*+?\\]", current) or len(expansions) > MAX_EXPANSIONS:
            raise ValueError(f"unsupported match {pattern!r}")
        else:
            expansions += current.split("|")
    return sorted({tuple(_words(expansion)) for expansion in expansions})


def _words(text: str) -> list[bytes]:
    return text.encode().translate(NORMALIZATION_TABLE).split()
