"""SentencePiece character map: normalization rules, such as NFKC, stored in a double-array trie.

The tokenizers library can load this map, but it replaces a whole grapheme using the first rule that
matches its prefix, which drops accents. This module uses the longest match at each position, as the model expects.
"""

import re
from array import array
from collections.abc import Sequence

# These bits hold a trie unit's byte label; the top bit flags a unit that stores a value instead.
LABEL_MASK = 0x800000FF
VALUE_MASK = 0x7FFFFFFF
HAS_LEAF_BIT = 0x100
LONG_OFFSET_BIT = 0x200


class CharacterMap:
    """A model's normalization rules. Strings in ``protected`` are left unchanged wherever they occur."""

    def __init__(self, serialized: bytes, protected: Sequence[str] = ()) -> None:
        trie_end = 4 + int.from_bytes(serialized[:4], "little")
        if trie_end % 4 or not 4 < trie_end < len(serialized):
            raise ValueError("the model's character map is damaged")
        self._units = array("I", serialized[4:trie_end])
        self._replacements = serialized[trie_end:]
        self._root = _decode_offset(self._units[0])

        # Most bytes don't start a rule, so a regex on the first two bytes skips ahead to candidate matches.
        root_transitions = self._moves(self._root)
        single_byte_rules = [
            byte for byte, (_, is_terminal) in root_transitions.items() if is_terminal
        ]
        second_bytes = sorted(
            {
                byte
                for node, _ in root_transitions.values()
                for byte in self._moves(node)
            }
        )
        protected_pattern = b"|".join(
            re.escape(text.encode())
            for text in sorted(protected, key=len, reverse=True)
        )
        byte_classes = map(
            _byte_class_pattern,
            (single_byte_rules, list(root_transitions), second_bytes),
        )
        self._opening = re.compile(
            b"(?P<kept>%b)|%b|%b(?=%b)"
            % (protected_pattern or _byte_class_pattern([]), *byte_classes)
        )

    def rewrite(self, text: str) -> str:
        """Apply the rules to the text from left to right, without rescanning replacements."""
        data = text.encode()
        parts = []
        copied_until = 0
        position = 0
        while candidate := self._opening.search(data, position):
            position = candidate.end()
            if not candidate["kept"] and (
                rule := self._longest_rule(data, candidate.start())
            ):
                position, replacement = rule
                parts += [data[copied_until : candidate.start()], replacement]
                copied_until = position
        return b"".join([*parts, data[copied_until:]]).decode()

    def _longest_rule(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """Return the end offset and replacement of the longest rule matching at ``start``, or None."""
        rule, node, position = None, self._root, start
        while position < len(data) and (transition := self._move(node, data[position])):
            (node, is_terminal), position = transition, position + 1
            if is_terminal:
                offset = self._units[node] & VALUE_MASK
                rule = (
                    position,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
        return rule

    def _move(self, node: int, byte: int) -> tuple[int, bool] | None:
        """Return the child node for ``byte`` and whether a rule ends there, or None if there is no transition."""
        unit = self._units[node ^ byte]
        return (
            (node ^ byte ^ _decode_offset(unit), bool(unit & HAS_LEAF_BIT))
            if byte and unit & LABEL_MASK == byte
            else None
        )

    def _moves(self, node: int) -> dict[int, tuple[int, bool]]:
        return {
            byte: transition
            for byte in range(256)
            if (transition := self._move(node, byte))
        }


def _decode_offset(unit: int) -> int:
    return (unit >> 10) << (8 if unit & LONG_OFFSET_BIT else 0)


def _byte_class_pattern(values: Sequence[int]) -> bytes:
    return b"[%b]" % re.escape(bytes(values)) if values else b"(?!)"
