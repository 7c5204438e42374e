"""Parse a SentencePiece model file and convert it to a ``tokenizers`` tokenizer."""

import re
import struct
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Self

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from panelcast.llm.character_map import CharacterMap

SPACE_MARKER = "▁"

# Field numbers and enum values of the SentencePiece model format.
PIECES, TRAINER_SPEC, NORMALIZER_SPEC = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
ALGORITHM = 3
WHITESPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_WHITESPACES = 4
ESCAPE_WHITESPACES = 5
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
UNIGRAM, BPE = 1, 2
# Score of a user-defined piece in a unigram model, per byte after the first.
USER_DEFINED_BONUS = 0.1

# Protobuf wire types; the two fixed-width types map to their size in bytes.
VARINT = 0
DELIMITED = 2
FIXED_BYTES = {1: 8, 5: 4}


class Piece(NamedTuple):
    """A vocabulary entry; its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class SentencePieceModel:
    """The vocabulary and the encoding and decoding settings of a model file."""

    pieces: tuple[Piece, ...]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> Self:
        """Parse a serialized model, raising ``ValueError`` if it is corrupt or can't be converted exactly."""
        model = _fields(serialized)
        trainer, normaliser = (
            _parse_scalar_fields(b"".join(model[spec]))
            for spec in (TRAINER_SPEC, NORMALIZER_SPEC)
        )
        pieces = tuple(map(_parse_piece, model[PIECES]))
        kinds = {piece.kind for piece in pieces}
        algorithm = trainer.get(ALGORITHM, UNIGRAM)
        if UNKNOWN not in kinds or algorithm not in (UNIGRAM, BPE):
            raise ValueError("not a unigram or BPE SentencePiece model")
        if algorithm == BPE and UNUSED in kinds:
            raise ValueError("BPE models with unused pieces aren't supported")
        if trainer.get(WHITESPACE_AS_SUFFIX) or not normaliser.get(
            ESCAPE_WHITESPACES, True
        ):
            raise ValueError("only models that mark the start of a word are supported")
        return cls(
            pieces,
            algorithm,
            bool(trainer.get(BYTE_FALLBACK)),
            trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            normaliser.get(CHARACTER_MAP, b""),
            bool(normaliser.get(ADD_DUMMY_PREFIX, True)),
            bool(normaliser.get(REMOVE_EXTRA_WHITESPACES, True)),
        )

    @property
    def unknown_id(self) -> int:
        """The token id for out-of-vocabulary text."""
        return [piece.kind for piece in self.pieces].index(UNKNOWN)

    @property
    def user_defined(self) -> list[str]:
        """The user-defined pieces, such as markup, which the character map leaves unchanged."""
        return [piece.text for piece in self.pieces if piece.kind == USER_DEFINED]

    @property
    def has_independent_words(self) -> bool:
        """Whether encoding word by word gives the same ids as encoding the whole text."""
        spans_words = any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        has_marker = any(piece.text == SPACE_MARKER for piece in self.pieces)
        return (
            self.add_dummy_prefix
            and has_marker
            and not self.character_map
            and not spans_words
        )

    def surfaces(self, at_start: bool) -> list[bytes]:
        """Return the decoded bytes of each token id, either at the start of a text or later in it."""
        strip_prefix = at_start and (
            self.add_dummy_prefix or self.remove_extra_whitespaces
        )

        def decode_piece(piece: Piece) -> bytes:
            if piece.kind == BYTE:
                return bytes.fromhex(re.sub("<0x|>", "", piece.text))
            text = (
                piece.text.removeprefix(SPACE_MARKER) if strip_prefix else piece.text
            ).replace(SPACE_MARKER, " ")
            return (
                {CONTROL: "", UNKNOWN: self.unknown_surface}
                .get(piece.kind, text)
                .encode()
            )

        return list(map(decode_piece, self.pieces))

    def tokenizer(self) -> Tokenizer:
        """Build a ``Tokenizer`` with the same normaliser, space marker, vocabulary and byte fallback.

        Input text must first be preprocessed with the model's ``preparations``.
        """
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._merges()
        )
        if self._unmergeable:
            tokenizer.add_tokens(self._unmergeable)
        else:
            tokenizer.normalizer = self._spacing()
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARKER, prepend_scheme="never", split=False
        )
        decode_steps = [
            decoders.Replace(SPACE_MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        tokenizer.decoder = decoders.Sequence(
            [*decode_steps, decoders.Strip(" ", int(self.add_dummy_prefix))]
        )
        return tokenizer

    def preparations(self) -> tuple[Callable[[str], str], ...]:
        """Return the normalisation steps that must run before the tokenizer, if any.

        These are the character map and, when added tokens are split off before merging, whitespace
        normalisation. Inside the tokenizer, the latter would also prepend a space marker to each added token.
        """
        steps = (
            [CharacterMap(self.character_map, self.user_defined).rewrite]
            if self.character_map
            else []
        )
        if self._unmergeable:
            steps.append(
                self._spacing(normalizers.Replace(" ", SPACE_MARKER)).normalize_str
            )
        return tuple(steps)

    @property
    def _unmergeable(self) -> list[str]:
        return self.user_defined if self.algorithm == BPE else []

    def _spacing(self, *extra_steps: normalizers.Normalizer) -> normalizers.Normalizer:
        steps = []
        if self.remove_extra_whitespaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
            )
        if self.add_dummy_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        return normalizers.Sequence([*steps, *extra_steps])

    def _unigram(self) -> models.Unigram:
        """Build the unigram model. Input text must never match a control or byte piece by its literal name."""
        penalty_score = 8 * min([-1.0, *(piece.score for piece in self.pieces)])

        def to_vocab_entry(piece: Piece) -> tuple[str, float]:
            if piece.kind == NORMAL:
                return piece.text, piece.score
            if piece.kind == USER_DEFINED:
                return piece.text, USER_DEFINED_BONUS * (len(piece.text.encode()) - 1)
            # All spaces in the input have been replaced by the marker, so a name containing one can't match.
            return piece.text if piece.kind == BYTE else f" {piece.text}", penalty_score

        return models.Unigram(
            list(map(to_vocab_entry, self.pieces)), self.unknown_id, self.byte_fallback
        )

    def _merges(self) -> models.BPE:
        """Build the BPE model, ranking merges by the score of the merged piece.

        SentencePiece breaks ties by merging from the left; ranking longer left parts first emulates this.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        merges = [
            (text[:split], text[split:])
            for text in scores
            for split in range(1, len(text))
            if text[:split] in scores and text[split:] in scores
        ]
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        vocab = {piece.text: token_id for token_id, piece in enumerate(self.pieces)}
        unk_token = self.pieces[self.unknown_id].text
        return models.BPE(
            vocab,
            merges,
            unk_token=unk_token,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _parse_piece(message: bytes) -> Piece:
    fields = _parse_scalar_fields(message)
    (score,) = struct.unpack("<f", fields.get(PIECE_SCORE, bytes(4)))
    return Piece(
        fields.get(PIECE_TEXT, b"").decode(), score, fields.get(PIECE_KIND, NORMAL)
    )


def _parse_scalar_fields(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _fields(message: bytes) -> defaultdict[int, list]:
    """Parse a protobuf message into lists of values by field number: integers for varints, otherwise bytes."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        value, pos = (
            _read_varint(message, pos)
            if wire_type in (VARINT, DELIMITED)
            else (FIXED_BYTES.get(wire_type), pos)
        )
        if wire_type != VARINT:
            if value is None or pos + value > len(message):
                raise ValueError("the model file is damaged")
            value, pos = message[pos : pos + value], pos + value
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for n_read, byte in enumerate(message[start : start + 10]):
        value |= (byte & 0x7F) << 7 * n_read
        if byte < 0x80:
            return value, start + n_read + 1
    raise ValueError("the model file is damaged")
