"""SentencePiece encoding and decoding of a corpus, on the tokenizers library.

The model file is rebuilt as a tokenizer of that library (see ``piece_model``), which encodes batches
on several threads. Where the model allows it, each distinct word of a batch is encoded once. That
also makes it affordable to hold every result against the sentencepiece library itself.
"""

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelcast.llm.batches import concat_text_bytes, with_batch_columns
from panelcast.llm.piece_model import CONTROL, SPACE_MARKER, SentencePieceModel

# Words are encoded in lines. That is faster, and bypasses the library's word cache, which it never frees.
WORDS_PER_LINE = 128
LINES_PER_BATCH = 128
ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class SentencePieceCodec:
    """A model ready for use in tasks. ``surfaces`` has each id's bytes within, then at the start of, a text."""

    preparations: tuple[Callable[[str], str], ...]
    tokenizer: Tokenizer
    native: SentencePieceProcessor
    by_words: bool
    unknown_id: int
    is_control: np.ndarray
    opens_word: np.ndarray
    surfaces: pa.Array

    @classmethod
    def load(cls, path: str) -> Self:
        """Read a model file on this machine. The codec travels with the tasks, so executors need none."""
        serialized = Path(path).read_bytes()
        model = SentencePieceModel.parse(serialized)
        return cls(
            model.preparations(),
            model.tokenizer(),
            SentencePieceProcessor(model_proto=serialized),
            model.has_independent_words,
            model.unknown_id,
            np.array([piece.kind == CONTROL for piece in model.pieces]),
            np.array([piece.text.startswith(SPACE_MARKER) for piece in model.pieces]),
            pa.array(
                model.surfaces(at_start=False) + model.surfaces(at_start=True),
                pa.large_binary(),
            ),
        )

    def encode(self, texts: pa.Array, threads: int) -> tuple[pa.Array, np.ndarray]:
        """Each text's ids, and whether the sentencepiece library gives the same."""
        # The library sizes its thread pool once per process, from this variable.
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        words, bounds = self._words(texts)
        coded = words.dictionary_encode()
        spellings, agrees = self._spell(coded.dictionary, WORDS_PER_LINE, threads)
        if not agrees.all():
            spellings, agrees = self._spell(coded.dictionary, 1, threads)
        spelled = spellings.take(coded.indices)
        parity = np.logical_and.reduceat(agrees.take(coded.indices), bounds[:-1])
        return (
            pa.ListArray.from_arrays(spelled.offsets.take(bounds), spelled.values),
            parity,
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """The text of each list of ids."""
        n_pieces = len(self.is_control)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < n_pieces), ids, self.unknown_id).astype(
            np.int32, copy=False
        )
        bounds = np.append(
            0, pc.list_value_length(id_lists).fill_null(0).to_numpy().cumsum()
        )
        controls = np.flatnonzero(self.is_control[ids])
        ids = np.delete(ids, controls)
        bounds = bounds - controls.searchsorted(bounds)
        ids[bounds[:-1][np.diff(bounds) > 0]] += n_pieces
        data, ends = concat_text_bytes(self.surfaces.take(ids))
        spelled = _to_binary_array(data, ends[bounds])
        try:
            return spelled.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                own.decode(errors="surrogateescape") for own in spelled.to_pylist()
            )
            return pa.array([ESCAPED_BYTE_PATTERN.sub("�", own) for own in escaped])

    def _spell(
        self, words: pa.Array, line_words: int, threads: int
    ) -> tuple[pa.Array, np.ndarray]:
        """Each word's ids and the parity of its line. A word with no marker but its first may share one."""
        is_plain = (
            pc.match_substring_regex(words, f"^[^ {SPACE_MARKER}]+$").to_numpy(
                zero_copy_only=False
            )
            & self.by_words
        )
        continues = is_plain & np.roll(is_plain, 1)
        continues[::line_words] = False
        starts = np.append(np.flatnonzero(~continues), len(words))
        lines = pc.binary_join(
            pa.LargeListArray.from_arrays(starts, words), pa.scalar(" ", words.type)
        )
        encoded, agrees = [], []
        for first in range(0, len(lines), LINES_PER_BATCH):
            batch = lines[first : first + LINES_PER_BATCH].to_pylist()
            ids = self._ids(batch)
            agrees += map(
                list.__eq__, ids, self.native.encode(batch, num_threads=threads)
            )
            encoded.append(pa.array(ids, pa.list_(pa.int32())))

        spelled = pa.concat_arrays(encoded)
        line_bounds = spelled.offsets.to_numpy()
        in_plain_line = np.repeat(is_plain[starts[:-1]], np.diff(line_bounds))
        bounds = np.repeat(line_bounds, np.diff(starts, append=len(words) + 1))
        bounds[:-1][is_plain] = np.flatnonzero(
            self.opens_word.take(spelled.values) & in_plain_line
        )
        return pa.ListArray.from_arrays(bounds, spelled.values), np.repeat(
            agrees, np.diff(starts)
        )

    def _ids(self, lines: list[str]) -> list[list[int]]:
        for prepare in self.preparations:
            lines = list(map(prepare, lines))
        return [
            own.ids
            for own in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ]

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Cut texts at each space that a word's own marker can stand for; and each text's bounds in them."""
        data, bounds = concat_text_bytes(texts)
        is_cut = (data == ord(" ")) & self.by_words
        is_cut[1:] &= (data[:-1] != ord(" ")) & (data[:-1] != SPACE_MARKER.encode()[-1])
        has_bytes = np.diff(bounds) > 0
        is_cut[bounds[:-1][has_bytes]] = is_cut[bounds[1:][has_bytes] - 1] = False
        cuts = np.flatnonzero(is_cut)
        cuts_before = cuts.searchsorted(bounds)
        offsets = np.insert(
            cuts - np.arange(len(cuts)), cuts_before, bounds - cuts_before
        )
        return _to_binary_array(data[~is_cut], offsets).view(
            pa.large_string()
        ), cuts_before + np.arange(len(bounds))


def _to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def encode_pieces(
    docs: DataFrame, codec: SentencePieceCodec, text: str = "text", threads: int = 2
) -> DataFrame:
    """Add the whole text's ``token_ids``, without start or end marks, and two checks of them.

    ``parity`` says that the sentencepiece library encodes every word alike, and ``round_trip`` that the
    ids decode to the very text, which fails only where the model normalises it. A null text counts as
    empty and has no ids; invalid UTF-8 is read as U+FFFD; the names of control pieces are plain text.
    Repeated rows stay and agree, and columns with the three names are replaced. Nothing is shuffled.
    """

    def encode(texts: pa.Array) -> tuple:
        ids, parity = codec.encode(texts, threads)
        return ids, parity, pc.equal(codec.decode(ids), texts.fill_null(""))

    columns = "token_ids array<int>, parity boolean, round_trip boolean"
    return with_batch_columns(docs, F.make_valid_utf8(text), encode, columns)


def decode_pieces(
    rows: DataFrame, codec: SentencePieceCodec, ids: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the text of a list of ids, replacing a column of that name.

    As in SentencePiece, control ids vanish and each byte that isn't valid UTF-8 becomes U+FFFD. A null
    list gives the empty text, and an id that is null or outside the vocabulary counts as unknown.
    """
    return with_batch_columns(
        rows, F.col(ids), lambda id_lists: [codec.decode(id_lists)], "decoded string"
    )
