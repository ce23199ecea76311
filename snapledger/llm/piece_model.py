"""Read a SentencePiece model file and rebuild it from the parts of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession
from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers

from snapledger.sources.filesystem import literal

SPACE_MARKER = "▁"
DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Enum values and field numbers from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

# Low enough that text containing a byte piece's literal name always scores higher as normal pieces.
_UNREACHABLE_SCORE = -1e6


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and settings needed to encode and decode with a unigram or BPE model."""

    pieces: tuple[Piece, ...]
    algorithm: int
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @staticmethod
    def parse(model_bytes: bytes) -> PieceModel:
        """Parse a serialized model. Raises ``ValueError`` if it cannot be rebuilt faithfully."""
        pieces = []
        specs = {_TRAINER: {}, _NORMALIZER: {}}
        for field_number, message in _fields(model_bytes):
            if field_number == _PIECES:
                piece_fields = dict(_fields(message))
                (score,) = struct.unpack("<f", piece_fields.get(_SCORE, bytes(4)))
                pieces.append(
                    Piece(
                        piece_fields[_TEXT].decode(),
                        score,
                        piece_fields.get(_KIND, NORMAL),
                    )
                )
            elif field_number in specs:
                specs[field_number].update(_fields(message))
        trainer_spec = specs[_TRAINER]
        normalizer_spec = specs[_NORMALIZER]
        if sum(piece.kind == UNKNOWN for piece in pieces) != 1:
            raise ValueError(
                "not a SentencePiece model: it needs exactly one unknown piece"
            )
        if trainer_spec.get(_ALGORITHM, UNIGRAM) not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        if trainer_spec.get(_MARKER_AS_SUFFIX) or not normalizer_spec.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError(
                "only models that mark spaces at the start of a piece are supported"
            )
        return PieceModel(
            pieces=tuple(pieces),
            algorithm=trainer_spec.get(_ALGORITHM, UNIGRAM),
            byte_fallback=bool(trainer_spec.get(_BYTE_FALLBACK)),
            unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
            character_map=normalizer_spec.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
        )

    def normalizer(self) -> normalizers.Normalizer | None:
        """Build a normalizer that applies the character map and removes extra spaces, or None if neither is enabled."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps += [
                normalizers.Replace(Regex(" {2,}"), " "),
                normalizers.Replace(Regex(r"\A | \z"), ""),
            ]
        return normalizers.Sequence(steps) if steps else None

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that escapes spaces, then encodes. Input must be normalized and have its dummy prefix."""
        # Input spaces are all escaped, so prefixing a token with one stops text like "<s>" from matching a control id.
        tokens = [
            text if kind in (NORMAL, USER_DEFINED, BYTE) else f" {text}"
            for text, _, kind in self.pieces
        ]
        unk_id = [piece.kind for piece in self.pieces].index(UNKNOWN)
        if self.algorithm == UNIGRAM:
            scores = [
                _UNREACHABLE_SCORE if kind == BYTE else score
                for _, score, kind in self.pieces
            ]
            model = models.Unigram(
                list(zip(tokens, scores)), unk_id, self.byte_fallback
            )
        else:
            vocab = {token: token_id for token_id, token in enumerate(tokens)}
            unk_options = {
                "unk_token": tokens[unk_id],
                "fuse_unk": True,
                "byte_fallback": self.byte_fallback,
            }
            # Disable the library's word cache: it is thread-local and would grow with every tokenizer built.
            model = models.BPE(vocab, self._merges(), cache_capacity=0, **unk_options)
        tokenizer = Tokenizer(model)
        tokenizer.normalizer = normalizers.Replace(" ", SPACE_MARKER)
        user_symbols = [text for text, _, kind in self.pieces if kind == USER_DEFINED]
        tokenizer.add_tokens(
            [AddedToken(symbol, normalized=True) for symbol in user_symbols]
        )
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        overrides = {CONTROL: b"", UNKNOWN: self.unknown_surface}
        return [
            (
                bytes.fromhex(text[3:5])
                if kind == BYTE
                else overrides.get(kind, text.replace(SPACE_MARKER, " ").encode())
            )
            for text, _, kind in self.pieces
        ]

    def splits_at_spaces(self) -> bool:
        """Return True if no piece spans a word and the following space, so words can be encoded independently."""
        return not any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece.text)
            for piece in self.pieces
        )

    def _merges(self) -> list[tuple[str, str]]:
        """Derive the BPE merge rules, which the model file does not store.

        Any two pieces that concatenate to a third form a merge, ranked by the third's score. On ties the leftmost
        pair must merge first, which is achieved by preferring the longer left piece.
        """
        scores = {text: score for text, score, kind in self.pieces if kind == NORMAL}
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        return sorted(
            merges, key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0]))
        )


def read_model(spark: SparkSession, path: str | None = None) -> bytes:
    """Read a model file as bytes. Defaults to ``DEFAULT_MODEL_FILE`` in the ``$TOKENIZER_DIR`` directory.

    Paths with a URI scheme are read through Spark. Plain paths are read locally, so executors do not need a copy.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    if re.match(r"\w+:/", path):
        return bytes(
            spark.read.format("binaryFile").load(literal(path)).first().content
        )
    with open(path, "rb") as file:
        return file.read()


def disable_normalizer(model_bytes: bytes) -> bytes:
    """Return the serialized model with normalization disabled, for text that is already normalized.

    Appending the new settings is enough, because later protobuf fields override earlier ones.
    """
    disabled_spec = bytes(
        [_CHARACTER_MAP << 3 | 2, 0, _DUMMY_PREFIX << 3, 0, _SQUEEZE_SPACES << 3, 0]
    )
    return (
        model_bytes + bytes([_NORMALIZER << 3 | 2, len(disabled_spec)]) + disabled_spec
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size = {1: 8, 5: 4}.get(wire_type)
            if wire_type == 2:
                size, offset = _read_varint(message, offset)
            if size is None or offset + size > len(message):
                raise ValueError(
                    "not a SentencePiece model: a field is malformed or cut short"
                )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("not a SentencePiece model: a number is cut short")
