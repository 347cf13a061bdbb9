"""Parse a SentencePiece model file and rebuild it using components from the ``tokenizers`` library."""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import (
    AddedToken,
    Regex,
    Tokenizer,
    decoders,
    models,
    normalizers,
    pre_tokenizers,
)

SPACE_MARKER = "▁"

# Piece type and model type enum values from sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Field numbers from the same schema, one line per message.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

_UNKNOWN_SURFACE = " ⁇ "


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    pieces: tuple[Piece, ...]
    algorithm: int
    byte_fallback: bool
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        """Parse a serialized protobuf model. Raise ``ValueError`` if it cannot be rebuilt faithfully."""
        model = _parse_fields(data)
        trainer, normalizer, denormalizer = (
            _parse_message(*model[field])
            for field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        pieces = tuple(
            Piece(
                piece[_TEXT].decode(),
                *struct.unpack("<f", piece.get(_SCORE, bytes(4))),
                piece.get(_KIND, NORMAL),
            )
            for piece in map(_parse_message, model[_PIECES])
        )
        algorithm = trainer.get(_ALGORITHM, UNIGRAM)
        if algorithm not in (UNIGRAM, BPE) or not any(
            piece.kind == UNKNOWN for piece in pieces
        ):
            raise ValueError("this is not a unigram or BPE model of SentencePiece")
        if (
            trainer.get(_MARKER_AS_SUFFIX)
            or not normalizer.get(_ESCAPE_SPACES, 1)
            or denormalizer.get(_CHARACTER_MAP)
        ):
            raise ValueError(
                "markers at the ends of words, unmarked spaces and denormalisers are not supported"
            )
        return cls(
            pieces,
            algorithm,
            bool(trainer.get(_BYTE_FALLBACK)),
            normalizer.get(_CHARACTER_MAP, b""),
            bool(normalizer.get(_DUMMY_PREFIX, 1)),
            bool(normalizer.get(_SQUEEZE_SPACES, 1)),
        )

    @property
    def words_are_independent(self) -> bool:
        """True if no piece spans a word boundary, so each word can be encoded independently."""
        return not any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    @property
    def prefix(self) -> str:
        """The prefix stripped from a text during decoding."""
        return " " if self.dummy_prefix or self.squeeze_spaces else ""

    def normalizer(self) -> normalizers.Normalizer:
        """Build the normalizer applied to the full text before tokenization."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps += [
                normalizers.Replace(Regex(" {2,}"), " "),
                normalizers.Replace(Regex(r"\A | \z"), ""),
            ]
        return normalizers.Sequence(
            [*steps, normalizers.Prepend(" ")] if self.dummy_prefix else steps
        )

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that encodes already normalized text and decodes token ids."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        steps = [
            pre_tokenizers.Metaspace(SPACE_MARKER, prepend_scheme="never", split=False)
        ]
        if self.algorithm == UNIGRAM and self.byte_fallback:
            # Split literal text such as "<0x41>" so that it is not mistaken for a byte fallback token.
            steps.append(
                pre_tokenizers.Split(
                    Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
                )
            )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
        user_tokens = [
            _get_vocab_token(piece)
            for piece in self.pieces
            if piece.kind == USER_DEFINED
        ]
        tokenizer.add_tokens(
            [AddedToken(text, normalized=False) for text in user_tokens]
        )
        decoder_steps = [
            decoders.ByteFallback(),
            decoders.Fuse(),
            decoders.Replace(SPACE_MARKER, " "),
        ]
        tokenizer.decoder = decoders.Sequence(
            [*decoder_steps, decoders.Strip(" ", len(self.prefix), 0)]
        )
        return tokenizer

    def surfaces(self, decoder: decoders.Decoder) -> list[bytes]:
        """Return the bytes that each token id decodes to in the middle of a text."""

        def decode_piece(piece: Piece) -> bytes:
            if piece.kind == BYTE:
                return bytes.fromhex(piece.text[3:-1])
            return (
                b""
                if piece.kind == CONTROL
                else decoder.decode([self.prefix, _get_vocab_token(piece)]).encode()
            )

        return list(map(decode_piece, self.pieces))

    def _unigram(self) -> models.Unigram:
        vocab = [(_get_vocab_token(piece), piece.score) for piece in self.pieces]
        return models.Unigram(
            vocab,
            [piece.kind for piece in self.pieces].index(UNKNOWN),
            self.byte_fallback,
        )

    def _bpe(self) -> models.BPE:
        """Build the BPE model, deriving the merges because the file does not store them.

        Any two pieces that concatenate to a third form a merge, ranked by the third's score. SentencePiece breaks
        ties from the left, which is reproduced here by preferring the longer left piece.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        splits = [
            (text[:index], text[index:])
            for text in scores
            for index in range(1, len(text))
        ]
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda merge: (-scores["".join(merge)], -len(merge[0])))
        vocab = {
            _get_vocab_token(piece): token_id
            for token_id, piece in enumerate(self.pieces)
        }
        return models.BPE(
            vocab,
            merges,
            unk_token=_UNKNOWN_SURFACE,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _get_vocab_token(piece: Piece) -> str:
    """Return the vocabulary token for a piece.

    Tokens that must never match input text include a space, since all input spaces are replaced by ``SPACE_MARKER``.
    """
    if piece.kind == UNKNOWN:
        return _UNKNOWN_SURFACE
    if piece.kind == USER_DEFINED:
        return piece.text.replace(SPACE_MARKER, " ")
    return f" {piece.text}" if piece.kind in (CONTROL, UNUSED) else piece.text


def _parse_message(*parts: bytes) -> dict[int, int | bytes]:
    """Parse a message with no repeated fields. If it has multiple parts, later values override earlier ones."""
    return {
        field_number: values[-1]
        for field_number, values in _parse_fields(b"".join(parts)).items()
    }


def _parse_fields(data: bytes) -> defaultdict[int, list]:
    """Map each field number to all its values: integers for varints, and bytes for other wire types."""
    fields, offset = defaultdict(list), 0
    while offset < len(data):
        tag, offset = _read_varint(data, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(data, offset)
        else:
            size, offset = (
                _read_varint(data, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), offset)
            )
            if size is None or offset + size > len(data):
                raise ValueError("the model file is damaged")
            value = data[offset : offset + size]
            offset = offset + size
        fields[field_number].append(value)
    return fields


def _read_varint(data: bytes, start: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(data[start : start + 10]):
        value |= (byte & 127) << 7 * index
        if byte < 128:
            return value, start + index + 1
    raise ValueError("the model file is damaged")
