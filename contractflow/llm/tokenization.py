"""SentencePiece encoding and decoding of text columns, backed by the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from contractflow.llm.arrays import iter_block_slices, get_string_buffers
from contractflow.llm.piece_model import SPACE_MARKER, PieceModel

DEFAULT_MODEL = "piece_bpe_32k.model"

_BLOCK_BYTES = 1 << 22
_WORD_CACHE_SIZE = 1 << 18
_WORDS_PER_CALL, _WORDS_PER_LINE = 2048, 64
_ILL_FORMED_BYTE = re.compile("[\udc80-\udcff]")

# Texts that exercise each rebuilt component: normaliser, space marker, scores, special tokens and byte fallback.
_PROBE_TEXTS = (
    "",
    "The quick brown fox.",
    "  two  spaces \t and\na line ",
    " " * 40 + "x",
    "<s></s><unk><0x41>",
    "Straße ﬁn 世界 \U0001f9ff",
)

# Appending this normaliser spec to a model file disables the character map, dummy prefix and whitespace collapsing.
_WITHOUT_NORMALIZER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


@dataclass(frozen=True)
class PieceCodec:
    """Column functions for one SentencePiece model. The codec is sent to tasks, and its size scales with the vocabulary.

    Each function depends only on its input value, so row ids, other columns, duplicate rows and empty tables need no
    special handling. Null text is treated as empty and yields no tokens. Text is never truncated, and no BOS or EOS
    token is added.
    """

    model_file: bytes
    normalizer: normalizers.Normalizer
    tokenizer_json: str
    surfaces: pa.Array
    prefix: str
    words_are_independent: bool
    threads: int

    @classmethod
    def load(cls, path: str | None = None, threads: int = 2) -> PieceCodec:
        """Rebuild the model at ``path`` (by default in TOKENIZER_DIR) and validate it against SentencePiece.

        Each task encodes with ``threads`` threads; set ``spark.task.cpus`` to match. A worker process keeps the
        first thread count above 1 that it is given.
        """
        model_bytes = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        model = PieceModel.parse(model_bytes)
        normalizer = model.normalizer()
        tokenizer = model.tokenizer()
        reference = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        for probe in _PROBE_TEXTS:
            if tokenizer.encode(
                normalizer.normalize_str(probe)
            ).ids != reference.encode(probe):
                raise ValueError(f"the rebuilt model encodes {probe!r} differently")
        surfaces = pa.array(model.surfaces(tokenizer.decoder), pa.large_binary())
        return cls(
            model_bytes,
            normalizer,
            tokenizer.to_str(),
            surfaces,
            model.prefix,
            model.words_are_independent,
            threads,
        )

    def encode(self, text: Column) -> Column:
        """Encode text as an array of token ids."""
        return self._on_texts(_CachingEncoder.encode, "array<int>", text)

    def count(self, text: Column) -> Column:
        """Count the tokens in each text."""
        return self._on_texts(_CachingEncoder.count, "long", text)

    def encode_and_verify(self, text: Column) -> Column:
        """Encode text and return a struct of ``ids``, ``parity`` and ``round_trip``.

        ``parity`` is true if SentencePiece produces the same normalised text and the same ids for each word.
        ``round_trip`` is true if the ids decode to exactly the input text, which normalisation can prevent.
        """
        return self._on_texts(
            _CachingEncoder.verify,
            "struct<ids: array<int>, parity: boolean, round_trip: boolean>",
            text,
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text. A null array is treated as empty; null, control and out-of-range ids are skipped.

        Each byte token that is not part of a valid UTF-8 sequence becomes the replacement character.
        """

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return _decode(id_lists, self.surfaces, self.prefix)

        return F.arrow_udf(decode_batch, "string")(ids.cast("array<long>"))

    def _on_texts(
        self,
        encoder_method: Callable[[_CachingEncoder, pa.Array], pa.Array],
        result_type: str,
        text: Column,
    ) -> Column:
        def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = None
            for texts in batches:
                encoder = encoder or _CachingEncoder(
                    self, verifying=encoder_method is _CachingEncoder.verify
                )
                blocks = iter_block_slices(pc.binary_length(texts), _BLOCK_BYTES)
                yield from (encoder_method(encoder, texts[block]) for block in blocks)
            # The worker process is reused, and Arrow's memory pool would otherwise retain this task's memory.
            del encoder
            pa.default_memory_pool().release_unused()

        return F.arrow_udf(process_batches, result_type)(
            F.make_valid_utf8(F.coalesce(text, F.lit("")))
        )


class _CachingEncoder:
    """Per-task encoder that encodes each distinct word in a block once and caches the first words it sees."""

    def __init__(self, codec: PieceCodec, verifying: bool = False) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = str(codec.threads > 1).lower()
        os.environ["RAYON_NUM_THREADS"] = str(codec.threads)
        self._codec, self._verifying = codec, verifying
        self._tokenizer = Tokenizer.from_str(codec.tokenizer_json)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._disputed = np.empty(0, bool)
        if verifying:
            self._original = sentencepiece.SentencePieceProcessor(
                model_proto=codec.model_file
            )
            self._bare = sentencepiece.SentencePieceProcessor(
                model_proto=codec.model_file + _WITHOUT_NORMALIZER
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._assemble(*self._look_up(self._normalized(texts)))

    def count(self, texts: pa.Array) -> pa.Array:
        word_indices, offsets = self._look_up(self._normalized(texts))
        return pa.array(
            _segment_sums(self._ids.value_lengths().to_numpy()[word_indices], offsets)
        )

    def verify(self, texts: pa.Array) -> pa.Array:
        normalized = self._normalized(texts)
        word_indices, offsets = self._look_up(normalized)
        ids = self._assemble(word_indices, offsets)
        expected = pa.array(
            map(self._original.normalize, texts.to_pylist()), pa.large_string()
        )
        normalization_matches = pc.equal(
            pc.replace_substring(normalized, " ", SPACE_MARKER), expected
        )
        parity = pc.and_(
            normalization_matches,
            _segment_sums(self._disputed[word_indices], offsets) == 0,
        )
        round_trip = pc.equal(
            _decode(ids, self._codec.surfaces, self._codec.prefix), texts
        )
        return pa.StructArray.from_arrays(
            [ids, parity, round_trip], ["ids", "parity", "round_trip"]
        )

    def _normalized(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(self._codec.normalizer.normalize_str, texts.to_pylist()),
            pa.large_string(),
        )

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode any uncached words, then return each word's cache index and each text's offsets into those indices."""
        words, offsets = (
            _words(texts)
            if self._codec.words_are_independent
            else (texts, np.arange(len(texts) + 1))
        )
        cached_count = min(len(self._words), _WORD_CACHE_SIZE)
        if self._words[:cached_count].nbytes > 2 * _BLOCK_BYTES:
            cached_count = 0
        dict_encoded = pa.concat_arrays(
            [self._words[:cached_count], words]
        ).dictionary_encode()
        ids = [self._ids[:cached_count]]
        mismatches = [self._disputed[:cached_count]]
        for start in range(cached_count, len(dict_encoded.dictionary), _WORDS_PER_CALL):
            uncached_words = dict_encoded.dictionary[start : start + _WORDS_PER_CALL]
            ids.append(self._encode_words(uncached_words))
            if self._verifying:
                mismatches.append(self._disagreements(uncached_words, ids[-1]))
        self._words, self._ids, self._disputed = (
            dict_encoded.dictionary,
            pa.concat_arrays(ids),
            np.concatenate(mismatches),
        )
        return dict_encoded.indices.to_numpy()[cached_count:], offsets

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating them into lines where possible because per-input overhead dominates the cost.

        If the tokens reproduce the lines and every word ends on a token boundary, the result is the same as encoding
        each word separately. Otherwise, fall back to one input per word.
        """
        if self._codec.words_are_independent:
            data, word_offsets = get_string_buffers(words)
            line_offsets = [*word_offsets[:-1:_WORDS_PER_LINE], len(data)]
            ids = self._encode_batch(
                [
                    data[start:end].tobytes().decode()
                    for start, end in pairwise(line_offsets)
                ]
            ).flatten()
            decoded, token_offsets = get_string_buffers(self._codec.surfaces.take(ids))
            list_offsets = np.searchsorted(token_offsets, word_offsets)
            if np.array_equal(decoded, data) and np.array_equal(
                token_offsets[list_offsets], word_offsets
            ):
                return pa.ListArray.from_arrays(list_offsets, ids)
        return self._encode_batch(words.to_pylist())

    def _encode_batch(self, inputs: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(inputs, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)

    def _disagreements(self, words: pa.Array, ids: pa.Array) -> np.ndarray:
        expected_ids = self._bare.encode(
            words.to_numpy(zero_copy_only=False).tolist(), num_threads=1
        )
        if ids.equals(pa.array(expected_ids, ids.type)):
            return np.zeros(len(words), bool)
        return np.array(
            [
                actual != expected
                for actual, expected in zip(ids.to_pylist(), expected_ids, strict=True)
            ]
        )

    def _assemble(self, word_indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        ids_by_word = self._ids.take(word_indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(offsets), ids_by_word.values
        )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of spaces. Return the words and each text's offsets into them."""
    data, text_offsets = get_string_buffers(texts)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (
        (data[1:] == ord(" "))
        & (data[:-1] != ord(" "))
        & (data[:-1] != SPACE_MARKER.encode()[-1])
    )
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = pa.Array.from_buffers(
        pa.large_string(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
    )
    return words, np.searchsorted(word_offsets, text_offsets)


def _decode(id_lists: pa.Array, surfaces: pa.Array, prefix: str) -> pa.Array:
    """Decode each id list by concatenating its tokens' surface forms, which were precomputed at model load time."""
    texts = []
    for block in iter_block_slices(id_lists.value_lengths(), _BLOCK_BYTES // 8):
        ids = id_lists[block].flatten().fill_null(-1).to_numpy()
        data, token_offsets = get_string_buffers(
            surfaces.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(surfaces)))
            ).fill_null(b"")
        )
        text_offsets = token_offsets[
            np.append(0, np.cumsum(id_lists[block].value_lengths().fill_null(0)))
        ]
        texts += [
            _decode_utf8_lossy(data[start:end].tobytes()).removeprefix(prefix)
            for start, end in pairwise(text_offsets)
        ]
    return pa.array(texts, pa.string())


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ILL_FORMED_BYTE.sub("\ufffd", data.decode(errors="surrogateescape"))


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[offsets])
