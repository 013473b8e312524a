"""Cached tokenization that produces exactly the same ids as the tokenizer's own library.

The libraries spend most of their time re-encoding words they have already seen. When a tokenizer's
configuration guarantees that no token crosses certain word boundaries, texts are split there and
only uncached pieces are passed to the library. All other tokenizers receive whole texts.
"""

import hashlib
import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from importlib.metadata import version
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cellartext.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    to_binary_array,
    to_ragged_bytes,
    broadcast_with_worker_cache,
    readable,
)
from cellartext.operators.ragged import lengths_to_offsets, concat_ranges

MAX_FILE_BYTES = 64 * 2**20
# Each Python worker caches pieces in up to 2 ** MEMO_BITS slots, and resets after MEMO_IDS ids.
MEMO_BITS, MEMO_IDS = 22, 2**23
_FIRST_MEMO_BITS = 18

_SPACE_RUNS = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
# The standard split pattern for word-level BPE, which drops all whitespace.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Byte classes. A visible byte starts a character that is guaranteed not to be whitespace.
_LETTER = rb"[A-Za-z]"
_STOP = rb"[\n!-/:;?]"
_GRAPHIC = rb"[!-~]"
_VISIBLE_BYTE_PATTERN = rb"[!-~\xC3-\xE0\xE4-\xF4]"
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level BPE maps bytes that are unprintable in Latin-1 to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    0x100 + _UNPRINTABLE_BYTES.index(n) if n in _UNPRINTABLE_BYTES else n
    for n in range(0x100)
]
# A 16-byte cache key holds a piece of up to 15 bytes and its size. These masks, indexed by size,
# zero out the bytes past the end of the piece.
_KEY_MASKS = (0xFF * np.tri(17, 16, -1, np.uint8)).view("<i8").T.copy()


@dataclass(frozen=True)
class TokenizerFile:
    """A ``.json`` file for the tokenizers library, or a ``.model`` file for sentencepiece."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read a local file. Relative paths are resolved against ``$TOKENIZER_DIR``, if set."""
        file = Path(os.environ.get("TOKENIZER_DIR", "")) / path
        library_by_suffix = {".json": "tokenizers", ".model": "sentencepiece"}
        if file.suffix not in library_by_suffix or file.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(
                f"{file} is no .json or .model file of up to {MAX_FILE_BYTES} bytes."
            )
        return cls(library_by_suffix[file.suffix], file.read_bytes())

    def version_digest(self) -> str:
        """Hash the file content and library version, since either can affect the token ids."""
        library_version = f"{self.library} {version(self.library)}\n".encode()
        return hashlib.sha256(library_version + self.content).hexdigest()[:32]

    def normalised(self, text: Column | str) -> Column:
        """Normalise the whitespace differences that this tokenizer is known to ignore."""
        if self.split_style() != "words":
            return readable(text)
        return F.trim(F.regexp_replace(readable(text), r"\s{2,}|[\t-\r]", " "))

    def split_style(self) -> str | None:
        """Return ``bytes`` or ``words`` for the two BPE configs that allow splitting, else None."""
        if self.library != "tokenizers":
            return None
        config = json.loads(self.content)
        if config["model"].get("type") != "BPE" or any(
            map(_prevents_splitting, config["added_tokens"])
        ):
            return None
        normalizer = config["normalizer"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        byte_level = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
        }
        if normalizer is None and pre_tokenizer == byte_level | {"use_regex": True}:
            return "bytes"
        expected_normalizers = [{"type": "NFC"}, _SPACE_RUNS, {"type": "Lowercase"}]
        expected_pre_tokenizers = [_WORD_SPLIT, byte_level | {"use_regex": False}]
        steps = (normalizer or {}).get("normalizers"), pre_tokenizer.get(
            "pretokenizers"
        )
        return (
            "words"
            if steps == (expected_normalizers, expected_pre_tokenizers)
            else None
        )

    def shared(self, spark: SparkSession) -> Callable[[], "Encoder"]:
        """Broadcast the file and return a function that tasks call to get their worker's encoder."""
        encoder_args = self.library, self.content, self.split_style()
        return broadcast_with_worker_cache(
            spark, encoder_args, lambda args: Encoder(*args)
        )


class Encoder:
    """Encodes texts without BOS or EOS tokens, truncation or padding."""

    def __init__(self, library: str, content: bytes, split_style: str | None) -> None:
        if library == "tokenizers":
            self._encode = _load_tokenizer(content, split_style)
        else:
            self._encode = SentencePieceProcessor(model_proto=content).encode
        self._may_cut = split_style is not None
        # Each slot holds the two halves of a key and ``start << 32 | count`` for the piece's ids.
        self._memo = np.zeros((2 ** min(_FIRST_MEMO_BITS, MEMO_BITS), 3), np.int64)
        self._n_filled = 0
        self._ids = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        spans, text_offsets = self._spans(texts)
        counts = spans & (2**32 - 1)
        return Ragged(
            self._ids.take(concat_ranges(spans >> 32, counts)),
            lengths_to_offsets(counts)[text_offsets],
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        spans, text_offsets = self._spans(texts)
        return np.diff(lengths_to_offsets(spans & (2**32 - 1))[text_offsets])

    def _spans(self, texts: pa.Array) -> Ragged:
        """Return the span in ``_ids`` of each piece of each text, encoding uncached pieces once."""
        if len(self._ids) > MEMO_IDS:
            self._memo[:], self._ids, self._n_filled = 0, self._ids[:0], 0
        if len(self._memo) < min(2 * self._n_filled, 2**MEMO_BITS):
            self._double_memo()
        data, bounds = to_ragged_bytes(texts)
        raw = data.tobytes()
        split_points = (
            _find_split_points(raw, bounds) if self._may_cut else np.unique(bounds)
        )
        int64_windows = np.ndarray(len(raw) + 9, "<i8", raw + bytes(16), strides=1)
        sizes = np.minimum(np.diff(split_points), 16)
        low = int64_windows[split_points[:-1]] & _KEY_MASKS[0].take(sizes)
        high = (
            int64_windows[8:][split_points[:-1]] & _KEY_MASKS[1].take(sizes)
        ) << 8 | sizes
        slots = self._slots(low, high)
        cached_low, cached_high, spans = self._memo.take(slots, axis=0).T

        misses = np.flatnonzero((cached_low != low) | (cached_high != high))
        pieces = (
            to_binary_array(Ragged(data, split_points))
            .view(pa.string())
            .take(misses)
            .dictionary_encode()
        )
        encoded = list(
            map(self._encode, pieces.dictionary.to_numpy(zero_copy_only=False))
        )
        counts = np.fromiter(map(len, encoded), np.int64)
        starts = len(self._ids) + lengths_to_offsets(counts)[:-1]
        spans[misses] = (starts << 32 | counts)[pieces.indices.to_numpy()]
        self._ids = np.append(
            self._ids, np.fromiter(chain.from_iterable(encoded), np.uint32)
        )
        cacheable = misses[sizes[misses] < 16]
        self._n_filled += len(np.unique(slots[cacheable[cached_high[cacheable] == 0]]))
        self._memo[slots[cacheable]] = np.column_stack(
            [low[cacheable], high[cacheable], spans[cacheable]]
        )
        return Ragged(spans, np.searchsorted(split_points, bounds))

    def _slots(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        mixed = (low ^ (low >> 29) ^ high * 31).view(np.uint64) * GOLDEN_GAMMA
        return (mixed >> (64 - (len(self._memo) - 1).bit_length())).view(np.int64)

    def _double_memo(self) -> None:
        """Double the cache and rehash. It grows on demand because hashing touches every memory page."""
        entries = self._memo[self._memo[:, 1] != 0]
        self._memo = np.zeros((2 * len(self._memo), 3), np.int64)
        self._memo[self._slots(entries[:, 0], entries[:, 1])] = entries


def _find_split_points(raw: bytes, bounds: np.ndarray) -> np.ndarray:
    """Return the text boundaries and the offsets where both supported split styles end a token."""

    def match_bytes(pattern: bytes) -> np.ndarray:
        table = bytes(bool(re.match(pattern, byte.to_bytes())) for byte in range(256))
        return np.frombuffer(raw.translate(table), bool)

    is_space = match_bytes(b" ")
    is_graphic = match_bytes(_GRAPHIC)
    is_visible = match_bytes(_VISIBLE_BYTE_PATTERN)
    is_split = np.zeros(len(raw) + 1, bool)
    is_split[:-2] = is_space[:-1] & is_visible[1:]
    is_split[bounds[bounds > 0] - 1] = False
    is_split[1:-1] |= (
        is_graphic[:-1] & is_space[1:]
        | match_bytes(_LETTER)[:-1] & match_bytes(_STOP)[1:]
    )
    is_split[2:-1] |= is_graphic[:-2] & match_bytes(b"\n")[1:-1] & is_visible[2:]
    is_split[bounds] = True
    return np.flatnonzero(is_split)


def _prevents_splitting(added_token: dict) -> bool:
    """Check if an added token could span a split point, depend on context or occur inside a word."""
    content = added_token["content"]
    has_options = any(
        added_token[key] for key in ("lstrip", "rstrip", "single_word", "normalized")
    )
    has_split_point = re.search(rb"\s|" + _LETTER + _STOP, content.encode())
    return has_options or bool(has_split_point) or content.isalpha()


def _load_tokenizer(
    content: bytes, split_style: str | None
) -> Callable[[str], list[int]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model

    def encode(text: str) -> list[int]:
        # Fast path: normalisation and pre-tokenization dominate the runtime, and their output for
        # a plain word is known, so call the model directly.
        if split_style and _PLAIN_WORD.fullmatch(text):
            word = text if split_style == "bytes" else text.lstrip().lower()
            byte_level_word = (
                word.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
            return [token.id for token in model.tokenize(byte_level_word)]
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    return encode
