"""Executor-side byte-level BPE tokenizer: encodes chunks, re-tokenizes at chunk boundaries, and decodes.

The pre-tokenizer pattern restarts wherever whitespace follows a non-whitespace character. The spans between these
positions are called *pieces* here. Tokens never cross a piece boundary, and a piece's tokens do not depend on its
context.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    distinct,
    from_bytes,
    list_sums,
    split_by_weight,
)
from tillhouse.llm.word_cache import WordCache

# Unicode's White_Space characters.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE_PATTERN = re.compile(rf"[{_SPACE}]*+[^{_SPACE}]*+")
_REVERSE_PIECE_PATTERN = regex.compile(rf"(?r)[{_SPACE}]*+[^{_SPACE}]*+")
_WHITESPACE_BYTES = [
    space.encode()
    for space in re.findall(f"[{_SPACE}]", "".join(map(chr, range(1 << 16))))
]
_IS_ASCII_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_PUNCTUATION = b".,;:!?"

_REMEMBERED_WORDS = 1 << 19
_BATCH_BYTES = 1 << 13
"""Bytes of uncached words per tokenizer call. The tokenizer needs over 100 times this much memory."""


def validate_byte_level_tokenizer(tokenizer_json: str) -> None:
    """Raise ``ValueError`` unless the tokenizer's tokens are unmodified byte spans of the text within pieces."""
    spec = json.loads(tokenizer_json)
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model = spec["model"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_deterministic_bpe = model.get("type", "BPE") == "BPE" and not model.get(
        "dropout"
    )
    added_tokens_valid = all(
        re.fullmatch(f"[^{_SPACE}]+", token["content"])
        and not (token["lstrip"] or token["rstrip"])
        for token in spec.get("added_tokens", [])
    )
    modifies_text = spec.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    if modifies_text or not (
        is_byte_level and is_deterministic_bpe and added_tokens_valid
    ):
        raise ValueError(
            "Chunks can only be reused with a byte-level BPE tokenizer that leaves the text as it is."
        )


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points from 256 up to the bytes they represent. Printable bytes need no mapping."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return {256 + index: byte for index, byte in enumerate(unprintable)}


def _follows_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether the character preceding each of ``positions`` in UTF-8 ``data`` is whitespace."""
    is_whitespace = _IS_ASCII_SPACE[data[positions - 1]]
    multibyte = np.flatnonzero(data[positions - 1] >= 0x80)
    suffixes = data[positions[multibyte] - 1].astype(np.int32)
    for width in (2, 3):
        suffixes |= data.take(positions[multibyte] - width, mode="clip").astype(
            np.int32
        ) << 8 * (width - 1)
        is_whitespace[multibyte] |= np.isin(
            suffixes,
            [
                int.from_bytes(space)
                for space in _WHITESPACE_BYTES
                if len(space) == width
            ],
        )
    return is_whitespace


def _split_words(
    texts: pa.Array, is_punctuation: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` into spans that can be encoded independently, and return them with per-text offsets.

    Splits occur where ASCII whitespace starts a piece. They also occur between a letter and a punctuation mark, where
    the pre-tokenizer pattern restarts too, so that a word yields the same span anywhere in a sentence.
    """
    data, offsets = from_bytes(texts)
    spaces, punctuation = (
        np.flatnonzero(byte_mask.take(data[1:])) + 1
        for byte_mask in (_IS_ASCII_SPACE, is_punctuation)
    )
    split_points = (
        spaces[~_follows_whitespace(data, spaces)],
        punctuation[_IS_ASCII_LETTER[data[punctuation - 1]]],
    )
    word_offsets = distinct(np.concatenate([*split_points, offsets]))
    return to_binary_array(data, word_offsets, pa.string()), np.searchsorted(
        word_offsets, offsets
    )


def _are_whole_pieces(words: pa.Array) -> np.ndarray:
    """Return whether each of the non-empty ``words`` starts with ASCII whitespace and has no trailing whitespace."""
    data, offsets = from_bytes(words)
    return _IS_ASCII_SPACE[data[offsets[:-1]]] & ~_follows_whitespace(data, offsets[1:])


class ByteBpe:
    """A tokenizer loaded from JSON. Token ids are packed as ``id_type``, the smallest type that holds them."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        alphabet = _byte_alphabet()
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        tokens = {
            token_id: token.translate(alphabet).encode("latin-1")
            for token, token_id in vocabulary.items()
        }
        tokens |= {
            token_id: token.content.encode()
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        # Append an empty sentinel token that all unknown ids map to.
        self._tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)],
            pa.binary(),
        )
        data, offsets = from_bytes(self._tokens)
        self._characters_begun = list_sums(data & 0xC0 != 0x80, offsets)
        self.id_type = np.dtype("H" if max(tokens) < 1 << 16 else "I")
        self._token_bytes = np.diff(offsets)
        self._cache = WordCache(_REMEMBERED_WORDS)
        special_bytes = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ).encode()
        self._is_stop = np.isin(
            np.arange(256), [byte for byte in _PUNCTUATION if byte not in special_bytes]
        )

    def encode(self, text: str) -> bytes:
        """Encode a single ``text`` to packed token ids."""
        return self.encode_all(pa.array([text], pa.string()))[0].as_py()

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode each of ``texts`` independently to packed token ids. Each distinct word is looked up once."""
        words, offsets = _split_words(texts, self._is_stop)
        words = words.dictionary_encode()
        data, word_offsets = from_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return to_binary_array(data, word_offsets[offsets], pa.binary())

    def mend_all(
        self,
        texts: pa.Array,
        chunks: pa.Array,
        chunk_tokens: pa.Array,
        offsets: np.ndarray,
    ) -> list[bytes]:
        """Apply ``mend`` to each of ``texts``, given their ``chunks``, packed ``chunk_tokens`` and per-text ``offsets``.

        A chunk boundary rarely needs more than its two adjacent pieces, so these are pre-encoded for the whole batch.
        """
        pieces, _ = _split_words(texts, np.zeros_like(self._is_stop))
        next_indices = from_bytes(pieces)[1].searchsorted(from_bytes(chunks)[1][1:-1])
        boundary_pieces = pieces.take(
            distinct(
                np.concatenate(
                    [next_indices - 1, next_indices[next_indices < len(pieces)]]
                )
            )
        )
        precomputed = dict(
            zip(
                boundary_pieces.to_pylist(),
                self.encode_all(boundary_pieces).to_pylist(),
            )
        )

        def encode(piece: str) -> bytes:
            return precomputed.get(piece) or self._tokenize(piece)

        lengths, chunk_tokens = (
            pc.utf8_length(chunks).to_pylist(),
            chunk_tokens.to_pylist(),
        )
        return [
            self.mend(
                text,
                b"".join(chunk_tokens[start:stop]),
                accumulate(lengths[start:stop][:-1]),
                encode,
            )
            for text, (start, stop) in zip(
                texts.to_pylist(), pairwise(offsets.tolist())
            )
        ]

    def mend(
        self,
        text: str,
        packed: bytes,
        boundaries: Iterable[int],
        encode: Callable[[str], bytes],
    ) -> bytes:
        """Return the token ids of ``text``, given the ``packed`` ids of its independently encoded chunks.

        ``boundaries`` are the character positions where chunks meet. Starting at the piece before each boundary, pieces
        are re-encoded until one matches its chunk's encoding. The chunk's ids are then valid up to the next boundary.
        """
        token_ends = self._characters_begun.take(
            np.frombuffer(packed, self.id_type)
        ).cumsum()

        def byte_offset(position: int) -> int:
            return self.id_type.itemsize * int(
                token_ends.searchsorted(position, "right")
            )

        parts, cursor = [], 0
        for boundary in boundaries:
            if boundary <= cursor:
                continue
            start = _REVERSE_PIECE_PATTERN.match(text, cursor, boundary).start()
            stop = PIECE_PATTERN.match(text, start).end()
            parts += [
                packed[byte_offset(cursor) : byte_offset(start)],
                encode(text[start:stop]),
            ]
            while stop < len(text):
                start = stop
                stop = PIECE_PATTERN.match(text, stop).end()
                parts.append(encode(text[start:stop]))
                if parts[-1] == packed[byte_offset(start) : byte_offset(stop)]:
                    break
            cursor = stop
        return b"".join([*parts, packed[byte_offset(cursor) :]])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each list of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        unknown_id = len(self._tokens) - 1
        data, token_offsets = from_bytes(
            self._tokens.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
        )
        return [
            text.decode(errors="replace")
            for text in to_binary_array(
                data, token_offsets[offsets], pa.binary()
            ).to_pylist()
        ]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode distinct ``words`` to packed token ids. Only cache misses are sent to the tokenizer."""
        cached = self._cache.get(words)
        misses = words.filter(cached.is_null())
        is_piece = pa.array(_are_whole_pieces(misses))
        ids = pc.replace_with_mask(
            pa.nulls(len(misses), pa.binary()),
            is_piece,
            self._tokenize_run(misses.filter(is_piece)),
        )
        remaining_ids = pa.array(
            map(self._tokenize, misses.filter(ids.is_null()).to_pylist()), pa.binary()
        )
        ids = pc.replace_with_mask(ids, ids.is_null(), remaining_ids)
        self._cache.put(misses, ids)
        return pc.replace_with_mask(cached, cached.is_null(), ids)

    def _tokenize_run(self, pieces: pa.Array) -> pa.Array:
        """Encode whole ``pieces`` to packed token ids, concatenating them into batches for speed.

        No token spans two pieces, so token lengths determine where each piece's ids end.
        """
        data, offsets = from_bytes(pieces)
        batches = (
            data[offsets[span.start] : offsets[span.stop]]
            for span in split_by_weight(np.diff(offsets), _BATCH_BYTES)
        )
        ids = np.frombuffer(
            b"".join(self._tokenize(batch.tobytes().decode()) for batch in batches),
            self.id_type,
        )
        id_offsets = lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
        return to_binary_array(ids, id_offsets * self.id_type.itemsize, pa.binary())

    def _tokenize(self, text: str) -> bytes:
        return array(
            self.id_type.char,
            self._tokenizer.encode(text, add_special_tokens=False).ids,
        ).tobytes()
