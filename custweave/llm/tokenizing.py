"""Encode text as token ids using a tokenizer file from the `tokenizers` library."""

import json
import os
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from custweave.llm.arrays import build_binary_array, flatten_binary, lengths_to_offsets

CHUNK_BYTES = 2 << 20
_DEFAULT_VOCABULARY = "word_bpe_49k.json"
_MAX_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 1000

# A pre-tokenizer that keeps contractions, letter runs, digits and punctuation runs, and drops whitespace.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Normalizers whose effect on a word does not depend on the surrounding words.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

_SPACE, _LETTER, _STOP, _OTHER = range(4)
_CHAR_CLASSES = {
    **dict.fromkeys(string.whitespace, _SPACE),
    **dict.fromkeys(string.ascii_letters, _LETTER),
    **dict.fromkeys(".,", _STOP),
}
_BYTE_CLASSES = bytes(_CHAR_CLASSES.get(chr(byte), _OTHER) for byte in range(256))


def default_tokenizer_file() -> str:
    """Return the path of the word-level tokenizer file in the directory set by the `TOKENIZER_DIR` env variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY)


def _encodes_word_by_word(definition: dict) -> bool:
    """Return whether splitting at whitespace, and at a period or comma after a letter, leaves the tokens unchanged."""
    normalizer = definition["normalizer"] or {"normalizers": []}
    pre_tokenizer = definition["pre_tokenizer"] or {}
    first_step, *other_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        first_step == _WORD_SPLIT
        and all(step["type"] == "ByteLevel" for step in other_steps)
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and not any(
            re.search(r"[\s.,]", token["content"])
            for token in definition["added_tokens"]
        )
        and not definition["model"].get("dropout")
    )


class TokenizerSpec:
    """A tokenizer definition and end-of-document id. Serialized with each task, so executors do not need the file."""

    def __init__(self, tokenizer_file: str, end_id: int):
        if not 0 <= end_id < 1 << 32:
            raise ValueError("the end id must be an unsigned 32-bit integer")
        self.definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self.end_id = end_id
        self.word_by_word = _encodes_word_by_word(json.loads(self.definition))
        max_id = max(end_id, *Tokenizer.from_str(self.definition).get_vocab().values())
        self.dtype = np.dtype("<u2" if max_id < 1 << 16 else "<u4")


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at the boundaries `_encodes_word_by_word` checks; return the words and per-text word offsets."""
    data, text_starts = flatten_binary(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    data = data.tobytes()
    classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    prev_classes = np.roll(classes, 1)
    at_stop = (classes == _STOP) & (prev_classes == _LETTER)
    in_word = classes != _SPACE
    prev_in_word = prev_classes != _SPACE
    starts = np.flatnonzero(at_stop | (in_word > prev_in_word))
    ends = np.flatnonzero(at_stop | (in_word < prev_in_word))
    word_bytes = np.frombuffer(
        data.translate(None, string.whitespace.encode()), np.uint8
    )
    return build_binary_array(
        word_bytes, lengths_to_offsets(ends - starts)
    ), np.searchsorted(starts, text_starts)


class Encoder:
    """Encodes the texts of one task, without truncation, padding or the tokenizer's special tokens.

    If the tokenizer encodes words independently, token ids are cached per distinct word, which produces the same
    output several times faster.
    """

    def __init__(self, spec: TokenizerSpec):
        self._vocabulary = spec
        self._tokenizer = Tokenizer.from_str(spec.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._list_type = pa.large_list(pa.from_numpy_dtype(spec.dtype))
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], self._list_type
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        decoded = [word.decode(errors="replace") for word in words.to_pylist()]
        encoding = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(token_counts),
            np.array(encoding.ids, self._vocabulary.dtype),
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `words`, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        encoded = [
            self._encode_words(misses[i : i + _WORDS_PER_CALL])
            for i in range(0, len(misses), _WORDS_PER_CALL)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._ids, *encoded])
        # Arrow's allocator would otherwise retain the memory of each previous copy of the cache.
        pa.default_memory_pool().release_unused()
        return cache_indices

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode binary texts, appending the end id to each; return the flat token ids and per-text offsets."""
        if self._vocabulary.word_by_word:
            words, segment_offsets = _split_words(texts)
            words = words.dictionary_encode()
            cache_indices = self._look_up(words.dictionary)
            segments = self._ids.take(cache_indices).take(words.indices)
        else:
            decoded = (text.decode(errors="replace") for text in texts.to_pylist())
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in decoded
            ]
            segments = pa.array(ids, self._list_type)
            segment_offsets = np.arange(len(texts) + 1)
        offsets = segments.offsets.to_numpy()[segment_offsets]
        terminated_ids = np.insert(
            segments.values.to_numpy(), offsets[1:], self._vocabulary.end_id
        )
        return terminated_ids, offsets + np.arange(len(offsets))
