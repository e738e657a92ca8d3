"""Encode text as token ids using a tokenizer file: ``.json`` for tokenizers, ``.model`` for SentencePiece."""

from __future__ import annotations

import array
import hashlib
import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from queuecast.llm.tasks import (
    TextKernel,
    from_offsets_and_bytes,
    to_offsets_and_bytes,
    python_values,
)

FOLDER_VARIABLE = "TOKENIZER_DIR"
# Token ids are packed into one binary value as little-endian unsigned 32-bit integers.
ID_BYTES = 4
# Limits for each worker's cache of encoded words. An entry takes about 170 bytes.
REMEMBERED_WORDS = 550_000
LONGEST_REMEMBERED_WORD = 40

# Tokenizer pipeline steps that never look across the last whitespace character before a word.
WORD_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
SPACE_KEEPING_SPLIT = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
SPACE_DROPPING_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
BYTE_SPELLING = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}
SELF_CONTAINED_TOKEN = re.compile(r"<[\w|/]+>")
# Neither pre-tokenizer splits a run of Latin-1 letters, and Unicode normalization leaves it unchanged.
PLAIN_WORD = re.compile(" [A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level vocabularies map bytes that are unprintable in Latin-1 to characters starting at U+0100.
UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
BYTE_CHARACTERS = [
    chr(256 + UNPRINTABLE_BYTES.index(b) if b in UNPRINTABLE_BYTES else b)
    for b in range(256)
]


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a tokenizer file. It is serialized with the job, so executors need no local copy.

    ``remembered_words`` is the word cache size. Setting it below :data:`REMEMBERED_WORDS` saves worker memory at the
    cost of speed and does not change the token ids.
    """

    content: bytes
    is_sentencepiece: bool
    remembered_words: int | None = None

    @classmethod
    def load(
        cls, name: str, folder: str | None = None, remembered_words: int | None = None
    ) -> TokenizerFile:
        """Load ``name`` from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        path = Path(folder or os.environ[FOLDER_VARIABLE], name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{name} is neither a .json nor a .model file")
        return cls(path.read_bytes(), path.suffix == ".model", remembered_words)

    @property
    def version(self) -> str:
        """A digest of the file content and the tokenizer library's name and version."""
        library = sentencepiece if self.is_sentencepiece else tokenizers
        return hashlib.sha256(
            f"{library.__name__} {library.__version__}\n".encode() + self.content
        ).hexdigest()

    @property
    def ignores_spacing(self) -> bool:
        """Whether the type and amount of whitespace between words is known not to affect the token ids."""
        return self._word_split() == SPACE_DROPPING_SPLIT

    def encoder(self) -> TextKernel:
        """Return a kernel that encodes texts as the library's token ids, adding no special tokens.

        Truncation and padding are disabled.
        """
        if self.is_sentencepiece:
            return _TextEncoder(
                sentencepiece.SentencePieceProcessor(model_proto=self.content).encode
            )
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

        pre_tokenizer = self._word_split()
        if pre_tokenizer is None:
            return _TextEncoder(encode)
        model = tokenizer.model
        drops_space = pre_tokenizer == SPACE_DROPPING_SPLIT
        lowercases = (
            tokenizer.normalizer is not None
            and tokenizer.normalizer.normalize_str("A") == "a"
        )

        def encode_word(word: str) -> list[int]:
            """Encode one word. Plain words are passed directly to the model, which saves two thirds of the time."""
            if not PLAIN_WORD.fullmatch(word):
                return encode(word)
            piece = (word.lower() if lowercases else word)[drops_space:]
            return [
                token.id
                for token in model.tokenize(
                    piece.encode().decode("latin-1").translate(BYTE_CHARACTERS)
                )
            ]

        return _WordEncoder(encode_word, self.remembered_words or REMEMBERED_WORDS)

    def _word_split(self) -> dict | None:
        """Return the pre-tokenizer config if encoding word by word is known to give the same ids, otherwise None."""
        if self.is_sentencepiece:
            return None
        config = json.loads(self.content)
        normalizers = _flatten_steps(config["normalizer"], "normalizers")
        first, *rest = _flatten_steps(config["pre_tokenizer"], "pretokenizers") or [{}]
        may_cross_word_boundary = any(
            token["lstrip"]
            or token["rstrip"]
            or not SELF_CONTAINED_TOKEN.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
        if may_cross_word_boundary or config["model"].get("dropout"):
            return None
        if (
            SPACE_KEEPING_SPLIT.items() <= first.items()
            and not normalizers
            and not rest
        ):
            return SPACE_KEEPING_SPLIT
        is_byte_level = len(rest) == 1 and BYTE_SPELLING.items() <= rest[0].items()
        if (
            first == SPACE_DROPPING_SPLIT
            and is_byte_level
            and all(s in WORD_LOCAL_NORMALIZERS for s in normalizers)
        ):
            return SPACE_DROPPING_SPLIT
        return None


def _flatten_steps(stage: dict | None, sequence_key: str) -> list[dict]:
    return stage.get(sequence_key, [stage]) if stage else []


def _pack_ids(ids: list[int]) -> bytes:
    return array.array("I", ids).tobytes()


class _TextEncoder:
    def __init__(self, encode: Callable[[str], list[int]]):
        self._encode = encode

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [_pack_ids(self._encode(text)) for text in python_values(texts)],
            pa.large_binary(),
        )


class _WordEncoder(dict):
    """Encodes texts word by word, caching each distinct word's token ids and concatenating the results.

    Texts are split before a word's leading space, and before a comma or period that follows a lowercase letter.
    """

    def __init__(self, encode: Callable[[str], list[int]], max_cached_words: int):
        super().__init__()
        self._encode = encode
        self._most_words = max_cached_words
        # Splitting is safe only before the last whitespace character of a run. Different rules apply when an added
        # token ends the run.
        self._starts_word = np.arange(256) > ord(" ")
        whitespace = (
            character for character in map(chr, range(0x3001)) if character.isspace()
        )
        self._starts_word[[text.encode()[0] for text in (*whitespace, "<")]] = False

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self._most_words:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            for _ in range(max(1, self._most_words // 4)):
                self.popitem()
        ids = _pack_ids(self._encode(word))
        if len(word) <= LONGEST_REMEMBERED_WORD:
            self[word] = ids
        return ids

    def __call__(self, texts: pa.Array) -> pa.Array:
        text_offsets, data = to_offsets_and_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_boundary[spaces] = self._starts_word[data[spaces + 1]]
        before_punct = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
        is_boundary[before_punct + 1] = (data[before_punct] >= ord("a")) & (
            data[before_punct] <= ord("z")
        )
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = from_offsets_and_bytes(
            data, word_offsets, pa.large_string()
        ).dictionary_encode()
        distinct_ids = pa.array(
            [self[word] for word in python_values(words.dictionary)], pa.large_binary()
        )
        id_offsets, ids = to_offsets_and_bytes(distinct_ids.take(words.indices))
        return from_offsets_and_bytes(
            ids,
            id_offsets[np.searchsorted(word_offsets, text_offsets)],
            pa.large_binary(),
        )
