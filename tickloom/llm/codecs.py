"""A common Arrow-based interface for pretrained tokenizers."""

import hashlib
import os
from abc import ABC, abstractmethod
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickloom.llm.words import WHITESPACE_TABLE, TokenizedTexts

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Each slice scans the entire word cache, so use larger slices than usual to amortise the cost.
ENCODING_SLICE_BYTES = 1 << 22

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WHITE_SPACE = " \t\n\v\f\r"
_WORD_CACHE_SIZE = 400_000
_TEXTS_PER_CALL = 512


class Codec(ABC):
    """Converts between text and token IDs without adding special tokens, truncating or padding."""

    library: str
    # Whether ASCII whitespace only delimits words and has no other effect on the token IDs.
    drops_white_space = False

    def __init__(self, definition: bytes):
        self._definition = definition
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)

    def __reduce__(self):
        return type(self), (self._definition,)

    def version(self) -> str:
        """Return a digest of the vocabulary file and the tokenizer library version."""
        return hashlib.sha256(
            version(self.library).encode() + self._definition
        ).hexdigest()

    @abstractmethod
    def encode_each(self, texts: list[str]) -> list[list[int]]:
        """Encode each text directly with the underlying library."""

    @abstractmethod
    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text, including special tokens."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token IDs. The input must not contain nulls."""
        if not self.drops_white_space:
            return self._encode_directly(texts)
        words = TokenizedTexts(texts, WHITESPACE_TABLE)
        ids = self._encode_words(words.take(np.arange(len(words))))
        offsets = ids.offsets.take(np.append(words.first, len(words)))
        return pa.ListArray.from_arrays(offsets, ids.values)

    def _encode_directly(self, texts: pa.Array) -> pa.ListArray:
        batches = (
            texts[i : i + _TEXTS_PER_CALL]
            for i in range(0, len(texts), _TEXTS_PER_CALL)
        )
        encoded = [
            pa.array(self.encode_each(batch.to_pylist()), _TOKEN_IDS_TYPE)
            for batch in batches
        ]
        return pa.chunked_array(encoded, _TOKEN_IDS_TYPE).combine_chunks()

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, calling the tokenizer only for cache misses.

        Eviction keeps the earliest entries, since the words seen first tend to be the most common.
        """
        num_cached = len(self._known_words)
        dict_array = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_directly(dict_array.dictionary[num_cached:])]
        )
        cache_size = (
            len(ids) if len(ids) <= _WORD_CACHE_SIZE else _WORD_CACHE_SIZE * 3 // 4
        )
        self._known_words, self._known_ids = (
            dict_array.dictionary[:cache_size],
            ids[:cache_size],
        )
        return ids.take(dict_array.indices[num_cached:])


class JsonCodec(Codec):
    """Codec backed by a Hugging Face tokenizers ``.json`` file."""

    library = "tokenizers"

    def __init__(self, definition: bytes):
        super().__init__(definition)
        # A Spark task gets one core, but by default the library starts a thread per host core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_id = max(self._tokenizer.get_vocab().values())
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(max_id + 1)), pa.string()
        )
        self.drops_white_space = self._drops_white_space()

    def encode_each(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        if self._tokenizer.decoder is not None:
            texts = self._tokenizer.decode_batch(
                ids.to_pylist(), skip_special_tokens=False
            )
            return pa.array(texts, pa.string())
        # Without a decoder the library joins the tokens with spaces.
        tokens = pa.ListArray.from_arrays(ids.offsets, self._tokens.take(ids.values))
        return pc.binary_join(tokens, " ")

    def _drops_white_space(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_chars = "".join(
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        )
        if pre_tokenizer is None or pre_tokenizer.pre_tokenize_str(_WHITE_SPACE):
            return False
        word_ids, *pair_ids = self.encode_each(
            ["a", *(f"a{space}a" for space in _WHITE_SPACE)]
        )
        return all(ids == word_ids * 2 for ids in pair_ids) and set(
            added_chars
        ).isdisjoint(_WHITE_SPACE)


class SentencePieceCodec(Codec):
    """Codec backed by a SentencePiece ``.model`` file."""

    library = "sentencepiece"

    def __init__(self, definition: bytes):
        super().__init__(definition)
        self._processor = SentencePieceProcessor(model_proto=definition)

    def encode_each(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        return pa.array(
            [self._processor.decode(seq) or "" for seq in ids.to_pylist()], pa.string()
        )


def load_codec(path: str | None = None) -> Codec:
    """The tokenizer in a file, by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.

    Only the submitting machine needs the file.
    """
    if path is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(f"name a tokenizer file or set {TOKENIZER_DIR_ENV_VAR}")
        path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER)
    file = Path(path)
    codec_by_suffix = {".json": JsonCodec, ".model": SentencePieceCodec}
    if file.suffix not in codec_by_suffix:
        raise ValueError(f"expected a .json or .model tokenizer, got {path}")
    return codec_by_suffix[file.suffix](file.read_bytes())
