"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.batches import (
    sizes_to_offsets,
    broadcast_with_worker_cache,
    ranges,
    iter_text_slices,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
_WORD_CACHE_SIZE = 600_000
_ENCODE_BATCH_SIZE = 1_000


def default_tokenizer_path() -> str:
    """Return the path of the default byte-level vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class Encoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level BPE never merges across word boundaries, so each word is encoded once and cached,
    which is about ten times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._by_word = _is_plain_byte_level(json.loads(tokenizer_json))
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.array([len(token or "") for token in tokens])
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            ids = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate([np.empty(0, ID_TYPE), *ids]), sizes_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        words, word_offsets = _split_at_word_boundaries(texts)
        encoded = words.dictionary_encode()
        packed = self._look_up(
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        distinct_sizes = (
            np.fromiter(map(len, packed), np.int64, len(packed)) // ID_TYPE.itemsize
        )
        codes = encoded.indices.to_numpy()
        sizes = distinct_sizes[codes]
        ids = np.frombuffer(b"".join(packed), ID_TYPE)[
            ranges(sizes_to_offsets(distinct_sizes)[codes], sizes)
        ]
        return ids, sizes_to_offsets(sizes)[word_offsets]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        packed = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for start in range(0, len(cache_misses), _ENCODE_BATCH_SIZE):
            self._learn(
                [
                    words[index]
                    for index in cache_misses[start : start + _ENCODE_BATCH_SIZE]
                ]
            )
        for index in cache_misses:
            packed[index] = self._known[words[index]]
        return packed

    def _learn(self, words: list[bytes]) -> None:
        """Encode ``words`` and cache their token ids.

        Words with leading but no trailing whitespace cannot merge when concatenated, so they share one tokenizer call.
        """
        batchable = []
        for word in words:
            text = word.decode(errors="replace")
            if (
                text[0] in " \n"
                and not text[-1].isspace()
                and "\N{REPLACEMENT CHARACTER}" not in text
            ):
                batchable.append(word)
            else:
                self._known[word] = self._ids(text).tobytes()
        ids = self._ids(b"".join(batchable).decode())
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]),
            sizes_to_offsets([len(word) for word in batchable]),
        )
        packed, offsets = ids.tobytes(), (offsets * ID_TYPE.itemsize).tolist()
        self._known.update(
            zip(
                batchable,
                (packed[start:end] for start, end in zip(offsets, offsets[1:])),
            )
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and not any(config[step] for step in ("normalizer", "truncation", "padding"))
        and not any(
            map(
                config["model"].get,
                ("dropout", "end_of_word_suffix", "continuing_subword_prefix"),
            )
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,")
            for token in config["added_tokens"]
        )
        and all(token["content"].isascii() for token in config["added_tokens"])
    )


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, preserving every byte.

    Splits fall before a space or newline that follows non-whitespace, and before a period or comma that follows a-z.
    """
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    raw = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    prev2 = raw[:-2]
    prev = raw[1:-1]
    current = raw[2:]
    # In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
    unicode_space = (prev >= 0x80) & (
        (prev2 == 0xC2) | (prev2 == 0x9A) | (prev2 == 0x80) | (prev2 == 0x81)
    )
    before_space = (
        ((current == ord(" ")) | (current == ord("\n")))
        & (prev > ord(" "))
        & ~unicode_space
    )
    before_punctuation = (
        ((current == ord(".")) | (current == ord(",")))
        & (prev >= ord("a"))
        & (prev <= ord("z"))
    )
    is_split = np.zeros(len(raw) + 1, bool)
    is_split[2:-1] = before_space | before_punctuation
    is_split[bounds] = True
    splits = np.flatnonzero(is_split)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(splits) - 1,
        [None, pa.py_buffer(splits), pa.py_buffer(raw)],
    )
    return words, np.searchsorted(splits, bounds)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | None = None
) -> Callable[[], Encoder]:
    """Broadcast an encoder for use in tasks. ``tokenizer_path`` only needs to exist on the driver."""
    tokenizer_json = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    return broadcast_with_worker_cache(spark, lambda: Encoder(tokenizer_json))


def token_count(
    spark: SparkSession, text: Column, tokenizer_path: str | None = None
) -> Column:
    """Return the number of tokens in ``text``, or 0 for null."""
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    np.diff(get_encoder().encode(chunk)[1])
                    for chunk in iter_text_slices(texts)
                ]
            )
        )

    return count_tokens(text)
