"""Batch tokenization with a byte-level BPE tokenizer, encoding each distinct word once.

Byte-level BPE never merges across a space that starts a word. Each batch is therefore split at
those spaces, its words are deduplicated and encoded, and their ids are gathered in the original
order. The result matches running ``tokenizers`` on the full texts, at a fraction of the cost.
"""

import json
import re
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

from tidemark.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    sizes_to_offsets,
    concat_ranges,
    slice_by_size,
)

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The vocabulary stores printable bytes as is and maps the rest to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_UNESCAPE = dict(enumerate(_NON_PRINTABLE_BYTES, 256))

# ASCII letters and digits, plus the lead bytes of all UTF-8 blocks that contain no whitespace.
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_IS_WORD_START = np.isin(
    np.arange(256), [*_ALPHANUMERIC, *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
# Matches Latin, Greek and Cyrillic words, whose character classes are stable across Unicode versions.
_COMMON_WORD_PATTERN = r"^ [0-9A-Za-z\x{C0}-\x{4FF}][\x00-\x{4FF}]*$"
# tiktoken can take quadratic time on longer words.
_MAX_COMMON_WORD_LENGTH = 256
_IDS_PER_CHUNK = 1 << 17


def check_byte_level_bpe(tokenizer_json: str) -> None:
    """Raise ``ValueError`` if a word's token ids could depend on anything but the word itself."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    special_tokens = config.get("added_tokens", [])
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model.get("merges", [])]
    ids = [model["vocab"].get(token, -1) for token in merged_tokens]
    if not (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or model.get("dropout"))
        and not any(
            config.get(step) for step in ("normalizer", "truncation", "padding")
        )
        and all(re.fullmatch(r"[<\[]\S*", token["content"]) for token in special_tokens)
        and not any(token["lstrip"] or token["rstrip"] for token in special_tokens)
        and ids == sorted(ids)
    ):
        raise ValueError(
            "need a plain byte-level BPE tokenizer whose ids follow its merges"
        )


def _gather_ranges(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    slices = slice_by_size(sizes, _IDS_PER_CHUNK)
    return np.concatenate(
        [values[:0], *(values[concat_ranges(starts[s], sizes[s])] for s in slices)]
    )


class WordEncoder:
    """Batch encoder built from ``tokenizer_json``, the contents of a ``tokenizers`` file.

    Common words are encoded with ``tiktoken``, which is three times as fast on the same vocabulary.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._specials = [token.content for token in added_tokens.values()]
        ranks = {
            token.translate(_UNESCAPE).encode("latin-1"): rank
            for token, rank in self._tokenizer.get_vocab().items()
            if rank not in added_tokens
        }
        self._merger = Encoding(
            "words", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def _encode_common(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_bytes_and_offsets(words)
        ids = self._merger.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        return ids, np.diff(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_any(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode
        ids = [encode(word, add_special_tokens=False).ids for word in words.to_pylist()]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), int
        )

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each word's start offset and token count."""
        is_common = pc.match_substring_regex(words, _COMMON_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_common &= pc.binary_length(words).to_numpy() <= _MAX_COMMON_WORD_LENGTH
        for special_token in self._specials:
            is_common &= ~pc.match_substring(words, special_token).to_numpy(
                zero_copy_only=False
            )
        encoded = self._encode_any(words.filter(~is_common)), self._encode_common(
            words.filter(is_common)
        )
        ids, sizes = map(np.concatenate, zip(*encoded))
        positions = np.empty(len(words), np.int64)
        positions[np.argsort(is_common, kind="stable")] = np.arange(len(words))
        return (
            ids,
            sizes_to_offsets(sizes)[positions].astype(np.int32),
            sizes[positions].astype(np.int32),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        data, offsets = to_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = _IS_WORD_START[data[1:][spaces]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()

        ids, starts, sizes = self._encode_words(words.dictionary.cast(pa.string()))
        word_indices = words.indices.to_numpy()
        starts = starts[word_indices]
        sizes = sizes[word_indices]
        return (
            _gather_ranges(ids, starts, sizes),
            sizes_to_offsets(sizes)[np.searchsorted(boundaries, offsets)],
        )
