"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

Iterative pair merging needs a priority queue per word. The same tokens can be found from left to
right, because a token sequence is a valid encoding if and only if every adjacent pair in it is a
valid encoding (van Antwerpen and Neubeck, 2024). The encoder therefore picks the longest token
that is compatible with the previous one, and backtracks when there is none. It never backtracks
from the same position twice, so the running time is linear in the word length.
"""

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from loadbay.functions.columns import quote_columns
from loadbay.llm.batches import (
    map_texts,
    lengths_to_offsets,
    cache_per_worker,
    release_memory,
    find_run_boundaries,
    concat_ranges,
)
from loadbay.llm.tokenizer import Encoder, read_tokenizer

_PAIR_CACHE_SIZE = 2**18
_PIECE_CACHE_SIZE = 2**15
_IDS_PER_BATCH = 2**19

# The last character of a word is a distinct symbol. Its code point is shifted by this offset into
# a Unicode plane that byte-level alphabets do not use.
_WORD_END_SHIFT = 0xF0000


def encode(
    docs_df: DataFrame, tokenizer_path: str | os.PathLike | None = None
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full text, matching ``tokenizers`` output.

    There is no shuffle. Each input row produces one output row, including duplicates and rows with
    a null id. Null or empty text produces an empty list. Other columns are ignored.
    """
    get_encoder = cache_per_worker(
        docs_df.sparkSession, BacktrackingEncoder, read_tokenizer(tokenizer_path)
    )
    return map_texts(
        docs_df, lambda texts: [get_encoder().encode(texts)], "ids array<int>"
    )


def decode(df: DataFrame, tokenizer_path: str | os.PathLike | None = None) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, replacing any column of that name.

    Special tokens are included in the output. Null and unknown ids are skipped, and a null list
    decodes to an empty string.
    """
    get_decoder = cache_per_worker(
        df.sparkSession, OffsetTable, read_tokenizer(tokenizer_path)
    )
    source_df = df.select(
        quote_columns(name for name in df.columns if name.lower() != "text")
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            end_offsets = np.cumsum(
                pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            )
            for start, stop in pairwise(
                find_run_boundaries(end_offsets // _IDS_PER_BATCH)
            ):
                chunk = batch.slice(start, stop - start)
                yield chunk.append_column("text", get_decoder().decode(chunk["ids"]))
        release_memory()

    return source_df.mapInArrow(
        decode_batches,
        StructType([*source_df.schema, StructField("text", StringType())]),
    )


class MergeTable:
    """BPE merge rules, indexed for encoding a word from left to right."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: Sequence[Sequence[str]],
        word_suffix: str,
    ):
        self._marks_word_ends = bool(word_suffix)
        self._merge_rank = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._rank = [-1] * (max(vocabulary.values()) + 1)
        self._halves: dict[int, tuple[int, int]] = {}
        self._compatible: dict[tuple[int, int], bool] = {}

        token_symbols = {
            token: text for text, token in vocabulary.items() if len(text) == 1
        }
        for char in list(token_symbols.values()) if word_suffix else ():
            if char + word_suffix in vocabulary:
                token_symbols[vocabulary[char + word_suffix]] = self._symbols(char)
        for rank, (first, second) in enumerate(merges):
            left, right, token = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            # Skip unreachable tokens, whose merge is always preempted by an earlier one.
            if (
                left in token_symbols
                and right in token_symbols
                and self._stay_apart(left, right, rank)
            ):
                token_symbols[token] = token_symbols[left] + token_symbols[right]
                self._rank[token], self._halves[token] = rank, (left, right)

        self._matcher = ahocorasick.Automaton()
        for token, symbols in token_symbols.items():
            self._matcher.add_word(symbols, (token, len(symbols)))
        self._matcher.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the same tokens as applying the merges in rank order, leftmost first."""
        word_length = len(word)
        pair_cache = self._compatible
        # Matches are ordered by end position, so each start position's stack has its longest on top.
        candidates: list[list[tuple[int, int]]] = [[] for _ in range(word_length)]
        for end_index, match in self._matcher.iter(self._symbols(word)):
            candidates[end_index + 1 - match[1]].append(match)

        tokens, starts, position = [], [], 0
        while position < word_length:
            if not candidates[position]:
                if not tokens:
                    raise ValueError(f"the vocabulary cannot spell {word!r}")
                tokens.pop()
                position = starts.pop()
                continue
            token, length = candidates[position].pop()
            is_compatible = not tokens or pair_cache.get((tokens[-1], token))
            if is_compatible or (
                is_compatible is None and self._enter_pair(tokens[-1], token)
            ):
                tokens.append(token)
                starts.append(position)
                position += length
        return tokens

    def _symbols(self, word: str) -> str:
        return (
            word[:-1] + chr(ord(word[-1]) + _WORD_END_SHIFT)
            if self._marks_word_ends
            else word
        )

    def _enter_pair(self, left: int, right: int) -> bool:
        """Compute and cache pair compatibility. A full table would have billions of unused entries."""
        if len(self._compatible) >= _PAIR_CACHE_SIZE:
            self._compatible.clear()
        is_compatible = self._compatible[left, right] = self._stay_apart(
            left, right, inf
        )
        return is_compatible

    def _stay_apart(self, left: int, right: int, rank_limit: float) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the boundary of two tokens.

        Undoes their merges in reverse order to check every pair that was adjacent at the boundary.
        """
        while self._merge_rank.get((left, right), inf) >= rank_limit:
            if self._rank[left] > self._rank[right]:
                rank_limit = self._rank[left]
                left = self._halves[left][1]
            elif self._rank[right] >= 0:
                # Rank ties go to the leftmost merge, which is the one that crosses the boundary.
                rank_limit = self._rank[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False


class BacktrackingEncoder(Encoder):
    """Encodes text using a byte-level BPE tokenizer file, with an optional end-of-word suffix.

    Only normalization and pre-tokenization are delegated to the ``tokenizers`` library, since they
    depend on the exact Unicode tables that it was built with.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        super().__init__(config)
        model = config["model"]
        added_tokens = config["added_tokens"]
        _require_plain_bpe(model, added_tokens)
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTable(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._encode_piece = lru_cache(_PIECE_CACHE_SIZE)(self._merges.encode)
        # Use an empty model so the library does not hold a second copy of the vocabulary and merges.
        overrides = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | overrides))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode_each(self, texts: list[str]) -> list[list[int]]:
        return [self._encode_text(text) for text in texts]

    def _encode_text(self, text: str) -> list[int]:
        if self.by_word and text.isascii() and text.isalpha():
            return self._merges.encode(text.lower())
        ids = []
        for segment in self._around_special.split(text):
            if segment in self._special:
                ids.append(self._special[segment])
            else:
                for piece, _ in self._cut(self._normalize(segment)):
                    ids += self._encode_piece(piece)
        return ids


class OffsetTable:
    """A decoding table that holds the concatenated bytes of all tokens and their offsets."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        decoder = (config.get("decoder") or {}).get("type")
        vocab_tokens = {token: text for text, token in config["model"]["vocab"].items()}
        added_tokens = {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        if decoder is None:
            # Without a decoder, tokens are emitted verbatim, separated by spaces.
            self._gap = 1
            token_bytes = {
                token: f"{text} ".encode()
                for token, text in (vocab_tokens | added_tokens).items()
            }
        elif decoder == "ByteLevel":
            self._gap = 0
            char_to_byte = _byte_level_alphabet()
            token_bytes = {token: text.encode() for token, text in added_tokens.items()}
            token_bytes |= {
                t: bytes(map(char_to_byte.get, vocab_tokens[t]))
                for t in vocab_tokens.keys() - added_tokens.keys()
            }
        else:
            raise ValueError(f"the decoder {decoder} is not supported")
        # All unknown ids map to an empty sentinel entry at the end.
        entries = [token_bytes.get(token, b"") for token in range(max(token_bytes) + 2)]
        self._bytes = np.frombuffer(b"".join(entries), np.uint8)
        self._lengths = np.array([len(entry) for entry in entries])
        self._offsets = lengths_to_offsets(self._lengths)

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Invalid UTF-8 is replaced with U+FFFD."""
        unknown_id = len(self._lengths) - 1
        ids = pc.list_flatten(sequences).fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        lengths = self._lengths[ids]
        buffer = memoryview(self._bytes[concat_ranges(self._offsets[ids], lengths)])
        token_counts = pc.list_value_length(sequences).fill_null(0).to_numpy()
        bounds = lengths_to_offsets(lengths)[lengths_to_offsets(token_counts)]
        starts = bounds[:-1]
        stops = np.maximum(bounds[1:] - self._gap, bounds[:-1])
        texts = [
            str(buffer[start:stop], "utf-8", "replace")
            for start, stop in zip(starts, stops)
        ]
        return pa.array(texts, pa.string())


def _byte_level_alphabet() -> dict[str, int]:
    """Map visible Latin-1 characters to their own byte, and U+0100 onward to the remaining bytes."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


def _require_plain_bpe(model: dict, added_tokens: list[dict]) -> None:
    if model.get("type", "BPE") != "BPE":
        raise ValueError(f"the model {model['type']} is no byte-pair encoding")
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported = [option for option in model_options if model.get(option)]
    unsupported += [
        o
        for o in ("single_word", "lstrip", "rstrip")
        if any(t[o] for t in added_tokens)
    ]
    if unsupported:
        raise ValueError(
            f"these tokenizer options are not supported: {', '.join(unsupported)}"
        )
