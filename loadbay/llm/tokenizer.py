"""Turning batches of texts into token ids, by a tokenizer file of the ``tokenizers`` library."""

import json
import os
import re
from abc import ABC, abstractmethod
from array import array
from collections.abc import Callable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loadbay.llm.batches import Words, to_list_array, flatten_list_array

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_REMEMBERED_WORDS = 600_000
_REMEMBERED_BYTES = 32 * 2**20
_TEXTS_PER_CALL = 500

# Letters that normalizing only lowers, and then ASCII punctuation: always two separate pieces.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿА-я]*)([!-/:-@\[-`{-~]*)")

# Steps of a tokenizer file that treat a word the same whatever stands around it. The split drops
# all white space, so no token reaches from one word into the next.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_SPELLING = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def read_tokenizer(path: str | os.PathLike | None = None) -> str:
    """Return the JSON of a tokenizer file, by default ``DEFAULT_TOKENIZER`` in $TOKENIZER_DIR."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


class WordCache:
    """The ids of the words seen so far, bounded in number and in bytes.

    They lie in two Arrow arrays, which take a fraction of the room of Python strings in a dict.
    """

    def __init__(self):
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def recall(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the ids of distinct words. ``encode`` gets the new ones, and may recall others."""
        found = pc.index_in(self._words, words)
        held = len(self._words)
        known_at = found.drop_null().to_numpy()
        known_ids = self._ids.filter(found.is_valid())
        new_at = np.delete(np.arange(len(words)), known_at)
        new = words.take(new_at)
        new_ids = encode(new)
        still_new = pc.invert(pc.is_in(new, self._words[held:]))
        self._words = pa.concat_arrays([self._words, new.filter(still_new)])
        self._ids = pa.concat_arrays([self._ids, new_ids.filter(still_new)])
        order = np.argsort(np.concatenate([known_at, new_at]))
        return pa.concat_arrays([known_ids, new_ids]).take(order)

    def trim(self) -> None:
        """Get back within the bounds."""
        while (
            len(self._words) > _REMEMBERED_WORDS
            or self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES
        ):
            # Frequent words turn up early, so the half that came last is the one to forget.
            first_half = np.arange(len(self._words) // 2)
            self._words, self._ids = self._words.take(first_half), self._ids.take(
                first_half
            )


class Encoder(ABC):
    """Encodes whole texts, without added start or end tokens, truncation or padding.

    If the tokenizer encodes each word on its own, the ids of some 600,000 words are remembered,
    and only new words are encoded. The result is the same either way.
    """

    def __init__(self, settings: dict):
        self.by_word = _encodes_words_independently(settings)
        self._known = WordCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the ids of each of some texts, of which none may be null."""
        if not self.by_word:
            return self._encode_whole(texts)
        words = Words.of(texts)
        found = self._known.recall(
            words.vocabulary.cast(pa.string()), self._encode_in_parts
        )
        self._known.trim()
        ids, offsets = flatten_list_array(found.take(words.codes))
        return to_list_array(ids, offsets[words.offsets])

    @abstractmethod
    def encode_each(self, texts: list[str]) -> list[list[int]]:
        """Return the ids of each text."""

    def _encode_in_parts(self, words: pa.Array) -> pa.ListArray:
        """Return the ids of each word. ``Word,`` is put together from ``word`` and ``,``."""
        halves = map(_split_word_punctuation, words.to_numpy(zero_copy_only=False))
        parts = pa.array(
            list(chain.from_iterable(halves)), pa.string()
        ).dictionary_encode()
        found = self._known.recall(parts.dictionary, self._encode_whole)
        ids, offsets = flatten_list_array(found.take(parts.indices))
        return to_list_array(ids, offsets[::2])

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = array("i"), array("q", [0])
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            call = (
                texts.slice(start, _TEXTS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for found in self.encode_each(call):
                ids.fromlist(found)
                offsets.append(len(ids))
        return to_list_array(
            np.frombuffer(ids, np.int32), np.frombuffer(offsets, np.int64)
        )


class LibraryEncoder(Encoder):
    """Leaves the encoding to the ``tokenizers`` library, so any of its files will do."""

    def __init__(self, definition: str):
        # A task has one core, while the library would start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        super().__init__(json.loads(definition))
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.vocabulary_size = max(self.tokenizer.get_vocab().values()) + 1
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self._joins_words = self.by_word and bool(suffix)
        self._ends_word = np.zeros(self.vocabulary_size, bool)
        for token, number in self.tokenizer.get_vocab().items() if suffix else ():
            self._ends_word[number] = token.endswith(suffix)

    def encode_each(self, texts: list[str]) -> list[list[int]]:
        found = (
            self._encode_joined(list(filter(str.isalpha, texts)))
            if self._joins_words
            else {}
        )
        others = [text for text in texts if text not in found]
        found.update(zip(others, self._encode_apart(others), strict=True))
        return [found[text] for text in texts]

    def _encode_joined(self, words: list[str]) -> dict[str, list[int]]:
        """Encode words as one text, which halves the cost, provided that each makes one piece."""
        (ids,) = self._encode_apart([" ".join(words)])
        ends = (np.flatnonzero(self._ends_word[ids]) + 1).tolist()
        if len(ends) != len(words):
            return {}
        return {
            word: ids[start:stop]
            for word, (start, stop) in zip(words, pairwise([0, *ends]))
        }

    def _encode_apart(self, texts: list[str]) -> list[list[int]]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _split_word_punctuation(word: str) -> tuple[str, str]:
    plain = _PLAIN_WORD.fullmatch(word)
    return (plain[1].lower(), plain[2]) if plain else (word, "")


def _encodes_words_independently(settings: dict) -> bool:
    def steps(name: str, members: str) -> list[dict]:
        step = settings.get(name)
        return step.get(members, [step]) if step else []

    splits = steps("pre_tokenizer", "pretokenizers")
    normalizers = steps("normalizer", "normalizers")
    added = [token["content"] for token in settings["added_tokens"]]
    return (
        splits[:1] == [_WORD_SPLIT]
        and all(step.items() >= _BYTE_SPELLING.items() for step in splits[1:])
        and all(step in _WORD_NORMALIZERS for step in normalizers)
        and {"type": "Lowercase"} in normalizers
        and all(
            token.split() == [token] and not _PLAIN_WORD.fullmatch(token)
            for token in added
        )
        and not settings["model"].get("dropout")
    )
