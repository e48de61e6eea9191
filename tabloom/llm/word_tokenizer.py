"""Tokenizing with the ``tokenizers`` library, word by word, so that a word seen before costs only a lookup."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tabloom.llm.tasks import run_offsets
from tabloom.llm.words import Words

ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 1 << 21
MAX_CACHED_IDS = 1 << 22

_LETTER_THEN_PUNCTUATION = '([a-zß-öø-ÿ])([.,;:!?")#$%&*])'
_is_lowercase_word = re.compile("[a-z]+").fullmatch
_PROBE_TEXT = " One,\n\ttwo  UNHEARDOF... it's (a) Café!? No.3; x:-"


class WordTokenizer:
    """Memory is fixed: a word's hash picks its slot, and the store of ids starts afresh when it is full.

    Working by words suits a tokenizer that ignores case and white space and splits letters from punctuation. One
    that does not is recognised on a probe, and is given whole texts.
    """

    def __init__(
        self, path: str, slots: int = MAX_CACHED_WORDS, room: int = MAX_CACHED_IDS
    ):
        # A task owns one core, so the library must not start threads of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._hashes = np.zeros(slots, np.uint64)
        self._spans = np.zeros((slots, 2), np.int32)
        self._ids, self._used = np.zeros(room, ID_TYPE), 0
        self.by_words = self._encode_words(pa.array([_PROBE_TEXT]))[
            0
        ].tolist() == self._ids_of(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the bounds of each text among them."""
        return (
            self._encode_words(texts)
            if self.by_words
            else _flatten_with_offsets(list(map(self._ids_of, texts.to_pylist())))
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._used > len(self._ids) * 7 // 8:
            self._hashes[:], self._used = 0, 0
        words = Words(self._fold(texts))
        slots = (words.hashes % len(self._hashes)).astype(np.int64)
        spans = self._spans.take(slots, axis=0)
        unknown = np.flatnonzero(self._hashes[slots] != words.hashes)
        spans[unknown] = self._learn(words.strings.take(unknown))
        _, one_per_slot = np.unique(slots[unknown], return_index=True)
        learnt = unknown[one_per_slot]
        self._hashes[slots[learnt]], self._spans[slots[learnt]] = (
            words.hashes[learnt],
            spans[learnt],
        )

        starts, counts = spans.T
        bounds = run_offsets(counts)
        ids = self._ids[np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])]
        return ids, bounds[run_offsets(words.counts)]

    def _fold(self, texts: pa.Array) -> pa.Array:
        """Fold case and detach punctuation in texts without special tokens. That leaves far fewer words to learn."""
        lowered = pc.ascii_lower(texts)
        folded = pc.replace_substring_regex(lowered, _LETTER_THEN_PUNCTUATION, r"\1 \2")
        special = "|".join(
            re.escape(t.content.lower())
            for t in self._tokenizer.get_added_tokens_decoder().values()
        )
        return (
            pc.if_else(pc.match_substring_regex(lowered, special), texts, folded)
            if special
            else folded
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Store the ids of these words, and say where each word's ids start and how many they are.

        A run of lower-case ASCII letters needs neither normalising nor splitting, and goes straight to the model.
        """
        coded = pc.dictionary_encode(words)
        tokenize = self._tokenizer.model.tokenize
        ids, bounds = _flatten_with_offsets(
            [
                (
                    [token.id for token in tokenize(word)]
                    if _is_lowercase_word(word)
                    else self._ids_of(word)
                )
                for word in coded.dictionary.to_numpy(zero_copy_only=False)
            ]
        )
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[start : self._used] = ids
        return np.column_stack([start + bounds[:-1], np.diff(bounds)])[
            coded.indices.to_numpy()
        ]

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _flatten_with_offsets(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    lists = pa.array(id_lists, pa.list_(pa.uint32()))
    return lists.flatten().to_numpy(), run_offsets(lists.value_lengths().to_numpy())
