"""Token ids of whole texts, computed inside Spark's Python tasks.

A tokenizer that drops white space and marks the last token of each piece gives
a text the ids of its words in a row, so each distinct word is encoded once and
looked up afterwards.  Other tokenizers encode every text in one piece."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tessera.llm.words import gather, words_of

#: Words whose ids one Python worker keeps; the store starts afresh beyond it.
KNOWN_WORDS = 500_000


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class _Store:
    """Known words and their ids: those of word i are ids[ends[i - 1]:ends[i]]."""

    def __init__(self) -> None:
        self.words, self.ends, self.ids = pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def add(self, words: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        self.words = pa.concat_arrays([self.words, words])
        self.ends = np.concatenate((self.ends, len(self.ids) + np.cumsum(lengths)))
        self.ids = np.concatenate((self.ids, ids))


class TextEncoder:
    """Encode texts with a tokenizer given as JSON text, adding no special tokens.

    A null text counts as an empty one."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        self._tokenizer = Tokenizer.from_str(definition)
        self._special = [token["content"] for token in settings.get("added_tokens", [])]
        suffix = settings["model"].get("end_of_word_suffix")
        steps = (settings.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        self._pieces = steps[0].get("pattern", {}).get("Regex") if steps[0].get("invert") else None
        self._by_word = bool(suffix and self._pieces and "Lowercase" in json.dumps(settings.get("normalizer")))
        if self._by_word:
            vocabulary = self._tokenizer.get_vocab()
            self._last = np.zeros(max(vocabulary.values()) + 1, bool)
            self._last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._known = _Store()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(starts, ids): the ids of text i are ids[starts[i]:starts[i + 1]]."""
        if not self._by_word:
            lengths, ids = self._encode_each([t or "" for t in texts.to_pylist()])
            return np.concatenate(([0], np.cumsum(lengths))), ids
        words = words_of(texts, lower=False)
        places = self._places(self._folded(words.vocabulary))
        ends = self._known.ends
        starts = np.concatenate(([0], ends[:-1]))[places]
        each = (ends[places] - starts)[words.codes]
        return (np.concatenate(([0], np.cumsum(each)))[words.starts],
                self._known.ids[gather(starts[words.codes], each)])

    def _folded(self, words: pa.Array) -> pa.Array:
        """Words in lower case where that cannot change their ids: special tokens
        count in their own case only, and marks may join a capital differently."""
        lower = pc.ascii_lower(words)
        same = pc.string_is_ascii(words)
        for special in self._special:
            same = pc.and_not(same, pc.match_substring(lower, special))
        return pc.if_else(same, lower, words)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([len(ids) for ids in found], np.int64), np.concatenate([np.zeros(0, np.uint32), *found])

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where the store holds each word, after adding those it lacks."""
        if len(self._known.words) > KNOWN_WORDS:
            self._known = _Store()
        places = pc.index_in(words, value_set=self._known.words)
        unknown = np.flatnonzero(places.is_null())
        new, places = words.take(pa.array(unknown)), places.fill_null(0).to_numpy().copy()
        usual = pc.match_substring_regex(new, r"^[!-~\p{L}]+$")
        for special in self._special:
            usual = pc.and_not(usual, pc.match_substring(new, special))
        for group, add in ((usual, self._add_joined), (pc.invert(usual), self._add_apart)):
            first = len(self._known.words)
            add(new.filter(group))
            places[unknown[group.to_numpy(zero_copy_only=False)]] = np.arange(first, len(self._known.words))
        return places

    def _add_joined(self, words: pa.Array) -> None:
        """Encode many words in one call; the tokens that end a piece, counted
        per word by the tokenizer's own pattern, tell where each word ends."""
        if not len(words):
            return
        text = " ".join(words.to_pylist())
        ids = np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        pieces = np.cumsum(pc.count_substring_regex(words, self._pieces).to_numpy())
        last = np.flatnonzero(self._last[ids]) + 1
        if len(last) != pieces[-1]:  # a letter whose lower case holds a mark of its own, for one
            self._add_apart(words)
            return
        self._known.add(words, np.diff(last[pieces - 1], prepend=0), ids)

    def _add_apart(self, words: pa.Array) -> None:
        if len(words):
            self._known.add(words, *self._encode_each(words.to_pylist()))


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(definition: str) -> TextEncoder:
    """This Python worker's encoder, which keeps its known words between tasks."""
    if definition not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[definition] = TextEncoder(definition)
    return _ENCODERS[definition]
