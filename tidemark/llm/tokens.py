"""Token ids of whole texts, with a bounded cache of words.

The word-level vocabulary lower-cases text and never joins characters across
white space, so a text's ids are those of its white-space separated pieces in
order, and a piece's ids are those of its words and signs.  Most of them repeat:
each task has the ``tokenizers`` library encode a word once and joins the stored
ids.  Pieces with unusual characters go through the whole tokenizer.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import regex
from tokenizers import Tokenizer

# Entries a Python worker keeps in each of its two caches, about 150 bytes each.
CACHED_PIECES = 500_000

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# str.split() also splits at these, which the tokenizer treats as ordinary characters.
_ODD_SEPARATORS = regex.compile("[\x1c-\x1f]")
# Characters that normalisation leaves alone, but for their case.
_PLAIN = regex.compile("[\x21-˿]+")
_WORD_END = "</w>"


def tokenizer_json(path: str | None = None) -> str:
    """The vocabulary file's content, of fixed size, to ship with the tasks.

    Without ``path``: the default vocabulary in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER), encoding="utf-8") as f:
        return f.read()


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, model_json: str):
        self._whole = Tokenizer.from_str(model_json)
        spec = json.loads(model_json)
        self._special = [t["content"] for t in spec["added_tokens"]]
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._words = regex.compile(split)
        # The same merges over words that are already split, many at a time.
        spec["normalizer"], spec["added_tokens"] = None, []
        spec["pre_tokenizer"]["pretokenizers"][0] = {"type": "WhitespaceSplit"}
        self._merges = Tokenizer.from_str(json.dumps(spec))
        vocab = self._whole.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[[i for token, i in vocab.items() if token.endswith(_WORD_END)]] = True
        self._known: dict[str, bytes] = {}
        self._known_words: dict[str, bytes] = {}

    def _encode_whole(self, text: str) -> bytes:
        return np.array(self._whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn_words(self, words: list[str]) -> None:
        ids = np.array(self._merges.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
        ends = (np.flatnonzero(self._ends_word[ids]) + 1) * 4
        if len(ends) != len(words):
            raise ValueError("the vocabulary does not mark the ends of words")
        data, begin = ids.tobytes(), 0
        for word, end in zip(words, ends.tolist()):
            self._known_words[word] = data[begin:end]
            begin = end

    def _learn(self, pieces: list[str]) -> None:
        split = {}
        for piece in pieces:
            if _PLAIN.fullmatch(piece) and not any(s in piece for s in self._special):
                split[piece] = self._words.findall(piece.lower())
            else:
                self._known[piece] = self._encode_whole(piece)
        words = {w for ws in split.values() for w in ws}
        new = words.difference(self._known_words)
        if len(self._known_words) + len(new) > CACHED_PIECES:
            self._known_words, new = {}, words
        if new:
            self._learn_words(list(new))
        get = self._known_words.__getitem__
        for piece, ws in split.items():
            self._known[piece] = b"".join(map(get, ws))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; a null text has none."""
        for text in texts:
            if not text:
                yield b""
            elif _ODD_SEPARATORS.search(text):
                yield self._encode_whole(text)
            else:
                pieces = text.split()
                distinct = set(pieces)
                missing = distinct.difference(self._known)
                if missing:
                    if len(self._known) + len(missing) > CACHED_PIECES:
                        self._known, missing = {}, distinct
                    self._learn(list(missing))
                yield b"".join(map(self._known.__getitem__, pieces))


_encoders: dict[int, TextEncoder] = {}


def shared_encoder(model_json: str) -> TextEncoder:
    """One encoder per Python worker, so that its caches outlive a task."""
    key = hash(model_json)
    if key not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _encoders[key] = TextEncoder(model_json)
    return _encoders[key]
