"""Token ids of whole texts, with the tokenizers library behind a table of known words.

Encoding every occurrence of a word again costs far more than looking it up.  For
tokenizers that split a text into pre-tokens before they merge anything, the ids of a
text are those of its pieces in order, so each distinct piece is encoded once per worker
and later found in a hash table by array operations.  Pieces are cut only where the
tokenizer always cuts too: at ASCII white space, around ASCII digits, and between a letter
and an ASCII sign other than the apostrophe.  A text that spells one of the tokenizer's
special tokens is encoded whole, and so is every text if the tokenizer splits in another
way than the one known here.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np

from tablesync.llm.words import LOWER, Texts, WordTable, bits_for

WORD_TOKENIZER = "word_bpe_49k.json"

_SPACE, _LETTER, _DIGIT, _SIGN, _OTHER = range(5)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[:128] = _SIGN
_KIND[[9, 10, 11, 12, 13, 32]] = _SPACE
_KIND[97:123] = _LETTER
_KIND[48:58] = _DIGIT
_KIND[39] = _OTHER
#: Between which kinds of neighbouring bytes a piece ends.
_CUT = np.zeros((5, 5), bool)
_CUT[_LETTER, _SIGN] = _CUT[_SIGN, _LETTER] = True
_CUT[_DIGIT, [_LETTER, _DIGIT, _SIGN]] = _CUT[[_LETTER, _SIGN], _DIGIT] = True
_CUT = _CUT.ravel()

#: The normaliser and the split that the rules above are valid for.
_KNOWN_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_KNOWN_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PLAIN = re.compile("[a-zß-öø-ÿ]+")

_encoders: dict[int, Encoder] = {}


def tokenizer_file(path: str | None = None) -> str:
    """The text of a tokenizer file, by default of the word tokenizer in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as f:
        return f.read()


def encoder(spec: str) -> Encoder:
    """This worker's encoder for a tokenizer file's text."""
    key = hash(spec)
    if key not in _encoders:
        _encoders[key] = Encoder(spec)
    return _encoders[key]


class Encoder:
    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        rules = json.loads(spec)
        norm, pre = rules.get("normalizer") or {}, rules.get("pre_tokenizer") or {}
        splits = [p.get("pattern", {}).get("Regex") for p in pre.get("pretokenizers", []) if p["type"] == "Split"]
        self.by_word = [n["type"] for n in norm.get("normalizers", [])] == _KNOWN_NORMALIZERS and splits == [_KNOWN_SPLIT]
        self.special = [t["content"].lower().encode() for t in rules.get("added_tokens", [])]
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.letters = {b: 256 + i for i, b in enumerate(hidden)}
        self.clear()

    def clear(self, words: int = 0) -> None:
        """Forget all words; the table then has room for so many."""
        self.table = WordTable(bits_for(words))
        self.begin = np.zeros(len(self.table.keys), np.int32)
        self.length = np.zeros(len(self.table.keys), np.int32)
        self.pool = np.zeros(1 << 20, np.uint32)
        self.used = 0

    def encode(self, texts: Texts, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row and where each text's ids begin; ``end`` is added after each text."""
        if not self.by_word:
            return self._joined([self._whole(texts, i) for i in range(len(texts))], end)
        lower = LOWER[texts.data]
        raw = lower.tobytes()
        odd = {int(texts.owner(np.array([m.start()]))[0]) for s in self.special for m in re.finditer(re.escape(s), raw)}
        ids, bounds = self._by_words(texts, lower)
        if odd:
            return self._joined([self._whole(texts, i) if i in odd else ids[bounds[i] : bounds[i + 1]] for i in range(len(texts))], end)
        return (ids, bounds) if end is None else _with_end(ids, bounds, end)

    def _whole(self, texts: Texts, i: int) -> np.ndarray:
        text = texts.data[texts.bounds[i] : texts.bounds[i + 1]].tobytes().decode("utf-8", "replace")
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    @staticmethod
    def _joined(each: list[np.ndarray], end: int | None) -> tuple[np.ndarray, np.ndarray]:
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in each])]).astype(np.int64)
        ids = np.concatenate([np.zeros(0, np.uint32), *each]).astype(np.uint32)
        return (ids, bounds) if end is None else _with_end(ids, bounds, end)

    def _by_words(self, texts: Texts, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kind = _KIND[lower]
        # Two-byte letters of the Latin-1 range: the lead byte C3, and any second byte but those of the signs × and ÷.
        lead = np.flatnonzero(lower[:-1] == 0xC3)
        lead = lead[(lower[lead + 1] != 0x97) & (lower[lead + 1] != 0xB7)]
        kind[lead] = kind[lead + 1] = _LETTER
        cut = np.zeros(len(lower) + 1, bool)
        cut[texts.bounds] = True
        cut[1:-1] |= _CUT[kind[:-1] * np.uint8(5) + kind[1:]]
        inside = np.zeros(len(lower) + 2, bool)
        inside[1:-1] = kind != _SPACE
        starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
        ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
        slots = self._slots(texts.hashes(starts, ends, lower), lower, starts, ends)
        length = self.length[slots]
        total = np.zeros(len(slots) + 1, np.int64)
        np.cumsum(length, out=total[1:])
        ids = self.pool[np.repeat(self.begin[slots] - total[:-1], length) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, texts.bounds)]

    def _slots(self, hashes: np.ndarray, lower: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the table keeps each piece, after encoding those that it lacks."""
        slots, missing = self.table.find(hashes)
        if len(missing):
            new, first = np.unique(hashes[missing], return_index=True)
            first = missing[first]
            if not self.table.room(len(new)):
                new, first = np.unique(hashes, return_index=True)
                self.clear(len(new))
            raw = lower.tobytes()
            self._add(new, [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[first].tolist(), ends[first].tolist())])
            slots, _ = self.table.find(hashes)
        return slots

    def _add(self, hashes: np.ndarray, words: list[str]) -> None:
        each = self._encode_words(words)
        length = np.fromiter(map(len, each), np.int32, len(each))
        ids = np.fromiter((i for x in each for i in x), np.uint32, int(length.sum()))
        if self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(max(len(self.pool), len(ids)), np.uint32)])
        self.pool[self.used : self.used + len(ids)] = ids
        slots = self.table.add(hashes)
        self.begin[slots] = self.used + np.cumsum(length) - length
        self.length[slots] = length
        self.used += len(ids)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of pieces.  One of plain letters is a single pre-token, which only needs merging."""
        merge, out, rest = self.tokenizer.model.tokenize, [], []
        for i, w in enumerate(words):
            if w.isascii() and w.isalpha():
                out.append([t.id for t in merge(w)])
            elif _PLAIN.fullmatch(low := w.lower()):
                out.append([t.id for t in merge(low.encode().decode("latin-1").translate(self.letters))])
            else:
                out.append([])
                rest.append(i)
        for i, e in zip(rest, self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)):
            out[i] = e.ids
        return out


def _with_end(ids: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    after = bounds + np.arange(len(bounds))
    out = np.empty(len(ids) + len(bounds) - 1, np.uint32)
    keep = np.ones(len(out), bool)
    keep[after[1:] - 1] = False
    out[keep] = ids
    out[~keep] = end
    return out, after
