"""Token ids of many distinct words at once, for byte-pair vocabularies with word ends.

The `tokenizers` library encodes one word after the other, which takes most of the time of a corpus
with many rare words. Here all words of a slice are merged together: in every step each word merges
its best pair, as array operations. Words beyond plain Latin letters and ASCII, and vocabularies of
another kind, go to the library itself, whose ids these equal.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import repeat

import numpy as np

#: Characters whose lower case and composed form depend on nothing but themselves.
PLAIN = re.compile("[\x21-\x7eÀ-įı-ňŊ-ž]+")
LOWER_FIRST = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]
#: How such vocabularies split text into units, and the same for plain characters in lower case.
SPLIT = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"
PLAIN_SPLIT = re.compile("\n|'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ž]+|[0-9]|[^\\sa-zß-öø-ž0-9]+")
#: Words whose ids are kept for later slices.
KNOWN_WORDS = 500_000
NEVER = np.int32(2**31 - 1)
#: Places of the table of pairs, several times their number, and the factor that scatters them.
SLOTS, SPREAD = 1 << 18, 0x9E3779B1


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Ids of single words under one tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.own = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, steps = spec["model"], (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        self.fast = (
            model["type"] == "BPE"
            and model.get("end_of_word_suffix") == "</w>"
            and not model.get("dropout")
            and (spec.get("normalizer") or {}).get("normalizers") == LOWER_FIRST
            and [s.get("type") for s in steps] == ["Split", "ByteLevel"]
            and (steps[0].get("pattern") or {}).get("Regex") == SPLIT
            and len(model["vocab"]) < 1 << 16
        )
        self._forget()
        if self.fast:
            ids, letters = model["vocab"], byte_letters()
            self.inner = np.array([ids[letters[b]] for b in range(256)])
            self.final = np.array([ids[letters[b] + "</w>"] for b in range(256)])
            pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
            key = np.array([ids[a] << 16 | ids[b] for a, b in pairs])
            self.merged = np.array([ids[a + b] for a, b in pairs], np.int32)
            self.slots, self.ranks = np.full(SLOTS, -1, np.int64), np.full(SLOTS, NEVER, np.int32)
            for rank, k in enumerate(key.tolist()):
                at = (k * SPREAD >> 20) % SLOTS
                while self.slots[at] != -1:
                    at = (at + 1) % SLOTS
                self.slots[at], self.ranks[at] = k, rank

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.size = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words: an array of ids, and where each word's begin and how many they are."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        at = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(at < 0)
        if len(new):
            fresh = [words[i] for i in new]
            at[new] = np.arange(len(self.known), len(self.known) + len(new))
            self.known.update(zip(fresh, at[new].tolist(), strict=True))
            ids, size = self._encode(fresh)
            self.ids, self.size = np.concatenate([self.ids, ids.astype(np.int32)]), np.concatenate([self.size, size])
        return self.ids, (np.cumsum(self.size) - self.size)[at], self.size[at]

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one word after the other, and the number of ids of each."""
        plain = [self.fast and PLAIN.fullmatch(w) is not None and "<|" not in w for w in words]
        rest = [w for w, p in zip(words, plain, strict=True) if not p]
        rest_ids = [e.ids for e in self.own.encode_batch_fast(rest, add_special_tokens=False)]
        ids, count = self._merge([w for w, p in zip(words, plain, strict=True) if p]) if any(plain) else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        if not rest:
            return ids, count
        plain = np.array(plain, bool)
        size = np.zeros(len(words), np.int64)
        size[plain], size[~plain] = count, [len(x) for x in rest_ids]
        out, from_plain = np.zeros(int(size.sum()), np.int64), np.repeat(plain, size)
        out[from_plain] = ids
        out[~from_plain] = np.fromiter((i for x in rest_ids for i in x), np.int64)
        return out, size

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, NEVER if it does not merge."""
        key = left << 16 | right
        at = (key * SPREAD >> 20) & (SLOTS - 1)
        found = self.slots[at]
        rank = np.where(found == key, self.ranks[at], NEVER)
        open_ = np.flatnonzero((found != key) & (found != -1))
        while len(open_):
            at[open_] = (at[open_] + 1) & (SLOTS - 1)
            found = self.slots[at[open_]]
            rank[open_] = np.where(found == key[open_], self.ranks[at[open_]], NEVER)
            open_ = open_[(found != key[open_]) & (found != -1)]
        return rank

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        units = PLAIN_SPLIT.findall("\n".join(words).lower() + "\n")
        border = np.fromiter((u == "\n" for u in units), bool, len(units))
        text = np.frombuffer("\n".join(u for u in units if u != "\n").encode() + b"\n", np.uint8)
        ends = np.flatnonzero(text == 10)
        last = np.zeros(len(text), bool)
        last[ends - 1] = True
        keep = text != 10
        symbol = np.where(last, self.final[text], self.inner[text])[keep]
        unit = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1) - 1)
        word = np.cumsum(border)[~border]  # of each unit
        # rank of the pair that starts at each symbol; a unit's last symbol starts none
        rank = np.append(self._ranks(symbol[:-1], symbol[1:]), NEVER)
        rank[last[keep]] = NEVER
        done_symbol, done_unit = [], []
        while len(symbol):
            first = np.flatnonzero(np.concatenate([[True], unit[1:] != unit[:-1]]))
            size = np.diff(np.append(first, len(symbol)))
            best = np.minimum.reduceat(rank, first)
            going = best != NEVER
            stay = np.repeat(going, size)
            done_symbol.append(symbol[~stay])
            done_unit.append(unit[~stay])
            symbol, unit, rank, best = symbol[stay], unit[stay], rank[stay], np.repeat(best[going], size[going])
            at = np.flatnonzero(rank == best)
            near = np.flatnonzero(np.diff(at) == 1) + 1
            if len(near):  # of overlapping equal pairs (a a a) every second one counts, from the left
                run = np.arange(len(at)) - np.maximum.accumulate(np.where(np.diff(at, prepend=-2) == 1, 0, np.arange(len(at))))
                at = at[run % 2 == 0]
            symbol[at] = self.merged[rank[at]]
            ended = np.zeros(len(symbol), bool)
            ended[:-1] = unit[1:] != unit[:-1]
            ended[-1:] = True
            closes = ended[at + 1]
            left = np.ones(len(symbol), bool)
            left[at + 1] = False
            place = (np.cumsum(left) - 1)[at]
            symbol, unit, rank = symbol[left], unit[left], rank[left]
            rank[place[closes]] = NEVER
            right = place[~closes]
            rank[right] = self._ranks(symbol[right], symbol[right + 1])
            before = place[place > 0]
            before = before[unit[before - 1] == unit[before]]
            rank[before - 1] = self._ranks(symbol[before - 1], symbol[before])
        symbol, unit = np.concatenate(done_symbol), np.concatenate(done_unit)
        order = np.argsort(unit, kind="stable")
        return symbol[order], np.bincount(word[unit], minlength=len(words))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)
