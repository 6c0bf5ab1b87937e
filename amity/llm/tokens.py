"""Encoding columns of text with a public tokenizer file.

Both supported kinds of tokenizer (byte-level, and word-end with white space dropped)
treat the stretch from one single space to the next on its own, so a text's ids are the
ids of its stretches in order. A batch is cut at its spaces and dictionary-encoded in
Arrow; only runs of letters or marks that the worker has not met yet go to the tokenizer.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import chain, islice
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Runs kept per worker; bounds its memory. Frequent ones are met early and stay.
CACHE_ENTRIES = 400_000
#: Unicode white space, for regular expressions.
_SPACE = r"[\x09-\x0d \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_ID = attrgetter("id")
#: Where both kinds of tokenizer always cut: between Latin letters, ASCII marks (but for the
#: apostrophe, which belongs to some endings) and a single line feed.
_WORD = re.compile(r" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")
_RUNS = re.compile(_WORD.pattern + r"| ?[!-&(-/:-@]+|(?<!\s)\n(?!\s)")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class Encoder:
    """Encodes texts with one tokenizer file; ids are unsigned 32-bit integers."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        # Word-end tokenizers drop white space; byte-level ones keep it with the next word.
        self.drops_space = bool(spec["model"].get("end_of_word_suffix"))
        self.lead = "" if self.drops_space else " "
        self.model = self.tokenizer.model
        # Byte-level models write a byte as a printable character: itself where it is one,
        # else the next free character from U+0100 on.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in shown]
        self.as_shown = {b: 256 + i for i, b in enumerate(hidden)}
        self.known: dict[str, bytes] = {}

    def ask(self, piece: str) -> bytes:
        """The tokenizer's own ids of ``piece``."""
        return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def ask_words(self, words: list[str]) -> list[bytes]:
        """The ids of runs of Latin letters, which need no splitting and go straight to the model."""
        text = "\n".join(words)
        if self.drops_space:
            text = text.replace(" ", "").lower()
        shown = text.encode().decode("latin-1").translate(self.as_shown).split(chr(self.as_shown[0x0A]))
        tokenize = self.model.tokenize
        return [array("I", map(_ID, tokenize(word))).tobytes() for word in shown]

    def lookup(self, pieces: list[str]) -> list[bytes]:
        """The ids of each stretch, from the cache where its runs have been met."""
        known = self.known
        found = list(map(known.get, pieces))
        new = [i for i, ids in enumerate(found) if ids is None]
        runs = [_RUNS.findall(pieces[i]) for i in new]
        # A stretch with anything else in it is the tokenizer's to split.
        runs = [r if sum(map(len, r)) == len(pieces[i]) else [pieces[i]] for i, r in zip(new, runs)]
        unmet = [r for r in dict.fromkeys(chain.from_iterable(runs)) if r not in known]
        words = [r for r in unmet if _WORD.fullmatch(r)]
        fresh = dict(zip(words, self.ask_words(words)))
        fresh |= {r: self.ask(r) for r in unmet if r not in fresh}
        for i, parts in zip(new, runs):
            found[i] = b"".join([fresh[r] if r in fresh else known[r] for r in parts])
        known.update(islice(((r, ids) for r, ids in fresh.items() if len(r) < 64), CACHE_ENTRIES - len(known)))
        return found

    def encode(self, text: str) -> bytes:
        """The ids of one text, whatever its white space."""
        first, *rest = _LONE_SPACE.split(text)
        return b"".join(self.lookup([first, *(self.lead + p for p in rest)]))

    def encode_batch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a string array in a row, and where each text's ids start and end.

        Null texts are empty.
        """
        texts = pc.fill_null(texts, "")
        # A space next to other white space is not a boundary: such texts are cut with care.
        careful = np.flatnonzero(pc.match_substring_regex(texts, f" {_SPACE}|{_SPACE} ").to_numpy(False))
        by_hand = {i: self.encode(texts[i].as_py()) for i in careful.tolist()}
        if by_hand:
            mask = np.zeros(len(texts), dtype=bool)
            mask[careful] = True
            texts = pc.if_else(pa.array(mask), "", texts)
        lists = pc.split_pattern(texts, " ")
        offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        words = lists.flatten().dictionary_encode()
        codes = words.indices.to_numpy().astype(np.int64)
        unique = [self.lead + w for w in words.dictionary.to_pylist()] if self.lead else words.dictionary.to_pylist()
        pool = self.lookup(unique)
        if self.lead:  # a text's first stretch has no space before it
            heads = self.lookup(lists.flatten().take(pa.array(offsets[:-1])).to_pylist())
            codes[offsets[:-1]] = np.arange(len(pool), len(pool) + len(heads))
            pool += heads
        sizes = np.fromiter(map(len, pool), dtype=np.int64, count=len(pool)) // 4
        starts = np.cumsum(sizes) - sizes
        n = sizes[codes]
        ends = np.cumsum(n)
        total = int(ends[-1]) if len(ends) else 0
        at = np.repeat(starts[codes] - ends + n, n) + np.arange(total)
        ids = np.frombuffer(b"".join(pool), dtype="<u4")[at]
        bounds = np.concatenate(([0], ends))[offsets]
        if by_hand:
            parts = [np.frombuffer(by_hand[i], "<u4") if i in by_hand else ids[bounds[i]:bounds[i + 1]]
                     for i in range(len(texts))]
            ids = np.concatenate(parts)
            bounds = np.concatenate(([0], np.cumsum([len(p) for p in parts])))
        return ids, bounds


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file."""
    return Encoder(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, which defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
