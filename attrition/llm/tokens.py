"""Token ids of whole texts, from a tokenizer file, inside Spark tasks."""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, compress

import numpy as np
import regex
from tokenizers import Tokenizer

_CACHED_WORDS, _CACHED_PIECES = 400_000, 500_000
_WORDS_AT_ONCE = 2_000
_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def _split_rule(definition: dict) -> tuple[str, list[dict]] | None:
    """The pattern of a tokenizer that encodes each match by itself, and what it does to matches; None for other tokenizers."""
    first, *others = (definition.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    cuts = first.get("type") == "Split" and first["invert"] and first["behavior"] == "Removed" and "Regex" in first["pattern"]
    plain = all(o["type"] == "ByteLevel" and not o["use_regex"] and not o["add_prefix_space"] for o in others)
    return (first["pattern"]["Regex"], others) if cuts and plain and definition.get("normalizer") else None


def _encode_apart(tokenizer: Tokenizer, texts: list[str], gap: str) -> Iterator[bytes]:
    """Ids of each text, many at a time, for a tokenizer that drops ``gap`` and cuts there."""
    for at in range(0, len(texts), _WORDS_AT_ONCE):
        part = texts[at : at + _WORDS_AT_ONCE]
        found = tokenizer.encode(gap.join(part), add_special_tokens=False)
        begins = np.cumsum([0] + [len(t) + 1 for t in part])
        cuts = 4 * np.searchsorted(np.array([a for a, _ in found.offsets], np.int64), begins)
        ids = np.array(found.ids, "<u4").tobytes()
        yield from (ids[a:b] for a, b in zip(cuts.tolist(), cuts[1:].tolist()))


def _encode_lines(tokenizer: Tokenizer, lines: list[str], end: int) -> Iterator[bytes]:
    """Ids of each line, many at a time, for a tokenizer that makes every line end the id ``end`` and cuts there."""
    for at in range(0, len(lines), _WORDS_AT_ONCE):
        part = lines[at : at + _WORDS_AT_ONCE]
        (found,) = tokenizer.encode_batch_fast(["\n".join(part) + "\n"], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        ends = 4 * np.flatnonzero(ids == end)
        held = ids.tobytes()
        yield from (held[a:b] for a, b in zip([0, *(ends[:-1] + 4).tolist()], ends.tolist()))


@contextmanager
def _collector_paused() -> Iterator[None]:
    """For work that makes very many objects but no reference cycles: the collector would walk all kept words again and again."""
    enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if enabled:
            gc.enable()


class WordTokenizer:
    """Ids of texts for a tokenizer that never looks across white space.

    ``definition`` is the text of the tokenizer's JSON file.  Words repeat far
    more often than texts, so ids are kept for a bounded number of words, and
    new words are encoded many at a time.  Where the tokenizer itself cuts words into
    pieces, in lower case for example, new words are put together from pieces, of which
    there are fewer.  A tokenizer for which white space matters is refused.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.cut = None
        parts = json.loads(definition)
        rule = _split_rule(parts)
        if rule and self.tokenizer.normalizer.normalize_str(_LETTERS) == _LETTERS and regex.findall(rule[0], _LETTERS) == [_LETTERS]:
            self.cut = regex.compile(rule[0])
            #: Words left to the tokenizer: names of added tokens, and later scripts, on whose letters libraries may differ.
            self.special = re.compile("|".join(["[\u0500-\U0010ffff]", *(re.escape(t["content"]) for t in parts["added_tokens"])]), re.IGNORECASE)
            lines = {"type": "Split", "pattern": {"String": "\n"}, "behavior": "Isolated", "invert": False}
            parts |= {"added_tokens": [], "normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": [lines, *rule[1]]}}
            self.single = Tokenizer.from_str(json.dumps(parts))
            ends = self.single.encode("\n", add_special_tokens=False).ids
            if len(ends) == 1 and self.single.encode("a\n\nb", add_special_tokens=False).ids[1:3] == 2 * ends:
                (self.line_end,) = ends
            else:
                self.cut = None
        apart = self._ids("One") + self._ids("two,") + self._ids("3")
        if self._ids("One two,\n\t 3 ") != apart:
            raise ValueError("this tokenizer's ids depend on white space between words")

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, words: list[bytes]) -> None:
        if self.cut is None:
            texts = [w.decode("utf-8", "replace") for w in words]
            self.known.update(zip(words, _encode_apart(self.tokenizer, texts, " ")))
            return
        if len(self.pieces) > _CACHED_PIECES:
            self.pieces = {}
        # Words of the letters a to z are pieces as they are.
        simple, others = [], []
        for word in words:
            (simple if word.isalpha() and word.islower() else others).append(word)
        pieces = [w.decode() for w in simple]
        self._learn_pieces(set(pieces))
        self.known.update(zip(simple, map(self.pieces.__getitem__, pieces)))

        words, texts = others, [w.decode("utf-8", "replace") for w in others]
        if self.special.search(" ".join(texts)):
            whole = [self.special.search(t) is not None for t in texts]
            self.known.update(zip(compress(words, whole), _encode_apart(self.tokenizer, list(compress(texts, whole)), " ")))
            in_pieces = [not w for w in whole]
            words, texts = list(compress(words, in_pieces)), list(compress(texts, in_pieces))
        normal = self.tokenizer.normalizer.normalize_str
        plain = normal(" ".join(texts)).split(" ")
        if len(plain) != len(texts):  # some word holds white space other than the ASCII kinds
            plain = [normal(t) for t in texts]
        split = list(map(self.cut.findall, plain))
        self._learn_pieces(set(chain.from_iterable(split)))
        get = self.pieces.__getitem__
        self.known.update(zip(words, [b"".join(map(get, p)) for p in split]))

    def _learn_pieces(self, pieces: set[str]) -> None:
        new = list(pieces.difference(self.pieces))
        self.pieces.update(zip(new, _encode_lines(self.single, new, self.line_end)))

    @_collector_paused()
    def encode(self, texts: Iterable[bytes | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each UTF-8 text; none for a null text."""
        if len(self.known) > _CACHED_WORDS:
            # Words still in use move on from the earlier ones; the rest is forgotten.
            self.earlier, self.known = self.known, {}
        split = [(t or b"").split() for t in texts]
        missing = set().union(*split).difference(self.known)
        found = {w: self.earlier[w] for w in missing if w in self.earlier}
        self.known.update(found)
        self._learn(list(missing.difference(found)))
        get = self.known.__getitem__
        return [b"".join(map(get, words)) for words in split]


_loaded: dict[str, WordTokenizer] = {}


def tokenizer_for(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker, built once."""
    if definition not in _loaded:
        _loaded.clear()
        _loaded[definition] = WordTokenizer(definition)
    return _loaded[definition]


def read_definition(path: str) -> str:
    """Text of a tokenizer's JSON file, read where the job is started and shipped to the executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()
