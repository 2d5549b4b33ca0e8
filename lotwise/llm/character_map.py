"""Text normalisation by the compiled character map of a SentencePiece model.

The map is a double-array trie over UTF-8 bytes whose leaves point at replacement
strings. At every position the longest key is replaced, and each resulting
character keeps the position in the original text that it came from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

SPACE = "▁"
# Field numbers of the model file.
NORMALIZER, TRAINER, PIECE = 3, 2, 1
COMPILED_MAP, ADD_PREFIX, TRIM_SPACES, MARK_SPACES = 2, 3, 4, 5
SPACE_BEHIND = 24
PIECE_TEXT, PIECE_KIND, OWN_SYMBOL = 1, 3, 4


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of the fields of a protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, message[at:at + size]
            at += size


class CharacterMap:
    """The normaliser of one model."""

    def __init__(self, model: bytes):
        parts = list(fields(model))
        rules = {n: v for kind, part in parts if kind == NORMALIZER for n, v in fields(part)}
        trainer = {n: v for kind, part in parts if kind == TRAINER for n, v in fields(part)}
        self.prefix, self.trim, self.mark = (bool(rules.get(n, 1)) for n in (ADD_PREFIX, TRIM_SPACES, MARK_SPACES))
        self.behind = bool(trainer.get(SPACE_BEHIND, 0))
        compiled = rules.get(COMPILED_MAP, b"")
        size = int.from_bytes(compiled[:4], "little")
        self.trie = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.targets = compiled[4 + size:]
        # Symbols that a model's owner added stay as they are.
        pieces = [dict(fields(part)) for kind, part in parts if kind == PIECE]
        own = [p[PIECE_TEXT].decode() for p in pieces if p.get(PIECE_KIND) == OWN_SYMBOL]
        self.own = "|".join(re.escape(s) for s in sorted(own, key=len, reverse=True))
        self.begins: dict[str, bool] = {}

    def _step(self, node: int, byte: int) -> tuple[int, bool] | None:
        """The node that a byte leads to, and whether a key ends there."""
        node ^= byte
        unit = self.trie[node] if node < len(self.trie) else 0
        if unit & 0x800000FF != byte:
            return None
        return node ^ ((unit >> 10) << ((unit & 512) >> 6)), bool(unit & 256)

    def longest(self, text: str, start: int) -> tuple[str, int] | None:
        """The replacement of the longest key at ``start``, and where that key ends."""
        found, root = None, self.trie[0]
        node = (root >> 10) << ((root & 512) >> 6)
        for at in range(start, len(text)):
            for byte in text[at].encode():
                step = self._step(node, byte)
                if step is None:
                    return found
                node, leaf = step
            if leaf:
                target = self.trie[node] & 0x7FFFFFFF
                found = self.targets[target:self.targets.index(b"\0", target)].decode(), at + 1
        return found

    def _may_begin(self, char: str) -> bool:
        """Whether a key of the map starts with this character."""
        if char not in self.begins:
            root = self.trie[0]
            step = (root >> 10) << ((root & 512) >> 6), False
            for byte in char.encode():
                step = step and self._step(step[0], byte)
            self.begins[char] = step is not None
        return self.begins[char]

    def _replaced(self, text: str) -> tuple[str, np.ndarray]:
        """The text with all keys replaced, and the source of each character."""
        first = "".join(sorted(c for c in set(text) if self._may_begin(c))) if self.trie else ""
        pattern = "|".join(p for p in (f"(?P<own>{self.own})" if self.own else "", f"[{re.escape(first)}]" if first else "") if p)
        if not pattern:
            return text, np.arange(len(text))
        out, source, copied, at = [], [], 0, 0
        pattern = re.compile(pattern)
        while match := pattern.search(text, at):
            start = match.start()
            at = match.end()
            found = None if match.groupdict().get("own") else self.longest(text, start)
            if found:
                target, at = found
                out += [text[copied:start], target]
                source += [np.arange(copied, start), np.full(len(target), start)]
                copied = at
        return "".join([*out, text[copied:]]), np.concatenate([*source, np.arange(copied, len(text))])

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its characters and its end the
        position in ``text`` where its source starts."""
        result, source = self._replaced(text)
        start, end = 0, len(text)
        if self.trim and result:
            space = np.frombuffer(result.encode("utf-32-le"), "<u4") == 32
            # The mark in front stands after the spaces that begin the text.
            start = int((space & (source == np.arange(len(source)))).argmin())
            keep = ~(space & np.concatenate(([True], space[:-1])))
            kept = np.flatnonzero(keep)
            if len(kept) and space[kept[-1]]:
                end = int(source[kept[-1]])
                kept = kept[:-1]
            source = source[kept]
            start = min(start, *source[:1].tolist(), end)
            result = re.sub(" +", " ", result).strip(" ")
        if not result and (self.trim or not text):
            return "", np.array([end])
        if self.prefix:
            result = result + " " if self.behind else " " + result
            source = np.append(source, end) if self.behind else np.concatenate(([start], source))
        return result.replace(" ", SPACE) if self.mark else result, np.append(source, end)
