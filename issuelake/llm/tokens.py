"""Token ids of public byte-pair vocabularies, the same as the ``tokenizers`` library gives.

Byte-level vocabularies encode a text in one call.  Those with word ends need a mark after each word.
As texts repeat words, a text is then cut at spaces, where no token can cross, and each distinct part is
encoded once per Python worker.  The vocabulary file is the library's own JSON.
"""

from __future__ import annotations

import functools
import json
import re
import struct
import unicodedata

import regex
import tiktoken

#: Distinct parts that a worker remembers; it starts anew beyond them, so its memory is bounded.
REMEMBERED = 1 << 18


def _byte_letters() -> dict[str, int]:
    """The printable stand-ins for bytes in the vocabulary files: visible Latin-1 as it is, the rest from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """Encodes texts with a vocabulary of the ``tokenizers`` library: byte-level, or with word ends.

    Special tokens within a text become their own ids, as the library does by default.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = {t["content"]: int(t["id"]).to_bytes(4, "little") for t in spec["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.word_end = spec["model"]["end_of_word_suffix"] or ""
        letters, ends = _byte_letters(), {}
        for token, rank in spec["model"]["vocab"].items():
            if token in self.special:
                continue
            whole = bool(self.word_end) and token.endswith(self.word_end)
            stem = token[: -len(self.word_end)] if whole else token
            ends[bytes(letters[c] for c in stem) + b"\xff" * whole] = rank  # no UTF-8 text has the byte ff
        pattern = (
            r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
            if self.word_end
            else r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        )
        self.pieces = regex.compile(pattern).findall
        if self.word_end and b"\xff" not in ends:
            ends[b"\xff"] = max(ends.values()) + len(self.special) + 1  # always merged into the byte before it
        self.encoding = tiktoken.Encoding("pairs", pat_str=pattern, mergeable_ranks=ends, special_tokens={})
        self.parts: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}

    def piece(self, text: str) -> bytes:
        """Ids of one piece of the split pattern."""
        ids = self.encoding._encode_single_piece(text.encode() + b"\xff" * bool(self.word_end))
        return struct.pack(f"<{len(ids)}I", *ids)

    def part(self, text: str) -> bytes:
        """Ids of a part between two cuts."""
        out = []
        for p in self.pieces(text):
            ids = self.known.get(p)
            if ids is None:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                ids = self.known[p] = self.piece(p)
            out.append(ids)
        return b"".join(out)

    def _plain(self, text: str) -> bytes:
        if not self.word_end:
            try:
                return self.encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()
            except ValueError:  # a run of white space is too long for the matcher: cut only before a space that a visible character follows
                return b"".join(map(self.part, re.split(r"(?= \S)", text)))
        words = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().split(" ")
        got = list(map(self.parts.get, words))
        if None in got:
            if len(self.parts) >= REMEMBERED:
                self.parts.clear()
            for i, ids in enumerate(got):
                if ids is None:
                    ids = self.parts.get(words[i])
                    if ids is None:
                        ids = self.parts[words[i]] = self.part(words[i])
                    got[i] = ids
        return b"".join(got)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers; none for null."""
        if not text:
            return b""
        if self.cut and "<|" in text:
            return b"".join(self.special.get(x) or self._plain(x) for x in self.cut.split(text) if x)
        return self._plain(text)


@functools.lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """One encoder per file and Python worker."""
    return BytePairs(path)
