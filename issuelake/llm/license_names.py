"""Statements such as "licensed under the Apache License 2.0", whatever their wording, by the license they name."""

from __future__ import annotations

import re
from collections.abc import Iterator

_L = rb"licen[sc]es?"
_VERSION = rb"(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?v?(\d)(?: (\d))?\b(?: of the licen[sc]e)?"
_LATER = rb"( or (?:\(?at your option )?(?:any )?(?:later|newer)| plus)?"
#: Names with a version: the SPDX identifier's family by the words that follow "under the".
_GNU = re.compile(rb"(?:gnu )?(?:(affero |lesser |library )?(?:general public " + _L + rb"|gpl)|(a|l)gpl)(?: " + _L + rb")?(?:(?: [al]?gpl)?" + _VERSION + _LATER + rb")?")
_CC = re.compile(
    rb"(?:cc|creative commons)(?: (0|zero)| by| attribution)((?: (?:nc|nd|sa|non ?commercial|no ?deriv(?:ative)?s?(?: works)?|share ?alike))*)"
    rb"(?: (?:international|unported|public|" + _L + rb"))*(?: (?:version |v)?(\d) (\d))?"
)
#: Other names; those marked as bare are words of their own and need "license" after them or "licensed" before "under".
_OTHERS = [(re.compile(pattern), name, bare) for pattern, name, bare in [
    (rb"(?:mit|expat|x11)\b", "MIT", True),
    (rb"(?:apache|asl)(?: software)?(?: " + _L + rb")?(?: version| v)? ?v?2(?: 0)?\b", "Apache-2.0", False),
    (rb"(?:mozilla public " + _L + rb"|mpl)(?: version| v)? ?v?2(?: 0)?\b", "MPL-2.0", False),
    (rb"(?:mozilla public " + _L + rb"|mpl)(?: version| v)? ?v?1 1\b", "MPL-1.1", False),
    (rb"(?:(?:simplified|freebsd) bsd|(?:2|two) clause bsd|bsd (?:2|two)(?: clause)?)\b", "BSD-2-Clause", False),
    (rb"(?:(?:new|modified|revised) bsd|(?:3|three) clause bsd|bsd (?:3|three)(?: clause)?)\b", "BSD-3-Clause", False),
    (rb"bsd\b", "BSD", True),
    (rb"isc\b", "ISC", True),
    (rb"(?:eclipse public " + _L + rb"|epl)(?: version| v)? ?v?2(?: 0)?\b", "EPL-2.0", False),
    (rb"(?:boost software " + _L + rb"|bsl 1 0)", "BSL-1.0", False),
    (rb"unlicense\b", "Unlicense", False),
    (rb"zlib\b", "Zlib", True),
    (rb"artistic " + _L + rb"(?: version)? 2(?: 0)?\b", "Artistic-2.0", False),
]]
_LEADS = [re.compile(x) for x in (rb" under ", rb" terms of ", rb" license identifier ")]
_FILLED = re.compile(rb"(?:(?:the|a|an|terms|conditions|of|and|either|both) )*")
_GRANTED = re.compile(rb"(?:licen[sc]ed|released|published|distributed|available)(?: \w+)?$")
_NEXT = re.compile(rb"(?: " + _L + rb")?(?: and| or)+ (?:the )?")


def _named(text: bytes, at: int, granted: bool) -> tuple[str, int] | None:
    """The license that ``text`` names at ``at``, and where its name ends."""
    if m := _GNU.match(text, at):
        kind = (m[1] or m[2] or b"")[:1].decode().upper()
        if not m[3]:
            return f"{kind}GPL", m.end()
        return f"{kind}GPL-{m[3].decode()}.{(m[4] or b'0').decode()}-{'or-later' if m[5] else 'only'}", m.end()
    if m := _CC.match(text, at):
        if m[1]:
            return "CC0-1.0", m.end()
        parts = re.sub(rb"non ?commercial", b"nc", re.sub(rb"no ?deriv\w*(?: works)?", b"nd", re.sub(rb"share ?alike", b"sa", m[2])))
        name = "-".join(["CC-BY", *parts.decode().upper().split()])
        return name + (f"-{m[3].decode()}.{m[4].decode()}" if m[3] else ""), m.end()
    for pattern, name, bare in _OTHERS:
        if (m := pattern.match(text, at)) and (not bare or granted or re.compile(rb" " + _L).match(text, m.end())):
            return name, m.end()
    return None


def stated_licenses(words: list[bytes]) -> Iterator[tuple[str, int]]:
    """Each license that is named in a statement, and the word its statement begins with, of a text in lower case without punctuation."""
    text = b" " + b" ".join(words) + b" "
    for lead in _LEADS:
        for m in lead.finditer(text):
            granted = lead is _LEADS[2] or bool(_GRANTED.search(text, max(m.start() - 40, 0), m.start()))
            at = _FILLED.match(text, m.end()).end()
            while found := _named(text, at, granted):
                yield found[0], text.count(b" ", 0, m.start())
                more = _NEXT.match(text, found[1])
                if not more:
                    break
                at = more.end()
