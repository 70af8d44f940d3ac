"""License notices in documents, found by MinHash over windows and verified by shingle containment.

A notice of n shingles (runs of five words) is looked for in windows of two adjacent blocks of at
least n shingles each, so it always lies whole in one of them.  How alike notice and window are at
least follows from their sizes; so many MinHash bands of one row are taken that a notice is missed
once in a thousand times at most.  Windows that share a band with a notice are compared shingle by
shingle.  Short statements that name a license are read word by word, as their wording varies.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuelake.llm.common import mixed, shingles, spans
from issuelake.llm.license_names import stated_licenses

#: Share of a notice's shingles that a match has, and the chance to miss one that has just these.
CONTAINED, MISSED = 0.8, 0.001
#: Passages by SPDX identifier, each so chosen that other licenses have less than ``CONTAINED`` of it.
NOTICES = {
    "MIT (text)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction",
    "Apache-2.0 (text)": "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law",
    "Apache-2.0 (whole text)": "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by "
    "Sections 1 through 9 of this document",
    "BSD (text)": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met",
    "BSD-2-Clause (text)": "provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS",
    "BSD-3-Clause (text)": "nor the names of its contributors may be used to endorse or promote products derived from this software "
    "without specific prior written permission",
    "ISC (text)": "for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice "
    "appear in all copies",
    "MPL-2.0 (text)": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file",
    "GPL-2.0 (whole text)": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0 (whole text)": "The GNU General Public License is a free, copyleft license for software and other kinds of works. "
    "The licenses for most software and other practical works are designed",
    "LGPL-2.1 (whole text)": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0 (whole text)": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "AGPL-3.0 (whole text)": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "MPL-2.0 (whole text)": "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity",
} | {
    f"{kind[:1]}GPL-{version}-or-later (text)": f"terms of the GNU {kind} General Public License as published by the Free Software Foundation, "
    f"either version {version.removesuffix('.0')} of the License, or at"
    for kind, version in [("", "2.0"), ("", "3.0"), ("Lesser", "2.1"), ("Lesser", "3.0"), ("Affero", "3.0")]
}
#: Letters in lower case, all ASCII but letters and digits as spaces.
_PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())


def _plain_words(texts: Iterable[str]) -> list[list[bytes]]:
    return [t.encode().translate(_PLAIN).split() for t in texts]


class NoticeIndex:
    """Notices grouped by the block size of the windows that they are looked for in."""

    def __init__(self, notices: Mapping[str, str]):
        self.names = list(notices)
        runs, n = shingles(_plain_words(notices.values()))
        self.sets = [np.unique(x) for x in np.split(runs, np.cumsum(n)[:-1])]
        self.groups: dict[int, list[int]] = {}
        for i, x in enumerate(self.sets):
            if len(x):
                self.groups.setdefault(1 << (int(n[i]) - 1).bit_length(), []).append(i)

    def bands(self, block: int) -> int:
        """MinHash values that a window of two blocks needs."""
        likeness = min(CONTAINED * len(self.sets[i]) / (2 * block + (1 - CONTAINED) * len(self.sets[i])) for i in self.groups[block])
        return math.ceil(math.log(MISSED) / math.log(1 - likeness))

    def find(self, split: list[list[bytes]]) -> list[tuple[int, int, float, int]]:
        """Text, notice, contained share and first shingle of the window, for each match in texts given by their words."""
        runs, n = shingles(split)
        ends, found = np.cumsum(n), []
        if not len(runs):
            return found
        for block, notices in self.groups.items():
            blocks = -(-n // block)
            number = np.arange(int(blocks.sum())) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            text = np.repeat(np.arange(len(n)), blocks)
            first = (ends - n)[text] + number * block
            last = number == blocks[text] - 1  # its window has no second block
            hits = np.zeros((len(notices), len(first)), bool)
            for k in range(1, self.bands(block) + 1):
                seed = np.uint64(k * 0x9E3779B97F4A7C15 % (1 << 64))
                low = np.minimum.reduceat(mixed(runs ^ seed), first)
                both = np.where(last, low, np.minimum(low, np.append(low[1:], low[-1:])))
                for row, i in enumerate(notices):
                    hits[row] |= both == mixed(self.sets[i] ^ seed).min()
            for row, i in enumerate(notices):
                for at in np.flatnonzero(hits[row]):
                    window = runs[first[at] : min(first[at] + 2 * block, ends[text[at]])]
                    share = np.isin(self.sets[i], window).mean()
                    if share >= CONTAINED:
                        found.append((int(text[at]), i, float(share), int(first[at] - (ends - n)[text[at]])))
        return found


def find_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """A row for each document and notice or named license in it: ``doc_id``, ``license``, ``contained`` and ``near_word``.

    ``contained`` is the largest share of the notice's shingles in one window, ``near_word`` the first word
    of the first such window; statements that name a license are contained whole and begin there.  Case and punctuation don't matter.  Documents without a notice, null and
    empty texts have no row; a repeated row of ``docs`` has rows of its own.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = NoticeIndex(notices)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for a, b in spans([len(t) for t in texts]):
                best: dict[tuple[int, str], tuple[float, int]] = {}
                split = _plain_words(texts[a:b])
                found = [(text, index.names[notice], share, at) for text, notice, share, at in index.find(split)]
                found += [(text, name, 1.0, at) for text, words in enumerate(split) for name, at in stated_licenses(words)]
                for text, name, share, at in found:
                    old = best.get((text, name), (0.0, at))
                    best[text, name] = max(share, old[0]), min(at, old[1])
                ids = batch["doc_id"].iloc[a:b].tolist()
                rows = [(ids[text], name, share, at) for (text, name), (share, at) in best.items()]
                yield pd.DataFrame(rows, columns=["doc_id", "license", "contained", "near_word"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        find, "doc_id long, license string, contained double, near_word long"
    )
