"""Licence notices found by how well a known wording compresses them.

A block of text compresses better when a wording it repeats is given to the
compressor as a dictionary. The words around each mention of licensing, over as
many lines as they take, are compressed with every known wording; the more bytes
one saves, the earlier it may claim its place. The claim holds if the words
there differ from the wording only in ways that keep the licence. So a whole
licence text goes before its first paragraph, and small rewordings are accepted
and reported, but a different version, or a term that changes what is allowed,
leaves the place to the next wording.
"""

from __future__ import annotations

import bisect
import difflib
import functools
import re
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame, SparkSession

from ratinglab.llm.common import map_batches, read_table

_FREE = "free software: you can redistribute it and/or modify it under the terms of the"
_BY = "as published by the Free Software Foundation, either"
_LATER = ("of the License, or (at your option) any later version. This program is distributed in the hope that it will be useful, "
          "but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. "
          "See the")
_MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
_MIT_END = (
    "and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without "
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
    "notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS "
    "PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS "
    "BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT "
    "OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.")
_ISC_END = (
    "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED "
    "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
    "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF "
    "CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.")
_APACHE = (
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
    "License. You may obtain a copy of the License at ___ Unless required by applicable law or agreed to in writing, software "
    "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either "
    "express or implied. See the License for the specific language governing permissions and limitations under the License.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: ___ Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. ___ Redistributions in binary form must reproduce the "
        "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution.")
_BSD_NAMES = "___ may be used to endorse or promote products derived from this software without specific prior written permission."
_BSD_END = (
    "THIS SOFTWARE IS PROVIDED BY ___ \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED "
    "WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL ___ BE LIABLE FOR ANY "
    "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF "
    "SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
    "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE "
    "USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")


def _gnu(name: str, version: str, dated: str) -> list[str]:
    """A GNU licence's notice, file header with and without its second half, and title."""
    header = f"{_FREE} {name} {_BY} version {version}"
    return [f"This work is licensed under the {name}, version {version}.", f"{header} of the License",
            f"{header} {_LATER} {name} for more details.", f"{name} Version {version}, {dated}"]


#: Licence and wordings of its text, header or notice, as projects put them into their files; ___ stands for a few
#: words of any kind. Licences of many pages are known by their file header and by the title that opens their text.
NOTICES = {
    "AGPL-3.0": _gnu("GNU Affero General Public License", "3", "19 November 2007"),
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Distributed under the terms of the Apache License 2.0.",
                   _APACHE, "Apache License Version 2.0, January 2004"],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", _BSD, f"{_BSD} {_BSD_END}"],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.", f"{_BSD} {_BSD_NAMES}", f"{_BSD} {_BSD_NAMES} {_BSD_END}"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "Creative Commons Attribution 4.0 International Public License",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "Creative Commons Attribution-NonCommercial 4.0 International Public License",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "Creative Commons Attribution-ShareAlike 4.0 International Public License",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC0-1.0": ["To the extent possible under law, ___ waived all copyright and related or neighboring rights to",
                "Creative Commons Legal Code CC0 1.0 Universal",
                "This work is licensed under CC0 1.0 Universal."],
    "EPL-1.0": ["made available under the terms of the Eclipse Public License v1.0",
                "Eclipse Public License - v 1.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS"],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0",
                "made available under the terms of the Eclipse Public License v2.0",
                "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS"],
    "GFDL-1.2": ["GNU Free Documentation License Version 1.2, November 2002"],
    "GFDL-1.3": ["GNU Free Documentation License Version 1.3, 3 November 2008"],
    "GPL-1.0": ["GNU General Public License Version 1, February 1989"],
    "GPL-2.0": _gnu("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu("GNU General Public License", "3", "29 June 2007"),
    "ISC": ["Released under the ISC License.", _ISC, f"{_ISC} {_ISC_END}"],
    "LGPL-2.0": ["GNU Library General Public License Version 2, June 1991"],
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "3", "29 June 2007"),
    "MIT": ["Released under the MIT License.", _MIT, f"{_MIT} {_MIT_END}"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Mozilla Public License Version 2.0 1. Definitions"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
#: Names that count where a text says that something is offered under them, alone or beside others.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License version 3", "AGPL-3.0", "AGPLv3"],
    "Apache-2.0": ["Apache License 2.0", "Apache-2.0", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause", "BSD-3-Clause"],
    "CC-BY-4.0": ["CC BY 4.0", "CC-BY-4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "CC-BY-NC-4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "CC-BY-SA-4.0"],
    "CC0-1.0": ["CC0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "EPL-2.0"],
    "GPL-2.0": ["GNU General Public License version 2", "GPL-2.0", "GPLv2"],
    "GPL-3.0": ["GNU General Public License version 3", "GPL-3.0", "GPLv3"],
    "ISC": ["ISC"],
    "LGPL-2.1": ["GNU Lesser General Public License version 2.1", "LGPL-2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License version 3", "LGPL-3.0", "LGPLv3"],
    "MIT": ["MIT"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL-2.0"],
}
#: Words are looked at around each of these, so many before and after it.
CUES = ("licen", "permission", "creative commons", "cc by", "cc0", "redistribution", "copyright", "public domain",
        "released under", "distributed under", "available under", "gpl", "apache")
BEFORE, AFTER = 60, 260
#: Words of any kind that a gap in a wording takes.
GAP = 24
#: Share of a notice's words that may be missing or changed.
TOLERANCE = 0.25
#: Words that may come and go without changing the licence.
FILLERS = frozenset("a an the this these that is are was be of to in on for and or its it by under with as work works "
                    "software code file files program project text document material content released distributed "
                    "licensed published available provided terms license licence licenses version v "
                    "international either".split())
_WORD = re.compile(r"\w+(?:[.-]\w+)*")
_CUE = re.compile("|".join(CUES).replace(" ", r"[\s*#/]+"), re.IGNORECASE)
_NAMED = r"\(*[\w.+-]*\w\+?(?:\s+WITH\s+[\w.+-]*\w)?\)*"
_IDENTIFIER = re.compile(rf"SPDX-License-Identifier:[ \t]*({_NAMED}(?:[ \t]+(?:AND|OR)[ \t]+{_NAMED})*)")


class Notice(NamedTuple):
    start: int
    end: int
    license: str
    bytes_saved: int
    missing: list[str]
    added: list[str]


class Wording(NamedTuple):
    """A text to compress with; ``name`` matches a licence's name where that alone tells it."""

    license: str
    words: list[str]
    needed: frozenset[str]
    name: re.Pattern | None
    compressor: zstandard.ZstdCompressor


@functools.cache
def _plain() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor()


def _wording(license_id: str, text: str, name: re.Pattern | None = None) -> Wording:
    words = _WORD.findall(text.lower())
    known = zstandard.ZstdCompressionDict(" ".join(words).encode().ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(level=3)
    return Wording(license_id, words, frozenset(words) - FILLERS - {"___"}, name, zstandard.ZstdCompressor(dict_data=known))


@functools.cache
def _wordings() -> list[Wording]:
    """All notices, and all names. A version may be called so in a name, and only whole names count."""
    return [_wording(license_id, text) for license_id, texts in NOTICES.items() for text in texts] + [
        _wording(license_id, f"under the {name}", re.compile(
            r"(?<![\w.-])" + r"\W+(?:(?:[Vv]ersion|v\.?)\s*)?".join(map(re.escape, name.replace(" version", "").split()))
            + r"(?![\w-]|\.\d)")) for license_id, names in NAMES.items() for name in names]


@functools.cache
def _linking() -> frozenset[str]:
    """Words that may stand between "under" and a name: fillers, and those of other names."""
    return FILLERS.union(*(_WORD.findall(name.lower()) for names in NAMES.values() for name in names)) - {"under"}


def _bytes_saved(words: list[str], wording: Wording) -> int:
    """Bytes that the words take less when the compressor knows the wording."""
    block = " ".join(words).encode("utf-8", "replace")
    return len(_plain().compress(block)) - len(wording.compressor.compress(block))


def differences(notice: list[str], block: list[str]) -> tuple[int, int, list[str], list[str]] | None:
    """Where ``block`` is most like the notice (first word, end), with missing and added words."""
    matches = [m for m in difflib.SequenceMatcher(None, notice, block, autojunk=False).get_matching_blocks() if m.size]
    # The run of matches that covers most words of the notice for the words between them; others are chance.
    best, run, score, top = [], [], 0, 0
    for m in matches:
        if run:
            last = run[-1]
            between = m.b - last.b - last.size
            score -= 0 if between <= GAP and "___" in notice[last.a + last.size:m.a] else between
        if score < 0:
            run, score = [], 0
        run, score = [*run, m], score + m.size
        if score >= top:
            best, top = run, score
    if not best:
        return None
    missing, added = notice[:best[0].a], []
    for m, after in zip(best, best[1:]):
        skipped, extra = notice[m.a + m.size:after.a], block[m.b + m.size:after.b]
        missing += skipped
        added += [] if "___" in skipped and len(extra) <= GAP else extra
    missing = [w for w in missing + notice[best[-1].a + best[-1].size:] if w != "___"]
    return best[0].b, best[-1].b + best[-1].size, missing, added


def _blocks(text: str, places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges of words around the mentions of licensing; long ones in parts that overlap by more than any wording."""
    starts, out = [start for start, _ in places], []
    for cue in _CUE.finditer(text):
        at = bisect.bisect_right(starts, cue.start())
        if out and at - BEFORE <= out[-1][1]:
            out[-1] = (out[-1][0], at + AFTER)
        else:
            out.append((max(at - BEFORE, 0), at + AFTER))
    step = BEFORE + AFTER
    return [(at, min(at + 2 * step, end)) for first, end in out for at in range(first, max(end - step, first + 1), step)]


def _identifiers(text: str) -> list[Notice]:
    """Licences named by SPDX identifiers, each of an expression by itself."""
    return [Notice(m.start(1) + n.start(), m.start(1) + n.end(), n.group(), len(n.group()), [], [])
            for m in _IDENTIFIER.finditer(text)
            for n in re.finditer(r"(?<![\w.+-])(?!(?:AND|OR)\b)[\w.+-]*\w\+?(?:\s+WITH\s+[\w.+-]*\w)?", m.group(1))]


def _claims(wording: Wording, words: list[str], text: str, places: list[tuple[int, int]]) -> list[tuple]:
    """(first word, end, missing, added, read from) of each place in ``words`` whose wording confirms the licence.

    A name counts where only fillers and other names stand between it and "under", from where it is read.
    """
    out = []
    if wording.name:
        for m in wording.name.finditer(text, places[0][0], places[-1][1]):
            first = at = bisect.bisect_left(places, (m.start(),))
            while at and words[at - 1] in _linking():
                at -= 1
            if at and words[at - 1] == "under":
                out.append((first, bisect.bisect_left(places, (m.end(),)), [], [], at - 1))
        return out
    parts = [(0, len(words))]
    while parts:
        a, b = parts.pop()
        same = differences(wording.words, words[a:b]) if wording.needed.issubset(words[a:b]) else None
        if same:
            start, after, missing, added = a + same[0], a + same[1], *same[2:]
            parts += [(a, start), (after, b)]
            if len(missing) <= TOLERANCE * len(wording.words) and FILLERS.issuperset(missing + added):
                out.append((start, after, missing, added, start))
    return out


def find_notices(text: str | None) -> list[Notice]:
    """The licence notices of a text in their order, none over another; places in code points."""
    if not text or not _CUE.search(text):
        return []
    places = [m.span() for m in _WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in places]
    found = []
    for first, end in _blocks(text, places):
        block, at = words[first:end], places[first:end]
        ranked = sorted((-_bytes_saved(block, w), i) for i, w in enumerate(_wordings())) if block else []
        taken: list[tuple[int, int]] = []
        for wording in (_wordings()[i] for saved, i in ranked if saved < 0):
            for start, after, missing, added, read in _claims(wording, block, text, at):
                if all(after <= a or start >= b for a, b in taken):
                    taken.append((start, after))
                    found.append(Notice(at[start][0], at[after - 1][1], wording.license,
                                        _bytes_saved(block[read:after], wording), missing, added))
    # Blocks of a long passage overlap; of what two of them find at a place, the longer notice stays.
    kept, last = [], _identifiers(text)
    for notice in sorted(found, key=lambda n: (n.start - n.end, n)):
        at = bisect.bisect_left(kept, notice)
        near = [*kept[max(at - 1, 0):at + 1], *last]
        if all(notice.end <= k.start or notice.start >= k.end for k in near):
            kept.insert(at, notice)
    return sorted(kept + last)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per notice: ``doc_id``, ``license``, ``start_char``, ``end_char``, ``bytes_saved``, ``missing``, ``added``.

    ``missing`` and ``added`` list how the wording differs from the known
    notice. Texts without a notice, null and empty ones have no row; rows with
    equal ids are scanned one by one.
    """
    def rows(batch: dict[str, list]) -> dict[str, list]:
        found = [(doc_id, n) for doc_id, text in zip(batch["doc_id"], batch["text"]) for n in find_notices(text)]
        return {"doc_id": [d for d, _ in found], "license": [n.license for _, n in found],
                "start_char": [n.start for _, n in found], "end_char": [n.end for _, n in found],
                "bytes_saved": [n.bytes_saved for _, n in found],
                "missing": [n.missing for _, n in found], "added": [n.added for _, n in found]}

    return map_batches(docs.select("doc_id", "text"), "doc_id bigint, license string, start_char bigint, end_char bigint, "
                       "bytes_saved bigint, missing array<string>, added array<string>", rows)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
