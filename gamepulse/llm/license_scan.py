"""License scans: find licence notices by conditional compression.

A text that resembles a licence template compresses far better when the template
is given to zstandard as a raw dictionary. Blocks of text around words such as
"license" are compressed with every template whose words they hold; all that save enough are
then compared with the block word by word, and only those whose wording agrees
are reported.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.common import map_batches, table, utf8

GNU = (
    "under the terms of the GNU {0} as published by the Free Software Foundation, either version {1} of the License",
    "licensed under the GNU {0}, version {1}",
    "licensed under the GNU {0} version {1}",
    "GNU {0} Version {1},",
    "licensed under the {2}",
    "License: {2}",
)
CREATIVE_COMMONS = (
    "Licensed under CC {0} {2}",
    "License: CC-{0}-{2}",
    "licensed under a Creative Commons {1} {2} International License",
    "licensed under a Creative Commons {1} {2} Unported License",
    "licensed under the Creative Commons {1} {2} License",
    "https://creativecommons.org/licenses/{0}/{2}",
)
NAMED = ("Licensed under the {0} License", "Released under the {0} License", "License: {0}")
GNU_LICENSES = {
    "GPL": ("General Public License", ("1", "2", "3")),
    "LGPL": ("Lesser General Public License", ("2.1", "3")),
    "AGPL": ("Affero General Public License", ("3",)),
    "GFDL": ("Free Documentation License", ("1.1", "1.2", "1.3")),
}
CC_LICENSES = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Licence notices by SPDX identifier: the statements and grants that name or make up a licence.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Released under the Apache License 2.0",
        "License: Apache-2.0",
        "Apache License Version 2.0, January 2004",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ),
    "Apache-1.1": ("Licensed under the Apache Software License, Version 1.1", "The Apache Software License, Version 1.1"),
    "MIT": (
        *(x.format("MIT") for x in NAMED),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    "ISC": (
        *(x.format("ISC") for x in NAMED),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "0BSD": (
        "Licensed under the Zero-Clause BSD License", "License: 0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. "
        "THE SOFTWARE IS PROVIDED \"AS IS\"",
    ),
    "BSD-4-Clause": (
        *(x.format("BSD 4-Clause") for x in NAMED), "License: BSD-4-Clause",
        "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    ),
    "BSD-3-Clause": (
        *(x.format("BSD 3-Clause") for x in NAMED), "License: BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products",
    ),
    "BSD-2-Clause": (*(x.format("BSD 2-Clause") for x in NAMED), "License: BSD-2-Clause"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License 2.0", "Mozilla Public License Version 2.0", "License: MPL-2.0",
    ),
    "MPL-1.1": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
        "Licensed under the Mozilla Public License 1.1", "License: MPL-1.1",
    ),
    "EPL-1.0": (
        "made available under the terms of the Eclipse Public License v1.0", "Licensed under the Eclipse Public License 1.0",
        "License: EPL-1.0",
    ),
    "EPL-2.0": (
        "made available under the terms of the Eclipse Public License 2.0", "Licensed under the Eclipse Public License 2.0",
        "Licensed under the Eclipse Public License v. 2.0", "License: EPL-2.0",
    ),
    "CDDL-1.0": (
        "subject to the terms of the Common Development and Distribution License, Version 1.0",
        "Licensed under the Common Development and Distribution License 1.0", "License: CDDL-1.0",
    ),
    "EUPL-1.2": ("Licensed under the European Union Public Licence 1.2", "Licensed under the EUPL, Version 1.2", "License: EUPL-1.2"),
    "Artistic-2.0": ("Licensed under the Artistic License 2.0", "License: Artistic-2.0"),
    "BSL-1.0": (
        "Distributed under the Boost Software License, Version 1.0", "Licensed under the Boost Software License 1.0",
        "License: BSL-1.0",
    ),
    "Zlib": (
        *(x.format("zlib") for x in NAMED),
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter "
        "it and redistribute it freely, subject to the following restrictions",
    ),
    "Unlicense": (
        "Released under the Unlicense", "License: Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    "WTFPL": ("Do What The Fuck You Want To Public License", "License: WTFPL"),
    "OFL-1.1": (
        "This Font Software is licensed under the SIL Open Font License, Version 1.1",
        "Licensed under the SIL Open Font License 1.1", "License: OFL-1.1",
    ),
    "ODbL-1.0": ("made available under the Open Database License", "Licensed under the Open Database License 1.0", "License: ODbL-1.0"),
    "CC0-1.0": (
        "released under CC0 1.0", "Licensed under CC0 1.0", "License: CC0-1.0", "Creative Commons CC0 1.0 Universal",
        "dedicated the work to the public domain by waiving all of his or her rights to the work worldwide",
    ),
} | {
    f"{short}-{version}{'' if '.' in version else '.0'}": tuple(
        x.format(name, version, f"{short}-{version}{end}") for x in GNU for end in (("",) if "." in version or "{2}" not in x else ("", ".0"))
    )
    for short, (name, versions) in GNU_LICENSES.items() for version in versions
} | {
    f"CC-{short}-{version}": tuple(x.format(short, name, version) for x in CREATIVE_COMMONS)
    for short, name in CC_LICENSES.items() for version in ("2.0", "2.5", "3.0", "4.0")
}
#: Lower-case words, one of which every template holds.
CUES = (b"licen", b"permission", b"copyright", b"cc0", b"domain", b"advertising")
#: Least share of the best possible saving at which a template is compared in full.
LEAST_SAVING = 0.2
#: Bytes by which compressed sizes vary anyway; short notices save hardly more.
VARYING = 8
#: Least share of a template's words that a notice keeps.
LEAST_WORDING = 0.85
WORD = re.compile(r"\w+(?:[.-]\w+)*")
#: Words on either side of a cue that belong to its block: as many as the longest notice may take up.
AROUND = int(max(len(WORD.findall(notice)) for notices in TEMPLATES.values() for notice in notices) / LEAST_WORDING) + 1


@lru_cache(maxsize=1)
def _compressors() -> tuple:
    import zstandard as zstd

    plain = zstd.ZstdCompressor(level=3, write_content_size=False)
    rows = []
    for name, notices in TEMPLATES.items():
        for notice in notices:
            data = notice.lower().encode()
            given = zstd.ZstdCompressionDict(data, dict_type=zstd.DICT_TYPE_RAWCONTENT)
            told = zstd.ZstdCompressor(level=3, dict_data=given, write_content_size=False, write_dict_id=False)
            best = len(plain.compress(data)) - len(told.compress(data))
            rows.append((name, WORD.findall(notice.lower()), told, best))
    return plain, rows


def wording(template: list[str], block: list[str]) -> tuple[int, int, int] | None:
    """(first word, end, differing words) of the template in a block, or None.

    A differing word that holds a digit or names a variant (one with a hyphen)
    makes it another licence.
    """
    found = [m for m in SequenceMatcher(None, template, block, autojunk=False).get_matching_blocks() if m.size]
    if not found:
        return None
    kept = sum(m.size for m in found)
    start, end = found[0].b, found[-1].b + found[-1].size
    same = {i for m in found for i in range(m.a, m.a + m.size)}
    different = [w for i, w in enumerate(template) if i not in same]
    telling = any(c.isdigit() or c == "-" for w in different for c in w)
    if telling or kept < LEAST_WORDING * len(template) or end - start > len(template) / LEAST_WORDING:
        return None
    return start, end, max(len(different), end - start - kept)


def wordings(template: list[str], block: list[str], offset: int = 0) -> list[tuple[int, int, int]]:
    """Every place of the template in a block, as ``wording`` gives it."""
    if len(block) < LEAST_WORDING * len(template) or not (at := wording(template, block)):
        return []
    start, end, differing = at
    before, after = wordings(template, block[:start], offset), wordings(template, block[end:], offset + end)
    return [*before, (offset + start, offset + end, differing), *after]


def closest(found: list[tuple[str, int, int, int, int]]) -> list[tuple[str, int, int, int, int]]:
    """Of overlapping notices the closest in wording, then the longest, then the one that saved most."""
    apart: list = []
    for x in sorted(found, key=lambda x: x[1]):
        while apart and x[1] < apart[-1][2]:
            y = apart.pop()
            x = min(y, x, key=lambda z: (z[3], z[1] - z[2], z[4]))
        apart.append(x)
    return apart


@lru_cache(maxsize=4096)
def match_block(block: str) -> tuple[tuple[str, int, int, int, int], ...]:
    """Licence notices (name, start, end, differing words, rank) in a block of lower-case text.

    Templates are ranked by the share of their best possible saving that they reach.
    """
    plain, templates = _compressors()
    data = block.encode("utf-8", "replace")
    size = len(plain.compress(data))
    places = list(WORD.finditer(block))
    words = [m[0] for m in places]
    held = set(words)
    savings = []
    for name, template, told, best in templates:
        if sum(w in held for w in template) >= LEAST_WORDING * len(template):
            saved = size - len(told.compress(data))
            if saved >= LEAST_SAVING * best - VARYING:
                savings.append((saved / max(1, best), name, template))
    found = []
    for rank, (_, name, template) in enumerate(sorted(savings, key=lambda x: -x[0])):
        found += [(name, places[a].start(), places[b - 1].end(), n, rank) for a, b, n in wordings(template, words)]
    return tuple(closest(found))


def find_licenses(text: str) -> list[dict]:
    """Licence notices in a text with their spans in code points.

    White space of any length between words counts as a single space.
    """
    lower = "".join(c.lower() if c.isascii() else c for c in text) if not text.isascii() else text.lower()
    places = [m.span() for m in re.finditer(r"\S+", lower)]
    spaced = " ".join(lower[a:b] for a, b in places)
    starts = [0, *accumulate(b - a + 1 for a, b in places)]

    def original(at: int) -> int:
        word = bisect_right(starts, at) - 1
        return places[word][0] + at - starts[word]

    found = set()
    for cue in re.finditer("|".join(c.decode() for c in CUES), spaced):
        word = bisect_right(starts, cue.start()) - 1
        start, end = starts[max(0, word - AROUND)], starts[min(len(places), word + AROUND)] - 1
        for name, a, b, differing, rank in match_block(spaced[start:end]):
            found.add((name, original(start + a), original(start + b - 1) + 1, differing, rank))
    return [dict(zip(("license", "start", "end", "differing"), x[:4], strict=True)) for x in closest(sorted(found))]


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of every document, one output row per input row.

    ``notices`` lists licence, span (code points, end exclusive) and number of
    differing words, by start; it is empty where there are none or no text.
    Other columns of ``docs`` are not read.
    """

    def scan(batch: dict) -> dict:
        notices = []
        for data in batch["text"].to_pylist():
            lower = data.lower()
            told = any(cue in lower for cue in CUES)
            notices.append(find_licenses(data.decode("utf-8", "replace")) if told else [])
        return {"doc_id": batch["doc_id"], "notices": notices}

    schema = "doc_id long, notices array<struct<license: string, start: int, end: int, differing: int>>"
    return map_batches(docs.select(F.col(id_col).cast("long").alias("doc_id"), utf8(text_col).alias("text")), schema, scan)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document, with the distinct licences it names."""
    found = scan_licenses(table(spark, tables_dir, "documents"))
    return found.withColumn("licenses", F.array_sort(F.array_distinct("notices.license")))
