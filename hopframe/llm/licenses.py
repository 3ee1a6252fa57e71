"""License notices in documents.

MinHash bands over overlapping text windows retrieve the notices a window may contain; exact
containment of word shingles verifies them. A window is at most twice as long as its notice,
so a notice with 0.8 of its shingles present has a resemblance of at least 0.36 to some window
and shares one of the 16 single-hash bands with probability above 0.999. Notices too short for
a shingle are compared whole. Of notices found in overlapping places, the best match stays.
"""

from __future__ import annotations

import pkgutil
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hopframe.llm.text import (code_points, find_words, mix, unicode_tables, with_text_results,
                               word_hashes)

SHINGLE = 5
MIN_CONTAINMENT = 0.8
BANDS = 16


def _header(work: str, license: str, version: str) -> str:
    """The notice that the GNU licenses ask authors to put at the start of each file."""
    return (f"This {work} is free software: you can redistribute it and/or modify it under the "
            f"terms of the GNU {license} as published by the Free Software Foundation, either "
            f"version {version} of the License, or (at your option) any later version.")


# Licenses whose whole text is searched too, as "<name>-text", or "-full" if that name is taken.
TEXTS = ("Apache-2.0", "Artistic-1.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0",
         "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0", "Unlicense")

# Notices that the licenses themselves, or common practice, ask authors to include.
NOTICES = {
    "AGPL-3.0": "under the GNU Affero General Public License, version 3",
    "AGPL-3.0-header": _header("program", "Affero General Public License", "3"),
    "AGPL-3.0-title": "GNU Affero General Public License Version 3, 19 November 2007",
    "All-rights-reserved": "All rights reserved.",
    "Apache-2.0-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you "
                         "may not use this file except in compliance with the License.",
    "Apache-2.0-short": "under the Apache License 2.0",
    "BSD-short": "under the BSD License",
    "BSD-2-Clause-short": "under the BSD 2-Clause License",
    "BSD-3-Clause-short": "under the BSD 3-Clause License",
    "CC-BY-4.0-name": "Creative Commons Attribution 4.0 International",
    "CC-BY-NC-4.0-name": "Creative Commons Attribution-NonCommercial 4.0 International",
    "CC-BY-NC-ND-4.0-name": "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
                            "International",
    "CC-BY-NC-SA-4.0-name": "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
                            "International",
    "CC-BY-ND-4.0-name": "Creative Commons Attribution-NoDerivatives 4.0 International",
    "CC-BY-SA-4.0-name": "Creative Commons Attribution-ShareAlike 4.0 International",
    "GPL": "under the GNU General Public License",
    "GPL-2.0-only": "under the terms of the GNU General Public License version 2 as published "
                    "by the Free Software Foundation",
    "GPL-3.0-only": "under the terms of the GNU General Public License version 3 as published "
                    "by the Free Software Foundation",
    "GPL-2.0-header": _header("program", "General Public License", "2"),
    "GPL-3.0-header": _header("program", "General Public License", "3"),
    "LGPL": "under the GNU Lesser General Public License",
    "LGPL-2.1": "under the GNU Lesser General Public License, version 2.1",
    "LGPL-2.1-header": _header("library", "Lesser General Public License", "2.1"),
    "LGPL-3.0": "under the GNU Lesser General Public License, version 3",
    "LGPL-3.0-header": _header("program", "Lesser General Public License", "3"),
    "MIT-short": "under the MIT License",
    "MPL-2.0-short": "under the Mozilla Public License 2.0",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, "
           "are permitted provided that the following conditions are met",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and "
               "related or neighboring rights to this work",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose "
           "with or without fee is hereby granted",
    "MIT": "Released under the MIT License.",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy "
                "of this software and associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, "
               "v. 2.0.",
}
for _name in TEXTS:
    _key = f"{_name}-full" if f"{_name}-text" in NOTICES else f"{_name}-text"
    NOTICES[_key] = pkgutil.get_data(__package__, f"license_texts/{_name}.txt").decode().strip()

RESULTS = T.StructType([T.StructField("matches", T.ArrayType(T.StructType([
    T.StructField("license", T.StringType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("containment", T.DoubleType())])))])


@dataclass
class Shingles:
    """Hashes of all word shingles of a block of texts, and where each lies."""

    hashes: np.ndarray
    text_of: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def where(self, chosen: np.ndarray) -> Shingles:
        return Shingles(self.hashes[chosen], self.text_of[chosen], self.start[chosen],
                        self.end[chosen])


def read_shingles(texts: list, sizes: tuple[int, ...] = (SHINGLE,)) -> list[Shingles]:
    """Per size, the shingles of neighbouring words (letters and digits, in lower case)."""
    codes, starts = code_points(texts)
    letter, lower = unicode_tables()
    words = find_words(letter[codes] | ((codes >= 48) & (codes <= 57)), starts)
    h = word_hashes(lower[codes], words)
    text_of = words.text_of
    out = []
    for size in sizes:
        n = max(len(h) - size + 1, 0)
        joined = np.zeros(n, np.uint64)
        for k in range(size):
            joined = joined * np.uint64(0x9E3779B97F4A7C15) + h[k:k + n]
        inside = np.flatnonzero(text_of[:n] == text_of[size - 1:size - 1 + n])
        base = starts[text_of[inside]]
        out.append(Shingles(mix(joined[inside]), text_of[inside], words.start[inside] - base,
                            words.end[inside + size - 1] - base))
    return out


def densest(at: np.ndarray, hashes: np.ndarray, window: int, least: float) -> list[
        tuple[int, int, int]]:
    """Disjoint windows with at least ``least`` distinct hashes: first and last hit, and count.

    ``at`` holds the ascending positions of the hits. Of overlapping windows, the one with the
    most distinct hashes stays, and the first of equals.
    """
    stops = np.searchsorted(at, at + window).tolist()
    if not len(at) or len(np.unique(hashes)) < least:
        return []
    inside: dict[int, int] = {}
    keys, distinct, stop = hashes.tolist(), [], 0
    for i, key in enumerate(keys):
        for k in keys[stop:stops[i]]:
            inside[k] = inside.get(k, 0) + 1
        stop = stops[i]
        distinct.append(len(inside))
        inside[key] -= 1
        if not inside[key]:
            del inside[key]
    found, i = [], 0
    while i < len(keys):
        if distinct[i] < least:
            i += 1
            continue
        best = max(range(i, stops[i]), key=distinct.__getitem__)
        found.append((best, stops[best] - 1, distinct[best]))
        i = stops[best]
    return found


class Notices:
    """The shingles of each notice, and its MinHash bands by the length of searched windows."""

    def __init__(self, notices: dict[str, str]):
        self.shingles: dict[str, np.ndarray] = {}
        self.window: dict[str, int] = {}
        self.whole: dict[int, dict[int, str]] = {}
        for name, text in notices.items():
            by_size = read_shingles([text], tuple(range(1, SHINGLE + 1)))
            size = max((k for k, s in enumerate(by_size, 1) if len(s.hashes)), default=0)
            if not size:
                raise ValueError(f"notice without words: {name}")
            if size < SHINGLE:
                self.whole.setdefault(size, {})[int(by_size[size - 1].hashes[0])] = name
            else:
                self.shingles[name] = np.unique(by_size[-1].hashes)
                self.window[name] = 1 << (len(by_size[-1].hashes) - 1).bit_length()
        self.by_window: dict[int, list[str]] = {}
        for name, window in self.window.items():
            self.by_window.setdefault(window, []).append(name)
        self.all = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.shingles.values()]))
        self.marked = np.zeros(1 << 20, bool)
        self.marked[self.all >> np.uint64(44)] = True
        self.lowest = {name: [mix(s ^ np.uint64(band + 1)).min() for band in range(BANDS)]
                       for name, s in self.shingles.items()}

    def near(self, s: Shingles, n_texts: int) -> Shingles:
        """The shingles of the texts that share at least one with a notice."""
        at = np.flatnonzero(self.marked[s.hashes >> np.uint64(44)])
        at = at[np.isin(s.hashes[at], self.all)]
        wanted = np.zeros(n_texts, bool)
        wanted[s.text_of[at]] = True
        return s.where(wanted[s.text_of])

    def candidates(self, s: Shingles) -> dict[str, np.ndarray]:
        """The texts with a window that shares a band with each notice."""
        found: dict[str, list[np.ndarray]] = {}
        for band in range(BANDS):
            lowest = mix(s.hashes ^ np.uint64(band + 1))
            width = 1
            for window in sorted(self.by_window):
                while width < window:
                    # The last windows are shorter; they lie at the end of the block.
                    lowest = np.minimum(lowest, np.append(
                        lowest[width:], np.full(min(width, len(lowest)), ~np.uint64(0))))
                    width *= 2
                names = self.by_window[window]
                at = np.flatnonzero(np.isin(lowest, [self.lowest[n][band] for n in names]))
                for name in names if len(at) else ():
                    texts = s.text_of[at[lowest[at] == self.lowest[name][band]]]
                    if len(texts):
                        found.setdefault(name, []).append(texts)
        return {name: np.unique(np.concatenate(texts)) for name, texts in found.items()}

    def scan(self, texts: list) -> list[list[dict]]:
        """The notices in each text, by position, with the share of shingles present."""
        every, *short = read_shingles(texts, (SHINGLE, *self.whole))
        out: list[list[dict]] = [[] for _ in texts]
        for s, notices in zip(short, self.whole.values()):
            for i in np.flatnonzero(np.isin(s.hashes, np.array(list(notices), np.uint64))):
                out[s.text_of[i]].append({
                    "license": notices[int(s.hashes[i])], "start": int(s.start[i]),
                    "end": int(s.end[i]), "containment": 1.0})
        s = self.near(every, len(texts))
        for name, found in self.candidates(s).items():
            own = self.shingles[name]
            for text in found.tolist():
                low, high = np.searchsorted(s.text_of, [text, text + 1])
                at = low + np.flatnonzero(np.isin(s.hashes[low:high], own))
                for first, last, n in densest(at, s.hashes[at], self.window[name],
                                              MIN_CONTAINMENT * len(own)):
                    out[text].append({
                        "license": name, "start": int(s.start[at[first]]),
                        "end": int(s.end[at[last]]), "containment": n / len(own)})
        return [best_matches(m) for m in out]


def best_matches(matches: list[dict]) -> list[dict]:
    """Of overlapping matches, those with the highest containment, then the longest."""
    kept: list[dict] = []
    for m in sorted(matches, key=lambda m: (-m["containment"], m["start"] - m["end"],
                                            m["license"])):
        if all(m["end"] <= k["start"] or m["start"] >= k["end"] for k in kept):
            kept.append(m)
    return sorted(kept, key=lambda m: m["start"])


@lru_cache(maxsize=4)
def _compiled(notices: tuple) -> Notices:
    return Notices(dict(notices))


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None, text: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``matches``: the license, character offsets and containment of each notice found.

    Whole texts are scanned. Null, empty and short texts have no matches. ``notices`` maps
    license names to notice texts; one of under five words must occur whole. Of overlapping
    notices the best match is given. An input column named matches is replaced.
    """
    wanted = tuple(sorted((notices or NOTICES).items()))

    def make():
        compiled = _compiled(wanted)
        return lambda texts: [compiled.scan(texts)]
    return with_text_results(docs, text, RESULTS, make, keep)
