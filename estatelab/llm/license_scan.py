"""License notices in texts, found by MinHash over overlapping windows.

A notice is a template of words.  Texts are cut into windows at least twice as long as
the template, overlapping by half, so every occurrence lies whole in some window.  Each
of 64 bands holds one MinHash value of the window's five-word shingles; a window whose
value equals the template's in any band is a candidate.  A template fills an eighth of
its window or more, so one that is present is missed with a chance of (7/8)^64, or two in
ten thousand.  A candidate counts if the window holds four fifths of the template's
shingles.

Templates are the full license texts in the folder `licenses`, notices that authors put
into files, and the usual ways to name a license and its version.  Wordings of under five
words are not found.  Words that
fit two licenses count for the one that more of them fit.
"""

from __future__ import annotations

import os
import pkgutil
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.llm.words import ALPHANUMERIC, column_words, mix, row_sequence, slices
from estatelab.session import ship_package

SHINGLE = 5
CONTAINMENT = 0.8
BANDS = 64
SMALLEST_STEP = 4  # shingles between window starts for the shortest templates

# Notices that authors put into files and pages, by license.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met:"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("AGPL-3.0", "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically "
                 "designed to ensure cooperation with the community in the case of network server software."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
]

FULL_TEXTS = ["Apache-2.0", "Artistic-1.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC0-1.0", "GFDL-1.2", "GFDL-1.3", "GPL-1.0", "GPL-2.0", "GPL-3.0", "ISC",
              "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-1.1", "MPL-2.0", "Unlicense", "Zlib"]

# Names that follow "licensed under the" and the like.
NAMES = {
    "Apache-2.0": ["Apache License 2.0", "Apache License Version 2.0", "Apache License v2.0", "Apache License v2", "Apache 2.0 License", "Apache 2 License", "Apache 2.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero", "Creative Commons CC0", "CC0 License"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License Version 1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License Version 2.0", "Eclipse Public License v 2.0", "EPL 2.0"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License", "MIT/X11 License", "Expat License"],
    "MPL": ["Mozilla Public License"],
    "Unlicense": ["Unlicense License"],
    "Zlib": ["zlib License", "zlib/libpng License"],
}
GNU = {"GPL": ("General", ["1.0", "2.0", "3.0"]), "LGPL": ("Lesser General", ["2.1", "3.0"]), "AGPL": ("Affero General", ["3.0"])}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution ShareAlike", "BY-NC": "Attribution NonCommercial", "BY-ND": "Attribution NoDerivatives",
                    "BY-NC-SA": "Attribution NonCommercial ShareAlike", "BY-NC-ND": "Attribution NonCommercial NoDerivatives"}
VERBS = ["licensed", "released", "distributed", "available", "published", "provided", "shared", "offered", "sourced", "is", "are"]


def _versions(name: str, version: str) -> list[str]:
    """A license name with its version, as authors write it."""
    short = version.removesuffix(".0")
    return [f"{name}{between}{number}" for number in dict.fromkeys((version, short)) for between in (" ", " v", " version ", " v. ")]


def _wordings() -> Iterator[tuple[str, str]]:
    """The usual statements that something is under a license."""
    names = {license: list(known) for license, known in NAMES.items()}
    for version in ("1.1", "2.0"):
        names[f"MPL-{version}"] = _versions("Mozilla Public License", version) + _versions("MPL", version)
    for short, (kind, versions) in GNU.items():
        long = [f"GNU {kind} Public License", f"{kind} Public License"]
        names[short] = [*long, f"GNU {short}", f"{short} license", short]
        for version in versions:
            number = version.removesuffix(".0")
            names[f"{short}-{version}"] = [w for name in (*long, f"GNU {short}", short) for w in _versions(name, version)] + [
                f"{gnu}{short}v{n}{after}" for gnu in ("", "GNU ") for n in (number, version) for after in ("", " license")]
            for name in long[:1]:
                yield f"{short}-{version}", f"under the terms of version {number} of the {name}"
                yield f"{short}-{version}", f"under the terms of the {name} as published by the Free Software Foundation, either version {number}"
    for short, long in CREATIVE_COMMONS.items():
        for version in ("2.0", "2.5", "3.0", "4.0"):
            license = f"CC-{short}-{version}"
            names[license] = [f"CC {short} {version}", f"Creative Commons {long} {version}", f"Creative Commons {long} License {version}",
                              f"Creative Commons {long.replace('NoDerivatives', 'NoDerivs')} {version}", f"Creative Commons {short} {version}"]
            yield license, f"creativecommons.org/licenses/{short}/{version}"
    for license, known in names.items():
        yield license, f"SPDX-License-Identifier: {license}"
        for name in dict.fromkeys(known):
            yield license, f"under the terms of the {name}"
            for article in ("the ", "a ", "an ", ""):
                yield license, f"under {article}{name}"
                for verb in VERBS:
                    yield license, f"{verb} under {article}{name}"


def known_notices() -> list[tuple[str, str]]:
    """All templates: notices, full texts and wordings; of wordings only the shortest that reach five words."""
    full = [(name, pkgutil.get_data(__package__, os.path.join("licenses", f"{name}.txt")).decode()) for name in FULL_TEXTS]
    # The Affero license has the same terms under its own name.
    affero = dict(full)["GPL-3.0"].replace("GNU General Public", "GNU Affero General Public").replace("GNU GENERAL PUBLIC", "GNU AFFERO GENERAL PUBLIC")
    wordings = list(_wordings())
    counts = column_words(pa.array([text for _, text in wordings]), ALPHANUMERIC).counts()
    usual = {wording for wording, n in zip(wordings, counts) if n >= SHINGLE}
    shortest = [(name, text) for name, text in sorted(usual) if (name, text.partition(" ")[2]) not in usual]
    return [*NOTICES, *full, ("AGPL-3.0", affero), *shortest]

_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 62, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of every five consecutive words."""
    out = words[:len(words) - SHINGLE + 1].copy() if len(words) >= SHINGLE else words[:0]
    for k in range(1, SHINGLE):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(out)])
    return out


def _minhash(shingles: np.ndarray, starts: np.ndarray, band: int) -> np.ndarray:
    """The least hash of each stretch of shingles, by a band's own hash function."""
    return np.minimum.reduceat(((shingles * _FACTORS[band]) ^ (shingles >> np.uint64(29))) * _FACTORS[band - 1], starts)


class Templates:
    """Notices as shingle sets, grouped by the length of the windows they are sought in."""

    def __init__(self, notices: list[tuple[str, str]]) -> None:
        self.names = [name for name, _ in notices]
        words = column_words(pa.array([text for _, text in notices], pa.string()), ALPHANUMERIC)
        self.sets = [np.unique(_shingles(words.hashes[a:b])) for a, b in zip(words.rows[:-1], words.rows[1:])]
        if not all(map(len, self.sets)):
            raise ValueError(f"a license notice needs at least {SHINGLE} words")
        # A notice that ends with a version is only there if the version is.
        self.needed = [_shingles(words.hashes[b - SHINGLE:b]) if text.rstrip(".")[-1].isdigit() else shingles[:0]
                       for (_, text), b, shingles in zip(notices, words.rows[1:], self.sets)]
        self.by_step: dict[int, list[int]] = {}
        for k, shingles in enumerate(self.sets):
            step = SMALLEST_STEP
            while step < len(shingles):
                step *= 4
            self.by_step.setdefault(step, []).append(k)
        starts = np.cumsum([0, *map(len, self.sets[:-1])])
        values = np.column_stack([_minhash(np.concatenate(self.sets), starts, band) for band in range(BANDS)])
        self.lookups = {step: [Lookup(values[chosen, band], np.array(chosen)) for band in range(BANDS)] for step, chosen in sorted(self.by_step.items())}


class Lookup:
    """Finds which windows have the MinHash value of which templates."""

    def __init__(self, values: np.ndarray, numbers: np.ndarray) -> None:
        order = np.argsort(values, kind="stable")
        self.values, self.numbers = values[order], numbers[order]
        self.low = np.unique(values & np.uint64(0xFFFF)).astype(np.uint16)

    def __call__(self, least: np.ndarray) -> Iterator[tuple[int, int]]:
        there = np.zeros(1 << 16, bool)
        there[self.low] = True
        some = np.flatnonzero(there[least.astype(np.uint16)])
        first, end = (np.searchsorted(self.values, least[some], side) for side in ("left", "right"))
        for k in np.flatnonzero(end > first):
            yield from ((int(some[k]), int(n)) for n in self.numbers[first[k]:end[k]])


def _find(templates: Templates, column: pa.Array) -> list[list[dict]]:
    """For each text, the notices found and the words between which they stand."""
    found: list[dict[str, dict]] = [{} for _ in range(len(column))]
    best: list[dict[str, tuple[float, int]]] = [{} for _ in found]
    words = column_words(column, ALPHANUMERIC)
    shingles = _shingles(words.hashes)
    # Shingles that run on into the next text belong to no window.
    counts = np.maximum(words.counts() - SHINGLE + 1, 0)
    place = row_sequence(counts)
    row = np.repeat(np.arange(len(counts)), counts)
    shingles = shingles[words.rows[:-1][row] + place] if len(shingles) else shingles
    if not len(shingles):
        return [[] for _ in found]
    first_of = np.cumsum(counts) - counts
    candidates: dict[int, set[tuple[int, int]]] = {step: set() for step in templates.lookups}
    starts = {step: np.flatnonzero(place % step == 0) for step in templates.lookups}
    last = {step: np.append(row[at][1:] != row[at][:-1], True) for step, at in starts.items()}
    for band in range(BANDS):
        least, at = None, None
        for step, lookups in templates.lookups.items():
            # Longer steps are made of shorter ones.
            least = _minhash(shingles, starts[step], band) if least is None else np.minimum.reduceat(least, np.searchsorted(at, starts[step]))
            at = starts[step]
            after = np.where(last[step], least, np.append(least[1:], least[-1]))
            candidates[step].update(lookups[band](np.minimum(least, after)))
    for step, pairs in candidates.items():
        for window, k in sorted(pairs):
            low = int(starts[step][window])
            text = int(row[low])
            high = int(min(low + 2 * step, first_of[text] + counts[text]))
            there = np.isin(shingles[low:high], templates.sets[k])
            share = len(np.unique(shingles[low:high][there])) / len(templates.sets[k])
            name, size = templates.names[k], len(templates.sets[k])
            if share >= CONTAINMENT and np.isin(templates.needed[k], shingles[low:high]).all() and (share, size) > best[text].get(name, (0, 0)):
                hits = np.flatnonzero(there) + low - int(first_of[text])
                best[text][name] = share, size
                found[text][name] = {"license": name, "first": int(hits[0]), "end": int(hits[-1]) + SHINGLE, "containment": share}
    return [[f[name] for name in sorted(f) if not _told_better(f[name], f.values(), b)] for f, b in zip(found, best)]


def _told_better(own: dict, others: Iterable[dict], best: dict[str, tuple[float, int]]) -> bool:
    """Whether the same words name the license's version, or are more of another license."""
    matched = lambda hit: round(best[hit["license"]][0] * best[hit["license"]][1])
    for other in others:
        if other["first"] < own["end"] and own["first"] < other["end"]:
            if other["license"].startswith(own["license"] + "-"):
                return True
            if matched(other) > matched(own) and not own["license"].startswith(other["license"] + "-"):
                return True
    return False


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: id and licenses, an array of (license, first, end, containment).

    first and end are word numbers around the best occurrence of each license.  Texts that are
    null, empty or under five words hold none.  Rows that share an id are scanned one by one.
    """
    ship_package(docs.sparkSession)
    templates = Templates(known_notices() if notices is None else notices)
    kind = pa.list_(pa.struct([("license", pa.string()), ("first", pa.int32()), ("end", pa.int32()), ("containment", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(_find(templates, batch.column("text")), kind)], ["id", "licenses"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(scan, "id long, licenses array<struct<license:string,first:int,end:int,containment:double>>").withColumnRenamed("id", id_column)


def scan_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices in all documents."""
    return scan_licenses(spark.read.parquet(f"{source_dir}/documents.parquet"))
