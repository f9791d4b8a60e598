"""Licences of files, from notices in them and from licence files above them.

Every paragraph and line of a file is compared with known licence notices, and
whole files and passages with whole licence texts, by the cosine of their TF-IDF
vectors.  Word weights come from how many lines of all files have the word.  A
file without a notice inherits the licence of the nearest folder above it that
has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files as package_files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm.tables import stored

#: How notices call each licence, besides its SPDX identifier.
TITLES: dict[str, tuple[str, ...]] = {
    "MIT": ("MIT License",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "ISC": ("ISC License",), "Zlib": ("zlib License",), "Unlicense": ("Unlicense",),
    "NCSA": ("University of Illinois/NCSA Open Source License",), "OFL-1.1": ("SIL Open Font License, Version 1.1",),
    "MPL-1.1": ("Mozilla Public License, version 1.1",), "MPL-2.0": ("Mozilla Public License, v. 2.0",),
    "EPL-1.0": ("Eclipse Public License - v 1.0",), "EPL-2.0": ("Eclipse Public License - v 2.0",),
    "BSL-1.0": ("Boost Software License, Version 1.0",), "Artistic-1.0": ("Artistic License 1.0",),
    "Artistic-2.0": ("Artistic License 2.0",), "CC0-1.0": ("CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal"),
    "GFDL-1.2": ("GNU Free Documentation License, Version 1.2",), "GFDL-1.3": ("GNU Free Documentation License, Version 1.3",),
}
#: GNU licences: name, versions, and the SPDX short name.
_GNU = (("General", ("1", "2", "3"), "GPL"), ("Lesser General", ("2.1", "3"), "LGPL"), ("Library General", ("2",), "LGPL"),
        ("Affero General", ("3",), "AGPL"))
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
       "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
       "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _notices() -> dict[str, tuple[str, ...]]:
    """Wordings of licence notices, with the standard headers of source files."""
    found: dict[str, list[str]] = {}
    for name, titles in TITLES.items():
        found[name] = [f"SPDX-License-Identifier: {name}"]
        for title in titles:
            found[name] += [title, f"Licensed under the {title}.", f"Released under the {title}."]
    for kind, versions, short in _GNU:
        for v in versions:
            name = f"{short}-{v if '.' in v else v + '.0'}"
            title = f"GNU {kind} Public License"
            program = "library" if short == "LGPL" else "program"
            header = (f"This {program} is free software: you can redistribute it and/or modify it under the terms of the"
                      f" {title} as published by the Free Software Foundation")
            found[name] = [
                *(f"SPDX-License-Identifier: {name}{end}" for end in ("", "-only", "-or-later")),
                f"{title} version {v}", f"This work is licensed under the {title}, version {v}.",
                f"{header}, either version {v} of the License, or any later version.",
                f"{header}; either version {v} of the License, or (at your option) any later version.",
                f"{header}, version {v} of the License.",
            ]
    for code, long in _CC.items():
        for v, end in (("4.0", "International"), ("3.0", "Unported"), ("2.0", "Generic")):
            title = f"Creative Commons {long} {v} {end}"
            found[f"CC-{code}-{v}"] = [
                f"SPDX-License-Identifier: CC-{code}-{v}", f"CC {code} {v}", f"Licensed under CC {code} {v}.", title,
                f"{title} Public License", f"This work is licensed under a {title} License.",
            ]
    found["MIT"] += [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the Software without restriction.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation"
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to"
        " permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ]
    found["Apache-2.0"].append(
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance"
        " with the License.")
    found["MPL-2.0"].append(
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.")
    return {name: tuple(dict.fromkeys(notices)) for name, notices in found.items()}


def _texts() -> dict[str, str]:
    """Whole licence texts, from their first term on."""
    found = {}
    for file in sorted(package_files(__package__).joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        paragraphs = re.split(r"\n\s*\n", file.read_text("utf-8").strip())
        while len(paragraphs[0].split()) < 8 or paragraphs[0].lstrip().lower().startswith("copyright"):
            del paragraphs[0]
        found[file.name.removesuffix(".txt")] = "\n\n".join(paragraphs)
    return found


NOTICES, TEXTS = _notices(), _texts()
SIMILARITY = 0.75
#: Names of files whose licence holds for their folder.
LICENCE_FILE = r"(?i)^(?:licen[cs]e|copying|unlicense)(?:[.-][^/]*)?$"
_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


#: A notice that says which licence does not hold.
_DENIED = re.compile(
    r"\b(?:not|never|neither|no longer|isn t|isn't|aren t|aren't)(?: \S+)?"
    r" (?:licensed|licenced|released|distributed|published|covered|available|provided|under)\b"
)
_KNOWN = frozenset(w for t in [*TEXTS.values(), *(n for ns in NOTICES.values() for n in ns)] for w in _words(t))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column(0):
            lines = [x for x in (text.as_py() or "").lower().split("\n") if x]
            counts[""] += len(lines)
            for line in lines:
                counts.update(_KNOWN.intersection(_words(line)))
    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


class NoticeFinder:
    """Compares passages with the licence notices."""

    def __init__(self, lines_with: dict[str, int]):
        lines = lines_with.get("", 0)
        self.weight = {w: math.log((lines + 2) / (lines_with.get(w, 0) + 1)) for w in _KNOWN}
        self.rare = math.log(lines + 2)
        self.notices = [(name, self.vector(n)) for name, notices in NOTICES.items() for n in notices]
        self.texts = [(name, self.vector(t), _words(t)) for name, t in TEXTS.items()]
        self.cues = self.cue_words([v for _, v in self.notices])
        self.text_cues = self.cue_words([v for _, v, _ in self.texts])
        self.with_cue: dict[str, list[tuple[str, dict[str, float]]]] = {
            c: [x for x in self.notices if c in x[1]] for c in self.cues}

    @staticmethod
    def cue_words(vectors: list[dict[str, float]]) -> frozenset[str]:
        """Words of which a passage must have one to be similar enough to any of
        the vectors: what the other words can add up to stays below the limit."""
        cues: set[str] = set()
        for vector in vectors:
            left = sum(x * x for w, x in vector.items() if w not in cues)
            for w, x in sorted(vector.items(), key=lambda i: (-i[1], i[0])):
                if left < SIMILARITY**2 - 1e-9:
                    break
                if w not in cues:
                    cues.add(w)
                    left -= x * x
        return frozenset(cues)

    def vector(self, passage: str | tuple[str, ...]) -> dict[str, float]:
        words = _words(passage) if isinstance(passage, str) else passage
        raw = {w: n * self.weight.get(w, self.rare) for w, n in Counter(words).items()}
        norm = math.sqrt(sum(x * x for x in raw.values())) or 1.0
        return {w: x / norm for w, x in raw.items()}

    def best(self, text: str) -> tuple[float, str | None]:
        """Similarity and name of the licence whose notice or text is most like the
        text or a passage of it; of equal ones the first by name."""
        found: tuple[float, str | None] = (0.0, None)
        lines = [_words(x) for x in text.split("\n")]
        words = [w for ws in lines for w in ws]
        there = set(words)
        if not there.isdisjoint(self.cues):
            passages = {tuple(ws) for ws in lines if not self.cues.isdisjoint(ws)}
            paragraph: list[str] = []
            n = 0
            for ws in [*lines, []]:
                if ws:
                    paragraph, n = paragraph + ws if n else ws, n + 1
                    continue
                if n > 1 and not self.cues.isdisjoint(paragraph):
                    passages.add(tuple(paragraph))
                n = 0
            for passage in passages:
                if _DENIED.search(" ".join(passage)):
                    continue
                vector = self.vector(passage)
                for cue in self.cues.intersection(vector):
                    for name, notice in self.with_cue[cue]:
                        found = self.better(found, name, notice, vector)
        if not there.isdisjoint(self.text_cues):
            for name, whole, of in self.texts:
                if sum(x * x for w, x in whole.items() if w in there) < SIMILARITY**2:
                    continue
                starts = [k for k, w in enumerate(words) if w == of[0] and words[k : k + 3] == of[:3]]
                passages = {tuple(words[k : k + len(of)]) for k in starts}
                if len(of) <= 2 * len(words) <= 4 * len(of):
                    passages.add(tuple(words))
                for passage in passages:
                    found = self.better(found, name, whole, self.vector(passage))
        return found

    @staticmethod
    def better(found: tuple[float, str | None], name: str, known: dict[str, float], vector: dict[str, float]):
        score = round(sum(x * vector.get(w, 0.0) for w, x in known.items()), 12)
        return (score, name) if (-score, name) < (-found[0], found[1] or "") else found


def file_licences(files: DataFrame) -> DataFrame:
    """``path, licence, basis, similarity`` for each row of ``path, text``.

    ``basis`` is ``notice`` for a licence stated in the file itself, ``folder`` for
    one taken from the nearest licence file above, and ``none``.

    * Null and empty texts state nothing, but inherit.
    * A null path inherits nothing.
    * If a folder has several licence files, the most similar counts, then the
      first by name.  Repeated rows are each returned.
    """
    counted = files.select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n"))
    finder = files.sparkSession.sparkContext.broadcast(NoticeFinder(dict(map(tuple, counted.collect()))))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [finder.value.best(t.as_py() or "") for t in batch.column(1)]
            found = [f if f[0] >= SIMILARITY else (None, None) for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[1] for f in found], pa.string()), pa.array([f[0] for f in found], pa.float64())],
                ["path", "licence", "similarity"],
            )

    stated = stored(
        files.select("path", "text").mapInArrow(find, "path string, licence string, similarity double")
        .withColumn("row", F.monotonically_increasing_id()),
        "licence-notices",
    )
    folder = F.regexp_replace("path", "[^/]*$", "")
    folders = (
        stated.where(F.col("licence").isNotNull() & F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE))
        .groupBy(folder.alias("folder"))
        .agg(F.min(F.struct((-F.col("similarity")).alias("order"), "licence"))["licence"].alias("inherited"))
    )
    # All folders above a file: "a/b/", "a/" and "".
    parts = F.split("folder", "/")
    above = F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.when(n > 0, "/").otherwise("")),
    )
    silent = stated.where("licence is null and path is not null").select(folder.alias("folder")).distinct()
    nearest = (
        silent.select(F.col("folder").alias("of"), F.explode(above).alias("folder")).join(folders, "folder")
        .groupBy("of").agg(F.max(F.struct(F.length("folder").alias("depth"), "inherited"))["inherited"].alias("inherited"))
    )
    return stated.join(nearest, F.regexp_replace("path", "[^/]*$", "") == F.col("of"), "left").select(
        "path", F.coalesce("licence", "inherited").alias("licence"),
        F.when(F.col("licence").isNotNull(), "notice").when(F.col("inherited").isNotNull(), "folder").otherwise("none")
        .alias("basis"),
        "similarity",
    )
