"""Find the licence of text files: from their own notices, else from the nearest licence file above them."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.session import cut_lineage

#: Notices, titles and clauses of common licences, by their SPDX identifiers.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-2-Clause", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
                     "the following disclaimer in the documentation and/or other materials provided with the distribution"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("ISC", "Released under the ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
             "held liable for any damages arising from the use of this software"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("BSL-1.0", "Boost Software License - Version 1.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation; either version 3 of the License"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("GFDL-1.2", "GNU Free Documentation License Version 1.2, November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC0-1.0", "Released into the public domain under CC0 1.0"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
]
TEMPLATES += [(spdx, f"SPDX-License-Identifier: {spdx}{ending}") for spdx in dict.fromkeys(s for s, _ in TEMPLATES)
              for ending in (("", "-only", "-or-later") if "GPL" in spdx else ("",))]

#: Clauses that make another licence of one: licence found, clause it must hold too, licence it then is.
CLAUSES = [
    ("BSD-2-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission", "BSD-3-Clause"),
    ("BSD-3-Clause", "All advertising materials mentioning features or use of this software must display the following "
                     "acknowledgement", "BSD-4-Clause"),
]

#: Names without which a text doesn't mean the licence, however close its other words are.
NAMES = set("apache mit bsd isc boost gnu mozilla eclipse cc by by-sa by-nc by-nd creative attribution "
            "attribution-sharealike attribution-noncommercial unencumbered lesser affero".split())
#: Words that make another licence of the one they are added to, or deny it.
QUALIFIERS = set("lesser library affero documentation not never".split())

LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
TERM = re.compile(r"[a-z]+(?:-[a-z0-9]+)*|\d+(?:\.\d+)*")

#: Cosines this close are equal but for rounding.
SAME = 1e-9

NOTICE = T.StructType([T.StructField("license", T.StringType()), T.StructField("similarity", T.DoubleType(), False),
                       T.StructField("line", T.StringType())])


def terms(text: str) -> list[str]:
    """Words and version numbers, lower-cased; versions 2 and 2.0 are the same."""
    return TERM.findall(text.lower().replace(".0", ""))


def _unit(counts: Counter, idf: dict[str, float], unknown: float) -> dict[str, float]:
    vector = {t: n * idf.get(t, unknown) for t, n in counts.items()}
    norm = math.sqrt(sum(v * v for v in vector.values())) or 1.0
    return {t: v / norm for t, v in vector.items()}


def term_weights(files: DataFrame, text: str = "text", rare: float = 0.001) -> tuple[dict[str, float], float]:
    """Inverse document frequency over all files: of each common term, and of all others.

    Terms in at most ``rare`` of the files weigh the same. So weights follow a
    term's share of the files, not their number, and the common terms stay few
    however many files there are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"term": pa.array(found.keys(), pa.string()),
                                               "n": pa.array(found.values(), pa.int64())})

        found: Counter = Counter()
        for batch in batches:
            for t in batch.column(text):
                found.update(set(terms(t.as_py() or "")))
                if len(found) > 1_000_000:
                    yield rows()
                    found.clear()
        yield rows()

    n = files.count()
    seen = files.select(text).mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    least = max(1.0, rare * n)
    common = seen.filter(F.col("n") > least).collect()  # at most 1 / rare times the mean number of terms in a file
    return {r["term"]: math.log((n + 1) / (r["n"] + 1)) + 1 for r in common}, math.log((n + 1) / (least + 1)) + 1


class _Matcher:
    """Finds the run of words in a text that is closest to any template."""

    def __init__(self, templates: list[tuple[str, str]], idf: dict[str, float], unknown: float):
        self.idf, self.unknown = idf, unknown
        split = [terms(x) for _, x in templates]
        self.templates = [(spdx, len(words)) for (spdx, _), words in zip(templates, split)]
        vectors = [_unit(Counter(words), idf, unknown) for words in split]
        told = sorted({t for v in vectors for t in v})
        self.number = {t: i for i, t in enumerate([*told, *(idf.keys() - set(told))])}
        self.weights = np.array([idf.get(t, unknown) for t in self.number] + [unknown])
        self.vectors = np.array([[v.get(t, 0.0) for t in told] + [0.0] for v in vectors])
        # what tells a template from close ones: its names and version, and no word that makes another licence of it
        self.needed = [{t for t in words if t in NAMES or t[0].isdigit() or len(words) == 2} for words in split]
        self.barred = [QUALIFIERS.difference(words) for words in split]
        self.needs = np.array([[t in need for t in told] + [False] for need in self.needed])

    def best(self, content: str, least: float) -> tuple[str | None, float, int]:
        """Licence, cosine and line number of the closest run: as long as the template, or of whole lines.

        Only runs whose words cannot reach ``least`` are passed over. A run
        must hold the template's names and version, and neither it nor the four
        words before it may hold a qualifier that the template lacks. Of
        equally close runs the first counts.
        """
        lines = [terms(line) for line in content.split("\n")]
        words = list(chain.from_iterable(lines))
        spdx, top, place = None, 0.0, 0
        if not words:
            return spdx, top, place
        ids = np.fromiter(map(self.number.get, words, repeat(len(self.number))), np.int64, len(words))
        weight = self.weights[ids]
        told = np.minimum(ids, self.vectors.shape[1] - 1)
        held = np.bincount(told, minlength=self.vectors.shape[1]) > 0
        reach = np.sqrt((self.vectors ** 2 * held).sum(axis=1))  # no run of these words comes closer
        reach[(self.needs & ~held).any(axis=1)] = 0.0
        if reach.max() < least:
            return spdx, top, place
        squares = np.concatenate([[0.0], np.cumsum(weight ** 2)])
        ends = np.cumsum(list(map(len, lines)))
        line_end = np.unique(ends[ends > 0])
        line_start = np.concatenate([[0], line_end[:-1]])
        for k in np.argsort(-reach, kind="stable"):
            if reach[k] < max(least, top - SAME):
                break
            size = self.templates[k][1]
            start = np.arange(max(1, len(words) - size + 1))
            runs = [(start, np.minimum(start + size, len(words))), (line_start, line_end)]
            for more in range(1, len(line_end)):
                a, b = line_start[:-more], line_end[more:]
                short = b - a <= size + 3
                if not short.any():
                    break
                runs.append((a[short], b[short]))
            start, end = (np.concatenate(x) for x in zip(*runs))
            dots = np.concatenate([[0.0], np.cumsum(weight * self.vectors[k][told])])
            # repeated words only lengthen a run's vector, so this is never below its cosine
            bound = (dots[end] - dots[start]) / np.sqrt(squares[end] - squares[start])
            hopeful = np.flatnonzero(bound >= max(least, top - SAME))
            for i in hopeful[np.argsort(-bound[hopeful], kind="stable")]:
                if bound[i] < top - SAME:
                    break
                counts, cosine = Counter(words[start[i]:end[i]]), float(bound[i])
                if not (self.needed[k] <= counts.keys() and self.barred[k].isdisjoint(counts)
                        and self.barred[k].isdisjoint(words[max(0, start[i] - 4):start[i]])):
                    continue
                if len(counts) < end[i] - start[i]:
                    once = squares[end[i]] - squares[start[i]]
                    again = sum((n * n - n) * self.idf.get(t, self.unknown) ** 2 for t, n in counts.items() if n > 1)
                    cosine *= math.sqrt(once / (once + again))
                if cosine >= least and (cosine > top + SAME or cosine > top - SAME and start[i] < place):
                    spdx, top, place = self.templates[k][0], cosine, int(start[i])
        return spdx, min(top, 1.0), int(np.searchsorted(ends, place, side="right"))


def scan_notices(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, text: str = "text",
                 name: str = "notice", least: float = 0.6,
                 clauses: list[tuple[str, str, str]] = CLAUSES) -> DataFrame:
    """Add the best match of each file's words to the licence templates, as a struct column.

    Runs of words and templates are sparse TF-IDF vectors; the closest template
    by cosine counts if it reaches ``least``. Compared are all runs as long as
    the template, wherever they start, as notices stand inside longer lines and
    break over several, and whole lines, as titles are shorter. ``line`` is the
    one in which the match starts. Texts without a notice have similarity 0, as
    have those whose version or names fit no template. ``clauses`` then tell
    licences apart that differ by a clause. Repeated rows each get their notice.
    """
    idf, unknown = term_weights(files, text)
    files = files.drop(name)
    schema = T.StructType([*files.schema.fields, T.StructField(name, NOTICE, False)])
    kind = pa.struct([("license", pa.string()), ("similarity", pa.float64()), ("line", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _Matcher(templates, idf, unknown)
        further = [(base, _Matcher([(then, clause)], idf, unknown)) for base, clause, then in clauses]

        def notice(content: str) -> dict:
            spdx, cosine, line = matcher.best(content, least)
            for base, clause in further:
                if spdx == base:
                    spdx = clause.best(content, least)[0] or spdx
            return {"license": spdx, "similarity": cosine, "line": content.split("\n")[line] if spdx else None}

        for batch in batches:
            yield batch.append_column(name, pa.array([notice(t.as_py() or "") for t in batch.column(text)], kind))

    return files.mapInArrow(scan, schema)


def find_licenses(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """The licence of every file: its own notice, else that of the nearest directory with a licence file.

    Returns ``files`` without the text, with ``notice`` (see
    :func:`scan_notices`), ``license`` and ``license_from``: ``file``,
    ``directory`` or null. A licence file is one named like ``LICENSE`` or
    ``COPYING``; of several in one directory, the closest match counts, then the
    first by name. Inheritance joins each distinct directory with its ancestors
    once, then files with their directory. A null path inherits nothing.
    """
    added = ["_dir", "notice", "license", "license_from"]
    scanned = scan_notices(files.drop(*added), text=text).drop(text)
    folder = F.regexp_replace(F.regexp_replace(path, r"^/+", ""), r"[^/]*$", "")
    scanned = cut_lineage(scanned.withColumn("_dir", folder))
    given = (scanned.filter(F.col(path).rlike(LICENSE_FILE) & F.col("notice")["license"].isNotNull())
             .groupBy(F.col("_dir").alias("_above"))
             .agg(F.min_by(F.col("notice")["license"], F.struct(-F.col("notice")["similarity"], F.col("notice")["license"]))
                  .alias("_license")))
    steps = F.split("_dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps) - 1),
                        lambda n: F.concat(F.array_join(F.slice(steps, F.lit(1), n), "/"), F.when(n > 0, "/").otherwise("")))
    inherited = (scanned.filter("_dir is not null").select("_dir").distinct()
                 .select("_dir", F.explode(above).alias("_above")).join(given, "_above")
                 .groupBy("_dir").agg(F.max_by("_license", F.length("_above")).alias("_inherited")))
    own = F.col("notice")["license"]
    return (scanned.join(inherited, "_dir", "left")
            .withColumn("license", F.coalesce(own, "_inherited"))
            .withColumn("license_from", F.when(own.isNotNull(), "file").when(F.col("_inherited").isNotNull(), "directory"))
            .drop("_dir", "_inherited"))
