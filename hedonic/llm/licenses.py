"""License notices in texts, found by MinHash over text windows and checked exactly.

A text is a row of shingles of five words. Windows of four shingles, each sharing its
last with the next, are cut over the whole text, so that every shingle lies in one. A
window's bands are minimum hashes under different seeds, one per band; a window that
holds even one shingle of a template shares a given band with it with a chance of a
quarter, and at least one of ``BANDS`` bands with a chance of over 0.9999. Templates
found this way are compared with the text around the window: the share of the
template's shingles found there must reach ``CONTAINMENT``.

A license has several templates: the ways to name it, the header it asks for in
source files, and passages of its own text, so that a part of the text is found too.
The templates' hashes, which do not grow with the data, are broadcast. Null and empty
texts, and those of fewer than five words, have no notices; so a bare name such as
"MIT License" is none. Rows that share an id are reported together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Notices by name, as they are commonly written.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "gpl-3.0": "under the GNU General Public License, version 3",
    "mit": "Released under the MIT License.",
    "bsd": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
}

# What leads up to the name of a license in a notice.
LEADS = ("licensed under the", "released under the", "distributed under the", "available under the", "published under the",
         "provided under the", "covered by the", "subject to the", "terms of the", "conditions of the")
# Names of two or three words, which make a notice only after one of the leads.
SHORT_NAMES = {
    "apache-2.0": ("Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License", "Apache License v2.0"),
    "mit": ("MIT License", "MIT Licence", "Expat License"),
    "bsd": ("BSD License", "BSD 2-Clause", "BSD 3-Clause", "2-Clause BSD", "3-Clause BSD", "New BSD License",
            "Simplified BSD License", "Modified BSD License", "BSD-2-Clause License", "BSD-3-Clause License"),
    "isc": ("ISC License",),
    "zlib": ("zlib License", "zlib/libpng License"),
    "gpl-2.0": ("GPLv2 License", "GPL-2.0 License", "GNU GPLv2", "GNU GPL v2", "GNU GPL version 2", "GPL version 2"),
    "gpl-3.0": ("GPLv3 License", "GPL-3.0 License", "GNU GPLv3", "GNU GPL v3", "GNU GPL version 3", "GPL version 3"),
    "lgpl-2.1": ("LGPLv2.1 License", "LGPL-2.1 License", "GNU LGPL v2.1", "GNU LGPL version 2.1", "LGPL version 2.1"),
    "lgpl-3.0": ("LGPLv3 License", "LGPL-3.0 License", "GNU LGPLv3", "GNU LGPL v3", "GNU LGPL version 3", "LGPL version 3"),
    "agpl-3.0": ("AGPLv3 License", "AGPL-3.0 License", "GNU AGPLv3", "GNU AGPL v3", "GNU AGPL version 3", "AGPL version 3"),
    "mpl-2.0": ("MPL 2.0", "MPL-2.0 License", "Mozilla Public License 2.0"),
    "epl-2.0": ("Eclipse Public License 2.0", "EPL 2.0"),
    "bsl-1.0": ("Boost Software License",),
}
# Headers and passages. Licenses that differ in one word or number have templates in
# which that word lies in more than a fifth of the shingles; up to eight words must all be there.
PASSAGES = {
    "apache-2.0": (
        "Apache License Version 2.0, January 2004",
        "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable "
        "copyright license to reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and "
        "distribute the Work and such Derivative Works in Source or Object form",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions",
    ),
    "unlicense": ("This is free and unencumbered software released into the public domain",),
    "bsl-1.0": (
        "Distributed under the Boost Software License, Version 1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license",
    ),
    "mpl-2.0": (
        "Mozilla Public License Version 2.0",
        "Mozilla Public License, v. 2.0",
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    "epl-2.0": ("Eclipse Public License v 2.0", "under the Eclipse Public License v2.0", "terms of the Eclipse Public License v2.0"),
    "gfdl": ("copy, distribute and/or modify this document under the terms of the GNU Free Documentation License",
             "under the GNU Free Documentation License"),
    "cc0-1.0": (
        "has waived all copyright and related or neighboring rights to",
        "Creative Commons CC0 1.0 Universal",
        "CC0 1.0 Universal Public Domain Dedication",
        "licensed under CC0 1.0 Universal",
        "Creative Commons Zero v1.0 Universal",
    ),
}
# The GNU licenses by full name, version and the start of the date in their title.
GNU = {
    "gpl-2.0": ("GNU General Public License", "2", "June"),
    "gpl-3.0": ("GNU General Public License", "3", "29"),
    "lgpl-2.0": ("GNU Library General Public License", "2", "June"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1", "February"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3", "29"),
    "agpl-3.0": ("GNU Affero General Public License", "3", "19"),
}
# The Creative Commons licenses by the name that follows "Attribution".
CREATIVE_COMMONS = {"by": "", "by-sa": "-ShareAlike", "by-nc": "-NonCommercial", "by-nd": "-NoDerivatives",
                    "by-nc-sa": "-NonCommercial-ShareAlike", "by-nc-nd": "-NonCommercial-NoDerivatives"}


def _all_templates() -> list[tuple[str, str]]:
    """Name and text of every template."""
    known = [*TEMPLATES.items(), *((name, text) for name, texts in PASSAGES.items() for text in texts)]
    known += [(name, f"{lead} {short}") for name, shorts in SHORT_NAMES.items() for short in shorts for lead in LEADS]
    for name, (title, version, date) in GNU.items():
        known.append((name, f"{title} version {version} {date}"))
        known.append((name, f"under the terms of the {title} as published by the Free Software Foundation, "
                            f"either version {version} of the License"))
        # Lesser, Library and Affero make the name a word longer.
        known += [(name, f"{lead} {title} {v}") for lead in (("under the", "of the") if title.count(" ") == 3 else ("the",))
                  for v in (f"version {version}", f"v{version}", f"v{version}.0", f"{version}.0")]
    for code, rest in CREATIVE_COMMONS.items():
        for version, area in (("4.0", "International"), ("3.0", "Unported"), ("2.0", "Generic"), ("2.5", "Generic")):
            name, title = f"cc-{code}-{version}", f"Creative Commons Attribution{rest}"
            known += [(name, f"{title} {version} {area}"), (name, f"{title} {version} License"),
                      (name, f"a CC {code} {version} license"), (name, f"the CC {code} {version} license")]
            known += [(name, f"{verb} under CC {code} {version}") for verb in ("licensed", "released", "available", "distributed")]
    return list(dict.fromkeys(known))


WORD = r"[\p{L}\p{N}]++(?:[.-][\p{L}\p{N}]++)*+"
WIDTH, WINDOW, STEP = 5, 4, 3
BANDS = 32
CONTAINMENT = 0.8


def _shingles(text: Column) -> Column:
    """Hashes of the runs of five words of a text, in lower case and without punctuation."""
    words = F.array(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))
    return F.transform(words, lambda w: F.when(F.size(w) >= WIDTH, F.transform(
        F.sequence(F.lit(0), F.size(w) - WIDTH), lambda i: F.xxhash64(*[w[i + k] for k in range(WIDTH)]))).otherwise(
        F.array().cast("array<bigint>")))[0]


def _bands(window: Column) -> Column:
    """The least hash of a template's window under the seed of each band."""
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                       lambda band: F.array_min(F.transform(window, lambda s: F.xxhash64(s, band))))


def _templates(spark: SparkSession, templates: list[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """The templates by number, with name and shingles, and the bands of their windows as keys to the numbers."""
    texts = F.array(*[F.struct(F.lit(k).alias("template"), F.lit(name).alias("license"), F.lit(text).alias("text"))
                      for k, (name, text) in enumerate(templates)])
    known = spark.range(1).select(F.inline(texts)).select(
        "template", "license", F.array_distinct(_shingles(F.col("text"))).alias("known")).where("size(known) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("known") - WINDOW + 1, F.lit(1)))
    keys = F.array_distinct(F.flatten(F.transform(starts, lambda i: _bands(F.slice("known", i, WINDOW)))))
    return known, known.select("template", F.explode(keys).alias("key"))


def notices(docs: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """``doc_id``, ``license``, ``containment`` and ``at`` of each notice in ``docs``.

    ``at`` is the first word of the first window that led to the notice.
    """
    known, keys = _templates(docs.sparkSession, list(templates.items()) if templates else _all_templates())
    hashed = docs.select("doc_id", _shingles(F.coalesce("text", F.lit(""))).alias("shingles")).where("size(shingles) > 0")
    # One row per window and band, made and tested within one stage; only those that meet a template go on.
    windows = hashed.withColumn("at", F.explode(F.sequence(F.lit(0), F.size("shingles") - 1, F.lit(STEP))))
    banded = windows.withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))))
    # Past the end of a text, the window's first shingle stands in; it changes no minimum.
    members = [F.coalesce(F.get("shingles", F.col("at") + k), F.get("shingles", "at")) for k in range(WINDOW)]
    met = (banded.withColumn("key", F.least(*[F.xxhash64(member, "band") for member in members]))
           .join(F.broadcast(keys), "key").join(F.broadcast(known), "template"))
    size = F.size("known")
    around = F.slice("shingles", F.greatest(F.col("at") - size, F.lit(0)) + 1, WINDOW + 2 * size)
    shares = met.select("doc_id", "at", "license", (F.size(F.array_intersect("known", around)) / size).alias("containment"))
    return (shares.where(F.col("containment") >= CONTAINMENT)
            .groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.min("at").alias("at")))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices of every document."""
    return notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
