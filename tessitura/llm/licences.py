"""Find licence notices in texts and name the licence family.

A logistic regression over single words and word pairs looks at every paragraph. It is trained on varied
copies of known notices, on the same without the words that name the family, as examples of unknown
licences, and on paragraphs of the corpus as examples of everything else. Its confidence is calibrated on
variations it hasn't seen. A family counts only if the paragraph also resembles one of that family's
notices; any other notice is reported as ``unknown``. File headers and licence texts are often wrapped, so
neighbouring lines are also judged together.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessitura.llm.tables import read, saved

# What file headers say of the GNU licences.
GNU_HEADER = ("you can redistribute it and/or modify it under the terms of the gnu {} license as published by the free software "
              "foundation either version {} of the license or at your option any later version")

# Usual notices, file headers and titles of each licence family.
NOTICES = {
    "MIT": ["released under the mit license", "licensed under the mit license",
            "permission is hereby granted free of charge to any person obtaining a copy of this software",
            "use of this source code is governed by an mit-style license that can be found in the license file"],
    "Apache-2.0": ["licensed under the apache license version 2.0", "released under the apache license 2.0",
                   "licenses this file to you under the apache license version 2.0", "apache license version 2.0 january 2004"],
    "BSD": ["released under the bsd license", "licensed under the 3-clause bsd license",
            "redistribution and use in source and binary forms with or without modification are permitted",
            "use of this source code is governed by a bsd-style license that can be found in the license file"],
    "MPL-2.0": ["subject to the terms of the mozilla public license v 2.0", "licensed under the mozilla public license version 2.0"],
    "GPL-2.0": ["this work is licensed under the gnu general public license version 2", "released under the gnu gpl v2",
                GNU_HEADER.format("general public", "2"), "gnu general public license version 2 june 1991"],
    "GPL-3.0": ["this work is licensed under the gnu general public license version 3", "released under the gnu gpl v3",
                GNU_HEADER.format("general public", "3"), "gnu general public license version 3 29 june 2007"],
    "LGPL": ["this library is licensed under the gnu lesser general public license", "released under the gnu lgpl",
             GNU_HEADER.format("lesser general public", "2.1"), GNU_HEADER.format("lesser general public", "3"),
             "gnu lesser general public license version 2.1 february 1999", "gnu lesser general public license version 3 29 june 2007"],
    "AGPL": ["this program is licensed under the gnu affero general public license", "released under the gnu agpl",
             GNU_HEADER.format("affero general public", "3"), "gnu affero general public license version 3 19 november 2007"],
    "CC-BY": ["licensed under cc by 4.0", "this work is licensed under a creative commons attribution 4.0 international license"],
    "CC-BY-SA": ["licensed under cc by-sa 4.0",
                 "this work is licensed under a creative commons attribution-sharealike 4.0 international license"],
    "CC-BY-NC": ["licensed under cc by-nc 4.0",
                 "this work is licensed under a creative commons attribution-noncommercial 4.0 international license"],
    "ISC": ["permission to use copy modify and/or distribute this software for any purpose with or without fee is hereby granted"],
    "Unlicense": ["this is free and unencumbered software released into the public domain"],
    "CC0": ["dedicated to the public domain under cc0 1.0", "released under cc0",
            "dedicated all copyright and related and neighboring rights to this software to the public domain worldwide"],
}
# Names that short notices use, such as "License: MIT" or a tag in a file header. A plain word or two, as plain_words gives them.
SHORT_NAMES = {
    "MIT": ["mit"], "Apache-2.0": ["apache 2.0", "apache-2.0"], "BSD": ["bsd", "bsd-3-clause", "bsd-2-clause"], "MPL-2.0": ["mpl 2.0", "mpl-2.0"],
    "GPL-2.0": ["gpl v2", "gpl-2.0", "gpl-2.0-only", "gpl-2.0-or-later"], "GPL-3.0": ["gpl v3", "gpl-3.0", "gpl-3.0-only", "gpl-3.0-or-later"],
    "LGPL": ["lgpl", "lgpl-3.0", "lgpl-2.1"], "AGPL": ["agpl", "agpl-3.0"], "CC-BY": ["cc-by-4.0"], "CC-BY-SA": ["cc-by-sa-4.0"],
    "CC-BY-NC": ["cc-by-nc-4.0"], "ISC": ["isc"], "Unlicense": ["unlicense"], "CC0": ["cc0", "cc0-1.0"],
}
SHORT_NOTICES = ("spdx-license-identifier {}", "{} license", "license {}", "this project is {} licensed", "released under the terms of the {} license",
                 "licensed under the {}")
for _family, _names in SHORT_NAMES.items():
    NOTICES[_family] += [notice.format(name) for name in _names for notice in SHORT_NOTICES]

# Sentences that speak of licences without being a notice.
OTHER_USES = ["the city council issued a license to the public house", "he lost his driving license after the accident",
              "the restaurant is licensed to sell alcohol", "the company pays a yearly license fee for the software", "a license is required to fish in this lake",
              "she is a licensed teacher and works at this school", "the license plate of the car was found near the river",
              "they applied for a broadcasting license in may", "the project needs a license before it is released to the public",
              "the terms of the license were discussed in the meeting", "poetic license allows the author to bend the rules", "the license expired last year"]
UNKNOWN = "unknown"
CLASSES = [*NOTICES, UNKNOWN, "none"]
FILLERS = "copyright 2024 by the authors all rights reserved please see file for details code data of project is and".split()
VARIATIONS = 40  # of each short notice
OTHER_DOCUMENTS = 300  # whose paragraphs stand for everything that is no notice
SIMILARITY = 0.8
WRAPPED = 40  # characters that a line has at least if its sentence goes on in the next one
SURE = 0.99  # share of unseen variations that must not end up as unknown


def plain_words(paragraph: str) -> list[str]:
    """Words in lower case, without punctuation around them; "licence" is spelt "license" and "gplv3" is two words."""
    text = re.sub(r"gpl[- ]?v\.?(?=\d)", "gpl v", paragraph.lower().replace("licence", "license"))
    return [w for w in (w.strip(".,;:!?()[]<>\"'*#$%&|/-") for w in text.split()) if w]


def _number_grams() -> dict[tuple[str, ...], int]:
    grams: dict[tuple[str, ...], int] = {}
    for notice in (n.split() for notices in [*NOTICES.values(), OTHER_USES] for n in notices):
        for gram in [*zip(notice), *zip(notice, notice[1:])]:
            grams.setdefault(gram, len(grams))
    return grams


GRAMS = _number_grams()


def found_grams(words: list[str]) -> list[int]:
    """Numbers of the known words and word pairs that occur; all others have no weight."""
    return sorted({GRAMS[g] for g in [*zip(words), *zip(words, words[1:])] if g in GRAMS})


def similarity(words: list[str], notice: list[str]) -> float:
    """Share of a notice's words that stand in order around the place where most of them are together."""
    longest = SequenceMatcher(None, notice, words, autojunk=False).find_longest_match()
    near = words[max(0, longest.b - longest.a - 3):longest.b + len(notice) - longest.a + 3]
    return sum(m.size for m in SequenceMatcher(None, notice, near, autojunk=False).get_matching_blocks()) / len(notice)


def variations(seed: int) -> list[tuple[int, list[int]]]:
    """Notices with words added around them and sometimes one left out: class number and grams."""
    rng, rows = random.Random(seed), []
    short = {family: [n for n in notices if n.startswith(("released", "licensed", "this"))] for family, notices in NOTICES.items()}
    families = Counter(w for notices in short.values() for w in {w for n in notices for w in n.split()})
    for family, (name, notices) in enumerate(NOTICES.items()):
        nameless = [" ".join(w for w in n.split() if families[w] > 1) for n in short[name]]
        for label, notice in [*((family, n) for n in notices), *((len(NOTICES), n) for n in nameless)]:
            for _ in range(VARIATIONS * (4 if len(notice.split()) > 8 else 1)):  # there are few long notices
                words = notice.split()
                if len(words) > 8 and rng.random() < 0.3:  # a text that breaks off
                    words = words[:-rng.randrange(1, 4)]
                elif len(words) > 6 and rng.random() < 0.3:
                    del words[rng.randrange(len(words) - 3)]
                words = rng.choices(FILLERS, k=rng.randrange(6)) + words + rng.choices(FILLERS, k=rng.randrange(6))
                rows.append((label, found_grams(words)))
    for sentence in OTHER_USES:
        for _ in range(VARIATIONS):
            words = sentence.split()
            start = rng.randrange(len(words) // 2)
            rows.append((len(CLASSES) - 1, found_grams(words[start:start + rng.randrange(4, 12)])))
    return rows


@dataclass
class Classifier:
    """Weights of each gram and class, and what the calibration found."""
    weights: np.ndarray
    intercept: np.ndarray
    temperature: float = 1.0
    least: float = 0.0

    def probabilities(self, grams: list[int]) -> np.ndarray:
        logits = (self.intercept + self.weights[grams].sum(axis=0)) / self.temperature
        odds = np.exp(logits - logits.max())
        return odds / odds.sum()

    def classify(self, words: list[str]) -> tuple[str, float, float] | None:
        """Family, its probability and the resemblance to its notices; nothing for a text that is no notice."""
        chances = self.probabilities(found_grams(words))
        if chances[-1] >= 0.5:
            return None
        best = int(chances[:len(NOTICES)].argmax())
        alike = [max(similarity(words, n.split()) for n in notices) for notices in NOTICES.values()]
        sure = chances.argmax() == best and chances[best] >= self.least and alike[best] >= max(SIMILARITY, max(alike) - 1e-9)
        return (list(NOTICES)[best] if sure else UNKNOWN), float(chances[best]), alike[best]


def wrapped_lines(text: str) -> Iterator[tuple[int, list[list[str]]]]:
    """Number of the first line, and the words of each line, for all stretches of lines that run on."""
    start, stretch = 0, []
    for number, line in enumerate(text.split("\n")):
        words, line = plain_words(line), line.rstrip()
        if not words and stretch:
            yield start, stretch
            stretch = []
        if words:
            start = start if stretch else number
            stretch.append(words)
            if len(line) < WRAPPED or line.endswith((".", "!", "?")):
                yield start, stretch
                stretch = []
    if stretch:
        yield start, stretch


def find_notices(text: str, model: Classifier) -> Iterator[tuple[int, str, float, float]]:
    """First line, family, probability and resemblance of each notice.

    Lines that run on are one notice if they name a family together. A line that names one alone starts
    anew, so that each line of a list of licences is found.
    """
    for start, lines in wrapped_lines(text):
        alone = [model.classify(words) for words in lines]
        cuts = [0, *(i for i, found in enumerate(alone) if i and found and found[0] != UNKNOWN), len(lines)]
        for first, end in zip(cuts, cuts[1:]):
            together = model.classify([w for words in lines[first:end] for w in words]) if end - first > 1 else None
            if together and together[0] != UNKNOWN:
                yield start + first, *together
            else:
                yield from ((start + i, *alone[i]) for i in range(first, end) if alone[i])


def train(docs: DataFrame) -> Classifier:
    """Fit on variations of the notices and on the paragraphs of a few hundred documents."""
    @F.udf(T.ArrayType(T.ArrayType(T.IntegerType())))
    def paragraph_grams(text):
        # What resembles a notice in the corpus may be one, and says nothing about other text.
        rows = [plain_words(p) for p in (text or "").split("\n")]
        return [found_grams(w) for w in rows if w and not {"license", "licensed", "licence"} & set(w)]

    sparse = F.udf(lambda grams: Vectors.sparse(len(GRAMS), grams, [1.0] * len(grams)), VectorUDT())
    chosen = docs.where("text is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(OTHER_DOCUMENTS)
    some = docs.select("doc_id", "text").join(chosen, "doc_id", "left_semi")  # only ids are sorted, not texts
    others = some.select(F.explode(paragraph_grams("text")).alias("grams")).select(F.lit(len(CLASSES) - 1).alias("label"), "grams")
    known = docs.sparkSession.createDataFrame([*variations(1), (len(CLASSES) - 1, [])], "label int, grams array<int>")
    rows = saved(known.unionByName(others).coalesce(1), "licence-training").select(
        F.col("label").cast("double").alias("label"), sparse("grams").alias("features"))
    model = LogisticRegression(family="multinomial", regParam=3e-4, elasticNetParam=1.0, maxIter=60, standardization=False).fit(rows.coalesce(1))
    fitted = Classifier(model.coefficientMatrix.toArray().T, model.interceptVector.toArray())
    unseen = variations(2)

    def loss(temperature: float) -> float:
        fitted.temperature = temperature
        return -sum(np.log(fitted.probabilities(grams)[family] + 1e-12) for family, grams in unseen)

    fitted.temperature = min(np.geomspace(0.25, 4, 17), key=loss)
    named = [fitted.probabilities(grams)[family] for family, grams in unseen if family < len(NOTICES)]
    fitted.least = float(np.quantile(named, 1 - SURE))
    return fitted


def licence_notices(docs: DataFrame) -> DataFrame:
    """One row for each paragraph that is a licence notice, on one line or wrapped.

    Returns ``doc_id``, the number of the ``paragraph``'s first line in the text from 0, ``licence`` (a family or
    ``unknown``), its ``probability`` and the ``similarity`` to the family's closest notice. Null and empty
    texts have no notices, and each of several equal rows is reported.
    """
    model = train(docs)

    @F.pandas_udf("array<struct<paragraph:int, licence:string, probability:double, similarity:double>>")
    def scan(texts: pd.Series) -> pd.Series:
        names = ("paragraph", "licence", "probability", "similarity")
        return pd.Series([[dict(zip(names, found)) for found in find_notices(text or "", model)] for text in texts], dtype=object)

    return docs.select("doc_id", F.explode(scan("text")).alias("found")).select("doc_id", "found.*")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licence_notices(read(spark, tables_dir, "documents"))
