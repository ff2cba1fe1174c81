"""Licence notices in documents, by a trained paragraph classifier.

A multinomial logistic regression on word n-grams names the licence family of a
paragraph, or none. It is trained on the notices below, whole and in parts, and
on ordinary paragraphs. The chance from which a family is believed is set on
ordinary paragraphs that were held out. A family's notices then have to confirm
it: most n-grams of one must stand in the paragraph.

Notices are often wrapped, also behind comment marks. Lines without a notice of
their own are therefore read together with those that follow them.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm import logistic
from gridiron.llm.storage import hashed_sample
from gridiron.sources.tables import read_table

#: Usual notices of each licence family.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "Licensed under the MIT license.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Released under the BSD License.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
    ],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "proprietary": ["All rights reserved."],
}
#: Paragraphs that speak of licences and belong to no family.
OTHERS = [
    "A driving license is issued by the state.", "This version of the work was released in public.", "She was granted permission to use the file.",
    "The license is subject to the following terms.", "The general public was free to copy the source.", "All of them reserved a table.",
    "You may not use this form.", "The software is licensed.", "International rights of the person.", "Version 2.0 is out.", "Under the terms, work is free of charge.",
]
#: Ordinary paragraphs taken from the documents for training, at most, and how many characters of each.
SAMPLE, SAMPLE_CHARS = 4_000, 400
#: Share of a notice's n-grams that has to stand in the paragraph.
CONFIRMED = 0.8

_WORDS = re.compile(r"[^\W_]+(?:\.\d+)?")
_CLASSES = ["", *NOTICES]


def grams(paragraph: str) -> set[str]:
    """Words and pairs of neighbouring words, in lower case."""
    return _pairs(_WORDS.findall(paragraph.lower()))


def _pairs(words: list[str]) -> set[str]:
    return {*words, *map(" ".join, zip(words, words[1:]))}


class Model:
    """Weights over the n-grams of the notices; all other n-grams count for nothing."""

    def __init__(self, ordinary: list[str]):
        rnd = random.Random(0)
        self.notices = [[grams(n) for n in NOTICES.get(c, [])] for c in _CLASSES]
        names = sorted(set().union(*(n for own in self.notices for n in own)))
        self.place = {g: i for i, g in enumerate(names)}
        self.words = {g for g in names if " " not in g}
        self.longest = max(len(_WORDS.findall(n)) for own in NOTICES.values() for n in own)
        held_out, examples = ordinary[::4], [(0, p) for i, p in enumerate(ordinary) if i % 4] + [(0, p) for p in OTHERS] * 20
        for c, family in enumerate(_CLASSES[1:], 1):
            for notice in NOTICES[family]:
                for _ in range(40):  # as it stands, or among other words
                    before, after = (rnd.choice([*ordinary, ""])[: rnd.randrange(60)] for _ in range(2))
                    examples.append((c, f"{before} {notice} {after}"))
        rows = np.stack([self.row(grams(p)) for _, p in examples])
        self.weights = logistic.fit(rows, np.eye(len(_CLASSES))[[c for c, _ in examples]])
        wrong = [1 - logistic.predict(self.row(grams(p))[None], self.weights)[0, 0] for p in [*held_out, *OTHERS]]
        self.least = max(0.5, float(np.quantile(wrong, 0.999)))

    def row(self, found: set[str]) -> np.ndarray:
        out = np.zeros(len(self.place), np.float32)
        out[[self.place[g] for g in found if g in self.place]] = 1
        return out

    def family(self, found: set[str]) -> tuple[str, float] | None:
        """Licence family of a paragraph with the n-grams ``found`` and its chance, or None."""
        if len(self.words & found) < 2:
            return None  # every notice has more of these words
        chances = logistic.predict(self.row(found)[None], self.weights)[0]
        best = int(chances[1:].argmax()) + 1
        if chances[best] < self.least or not any(len(n & found) >= CONFIRMED * len(n) for n in self.notices[best]):
            return None
        return _CLASSES[best], float(chances[best])

    def notices_in(self, text: str) -> Iterator[tuple[int, str, float]]:
        """Line, licence family and chance of each notice, which may run on over adjoining lines."""
        lines = [_WORDS.findall(line.lower()) for line in text.split("\n")]
        found = [_pairs(words) for words in lines]
        single = [self.family(own) for own in found]
        known = [own & self.place.keys() for own in found]
        i = 0
        while i < len(lines):
            if single[i]:
                yield i, *single[i]
            elif wrapped := self._wrapped(i, lines, known, single):
                end, family = wrapped
                while i + 1 < end and (later := self._wrapped(i + 1, lines, known, single)) and later[1][0] == family[0]:
                    i, (end, family) = i + 1, later  # the lines before do not belong to it
                yield i, *family
                i = end
            i += 1

    def _wrapped(self, start: int, lines: list[list[str]], known: list[set[str]], single: list) -> tuple[int, tuple[str, float]] | None:
        """Last line and family of the notice that runs on from line ``start``, or None."""
        if not known[start]:
            return None
        together, n_words, end = set(known[start]), 0, start + 1
        while end < len(lines) and lines[end] and not single[end] and n_words < 2 * self.longest:
            together |= known[end]
            if (pair := f"{lines[end - 1][-1]} {lines[end][0]}") in self.place:
                together.add(pair)
            if any(len(n & together) >= CONFIRMED * len(n) for own in self.notices for n in own) and (family := self.family(together)):
                return end, family
            n_words += len(lines[end])
            end += 1
        return None


def licence_notices(docs: DataFrame) -> DataFrame:
    """Licence notices in ``docs`` (``doc_id``, ``text``); other columns are ignored.

    One row per notice: ``doc_id``, ``paragraph`` (the line it starts in, from
    0), ``licence`` and ``chance``. Repeated rows are reported each time.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    ordinary = hashed_sample(docs.select("doc_id", F.substring("text", 1, SAMPLE_CHARS).alias("t")), "doc_id", SAMPLE).collect()
    lines = [max(r.t.split("\n"), key=len) for r in ordinary]
    sure = [n for own in NOTICES.values() for n in own]
    model = Model([x for x in lines if not any(n in x for n in sure)])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                rows += [(doc_id, *notice) for notice in model.notices_in(text.as_py())]
            columns = list(zip(*rows)) or [[]] * 4
            types = [pa.int64(), pa.int32(), pa.string(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "paragraph", "licence", "chance"])

    return docs.mapInArrow(scan, "doc_id bigint, paragraph int, licence string, chance double")


def run_licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licence_notices(read_table(spark, tables_dir, "documents"))
