"""Licence notices in texts, by a trained classifier of paragraphs.

A logistic regression over the words and pairs of words that licences use tells
their families apart.  It learns from the full texts in ``licence_texts``, by
paragraph and in lines as they are wrapped, from the short notices below, and
from ordinary paragraphs of the corpus.  Every paragraph is classified.

What several families share, such as a disclaimer of warranty, tells none of
them: it is licence text of ``unknown`` family, and so is what the model can't
assign with enough certainty.  How much is enough is read from a quarter of the
paragraphs, judged by a model that hasn't learnt from them.  A likely family is
also named if a text of it confirms it: the paragraph must share most of its
words with that, and exactly the words that tell versions and variants apart.
Null and empty texts have no paragraphs.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.mixing import written
from rillet.sources.tables import read_table

#: Short notices by which texts and programs name their licence, by family.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
    ],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "AGPL-3.0": [
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically designed to ensure cooperation with the community in the case of network server software.",
        "Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently offer all users interacting with it remotely through a computer network an opportunity to receive the Corresponding Source of your version.",
    ],
}
#: Names of licences, which stand in notices of many wordings.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 license", "Apache-2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPL-2.0", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPL-3.0", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1", "LGPL-2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPL-3.0", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPL-3.0", "AGPLv3"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "BSD-3-Clause"],
    "ISC": ["ISC License", "ISC"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0", "MPL-2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "BSL-1.0"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["Creative Commons CC0 1.0 Universal", "CC0 1.0"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License", "CC BY 4.0"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0"],
}
WORDINGS = ["Licensed under the {}.", "Released under the {}.", "Distributed under the terms of the {}.", "This work is licensed under the {}.",
            "This program is free software under the {}.", "License: {}", "You may use this software under {}."]
#: Words that tell versions and variants of a licence apart.
MARKS = ("0 1 2 3 4 v1 v2 v3 gplv2 gplv3 lgplv2 lgplv3 agplv3 gpl lgpl agpl lesser library affero simplified new "
         "nc noncommercial sa sharealike nd noderivatives cc0").split()
#: Lines with any of these may be licence text, so they aren't taken for ordinary ones.
LEGAL = (r"(?i)licen[cs]|copyright|copyleft|creative commons|redistribut|hereby grant|free of charge|warrant(y|ies)|merchantab|liabilit|liable"
         r"|derivative work|source code|binary form|free software|public domain|\b(gnu|[al]?gpl|bsd|mpl|isc|cc0|cc by)\b|\b[al]?gplv?\d|as is\b")
NONE, UNKNOWN = "none", "unknown"
ORDINARY = 4000  # paragraphs of the corpus to learn from, at most
WRAPPED = 12  # words in a line of a wrapped text
ALIKE = 0.6  # the share of common words that confirms a family
RIGHT = 0.95  # of the families named in unseen licence paragraphs are right
ORDINARILY = 0.999  # of unseen ordinary paragraphs don't count as licence text


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), "")


def paragraphs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(doc, paragraph, text)``: the lines of each text, numbered from 0."""
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("doc")
    return docs.select(rest, F.posexplode(F.split(text_col, "\n")).alias("paragraph", "text"))


def licence_paragraphs() -> dict[str, list[str]]:
    """The notices and the paragraphs of the full texts, by family."""
    found = {family: list(texts) for family, texts in NOTICES.items()}
    for family, names in NAMES.items():
        found.setdefault(family, []).extend(w.format(n) for n in names for w in WORDINGS)
    for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        parts = (" ".join(p.split()) for p in re.split(r"\n\s*\n", path.read_text("utf-8")))
        found.setdefault(path.stem, []).extend(p for p in parts if len(p.split()) > 3)
    return found


def training_rows(texts: dict[str, list[str]]) -> list[tuple[str, str]]:
    """``(text, family)`` for each paragraph and, if long, each of its lines;
    what several families have is of unknown family."""
    families: dict[str, set[str]] = {}
    whole: dict[str, str] = {}
    for family, own in texts.items():
        for text in own:
            parts = text.split()
            lines = [" ".join(parts[i:i + WRAPPED]) for i in range(0, len(parts) - WRAPPED // 2, WRAPPED)] if len(parts) > 2 * WRAPPED else []
            for piece in (text, *lines):
                key = " ".join(re.findall("[a-z0-9]+", piece.lower()))
                families.setdefault(key, set()).add(family)
                whole.setdefault(key, piece)
    return [(whole[k], min(f) if len(f) == 1 else UNKNOWN) for k, f in families.items()]


def best_limits(rows: list[tuple[str, str, float, float]]) -> tuple[float, float]:
    """From ``(family, found, certainty, legal)`` of unseen paragraphs: how
    likely a paragraph must be licence text to count as such, and how certain
    its family to be named."""
    plain = sorted(r[3] for r in rows if r[0] == NONE) or [0.0]
    likely = min(0.99, max(0.5, plain[int(ORDINARILY * (len(plain) - 1))]))
    certain, right = 1.0, 0
    named = sorted((-r[2], r[0] == r[1]) for r in rows if r[0] != NONE and r[1] != UNKNOWN)
    for n, (p, own) in enumerate(named, 1):
        right += own
        if right >= RIGHT * n:
            certain = -p
    return likely, certain


def find_licences(docs: DataFrame, text_col: str = "text", seed: int = 0) -> DataFrame:
    """The licence-like paragraphs of ``docs``: the row's other columns in the
    struct ``doc``, the ``paragraph``'s number and ``text``, its ``family``, the
    ``probability`` of that, and whether a text of the family ``confirmed`` it."""
    spark = docs.sparkSession
    texts = licence_paragraphs()
    labels = [NONE, *sorted(texts), UNKNOWN]
    lines = F.split(text_col, "\n")  # one of each text, by a hash of it
    line = F.get(lines, F.pmod(F.xxhash64(F.lit(seed), text_col), F.greatest(F.size(lines), F.lit(1))).cast("int")).alias("text")
    ordinary = (docs.select(line).where(~F.col("text").rlike(LEGAL)).orderBy(F.xxhash64(F.lit(seed), "text"), "text")
                .limit(ORDINARY).withColumn("family", F.lit(NONE)))
    known = spark.createDataFrame(training_rows(texts), "text string, family string")
    place = F.array_position(F.array(*map(F.lit, labels)), F.col("family")).cast("double") - 1
    stages = Pipeline(stages=[
        NGram(n=2, inputCol="words", outputCol="pairs"),
        CountVectorizer(inputCol="words", outputCol="single", vocabSize=1 << 12, minDF=2, binary=True),
        CountVectorizer(inputCol="pairs", outputCol="double", vocabSize=1 << 12, minDF=2, binary=True),
        VectorAssembler(inputCols=["single", "double"], outputCol="features"),
    ])
    training = written(known.union(ordinary).withColumn("words", words(F.col("text"))).withColumn("label", place)
                       .withColumn("aside", F.pmod(F.xxhash64("text"), F.lit(4)) == 0).coalesce(1), "licence-paragraphs")
    pipeline = stages.fit(training.where(F.col("family") != NONE))

    def fit(rows: DataFrame) -> LogisticRegressionModel:
        return LogisticRegression(family="multinomial", regParam=0.0005, maxIter=40).fit(pipeline.transform(rows).select("features", "label"))

    def predict(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
        """Adds the likeliest family ``found``, its ``certainty``, and how likely the text is ``legal``."""
        scored = model.setPredictionCol("").setRawPredictionCol("").transform(pipeline.transform(rows)).select(
            *rows.columns, F.explode(F.array(vector_to_array("probability"))).alias("chances"))  # filters don't compute it again
        rest = F.slice("chances", 2, len(labels) - 1)
        return scored.select(*rows.columns, (1 - F.col("chances")[0]).alias("legal"), F.array_max(rest).alias("certainty"),
                             F.get(F.array(*map(F.lit, labels[1:])), (F.array_position(rest, F.array_max(rest)) - 1).cast("int")).alias("found"))

    unseen = predict(fit(training.where("not aside")), training.where("aside")).select("family", "found", "certainty", "legal")
    likely, certain = best_limits([tuple(r) for r in unseen.collect()])

    templates = spark.createDataFrame([(f, t) for f, own in texts.items() for t in own], "found string, template string").groupBy("found").agg(
        F.collect_set(F.array_distinct(words(F.col("template")))).alias("templates"))
    marks, own = F.array(*map(F.lit, MARKS)), F.array_distinct("words")
    alike = F.exists("templates", lambda t: (
        F.size(F.array_intersect(t, own)) >= ALIKE * F.least(F.size(t), F.greatest(F.size(own), F.lit(1))))
        & (F.array_sort(F.array_intersect(t, marks)) == F.array_sort(F.array_intersect(own, marks))))
    candidates = paragraphs(docs, text_col).where(F.col("text").rlike("[A-Za-z0-9]")).withColumn("words", words(F.col("text")))
    alike = F.coalesce(alike, F.lit(False)) & (F.col("certainty") >= 0.5)
    named = (F.col("found") != UNKNOWN) & ((F.col("certainty") >= certain) | alike)
    return (predict(fit(training), candidates).where(F.col("legal") >= likely).join(F.broadcast(templates), "found", "left").select(
        "doc", "paragraph", "text", F.when(named, F.col("found")).otherwise(UNKNOWN).alias("family"),
        F.col("certainty").alias("probability"), alike.alias("confirmed")))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in the stored documents, one row each."""
    found = find_licences(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "paragraph", "family", "probability", "confirmed", "text")
