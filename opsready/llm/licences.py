"""Licence notices in documents, by a trained classifier of paragraphs.

A multinomial logistic regression over words and word pairs, with an L1 penalty, tells
the families in ``NOTICES`` from each other and from other text.  The class ``unknown``
is one of its classes, trained on sentences that speak of licences without granting one
and on notices of other licences.  A prediction stands if it is probable enough and most
of one of the family's notices is there; how probable is found on notices kept out of training.

A paragraph may wrap a notice over lines, hold several, or bury one in other text.  It is
therefore judged as a whole, by line and by sentence, and has every family that one of these shows.

All steps are DataFrame and SQL functions.  Only paragraphs with a word that every notice
has some form of are scored; without one, a paragraph has no licence.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"
# Usual wordings by family: full headers and short forms.
NOTICES = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0.", "Distributed under the terms of the Apache License 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. The ASF licenses this file to you under the Apache License, Version 2.0",
        "Apache License Version 2.0", "Apache License 2.0", "SPDX-License-Identifier: Apache-2.0", "License: Apache-2.0", "License: Apache 2.0"),
    "mit": (
        "Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "MIT License", "The MIT License (MIT)", "Licensed under the MIT license.", "SPDX-License-Identifier: MIT", "License: MIT"),
    "gpl-3.0": (
        "This work is licensed under the GNU General Public License, version 3.", "Free software under the terms of the GNU GPL license, version 3 or later.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version.",
        "GNU General Public License version 3", "GNU General Public License v3.0", "Licensed under the GPLv3 license.",
        "SPDX-License-Identifier: GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-or-later", "SPDX-License-Identifier: GPL-3.0", "License: GPL-3.0", "License: GPLv3"),
    "lgpl-3.0": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 3 of the License, or (at your option) any later version.",
        "This work is licensed under the GNU Lesser General Public License, version 3.", "GNU Lesser General Public License version 3", "GNU Lesser General Public License v3.0",
        "Licensed under the LGPLv3 license.", "SPDX-License-Identifier: LGPL-3.0-only", "SPDX-License-Identifier: LGPL-3.0-or-later", "License: LGPL-3.0", "License: LGPLv3"),
    "agpl-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version.",
        "This work is licensed under the GNU Affero General Public License, version 3.", "GNU Affero General Public License version 3", "GNU Affero General Public License v3.0",
        "Licensed under the AGPLv3 license.", "SPDX-License-Identifier: AGPL-3.0-only", "SPDX-License-Identifier: AGPL-3.0-or-later", "License: AGPL-3.0", "License: AGPLv3"),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "ISC License", "The ISC License (ISC)", "Released under the ISC License.", "Licensed under the ISC license.", "SPDX-License-Identifier: ISC", "License: ISC"),
    "bsd-3-clause": (
        "Released under the BSD 3-Clause License.", "Redistribution and use in source and binary forms are permitted under the BSD license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        "BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause", "License: BSD-3-Clause", "License: BSD 3-Clause"),
    "cc-by-nc-4.0": (
        "Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Creative Commons Attribution-NonCommercial 4.0 International", "SPDX-License-Identifier: CC-BY-NC-4.0", "License: CC-BY-NC-4.0", "License: CC BY-NC 4.0"),
    "cc-by-4.0": (
        "Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Creative Commons Attribution 4.0 International", "SPDX-License-Identifier: CC-BY-4.0", "License: CC-BY-4.0", "License: CC BY 4.0"),
    UNKNOWN: (
        "The driver had to show a license.", "Our license expired last year.", "A licence fee is due for every seat.", "The terms of the license are under review.",
        "He was licensed to practise medicine.", "All rights reserved, no license is granted.", "Ask the office for permission.", "This version of the work was released in spring.",
        "This work is licensed under the GNU General Public License, version 2.", "This library is free software under the terms of the GNU Lesser General Public License, version 2.1.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", "Licensed under CC BY-ND 4.0.",
        "SPDX-License-Identifier: MPL-2.0", "License: proprietary",
        "This module is not released under the MIT License.", "These files are not licensed under the Apache License, Version 2.0.", "The fonts are not released under the BSD 3-Clause License.",
        "The manual is not licensed under the GNU General Public License, version 3.", "The logo is not licensed under CC BY 4.0."),
}
SIGNAL = r"(?i)licen[cs]e|permission\W+is\W+hereby|permission\W+to\W+use|redistribution\W+and\W+use|neither\W+the\W+name|creative\W+commons\W+attribution"
# A line without letters and digits, as between paragraphs of a comment, is blank.
BLANK_LINE = r"\n[^\p{L}\p{N}\n]*\n"
LEAST_OVERLAP = 0.75


@dataclass(frozen=True)
class Classifier:
    """The trained stages, and the least probability at which a family is believed."""

    stages: PipelineModel
    least_probability: float


def _words(text: str) -> Column:
    """Lower-case words; a point or hyphen inside a word belongs to it."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def fit(spark: SparkSession) -> Classifier:
    """Train on the notices: whole, and with other words before or after them.

    The least probability is the one that decides most notices rightly when each half of them is
    judged by a model of the other half."""
    others = ("", "see the notice below", "the project and its documentation", "all other files")
    rows = [(label, k % 2, f"{before} {notice} {after}") for label, notices in enumerate(NOTICES.values()) for k, notice in enumerate(notices) for before in others for after in others]
    data = spark.createDataFrame(rows, "label int, half int, sentence string").coalesce(1).withColumn("words", _words("sentence")).cache()
    stages = Pipeline(stages=[
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, array_union(words, pairs) AS terms FROM __THIS__"),
        CountVectorizer(binary=True, inputCol="terms", outputCol="features"),
        LogisticRegression(family="multinomial", regParam=0.001, elasticNetParam=0.9, maxIter=60),
    ])
    judged = []
    for half in range(2):
        kept_out = stages.fit(data.where(F.col("half") != half)).transform(data.where(F.col("half") == half))
        judged += kept_out.select("label", "prediction", F.array_max(vector_to_array("probability"))).collect()
    label, predicted, p = np.array(judged).T
    unknown = list(NOTICES).index(UNKNOWN)
    right = [np.where(p >= least, predicted == label, label == unknown).sum() for least in np.sort(p)]
    model = Classifier(stages.fit(data), float(np.sort(p)[np.argmax(right)]))
    data.unpersist()
    return model


def licence_notices(docs: DataFrame, model: Classifier) -> DataFrame:
    """Licences in the paragraphs of ``docs`` (doc_id, text): doc_id, position, sentence, family, probability, overlap.

    ``position`` counts a document's paragraphs from 0, and ``sentence`` is the shortest part that shows the family.
    A paragraph has a row for each family in it.  One that speaks of licences but shows no known family, or none
    that its notices confirm, has the family unknown.  Null and empty texts have none."""
    paragraphs = docs.select("doc_id", F.posexplode(F.split("text", BLANK_LINE)).alias("position", "paragraph")).where(F.col("paragraph").rlike(SIGNAL))
    # Lines are joined without the marks that a comment starts them with.
    joined = F.trim(F.regexp_replace("paragraph", r"\s*\n[\s#*/;%]*", " "))
    pieces = F.filter(F.concat(F.split("paragraph", "\n"), F.split(joined, r"(?<=[.!?])\s+")), lambda piece: piece.rlike(SIGNAL))
    parts = paragraphs.withColumn("key", F.monotonically_increasing_id()).select("key", "doc_id", "position", F.explode(F.array_distinct(F.concat(F.array(joined), pieces))).alias("sentence"))
    scored = model.stages.transform(parts.withColumn("words", _words("sentence"))).withColumn("probability", F.array_max(vector_to_array("probability")))
    overlap = F.lit(0.0)
    for number, family in enumerate(NOTICES):
        if family != UNKNOWN:
            overlap = F.when(F.col("prediction") == number, F.greatest(*map(_share, NOTICES[family]))).otherwise(overlap)
    scored = scored.withColumn("overlap", overlap)
    confirmed = (F.col("probability") >= model.least_probability) & (F.col("overlap") >= LEAST_OVERLAP)
    scored = scored.withColumn("family", F.when(confirmed, F.element_at(F.array(*map(F.lit, NOTICES)), F.col("prediction").cast("int") + 1)).otherwise(UNKNOWN))
    shown = F.min_by(F.struct("sentence", "family", "probability", "overlap"), F.struct(F.length("sentence"), "sentence")).alias("shown")
    families = scored.groupBy("key", "doc_id", "position", "family").agg(shown).groupBy("key", "doc_id", "position").agg(F.collect_list("shown").alias("all"))
    known = F.filter("all", lambda each: each["family"] != UNKNOWN)
    return families.select("doc_id", "position", F.inline(F.when(F.size(known) > 0, known).otherwise(F.col("all"))))


def _share(notice: str) -> Column:
    """Share of the notice's word pairs that are there; none if one of its numbers, such as the version, is not."""
    words = re.findall(r"[^\W_]+(?:[.-][^\W_]+)*", notice.lower())
    pairs = sorted({f"{a} {b}" for a, b in zip(words, words[1:])})
    numbers = [word for word in words if re.search(r"\d", word)]
    share = F.size(F.array_intersect("pairs", F.split(F.lit("|".join(pairs)), r"\|"))) / len(pairs)
    return F.when(F.forall(F.array(*map(F.lit, numbers)), lambda n: F.array_contains("words", n)), share).otherwise(0.0) if numbers else share


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences in the paragraphs of all documents: doc_id, position, sentence, family, probability, overlap."""
    return licence_notices(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), fit(spark))
