"""Finding licence notices: a sparse n-gram classifier names the family, and a template must agree.

Paragraphs that speak of rights are classified by logistic regression on hashed words and word pairs, with
one class for "none of these". A line that holds a notice by itself is judged by itself, so that a list of
notices keeps them apart; the lines between are judged together, since notices are often wrapped. A family
counts if its probability passes a threshold calibrated on notices kept from training, and if the passage
holds enough of one of the family's own notices. All of it runs in the JVM through DataFrame functions and
Spark's machine learning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"
#: Notices that the GNU licences share but for one word, which alone must tell them apart.
GNU = [*(f"This {thing} is licensed under the GNU {{}}General Public License, version 3" for thing in ("work", "library", "program")),
       "you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation"]
#: Usual wording of licence notices, by SPDX family.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "MIT": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    **{family: [notice.format(kind) for notice in GNU] for family, kind in (("GPL", ""), ("LGPL", "Lesser "), ("AGPL", "Affero "))},
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Use of this source code is governed by a BSD-style license"],
    "CC-BY": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0": ["To the extent possible under law, the author has waived all copyright under CC0 1.0"],
    UNKNOWN: ["All rights reserved", "Copyright by the authors", "The driver must carry a valid license at all times",
              "This work is licensed", "Licensed under the terms agreed with the publisher", "Released under the new management",
              "Permission to enter the building is granted by the office", "The warranty covers parts for two years",
              "Our software licenses are sold by the seat", "A copy of the licence hangs on the wall", "General public, version of the work"],
}
#: Every notice above of a known family has one of these words, so no other line can agree with a template.
CUES = r"(?i)licen[cs]|copyright|permission|redistribut|public license"


def grams(text: Column) -> Column:
    """Distinct words and pairs of neighbouring words, in lower case; numbers and signs separate words."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: F.length(w) > 0)
    pairs = F.transform(F.arrays_zip(words.alias("a"), F.slice(words, 2, 1 << 30).alias("b")),
                        lambda p: F.concat_ws(" ", p["a"], p["b"]))
    return F.array_distinct(F.concat(words, pairs))


def notice_table(spark: SparkSession) -> DataFrame:
    rows = [(family, notice) for family, notices in NOTICES.items() for notice in notices]
    return spark.createDataFrame(rows, "family string, notice string")


def varied_notices(spark: SparkSession, copies: int = 24) -> DataFrame:
    """Each notice ``copies`` times, all but the first with some words missing: ``family``, ``copy``, ``grams``."""
    words = F.split("notice", " ")
    kept = F.filter(words, lambda w, i: (F.col("copy") == 0) | (F.xxhash64(w, i, F.col("copy")) % 8 != 0))
    return (notice_table(spark).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
            .select("family", "copy", grams(F.array_join(kept, " ")).alias("grams")))


def fit_classifier(spark: SparkSession, features: int = 1 << 12) -> tuple[PipelineModel, float]:
    """The classifier, and the probability below which a family is not believed.

    The threshold is the highest probability that a line of no family got for one, among the copies kept
    from training, and 0.5 at least.
    """
    data = varied_notices(spark).coalesce(1)  # a few hundred short rows, whatever the corpus
    index = StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc").fit(data)
    model = Pipeline(stages=[
        index, HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True),
        LogisticRegression(maxIter=60, regParam=1e-3, elasticNetParam=0.2, standardization=False),
        IndexToString(inputCol="prediction", outputCol="found", labels=index.labels),
    ]).fit(data.filter("copy % 4 != 3"))
    tried = model.transform(data.filter("copy % 4 = 3")).select("family", "found", top_probability())
    wrong = tried.filter((F.col("family") == UNKNOWN) & (F.col("found") != UNKNOWN)).agg(F.max("probability")).first()[0]
    return model, max(0.5, wrong or 0.0)


def top_probability() -> Column:
    return F.array_max(vector_to_array("probability")).alias("probability")


def shared_part(notice: Column, found: Column) -> Column:
    """The part of a notice's words and word pairs that is among those found."""
    return F.size(F.array_intersect(notice, found)) / F.size(notice)


def passages(docs: DataFrame, agreement: float) -> DataFrame:
    """What is judged together: ``doc_id``, ``numbers`` of the lines that speak of rights, ``wrapped`` and ``grams``.

    Lines without letters and digits, such as empty ones in a comment, separate paragraphs. A line that agrees
    with any notice is a passage of its own, and so is each run of other lines (``wrapped`` if several).
    """
    every = notice_table(docs.sparkSession).agg(F.collect_list(grams(F.col("notice"))).alias("_notices"))  # a fixed, short list

    def whole(line: Column) -> Column:
        return F.exists(F.array(grams(line)), lambda g: F.exists("_notices", lambda n: shared_part(n, g) >= agreement))

    lines = (docs.filter(F.col("text").rlike(CUES)).select("doc_id", F.split("text", r"\n").alias("_lines")).crossJoin(F.broadcast(every))
             .withColumn("_alone", F.transform("_lines", lambda x: F.when(x.rlike(CUES), whole(x)).otherwise(~x.rlike(r"[\p{L}\p{N}]")))))
    starts = lines.withColumn("_starts", F.filter(
        F.sequence(F.lit(0), F.size("_lines") - 1), lambda i: (i == 0) | F.get("_alone", i) | F.get("_alone", i - 1)))
    parts = F.transform("_starts", lambda at, k: F.struct(at.alias("at"), F.slice(
        "_lines", at + 1, F.coalesce(F.get("_starts", k + 1), F.size("_lines")) - at).alias("lines")))
    numbers = F.filter(F.transform("part.lines", lambda x, i: F.when(x.rlike(CUES), F.col("part.at") + i + 1)), lambda n: n.isNotNull())
    return (starts.select("doc_id", F.explode(parts).alias("part")).select("doc_id", "part", numbers.alias("numbers")).filter(F.size("numbers") > 0)
            .select("doc_id", "numbers", (F.size("part.lines") > 1).alias("wrapped"), grams(F.array_join("part.lines", "\n")).alias("grams")))


def find_licenses(docs: DataFrame, agreement: float = 0.6) -> DataFrame:
    """Licence notices in all documents: ``doc_id``, ``line`` (from 1), ``family``, ``probability``, ``agreement``.

    There is a row for each line that speaks of rights, with the family of the notice it is part of, or
    ``unknown``. ``agreement`` is the largest part of a notice's words and word pairs that the passage has; in
    one of several lines only pairs count, since single words can come from anywhere in it. Null and empty
    texts have no lines.
    """
    model, threshold = fit_classifier(docs.sparkSession)
    # A fixed table of a few notices for each family.
    own = (notice_table(docs.sparkSession).groupBy(F.col("family").alias("found"))
           .agg(F.collect_list(grams(F.col("notice"))).alias("notices")))
    # The model reads the label's column only in training.
    judged = (model.transform(passages(docs, agreement).withColumn("family", F.lit(UNKNOWN)))
              .select("doc_id", "numbers", "wrapped", "grams", "found", top_probability())
              .join(F.broadcast(own), "found"))
    parts = F.transform("notices", lambda n: shared_part(F.filter(n, lambda g: ~F.col("wrapped") | g.contains(" ")), F.col("grams")))
    agrees = judged.withColumn("agreement", F.array_max(parts))
    known = (F.col("found") != UNKNOWN) & (F.col("probability") >= threshold) & (F.col("agreement") >= agreement)
    return agrees.select("doc_id", F.explode("numbers").alias("line"), F.when(known, F.col("found")).otherwise(UNKNOWN).alias("family"),
                         "probability", "agreement")
