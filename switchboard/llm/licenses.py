"""Licences of files, from notices in them or from the nearest directory above that has one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

# How common licences announce themselves: short statements and standard headers.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD-3-Clause", "Licensed under the 3-clause BSD License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-2.1", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License"),
    ("AGPL-3.0", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
)

_KEYWORD = r"(?i)licen[sc]e|permission|redistribut"
_LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)(\.[a-z]+)?$"
_WORDS = r"filter(split(lower({0}), '[^a-z0-9.-]+|[.-]+(?![a-z0-9])|(?<![a-z0-9])[.-]+'), w -> w <> '')"


def template_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(TEMPLATES), "license string, text string")


def _vectors(texts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct word of each text, with its count ``tf``."""
    return texts.select(*keys, F.explode("words").alias("term")).groupBy(*keys, "term").agg(F.count("*").alias("tf"))


def _excerpts(files: DataFrame, shapes: DataFrame, longest: int, least: float) -> DataFrame:
    """The word sequences that may be a notice: ``(path, words)``, each once per file.

    These are the lines with a keyword, and all windows around a keyword that are as
    long as a template.  A cosine is at most the norm of the part of the template
    whose words occur, so a template without enough of them near the keyword has no
    windows there.
    """
    spoken = files.where(F.col("text").rlike(_KEYWORD)).withColumn("words", F.expr(_WORDS.format("text")))
    lines = f"transform(filter(split(text, '\n'), l -> l RLIKE '{_KEYWORD}'), l -> struct(-1 AS at, {_WORDS.format('l')} AS words))"
    near = (f"transform(filter(sequence(0, size(words)), i -> get(words, i) RLIKE '{_KEYWORD}'), i -> struct(least(i, {longest - 1}) AS at, "
            f"slice(words, greatest(i - {longest - 1}, 0) + 1, least(i, {longest - 1}) + {longest}) AS words))")
    shared = "aggregate(t.parts, 0D, (sum, p) -> sum + CASE WHEN array_contains(words, p.term) THEN p.part ELSE 0D END)"
    starts = "sequence(greatest(at - t.length + 1, 0), greatest(least(at, size(words) - t.length), 0))"
    windows = (f"flatten(transform(filter(shapes, t -> {shared} >= {least * least - 1e-9}D), "
               f"t -> transform({starts}, s -> slice(words, s + 1, t.length))))")
    return (spoken.select("path", F.explode(F.expr(f"concat({lines}, {near})")).alias("piece")).select("path", "piece.*")
            .crossJoin(F.broadcast(shapes)).select("path", F.explode(F.expr(f"CASE WHEN at < 0 THEN array(words) ELSE {windows} END")).alias("words"))
            .distinct())


def scan_licenses(files: DataFrame, templates: DataFrame, path_col: str = "path", text_col: str = "text", least: float = 0.7) -> DataFrame:
    """The licence of each file: ``(path, license, score, origin)``, one row per distinct path.

    Every line that speaks of a licence, permission or redistribution is compared
    with the ``templates`` (license, text) by the cosine of their TF-IDF vectors, and
    so are the words around each such keyword, across line breaks, in windows as long
    as the templates.  Words that no template has weigh as much as the rarest.  The
    best excerpt of ``least`` or more names the file's own licence (``origin`` is
    ``notice``).  A file without
    one takes that of the closest directory at or above its own which has a
    licence file with a known licence (``origin`` is that directory, the top one
    being empty).  Otherwise licence, score and origin are null.

    Equal scores go to the first name in the alphabet.  Rows that repeat a path are
    one file with all their lines; rows with a null path are left out, null texts
    have no notice.  Other columns are ignored, and an empty table gives an empty
    result.  The templates are a reference list, small enough to broadcast.
    """
    templates = templates.where("license IS NOT NULL AND text IS NOT NULL").distinct()
    n = templates.count()
    terms = _vectors(templates.select("license", F.sha2(F.concat_ws(" ", "license", "text"), 256).alias("template"), F.expr(_WORDS.format("text")).alias("words")),
                     ["template", "license"])
    idf = terms.groupBy("term").agg(F.expr(f"1 + ln({n + 1}D / (1 + count(DISTINCT template))) AS idf"))
    weighted = terms.join(idf, "term")
    norms = weighted.groupBy("template").agg(F.expr("sqrt(sum(tf * idf * tf * idf)) AS norm"))
    by_term = (weighted.join(norms, "template").groupBy("term", "idf")
               .agg(F.expr("map_from_entries(collect_list(struct(template, tf * idf / norm))) AS weights")))
    known = sorted((row.template, row.license) for row in terms.select("template", "license").distinct().collect())

    files = files.select(F.col(path_col).cast("string").alias("path"), F.col(text_col).cast("string").alias("text")).where("path IS NOT NULL")
    shapes = (weighted.join(norms, "template").groupBy("template")
              .agg(F.expr("int(sum(tf)) AS length"), F.expr("collect_list(struct(term, pow(tf * idf / norm, 2) AS part)) AS parts"))
              .agg(F.expr("collect_list(struct(length, parts)) AS shapes")))
    longest = terms.groupBy("template").agg(F.sum("tf").alias("length")).agg(F.max("length")).first()[0] or 1
    excerpts = _excerpts(files, shapes, longest, least)
    vectors = _vectors(excerpts.withColumn("excerpt", F.xxhash64("words")), ["path", "excerpt"])
    rarest = f"(1 + ln({n + 1}D))"
    dots = [F.expr(f"sum(tf * idf * coalesce(weights['{template}'], 0)) AS t{i}") for i, (template, _) in enumerate(known)]
    scored = vectors.join(F.broadcast(by_term), "term", "left").groupBy("path", "excerpt").agg(
        F.expr(f"sqrt(sum(pow(tf * coalesce(idf, {rarest}), 2))) AS norm"), *dots)
    entries = ", ".join(f"struct(coalesce(t{i}, 0D) / norm AS score, '{license}' AS license)" for i, (_, license) in enumerate(known))
    notices = (scored.select("path", F.expr(f"explode(array({entries})) AS best") if known else F.expr("explode(cast(array() AS array<struct<score: double, license: string>>)) AS best"))
               .where(f"best.score >= {least}").groupBy("path").agg(F.expr("max_by(best, struct(best.score, -ascii(best.license), best.license)) AS best"))
               .selectExpr("path", "best.license AS own", "best.score AS score"))

    folder = r"regexp_replace(path, '(^|/)[^/]*$', '')"
    granted = (notices.where(F.col("path").rlike(_LICENSE_FILE)).selectExpr(f"{folder} AS above", "struct(own, score) AS grant")
               .groupBy("above").agg(F.max("grant").alias("grant")))
    paths = files.select("path").distinct().withColumn("folder", F.expr(folder))
    above = ("concat(array(''), CASE WHEN folder = '' THEN array() ELSE transform(sequence(1, size(split(folder, '/'))), "
             "k -> array_join(slice(split(folder, '/'), 1, k), '/')) END)")
    inherited = (paths.select("folder").distinct().select("folder", F.explode(F.expr(above)).alias("above")).join(granted, "above")
                 .groupBy("folder").agg(F.expr("max_by(struct(above, grant), length(above)) AS up")))
    return (paths.join(notices, "path", "left").join(inherited, "folder", "left")
            .selectExpr("path", "coalesce(own, up.grant.own) AS license", "coalesce(score, up.grant.score) AS score",
                        "CASE WHEN own IS NOT NULL THEN 'notice' ELSE up.above END AS origin"))
