"""Licences of files with built-in Spark functions only.

The comments at the top of a file, its paragraphs and lines, and licence files as a whole are
compared with licence texts and notices by the cosine of their sparse TF-IDF vectors.  A file
without a notice of its own inherits the licence of the nearest directory above it that has a
licence file.
"""

from __future__ import annotations

from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelwise.llm.staging import stage

SIMILAR = 0.6
#: Long legal texts share much of their wording, so a whole licence has to be closer.
SIMILAR_TEXT = 0.85
_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU {kind}General Public License as published by the Free Software Foundation, either version "
        "{version} of the License, or (at your option) any later version.")
_GNU_REST = (" This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
             "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. "
             "See the GNU {kind}General Public License for more details. You should have received a copy "
             "of the GNU {kind}General Public License along with this program")
_GNU_ENDS = (". If not, see <https://www.gnu.org/licenses/>.",
             "; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, "
             "Boston, MA 02110-1301 USA.")
_GNU_KINDS = [("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"),
              ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")]
#: Usual wordings of licence notices, from single lines to the full headers of source files.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed "
                   "to in writing, software distributed under the License is distributed on an \"AS IS\" "
                   "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the "
                   "License for the specific language governing permissions and limitations under the "
                   "License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, "
                     "are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
                "copy of the MPL was not distributed with this file, You can obtain one at "
                "http://mozilla.org/MPL/2.0/."),
    ("proprietary", "All rights reserved"),
    *((name, (_GNU + rest).format(kind=kind, version=version)) for name, kind, version in _GNU_KINDS
      for rest in ("", *(_GNU_REST + end for end in _GNU_ENDS))),
]
#: A passage without any of these words is no licence notice.
_NOTICE = r"(?i)licen[sc]|redistribution|permission|rights reserved"
_LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying)[^/]*$"
#: All comments before the first code.
_HEADER = (r"^\s*+(?:(?:/\*[\s\S]*?\*/|<!--[\s\S]*?-->|\"{3}[\s\S]*?\"{3}|'{3}[\s\S]*?'{3}"
           r"|(?:#|//|--|;|%)[^\n]*+)\s*+)++")
#: Lines without letters and digits, such as those with only a comment mark.
_BETWEEN_PARAGRAPHS = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _directory(path: Column) -> Column:
    """The directory of a path; the top directory is the empty string."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def _templates(spark: SparkSession) -> DataFrame:
    """Notices and whole licences with the similarity that each demands."""
    texts = sorted(resources("barrelwise.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name)
    rows = [(name, text, SIMILAR) for name, text in NOTICES]
    rows += [(f.name.removesuffix(".txt"), f.read_text("utf-8"), SIMILAR_TEXT) for f in texts]
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)],
                                 "template int, license string, text string, least double")


def _template_weights(files: DataFrame) -> DataFrame:
    """Unit TF-IDF vectors of the templates: a row for each term in one.

    A term weighs by how few of the ``files`` have it.  Only terms of templates are counted, so
    the result is small whatever the input.
    """
    terms = (_templates(files.sparkSession)
             .select("template", "license", "least", F.explode(_terms(F.col("text"))).alias("term"))
             .groupBy("template", "license", "least", "term").agg(F.count("*").alias("n")))
    held = (files.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
            .join(F.broadcast(terms.select("term").distinct()), "term")
            .groupBy("term").agg(F.count("*").alias("df")))
    idf = 1 + F.log((F.col("files") + 1) / (F.coalesce("df", F.lit(0)) + 1))
    weighted = (terms.join(F.broadcast(held), "term", "left")
                .crossJoin(F.broadcast(files.agg(F.count("*").alias("files"))))
                .withColumn("idf", idf).withColumn("weight", F.sqrt("n") * F.col("idf")))
    norms = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return weighted.join(F.broadcast(norms), "template").select(
        "template", "license", "least", "term", "idf", (F.col("weight") / F.col("norm")).alias("weight"))


def _passages(files: DataFrame) -> DataFrame:
    """What may be a notice: ``path``, ``rank``, ``passage`` and its hash ``place``.

    Whole licence files come first, then the comments at the top of a file, then all paragraphs
    and lines.
    """
    def of(rank: int, passages: Column) -> Column:
        found = F.filter(passages, lambda p: p.rlike(_NOTICE))
        return F.transform(found, lambda p: F.struct(F.lit(rank).alias("rank"), p.alias("passage")))

    whole = F.when(F.col("path").rlike(_LICENCE_FILE), F.array("text")).otherwise(F.array().cast("array<string>"))
    parts = F.array_union(F.split("text", _BETWEEN_PARAGRAPHS), F.split("text", r"\r?\n"))
    header = F.array(F.regexp_extract("text", _HEADER, 0))
    return (files.filter(F.col("text").rlike(_NOTICE))
            .select("path", F.explode(F.concat(of(0, whole), of(1, header), of(2, parts))).alias("found"))
            .select("path", "found.*", F.xxhash64("found.passage").alias("place")))


def recognised_notices(files: DataFrame) -> DataFrame:
    """Best template for each file with a notice: ``path``, ``license``, ``similarity``.

    Every line of every file is looked at.  A recognised longer passage says more than a part of
    it; otherwise the most similar notice counts, and of equals the first by name.
    """
    weights = stage(_template_weights(files), "licence-weights")  # one pass over the files serves all
    vocabulary = weights.groupBy("term").agg(F.first("idf").alias("idf"))
    # Any other word counts as much as an average one of the templates.
    unknown = vocabulary.agg(F.avg("idf").alias("unknown"))
    key = ("path", "rank", "place")
    counted = (_passages(files).select(*key, F.explode(_terms(F.col("passage"))).alias("term"))
               .groupBy(*key, "term").agg(F.count("*").alias("n"))
               # The templates are fixed, so their vocabulary is small whatever the input.
               .join(F.broadcast(vocabulary), "term", "left").crossJoin(F.broadcast(unknown))
               .withColumn("value", F.sqrt("n") * F.coalesce("idf", "unknown")))
    norms = F.sqrt(F.sum(F.col("value") ** 2))
    by_passage = counted.groupBy(*key).agg(
        norms.alias("norm"), F.collect_list(F.when(F.col("idf").isNotNull(), F.struct("term", "value")))
        .alias("known"))
    products = (by_passage.select(*key, "norm", F.explode("known").alias("entry"))
                .select(*key, "norm", "entry.*").join(F.broadcast(weights), "term")
                .groupBy(*key, "template", "license", "least", "norm")
                .agg((F.sum(F.col("value") * F.col("weight")) / F.col("norm")).alias("similarity")))
    best = F.min(F.struct("rank", (-F.round("similarity", 9)).alias("far"), "license"))
    return (products.filter(F.col("similarity") >= F.col("least")).groupBy("path").agg(best.alias("best"))
            .select("path", F.col("best.license").alias("license"),
                    (-F.col("best.far")).alias("similarity")))


def license_report(files: DataFrame) -> DataFrame:
    """Licence of each file of ``files`` (``path``, ``text``).

    Returns ``path``, ``license``, ``similarity`` and ``found_in``: the path of the file itself or the
    directory it inherits from; all but ``path`` are null where nothing applies.  A path given
    twice counts once, with the notices of all its rows.  Rows without a path are left out.
    """
    files = files.select("path", "text").filter("path is not null")
    own = recognised_notices(files)
    licence_files = own.filter(F.col("path").rlike(_LICENCE_FILE)).groupBy(
        _directory(F.col("path")).alias("directory")).agg(
        F.min(F.struct(-F.col("similarity"), "license")).alias("best"))
    directories = licence_files.select("directory", F.col("best.license").alias("license"),
                                       (-F.col("best.col1")).alias("similarity"))
    # Files of one directory inherit alike, so only directories are joined with their ancestors.
    below = files.select(_directory(F.col("path")).alias("of")).distinct()
    parts = F.split("of", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)),
                        lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (below.select("of", F.explode(F.array_distinct(above)).alias("directory"))
                 .join(directories, "directory").groupBy("of")
                 .agg(F.max_by(F.struct("license", "similarity", "directory"), F.length("directory"))
                      .alias("from")))
    return (files.select("path").distinct().withColumn("of", _directory(F.col("path")))
            .join(own, "path", "left").join(inherited, "of", "left")
            .select("path", F.coalesce("license", "from.license").alias("license"),
                    F.coalesce("similarity", "from.similarity").alias("similarity"),
                    F.when(F.col("license").isNotNull(), F.col("path"))
                    .otherwise(F.col("from.directory")).alias("found_in")))
