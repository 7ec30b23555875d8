"""Finds the licence of every file from its notices, or from the nearest directory that states one.

Whatever speaks of a licence is compared with the wording of common licences by the cosine of their sparse
TF-IDF vectors: single lines, paragraphs, whole comment blocks such as file headers, and the whole text of
licence files.  The closest decides, so a full header outweighs a line of it that several licences share.
Equal notices are compared once, however many files repeat them.  A licence file speaks for its directory:
a file without a notice of its own inherits from its nearest ancestor directory with one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.licence_texts import TEMPLATES
from starmart.session import written_once

MIN_COSINE = 0.4
NOTICE = r"(?i)licen[sc]|copyright|spdx|permission is hereby|redistribution"
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([.-].*)?$"
COMMENT = r"^[ \t]*(?:/?\*+/?|//+|#+|;+|--+|%+)[ \t]?"


def _notices(path: Column, text: Column) -> Column:
    """Distinct lines, paragraphs and comment blocks that speak of a licence, and the whole text of a licence file."""
    lines = F.split(text, r"\r?\n")
    bare = F.transform(lines, lambda line: F.regexp_replace(line, COMMENT, ""))
    paragraphs = F.split(F.array_join(bare, "\n"), r"\n[ \t]*\n")
    comments = F.split(F.array_join(F.transform(lines, lambda line: F.when(
        line.rlike(COMMENT), F.regexp_replace(line, COMMENT, "")).otherwise("\0")), "\n"), "\0")
    whole = F.when(_name(path).rlike(LICENCE_FILE), F.array(text)).otherwise(F.array().cast("array<string>"))
    return F.when(text.rlike(NOTICE), F.array_distinct(F.filter(F.transform(
        F.concat(bare, paragraphs, comments, whole), lambda part: F.btrim(part, F.lit(" \t\n"))), lambda part: part.rlike(NOTICE))))


def _name(path: Column) -> Column:
    return F.coalesce(F.regexp_extract(path, "([^/]*)$", 1), F.lit(""))


def _terms(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z0-9]+(?:\.[0-9]+)?"), F.lit(0))


def match_notices(notices: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES) -> DataFrame:
    """Closest licence of every distinct ``notice`` that reaches ``MIN_COSINE``: ``(code, licence, cosine)``.

    ``code`` is the SHA-256 of the notice.  Of licences equally close the last in the alphabet is taken.
    """
    # Numbers stand for the texts, so that the many rows of terms stay short.
    numbers = {text: -number for number, text in enumerate(dict.fromkeys(text for texts in templates.values() for text in texts), 1)}
    known = notices.sparkSession.createDataFrame(
        [(licence, numbers[text]) for licence, texts in templates.items() for text in texts], "licence string, template long")
    wordings = notices.sparkSession.createDataFrame([(number, text, 1) for text, number in numbers.items()], "id long, notice string, n long")
    found = written_once(notices.groupBy("notice").agg(F.count(F.lit(1)).alias("n")).withColumn("id", F.monotonically_increasing_id()))
    # The texts are dealt out whole, and their terms are counted where they are.
    texts = found.select("id", "notice", "n").union(wordings).repartition("id")
    counts = written_once(texts.select("id", "n", F.explode(_terms("notice")).alias("term"))
                          .groupBy("id", "term").agg(F.count(F.lit(1)).alias("tf"), F.first("n").alias("n")))
    total = notices.count() + known.count()
    idf = counts.groupBy("term").agg((F.log((1 + total) / (1 + F.sum("n"))) + 1).alias("idf"))
    raw = written_once(counts.select("id", "term", "tf").join(idf, "term").select("id", "term", (F.col("tf") * F.col("idf")).alias("weight")))
    norms = raw.groupBy("id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    wanted = (raw.where("id < 0").join(norms.where("id < 0"), "id")
              .select(F.col("id").alias("template"), "term", (F.col("weight") / F.col("norm")).alias("other")))
    cosines = (raw.where("id >= 0").join(F.broadcast(wanted), "term").groupBy("id", "template")
               .agg(F.sum(F.col("weight") * F.col("other")).alias("product"))
               .join(norms.where("id >= 0"), "id").withColumn("cosine", F.round(F.col("product") / F.col("norm"), 9))
               .where(F.col("cosine") >= MIN_COSINE).join(F.broadcast(known), "template")
               .join(found.select("id", F.sha2("notice", 256).alias("code")), "id"))
    return cosines.groupBy("code").agg(F.max(F.struct("cosine", "licence")).alias("best")).select("code", "best.licence", "best.cosine")


def scan_licences(files: DataFrame, path_column: str = "path", text_column: str = "text",
                  templates: Mapping[str, Sequence[str]] = TEMPLATES) -> DataFrame:
    """Licence of every file: ``(<path_column>, licence, cosine, stated_in)``.

    ``stated_in`` is the file's own path if it carries a notice, else the directory it inherits from;
    all three are null where no licence is stated.  Null texts carry no notice, a null path inherits
    nothing, and rows with one path share the best notice among them.  An empty table gives an empty one.
    ``templates`` maps the name of each licence to the texts by which it is known.
    """
    paths = files.select(F.col(path_column).alias("path"))
    notices = written_once(files.select(F.col(path_column).alias("path"), F.explode(_notices(F.col(path_column), F.col(text_column))).alias("notice")))
    own = (notices.select("path", F.sha2("notice", 256).alias("code")).join(match_notices(notices.select("notice"), templates), "code")
           .where("path is not null").groupBy("path").agg(F.max(F.struct("cosine", "licence")).alias("own")))
    folder = F.regexp_extract("path", "^(.*)/[^/]*$", 1)
    stated = (own.where(_name(F.col("path")).rlike(LICENCE_FILE)).groupBy(folder.alias("above"))
              .agg(F.max("own").alias("stated")))
    folders = paths.select(folder.alias("folder")).where("folder is not null").distinct()
    parts = F.split("folder", "/")
    ancestors = folders.select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above")).distinct()
    nearest = (ancestors.join(stated, "above").groupBy("folder")
               .agg(F.max_by(F.struct("above", "stated"), F.length("above")).alias("near")))
    found = paths.join(own, "path", "left").withColumn("folder", folder).join(nearest, "folder", "left")
    best = F.coalesce("own", "near.stated")
    return found.select(F.col("path").alias(path_column), best["licence"].alias("licence"), best["cosine"].alias("cosine"),
                        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("near.above")).alias("stated_in"))
