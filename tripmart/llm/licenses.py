"""License mentions in documents, found by diagonal voting.

All runs of ``GRAM_WORDS`` consecutive words of the documents are joined to the places of
the same words in license templates.  A hit votes for its diagonal, the place in the
document at which the template would begin.  A diagonal with the votes of all runs of a
template is that template, word by word.  Changed copies with words added or left out
scatter their votes over neighbouring diagonals, so those are merged, and a template counts
as found if they hold enough of its runs.

Runs meet by their hash, and their words are then compared, so no vote rests on a hash
alone.  Texts with equal keys share their hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM_WORDS = 3
#: Diagonals this far apart at most belong to one copy of a template.
MAX_SHIFT = 2
#: Share of a template's runs that a changed copy must hold.
MIN_SHARE = 0.7
#: Template places are sent to every task only up to this many.
MAX_BROADCAST_PLACES = 200_000

#: Phrases that name a license outright.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
#: Opening words of common license notices, which authors often change a little.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl", "gnu general public license"),
    ("lgpl", "gnu lesser general public license"),
    ("agpl", "gnu affero general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license"),
    ("cc", "licensed under a creative commons attribution"),
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_KEY = ["text_key", "text_check"]


def words_of(text: Column) -> Column:
    """Runs of digits, letters a-z (A-Z in lower case) and all characters beyond ASCII."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _runs(words: Column) -> Column:
    """The words from every place on; runs that reach past the end have NULLs."""
    return F.arrays_zip(*[F.slice(words, i + 1, F.size(words)).alias(f"w{i}") for i in range(GRAM_WORDS)])


_WORDS = [f"w{i}" for i in range(GRAM_WORDS)]


def template_places(spark: SparkSession, phrases: tuple = PHRASES, notices: tuple = NOTICES) -> DataFrame:
    """Every run of words of every template: ``template``, ``label``, ``exact``, ``runs``, ``at`` and the words."""
    listed = [(*x, True) for x in phrases] + [(*x, False) for x in notices]
    rows = F.array(*[F.struct(F.lit(i).alias("template"), F.lit(x).alias("label"), F.lit(text).alias("text"), F.lit(exact).alias("exact")) for i, (x, text, exact) in enumerate(listed)])
    split = spark.range(1).select(F.inline(rows)).withColumn("words", words_of(F.col("text")))
    return (
        split.select("template", "label", "exact", (F.size("words") - GRAM_WORDS + 1).alias("runs"), F.posexplode(_runs(F.col("words"))).alias("at", "run"))
        .select("template", "label", "exact", "runs", "at", "run.*")
        .where(f"w{GRAM_WORDS - 1} IS NOT NULL")
    )


def _mentions(texts: DataFrame, places: DataFrame) -> DataFrame:
    """What was found in each text, by its key; texts without any hit have no row."""
    # A column of its own, so that each text is split once and not for every use of its words.
    split = texts.select(*_KEY, words_of(F.col("text")).alias("words"))
    found = split.select(*_KEY, F.posexplode(_runs(F.col("words"))).alias("place", "run")).select(*_KEY, "place", "run.*")
    found = found.where(f"w{GRAM_WORDS - 1} IS NOT NULL").withColumn("hash", F.xxhash64(*_WORDS))
    known = places.select("template", "label", "exact", "runs", "at", F.xxhash64(*_WORDS).alias("known"), *[F.col(w).alias(f"known_{w}") for w in _WORDS])
    if places.limit(MAX_BROADCAST_PLACES + 1).count() <= MAX_BROADCAST_PLACES:
        known = F.broadcast(known)
    same = [F.col("hash") == F.col("known"), *[F.col(w) == F.col(f"known_{w}") for w in _WORDS]]
    hits = found.join(known, same).select(*_KEY, "template", "label", "exact", "runs", (F.col("place") - F.col("at")).alias("diagonal"), "at").distinct()

    template = Window.partitionBy(*_KEY, "template").orderBy("diagonal", "at")
    apart = F.col("diagonal") - F.lag("diagonal").over(template) > MAX_SHIFT
    copies = (
        hits.withColumn("is_new", F.coalesce(apart, F.lit(False)).cast("int"))
        .withColumns({"copy": F.sum("is_new").over(template), "votes": F.count(F.lit(1)).over(Window.partitionBy(*_KEY, "template", "diagonal"))})
        .withColumn("start", F.when(F.col("exact") & (F.col("votes") == F.col("runs")) & (F.col("at") == 0), F.col("diagonal")))
    )
    what = [*_KEY, "template", "label", "runs"]
    share = F.count(F.lit(1)) / F.first("runs")
    return (
        copies.groupBy(*what, "copy", "at")
        .agg(F.count("start").alias("starts"), F.min("start").alias("first"), F.max("start").alias("last"))
        .groupBy(*what, "copy")
        .agg(F.sum("starts").alias("starts"), F.min("first").alias("first"), F.max("last").alias("last"), share.alias("share"))
        .groupBy(*_KEY)
        .agg(
            F.sum("starts").alias("n_base"),
            F.min("first").cast("bigint").alias("first_word"),
            F.max("last").cast("bigint").alias("last_word"),
            F.collect_set(F.when(F.col("starts") > 0, F.col("label"))).alias("base"),
            F.collect_set(F.when((F.col("starts") > 0) | (F.col("share") >= MIN_SHARE), F.col("label"))).alias("all"),
            F.max("share").alias("score"),
        )
    )


def license_mentions(docs: DataFrame, places: DataFrame | None = None) -> DataFrame:
    """One row per document: the licenses that it mentions, and where the outright phrases stand.

    ``n_base`` counts the places of phrases, ``first_word`` and ``last_word`` are the least and
    greatest of them, in words from 0.  ``base_labels`` are their licenses, ``labels`` also those
    of changed notices.  ``score`` is the largest share of a template that was found.
    A NULL or empty text mentions nothing.  Repeated rows stay repeated; other columns are ignored.
    """
    keys = [F.xxhash64("text").alias(_KEY[0]), F.hash("text").alias(_KEY[1])]
    found = _mentions(docs.select("text", *keys), template_places(docs.sparkSession) if places is None else places)
    none = F.lit(0).cast("bigint")
    return (
        docs.select("doc_id", F.size(words_of(F.col("text"))).cast("bigint").alias("n_words"), *keys)
        .join(found, _KEY, "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_base", none).alias("n_base"),
            "first_word",
            "last_word",
            *[F.coalesce(F.array_join(F.array_sort(c), ","), F.lit("")).alias(name) for c, name in (("base", "base_labels"), ("all", "labels"))],
            F.coalesce("score", F.lit(0.0)).alias("score"),
        )
    )
