"""License notices in documents, found by phrase and by similarity to known notices.

A text matches a notice if some run of its words, about as long as the notice, contains enough of the
notice's distinct words, all that tell it from similar notices, and none of theirs; line breaks don't matter. This exact set-similarity join runs on DataFrame
functions only: words are ordered by how rare they are in the corpus, a notice is looked up by the few
rare words of which any matching run must have one (its prefix), and the length and position of the
shared words bound the overlap of the whole text. Only around the prefix words of the texts that are
left are the runs compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that count wherever their words stand consecutively, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices that authors place in their texts: label, text, the words that tell it from similar ones, and the words of similar ones.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache 2"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3", "gnu general 3", "lesser library affero"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "gnu general",
        "lesser library affero",
    ),
    ("lgpl", "under the terms of the GNU Lesser General Public License", "gnu lesser general"),
    ("agpl", "under the terms of the GNU Affero General Public License", "gnu affero general"),
    ("mit", "Released under the MIT License", "mit"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "granted"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", "cc nc 4", "sa nd"),
    (
        "cc-by-nc-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "creative commons noncommercial 4",
        "sharealike noderivatives",
    ),
    (
        "cc-by-sa-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "creative commons sharealike 4",
        "noncommercial",
    ),
    (
        "cc-by-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "creative commons attribution 4",
        "noncommercial sharealike noderivatives",
    ),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "redistribution binary"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla 2"),
    ("unlicense", "This is free and unencumbered software released into the public domain", "unencumbered"),
]
MIN_CONTAINMENT = 0.8
#: Words in a run for each word of the notice: room for comment signs and small insertions.
RUN_SHARE = 1.5
_BREAKS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def _count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"[^{_BREAKS}]+"))


def _words(text: Column) -> Column:
    return F.split(F.lower(text), f"[{_BREAKS}]+")


def _word_set(text: Column) -> Column:
    return F.array_remove(F.array_distinct(_words(text)), "")


def _once(value: Column) -> Column:
    """The value from a generator, behind which the optimizer doesn't copy it into each place of use."""
    return F.explode(F.array(value))


def _phrase_places(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """Count the phrases of each document and locate the first and the last one."""
    gap = f"[{_BREAKS}]+"
    pattern = f"(?i)(?<![^{_BREAKS}])(?:{'|'.join(gap.join(p.split()) for p in phrases)})(?![^{_BREAKS}])"
    labels = F.create_map(*(F.lit(x) for pair in phrases.items() for x in pair))
    counted = docs.select("doc_id", "text", _count_words(F.col("text")).alias("n_words"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("places"))
    around = F.split("text", pattern, -1)
    any_place = F.size("places") > 0
    behind = _count_words(F.element_at(around, -1)) + _count_words(F.element_at("places", -1))
    return counted.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size("places").cast("long").alias("n_base"),
        F.when(any_place, _count_words(around[0])).cast("long").alias("first_word"),
        F.when(any_place, F.col("n_words") - behind).cast("long").alias("last_word"),
        F.array_distinct(F.transform("places", lambda p: labels[F.lower(F.regexp_replace(p, gap, " "))])).alias("base_labels"),
    )


def matching_notices(docs: DataFrame, notices: list[tuple[str, ...]] = NOTICES, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``doc_id, label, containment``: every notice of which a text has enough words close together.

    ``containment`` is the largest share of the notice's distinct words in a run of ``RUN_SHARE`` times as
    many words as the notice has, at least ``min_containment``. A notice is a label, a text and, if
    given, the words of the text that must be in that run whatever the share, and other words that must not. The list of notices bounds what reaches the
    driver: one count for each of their words.
    """
    spark = docs.sparkSession
    rows = [(i, *notice, *[""] * (4 - len(notice))) for i, notice in enumerate(notices)]
    texts = spark.createDataFrame(rows, "notice int, label string, text string, own string, barred string")
    run = F.ceil(_count_words(F.col("text")) * F.lit(RUN_SHARE)).cast("int")
    known = texts.select("notice", "label", run.alias("run"), _word_set(F.col("text")).alias("words"), _word_set(F.col("own")).alias("own"), _word_set(F.col("barred")).alias("barred"))
    vocabulary = known.agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("words")))).alias("w")).first()["w"]

    rarity = dict(docs.select(F.explode(F.array_intersect(F.lit(vocabulary), _words(F.col("text")))).alias("word")).groupBy("word").count().collect())
    ordered = F.lit(sorted(vocabulary, key=lambda w: (rarity.get(w, 0), w)))
    needed = F.greatest(F.lit(1), F.ceil(F.size("words") * F.lit(min_containment) - 1e-9)).cast("int")
    prefixes = known.withColumn("words", F.array_intersect(ordered, F.col("words"))).select(
        "notice", "label", "run", "words", "own", "barred", needed.alias("needed"), F.posexplode(F.slice("words", 1, F.size("words") - needed + 1)).alias("notice_place", "word")
    )
    # Only words of some notice can be shared, so a text is first reduced to these, rarest first.
    shared = docs.select("doc_id", "text", _once(F.array_intersect(ordered, _words(F.col("text")))).alias("found"))
    candidates = shared.select("*", F.posexplode("found").alias("text_place", "word")).join(F.broadcast(prefixes), "word")
    bound = F.least(F.size("found") - F.col("text_place"), F.size("words") - F.col("notice_place"))
    close = candidates.where((F.size("found") >= F.col("needed")) & (bound >= F.col("needed") - F.least("text_place", "notice_place"))).where(
        (F.size(F.array_intersect("found", "words")) >= F.col("needed")) & (F.size(F.array_except("own", "found")) == 0)
    )

    def overlap(words: Column) -> Column:
        """The number of shared words, 0 where one of the notice's own words is missing."""
        return F.when(F.size(F.array_except(F.col("own"), words)) == 0, F.size(F.array_intersect(words, F.col("words")))).otherwise(0)

    def unmixed(words: Column) -> Column:
        """The overlap, 0 where a similar notice's word is present."""
        return F.when(F.arrays_overlap("barred", words), 0).otherwise(overlap(words))

    def best_around(place: Column) -> Column:
        """The largest overlap of a run that has the word at this place, from 1."""
        first = F.greatest(F.lit(1), place - F.col("run") + 1)
        runs = F.transform(F.sequence(first, place), lambda start: unmixed(F.slice("line", start, F.col("run"))))
        return F.when(overlap(F.slice("line", first, 2 * F.col("run"))) >= F.col("needed"), F.array_max(runs)).otherwise(0)

    lines = close.select("doc_id", "notice", "label", "run", "words", "own", "barred", "needed", "word", _once(F.array_remove(_words(F.col("text")), "")).alias("line"))
    places = F.filter(F.transform("line", lambda w, k: F.when(w == F.col("word"), k + 1)), lambda k: k.isNotNull())
    placed = lines.select("*", _once(places).alias("places"))
    best = placed.select("doc_id", "notice", "label", "needed", F.size("words").alias("size"), _once(F.array_max(F.transform("places", best_around))).alias("best"))
    return best.where(F.col("best") >= F.col("needed")).groupBy("doc_id", "notice", "label").agg(F.max(F.col("best") / F.col("size")).alias("containment")).drop("notice")


def license_scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, ...]] = NOTICES, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` for every document.

    Words are runs of ASCII letters and digits and of any other character beyond ASCII. Phrases are found
    whatever the case of A-Z; ``first_word`` and ``last_word`` are the word numbers, from 0, where
    the first and the last phrase start. ``labels`` adds those of matching notices. ``score`` is the
    largest share of a phrase or notice found, 0 without a match. A null text is an empty one. Repeated
    rows of a ``doc_id`` get equal results.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = matching_notices(texts, notices, min_containment).groupBy("doc_id").agg(F.collect_set("label").alias("added"), F.max("containment").alias("containment"))
    joined = _phrase_places(texts, phrases).join(found, "doc_id", "left")
    every = F.array_union("base_labels", F.coalesce("added", F.array().cast("array<string>")))
    return joined.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join(F.array_sort("base_labels"), ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )
