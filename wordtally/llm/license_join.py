"""License notices found by an exact set-similarity join with license templates.

A text block matches a template if it holds at least a given share of the template's words, and
all that name the license. Blocks are overlapping windows of words, sized by the template, and
run across line breaks. The template words are ordered by their frequency in the whole corpus,
rarest first. A match then needs one of the first few words of the template (prefix filter), or
the rarest word of the license's name. Only blocks around such words are compared, if they are no
longer than the template allows (length filter) and hold enough words that come later in the order
(positional filter). All steps are DataFrame expressions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtally.llm.tables import stored

CONTAINMENT = 0.8
SPREAD = 1.5  # the length of a block, in lengths of its template
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Public license notices: label, text, and the words that name the license, if any do.
TEMPLATES = (
    ("mit", "Released under the MIT License", "mit"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files", ""),
    ("apache", "Licensed under the Apache License, Version 2.0", "apache"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", "general public"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License", "general public"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met", ""),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", "mozilla"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International "
              "License", "creative commons attribution"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or "
            "neighboring rights to this work", ""),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted", ""),
    ("zlib", "This software is provided 'as-is', without any express or implied warranty. In no "
             "event will the authors be held liable for any damages arising from the use of this "
             "software.", ""),
    ("unlicense", "This is free and unencumbered software released into the public domain.", ""),
    ("boost", "Distributed under the Boost Software License, Version 1.0", "boost"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the "
             "terms of the GNU Lesser General Public License", "lesser general public"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the "
             "terms of the GNU Affero General Public License", "affero general public"),
    ("epl", "This program and the accompanying materials are made available under the terms of the "
            "Eclipse Public License", "eclipse"),
)


def words(text: Column) -> Column:
    """The words of a text whose capitals are lowered already."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def word_set(text: str) -> set[str]:
    return set(re.findall(WORD, text.translate(str.maketrans(CAPITALS, SMALL))))


def template_words(templates=TEMPLATES) -> list[str]:
    return sorted(set().union(*(word_set(text) for _, text, _ in templates)))


def rarest_first(docs: DataFrame, vocabulary: list[str], text_col: str = "text") -> list[str]:
    """``vocabulary`` by the number of documents that hold each word, ties by the word itself.

    One pass over all texts; the result has one row for each template word at most.
    """
    held = F.array_intersect(words(F.lower(text_col)), F.array(*map(F.lit, vocabulary)))
    counts = dict(docs.select(F.explode(held).alias("word")).groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def telling_words(template: tuple[str, str, str], order: list[str],
                  containment: float = CONTAINMENT) -> list[str]:
    """Rare words of a template; every block that matches it holds one of them."""
    _, text, names = template
    if names:
        return [min(names.split(), key=order.index)]
    own = sorted(word_set(text), key=order.index)
    return own[:len(own) - math.ceil(containment * len(own)) + 1]


def matching_blocks(docs: DataFrame, order: list[str], templates=TEMPLATES,
                    containment: float = CONTAINMENT, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(id, label, template, containment)`` for every template that a text matches.

    ``template`` counts the templates from 0. ``order`` holds the template words, rarest first.
    Null and empty texts have no matches.
    """
    spark = docs.sparkSession
    tellings, sets = [], []
    for number, template in enumerate(templates):
        label, text, names = template
        own = sorted(word_set(text))
        length = math.ceil(SPREAD * len(re.findall(WORD, text)))
        need = math.ceil(containment * len(own))
        sets.append((number, label, own, names.split(), need, length))
        for word in telling_words(template, order, containment):
            later = order[order.index(word):]
            # Blocks with an earlier word are also found by that word, unless only names tell.
            earlier = len(set(own) - set(later)) if names else 0
            tellings.append((word, number, later, need - earlier))
    telling = spark.createDataFrame(tellings, "word string, template int, later array<string>, "
                                              "need_later int")
    wanted = spark.createDataFrame(sets, "template int, label string, own array<string>, "
                                         "names array<string>, need int, length int")

    # Around each telling word, all words that a block with it can have.
    longest = max(length for *_, length in sets)
    places = F.filter(F.transform("words", lambda word, i: F.when(
        word.isin(sorted({word for word, *_ in tellings})), i)), lambda i: i.isNotNull())

    def around(i):
        before = F.least(i, F.lit(longest - 1))
        return F.struct(F.get("words", i).alias("word"), before.alias("before"),
                        F.slice("words", i - before + 1, before + longest).alias("near"))

    found = (docs.select(F.col(id_col).alias("id"), words(F.lower(text_col)).alias("words"))
             .select("id", F.explode(F.transform(places, around)).alias("at")).select("id", "at.*")
             .join(F.broadcast(telling), "word")  # both are as long as the templates
             .where(F.size(F.array_intersect("near", "later")) >= F.col("need_later"))
             .drop("later", "need_later")
             .join(F.broadcast(wanted), "template"))
    before = F.least(F.col("before"), F.col("length") - 1)
    found = found.withColumn("near", F.slice("near", F.col("before") - before + 1,
                                             before + F.col("length")))

    def common(block):
        return F.when(F.size(F.array_except("names", block)) == 0,
                      F.size(F.array_intersect("own", block))).otherwise(0)

    starts = F.sequence(F.lit(1), F.greatest(F.size("near") - F.col("length") + 1, F.lit(1)))
    most = F.array_max(F.transform(starts, lambda i: common(F.slice("near", i, F.col("length")))))
    return (found.where(common(F.col("near")) >= F.col("need")).withColumn("most", most)
            .where("most >= need").groupBy("id", "label", "template")
            .agg(F.max(F.col("most") / F.size("own")).alias("containment"))
            .withColumnRenamed("id", id_col))


def phrase_places(text: Column, n_words: Column, phrase: str) -> Column:
    """``struct(n, first, last)``: where the words of ``phrase`` stand one after another.

    ``text`` is cut at each first word of a match; what stands before the first cut and
    behind the last one gives the places, counted in words from 0.
    """
    first, *others = phrase.split()
    follow = "".join(f" {word}" for word in others)
    gaps = F.split(text, f"(?<![^ ]){first}(?={follow}(?![^ ]))", -1)

    def count(gap):
        return F.size(F.regexp_extract_all(gap, F.lit("[^ ]+"), F.lit(0)))

    n = F.size(gaps) - 1
    return F.when(n > 0, F.struct(
        n.cast("long").alias("n"), count(F.element_at(gaps, 1)).cast("long").alias("first"),
        (n_words - count(F.element_at(gaps, -1)) - 1).cast("long").alias("last")))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates=TEMPLATES,
                  containment: float = CONTAINMENT, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """What each document says about its license; one row per document.

    Returns the id, n_words, n_base, first_word and last_word (places of ``phrases``),
    base_labels and labels (sorted arrays; the second also has the labels of matching
    templates) and score: the largest containment found, 1 for a phrase, else 0. Null and
    empty texts have no words. Ids must be unique; a null id gets no template labels.
    """
    order = rarest_first(docs, template_words(templates), text_col)
    rare = sorted({word for template in templates
                   for word in telling_words(template, order, containment)}
                  | {phrase.split()[-1] for phrase in phrases})
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(F.col(id_col).alias("id"), text.alias("text"),
                        words(F.lower(text)).alias("words"))
    # Only texts with a telling word are looked at again.
    telling = F.arrays_overlap("words", F.array(*map(F.lit, rare)))
    counted = stored(split.select("id", F.size("words").cast("long").alias("n_words"),
                                  F.when(telling, F.col("text")).alias("text")), "license-texts")

    plain = F.regexp_replace(F.translate("text", CAPITALS, SMALL),
                             r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    places = counted.withColumn("plain", plain).select("id", "n_words", F.filter(F.array(*[
        F.struct(F.lit(label).alias("label"),
                 phrase_places(F.col("plain"), F.col("n_words"), phrase).alias("at"))
        for phrase, label in phrases.items()]), lambda p: p["at"].isNotNull()).alias("found"))
    matches = (matching_blocks(counted.where("text IS NOT NULL"), order, templates, containment,
                               "id", "text")
               .groupBy("id").agg(F.collect_set("label").alias("more"),
                                  F.max("containment").alias("containment")))
    base = F.array_sort(F.array_distinct(F.transform("found", lambda p: p["label"])))
    has_base = F.size("found") > 0
    return places.join(matches, "id", "left").select(
        F.col("id").alias(id_col), "n_words",
        F.aggregate("found", F.lit(0).cast("long"), lambda n, p: n + p["at"]["n"]).alias("n_base"),
        F.array_min(F.transform("found", lambda p: p["at"]["first"])).alias("first_word"),
        F.array_max(F.transform("found", lambda p: p["at"]["last"])).alias("last_word"),
        base.alias("base_labels"),
        F.array_sort(F.array_union(base, F.coalesce("more", F.array().cast("array<string>"))))
        .alias("labels"),
        F.when(has_base, F.lit(1.0)).otherwise(F.coalesce("containment", F.lit(0.0)))
        .alias("score"))
