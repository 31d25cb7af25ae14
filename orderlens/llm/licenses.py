"""Find licence notices in documents by voting along diagonals.

All runs of ``GRAM`` words of all documents are joined to the places where they
stand in known notices.  Hits whose distance between document and notice is the
same lie on one diagonal; a notice with words put in or left out gives several
that follow each other, and these are merged into one span.  The words of the
span are then compared with those of the notice, in order.  Words that tell
licences apart, such as a version or NonCommercial, must be the same in both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.common import let, read_corpus
from orderlens.session import materialize

#: Words of a run, and the share of a notice's words that makes a find.
GRAM = 4
COVERAGE = 0.6
#: Names of licence families: a span must hold those of its notice.
FAMILIES = ["mit", "apache", "gnu", "creative", "cc"]
#: Words that make another licence of the same family, by what they say: a span must say what its notice says and no more.
VARIANTS = {
    "nc": "nc", "noncommercial": "nc", "commercial": "nc",
    "sa": "sa", "sharealike": "sa", "alike": "sa",
    "nd": "nd", "noderivatives": "nd", "noderivs": "nd", "derivatives": "nd", "derivs": "nd",
    "lesser": "lesser", "affero": "affero",
}
#: Phrases that name a licence, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Notices of public licences, with their labels.
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("apache-2", "Licensed under the Apache License, Version 2.0."),
    ("apache-1", "Licensed under the Apache License, Version 1.0."),
    ("apache-1.1", "Licensed under the Apache License, Version 1.1."),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl-2", "This work is licensed under the GNU General Public License, version 2."),
    ("lgpl-3", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("lgpl-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("agpl-3", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0."),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0."),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("cc-by-nc-sa", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("cc-by-nc-nd", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
]


def license_words(text: Column) -> Column:
    """Runs of letters and digits in lower case; null text has none.

    ``lower`` also changes letters beyond ASCII, which are word characters either way.
    """
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def word_runs(words: Column) -> Column:
    """The hash of the ``GRAM`` words from each place on, but for the last ``GRAM`` - 1 places."""
    pair = lambda step: lambda hs: F.transform(hs, lambda h, i: F.xxhash64(h, F.get(hs, i + step)))
    runs = let(let(F.transform(words, lambda w: F.xxhash64(w)), pair(1)), pair(2))
    return F.slice(runs, 1, F.greatest(F.size(words) - (GRAM - 1), F.lit(0)))


def phrase_places(words: Column, phrases: dict[str, str]) -> Column:
    """Where each phrase starts (``at``) and its ``label``, as an array."""

    def places(phrase: str, label: str) -> Column:
        first, *others = phrase.split()

        def stands(word: Column, i: Column) -> Column:
            found = word == first
            for step, other in enumerate(others, 1):
                found &= F.coalesce(F.get(words, i + step) == other, F.lit(False))
            return F.when(found, F.struct(i.alias("at"), F.lit(label).alias("label")))

        return F.array_compact(F.transform(words, stands))

    return F.flatten(F.array(*[places(*item) for item in phrases.items()]))


def telling_words(words: Column) -> Column:
    """What the ``VARIANTS`` and version numbers among the words say, as a sorted set; version 2.0 is version 2."""
    said = F.create_map(*[F.lit(x) for item in VARIANTS.items() for x in item])

    def told(word: Column, i: Column) -> Column:
        numbered = word.rlike("^v[0-9]+$") | (word.rlike("^[0-9]+$") & F.get(words, i - 1).isin("version", "v"))
        minor = F.get(words, i + 1)
        number = F.concat(F.ltrim(word, F.lit("v")), F.when(minor.rlike("^[1-9][0-9]*$"), F.concat(F.lit("."), minor)).otherwise(""))
        return F.when(numbered, number).otherwise(F.try_element_at(said, word))

    return F.array_sort(F.array_distinct(F.array_compact(F.transform(words, told))))


def common_words(span: Column, notice: Column) -> Column:
    """How many words two texts share in the same order: the length of their longest common subsequence."""

    def take(best: Column, word: Column) -> Column:
        met = F.transform(notice, lambda w, j: F.greatest(F.get(best, j + 1), F.get(best, j) + (w == word).cast("int")))
        highest = let(met, lambda m: F.transform(m, lambda _, j: F.array_max(F.slice(m, 1, j + 1))))
        return F.concat(F.array(F.lit(0)), highest)

    return F.array_max(F.aggregate(span, F.array_repeat(F.lit(0), F.size(notice) + 1), take))


def notice_places(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """Where runs stand in the notices: ``run``, ``notice`` (its number), ``length`` in words and ``notice_at``.

    Runs that stand twice in a notice are left out, since they don't tell a place.
    """
    listed = spark.range(1).select(F.posexplode(F.array(*[license_words(F.lit(text)) for _, text in notices])).alias("notice", "words"))
    placed = listed.select("notice", F.size("words").alias("length"), F.posexplode(word_runs(F.col("words"))).alias("notice_at", "run"))
    return placed.groupBy("run", "notice", "length").agg(F.min("notice_at").alias("notice_at"), F.count(F.lit(1)).alias("n")).where("n = 1").drop("n")


def quoted_spans(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Spans of documents that may quote a notice: ``doc_id``, ``text_hash``, ``notice``, ``first_word`` and ``end_word``.

    Hits are counted together by diagonal before they are shuffled.  A span
    takes in the next diagonal of its notice if that goes on in the notice and
    begins within the notice's length.  Words of the notice that are missing at
    an end are made up for by as many words of the document.  Rows that repeat
    an id and a text are searched as one.
    """
    runs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(word_runs(license_words(F.col("text")))).alias("at", "run"))
    text = ["doc_id", "text_hash", "notice", "length"]
    diagonals = (
        runs.join(F.broadcast(notice_places(docs.sparkSession, notices)), "run")
        .groupBy(*text, (F.col("at") - F.col("notice_at")).alias("offset"))
        .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    )
    along = Window.partitionBy(*text).orderBy("first_at")
    before = lambda name: F.lag(name).over(along)
    back = F.col("first_at") - F.col("offset") <= before("last_at") - before("offset")
    begins = before("last_at").isNull() | back | (F.col("first_at") - before("last_at") > F.col("length") + GRAM)
    return (
        diagonals.withColumn("begins", begins.cast("int"))
        .withColumn("span", F.sum("begins").over(along))
        .groupBy(*text, "span")
        .agg(F.greatest(F.min_by("offset", "first_at"), F.lit(0)).alias("first_word"), (F.max_by("offset", "last_at") + F.col("length")).alias("end_word"))
        .drop("length", "span")
    )


def verified_finds(words: Column, spans: Column, notices: list[tuple[str, str]] = NOTICES) -> Column:
    """The ``label`` and ``score`` of each span whose words are those of its notice.

    ``score`` is the share of the notice's words that the span holds in order,
    1 for a full quotation.  Of spans that overlap, those with the best score count.
    """
    known = F.array(*[F.struct(F.lit(label).alias("label"), license_words(F.lit(text)).alias("words")) for label, text in notices])

    def compare(span: Column, notice: Column, quoted: Column) -> Column:
        families = F.array_intersect(notice.words, F.array(*map(F.lit, FAMILIES)))
        same = (F.size(F.array_except(families, quoted)) == 0) & (telling_words(quoted) == telling_words(notice.words))
        score = F.when((F.size(families) == 0) | same, common_words(quoted, notice.words) / F.size(notice.words)).otherwise(0.0)
        return F.struct(notice.label.alias("label"), score.alias("score"), span.first_word.alias("first_word"), span.end_word.alias("end_word"))

    def judge(span: Column) -> Column:
        quoted = F.slice(words, span.first_word + 1, span.end_word - span.first_word)
        return let(F.get(known, span.notice), lambda notice: let(quoted, lambda q: compare(span, notice, q)))

    def best(finds: Column) -> Column:
        beaten = lambda x: F.exists(finds, lambda y: (y.score > x.score) & (y.first_word < x.end_word) & (x.first_word < y.end_word))
        return F.filter(finds, lambda x: ~beaten(x))

    return let(F.filter(F.transform(spans, judge), lambda x: x.score >= COVERAGE), best)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Word count, places of licence phrases and all licence labels of every document.

    ``score`` is 1 where a phrase stands, else the best share of a notice that
    is quoted, else 0.  Documents without text have no words and no labels.

    The spans are written first.  While they are small enough for a broadcast,
    the texts stay where they are; beyond that both sides are shuffled.
    """
    spans = materialize(
        quoted_spans(docs).groupBy(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).agg(
            F.collect_list(F.struct("notice", "first_word", "end_word")).alias("spans")
        )
    )
    apart = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    named = "(?i)" + "|".join(phrase.replace(" ", apart) for phrase in PHRASES)
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash"))
    none = F.array().cast("array<string>")
    return (
        docs.select("doc_id", "text")
        .join(spans, same, "left")
        .select("doc_id", "spans", license_words(F.col("text")).alias("words"), F.coalesce("text", F.lit("")).rlike(named).alias("named"))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.when(F.col("named"), phrase_places(F.col("words"), PHRASES)).alias("places"),
            F.when(F.col("spans").isNotNull(), verified_finds(F.col("words"), F.col("spans"))).alias("finds"),
        )
        .withColumn("base", F.coalesce(F.array_distinct("places.label"), none))
        .select(
            "doc_id",
            "n_words",
            F.greatest(F.size("places"), F.lit(0)).cast("long").alias("n_base"),
            F.array_min("places.at").cast("long").alias("first_word"),
            F.array_max("places.at").cast("long").alias("last_word"),
            F.array_join(F.sort_array("base"), ",").alias("base_labels"),
            F.array_join(F.sort_array(F.array_union("base", F.coalesce("finds.label", none))), ",").alias("labels"),
            F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("finds.score"), F.lit(0.0))).alias("score"),
        )
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_licenses(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
