"""Licence notices found through a positional index of their rarest words.

The index lists, for the words of each notice that the fewest notices share (highest inverse document
frequency), which notice has the word and where. Each such word of a file is looked up: found at place
p, where a notice has it at place t, it puts the notice's start at p - t. Where nearly all of a notice's
rare words agree on one start, and its mandatory phrase stands word for word at its own place, the
notice is there. A file that only mentions a licence has too few of the notice's words in place.
Everything is a built-in array expression on the file's own row: no shuffle, no user function.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Notice(NamedTuple):
    """A notice's label and words; ``phrase`` is the part that must stand word for word."""
    label: str
    text: str
    phrase: str


# Phrases that make a label by themselves, wherever they stand.
PHRASES = [
    Notice("cc-by", "cc by", "cc by"),
    Notice("gpl", "general public license", "general public license"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
]
# Common notices of public licences, in the words they are usually given: short lines, and the grants
# and conditions that stand at the head of source files.
NOTICES = [
    Notice("agpl", "licensed under the gnu affero general public license", "affero general public license"),
    Notice("apache", "licensed under the apache license version 2 0", "apache license"),
    Notice("apache", "you may not use this file except in compliance with the license you may obtain a copy of the "
           "license at http www apache org licenses license 2 0", "except in compliance with the license"),
    Notice("apache", "unless required by applicable law or agreed to in writing software distributed under the license "
           "is distributed on an as is basis without warranties or conditions of any kind", "distributed under the license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
           "provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
           "is hereby granted", "permission to use copy modify"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
           "general public license as published by the free software foundation", "can redistribute it and or modify it"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
           "associated documentation files the software to deal in the software without restriction",
           "hereby granted free of charge"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0",
           "mozilla public license"),
]
# Words too common in any text to be worth looking up.
COMMON = set("a an and any as at by can for in is it not of on or that the this to under use with you".split())
# Rare words of a notice that are indexed, at most, and the share of them that must be in place.
INDEXED_WORDS, LEAST_SHARE = 8, 0.75

# Letters, digits and everything beyond ASCII, once letters are in lower case.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_weights(notices: list[Notice]) -> dict[str, float]:
    """Inverse document frequency of each word over the notices."""
    texts = [set(n.text.split()) for n in notices]
    return {w: math.log((1 + len(texts)) / sum(w in t for t in texts))
            for w in sorted(set().union(*texts))}


def _rarest(notice: Notice, weights: dict[str, float]) -> tuple[str, int]:
    """The rarest word of the mandatory phrase, and its place in the notice."""
    words, phrase = notice.text.split(), notice.phrase.split()
    start = next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)
    once = [w for w in phrase if words.count(w) == 1] or phrase
    word = max(once, key=lambda w: (weights[w], len(w)))
    return word, start + phrase.index(word)


def _starts(words: Column, places: Column, notice: Notice, weights: dict[str, float]) -> Column:
    """Where ``notice`` starts in ``words`` with its mandatory phrase in place.

    The phrase's own first word gives the position, since a file may hold the phrase alone.
    """
    word, at = _rarest(notice, weights)
    phrase, whole = notice.phrase.split(), notice.text.split()
    lead = next(i for i in range(len(whole)) if whole[i:i + len(phrase)] == phrase)
    candidates = F.transform(F.filter(places, lambda p: p.word == word), lambda p: p.at - (at - lead))

    def in_place(start: Column) -> Column:
        met = start >= 0
        for k, w in enumerate(phrase):
            if w != word:
                met = met & F.coalesce(F.get(words, start + k) == w, F.lit(False))
        return met

    return F.filter(candidates, in_place)


def postings(notices: list[Notice]) -> list[list[tuple[str, int]]]:
    """The words of each notice that are indexed, with their places: its rarest ones."""
    weights = word_weights(notices)
    found = []
    for notice in notices:
        words = [(w, at) for at, w in enumerate(notice.text.split()) if w not in COMMON]
        found.append(sorted(words, key=lambda w: (-weights[w[0]], w[1]))[:INDEXED_WORDS])
    return found


def _starts_of(places: Column, notices: list[Notice]) -> Column:
    """``notice`` and ``start`` for each place of a rare word and each posting of it, in order."""
    index: dict[str, list[Column]] = {}
    for k, rare in enumerate(postings(notices)):
        for word, at in rare:
            index.setdefault(word, []).append(F.struct(F.lit(k).alias("notice"), F.lit(at).alias("at")))
    listed = F.create_map(*[x for w, found in sorted(index.items()) for x in (F.lit(w), F.array(*found))])
    return F.array_sort(F.flatten(F.transform(F.filter(places, lambda p: p.word.isin(sorted(index))), lambda p: F.transform(
        listed[p.word], lambda q: F.struct(q.notice.alias("notice"), (p.at - q.at).alias("start"))))))


def _in_place(words: Column, starts: Column, notices: list[Notice]) -> Column:
    """``label`` and ``share`` of each notice on whose start enough rare words agree.

    ``starts`` must be a column, not an expression, as every element looks at its neighbours.
    """
    facts = []
    for notice, rare in zip(notices, postings(notices)):
        phrase, whole = notice.phrase.split(), notice.text.split()
        lead = next(i for i in range(len(whole)) if whole[i:i + len(phrase)] == phrase)
        facts.append(F.struct(
            F.lit(notice.label).alias("label"), F.lit(lead).alias("lead"), F.array(*map(F.lit, phrase)).alias("phrase"),
            F.lit(len(rare)).alias("rare"), F.lit(math.ceil(LEAST_SHARE * len(rare))).alias("least")))
    # equal starts stand together, so n words agree where the n-th from here is still the same
    same = lambda s, i, n: F.coalesce(F.get(starts, i + n - 1) == s, F.lit(False))
    spare = INDEXED_WORDS - math.ceil(LEAST_SHARE * INDEXED_WORDS)

    def judge(s: Column, i: Column) -> Column:
        of = F.get(F.array(*facts), s.notice)
        agreed = of.least + sum(same(s, i, of.least + n).cast("int") for n in range(1, spare + 1))
        at = s.start + of.lead
        stands = F.slice(words, F.greatest(at, F.lit(0)) + 1, F.size(of.phrase)) == of.phrase
        return F.when(same(s, i, of.least) & (at >= 0) & stands,
                      F.struct(of.label.alias("label"), (agreed / of.rare).alias("share")))

    return F.array_compact(F.transform(starts, judge))


def scan(docs: DataFrame, phrases: list[Notice] | None = None, notices: list[Notice] | None = None) -> DataFrame:
    """Each row as struct ``doc``, beside ``licence``: ``n_words, starts, base_labels, labels, score``.

    ``starts`` holds a word position, from 0, for each place of each of ``phrases``. Labels are sorted,
    distinct and joined by commas, empty if there are none; ``labels`` adds those of the notices.
    ``score`` is 1 with a phrase in place, otherwise the largest share of a notice's rare words that
    are in place, and 0 without either. A NULL text counts as empty. Rows are scanned each on its own,
    so repeated rows, other columns and empty tables need no special case.
    """
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices
    weights = word_weights([*phrases, *notices])
    rare = sorted({_rarest(n, weights)[0] for n in phrases} | {w for found in postings(notices) for w, _ in found})
    listed = F.array(*[F.lit(w) for w in rare])
    text = F.lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    read = docs.select(F.struct("*").alias("doc"), F.struct(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words")).alias("licence"))
    words = F.col("licence.words")
    # most files hold no rare word at all, and need no look at single places
    none = F.array().cast("array<struct<word:string,at:int>>")
    places = F.when(F.arrays_overlap(words, listed), F.filter(
        F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
        lambda p: p.word.isin(rare))).otherwise(none)
    read = read.withColumn("licence", F.struct("licence.words", places.alias("places")))
    places = F.col("licence.places")
    read = read.withColumn("licence", F.struct(
        "licence.words",
        F.when(F.size(places) > 0, F.struct(*[_starts(words, places, n, weights).alias(f"s{k}")
                                              for k, n in enumerate(phrases)])).alias("s"),
        F.when(F.size(places) > 1, _starts_of(places, notices)).alias("aligned")))
    read = read.withColumn("licence", F.struct(
        "licence.words", "licence.s", _in_place(words, F.col("licence.aligned"), notices).alias("notices")))
    found = [F.coalesce(F.col(f"licence.s.s{k}"), F.array().cast("array<int>")) for k in range(len(phrases))]
    base = F.flatten(F.array(*found))
    own = F.array_compact(F.array(*[F.when(F.size(s) > 0, F.lit(n.label)) for s, n in zip(found, phrases)]))
    more = F.coalesce(F.col("licence.notices"), F.array().cast("array<struct<label:string,share:double>>"))
    labels = lambda of: F.array_join(F.array_sort(F.array_distinct(of)), ",")
    share = F.when(F.size(base) > 0, F.lit(1.0)).otherwise(
        F.coalesce(F.array_max(F.transform(more, lambda n: n.share)), F.lit(0.0)))
    # as a generator's output, so that a filter on the result isn't moved below it and worked out twice
    return read.select("doc", F.explode(F.array(F.struct(
        F.size(words).cast("long").alias("n_words"), base.alias("starts"), labels(own).alias("base_labels"),
        labels(F.concat(own, F.transform(more, lambda n: n.label))).alias("labels"), share.alias("score")))).alias("licence"))
