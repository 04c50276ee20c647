"""Finding licence notices in texts.

Templates of common notices are indexed by their rarest words: each lists the
templates it occurs in and at which position.  Where two rare words of a
template stand at the same distance in a text as in the template, they propose
that it starts there.  The template is then compared word by word: its key
phrase must stand in place, and the words in place must make up a high share
of it, where words that are rare across all texts weigh more.

So many rare words are indexed that a passage with such a share has at least
two of them; no notice is missed for being proposed by too few.

The phrases that name a licence outright are counted wherever they stand.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.scratch import stored

# The phrases that name a licence, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label, wording and key phrase of common notices, by passages that are worded alike everywhere.
TEMPLATES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("gpl", "licensed under the gnu general public license", "general public license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu",
     "redistribute it and or modify"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    ("cc-by", "licensed under a creative commons attribution", "creative commons attribution"),
    ("mit", "the software is provided as is without warranty of any kind express or implied including but not limited to "
     "the warranties of merchantability fitness for a particular purpose and noninfringement", "provided as is"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at",
     "in compliance with the license"),
    ("gpl", "under the terms of the gnu general public license as published by the free software foundation",
     "gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation",
     "lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license as published by the free software foundation",
     "affero general public license"),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the "
     "following disclaimer", "redistributions of source code"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
     "following disclaimer in the documentation and or other materials provided with the distribution",
     "redistributions in binary form"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
     "granted", "permission to use copy modify"),
    ("zlib", "altered source versions must be plainly marked as such and must not be misrepresented as being the original "
     "software", "altered source versions"),
    ("boost", "distributed under the boost software license version 1 0", "boost software license"),
    ("epl", "made available under the terms of the eclipse public license", "eclipse public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
]
SHARE = 0.8
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of digits, a-z and non-ASCII characters, after lower-casing A-Z; null counts as empty."""
    # U+0130 and U+212A are the only other characters whose lower case holds an ASCII letter.
    kept = F.translate(F.coalesce(text, F.lit("")), "İK", "ıĸ")
    return F.array_remove(F.split(F.lower(kept), _SEPARATORS), "")


def _starts(word: Column, offset: Column) -> Column:
    """Where a phrase would start that has ``word`` at ``offset``, from the column ``hits``."""
    return F.transform(F.filter("hits", lambda h: h["word"] == word), lambda h: h["at"] - offset)


def _stands(phrase: str) -> Column:
    """The places where the words of ``phrase`` follow one another."""
    return reduce(F.array_intersect, [_starts(F.lit(word), F.lit(k)) for k, word in enumerate(phrase.split())])


def parts_of(text: str, rarity: dict[str, float]) -> list[float]:
    """What each word of a template counts for; together they make 1."""
    weights = [rarity[w] for w in text.split()]
    return [w / sum(weights) for w in weights]


def indexed_places(parts: list[float]) -> set[int]:
    """The rarest places of a template, given each place's part of the whole.

    They are the fewest of which at least two are in any passage that has ``SHARE``
    of the template, or all places if there are no such few.
    """
    rarest = sorted(range(len(parts)), key=lambda k: (-parts[k], k))
    taken = 0.0
    for n, k in enumerate(rarest[1:], 2):  # the rarest place alone never suffices
        taken += parts[k]
        if taken > 1 - SHARE + 1e-9:
            return set(rarest[:n])
    return set(rarest)


def _template(label: str, text: str, key: str, rarity: dict[str, float]) -> Column:
    """A template as a constant: its label and, for each place, the word and what it counts for."""
    words, phrase = text.split(), key.split()
    parts = parts_of(text, rarity)
    rare = indexed_places(parts)
    first = next(k for k in range(len(words)) if words[k:k + len(phrase)] == phrase)
    return F.struct(F.lit(label).alias("label"), F.array(*(
        F.struct(F.lit(k).alias("at"), F.lit(w).alias("word"), F.lit(parts[k]).alias("part"),
                 F.lit(first <= k < first + len(phrase)).alias("key"), F.lit(k in rare).alias("rare"))
        for k, w in enumerate(words))).alias("places"))


def _proposed(template: Column) -> Column:
    """Where two or more rare words in ``hits`` say that ``template`` starts."""
    none = F.array().cast("array<int>")
    starts = F.transform(F.filter(template["places"], lambda p: p["rare"]), lambda p: _starts(p["word"], p["at"]))
    return F.aggregate(
        starts, F.struct(none.alias("once"), none.alias("again")),
        lambda seen, new: F.struct(
            F.array_union(seen["once"], new).alias("once"),
            F.array_union(seen["again"], F.array_intersect(seen["once"], new)).alias("again")),
        lambda seen: seen["again"])


def _share(template: Column, start: Column) -> Column:
    """The share of ``template`` that stands in ``words`` from ``start`` on, 0 without its key phrase."""
    stands = lambda p: F.coalesce(F.get("words", start + p["at"]) == p["word"], F.lit(False))
    return F.when(F.forall(template["places"], lambda p: ~p["key"] | stands(p)), F.aggregate(
        template["places"], F.lit(0.0), lambda total, p: total + F.when(stands(p), p["part"]).otherwise(0.0))
    ).otherwise(0.0)


def scan(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of every text.

    Returns one row per row of ``docs``: ``doc_id``; ``n_words``; ``n_base``,
    ``first_word`` and ``last_word``, the number of places of the licence phrases
    and their smallest and largest start (null without any); ``base_labels`` and
    ``labels``, comma-joined and sorted, from the phrases alone and with the
    notices; and ``score``, the highest share of a notice found, 0 without one.
    Null and empty texts have no words; repeated rows are judged one by one.
    """
    vocabulary = sorted({w for _, text, _ in TEMPLATES for w in text.split()} | {w for p in PHRASES for w in p.split()})
    # A key phrase's words can only follow one another where its longest word occurs at all.
    anchors = sorted({max(key.split(), key=len) for key in [*PHRASES, *(key for _, _, key in TEMPLATES)]})
    words = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    sized = words.select("doc_id", "words", F.size("words").cast("long").alias("n_words"),
                         F.array_intersect("words", F.array(*map(F.lit, vocabulary))).alias("licence_words"))
    maybe = F.arrays_overlap("licence_words", F.array(*map(F.lit, anchors)))
    known = F.transform("words", lambda w: F.when(w.isin(vocabulary), w))  # null at all other words
    read = stored(sized.select("doc_id", "n_words", "licence_words", F.when(maybe, known).alias("words")),
                  "licence-words")

    seen = read.select(F.explode("licence_words").alias("word")).groupBy("word").count().collect()  # the vocabulary
    total = max(read.count(), 1)
    rarity = {w: math.log(1 + total) for w in vocabulary} | {r.word: math.log((1 + total) / r["count"]) for r in seen}
    templates = F.array(*(_template(*t, rarity) for t in TEMPLATES))
    looked_up = {w for p in PHRASES for w in p.split()} | {
        text.split()[k] for _, text, _ in TEMPLATES for k in indexed_places(parts_of(text, rarity))}

    hits = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))),
                    lambda h: h["word"].isin(sorted(looked_up)))
    found = read.select("doc_id", "n_words", "words", hits.alias("hits")).select(
        "doc_id", "n_words", *(_stands(p).alias(label) for p, label in PHRASES.items()),
        F.transform(templates, lambda t: F.struct(t["label"].alias("label"), F.array_max(
            F.transform(_proposed(t), lambda start: _share(t, start))).alias("share"))).alias("notices"))
    starts = F.concat(*PHRASES.values())
    base = F.array_compact(F.array(*(F.when(F.size(label) > 0, F.lit(label)) for label in PHRASES.values())))
    notices = F.transform(F.filter("notices", lambda t: t["share"] >= SHARE), lambda t: t["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.coalesce(F.size(starts), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, notices)).alias("labels"),
        F.round(F.coalesce(F.array_max(F.transform("notices", lambda t: t["share"])), F.lit(0.0)), 6).alias("score"))
