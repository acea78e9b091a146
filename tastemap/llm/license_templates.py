"""Licence notices in texts by an exact set-similarity join, in DataFrame operations only.

Texts are cut into overlapping blocks of words.  Tokens are ordered by how rare
they are in the whole corpus; a block can hold enough of a notice only if it has
one of the notice's rarest tokens, is long enough and has enough tokens left after
the first shared one.  What passes these filters is compared in full, and must hold
the words that tell the notice's licence from others, one after the other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.common import stored, text_rows

#: Notices to look for, in lower-case words, and the licence each one names.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under the gnu general public license version 3": "gpl-3",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2",
}
#: Words in a row without which a notice does not name its licence, however much of the rest is there.
NAMING = {"mit": "mit license", "apache-2": "apache license version 2", "cc-by-nc": "by nc", "gpl-3": "general public license version 3", "mpl-2": "mozilla public license v 2"}
#: Phrases that name a licence wherever their words stand in a row.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Share of a notice's distinct words that a block must hold; least words from one block's start to the next.
CONTAINMENT, STEP = 0.8, 20
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _phrase_places(words: Column) -> Column:
    """(first word, label) of every place where a phrase stands."""
    found = []
    for phrase, label in PHRASES.items():
        parts = phrase.split()

        def stands(i, parts=parts):
            same = F.get(words, i) == parts[0]
            for k, w in enumerate(parts[1:], 1):
                same = same & F.coalesce(F.get(words, i + k) == w, F.lit(False))
            return same

        at = F.filter(F.sequence(F.lit(0), F.size(words) - 1), _one(stands))
        places = F.transform(at, _labelled(label))
        found.append(F.when(F.array_contains(words, parts[-1]) & F.array_contains(words, parts[0]), places).otherwise(F.array().cast("array<struct<start:bigint,label:string>>")))
    return F.concat(*found)


def _one(test):
    return lambda i: test(i)


def _labelled(label: str):
    return lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label"))


def find_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: dict[str, str] = NOTICES, naming: dict[str, str] = NAMING
) -> DataFrame:
    """Per text: id, n_words, places (start word and label of each phrase), labels, score.

    ``notices`` maps lower-case words to the licence that they stand for; whole licence
    texts will do.  A block spans two steps, and a step is at least as long as the
    longest notice, so every notice lies in some block.  ``naming`` gives the words that
    must stand in a row in a block, for notices that have them.
    ``labels`` joins phrases and notices; ``score`` is the largest share of a
    notice found in a block, 1 where a phrase stands.  Null and empty texts have none.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    split = F.filter(F.split(F.translate("text", upper, lower), NO_WORD), lambda w: w != "")
    step = max(STEP, *(len(n.split()) for n in notices))
    vocabulary = sorted({w for n in notices for w in n.split()} | {w for p in PHRASES for w in p.split()})
    texts = text_rows(docs, id_col, text_col).select("id", split.alias("words"))
    counts = texts.select(F.explode("words").alias("w")).where(F.col("w").isin(vocabulary)).groupBy("w").agg(F.count("*").alias("n"))
    often = {r.w: r.n for r in counts.collect()}
    rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (often.get(w, 0), w)))}
    prefixes = []
    for text, label in notices.items():
        order = sorted({rank[w] for w in text.split()})
        need = math.ceil(CONTAINMENT * len(order))
        name = naming.get(label, "")
        prefixes += [(token, i, need, order, name if name in text else "", label) for i, token in enumerate(order[: len(order) - need + 1])]
    spark = docs.sparkSession
    notice = spark.createDataFrame(prefixes, "token int, before int, need int, notice array<int>, name string, label string")
    rare = F.array(*(F.lit(w) for w in vocabulary if rank[w] in {p[0] for p in prefixes}))

    near = F.arrays_overlap("words", rare) | F.array_contains("words", "nc") | F.array_contains("words", "license")
    small = stored(texts.select("id", F.size("words").cast("long").alias("n_words"), F.when(near, F.col("words")).alias("words")), "licence-words")
    phrases = F.when(F.col("words").isNull(), F.array().cast("array<struct<start:bigint,label:string>>")).otherwise(_phrase_places(F.col("words")))
    ranks = F.create_map(*(x for w, i in rank.items() for x in (F.lit(w), F.lit(i))))
    starts = F.sequence(F.lit(0), F.floor((F.size("words") - 1) / step).cast("int"))
    blocks = small.where("words is not null and size(words) > 0").withColumn("block", F.explode(starts))
    held = F.slice("words", F.col("block") * step + 1, F.lit(2 * step))
    tokens = F.array_sort(F.array_distinct(F.filter(F.transform(held, lambda w: F.try_element_at(ranks, w)), lambda r: r.isNotNull())))
    # The names that stand in the block, found in its words with a blank on either side.
    line = F.concat(F.lit(" "), F.array_join(held, " "), F.lit(" "))
    names = F.array(F.lit(""), *(F.when(F.contains(line, F.lit(f" {n} ")), n) for n in sorted(set(naming.values()))))
    blocks = blocks.select("id", tokens.alias("tokens"), names.alias("names")).where(F.size("tokens") > 0)
    pairs = blocks.select("id", "tokens", "names", F.posexplode("tokens").alias("place", "token")).join(F.broadcast(notice), "token")
    left = F.least(F.size("notice") - F.col("before"), F.size("tokens") - F.col("place"))
    pairs = pairs.where((F.size("tokens") >= F.col("need")) & (left >= F.col("need")))
    shared = F.size(F.array_intersect("tokens", "notice"))
    named = F.coalesce(F.array_contains("names", F.col("name")), F.lit(False))
    found = pairs.where((shared >= F.col("need")) & named).groupBy("id").agg(F.collect_set("label").alias("noticed"), F.max(shared / F.size("notice")).alias("share"))
    out = small.select("id", "n_words", phrases.alias("places")).join(found, "id", "left")
    labels = F.array_sort(F.array_distinct(F.concat(F.transform("places", lambda p: p.label), F.coalesce("noticed", F.array().cast("array<string>")))))
    score = F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0)))
    return out.select(F.col("id").alias(id_col), "n_words", "places", labels.alias("labels"), score.alias("score"))
