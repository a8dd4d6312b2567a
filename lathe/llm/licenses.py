"""Licence notices in documents, by an exact set-similarity join.

A notice is found where a stretch of consecutive words, little longer than the notice,
contains the wanted share of the notice's distinct words; line breaks and comment signs
only separate words. Texts are read in overlapping blocks, so that every such stretch
lies whole in one of them. The join never compares all blocks with all notices: words
are ordered by how many documents hold them, rarest first, and a stretch that contains
enough of a notice must contain one of its first few words (prefix filter). Only such
pairs are verified. Everything is a SQL expression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.tables import load

#: Phrases that name a licence wherever their words stand in a row.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
#: Notices that are found by containment: (label, words).
NOTICES = (
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
)
#: Share of a notice's distinct words that a stretch of text must contain. The stretch
#: is longer than the notice by the same measure, which leaves room for added words.
CONTAINMENT = 0.8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: All that separates words once A-Z are in lower case.
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = _LETTER + "+"


def _lowered(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def _document_frequency(docs: DataFrame, words: Sequence[str]) -> dict[str, int]:
    """In how many documents each of ``words`` occurs."""
    held = F.array_intersect(F.split(_lowered(F.col("text")), _GAP), F.array(*map(F.lit, words)))
    counts = docs.select(F.explode(held).alias("word")).groupBy("word").count()
    return {r["word"]: r["count"] for r in counts.collect()}


def _blocks(text: Column, words: int) -> Column:
    """``text`` in parts of ``words`` words, each together with the next part."""
    parts = F.regexp_extract_all(text, F.lit(f"(?:{_WORD}+(?:{_GAP}+)?+){{1,{words}}}+"), F.lit(0))
    # The outer array names the parts, so that they are made once and not for every block.
    return F.flatten(F.transform(F.array(parts), lambda all_parts: F.transform(
        all_parts, lambda part, i: F.concat_ws("", part, F.get(all_parts, i + 1)))))


def contained_notices(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES,
                      containment: float = CONTAINMENT) -> DataFrame:
    """``id``, ``label`` and ``score`` (the share of the notice's words) for every block
    of ``docs`` (``id``, ``text``) that contains a notice; one where two blocks overlap
    is in both. Words are counted over all documents; the few notices and their counts
    are part of the plan."""
    sets = [(label, set(words.split()), ceil(len(words.split()) / containment)) for label, words in notices]
    frequency = _document_frequency(docs, sorted(set().union(*(w for _, w, _ in sets))))
    ordered = [(label, sorted(words, key=lambda w: (frequency.get(w, 0), w)), span) for label, words, span in sets]
    prefixes, known = [], []
    for number, (label, words, span) in enumerate(ordered):
        need = ceil(containment * len(words) - 1e-9)
        prefixes += [(w, number) for w in words[:len(words) - need + 1]]
        known.append((number, label, words, need, span))
    first_words = sorted({w for w, _ in prefixes})
    spark = docs.sparkSession
    prefix = spark.createDataFrame(prefixes, "word string, notice int")
    known = spark.createDataFrame(known, "notice int, label string, words array<string>, need int, span int")
    # Most texts and blocks hold no first word and are spared the split into words.
    likely = f"(?i)(?<!{_LETTER})(?:{'|'.join(first_words)})(?!{_LETTER})"
    blocks = (docs.where(F.col("text").rlike(likely))
              .select("id", F.explode(F.filter(_blocks(_lowered(F.col("text")), max(span for *_, span in sets)),
                                               lambda block: block.rlike(likely))).alias("block"))
              .select("id", F.array_remove(F.split("block", _GAP), "").alias("block_words"))
              .withColumn("word", F.explode(F.array_intersect("block_words", F.array(*map(F.lit, first_words))))))
    shared = lambda some: F.size(F.array_intersect(some, F.col("words")))
    starts = F.sequence(F.lit(1), F.greatest(F.size("block_words") - F.col("span") + 1, F.lit(1)))
    most = F.array_max(F.transform(starts, lambda i: shared(F.slice("block_words", i, F.col("span")))))
    return (blocks.join(F.broadcast(prefix), "word").join(F.broadcast(known), "notice")
            .where(shared(F.col("block_words")) >= F.col("need"))
            .select("id", "label", "need", most.alias("most"), F.size("words").alias("n")).where("most >= need")
            .select("id", "label", (F.col("most") / F.col("n")).alias("score")))


def _phrase_places(text: Column, phrases: Mapping[str, str]) -> tuple[Column, Column, Column, Column]:
    """For lower-case ``text``: the number of places of all phrases, the words before
    the first and before the last of them, and the labels found."""
    # Two spaces between words, so that neighbouring places share no character.
    spaced = F.concat(F.lit(" "), F.trim(F.regexp_replace(text, _GAP, "  ")), F.lit(" "))
    count, firsts, lasts, labels = F.lit(0), [], [], []
    for label, phrase in phrases.items():
        wanted = " " + phrase.replace(" ", "  ") + " "
        parts = F.split(spaced, wanted)
        n = F.size(parts) - 1
        words_in = lambda part: F.regexp_count(part, F.lit(r"[^ ]+"))
        count = count + n
        firsts.append(F.when(n > 0, words_in(F.get(parts, F.lit(0)))))
        before_last = words_in(spaced) - words_in(F.element_at(parts, -1)) - len(phrase.split())
        lasts.append(F.when(n > 0, before_last))
        labels.append(F.when(n > 0, F.lit(label)))
    return count, F.array_min(F.array(*firsts)), F.array_max(F.array(*lasts)), F.array_compact(F.array(*labels))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_base`` (places of the phrases in
    PHRASES), ``first_word`` and ``last_word`` (where the first and last of them
    start), ``base_labels``, ``labels`` (with those of contained notices) and
    ``score`` (1 for a phrase, else the largest containment, else 0).

    A null text counts as empty. Rows that repeat an id share the notices found in
    any of them; a null id has those of its own phrases only. An empty table gives
    an empty result."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = (contained_notices(rows).groupBy("id")
             .agg(F.collect_set("label").alias("more"), F.max("score").alias("share")))
    # Every phrase holds one of these; other texts need no closer look.
    text = _lowered(F.when(F.col("text").rlike(r"(?i)license|cc[^a-z0-9]+by"), F.col("text")).otherwise(F.lit("")))
    count, first, last, labels = _phrase_places(F.col("lowered"), PHRASES)
    based = (rows.select("id", F.regexp_count("text", F.lit(_WORD)).cast("bigint").alias("n_words"), text.alias("lowered"))
             .select("id", "n_words", count.cast("bigint").alias("n_base"), first.cast("bigint").alias("first_word"),
                     last.cast("bigint").alias("last_word"), labels.alias("base")))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return based.join(found, "id", "left").select(
        F.col("id").alias(id_col), "n_words", "n_base", "first_word", "last_word", joined(F.col("base")).alias("base_labels"),
        joined(F.concat("base", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in each document."""
    return find_licenses(load(spark, data_dir, "documents"))
