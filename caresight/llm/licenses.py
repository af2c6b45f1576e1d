"""Licence notices found through a positional index of their rarest words.

Each notice template has a key phrase that must be present. The index lists, for the two
words of a key phrase that the fewest templates have, where they stand in it. A text's
words are looked up in the index once; each hit says where a key phrase would have to begin.
Where both words of a phrase agree on that place, the whole phrase is checked, and the share
of the template's words in their places is the score. Licences that are granted in many
wordings have only their name as key phrase; words that grant it and its version must
stand nearby, at no fixed distance. Everything is a DataFrame expression on the text's own
row: no join, no shuffle and one pass over the words, however many notices there are.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caresight.llm.common import unused_name

# Separators: every ASCII character but digits and letters (texts are lower-cased first).
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Notice:
    """``text`` is the usual wording, ``key`` the phrase in it that must be present.
    A ``certain`` notice gives its label wherever the key stands, whatever is around. With
    a ``version``, the key is a licence's name, which must be granted in that version."""

    label: str
    text: str
    key: str
    certain: bool = False
    version: str = ""


def named(label: str, name: str, version: str) -> Notice:
    return Notice(label, name, name, version=version)


NOTICES = (
    Notice("mit", "released under the mit license", "under the mit license", certain=True),
    Notice("apache-2", "licensed under the apache license version 2 0", "apache license version 2", certain=True),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc", certain=True),
    named("gpl-2", "gnu general public license", "2"),
    named("gpl-3", "gnu general public license", "3"),
    named("lgpl-2", "gnu library general public license", "2"),
    named("lgpl-2", "gnu lesser general public license", "2"),
    named("lgpl-3", "gnu lesser general public license", "3"),
    named("agpl-3", "gnu affero general public license", "3"),
    named("mpl-2", "mozilla public license", "2"),
    named("mpl-1", "mozilla public license", "1"),
    named("epl-1", "eclipse public license", "1"),
    named("epl-2", "eclipse public license", "2"),
    named("boost-1", "boost software license", "1"),
    named("artistic-2", "artistic license", "2"),
    named("eupl-1", "european union public licence", "1"),
    named("cddl-1", "common development and distribution license", "1"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge to any person"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies", "with or without fee is hereby granted provided that the above copyright notice"),
    Notice("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable", "in no event will the authors be held liable"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software released into the public domain"),
    Notice("cc0", "cc0 1 0 universal", "cc0 1 0"),
    Notice("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    Notice("cc-by-nc-sa", "licensed under cc by nc sa 4 0", "cc by nc sa"),
    Notice("cc-by-nc-nd", "licensed under cc by nc nd 4 0", "cc by nc nd"),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    Notice("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", "creative commons attribution sharealike"),
    Notice("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", "creative commons attribution noncommercial"),
)
# Words before and after a licence's name among which its grant and its version are looked
# for. One grant can name several licences, so that the last stands far from it.
BEFORE, AFTER = 17, 13


def words(text: str) -> Column:
    """The lower-cased words of a text; none for NULL."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), CAPITALS, CAPITALS.lower())
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def rarest_words(notices: tuple[Notice, ...]) -> list[list[str]]:
    """For each notice, the two words of its key phrase that the fewest templates have.

    Only words that the phrase has once count, so that each place is found once.
    """
    spread = Counter(word for n in notices for word in set(n.text.split()))
    keys = [n.key.split() for n in notices]
    return [sorted({w for w in key if key.count(w) == 1}, key=lambda w: (spread[w], -len(w), w))[:2] for key in keys]


def _in_places(listed: Column, hits: Column, phrase: list[str], rare: list[str]) -> Column:
    """Where ``phrase`` stands in the words ``listed`` (from 0): where its ``rare`` words'
    ``hits`` agree on its beginning, and all its words follow."""

    def beginnings(word: str) -> Column:
        return F.transform(F.filter(hits, lambda hit: hit["word"] == word), lambda hit: hit["at"] - phrase.index(word))

    agreed = reduce(F.array_intersect, map(beginnings, rare))
    wanted = F.array(*(F.lit(w) for w in phrase))
    return F.filter(agreed, lambda start: (start >= 0) & (F.slice(listed, F.greatest(start, F.lit(0)) + 1, len(phrase)) == wanted))


def _granted(listed: Column, name: str, version: str, place: Column) -> Column:
    """Whether the licence name at ``place`` is granted in a version: "version 2 of the"
    before it, or the first number after it and before any other licence."""
    start = F.greatest(place - BEFORE, F.lit(0))
    near = F.array_join(F.slice(listed, start + 1, place - start + len(name.split()) + AFTER), " ")
    grant = rf"\b(under|subject to|terms of) ([^ ]+ )*?{name}\b"
    ahead = rf"\bversion {version}( \d+)? of the {name}\b"
    after = rf"\b{name}( (?!v?\d|licen[sc]e\b)[^ ]+)* v?{version}\b"
    return near.rlike(grant) & near.rlike(f"{ahead}|{after}")


def _agreements(listed: Column, notice: list[str], shift: int, places: Column) -> Column:
    """For each place of the key phrase, the share of the notice's words that stand where
    the notice has them; the key phrase is ``shift`` words into it."""

    def share(place: Column) -> Column:
        hits = (F.get(listed, place - shift + i).eqNullSafe(F.lit(w)).cast("int") for i, w in enumerate(notice))
        return sum(hits, F.lit(0)) / len(notice)

    return F.transform(places, share)


def scanned(docs: DataFrame, text: str = "text", notices: tuple[Notice, ...] = NOTICES, least: float = 0.6) -> DataFrame:
    """``docs`` with their licence notices.

    New columns: n_words; n_base, first_word and last_word (number and positions, from 0,
    of the certain notices' key phrases; positions NULL if there are none); base_labels
    and labels (distinct, sorted, comma-joined; labels also has notices that agree with
    their template in at least ``least`` of its words); score (1 for a certain notice,
    else the best agreement, 0 without any). NULL and empty texts have none. Existing
    columns of these names are replaced.
    """
    keys, rarest = [n.key.split() for n in notices], rarest_words(notices)
    new = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kept = docs.drop(*new)
    all_words, all_hits, all_places, all_scores = (unused_name(docs, n) for n in ("words", "hits", "places", "scores"))
    listed = F.col(all_words)
    places, templates = [], []
    for notice, key, rare in zip(notices, keys, rarest):
        template = notice.text.split()
        shift = next(i for i in range(len(template)) if template[i : i + len(key)] == key)
        found = _in_places(listed, F.col(all_hits), key, rare)
        if notice.version:
            found = F.filter(found, partial(_granted, listed, notice.key, notice.version))
        places.append(found)
        templates.append((template, shift))
    indexed = sorted({word for rare in rarest for word in rare})
    marked = F.transform(listed, lambda word, i: F.when(word.isin(indexed), F.struct(word.alias("word"), i.alias("at"))))
    rows = (
        kept.withColumn(all_words, words(text))
        .withColumn(all_hits, F.array_compact(marked))
        .withColumn(all_places, F.array(*places))
    )
    scores = []
    for i, (notice, (template, shift)) in enumerate(zip(notices, templates)):
        own = F.col(all_places)[i]
        if notice.certain:
            scores.append(F.when(F.size(own) > 0, 1.0).otherwise(0.0))
        else:
            best = F.array_max(_agreements(listed, template, shift, own))
            scores.append(F.when(F.size(own) > 0, best).otherwise(0.0))
    rows = rows.withColumn(all_scores, F.array(*scores))
    base = F.flatten(F.array(*(F.col(all_places)[i] for i, n in enumerate(notices) if n.certain)))

    def joined(only_certain: bool) -> Column:
        given = (
            F.when(F.col(all_scores)[i] >= least, F.lit(n.label))
            for i, n in enumerate(notices)
            if n.certain or not only_certain
        )
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*given)))), ",")

    best = F.array_max(all_scores)
    return rows.select(
        *kept.columns,
        F.size(all_words).cast("bigint").alias("n_words"),
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(base).cast("bigint").alias("first_word"),
        F.array_max(base).cast("bigint").alias("last_word"),
        joined(True).alias("base_labels"),
        joined(False).alias("labels"),
        F.when(best >= least, best).otherwise(0.0).alias("score"),
    )
