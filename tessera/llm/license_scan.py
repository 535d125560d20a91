"""Finding license statements in texts, with Spark SQL functions only.

A signature is a regular expression over a text's words in lower case, separated
by single spaces. Its keyword is marked with ``@``. Only documents that hold a
keyword at all are split into words, and only signatures of a keyword that
occurs are tried, each on the few words around it.

Signatures have a rank. A find that lies inside another of the same or a better
rank is dropped, so "gnu lesser general public license version 3" does not also
report the plainer names inside it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import id_and_text, load

STATED, NAMED, MENTIONED = 1, 2, 3
CERTAINTY = {STATED: 1.0, NAMED: 0.8, MENTIONED: 0.5}

# Words before and after a keyword that a signature may reach.
REACH = 14

# Signatures that are always reported, wherever they stand.
FIXED = {
    "under the mit @license": "mit",
    "apache @license version 2": "apache-2",
    "@cc by nc": "cc-by-nc",
}

# Names of licenses without versions, as they are written before the word "license".
PLAIN = {
    "0bsd": "zero clause bsd",
    "afl-3": "academic free",
    "artistic-2": "artistic",
    "beerware": "beerware",
    "boost-1": "boost( software)?",
    "bsd-2-clause": "(bsd 2 clause|simplified bsd|freebsd|2 clause bsd)",
    "bsd-3-clause": "(bsd 3 clause|new bsd|modified bsd|revised bsd|3 clause bsd)",
    "bsd": "bsd",
    "cddl-1": "common development and distribution",
    "curl": "curl",
    "ecl-2": "educational community",
    "eupl-1-2": "european union public",
    "isc": "isc",
    "mit": "(mit|expat|x11)",
    "ms-pl": "microsoft public",
    "ms-rl": "microsoft reciprocal",
    "mulan-2": "mulan permissive software",
    "ncsa": "(university of illinois|ncsa)( open source)?",
    "odbl-1": "open( data commons open)? database",
    "ofl-1-1": "(sil )?open font",
    "osl-3": "open software",
    "php-3": "php",
    "postgresql": "postgresql",
    "python-2": "python software foundation",
    "ruby": "ruby",
    "unicode": "unicode",
    "upl-1": "universal permissive",
    "vim": "vim",
    "wtfpl": "do what the fuck you want to public",
    "zlib": "zlib( libpng)?",
    "zpl-2": "zope public",
}

# Names of licenses that come in versions.
VERSIONED = {
    "apache": ("apache( software)?", ("1", "1 1", "2")),
    "agpl": ("(gnu )?(affero general public|agpl)", ("1", "3")),
    "cpl": ("common public", ("1",)),
    "epl": ("eclipse public", ("1", "2")),
    "gfdl": ("gnu free documentation", ("1 1", "1 2", "1 3")),
    "gpl": ("(gnu )?(general public|gpl)", ("1", "2", "3")),
    "lgpl": ("(gnu )?((lesser|library) general public|lgpl)", ("2", "2 1", "3")),
    "lppl": ("latex project public", ("1 2", "1 3")),
    "mpl": ("mozilla public", ("1", "1 1", "2")),
}

# Creative Commons terms as abbreviated and as written out.
COMMONS = {
    "by": "attribution",
    "by sa": "attribution share ?alike",
    "by nd": "attribution no ?deriv(ative)?s",
    "by nc": "attribution non ?commercial",
    "by nc sa": "attribution non ?commercial share ?alike",
    "by nc nd": "attribution non ?commercial no ?deriv(ative)?s",
}
COMMONS_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")

# Licenses known by their own wording and by the notices that they ask for, which is
# how most files carry one.
WORDINGS = {
    "permission is hereby @granted free of charge to any person obtaining a copy of this software and": "mit",
    "to deal in the software without @restriction including without limitation the rights": "mit",
    "the above @copyright notice and this permission notice shall be included in all copies or": "mit",
    "to deal with the software without @restriction including without limitation the rights": "ncsa",
    "obtaining a copy of this software associated @documentation and or data": "upl-1",
    "@granted free of charge to any person obtaining a copy of the unicode data": "unicode",
    "@granted free of charge to any person or organization obtaining a copy of": "boost-1",
    "the software shall be used for good not @evil": "json",
    "shall not be used in @advertising or otherwise to promote the sale use or other dealings": "x11",
    "for any purpose with or without fee is hereby @granted provided that the above copyright notice": "isc",
    "for any purpose with or without fee is hereby @granted the software is provided as is": "0bsd",
    "documentation for any purpose without fee and without a written agreement is hereby @granted": "postgresql",
    "redistribution and use in source and @binary forms with or without modification are permitted": "bsd",
    "redistribution and use in source and @binary forms with or without modification is permitted": "php-3",
    "nor the names of its contributors may be used to @endorse or promote products": "bsd-3-clause",
    "may be used to @endorse or promote products derived from this software without specific prior": "bsd-3-clause",
    "all @advertising materials mentioning features or use of this software must display": "bsd-4-clause",
    "includes software developed by the @openssl project": "openssl",
    "you may not use this file except in @compliance with the license you may obtain": "apache-2",
    "apache @license version 2 0 january 2004": "apache-2",
    "unless required by applicable law or agreed to in writing software distributed under the @license": "apache-2",
    "subject to the terms and conditions of this @license each contributor hereby grants to you a perpetual": "apache-2",
    "gnu general public license as published by the free software @foundation either version 2": "gpl-2",
    "gnu general public license as published by the free software @foundation either version 3": "gpl-3",
    "gnu general public license version 2 as published by the free software @foundation": "gpl-2",
    "gnu general public license version 3 as published by the free software @foundation": "gpl-3",
    "gnu general public @license version 1 february 1989": "gpl-1",
    "gnu general public @license version 2 june 1991": "gpl-2",
    "gnu general public @license version 3 29 june 2007": "gpl-3",
    "the licenses for most software are designed to take away your @freedom to share": "gpl-2",
    "is a free @copyleft license for software and other kinds of works": "gpl-3",
    "lesser general public license as published by the free software @foundation either version 2 1": "lgpl-2-1",
    "lesser general public license as published by the free software @foundation either version 3": "lgpl-3",
    "library general public license as published by the free software @foundation either version 2": "lgpl-2",
    "gnu lesser general public @license version 2 1 february 1999": "lgpl-2-1",
    "gnu lesser general public @license version 3 29 june 2007": "lgpl-3",
    "gnu library general public @license version 2 june 1991": "lgpl-2",
    "affero general public license as published by the free software @foundation either version 3": "agpl-3",
    "gnu affero general public @license version 3 19 november 2007": "agpl-3",
    "under the terms of the gnu free @documentation license version 1 3": "gfdl-1-3",
    "this source code form is subject to the terms of the @mozilla public license v 2 0": "mpl-2",
    "if a copy of the @mpl was not distributed with this file": "mpl-2",
    "@mozilla public license version 2 0 1 definitions": "mpl-2",
    "the contents of this file are subject to the @mozilla public license version 1 1": "mpl-1-1",
    "is provided under the terms of this @eclipse public license agreement": "epl",
    "made available under the terms of the @eclipse public license (v |version )?2 0": "epl-2",
    "made available under the terms of the @eclipse public license (v |version )?1 0": "epl-1",
    "is provided under the terms of this common public @license agreement": "cpl-1",
    "this file are subject to the terms of the common development and @distribution license": "cddl-1",
    "this is free and @unencumbered software released into the public domain": "unlicense",
    "you just do what the @fuck you want to": "wtfpl",
    "in no event will the authors be held @liable for any damages arising from the use of this software": "zlib",
    "@granted to anyone to use this software for any purpose including commercial applications": "zlib",
    "you retain this notice you can do whatever you want with this @stuff": "beerware",
    "the laws of most @jurisdictions throughout the world automatically confer exclusive copyright": "cc0-1",
    "has waived all copyright and related or @neighboring rights": "cc0-1",
    "by exercising the @licensed rights defined below you accept and agree to be bound": "creative-commons",
    "establishes the terms under which a given free software @package may be copied": "artistic-2",
    "the intent of this document is to state the conditions under which a @package may be copied": "artistic-1",
    "this font software is @licensed under the sil open font license version 1 1": "ofl-1-1",
    "this @license agreement is between the python software foundation": "python-2",
    "you may make and give away @verbatim copies of the source form of the software": "ruby",
    "this @license governs use of the accompanying software if you use the software you accept": "ms-pl",
    "make non production use of the @licensed work": "busl-1-1",
    "according to the terms and conditions of the @mulan psl v2": "mulan-2",
    "this european union public @licence the eupl applies to the work": "eupl-1-2",
    "this database is made available under the open @database license": "odbl-1",
    "this academic free @license the license applies to any original work": "afl-3",
    "this open software @license the license applies to any original work": "osl-3",
}

# What separates words: all ASCII but digits and letters.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Signature:
    label: str
    pattern: str
    rank: int
    fixed: bool = False

    @property
    def keyword(self) -> str:
        """The marked word, or the stem that all spellings of "license" share."""
        word = re.search(r"@(\w+)", self.pattern)[1]
        return "licen" if word.startswith("licen") else word


def signatures() -> list[Signature]:
    """All signatures: the wordings, and what is built from the names above."""
    found = [Signature(label, pattern, STATED, fixed=True) for pattern, label in FIXED.items()]
    found += [Signature(label, pattern, STATED) for pattern, label in WORDINGS.items()]
    license_word, under = "@licen[sc]e", "under (the )?(terms of )?(the )?"

    def forms(label: str, name: str) -> None:
        found.append(Signature(label, f"{under}{name} {license_word}", STATED))
        found.append(Signature(label, f"@licen[sc]ed under (the )?{name}( licen[sc]e)?", STATED))
        found.append(Signature(label, f"spdx @license identifier {label.replace('-', ' ')}", STATED))
        found.append(Signature(label, f"{name} {license_word}", NAMED))

    for label, name in PLAIN.items():
        forms(label, name)
    for family, (name, versions) in VERSIONED.items():
        forms(family, name)
        for version in versions:
            label = f"{family}-{version.replace(' ', '-')}"
            number = f"(version |v ?)?{version}( 0)?"
            found.append(Signature(label, f"({under})?{name} {license_word} {number}( or later)?", STATED))
            found.append(Signature(label, f"@licen[sc]ed under (the )?{name}( licen[sc]e)? {number}", STATED))
            found.append(Signature(label, f"spdx @license identifier {family} {version}( 0)?( only| or later)?", STATED))
            if family in ("agpl", "gpl", "lgpl", "mpl", "epl"):
                found.append(Signature(label, f"(gnu )?@{family} {number}", NAMED))
    for terms, written in COMMONS.items():
        label = f"cc-{terms.replace(' ', '-')}"
        found.append(Signature(label, f"@cc {terms}", NAMED))
        found.append(Signature(label, f"@creative commons {written}", NAMED))
        for version in COMMONS_VERSIONS:
            exact = f"{label}-{version.removesuffix(' 0').replace(' ', '-')}"
            found.append(Signature(exact, f"@cc {terms} {version}", STATED))
            found.append(Signature(exact, f"@creative commons {written} {version}", STATED))
    found.append(Signature("cc0-1", "@cc0( 1 0)?", NAMED))
    found.append(Signature("public-domain", "(in|into|to) the @public domain", MENTIONED))
    found.append(Signature("proprietary", "all @rights reserved", MENTIONED))
    return found


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _finds(rules: list[Signature], words: str) -> Column:
    """All signature matches in a column of words, as an array of structs."""
    keywords = sorted({rule.keyword for rule in rules})
    of_keyword = {keyword: [rule for rule in rules if rule.keyword == keyword] for keyword in keywords}

    def described(rule: Signature) -> Column:
        return F.struct(F.lit(rule.label).alias("label"), F.lit(rule.rank).alias("rank"), F.lit(rule.fixed).alias("fixed"))

    descriptions = F.create_map(
        *[part for keyword, own in of_keyword.items() for part in (F.lit(keyword), F.array(*map(described, own)))]
    )

    def matched(place: Column) -> Column:
        """What each signature of the keyword matches. Patterns are literals, so each
        is compiled once."""
        texts = F.lit(None)
        for keyword, own in of_keyword.items():
            found = [F.regexp_substr(place["context"], F.lit(f"(?<= ){rule.pattern}(?= )")) for rule in own]
            texts = F.when(place["key"] == keyword, F.array(*found)).otherwise(texts)
        return texts

    def key(word: Column) -> Column:
        return F.when(word.startswith("licen"), F.lit("licen")).otherwise(word)

    def around(word: Column, at: Column) -> Column:
        before = F.slice(words, F.greatest(at - REACH + 1, F.lit(1)), F.least(at, F.lit(REACH)))
        after = F.slice(words, at + 1, F.lit(REACH))
        context = F.concat(F.lit(" "), F.array_join(before, " "), F.lit(" @"), F.array_join(after, " "), F.lit(" "))
        return F.when(key(word).isin(keywords), F.struct(at.alias("at"), key(word).alias("key"), context.alias("context")))

    def tried(place: Column) -> Column:
        def match(text: Column, rule: Column) -> Column:
            start = place["at"] - _spaces(F.substring_index(text, "@", 1))
            return F.when(
                text.isNotNull(),
                F.struct(start.alias("start"), (-start - _spaces(text) - 1).alias("minus_end"), rule["rank"], rule["label"], rule["fixed"]),
            )

        return F.filter(F.zip_with(matched(place), F.element_at(descriptions, place["key"]), match), lambda m: m.isNotNull())

    places = F.filter(F.transform(words, around), lambda place: place.isNotNull())
    return F.array_sort(F.flatten(F.transform(places, tried)))


def _outermost(finds: str) -> Column:
    """The labels and ranks of finds that no earlier one of the same or a better
    rank contains. Finds come ordered by start and the longest first, so it is
    enough to know how far each rank has reached."""
    ranks = sorted(CERTAINTY)
    kind = "struct<reach: array<int>, kept: array<struct<label: string, rank: int>>>"
    start = F.struct(F.array(*[F.lit(0) for _ in ranks]).alias("reach"), F.array().alias("kept")).cast(kind)

    def take(state: Column, find: Column) -> Column:
        end = -find["minus_end"]
        inside = F.element_at(state["reach"], find["rank"]) >= end
        one = F.array(F.struct(find["label"].alias("label"), find["rank"].alias("rank")))
        reach = F.transform(
            state["reach"], lambda far, i: F.when(i + 1 >= find["rank"], F.greatest(far, end)).otherwise(far)
        )
        kept = F.when(inside, state["kept"]).otherwise(F.array_union(state["kept"], one))
        return F.struct(reach.alias("reach"), kept.alias("kept")).cast(kind)

    return F.aggregate(finds, start, take, lambda state: state["kept"])


def find_licenses(
    docs: DataFrame, rules: list[Signature] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id``, ``n_words``, ``fixed`` (every place of a
    fixed phrase, as ``start`` in words and ``label``), ``licenses`` (the sorted
    labels found) and ``score`` (certainty of the surest find, 0 without any).

    NULL and empty texts have no words and no finds. Nothing is shuffled.
    """
    rules = signatures() if rules is None else rules
    stems = sorted({rule.keyword for rule in rules})
    plain = id_and_text(docs, id_col, text_col).select(
        "id", F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), GAP, " ")).alias("plain")
    )
    lower = F.lower("plain")
    holds_keyword = reduce(or_, [lower.contains(stem) for stem in stems])
    rows = plain.select(
        "id",
        F.when(F.col("plain") == "", 0).otherwise(F.size(F.split("plain", " "))).cast("bigint").alias("n_words"),
        F.when(holds_keyword, F.split(F.translate("plain", UPPER, LOWER), " "))
        .otherwise(F.array().cast("array<string>"))
        .alias("words"),
    )
    found = rows.select("id", "n_words", _finds(rules, "words").alias("finds"))
    fixed = F.transform(
        F.filter("finds", lambda m: m["fixed"]), lambda m: F.struct(m["start"].alias("start"), m["label"].alias("label"))
    )
    kept = found.select("id", "n_words", fixed.alias("fixed"), _outermost("finds").alias("kept"))
    certainty = F.create_map(*[F.lit(x) for pair in CERTAINTY.items() for x in pair])
    labels = F.array_union(F.col("kept.label"), F.col("fixed.label"))
    return kept.select(
        "id",
        "n_words",
        "fixed",
        F.array_sort(labels).alias("licenses"),
        F.coalesce(F.element_at(certainty, F.array_min("kept.rank")), F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License statements in every document: the places of the fixed phrases and
    the labels of all finds."""
    found = find_licenses(load(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size("fixed").cast("bigint").alias("n_base"),
        F.array_min("fixed.start").cast("bigint").alias("first_word"),
        F.array_max("fixed.start").cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("fixed.label")), ",").alias("base_labels"),
        F.array_join("licenses", ",").alias("labels"),
        "score",
    )
