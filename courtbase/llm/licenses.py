"""Finding licence statements by ordered signature rules.

Each rule is a regular expression for one way to state one licence, with the
words that every match of it contains: a cue, such as "licen", and words of the
licence's name. They are searched for one by one, as any white space may stand
between them. Most texts hold no cue and are done after a plain search; on the
others only rules run whose cue and name both occur. Overlapping detections are resolved by containment: one that lies
inside another says less and is dropped, and of two at the same place the rule
with the smaller priority number stays.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that always count, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Characters between words: ASCII other than letters and digits.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

#: Label, keywords, and how the licence's name is written.
NAMES = [
    ("mit", "mit", r"mit(?:/x11)?"),
    ("mit", "expat", r"expat"),
    ("apache-1.1", "apache", r"apache(?: software)?(?: license)?,? (?:version |v)?1\.1"),
    ("apache-2", "apache", r"apache(?: software)?(?: license)?,? (?:version |v)?2(?:\.0)?"),
    ("bsd-2-clause", "bsd", r"(?:simplified|2-clause|two-clause|freebsd) bsd"),
    ("bsd-3-clause", "bsd", r"(?:new|modified|revised|3-clause|three-clause) bsd"),
    ("bsd-4-clause", "bsd", r"(?:original|4-clause|four-clause) bsd"),
    ("isc", "isc", r"isc"),
    ("zlib", "zlib", r"zlib(?:/libpng)?"),
    ("gpl-2", "general public", r"gnu general public license,? (?:version |v)2(?:\.0)?"),
    ("gpl-3", "general public", r"gnu general public license,? (?:version |v)3(?:\.0)?"),
    ("gpl-2", "gpl", r"(?:gnu )?gpl ?-?(?:version |v)?2(?:\.0)?"),
    ("gpl-3", "gpl", r"(?:gnu )?gpl ?-?(?:version |v)?3(?:\.0)?"),
    ("lgpl-2.1", "lesser", r"gnu lesser general public license,? (?:version |v)2\.1"),
    ("lgpl-3", "lesser", r"gnu lesser general public license,? (?:version |v)3(?:\.0)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl ?-?(?:version |v)?2\.1"),
    ("lgpl-3", "lgpl", r"(?:gnu )?lgpl ?-?(?:version |v)?3(?:\.0)?"),
    ("agpl-3", "affero", r"gnu affero general public license,? (?:version |v)3(?:\.0)?"),
    ("agpl-3", "agpl", r"(?:gnu )?agpl ?-?(?:version |v)?3(?:\.0)?"),
    ("mpl-1.1", "mozilla", r"mozilla public license,? (?:version |v)1\.1"),
    ("mpl-2", "mozilla", r"mozilla public license,? (?:version |v\.? ?)2(?:\.0)?"),
    ("epl-1", "eclipse", r"eclipse public license,? (?:- )?(?:version |v)1(?:\.0)?"),
    ("epl-2", "eclipse", r"eclipse public license,? (?:- )?(?:version |v\.? ?)?2(?:\.0)?"),
    ("cddl-1", "distribution license", r"common development and distribution license"),
    ("artistic-2", "artistic", r"artistic license,? (?:version |v)?2(?:\.0)?"),
    ("bsl-1", "boost", r"boost software license"),
    ("cc0-1", "cc0", r"cc0(?: 1\.0)?"),
    ("cc-by", "creative attribution", r"creative commons attribution(?: [1-4]\.[0-9])?(?! ?-)"),
    ("cc-by-sa", "creative alike", r"creative commons attribution[- ]share ?alike(?: [1-4]\.[0-9])?"),
    ("cc-by-nc", "creative commercial", r"creative commons attribution[- ]non-?commercial(?! ?-)(?: [1-4]\.[0-9])?"),
    ("cc-by-nd", "creative deriv", r"creative commons attribution[- ]no ?deriv(?:ative)?s(?: [1-4]\.[0-9])?"),
    ("cc-by", "cc", r"cc[- ]by(?![- ][ns])(?:[- ][1-4]\.[0-9])?"),
    ("cc-by-sa", "cc", r"cc[- ]by[- ]sa(?:[- ][1-4]\.[0-9])?"),
    ("cc-by-nc", "cc", r"cc[- ]by[- ]nc(?![- ][ns])(?:[- ][1-4]\.[0-9])?"),
    ("cc-by-nd", "cc", r"cc[- ]by[- ]nd(?:[- ][1-4]\.[0-9])?"),
    ("cc-by-nc-sa", "cc", r"cc[- ]by[- ]nc[- ]sa(?:[- ][1-4]\.[0-9])?"),
    ("cc-by-nc-sa", "creative commercial alike", r"creative commons attribution[- ]non-?commercial[- ]share ?alike(?: [1-4]\.[0-9])?"),
    ("cc-by-nc-nd", "cc", r"cc[- ]by[- ]nc[- ]nd(?:[- ][1-4]\.[0-9])?"),
    ("cc-by-nc-nd", "creative commercial deriv", r"creative commons attribution[- ]non-?commercial[- ]no ?deriv(?:ative)?s(?: [1-4]\.[0-9])?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("ofl-1.1", "open font", r"sil open font license"),
]
#: The cue, how a text refers to a licence by name ({}), and how sure that makes it; the order is the priority.
STATEMENTS = [
    ("spdx", r"spdx-license-identifier: ?{}", 1.0),
    ("licen", r"(?:re)?licen[sc]ed (?:to you )?under:? (?:(?:the|an?) )?(?:terms of (?:(?:the|an?) )?)?{}(?: licen[sc]e)?", 0.95),
    ("under", r"(?:released|distributed|available|published|provided) under (?:(?:the|an?) )?(?:terms of (?:(?:the|an?) )?)?{}(?: licen[sc]e)?", 0.9),
    ("subject to", r"subject to (?:(?:the|an?) )?(?:terms of (?:(?:the|an?) )?)?{}(?: licen[sc]e)?", 0.85),
    ("governed by", r"governed by (?:(?:the|an?) )?(?:terms of (?:(?:the|an?) )?)?{}(?: licen[sc]e)?", 0.85),
    ("licen", r"licen[sc]e ?: ?{}", 0.85),
    ("licen", r"under (?:(?:the|an?) )?{}(?: licen[sc]e)", 0.8),
    ("licen", r"{} licen[sc]e", 0.6),
]
#: Identifiers of the SPDX licence list, by label.
IDENTIFIERS = [
    ("mit", r"mit"),
    ("apache-1.1", r"apache-1\.1"),
    ("apache-2", r"apache-2\.0"),
    ("bsd-2-clause", r"bsd-2-clause"),
    ("bsd-3-clause", r"bsd-3-clause"),
    ("bsd-4-clause", r"bsd-4-clause"),
    ("isc", r"isc"),
    ("zlib", r"zlib"),
    ("gpl-2", r"gpl-2\.0(?:-only|-or-later|\+)?"),
    ("gpl-3", r"gpl-3\.0(?:-only|-or-later|\+)?"),
    ("lgpl-2.1", r"lgpl-2\.1(?:-only|-or-later|\+)?"),
    ("lgpl-3", r"lgpl-3\.0(?:-only|-or-later|\+)?"),
    ("agpl-3", r"agpl-3\.0(?:-only|-or-later|\+)?"),
    ("mpl-1.1", r"mpl-1\.1"),
    ("mpl-2", r"mpl-2\.0"),
    ("epl-1", r"epl-1\.0"),
    ("epl-2", r"epl-2\.0"),
    ("cddl-1", r"cddl-1\.[01]"),
    ("artistic-2", r"artistic-2\.0"),
    ("bsl-1", r"bsl-1\.0"),
    ("cc0-1", r"cc0-1\.0"),
    ("cc-by", r"cc-by-[1-4]\.[05]"),
    ("cc-by-sa", r"cc-by-sa-[1-4]\.[05]"),
    ("cc-by-nc", r"cc-by-nc-[1-4]\.[05]"),
    ("cc-by-nd", r"cc-by-nd-[1-4]\.[05]"),
    ("cc-by-nc-sa", r"cc-by-nc-sa-[1-4]\.[05]"),
    ("cc-by-nc-nd", r"cc-by-nc-nd-[1-4]\.[05]"),
    ("unlicense", r"unlicense"),
    ("wtfpl", r"wtfpl"),
    ("ofl-1.1", r"ofl-1\.1"),
]
#: How the conditions common to the BSD licences begin, with the line that often stands above them.
_BSD = r"(?:all rights reserved\.? )?redistribution and use in source and binary forms[\s\S]{1,1500}?"
#: Sentences that identify a licence without its name, and whole conditions that contain such sentences.
SENTENCES = [
    ("bsd-4-clause", "redistribution advertising endorse", _BSD + r"all advertising materials mentioning[\s\S]{1,800}?endorse or promote products derived from", 0.95),
    ("bsd-3-clause", "redistribution endorse", _BSD + r"may be used to endorse or promote products derived from", 0.95),
    ("bsd-2-clause", "redistribution reproduce", _BSD + r"redistributions in binary form must reproduce the above copyright notice", 0.9),
    ("bsd", "under bsd", r"under (?:the|an?) bsd(?:-style)? licen[sc]e", 0.6),
    ("mit", "free of charge", r"permission is hereby granted, free of charge, to any person obtaining a copy", 0.95),
    ("isc", "with or without fee", r"permission to use, copy, modify, and/or distribute this software for any purpose with or without fee", 0.95),
    ("bsd-2-clause", "redistributions", r"redistributions in binary form must reproduce the above copyright notice", 0.7),
    ("bsd-3-clause", "endorse", r"may be used to endorse or promote products derived from", 0.8),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain", 0.95),
    ("gpl-2", "general published", r"gnu general public license,? as published by the free software foundation[,;:]? (?:either )?version 2", 0.95),
    ("gpl-3", "general published", r"gnu general public license,? as published by the free software foundation[,;:]? (?:either )?version 3", 0.95),
    ("lgpl-2.1", "lesser published", r"gnu lesser general public license,? as published by the free software foundation[,;:]? (?:either )?version 2\.1", 0.95),
    ("lgpl-3", "lesser published", r"gnu lesser general public license,? as published by the free software foundation[,;:]? (?:either )?version 3", 0.95),
    ("agpl-3", "affero published", r"gnu affero general public license,? as published by the free software foundation[,;:]? (?:either )?version 3", 0.95),
    ("bsd-4-clause", "advertising acknowledg", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment", 0.8),
    ("zlib", "altered misrepresented", r"altered source versions must be plainly marked as such, and must not be misrepresented as being the original software", 0.95),
    ("cc0-1", "waived neighbo", r"waived all copyright and related or neighbou?ring rights", 0.9),
    ("wtfpl", "fuck", r"do what the fuck you want to public license", 0.95),
    ("proprietary", "all rights reserved", r"all rights reserved", 0.3),
]
#: What a phrase from PHRASES alone is worth.
PHRASE_SCORE = 0.8


def signature_rules() -> list[tuple[int, str, str, str, str, float]]:
    """Every rule as (priority, label, cue, name keyword, expression, score): identifiers, each statement about each name, then the sentences."""
    rules = [
        (label, "spdx", re.split(r"[-\\]", identifier)[0], f"spdx-license-identifier: ?{identifier}", 1.0)
        for label, identifier in IDENTIFIERS
    ] + [
        (label, cue, keyword, statement.replace("{}", name), score)
        for cue, statement, score in STATEMENTS
        for label, keyword, name in NAMES
    ] + [(label, cue, cue, sentence, score) for label, cue, sentence, score in SENTENCES]
    spaced = lambda e: e.replace("[- ]", r"[-\s]").replace(" ?", r"\s*").replace(" ", r"\s+")
    bounded = r"(?i)(?<![A-Za-z0-9]){}(?![A-Za-z0-9])"
    return [
        (i, label, cue, keyword, bounded.replace("{}", f"(?:{spaced(expression)})"), score)
        for i, (label, cue, keyword, expression, score) in enumerate(rules)
    ]


def _phrases() -> dict[str, str]:
    """Expressions for the phrases, by label, that match whole words with any gap between them."""
    return {
        label: rf"(?i)(?<!{WORD}){phrase.replace(' ', GAP + '+')}(?!{WORD})" for phrase, label in PHRASES.items()
    }


def _holds(text: Column, words: str) -> Column:
    """Whether each of the words occurs, in any place."""
    return reduce(and_, (text.contains(word) for word in words.split()), F.lit(True))


def _n_words(text: Column) -> Column:
    marked = F.regexp_replace(text, f"{WORD}+", "x")  # only gaps and one letter a word are left
    return (F.octet_length(marked) - F.octet_length(F.replace(marked, F.lit("x"), F.lit("")))).cast("long")


def _detections(text: Column, rule: Column) -> Column:
    """All places of a rule in a text as (start, -end, priority, label, score), in the order that resolves overlaps."""
    between, hits = F.split(text, rule["expression"], -1), F.regexp_extract_all(text, rule["expression"], F.lit(0))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(_DETECTIONS).alias("found"))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.char_length(pair["between"])
        end = start + F.char_length(pair["hit"])
        one = F.struct(
            start.alias("start"),
            (-end).alias("minus_end"),
            rule["priority"].alias("priority"),
            rule["label"].alias("label"),
            rule["score"].alias("score"),
        )
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(one)).alias("found"))

    pairs = F.zip_with(F.slice(between, 1, F.size(hits)), hits, lambda b, h: F.struct(b.alias("between"), h.alias("hit")))
    return F.aggregate(pairs, empty, add, lambda done: done["found"])


_DETECTIONS = "array<struct<start:int,minus_end:int,priority:int,label:string,score:double>>"


def _resolved(detections: Column) -> Column:
    """Labels and best score of the detections that lie in no other."""
    none = F.struct(
        F.lit(0).alias("reach"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score")
    )

    def add(done: Column, one: Column) -> Column:
        inside = -one["minus_end"] <= done["reach"]
        return F.when(inside, done).otherwise(
            F.struct(
                (-one["minus_end"]).alias("reach"),
                F.array_union(done["labels"], F.array(one["label"])).alias("labels"),
                F.greatest(done["score"], one["score"]).alias("score"),
            )
        )

    return F.aggregate(F.array_sort(detections), none, add)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences that each text states, one row per row of ``docs``.

    ``n_words`` counts words (letters, digits and non-ASCII characters),
    ``n_base`` the places of the phrases in ``PHRASES``, ``first_word`` and
    ``last_word`` the first and last word where one starts (from 0).
    ``base_labels`` are the phrases' labels, ``labels`` also those of the
    signature rules, both sorted and joined by commas; ``score`` is the surest
    statement's, 0 without any.

    Missing and empty texts have no words, empty labels and score 0. Repeated
    rows give repeated results, an empty table none.
    """
    phrases = _phrases()
    anyone = "(?:" + "|".join(phrases.values()) + ")"
    rules = signature_rules()
    fields = ("priority", "label", "cue", "keyword", "expression", "score")
    literal = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in zip(fields, rule, strict=True))) for rule in rules))
    text, lower = F.col("body"), F.col("lower")
    held = lambda field: F.array_compact(
        F.array(*(F.when(_holds(lower, k), F.lit(k)) for k in sorted({rule[field] for rule in rules})))
    )
    usable = F.filter(literal, lambda r: F.array_contains("named", r["keyword"]) & F.array_contains("cues", r["cue"]))
    found = F.flatten(F.transform(usable, lambda r: _detections(text, r)))
    no_labels = F.array().cast("array<string>")
    base = F.array_compact(F.array(*(F.when(text.rlike(e), F.lit(label)) for label, e in phrases.items())))
    all_words = [_holds(lower, phrase) for phrase in PHRASES]
    has_base = F.col("n_base") > 0
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body"))
        .withColumn("lower", F.lower("body"))
        .withColumn(
            "n_base", F.when(reduce(or_, all_words), F.regexp_count(text, F.lit(anyone))).otherwise(0).cast("long")
        )
        .withColumn("base", F.when(has_base, F.array_sort(base)).otherwise(no_labels))
        .withColumn("cues", held(2))
        .withColumn("named", F.when(F.size("cues") > 0, held(3)))
        .withColumn("signed", F.when(F.size("named") > 0, _resolved(found)))
        .select(
            "doc_id",
            _n_words(text).alias("n_words"),
            "n_base",
            F.when(has_base, _n_words(F.get(F.split(text, anyone, 2), F.lit(0)))).alias("first_word"),
            F.when(has_base, _n_words(F.regexp_extract(text, f"(?s)^(.*){anyone}", 1))).alias("last_word"),
            F.array_join("base", ",").alias("base_labels"),
            F.array_join(
                F.array_sort(F.array_union("base", F.coalesce("signed.labels", no_labels))), ","
            ).alias("labels"),
            F.greatest(
                F.coalesce("signed.score", F.lit(0.0)), F.when(has_base, PHRASE_SCORE).otherwise(0.0)
            ).alias("score"),
        )
    )
