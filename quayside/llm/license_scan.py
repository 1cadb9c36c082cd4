"""Licence scans: ordered signature rules over the words of each text.

A cheap search for what every rule needs decides which texts are scanned at all, and
each rule has a key word of its own that must occur before its regex is tried.
Rules work on the plain words in lower case, joined by single spaces. They
come in three priorities: identifier tags and licence wording first, then grants
("released under ..."), then bare mentions. A detection inside another one of
the same or a better priority is suppressed, so "mit license" within "released
under the mit license" counts once.

The base phrases are counted apart from the rules, and their labels always
stay. Everything runs as DataFrame expressions. Null texts count as empty;
rows with equal id and text share one result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.text import NO_WORD, PLAIN_WORD, count_plain_words, exploded, whole

#: Phrases whose every place is counted, with their labels.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: label | key word | how the licence is named, over lower-case words with single spaces.
NAMES = """
mit | mit | (?:the )?mit(?: x11)?
mit | expat | (?:the )?expat(?: x11)?
apache-2 | apache | (?:the )?apache(?: software)?(?: public)?(?: license| licence)?(?: version| v)? ?2(?: 0)?
apache-1 | apache | (?:the )?apache(?: software)?(?: license| licence)?(?: version| v)? ?1(?: [01])?
gpl-3 | general | (?:the )?(?:gnu )?general public license(?: version| v)? ?3(?: 0)?
gpl-2 | general | (?:the )?(?:gnu )?general public license(?: version| v)? ?2(?: 0)?
gpl | general | (?:the )?(?:gnu )?general public license
gpl-3 | gpl | (?:the )?(?:gnu )?gpl ?v?(?:ersion )?3(?: 0)?
gpl-2 | gpl | (?:the )?(?:gnu )?gpl ?v?(?:ersion )?2(?: 0)?
lgpl-3 | lesser | (?:the )?(?:gnu )?lesser general public license(?: version| v)? ?3(?: 0)?
lgpl-2.1 | lesser | (?:the )?(?:gnu )?lesser general public license(?: version| v)? ?2 1
lgpl | lesser | (?:the )?(?:gnu )?lesser general public license
lgpl | lgpl | (?:the )?(?:gnu )?lgpl(?: ?v?[23](?: [01])?)?
agpl-3 | affero | (?:the )?(?:gnu )?affero general public license(?: version| v)?(?: ?3(?: 0)?)?
agpl-3 | agpl | (?:the )?(?:gnu )?agpl(?: ?v?3(?: 0)?)?
gfdl | documentation | (?:the )?gnu free documentation license(?: version)?(?: 1 [123])?
bsd-3-clause | bsd | (?:the )?(?:new|modified|revised|3 clause|three clause) bsd
bsd-3-clause | bsd | (?:the )?bsd 3 clause
bsd-2-clause | bsd | (?:the )?(?:simplified|freebsd|2 clause|two clause) bsd
bsd-2-clause | bsd | (?:the )?bsd 2 clause
bsd-4-clause | bsd | (?:the )?(?:original|old|4 clause) bsd
0bsd | bsd | (?:the )?(?:zero clause bsd|bsd zero clause|0bsd)
bsd | bsd | (?:the |a )?bsd(?: style)?
mpl-2 | mozilla | (?:the )?mozilla public license(?: version| v)? ?2(?: 0)?
mpl-1.1 | mozilla | (?:the )?mozilla public license(?: version| v)? ?1 1
mpl-2 | mpl | (?:the )?mpl ?v?2(?: 0)?
epl-2 | eclipse | (?:the )?eclipse public license(?: version| v)? ?2(?: 0)?
epl-1 | eclipse | (?:the )?eclipse public license(?: version| v)? ?1(?: 0)?
cddl-1 | cddl | (?:the )?cddl(?: v?1 [01])?
cddl-1 | development | (?:the )?common development and distribution license(?: version)?(?: 1 [01])?
cpl-1 | common | (?:the )?common public license(?: version)?(?: 1 0)?
eupl | eupl | (?:the )?eupl(?: v?1 [012])?
eupl | european | (?:the )?european union public licen[cs]e(?: version)?(?: 1 [012])?
isc | isc | (?:the )?isc
zlib | zlib | (?:the )?zlib(?: libpng)?
boost-1 | boost | (?:the )?boost software license(?: version)?(?: 1 0)?
artistic-2 | artistic | (?:the )?(?:perl )?artistic license(?: version)? ?2(?: 0)?
artistic-1 | artistic | (?:the )?(?:perl )?artistic
unlicense | unlicense | (?:the )?unlicense
wtfpl | wtfpl | (?:the )?wtfpl
psf-2 | python | (?:the )?python software foundation(?: version 2)?
psf-2 | psf | (?:the )?psf(?: version 2)?
php-3 | php | (?:the )?php(?: license version)?(?: 3 01?)?
postgresql | postgresql | (?:the )?postgresql
openssl | openssl | (?:the )?openssl
ofl-1.1 | sil | (?:the )?sil open font license(?: version)?(?: 1 [01])?
ofl-1.1 | ofl | (?:the )?ofl(?: 1 [01])?
odbl-1 | database | (?:the )?open database license(?: version| v)?(?: 1 0)?
odc-by | commons | (?:the )?open data commons attribution license(?: v1 0)?
pddl | commons | (?:the )?open data commons public domain dedication(?: and licen[cs]e)?
ogl-3 | government | (?:the )?open government licen[cs]e(?: v?3 0)?
cc0 | cc0 | (?:a |the )?(?:creative commons )?cc0(?: 1 0)?(?: universal)?
cc-by-nc-nd | cc | (?:a |the )?cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa | cc | (?:a |the )?cc by nc sa(?: [1-4] [05])?
cc-by-nc | cc | (?:a |the )?cc by nc(?: [1-4] [05])?
cc-by-nd | cc | (?:a |the )?cc by nd(?: [1-4] [05])?
cc-by-sa | cc | (?:a |the )?cc by sa(?: [1-4] [05])?
cc-by | cc | (?:a |the )?cc by(?: [1-4] [05])?
cc-by-nc-nd | creative | (?:a |the )?creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1-4] [05])?
cc-by-nc-sa | creative | (?:a |the )?creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?
cc-by-nc | creative | (?:a |the )?creative commons attribution non ?commercial(?: [1-4] [05])?
cc-by-nd | creative | (?:a |the )?creative commons attribution no ?deriv(?:ative)?s(?: [1-4] [05])?
cc-by-sa | creative | (?:a |the )?creative commons attribution share ?alike(?: [1-4] [05])?
cc-by | creative | (?:a |the )?creative commons attribution(?: [1-4] [05])?
ms-pl | microsoft | (?:the )?microsoft public license
ms-rl | microsoft | (?:the )?microsoft reciprocal license
llama | llama | (?:the )?llama [234](?: [0-9])? community license(?: agreement)?
openrail | openrail | (?:the )?(?:creativeml |bigscience |bigcode )?openrail(?: m)?
"""

#: label | key word | wording that only this licence's own text has.
WORDING = """
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy
isc | hereby | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
gpl | redistribute | you can redistribute it and or modify it under the terms of the gnu general public license
lgpl | redistribute | you can redistribute it and or modify it under the terms of the gnu lesser general public license
agpl-3 | redistribute | you can redistribute it and or modify it under the terms of the gnu affero general public license
apache-2 | apache | you may not use this file except in compliance with the license
mpl-2 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
unlicense | encumbered | this is free and unencumbered software released into the public domain
public-domain | domain | (?:released|dedicated|placed) (?:in|in ?to|to) the public domain
proprietary | reserved | all rights reserved
"""

GRANT = "(?:licen[cs]ed|released|distributed|published|available|provided|shared)(?: to you)? (?:under|with)(?: the terms of)? "
CONFIDENCE = {1: 1.0, 2: 0.9, 3: 0.6}


def _rows(table: str) -> list[list[str]]:
    return [[x.strip() for x in line.split(" | ")] for line in table.strip().splitlines()]


#: Texts without a match have no detection: names count only within a grant or beside the word
#: licence, wording has its key words, and the base phrases stand for themselves.
KEY = "(?i)" + "|".join(["licen[cs]e", *sorted({key for _, key, _ in _rows(WORDING)}),
                         *(x.strip().replace(" ", NO_WORD) for x in (GRANT, *BASE_PHRASES))])


def rules() -> list[tuple[int, str, str, str]]:
    """(priority, label, key word, regex) of every rule, in order: three per name, one per wording."""
    made = [(1, label, key, wording) for label, key, wording in _rows(WORDING)]
    for priority, pattern in ((1, "spdx license identifier {}(?: only| or later)?"), (2, GRANT + "{}(?: licen[cs]e)?"),
                              (3, "{}(?: public)? licen[cs]e")):
        made += [(priority, label, key, pattern.format(f"(?:{name})")) for label, key, name in _rows(NAMES)]
    return made


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, regex: Column) -> tuple[Column, Column]:
    """The stretches around the matches of a regex, and the matches. Words are
    joined by single spaces with one at each end; a match is whole words."""
    bounded = F.concat(F.lit("(?<= )(?:"), regex, F.lit(")(?= )"))
    return F.split(words, bounded, -1), F.regexp_extract_all(words, bounded, F.lit(0))


def _joined_words(text: Column) -> Column:
    lower = F.translate(whole(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.concat(F.lit(" "), F.array_join(F.regexp_extract_all(lower, F.lit(f"({PLAIN_WORD})")), " "), F.lit(" "))


def detections(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, label, priority, start, stop): what is left of the rules'
    detections after suppression. docs has doc_id, text_hash and words."""
    table = F.array(*[F.struct(*[F.lit(x).alias(k) for x, k in zip((n, *rule), ("rule", "priority", "label", "key", "regex"))])
                      for n, rule in enumerate(rules())])
    tried = F.filter(table, lambda r: F.col("words").contains(r["key"]))
    text = ["doc_id", "text_hash"]

    def hits(r: Column) -> Column:
        """Per match, the number of words since the last one and its own; the tail has no match."""
        gaps, matches = _places(F.col("words"), r["regex"])
        return F.zip_with(gaps, matches, lambda gap, match: F.struct(
            (_spaces(gap) - 1).alias("gap"), (_spaces(match) + 1).alias("n")))

    found = exploded(docs.dropDuplicates(text), text, F.transform(tried, lambda r: F.struct(
        r["rule"].alias("rule"), r["priority"].alias("priority"), r["label"].alias("label"), hits(r).alias("hits"))))
    hits = (found.where(F.size("hits") > 1)
            .select(*text, "rule", "priority", "label", F.posexplode("hits").alias("i", "x"))
            .where("x.n is not null"))
    own = Window.partitionBy(*text, "rule").orderBy("i")
    spans = (hits.withColumn("stop", F.sum(F.col("x.gap") + F.col("x.n")).over(own))
             .withColumn("start", F.col("stop") - F.col("x.n")))
    before = (Window.partitionBy(*text).orderBy("start", F.desc("stop"), "priority", "rule")
              .rowsBetween(Window.unboundedPreceding, -1))
    reach = [F.max(F.when(F.col("priority") <= p, F.col("stop"))).over(before) for p in CONFIDENCE]
    return (spans.withColumn("reach", F.get(F.array(*reach), F.col("priority") - 1))
            .where(F.col("reach").isNull() | (F.col("reach") < F.col("stop")))
            .select(*text, "label", "priority", "start", "stop"))


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: word count, places of the base phrases with the first
    and last start, base labels, all labels, and the confidence of the best detection."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), count_plain_words(F.col(text)).alias("n_words"),
                       F.xxhash64(text).alias("text_hash"),
                       F.when(whole(F.col(text)).rlike(KEY), _joined_words(F.col(text))).alias("words"))
    columns, firsts, lasts = {}, [], []
    for n, phrase in enumerate(BASE_PHRASES):
        gaps = F.split("words", f"(?<= ){phrase}(?= )", -1)
        columns[f"_gaps{n}"] = F.transform(F.when(F.col("words").contains(phrase), gaps), lambda x: _spaces(x) - 1)
        hit = F.size(f"_gaps{n}") > 1
        firsts.append(F.when(hit, F.get(F.col(f"_gaps{n}"), F.lit(0))))
        lasts.append(F.when(hit, F.col("n_words") - F.element_at(f"_gaps{n}", -1) - len(phrase.split())))
    places = [F.when(F.col(c).isNull(), 0).otherwise(F.size(c) - 1) for c in columns]
    labels = F.array_compact(F.array(*[F.when(n > 0, F.lit(label)) for n, label in zip(places, BASE_PHRASES.values())]))
    rules_left = (detections(rows.where(F.col("words").isNotNull()).select("doc_id", "text_hash", "words"))
                  .groupBy("doc_id", "text_hash")
                  .agg(F.collect_set("label").alias("more"), F.min("priority").alias("best")))
    score = F.coalesce(*[F.when(F.col("best") == p, F.lit(c)) for p, c in CONFIDENCE.items()],
                       F.when(F.size("base") > 0, F.lit(CONFIDENCE[3])), F.lit(0.0))
    joined = lambda c: F.array_join(F.array_sort(c), ",")
    return (rows.withColumns(columns)
            .select("doc_id", "text_hash", "n_words", sum(places, F.lit(0)).cast("long").alias("n_base"),
                    F.least(*firsts).cast("long").alias("first_word"), F.greatest(*lasts).cast("long").alias("last_word"),
                    labels.alias("base"))
            .join(rules_left, ["doc_id", "text_hash"], "left")
            .select("doc_id", "n_words", "n_base", "first_word", "last_word", joined("base").alias("base_labels"),
                    joined(F.array_union("base", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
                    score.alias("score")))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return scan(spark.read.parquet(f"{base_dir}/documents.parquet"))
