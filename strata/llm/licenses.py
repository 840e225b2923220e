r"""License detection by ordered signature rules.

A text is read as words (ASCII letters and digits and everything beyond ASCII),
and each rule is a regular expression over the words joined by single spaces.
There are rules for the names of licenses in common frames, and for titles, grants
and conditions from the wording of the licenses themselves.  Rules are tried only on
texts that hold a word without which no rule matches, and a keyword of the rule.  Every place a rule matches is a detection.  A detection that
lies inside one of a rule with a better rank, or inside a longer one of the same
rank, is suppressed; all others stay.  Phrases given by the caller are rules of
the best rank and are never suppressed.

Everything is computed within the row by built-in functions, so there is no
shuffle, and a line that a third of all documents share costs no more than any.

Defined results for odd input: a null text counts as empty; a text without words
or detections gives zeros, null positions, empty labels and score 0; repeated
rows give repeated results; other columns are ignored.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# label, keywords of which one must occur, and expression of a license's name, over lower-case words
NAMES = r"""
mit           mit                 mit(?: x11| expat)?
x11           x11                 x11
isc           isc                 isc
zlib          zlib                zlib(?: libpng)?
libpng        libpng              libpng
unlicense     unlicense           unlicense
wtfpl         wtfpl|public        wtfpl|do what the f\w+ you want to public
beerware      beer                beer ?ware
apache-1      apache              apache(?: software)?(?: license)?(?: version| v)? 1(?: [01])?
apache-2      apache              apache(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?
bsd-2         bsd                 bsd 2(?: clause)?|2 clause bsd|simplified bsd|freebsd
bsd-3         bsd                 bsd 3(?: clause)?|3 clause bsd|(?:new|modified|revised) bsd
bsd-4         bsd                 bsd 4(?: clause)?|4 clause bsd|original bsd
bsd-0         bsd                 0bsd|bsd zero clause|zero clause bsd
gpl-1         gpl|general         (?:gnu )?(?:gpl|general public license)(?: version| v)? ?1(?: 0)?(?: only| or later)?
gpl-2         gpl|general         (?:gnu )?(?:gpl|general public license)(?: version| v)? ?2(?: 0)?(?: only| or later)?
gpl-3         gpl|general         (?:gnu )?(?:gpl|general public license)(?: version| v)? ?3(?: 0)?(?: only| or later)?
lgpl-2        lgpl|library        (?:gnu )?(?:lgpl|library general public license)(?: version| v)? ?2(?: 0)?(?: only| or later)?
lgpl-2.1      lgpl|lesser         (?:gnu )?(?:lgpl|lesser general public license)(?: version| v)? ?2 1(?: only| or later)?
lgpl-3        lgpl|lesser         (?:gnu )?(?:lgpl|lesser general public license)(?: version| v)? ?3(?: 0)?(?: only| or later)?
agpl-3        agpl|affero         (?:gnu )?(?:agpl|affero general public license)(?: version| v)? ?3(?: 0)?(?: only| or later)?
gfdl          gfdl|documentation  gfdl(?: 1 [123])?|gnu free documentation
mpl-1         mpl|mozilla         (?:mpl|mozilla public license)(?: version| v)? ?1(?: [01])?
mpl-2         mpl|mozilla         (?:mpl|mozilla public license)(?: version| v)? ?2(?: 0)?
epl-1         epl|eclipse         (?:epl|eclipse public license)(?: version| v)? ?1(?: 0)?
epl-2         epl|eclipse         (?:epl|eclipse public license)(?: version| v)? ?2(?: 0)?
cddl          cddl|common         cddl(?: 1 [01])?|common development and distribution
cpl           common              common public
eupl          eupl|european       eupl(?: 1 [12])?|european union public
artistic-1    artistic            artistic(?: license)?(?: version| v)? ?1(?: 0)?
artistic-2    artistic            artistic(?: license)?(?: version| v)? ?2(?: 0)?
boost         bsl|boost           bsl 1 0|boost software
python        psf|python          psf|python software foundation
php           php                 php(?: 3 0?1?)?
ruby          ruby                ruby
perl          perl                perl(?: 5)?
openssl       openssl             openssl
ofl           ofl|sil             ofl(?: 1 1)?|sil open font
odbl          odbl|open           odbl(?: 1 0)?|open database
odc-by        odc|open            odc by|open data commons attribution
pddl          pddl|public         pddl|public domain dedication and
ms-pl         ms|microsoft        ms pl|microsoft public
ms-rl         ms|microsoft        ms rl|microsoft reciprocal
afl           afl|academic        afl(?: 3 0)?|academic free
osl           osl|open            osl(?: 3 0)?|open software
ncsa          ncsa                ncsa|university of illinois ncsa
postgresql    postgresql          postgresql
unicode       unicode             unicode(?: dfs)?
vim           vim                 vim
w3c           w3c                 w3c(?: software)?
bsl-1.1       busl|business       busl 1 1|business source
sspl          sspl|server         sspl(?: 1)?|server side public
elastic-2     elastic             elastic(?: license)?(?: version| v)? ?2(?: 0)?
commons-clause commons            commons clause
cc0           cc0|creative        cc0(?: 1 0)?|creative commons zero
cc-by         cc|creative         (?:cc|creative commons) (?:by|attribution)(?: [1234] [05])?(?! (?:nc|nd|sa|non|no|share))
cc-by-sa      cc|creative         (?:cc|creative commons) (?:by sa|attribution share ?alike)(?: [1234] [05])?
cc-by-nd      cc|creative         (?:cc|creative commons) (?:by nd|attribution no ?deriv\w+)(?: [1234] [05])?
cc-by-nc      cc|creative         (?:cc|creative commons) (?:by nc|attribution non ?commercial)(?: [1234] [05])?(?! (?:nd|sa|no|share))
cc-by-nc-sa   cc|creative         (?:cc|creative commons) (?:by nc sa|attribution non ?commercial share ?alike)(?: [1234] [05])?
cc-by-nc-nd   cc|creative         (?:cc|creative commons) (?:by nc nd|attribution non ?commercial no ?deriv\w+)(?: [1234] [05])?
llama         llama               llama(?: \d){0,2} community
openrail      rail                (?:creativeml |bigscience |big)?(?:open )?rail(?: m)?
proprietary   proprietary         proprietary
"""

# rank, score, what every match mentions, and the words around a license's name
FRAMES = (
    (1, 0.95, "spdx", "spdx license identifier (?:{})"),
    (2, 0.9, "(?:licensed|released|distributed|available|published|provided) under", "(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?(?:{})(?: (?:public )?licen[cs]e)?"),
    (3, 0.7, "licen[cs]", "(?:{}) licen[cs]e(?:d)?"),
)

# phrases that name no license, with the label they stand for
NOTICES = """
all-rights-reserved  reserved    all rights reserved
public-domain        public      (?:released|placed|dedicated) (?:in ?to|in|to) the public domain
public-domain        public      this work is in the public domain
non-commercial       commercial  (?:for )?non ?commercial use only
no-license           licen       no licen[cs]e is granted
"""

# sentences from the licenses themselves, at most 16 words each: titles, grants and conditions
SIGNATURES = r"""
mit             permission is hereby granted free of charge to any person obtaining a copy of this software(?! and associated documentation files the software to deal with)
mit             to deal in the software without restriction including without limitation the rights to use copy
mit             the above copyright notice and this permission notice shall be included in all copies or substantial
x11             except as contained in this notice the name of the x consortium shall not be used
isc             distribute this software for any purpose with or without fee is hereby granted provided that
bsd-0           distribute this software for any purpose with or without fee is hereby granted the software
zlib            in no event will the authors be held liable for any damages arising from the use
zlib            altered source versions must be plainly marked as such and must not be misrepresented
zlib            the origin of this software must not be misrepresented you must not claim that you wrote
libpng          png reference library license
libpng          the png reference library is supplied as is
unlicense       this is free and unencumbered software released into the public domain
unlicense       anyone is free to copy modify publish use compile sell or distribute this software
wtfpl           do what the f\w+ you want to public license
wtfpl           you just do what the f\w+ you want to
beerware        you can buy me a beer in return
beerware        as long as you retain this notice you can do whatever you want with this stuff
apache-1        this product includes software developed by the apache (?:group|software foundation)
apache-1        the apache software license version 1 [01]
apache-2        apache license version 2 0 january 2004
apache-2        you may not use this file except in compliance with the license(?: you may obtain)?
apache-2        each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable
bsd             redistribution and use in source and binary forms with or without modification are permitted
bsd             redistributions of source code must retain the above copyright notice this list of conditions
bsd             redistributions in binary form must reproduce the above copyright notice this list of conditions
bsd-3           nor the names of its contributors may be used to endorse or promote products derived
bsd-4           all advertising materials mentioning features or use of this software must display the following acknowledge?ment
gpl-1           gnu general public license version 1 february 1989
gpl-2           gnu general public license version 2 june 1991
gpl-2           gnu general public license as published by the free software foundation either version 2
gpl-2           you may copy and distribute verbatim copies of the program s source code as you receive
gpl-3           gnu general public license version 3 29 june 2007
gpl-3           gnu general public license as published by the free software foundation either version 3
gpl-3           the gnu general public license is a free copyleft license for software and other kinds
lgpl-2          gnu library general public license version 2 june 1991
lgpl-2          gnu library general public license as published by the free software foundation either version 2
lgpl-2.1        gnu lesser general public license version 2 1 february 1999
lgpl-2.1        lesser general public license as published by the free software foundation either version 2 1
lgpl-3          gnu lesser general public license version 3 29 june 2007
lgpl-3          lesser general public license as published by the free software foundation either version 3
lgpl-3          this version of the gnu lesser general public license incorporates the terms and conditions of version
agpl-3          gnu affero general public license version 3 19 november 2007
agpl-3          affero general public license as published by the free software foundation either version 3
agpl-3          the gnu affero general public license is a free copyleft license for software
gfdl            gnu free documentation license version 1 [123]
gfdl            permission is granted to copy distribute and or modify this document under the terms of
gfdl            with no invariant sections no front cover texts and no back cover texts
mpl-1           mozilla public license version 1 [01]
mpl-1           the contents of this file are subject to the mozilla public license version 1
mpl-2           mozilla public license version 2 0
mpl-2           this source code form is subject to the terms of the mozilla public license
mpl-2           this source code form is incompatible with secondary licenses
epl-1           eclipse public license v(?:ersion)? 1 0
epl-1           the accompanying program is provided under the terms of this eclipse public license agreement
epl-2           eclipse public license v(?:ersion)? 2 0
epl-2           this program and the accompanying materials are made available under the terms of the eclipse
cddl            common development and distribution license
cddl            subject to the terms of the common development and distribution license
cpl             common public license version 1 0
cpl             the accompanying program is provided under the terms of this common public license
eupl            european union public licen[cs]e v(?:ersion)? ?1 [012]
eupl            licensed under the eupl
artistic-1      the intent of this document is to state the conditions under which a package may be
artistic-2      the artistic license 2 0
artistic-2      this license establishes the terms under which a given free software package may be copied
boost           boost software license version 1 0(?: 17 august 2003)?
boost           permission is hereby granted free of charge to any person or organization obtaining a copy
python          python software foundation license version 2
python          psf is making python available to licensee on an as is basis
php             the php license version 3 0?1?
php             this product includes php software freely available from
ruby            you may make and give away verbatim copies of the source form of the software without
perl            you can redistribute it and or modify it under the same terms as perl itself
openssl         this product includes software developed by the openssl project for use in the openssl toolkit
openssl         the names openssl toolkit and openssl project must not be used to endorse or promote
ofl             sil open font license version 1 [01]
ofl             permission is hereby granted free of charge to any person obtaining a copy of the font
ofl             neither the font software nor any of its individual components in original or modified versions may
odbl            open database license odbl
odbl            this database is made available under the open database license
odc-by          open data commons attribution license
odc-by          is made available under the open data commons attribution license
pddl            open data commons public domain dedication and licen[cs]e
pddl            is made available under the public domain dedication and license
ms-pl           microsoft public license ms pl
ms-rl           microsoft reciprocal license ms rl
ms-rl           for any file you distribute that contains code from the software
afl             academic free license v(?:ersion)? ?[123] [012]
afl             licensed under the academic free license
osl             open software license v(?:ersion)? ?[123] [012]
osl             licensed under the open software license
ncsa            university of illinois ncsa open source license
ncsa            to deal with the software without restriction including without limitation the rights to use copy
postgresql      in no event shall the university of california be liable to any party for direct indirect
postgresql      permission to use copy modify and distribute this software and its documentation for any purpose without
unicode         unicode license agreement data files and software
unicode         free of charge to any person obtaining a copy of the unicode data files
unicode         free of charge to any person obtaining a copy of data files and any associated documentation
vim             you must make your changes to the vim source code available
vim             there are no restrictions on distributing unmodified copies of vim
w3c             w3c software notice and license
w3c             by obtaining and or copying this work you the licensee agree that you have read
bsl-1.1         business source license 1 1
bsl-1.1         the licensor hereby grants you the right to copy modify create derivative works redistribute and make
bsl-1.1         effective on the change date
sspl            server side public license version 1 october 16 2018
sspl            if you make the functionality of the program or a modified version available to third parties
elastic-2       you may not provide the software to third parties as a hosted or managed service
commons-clause  commons clause license condition v1 0
commons-clause  the license does not grant to you the right to sell the software
cc0             cc0 1 0 universal
cc0             the person who associated a work with this deed has dedicated the work to the public
cc-by           creative commons attribution [1234] [05] (?:international|unported|generic)
cc-by-sa        creative commons attribution share ?alike [1234] [05] (?:international|unported|generic)
cc-by-nd        creative commons attribution no ?deriv(?:ative|atives|s) [1234] [05] (?:international|unported|generic)
cc-by-nc        creative commons attribution non ?commercial [1234] [05] (?:international|unported|generic)
cc-by-nc-sa     creative commons attribution non ?commercial share ?alike [1234] [05] (?:international|unported|generic)
cc-by-nc-nd     creative commons attribution non ?commercial no ?deriv(?:ative|atives|s) [1234] [05] (?:international|unported|generic)
llama           llama(?: \d){0,2} community license agreement
llama           you are granted a non exclusive worldwide non transferable and royalty free limited license under meta s
openrail        creativeml open rail ?m
openrail        bigscience rail license
proprietary     unauthorized copying of this file via any medium is strictly prohibited
proprietary     this software is the confidential and proprietary information of
"""

PLAIN = r"[\x00-/:-@\[-`{-\x7f]"  # ASCII characters that belong to no word
WORD = r"[0-9A-Za-z\x{80}-\x{10ffff}]"
STEMS = ("licen", "permission", "redistribution", "copyright", "software", "creative commons")  # words that many signatures share


def signature_rules() -> list[tuple]:
    """``(rank, score, label, keyword, expression)`` of every built-in rule."""
    named = [line.split(None, 2) for line in NAMES.strip().splitlines()]
    rules = [(rank, score, label, key, frame.format(name)) for label, key, name in named for rank, score, _, frame in FRAMES]
    notices = [line.split(None, 2) for line in NOTICES.strip().splitlines()]
    rules += [(2, 0.8, label, key, words) for label, key, words in notices]
    wording = [line.split(None, 1) for line in SIGNATURES.strip().splitlines()]
    return rules + [(2, 0.9, label, fixed_words(words), words) for label, words in wording]


def fixed_words(expression: str) -> str:
    """The longest part of an expression that stands in every match as it is."""
    always = re.sub(r"\(\?[^()]*\)(?:\?|\{[^}]*\})?", "|", expression)
    return max(re.split(r"\||\S*[\\\[]\S*|.\?", always), key=len).strip()


def can_match(text: Column, phrases: dict[str, str]) -> Column:
    """True for every text that a rule or one of ``phrases`` matches, and for few others."""
    tables = [(NOTICES, 2), (SIGNATURES, 1)]
    words = [fixed_words(line.split(None, cuts)[cuts]) for table, cuts in tables for line in table.strip().splitlines()]
    parts = {next((stem for stem in STEMS if stem in w), w) for w in [*words, *phrases]}
    expression = "(?i)" + "|".join(sorted(parts | {said for _, _, said, _ in FRAMES})).replace(" ", f"{PLAIN}+")
    # a search for single words is much faster than the expression and goes first
    single = {max(part.split(), key=len) for part in parts} | {"licen", "spdx", "under"}
    some = F.exists(F.array(F.lower(text)), lambda t: F.exists(F.array(*map(F.lit, sorted(single))), lambda w: F.contains(t, w)))
    return some & text.rlike(expression)


def _as_array(rules: list[tuple]) -> Column:
    rows = [
        F.struct(
            F.lit(rank).alias("rank"), F.lit(float(score)).alias("score"), F.lit(label).alias("label"), F.split(F.lit(key), "[|]").alias("keys"),
            F.lit(f"(?i)(?<= )(?:{words})(?= )").alias("pattern"),
        )
        for rank, score, label, key, words in rules
    ]
    return F.array(*rows)


def detect(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """``doc_id, n_words, found``: all detections that no other one suppresses.

    ``phrases`` maps phrases of lower-case words to labels.  ``found`` lists
    structs ``start, end, rank, score, label`` with word positions, end exclusive;
    the caller's phrases have rank 0.
    """
    rules = [(0, 1.0, label, phrase.split()[0], phrase) for phrase, label in phrases.items()] + signature_rules()
    longest = 16  # words; no expression above matches more
    text = F.coalesce("text", F.lit(""))
    # the texts that no rule can match skip all that follows
    words = F.when(can_match(text, phrases), F.concat(F.lit(" "), F.trim(F.regexp_replace(text, f"{PLAIN}+", " ")), F.lit(" ")))
    rows = docs.select("doc_id", F.regexp_count(text, F.lit(f"{WORD}++")).cast("bigint").alias("n_words"), words.alias("words"))

    def hits(rule: Column) -> Column:
        marked = F.split(F.regexp_replace("words", rule["pattern"], F.lit("\x01$0\x02")), " ")
        at = lambda mark: F.filter(F.transform(marked, lambda w, i: F.when(F.contains(w, F.lit(mark)), i)), lambda i: i.isNotNull())
        return F.transform(
            F.arrays_zip(at("\x01").alias("a"), at("\x02").alias("b")),
            # the words begin with a blank, so the first word has place 1
            lambda x: F.struct(
                (x["a"] - 1).alias("start"), x["b"].alias("end"), rule["rank"].alias("rank"), rule["score"].alias("score"), rule["label"].alias("label")
            ),
        )

    def fitting(small: Column) -> Column:
        return F.filter(_as_array(rules), lambda r: F.exists(r["keys"], lambda k: F.contains(small, k)) & F.rlike("words", r["pattern"]))

    able = F.transform(F.array(F.lower("words")), fitting)[0]  # in lower case once, not for each keyword
    spans = F.array_sort(F.flatten(F.transform(able, hits)))
    rows = rows.select("doc_id", "n_words", F.when(F.col("words").isNotNull(), spans).alias("spans"))

    def hidden(s: Column, i: Column) -> Column:
        # what contains a span starts at most `longest` words before it, and a rule starts once at a word
        reach = len(rules) * longest
        near = F.slice("spans", F.greatest(i + 1 - reach, F.lit(1)), F.lit(2 * reach))
        return F.exists(near, lambda t: (t["start"] <= s["start"]) & (t["end"] >= s["end"]) & (
            (t["rank"] < s["rank"]) | ((t["rank"] == s["rank"]) & (t["end"] - t["start"] > s["end"] - s["start"]))
        ))

    kept = F.filter("spans", lambda s, i: (s["rank"] == 0) | ~hidden(s, i))
    return rows.select("doc_id", "n_words", kept.alias("found"))


def summary(found: DataFrame) -> DataFrame:
    """One row of counts, positions and labels for each document of ``detect``."""
    base = F.filter("found", lambda s: s["rank"] == 0)
    starts = F.transform(base, lambda s: s["start"].cast("bigint"))
    labels = lambda spans: F.coalesce(F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ","), F.lit(""))
    return found.select(
        "doc_id", "n_words", F.coalesce(F.when(F.col("found").isNotNull(), F.size(base)), F.lit(0)).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda s: s["score"])), F.lit(0.0)).alias("score"),
    )
