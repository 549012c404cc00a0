"""Find license notices in texts by ordered signature rules.

Texts are reduced to their words, so punctuation and line breaks do not matter.
Every license has hand-written patterns for its identifier tag, its web address,
a sentence of its own text, a notice that grants it, and its plain name, from the
surest kind to the vaguest.  A rule is tried only on texts that hold one of its
key words.  A finding that lies inside another of a kind at least as sure is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from callwise.llm.texts import map_texts, words_of

#: Phrases that always count, wherever they stand, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# One license a line: label | key words | identifier | name | address | sentence.
# Patterns match whole words in lower case; "~" stands for any one word.
LICENSES = """
apache-2.0 | apache | apache 2 0 | apache(?: software)?(?: license)?(?: version)? 2(?: 0)? | apache org licenses license 2 0 | apache license version 2 0 january 2004
apache-1.1 | apache | apache 1 1 | apache(?: software)? license(?: version)? 1 1 | apache org licenses license 1 1 | the names apache and apache software foundation must not be used to endorse
mit | mit permission | mit | (?:the )?(?:mit|expat)(?: x11)? license | opensource org licenses? mit | permission is hereby granted free of charge to any person obtaining a copy of this software
mit-0 | mit | mit 0 | mit no attribution(?: license)? | opensource org licenses? mit 0 | mit no attribution copyright
x11 | x11 | x11 | x11 license | xfree86 org 3 3 6 copyright2 | except as contained in this notice the name of the x consortium shall not be used
gpl-1.0 | gpl gnu | gpl 1 0(?: only)? | (?:gnu general public license|gnu gpl|gpl)(?: as published by the free software foundation)?(?: either)?(?: version| v)? 1(?: 0)? | gnu org licenses(?: old licenses)? gpl 1 0 | gnu general public license version 1 february 1989
gpl-2.0 | gpl gplv2 gnu | gpl 2 0(?: only)? | (?:(?:gnu general public license|gnu gpl|gpl)(?: as published by the free software foundation)?(?: either)?(?: version| v| v2)? 2(?: 0)?|gplv2) | gnu org licenses(?: old licenses)? gpl 2 0 | gnu general public license version 2 june 1991
gpl-3.0 | gpl gplv3 gnu | gpl 3 0(?: only)? | (?:(?:gnu general public license|gnu gpl|gpl)(?: as published by the free software foundation)?(?: either)?(?: version| v)? 3(?: 0)?|gplv3) | gnu org licenses gpl(?: 3 0)? | gnu general public license version 3 29 june 2007
gpl-2.0-or-later | gpl gnu | gpl 2 0 or later | gnu general public license ~ ~ ~ ~ ~ ~ ~ either version 2 of the license or at your option any later version | gnu org copyleft gpl | either version 2 of the license or at your option any later version
gpl-3.0-or-later | gpl gnu | gpl 3 0 or later | gnu general public license ~ ~ ~ ~ ~ ~ ~ either version 3 of the license or at your option any later version | gnu org licenses gpl 3 0 standalone | either version 3 of the license or at your option any later version
lgpl-2.0 | lgpl library | lgpl 2 0(?: only| or later)? | (?:gnu library general public license|lgpl)(?: version| v)? 2(?: 0)? | gnu org licenses old licenses lgpl 2 0 | gnu library general public license version 2 june 1991
lgpl-2.1 | lgpl lgplv2 lesser | lgpl 2 1(?: only| or later)? | (?:gnu lesser general public license|gnu lgpl|lgpl|lgplv2)(?: version| v)?(?: 2)? 1 | gnu org licenses(?: old licenses)? lgpl 2 1 | gnu lesser general public license version 2 1 february 1999
lgpl-3.0 | lgpl lgplv3 lesser | lgpl 3 0(?: only| or later)? | (?:(?:gnu lesser general public license|gnu lgpl|lgpl)(?: version| v)? 3(?: 0)?|lgplv3) | gnu org licenses lgpl(?: 3 0)? | this version of the gnu lesser general public license incorporates the terms and conditions of version 3
agpl-3.0 | agpl agplv3 affero | agpl 3 0(?: only| or later)? | (?:gnu affero general public license|gnu agpl|agpl|agplv3)(?: version| v)?(?: 3)?(?: 0)? | gnu org licenses agpl(?: 3 0)? | gnu affero general public license version 3 19 november 2007
gfdl | gfdl documentation | gfdl 1 [123](?: only| or later)? | (?:gnu free documentation license|gfdl) | gnu org licenses fdl | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
bsd-2-clause | bsd redistributions | bsd 2 clause | (?:(?:bsd )?2 clause(?: bsd)?|(?:simplified|freebsd) bsd|freebsd)(?: license)? | opensource org licenses? bsd 2 clause | redistributions in binary form must reproduce the above copyright notice this list of conditions
bsd-3-clause | bsd endorse | bsd 3 clause | (?:3 clause bsd|bsd 3 clause|(?:new|modified|revised) bsd)(?: license)? | opensource org licenses? bsd 3 clause | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause | bsd advertising | bsd 4 clause | (?:4 clause bsd|bsd 4 clause|original bsd)(?: license)? | directory fsf org wiki license bsd 4clause | all advertising materials mentioning features or use of this software must display the following acknowledgement
0bsd | 0bsd bsd | 0bsd | (?:0bsd|zero clause bsd|bsd zero clause)(?: license)? | opensource org licenses? 0bsd | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software
isc | isc | isc | (?:the )?isc license | opensource org licenses? isc | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided
mpl-1.1 | mpl mozilla | mpl 1 1 | (?:mozilla public license|mpl)(?: version| v)? 1 1 | mozilla org mpl 1 1 | the contents of this file are subject to the mozilla public license version 1 1
mpl-2.0 | mpl mozilla | mpl 2 0 | (?:mozilla public license|mpl)(?: version| v)? 2(?: 0)? | mozilla org (?:en us )?mpl 2 0 | this source code form is subject to the terms of the mozilla public license
epl-1.0 | epl eclipse | epl 1 0 | (?:eclipse public license|epl)(?: version| v)? 1(?: 0)? | eclipse org legal epl v10 | eclipse public license v 1 0 which accompanies this distribution
epl-2.0 | epl eclipse | epl 2 0 | (?:eclipse public license|epl)(?: version| v)? 2(?: 0)? | eclipse org legal epl 2 0 | this program and the accompanying materials are made available under the terms of the eclipse public license 2 0
cddl-1.0 | cddl | cddl 1 0 | (?:common development and distribution license|cddl)(?: version| v)?(?: 1 0)? | opensource org licenses? cddl 1 0 | the contents of this file are subject to the terms of the common development and distribution license cddl
cpl-1.0 | cpl common | cpl 1 0 | common public license(?: version| v)?(?: 1 0)? | opensource org licenses? cpl1 0 | the accompanying program is provided under the terms of this common public license
eupl-1.2 | eupl | eupl 1 2 | (?:european union public licence|eupl)(?: version| v)?(?: 1 2)? | joinup ec europa eu ~ ~ eupl | licensed under the eupl version 1 2 or as soon they will be approved
artistic-1.0 | artistic | artistic 1 0(?: perl)? | artistic license(?: version)? 1 0 | opensource org licenses? artistic license 1 0 | the intent of this document is to state the conditions under which a package may be copied
artistic-2.0 | artistic | artistic 2 0 | artistic license(?: version)? 2(?: 0)? | opensource org licenses? artistic license 2 0 | everyone is permitted to copy and distribute verbatim copies of this license document artistic
zlib | zlib | zlib | (?:the )?zlib(?: libpng)? license | zlib net zlib license | this software is provided as is without any express or implied warranty zlib
bsl-1.0 | boost | bsl 1 0 | boost software license(?: version)?(?: 1 0)? | boost org license 1 0 | boost software license version 1 0 august 17th 2003
busl-1.1 | business | busl 1 1 | business source license(?: version)?(?: 1 1)? | mariadb com bsl11 | the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use
unlicense | unlicense unencumbered | unlicense | (?:the )?unlicense | unlicense org | this is free and unencumbered software released into the public domain
wtfpl | wtfpl | wtfpl | (?:do what the fuck you want to public license|wtfpl) | wtfpl net | everyone is permitted to copy and distribute verbatim or modified copies of this license document wtfpl
postgresql | postgresql | postgresql | postgresql licen[cs]e | postgresql org about licence | permission to use copy modify and distribute this software and its documentation for any purpose postgresql
python-2.0 | psf python | (?:python 2 0|psf 2 0) | (?:python software foundation license|psf license)(?: version)?(?: 2)? | docs python org ~ license | this license agreement is between the python software foundation
php-3.01 | php | php 3 01 | php license(?: version)?(?: 3 01)? | php net license 3 01 | this product includes php software freely available from
ruby | ruby | ruby | ruby s? ?license | ruby lang org en about license | you may make and give away verbatim copies of the source form of the software ruby
openssl | openssl | openssl | openssl license | openssl org source license | this product includes software developed by the openssl project
ms-pl | microsoft | ms pl | microsoft public license | opensource org licenses? ms pl | this license governs use of the accompanying software microsoft public
ms-rl | microsoft | ms rl | microsoft reciprocal license | opensource org licenses? ms rl | for any file you distribute that contains code from the software microsoft reciprocal
ofl-1.1 | ofl font | ofl 1 1 | (?:sil open font license|open font license|ofl)(?: version| v)?(?: 1 1)? | scripts sil org ofl | this font software is licensed under the sil open font license
odbl-1.0 | odbl database | odbl 1 0 | (?:open (?:data commons open )?database license|odbl)(?: v?1 0)? | opendatacommons org licenses odbl | this database is made available under the open database license
odc-by-1.0 | odc | odc by 1 0 | (?:open data commons attribution license|odc by)(?: v?1 0)? | opendatacommons org licenses by | made available under the open data commons attribution license
pddl-1.0 | pddl | pddl 1 0 | (?:public domain dedication and license|pddl)(?: v?1 0)? | opendatacommons org licenses pddl | made available under the public domain dedication and license
cc0-1.0 | cc0 zero | cc0 1 0 | (?:cc0|creative commons zero|cc zero)(?: v?1 0)?(?: universal)? | creativecommons org publicdomain zero 1 0 | has waived all copyright and related or neighboring rights to this work
cc-pdm | creativecommons mark | cc pdm 1 0 | public domain mark(?: 1 0)? | creativecommons org publicdomain mark 1 0 | this work has been identified as being free of known restrictions under copyright law
cc-by-1.0 | cc creative creativecommons | cc by 1 0 | (?:cc by|creative commons attribution) 1 0 | creativecommons org licenses by 1 0 | creative commons attribution 1 0 generic license
cc-by-2.0 | cc creative creativecommons | cc by 2 0 | (?:cc by|creative commons attribution) 2 0 | creativecommons org licenses by 2 0 | creative commons attribution 2 0 generic license
cc-by-3.0 | cc creative creativecommons | cc by 3 0 | (?:cc by|creative commons attribution) 3 0 | creativecommons org licenses by 3 0 | creative commons attribution 3 0 unported license
cc-by-4.0 | cc creative creativecommons | cc by 4 0 | (?:cc by|creative commons attribution) 4 0(?: international)? | creativecommons org licenses by 4 0 | creative commons attribution 4 0 international license
cc-by-sa-3.0 | cc creative creativecommons | cc by sa 3 0 | (?:cc by sa|creative commons attribution share ?alike) 3 0 | creativecommons org licenses by sa 3 0 | creative commons attribution share ?alike 3 0 unported license
cc-by-sa-4.0 | cc creative creativecommons | cc by sa 4 0 | (?:cc by sa|creative commons attribution share ?alike) 4 0 | creativecommons org licenses by sa 4 0 | creative commons attribution share ?alike 4 0 international license
cc-by-nc-3.0 | cc creative creativecommons | cc by nc 3 0 | (?:cc by nc|creative commons attribution non ?commercial) 3 0 | creativecommons org licenses by nc 3 0 | creative commons attribution non ?commercial 3 0 unported license
cc-by-nc-4.0 | cc creative creativecommons | cc by nc 4 0 | (?:cc by nc|creative commons attribution non ?commercial) 4 0 | creativecommons org licenses by nc 4 0 | creative commons attribution non ?commercial 4 0 international license
cc-by-nd-4.0 | cc creative creativecommons | cc by nd 4 0 | (?:cc by nd|creative commons attribution no ?derivatives) 4 0 | creativecommons org licenses by nd 4 0 | creative commons attribution no ?derivatives 4 0 international license
cc-by-nc-sa-4.0 | cc creative creativecommons | cc by nc sa 4 0 | (?:cc by nc sa|creative commons attribution non ?commercial share ?alike) 4 0 | creativecommons org licenses by nc sa 4 0 | creative commons attribution non ?commercial share ?alike 4 0 international license
cc-by-nc-nd-4.0 | cc creative creativecommons | cc by nc nd 4 0 | (?:cc by nc nd|creative commons attribution non ?commercial no ?derivatives) 4 0 | creativecommons org licenses by nc nd 4 0 | creative commons attribution non ?commercial no ?derivatives 4 0 international license
public-domain | public | public domain | (?:in|into|to) the public domain | en wikipedia org wiki public domain | this work is in the public domain
proprietary | rights confidential proprietary | licenseref proprietary | proprietary and confidential | example com eula | unauthorized copying of this file via any medium is strictly prohibited
""".strip()

GRANT = r"(?:licen[cs]ed|released|distributed|published|available|provided|redistribute(?: it)?(?: and or modify it)?) (?:[^ ]+ ){0,3}?under (?:[^ ]+ ){0,4}?"
# How sure each kind of rule is, the surest first.
KINDS = {"identifier": 1.0, "address": 0.95, "sentence": 0.9, "notice": 0.8, "name": 0.5}


@dataclass(frozen=True)
class Rule:
    label: str
    kind: str
    keywords: frozenset[bytes]
    pattern: re.Pattern

    def places(self, spaced: bytes) -> list[tuple[int, int]]:
        """First byte and end of each place; ``spaced`` has a space around every word."""
        return [m.span() for m in self.pattern.finditer(spaced)]


def _rule(label: str, kind: str, keywords: Iterable[str], pattern: str) -> Rule:
    words = pattern.replace("~", "[^ ]+")
    return Rule(label, kind, frozenset(k.encode() for k in keywords), re.compile(f"(?<= )(?:{words})(?= )".encode()))


def license_rules(table: str = LICENSES) -> list[Rule]:
    """The rules of a license table, surest kinds first, in the table's order."""
    rules = []
    for line in table.splitlines():
        label, keywords, identifier, name, address, sentence = (field.strip() for field in line.split(" | "))
        patterns = {"identifier": f"spdx license identifier {identifier}", "address": address, "sentence": sentence,
                    "notice": GRANT + f"(?:{name})", "name": name}
        # An address names its site and a sentence may lack the license's name.
        keys = {"identifier": ["spdx"], "address": ["org", "com", "net", "eu"], "sentence": [sentence.split()[0], *keywords.split()]}
        rules += [_rule(label, kind, keys.get(kind, keywords.split()), pattern) for kind, pattern in patterns.items()]
    return sorted(rules, key=lambda r: list(KINDS).index(r.kind))


def outermost(found: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int]]:
    """The (start, end, rule) of those (start, end, kind, rule) that lie in no other
    of a kind at least as sure.  Kinds and rules are numbered from the surest on; of
    equal places the first one's stays."""
    kept, reach = [], [-1] * len(KINDS)
    for start, end, kind, rule in sorted(found, key=lambda f: (f[0], -f[1], f[2], f[3])):
        if max(reach[:kind + 1]) < end:
            kept.append((start, end, rule))
        reach[kind] = max(reach[kind], end)
    return kept


def scan_licenses(docs: DataFrame, keep: list[str], text_col: str, rules: list[Rule] | None = None,
                  phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``keep`` columns, ``n_words``, and one entry per finding in three arrays:
    ``labels``, ``kinds`` and ``places``, the number of its first word, in text order.

    Findings of kind "phrase" are all places of ``phrases``; nothing suppresses
    them.  Null and empty texts have no words and no findings.
    """
    rules = license_rules() if rules is None else rules
    base = [_rule(label, "phrase", [phrase.split()[0]], phrase) for phrase, label in phrases.items()]
    order = list(KINDS)
    keywords = frozenset().union(*(r.keywords for r in rules + base))

    def scan(texts: list[bytes]) -> dict:
        out: dict[str, list] = {"n_words": [], "labels": [], "kinds": [], "places": []}
        for text in texts:
            words = words_of(text)
            present = keywords.intersection(words)
            found = []
            if present:
                spaced = b" " + b" ".join(words) + b" "
                found = [(s, b) for b in base if b.keywords & present for s, _ in b.places(spaced)]
                others = [(s, e, order.index(r.kind), i) for i, r in enumerate(rules) if r.keywords & present
                          for s, e in r.places(spaced)]
                found += [(s, rules[i]) for s, _, i in outermost(others)]
                found.sort(key=lambda f: f[0])
            place, before, places = 0, 0, []
            for start, _ in found:
                place, before = place + spaced.count(b" ", before, start), start
                places.append(place - 1)
            out["n_words"].append(len(words))
            out["labels"].append([r.label for _, r in found])
            out["kinds"].append([r.kind for _, r in found])
            out["places"].append(places)
        return {**out, "places": pa.array(out["places"], pa.list_(pa.int64()))}

    return map_texts(docs, keep, text_col, {"n_words": "bigint", "labels": "array<string>", "kinds": "array<string>",
                                            "places": "array<bigint>"}, scan)
