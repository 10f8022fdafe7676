"""The signatures of license statements, as ordered rules.

Signatures are written for texts in lower case whose words are joined by single
spaces, so ``Apache License, Version 2.0`` reads ``apache license version 2 0``.
Each license gives three rules: its tag, a grant that names it, and its name
alone. Sentences from license texts and other statements have rules of their own.
"""

from __future__ import annotations

import re
from typing import NamedTuple

# Label, a word that every match holds, and the name's pattern.
LICENSES = r"""
apache-1.1       | apache        | apache (?:software )?license (?:version |v)?1 1
apache-2.0       | apache        | apache (?:software )?(?:license )?(?:version |v)?2(?: 0)?(?: license)?
apache           | apache        | apache (?:software )?license
mit              | mit           | (?:mit|expat|mit x11|x11 mit) (?:style )?license
x11              | x11           | x11 license
isc              | isc           | isc license
0bsd             | bsd           | (?:zero clause bsd|0 clause bsd|0bsd|bsd zero clause)(?: license)?
bsd-2-clause     | bsd           | (?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: license)?
bsd-3-clause     | bsd           | (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: license)?
bsd-4-clause     | bsd           | (?:bsd 4 clause|4 clause bsd|original bsd)(?: license)?
bsd              | bsd           | bsd (?:style )?license
agpl-3.0         | affero        | (?:gnu )?affero general public license(?: as published by the free software foundation)?(?: either)? (?:version |v)?3(?: 0)?
agpl             | affero        | (?:gnu )?affero (?:general public )?license
lgpl-2.1         | lesser        | (?:gnu )?lesser general public license(?: as published by the free software foundation)?(?: either)? (?:version |v)?2 1
lgpl-3.0         | lesser        | (?:gnu )?lesser general public license(?: as published by the free software foundation)?(?: either)? (?:version |v)?3(?: 0)?
lgpl             | general       | (?:gnu )?(?:lesser|library) general public license
gpl-1.0          | general       | (?:gnu )?general public license(?: as published by the free software foundation)?(?: either)? (?:version |v)1(?: 0)?
gpl-2.0          | general       | (?:gnu )?general public license(?: as published by the free software foundation)?(?: either)? (?:version |v)?2(?: 0)?
gpl-3.0          | general       | (?:gnu )?general public license(?: as published by the free software foundation)?(?: either)? (?:version |v)?3(?: 0)?
gpl              | gpl           | (?:gnu )?gpl(?: license)?
gpl-2.0          | gpl           | (?:gnu )?(?:gpl ?v?2|gplv2)(?: 0)?(?: license)?
gpl-3.0          | gpl           | (?:gnu )?(?:gpl ?v?3|gplv3)(?: 0)?(?: license)?
gfdl             | documentation | (?:gnu )?free documentation license
mpl-1.1          | mozilla       | mozilla public license (?:version |v)?1 1
mpl-2.0          | mozilla       | mozilla public license (?:version |v)?2(?: 0)?
mpl              | mozilla       | mozilla public license
epl-1.0          | eclipse       | eclipse public license (?:version |v)?1(?: 0)?
epl-2.0          | eclipse       | eclipse public license (?:version |v)?2(?: 0)?
epl              | eclipse       | eclipse public license
edl-1.0          | eclipse       | eclipse distribution license
cddl-1.0         | distribution  | common development and distribution license
cpl-1.0          | common        | common public license
ipl-1.0          | ibm           | ibm public license
eupl-1.2         | european      | european union public licen[cs]e
cecill           | cecill        | cecill(?: [abc])?(?: free software)?(?: license)?
ms-pl            | microsoft     | microsoft public license
ms-rl            | microsoft     | microsoft reciprocal license
apsl             | apple         | apple public source license
artistic-1.0     | artistic      | (?:perl )?artistic license (?:version |v)?1(?: 0)?
artistic-2.0     | artistic      | (?:perl )?artistic license (?:version |v)?2(?: 0)?
artistic         | artistic      | (?:perl )?artistic license
python-2.0       | python        | (?:python software foundation|psf|python) license(?: agreement)?
php-3.01         | php           | php license
ruby             | ruby          | ruby license
postgresql       | postgresql    | postgresql license
openssl          | openssl       | openssl license
zlib             | zlib          | zlib(?: libpng)? license
libpng           | libpng        | libpng license
curl             | curl          | curl license
ftl              | freetype      | freetype (?:project )?license
ijg              | jpeg          | independent jpeg group license
unlicense        | unlicense     | unlicense
wtfpl            | wtfpl         | wtfpl
bsl-1.0          | boost         | boost software license
busl-1.1         | business      | business source license
sspl-1.0         | server        | server side public license
elastic-2.0      | elastic       | elastic license
ofl-1.1          | font          | (?:sil )?open font license
afl-3.0          | academic      | academic free license
osl-3.0          | open          | open software license
ecl-2.0          | educational   | educational community license
ncsa             | ncsa          | (?:university of illinois )?ncsa (?:open source )?license
odbl-1.0         | database      | open (?:data commons )?(?:open )?database license
odc-by-1.0       | attribution   | open data commons attribution license
pddl-1.0         | dedication    | (?:open data commons )?public domain dedication and licen[cs]e
ogl-uk-3.0       | government    | open government licen[cs]e
etalab-2.0       | ouverte       | licence ouverte
cc0-1.0          | cc0           | cc0(?: 1 0)?(?: universal)?
cc-by-nc-nd      | noncommercial | creative commons attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by-nc-sa      | noncommercial | creative commons attribution non ?commercial share ?alike
cc-by-nc         | noncommercial | creative commons attribution non ?commercial
cc-by-nd         | creative      | creative commons attribution no ?deriv(?:s|atives|ative works)
cc-by-sa         | creative      | creative commons attribution share ?alike
cc-by            | creative      | creative commons attribution
cc-by-nc-nd      | cc            | cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa      | cc            | cc by nc sa(?: [1-4] [05])?
cc-by-nc         | cc            | cc by nc(?: [1-4] [05])?
cc-by-nd         | cc            | cc by nd(?: [1-4] [05])?
cc-by-sa         | cc            | cc by sa(?: [1-4] [05])?
creative-commons | creative      | creative commons (?:public )?licen[cs]e
"""

# Sentences that license texts and notices hold: label, a word of theirs, pattern.
STATEMENTS = r"""
apache-2.0       | apache        | www apache org licenses license 2 0
mit              | hereby        | permission is hereby granted free of charge to any person obtaining a copy of this software
isc              | hereby        | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd              | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause     | endorse       | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause     | advertising   | all advertising materials mentioning features or use of this software must display
gpl              | gnu           | www gnu org (?:copyleft|licenses) gpl
gpl              | redistribute  | you can redistribute it and or modify it under the terms of the gnu general public license
lgpl             | gnu           | www gnu org (?:copyleft|licenses) lgpl
agpl             | gnu           | www gnu org licenses agpl
mpl-2.0          | mozilla       | mozilla org mpl 2 0
mpl-2.0          | source        | this source code form is subject to the terms of the mozilla public license
epl              | eclipse       | www eclipse org legal epl v[12]0
bsl-1.0          | boost         | www boost org license 1 0
zlib             | warranty      | this software is provided as is without any express or implied warranty in no event will the authors be held liable
unlicense        | unencumbered  | this is free and unencumbered software released into the public domain
wtfpl            | want          | do what the \S+ you want to public license
public-domain    | domain        | (?:released|dedicated|placed|put) (?:in|into|to) the public domain
public-domain    | domain        | (?:is|are) in the public domain
public-domain    | known         | no known copyright restrictions
cc0-1.0          | waived        | has waived all copyright and related or neighboring rights
cc0-1.0          | creativecommons | creativecommons org publicdomain zero 1 0
cc-by            | creativecommons | creativecommons org licenses by [1-4] [05]
cc-by-sa         | creativecommons | creativecommons org licenses by sa [1-4] [05]
cc-by-nd         | creativecommons | creativecommons org licenses by nd [1-4] [05]
cc-by-nc         | creativecommons | creativecommons org licenses by nc [1-4] [05]
cc-by-nc-sa      | creativecommons | creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc-nd      | creativecommons | creativecommons org licenses by nc nd [1-4] [05]
non-commercial   | commercial    | (?:for|licensed for) non ?commercial (?:use|purposes) only
non-commercial   | commercial    | not (?:to be used|permitted|licensed) for commercial (?:use|purposes)
proprietary      | confidential  | (?:proprietary and confidential|confidential and proprietary)
proprietary      | reproduced    | (?:may not|must not|cannot) be (?:copied|reproduced|published|broadcast|redistributed|rewritten)(?: or (?:copied|reproduced|distributed|redistributed))*
proprietary      | written       | without (?:the )?(?:prior |express |prior express )?written (?:permission|consent) of the (?:publisher|author|owner|copyright (?:holder|owner))
proprietary      | prohibited    | unauthori[sz]ed (?:copying|reproduction|distribution|use)(?: (?:or|and) \S+)? (?:of this \S+ )?is (?:strictly )?prohibited
proprietary      | end           | end user licen[cs]e agreement
permission       | permission    | (?:reprinted|reproduced|used) (?:with|by) (?:kind )?permission
copyright        | copyright     | copyright (?:c )?(?:19|20)\d\d
"""

# Phrases that always count, whatever else covers them.
ALWAYS = r"""
cc-by            | cc            | cc by
gpl              | general       | general public license
reserved         | rights        | all rights reserved
"""

GRANT = r"(?:licen[cs]ed|released|distributed|available|published|covered|provided|shared) (?:under|by|subject to) (?:the )?(?:terms of )?(?:the )?"
# From the surest kind of rule to the least sure, with the score that each gives.
SCORES = {"tag": 1.0, "grant": 0.95, "statement": 0.9, "name": 0.6, "phrase": 0.5, "copyright": 0.3}
ORDER = list(SCORES)


class Rule(NamedTuple):
    kind: int
    label: str
    keyword: bytes
    signature: re.Pattern
    always: bool


def _rows(table: str) -> list[list[str]]:
    return [[cell.strip() for cell in line.split(" | ")] for line in table.strip().splitlines()]


def _rule(kind: str, label: str, keyword: str, signature: str, always: bool = False) -> Rule:
    # A match starts with the space before its first word and ends before the space after its last one.
    return Rule(ORDER.index(kind), label, keyword.encode(), re.compile(f" (?:{signature})(?= )".encode()), always)


def _all_rules() -> list[Rule]:
    rules = []
    for label in dict.fromkeys(label for label, *_ in _rows(LICENSES)):
        words = " ".join(re.findall("[a-z0-9]+", label))
        rules.append(_rule("tag", label, "spdx", f"spdx license identifier {words}(?: only| or later)?"))
    for label, keyword, name in _rows(LICENSES):
        rules += [_rule("grant", label, keyword, GRANT + f"(?:{name})"), _rule("name", label, keyword, name)]
    rules += [_rule("copyright" if label == "copyright" else "statement", label, keyword, text) for label, keyword, text in _rows(STATEMENTS)]
    rules += [_rule("phrase", label, keyword, text, always=True) for label, keyword, text in _rows(ALWAYS)]
    return sorted(rules, key=lambda rule: rule.kind)


RULES = _all_rules()
