"""Signatures of software and content licenses.

Patterns run over normalised text: lower-case words joined by single spaces, so
"GPL-3.0" reads ``gpl 3 0``.  ``license`` also matches "licence", and ``~3``
matches a version however it is written: " 3", " v3", " version 3 0".
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

# Public licenses: label, words of which every match holds one, and the name as
# a pattern.  A label marked * needs no further wording; another name counts
# only next to "license", after "licensed under" and the like, or in a tag.
NAMES = """
mit                 mit expat                  (?:mit|expat)(?: x11)?
mit-0               mit                        mit (?:0|no attribution)
x11                 x11                        x11
isc                 isc                        isc
bsd                 bsd                        (?:new |modified |revised |original )?bsd
bsd-0               bsd 0bsd                   (?:0bsd|bsd (?:0|zero) clause|zero clause bsd)
bsd-1               bsd                        (?:bsd 1 clause|1 clause bsd)
bsd-2               bsd freebsd                (?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)
bsd-3               bsd                        (?:bsd 3 clause|3 clause bsd|three clause bsd)
bsd-4               bsd                        (?:bsd 4 clause|4 clause bsd|four clause bsd)
*apache-1           apache                     apache(?: software)? license~1(?: [01])?
*apache-2           apache                     apache(?: software)? license~2
apache-2            apache                     apache~2
apache              apache                     apache(?: software)?
*gpl                gnu gpl                    (?:gnu general public license|gnu gpl|gpl)
*gpl-1              gnu gpl gplv1 general      (?:(?:gnu )?(?:general public license|gpl)~1|gplv1)
*gpl-2              gnu gpl gplv2 general      (?:(?:gnu )?(?:general public license|gpl)~2|gplv2)
*gpl-3              gnu gpl gplv3 general      (?:(?:gnu )?(?:general public license|gpl)~3|gplv3)
*lgpl               lesser library lgpl        (?:gnu )?(?:(?:lesser|library) general public license|lgpl)
*lgpl-2             lesser library lgpl lgplv2 (?:gnu )?(?:(?:(?:lesser|library) general public license|lgpl)~2|lgplv2)
*lgpl-2.1           lesser lgpl lgplv2         (?:gnu )?(?:(?:lesser general public license|lgpl)~2 1|lgplv2 1)
*lgpl-3             lesser lgpl lgplv3         (?:gnu )?(?:(?:lesser general public license|lgpl)~3|lgplv3)
*agpl-3             affero agpl agplv3         (?:gnu )?(?:affero general public license(?:~3)?|agpl(?:~3)?|agplv3)
*gfdl               documentation gfdl         (?:gnu free documentation license|gfdl)(?:~1(?: [123])?)?
*mpl-1.1            mozilla mpl                (?:mozilla public license|mpl)~1 1
*mpl-2              mozilla mpl                (?:mozilla public license|mpl)~2
*mpl                mozilla                    mozilla public license
*epl-1              eclipse epl                (?:eclipse public license|epl)~1
*epl-2              eclipse epl                (?:eclipse public license|epl)~2
*epl                eclipse                    eclipse public license
edl-1               eclipse edl                (?:eclipse distribution(?: license)?|edl)~1
*eupl               eupl union                 (?:european union public license|eupl)(?:~1(?: [012])?)?
*cddl               cddl distribution          (?:common development and distribution license|cddl)(?:~1(?: [01])?)?
*cpl-1              common                     common public license(?:~1)?
*cpal-1             cpal attribution           (?:common public attribution license|cpal)(?:~1)?
*osl                osl open                   (?:open software license|osl)~[123](?: [01])?
*afl                afl academic               (?:academic free license|afl)~[123](?: [012])?
*artistic-1         artistic                   artistic license~1
*artistic-2         artistic                   artistic license~2
*artistic           artistic                   artistic license
*boost-1            boost bsl                  (?:boost software license(?:~1)?|bsl~1)
*zlib               zlib                       zlib(?: libpng)? license
*libpng             libpng png                 (?:png reference library|libpng) license(?:~2)?
*unlicense          unlicense                  (?:the )?unlicense
*wtfpl              wtfpl fuck                 (?:wtfpl|do what the fuck you want to public license)
*beerware           beerware beer              beer ?ware license
*python-2           python psf                 (?:python software foundation license|psf license|python license)(?:~2)?
*php-3              php                        php license(?:~3(?: 01)?)?
*ruby               ruby                       ruby license
*postgresql         postgresql                 postgresql license
*openssl            openssl                    openssl license
*sleepycat          sleepycat                  sleepycat license
*ms-pl              microsoft ms               (?:microsoft public license|ms pl)
*ms-rl              microsoft ms               (?:microsoft reciprocal license|ms rl)
*ncsa               ncsa illinois              (?:university of illinois )?ncsa(?: open source)? license
*upl-1              upl universal              (?:universal permissive license(?:~1)?|upl~1)
*blueoak-1          blueoak oak                blue ?oak model license(?:~1)?
*mulan-2            mulan mulanpsl             (?:mulan permissive software license|mulan ?psl)(?:~[12])?
*vim                vim                        vim license
*w3c                w3c                        w3c (?:software(?: notice and)?|document) license
*unicode            unicode                    unicode(?: inc)? license(?: agreement)?
*ofl-1              ofl sil font               (?:sil )?(?:open font license|ofl)(?:~1(?: [01])?)?
*qpl-1              qpl q                      (?:q public license|qpl)(?:~1)?
*lppl               lppl latex                 (?:latex project public license|lppl)(?:~1(?: [0123][abc]?)?)?
*apsl-2             apple apsl                 (?:apple public source license|apsl)(?:~[12](?: [012])?)?
*ipl-1              ibm                        ibm public license(?:~1)?
*spl-1              sun                        sun public license(?:~1)?
*npl-1              netscape                   netscape public license(?:~1(?: 1)?)?
*rpl-1.5            reciprocal                 reciprocal public license(?:~1(?: [15])?)?
*watcom-1           watcom                     sybase open watcom public license(?:~1)?
*zpl-2              zope zpl                   (?:zope public license|zpl)(?:~2(?: [01])?)?
*ecl-2              educational                educational community license(?:~[12])?
*nasa-1.3           nasa                       nasa open source agreement(?:~1(?: 3)?)?
*intel              intel                      intel open source license
*curl               curl                       curl license
*json               json                       json license
*hpnd               historical                 historical permission notice and disclaimer
*icu                icu                        icu license
*bzip2              bzip2                      bzip2(?: and libbzip2)? license
*imagemagick        imagemagick                imagemagick license
*ijg                ijg jpeg                   (?:ijg|independent jpeg group) license
*ftl                freetype                   freetype(?: project)? license
*naumen             naumen                     naumen public license
*motosoto           motosoto                   motosoto open source license
*nokia              nokia                      nokia open source license
*ntp                ntp                        ntp license
*oclc-2             oclc                       oclc research public license(?:~2)?
*realnetworks       realnetworks               realnetworks public source license
*ricoh              ricoh                      ricoh source code public license
*simpl-2            simple                     simple public license(?:~2)?
*vovida             vovida                     vovida software license(?:~1)?
*xnet               xnet net                   x ?net license
*cecill             cecill                     cecill(?: [bc])?(?:~[12](?: [01])?)?
*liliq              liliq québec               licence libre du québec|liliq (?:p|r|rplus)(?: 1 1)?
*oset               oset                       oset(?: foundation)? public license(?:~2(?: 1)?)?
*parity             parity                     parity public license(?:~[67])?
*polyform-nc        polyform                   polyform noncommercial(?: license)?(?:~1)?
*polyform-sb        polyform                   polyform small business(?: license)?(?:~1)?
*polyform-shield    polyform                   polyform shield(?: license)?(?:~1)?
*sspl-1             sspl server                (?:server side public license|sspl)(?:~1)?
*busl-1.1           business busl              (?:business source license|busl)(?:~1(?: 1)?)?
*elastic-2          elastic                    elastic license(?:~2)?
*commons-clause     commons                    commons clause(?: license condition)?
*confluent          confluent                  confluent community license
*hippocratic        hippocratic                hippocratic license(?:~[123](?: [012])?)?
*cc0                cc0 creative               (?:cc0|creative commons(?: cc0)? (?:zero|universal))(?: 1 0)?(?: universal)?
*cc-by              cc creative                (?:cc by|creative commons attribution)(?: [1-4] [05])?(?: international)?
*cc-by-sa           cc creative                (?:cc by sa|creative commons attribution share ?alike)(?: [1-4] [05])?(?: international)?
*cc-by-nd           cc creative                (?:cc by nd|creative commons attribution no ?deriv(?:ative)?s?)(?: [1-4] [05])?(?: international)?
*cc-by-nc           cc creative                (?:cc by nc|creative commons attribution non ?commercial)(?: [1-4] [05])?(?: international)?
*cc-by-nc-sa        cc creative                (?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: [1-4] [05])?(?: international)?
*cc-by-nc-nd        cc creative                (?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s?)(?: [1-4] [05])?(?: international)?
*pddl-1             pddl dedication            (?:public domain dedication and license|pddl)(?:~1)?
*odbl-1             odbl database              (?:open database license|odbl)(?:~1)?
*odc-by-1           odc data                   (?:open data commons attribution license|odc by)(?:~1)?
*cdla-permissive    cdla community             (?:community data license agreement|cdla) permissive(?:~[12])?
*cdla-sharing       cdla community             (?:community data license agreement|cdla) sharing(?:~1)?
*ogl-uk             government ogl             (?:open government license|ogl(?: uk)?)~[123]
*free-art           free lal libre             (?:free art license|licence art libre)(?:~1(?: [23])?)?
*openrail           openrail rail              (?:creativeml |bigscience )?(?:open ?rail(?: [ms])?|rail) license
*proprietary        proprietary                proprietary license
"""

# Sentences of the licenses themselves, for copies that do not give a name.
TEXTS = """
mit                 granted                    permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
isc                 granted                    permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided
bsd-0               granted                    permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted(?! provided)
bsd                 redistribution             redistribution and use in source and binary forms with or without modification are permitted
bsd-3               endorse                    neither the name of(?: [^ ]+){1,15} may be used to endorse or promote products derived from this software
bsd-4               advertising                all advertising materials mentioning features or use of this software must display the following acknowledg
apache-2            apache                     you may not use this file except in compliance with the license(?: [^ ]+){0,12} www apache org licenses license 2 0
gpl                 redistribute               redistribute it and or modify it under the terms of the gnu general public license
lgpl                redistribute               redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
agpl-3              redistribute               redistribute it and or modify it under the terms of the gnu affero general public license
mpl-2               mozilla                    this source code form is subject to the terms of the mozilla public license v 2 0
boost-1             execute                    to use reproduce display distribute execute and transmit the software
zlib                altered                    altered source versions must be plainly marked as such and must not be misrepresented
unlicense           unencumbered               this is free and unencumbered software released into the public domain
public-domain       domain                     (?:released|placed|dedicated|donated) (?:in|into|to) the public domain
cc                  creativecommons            creativecommons org licenses [^ ]+
cc0                 creativecommons            creativecommons org publicdomain zero
gfdl                documentation              permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
all-rights          reserved                   all rights reserved
proprietary         confidential               confidential and proprietary(?: information)? of
"""

VERBS = ("licensed", "licenced", "released", "distributed", "available", "published", "provided", "redistributed", "covered")
LICENSE = frozenset(("license", "licence"))
# How sure a detection of each priority is.
STRENGTH = (0.6, 0.9, 1.0)


@dataclass(frozen=True)
class Rule:
    """A signature.  Its pattern can match only texts that hold a word of every gate."""
    label: str
    priority: int
    gates: tuple[frozenset[str], ...]
    pattern: re.Pattern[bytes]


def compiled(pattern: str) -> re.Pattern[bytes]:
    """The pattern over whole words of normalised text, which begins and ends with a space."""
    pattern = re.sub(r"~([^ ()]+(?: [0-9])?)", lambda m: f"(?: version| v)? v?{m[1]}" + ("" if " " in m[1] else "(?: 0)?"), pattern)
    pattern = re.sub(r"\blicense\b", "licen[sc]e", pattern)
    return re.compile(f" (?:{pattern})(?= )".encode())


def _rows(table: str) -> list[tuple[str, frozenset[str], str]]:
    return [(label, frozenset(gate.split()), name) for label, gate, name in
            (re.fullmatch(r"(\S+) +(\S+(?: \S+)*?)(?:  +| (?=\())(.+)", line).groups() for line in table.strip().splitlines())]


@cache
def rules() -> tuple[Rule, ...]:
    """All signatures in order: of two that match the same words, the earlier one holds."""
    found = [Rule(label, 2, (gate,), compiled(text)) for label, gate, text in _rows(TEXTS)]
    for mark, gate, name in _rows(NAMES):
        label = mark.lstrip("*")
        found += [
            Rule(label, 2, (gate, frozenset(("spdx",))), compiled(f"spdx license identifier (?:{name})")),
            Rule(label, 1, (gate, frozenset(("under",)), frozenset(VERBS)),
                 compiled(f"(?:{'|'.join(VERBS)})(?: to you)? under (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?(?:{name})(?: license)?")),
            Rule(label, 0, (gate,), compiled(name)) if mark != label else
            Rule(label, 0, (gate, LICENSE), compiled(f"(?:{name}) license|license (?:{name})")),
        ]
    return tuple(found)
