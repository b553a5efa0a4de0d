"""Signature rules for license texts, in plain words (lower case, single spaces, no punctuation).

A rule is a pattern over whole words with a keyword that every match holds and
a priority. Higher priorities win where detections overlap.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    priority: int = 5
    #: Whether detections of the rule stay even inside another rule's.
    fixed: bool = False


#: Phrases that always count, wherever they stand.
PHRASES = [
    Rule("cc-by", "cc", "cc by", 1, True),
    Rule("gpl", "general", "general public license", 1, True),
    Rule("reserved", "reserved", "all rights reserved", 1, True),
]

#: Names by which texts refer to a license: label, keyword, pattern. An optional version follows.
NAMES = [
    ("apache", "apache", "apache (?:software )?licen[sc]e"),
    ("mit", "mit", "(?:the )?mit licen[sc]e"),
    ("mit", "expat", "expat licen[sc]e"),
    ("x11", "x11", "x11 licen[sc]e"),
    ("isc", "isc", "isc licen[sc]e"),
    ("bsd", "bsd", "(?:(?:new|simplified|modified|revised|original|[0234] clause) )?bsd(?: style)?(?: [0234] clause)? licen[sc]e"),
    ("gpl", "gnu", "gnu general public licen[sc]e"),
    ("gpl", "gpl", "(?:gnu )?gpl(?: v?[123](?: 0)?)?(?: only| or later)?"),
    ("gpl", "gplv2", "(?:gnu )?gplv2"),
    ("gpl", "gplv3", "(?:gnu )?gplv3"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public licen[sc]e"),
    ("lgpl", "library", "gnu library general public licen[sc]e"),
    ("agpl", "affero", "(?:gnu )?affero general public licen[sc]e"),
    ("gfdl", "documentation", "gnu free documentation licen[sc]e"),
    ("mpl", "mozilla", "mozilla public licen[sc]e"),
    ("epl", "eclipse", "eclipse public licen[sc]e"),
    ("edl", "eclipse", "eclipse distribution licen[sc]e"),
    ("cddl", "cddl", "cddl"),
    ("cddl", "distribution", "common development and distribution licen[sc]e"),
    ("cpl", "common", "common public licen[sc]e"),
    ("ipl", "ibm", "ibm public licen[sc]e"),
    ("eupl", "european", "european union public licen[sc]e"),
    ("cecill", "cecill", "cecill(?: [abc])?"),
    ("ms-pl", "microsoft", "microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[sc]e"),
    ("artistic", "artistic", "(?:perl )?artistic licen[sc]e"),
    ("boost", "boost", "boost software licen[sc]e"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[sc]e"),
    ("libpng", "libpng", "libpng licen[sc]e"),
    ("openssl", "openssl", "openssl licen[sc]e"),
    ("python", "python", "python software foundation licen[sc]e"),
    ("php", "php", "php licen[sc]e"),
    ("ruby", "ruby", "ruby licen[sc]e"),
    ("postgresql", "postgresql", "postgresql licen[sc]e"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("ofl", "font", "sil open font licen[sc]e"),
    ("osl", "open", "open software licen[sc]e"),
    ("afl", "academic", "academic free licen[sc]e"),
    ("ncsa", "illinois", "university of illinois ncsa open source licen[sc]e"),
    ("upl", "universal", "universal permissive licen[sc]e"),
    ("odbl", "database", "open (?:data commons open )?database licen[sc]e"),
    ("odc-by", "commons", "open data commons attribution licen[sc]e"),
    ("pddl", "dedication", "public domain dedication and licen[sc]e"),
    ("ogl", "government", "open government licen[sc]e"),
    ("etalab", "licence", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("opl", "publication", "open publication licen[sc]e"),
    ("bsl", "business", "business source licen[sc]e"),
    ("sspl", "server", "server side public licen[sc]e"),
    ("elastic", "elastic", "elastic licen[sc]e"),
    ("rail", "rail", "(?:bigscience |bigcode )?(?:open )?rail(?: m)? licen[sc]e"),
    ("llama", "llama", "llama(?: [234])? community licen[sc]e"),
    ("gemma", "gemma", "gemma terms of use"),
]

#: Short identifiers of licenses as they follow "SPDX-License-Identifier:".
IDENTIFIERS = """
0BSD AFL-3.0 AGPL-3.0 Apache-1.1 Apache-2.0 Artistic-1.0 Artistic-2.0 BlueOak-1.0.0 BSD-2-Clause
BSD-3-Clause BSD-4-Clause BSL-1.0 BUSL-1.1 CC-BY-3.0 CC-BY-4.0 CC-BY-NC-4.0 CC-BY-NC-ND-4.0
CC-BY-NC-SA-4.0 CC-BY-ND-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 CDDL-1.1 CECILL-2.1
CPL-1.0 ECL-2.0 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 HPND IPL-1.0
ISC LGPL-2.0 LGPL-2.1 LGPL-3.0 LPPL-1.3c MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL MS-RL MulanPSL-2.0
NCSA ODbL-1.0 ODC-By-1.0 OFL-1.1 OpenSSL OSL-3.0 PDDL-1.0 PHP-3.01 PostgreSQL PSF-2.0 Python-2.0
QPL-1.0 Ruby SSPL-1.0 Unicode-3.0 Unlicense UPL-1.0 Vim W3C WTFPL X11 Zlib ZPL-2.1
""".split()

#: Parts of the Creative Commons names, with their short form.
CC_PARTS = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nd": "attribution no ?deriv(?:ative)?s(?: works)?",
    "by-nc": "attribution non ?commercial",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s(?: works)?",
}

#: Sentences of license texts and notices: label, keyword, pattern.
SENTENCES = [
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "substantial", "shall be included in all copies or substantial portions of the software"),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "redistributions", "redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions", "redistributions in binary form must reproduce the above copyright notice"),
    ("bsd", "endorse", "may be used to endorse or promote products derived from this software"),
    ("bsd", "advertising", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("apache", "compliance", "you may not use this file except in compliance with the licen[sc]e"),
    ("apache", "limitations", "see the licen[sc]e for the specific language governing permissions and limitations"),
    ("apache", "perpetual", "perpetual worldwide non exclusive no charge royalty free irrevocable copyright licen[sc]e"),
    ("gpl", "redistribute", "(?:you can|can) redistribute it and or modify it under the terms of the gnu general public licen[sc]e"),
    ("gpl", "received", "you should have received a copy of the gnu general public licen[sc]e"),
    ("gpl", "copyleft", "free copyleft licen[sc]e for software"),
    ("lgpl", "received", "you should have received a copy of the gnu (?:lesser|library) general public licen[sc]e"),
    ("agpl", "received", "you should have received a copy of the gnu affero general public licen[sc]e"),
    ("agpl", "network", "users interacting with it remotely through a computer network"),
    ("gfdl", "invariant", "with no invariant sections no front cover texts and no back cover texts"),
    ("mpl", "subject", "subject to the terms of the mozilla public licen[sc]e"),
    ("epl", "accompanying", "accompanying materials are made available under the terms of the eclipse public licen[sc]e"),
    ("zlib", "altered", "altered source versions must be plainly marked as such"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("boost", "derivative", "must be included in all copies of the software in whole or in part and all derivative works"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "want", "you just do what the fuck you want to"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "waived", "has waived all copyright and related or neighboring rights"),
    ("public-domain", "domain", "(?:is|are|been|placed|released|dedicated) (?:in|into|to) the public domain"),
    ("public-domain", "domain", "public domain (?:work|mark|dedication)"),
    ("cc", "commons", "(?:under|by) (?:a|the) creative commons licen[sc]e"),
    ("cc", "creativecommons", "creativecommons org licenses [a-z ]{2,8} [1-4] 0"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("apache", "apache", "www apache org licenses license 2 0"),
    ("gpl", "gnu", "www gnu org licenses(?: old licenses)?(?: gpl)?"),
    ("mit", "opensource", "opensource org licenses mit"),
    ("bsd", "opensource", "opensource org licenses bsd [23] clause"),
    ("ofl", "scripts", "scripts sil org ofl"),
    ("proprietary", "proprietary", "proprietary and confidential"),
    ("proprietary", "unauthorized", "unauthorized (?:copying|reproduction|use|distribution)[a-z ]{0,60} is (?:strictly )?(?:prohibited|forbidden)"),
    ("proprietary", "unauthorised", "unauthorised (?:copying|reproduction|use|distribution)[a-z ]{0,60} is (?:strictly )?(?:prohibited|forbidden)"),
    ("proprietary", "reproduced", "no part of this [a-z]+ may be reproduced"),
    ("proprietary", "permission", "(?:without|with) (?:the )?(?:express |prior |written |prior written |express written )+permission"),
    ("proprietary", "consent", "without (?:the )?(?:express |prior |written |prior written |express written )+consent"),
    ("proprietary", "reserved", "(?:some|certain) rights reserved"),
    ("proprietary", "droits", "tous droits réservés"),
    ("proprietary", "rechte", "alle rechte vorbehalten"),
    ("proprietary", "derechos", "todos los derechos reservados"),
    ("non-commercial", "only", "for (?:personal|research|educational|academic)(?: and| or| non)* (?:commercial )?(?:use|purposes) only"),
    ("non-commercial", "noncommercial", "for noncommercial (?:use|purposes)(?: only)?"),
    ("no-ai", "used", "may not be used (?:for|to) (?:the )?(?:training|train)(?: of)? (?:ai|artificial intelligence|machine learning|language) models?"),
    ("no-ai", "mining", "text and data mining (?:is|are) (?:not permitted|prohibited|reserved)"),
    ("copyright", "copyright", "copyright(?: c| ©)? (?:19|20)[0-9]{2}(?: (?:19|20)[0-9]{2})?"),
]

_VERSION = r"(?: (?:version |v)?[1-4](?: [0-9])?)?"


def _plain(name: str) -> str:
    return " ".join("".join(c if c.isalnum() else " " for c in name.lower()).split())


def license_rules() -> list[Rule]:
    """All rules in the order in which they are tried."""
    rules = list(PHRASES)
    rules += [Rule(name.lower(), "spdx", f"spdx license identifier {_plain(name)}(?: only| or later)?", 9) for name in IDENTIFIERS]
    rules += [Rule(label, keyword, pattern, 8) for label, keyword, pattern in SENTENCES]
    for short, words in CC_PARTS.items():
        rules.append(Rule(f"cc-{short}", "commons", f"creative commons {words}(?: international| unported)?(?: licen[sc]e)?{_VERSION}", 7))
        rules.append(Rule(f"cc-{short}", "cc", f"cc {_plain(short)}{_VERSION}", 6))
    rules += [Rule(label, keyword, f"(?:under|with|by|see) (?:the )?(?:terms of the )?{pattern}{_VERSION}", 6) for label, keyword, pattern in NAMES]
    rules += [Rule(label, keyword, f"{pattern}{_VERSION}", 5) for label, keyword, pattern in NAMES]
    return rules
