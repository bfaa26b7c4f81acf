"""Signatures of licenses in text.

Patterns see lower-case words of letters and digits with one space between them, so
"Apache License, Version 2.0" reads ``apache license version 2 0``.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """``pattern`` must match from ``lead`` words before ``keyword`` on. Rank 1 is the strongest.

    A ``base`` rule is a fixed phrase whose every place counts, whatever other rules find there.
    """

    label: str
    keyword: str
    lead: int
    pattern: str
    rank: int
    base: bool = False


BASE = [
    Rule("mit", "license", 3, "under the mit license", 2, True),
    Rule("apache-2", "license", 1, "apache license version 2", 2, True),
    Rule("cc-by-nc", "cc", 0, "cc by nc", 2, True),
]

# Sentences of license texts and notices: label, keyword, lead, pattern.
NOTICES = [
    ("mit", "granted", 3, "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "sell", 9, "use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("bsd", "redistribution", 0, "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3", "endorse", 7, r"(?:\S+ ){7}endorse or promote products derived from this software without specific prior written permission"),
    ("isc", "permission", 0, "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee"),
    ("apache-2", "compliance", 7, "may not use this file except in compliance"),
    ("apache-2", "compliance", 8, "you may not use this file except in compliance with the license"),
    ("gpl", "redistribute", 6, r"(?:this )?\S+ is free software you can redistribute it and or modify it under the terms of the gnu general public"),
    ("lgpl", "redistribute", 6, r"(?:this )?\S+ is free software you can redistribute it and or modify it under the terms of the gnu lesser"),
    ("agpl", "redistribute", 6, r"(?:this )?\S+ is free software you can redistribute it and or modify it under the terms of the gnu affero"),
    ("mpl-2", "mozilla", 8, "form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "unencumbered", 4, "this is free and unencumbered software released into the public domain"),
    ("boost-1", "obtaining", 11, "is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying"),
    ("zlib", "altered", 0, "altered source versions must be plainly marked as such"),
    ("wtfpl", "fuck", 5, "you just do what the fuck you want to"),
    ("wtfpl", "fuck", 3, "do what the fuck you want to"),
    ("public-domain", "domain", 4, "(?:released|placed|dedicated) (?:into|in|to) the public domain"),
    ("all-rights-reserved", "reserved", 2, "all rights reserved"),
    ("cc0-1", "waive", 0, "waive all copyright and related or neighbou?ring rights"),
    ("proprietary", "confidential", 0, "confidential and proprietary|confidential unauthori[sz]ed copying"),
]

# Further sentences of license texts, notices and terms: label, keyword, pattern. No optional word stands before the keyword.
SENTENCES = [
    ("mit", "substantial", "shall be included in all copies or substantial portions of the software"),
    ("mit", "noninfringement", "fitness for a particular purpose and noninfringement in no event shall the authors or copyright holders"),
    ("x11", "consortium", "name of the x consortium shall not be used in advertising"),
    ("bsd", "redistributions", "redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions", "redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-4", "advertising", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("hpnd", "permission", "permission to use copy modify distribute and sell this software and its documentation for any purpose is hereby granted without fee"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("zlib", "granted", "permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("apache-2", "applicable", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("apache-2", "apache", "licensed to the apache software foundation (?:asf )?under one or more contributor license agreements"),
    ("apache-2", "patent", "grant of patent license subject to the terms and conditions of this license"),
    ("apache-1.1", "apache", "this product includes software developed by the apache software foundation"),
    ("openssl", "openssl", "this product includes software developed by the openssl project"),
    ("gpl", "hope", "this program is distributed in the hope that it will be useful but without any warranty"),
    ("lgpl", "hope", "this library is distributed in the hope that it will be useful but without any warranty"),
    ("gpl", "gnu", "should have received a copy of the gnu general public license"),
    ("lgpl", "gnu", "should have received a copy of the gnu lesser general public license"),
    ("agpl", "gnu", "should have received a copy of the gnu affero general public license"),
    ("gpl", "verbatim", "permitted to copy and distribute verbatim copies of this license document but changing it is not allowed"),
    ("gpl-2", "covered", "copying distribution and modification are not covered by this license"),
    ("gpl-3", "propagate", "to propagate a work means to do anything with it that without permission"),
    ("gpl-3", "circumvention", "protecting users legal rights from anti circumvention law"),
    ("classpath-exception", "link", "library give you permission to link this library with independent modules to produce an executable"),
    ("agpl-3", "remotely", "all users interacting with it remotely through a computer network"),
    ("mpl-2", "mpl", "a copy of the mpl was not distributed with this file"),
    ("mpl", "mozilla", "of this file are subject to the mozilla public license version"),
    ("epl", "eclipse", "made available under the terms of the eclipse public license"),
    ("cddl", "distribution", "to the terms of the common development and distribution license"),
    ("unlicense", "compile", "free to copy modify publish use compile sell or distribute this software"),
    ("unlicense", "dedicate", "dedicate any and all copyright interest in the software to the public domain"),
    ("cc0-1", "deed", "who associated a work with this deed has dedicated the work to the public domain"),
    ("cc0-1", "waived", "waived all copyright and related or neighbou?ring rights"),
    ("cc", "commons", "is licensed under a creative commons"),
    ("cc", "commons", "available under the creative commons"),
    ("some-rights-reserved", "reserved", "some rights reserved"),
    ("cc0-1", "reserved", "no rights reserved"),
    ("all-rights-reserved", "reproduced", "no part of this (?:book|publication|work|document|site|website) may be reproduced"),
    ("all-rights-reserved", "retrieval", "stored in a retrieval system or transmitted"),
    ("all-rights-reserved", "redistributed", "may not be published broadcast rewritten or redistributed"),
    ("non-commercial", "noncommercial", "for personal noncommercial use"),
    ("non-commercial", "noncommercial", "noncommercial (?:use|purposes) only"),
    ("non-commercial", "commercial", "non commercial (?:use|purposes) only"),
    ("non-commercial", "commercial", "for personal non commercial use"),
    ("non-commercial", "commercial", "not for commercial use"),
    ("non-commercial", "commercial", "may not be used for commercial purposes"),
    ("research-only", "research", "for (?:academic|nonprofit|scientific) research purposes only"),
    ("research-only", "research", "for research (?:use|purposes) only"),
    ("evaluation-only", "evaluation", "for evaluation (?:use|purposes) only"),
    ("no-derivatives", "derivative", "may not create derivative works"),
    ("no-redistribution", "redistribute", "may not redistribute"),
    ("proprietary", "copying", "unauthori[sz]ed copying of this file via any medium is strictly prohibited"),
    ("proprietary", "proprietary", "this software is the confidential and proprietary information of"),
    ("proprietary", "proprietary", "this software is proprietary"),
    ("proprietary", "decompile", "not reverse engineer decompile or disassemble"),
    ("proprietary", "secrets", "contains trade secrets"),
    ("eula", "eula", "eula"),
    ("eula", "agreement", "end user licen[cs]e agreement"),
    ("ogl", "sector", "contains public sector information licensed under the open government licen[cs]e"),
    ("crown-copyright", "crown", "crown copyright"),
    ("public-domain", "copyrighted", "is not copyrighted and may be freely"),
    ("public-domain", "domain", "is in the public domain"),
    ("public-domain", "disclaims", "author disclaims copyright to this source code"),
    ("beerware", "beer", "buy me a beer in return"),
    ("beerware", "beerware", "beerware"),
    ("json", "evil", "software shall be used for good not evil"),
    ("fair", "instrument", "permitted provided that this instrument is retained with the works"),
    ("artistic", "perl", "under the same terms as perl itself"),
    ("ofl", "sil", "this font software is licensed under the sil open font license"),
    ("ofl", "font", "reserved font name"),
    ("wtfpl", "verbatim", "permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed"),
    ("gfdl", "invariant", "with no invariant sections no front cover texts and no back cover texts"),
    ("odbl", "database", "any rights in individual contents of the database are licensed under the database contents license"),
    ("busl", "production", "make non production use of the licensed work"),
    ("commons-clause", "sell", "does not grant to you the right to sell the software"),
    ("commons-clause", "clause", "commons clause license condition"),
    ("sspl", "functionality", "make the functionality of the program or a modified version available to third parties as a service"),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    ("freetype", "freetype", "portions of this software are copyright the freetype project"),
    ("wxwindows", "wxwindows", "under the terms of the wxwindows licen[cs]e"),
]

# Names that end in "license" or the like: label, keyword, lead, pattern, versions.
NAMES = [
    ("gpl", "general", 1, "gnu general public licen[cs]e", "1 2 3"),
    ("lgpl", "lesser", 1, "gnu lesser general public licen[cs]e", "2.1 3"),
    ("lgpl", "library", 1, "gnu library general public licen[cs]e", "2"),
    ("agpl", "affero", 1, "gnu affero general public licen[cs]e", "3"),
    ("gfdl", "documentation", 2, "gnu free documentation licen[cs]e", "1.1 1.2 1.3"),
    ("apache", "apache", 0, "apache (?:software )?licen[cs]e", "1 1.1 2"),
    ("mit", "license", 1, "mit license", ""),
    ("mit", "licence", 1, "mit licence", ""),
    ("bsd", "bsd", 0, "bsd (?:style )?licen[cs]e", ""),
    ("bsd-2", "bsd", 2, "(?:2|two) clause bsd", ""),
    ("bsd-3", "bsd", 2, "(?:3|three) clause bsd", ""),
    ("bsd-4", "bsd", 2, "(?:4|four) clause bsd", ""),
    ("isc", "isc", 0, "isc licen[cs]e", ""),
    ("zlib", "zlib", 0, "zlib (?:libpng )?licen[cs]e", ""),
    ("mpl", "mozilla", 0, "mozilla public licen[cs]e", "1 1.1 2"),
    ("npl", "netscape", 0, "netscape public licen[cs]e", "1 1.1"),
    ("epl", "eclipse", 0, "eclipse public licen[cs]e", "1 2"),
    ("edl", "eclipse", 0, "eclipse distribution licen[cs]e", "1"),
    ("cddl", "distribution", 3, "common development and distribution licen[cs]e", "1 1.1"),
    ("cpl", "common", 0, "common public licen[cs]e", "1"),
    ("cpal", "attribution", 2, "common public attribution licen[cs]e", "1"),
    ("eupl", "european", 0, "european union public licen[cs]e", "1 1.1 1.2"),
    ("afl", "academic", 0, "academic free licen[cs]e", "1.1 1.2 2 2.1 3"),
    ("osl", "software", 1, "open software licen[cs]e", "1 1.1 2 2.1 3"),
    ("artistic", "artistic", 0, "artistic licen[cs]e", "1 2"),
    ("boost", "boost", 0, "boost software licen[cs]e", "1"),
    ("ofl", "font", 1, "open font licen[cs]e", "1 1.1"),
    ("odbl", "database", 1, "open database licen[cs]e", "1"),
    ("zpl", "zope", 0, "zope public licen[cs]e", "1.1 2 2.1"),
    ("php", "php", 0, "php licen[cs]e", "3 3.01"),
    ("python", "python", 0, "python (?:software foundation )?licen[cs]e", "2"),
    ("lppl", "latex", 0, "latex project public licen[cs]e", "1 1.1 1.2 1.3"),
    ("ms-pl", "microsoft", 0, "microsoft public licen[cs]e", ""),
    ("ms-rl", "microsoft", 0, "microsoft reciprocal licen[cs]e", ""),
    ("cecill", "cecill", 0, "cecill (?:free software )?licen[cs]e", "1 2 2.1"),
    ("sspl", "side", 1, "server side public licen[cs]e", "1"),
    ("busl", "business", 0, "business source licen[cs]e", "1.1"),
    ("elastic", "elastic", 0, "elastic licen[cs]e", "1 2"),
    ("apsl", "apple", 0, "apple public source licen[cs]e", "1 1.1 1.2 2"),
    ("ipl", "ibm", 0, "ibm public licen[cs]e", "1"),
    ("upl", "universal", 0, "universal permissive licen[cs]e", "1"),
    ("mulan-psl", "mulan", 0, "mulan permissive software licen[cs]e", "1 2"),
    ("ncsa", "illinois", 2, "university of illinois ncsa open source licen[cs]e", ""),
    ("postgresql", "postgresql", 0, "postgresql licen[cs]e", ""),
    ("openssl", "openssl", 0, "openssl licen[cs]e", ""),
    ("vim", "vim", 0, "vim licen[cs]e", ""),
    ("ruby", "ruby", 0, "ruby licen[cs]e", ""),
    ("sleepycat", "sleepycat", 0, "sleepycat licen[cs]e", ""),
    ("unlicense", "unlicense", 0, "unlicense", ""),
    ("blue-oak", "oak", 1, "blue oak model licen[cs]e", "1"),
    ("ecl", "educational", 0, "educational community licen[cs]e", "1 2"),
    ("efl", "eiffel", 0, "eiffel forum licen[cs]e", "1 2"),
    ("fair", "fair", 0, "fair licen[cs]e", ""),
    ("hpnd", "historical", 0, "historical permission notice and disclaimer", ""),
    ("lpl", "lucent", 0, "lucent public licen[cs]e", "1 1.02"),
    ("nasa", "nasa", 0, "nasa open source agreement", "1.3"),
    ("ngpl", "nethack", 0, "nethack general public licen[cs]e", ""),
    ("nokia", "nokia", 0, "nokia open source licen[cs]e", "1"),
    ("nposl", "profit", 1, "non profit open software licen[cs]e", "3"),
    ("oclc", "oclc", 0, "oclc research public licen[cs]e", "2"),
    ("qpl", "q", 0, "q public licen[cs]e", "1"),
    ("rpsl", "realnetworks", 0, "realnetworks public source licen[cs]e", "1"),
    ("rpl", "reciprocal", 0, "reciprocal public licen[cs]e", "1.1 1.5"),
    ("simpl", "simple", 0, "simple public licen[cs]e", "2"),
    ("spl", "sun", 0, "sun public licen[cs]e", "1"),
    ("watcom", "watcom", 2, "sybase open watcom public licen[cs]e", "1"),
    ("vsl", "vovida", 0, "vovida software licen[cs]e", "1"),
    ("w3c", "w3c", 0, "w3c software (?:and document )?(?:notice and )?licen[cs]e", ""),
    ("wxwindows", "wxwindows", 0, "wxwindows library licen[cs]e", "3.1"),
    ("cern-ohl", "cern", 0, "cern open hardware licen[cs]e", "1.1 1.2 2"),
    ("solderpad", "solderpad", 0, "solderpad hardware licen[cs]e", "0.51 2"),
    ("tapr-ohl", "tapr", 0, "tapr open hardware licen[cs]e", "1"),
    ("opl", "publication", 1, "open publication licen[cs]e", "1"),
    ("dsl", "science", 1, "design science licen[cs]e", ""),
    ("lal", "art", 1, "free art licen[cs]e", "1.2 1.3"),
    ("lal", "libre", 2, "licence art libre", "1.2 1.3"),
    ("etalab", "ouverte", 1, "licence ouverte", "1 2"),
    ("dl-de", "datenlizenz", 0, "datenlizenz deutschland", "1 2"),
    ("ogl", "government", 1, "open government licen[cs]e", "1 2 3"),
    ("cdla", "community", 0, "community data licen[cs]e agreement", ""),
    ("odc-by", "attribution", 3, "open data commons attribution licen[cs]e", "1"),
    ("pddl", "dedication", 2, "public domain dedication and licen[cs]e", "1"),
    ("hippocratic", "hippocratic", 0, "hippocratic licen[cs]e", "1 2 2.1 3"),
    ("anti-996", "996", 1, "anti 996 licen[cs]e", "1"),
    ("parity", "parity", 0, "parity public licen[cs]e", "6 7"),
    ("prosperity", "prosperity", 0, "prosperity public licen[cs]e", "2 3"),
    ("ppl", "peer", 0, "peer production licen[cs]e", ""),
    ("polyform", "polyform", 0, "polyform (?:noncommercial|shield|strict|perimeter|small business|free trial|internal use) licen[cs]e", "1"),
    ("confluent", "confluent", 0, "confluent community licen[cs]e", "1"),
    ("rsal", "redis", 0, "redis source available licen[cs]e", "1 2"),
    ("timescale", "timescale", 0, "timescale licen[cs]e", ""),
    ("fsl", "functional", 0, "functional source licen[cs]e", "1 1.1"),
    ("info-zip", "zip", 1, "info zip licen[cs]e", ""),
    ("libpng", "libpng", 0, "libpng licen[cs]e", "2"),
    ("freetype", "freetype", 0, "freetype (?:project )?licen[cs]e", ""),
    ("imagemagick", "imagemagick", 0, "imagemagick licen[cs]e", ""),
    ("unicode", "unicode", 0, "unicode licen[cs]e", "3"),
    ("icu", "icu", 0, "icu licen[cs]e", ""),
    ("ntp", "ntp", 0, "ntp licen[cs]e", ""),
    ("tcl", "tcl", 0, "tcl (?:tk )?licen[cs]e", ""),
    ("bsd-0", "bsd", 2, "zero clause bsd", ""),
    ("bsd-0", "0bsd", 0, "0bsd", ""),
    ("mit-0", "attribution", 2, "mit no attribution", ""),
    ("oracle-bcl", "oracle", 0, "oracle binary code licen[cs]e", ""),
    ("oracle-otn", "oracle", 0, "oracle technology network licen[cs]e", ""),
    ("llama", "llama", 0, "llama (?:[0-9]+ )*community licen[cs]e", ""),
    ("openrail", "openrail", 0, "openrail", ""),
    ("openrail", "rail", 1, "open rail", ""),
    ("bigscience-rail", "bigscience", 0, "bigscience (?:bloom |open )?rail", "1"),
    ("gemma", "gemma", 0, "gemma terms of use", ""),
]

# Abbreviations written alone, with a version, or joined to it ("gplv3").
SHORT = {
    "gpl": "1 2 3", "lgpl": "2 2.1 3", "agpl": "1 3", "gfdl": "1.1 1.2 1.3", "mpl": "1 1.1 2", "epl": "1 2", "cddl": "1 1.1",
    "eupl": "1 1.1 1.2", "osl": "1 2 2.1 3", "ofl": "1 1.1", "odbl": "1", "sspl": "1", "apsl": "1 2", "lppl": "1.2 1.3", "wtfpl": "2",
}

# Creative Commons terms: the abbreviation's words and the long name's.
COMMONS = {
    "by": "attribution",
    "by sa": "attribution share ?alike",
    "by nd": "attribution no ?deriv(?:s|atives|ative works)",
    "by nc": "attribution non ?commercial",
    "by nc sa": "attribution non ?commercial share ?alike",
    "by nc nd": "attribution non ?commercial no ?deriv(?:s|atives|ative works)",
}
COMMONS_VERSIONS = "1 2 2.5 3 4"


def _version(v: str) -> str:
    """``2`` also reads ``2 0``; ``2.1`` reads ``2 1``."""
    return v.replace(".", " ") if "." in v else f"{v}(?: 0)?"


def rules() -> list[Rule]:
    """All signatures: fixed phrases, notices, names and abbreviations with and without their versions."""
    out = [*BASE, *(Rule(*n, 1) for n in NOTICES)]
    out += [Rule(label, keyword, pattern.split().index(keyword), pattern, 1) for label, keyword, pattern in SENTENCES]
    for label, keyword, lead, pattern, versions in NAMES:
        out.append(Rule(label, keyword, lead, pattern, 3))
        for v in versions.split():
            middle = "(?: as published by the free software foundation)?(?: either)?(?: version| v)?"
            out.append(Rule(f"{label}-{v}", keyword, lead, f"{pattern}{middle} v?{_version(v)}", 2))
    for label, versions in SHORT.items():
        out.append(Rule(label, label, 0, label, 3))
        for v in versions.split():
            out.append(Rule(f"{label}-{v}", label, 0, f"{label}(?: version)? v?{_version(v)}(?: or later| only)?", 2))
            out.append(Rule(f"{label}-{v}", f"{label}v{v.split('.')[0]}", 0, f"{label}v{_version(v)}", 2))
    for terms, name in COMMONS.items():
        label = "cc-" + terms.replace(" ", "-")
        out.append(Rule(label, "cc", 0, f"cc {terms}", 3))
        out.append(Rule(label, "commons", 1, f"creative commons {name}", 3))
        for v in COMMONS_VERSIONS.split():
            out.append(Rule(f"{label}-{v}", "cc", 0, f"cc {terms} {_version(v)}", 2))
            out.append(Rule(f"{label}-{v}", "commons", 1, f"creative commons {name} {_version(v)}", 2))
    out.append(Rule("cc0-1", "cc0", 0, "cc0(?: 1 0)?", 2))
    return out
