"""Signatures of licences and rights notices.

Texts are matched as lower-case words with one space between them, so "GPL-3.0" reads
``gpl 3 0`` and an address reads ``www apache org licenses``. Rules stand under a keyword
that every match contains. Each has a label, a rank and a pattern: 4 for identifiers and
addresses that name one licence, 3 for a name with its version or words that only one
licence has, 2 for a name alone, 1 for notices that name no licence.
"""

from __future__ import annotations

RULES_BY_KEYWORD: dict[str, list[tuple[str, int, str]]] = {
    "apache": [
        ("apache-2.0", 4, r"spdx license identifier apache 2 0"),
        ("apache-2.0", 4, r"(?:www )?apache org licenses license 2 0(?: txt| html)?"),
        ("apache-2.0", 3, r"(?:licensed under )?(?:the )?apache (?:software )?license (?:version |v)?2(?: 0)?"),
        ("apache-2.0", 3, r"apache 2(?: 0)? licen[cs]ed?"),
        ("apache-1.1", 3, r"apache (?:software )?license (?:version |v)?1 1"),
        ("apache-1.0", 3, r"apache (?:software )?license (?:version |v)?1 0"),
        ("apache", 2, r"apache (?:software )?licen[cs]e"),
    ],
    "permission is hereby granted": [
        ("mit", 3, r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
        ("bsl-1.0", 3, r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
        ("postgresql", 2, r"permission is hereby granted without written agreement and without license or royalty fees"),
    ],
    "mit": [
        ("mit", 4, r"spdx license identifier mit"),
        ("mit", 4, r"(?:www )?opensource org licenses mit(?: license)?(?: php)?"),
        ("mit-0", 3, r"mit no attribution"),
        ("mit-0", 4, r"spdx license identifier mit 0"),
        ("mit", 3, r"(?:released|licensed|distributed|available|published) under (?:the )?(?:terms of the )?mit(?: x11)? licen[cs]e"),
        ("mit", 2, r"(?:the )?mit(?: x11)? licen[cs]ed?"),
    ],
    "x11": [("x11", 3, r"(?:the )?x11 licen[cs]e"), ("x11", 4, r"spdx license identifier x11")],
    "isc": [
        ("isc", 4, r"spdx license identifier isc"),
        ("isc", 4, r"(?:www )?opensource org licenses isc"),
        ("isc", 2, r"(?:the )?isc licen[cs]ed?"),
    ],
    "permission to use copy modify": [
        ("isc", 3, r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above"),
        ("0bsd", 3, r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted(?! provided)"),
        ("hpnd", 3, r"permission to use copy modify and distribute this software and its documentation for any purpose"),
    ],
    "bsd": [
        ("0bsd", 4, r"spdx license identifier 0bsd"),
        ("bsd-2-clause", 4, r"spdx license identifier bsd 2 clause"),
        ("bsd-3-clause", 4, r"spdx license identifier bsd 3 clause"),
        ("bsd-4-clause", 4, r"spdx license identifier bsd 4 clause"),
        ("bsd-2-clause", 4, r"(?:www )?opensource org licenses bsd 2 clause"),
        ("bsd-3-clause", 4, r"(?:www )?opensource org licenses bsd 3 clause"),
        ("bsd-2-clause", 3, r"(?:simplified|freebsd|2 clause|two clause) bsd(?: licen[cs]e)?"),
        ("bsd-2-clause", 3, r"bsd (?:2 clause|two clause)(?: licen[cs]e)?"),
        ("bsd-3-clause", 3, r"(?:new|modified|revised|3 clause|three clause) bsd(?: licen[cs]e)?"),
        ("bsd-3-clause", 3, r"bsd (?:3 clause|three clause)(?: licen[cs]e)?"),
        ("bsd-4-clause", 3, r"(?:original|4 clause|four clause) bsd(?: licen[cs]e)?"),
        ("bsd", 2, r"bsd(?: style)? licen[cs]ed?"),
    ],
    "endorse or promote": [
        ("bsd-3-clause", 3, r"neither the names? of (?:\w+ ){1,12}may be used to endorse or promote products derived from this software"),
    ],
    "redistribution": [
        ("bsd", 1, r"redistribution and use in source and binary forms with or without modification are permitted"),
    ],
    "advertising materials": [("bsd-4-clause", 3, r"all advertising materials mentioning features or use of this software must display")],
    "general public": [
        ("agpl-3.0", 3, r"(?:gnu )?affero general public licen[cs]e (?:version |v)?3(?: 0)?(?: of the licen[cs]e)?"),
        ("agpl", 2, r"(?:gnu )?affero general public licen[cs]e"),
        ("lgpl-2.1", 3, r"(?:gnu )?lesser general public licen[cs]e (?:version |v)?2 1"),
        ("lgpl-3.0", 3, r"(?:gnu )?lesser general public licen[cs]e (?:version |v)?3(?: 0)?"),
        ("lgpl-2.0", 3, r"(?:gnu )?library general public licen[cs]e(?: (?:version |v)?2(?: 0)?)?"),
        ("lgpl", 2, r"(?:gnu )?lesser general public licen[cs]e"),
        ("gpl-1.0", 3, r"(?:gnu )?general public licen[cs]e (?:version |v)?1(?: 0)?"),
        ("gpl-2.0", 3, r"(?:gnu )?general public licen[cs]e (?:version |v)?2(?: 0)?"),
        ("gpl-3.0", 3, r"(?:gnu )?general public licen[cs]e (?:version |v)?3(?: 0)?"),
        ("gpl-2.0-or-later", 3, r"general public licen[cs]e as published by the free software foundation (?:\w+ ){0,3}version 2 (?:of the license )?or (?:\w+ ){0,3}any later version"),
        ("gpl-3.0-or-later", 3, r"general public licen[cs]e as published by the free software foundation (?:\w+ ){0,3}version 3 (?:of the license )?or (?:\w+ ){0,3}any later version"),
        ("gpl", 2, r"(?:gnu )?general public licen[cs]e"),
    ],
    "agpl": [
        ("agpl-3.0", 4, r"spdx license identifier agpl 3 0(?: only| or later)?"),
        ("agpl-3.0", 3, r"agpl ?v?3(?: 0)?"),
        ("agpl", 2, r"agpl"),
    ],
    "lgpl": [
        ("lgpl-2.1", 4, r"spdx license identifier lgpl 2 1(?: only| or later)?"),
        ("lgpl-3.0", 4, r"spdx license identifier lgpl 3 0(?: only| or later)?"),
        ("lgpl-2.1", 3, r"lgpl ?v?2 1"),
        ("lgpl-3.0", 3, r"lgpl ?v?3(?: 0)?"),
        ("lgpl", 2, r"lgpl"),
    ],
    "gpl": [
        ("gpl-2.0", 4, r"spdx license identifier gpl 2 0(?: only)?"),
        ("gpl-2.0-or-later", 4, r"spdx license identifier gpl 2 0 or later"),
        ("gpl-3.0", 4, r"spdx license identifier gpl 3 0(?: only)?"),
        ("gpl-3.0-or-later", 4, r"spdx license identifier gpl 3 0 or later"),
        ("gpl-2.0", 3, r"(?:gnu )?gpl ?v?2(?: 0)?"),
        ("gpl-3.0", 3, r"(?:gnu )?gpl ?v?3(?: 0)?"),
        ("gpl", 2, r"(?:gnu )?gpl"),
    ],
    "gnu org": [
        ("gpl-2.0", 4, r"(?:www )?gnu org licenses (?:old licenses )?gpl 2 0"),
        ("gpl-3.0", 4, r"(?:www )?gnu org licenses gpl 3 0"),
        ("lgpl-3.0", 4, r"(?:www )?gnu org licenses lgpl 3 0"),
        ("agpl-3.0", 4, r"(?:www )?gnu org licenses agpl 3 0"),
        ("gfdl", 4, r"(?:www )?gnu org (?:licenses|copyleft) fdl"),
        ("gpl", 2, r"(?:www )?gnu org licenses"),
    ],
    "free documentation": [
        ("gfdl-1.1", 3, r"(?:gnu )?free documentation licen[cs]e (?:version |v)?1 1"),
        ("gfdl-1.2", 3, r"(?:gnu )?free documentation licen[cs]e (?:version |v)?1 2"),
        ("gfdl-1.3", 3, r"(?:gnu )?free documentation licen[cs]e (?:version |v)?1 3"),
        ("gfdl", 2, r"(?:gnu )?free documentation licen[cs]e"),
    ],
    "gfdl": [("gfdl", 2, r"gfdl")],
    "mozilla": [
        ("mpl-1.0", 3, r"mozilla public licen[cs]e (?:version |v)?1 0"),
        ("mpl-1.1", 3, r"mozilla public licen[cs]e (?:version |v)?1 1"),
        ("mpl-2.0", 3, r"mozilla public licen[cs]e (?:version |v)?2(?: 0)?"),
        ("mpl-2.0", 4, r"(?:www )?mozilla org mpl 2 0"),
        ("mpl", 2, r"mozilla public licen[cs]e"),
    ],
    "mpl": [("mpl-2.0", 4, r"spdx license identifier mpl 2 0"), ("mpl-1.1", 3, r"mpl 1 1"), ("mpl-2.0", 3, r"mpl ?v?2(?: 0)?")],
    "eclipse": [
        ("epl-1.0", 3, r"eclipse public licen[cs]e (?:version |v)?1(?: 0)?"),
        ("epl-2.0", 3, r"eclipse public licen[cs]e (?:version |v)?2(?: 0)?"),
        ("edl-1.0", 3, r"eclipse distribution licen[cs]e"),
        ("epl", 2, r"eclipse public licen[cs]e"),
    ],
    "epl": [("epl-1.0", 4, r"spdx license identifier epl 1 0"), ("epl-2.0", 4, r"spdx license identifier epl 2 0")],
    "common development and distribution": [
        ("cddl-1.0", 3, r"common development and distribution licen[cs]e (?:version |v)?1 0"),
        ("cddl-1.1", 3, r"common development and distribution licen[cs]e (?:version |v)?1 1"),
        ("cddl", 2, r"common development and distribution licen[cs]e"),
    ],
    "cddl": [("cddl-1.0", 3, r"cddl ?v?1 0"), ("cddl-1.1", 3, r"cddl ?v?1 1"), ("cddl", 2, r"cddl")],
    "common public": [("cpl-1.0", 3, r"common public licen[cs]e(?: (?:version |v)?1 0)?"), ("cpal-1.0", 3, r"common public attribution licen[cs]e")],
    "ibm public": [("ipl-1.0", 3, r"ibm public licen[cs]e")],
    "apple public": [("apsl-1.0", 3, r"apple public source licen[cs]e (?:version |v)?1 0"), ("apsl-2.0", 3, r"apple public source licen[cs]e(?: (?:version |v)?2 0)?")],
    "artistic": [
        ("artistic-1.0", 3, r"artistic licen[cs]e (?:version |v)?1 0"),
        ("artistic-2.0", 3, r"artistic licen[cs]e (?:version |v)?2 0"),
        ("artistic", 2, r"(?:the )?artistic licen[cs]e"),
    ],
    "same terms as perl": [("perl", 3, r"under the same terms as perl(?: itself)?")],
    "psf": [("psf-2.0", 3, r"psf licen[cs]e(?: version 2)?")],
    "python": [("psf-2.0", 3, r"python software foundation licen[cs]e(?: version 2)?"), ("python-2.0", 3, r"python licen[cs]e 2 0")],
    "php": [("php-3.01", 3, r"php licen[cs]e (?:version |v)?3 01"), ("php", 2, r"(?:the )?php licen[cs]e")],
    "ruby": [("ruby", 2, r"(?:the )?ruby licen[cs]e"), ("ruby", 3, r"under the same terms as ruby")],
    "zlib": [("zlib", 4, r"spdx license identifier zlib"), ("zlib", 2, r"(?:the )?zlib(?: libpng)? licen[cs]e")],
    "altered source versions": [("zlib", 3, r"altered source versions must be plainly marked as such")],
    "png": [("libpng", 2, r"(?:the )?(?:png reference library|libpng) licen[cs]e")],
    "boost": [("bsl-1.0", 4, r"(?:www )?boost org license 1 0(?: txt)?"), ("bsl-1.0", 3, r"boost software licen[cs]e(?: (?:version |v)?1 0)?")],
    "unlicense": [("unlicense", 4, r"spdx license identifier unlicense"), ("unlicense", 4, r"(?:www )?unlicense org"), ("unlicense", 2, r"(?:the )?unlicense")],
    "public domain": [
        ("unlicense", 3, r"this is free and unencumbered software released into the public domain"),
        ("public-domain", 3, r"(?:released|dedicated|placed|put) (?:in ?to|in|to) the public domain"),
        ("cc-pdm", 3, r"public domain mark(?: 1 0)?"),
        ("pddl-1.0", 3, r"public domain dedication and licen[cs]e"),
        ("public-domain", 1, r"(?:in )?the public domain"),
    ],
    "wtfpl": [("wtfpl", 2, r"wtfpl(?: version 2)?"), ("wtfpl", 4, r"spdx license identifier wtfpl")],
    "what the fuck": [("wtfpl", 3, r"do what the fuck you want to public license")],
    "cc0": [
        ("cc0-1.0", 4, r"spdx license identifier cc0 1 0"),
        ("cc0-1.0", 3, r"(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    ],
    "creativecommons org": [
        ("cc0-1.0", 4, r"creativecommons org publicdomain zero 1 0"),
        ("cc-pdm", 4, r"creativecommons org publicdomain mark 1 0"),
        ("cc-by", 4, r"creativecommons org licenses by(?: \d \d)?"),
        ("cc-by-sa", 4, r"creativecommons org licenses by sa(?: \d \d)?"),
        ("cc-by-nd", 4, r"creativecommons org licenses by nd(?: \d \d)?"),
        ("cc-by-nc", 4, r"creativecommons org licenses by nc(?: \d \d)?"),
        ("cc-by-nc-sa", 4, r"creativecommons org licenses by nc sa(?: \d \d)?"),
        ("cc-by-nc-nd", 4, r"creativecommons org licenses by nc nd(?: \d \d)?"),
    ],
    "creative commons": [
        ("cc-by", 3, r"creative commons attribution(?: \d \d)?(?: international| unported| generic)?"),
        ("cc-by-sa", 3, r"creative commons attribution share ?alike(?: \d \d)?(?: international| unported| generic)?"),
        ("cc-by-nd", 3, r"creative commons attribution no ?deriv(?:ative|ativework)?s?(?: \d \d)?(?: international| unported| generic)?"),
        ("cc-by-nc", 3, r"creative commons attribution non ?commercial(?: \d \d)?(?: international| unported| generic)?"),
        ("cc-by-nc-sa", 3, r"creative commons attribution non ?commercial share ?alike(?: \d \d)?(?: international| unported| generic)?"),
        ("cc-by-nc-nd", 3, r"creative commons attribution non ?commercial no ?deriv(?:ative|ativework)?s?(?: \d \d)?(?: international| unported| generic)?"),
        ("cc", 2, r"(?:a |the )?creative commons(?: licen[cs]ed?)?"),
    ],
    "cc by": [
        ("cc-by-1.0", 4, r"cc by 1 0"),
        ("cc-by-2.0", 4, r"cc by 2 0"),
        ("cc-by-2.5", 4, r"cc by 2 5"),
        ("cc-by-3.0", 4, r"cc by 3 0"),
        ("cc-by-4.0", 4, r"cc by 4 0"),
        ("cc-by-sa-3.0", 4, r"cc by sa 3 0"),
        ("cc-by-sa-4.0", 4, r"cc by sa 4 0"),
        ("cc-by-nc-3.0", 4, r"cc by nc 3 0"),
        ("cc-by-nc-4.0", 4, r"cc by nc 4 0"),
        ("cc-by-nd-4.0", 4, r"cc by nd 4 0"),
        ("cc-by-nc-sa-3.0", 4, r"cc by nc sa 3 0"),
        ("cc-by-nc-sa-4.0", 4, r"cc by nc sa 4 0"),
        ("cc-by-nc-nd-4.0", 4, r"cc by nc nd 4 0"),
        ("cc-by-sa", 3, r"cc by sa"),
        ("cc-by-nd", 3, r"cc by nd"),
        ("cc-by-nc", 3, r"cc by nc"),
        ("cc-by-nc-sa", 3, r"cc by nc sa"),
        ("cc-by-nc-nd", 3, r"cc by nc nd"),
        ("cc-by", 2, r"cc by"),
    ],
    "open database": [("odbl-1.0", 3, r"(?:odc )?open database licen[cs]e(?: (?:version |v)?1 0)?")],
    "odbl": [("odbl-1.0", 2, r"odbl(?: ?v?1 0)?")],
    "open data commons": [("odc-by-1.0", 3, r"open data commons attribution licen[cs]e"), ("odc", 2, r"open data commons")],
    "open government": [("ogl-uk-3.0", 3, r"open government licen[cs]e (?:version |v)?3 0"), ("ogl", 2, r"open government licen[cs]e")],
    "open font": [("ofl-1.1", 3, r"(?:sil )?open font licen[cs]e(?: (?:version |v)?1 1)?")],
    "ubuntu font": [("ufl-1.0", 3, r"ubuntu font licen[cs]e(?: 1 0)?")],
    "openssl": [("openssl", 3, r"(?:the )?openssl(?: and ssleay)? licen[cs]e")],
    "educational community": [("ecl-2.0", 3, r"educational community licen[cs]e(?: (?:version |v)?2 0)?")],
    "academic free": [("afl-2.1", 3, r"academic free licen[cs]e (?:version |v)?2 1"), ("afl-3.0", 3, r"academic free licen[cs]e(?: (?:version |v)?3 0)?")],
    "open software": [("osl-3.0", 3, r"open software licen[cs]e(?: (?:version |v)?3 0)?")],
    "european union public": [
        ("eupl-1.1", 3, r"european union public licen[cs]e (?:version |v)?1 1"),
        ("eupl-1.2", 3, r"european union public licen[cs]e(?: (?:version |v)?1 2)?"),
    ],
    "eupl": [("eupl-1.1", 3, r"eupl ?v?1 1"), ("eupl-1.2", 3, r"eupl ?v?1 2"), ("eupl", 2, r"eupl")],
    "cecill": [("cecill-b", 3, r"cecill b"), ("cecill-c", 3, r"cecill c"), ("cecill-2.1", 3, r"cecill ?v?2 1"), ("cecill", 2, r"cecill")],
    "microsoft": [
        ("ms-pl", 3, r"microsoft public licen[cs]e"),
        ("ms-rl", 3, r"microsoft reciprocal licen[cs]e"),
        ("ms-eula", 3, r"microsoft software licen[cs]e terms"),
    ],
    "university of illinois": [("ncsa", 3, r"university of illinois (?:ncsa )?open source licen[cs]e")],
    "postgresql": [("postgresql", 3, r"(?:the )?postgresql licen[cs]e")],
    "sleepycat": [("sleepycat", 2, r"(?:the )?sleepycat(?: software)? licen[cs]e")],
    "w3c": [("w3c", 3, r"w3c (?:software|document) (?:notice and )?licen[cs]e")],
    "unicode": [("unicode-3.0", 3, r"unicode licen[cs]e v3"), ("unicode-dfs", 3, r"unicode (?:inc )?licen[cs]e agreement data files and software")],
    "independent jpeg": [("ijg", 3, r"based in part on the work of the independent jpeg group")],
    "freetype": [("ftl", 3, r"(?:the )?freetype (?:project )?licen[cs]e")],
    "icu": [("icu", 3, r"(?:the )?icu licen[cs]e")],
    "beer ware": [("beerware", 3, r"the beer ware licen[cs]e(?: revision 42)?")],
    "shall be used for good": [("json", 3, r"the software shall be used for good not evil")],
    "business source": [("busl-1.1", 3, r"business source licen[cs]e(?: (?:version |v)?1 1)?")],
    "server side public": [("sspl-1.0", 3, r"server side public licen[cs]e(?: (?:version |v)?1)?")],
    "elastic": [("elastic-2.0", 3, r"elastic licen[cs]e(?: (?:version |v)?2 0)?")],
    "polyform": [
        ("polyform-noncommercial-1.0.0", 3, r"polyform non ?commercial licen[cs]e(?: 1 0 0)?"),
        ("polyform-small-business-1.0.0", 3, r"polyform small business licen[cs]e(?: 1 0 0)?"),
        ("polyform", 2, r"polyform"),
    ],
    "commons clause": [("commons-clause", 3, r"(?:the )?commons clause(?: licen[cs]e)?(?: condition)?(?: ?v?1 0)?")],
    "rail": [
        ("bigscience-rail-1.0", 3, r"bigscience (?:open)?rail(?: licen[cs]e)?(?: ?v?1 0)?"),
        ("creativeml-openrail-m", 3, r"creativeml open ?rail m"),
        ("openrail", 2, r"open ?rail(?: \+?\+?m)?"),
    ],
    "licencia publica": [("gpl", 2, r"licencia publica general(?: de gnu)?")],
    "licence publique": [("gpl", 2, r"licence publique generale(?: gnu)?")],
    "licence ouverte": [("etalab-2.0", 3, r"licence ouverte(?: ?v?2 0)?")],
    "datenlizenz deutschland": [("dl-de-by-2.0", 3, r"datenlizenz deutschland namensnennung(?: version)?(?: 2 0)?"), ("dl-de-zero-2.0", 3, r"datenlizenz deutschland zero(?: version)?(?: 2 0)?")],
    "rights": [("all-rights-reserved", 1, r"all rights (?:are )?reserved"), ("some-rights-reserved", 1, r"some rights reserved")],
    "rechte vorbehalten": [("all-rights-reserved", 1, r"alle rechte vorbehalten")],
    "droits": [("all-rights-reserved", 1, r"tous droits réservés"), ("all-rights-reserved", 1, r"tous droits reserves")],
    "derechos reservados": [("all-rights-reserved", 1, r"todos los derechos reservados")],
    "copyright": [("copyright", 1, r"copyright (?:© |c )?(?:19|20)\d\d(?: (?:19|20)\d\d)?"), ("copyright", 1, r"copyright (?:©|c|by) \w+")],
    "proprietary": [("proprietary", 2, r"proprietary and confidential"), ("proprietary", 1, r"proprietary (?:software|licen[cs]e|information)")],
    "written permission": [("no-reproduction", 1, r"(?:may not be|no part of \w+ \w+ may be) (?:reproduced|copied|distributed) (?:\w+ ){0,12}without (?:the )?(?:prior |express )?(?:\w+ )?written permission")],
    "personal": [("personal-use", 1, r"(?:for )?personal (?:and )?(?:non commercial )?use only")],
    "commercial use": [("non-commercial", 1, r"(?:non ?commercial use only|not for commercial use|commercial use (?:is )?(?:prohibited|not permitted|strictly prohibited))")],
}
