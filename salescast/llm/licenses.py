"""License scans: ordered signature rules over the words of a text.

Each license has a hand-written pattern for its name, which makes three rules: a
declared identifier, a grant ("licensed under ...") and a bare mention. Short names
and SPDX identifiers such as "MIT" are common words, so they count only after an
SPDX tag, a field named "license" or a grant, and before "licensed". Further rules know the wording of the license texts. By
priority, identifiers come first, then texts, grants and mentions. A rule is tried
only where one of its keywords occurs. Where detections overlap, one that lies
within another of the same or a higher priority is suppressed.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.staging import map_batches

#: Phrases whose every place counts, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, texts of which every match holds one (split by |), and the pattern of the license's name or identifier.
#: Patterns see lower-case words of letters and digits with one space between them.
LICENSES = [
    ("mit", "mit licen", r"mit licen[cs]e"),
    ("mit-0", "mit 0|mit no attribution", r"mit (?:0|no attribution)(?: license)?"),
    ("x11", "x11", r"x11 (?:license|distribution)"),
    ("isc", "isc licen", r"isc licen[cs]e"),
    ("apache-1.1", "apache", r"apache (?:software )?(?:license )?(?:version )?1 1"),
    ("apache-2.0", "apache", r"apache (?:software )?(?:license )?(?:version |v)?2(?: 0)?"),
    ("bsd-0-clause", "bsd|clause", r"(?:0bsd|(?:bsd )?(?:zero|0) clause(?: bsd)?(?: license)?)"),
    ("bsd-2-clause", "bsd|clause bsd", r"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd|freebsd license)(?: license)?"),
    ("bsd-3-clause", "bsd", r"(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)(?: license)?"),
    ("bsd-4-clause", "bsd", r"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|(?:original|old) bsd)(?: license)?"),
    ("bsd", "bsd", r"bsd(?: style)? licen[cs]e"),
    ("gpl-1.0", "gpl|general public", r"(?:gnu )?(?:gpl|general public license)(?: version| v)? ?1(?: 0)?(?: (?:only|or (?:any )?later))?"),
    ("gpl-2.0", "gpl|general public", r"(?:gnu )?(?:gpl ?v?|general public license )(?: ?version |v| )?2(?: 0)?(?: (?:only|or (?:any )?later))?"),
    ("gpl-3.0", "gpl|general public", r"(?:gnu )?(?:gpl ?v?|general public license )(?: ?version |v| )?3(?: 0)?(?: (?:only|or (?:any )?later))?"),
    ("gpl", "general public|gnu gpl", r"(?:gnu )?general public licen[cs]e|gnu gpl"),
    ("lgpl-2.0", "lgpl|library general", r"(?:gnu )?(?:lgpl ?v?|library general public license )(?:version |v| )?2(?: 0)?(?: (?:only|or (?:any )?later))?"),
    ("lgpl-2.1", "lgpl|lesser general", r"(?:gnu )?(?:lgpl ?v?|lesser general public license )(?:version |v| )?2 1(?: (?:only|or (?:any )?later))?"),
    ("lgpl-3.0", "lgpl|lesser general", r"(?:gnu )?(?:lgpl ?v?|lesser general public license )(?:version |v| )?3(?: 0)?(?: (?:only|or (?:any )?later))?"),
    ("lgpl", "lesser general|gnu lgpl", r"(?:gnu )?lesser general public licen[cs]e|gnu lgpl"),
    ("agpl-3.0", "agpl|affero", r"(?:gnu )?(?:agpl ?v?|affero general public license )(?:version |v| )?3(?: 0)?(?: (?:only|or (?:any )?later))?"),
    ("agpl", "affero|gnu agpl", r"(?:gnu )?affero general public licen[cs]e|gnu agpl"),
    ("gfdl-1.3", "free documentation", r"(?:gnu )?free documentation license(?: version)? 1 3"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[cs]e"),
    ("mpl-1.1", "mpl|mozilla public", r"(?:mpl|mozilla public license)(?: version| v)? 1 1"),
    ("mpl-2.0", "mpl|mozilla public", r"(?:mpl|mozilla public license)(?: version| v)? 2 0"),
    ("mpl", "mozilla public", r"mozilla public licen[cs]e"),
    ("epl-1.0", "epl|eclipse public", r"(?:epl|eclipse public license)(?: version| v)? 1 0"),
    ("epl-2.0", "epl|eclipse public", r"(?:epl|eclipse public license)(?: version| v)? 2 0"),
    ("edl-1.0", "eclipse distribution", r"eclipse distribution license(?: version| v)?(?: 1 0)?"),
    ("cddl-1.0", "cddl|common development", r"(?:cddl|common development and distribution license)(?: version| v)? 1 0"),
    ("cddl-1.1", "cddl|common development", r"(?:cddl|common development and distribution license)(?: version| v)? 1 1"),
    ("cpl-1.0", "common public", r"common public license(?: version| v)?(?: 1 0)?"),
    ("ipl-1.0", "ibm public", r"ibm public license(?: version| v)?(?: 1 0)?"),
    ("eupl-1.1", "eupl|european union public", r"(?:eupl|european union public licen[cs]e)(?: version| v)? 1 1"),
    ("eupl-1.2", "eupl|european union public", r"(?:eupl|european union public licen[cs]e)(?: version| v)? 1 2"),
    ("cecill-2.1", "cecill", r"cecill(?: license)?(?: version| v)?(?: 2 1)?"),
    ("cecill-b", "cecill b", r"cecill b(?: license)?"),
    ("cecill-c", "cecill c", r"cecill c(?: license)?"),
    ("osl-3.0", "osl |open software", r"(?:osl|open software license)(?: version| v)? 3 0"),
    ("afl-3.0", "afl |academic free", r"(?:afl|academic free license)(?: version| v)? 3 0"),
    ("artistic-1.0", "artistic", r"artistic license(?: version| v)? ?1(?: 0)?"),
    ("artistic-2.0", "artistic", r"artistic license(?: version| v)? ?2(?: 0)?"),
    ("artistic", "artistic licen", r"(?:perl )?artistic licen[cs]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e"),
    ("libpng", "libpng", r"(?:png reference library|libpng) license"),
    ("boost-1.0", "bsl |boost", r"(?:bsl|boost software license)(?: version| v)?(?: 1 0)?|boost license"),
    ("busl-1.1", "business source", r"business source license(?: version| v)?(?: 1 1)?"),
    ("sspl-1.0", "server side public", r"server side public license(?: version| v)?(?: 1(?: 0)?)?"),
    ("elastic-2.0", "elastic licen", r"elastic license(?: version| v)?(?: 2(?: 0)?)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "what the fuck", r"do what the fuck you want to public license"),
    ("public-domain", "public domain", r"public domain(?: dedication)?"),
    ("cc0-1.0", "cc0", r"(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    ("python-2.0", "python", r"python (?:software foundation )?license(?: version| v)?(?: 2(?: 0)?)?"),
    ("php-3.01", "php", r"php license(?: version| v)?(?: 3 0?1)?"),
    ("ruby", "ruby", r"ruby(?: s)? license"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("openssl", "openssl", r"openssl license"),
    ("openldap", "openldap", r"openldap public license(?: version| v)?(?: 2 8)?"),
    ("curl", "curl", r"curl license"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)? license"),
    ("w3c", "w3c", r"w3c (?:software (?:notice and )?)?license"),
    ("unicode", "unicode", r"unicode (?:license agreement|terms of use|license)"),
    ("icu", "icu", r"icu license"),
    ("upl-1.0", "universal permissive", r"universal permissive license(?: version| v)?(?: 1 0)?"),
    ("ms-pl", "microsoft public", r"microsoft public license"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal license"),
    ("mulan-psl-2.0", "mulan", r"mulan (?:psl|permissive software license)(?: version| v)?(?: ?2(?: 0)?)?"),
    ("ofl-1.1", "open font", r"(?:sil )?open font license(?: version| v)?(?: 1 1)?"),
    ("odbl-1.0", "database licen", r"(?:odc )?open (?:data commons open )?database license(?: version| v)?(?: 1 0)?"),
    ("odc-by-1.0", "data commons attribution", r"open data commons attribution license(?: version| v)?(?: 1 0)?"),
    ("pddl-1.0", "public domain dedication and", r"(?:open data commons )?public domain dedication and license(?: 1 0)?"),
    ("ogl-3.0", "open government", r"open government licen[cs]e(?: version| v)?(?: ?[123](?: 0)?)?"),
    ("etalab-2.0", "etalab", r"(?:licence ouverte )?etalab(?: 2 0)?"),
    ("apsl-2.0", "apple public", r"apple public source license(?: version| v)?(?: 2 0)?"),
    ("beerware", "beerware|beer ware", r"beer ?ware license(?: revision 42)?"),
    ("bzip2-1.0.6", "bzip2", r"bzip2 license"),
    ("blueoak-1.0.0", "blue oak", r"blue oak model license(?: version| v)?(?: 1 0 0)?"),
    ("cdla-permissive-2.0", "community data license", r"community data license agreement permissive(?: version)? 2 0"),
    ("cdla-sharing-1.0", "community data license", r"community data license agreement sharing(?: version)? 1 0"),
    ("cpal-1.0", "common public attribution", r"common public attribution license(?: version| v)?(?: 1 0)?"),
    ("ecl-2.0", "educational community", r"educational community license(?: version| v)?(?: 2 0)?"),
    ("efl-2.0", "eiffel forum", r"eiffel forum license(?: version| v)?(?: 2(?: 0)?)?"),
    ("ftl", "freetype", r"freetype (?:project )?license"),
    ("hpnd", "historical permission", r"historical permission notice and disclaimer"),
    ("ijg", "independent jpeg", r"independent jpeg group(?: s)? license"),
    ("imagemagick", "imagemagick", r"imagemagick license"),
    ("json", "json licen", r"json license"),
    ("lpl-1.02", "lucent public", r"lucent public license(?: version| v)?(?: 1 02)?"),
    ("lppl-1.3c", "lppl|latex project public", r"(?:lppl|latex project public license)(?: version| v)?(?: ?1 3c?)?"),
    ("npl-1.1", "netscape public", r"netscape public license(?: version| v)?(?: 1 1)?"),
    ("qpl-1.0", "q public", r"q public license(?: version| v)?(?: 1 0)?"),
    ("rpl-1.5", "reciprocal public", r"reciprocal public license(?: version| v)?(?: 1 5)?"),
    ("sleepycat", "sleepycat", r"sleepycat license"),
    ("vim", "vim licen", r"vim license"),
    ("zpl-2.1", "zope public", r"zope public license(?: version| v)?(?: 2 1)?"),
    ("polyform-noncommercial-1.0.0", "polyform", r"polyform noncommercial license(?: 1 0 0)?"),
    ("commons-clause", "commons clause", r"commons clause(?: license condition)?(?: v1 0)?"),
    ("proprietary", "proprietary|confidential", r"(?:proprietary and confidential|confidential and proprietary|proprietary license)"),
    ("all-rights-reserved", "all rights reserved", r"all rights reserved"),
]
_GRANT = r"(?:(?:dual |re)?licen[cs]ed|released|distributed|available|published|provided|covered|governed|use|redistribute)(?: it)? (?:under|by)(?: the)?(?: terms(?: and conditions)?(?: of)?)?(?: the)? "
_IDENTIFIER = r"spdx license identifier "
#: Prefix, priority and certainty of the rules that a license's name makes.
KINDS = ((_IDENTIFIER, 4, 1.0), (_GRANT, 2, 0.9), ("", 1, 0.5))
_TEXT_KIND = (3, 0.95)

#: SPDX identifiers. In lower case they are the labels, except for those in ``_LABELS``.
SPDX = """
    0BSD AFL-1.1 AFL-1.2 AFL-2.0 AFL-2.1 AFL-3.0 AGPL-1.0 AGPL-3.0 Apache-1.0 Apache-1.1 Apache-2.0 APSL-1.0 APSL-2.0
    Artistic-1.0 Artistic-1.0-Perl Artistic-2.0 Beerware BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause BSD-2-Clause-Patent
    BSD-3-Clause BSD-3-Clause-Clear BSD-4-Clause BSD-4-Clause-UC BSL-1.0 BUSL-1.1 bzip2-1.0.6 CC0-1.0 CDDL-1.0 CDDL-1.1
    CDLA-Permissive-1.0 CDLA-Permissive-2.0 CDLA-Sharing-1.0 CECILL-1.0 CECILL-2.0 CECILL-2.1 CECILL-B CECILL-C CPAL-1.0
    CPL-1.0 curl ECL-1.0 ECL-2.0 EFL-2.0 Elastic-2.0 EPL-1.0 EPL-2.0 etalab-2.0 EUPL-1.0 EUPL-1.1 EUPL-1.2 FSFAP FTL
    GFDL-1.1 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 HPND ICU IJG ImageMagick IPL-1.0 ISC JSON LGPL-2.0 LGPL-2.1
    LGPL-3.0 Libpng libpng-2.0 libtiff LPL-1.02 LPPL-1.3c MIT MIT-0 MIT-CMU MPL-1.0 MPL-1.1 MPL-2.0 MS-PL MS-RL
    MulanPSL-1.0 MulanPSL-2.0 NCSA NPL-1.1 ODbL-1.0 ODC-By-1.0 OFL-1.0 OFL-1.1 OGL-UK-1.0 OGL-UK-2.0 OGL-UK-3.0 OLDAP-2.8
    OpenSSL OSL-1.0 OSL-2.0 OSL-2.1 OSL-3.0 PDDL-1.0 PHP-3.0 PHP-3.01 PostgreSQL PSF-2.0 Python-2.0 QPL-1.0 RPL-1.5 Ruby
    Sleepycat SSPL-1.0 TCL Unicode-3.0 Unicode-DFS-2015 Unicode-DFS-2016 Unlicense UPL-1.0 Vim W3C WTFPL X11 Zlib
    zlib-acknowledgement ZPL-2.0 ZPL-2.1
""".split()
_LABELS = {
    "0BSD": "bsd-0-clause", "BSL-1.0": "boost-1.0", "MulanPSL-2.0": "mulan-psl-2.0", "OGL-UK-1.0": "ogl-3.0", "OGL-UK-2.0": "ogl-3.0", "OGL-UK-3.0": "ogl-3.0",
    "OLDAP-2.8": "openldap", "PHP-3.0": "php-3.01", "PSF-2.0": "python-2.0", "Unicode-3.0": "unicode", "Unicode-DFS-2015": "unicode", "Unicode-DFS-2016": "unicode",
}
#: Short names that are no SPDX identifiers, with their labels.
SHORT_NAMES = {
    "afl": "afl-3.0", "agpl": "agpl", "agplv3": "agpl-3.0", "agpl v3": "agpl-3.0", "agpl 3": "agpl-3.0", "apache": "apache", "apache 2": "apache-2.0", "apache v2": "apache-2.0", "apache v2 0": "apache-2.0", "asl 2 0": "apache-2.0",
    "artistic": "artistic", "boost": "boost-1.0", "bsd": "bsd", "bsd 2": "bsd-2-clause", "bsd 3": "bsd-3-clause", "cc0": "cc0-1.0", "cddl": "cddl-1.0", "cecill": "cecill-2.1", "epl": "epl-1.0", "eupl": "eupl-1.2",
    "expat": "mit", "gfdl": "gfdl", "gpl": "gpl", "gplv2": "gpl-2.0", "gpl v2": "gpl-2.0", "gpl 2": "gpl-2.0", "gplv3": "gpl-3.0", "gpl v3": "gpl-3.0", "gpl 3": "gpl-3.0",
    "lgpl": "lgpl", "lgplv2 1": "lgpl-2.1", "lgpl v2 1": "lgpl-2.1", "lgplv3": "lgpl-3.0", "lgpl v3": "lgpl-3.0", "lgpl 3": "lgpl-3.0", "mpl": "mpl", "mplv2": "mpl-2.0", "mpl 2": "mpl-2.0",
    "ofl": "ofl-1.1", "sil ofl": "ofl-1.1", "osl": "osl-3.0", "php": "php-3.01", "psf": "python-2.0", "psfl": "python-2.0", "python": "python-2.0", "sspl": "sspl-1.0", "upl": "upl-1.0",
}
#: Names of programs and formats too: what is "available under Python" need not have its license.
_PROGRAMS = {"curl", "icu", "imagemagick", "json", "libtiff", "openssl", "php", "postgresql", "python", "python 2 0", "ruby", "tcl", "vim", "x11"}
_OPENING = re.compile(
    rf"(?<= )(?:(?P<tag>{_IDENTIFIER})|licen[cs]es? (?=[^ ])(?!under |by )|under the terms (?:and conditions )?of (?:(?:either|both) )?(?:the )?(?:gnu )?|(?:(?P<sure>(?:re)?licen[cs]ed|released|distributed)|available|published|provided|covered|governed) under (?:(?:either|both|one) )?(?:of )?"
    r"(?:the )?(?:terms (?:and conditions )?of )?(?:(?:either|both) )?(?:the )?(?:gnu )?)"
)
_OPENING_WORDS = (" license ", " licence ", " licenses ", " licences ", "under the terms", *(f"{verb} under" for verb in ("licensed", "licenced", "released", "distributed", "available", "published", "provided", "covered", "governed")))
_LICENSED = "licensed"
#: What may stand between two names: an exception to the first, a word such as "license", and "or" or "and".
_JOINT = re.compile(r"(?: with(?: [^ ]+){1,4}? (?:exception|note)(?: \d(?: \d)?)?)?(?: licen[cs]es?)? (?:and or|or|and) (?:the )?(?:gnu )?")


def _gap(*stops: str) -> str:
    """Words up to what follows, within one license text and without any of ``stops``.

    The next license text ends the search, at any distance.
    """
    return rf"(?:(?!{'|'.join(('redistribution and use in source', 'permission is hereby granted', 'this software is provided', *stops))})[^ ]+ )*?"


_BSD, _MIT = "redistribution and use in source and binary forms", "permission is hereby granted free of charge"
_ISC = r"permission to use copy modify (?:and )?(?:or )?distribute this software for any purpose with or without fee is hereby granted"
_PUBLISHED = r"(?: as published by the free software foundation)(?: either)? version "
#: Label, keyword and pattern of wording that only the license's text or its standard notice has. Of texts that begin alike, the longest match stays.
TEXTS = [
    ("mit", _MIT, _MIT),
    ("mit-0", _MIT, rf"{_MIT} {_gap()}to whom the software is furnished to do so(?! subject)"),
    ("x11", _MIT, rf"{_MIT} {_gap()}except as contained in this notice the names?"),
    ("ncsa", _MIT, rf"{_MIT} {_gap()}to deal with the software without restriction {_gap()}subject to the following conditions"),
    ("boost-1.0", _MIT, rf"{_MIT} to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("ofl-1.1", _MIT, rf"{_MIT} to any person obtaining a copy of the font software"),
    ("unicode", _MIT, rf"{_MIT} to any person obtaining a copy of (?:the unicode )?data files"),
    ("upl-1.0", _MIT, rf"{_MIT} to any person obtaining a copy of this software associated documentation and or data"),
    ("bsd", _BSD, _BSD),
    ("bsd-2-clause", _BSD, rf"{_BSD} {_gap('used to endorse', 'all advertising', 'acknowledge?ment')}this software is provided"),
    ("bsd-3-clause", _BSD, rf"{_BSD} {_gap('all advertising')}may (?:not )?be used to endorse or promote products"),
    ("bsd-4-clause", _BSD, rf"{_BSD} {_gap()}all advertising materials mentioning features"),
    ("apache-1.1", _BSD, rf"{_BSD} {_gap()}developed by the apache software foundation"),
    ("openssl", _BSD, rf"{_BSD} {_gap()}developed by the openssl project"),
    ("php-3.01", _BSD, rf"{_BSD} {_gap()}the name php must not be used to endorse"),
    ("isc", "without fee is hereby", rf"{_ISC} provided"),
    ("bsd-0-clause", "without fee is hereby", rf"{_ISC}(?! provided)"),
    ("curl", "without fee is hereby", rf"{_ISC} provided that the above copyright notice and this permission notice appear in all copies the software is provided as is without warranty of any kind"),
    ("postgresql", "without a written agreement", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("w3c", "without fee or royalty", r"permission to (?:use )?copy modify and distribute this (?:software and its documentation|work) with or without modification for any purpose and without fee or royalty"),
    ("zlib", "any express or implied", r"this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("apache-2.0", "agreed to in writing", r"unless required by applicable law or agreed to in writing (?:software distributed under the license is distributed|licensor provides the work)"),
    ("apache-2.0", "for use reproduction and", r"terms and conditions for use reproduction and distribution"),
    *((f"{short}-{version}", "by the free software foundation", rf"(?:gnu )?{name}general public license{_PUBLISHED}{version.removesuffix('.0').replace('.', ' ')}(?: 0)?(?! \d)")
      for short, name, versions in (("gpl", "", ("1.0", "2.0", "3.0")), ("lgpl", "(?:lesser|library) ", ("2.0", "2.1", "3.0")), ("agpl", "affero ", ("3.0",))) for version in versions),
    ("gpl-2.0", "designed to take away", r"the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public license"),
    ("gpl-3.0", "free copyleft license", r"the gnu general public license is a free copyleft license for software"),
    ("agpl-3.0", "free copyleft license", r"the gnu affero general public license is a free copyleft license for software"),
    ("lgpl-2.0", "specially designated", r"this license the library general public license applies to some specially designated"),
    ("lgpl-2.1", "specially designated", r"this license the lesser general public license applies to some specially designated"),
    ("lgpl-3.0", "incorporates the terms", r"this version of the gnu lesser general public license incorporates the terms and conditions of version 3"),
    ("mpl-2.0", "source code form is subject", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("epl", "accompanying program", r"the accompanying program is provided under the terms of this eclipse public license"),
    ("artistic-1.0", "the intent of this document", r"the intent of this document is to state the conditions under which a package may be copied"),
    ("artistic-2.0", "a given free software package", r"this license establishes the terms under which a given free software package may be copied"),
    ("unlicense", "free and unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "changing it is allowed", r"changing it is allowed as long as the name is changed"),
    ("cc0-1.0", "affirmer", r"affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("python-2.0", "psf is making python", r"psf is making python available to licensee on an as is basis"),
    ("ruby", "give away verbatim", r"you may make and give away verbatim copies of the source form of the software without restriction"),
    ("ms-pl", "governs use of the", r"this license governs use of the accompanying software"),
    ("ms-rl", "governs use of the", rf"this license governs use of the accompanying software {_gap()}reciprocal grants"),
    ("busl-1.1", "non production use", r"redistribute and make non production use of the licensed work"),
    ("apache-1.1", "apache software foundation http", r"this product includes software developed by the apache software foundation http www apache org"),
    ("apache-2.0", "you may not use this file except", r"you may not use this file except in compliance with the license"),
    ("beerware", "you can buy me a beer", r"if we meet some day and you think this stuff is worth it you can buy me a beer"),
    ("blueoak-1.0.0", "as much permission", r"this license gives everyone as much permission to work with this software as possible"),
    ("boost-1.0", "machine executable object code", r"works? (?:are|is) solely in the form of machine executable object code generated by a source language processor"),
    ("cddl-1.0", "common development", r"the contents of this file are subject to the terms of the common development and distribution license"),
    ("cpal-1.0", "initially run", r"each time an executable and source code or a larger work is launched or initially run"),
    ("elastic-2.0", "hosted or managed service", r"you may not provide the software to third parties as a hosted or managed service"),
    ("eupl-1.2", "european union public", r"this european union public licence the eupl applies to the work"),
    ("fsfap", "copying and distribution of this file", r"copying and distribution of this file with or without modification are permitted in any medium without royalty"),
    ("fsful", "unlimited permission to copy", r"gives unlimited permission to copy and or distribute it with or without modifications"),
    ("ftl", "freetype", r"portions of this software are copyright [^ ]+ the freetype project"),
    ("gfdl", "free documentation license", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("ijg", "independent jpeg group", r"this software is based in part on the work of the independent jpeg group"),
    ("json", "for good not evil", r"the software shall be used for good not evil"),
    ("lgpl", "ordinary gnu", r"most gnu software including some libraries is covered by the ordinary gnu general public license"),
    ("libpng", "png reference library", r"the png reference library is supplied as is"),
    ("libtiff", "sam leffler", r"the names of sam leffler and silicon graphics may not be used in any advertising"),
    ("lppl-1.3c", "latex project public", r"this work may be distributed and or modified under the conditions of the latex project public license"),
    ("mpl-1.1", "mozilla public", r"the contents of this file are subject to the mozilla public license version 1 1"),
    ("odbl-1.0", "open database license", r"made available under the open database license http opendatacommons org licenses odbl"),
    ("openldap", "openldap public", r"redistributions of any form whatsoever must retain the openldap public license"),
    ("osl-3.0", "open software license", r"licensed under the open software license version 3 0"),
    ("afl-3.0", "academic free license", r"licensed under the academic free license version 3 0"),
    ("proprietary", "unauthorized copying", r"unauthori[sz]ed copying of this file via any medium is strictly prohibited"),
    ("public-domain", "disclaims copyright", r"the author disclaims copyright to this source code"),
    ("public-domain", "dedicate any and all copyright", r"we dedicate any and all copyright interest in the software to the public domain"),
    ("qpl-1.0", "q public", r"may be distributed under the terms of the q public license"),
    ("sleepycat", "information on how to obtain", r"accompanied by information on how to obtain complete source code for the db software"),
    ("sspl-1.0", "functionality of the program", r"if you make the functionality of the program or a modified version available to third parties as a service"),
    ("tcl", "regents of the university", r"this software is copyrighted by the regents of the university of california sun microsystems"),
    ("vim", "vim", r"there are no restrictions on distributing unmodified copies of vim"),
    ("zlib", "origin of this software", r"the origin of this software must not be misrepresented"),
    ("zpl-2.1", "zope", r"this software is subject to the provisions of the zope public license"),
    ("cc-by", "creative commons attribution", r"licensed under a creative commons attribution licen[cs]e"),
]


class Rule(NamedTuple):
    label: str
    keywords: tuple[str, ...]
    pattern: re.Pattern[str]
    priority: int
    certainty: float


class Detection(NamedTuple):
    """A license found at the words from ``first`` up to, without, ``end``."""

    label: str
    first: int
    end: int
    priority: int
    certainty: float


def _creative_commons() -> Iterator[tuple[str, str, str]]:
    """Names of the Creative Commons licenses in all versions."""
    words = {"by": "attribution", "nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv(?:ative)?s?(?: works)?"}
    for terms in ("by", "by nc", "by sa", "by nd", "by nc sa", "by nc nd"):
        long = " ".join(words[t] for t in terms.split())
        for version in ("1 0", "2 0", "2 5", "3 0", "4 0"):
            label = f"cc-{terms.replace(' ', '-')}-{version.replace(' ', '.')}"
            yield label, f"cc {terms}|creative commons {terms}|attribution", rf"(?:(?:creative commons|cc) )?(?:(?:creative commons|cc) {terms}|{long})(?: license)? {version}(?: international| unported)?"


@functools.cache
def rules() -> tuple[Rule, ...]:
    """All rules, by falling priority."""
    named = [(label, keywords, before + f"(?:{name})", *kind) for before, *kind in KINDS for label, keywords, name in [*LICENSES, *_creative_commons()]]
    made = [Rule(label, tuple(keywords.split("|")), re.compile(f"(?<= ){pattern}(?= )"), *kind) for label, keywords, pattern, *kind in [*named, *(t + _TEXT_KIND for t in TEXTS)]]
    return tuple(sorted(made, key=lambda rule: -rule.priority))


@functools.cache
def _short_names() -> tuple[dict[str, str], re.Pattern[str]]:
    """Labels by short name or identifier, as words, and a pattern that finds the longest of them."""
    spdx = [*SPDX, *(label for label, _, _ in _creative_commons())]
    labels = SHORT_NAMES | {re.sub("[^a-z0-9]", " ", name.lower()): _LABELS.get(name, name.lower()) for name in spdx}
    longest_first = "|".join(sorted(labels, key=len, reverse=True))
    return labels, re.compile(rf"({longest_first})(?: only| or (?:any )?later)?(?= )")


def _declared(words: str) -> Iterator[tuple[str, int, float, int, int]]:
    """Label, priority, certainty, start and end of short names after an SPDX tag or a grant, also of several joined by "or"."""
    labels, names = _short_names()
    for opening in _OPENING.finditer(words):
        start, at = opening.span()
        _, *kind = KINDS[0 if opening["tag"] else 1]
        while name := names.match(words, at):
            if opening["tag"] or name[1] not in _PROGRAMS or opening["sure"] and start == opening.start():
                yield labels[name[1]], *kind, start, name.end()
            joint = _JOINT.match(words, name.end())
            if not joint:
                break
            start = at = joint.end()


def _named_before(words: str) -> Iterator[tuple[str, int, float, int, int]]:
    """The same for short names before "licensed", as in "MIT licensed"."""
    labels, _ = _short_names()
    for verb in re.finditer(r" licen[cs]ed(?= )", words):
        before = words[max(0, verb.start() - 60) : verb.start()].split(" ")
        for n in range(min(5, len(before) - 1), 0, -1):
            name = " ".join(before[-n:])
            if name in labels and name not in _PROGRAMS:
                yield labels[name], *KINDS[1][1:], verb.start() - len(name), verb.end()
                break


@functools.cache
def _keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for keyword in {_LICENSED, *_OPENING_WORDS, *(keyword for rule in rules() for keyword in rule.keywords)}:
        found.add_word(keyword, keyword)
    found.make_automaton()
    return found


_SPACED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def _words(text: str | None) -> tuple[int, str]:
    """Number of words, and the words in lower case with spaces between and around; one character per byte."""
    words = (text or "").encode().lower().translate(_SPACED).split()
    return len(words), f" {b' '.join(words).decode('latin-1')} "


def _word_at(words: str, places: list[int]) -> dict[int, int]:
    """The number of the word that begins at each place."""
    number, last, out = 0, 1, {}
    for place in sorted(set(places)):
        number += words.count(" ", last, place)
        last, out[place] = place, number
    return out


def _within(inner: Detection, outer: Detection) -> bool:
    return outer.first <= inner.first and inner.end <= outer.end


def find_licenses(words: str) -> list[Detection]:
    """Detections that remain after suppression, in text order."""
    present = {keyword for _, keyword in _keywords().iter(words)}
    matches = [(rule.label, rule.priority, rule.certainty, *m.span()) for rule in (rules() if present else ()) if not present.isdisjoint(rule.keywords) for m in rule.pattern.finditer(words)]
    if not present.isdisjoint(_OPENING_WORDS):
        matches += _declared(words)
    if _LICENSED in present:
        matches += _named_before(words)
    at = _word_at(words, [start for *_, start, _ in matches])
    found = [Detection(label, at[s], at[s] + words.count(" ", s, e) + 1, priority, certainty) for label, priority, certainty, s, e in matches]
    # From left to right, longer ones first, a detection can only lie within an earlier one.
    found.sort(key=lambda d: (d.first, -d.end, -d.priority))
    kept: list[Detection] = []
    open_: list[Detection] = []
    for detection in found:
        open_ = [d for d in open_ if d.end > detection.first]
        if not any(_within(detection, d) and d.priority >= detection.priority for d in open_):
            kept.append(detection)
            open_.append(detection)
    return kept


def find_phrases(words: str) -> list[tuple[str, int]]:
    """(label, first word) of every place of the plain phrases."""
    places = [(label, m.start() + 1) for phrase, label in PHRASES.items() if phrase in words for m in re.finditer(f"(?= {phrase} )", words)]
    at = _word_at(words, [place for _, place in places])
    return [(label, at[place]) for label, place in places]


_SCAN_DDL = (
    "n_words long, phrases array<struct<label:string,first:long>>, "
    "detections array<struct<label:string,first:long,end:long,priority:int,certainty:double>>"
)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """``doc_id``, number of words, places of the plain phrases and license detections of each row.

    Null and empty texts have no words and no detections. Repeated rows come out each.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    phrases = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64())]))
    detections = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64()), ("priority", pa.int32()), ("certainty", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, plain, found = [], [], []
            for text in batch.column(1):
                n, words = _words(text.as_py())
                counts.append(n)
                plain.append([{"label": label, "first": first} for label, first in find_phrases(words)])
                found.append([d._asdict() for d in find_licenses(words)])
            yield pa.record_batch(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(plain, phrases), pa.array(found, detections)],
                names=["doc_id", "n_words", "phrases", "detections"],
            )

    return map_batches(documents.select("doc_id", "text"), run, f"doc_id {id_type}, {_SCAN_DDL}")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: places of the plain license phrases, all license labels, and the surest detection's certainty."""
    found = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    plain, labels = F.col("phrases.label"), F.col("detections.label")
    joined = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first").alias("first_word"),
        F.array_max("phrases.first").alias("last_word"),
        joined(plain).alias("base_labels"),
        joined(F.concat(plain, labels)).alias("labels"),
        F.greatest(F.coalesce(F.array_max("detections.certainty"), F.lit(0.0)), F.when(F.size("phrases") > 0, 0.5).otherwise(0.0)).alias("score"),
    )
