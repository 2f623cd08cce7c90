"""License scan: ordered signature rules behind a keyword prefilter.

Evidence for a license is, in falling priority: an SPDX tag, with all licenses of
its expression; wording of the license's own text, or a notice that the work is
under it; and a bare mention of its name. A text is searched
once for all keywords (Aho-Corasick); only rules whose keywords occur run their
regular expression. Keywords are parts of single words that each match of the
expression contains, so line breaks and spelling don't matter to them. Of two detections where one contains the other, the one
with the higher priority stays, or the longer one if they are equal.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventide.llm.text_bytes import LETTERS_AND_DIGITS, bytes_and_offsets, once, row_chunks, word_bounds

#: Phrases that are always reported, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: SPDX id, without a version where the name states none | expression for the name; a blank stands for any white space, also with the start of a comment line.
LICENSES = r"""
0BSD | 0bsd|zero[- ]clause bsd
AFL-3.0 | academic free licen[cs]e(?:,? v(?:ersion|\.)? ?3(?:\.0)?)?
AGPL-1.0 | affero general public license, version 1
AGPL | (?:gnu )?affero general public licen[cs]e
AGPL-3.0 | (?:gnu )?affero general public licen[cs]e,? v(?:ersion|\.)? ?3|agpl(?:v| |-)?3
AGPL-3.0 | agpl-3\.0(?:-only|-or-later)?
Apache-1.0 | apache licen[cs]e,? version 1\.0
Apache-1.1 | apache software licen[cs]e,? version 1\.1
Apache | apache(?: software)? licen[cs]e
Apache-2.0 | apache(?: software)? licen[cs]e,?(?: v(?:ersion|\.)?)? ?2(?:\.0)?
Apache-2.0 | apache[- ]2(?:\.0)?
Apache-2.0 | asl ?2(?:\.0)?
Apache-2.0 | apache\.org/licenses/license-2\.0
APSL-2.0 | apple public source licen[cs]e
Artistic-1.0 | artistic licen[cs]e 1(?:\.0)?
Artistic-2.0 | artistic licen[cs]e(?: 2(?:\.0)?)?
Artistic-2.0 | artistic-2\.0
Beerware | beer-?ware licen[cs]e
BlueOak-1.0.0 | blue oak model licen[cs]e
BSD | bsd(?:-style)? licen[cs]e
BSD-2-Clause | (?:simplified|freebsd|2[- ]clause|two[- ]clause) bsd|bsd[- ]2[- ]clause
BSD-2-Clause | bsd-2
BSD-3-Clause | (?:new|modified|revised|3[- ]clause|three[- ]clause) bsd|bsd[- ]3[- ]clause
BSD-3-Clause | bsd-3
BSD-4-Clause | (?:original|4[- ]clause|four[- ]clause) bsd|bsd[- ]4[- ]clause
BSL-1.0 | boost software licen[cs]e
BSL-1.0 | bsl-1\.0
BUSL-1.1 | business source licen[cs]e
BUSL-1.1 | busl-1\.1
CAL-1.0 | cryptographic autonomy licen[cs]e
CC-BY-1.0 | cc[- ]by[- ]1\.0|attribution,? (?:v|version )?1\.0|creativecommons\.org/licenses/by/1\.0
CC-BY-2.0 | cc[- ]by[- ]2\.0|attribution,? (?:v|version )?2\.0|creativecommons\.org/licenses/by/2\.0
CC-BY-2.5 | cc[- ]by[- ]2\.5|attribution,? (?:v|version )?2\.5|creativecommons\.org/licenses/by/2\.5
CC-BY-3.0 | cc[- ]by[- ]3\.0|attribution,? (?:v|version )?3\.0|creativecommons\.org/licenses/by/3\.0
CC-BY-4.0 | cc[- ]by[- ]4\.0|attribution,? (?:v|version )?4\.0|creativecommons\.org/licenses/by/4\.0
CC-BY-NC-1.0 | cc[- ]by[- ]nc[- ]1\.0|attribution[- ]non-?commercial,? (?:v|version )?1\.0|creativecommons\.org/licenses/by-nc/1\.0
CC-BY-NC-2.0 | cc[- ]by[- ]nc[- ]2\.0|attribution[- ]non-?commercial,? (?:v|version )?2\.0|creativecommons\.org/licenses/by-nc/2\.0
CC-BY-NC-2.5 | cc[- ]by[- ]nc[- ]2\.5|attribution[- ]non-?commercial,? (?:v|version )?2\.5|creativecommons\.org/licenses/by-nc/2\.5
CC-BY-NC-3.0 | cc[- ]by[- ]nc[- ]3\.0|attribution[- ]non-?commercial,? (?:v|version )?3\.0|creativecommons\.org/licenses/by-nc/3\.0
CC-BY-NC-4.0 | cc[- ]by[- ]nc[- ]4\.0|attribution[- ]non-?commercial,? (?:v|version )?4\.0|creativecommons\.org/licenses/by-nc/4\.0
CC-BY-NC | cc[- ]by[- ]nc|attribution[- ]non-?commercial
CC-BY-NC-ND-1.0 | cc[- ]by[- ]nc[- ]nd[- ]1\.0|attribution[- ]non-?commercial[- ]no-?deriv(?:ative)?s?(?: works)?,? (?:v|version )?1\.0|creativecommons\.org/licenses/by-nc-nd/1\.0
CC-BY-NC-ND-2.0 | cc[- ]by[- ]nc[- ]nd[- ]2\.0|attribution[- ]non-?commercial[- ]no-?deriv(?:ative)?s?(?: works)?,? (?:v|version )?2\.0|creativecommons\.org/licenses/by-nc-nd/2\.0
CC-BY-NC-ND-2.5 | cc[- ]by[- ]nc[- ]nd[- ]2\.5|attribution[- ]non-?commercial[- ]no-?deriv(?:ative)?s?(?: works)?,? (?:v|version )?2\.5|creativecommons\.org/licenses/by-nc-nd/2\.5
CC-BY-NC-ND-3.0 | cc[- ]by[- ]nc[- ]nd[- ]3\.0|attribution[- ]non-?commercial[- ]no-?deriv(?:ative)?s?(?: works)?,? (?:v|version )?3\.0|creativecommons\.org/licenses/by-nc-nd/3\.0
CC-BY-NC-ND-4.0 | cc[- ]by[- ]nc[- ]nd[- ]4\.0|attribution[- ]non-?commercial[- ]no-?deriv(?:ative)?s?(?: works)?,? (?:v|version )?4\.0|creativecommons\.org/licenses/by-nc-nd/4\.0
CC-BY-NC-ND | cc[- ]by[- ]nc[- ]nd|attribution[- ]non-?commercial[- ]no-?deriv(?:ative)?s?(?: works)?
CC-BY-NC-SA-1.0 | cc[- ]by[- ]nc[- ]sa[- ]1\.0|attribution[- ]non-?commercial[- ]share ?-?alike,? (?:v|version )?1\.0|creativecommons\.org/licenses/by-nc-sa/1\.0
CC-BY-NC-SA-2.0 | cc[- ]by[- ]nc[- ]sa[- ]2\.0|attribution[- ]non-?commercial[- ]share ?-?alike,? (?:v|version )?2\.0|creativecommons\.org/licenses/by-nc-sa/2\.0
CC-BY-NC-SA-2.5 | cc[- ]by[- ]nc[- ]sa[- ]2\.5|attribution[- ]non-?commercial[- ]share ?-?alike,? (?:v|version )?2\.5|creativecommons\.org/licenses/by-nc-sa/2\.5
CC-BY-NC-SA-3.0 | cc[- ]by[- ]nc[- ]sa[- ]3\.0|attribution[- ]non-?commercial[- ]share ?-?alike,? (?:v|version )?3\.0|creativecommons\.org/licenses/by-nc-sa/3\.0
CC-BY-NC-SA-4.0 | cc[- ]by[- ]nc[- ]sa[- ]4\.0|attribution[- ]non-?commercial[- ]share ?-?alike,? (?:v|version )?4\.0|creativecommons\.org/licenses/by-nc-sa/4\.0
CC-BY-NC-SA | cc[- ]by[- ]nc[- ]sa|attribution[- ]non-?commercial[- ]share ?-?alike
CC-BY-ND-1.0 | cc[- ]by[- ]nd[- ]1\.0|attribution[- ]no-?deriv(?:ative)?s?(?: works)?,? (?:v|version )?1\.0|creativecommons\.org/licenses/by-nd/1\.0
CC-BY-ND-2.0 | cc[- ]by[- ]nd[- ]2\.0|attribution[- ]no-?deriv(?:ative)?s?(?: works)?,? (?:v|version )?2\.0|creativecommons\.org/licenses/by-nd/2\.0
CC-BY-ND-2.5 | cc[- ]by[- ]nd[- ]2\.5|attribution[- ]no-?deriv(?:ative)?s?(?: works)?,? (?:v|version )?2\.5|creativecommons\.org/licenses/by-nd/2\.5
CC-BY-ND-3.0 | cc[- ]by[- ]nd[- ]3\.0|attribution[- ]no-?deriv(?:ative)?s?(?: works)?,? (?:v|version )?3\.0|creativecommons\.org/licenses/by-nd/3\.0
CC-BY-ND-4.0 | cc[- ]by[- ]nd[- ]4\.0|attribution[- ]no-?deriv(?:ative)?s?(?: works)?,? (?:v|version )?4\.0|creativecommons\.org/licenses/by-nd/4\.0
CC-BY-ND | cc[- ]by[- ]nd|attribution[- ]no-?deriv(?:ative)?s?(?: works)?
CC-BY-SA-1.0 | cc[- ]by[- ]sa[- ]1\.0|attribution[- ]share ?-?alike,? (?:v|version )?1\.0|creativecommons\.org/licenses/by-sa/1\.0
CC-BY-SA-2.0 | cc[- ]by[- ]sa[- ]2\.0|attribution[- ]share ?-?alike,? (?:v|version )?2\.0|creativecommons\.org/licenses/by-sa/2\.0
CC-BY-SA-2.5 | cc[- ]by[- ]sa[- ]2\.5|attribution[- ]share ?-?alike,? (?:v|version )?2\.5|creativecommons\.org/licenses/by-sa/2\.5
CC-BY-SA-3.0 | cc[- ]by[- ]sa[- ]3\.0|attribution[- ]share ?-?alike,? (?:v|version )?3\.0|creativecommons\.org/licenses/by-sa/3\.0
CC-BY-SA-4.0 | cc[- ]by[- ]sa[- ]4\.0|attribution[- ]share ?-?alike,? (?:v|version )?4\.0|creativecommons\.org/licenses/by-sa/4\.0
CC-BY-SA | cc[- ]by[- ]sa|attribution[- ]share ?-?alike
CC-PDDC | creative commons public domain dedication
CC0-1.0 | cc0(?: 1\.0)?(?: universal)?
CC0-1.0 | creative commons zero
CC0-1.0 | creativecommons\.org/publicdomain/zero/1\.0
CDDL-1.0 | common development and distribution licen[cs]e
CDDL-1.0 | cddl(?:[- ]v?1(?:\.0)?)?
CDDL-1.1 | cddl[- ]v?1\.1
CECILL-2.1 | cecill(?:[- ]2(?:\.1)?)?
ClArtistic | clarified artistic licen[cs]e
CPAL-1.0 | common public attribution licen[cs]e
CPL-1.0 | common public licen[cs]e
ECL-2.0 | educational community licen[cs]e
EFL-2.0 | eiffel forum licen[cs]e
Elastic-2.0 | elastic licen[cs]e
EPL-1.0 | epl-1\.0
EPL-1.0 | eclipse public licen[cs]e,?(?: -)?(?: v(?:ersion|\.)?)? ?1(?:\.0)?
EPL | eclipse public licen[cs]e
EPL-2.0 | eclipse public licen[cs]e,?(?: -)?(?: v(?:ersion|\.)?)? ?2(?:\.0)?
EPL-2.0 | epl[- ]v?2(?:\.0)?
EUPL-1.1 | eupl[- ]v?(?:\. ?)?1\.1
EUPL-1.2 | european union public licen[cs]e
EUPL-1.2 | eupl[- ]v?(?:\. ?)?1\.2
FTL | freetype(?: project)? licen[cs]e
GFDL-1.1 | gfdl[- ]v?1\.1
GFDL-1.2 | gfdl[- ]v?1\.2
GFDL-1.3 | (?:gnu )?free documentation licen[cs]e
GFDL-1.3 | gfdl[- ]v?1\.3
GPL | gnu gpl|gnu general public licen[cs]e
GPL-1.0 | general public licen[cs]e,? version 1
GPL-1.0 | gpl(?:-| )?v?1(?:\.0)?
GPL-2.0 | (?<!lesser\s)(?<!affero\s)general public licen[cs]e,? v(?:ersion|\.)? ?2
GPL-2.0 | gpl(?:-| )?v?2(?:\.0)?(?:\+|-only|-or-later)?
GPL-2.0 | gnu gpl,? version 2
GPL-3.0 | (?<!lesser\s)(?<!affero\s)general public licen[cs]e,? v(?:ersion|\.)? ?3
GPL-3.0 | gpl(?:-| )?v?3(?:\.0)?(?:\+|-only|-or-later)?
GPL-3.0 | gnu gpl,? version 3
HPND | historical permission notice and disclaimer
ICU | icu licen[cs]e
IJG | independent jpeg group
IPL-1.0 | ibm public licen[cs]e
ISC | isc licen[cs]e
JSON | json licen[cs]e
LGPL | (?:gnu )?lesser general public licen[cs]e|gnu lgpl
LGPL-2.0 | (?:gnu )?library general public licen[cs]e(?:,? v(?:ersion|\.)? ?2(?:\.0)?)?
LGPL-2.0 | lgpl(?:-| )?v?2(?:\.0)?(?:\+|-only|-or-later)?
LGPL-2.1 | (?:gnu )?lesser general public licen[cs]e,? v(?:ersion|\.)? ?2(?:\.1)?
LGPL-2.1 | lgpl(?:-| )?v?2\.1(?:\+|-only|-or-later)?
LGPL-3.0 | (?:gnu )?lesser general public licen[cs]e,? v(?:ersion|\.)? ?3
LGPL-3.0 | lgpl(?:-| )?v?3(?:\.0)?(?:\+|-only|-or-later)?
Libpng | libpng licen[cs]e
LPL-1.02 | lucent public licen[cs]e
LPPL-1.3c | latex project public licen[cs]e
MirOS | miros licen[cs]e
MIT | (?:the )?mit licen[cs]e
MIT | (?:licen[cs]ed|released|available) under (?:the )?(?:terms of )?(?:the )?mit
MIT | expat licen[cs]e
MIT | opensource\.org/licenses/mit
MIT | mit/x11 licen[cs]e
MIT-0 | mit no attribution(?: licen[cs]e)?
MPL-1.0 | mozilla public licen[cs]e,?(?: v(?:ersion|\.)?)? ?1\.0
MPL-1.1 | mozilla public licen[cs]e,?(?: v(?:ersion|\.)?)? ?1\.1
MPL-1.1 | mpl[- ]v?1\.1
MPL | mozilla public licen[cs]e
MPL-2.0 | mozilla public licen[cs]e,?(?: v(?:ersion|\.)?)? ?2(?:\.0)?
MPL-2.0 | mpl[- ]v?2(?:\.0)?
MPL-2.0 | mozilla\.org/mpl/2\.0
MS-PL | microsoft public licen[cs]e
MS-RL | microsoft reciprocal licen[cs]e
MulanPSL-2.0 | mulan psl(?: v2)?|mulan permissive software licen[cs]e
NASA-1.3 | nasa open source agreement
Naumen | naumen public licen[cs]e
NCSA | university of illinois/ncsa open source licen[cs]e
Nokia | nokia open source licen[cs]e
NPL-1.1 | netscape public licen[cs]e
ODbL-1.0 | open database licen[cs]e
ODC-By-1.0 | open data commons attribution licen[cs]e
OFL-1.1 | (?:sil )?open font licen[cs]e
OFL-1.1 | ofl[- ]v?1\.1
OGL-UK-3.0 | open government licen[cs]e
OLDAP-2.8 | openldap public licen[cs]e
OpenSSL | openssl licen[cs]e
OSL-3.0 | open software licen[cs]e
Parity-7.0.0 | parity public licen[cs]e
PDDL-1.0 | public domain dedication and licen[cs]e
PHP | php licen[cs]e
PHP-3.01 | php licen[cs]e,?(?: v(?:ersion|\.)?)? ?3\.01
PolyForm-Noncommercial-1.0.0 | polyform noncommercial licen[cs]e
PolyForm-Small-Business-1.0.0 | polyform small business licen[cs]e
PostgreSQL | postgresql licen[cs]e
PSF-2.0 | python software foundation licen[cs]e
QPL-1.0 | q public licen[cs]e
RPL-1.5 | reciprocal public licen[cs]e
RPSL-1.0 | realnetworks public source licen[cs]e
Ruby | ruby licen[cs]e
SGI-B-2.0 | sgi free software licen[cs]e b
SISSL | sun industry standards source licen[cs]e
Sleepycat | sleepycat licen[cs]e
SPL-1.0 | sun public licen[cs]e
SSPL-1.0 | server side public licen[cs]e
SSPL-1.0 | sspl(?:[- ]v?1(?:\.0)?)?
Sybase-Watcom | sybase open watcom public licen[cs]e
TCL | tcl/tk licen[cs]e
Unlicense | (?:the )?unlicense
Unlicense | unlicense\.org
UPL-1.0 | universal permissive licen[cs]e
Vim | vim licen[cs]e
W3C | w3c software(?: notice and)? licen[cs]e
Watcom-1.0 | open watcom licen[cs]e
WTFPL | wtfpl
WTFPL | do what the fuck you want to public licen[cs]e
X11 | x11 licen[cs]e
Xnet | x\.net licen[cs]e
YPL-1.1 | yahoo! public licen[cs]e
Zend-2.0 | zend licen[cs]e
Zlib | zlib licen[cs]e
Zlib | zlib/libpng licen[cs]e
ZPL-2.1 | zope public licen[cs]e
"""

#: SPDX id | expression for wording that only the license's own text or its standard notice has.
WORDINGS = r"""
0BSD | permission to use, copy, modify,? and/or distribute this software for any purpose with or without fee is hereby granted\.
AFL-3.0 | licensed under the academic free licen[cs]e version 3\.0
AGPL-3.0 | gnu affero general public licen[cs]e is a free, copyleft licen[cs]e
AGPL-3.0 | affero general public licen[cs]e as published by the free software foundation[,;] (?:either )?version 3
Apache-1.1 | this product includes software developed by the apache software foundation.{0,2000}?products derived from this software may not be called
Apache-2.0 | terms and conditions for use, reproduction, and distribution as defined by sections 1 through 9
Apache-2.0 | each contributor hereby grants to you a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright licen[cs]e
Artistic-1.0 | the intent of this document is to state the conditions under which a package may be copied
Artistic-2.0 | this licen[cs]e establishes the terms under which a given free software package may be copied
Beerware | if we meet some day, and you think this stuff is worth it, you can buy me a beer
BlueOak-1.0.0 | this licen[cs]e gives everyone as much permission to work with this software as possible
BSD-1-Clause | redistributions of source code must retain the above copyright
BSD-2-Clause | redistribution and use in source and binary forms,? with or without modification,? are permitted.{0,900}?redistributions in binary form must reproduce the above copyright
BSD-3-Clause | redistribution and use in source and binary forms,? with or without modification,? are permitted.{0,1800}?(?:neither the names? of|the names? of .{1,200}? may not be used to endorse)
BSD-4-Clause | redistribution and use in source and binary forms,? with or without modification,? are permitted.{0,1500}?all advertising materials mentioning features or use of this software must display.{0,900}?(?:neither the names? of|the names? of .{1,200}? may not be used to endorse)
BSL-1.0 | permission is hereby granted, free of charge, to any person or organi[sz]ation obtaining a copy of the software
BUSL-1.1 | the licensor hereby grants you the right to copy, modify, create derivative works, redistribute, and make non-production use of the licensed work
CC0-1.0 | the laws of most jurisdictions throughout the world automatically confer exclusive copyright and related rights
CC-BY-4.0 | by exercising the licensed rights.{0,200}?creative commons attribution 4\.0 international public licen[cs]e
CDDL-1.0 | you may not use this file except in compliance with the licen[cs]e\. you can obtain a copy of the licen[cs]e at usr/src/opensolaris\.licen[cs]e
CECILL-2.1 | this agreement is a free software licen[cs]e agreement that is the result of discussions between its authors
curl | permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies\..{0,900}?in no event shall the authors or copyright holders
ECL-2.0 | terms and conditions for use, reproduction, and distribution as defined by sections 1 through 9.{0,9000}?any patent licen[cs]e granted hereby with respect to contributions by an individual employed by an institution
EPL-2.0 | the accompanying program is provided under the terms of this eclipse public licen[cs]e
EPL-2.0 | made available under the terms of the eclipse public licen[cs]e,? (?:v\. ?|version )?2\.0
FTL | portions of this software are copyright .{0,60}? the freetype project
GFDL-1.3 | permission is granted to copy, distribute and/or modify this document under the terms of the gnu free documentation licen[cs]e, version 1\.3
GFDL-1.2 | permission is granted to copy, distribute and/or modify this document under the terms of the gnu free documentation licen[cs]e, version 1\.2
GPL-2.0 | the licenses for most software are designed to take away your freedom.{0,300}?general public licen[cs]e is intended to guarantee your freedom to share and change free software
GPL-2.0 | gnu general public licen[cs]e as published by the free software foundation[,;] (?:either )?version 2
GPL-3.0 | gnu general public licen[cs]e is a free, copyleft licen[cs]e
GPL-3.0 | gnu general public licen[cs]e as published by the free software foundation[,;] (?:either )?version 3
HPND | permission to use, copy, modify,? and distribute this software and its documentation for any purpose and without fee is hereby granted
ICU | permission is hereby granted, free of charge.{0,700}?provided that the above copyright notices? and this permission notice appear in all copies of the software and that both
IJG | this software is based in part on the work of the independent jpeg group
ISC | permission to use, copy, modify,? (?:and|and/or) distribute this software for any purpose with or without fee is hereby granted,? provided that the above copyright notice
JSON | permission is hereby granted, free of charge.{0,1200}?the software shall be used for good, not evil
LGPL-2.0 | library general public licen[cs]e as published by the free software foundation[,;] (?:either )?version 2
LGPL-2.1 | lesser general public licen[cs]e as published by the free software foundation[,;] (?:either )?version 2\.1
LGPL-2.1 | lesser general public licen[cs]e, applies to some specially designated software packages
LGPL-3.0 | lesser general public licen[cs]e as published by the free software foundation[,;] (?:either )?version 3
LGPL-3.0 | lesser general public licen[cs]e incorporates the terms and conditions of version 3
LPPL-1.3c | this work may be distributed and/or modified under the conditions of the latex project public licen[cs]e
MIT | permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
MIT-0 | permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.{0,500}?furnished to do so\.
MPL-1.1 | the contents of this file are subject to the mozilla public licen[cs]e version 1\.1
MPL-2.0 | this source code form is subject to the terms of the mozilla public licen[cs]e
MS-PL | if you use the software, you accept this licen[cs]e.{0,9000}?if you distribute any portion of the software in source code form, you may do so only under this licen[cs]e
MulanPSL-2.0 | you can use this software according to the terms and conditions of the mulan psl
NCSA | permission is hereby granted, free of charge.{0,300}?to deal with the software without restriction
OFL-1.1 | the goals of the open font licen[cs]e .{0,20}?are to stimulate worldwide development of collaborative font projects
OpenSSL | this product includes software developed by the openssl project
PHP-3.01 | this product includes php software, freely available from
PostgreSQL | permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a written agreement is hereby granted
PSF-2.0 | psf hereby grants licensee a nonexclusive, royalty-free, world-wide licen[cs]e
SSPL-1.0 | if you make the functionality of the program or a modified version available to third parties as a service
Unlicense | this is free and unencumbered software released into the public domain
UPL-1.0 | subject to the condition set forth below, permission is hereby granted to any person obtaining a copy of this software, associated documentation and/or data
W3C | permission to copy, modify, and distribute this work, with or without modification, for any purpose and without fee or royalty is hereby granted
WTFPL | you just do what the fuck you want to
X11 | permission is hereby granted, free of charge.{0,1600}?except as contained in this notice, the names? of
Zlib | altered source versions must be plainly marked as such
"""

_NOTICE = "(?:licen[cs]ed|released|distributed|available|published|provided|made available|covered) (?:to you )?(?:under|by) (?:the )?(?:terms of )?(?:the )?(?:gnu )?"


class Rule(NamedTuple):
    label: str
    priority: int
    keywords: tuple[frozenset[str], ...]
    pattern: re.Pattern


class Detection(NamedTuple):
    start: int
    end: int
    priority: int
    label: str


#: White space between two words, over the start of a comment line too.
_GAP = r"(?:\s+|\s*\n\s*[*#;%!>/-]+\s*)"


def needed_keywords(expression: str) -> tuple[frozenset[str], ...]:
    """For each choice of an expression, up to three parts of words that all of its matches contain."""
    flat, before = expression, None
    while flat != before:
        flat, before = re.sub(r"\([^()]*\)(?:[?*+]|\{[^}]*\})?\??", "\0", flat), flat
    found = []
    for choice in flat.split("|"):
        fixed = re.sub(r"(?:\\.|\[[^]]*\])(?:[?*+]|\{[^}]*\})?\??|.(?:[?*]|\{[^}]*\})\??", "\0", choice)
        parts = sorted(set(re.findall(r"[^\0\s,]+", fixed)), key=lambda w: (-len(w), w))
        found.append(frozenset([w for w in parts if len(w) > 2][:3] or parts[:2]))
    return tuple(found)


def _spaced(expression: str) -> str:
    """An expression whose blanks match any gap between words."""
    return re.sub(r"\[- \]| ", lambda m: _GAP if m[0] == " " else f"(?:-|{_GAP})", expression)


@once
def license_rules() -> tuple[Rule, ...]:
    """All rules for wordings and names, by falling priority."""
    found = []
    for line in WORDINGS.strip().splitlines():
        name, expression = line.split(" | ", 1)
        found.append(Rule(name.lower(), 2, needed_keywords(expression), re.compile(_spaced(expression), re.DOTALL)))
    for line in LICENSES.strip().splitlines():
        name, expression = line.split(" | ", 1)
        found.append(Rule(name.lower(), 1, needed_keywords(expression), re.compile(rf"(?<!\w)(?:{_spaced(expression)})(?!\w)(?!\s+plates?\b)")))
    return tuple(found)


#: What stands before a name in a notice, and how far back it is looked for.
_BEFORE, _REACH = re.compile(_spaced(_NOTICE) + r"\Z"), 200

TAG = "spdx-license-identifier"
_ID = r"(?:documentref-[\w.-]+:)?[a-z0-9]+(?:[.-][a-z0-9]+)*\+?"
_TAG = re.compile(rf"{TAG}:[\s(]*{_ID}(?:[\s)]*\s(?:and|or|with)\s[\s(]*{_ID})*")
_TAG_PART = re.compile(rf"(with\s+)?(?<![\w.:+-])({_ID})")


@once
def _known() -> frozenset[str]:
    return frozenset(line.split(" | ", 1)[0].lower() for line in (LICENSES + WORDINGS.lstrip()).strip().splitlines())


def tagged(lowered: str) -> list[Detection]:
    """All licenses in the SPDX expressions of a text in lower case; the first of each includes the tag.

    An id counts if it is known, a variant of a known one, a custom one
    (``licenseref-``), or ends in a version. Exceptions after "with" aren't licenses.
    """
    found = []
    for tag in _TAG.finditer(lowered):
        for n, part in enumerate(_TAG_PART.finditer(lowered, tag.start() + len(TAG) + 1, tag.end())):
            label = re.sub(r"(?:-only|-or-later|\+)$", "", part[2])
            pieces = label.split("-")
            known = any("-".join(pieces[:i]) in _known() for i in range(1, len(pieces) + 1))
            if not part[1] and (known or "licenseref-" in label or re.search(r"^[a-z].*-\d+(?:\.\d+)+$", label)):
                found.append(Detection(part.start(2) if n else tag.start(), part.end(), 3, label))
    return found


@once
def _prefilter() -> tuple[ahocorasick.Automaton, dict[str, list[tuple[frozenset[str], Rule]]]]:
    """The search for all keywords, and the rules by the longest keyword of each choice."""
    by_keyword: dict[str, list[tuple[frozenset[str], Rule]]] = {}
    for rule in license_rules():
        for words in rule.keywords:
            by_keyword.setdefault(max(sorted(words), key=len), []).append((words, rule))
    automaton = ahocorasick.Automaton()
    for keyword in {*(w for r in license_rules() for words in r.keywords for w in words), *(max(p.split(), key=len) for p in PHRASES if p != "cc by"), "cc", TAG}:
        automaton.add_word(keyword, keyword)
    automaton.make_automaton()
    return automaton, by_keyword


def keywords_in(lowered: str) -> set[str]:
    """Keywords of a text in lower case; those of up to three letters count only where a word begins."""
    return {k for end, k in _prefilter()[0].iter(lowered) if len(k) > 3 or end < len(k) or not lowered[end - len(k)].isalnum()}


def without_contained(found: list[Detection]) -> list[Detection]:
    """Detections that no other of higher priority, or of equal priority and greater length, contains."""
    kept: list[Detection] = []
    for one in sorted(set(found), key=lambda d: (-d.priority, d.start - d.end, d.start, d.label)):
        if not any(k.start <= one.start and one.end <= k.end for k in kept):
            kept.append(one)
    return sorted(kept)


def scan(lowered: str, keywords: set[str]) -> list[Detection]:
    """Detections in a text in lower case that has these keywords."""
    rules = {rule for keyword in keywords for words, rule in _prefilter()[1].get(keyword, ()) if words <= keywords}
    found = tagged(lowered) if TAG in keywords else []
    for rule in rules:
        for m in rule.pattern.finditer(lowered):
            notice = _BEFORE.search(lowered, max(0, m.start() - _REACH), m.start()) if rule.priority == 1 else None
            found.append(Detection(notice.start(), m.end(), 2, rule.label) if notice else Detection(m.start(), m.end(), rule.priority, rule.label))
    return without_contained(found)


def _phrase_pattern(phrase: str) -> re.Pattern:
    gap, edge = rb"[^0-9a-z\x80-\xff]+", rb"[0-9a-z\x80-\xff]"
    return re.compile(rb"(?<!" + edge + rb")" + gap.join(w.encode() for w in phrase.split()) + rb"(?!" + edge + rb")")


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document with what its whole text says about licenses.

    ``n_words``; ``n_base`` places of the fixed phrases, with their smallest and
    largest word number ``first_word`` and ``last_word`` (null without any) and
    sorted ``base_labels``; ``detections`` (``start, end, label``: characters of
    the text in lower case) and ``labels`` of both; ``score``, the strength of
    the best evidence: 1 for a tag, wording, a notice or a fixed phrase, 0.5 for a bare
    name, else 0. A null text counts as empty and has no labels.
    """
    phrases = [(_phrase_pattern(p), label) for p, label in PHRASES.items()]
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("label", pa.string())])
    kinds = {
        "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
        "base_labels": pa.list_(pa.string()), "labels": pa.list_(pa.string()), "score": pa.float64(), "detections": pa.list_(span),
    }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_chunks(batch, "text"):
                data, at = bytes_and_offsets(part.column("text"))
                begins, _ = word_bounds(data, at, LETTERS_AND_DIGITS)
                first = np.searchsorted(begins, at)
                rows = []
                for i in range(len(part)):
                    body = data[at[i] : at[i + 1]].tobytes().lower()
                    text = body.decode()
                    keywords = keywords_in(text)
                    base = [(m.start(), label) for pattern, label in phrases for m in pattern.finditer(body)] if keywords else []
                    places = [int(np.searchsorted(begins, at[i] + b) - first[i]) for b, _ in base]
                    found = scan(text, keywords) if keywords else []
                    labels = {label for _, label in base}
                    strength = 1.0 if base or any(d.priority > 1 for d in found) else 0.5 * bool(found)
                    rows.append((
                        int(first[i + 1] - first[i]), len(base), min(places, default=None), max(places, default=None),
                        sorted(labels), sorted(labels | {d.label for d in found}), strength,
                        [{"start": d.start, "end": d.end, "label": d.label} for d in found],
                    ))
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True))], ["doc_id", *kinds])

    source = docs.selectExpr(f"`{id_column}` as doc_id", f"`{text_column}` as text")
    return source.mapInArrow(
        run,
        f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels array<string>, labels array<string>, score double, detections array<struct<start:int,end:int,label:string>>",
    )
