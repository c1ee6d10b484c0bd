"""Signatures of licences and rights notices, as regular expressions over lower-cased words
that are separated by single spaces (so "Apache-2.0" reads "apache 2 0")."""

from __future__ import annotations

import re
from dataclasses import dataclass

#: Phrases that are always reported, with their labels.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: label: signatures, split by " ; ".  Labels follow the SPDX list where it has the licence.
SIGNATURES = """
0BSD: zero clause bsd ; bsd zero clause licen[sc]e
AAL: attribution assurance licen[sc]e
AFL: academic free licen[sc]e( version| v)?( [123])?( [0-9])? ; licensed under the academic free
AGPL-1.0: affero general public licen[sc]e( version| v)? 1
AGPL-3.0: gnu affero general public licen[sc]e ; affero general public licen[sc]e( version| v)? 3 ; agpl( version| v)? 3( 0)? ; agplv3
Apache-1.1: apache software licen[sc]e( version)? 1 1
Apache-2.0: apache licen[sc]e( version| v)? 2( 0)? ; licensed under the apache licen[sc]e ; apache 2 0 licen[sc]e ; www apache org licenses license 2 0
APSL: apple public source licen[sc]e
Artistic-1.0: artistic licen[sc]e( version)? 1( 0)? ; the clarified artistic licen[sc]e
Artistic-2.0: artistic licen[sc]e( version)? 2( 0)? ; perlfoundation org artistic
Beerware: beerware licen[sc]e ; you can buy me a beer in return
BlueOak-1.0: blue oak model licen[sc]e
BSD-2-Clause: bsd 2 clause( licen[sc]e)? ; two clause bsd ; simplified bsd licen[sc]e ; freebsd licen[sc]e
BSD-3-Clause: bsd 3 clause( licen[sc]e)? ; three clause bsd ; new bsd licen[sc]e ; revised bsd licen[sc]e ; neither the name of .{1,80} nor the names of its contributors
BSD-4-Clause: bsd 4 clause( licen[sc]e)? ; original bsd licen[sc]e ; all advertising materials mentioning features or use of this software
BSD: bsd( style)? licen[sc]e ; redistribution and use in source and binary forms with or without modification
BSL-1.0: boost software licen[sc]e ; www boost org license 1 0
BUSL-1.1: business source licen[sc]e
CAL-1.0: cryptographic autonomy licen[sc]e
CC0-1.0: cc0( 1 0)? ; creative commons zero ; creativecommons org publicdomain zero ; no rights reserved
CC-BY: creative commons attribution( [1234] 0)?( international| unported| generic)?( public)? licen[sc]e ; creativecommons org licenses by [1234] 0
CC-BY-SA: creative commons attribution share ?alike ; cc by sa( [1234] 0)? ; creativecommons org licenses by sa
CC-BY-ND: creative commons attribution no ?deriv(ative)?s?( works)? ; cc by nd( [1234] 0)? ; creativecommons org licenses by nd
CC-BY-NC: creative commons attribution non ?commercial ; cc by nc( [1234] 0)? ; creativecommons org licenses by nc
CC-BY-NC-SA: creative commons attribution non ?commercial share ?alike ; cc by nc sa( [1234] 0)? ; creativecommons org licenses by nc sa
CC-BY-NC-ND: creative commons attribution non ?commercial no ?deriv(ative)?s? ; cc by nc nd( [1234] 0)? ; creativecommons org licenses by nc nd
CC-PDM: public domain mark ; creativecommons org publicdomain mark
creative-commons: creative commons licen[sc]e ; licensed under creative commons
CDDL: common development and distribution licen[sc]e ; cddl( version| v)? 1 [01]
CDLA: community data licen[sc]e agreement
CECILL: cecill( free software)? licen[sc]e ; governed by the cecill
ClArtistic: clarified artistic
CPAL-1.0: common public attribution licen[sc]e
CPL-1.0: common public licen[sc]e
CUA-OPL: cua office public licen[sc]e
curl: curl licen[sc]e
ECL-2.0: educational community licen[sc]e
EFL-2.0: eiffel forum licen[sc]e
Elastic-2.0: elastic licen[sc]e( version| v)?( 2( 0)?)?
EPL-1.0: eclipse public licen[sc]e( version| v)? 1( 0)? ; eclipse org legal epl v10
EPL-2.0: eclipse public licen[sc]e( version| v)? 2( 0)? ; eclipse org legal epl 2 0
EUPL: european union public licen[sc]e ; eupl( version| v)? 1 [012]
Frameworx-1.0: frameworx open licen[sc]e
FTL: freetype( project)? licen[sc]e
GFDL: gnu free documentation licen[sc]e ; free documentation licen[sc]e( version| v)? 1 [123]
GPL-1.0: gpl( version| v)? 1( 0)? ; (gnu )?general public licen[sc]e( version| v) 1
GPL-2.0: gpl( version| v)? 2( 0)? ; (gnu )?general public licen[sc]e( as published by the free software foundation)?( either)? (version|v) 2 ; gplv2
GPL-3.0: gpl( version| v)? 3( 0)? ; (gnu )?general public licen[sc]e( as published by the free software foundation)?( either)? (version|v) 3 ; gplv3
GPL: gnu general public licen[sc]e ; gnu gpl ; www gnu org licenses gpl
HPND: historical permission notice and disclaimer
ICU: icu licen[sc]e
IJG: independent jpeg group
ImageMagick: imagemagick licen[sc]e
Intel: intel open source licen[sc]e
IPL-1.0: ibm public licen[sc]e
ISC: isc licen[sc]e ; permission to use copy modify and or distribute this software for any purpose
JSON: json licen[sc]e ; shall be used for good not evil
LGPL-2.0: (gnu )?(library|lesser) general public licen[sc]e( as published by the free software foundation)?( either)?( version| v) 2( 0)?
LGPL-2.1: (gnu )?lesser general public licen[sc]e( as published by the free software foundation)?( either)?( version| v) 2 1 ; lgpl( version| v)? 2 1 ; lgplv2
LGPL-3.0: (gnu )?lesser general public licen[sc]e( as published by the free software foundation)?( either)?( version| v) 3 ; lgpl( version| v)? 3( 0)?
LGPL: gnu lesser general public licen[sc]e ; gnu library general public licen[sc]e ; gnu lgpl
Libpng: libpng licen[sc]e ; png reference library licen[sc]e
LPL-1.02: lucent public licen[sc]e
LPPL: latex project public licen[sc]e ; lppl( version| v)? 1 [0123]
MirOS: miros licen[sc]e
MIT: mit licen[sc]e ; licensed under( the)? mit ; permission is hereby granted free of charge to any person obtaining a copy ; opensource org licenses mit
MIT-0: mit no attribution
MPL-1.1: mozilla public licen[sc]e( version| v)? 1 [01] ; mpl( version| v)? 1 1
MPL-2.0: mozilla public licen[sc]e( version| v)? 2( 0)? ; mozilla org mpl 2 0 ; mpl( version| v)? 2 0
MS-PL: microsoft public licen[sc]e
MS-RL: microsoft reciprocal licen[sc]e
MulanPSL-2.0: mulan permissive software licen[sc]e ; mulan psl
Multics: multics licen[sc]e
NASA-1.3: nasa open source agreement
NCSA: university of illinois ncsa open source licen[sc]e ; illinois open source licen[sc]e
NPL: netscape public licen[sc]e
NTP: ntp licen[sc]e
ODbL-1.0: open database licen[sc]e ; opendatacommons org licenses odbl
ODC-By-1.0: open data commons attribution ; opendatacommons org licenses by
OFL-1.1: sil open font licen[sc]e ; scripts sil org ofl
OGL-UK: open government licen[sc]e ; nationalarchives gov uk doc open government licence
OLDAP: openldap public licen[sc]e
OpenRAIL: openrail( m)? ; open rail( m)? licen[sc]e ; responsible ai licen[sc]e
OpenSSL: openssl licen[sc]e ; openssl toolkit
OSL-3.0: open software licen[sc]e
PDDL-1.0: public domain dedication and licen[sc]e
PHP-3.01: php licen[sc]e
PostgreSQL: postgresql licen[sc]e
PSF-2.0: python software foundation licen[sc]e ; psf licen[sc]e agreement
QPL-1.0: q public licen[sc]e
Ruby: ruby licen[sc]e ; same terms as ruby
SGI-B: sgi free software licen[sc]e
Sleepycat: sleepycat licen[sc]e
SSPL-1.0: server side public licen[sc]e
TCL: tcl tk licen[sc]e
Unicode: unicode licen[sc]e( agreement)? ; unicode terms of use
Unlicense: the unlicense ; free and unencumbered software released into the public domain
UPL-1.0: universal permissive licen[sc]e
Vim: vim licen[sc]e
W3C: w3c software( notice and)? licen[sc]e ; w3c document licen[sc]e
WTFPL: do what the fuck you want to public licen[sc]e ; wtfpl
X11: x11 licen[sc]e ; x consortium
XFree86: xfree86( project)? licen[sc]e
Zend-2.0: zend( engine)? licen[sc]e
Zlib: zlib( libpng)? licen[sc]e ; altered source versions must be plainly marked as such
ZPL: zope public licen[sc]e
commercial: commercial licen[sc]e ; proprietary and confidential ; end user licen[sc]e agreement
copyright: copyright( c)? (19|20)[0-9][0-9] ; copyrighted material ; protected by copyright
no-redistribution: may not be (copied|reproduced|redistributed) ; reproduction( in whole or in part)? is prohibited ; without( the)?( prior)?( written)? permission of the (author|publisher|copyright holder)
noncommercial: non ?commercial use only ; for personal use only ; not for resale
public-domain: (in|into|to) the public domain ; public domain work
"""


@dataclass(frozen=True)
class Signature:
    """`keyword` is a word that every match contains; lower `priority` wins among equals."""

    label: str
    pattern: str
    keyword: str
    priority: int
    certainty: float


def keyword(pattern: str) -> str:
    """The longest word that a pattern always needs as it stands: outside groups, and not
    beside an optional space."""
    while "(" in pattern:
        pattern = re.sub(r"\(( ?)[^()]*\)\??", lambda group: group[1] or "|", pattern)
    words = re.sub(r"\S* \?\S*", "|", pattern).split()
    return max((w for w in words if w.isalnum()), key=len)


def signatures() -> list[Signature]:
    """All signatures in order of priority: identifier tags, then the list above, then the base phrases."""
    listed = [line.split(": ", 1) for line in SIGNATURES.strip().splitlines()]
    tags = [(label, "spdx licen[sc]e identifier " + " ".join(re.findall("[a-z0-9]+", label.lower())), 1.0) for label, _ in listed]
    named = [(label, pattern.strip(), 0.9 if pattern.count(" ") > 4 else 0.8) for label, patterns in listed for pattern in patterns.split(" ; ")]
    base = [(label, phrase, 0.5) for phrase, label in BASE.items()]
    return [Signature(label, pattern, keyword(pattern), i, certainty) for i, (label, pattern, certainty) in enumerate(tags + named + base)]
