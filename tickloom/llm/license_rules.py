"""Licence detection rules, ordered from the weakest evidence to the strongest.

Each line is a label, a keyword and a regex pattern. Patterns run on lower-case words separated by single spaces and
match whole words. The keyword is a word that every match contains. The macro ``<v>`` expands to an optional
"version" or "v", and ``<under>`` to common variants of "licensed under the terms of the".
"""

from dataclasses import dataclass

# No pattern may match more words than this.
MAX_MATCH_LENGTH = 40

_PATTERN_MACROS = {
    "<v>": "(?:version |ver |v ?)?",
    "<under>": "(?:licen[sc]ed|released|distributed|available|published) under (?:the terms of )?(?:the |an? )?",
}


@dataclass(frozen=True)
class LicenseRule:
    """A detection rule. ``strength`` is the confidence, from 0 to 1, that a matching text is under the licence."""

    label: str
    keyword: str
    pattern: str
    strength: float


def _parse_rules(strength: float, table: str) -> tuple[LicenseRule, ...]:
    for macro, expansion in _PATTERN_MACROS.items():
        table = table.replace(macro, expansion)
    return tuple(
        LicenseRule(*line.split(None, 2), strength)
        for line in table.strip().splitlines()
    )


# Unversioned names of the four most common licence families.
FAMILY_RULES = _parse_rules(
    0.4,
    """
    gpl             gnu             gnu general public license
    apache          apache          apache license
    cc-by           cc              cc by
    mit             license         mit license
    """,
)

# Mentions of a licence by name.
NAME_RULES = _parse_rules(
    0.6,
    """
    0bsd            0bsd            0bsd
    0bsd            bsd             (?:bsd zero clause|zero clause bsd)(?: licen[sc]e)?
    afl-2.1         academic        academic free licen[sc]e (?:afl )?<v>2 1
    afl-3.0         academic        academic free licen[sc]e (?:afl )?<v>3 0
    agpl            affero          (?:gnu )?affero (?:general public licen[sc]e|gpl)
    agpl-3.0        affero          (?:gnu )?affero general public licen[sc]e <v>3(?: 0)?
    agpl-3.0        agpl            (?:gnu )?agpl <v>3(?: 0)?
    agpl-3.0        agplv3          (?:gnu )?agplv3
    apache-1.0      apache          apache (?:software )?licen[sc]e <v>1 0
    apache-1.1      apache          apache (?:software )?licen[sc]e <v>1 1
    apache-2.0      apache          apache (?:software )?licen[sc]e <v>2(?: 0)?
    apache-2.0      apache          apache <v>2(?: 0)? licen[sc]ed?
    apsl-2.0        apple           apple public source licen[sc]e <v>2 0
    artistic-1.0    artistic        artistic licen[sc]e <v>1 0|perl artistic licen[sc]e
    artistic-2.0    artistic        artistic licen[sc]e <v>2 0
    beerware        beer            beer ware licen[sc]e(?: revision 42)?
    blueoak-1.0.0   oak             blue oak model licen[sc]e
    bsd             bsd             bsd (?:style |like )?licen[sc]ed?
    bsd-2-clause    bsd             (?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: licen[sc]e)?
    bsd-2-clause    freebsd         freebsd licen[sc]e
    bsd-3-clause    bsd             (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: licen[sc]e)?
    bsd-3-clause    bsd             (?:new|modified|revised) bsd licen[sc]e
    bsd-4-clause    bsd             (?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd) licen[sc]e
    bsl-1.0         boost           boost software licen[sc]e(?: <v>1 0)?
    busl-1.1        business        business source licen[sc]e(?: <v>1 1)?
    cc-by           commons         creative commons attribution
    cc-by-2.0       cc              cc by 2 0
    cc-by-2.5       cc              cc by 2 5
    cc-by-3.0       cc              cc by 3 0
    cc-by-3.0       commons         creative commons attribution 3 0(?: unported)?
    cc-by-4.0       cc              cc by 4 0
    cc-by-4.0       commons         creative commons attribution 4 0(?: international)?
    cc-by-nc        cc              cc by nc(?: [1-4] [05])?
    cc-by-nc        commons         creative commons attribution non ?commercial
    cc-by-nc-nd     cc              cc by nc nd(?: [1-4] [05])?
    cc-by-nc-nd     commons         creative commons attribution non ?commercial no ?deriv(?:s|atives|ative works)
    cc-by-nc-sa     cc              cc by nc sa(?: [1-4] [05])?
    cc-by-nc-sa     commons         creative commons attribution non ?commercial share ?alike
    cc-by-nd        cc              cc by nd(?: [1-4] [05])?
    cc-by-nd        commons         creative commons attribution no ?deriv(?:s|atives|ative works)
    cc-by-sa        cc              cc by sa(?: [1-4] [05])?
    cc-by-sa        commons         creative commons attribution share ?alike
    cc-by           namensnennung   creative commons (?:lizenz )?namensnennung
    cc-by-sa        namensnennung   (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
    cc-by-nc        namensnennung   (?:creative commons )?namensnennung nicht ?kommerziell
    cc-by-sa        partage         (?:creative commons )?attribution partage dans les mêmes conditions
    cc-by-nc        commerciale     (?:creative commons )?attribution pas d[ ’]utilisation commerciale
    cc-by           commons         creative commons (?:atribución|reconocimiento|paternité)
    cc-by-sa        commons         creative commons (?:atribución|reconocimiento) compartir ?igual
    cc-by-nc        commons         creative commons (?:atribución|reconocimiento) no ?comercial
    cc0-1.0         cc0             cc0 (?:1 0|licen[sc]e|public domain|waiver)
    cc0-1.0         commons         creative commons (?:zero|cc0)
    cddl            distribution    common development and distribution licen[sc]e
    cddl-1.0        cddl            cddl <v>1 0
    cddl-1.1        cddl            cddl <v>1 1
    cdla-permissive permissive      (?:community data licen[sc]e agreement|cdla) permissive
    cdla-sharing    sharing         (?:community data licen[sc]e agreement|cdla) sharing
    cecill          cecill          cecill (?:free software )?licen[sc]e|licence cecill
    cecill-b        cecill          (?:licence )?cecill b
    cecill-c        cecill          (?:licence )?cecill c
    cpal-1.0        attribution     common public attribution licen[sc]e
    cpl-1.0         common          common public licen[sc]e(?: <v>1 0)?
    ecl-2.0         educational     educational community licen[sc]e <v>2 0
    elastic-2.0     elastic         elastic licen[sc]e <v>2(?: 0)?
    epl             eclipse         eclipse public licen[sc]e
    epl-1.0         eclipse         eclipse public licen[sc]e (?:epl )?<v>1 0
    epl-2.0         eclipse         eclipse public licen[sc]e (?:epl )?<v>2 0
    etalab-2.0      ouverte         licence ouverte (?:open licence )?<v>2 0
    eupl            union           european union public licen[sc]e
    eupl-1.1        eupl            eupl <v>1 1
    eupl-1.2        eupl            eupl <v>1 2
    ftl             freetype        freetype (?:project )?licen[sc]e
    gfdl            gnu             gnu (?:free documentation licen[sc]e|fdl)
    gfdl-1.2        gnu             gnu free documentation licen[sc]e <v>1 2
    gfdl-1.3        gnu             gnu free documentation licen[sc]e <v>1 3
    gpl             gpl             gnu gpl|gpl licen[sc]ed?
    gpl             gnu             gnu general public licence|licence publique générale gnu
    gpl-1.0         gnu             gnu general public licen[sc]e (?:version |v ?)1(?: 0)?
    gpl-2.0         gnu             gnu general public licen[sc]e (?:gpl )?<v>2(?: 0)?
    gpl-2.0         gpl             (?:gnu )?gpl <v>2(?: 0)?
    gpl-2.0         gplv2           (?:gnu )?gplv2
    gpl-3.0         gnu             gnu general public licen[sc]e (?:gpl )?<v>3(?: 0)?
    gpl-3.0         gpl             (?:gnu )?gpl <v>3(?: 0)?
    gpl-3.0         gplv3           (?:gnu )?gplv3
    ipl-1.0         ibm             ibm public licen[sc]e
    isc             isc             isc licen[sc]ed?
    lgpl            general         (?:gnu )?(?:lesser|library) (?:gnu )?general public licen[sc]e
    lgpl            lgpl            gnu lgpl|lgpl licen[sc]ed?
    lgpl-2.0        gnu             gnu library general public licen[sc]e <v>2(?: 0)?
    lgpl-2.1        lesser          (?:gnu )?lesser general public licen[sc]e (?:lgpl )?<v>2 1
    lgpl-2.1        lgpl            (?:gnu )?lgpl <v>2 1
    lgpl-2.1        lgplv2          (?:gnu )?lgplv2 1
    lgpl-3.0        lesser          (?:gnu )?lesser general public licen[sc]e (?:lgpl )?<v>3(?: 0)?
    lgpl-3.0        lgpl            (?:gnu )?lgpl <v>3(?: 0)?
    lgpl-3.0        lgplv3          (?:gnu )?lgplv3
    lppl            latex           latex project public licen[sc]e
    mit             expat           (?:mit )?expat licen[sc]e
    mit             licence         mit (?:style )?licence|licence mit
    mit             licensed        mit licensed
    mit-0           attribution     mit no attribution
    mpl             mozilla         mozilla public licen[sc]e
    mpl-1.1         mozilla         mozilla public licen[sc]e (?:mpl )?<v>1 1
    mpl-2.0         mozilla         mozilla public licen[sc]e (?:mpl )?<v>2 0
    mpl-2.0         mpl             mpl <v>2 0
    ms-pl           microsoft       microsoft public licen[sc]e
    ms-rl           microsoft       microsoft reciprocal licen[sc]e
    mulanpsl-2.0    mulan           mulan (?:permissive software licen[sc]e|psl) <v>2
    ncsa            ncsa            (?:university of illinois )?ncsa open source licen[sc]e
    odbl-1.0        database        open database licen[sc]e
    odbl-1.0        odbl            odbl(?: <v>1 0)?
    odc-by-1.0      commons         open data commons attribution licen[sc]e
    ofl-1.1         font            (?:sil )?open font licen[sc]e(?: <v>1 1)?
    ogl-uk-3.0      government      open government licen[sc]e <v>3 0
    openldap        openldap        openldap public licen[sc]e
    openrail        openrail        (?:creativeml |bigscience |bigcode )?openrail(?: m)?
    openssl         openssl         openssl licen[sc]e
    osl-3.0         open            open software licen[sc]e (?:osl )?<v>3 0
    pddl-1.0        dedication      public domain dedication and licen[sc]e
    php-3.01        php             php licen[sc]e <v>3 01
    polyform-nc     polyform        polyform noncommercial licen[sc]e
    postgresql      postgresql      postgresql licen[sc]e
    psf-2.0         python          python software foundation licen[sc]e
    qpl-1.0         q               q public licen[sc]e
    ruby            ruby            ruby licen[sc]e
    sleepycat       sleepycat       sleepycat (?:public )?licen[sc]e
    sspl-1.0        server          server side public licen[sc]e
    unicode         unicode         unicode (?:inc )?licen[sc]e(?: agreement| v3)
    unlicense       unlicense       the unlicense
    upl-1.0         permissive      universal permissive licen[sc]e
    vim             vim             vim licen[sc]e
    w3c             w3c             w3c software (?:and document )?(?:notice and )?licen[sc]e
    wtfpl           wtfpl           wtfpl
    x11             x11             (?:mit )?x11 licen[sc]e
    zlib            zlib            zlib (?:libpng )?licen[sc]e
    zpl             zope            zope public licen[sc]e
    """,
)

# URLs of licence texts.
URL_RULES = _parse_rules(
    0.7,
    """
    agpl-3.0        gnu             gnu org licenses agpl(?: 3 0)?
    apache-2.0      apache          apache org licenses license 2 0
    bsd-2-clause    opensource      opensource org licenses? bsd 2 clause
    bsd-3-clause    opensource      opensource org licenses? bsd 3 clause
    bsl-1.0         boost           boost org license 1 0
    cc-by           creativecommons creativecommons org licenses by [1-4] [05]
    cc-by-nc        creativecommons creativecommons org licenses by nc [1-4] [05]
    cc-by-nc-nd     creativecommons creativecommons org licenses by nc nd [1-4] [05]
    cc-by-nc-sa     creativecommons creativecommons org licenses by nc sa [1-4] [05]
    cc-by-nd        creativecommons creativecommons org licenses by nd [1-4] [05]
    cc-by-sa        creativecommons creativecommons org licenses by sa [1-4] [05]
    cc0-1.0         creativecommons creativecommons org publicdomain zero 1 0
    epl-1.0         eclipse         eclipse org legal epl v10
    epl-2.0         eclipse         eclipse org legal epl (?:2 0|v20)
    gfdl            gnu             gnu org (?:licenses|copyleft) fdl
    gpl-2.0         gnu             gnu org licenses (?:old licenses )?gpl 2 0
    gpl-3.0         gnu             gnu org licenses gpl 3 0
    isc             opensource      opensource org licenses? isc
    lgpl-2.1        gnu             gnu org licenses (?:old licenses )?lgpl 2 1
    lgpl-3.0        gnu             gnu org licenses lgpl 3 0
    mit             opensource      opensource org licenses? mit(?: license)?
    mpl-2.0         mozilla         mozilla org (?:en us )?mpl 2 0
    odbl-1.0        opendatacommons opendatacommons org licenses odbl(?: 1 0)?
    ofl-1.1         sil             scripts sil org ofl
    public-domain   creativecommons creativecommons org publicdomain mark 1 0
    unlicense       unlicense       unlicense org
    """,
)

# Notices that grant a licence or reserve rights.
NOTICE_RULES = _parse_rules(
    0.9,
    """
    agpl            affero          under the terms of the gnu affero general public license as published
    agpl-3.0        affero          <under>gnu affero general public licen[sc]e <v>3(?: 0)?
    apache-2.0      apache          <under>apache (?:licen[sc]e )?<v>2(?: 0)?
    apache-2.0      asf             the asf licenses this file to you under the apache license version 2 0
    artistic-1.0    perl            under the same terms as perl itself
    bsd             bsd             governed by a bsd style license that can be found in the license file
    bsd-2-clause    bsd             <under>(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: licen[sc]e)?
    bsd-3-clause    bsd             <under>(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)(?: licen[sc]e)?
    bsl-1.0         boost           <under>boost software licen[sc]e(?: <v>1 0)?
    cc-by           cc              <under>cc by(?! (?:nc|nd|sa|[1-4])(?![^ ]))
    cc-by-3.0       cc              <under>cc by 3 0
    cc-by-4.0       cc              <under>cc by 4 0
    cc-by-nc        cc              <under>cc by nc(?! (?:nd|sa)(?![^ ]))(?: [1-4] [05])?
    cc-by-nc-nd     cc              <under>cc by nc nd(?: [1-4] [05])?
    cc-by-nc-sa     cc              <under>cc by nc sa(?: [1-4] [05])?
    cc-by-nd        cc              <under>cc by nd(?: [1-4] [05])?
    cc-by-sa        cc              <under>cc by sa(?: [1-4] [05])?
    cc0-1.0         waived          waived all copyright and related or neighbou?ring rights
    cddl            distribution    subject to the terms of the common development and distribution license
    epl-1.0         eclipse         <under>eclipse public licen[sc]e <v>1 0
    epl-2.0         eclipse         <under>eclipse public licen[sc]e <v>2 0
    eupl-1.2        eupl            <under>eupl <v>1 2
    gfdl            invariant       with no invariant sections no front cover texts and no back cover texts
    gpl             gnu             <under>gnu (?:general public licen[sc]e|gpl)(?! <v>[123](?![^ ])| as published)
    gpl-2.0         gnu             <under>gnu (?:general public licen[sc]e|gpl) <v>2(?: 0)?
    gpl-2.0         gnu             gnu general public license as published by (?:[a-z]+ ){4,5}version 2
    gpl-3.0         gnu             <under>gnu (?:general public licen[sc]e|gpl) <v>3(?: 0)?
    gpl-3.0         gnu             gnu general public license as published by (?:[a-z]+ ){4,5}version 3
    isc             isc             <under>isc licen[sc]e
    lgpl-2.1        lesser          gnu lesser general public license as published by (?:[a-z]+ ){4,5}version 2 1
    lgpl-3.0        lesser          gnu lesser general public license as published by (?:[a-z]+ ){4,5}version 3
    mit             under           <under>mit licen[sc]e
    mit             governed        governed by an? mit style license
    mpl-1.1         mozilla         subject to the mozilla public license version 1 1
    mpl-2.0         mozilla         subject to the terms of the mozilla public license <v>2 0
    odbl-1.0        database        <under>open database licen[sc]e
    ofl-1.1         font            font software is licensed under the sil open font license(?: <v>1 1)?
    proprietary     reserved        all rights reserved
    proprietary     vorbehalten     alle rechte vorbehalten
    proprietary     droits          tous droits réservés
    proprietary     derechos        todos los derechos reservados
    proprietary     confidential    proprietary and confidential|confidential and proprietary
    proprietary     copying         unauthori[sz]ed copying of this file via any medium is strictly prohibited
    public-domain   domain          (?:released|placed|dedicated) (?:in|into|to) the public domain
    """,
)

# SPDX identifiers and excerpts from the licence text itself.
TEXT_RULES = _parse_rules(
    1.0,
    """
    0bsd            spdx            spdx license identifier 0bsd
    agpl-3.0        spdx            spdx license identifier agpl 3 0
    apache-2.0      spdx            spdx license identifier apache 2 0
    bsd-2-clause    spdx            spdx license identifier bsd 2 clause
    bsd-3-clause    spdx            spdx license identifier bsd 3 clause
    bsl-1.0         spdx            spdx license identifier bsl 1 0
    cc-by-4.0       spdx            spdx license identifier cc by 4 0
    cc-by-sa        spdx            spdx license identifier cc by sa [34] 0
    cc0-1.0         spdx            spdx license identifier cc0 1 0
    epl-2.0         spdx            spdx license identifier epl 2 0
    gpl-2.0         spdx            spdx license identifier gpl 2 0
    gpl-3.0         spdx            spdx license identifier gpl 3 0
    isc             spdx            spdx license identifier isc
    lgpl-2.1        spdx            spdx license identifier lgpl 2 1
    lgpl-3.0        spdx            spdx license identifier lgpl 3 0
    mit             spdx            spdx license identifier mit
    mit-0           spdx            spdx license identifier mit 0
    mpl-2.0         spdx            spdx license identifier mpl 2 0
    unlicense       spdx            spdx license identifier unlicense
    zlib            spdx            spdx license identifier zlib
    agpl-3.0        affero          gnu affero general public license version 3 19 november 2007
    apache-2.0      apache          apache license version 2 0 january 2004
    apache-2.0      reproduction    terms and conditions for use reproduction and distribution
    artistic-1.0    semblance       copyright holder maintains some semblance of artistic control
    beerware        beer            you think this stuff is worth it you can buy me a beer in return
    bsd             redistribution  redistribution and use in source and binary forms with or without modification
    bsd-3-clause    endorse         be used to endorse or promote products derived from this software
    bsd-4-clause    advertising     all advertising materials mentioning features or use of this software
    bsl-1.0         executable      solely in the form of machine executable object code generated by a source
    epl             eclipse         accompanying program is provided under the terms of this eclipse public license
    gpl-2.0         gnu             gnu general public license version 2 june 1991
    gpl-3.0         gnu             gnu general public license version 3 29 june 2007
    isc             fee             distribute this software for any purpose with or without fee is hereby granted
    json            evil            the software shall be used for good not evil
    lgpl-2.1        lesser          gnu lesser general public license version 2 1 february 1999
    lgpl-3.0        lesser          gnu lesser general public license version 3 29 june 2007
    mit             hereby          permission is hereby granted free of charge to any person obtaining a copy of this
    mit             substantial     permission notice shall be included in all copies or substantial portions
    ofl-1.1         font            neither the font software nor any of its individual components
    openssl         openssl         includes software developed by the openssl project
    unlicense       unencumbered    free and unencumbered software released into the public domain
    zlib            misrepresented  the origin of this software must not be misrepresented
    """,
)

RULES = FAMILY_RULES + NAME_RULES + URL_RULES + NOTICE_RULES + TEXT_RULES
