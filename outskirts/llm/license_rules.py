"""Detection rules for the license scanner.

Each line holds a label, the keywords that prefilter the rule, and a regex pattern. Labels are lowercase
SPDX-style identifiers. Keywords are joined by `+`; each, or one of its `|`-separated alternatives, must be a
prefix of some word in the text. Patterns match whole words of the lowercased text, with each run of
punctuation replaced by one space: "v2.0" becomes `v2 0`. Names in angle brackets are placeholders for
the `_PATTERN_FRAGMENTS` below, and an indented line continues the previous one.
"""

import re
from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A detection rule. A rule without a `label` marks a false positive, and a `pinned` rule is never suppressed.

    If the pattern has a named group, which starts with a space, only the words in that group count as the match.
    """

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    kind: str
    priority: int
    confidence: float
    pinned: bool = False


_PATTERN_FRAGMENTS = {
    "licence": "licen[cs]e",
    "v": "(?:version |ver |v ?)?",
    "under": "(?:licen[cs]ed|released|distributed|published|available|provided) under (?:the terms of )?(?:the |an? )?",
    "fsf": "(?:as published by the free software foundation )?(?:either )?",
    "later": " (?:of the licen[cs]e )?or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "cc": "(?:cc by|creative commons (?:attribution|by))",
    "nc": "(?:nc|non ?commercial)",
    "sa": "(?:sa|share ?alike)",
    "nd": "(?:nd|no ?deriv(?:s|atives|ative works))",
    "gap": "(?:[^ ]+ ){0,12}?",
}

_PHRASE_RULES = """
gpl                     gnu             gnu general public license
apache                  apache          apache license
cc-by                   cc              cc by
mit                     mit+license     mit license
"""

_FALSE_POSITIVE_RULES = """
-   not+under           not <under>(?:gnu )?(?:[al]?gpl(?:v[23])?|mit|bsd|apache|mpl|isc|general public)
-   longer+under        no longer <under>(?:gnu )?(?:[al]?gpl(?:v[23])?|mit|bsd|apache|mpl|isc|general public)
-   compat|incompat     (?:in)?compatible with (?:the )?(?:gnu )?(?:[al]?gpl(?:v[23])?|mit|bsd|apache|mpl)
-   compatible          [al]?gpl(?:v[23])? compatible
-   domain+not          not (?:yet )?(?:released |placed |put )?in(?:to)? the public domain
-   cc                  cc by (?:e ?mail|mail|fax|post|default|mistake)
-   carburant           carburant gpl
"""

_SPDX_ID_RULES = """
0bsd                    spdx+0bsd       0bsd
agpl-3.0                spdx+agpl       agpl 3 0(?: only)?
agpl-3.0-or-later       spdx+agpl       agpl 3 0 or later
apache-2.0              spdx+apache     apache 2 0
artistic-2.0            spdx+artistic   artistic 2 0
bsd-2-clause            spdx+bsd        bsd 2 clause
bsd-3-clause            spdx+bsd        bsd 3 clause
bsl-1.0                 spdx+bsl        bsl 1 0
cc0-1.0                 spdx+cc0        cc0 1 0
curl                    spdx+curl       curl
gpl-2.0                 spdx+gpl        gpl 2 0(?: only)?
gpl-2.0-or-later        spdx+gpl        gpl 2 0 or later
gpl-3.0                 spdx+gpl        gpl 3 0(?: only)?
gpl-3.0-or-later        spdx+gpl        gpl 3 0 or later
isc                     spdx+isc        isc
lgpl-2.1                spdx+lgpl       lgpl 2 1(?: only)?
lgpl-2.1-or-later       spdx+lgpl       lgpl 2 1 or later
lgpl-3.0                spdx+lgpl       lgpl 3 0(?: only)?
lgpl-3.0-or-later       spdx+lgpl       lgpl 3 0 or later
mit                     spdx+mit        mit
mit-0                   spdx+mit        mit 0
mpl-2.0                 spdx+mpl        mpl 2 0
ncsa                    spdx+ncsa       ncsa
openssl                 spdx+openssl    openssl
postgresql              spdx+postgresql postgresql
python-2.0              spdx+python     python 2 0
unlicense               spdx+unlicense  unlicense
x11                     spdx+x11        x11
zlib                    spdx+zlib       zlib
"""

# Exception identifiers that may follow "with" in an SPDX expression.
_SPDX_EXCEPTION_RULES = """
classpath-exception-2.0 spdx+classpath  classpath exception 2 0
gcc-exception-3.1       spdx+gcc        gcc exception 3 1
linux-syscall-note      spdx+syscall    linux syscall note
llvm-exception          spdx+llvm       llvm exception
"""

# Wording unique to a license's full text or its standard header.
_LICENSE_TEXT_RULES = """
mit                     hereby+charge           permission is hereby granted free of charge to any person obtaining a
                                                copy of this software
mit                     substantial             this permission notice shall be included in all copies or substantial
                                                portions of the software
bsl-1.0                 organization+charge     permission is hereby granted free of charge to any person or
                                                organization obtaining a copy of the software
ofl-1.1                 font+charge             permission is hereby granted free of charge to any person obtaining a
                                                copy of the font software
unicode                 unicode+charge          permission is hereby granted free of charge to any person obtaining a
                                                copy of the unicode data files
isc                     fee+hereby              distribute this software for any purpose with or without fee is hereby
                                                granted provided that the above copyright notice
0bsd                    fee+hereby              distribute this software for any purpose with or without fee is hereby
                                                granted the software is provided
hpnd                    fee+documentation       distribute this software and its documentation for any purpose and
                                                without fee is hereby granted
bsd                     redistribution          redistribution and use in source and binary forms with or without
                                                modification are permitted
bsd-3-clause            endorse                 neither the names? of <gap>may be used to endorse or promote products
                                                derived from this software
bsd-4-clause            advertising             all advertising materials mentioning features or use of this software
                                                must display
bsd-3-clause-clear      patent+implied          no express or implied licenses to any party s patent rights are granted
                                                by this license
apache-2.0              compliance+apache       apache license version 2 0 the license you may not use this file except
                                                in compliance with the license
apache-2.0              asf                     licensed to the apache software foundation asf under one or more
                                                contributor license agreements
apache-1.1              apache+developed        this product includes software developed by the apache software
                                                foundation
mpl-2.0                 mozilla+subject         this source code form is subject to the terms of the mozilla public
                                                license v 2 0
mpl-1.1                 mozilla+subject         the contents of this file are subject to the mozilla public license
                                                version 1 1
cddl                    subject+development     the contents of this file are subject to the terms of the common
                                                development and distribution license
gpl-3.0                 copyleft                the gnu general public license is a free copyleft license for software
                                                and other kinds of works
gpl-2.0                 contrast+guarantee      by contrast the gnu general public license is intended to guarantee your
                                                freedom to share and change free software
agpl-3.0                cooperation             specifically designed to ensure cooperation with the community in the
                                                case of network server software
lgpl-3.0                incorporates            lesser general public license incorporates the terms and conditions of
                                                version 3 of the gnu general public license
lgpl-2.1                designated              the lesser general public license applies to some specially designated
                                                software packages
gfdl                    invariant               with no invariant sections no front cover texts and no back cover texts
unlicense               unencumbered            this is free and unencumbered software released into the public domain
zlib                    misrepresented          the origin of this software must not be misrepresented
json                    evil                    the software shall be used for good not evil
beerware                beer                    you can buy me a beer in return
cc0-1.0                 waived                  (?:has|have) waived all copyright and related or neighbou?ring rights
fsfap                   royalty                 copying and distribution of this file with or without modification are
                                                permitted in any medium without royalty
fsful                   unlimited               the free software foundation gives unlimited permission to copy
openssl                 openssl+developed       this product includes software developed by the openssl project
postgresql              fee+agreement           for any purpose without fee and without a written agreement is hereby
                                                granted
artistic-1.0-perl       perl                    under the same terms as (?:perl itself|the perl 5 programming language
                                                system itself)
artistic-1.0            semblance               the copyright holder maintains some semblance of artistic control
blessing                blessing                in place of a legal notice here is a blessing
ms-pl                   governs                 this license governs use of the accompanying software
ijg                     jpeg                    based in part on the work of the independent jpeg group
x11                     consortium              the name of the x consortium shall not be used in advertising
commons-clause          sell+grant              the license does not grant to you the right to sell the software
elastic-2.0             hosted+managed          you may not provide the software to third parties as a hosted or managed
                                                service
proprietary             reproduced              no part of this (?:publication|book|work|document|website) may be
                                                reproduced
proprietary             unauthori+prohibited    unauthori[sz]ed (?:copying|reproduction|distribution) <gap>is
                                                (?:strictly )?prohibited
"""

_URL_RULES = """
apache-2.0              apache+org          apache org licenses license 2 0
mit                     opensource          opensource org licenses? mit
mit                     mit+org             mit license org
bsd-2-clause            opensource          opensource org licenses? bsd 2 clause
bsd-3-clause            opensource          opensource org licenses? bsd 3 clause
isc                     opensource          opensource org licenses? isc
gpl-2.0                 gnu+org             gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0                 gnu+org             gnu org licenses gpl 3 0
lgpl-2.1                gnu+org             gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0                gnu+org             gnu org licenses lgpl 3 0
agpl-3.0                gnu+org             gnu org licenses agpl(?: 3 0)?
gfdl                    gnu+org             gnu org (?:licenses|copyleft) fdl
mpl-2.0                 mozilla+org         mozilla org (?:en us )?mpl 2 0
epl-1.0                 eclipse+org         eclipse org legal epl v10
epl-2.0                 eclipse+org         eclipse org legal epl (?:2 0|v20)
bsl-1.0                 boost+org           boost org license 1 0
cc-by-2.0               creativecommons     creativecommons org licenses by 2 0
cc-by-3.0               creativecommons     creativecommons org licenses by 3 0
cc-by-4.0               creativecommons     creativecommons org licenses by 4 0
cc-by-sa                creativecommons     creativecommons org licenses by sa
cc-by-sa-3.0            creativecommons     creativecommons org licenses by sa 3 0
cc-by-sa-4.0            creativecommons     creativecommons org licenses by sa 4 0
cc-by-nc                creativecommons     creativecommons org licenses by nc
cc-by-nc-4.0            creativecommons     creativecommons org licenses by nc 4 0
cc-by-nd                creativecommons     creativecommons org licenses by nd
cc-by-nd-4.0            creativecommons     creativecommons org licenses by nd 4 0
cc-by-nc-sa             creativecommons     creativecommons org licenses by nc sa
cc-by-nc-sa-4.0         creativecommons     creativecommons org licenses by nc sa 4 0
cc-by-nc-nd             creativecommons     creativecommons org licenses by nc nd
cc-by-nc-nd-4.0         creativecommons     creativecommons org licenses by nc nd 4 0
cc0-1.0                 creativecommons     creativecommons org publicdomain zero
cc-pdm-1.0              creativecommons     creativecommons org publicdomain mark
odbl-1.0                opendatacommons     opendatacommons org licenses odbl
odc-by-1.0              opendatacommons     opendatacommons org licenses by
pddl-1.0                opendatacommons     opendatacommons org licenses pddl
ofl-1.1                 sil+org             scripts sil org ofl
unlicense               unlicense+org       unlicense org
wtfpl                   wtfpl+net           wtfpl net
"""

# License names. The longest match wins, so a versioned name suppresses the unversioned one.
_LICENSE_NAME_RULES = """
gpl                     general             (?:gnu )?general public <licence>
gpl-1.0                 general             (?:gnu )?general public <licence> <fsf><v>1(?: 0)?
gpl-2.0                 general             (?:gnu )?general public <licence> (?:gpl )?<fsf><v>2(?: 0)?
gpl-2.0-or-later        general             (?:gnu )?general public <licence> (?:gpl )?<fsf><v>2(?: 0)?<later>
gpl-3.0                 general             (?:gnu )?general public <licence> (?:gpl )?<fsf><v>3(?: 0)?
gpl-3.0-or-later        general             (?:gnu )?general public <licence> (?:gpl )?<fsf><v>3(?: 0)?<later>
gpl-2.0                 gpl                 gpl ?<v>2(?: 0)?
gpl-2.0-or-later        gpl                 gpl ?<v>2(?: 0)?<later>
gpl-3.0                 gpl                 gpl ?<v>3(?: 0)?
gpl-3.0-or-later        gpl                 gpl ?<v>3(?: 0)?<later>
gpl                     publique            licence publique générale(?: gnu)?
gpl                     licencia            licencia pública general(?: de gnu)?
lgpl                    general             (?:gnu )?(?:lesser|library) general public <licence>
lgpl-2.0                library+general     (?:gnu )?library general public <licence> <fsf><v>2(?: 0)?
lgpl-2.1                lesser              (?:gnu )?lesser general public <licence> (?:lgpl )?<fsf><v>2 1
lgpl-2.1-or-later       lesser              (?:gnu )?lesser general public <licence> (?:lgpl )?<fsf><v>2 1<later>
lgpl-3.0                lesser              (?:gnu )?lesser general public <licence> (?:lgpl )?<fsf><v>3(?: 0)?
lgpl-3.0-or-later       lesser              (?:gnu )?lesser general public <licence> (?:lgpl )?<fsf><v>3(?: 0)?<later>
lgpl-2.1                lgpl                lgpl ?<v>2 1
lgpl-3.0                lgpl                lgpl ?<v>3(?: 0)?
agpl                    affero              (?:gnu )?affero (?:general public <licence>|gpl)
agpl-3.0                affero              (?:gnu )?affero (?:general public <licence>|gpl) <fsf><v>3(?: 0)?
agpl-3.0-or-later       affero              (?:gnu )?affero (?:general public <licence>|gpl) <fsf><v>3(?: 0)?<later>
agpl-3.0                agpl                agpl ?<v>3(?: 0)?
gfdl                    documentation       gnu free documentation <licence>
gfdl-1.2                documentation       gnu free documentation <licence> <v>1 2
gfdl-1.3                documentation       gnu free documentation <licence> <v>1 3
gfdl                    dokumentation       gnu lizenz für freie dokumentation
classpath-exception-2.0 classpath           classpath exception
gcc-exception-3.1       gcc                 gcc runtime library exception
llvm-exception          llvm                llvm exceptions?
apache                  apache              apache (?:software )?<licence>
apache-1.0              apache              apache (?:software )?<licence> <v>1 0
apache-1.1              apache              apache (?:software )?<licence> <v>1 1
apache-2.0              apache              apache (?:software )?<licence> <v>2(?: 0)?
apache-2.0              apache              apache ?<v>2(?: 0)? <licence>d?
apache-2.0              apache+under        <under>apache ?<v>2(?: 0)?(?: <licence>)?
mit                     mit+licen           mit <licence>d?
mit                     mit+lizenz          mit lizenz veröffentlicht
mit                     mit+licen           (?:sous licence|bajo (?:la )?licencia) mit
mit                     expat               expat <licence>
mit-0                   mit+attribution     mit no attribution(?: <licence>)?
x11                     x11                 (?:mit )?x11 <licence>
isc                     isc+licen           isc <licence>d?
bsd                     bsd                 bsd (?:style )?<licence>d?
0bsd                    bsd                 (?:bsd zero clause|zero clause bsd)(?: <licence>)?
bsd-2-clause            bsd                 (?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: <licence>)?
bsd-2-clause            freebsd             freebsd <licence>
bsd-2-clause-patent     bsd+patent          bsd (?:2 clause )?(?:plus )?patent(?: <licence>)?
bsd-3-clause            bsd                 (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: <licence>)?
bsd-3-clause            bsd                 (?:new|revised|modified) bsd <licence>
bsd-4-clause            bsd                 (?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: <licence>)?
mpl                     mozilla             mozilla public <licence>
mpl-1.1                 mozilla             mozilla public <licence> <v>1 1
mpl-2.0                 mozilla             mozilla public <licence> <v>2(?: 0)?
mpl-1.1                 mpl                 mpl ?<v>1 1
mpl-2.0                 mpl                 mpl ?<v>2(?: 0)?
epl                     eclipse             eclipse public <licence>
epl-1.0                 eclipse             eclipse public <licence> <v>1 0
epl-2.0                 eclipse             eclipse public <licence> <v>2 0
epl-1.0                 epl                 epl <v>1 0
epl-2.0                 epl                 epl <v>2 0
bsd-3-clause            eclipse             eclipse distribution <licence>
cpl-1.0                 common+public       common public <licence>
ipl-1.0                 ibm                 ibm public <licence>
cddl                    common+development  common development and distribution <licence>
cddl-1.0                cddl                cddl <v>1 0
cddl-1.1                cddl                cddl <v>1 1
eupl                    european            european union public <licence>
eupl-1.1                eupl                eupl <v>1 1
eupl-1.2                eupl                eupl <v>1 2
cecill-2.1              cecill              cecill <v>2 1
cecill-b                cecill              cecill b
cecill-c                cecill              cecill c
artistic-1.0            artistic            artistic <licence>(?: <v>1 0)?
artistic-2.0            artistic            artistic <licence> <v>2(?: 0)?
afl                     academic            academic free <licence>
osl                     open+software       open software <licence>
apsl                    apple               apple public source <licence>
bsl-1.0                 boost               boost software <licence>
zlib                    zlib                zlib (?:libpng )?<licence>
libpng                  libpng              libpng <licence>
ms-pl                   microsoft           microsoft public <licence>
ms-rl                   microsoft           microsoft reciprocal <licence>
ncsa                    ncsa                (?:university of illinois )?ncsa open source <licence>
postgresql              postgresql          postgresql <licence>
python-2.0              python              python software foundation <licence>
php-3.01                php                 php <licence>(?: <v>3 01)?
ruby                    ruby                ruby (?:s )?<licence>
vim                     vim                 vim <licence>
openssl                 openssl             openssl <licence>
oldap-2.8               openldap            openldap public <licence>
zpl                     zope                zope public <licence>
lppl                    latex               latex project public <licence>
qpl-1.0                 public+licen        q public <licence>
npl                     netscape            netscape public <licence>
spl-1.0                 sun+public          sun public <licence>
cpal-1.0                common+attribution  common public attribution <licence>
ecl-2.0                 educational         educational community <licence>
upl-1.0                 universal           universal permissive <licence>
nasa-1.3                nasa                nasa open source agreement
mulanpsl-2.0            mulan               mulan (?:permissive software <licence>|psl)
blueoak-1.0.0           oak                 blue oak model <licence>
ftl                     freetype            freetype (?:project )?<licence>
sleepycat               sleepycat           sleepycat (?:public )?<licence>
w3c                     w3c                 w3c (?:software|document) (?:and document )?(?:notice and )?<licence>
ofl-1.1                 font                (?:sil )?open font <licence>
ubuntu-font-1.0         ubuntu              ubuntu font <licence>
unlicense               unlicense           the unlicense
beerware                beer                beer ?ware <licence>
hippocratic             hippocratic         hippocratic <licence>
sspl-1.0                server+side         server side public <licence>
busl-1.1                business            business source <licence>
elastic-2.0             elastic             elastic <licence>(?: <v>2 0)?
commons-clause          commons+clause      commons clause
polyform-noncommercial  polyform            polyform non ?commercial
polyform-small-business polyform            polyform small business
openrail                open+licen          (?:creativeml |bigscience )?open ?rail(?: m)? <licence>
cc-by                   creative            creative commons attribution
cc-by-2.0               cc|creative         <cc> <v>2 0
cc-by-2.5               cc|creative         <cc> <v>2 5
cc-by-3.0               cc|creative         <cc> <v>3 0
cc-by-4.0               cc|creative         <cc> <v>4 0
cc-by-sa                cc|creative         <cc> <sa>
cc-by-sa-2.0            cc|creative         <cc> <sa> <v>2 0
cc-by-sa-3.0            cc|creative         <cc> <sa> <v>3 0
cc-by-sa-4.0            cc|creative         <cc> <sa> <v>4 0
cc-by-nc                cc|creative         <cc> <nc>
cc-by-nc-3.0            cc|creative         <cc> <nc> <v>3 0
cc-by-nc-4.0            cc|creative         <cc> <nc> <v>4 0
cc-by-nd                cc|creative         <cc> <nd>
cc-by-nd-3.0            cc|creative         <cc> <nd> <v>3 0
cc-by-nd-4.0            cc|creative         <cc> <nd> <v>4 0
cc-by-nc-sa             cc|creative         <cc> <nc> <sa>
cc-by-nc-sa-3.0         cc|creative         <cc> <nc> <sa> <v>3 0
cc-by-nc-sa-4.0         cc|creative         <cc> <nc> <sa> <v>4 0
cc-by-nc-nd             cc|creative         <cc> <nc> <nd>
cc-by-nc-nd-3.0         cc|creative         <cc> <nc> <nd> <v>3 0
cc-by-nc-nd-4.0         cc|creative         <cc> <nc> <nd> <v>4 0
cc-by                   namensnennung       creative commons namensnennung
cc-by-sa                namensnennung       (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc                namensnennung       (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-sa                partage             (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-nc                commerciale         (?:creative commons )?attribution pas d[ ’]utilisation commerciale
cc-by-sa                compartir           (?:atribución|reconocimiento) compartir ?igual
cc-by-nc                atribución          atribución no ?comercial
cc0-1.0                 cc0                 cc0(?: 1 0)?
cc0-1.0                 zero                (?:cc|creative commons) zero
cc-pdm-1.0              domain+mark         public domain mark
odbl-1.0                database            open (?:data commons open )?database <licence>
odc-by-1.0              data+commons        open data commons attribution <licence>
pddl-1.0                dedication          public domain dedication (?:and )?<licence>
cdla-permissive         community           community data license agreement permissive
cdla-sharing            community           community data license agreement sharing
ogl                     government          open government <licence>
etalab-2.0              ouverte             licence ouverte(?: <v>2 0)?
dl-de-by-2.0            datenlizenz         datenlizenz deutschland namensnennung
dl-de-zero-2.0          datenlizenz         datenlizenz deutschland zero
nlod                    norwegian           norwegian <licence> for open government data
lal                     libre               licence art libre
lal                     free+art            free art <licence>
public-domain           domain              (?:released|placed|put|dedicated) (?:in|into|to) the public domain
"""

# Abbreviations and informal wording that suggest license terms without naming a specific license.
_MENTION_RULES = """
gpl                     gpl                 (?:gnu )?gpl
lgpl                    lgpl                (?:gnu )?lgpl
agpl                    agpl                (?:gnu )?agpl
gfdl                    gfdl                gfdl
cddl                    cddl                cddl
eupl                    eupl                eupl
cecill                  cecill              cecill
odbl-1.0                odbl                odbl
sspl-1.0                sspl                sspl
wtfpl                   wtfpl               wtfpl
mit                     mit+under           <under>mit
mit                     mit+licen           <licence> mit
bsd                     bsd+under           <under>bsd
isc                     isc+under           <under>isc
creative-commons        creative            creative commons
public-domain           domain              (?:is|are) in the public domain
public-domain           gemeinfrei          gemeinfrei
public-domain           domaine             dans le domaine public
public-domain           dominio             (?:de|en el) dominio público
proprietary             reserved            all rights reserved
proprietary             vorbehalten         alle rechte vorbehalten
proprietary             droits              tous (?:les )?droits réservés
proprietary             derechos            todos los derechos reservados
proprietary             diritti             tutti i diritti (?:sono )?riservati
proprietary             direitos            todos os direitos reservados
proprietary             voorbehouden        alle rechten voorbehouden
proprietary             proprietary         proprietary and confidential|confidential and proprietary
non-commercial          use+only            for (?:personal (?:and )?)?non ?commercial use only
research-only           research+only       for (?:academic |non ?commercial )?research (?:use|purposes) only
no-ai-training          train+not           (?:may|must) not be used (?:to train|for training) (?:ai|artificial
                                            intelligence|machine learning)
"""


def _rules(
    table: str, kind: str, priority: int, confidence: float, pinned: bool = False
) -> list[LicenseRule]:
    rules = []
    for line in re.sub(r"\n +", " ", table).strip().splitlines():
        raw_label, keywords, template = line.split(maxsplit=2)
        pattern = re.sub(
            "<([a-z]+)>", lambda match: _PATTERN_FRAGMENTS[match[1]], template
        )
        label = None if raw_label == "-" else raw_label
        rules.append(
            LicenseRule(
                label,
                tuple(keywords.split("+")),
                pattern,
                kind,
                priority,
                confidence,
                pinned,
            )
        )
    return rules


def _build_spdx_expression_rules() -> list[LicenseRule]:
    """Build rules matching each identifier as the first term of an SPDX expression, and after "or", "and" or "with"."""
    id_rules = _rules(_SPDX_ID_RULES, "identifier", priority=5, confidence=0.99)
    term_rules = id_rules + _rules(
        _SPDX_EXCEPTION_RULES, "identifier", priority=5, confidence=0.99
    )
    # One generic pattern covers preceding terms with a version. Alternatives are disjoint to avoid redundant backtracking.
    versioned_pattern = "[0-9a-z]+ [0-9] [0-9](?: only| or later)?"
    other_patterns = [
        rule.pattern
        for rule in term_rules
        if not re.match(versioned_pattern, rule.pattern)
    ]
    tag = "spdx license identifier"
    preceding_terms = (
        f"(?: (?:{'|'.join([versioned_pattern, *other_patterns])}) (?:or|and|with))+?"
    )
    return [
        *(rule._replace(pattern=f"{tag} {rule.pattern}") for rule in id_rules),
        *(
            rule._replace(pattern=f"{tag}{preceding_terms}(?P<term> {rule.pattern})")
            for rule in term_rules
        ),
    ]


PHRASE_KIND = "phrase"
RULES = (
    *_rules(_PHRASE_RULES, PHRASE_KIND, priority=0, confidence=0.5, pinned=True),
    *_rules(_FALSE_POSITIVE_RULES, "false friend", priority=6, confidence=0.0),
    *_build_spdx_expression_rules(),
    *_rules(_LICENSE_TEXT_RULES, "text", priority=4, confidence=0.95),
    *_rules(_URL_RULES, "link", priority=3, confidence=0.9),
    *_rules(_LICENSE_NAME_RULES, "name", priority=2, confidence=0.8),
    *_rules(_MENTION_RULES, "mention", priority=1, confidence=0.5),
)
