"""Signatures of software, document and data licenses.

Each line has a label, the words that a text must have for the signature to be tried
(joined by ``+``), and a regular expression. Expressions see a text as its lower-case words
with single spaces between them, punctuation being white space, so ``GPL-2.0`` reads
``gpl 2 0``. ``{lic}`` stands for license in both spellings and numbers, ``{v}`` for an optional
word for version. Sections are in order of priority; in a section, earlier lines win.
"""

SIGNATURES = r"""
[notice]
apache-2.0 apache+licensed licensed under the apache {lic} {v}2(?: 0)?
apache-2.0 apache+limitations licensed under the apache {lic} .{{0,400}}?permissions and limitations under the {lic}
gpl-2.0-or-later redistribute redistribute it and or modify it under the terms of the gnu general public {lic} .{{0,120}}?{v}2 of the {lic} or at your option any later version
gpl-3.0-or-later redistribute redistribute it and or modify it under the terms of the gnu general public {lic} .{{0,120}}?{v}3 of the {lic} or at your option any later version
lgpl-2.1-or-later lesser+redistribute redistribute it and or modify it under the terms of the gnu lesser general public {lic} .{{0,120}}?{v}2 1 of the {lic} or at your option any later version
lgpl-3.0-or-later lesser+redistribute redistribute it and or modify it under the terms of the gnu lesser general public {lic} .{{0,120}}?{v}3 of the {lic} or at your option any later version
agpl-3.0-or-later affero+redistribute redistribute it and or modify it under the terms of the gnu affero general public {lic} .{{0,120}}?{v}3 of the {lic} or at your option any later version
gfdl documentation+copy permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation {lic}
mit hereby+granted permission is hereby granted free of charge to any person obtaining a copy of this software
mit warranty+merchantability the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability
isc hereby+granted permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd-3-clause redistribution+endorse redistribution and use in source and binary forms .{{0,1200}}?used to endorse or promote products
bsd-2-clause redistribution+binary redistribution and use in source and binary forms with or without modification are permitted
bsd-4-clause advertising+mentioning all advertising materials mentioning features or use of this software must display the following acknowledge?ment
mpl-2.0 mozilla+subject this source code form is subject to the terms of the mozilla public {lic} {v}2(?: 0)?
mpl-1.1 mozilla+subject contents of this file are subject to the mozilla public {lic} {v}1 1
epl-2.0 eclipse+accompanying accompanying materials are made available under the terms of the eclipse public {lic} {v}2(?: 0)?
epl-1.0 eclipse+accompanying accompanying materials are made available under the terms of the eclipse public {lic} {v}1(?: 0)?
cddl subject+distribution subject to the terms of the common development and distribution {lic}
boost-1.0 boost+distributed distributed under the boost software {lic} {v}1 0
zlib misrepresented+software origin of this software must not be misrepresented
unlicense unencumbered+domain this is free and unencumbered software released into the public domain
wtfpl fuck you just do what the fuck you want to
artistic-2.0 artistic+redistribute redistribute it and or modify it under the terms of the artistic {lic} 2(?: 0)?
perl perl+terms under the same terms as perl itself
python psf licensed to psf under a contributor agreement
openssl openssl+toolkit includes software developed by the openssl project for use in the openssl toolkit
ofl-1.1 font+licensed this font software is licensed under the sil open font {lic} {v}1 1
cc0-1.0 waived+copyright waived all copyright and related or neighbou?ring rights
cc-by-sa creative+licensed work is licensed under (?:a|the) creative commons attribution share ?alike (?:[0-9] [0-9] )?(?:\w+ ){{0,2}}{lic}
cc-by-nc-sa creative+licensed work is licensed under (?:a|the) creative commons attribution non ?commercial share ?alike (?:[0-9] [0-9] )?(?:\w+ ){{0,2}}{lic}
cc-by-nc-nd creative+licensed work is licensed under (?:a|the) creative commons attribution non ?commercial no ?deriv(?:ative)?s (?:[0-9] [0-9] )?(?:\w+ ){{0,2}}{lic}
cc-by-nc creative+licensed work is licensed under (?:a|the) creative commons attribution non ?commercial (?:[0-9] [0-9] )?(?:\w+ ){{0,2}}{lic}
cc-by-nd creative+licensed work is licensed under (?:a|the) creative commons attribution no ?deriv(?:ative)?s (?:[0-9] [0-9] )?(?:\w+ ){{0,2}}{lic}
cc-by creative+licensed work is licensed under (?:a|the) creative commons attribution (?:[0-9] [0-9] )?(?:\w+ ){{0,2}}{lic}
gpl gnu+licensed licensed under the (?:terms of the )?gnu general public {lic}
gpl gpl+licensed licensed under (?:the )?(?:gnu )?gpl
mit mit+licensed (?:released|licensed|distributed|available) under (?:the )?(?:terms of the )?mit {lic}
mit mit+released released under the mit {lic}
bsd bsd+licensed licensed under (?:the |a )?(?:\w+ ){{0,3}}bsd (?:style )?{lic}
cc-by-nc cc+licensed licensed under (?:a )?cc by nc(?: [0-9] [0-9])?
proprietary confidential+proprietary confidential and proprietary information of
proprietary reproduced+written no part of this (?:publication|book|work|document) may be reproduced .{{0,200}}?without (?:the )?(?:prior )?written permission
proprietary copying+prohibited unauthori[sz]ed copying of this (?:file|software|document) via any medium is strictly prohibited

[tag]
gpl-2.0-only gpl+only (?:gnu )?gpl 2 0 only
gpl-3.0-only gpl+only (?:gnu )?gpl 3 0 only
gpl-2.0-or-later gpl+later (?:gnu )?gpl 2 0 or later
gpl-3.0-or-later gpl+later (?:gnu )?gpl 3 0 or later
lgpl-2.1-only lgpl+only lgpl 2 1 only
lgpl-3.0-only lgpl+only lgpl 3 0 only
lgpl-2.1-or-later lgpl+later lgpl 2 1 or later
lgpl-3.0-or-later lgpl+later lgpl 3 0 or later
agpl-3.0-only agpl+only agpl 3 0 only
agpl-3.0-or-later agpl+later agpl 3 0 or later
gfdl-1.3 gfdl+1 gfdl 1 3(?: or later| only)?
gfdl-1.2 gfdl+1 gfdl 1 2(?: or later| only)?
apache-2.0 identifier+apache identifier apache 2 0
mit identifier+mit identifier mit
isc identifier+isc identifier isc
zlib identifier+zlib identifier zlib
0bsd 0bsd 0bsd
bsd-2-clause bsd+clause bsd 2 clause
bsd-3-clause bsd+clause bsd 3 clause
bsd-4-clause bsd+clause bsd 4 clause
bsl-1.0 bsl+1 bsl 1 0
busl-1.1 busl+1 busl 1 1
mpl-2.0 mpl+2 mpl 2 0
mpl-1.1 mpl+1 mpl 1 1
epl-2.0 epl+2 epl 2 0
epl-1.0 epl+1 epl 1 0
eupl-1.2 eupl+1 eupl 1 2
cddl-1.0 cddl+1 cddl 1 0
cddl-1.1 cddl+1 cddl 1 1
cecill-2.1 cecill+2 cecill 2 1
ofl-1.1 ofl+1 ofl 1 1
odbl-1.0 odbl+1 odbl 1 0
odc-by-1.0 odc+1 odc by 1 0
pddl-1.0 pddl+1 pddl 1 0
cdla-permissive cdla+permissive cdla permissive(?: [12] 0)?
cdla-sharing cdla+sharing cdla sharing(?: 1 0)?
ms-pl ms+pl ms pl
ms-rl ms+rl ms rl
sspl-1.0 sspl+1 sspl 1 0
wtfpl wtfpl wtfpl
blueoak-1.0.0 blueoak+1 blueoak 1 0 0
cc0-1.0 cc0 cc0(?: 1 0)?
cc-by-nc-sa cc+sa cc by nc sa(?: [0-9] [0-9])?
cc-by-nc-nd cc+nd cc by nc nd(?: [0-9] [0-9])?
cc-by-nc cc+nc cc by nc(?: [0-9] [0-9])?
cc-by-sa cc+sa cc by sa(?: [0-9] [0-9])?
cc-by-nd cc+nd cc by nd(?: [0-9] [0-9])?
cc-by cc+by cc by [0-9] [0-9]
cc-by-nc-sa creativecommons+sa creativecommons org licenses by nc sa [0-9] [0-9]
cc-by-nc-nd creativecommons+nd creativecommons org licenses by nc nd [0-9] [0-9]
cc-by-nc creativecommons+nc creativecommons org licenses by nc [0-9] [0-9]
cc-by-sa creativecommons+sa creativecommons org licenses by sa [0-9] [0-9]
cc-by-nd creativecommons+nd creativecommons org licenses by nd [0-9] [0-9]
cc-by creativecommons+by creativecommons org licenses by [0-9] [0-9]
cc0-1.0 creativecommons+zero creativecommons org publicdomain zero 1 0
public-domain creativecommons+mark creativecommons org publicdomain mark 1 0
apache-2.0 apache+licenses apache org licenses license 2 0
gpl-3.0 gnu+licenses gnu org licenses gpl 3 0
gpl-2.0 gnu+licenses gnu org licenses (?:old licenses )?gpl 2 0
lgpl gnu+licenses gnu org licenses lgpl(?: [23] [01])?
agpl-3.0 gnu+licenses gnu org licenses agpl(?: 3 0)?
gfdl gnu+licenses gnu org licenses fdl(?: 1 [123])?
mit opensource+mit opensource org licenses? mit
bsd-3-clause opensource+bsd opensource org licenses? bsd 3 clause
bsd-2-clause opensource+bsd opensource org licenses? bsd 2 clause
mpl-2.0 mozilla+mpl mozilla org mpl 2 0
unlicense unlicense+org unlicense org

[version]
apache-2.0 apache apache (?:software )?{lic} {v}2(?: 0)?
apache-1.1 apache apache (?:software )?{lic} {v}1 1
apache-1.0 apache apache (?:software )?{lic} {v}1 0
agpl-3.0 affero (?:gnu )?affero general public {lic} {v}3(?: 0)?
agpl-3.0 agplv3 (?:gnu )?agplv3
lgpl-3.0 lesser (?:gnu )?lesser general public {lic} {v}3(?: 0)?
lgpl-2.1 lesser (?:gnu )?lesser general public {lic} {v}2 1
lgpl-2.0 library (?:gnu )?library general public {lic} {v}2(?: 0)?
lgpl-3.0 lgplv3 (?:gnu )?lgplv3
lgpl-2.1 lgplv2 (?:gnu )?lgplv2(?: 1)?
gpl-3.0 gnu gnu general public {lic} {v}3(?: 0)?
gpl-2.0 gnu gnu general public {lic} {v}2(?: 0)?
gpl-1.0 gnu gnu general public {lic} {v}1(?: 0)?
gpl-3.0 gplv3 (?:gnu )?gplv3
gpl-2.0 gplv2 (?:gnu )?gplv2
gpl-3.0 gpl (?:gnu )?gpl {v}3(?: 0)?
gpl-2.0 gpl (?:gnu )?gpl {v}2(?: 0)?
gfdl-1.3 documentation gnu free documentation {lic} {v}1 3
gfdl-1.2 documentation gnu free documentation {lic} {v}1 2
gfdl-1.1 documentation gnu free documentation {lic} {v}1 1
mpl-2.0 mozilla mozilla public {lic} {v}2(?: 0)?
mpl-1.1 mozilla mozilla public {lic} {v}1 1
mpl-1.0 mozilla mozilla public {lic} {v}1 0
epl-2.0 eclipse eclipse public {lic} {v}2(?: 0)?
epl-1.0 eclipse eclipse public {lic} {v}1(?: 0)?
edl-1.0 eclipse eclipse distribution {lic} {v}1(?: 0)?
eupl-1.2 european european union public licen[sc]e {v}1 2
eupl-1.1 european european union public licen[sc]e {v}1 1
boost-1.0 boost boost software {lic} {v}1(?: 0)?
bsd-3-clause clause (?:3|three) clause bsd(?: {lic})?
bsd-2-clause clause (?:2|two) clause bsd(?: {lic})?
bsd-4-clause clause (?:4|four) clause bsd(?: {lic})?
bsd-3-clause bsd (?:new|modified|revised) bsd(?: {lic})?
bsd-2-clause bsd simplified bsd(?: {lic})?
bsd-2-clause freebsd freebsd {lic}
artistic-2.0 artistic artistic {lic} {v}2(?: 0)?
artistic-1.0 artistic artistic {lic} {v}1(?: 0)?
afl-3.0 academic academic free {lic} {v}3 0
osl-3.0 osl osl {v}3 0
osl-3.0 open+software open software {lic} {v}3 0
ofl-1.1 font sil open font {lic} {v}1 1
cddl-1.0 distribution+development common development and distribution {lic} {v}1 0
cddl-1.1 distribution+development common development and distribution {lic} {v}1 1
cpl-1.0 common+public common public {lic} {v}1(?: 0)?
ibm-1.0 ibm ibm public {lic} {v}1(?: 0)?
zpl-2.1 zope zope public {lic} {v}2 1
php-3.01 php php {lic} {v}3(?: 01)?
python-2.0 python python software foundation {lic} {v}2(?: 0)?
cecill-2.1 cecill cecill (?:free software {lic} agreement )?{v}2 1
mulan-2.0 mulan mulan (?:psl|permissive software {lic}) {v}2(?: 0)?
sspl-1.0 server+side server side public {lic} {v}1(?: 0)?
busl-1.1 business+source business source {lic} {v}1 1
elastic-2.0 elastic elastic {lic} {v}2(?: 0)?
llama-2 llama llama 2 community {lic}
llama-3 llama llama 3(?: [0-9])? community {lic}
openrail openrail (?:\w+ )?openrail(?: m| s)?(?: {lic})?
odbl-1.0 database open (?:data commons open )?database {lic} {v}1 0
ogl-3.0 government open government {lic} {v}3(?: 0)?
ogl-2.0 government open government {lic} {v}2(?: 0)?

[name]
apache apache apache (?:software )?{lic}
agpl affero (?:gnu )?affero general public {lic}
agpl agpl (?:gnu )?agpl
lgpl lesser (?:gnu )?lesser general public {lic}
lgpl lgpl (?:gnu )?lgpl
gpl gnu gnu general public {lic}
gpl gnu+public gnu public {lic}
gpl gpl (?:gnu )?gpl
gfdl documentation (?:gnu )?free documentation {lic}
mit mit (?:the )?mit (?:x11 )?{lic}
x11 x11 x11 {lic}
isc isc isc {lic}
zlib zlib zlib(?: libpng)? {lic}
libpng libpng libpng {lic}
bsd bsd bsd (?:style )?{lic}
mpl mozilla mozilla public {lic}
epl eclipse eclipse public {lic}
eupl eupl eupl
boost boost boost software {lic}
artistic artistic artistic {lic}
afl academic academic free {lic}
ofl font open font {lic}
cddl cddl cddl
unlicense unlicense (?:the )?unlicense
postgresql postgresql postgresql {lic}
openssl openssl openssl {lic}
ruby ruby ruby {lic}
vim vim vim {lic}
curl curl curl {lic}
json json json {lic}
ncsa ncsa (?:university of illinois )?ncsa(?: open source)? {lic}
ms-pl microsoft microsoft public {lic}
ms-rl microsoft microsoft reciprocal {lic}
apsl apple apple public source {lic}
sspl server+side server side public {lic}
busl business+source business source {lic}
commons-clause commons+clause commons clause {lic}
cc0-1.0 creative+zero creative commons zero(?: 1 0)?(?: universal)?
cc-by-nc-sa creative+commons creative commons attribution non ?commercial share ?alike(?: [0-9] [0-9])?
cc-by-nc-nd creative+commons creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [0-9] [0-9])?
cc-by-nc creative+commons creative commons attribution non ?commercial(?: [0-9] [0-9])?
cc-by-sa creative+commons creative commons attribution share ?alike(?: [0-9] [0-9])?
cc-by-nd creative+commons creative commons attribution no ?deriv(?:ative)?s(?: [0-9] [0-9])?
cc-by creative+commons creative commons attribution(?: [0-9] [0-9])?
odbl database open database {lic}
ogl government open government {lic}
public-domain public+domain (?:released|placed|dedicated|is) (?:in|into|to) the public domain

[hint]
creative-commons creative+commons creative commons(?: {lic})?
copyleft copyleft copyleft
open-source open+source open source {lic}
dual-licensed dual dual {lic}d
royalty-free royalty royalty free {lic}
rights-reserved rights+reserved all rights reserved
copyright copyright copyright (?:c |© )?(?:19|20)[0-9]{{2}}
unknown licensed licensed under(?: the)?(?: terms of)?
unknown license see (?:the )?(?:accompanying )?license (?:file|txt|md)
unknown agreement end user {lic} agreement
"""
