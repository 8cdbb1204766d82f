"""Sentences of license texts and notices that tell a license without naming it.

One rule a line: label, score, then a regular expression over lower-case words with one space
between them; punctuation is left out, so "licensor's" reads "licensor s".
"""

SENTENCES = r"""
mit 0.95 permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit 0.95 permission is hereby granted free of charge to any person obtaining a copy
mit 0.9 the rights to use copy modify merge publish distribute sublicense and or sell copies of the software
mit 0.9 the above copyright notice and this permission notice (?:including the next paragraph )?shall be included in all copies or substantial portions of the software
mit 0.7 in no event shall the authors or copyright holders be liable for any claim damages or other liability
mit 0.8 use of this source code is governed by an mit style license
mit 0.8 expat licen[sc]e
x11 0.9 shall not be used in advertising or otherwise to promote the sale use or other dealings in this software without prior written authorization
hpnd 0.9 permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
hpnd 0.8 not be used in advertising or publicity pertaining to distribution of the software without specific written prior permission
hpnd 0.8 makes no representations about the suitability of this software for any purpose
isc 0.95 permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted
isc 0.9 permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee
isc 0.8 the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness
isc 0.8 resulting from loss of use data or profits whether in an action of contract negligence or other tortious action
bsd 0.95 redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd 0.9 redistribution and use in source and binary forms
bsd 0.9 redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
bsd 0.9 redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer
bsd 0.9 neither the names? of (?:\S+ ){1,12}may be used to endorse or promote products derived from this software without specific prior written permission
bsd 0.9 all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd 0.8 use of this source code is governed by a bsd style license
bsd 0.7 even if advised of the possibility of such damage
bsd-clear 0.9 no express or implied licenses to any party s patent rights are granted by this license
bsl 0.95 permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
bsl 0.9 permission is hereby granted free of charge to any person or organization
bsl 0.9 unless such copies or derivative works are solely in the form of machine executable object code generated by a source language processor
zlib 0.95 permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely
zlib 0.9 the origin of this software must not be misrepresented you must not claim that you wrote the original software
zlib 0.9 altered source versions must be plainly marked as such and must not be misrepresented as being the original software
zlib 0.8 this notice may not be removed or altered from any source distribution
zlib 0.8 in no event will the authors be held liable for any damages arising from the use of this software
libpng 0.9 the png reference library is supplied as is
libtiff 0.9 may not be used in any advertising or publicity relating to the software without the specific prior written permission
ijg 0.9 this software is based in part on the work of the independent jpeg group
curl 0.9 permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
ncsa 0.9 permission is hereby granted free of charge (?:\S+ ){1,14}to deal with the software without restriction
ncsa 0.9 may be used to endorse or promote products derived from this software without specific prior written permission of the university of illinois
postgresql 0.9 permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
postgresql 0.9 in no event shall the university of california be liable to any party for direct indirect special incidental or consequential damages
apache-2.0 1.0 licensed under the apache license version 2 0 the license
apache-2.0 0.95 you may obtain a copy of the license at https? www apache org licenses license 2 0
apache-2.0 0.9 subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
apache-2.0 0.9 if the work includes a notice text file as part of its distribution
apache-2.0 0.9 you must cause any modified files to carry prominent notices stating that you changed the files
apache 0.9 licensed to the apache software foundation asf under one or more contributor license agreements
apache 0.7 you may not use this file except in compliance with the licen[sc]e
apache 0.7 software distributed under the license is distributed on an as is basis without warranties or conditions of any kind
apache-1.1 0.9 this product includes software developed by the apache software foundation
gpl-2 1.0 gnu general public licen[sc]e as published by the free software foundation (?:either )?version 2
gpl-3 1.0 gnu general public licen[sc]e as published by the free software foundation (?:either )?version 3
gpl 1.0 redistribute it and or modify it under the terms of the gnu general public licen[sc]e as published by the free software foundation
gpl 0.9 you should have received a copy of the gnu general public licen[sc]e along with this program
gpl 0.9 see the gnu general public licen[sc]e for more details
gpl 0.9 everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed
gpl 0.9 the licenses for most software are designed to take away your freedom to share and change it
gpl-2 0.9 you must cause the modified files to carry prominent notices stating that you changed the files and the date of any change
gpl-2 0.9 you may copy and distribute verbatim copies of the program s source code as you receive it in any medium
gpl-2 0.9 this general public license does not permit incorporating your program into proprietary programs
gpl-3 0.9 the gnu general public license is a free copyleft license for software and other kinds of works
gpl-3 0.9 to propagate a work means to do anything with it that without permission would make you directly or secondarily liable
gpl-3 0.9 no covered work shall be deemed part of an effective technological measure
gpl-3 0.9 you may convey verbatim copies of the program s source code as you receive it in any medium
gpl-exception 0.9 as a special exception (?:\S+ ){1,16}permission to link
gpl-exception 0.9 linking this library statically or dynamically with other modules is making a combined work based on this library
gpl-exception 0.9 under section 7 of gpl version 3 you are granted additional permissions
gpl-exception 0.9 as a special exception you may create a larger work that contains part or all of the bison parser skeleton
lgpl-2 1.0 gnu library general public licen[sc]e as published by the free software foundation (?:either )?version 2
lgpl-2.1 1.0 gnu lesser general public licen[sc]e as published by the free software foundation (?:either )?version 2 1
lgpl-3 1.0 gnu lesser general public licen[sc]e as published by the free software foundation (?:either )?version 3
lgpl 0.9 you should have received a copy of the gnu (?:lesser|library) general public licen[sc]e
lgpl 0.9 a program that contains no derivative of any portion of the library but is designed to work with the library
lgpl-3 0.9 a combined work is a work produced by combining or linking an application with the library
agpl-3 1.0 gnu affero general public licen[sc]e as published by the free software foundation (?:either )?version 3
agpl 0.9 you should have received a copy of the gnu affero general public licen[sc]e
agpl 0.9 must prominently offer all users interacting with it remotely through a computer network
sspl 0.95 server side public licen[sc]e
sspl 0.9 if you make the functionality of the program or a modified version available to third parties as a service
gfdl 0.95 permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
gfdl 0.9 with no invariant sections no front cover texts and no back cover texts
mpl-1.1 0.95 the contents of this file are subject to the mozilla public license version 1 1
mpl-2.0 1.0 this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0 0.9 if a copy of the mpl was not distributed with this file you can obtain one at
mpl-2.0 0.9 this source code form is incompatible with secondary licenses
npl 0.95 the contents of this file are subject to the netscape public license
epl 0.9 this program and the accompanying materials are made available under the terms of the eclipse public license
epl-2.0 0.9 this source code may also be made available under the following secondary licenses when the conditions for such availability set forth in the eclipse public license
edl 0.9 made available under the terms of the eclipse distribution license
cpl 0.9 this program and the accompanying materials are made available under the terms of the common public license
ibm-pl 0.95 ibm public licen[sc]e
cddl 0.95 the contents of this file are subject to the terms of the common development and distribution license
cddl 0.9 when distributing covered code include this cddl header notice in each file
cpal 0.95 common public attribution licen[sc]e
apsl 0.95 apple public source licen[sc]e
apsl 0.9 this file contains original code and or modifications of original code as defined in and that are subject to the apple public source license
osl 0.95 (?:licensed under the )?open software licen[sc]e version [123] [01]
afl 0.95 (?:licensed under the )?academic free licen[sc]e version [123] [012]
eupl 0.95 licensed under the eupl
eupl 0.9 you may not use this work except in compliance with the licence
cecill 0.95 governed by the cecill (?:[bc] )?license under french law
cecill 0.9 abiding by the rules of distribution of free software
mulan 0.95 mulan (?:permissive software|public) licen[sc]e
upl 0.95 universal permissive licen[sc]e
upl 0.9 any and all copyright rights owned or freely licensable by each licensor hereunder covering either i the unmodified software
ms-pl 0.9 if you bring a patent claim against any contributor over patents that you claim are infringed by the software
ms-pl 0.9 if you distribute any portion of the software in source code form you may do so only under this license
ms-rl 0.9 for any file you distribute that contains code from the software in source code or binary format you must provide recipients the source code to that file
artistic 0.9 the intent of this document is to state the conditions under which a package may be copied
artistic 0.9 this is free software you can redistribute it and or modify it under the same terms as (?:the )?perl
artistic-2.0 0.9 everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed preamble this license establishes the terms under which a given free software package may be copied
python-2.0 0.95 python software foundation license version 2
python 0.9 psf is making python available to licensee on an as is basis
python 0.9 grants licensee a nonexclusive royalty free world wide license to reproduce analyze test perform and or display publicly
cnri-python 0.9 this license agreement is between the corporation for national research initiatives
ruby 0.9 you can redistribute it and or modify it under either the terms of the (?:gpl|2 clause bsdl)
ruby 0.8 same (?:terms|license) as ruby
php 0.95 subject to version [23] 0\d? of the php license
php 0.9 products derived from this software may not be called php
zpl 0.95 zope public licen[sc]e
zpl 0.9 subject to the provisions of the zope public license
tcl 0.9 the authors hereby grant permission to use copy modify distribute and license this software and its documentation for any purpose
vim 0.9 there are no restrictions on distributing unmodified copies of vim
w3c 0.95 w3c (?:software|document) (?:notice and )?licen[sc]e
w3c 0.9 by obtaining using and or copying this work you the licensee agree that you have read understood and will comply
unicode 0.9 obtaining a copy of the unicode data files and any associated documentation
icu 0.9 provided that the above copyright notices? and this permission notice appear in all copies of the software and that both the above copyright notices?
openssl 0.9 this product includes software developed by the openssl project for use in the openssl toolkit
ssleay 0.9 this product includes cryptographic software written by eric young
sleepycat 0.9 redistributions in any form must be accompanied by information on how to obtain complete source code for the db software
qpl 0.95 q public licen[sc]e
latex 0.95 latex project public licen[sc]e
latex 0.9 this work has the lppl maintenance status
ofl 0.95 this font software is licensed under the sil open font license
ofl 0.9 neither the font software nor any of its individual components in original or modified versions may be sold by itself
ofl 0.9 no modified version of the font software may use the reserved font name
bitstream-vera 0.9 the font software may be modified altered or added to
ubuntu-font 0.95 ubuntu font licen[sc]e
unlicense 1.0 this is free and unencumbered software released into the public domain
unlicense 0.9 anyone is free to copy modify publish use compile sell or distribute this software
wtfpl 0.9 you just do what the f\w+ you want to
beerware 0.95 beer ware licen[sc]e
beerware 0.9 if we meet some day and you think this stuff is worth it you can buy me a beer in return
json 0.9 the software shall be used for good not evil
blessing 0.9 may you do good and not evil may you find forgiveness for yourself and forgive others
blessing 0.9 the author disclaims copyright to this source code in place of a legal notice here is a blessing
fair 0.9 usage of the works is permitted provided that this instrument is retained with the works
fsfap 0.9 copying and distribution of this file with or without modification are permitted in any medium without royalty
fsfullr 0.9 this file is free software the free software foundation gives unlimited permission to copy and or distribute it
cc0-1.0 0.95 creative commons cc0 1 0 universal
cc0 0.9 has waived all copyright and related or neighboring rights to this work
cc0 0.9 to the extent possible under law (?:\S+ ){1,12}waived all copyright
public-domain 0.8 (?:released|dedicated|placed) (?:in|into|to) the public domain
public-domain 0.8 this (?:work|file|image|software|document|text) is in the public domain
public-domain 0.8 no copyright is claimed
public-domain 0.8 not subject to copyright protection (?:and is )?in the (?:public domain|united states)
public-domain 0.8 because it is a work of the united states federal government
cc-by-sa 0.9 text is available under the creative commons attribution share ?alike license
cc-by-sa 0.9 you may distribute the resulting work only under the same or (?:a )?similar license
cc-by-sa 0.8 if you remix transform or build upon the material you must distribute your contributions under the same license
cc-by 0.8 you must give appropriate credit provide a link to the license and indicate if changes were made
cc-by-nc 0.8 you may not use the material for commercial purposes
cc-by-nd 0.8 if you remix transform or build upon the material you may not distribute the modified material
cc 0.8 this work is licensed under a creative commons licen[sc]e
cc 0.7 some rights reserved under creative commons
odbl 0.9 this data(?:base| set)? is made available under the open database license
odbl 0.9 any rights in individual contents of the database are licensed under the database contents license
pddl 0.95 public domain dedication and licen[sc]e
odc-by 0.95 open data commons attribution licen[sc]e
cdla 0.95 community data licen[sc]e agreement
ogl 0.95 contains public sector information licensed under the open government licen[sc]e
ogl 0.95 open government licen[sc]e
openstreetmap 0.8 openstreetmap contributors
gutenberg 0.9 under the terms of the project gutenberg license included with this ebook
business-source 0.95 business source licen[sc]e
business-source 0.9 the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
elastic 0.95 elastic licen[sc]e
elastic 0.9 you may not provide the software to third parties as a hosted or managed service
commons-clause 0.95 commons clause licen[sc]e condition
commons-clause 0.9 the grant of rights under the license will not include and the license does not grant to you the right to sell the software
polyform 0.95 polyform (?:noncommercial|small business|shield|strict|perimeter|free trial|internal use) licen[sc]e
rail 0.95 responsible ai licen[sc]e
rail 0.9 you agree not to use the model or derivatives of the model
llama 0.95 llama (?:[23] (?:[0-9] )?)?community licen[sc]e
reserved 0.8 (?:copyright (?:c )?(?:\d{4} )+(?:\S+ ){0,6}?)?(?:all|some|no) rights reserved
reserved 0.8 all other rights (?:are )?reserved
reserved 0.8 alle rechte vorbehalten
reserved 0.8 tous droits réservés
reserved 0.8 todos los derechos reservados
reserved 0.8 tutti i diritti riservati
reserved 0.8 todos os direitos reservados
reserved 0.8 alle rechten voorbehouden
proprietary 0.8 proprietary and confidential
proprietary 0.8 confidential and proprietary
proprietary 0.8 (?:reproduction|distribution|copying) (?:\S+ ){0,6}?without permission (?:\S+ ){0,3}?prohibited
proprietary 0.9 unauthori[sz]ed copying of this file via any medium is strictly prohibited
proprietary 0.8 no part of this (?:publication|book|document|work|website) may be reproduced
proprietary 0.8 may not be (?:published broadcast rewritten or redistributed|reproduced distributed transmitted cached or otherwise used)
proprietary 0.8 this material may not be published broadcast rewritten or redistributed
proprietary 0.8 contains (?:trade secrets and )?(?:confidential|proprietary) information (?:of|belonging to)
proprietary 0.8 for personal (?:and )?non ?commercial use only
proprietary 0.8 reproduction in whole or in part without (?:written )?permission is (?:strictly )?prohibited
proprietary 0.8 you may not reverse engineer decompile or disassemble
proprietary 0.8 the software is licensed not sold
proprietary 0.8 by installing copying or otherwise using the software you agree to be bound by the terms of this (?:agreement|eula)
"""
