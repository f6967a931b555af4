"""Licence detection rules, in order of precedence.

Patterns match whole words in normalized text (lowercase words separated by single spaces), so ``CC BY-SA 4.0`` becomes
``cc by sa 4 0``. A rule's keyword must occur in every text its pattern matches: the keyword is a prefilter, and the
pattern only runs on texts that contain it. Rules of equal priority take precedence in definition order.
"""

from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Evidence strength of a detection. When detections overlap, the higher priority takes precedence."""

    HINT = 1
    NAME = 2
    VERSIONED_NAME = 3
    GRANT = 4
    ADDRESS = 5
    LEGAL_TEXT = 6
    TAG = 7
    DENIAL = 8


class Rule(NamedTuple):
    """A detection rule. Rules without a label report no licence and only suppress overlapping detections."""

    priority: Priority
    label: str | None
    keyword: str
    pattern: str


def _build_rules(
    priority: Priority, *signatures: tuple[str | None, str, str]
) -> tuple[Rule, ...]:
    return tuple(Rule(priority, *signature) for signature in signatures)


_VERSION = "(?:version |ver |v ?)?"
_LICENSE = "licen[cs]e"
_PUBLIC = f"public {_LICENSE}"
_PUBLISHED = "(?:as published by the free software foundation (?:either )?)?"
_CC = "creative commons (?:license |licence )?"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"
_OSI = "opensource org licenses? "
_SPDX = "spdx license identifier "

DENIAL_RULES = _build_rules(
    Priority.DENIAL,
    (None, "not licen", r"not licen[cs]ed under (?:the |an? )?(?:terms of the )?[^ ]+"),
    (None, "not released under", r"not released under (?:the |an? )?[^ ]+"),
    (None, "not available under", r"not available under (?:the |an? )?[^ ]+"),
    (None, "not distributed under", r"not distributed under (?:the |an? )?[^ ]+"),
    (None, "not covered by", r"not covered by (?:the |an? |this |our )?[^ ]+"),
    (
        None,
        "not subject to",
        r"not subject to (?:the |an? )?[^ ]+ (?:licen[cs]e|commons|by)",
    ),
    (
        None,
        "no longer",
        r"no longer (?:licen[cs]ed|available|distributed) under (?:the |an? )?[^ ]+",
    ),
    (
        None,
        "compatible with",
        r"(?:in)?compatible with (?:the )?(?:gnu|[al]?gpl(?:v\d)?|apache|mit|bsd)",
    ),
    (None, "compatible", r"[al]?gpl(?: ?v?\d)? (?:in)?compatible"),
    (None, "public domain", r"not (?:yet )?(?:in |part of )?(?:the )?public domain"),
    (None, "public domain name", r"public domain names?"),
    (
        None,
        "not included in the article",
        r"not included in the article(?: s|’s) creative commons licen[cs]e",
    ),
)

TAG_RULES = _build_rules(
    Priority.TAG,
    ("mit-0", "spdx", _SPDX + "mit 0"),
    ("mit", "spdx", _SPDX + "mit"),
    ("apache-2", "spdx", _SPDX + "apache 2 0"),
    ("agpl-3", "spdx", _SPDX + "agpl 3 0"),
    ("lgpl-3", "spdx", _SPDX + "lgpl 3 0"),
    ("lgpl-2.1", "spdx", _SPDX + "lgpl 2 1"),
    ("gpl-3", "spdx", _SPDX + "gpl 3 0"),
    ("gpl-2", "spdx", _SPDX + "gpl 2 0"),
    ("bsd-3-clause", "spdx", _SPDX + "bsd 3 clause"),
    ("bsd-2-clause", "spdx", _SPDX + "bsd 2 clause"),
    ("isc", "spdx", _SPDX + "isc"),
    ("zlib", "spdx", _SPDX + "zlib"),
    ("x11", "spdx", _SPDX + "x11"),
    ("curl", "spdx", _SPDX + "curl"),
    ("ncsa", "spdx", _SPDX + "ncsa"),
    ("postgresql", "spdx", _SPDX + "postgresql"),
    ("python-2", "spdx", _SPDX + "(?:python|psf) 2 0"),
    ("unlicense", "spdx", _SPDX + "unlicense"),
    ("proprietary", "spdx", _SPDX + "(?:unlicensed|licenseref proprietary)"),
)

# Phrases specific to the legal text of one licence or licence family.
LEGAL_TEXT_RULES = _build_rules(
    Priority.LEGAL_TEXT,
    (
        "mit",
        "hereby granted free",
        r"hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial portions",
        r"shall be included in all copies or substantial portions of the software",
    ),
    (
        "ofl-1.1",
        "font software",
        r"to any person obtaining a copy of the font software",
    ),
    (
        "boost-1",
        "person or organization",
        r"to any person or organization obtaining a copy of the software",
    ),
    (
        "ncsa",
        "deal with the software",
        r"to deal with the software without restriction",
    ),
    (
        "x11",
        "x consortium",
        r"the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "with or without fee",
        r"for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "with or without fee",
        r"with or without fee is hereby granted the software is provided",
    ),
    (
        "apache-2",
        "use reproduction and",
        r"terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-2",
        "apache software foundation",
        r"licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-1.1",
        "end user documentation",
        r"the end user documentation included with the redistribution",
    ),
    (
        "bsd",
        "source and binary forms",
        r"redistribution and use in source and binary forms with or without",
    ),
    (
        "bsd-3-clause",
        "endorse or promote",
        r"neither the names? of (?:[^ ]+ ){1,16}may be used to endorse or promote",
    ),
    (
        "bsd-4-clause",
        "advertising materials",
        r"all advertising materials mentioning features or use of this",
    ),
    (
        "zlib",
        "misrepresented",
        r"the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        r"free and unencumbered software released into the public domain",
    ),
    (
        "gpl-3",
        "free copyleft",
        r"the gnu general public license is a free copyleft license for software",
    ),
    (
        "agpl-3",
        "free copyleft",
        r"the gnu affero general public license is a free copyleft license",
    ),
    (
        "agpl-3",
        "remote network interaction",
        r"remote network interaction use with the gnu general public license",
    ),
    (
        "lgpl-3",
        "incorporates the terms",
        r"lesser general public license incorporates the terms and conditions of",
    ),
    ("gfdl", "invariant sections", r"with no invariant sections no front cover texts"),
    (
        "mpl-2",
        "copy of the mpl",
        r"if a copy of the mpl was not distributed with this file",
    ),
    ("cddl", "cddl header", r"include this cddl header in each file"),
    (
        "artistic",
        "artistic control",
        r"maintains some (?:semblance of )?artistic control over the development",
    ),
    (
        "postgresql",
        "written agreement",
        r"for any purpose without fee and without a written agreement is hereby",
    ),
    (
        "openssl",
        "openssl project",
        r"includes software developed by the openssl project",
    ),
    (
        "python-2",
        "python software foundation",
        r"license agreement is between the python software foundation",
    ),
    (
        "beerware",
        "buy me a beer",
        r"you think this stuff is worth it you can buy me a beer",
    ),
    ("json", "good not evil", r"the software shall be used for good not evil"),
    (
        "cc0",
        "waived all copyright",
        r"ha(?:s|ve) waived all copyright and related or neighbou?ring rights",
    ),
    (
        "ogl-uk",
        "public sector information",
        r"contains public sector information licensed under the open government",
    ),
    (
        "public-domain",
        "disclaims copyright",
        r"the author disclaims copyright to this source code",
    ),
    (
        "public-domain",
        "known restrictions",
        r"identified as being free of known restrictions under copyright law",
    ),
)

URL_RULES = _build_rules(
    Priority.ADDRESS,
    (
        "cc-by-nc-nd",
        "creativecommons",
        r"creativecommons org licenses by (?:nc nd|nd nc)",
    ),
    ("cc-by-nc-sa", "creativecommons", r"creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons", r"creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons", r"creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", r"creativecommons org licenses by sa"),
    ("cc-by", "creativecommons", r"creativecommons org licenses by"),
    ("cc0", "creativecommons", r"creativecommons org publicdomain zero"),
    (
        "public-domain",
        "creativecommons",
        r"creativecommons org (?:publicdomain mark|licenses publicdomain)",
    ),
    ("apache-2", "apache org", r"apache org licenses license 2 0"),
    ("apache-1.1", "apache org", r"apache org licenses license 1 1"),
    ("agpl-3", "gnu org", r"gnu org licenses agpl(?: 3 0)?"),
    ("lgpl-3", "gnu org", r"gnu org licenses lgpl 3 0"),
    ("lgpl-2.1", "gnu org", r"gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("gpl-3", "gnu org", r"gnu org licenses gpl 3 0"),
    ("gpl-2", "gnu org", r"gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gfdl", "gnu org", r"gnu org (?:licenses|copyleft) fdl"),
    ("mit", "opensource org", _OSI + "mit(?: license)?"),
    ("mit", "mit license org", r"mit license org"),
    ("isc", "opensource org", _OSI + "isc"),
    ("bsd-3-clause", "opensource org", _OSI + "bsd 3 clause"),
    ("bsd-2-clause", "opensource org", _OSI + "bsd (?:2 clause|license php)"),
    ("mpl-2", "mozilla org", r"mozilla org (?:en us )?mpl 2 0"),
    ("epl-2", "eclipse org", r"eclipse org legal epl (?:2 0|v20)"),
    ("epl-1", "eclipse org", r"eclipse org legal epl v10"),
    ("boost-1", "boost org", r"boost org license 1 0"),
    ("ofl-1.1", "sil org", r"scripts sil org ofl"),
    ("odbl-1", "opendatacommons", r"opendatacommons org licenses odbl"),
    ("odc-by-1", "opendatacommons", r"opendatacommons org licenses by"),
    ("pddl-1", "opendatacommons", r"opendatacommons org licenses pddl"),
    (
        "ogl-uk",
        "nationalarchives",
        r"nationalarchives gov uk doc open government licence",
    ),
    ("unlicense", "unlicense org", r"unlicense org"),
    ("unicode", "unicode org", r"unicode org (?:license|copyright)"),
)

# Explicit licence grants and usage restrictions, for cases where the name alone is insufficient evidence.
GRANT_RULES = _build_rules(
    Priority.GRANT,
    (
        "mit",
        "terms of the mit",
        rf"under the terms of the mit(?: {_LICENSE})?(?! 0 | no )",
    ),
    (
        "mit",
        "under mit",
        r"(?:licen[cs]ed|released|distributed|available) under mit(?! 0 | no )",
    ),
    ("mit", "mit lizenz", r"unter (?:der )?mit lizenz"),
    ("mit", "licence mit", r"sous (?:la )?licence mit"),
    ("mit", "licencia mit", r"bajo (?:la |una )?licencia mit"),
    ("isc", "under isc", r"(?:licen[cs]ed|released|distributed|available) under isc"),
    (
        "zlib",
        "under zlib",
        r"(?:licen[cs]ed|released|distributed|available) under zlib",
    ),
    ("unlicense", "the unlicense", r"under (?:the terms of )?the unlicense"),
    ("artistic", "perl itself", r"under the same terms as perl itself"),
    ("ruby", "terms as ruby", r"under the same terms as ruby"),
    (
        "public-domain",
        "public domain",
        r"(?:released|placed|dedicated|donated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "public domain",
        r"this (?:work|file|code|text|image|book) is in the public domain",
    ),
    (
        "us-government-work",
        "government",
        r"is a work of the (?:u s|us|united states) (?:federal )?government",
    ),
    (
        "proprietary",
        "confidential",
        r"proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "unauthori",
        r"unauthori[sz]ed (?:copying|reproduction) (?:[^ ]+ ){0,12}strictly prohibited",
    ),
    (
        "no-reproduction",
        "may be reproduced",
        r"no part of this (?:[^ ]+ ){1,3}may be reproduced",
    ),
    (
        "no-reproduction",
        "may not be published",
        r"may not be published broadcast rewritten or redistributed",
    ),
    (
        "no-reproduction",
        "not be",
        r"(?:may|must) not be (?:copied|reproduced|republished) (?:[^ ]+ ){0,12}without",
    ),
    (
        "no-reproduction",
        "nachdruck",
        r"nachdruck (?:auch auszugsweise )?(?:verboten|nur mit genehmigung)",
    ),
    ("no-reproduction", "interdite", r"reproduction (?:[^ ]+ ){0,5}interdite"),
    ("no-reproduction", "prohibida", r"prohibida (?:su|la) reproducci[oóÓ]n"),
    (
        "non-commercial",
        "commercial",
        rf"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "not for commercial",
        r"not for commercial (?:use|purposes|distribution)",
    ),
    (
        "research-only",
        "research",
        r"for (?:academic )?research (?:and educational )?(?:use|purposes) only",
    ),
    (
        "no-model-training",
        "not be used",
        r"not be used (?:to train|for training) (?:ai|artificial|machine|language)",
    ),
    (
        "no-model-training",
        "data mining",
        r"including (?:those |rights )?for text and data mining",
    ),
)

VERSIONED_NAME_RULES = _build_rules(
    Priority.VERSIONED_NAME,
    ("mit-0", "mit no attribution", r"mit no attribution"),
    ("mit-0", "mit 0 licen", rf"mit 0 {_LICENSE}"),
    (
        "apache-2",
        "apache",
        rf"apache (?:software |public )?(?:{_LICENSE}|lizenz) {_VERSION}2(?: 0)?",
    ),
    ("apache-2", "apache", rf"apache {_VERSION}2(?: 0)? (?:{_LICENSE}d?|lizenz)"),
    (
        "apache-2",
        "apache",
        rf"(?:{_LICENSE}|licencia|{_LICENSE}d under(?: the)?) apache {_VERSION}2(?: 0)?",
    ),
    ("apache-1.1", "apache", rf"apache (?:software )?{_LICENSE} {_VERSION}1 1"),
    (
        "agpl-3",
        "affero",
        rf"(?:gnu )?affero (?:general {_PUBLIC}|gpl) {_PUBLISHED}{_VERSION}3",
    ),
    ("agpl-3", "agpl", rf"agpl ?{_VERSION}3(?: 0)?"),
    (
        "lgpl-3",
        "lesser",
        rf"(?:gnu )?lesser (?:general {_PUBLIC}|gpl) {_PUBLISHED}{_VERSION}3",
    ),
    ("lgpl-3", "lgpl", rf"lgpl ?{_VERSION}3(?: 0)?"),
    (
        "lgpl-2.1",
        "lesser",
        rf"(?:gnu )?lesser (?:general {_PUBLIC}|gpl) {_PUBLISHED}{_VERSION}2 1",
    ),
    ("lgpl-2.1", "lgpl", rf"lgpl ?{_VERSION}2 1"),
    (
        "lgpl-2",
        "library general",
        rf"(?:gnu )?library general {_PUBLIC} {_PUBLISHED}{_VERSION}2",
    ),
    (
        "lgpl-2",
        "lesser general",
        rf"(?:gnu )?lesser general {_PUBLIC} {_PUBLISHED}{_VERSION}2",
    ),
    (
        "gpl-3",
        "general public",
        rf"(?:gnu )?general {_PUBLIC} (?:gpl )?{_PUBLISHED}{_VERSION}3",
    ),
    ("gpl-3", "gpl", rf"gpl ?{_VERSION}3"),
    (
        "gpl-2",
        "general public",
        rf"(?:gnu )?general {_PUBLIC} (?:gpl )?{_PUBLISHED}{_VERSION}2",
    ),
    ("gpl-2", "gpl", rf"gpl ?{_VERSION}2"),
    ("gpl-1", "general public", rf"(?:gnu )?general {_PUBLIC} {_PUBLISHED}version 1"),
    (
        "bsd-4-clause",
        "bsd",
        r"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd license",
    ),
    ("bsd-3-clause", "bsd", r"bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd licen", rf"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-2-clause", "bsd", r"bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd licen", rf"(?:simplified |free)bsd {_LICENSE}"),
    ("0bsd", "bsd", r"0bsd|bsd zero clause|zero clause bsd"),
    ("mpl-2", "mozilla public", rf"mozilla {_PUBLIC} {_VERSION}2(?: 0)?"),
    ("mpl-2", " mpl", r"mpl (?:v ?)?2 0|mpl ?v2"),
    ("mpl-1.1", "mozilla public", rf"mozilla {_PUBLIC} {_VERSION}1 1"),
    ("mpl-1.1", " mpl", r"mpl (?:v ?)?1 1"),
    ("epl-2", "eclipse public", rf"eclipse {_PUBLIC} {_VERSION}2(?: 0)?"),
    ("epl-2", " epl 2 0", r"epl 2 0"),
    ("epl-1", "eclipse public", rf"eclipse {_PUBLIC} {_VERSION}1(?: 0)?"),
    ("epl-1", " epl 1 0", r"epl 1 0"),
    ("eupl-1.2", "eupl", rf"eupl {_VERSION}1 2"),
    ("eupl-1.1", "eupl", rf"eupl {_VERSION}1 1"),
    ("artistic-2", "artistic", rf"artistic (?:{_LICENSE} )?{_VERSION}2 0"),
    ("boost-1", "bsl 1 0", r"bsl 1 0"),
    ("busl-1.1", "busl 1 1", r"busl 1 1"),
    ("ofl-1.1", " ofl ", rf"ofl {_VERSION}1 1"),
    ("elastic-2", "elastic licen", rf"elastic {_LICENSE} {_VERSION}2(?: 0)?"),
    ("cecill-b", "cecill b", r"cecill b"),
    ("cecill-c", "cecill c", r"cecill c"),
    (
        "cdla-permissive",
        "permissive",
        r"(?:cdla|community data license agreement) permissive",
    ),
    ("cdla-sharing", "sharing", r"(?:cdla|community data license agreement) sharing"),
    ("cc-by-nc-nd", "cc by", r"cc by (?:nc nd|nd nc)"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa"),
    ("cc-by-nc", "cc by nc", r"cc by nc"),
    ("cc-by-nd", "cc by nd", r"cc by nd"),
    ("cc-by-sa", "cc by sa", r"cc by sa"),
    ("cc-by", "cc by", rf"cc by (?:[1-4] [05]|{_LICENSE})"),
    ("cc-by-nc-nd", "attribution", rf"(?:{_CC})?attribution {_NC} {_ND}"),
    ("cc-by-nc-sa", "attribution", rf"(?:{_CC})?attribution {_NC} {_SA}"),
    ("cc-by-nc", "attribution", rf"(?:{_CC})?attribution {_NC}"),
    ("cc-by-nd", "attribution", rf"(?:{_CC})?attribution {_ND}"),
    ("cc-by-sa", "attribution", rf"(?:{_CC})?attribution {_SA}"),
    ("cc-by", "attribution", rf"{_CC}attribution"),
    (
        "cc-by-nc-nd",
        "namensnennung",
        rf"(?:{_CC})?namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?",
    ),
    (
        "cc-by-nc-sa",
        "namensnennung",
        rf"(?:{_CC})?namensnennung nicht ?kommerziell weitergabe unter gleichen",
    ),
    ("cc-by-nc", "namensnennung", rf"(?:{_CC})?namensnennung nicht ?kommerziell"),
    (
        "cc-by-nd",
        "namensnennung",
        rf"(?:{_CC})?namensnennung keine ?bearbeitung(?:en)?",
    ),
    (
        "cc-by-sa",
        "namensnennung",
        rf"(?:{_CC})?namensnennung weitergabe unter gleichen",
    ),
    ("cc-by", "namensnennung", rf"{_CC}namensnennung"),
    (
        "cc-by-nc-nd",
        "commerciale",
        rf"(?:{_CC})?attribution pas d[ ’]utilisation commerciale pas de modification",
    ),
    (
        "cc-by-nc-sa",
        "commerciale",
        rf"(?:{_CC})?attribution pas d[ ’]utilisation commerciale partage dans les",
    ),
    (
        "cc-by-nc",
        "commerciale",
        rf"(?:{_CC})?attribution pas d[ ’]utilisation commerciale",
    ),
    ("cc-by-nd", "pas de modification", rf"(?:{_CC})?attribution pas de modification"),
    (
        "cc-by-sa",
        "partage dans les",
        rf"(?:{_CC})?attribution partage dans les m[eêÊ]mes conditions",
    ),
    (
        "cc-by-nc-nd",
        "comercial",
        rf"(?:{_CC})?(?:reconocimiento|atribución) no ?comercial sin ?(?:obra ?)?derivadas?",
    ),
    (
        "cc-by-nc-sa",
        "comercial",
        rf"(?:{_CC})?(?:reconocimiento|atribución) no ?comercial compartir ?igual",
    ),
    (
        "cc-by-nc",
        "comercial",
        rf"(?:{_CC})?(?:reconocimiento|atribución) no ?comercial",
    ),
    (
        "cc-by-nd",
        "derivada",
        rf"(?:{_CC})?(?:reconocimiento|atribución) sin ?(?:obra ?)?derivadas?",
    ),
    (
        "cc-by-sa",
        "compartir",
        rf"(?:{_CC})?(?:reconocimiento|atribución) compartir ?igual",
    ),
    ("cc-by", "creative commons", rf"{_CC}(?:reconocimiento|atribución)"),
    (
        "cc0",
        "cc0",
        r"(?:creative commons )?cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?",
    ),
    ("cc0", "zero", r"(?:creative commons|cc) zero"),
    ("pddl-1", "dedication and licen", rf"public domain dedication and {_LICENSE}"),
)

NAME_RULES = _build_rules(
    Priority.NAME,
    ("mit", " mit ", rf"mit (?:x11 |expat |style )?{_LICENSE}d?"),
    ("mit", "license mit", r"license mit"),
    ("mit", "expat licen", rf"expat {_LICENSE}"),
    ("apache", "apache", rf"apache (?:software )?{_LICENSE}"),
    ("agpl", "affero", rf"(?:gnu )?affero (?:general {_PUBLIC}|gpl)"),
    ("lgpl", "general public", rf"(?:gnu )?(?:lesser|library) general {_PUBLIC}"),
    ("gpl", "general public", rf"(?:gnu )?general {_PUBLIC}"),
    ("gpl", "gpl", rf"gnu gpl|gpl {_LICENSE}d?|under the gpl"),
    ("gpl", "licence publique", r"licence publique générale gnu"),
    ("gpl", "licencia pública", r"licencia pública general (?:de )?gnu"),
    ("gfdl", "free documentation", rf"(?:gnu )?free documentation {_LICENSE}"),
    ("gfdl", "freie dokumentation", r"gnu lizenz für freie dokumentation"),
    ("bsd", "bsd", rf"bsd (?:style |like )?{_LICENSE}d?"),
    ("isc", "isc licen", rf"isc {_LICENSE}d?"),
    ("zlib", "zlib", rf"zlib (?:libpng )?{_LICENSE}"),
    ("x11", "x11 licen", rf"x11 {_LICENSE}"),
    ("mpl", "mozilla public", rf"mozilla {_PUBLIC}"),
    ("epl", "eclipse public", rf"eclipse {_PUBLIC}"),
    ("bsd-3-clause", "eclipse distribution", rf"eclipse distribution {_LICENSE}"),
    ("cpl-1", "common public", rf"common {_PUBLIC}"),
    ("cddl", "common development", rf"common development and distribution {_LICENSE}"),
    ("eupl", "european union public", rf"european union {_PUBLIC}"),
    ("cecill", "cecill", r"cecill"),
    (
        "artistic",
        "artistic licen",
        rf"(?:perl|clarified|under the|terms of the) artistic {_LICENSE}",
    ),
    ("boost-1", "boost software", rf"boost software {_LICENSE}"),
    ("python-2", "python software", rf"python software foundation {_LICENSE}"),
    ("php", "php licen", rf"php {_LICENSE}"),
    ("ruby", "ruby licen", rf"ruby {_LICENSE}"),
    ("postgresql", "postgresql licen", rf"postgresql {_LICENSE}"),
    ("openssl", "openssl licen", rf"openssl {_LICENSE}"),
    ("ncsa", "ncsa", rf"ncsa (?:open source )?{_LICENSE}"),
    ("afl", "academic free", rf"academic free {_LICENSE}"),
    ("osl", "open software", rf"open software {_LICENSE}"),
    ("ecl", "educational community", rf"educational community {_LICENSE}"),
    ("upl-1", "universal permissive", rf"universal permissive {_LICENSE}"),
    ("ms-pl", "microsoft public", rf"microsoft {_PUBLIC}"),
    ("ms-rl", "microsoft reciprocal", rf"microsoft reciprocal {_LICENSE}"),
    ("lppl", "latex project", rf"latex project {_PUBLIC}"),
    ("zpl", "zope public", rf"zope {_PUBLIC}"),
    ("apsl", "apple public", rf"apple public source {_LICENSE}"),
    ("mulan-psl", "mulan", rf"mulan (?:psl|permissive software {_LICENSE})"),
    ("blue-oak-1", "blue oak", rf"blue oak model {_LICENSE}"),
    (
        "w3c",
        "w3c",
        rf"w3c (?:software|document) (?:notice and |and document )?{_LICENSE}",
    ),
    ("unicode", "unicode", rf"unicode (?:inc )?{_LICENSE}"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("beerware", "ware licen", rf"beer ?ware {_LICENSE}"),
    ("ofl-1.1", "open font", rf"(?:sil )?open font {_LICENSE}"),
    ("sspl-1", "server side public", rf"server side {_PUBLIC}"),
    ("busl-1.1", "business source", rf"business source {_LICENSE}"),
    ("commons-clause", "commons clause", r"commons clause (?:license|restriction)"),
    ("polyform-noncommercial", "polyform", rf"polyform {_NC}"),
    ("openrail", "rail", r"(?:creativeml|bigscience) open ?rail|openrail m"),
    ("odbl-1", "open database", rf"open database {_LICENSE}"),
    ("odc-by-1", "open data commons", r"open data commons attribution"),
    ("ogl-canada", "open government", rf"open government {_LICENSE} canada"),
    ("ogl-uk", "open government", rf"open government {_LICENSE}"),
    ("etalab", "licence ouverte", r"licence ouverte"),
    ("dl-de", "datenlizenz", r"datenlizenz deutschland"),
    ("free-art", "free art licen", rf"free art {_LICENSE}"),
    ("free-art", "art libre", r"licence art libre"),
    ("eula", "end user licen", rf"end user {_LICENSE} agreement"),
    ("all-rights-reserved", "all rights", r"all rights (?:are )?reserved"),
    ("all-rights-reserved", "rechte vorbehalten", r"alle rechte vorbehalten"),
    ("all-rights-reserved", "tous droits", r"tous droits r[eéÉ]serv[eéÉ]s"),
    (
        "all-rights-reserved",
        "los derechos",
        r"todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", "direitos reservados", r"todos os direitos reservados"),
    ("all-rights-reserved", "i diritti", r"tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "rechten voorbehouden", r"alle rechten voorbehouden"),
)

HINT_RULES = _build_rules(
    Priority.HINT,
    ("agpl", "agpl", r"agpl"),
    ("lgpl", "lgpl", r"lgpl"),
    ("gfdl", "gfdl", r"gfdl"),
    ("cddl", "cddl", r"cddl"),
    ("eupl", "eupl", r"eupl"),
    ("odbl-1", "odbl", r"odbl"),
    ("cc-by", "cc by", r"cc by"),
    ("creative-commons", "creative commons", r"creative commons"),
    ("creative-commons", "some rights reserved", r"some rights reserved"),
    ("crown-copyright", "crown copyright", r"crown copyright"),
    ("public-domain", "public domain", r"public domain"),
    ("public-domain", "gemeinfrei", r"gemeinfrei"),
    ("public-domain", "domaine public", r"dans le domaine public"),
    ("public-domain", "dominio público", r"de dominio público"),
)

RULES = (
    DENIAL_RULES
    + TAG_RULES
    + LEGAL_TEXT_RULES
    + URL_RULES
    + GRANT_RULES
    + VERSIONED_NAME_RULES
    + NAME_RULES
    + HINT_RULES
)
