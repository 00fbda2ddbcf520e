"""Licence sentence patterns, and rules that identify a licence from a sequence of sentences."""

from __future__ import annotations

from dataclasses import dataclass

# Ordered from most to least restrictive.
CATEGORIES = (
    "noncommercial",
    "no_derivatives",
    "proprietary",
    "unknown",
    "copyleft",
    "permissive",
    "public_domain",
)

# Maps SPDX id prefixes to licence categories. The first matching prefix is used.
FAMILIES = {
    "CC-BY-NC-ND": "noncommercial",
    "CC-BY-NC-SA": "noncommercial",
    "CC-BY-NC": "noncommercial",
    "CC-BY-ND": "no_derivatives",
    "CC-BY-SA": "copyleft",
    "CC-BY": "permissive",
    "AGPL": "copyleft",
    "EPL": "copyleft",
    "GFDL": "copyleft",
    "GPL": "copyleft",
    "LGPL": "copyleft",
    "MPL": "copyleft",
    "Apache": "permissive",
    "BSD-2-Clause": "permissive",
    "BSD-3-Clause": "permissive",
    "BSD-4-Clause": "permissive",
    "BSD": "permissive",
    "ISC": "permissive",
    "MIT": "permissive",
    "Zlib": "permissive",
    "CC0": "public_domain",
    "Unlicense": "public_domain",
    "LicenseRef-Public-Domain": "public_domain",
    "LicenseRef-All-Rights-Reserved": "proprietary",
}

# Every known sentence contains one of these stems; sentences with none are not legal wording.
LEGAL_WORDING = (
    "licen[cs]|copyright|reserv[ea]d|réservés|vorbehalten|permission|permitted|redistribut"
    r"|warrant|liab(?:le|ility)|advertising|endorse|misrepresent|unencumbered|altered|commons"
    r"|public\W+domain|gpl|\bcc[ _-]?(?:by|0)|\bapache\b|\bbsd\b"
)

# Maps variants of a word or phrase to the canonical spelling used in the sentence patterns.
SPELLINGS = {
    "licenc": "licens",
    r"(?:v|ver) ?(?=\d)": "version ",
    r"([al]?gpl) ?v?(?=\d)": r"\1 version ",
    "creative ?commons(?: org licenses)?": "cc",
    "cc attribution": "cc by",
    "non ?commercial": "nc",
    "no ?deriv(?:ative works|atives|s)": "nd",
    "share ?alike": "sa",
    "(?:gnu )?affero (?:general public license|gpl)": "agpl",
    "(?:gnu )?(?:lesser|library) (?:general public license|gpl)": "lgpl",
    "(?:gnu )?general public license": "gpl",
    "(?:gnu )?free documentation license": "gfdl",
    "gnu (?=[al]?gpl)": "",
    "mozilla public license": "mpl license",
    "eclipse public license": "epl license",
}

# Matches a negation shortly before a licence grant, as in "not licensed under".
NEGATION = r"\b(?:not|never|no longer|neither|nor|cannot|\w+n t)(?: \S+){0,4} $"
# Matches the separator between licence names granted in the same sentence.
ALTERNATIVE = (
    r"(?: (?:licenses?|version|[\d.+]+|or later))* (?:and or|or|and)(?: the| an?)? "
)

_UNDER_PATTERN = "(?:under|subject to|governed by|covered by)(?: either)?(?: the terms of)?(?: the| an?)?"
_GRANT_PATTERN = f"(?:licensed|released|distributed|available) {_UNDER_PATTERN}"
_WORD_GAP_PATTERN = r"(?: \S+){0,12}?"
_THIS_WORK_PATTERN = (
    r"(?:this|these) (?:\w+ )?"
    "(?:work|software|code|file|program|library|document|text|article|book|image|content|dataset)s?"
)
_DATE_LOOKAHEAD = r"(?=$| (?:\d+ )?[a-z]+ \d{4}\b)"


def _build_grant_pattern(name: str) -> str:
    """Build a grant regex for an ambiguous licence name, such as MIT, Apache or BSD."""
    explicit_license = (
        rf"{_UNDER_PATTERN} {name}(?= (?:\w+ ){{0,2}}license| version| \d\.\d)"
    )
    return f"{explicit_license}|{_GRANT_PATTERN} {name}(?=$| or | and | see )|{name} licensed"


def _build_title_pattern(name: str) -> str:
    """Build a regex for the title of a licence's full text."""
    return rf"^{name}(?: license)? version \d(?:\.\d)?{_DATE_LOOKAHEAD}"


# Maps each sentence id to a regex over normalised text.
SENTENCE_PATTERNS = {
    **{
        f"{name}_title": _build_title_pattern(name)
        for name in ("agpl", "lgpl", "gpl", "gfdl", "mpl", "apache")
    },
    "reserved": (
        "all rights reserved|todos los derechos reservados|tous droits réservés"
        "|alle rechte vorbehalten"
    ),
    "copyright": r"copyright (?:c|\d{4})|^copyright",
    "apache_grant": _build_grant_pattern("apache"),
    "apache_compliance": "you may not use this file except in compliance with the license",
    "apache_copy": r"you may obtain a copy of the license at|apache org licenses license \S+",
    "apache_as_is": "unless required by applicable law or agreed to in writing",
    "apache_see": "see the license for the specific language governing permissions",
    "mit_grant": _build_grant_pattern("(?:mit|expat)"),
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "isc_grant": _build_grant_pattern("isc"),
    "isc_permission": (
        "permission to use copy modify and (?:or )?distribute this software for any purpose"
        " with or without fee"
    ),
    "bsd2_grant": f"{_UNDER_PATTERN} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd3_grant": f"{_UNDER_PATTERN} (?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    "bsd_grant": _build_grant_pattern("bsd"),
    "bsd_use": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use",
    "bsd_endorse": "be used to endorse or promote products",
    "zlib_permission": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "agpl_grant": f"{_UNDER_PATTERN} agpl",
    "lgpl_grant": f"{_UNDER_PATTERN} lgpl",
    "gpl_grant": f"{_UNDER_PATTERN} gpl",
    "gfdl_grant": f"{_UNDER_PATTERN} gfdl",
    "gnu_no_warranty": "is distributed in the hope that it will be useful",
    "gnu_see": f"see the [al]?gpl{_WORD_GAP_PATTERN} for more details",
    "gnu_copy": "you should have received a copy of the",
    "mpl_grant": _build_grant_pattern("mpl"),
    "epl_grant": _build_grant_pattern("epl"),
    "cc0_grant": (
        f"(?:{_UNDER_PATTERN}|{_THIS_WORK_PATTERN} (?:is|are)) cc(?: ?0| zero)"
        r"|cc(?:0| zero)(?= 1\.0| license| public domain| waiver)"
    ),
    "cc_grant": (
        rf"(?:{_UNDER_PATTERN} cc by|cc by(?= nc| nd| sa\b| \d\.\d| version| license))(?: nc| nd| sa)*"
    ),
    "unlicense": f"{_UNDER_PATTERN} unlicense|unencumbered software released into the public domain",
    "public_domain": (
        f"(?:(?:{_THIS_WORK_PATTERN} (?:is|are|was|were|ha(?:s|ve) been) |hereby |^)"
        f"(?:hereby )?(?:released|placed|dedicated)|{_THIS_WORK_PATTERN} (?:is|are)"
        f"|(?:release|place|dedicate)[sd]? {_THIS_WORK_PATTERN}) (?:in|into|to) the public domain"
    ),
    "as_is": f"provided{_WORD_GAP_PATTERN} as is",
    "no_liability": "in no event (?:shall|will)",
}


@dataclass(frozen=True)
class LicenseRule:
    """A rule that identifies a licence with a regex over consecutive sentence ids.

    `{version}` is the first version in the matched sentences, and `{name}` is the licence named in
    the first sentence. Full licence texts cite other licences and include sample notices, so
    licences whose ids start with a prefix in `cites` are ignored when they appear after the title.
    """

    license: str
    ids: str
    cites: tuple[str, ...] = ()


# Treat "All rights reserved" as part of the copyright line when a licence directly follows it.
_COPYRIGHT_HOLDERS_PATTERN = "(copyright reserved?){0,8}"
_GNU = ("AGPL", "LGPL", "GPL")

# Each sentence is consumed by the first matching rule, so more specific rules must come first.
RULES = (
    LicenseRule("AGPL{version}", "agpl_title", _GNU),
    LicenseRule("LGPL{version}", "lgpl_title", _GNU),
    LicenseRule("GPL{version}", "gpl_title", _GNU),
    LicenseRule("GFDL{version}", "gfdl_title", (*_GNU, "GFDL", "CC-BY-SA")),
    LicenseRule(
        "MPL{version}", "mpl_title", (*_GNU, "MPL", "LicenseRef-All-Rights-Reserved")
    ),
    LicenseRule("Apache{version}", "apache_title", ("Apache",)),
    LicenseRule("{name}", "spdx_tag (copyright reserved?)*"),
    LicenseRule("{name}{version}", "cc_grant"),
    LicenseRule(
        "BSD-4-Clause",
        f"{_COPYRIGHT_HOLDERS_PATTERN} bsd_use bsd_source bsd_binary bsd_advertising",
    ),
    LicenseRule(
        "BSD-3-Clause",
        f"{_COPYRIGHT_HOLDERS_PATTERN} bsd_use bsd_source bsd_binary bsd_endorse",
    ),
    LicenseRule(
        "BSD-2-Clause", f"{_COPYRIGHT_HOLDERS_PATTERN} bsd_use bsd_source bsd_binary"
    ),
    LicenseRule("BSD-3-Clause", f"{_COPYRIGHT_HOLDERS_PATTERN} bsd3_grant"),
    LicenseRule("BSD-2-Clause", f"{_COPYRIGHT_HOLDERS_PATTERN} bsd2_grant"),
    LicenseRule("BSD", f"{_COPYRIGHT_HOLDERS_PATTERN} bsd_grant"),
    LicenseRule("MIT-0", f"{_COPYRIGHT_HOLDERS_PATTERN} mit_permission as_is"),
    LicenseRule(
        "MIT", f"{_COPYRIGHT_HOLDERS_PATTERN} (mit_permission mit_notice? | mit_grant)"
    ),
    LicenseRule("ISC", f"{_COPYRIGHT_HOLDERS_PATTERN} (isc_permission | isc_grant)"),
    LicenseRule("Zlib", "zlib_permission zlib_origin"),
    LicenseRule(
        "Apache{version}",
        f"{_COPYRIGHT_HOLDERS_PATTERN} apache_grant apache_compliance? apache_copy*",
    ),
    LicenseRule("AGPL{version}", f"{_COPYRIGHT_HOLDERS_PATTERN} agpl_grant"),
    LicenseRule("LGPL{version}", f"{_COPYRIGHT_HOLDERS_PATTERN} lgpl_grant"),
    LicenseRule("GPL{version}", f"{_COPYRIGHT_HOLDERS_PATTERN} gpl_grant"),
    LicenseRule("GFDL{version}", "gfdl_grant"),
    LicenseRule("MPL{version}", "mpl_grant"),
    LicenseRule("EPL{version}", f"{_COPYRIGHT_HOLDERS_PATTERN} epl_grant"),
    LicenseRule("CC0-1.0", "public_domain? cc0_grant"),
    LicenseRule("Unlicense", "unlicense"),
    LicenseRule("LicenseRef-Public-Domain", "public_domain"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "reserved"),
)
