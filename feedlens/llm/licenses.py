"""Scan texts for licence statements with ordered signature rules.

Signatures are regular expressions over a text's plain words. Texts are first searched for the
rules' keywords, and only those that hold one are normalised and run the rules of the keywords
they hold. A detection is suppressed if it lies within one of higher priority, or of the same
priority and greater length, so "GNU General Public License, version 3" is not also reported
as a GPL of unknown version. Everything is a Spark expression over a single row; nothing is
shuffled and no Python runs on the executors.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.names import free_names

#: Phrases that are always reported, wherever their words stand one after the other.
BASE_PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))
_BASE_KEYWORDS = {"cc", "general", "reserved"}

_VERSION = "(?: version)? v? ?"
_LATER = "(?: or(?: at your option)?(?: any)? later(?: version)?)"

#: Label, priority, keyword and signature. A signature's every match holds the keyword. Signatures run over lower-case words with one space
#: between them, so "Apache License, Version 2.0" reads "apache license version 2 0".
_STATEMENTS = (
    ("apache-1.0", 30, "apache", f"apache(?: software)? licen[cs]e{_VERSION}1 0"),
    ("apache-1.1", 30, "apache", f"apache(?: software)? licen[cs]e{_VERSION}1 1"),
    ("apache-2.0", 30, "apache", f"apache(?: software)? licen[cs]e{_VERSION}2(?: 0)?"),
    ("apache-2.0", 30, "apache", "apache 2(?: 0)?"),
    ("apache-2.0", 30, "apache", "apache org licenses license 2 0"),
    ("apache", 10, "apache", "apache(?: software)? licen[cs]e"),
    ("mit", 30, "license", "(?:the )?mit license"),
    ("mit", 30, "licence", "(?:the )?mit licence"),
    ("mit", 30, "licensed", "licensed under(?: the)?(?: terms of)?(?: the)? mit"),
    ("mit", 20, "permission", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit-0", 40, "attribution", "mit no attribution(?: licen[cs]e)?"),
    ("x11", 30, "x11", "x11 licen[cs]e"),
    ("isc", 30, "isc", "isc licen[cs]e"),
    ("isc", 20, "permission", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("0bsd", 40, "bsd", "(?:zero clause bsd|bsd zero clause)(?: licen[cs]e)?"),
    ("0bsd", 40, "0bsd", "0bsd(?: licen[cs]e)?"),
    ("bsd-2-clause", 30, "bsd", "(?:simplified|freebsd|2 clause|two clause) bsd(?: licen[cs]e)?"),
    ("bsd-2-clause", 30, "bsd", "bsd 2 clause(?: licen[cs]e)?"),
    ("bsd-3-clause", 30, "bsd", "(?:new|modified|revised|3 clause|three clause) bsd(?: licen[cs]e)?"),
    ("bsd-3-clause", 30, "bsd", "bsd 3 clause(?: licen[cs]e)?"),
    ("bsd-4-clause", 30, "bsd", "(?:original|old|4 clause|four clause) bsd(?: licen[cs]e)?"),
    ("bsd-4-clause", 30, "bsd", "bsd 4 clause(?: licen[cs]e)?"),
    ("bsd", 10, "bsd", "bsd(?: style)? licen[cs]e"),
    ("bsd", 10, "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("agpl-1.0", 50, "affero", f"(?:gnu )?affero general public licen[cs]e{_VERSION}1(?: 0)?"),
    ("agpl-3.0-or-later", 60, "affero", f"(?:gnu )?affero general public licen[cs]e{_VERSION}3(?: 0)?{_LATER}"),
    ("agpl-3.0", 50, "affero", f"(?:gnu )?affero general public licen[cs]e{_VERSION}3(?: 0)?"),
    ("agpl", 40, "affero", "(?:gnu )?affero general public licen[cs]e"),
    ("agpl-3.0", 50, "agpl", f"agpl{_VERSION}3(?: 0)?"),
    ("lgpl-2.0", 50, "lesser", f"(?:gnu )?lesser general public licen[cs]e{_VERSION}2(?: 0)?"),
    ("lgpl-2.0", 50, "library", f"(?:gnu )?library general public licen[cs]e{_VERSION}2(?: 0)?"),
    ("lgpl-2.1", 55, "lesser", f"(?:gnu )?lesser general public licen[cs]e{_VERSION}2 1"),
    ("lgpl-3.0", 50, "lesser", f"(?:gnu )?lesser general public licen[cs]e{_VERSION}3(?: 0)?"),
    ("lgpl", 40, "lesser", "(?:gnu )?lesser general public licen[cs]e"),
    ("lgpl", 40, "library", "(?:gnu )?library general public licen[cs]e"),
    ("lgpl-2.1", 55, "lgpl", f"lgpl{_VERSION}2 1"),
    ("lgpl-3.0", 50, "lgpl", f"lgpl{_VERSION}3(?: 0)?"),
    ("gpl-1.0", 30, "general", f"(?:gnu )?general public licen[cs]e{_VERSION}1(?: 0)?"),
    ("gpl-2.0-or-later", 35, "general", f"(?:gnu )?general public licen[cs]e{_VERSION}2(?: 0)?{_LATER}"),
    ("gpl-2.0", 30, "general", f"(?:gnu )?general public licen[cs]e{_VERSION}2(?: 0)?"),
    ("gpl-3.0-or-later", 35, "general", f"(?:gnu )?general public licen[cs]e{_VERSION}3(?: 0)?{_LATER}"),
    ("gpl-3.0", 30, "general", f"(?:gnu )?general public licen[cs]e{_VERSION}3(?: 0)?"),
    ("gpl-any", 20, "general", "(?:gnu )?general public licen[cs]e"),
    ("gpl-2.0", 30, "gpl", f"(?:gnu )?gpl{_VERSION}2(?: 0)?"),
    ("gpl-3.0", 30, "gpl", f"(?:gnu )?gpl{_VERSION}3(?: 0)?"),
    ("gpl-any", 20, "gpl", "(?:gnu )?gpl"),
    ("lgpl", 20, "lgpl", "(?:gnu )?lgpl"),
    ("agpl", 20, "agpl", "(?:gnu )?agpl"),
    ("mpl", 20, "mpl", "under(?: the)?(?: terms of)?(?: the)? mpl"),
    ("epl", 20, "epl", "under(?: the)?(?: terms of)?(?: the)? epl"),
    ("mpl-1.0", 56, "mpl", f"(?:under(?: the)?(?: terms of)?(?: the)? )?mpl{_VERSION}1 0"),
    ("mpl-1.1", 56, "mpl", f"(?:under(?: the)?(?: terms of)?(?: the)? )?mpl{_VERSION}1 1"),
    ("mpl-2.0", 56, "mpl", f"(?:under(?: the)?(?: terms of)?(?: the)? )?mpl{_VERSION}2(?: 0)?"),
    ("epl-1.0", 56, "epl", f"(?:under(?: the)?(?: terms of)?(?: the)? )?epl{_VERSION}1(?: 0)?"),
    ("epl-2.0", 56, "epl", f"(?:under(?: the)?(?: terms of)?(?: the)? )?epl{_VERSION}2(?: 0)?"),
    ("gpl-2.0", 30, "gplv2", "gplv2"),
    ("gpl-3.0", 30, "gplv3", "gplv3"),
    ("lgpl-3.0", 30, "lgplv3", "lgplv3"),
    ("agpl-3.0", 30, "agplv3", "agplv3"),
    ("gfdl-1.1", 30, "documentation", f"(?:gnu )?free documentation licen[cs]e{_VERSION}1 1"),
    ("gfdl-1.2", 30, "documentation", f"(?:gnu )?free documentation licen[cs]e{_VERSION}1 2"),
    ("gfdl-1.3", 30, "documentation", f"(?:gnu )?free documentation licen[cs]e{_VERSION}1 3"),
    ("gfdl", 20, "documentation", "(?:gnu )?free documentation licen[cs]e"),
    ("mpl-1.0", 30, "mozilla", f"mozilla public licen[cs]e{_VERSION}1 0"),
    ("mpl-1.1", 30, "mozilla", f"mozilla public licen[cs]e{_VERSION}1 1"),
    ("mpl-2.0", 30, "mozilla", f"mozilla public licen[cs]e{_VERSION}2(?: 0)?"),
    ("mpl", 20, "mozilla", "mozilla public licen[cs]e"),
    ("epl-1.0", 30, "eclipse", f"eclipse public licen[cs]e{_VERSION}1(?: 0)?"),
    ("epl-2.0", 30, "eclipse", f"eclipse public licen[cs]e{_VERSION}2(?: 0)?"),
    ("epl", 20, "eclipse", "eclipse public licen[cs]e"),
    ("edl-1.0", 30, "eclipse", f"eclipse distribution licen[cs]e(?:{_VERSION}1(?: 0)?)?"),
    ("eupl-1.1", 30, "european", f"european union public licen[cs]e{_VERSION}1 1"),
    ("eupl-1.2", 30, "european", f"european union public licen[cs]e{_VERSION}1 2"),
    ("eupl", 20, "european", "european union public licen[cs]e"),
    ("cddl-1.0", 30, "cddl", f"cddl{_VERSION}1(?: 0)?"),
    ("cddl", 20, "common", "common development and distribution licen[cs]e"),
    ("cpl-1.0", 20, "common", f"common public licen[cs]e(?:{_VERSION}1 0)?"),
    ("artistic-1.0", 30, "artistic", f"artistic licen[cs]e{_VERSION}1(?: 0)?"),
    ("artistic-2.0", 30, "artistic", f"artistic licen[cs]e{_VERSION}2(?: 0)?"),
    ("artistic", 20, "artistic", "artistic licen[cs]e"),
    ("bsl-1.0", 30, "boost", f"boost software licen[cs]e(?:{_VERSION}1 0)?"),
    ("busl-1.1", 30, "business", f"business source licen[cs]e(?:{_VERSION}1 1)?"),
    ("elastic-2.0", 30, "elastic", f"elastic licen[cs]e(?:{_VERSION}2(?: 0)?)?"),
    ("sspl-1.0", 30, "server", f"server side public licen[cs]e(?:{_VERSION}1)?"),
    ("zlib", 30, "zlib", "zlib(?: libpng)? licen[cs]e"),
    ("libpng", 30, "libpng", "libpng licen[cs]e"),
    ("psf-2.0", 30, "python", f"python software foundation licen[cs]e(?:{_VERSION}2(?: 0)?)?"),
    ("php-3.0", 30, "php", f"php licen[cs]e{_VERSION}3(?: 0)?"),
    ("php-3.01", 35, "php", f"php licen[cs]e{_VERSION}3 01"),
    ("ruby", 30, "ruby", "ruby licen[cs]e"),
    ("openssl", 30, "openssl", "openssl licen[cs]e"),
    ("postgresql", 30, "postgresql", "postgresql licen[cs]e"),
    ("ncsa", 30, "ncsa", "(?:university of illinois )?ncsa(?: open source)? licen[cs]e"),
    ("ms-pl", 30, "microsoft", "microsoft public licen[cs]e"),
    ("ms-rl", 30, "microsoft", "microsoft reciprocal licen[cs]e"),
    ("ofl-1.0", 35, "sil", f"sil open font licen[cs]e{_VERSION}1 0"),
    ("ofl-1.1", 30, "sil", f"sil open font licen[cs]e(?:{_VERSION}1 1)?"),
    ("wtfpl", 30, "wtfpl", "wtfpl"),
    ("beerware", 30, "beerware", "beerware(?: licen[cs]e)?"),
    ("unlicense", 30, "unlicense", "(?:the )?unlicense"),
    ("unlicense", 20, "unencumbered", "free and unencumbered software released into the public domain"),
    ("public-domain", 10, "public", "(?:in|into|to) the public domain"),
    ("odbl-1.0", 30, "database", f"open (?:data commons )?database licen[cs]e(?:{_VERSION}1 0)?"),
    ("odc-by-1.0", 30, "commons", f"open data commons attribution licen[cs]e(?:{_VERSION}1 0)?"),
    ("pddl-1.0", 30, "domain", "public domain dedication and licen[cs]e"),
    ("cc0-1.0", 40, "cc0", "(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-4.0", 30, "cc", "cc by 4 0"),
    ("cc-by-3.0", 30, "cc", "cc by 3 0"),
    ("cc-by-2.5", 30, "cc", "cc by 2 5"),
    ("cc-by-2.0", 30, "cc", "cc by 2 0"),
    ("cc-by-sa-4.0", 50, "cc", "cc by sa 4 0"),
    ("cc-by-sa-3.0", 50, "cc", "cc by sa 3 0"),
    ("cc-by-sa", 40, "cc", "cc by sa"),
    ("cc-by-nd-4.0", 50, "cc", "cc by nd 4 0"),
    ("cc-by-nd", 40, "cc", "cc by nd"),
    ("cc-by-nc-4.0", 50, "cc", "cc by nc 4 0"),
    ("cc-by-nc-3.0", 50, "cc", "cc by nc 3 0"),
    ("cc-by-nc", 40, "cc", "cc by nc"),
    ("cc-by-nc-sa-4.0", 70, "cc", "cc by nc sa 4 0"),
    ("cc-by-nc-sa-3.0", 70, "cc", "cc by nc sa 3 0"),
    ("cc-by-nc-sa", 60, "cc", "cc by nc sa"),
    ("cc-by-nc-nd-4.0", 70, "cc", "cc by nc nd 4 0"),
    ("cc-by-nc-nd", 60, "cc", "cc by nc nd"),
    ("cc-by-sa", 50, "creative", "creative commons attribution share ?alike"),
    ("cc-by-nd", 50, "creative", "creative commons attribution no ?deriv(?:ative)?s?"),
    ("cc-by-nc", 50, "creative", "creative commons attribution non ?commercial"),
    ("cc-by-nc-sa", 60, "creative", "creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc-nd", 60, "creative", "creative commons attribution non ?commercial no ?deriv(?:ative)?s?"),
    ("cc-by", 40, "creative", "creative commons attribution"),
    ("creative-commons", 10, "creative", "creative commons(?: licen[cs]e)?"),
    ("no-reuse", 30, "reproduced", "(?:may|must) not be reproduced(?: or \\S+){0,3} without(?: prior)?(?: written)? (?:permission|consent)"),
    ("no-reuse", 30, "copied", "(?:may|must) not be copied(?: or \\S+){0,3} without(?: prior)?(?: written)? (?:permission|consent)"),
    ("no-reuse", 30, "unauthorized", "unauthorized (?:copying|use|reproduction|distribution)"),
    ("proprietary", 20, "proprietary", "(?:proprietary and confidential|confidential and proprietary)"),
    ("copyright", 10, "copyright", "copyright(?: c)? (?:19|20)[0-9]{2}"),
    ("spdx", 10, "spdx", "spdx license identifier \\S+(?: [0-9]+)*"),
)

#: SPDX identifiers, found after "SPDX-License-Identifier:".
SPDX_IDS = """
    0BSD AFL-1.1 AFL-1.2 AFL-2.0 AFL-2.1 AFL-3.0 AGPL-1.0 AGPL-1.0-only AGPL-1.0-or-later AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later
    Apache-1.0 Apache-1.1 Apache-2.0 APSL-1.0 APSL-1.1 APSL-1.2 APSL-2.0 Artistic-1.0 Artistic-1.0-Perl Artistic-1.0-cl8 Artistic-2.0
    Beerware BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause BSD-2-Clause-Patent BSD-2-Clause-Views BSD-3-Clause BSD-3-Clause-Attribution
    BSD-3-Clause-Clear BSD-3-Clause-LBNL BSD-4-Clause BSD-4-Clause-UC BSD-Protection BSD-Source-Code BSL-1.0 BUSL-1.1 bzip2-1.0.6
    CAL-1.0 CATOSL-1.1 CC0-1.0 CC-BY-1.0 CC-BY-2.0 CC-BY-2.5 CC-BY-3.0 CC-BY-4.0 CC-BY-NC-1.0 CC-BY-NC-2.0 CC-BY-NC-2.5 CC-BY-NC-3.0
    CC-BY-NC-4.0 CC-BY-NC-ND-1.0 CC-BY-NC-ND-2.0 CC-BY-NC-ND-2.5 CC-BY-NC-ND-3.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-1.0 CC-BY-NC-SA-2.0
    CC-BY-NC-SA-2.5 CC-BY-NC-SA-3.0 CC-BY-NC-SA-4.0 CC-BY-ND-1.0 CC-BY-ND-2.0 CC-BY-ND-2.5 CC-BY-ND-3.0 CC-BY-ND-4.0 CC-BY-SA-1.0
    CC-BY-SA-2.0 CC-BY-SA-2.5 CC-BY-SA-3.0 CC-BY-SA-4.0 CDDL-1.0 CDDL-1.1 CDLA-Permissive-1.0 CDLA-Permissive-2.0 CDLA-Sharing-1.0
    CECILL-1.0 CECILL-1.1 CECILL-2.0 CECILL-2.1 CECILL-B CECILL-C ClArtistic CPAL-1.0 CPL-1.0 CUA-OPL-1.0 curl ECL-1.0 ECL-2.0 EFL-1.0
    EFL-2.0 Elastic-2.0 EPL-1.0 EPL-2.0 EUDatagrid EUPL-1.0 EUPL-1.1 EUPL-1.2 Fair FSFAP FTL GFDL-1.1 GFDL-1.1-only GFDL-1.1-or-later
    GFDL-1.2 GFDL-1.2-only GFDL-1.2-or-later GFDL-1.3 GFDL-1.3-only GFDL-1.3-or-later GPL-1.0 GPL-1.0-only GPL-1.0-or-later GPL-2.0
    GPL-2.0-only GPL-2.0-or-later GPL-3.0 GPL-3.0-only GPL-3.0-or-later HPND ICU IJG ImageMagick Intel IPA IPL-1.0 ISC JSON LGPL-2.0
    LGPL-2.0-only LGPL-2.0-or-later LGPL-2.1 LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only LGPL-3.0-or-later Libpng libpng-2.0
    LPL-1.0 LPL-1.02 LPPL-1.0 LPPL-1.1 LPPL-1.2 LPPL-1.3a LPPL-1.3c MirOS MIT MIT-0 MIT-CMU MIT-Modern-Variant MPL-1.0 MPL-1.1 MPL-2.0
    MPL-2.0-no-copyleft-exception MS-PL MS-RL MulanPSL-1.0 MulanPSL-2.0 NASA-1.3 NCSA NPL-1.0 NPL-1.1 NTP ODbL-1.0 ODC-By-1.0 OFL-1.0
    OFL-1.1 OLDAP-2.8 OpenSSL OSL-1.0 OSL-1.1 OSL-2.0 OSL-2.1 OSL-3.0 PDDL-1.0 PHP-3.0 PHP-3.01 PostgreSQL PSF-2.0 Python-2.0 QPL-1.0
    RPL-1.1 RPL-1.5 Ruby SISSL Sleepycat SPL-1.0 SSPL-1.0 TCL Unicode-3.0 Unicode-DFS-2015 Unicode-DFS-2016 Unlicense UPL-1.0 Vim W3C
    WTFPL X11 Xnet Zend-2.0 Zlib zlib-acknowledgement ZPL-1.1 ZPL-2.0 ZPL-2.1
""".split()

#: Families whose identifiers are also found on their own, as in "MPL-2.0".
_FAMILIES = "afl agpl apsl busl cddl cecill cpal epl eupl gfdl gpl lgpl lppl mpl odbl ofl osl sspl zpl".split()


def _spdx_signatures() -> tuple[tuple[str, int, str, str], ...]:
    rows = []
    for label in map(str.lower, SPDX_IDS):
        words = label.replace("-", " ").replace(".", " ")
        rows.append((label, 90, "spdx", f"spdx license identifier {words}"))
        if words.split()[0] in _FAMILIES:
            rows.append((label, 56, words.split()[0], words))
    return tuple(rows)


SIGNATURES = (*_STATEMENTS, *_spdx_signatures())

#: Values that are added up or compared one by one, so that time stays near linear in a text's detections.
_BLOCK = 64
_RULES = "array<struct<label:string,priority:int,keyword:string,signature:string>>"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD_IN_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once, however often and deep in lambdas it is used."""
    return F.element_at(F.transform(F.array(value), lambda v: use(v)), 1)


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _blocks(values: Column) -> Column:
    """``values`` cut into arrays of ``_BLOCK``; an empty array is one empty block."""

    def cut(values: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)), F.lit(_BLOCK))
        return F.transform(starts, lambda i: F.slice(values, i + 1, _BLOCK))

    return _with(values, cut)


def _running_sums(values: Column) -> Column:
    """The sum of each value and all before it: those of its block one by one, earlier blocks by their sums."""

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda n, x: n + x)

    def of_block(block: Column, before: Column) -> Column:
        return F.transform(block, lambda _, i: before + total(F.slice(block, 1, i + 1)))

    def of_blocks(blocks: Column, totals: Column) -> Column:
        return F.flatten(F.transform(blocks, lambda block, b: _with(total(F.slice(totals, 1, b)), lambda before: of_block(block, before))))

    return _with(_blocks(values), lambda blocks: _with(F.transform(blocks, total), lambda totals: of_blocks(blocks, totals)))


def _places(words: Column, signature: Column) -> Column:
    """First word and end of each match; ``words`` has a space before and after every word."""
    pattern = F.concat(F.lit(" "), signature, F.lit("(?= )"))
    between = F.transform(F.split(words, pattern), _spaces)
    matched = F.transform(F.regexp_extract_all(words, pattern, F.lit(0)), _spaces)

    def places(between: Column, matched: Column) -> Column:
        # Each match starts after the text before it and after all earlier texts and matches.
        starts = _running_sums(F.zip_with(between, F.concat(F.array(F.lit(0)), matched), lambda b, m: b + m))

        def place(start: Column, size: Column) -> Column:
            return F.struct(start.cast("long").alias("start"), (start + size).cast("long").alias("end"))

        return F.zip_with(F.slice(starts, 1, F.size(matched)), matched, place)

    nowhere = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return _with(matched, lambda m: F.when(F.size(m) > 0, _with(between, lambda b: places(b, m))).otherwise(nowhere))


def _detections(words: Column, rules: Column) -> Column:
    def of_rule(rule: Column) -> Column:
        return F.transform(
            _places(words, rule["signature"]),
            lambda p: F.struct(rule["label"].alias("label"), rule["priority"].alias("priority"), p["start"].alias("start"), p["end"].alias("end")),
        )

    return F.flatten(F.transform(rules, of_rule))


def _unsuppressed(found: Column) -> Column:
    """Detections, by place, that no containing one outranks by priority or, at equal priority, by length."""

    def outranks(other: Column, own: Column) -> Column:
        longer = (other["end"] - other["start"]) > (own["end"] - own["start"])
        inside = (other["start"] <= own["start"]) & (own["end"] <= other["end"])
        return inside & ((other["priority"] > own["priority"]) | ((other["priority"] == own["priority"]) & longer))

    # In this order a detection stands behind all that outrank it, so its own block and those
    # earlier blocks that reach into it are all it has to be compared with.
    order = F.transform(found, lambda d: F.struct(d["start"], -d["end"], -d["priority"], d.alias("found")))
    ordered = F.transform(F.array_sort(order), lambda d: d["found"])

    def of_block(blocks: Column, reach: Column, block: Column, b: Column) -> Column:
        near = F.filter(F.slice(blocks, 1, b + 1), lambda _, i: F.get(reach, i) > block[0]["start"])
        return _with(F.flatten(near), lambda near: F.filter(block, lambda own: ~F.exists(near, lambda other: outranks(other, own))))

    def of_blocks(blocks: Column) -> Column:
        reach = F.transform(blocks, lambda block: F.array_max(F.transform(block, lambda d: d["end"])))
        return _with(reach, lambda reach: F.flatten(F.transform(blocks, lambda block, b: of_block(blocks, reach, block, b))))

    return F.when(F.size(found) > 0, _with(_blocks(ordered), of_blocks)).otherwise(found)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """``documents`` with the licence statements of each whole text.

    Words are lower-cased runs of letters and digits; every non-ASCII character counts as a
    letter. Adds ``n_words``, ``base`` (all places of ``BASE_PHRASES``) and ``licenses`` (the
    signatures' detections that no other suppresses): arrays of label, priority, start and end
    (in words from 0, end exclusive). A null or empty text has no words and no detections.
    Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    keywords = sorted({keyword for _, _, keyword, _ in SIGNATURES} | _BASE_KEYWORDS)
    one_of = "|".join(keywords)
    plain = F.regexp_replace(F.translate(text, _UPPER, _LOWER), _BETWEEN_WORDS, " ")
    words = F.when(text.rlike(f"(?i)(?<![A-Za-z0-9])(?:{one_of})(?![A-Za-z0-9])"), F.concat(F.lit(" "), F.trim(plain), F.lit(" ")))
    names = ("label", "priority", "keyword", "signature")
    rules = F.from_json(F.lit(json.dumps([dict(zip(names, rule)) for rule in SIGNATURES])), _RULES)
    phrases = F.array(*(F.struct(F.lit(label).alias("label"), F.lit(100).alias("priority"), F.lit(p).alias("signature")) for p, label in BASE_PHRASES))

    def scan(words: Column) -> Column:
        held = F.array_distinct(F.regexp_extract_all(words, F.lit(f" ({one_of})(?= )"), F.lit(1)))
        candidates = _with(held, lambda held: F.filter(rules, lambda rule: F.array_contains(held, rule["keyword"])))
        return F.struct(_detections(words, phrases).alias("base"), _with(_detections(words, candidates), _unsuppressed).alias("licenses"))

    nothing = F.array().cast("array<struct<label:string,priority:int,start:bigint,end:bigint>>")
    scanned = documents.withColumns({"n_words": F.regexp_count(text, F.lit(_WORD_IN_ANY_CASE)).cast("long")})
    (found,) = free_names(documents, "found")
    scanned = scanned.withColumn(found, _with(words, lambda w: F.when(w.isNotNull(), scan(w))))
    return scanned.withColumns({c: F.coalesce(f"{found}.{c}", nothing) for c in ("base", "licenses")}).drop(found)
