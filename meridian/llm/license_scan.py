"""License notices in texts, by ordered signature rules.

Each rule is a regular expression over a text's normalized words with a
keyword that any match must contain; a rule runs only on texts that hold its
keyword. Rules come in priority order (an exact license version before its
family, a full notice before a bare name). Where detections overlap, one that
lies inside another of the same or higher priority is suppressed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases whose every place is counted, with their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Families with versions: label, wordings of the name, short names that mean the
# license only beside a version or in a notice, keyword, versions. A name comes
# before the names that it contains.
VERSIONED = (
    ("agpl", r"(?:gnu )?affero (?:general public licen[cs]e|gpl)|(?:gnu )?agpl", "", "agpl|affero", ("1", "3")),
    ("lgpl", r"(?:gnu )?(?:lesser|library) (?:general public licen[cs]e|gpl)|(?:gnu )?lgpl", "", "lgpl|lesser g|library g", ("2", "2 1", "3")),
    ("gpl", r"(?:gnu )?general public licen[cs]e|(?:gnu )?gpl", "", "gpl|general public", ("1", "2", "3")),
    ("gfdl", r"(?:gnu )?free documentation licen[cs]e|gfdl|gnu fdl", "", "free documentation|gfdl|gnu fdl", ("1 1", "1 2", "1 3")),
    ("apache", r"apache (?:software )?licen[cs]e", "apache|asl", "apache|asl", ("1 0", "1 1", "2 0", "2")),
    ("mpl", r"mozilla public licen[cs]e", "mpl", "mozilla|mpl", ("1 0", "1 1", "2 0")),
    ("epl", r"eclipse public licen[cs]e", "epl", "eclipse|epl", ("1 0", "2 0")),
    ("eupl", r"european union public licen[cs]e", "eupl", "european union|eupl", ("1 0", "1 1", "1 2")),
    ("cddl", r"common development and distribution licen[cs]e", "cddl", "common development|cddl", ("1 0", "1 1")),
    ("cpl", r"common public licen[cs]e", "cpl", "common public|cpl", ("1 0",)),
    ("osl", r"open software licen[cs]e", "osl", "open software|osl", ("1 0", "2 0", "2 1", "3 0")),
    ("afl", r"academic free licen[cs]e", "afl", "academic free|afl", ("1 1", "1 2", "2 0", "2 1", "3 0")),
    ("artistic", r"artistic licen[cs]e", "artistic", "artistic", ("1 0", "2 0")),
    ("bsl", r"boost software licen[cs]e", "bsl", "boost|bsl", ("1 0",)),
    ("ofl", r"(?:sil )?open font licen[cs]e", "ofl", "open font|ofl", ("1 0", "1 1")),
    ("odc-by", r"open data commons attribution licen[cs]e", "odc by", "open data commons|odc by", ("1 0",)),
    ("odbl", r"open database licen[cs]e", "odbl", "open database|odbl", ("1 0",)),
    ("zpl", r"zope public licen[cs]e", "zpl", "zope|zpl", ("1 1", "2 0", "2 1")),
    ("php", r"php licen[cs]e", "", "php licen", ("3 0", "3 01")),
    ("python", r"python (?:software foundation )?licen[cs]e", "", "python", ("2", "2 0")),
)

# What may come before a name, and how a version stands beside it.
NOTICE = r"(?:licen[cs]ed|released|distributed|published|available|modify it) under (?:the )?(?:terms of (?:the )?)?"
BESIDE = (
    r"(?:{notice})?(?:(?:{name})(?: as published by the free software foundation)?(?: either)? ?(?:v(?:ersion)? ?)?{version}"
    r"(?: only| or later)?|version {version} of the (?:{name}))"
)

CREATIVE_COMMONS = {
    "cc-by": "attribution", "cc-by-sa": "attribution share ?alike", "cc-by-nd": "attribution no ?deriv(?:ative)?s",
    "cc-by-nc": "attribution non ?commercial", "cc-by-nc-sa": "attribution non ?commercial share ?alike",
    "cc-by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s",
}

# Single rules: label, pattern, keyword.
SINGLE = (
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy", "hereby granted"),
    ("isc", r"permission to use copy modify and or distribute this software for any purpose", "permission to use"),
    ("bsd", r"redistribution and use in source and binary forms", "redistribution"),
    ("bsd-3-clause", r"neither the name of .{1,80}? may be used to endorse or promote", "endorse or promote"),
    ("zlib", r"this software is provided as is without any express or implied warranty", "provided as is"),
    ("unlicense", r"free and unencumbered software released into the public domain", "unencumbered"),
    ("wtfpl", r"do what the fuck you want to public license", "want to public"),
    ("cc0", r"cc0(?: 1 0)?(?: universal)?|creative commons zero|creativecommons org publicdomain zero", "cc0|creative commons zero|publicdomain zero"),
    ("bsd-4-clause", r"(?:original|4 clause|four clause) bsd licen[cs]e|bsd 4 clause(?: license)?", "bsd"),
    ("x11", r"except as contained in this notice the names? of .{1,80}? shall not be used in advertising", "except as contained"),
    ("cc0", r"has waived all copyright and related (?:or|and) neighbou?ring rights", "has waived all copyright"),
    ("mit", rf"(?:the )?mit licen[cs]e|{NOTICE}mit|licen[cs]e mit", "mit"),
    ("bsd-2-clause", r"(?:simplified|2 clause|two clause) bsd license|bsd 2 clause(?: license)?", "bsd"),
    ("bsd-3-clause", r"(?:new|revised|modified|3 clause|three clause) bsd license|bsd 3 clause(?: license)?", "bsd"),
    ("bsd", rf"bsd licen[cs]e|{NOTICE}bsd|licen[cs]e bsd", "bsd"),
    ("isc", rf"isc licen[cs]e|{NOTICE}isc|licen[cs]e isc", "isc"),
    ("public-domain", r"(?:in|into|to) the public domain|public domain dedication", "public domain"),
    ("all-rights-reserved", r"all rights reserved", "all rights reserved"),
    ("proprietary", r"proprietary and confidential|unauthori[sz]ed copying of this file", "proprietary|copying of this file"),
)

# Sentences of license texts, and addresses of licenses.
SENTENCES = (
    ("apache-2.0", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("apache-2.0", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("apache-2.0", "apache org licenses license 2 0"),
    ("apache-1.1", "this product includes software developed by the apache software foundation"),
    ("mpl-2.0", "if a copy of the mpl was not distributed with this file you can obtain one at"),
    ("gpl-2", "the gnu general public license is intended to guarantee your freedom to share and change free software"),
    ("gpl-3", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("agpl-3", "the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("lgpl-2.1", "this license the lesser general public license applies to some specially designated software packages"),
    ("gfdl", "the purpose of this license is to make a manual textbook or other functional and useful document free"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("bsd", "redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-4-clause", "all advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("zlib", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("bsl-1.0", "boost org license 1 0"),
    ("unlicense", "anyone is free to copy modify publish use compile sell or distribute this software"),
    ("unlicense", "unlicense org"),
    ("ofl", "the goals of the open font license ofl are to stimulate worldwide development of collaborative font projects"),
    ("ofl", "scripts sil org ofl"),
    ("artistic-1.0", "the copyright holder maintains some semblance of artistic control over the development of the package"),
    ("beerware", "as long as you retain this notice you can do whatever you want with this stuff"),
    ("postgresql", "for any purpose without fee and without a written agreement is hereby granted"),
    ("json", "the software shall be used for good not evil"),
    ("openssl", "this product includes software developed by the openssl project"),
)

# Licenses known by one name.
NAMES = {
    "0bsd": "zero clause bsd license", "apsl": "apple public source license", "beerware": "beer ware license", "blueoak": "blue oak model license",
    "busl": "business source license", "cecill": "cecill free software license agreement", "commons-clause": "commons clause",
    "ecl": "educational community license", "elastic": "elastic license", "hippocratic": "hippocratic license", "icu": "icu license",
    "ijg": "independent jpeg group license", "ipl": "ibm public license", "lppl": "latex project public license", "ms-pl": "microsoft public license",
    "ms-rl": "microsoft reciprocal license", "mulanpsl": "mulan permissive software license", "ncsa": "ncsa open source license",
    "npl": "netscape public license", "openldap": "openldap public license", "openrail": "creativeml open rail m", "openssl": "openssl license",
    "pddl": "public domain dedication and license", "postgresql": "postgresql license", "qpl": "q public license", "rpl": "reciprocal public license",
    "sleepycat": "sleepycat license", "spl": "sun public license", "sspl": "server side public license", "unicode": "unicode license agreement",
    "unlicense": "the unlicense", "upl": "universal permissive license", "vim": "vim license", "w3c": "w3c software notice and license",
    "x11": "x11 license", "zlib": "zlib license",
}

# Identifiers of the SPDX list that mean a license only after a tag or in an address.
IDENTIFIERS = """
    0BSD AAL Abstyles Adobe-2006 Adobe-Glyph ADSL Afmparse Aladdin AMDPLPA AML AMPAS ANTLR-PD APAFML APL-1.0 APSL-1.0 APSL-1.1 APSL-1.2 APSL-2.0
    Bahyph Barr Beerware BitTorrent-1.0 BitTorrent-1.1 BlueOak-1.0.0 Borceux BSD-1-Clause BSD-2-Clause BSD-2-Clause-Patent BSD-3-Clause
    BSD-3-Clause-Attribution BSD-3-Clause-Clear BSD-3-Clause-LBNL BSD-4-Clause BSD-4-Clause-UC BSD-Protection BSD-Source-Code BUSL-1.1 bzip2-1.0.6
    Caldera CATOSL-1.1 CDLA-Permissive-1.0 CDLA-Permissive-2.0 CDLA-Sharing-1.0 CECILL-1.0 CECILL-1.1 CECILL-2.0 CECILL-2.1 CECILL-B CECILL-C
    ClArtistic CNRI-Jython CNRI-Python Condor-1.1 CPAL-1.0 CPOL-1.02 Crossword CUA-OPL-1.0 Cube curl D-FSL-1.0 diffmark DOC Dotseqn DSDP dvipdfm
    ECL-1.0 ECL-2.0 EFL-1.0 EFL-2.0 eGenix Elastic-2.0 Entessa ErlPL-1.1 EUDatagrid Eurosym Fair Frameworx-1.0 FreeImage FSFAP FSFUL FSFULLR FTL
    Giftware GL2PS Glide Glulxe gnuplot gSOAP-1.3b HaskellReport HPND IBM-pibs ICU IJG ImageMagick iMatix Imlib2 Info-ZIP Intel Intel-ACPI
    Interbase-1.0 IPA IPL-1.0 ISC JasPer-2.0 JSON LAL-1.2 LAL-1.3 Latex2e Leptonica LGPLLR Libpng libpng-2.0 libtiff LiLiQ-P-1.1 LiLiQ-R-1.1 LPL-1.0
    LPL-1.02 LPPL-1.0 LPPL-1.1 LPPL-1.2 LPPL-1.3a LPPL-1.3c MakeIndex MirOS MIT MIT-0 MIT-advertising MIT-CMU MIT-enna MIT-feh MITNFA Motosoto
    mpich2 MS-PL MS-RL MTLL MulanPSL-1.0 MulanPSL-2.0 Multics Mup NASA-1.3 Naumen NBPL-1.0 NCSA Net-SNMP NetCDF Newsletr NGPL NLOD-1.0 NLPL Nokia
    NOSL Noweb NPL-1.0 NPL-1.1 NPOSL-3.0 NRL NTP OCCT-PL OCLC-2.0 OFL-1.1-RFN OGL-UK-3.0 OGTSL OLDAP-2.8 OML OpenSSL OPL-1.0 OSET-PL-2.1 PDDL-1.0
    PHP-3.0 PHP-3.01 Plexus PostgreSQL psfrag psutils PSF-2.0 Python-2.0 Qhull QPL-1.0 Rdisc RHeCos-1.1 RPL-1.1 RPL-1.5 RPSL-1.0 RSA-MD RSCPL Ruby
    Saxpath SCEA Sendmail SGI-B-1.0 SGI-B-1.1 SGI-B-2.0 SimPL-2.0 SISSL Sleepycat SMLNJ SNIA Spencer-94 SPL-1.0 SSPL-1.0 SugarCRM-1.1.3 SWL TCL
    TMate TORQUE-1.1 TOSL Unicode-DFS-2016 Unicode-TOU Unlicense UPL-1.0 Vim VOSTROM VSL-1.0 W3C Watcom-1.0 Wsuipa WTFPL X11 Xerox XFree86-1.1
    xinetd Xnet xpp XSkat YPL-1.0 YPL-1.1 Zed Zend-2.0 Zimbra-1.3 Zlib zlib-acknowledgement
""".split()
TAGS = r"(?:spdx license identifier|(?:opensource|spdx) org licenses?|choosealicense com licenses)"
# What may follow a license's name in an expression like "GPL-2.0 or later OR MIT".
SUFFIX = re.compile(rb"(?: (?:v?[0-9]+|only|or later|clause|exception|syscall note|by|sa|nc|nd)(?![^ ]))*+")
CONNECTOR = re.compile(rb" (?:or|and|with) ")
WORD = re.compile(rb"[^ ]+")


# Stands for the rule whose detections are labelled by the identifiers after a tag.
TAGGED = "tagged"


class Rule(NamedTuple):
    label: str
    pattern: re.Pattern
    keywords: tuple[bytes, ...]


class Detection(NamedTuple):
    start: int
    end: int
    label: str
    rule: int


def _rule(label: str, pattern: str, keywords: str) -> Rule:
    return Rule(label, re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])".encode()), tuple(k.encode() for k in keywords.split("|")))


@lru_cache(maxsize=1)
def _identifiers() -> tuple[dict[bytes, str], int]:
    """Label of each identifier by its normalized words, and the most words one has."""
    found = {normal_words(identifier)[0]: identifier.lower() for identifier in IDENTIFIERS}
    return found, max(words.count(b" ") for words in found) + 1


def _tagged(normal: bytes, at: int, rule: int) -> Iterator[Detection]:
    """Identifiers of the license expression that starts at ``at``, read once from left
    to right; of several that start alike the longest."""
    known, most = _identifiers()
    while word := WORD.match(normal, at):
        ends, end = [], at
        while len(ends) < most and end >= 0:
            end = normal.find(b" ", end + 1)
            ends.append(end if end >= 0 else len(normal))
        stop = next((e for e in reversed(ends) if normal[at:e] in known), None)
        if stop is not None:
            yield Detection(at, stop, known[normal[at:stop]], rule)
        connector = CONNECTOR.match(normal, SUFFIX.match(normal, max(stop or 0, word.end())).end())
        if not connector:
            return
        at = connector.end()


@lru_cache(maxsize=1)
def signature_rules() -> tuple[Rule, ...]:
    """All rules by falling priority: names with a version, Creative Commons
    deeds, tagged identifiers, sentences, single rules, names without a version."""
    rules = []
    for family, name, short, keywords, versions in VERSIONED:
        for version in sorted(versions, key=len, reverse=True):
            number = version if " " in version else f"{version}(?: 0)?"
            pattern = BESIDE.format(notice=NOTICE, name=f"{name}|{short}" if short else name, version=number)
            rules.append(_rule(f"{family}-{version.replace(' ', '.')}", pattern, keywords))
    for (label, deed), version in product(reversed(CREATIVE_COMMONS.items()), ("4 0", "3 0", "2 5", "2 0", "1 0", "")):
        short = label.replace("-", " ")
        pattern = rf"(?:{short}|creative commons (?:{deed}|{short[3:]})|creativecommons org licenses {short[3:]})(?: international| unported| license)*"
        rules.append(
            _rule(
                label + (f"-{version.replace(' ', '.')}" if version else ""), pattern + (f" {version}" if version else ""),
                f"{short}|creative commons|creativecommons",
            )
        )
    rules.append(_rule(TAGGED, f"{TAGS} ", "spdx|opensource org|choosealicense")._replace(pattern=re.compile(rf"(?<![^ ]){TAGS} ".encode())))
    rules += [_rule(label, sentence, sentence) for label, sentence in SENTENCES]
    rules += [_rule(*single) for single in SINGLE]
    rules += [_rule(label, name, name) for label, name in NAMES.items()]
    for family, name, short, keywords, _ in VERSIONED:
        rules.append(_rule(family, rf"(?:{NOTICE})?(?:{name})" + (rf"|{NOTICE}(?:{short})" if short else ""), keywords))
    return tuple(rules)


_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_NORMAL = bytes(b" "[0] if b in _SEPARATORS else _LOWER[b] for b in range(256))
_BASE = tuple((phrase.encode(), re.compile(rf"(?<![^ ]){phrase}(?![^ ])".encode()), label) for phrase, label in BASE_PHRASES.items())


def normal_words(text: str | None) -> tuple[bytes, int]:
    """The words of a text (digits, letters, anything beyond ASCII; A-Z in
    lower case) joined by single spaces, and their number."""
    found = (text or "").encode().translate(_NORMAL).split()
    return b" ".join(found), len(found)


def detect(normal: bytes) -> list[Detection]:
    """Detections of the signature rules in normalized text, in text order,
    without those that lie inside one of the same or higher priority."""
    found = []
    present: dict[bytes, bool] = {}
    for number, rule in enumerate(signature_rules()):
        for keyword in rule.keywords:
            if keyword not in present:
                present[keyword] = keyword in normal
        if not any(present[keyword] for keyword in rule.keywords):
            continue
        for m in rule.pattern.finditer(normal):
            found += _tagged(normal, m.end(), number) if rule.label == TAGGED else [Detection(*m.span(), rule.label, number)]
    found.sort(key=lambda d: (d.start, -d.end, d.rule))
    kept: list[Detection] = []
    # In this order only an earlier detection can contain a later one, and the
    # widest reach so far per priority tells whether one does.
    reach: dict[int, int] = {}
    for d in found:
        if not any(end >= d.end and rule <= d.rule for rule, end in reach.items()):
            kept.append(d)
        reach[d.rule] = max(reach.get(d.rule, 0), d.end)
    return kept


def scan_text(text: str | None) -> tuple:
    normal, n_words = normal_words(text)
    places, base = [], set()
    for phrase, pattern, label in _BASE:
        if phrase in normal:
            at = [m.start() for m in pattern.finditer(normal)]
            places += at
            base |= {label} if at else set()
    detections = detect(normal)
    covered, reach = 0, 0
    for d in detections:
        start = max(d.start, reach)
        if d.end > start:
            covered += len(normal[start : d.end].split())
            reach = d.end
    spaces = np.flatnonzero(np.frombuffer(normal, np.uint8) == 32) if places or detections else None
    word = lambda at: int(np.searchsorted(spaces, at))
    labels = sorted(base | {d.label for d in detections})
    spans = [{"label": d.label, "first_word": word(d.start), "last_word": word(d.end)} for d in detections]
    return (
        n_words, len(places),
        word(min(places)) if places else None, word(max(places)) if places else None,
        ",".join(sorted(base)), ",".join(labels),
        # One short notice already says a lot; a text that is all license scores 1.
        0.0 if not labels else min(1.0, 0.5 + 0.5 * covered / max(n_words, 1)),
        spans,
    )


_SCHEMA = {
    "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
    "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(),
    "detections": pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64())])),
}


def scan_licenses(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): its words, the places
    of the base phrases, all labels, a score and the detections with the
    numbers of their first and last word.

    A null or empty text has no words, labels or detections. Repeated rows are
    scanned alike; other columns are ignored."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scan_text(text.as_py()) for text in batch.column(1)]
            columns = list(zip(*rows)) if rows else [()] * len(_SCHEMA)
            arrays = [pa.array(list(c), kind) for c, kind in zip(columns, _SCHEMA.values())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["doc_id", *_SCHEMA])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text")).mapInArrow(
        scan,
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, detections array<struct<label string, first_word long, last_word long>>",
    )
