"""License notices in texts, found by ordered signature rules.

Rules match words, so punctuation, case and line breaks do not matter. A rule runs only on texts
that hold one of its keywords, which are read off its own wording. Where detections overlap, one
that lies inside another of the same or a higher priority is dropped.
"""

from __future__ import annotations

import re
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, LongType, StringType, StructField,
                               StructType)

from reelwise.llm.arrow_text import LOWER, WORD_BYTES, map_texts, text_bytes, word_bounds
from reelwise.session import join_path

#: Phrases that always count, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: One license a line: label; its names as a regular expression over words; the words of its
#: identifier; the words of its address.
SIGNATURES = """
mit; mit (?:expat )?licen[sc]e|expat licen[sc]e|x11 mit licen[sc]e; mit; opensource org licenses mit
mit-0; mit no attribution(?: licen[sc]e)?|mit 0 licen[sc]e; mit 0; opensource org licenses mit 0
apache-1.0; apache(?: software)? licen[sc]e (?:version |v )?1 0; apache 1 0; apache org licenses license 1 0
apache-1.1; apache(?: software)? licen[sc]e (?:version |v )?1 1; apache 1 1; apache org licenses license 1 1
apache-2.0; apache(?: software)? licen[sc]e (?:version |v )?(?:2 0|2|v2)(?: 0)?|apache 2 0 licen[sc]e; apache 2 0; apache org licenses license 2 0
gpl-1.0; (?:gnu )?general public licen[sc]e (?:as published by the free software foundation )?(?:either )?(?:version |v )1(?: 0)?; gpl 1 0(?: only| or later)?; gnu org licenses (?:old licenses )?gpl 1 0
gpl-2.0; (?:gnu )?general public licen[sc]e (?:as published by the free software foundation )?(?:either )?(?:version |v )2(?: 0)?; gpl 2 0(?: only| or later)?; gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0; (?:gnu )?general public licen[sc]e (?:as published by the free software foundation )?(?:either )?(?:version |v )3(?: 0)?; gpl 3 0(?: only| or later)?; gnu org licenses gpl 3 0
lgpl-2.0; (?:gnu )?library general public licen[sc]e(?: (?:version |v )2(?: 0)?)?; lgpl 2 0(?: only| or later)?; gnu org licenses (?:old licenses )?lgpl 2 0
lgpl-2.1; (?:gnu )?lesser general public licen[sc]e (?:version |v )2 1; lgpl 2 1(?: only| or later)?; gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0; (?:gnu )?lesser general public licen[sc]e (?:version |v )3(?: 0)?; lgpl 3 0(?: only| or later)?; gnu org licenses lgpl 3 0
agpl-3.0; (?:gnu )?affero general public licen[sc]e(?: (?:version |v )3(?: 0)?)?; agpl 3 0(?: only| or later)?; gnu org licenses agpl 3 0
gfdl-1.1; (?:gnu )?free documentation licen[sc]e (?:version |v )1 1; gfdl 1 1(?: only| or later)?; gnu org licenses (?:old licenses )?fdl 1 1
gfdl-1.2; (?:gnu )?free documentation licen[sc]e (?:version |v )1 2; gfdl 1 2(?: only| or later)?; gnu org licenses (?:old licenses )?fdl 1 2
gfdl-1.3; (?:gnu )?free documentation licen[sc]e (?:version |v )1 3; gfdl 1 3(?: only| or later)?; gnu org licenses fdl 1 3
bsd-2-clause; (?:simplified|freebsd|(?:2|two) clause) bsd licen[sc]e|bsd (?:2|two) clause(?: licen[sc]e)?; bsd 2 clause; opensource org licenses bsd 2 clause
bsd-3-clause; (?:new|revised|modified|(?:3|three) clause) bsd licen[sc]e|bsd (?:3|three) clause(?: licen[sc]e)?; bsd 3 clause; opensource org licenses bsd 3 clause
bsd-4-clause; (?:original|old|(?:4|four) clause) bsd licen[sc]e|bsd (?:4|four) clause(?: licen[sc]e)?; bsd 4 clause; spdx org licenses bsd 4 clause
0bsd; (?:zero clause|0 clause) bsd(?: licen[sc]e)?|bsd (?:zero|0) clause(?: licen[sc]e)?; 0bsd; opensource org licenses 0bsd
isc; isc licen[sc]e; isc; opensource org licenses isc
zlib; zlib(?: libpng)? licen[sc]e; zlib; opensource org licenses zlib
libpng; libpng licen[sc]e(?: version 2)?; libpng(?: 2 0)?; libpng org pub png src libpng license
boost; boost software licen[sc]e(?: version 1 0)?; bsl 1 0; boost org license 1 0
mpl-1.0; mozilla public licen[sc]e (?:version |v )?1 0; mpl 1 0; mozilla org mpl mpl 1 0
mpl-1.1; mozilla public licen[sc]e (?:version |v )?1 1; mpl 1 1; mozilla org mpl mpl 1 1
mpl-2.0; mozilla public licen[sc]e (?:version |v )?2(?: 0)?; mpl 2 0; mozilla org mpl 2 0
epl-1.0; eclipse public licen[sc]e (?:version |v )?1 0; epl 1 0; eclipse org legal epl v10
epl-2.0; eclipse public licen[sc]e (?:version |v )?2(?: 0)?; epl 2 0; eclipse org legal epl 2 0
edl-1.0; eclipse distribution licen[sc]e(?: (?:version |v )?1 0)?; edl 1 0; eclipse org org documents edl v10
cddl-1.0; common development and distribution licen[sc]e(?: (?:version |v )?1 0)?; cddl 1 0; opensource org licenses cddl 1 0
cddl-1.1; common development and distribution licen[sc]e (?:version |v )?1 1; cddl 1 1; spdx org licenses cddl 1 1
cpl-1.0; common public licen[sc]e(?: (?:version |v )?1 0)?; cpl 1 0; opensource org licenses cpl 1 0
ipl-1.0; ibm public licen[sc]e(?: (?:version |v )?1 0)?; ipl 1 0; opensource org licenses ipl 1 0
eupl-1.1; european union public licen[sc]e (?:version |v )?1 1; eupl 1 1; spdx org licenses eupl 1 1
eupl-1.2; european union public licen[sc]e (?:version |v )?1 2; eupl 1 2; spdx org licenses eupl 1 2
artistic-1.0; artistic licen[sc]e(?: (?:version |v )?1 0)?; artistic 1 0; opensource org licenses artistic 1 0
artistic-2.0; artistic licen[sc]e (?:version |v )?2(?: 0)?; artistic 2 0; opensource org licenses artistic 2 0
cc0-1.0; cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?; cc0 1 0; creativecommons org publicdomain zero 1 0
cc-by-2.0; (?:creative commons attribution|cc by) 2 0(?: generic)?; cc by 2 0; creativecommons org licenses by 2 0
cc-by-3.0; (?:creative commons attribution|cc by) 3 0(?: unported)?; cc by 3 0; creativecommons org licenses by 3 0
cc-by-4.0; (?:creative commons attribution|cc by) 4 0(?: international)?; cc by 4 0; creativecommons org licenses by 4 0
cc-by-sa-2.0; (?:creative commons attribution share ?alike|cc by sa) 2 0(?: generic)?; cc by sa 2 0; creativecommons org licenses by sa 2 0
cc-by-sa-3.0; (?:creative commons attribution share ?alike|cc by sa) 3 0(?: unported)?; cc by sa 3 0; creativecommons org licenses by sa 3 0
cc-by-sa-4.0; (?:creative commons attribution share ?alike|cc by sa) 4 0(?: international)?; cc by sa 4 0; creativecommons org licenses by sa 4 0
cc-by-nc-2.0; (?:creative commons attribution non ?commercial|cc by nc) 2 0(?: generic)?; cc by nc 2 0; creativecommons org licenses by nc 2 0
cc-by-nc-3.0; (?:creative commons attribution non ?commercial|cc by nc) 3 0(?: unported)?; cc by nc 3 0; creativecommons org licenses by nc 3 0
cc-by-nc-4.0; (?:creative commons attribution non ?commercial|cc by nc) 4 0(?: international)?; cc by nc 4 0; creativecommons org licenses by nc 4 0
cc-by-nd-3.0; (?:creative commons attribution no ?deriv(?:ative)?s|cc by nd) 3 0(?: unported)?; cc by nd 3 0; creativecommons org licenses by nd 3 0
cc-by-nd-4.0; (?:creative commons attribution no ?deriv(?:ative)?s|cc by nd) 4 0(?: international)?; cc by nd 4 0; creativecommons org licenses by nd 4 0
cc-by-nc-sa-3.0; (?:creative commons attribution non ?commercial share ?alike|cc by nc sa) 3 0(?: unported)?; cc by nc sa 3 0; creativecommons org licenses by nc sa 3 0
cc-by-nc-sa-4.0; (?:creative commons attribution non ?commercial share ?alike|cc by nc sa) 4 0(?: international)?; cc by nc sa 4 0; creativecommons org licenses by nc sa 4 0
cc-by-nc-nd-3.0; (?:creative commons attribution non ?commercial no ?deriv(?:ative)?s|cc by nc nd) 3 0(?: unported)?; cc by nc nd 3 0; creativecommons org licenses by nc nd 3 0
cc-by-nc-nd-4.0; (?:creative commons attribution non ?commercial no ?deriv(?:ative)?s|cc by nc nd) 4 0(?: international)?; cc by nc nd 4 0; creativecommons org licenses by nc nd 4 0
unlicense; (?:the )?unlicense; unlicense; unlicense org
wtfpl; do what the fuck you want to public licen[sc]e|wtfpl; wtfpl; wtfpl net
beerware; beer ?ware licen[sc]e; beerware; spdx org licenses beerware
psf-2.0; python software foundation licen[sc]e(?: (?:version |v )?2)?|psf licen[sc]e; psf 2 0; docs python org 3 license
python-2.0; python licen[sc]e (?:version |v )?2(?: 0)?; python 2 0; opensource org licenses python 2 0
php-3.01; php licen[sc]e(?: (?:version |v )?3 0?1)?; php 3 01; php net license 3 01
ruby; ruby(?: s)? licen[sc]e; ruby; ruby lang org en about license
ofl-1.1; (?:sil )?open font licen[sc]e(?: (?:version |v )?1 1)?; ofl 1 1; scripts sil org ofl
odbl-1.0; open (?:data commons )?(?:open )?database licen[sc]e(?: (?:version |v )?1 0)?; odbl 1 0; opendatacommons org licenses odbl
odc-by-1.0; open data commons attribution licen[sc]e(?: (?:version |v )?1 0)?; odc by 1 0; opendatacommons org licenses by
pddl-1.0; public domain dedication and licen[sc]e(?: (?:version |v )?1 0)?; pddl 1 0; opendatacommons org licenses pddl
ms-pl; microsoft public licen[sc]e; ms pl; opensource org licenses ms pl
ms-rl; microsoft reciprocal licen[sc]e; ms rl; opensource org licenses ms rl
osl-3.0; open software licen[sc]e(?: (?:version |v )?3 0)?; osl 3 0; opensource org licenses osl 3 0
afl-3.0; academic free licen[sc]e(?: (?:version |v )?3 0)?; afl 3 0; opensource org licenses afl 3 0
ecl-2.0; educational community licen[sc]e(?: (?:version |v )?2 0)?; ecl 2 0; opensource org licenses ecl 2 0
ncsa; (?:university of illinois )?ncsa(?: open source)? licen[sc]e; ncsa; opensource org licenses ncsa
postgresql; postgresql licen[sc]e; postgresql; postgresql org about licence
openssl; openssl licen[sc]e; openssl; openssl org source license
sspl-1.0; server side public licen[sc]e(?: (?:version |v )?1)?; sspl 1 0; mongodb com licensing server side public license
busl-1.1; business source licen[sc]e(?: (?:version |v )?1 1)?; busl 1 1; mariadb com bsl11
elastic-2.0; elastic licen[sc]e(?: (?:version |v )?2(?: 0)?)?; elastic 2 0; elastic co licensing elastic license
mulan-psl-2.0; mulan permissive software licen[sc]e(?: (?:version |v )?2)?; mulanpsl 2 0; license coscl org cn mulanpsl2
openrail-m; (?:bigscience |creativeml )?open ?rail m(?: licen[sc]e)?; openrail m; huggingface co spaces bigscience license
"""

#: Notices that name no particular license: label; regular expression over words.
NOTICES = """
copyright-notice; copyright (?:c |\\(c\\) )?(?:19|20)[0-9]{2}
rights-reserved; all rights reserved
rights-reserved; tous droits réservés
rights-reserved; alle rechte vorbehalten
rights-reserved; todos los derechos reservados
public-domain; (?:dedicated to|released (?:in)?to|placed in) the public domain
proprietary; proprietary and confidential|confidential and proprietary
"""

#: How each use of a license's name reads, with its priority (also the confidence in percent).
GRANT = (r"(?:licen[sc]ed|released|distributed|published|available|provided|covered|usable)"
         r" (?:to you )?(?:under|by) (?:the )?(?:terms (?:and conditions )?of )?(?:the )?")


class Rule(NamedTuple):
    label: str
    priority: int
    keywords: tuple[str, ...]
    pattern: re.Pattern


class Detection(NamedTuple):
    start: int
    end: int
    label: str
    priority: int


def keywords_of(pattern: str) -> tuple[str, ...]:
    """For each alternative of the pattern, the first literal text that all its matches hold."""
    literal = re.sub(r"\\.", "\n", pattern)
    while "(" in literal:
        literal = re.sub(r"\(\?:[^()]*\)\??", "\n", literal)
    literal = re.sub(r"\[[^]]*\](?:\{[0-9]+\})?|[^\n]\?", "\n", literal)
    return tuple(next(part for part in one.split("\n") if part.strip())
                 for one in literal.split("|"))


@cache
def rules() -> list[Rule]:
    """All signature rules, the highest priority first."""
    made = []
    for line in SIGNATURES.strip().splitlines():
        label, names, tag, address = line.split("; ")
        made += [(label, 100, "spdx", f"spdx licen[sc]e identifier (?:{tag})"),
                 (label, 95, names, f"{GRANT}(?:{names})"),
                 (label, 90, address, address),
                 (label, 80, names, names)]
    for line in NOTICES.strip().splitlines():
        label, names = line.split("; ")
        made.append((label, 40, names, names))
    return sorted((Rule(label, priority, keywords_of(part), re.compile(f"(?<= )(?:{pattern})(?= )"))
                   for label, priority, part, pattern in made), key=lambda r: -r.priority)


@cache
def rules_by_keyword() -> dict[str, list[int]]:
    """The places in ``rules()`` of the rules that have each keyword."""
    places: dict[str, list[int]] = {}
    for i, rule in enumerate(rules()):
        for keyword in rule.keywords:
            places.setdefault(keyword, []).append(i)
    return places


def detections(words: str) -> list[Detection]:
    """Detections in blank-separated words (a blank at both ends), in characters."""
    fitting = {i for keyword, places in rules_by_keyword().items() if keyword in words
               for i in places}
    found = [Detection(*match.span(), rule.label, rule.priority)
             for rule in (rules()[i] for i in sorted(fitting))
             for match in rule.pattern.finditer(words)]
    found.sort(key=lambda x: (x.start, -x.end, -x.priority))
    kept: list[Detection] = []
    reach: dict[int, int] = {}  # how far the kept detections of each priority go
    for one in found:
        # kept ones start no later, so one that reaches as far contains this one
        if all(end < one.end for priority, end in reach.items() if priority >= one.priority):
            kept.append(one)
            reach[one.priority] = one.end
    return kept


def scan(text: bytes) -> tuple[list[dict], list[dict]]:
    """The fixed phrases and the detected notices of a text, as spans of words."""
    words = b" ".join([b"", *WORD.findall(text.lower()), b""]).decode().lower()
    phrases = [Detection(*match.span(), label, 50) for phrase, label in PHRASES.items()
               if phrase in words for match in re.finditer(f"(?<= ){phrase}(?= )", words)]
    notices = detections(words)
    if not phrases and not notices:
        return [], []
    blanks = np.flatnonzero(np.frombuffer(words.encode("utf-32-le"), np.uint32) == ord(" "))

    def in_words(found):
        starts, ends = (np.searchsorted(blanks, [x[i] for x in found]).tolist() for i in (0, 1))
        return [{"label": x.label, "start": start - 1, "end": end, "confidence": x.priority / 100}
                for x, start, end in zip(found, starts, ends)]

    return in_words(sorted(phrases)), in_words(sorted(notices))


WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def find_licenses(documents: DataFrame, carry: list[str]) -> DataFrame:
    """Add ``n_words``, ``phrases`` and ``notices`` (label, start, end in words, confidence).

    A null or empty text has no words and no notices.
    """
    fields = [("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
              ("confidence", pa.float64())]
    notice = ArrayType(StructType([StructField("label", StringType()),
                                   StructField("start", LongType()),
                                   StructField("end", LongType()),
                                   StructField("confidence", DoubleType())]))

    def start():
        def find(block):
            data, offsets = text_bytes(block.column("text"))
            data = LOWER[data]
            starts, _ = word_bounds(data, WORD_BYTES)
            lower = data.tobytes()
            found = [scan(lower[a:b])
                     for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            return [pa.array(np.diff(np.searchsorted(starts, offsets)).astype(np.int64)),
                    *(pa.array([x[i] for x in found], pa.list_(pa.struct(fields)))
                      for i in (0, 1))]
        return find

    return map_texts(documents, carry, [StructField("n_words", LongType()),
                                        StructField("phrases", notice),
                                        StructField("notices", notice)], start)


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, where license phrases stand, the licenses named and the confidence."""
    documents = spark.read.parquet(join_path(tables_dir, "documents.parquet"))

    def joined(spans):
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(
            spans, lambda x: x["label"]))))

    both = F.concat("phrases", "notices")
    return find_licenses(documents, ["doc_id"]).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.transform("phrases", lambda x: x["start"])).alias("first_word"),
        F.array_max(F.transform("phrases", lambda x: x["start"])).alias("last_word"),
        joined(F.col("phrases")).alias("base_labels"), joined(both).alias("labels"),
        F.coalesce(F.array_max(F.transform(both, lambda x: x["confidence"])), F.lit(0.0))
        .alias("score"))
