"""Secrets in texts: assigned credentials, access keys, long hexadecimal and random strings.

Besides three fixed patterns, every long unbroken string is judged by the Shannon entropy of a
sliding window, whose character counts are updated as it moves. The entropy that counts as random
depends on the smallest character class that holds the string, and an allow-list drops strings
that only look random (identifiers, digests, words). A random string that a fixed pattern covers
in part is listed besides the pattern's span; one that it covers whole is not.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from reelwise.llm.arrow_text import map_texts
from reelwise.llm.columns import named
from reelwise.session import join_path

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGNMENT = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE)
ASSIGNMENT_HINTS = (b"passw", b"secret", b"token", b"api")
MIN_ASSIGNED = 6
ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]+")
MIN_ACCESS_KEY = 20
LONG_HEX = re.compile(rb"[0-9a-f]{24,}")

#: Strings whose entropy is measured, and the width of the window.
CANDIDATE = re.compile(rb"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20

#: Character classes from narrow to wide, with the bits a character from which a window is random.
CLASSES = (
    ("digits", re.compile(rb"[0-9]+"), 3.1),
    ("hexadecimal", re.compile(rb"[0-9a-f]+|[0-9A-F]+"), 3.0),
    ("one case", re.compile(rb"[0-9a-z_-]+|[0-9A-Z_-]+"), 3.6),
    ("mixed", re.compile(rb"[A-Za-z0-9+/_=-]+"), 3.8),
)

#: A word, a number, or a short mark such as q3, mp4 or 10th.
NAME_PART = rb"(?:[A-Za-z][a-z]*|[A-Z]+|[0-9]{1,8}|[A-Za-z]{1,3}[0-9]{1,2}|[0-9]{1,4}[a-z]{1,2})"

#: Strings that are no secrets however random they look.
ALLOWED = (
    re.compile(rb"[^0-9]*"),  # words, paths and rules of punctuation hold no digit
    re.compile(rb"[0-9_=/+-]*"),  # telephone, card and serial numbers, dates
    re.compile(rb"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),  # UUIDs
    re.compile(rb"(?:[A-Za-z]+[/_-])+[A-Za-z]*[0-9]{1,8}"),  # names with a number at the end
    # titles, dates and paths: words and numbers joined by marks
    re.compile(rb"[+/_=-]*" + NAME_PART + rb"(?:[+/_=-]+" + NAME_PART + rb")+[+/_=-]*"),
)
DIGEST_LABEL = re.compile(rb"(?:sha-?[0-9]{1,3}|md5|checksum|integrity)[\"']?\s*[:=-]\s*[\"']?$",
                          re.IGNORECASE)


def random_spans(text: bytes) -> list[tuple[int, int]]:
    """Spans of the string whose windows have the entropy of random characters.

    Spans less than a window apart are one.
    """
    least = next(bits for _, members, bits in CLASSES if members.fullmatch(text))
    counts = Counter(text[:WINDOW])
    # entropy = log2(WINDOW) - weight / WINDOW, with weight the sum of count * log2(count)
    weight = sum(n * log2(n) for n in counts.values())
    spans = []
    for end in range(WINDOW, len(text) + 1):
        if end > WINDOW:
            for byte, step in ((text[end - 1], 1), (text[end - 1 - WINDOW], -1)):
                n = counts[byte]
                counts[byte] = n + step
                weight += (n + step) * log2(n + step or 1) - n * log2(n or 1)
        if log2(WINDOW) - weight / WINDOW >= least:
            if spans and spans[-1][1] > end - 2 * WINDOW:
                spans[-1] = spans[-1][0], end
            else:
                spans.append((end - WINDOW, end))
    return spans


def secret_spans(text: bytes) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of all secrets, in characters, sorted."""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in ASSIGNMENT_HINTS):
        found += [(*match.span(), "assign") for match in ASSIGNMENT.finditer(text)
                  if len(match[2]) >= MIN_ASSIGNED]
    if b"AKIA" in text:
        found += [(*match.span(), "access") for match in ACCESS_KEY.finditer(text)
                  if len(match[0]) >= MIN_ACCESS_KEY]
    candidates = list(CANDIDATE.finditer(text))
    for candidate in candidates:
        found += [(candidate.start() + match.start(), candidate.start() + match.end(), "hex")
                  for match in LONG_HEX.finditer(candidate[0])]
    starts, ends = [], []  # of the stretches that the fixed patterns cover
    for start, end, _ in sorted(found):
        if ends and start <= ends[-1]:
            ends[-1] = max(end, ends[-1])
        else:
            starts.append(start)
            ends.append(end)
    for candidate in candidates:
        if (any(rule.fullmatch(candidate[0]) for rule in ALLOWED)
                or DIGEST_LABEL.search(text[max(0, candidate.start() - 20):candidate.start()])):
            continue
        for start, end in random_spans(candidate[0]):
            start, end = start + candidate.start(), end + candidate.start()
            before, after = bisect_right(starts, start), bisect_left(starts, end)
            if before and ends[before - 1] >= end:
                continue
            # what is left beside the span, too short to be judged alone, belongs to the secret
            left = max([candidate.start(), *ends[before - 1:before]])
            right = min([candidate.end(), *starts[after:after + 1]])
            found.append((left if 0 < start - left < WINDOW else start,
                          right if right - end < WINDOW else end, "entropy"))
    found.sort(key=lambda span: (span[0], KINDS.index(span[2])))
    if found and not text.isascii():
        characters = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
        starts, ends = (np.searchsorted(characters, [x[i] for x in found]).tolist()
                        for i in (0, 1))
        found = list(zip(starts, ends, (kind for *_, kind in found)))
    return found


def find_secrets(documents: DataFrame, carry: list[str]) -> DataFrame:
    """Add ``secrets``: kind, start and end (exclusive, in characters) of every secret.

    Spans of different kinds may overlap. A null or empty text has none.
    """
    kind = StructType([StructField("kind", StringType()), StructField("start", LongType()),
                       StructField("end", LongType())])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                                ("end", pa.int64())]))

    def start():
        return lambda block: [pa.array(
            [[{"kind": k, "start": a, "end": b} for a, b, k in secret_spans(text)]
             for text in block.column("text").cast(pa.binary()).to_pylist()], arrow)]

    return map_texts(documents, carry, [StructField("secrets", ArrayType(kind))], start)


def masked(text: str, mask: str) -> str:
    """The text with every secret, overlapping ones together, replaced by the mask."""
    parts, done = [], 0
    for start, end, _ in secret_spans(text.encode()):
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The same rows and columns with secrets in ``text`` replaced; a null text becomes empty."""
    def start():
        return lambda block: [pa.array(
            [masked(text, mask) for text in block.column("text").to_pylist()], pa.string())]

    return map_texts(documents, documents.columns, [StructField("text", StringType())],
                     start).select(*map(named, documents.columns))


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number of secrets of each fixed kind and the spans of all of them."""
    def listed(spans):
        return F.concat_ws(",", F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))

    def number(kind):
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")

    documents = spark.read.parquet(join_path(tables_dir, "documents.parquet"))
    return find_secrets(documents, ["doc_id"]).select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(F.filter("secrets", lambda x: x["kind"] != "entropy")), 256)
        .alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
