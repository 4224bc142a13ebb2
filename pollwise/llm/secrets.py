"""Secrets in texts: passwords, access keys and tokens, found in one pass for all rules.

All rules are compiled into one automaton that reads each byte once, from the
end of a text to its beginning, and so tells where secrets begin. From there,
the rule's own automaton reads on to the secret's end. Matches of a rule don't
overlap: the leftmost counts, at its full length.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pollwise.llm.automaton import Automaton
from pollwise.llm.shingles import text_bytes
from pollwise.llm.tables import read


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what leads to it, the secret itself, and how many characters the secret needs.

    A match that is too short doesn't count, but nothing else of its rule begins inside it.
    """

    kind: str
    lead: str
    secret: str
    least: int = 1


def _either_case(words: str) -> str:
    return re.sub("[a-z]", lambda letter: f"[{letter[0].upper()}{letter[0]}]", words)


RULES = [
    Rule("assign", f"""({_either_case("password|passwd|secret|token|api_?key")})["']? *[:=] *["']?""", "[A-Za-z0-9+/_.=-]+", 12),
    Rule("access", "", "AKIA[A-Z0-9]+", 18),
    Rule("hex", "", "[0-9a-f]{16,}"),
    # Tokens of hosted services and private keys, by their public prefixes.
    Rule("service", "(ghp_|gho_|ghs_|glpat-|xoxb-|xoxp-|sk_live_)", "[A-Za-z0-9_-]+", 16),
    Rule("private_key", "", "-----BEGIN ([A-Z]+ )*PRIVATE KEY-----"),
]
#: The rules whose spans make up the base digest.
BASE_KINDS = ("assign", "access", "hex")


@cache
def _compiled() -> tuple[Automaton, list[Automaton]]:
    """The automaton that finds where secrets begin, and for each rule the one that finds where lead and secret end."""
    return (
        Automaton([rule.lead + rule.secret for rule in RULES], backwards=True),
        [Automaton([rule.lead, rule.lead + rule.secret], anchored=True) for rule in RULES],
    )


def found_spans(data: np.ndarray, offsets: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """Spans of the secrets in each text that has any: (start, end, rule), in characters, by start and rule."""
    beginnings, rules = _compiled()
    places, marks = beginnings.places(data, offsets)
    view = memoryview(np.ascontiguousarray(data))
    found: list[tuple[int, int, int]] = []
    for n, rule in enumerate(RULES):
        starts = places[marks >> n & 1 == 1]
        stops = offsets[np.searchsorted(offsets, starts, side="right")]
        at = 0
        while at < len(starts):
            start = int(starts[at])
            lead_end, end = rules[n].longest(view, start, int(stops[at]), 2)
            if end - lead_end >= rule.least:
                found.append((start, end, n))
            at = int(np.searchsorted(starts, end))
    found.sort(key=lambda span: (span[0], span[2]))
    return _in_characters(found, data, offsets)


def _in_characters(found: list[tuple[int, int, int]], data: np.ndarray, offsets: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """Spans of bytes of ``data`` as spans of characters of each text."""
    spans: dict[int, list[tuple[int, int, int]]] = {}
    texts = np.searchsorted(offsets, [start for start, _, _ in found], side="right") - 1
    for text, group in groupby(zip(texts.tolist(), found, strict=True), key=itemgetter(0)):
        first = int(offsets[text])
        # Characters before each byte: all bytes but those that continue a character.
        before = np.concatenate(([0], np.cumsum(data[first : offsets[text + 1]] & 0xC0 != 0x80)))
        spans[text] = [(int(before[start - first]), int(before[end - first]), n) for _, (start, end, n) in group]
    return spans


def secrets_of(text: Column) -> Column:
    """The secrets of each text, as an array of (kind, start, end) in characters, ordered by start, then kind."""
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    @arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        spans = found_spans(*text_bytes(texts))
        rows = [[{"kind": RULES[n].kind, "start": a, "end": b} for a, b, n in spans.get(i, [])] for i in range(len(texts))]
        return pa.array(rows, pa.list_(kind))

    return scan(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: doc_id, n_assign, n_access, n_hex, base_sha256, spans (kind:start:end, comma-joined)."""
    found = read(spark, data_dir, "documents").select("doc_id", secrets_of(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, BASE_KINDS), F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
