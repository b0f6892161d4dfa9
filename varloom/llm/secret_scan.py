"""Secret scans through an index of trigrams.

From each rule's regular expression a Boolean query of trigrams is derived:
any match must contain them. An index of the batch's texts lists the texts of
each such trigram; the lists are intersected and joined as the query says, and
only the remaining texts are searched with the expression itself. A rule
without mandatory trigrams searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from varloom.llm.text import LOWER, slices, text_bytes

#: A query is None (any text), a trigram, or ("and" | "or", its parts).
Query = None | str | tuple


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and how long a group of a match has to be to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    ignore_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


#: Values assigned to secret-like names, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, True),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

#: Well-known shapes of keys and tokens besides.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

#: More alternative strings than this for one part of an expression are not spelled out.
ALTERNATIVES = 64


def trigram_query(rule: Rule) -> Query:
    """What trigrams (in lower case) any match of the rule must have."""
    texts, query = _needs(parser.parse(rule.pattern, re.ASCII | (re.IGNORECASE if rule.ignore_case else 0)))
    return _both(query, _any_of(texts))


def _both(a: Query, b: Query) -> Query:
    return b if a is None else a if b is None or a == b else ("and", a, b)


def _any_of(texts: set[str] | None) -> Query:
    """One of the texts occurs: for each, all its trigrams."""
    if not texts or min(map(len, texts)) < 3:
        return None
    return ("or", *[("and", *[t[k:k + 3] for k in range(len(t) - 2)]) for t in sorted(texts)])


def _needs(items: Iterable) -> tuple[set[str] | None, Query]:
    """All texts that a sequence matches, or None if they are many, and what a match needs besides."""
    run, whole, query = {""}, True, None
    for kind, value in items:
        more, inner = _one(kind, value)
        query = _both(query, inner)
        if more is not None and len(run) * len(more) <= ALTERNATIVES:
            run = {a + b for a in run for b in more}
        else:  # the texts so far stand together; a new run begins
            query, whole = _both(query, _any_of(run)), False
            run = more or {""}
    return (run, query) if whole else (None, _both(query, _any_of(run)))


def _one(kind: object, value: object) -> tuple[set[str] | None, Query]:
    """The same for one part of an expression."""
    if kind is op.LITERAL:
        return ({chr(value).lower()} if value < 128 else None), None
    if kind is op.SUBPATTERN:
        return _needs(value[3])
    if kind is op.IN and all(k is op.LITERAL and v < 128 for k, v in value):
        return {chr(v).lower() for _, v in value}, None
    if kind is op.BRANCH:
        sides = [_needs(side) for side in value[1]]
        if all(texts is not None for texts, _ in sides):
            return set().union(*[texts for texts, _ in sides]), None
        queries = [_both(query, _any_of(texts)) for texts, query in sides]
        return None, None if None in queries else ("or", *queries)
    if kind is op.MAX_REPEAT or kind is op.MIN_REPEAT:
        least, most, inside = value
        texts, query = _needs(inside)
        if (least, most) == (0, 1) and texts is not None:
            return texts | {""}, None
        return None, _both(query, _any_of(texts)) if least else None
    return None, None


def _trigrams(query: Query) -> set[str]:
    return set() if query is None else {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1:]))


class TrigramIndex:
    """For each of the trigrams asked for, which texts of a batch have it in any case."""

    def __init__(self, trigrams: Iterable[str]):
        self.number = {t: k for k, t in enumerate(sorted(trigrams))}
        codes = [int.from_bytes(t.encode(), "big") for t in self.number]
        self.codes = np.array(codes, np.int64)
        self.pairs = np.zeros(1 << 16, bool)
        self.pairs[self.codes >> 8] = True

    def postings(self, column: pa.Array) -> np.ndarray:
        """A row for each trigram, a column for each text."""
        data, offsets = text_bytes(column)
        found = np.zeros((len(self.codes), len(column)), bool)
        if len(data) < 3 or not len(self.codes):
            return found
        data = LOWER[data]
        at = np.flatnonzero(self.pairs[(data[:-2].astype(np.uint16) << 8) | data[1:-1]])
        codes = (data[at].astype(np.int64) << 16) | (data[at + 1].astype(np.int64) << 8) | data[at + 2]
        number = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        hit = self.codes[number] == codes
        found[number[hit], np.searchsorted(offsets, at[hit], "right") - 1] = True
        return found

    def select(self, query: Query, postings: np.ndarray) -> np.ndarray:
        """Which texts satisfy the query."""
        if query is None:
            return np.ones(postings.shape[1], bool)
        if isinstance(query, str):
            return postings[self.number[query]]
        join = np.logical_and if query[0] == "and" else np.logical_or
        return join.reduce([self.select(part, postings) for part in query[1:]])


def _spans(rules: tuple[Rule, ...]):
    """A function from a column of texts to each text's (start, rule number, end), in order."""
    queries = [trigram_query(rule) for rule in rules]
    index = TrigramIndex(set().union(*map(_trigrams, queries)))

    def find(column: pa.Array) -> list[list[tuple[int, int, int]]]:
        postings = index.postings(column)
        texts = column.to_pylist()
        spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for k, (rule, query) in enumerate(zip(rules, queries)):
            pattern = rule.compiled()
            for i in np.flatnonzero(index.select(query, postings)).tolist():
                spans[i] += [(m.start(), k, m.end()) for m in pattern.finditer(texts[i] or "")
                             if m.end(rule.group) - m.start(rule.group) >= rule.least]
        return [sorted(s) for s in spans]

    return find


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Where each rule matches in each whole text, leftmost first and without overlaps within a rule.

    Returns id_column and spans array<struct<kind string, start int, end int>>,
    one row per input row, by start and then in the rules' order. Places count
    code points from 0; the end is exclusive. Null and empty texts have no
    spans. Other columns are ignored.
    """
    find, kinds = _spans(rules), [rule.kind for rule in rules]
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            rows = [[{"kind": kinds[k], "start": a, "end": b} for a, k, b in spans] for spans in find(batch[text_column])]
            yield pa.RecordBatch.from_arrays([batch[id_column], pa.array(rows, span)], [id_column, "spans"])

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, text_column).mapInArrow(
        run, f"`{id_column}` {kind}, spans array<struct<kind:string,start:int,end:int>>")


def redact_secrets(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, text_column: str = "text",
                   mark: str = "[secret]") -> DataFrame:
    """The same rows and columns with every secret in the text replaced by mark; overlapping ones by a single mark."""
    find = _spans(rules)

    def clean(text: str, spans: list[tuple[int, int, int]]) -> str:
        parts, done = [], 0
        for start, _, end in spans:
            if start >= done:
                parts += [text[done:start], mark]
            done = max(done, end)
        return "".join([*parts, text[done:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            texts = [clean(text, spans) if spans else text
                     for text, spans in zip(batch[text_column].to_pylist(), find(batch[text_column]))]
            at = batch.schema.get_field_index(text_column)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return documents.mapInArrow(run, documents.schema)
