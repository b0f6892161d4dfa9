"""Licence scans by template markup.

A template is a licence notice whose optional and replaceable regions are
marked: ``[ ... ]`` may be absent, ``( ... | ... )`` is one of several
wordings, ``{n}`` stands for up to n words of any text. Each template becomes
an automaton over words; a text has the licence when the automaton accepts a
stretch of it, so all mandatory wording has to stand there exactly, in any case
and with any punctuation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from varloom.llm.text import byte_values, slices, text_bytes, word_hashes, word_starts

#: Every ASCII character but letters and digits separates words.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
VALUES = byte_values(SEPARATORS)

#: Phrases that name a licence, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_GPL = ("under [the terms of] [the] ((gnu general public license|[gnu] gpl) [gpl] [as published by the free software foundation] [either] "
        "(version #|v#|#) [0]|[gnu] gplv#|version # of the (gnu general public license|[gnu] gpl))")
_CC = "under [the terms of] [a|the] (cc by|creative commons attribution)"
_NC, _SA, _ND = " (nc|noncommercial|non commercial)", " (sa|sharealike|share alike)", " (nd|noderivatives|noderivs|no derivatives|no derivs)"
_CC_END = " [4 0|3 0|2 5|2 0|1 0] [international|unported|generic] [public] [license|licence]"

#: Notices by label. Each starts with a mandatory word; what stands before "under" (licensed, released, modify it) is free.
TEMPLATES = {
    "apache-2.0": "under [the terms of] the apache license [version] 2 0 [the license]",
    "bsd-3-clause": "redistribution and use in source and binary forms with or without modification are permitted provided that "
                    "the following conditions are met {120} neither the name of {20} nor the names of {12} contributors may be used",
    "cc-by": _CC + _CC_END,
    "cc-by-nc": _CC + _NC + _CC_END,
    "cc-by-nc-nd": _CC + _NC + _ND + _CC_END,
    "cc-by-nc-sa": _CC + _NC + _SA + _CC_END,
    "cc-by-nd": _CC + _ND + _CC_END,
    "cc-by-sa": _CC + _SA + _CC_END,
    "gpl-2.0": _GPL.replace("#", "2"),
    "gpl-3.0": _GPL.replace("#", "3"),
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
           "provided that the above copyright notice and this permission notice appear in all copies",
    "mit": "under [the terms of] [the|an] mit (license|licence)",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                "documentation files [the software] to deal in [the software] {4} without restriction including without limitation "
                "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
}


def _hashes(words: list[str]) -> list[int]:
    data, offsets = text_bytes(pa.array(words))
    return word_hashes(data, word_starts(data, offsets, SEPARATORS)[0], VALUES).tolist()


class Automaton:
    """Accepts the word sequences of one template.

    A state is a place in the template. ``steps`` gives the state after each
    mandatory or optional word, ``free`` the state after any word, and
    ``skips`` the states reached without reading a word.
    """

    def __init__(self, template: str):
        self.steps: list[dict[int, int]] = [{}]
        self.free: dict[int, int] = {}
        self.skips: dict[int, list[int]] = {}
        opened: list[list[int]] = []  # where each open region starts, then where its wordings so far end
        for part in re.findall(r"[\[\]()|]|\{\d+\}|[^\s\[\](){}|]+", template):
            here = len(self.steps) - 1
            if part in "[(":
                self.skips.setdefault(here, []).append(here + 1)
                self.steps.append({})
                opened.append([here])
            elif part == "|":
                self.skips.setdefault(opened[-1][0], []).append(here + 1)
                self.steps.append({})
                opened[-1].append(here)
            elif part in "])":
                start, *ends = opened.pop()
                for end in [*ends, here, *([start] if part == "]" else [])]:
                    self.skips.setdefault(end, []).append(here + 1)
                self.steps.append({})
            elif part[0] == "{":
                for k in range(int(part[1:-1])):
                    self.free[here + k] = here + k + 1
                    self.steps.append({})
                for k in range(int(part[1:-1])):
                    self.skips.setdefault(here + k, []).append(len(self.steps) - 1)
            else:
                self.steps[here][_hashes([part])[0]] = here + 1
                self.steps.append({})
        self.first = next(iter(self.steps[0]))

    def _settle(self, states: set[int]) -> set[int]:
        waiting = list(states)
        while waiting:
            for after in self.skips.get(waiting.pop(), ()):
                if after not in states:
                    states.add(after)
                    waiting.append(after)
        return states

    def match(self, words: list[int]) -> int:
        """How many of the leading words make the longest accepted sequence; 0 if none."""
        states, longest, last = self._settle({0}), 0, len(self.steps) - 1
        for k, word in enumerate(words):
            states = self._settle({self.steps[s][word] for s in states if word in self.steps[s]}
                                  | {self.free[s] for s in states if s in self.free})
            if last in states:
                longest = k + 1
            if not states:
                break
        return longest


def scan_licenses(documents: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence phrases and notices in each whole text.

    Returns, one row per input row, id_column; n_words long; places
    array<struct<label string, start long>>, where a phrase's words stand one
    after the other; and notices array<struct<label string, start long,
    words long>>, the stretches that templates accept, of those with the same
    start only the longest. Words count from 0. Null and empty texts have no words. Other columns are ignored.
    """
    wanted = [(_hashes(phrase.split()), label) for phrase, label in phrases.items()]
    automata = [(Automaton(template), label) for label, template in templates.items()]
    longest = max((len(a.steps) for a, _ in automata), default=0)
    place = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))
    notice = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("words", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            data, offsets = text_bytes(batch[text_column])
            starts, firsts = word_starts(data, offsets, SEPARATORS)
            words = word_hashes(data, starts, VALUES)
            places: list[list[dict]] = [[] for _ in range(len(batch))]
            notices: list[list[dict]] = [[] for _ in range(len(batch))]
            for hashes, label in wanted:
                at = np.flatnonzero(words == np.uint64(hashes[0]))
                for k, h in enumerate(hashes[1:], 1):
                    at = at[at + k < len(words)]
                    at = at[words[at + k] == np.uint64(h)]
                row = np.searchsorted(firsts, at, "right") - 1
                for i, w in zip(row.tolist(), at.tolist()):
                    if w + len(hashes) <= firsts[i + 1]:
                        places[i].append({"label": label, "start": w - int(firsts[i])})
            for automaton, label in automata:
                at = np.flatnonzero(words == np.uint64(automaton.first))
                row = np.searchsorted(firsts, at, "right") - 1
                for i, w in zip(row.tolist(), at.tolist()):
                    if n := automaton.match(words[w:min(w + longest, int(firsts[i + 1]))].tolist()):
                        notices[i].append({"label": label, "start": w - int(firsts[i]), "words": n})
            for i, found in enumerate(notices):
                if len(found) > 1:  # "by" is only the beginning of "by nc"
                    most = {}
                    for n in found:
                        most[n["start"]] = max(most.get(n["start"], 0), n["words"])
                    notices[i] = [n for n in found if n["words"] == most[n["start"]]]
            yield pa.RecordBatch.from_arrays(
                [batch[id_column], pa.array(np.diff(firsts)), pa.array(places, place), pa.array(notices, notice)],
                [id_column, "n_words", "places", "notices"])

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, text_column).mapInArrow(
        run, f"`{id_column}` {kind}, n_words long, places array<struct<label:string,start:long>>, "
             "notices array<struct<label:string,start:long,words:long>>")
