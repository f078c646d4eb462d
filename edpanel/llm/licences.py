"""License notices in text: exact phrases, and an exact set-similarity join with notice templates.

A text matches a template where a window of words, a little longer than the
template and running across line breaks, holds at least a given share of the template's distinct
words.  Template words have one global order, those that the fewest documents hold first.  A
text that lacks all of a template's first few words (its prefix) can't reach the threshold, nor can one in
which too few words follow the first shared one in that order (its position).  Only texts that hold
enough of a template's words are searched for windows.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edpanel.llm.words import alnum_words

#: Phrases whose every place counts, with their labels.
LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Usual notices, whole and by their telling words, with their labels.  The short ones are worded so that
#: a text without the license's name falls below the threshold.
LICENSE_NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software."""),
    ("apache", "Apache License, Version 2"),
    ("apache", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License."""),
    ("gpl", "GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it"),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
        without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General
        Public License for more details."""),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution."""),
    ("creative-commons", "Licensed under CC BY-NC 4.0"),
    ("creative-commons", "Creative Commons Attribution 4.0"),
]

FOUND = "struct<n_words:bigint,places:array<struct<word:bigint,label:string>>,notices:array<struct<line:int,label:string,containment:double>>>"


@dataclass(frozen=True)
class Template:
    label: str
    words: frozenset[bytes]
    needed: int  # distinct words
    width: int  # words of a text that are looked at together

    def windows(self, words: list[bytes]) -> Iterator[tuple[int, int, float]]:
        """(first word, last word, containment) of each window that matches."""
        inside: Counter = Counter()
        places: deque[int] = deque()
        for at, word in enumerate(words):
            if word not in self.words:
                continue
            places.append(at)
            inside[word] += 1
            # Words that come again later, or are too far back, aren't the window's beginning.
            while at - places[0] >= self.width or inside[words[places[0]]] > 1:
                first = words[places.popleft()]
                inside[first] -= 1
                if not inside[first]:
                    del inside[first]
            if len(inside) >= self.needed:
                yield places[0], at, len(inside) / len(self.words)


class NoticeIndex:
    """Templates by the words of their prefixes, in the global order of words."""

    def __init__(self, notices: list[tuple[str, str]], frequency: dict[bytes, int], threshold: float):
        self.by_word: dict[bytes, list[Template]] = {}
        self.order: dict[bytes, tuple[int, bytes]] = {}
        for label, text in notices:
            if all_words := alnum_words(text.encode()):
                words = frozenset(all_words)
                needed = math.ceil(threshold * len(words) - 1e-9)
                template = Template(label, words, needed, math.ceil(len(all_words) / threshold))
                self.order.update((w, (frequency.get(w, 0), w)) for w in words)
                for word in sorted(words, key=self.order.get)[:len(words) - needed + 1]:
                    self.by_word.setdefault(word, []).append(template)

    def candidates(self, held: set[bytes]) -> list[Template]:
        """Templates of which a text with these words may hold enough."""
        shared = sorted(self.order.keys() & held, key=self.order.get)
        seen: dict[Template, bool] = {}
        for place, word in enumerate(shared):
            for template in self.by_word.get(word, ()):
                # This is the first word that both have, so all others come after it.
                seen.setdefault(template, len(shared) - place >= template.needed)
        return [t for t, enough_follow in seen.items() if enough_follow and len(t.words & held) >= t.needed]

    def matches(self, words: list[bytes], held: set[bytes]) -> list[tuple[int, str, float]]:
        """(first word, label, best containment) of each notice; overlapping matches of a label are one notice."""
        found = sorted((t.label, *window) for t in self.candidates(held) for window in t.windows(words))
        notices: list[list] = []
        for label, first, last, share in found:
            if notices and notices[-1][0] == label and first <= notices[-1][2]:
                notices[-1][2:] = max(last, notices[-1][2]), max(share, notices[-1][3])
            else:
                notices.append([label, first, last, share])
        return sorted((first, label, share) for label, first, _, share in notices)


def notice_word_frequency(docs: DataFrame, text: str, notices: list[tuple[str, str]]) -> dict[bytes, int]:
    """How many documents hold each template word; as many rows as there are template words."""
    wanted = frozenset(w for _, notice in notices for w in alnum_words(notice.encode()))

    def held(texts: pa.Array) -> pa.Array:
        return pa.array([[w.decode() for w in wanted.intersection(alnum_words(t or b""))]
                         for t in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.string()))

    counts = docs.select(F.explode(F.arrow_udf(held, "array<string>")(F.col(text))).alias("word")).groupBy("word").count()
    return {r["word"].encode(): r["count"] for r in counts.collect()}


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[dict]:
    """The first word of every place where a phrase's words stand one after another."""
    line = b" " + b" ".join(words) + b" "
    places = []
    for phrase, label in phrases.items():
        wanted = b" " + phrase.encode() + b" "
        at, word, last = line.find(wanted), 0, 0
        while at >= 0:
            word, last = word + line.count(b" ", last, at), at
            places.append({"word": word, "label": label})
            at = line.find(wanted, at + 1)
    return sorted(places, key=lambda p: (p["word"], p["label"]))


def scan_licenses(docs: DataFrame, text: str = "text", phrases: dict[str, str] = LICENSE_PHRASES,
                  notices: list[tuple[str, str]] = LICENSE_NOTICES, threshold: float = 0.8,
                  output: str = "licenses") -> DataFrame:
    """Add a column (n_words, places, notices) that says where a text names a license.

    `places` has the word number and label of each phrase, `notices` the first
    line, label and containment of each passage that holds at least `threshold` of
    a template's words, however its lines are broken.  Null and empty texts have neither.  Rows are kept.
    """
    index = NoticeIndex(notices, notice_word_frequency(docs, text, notices), threshold)
    first_words = {phrase: phrase.split()[0].encode() for phrase in phrases}

    def scan(texts: pa.Array) -> pa.Array:
        found = []
        for data in texts.cast(pa.binary()).to_pylist():
            data = data or b""
            words = alnum_words(data)
            held = set(words)
            near = {p: label for p, label in phrases.items() if first_words[p] in held}
            lines = []
            if matches := index.matches(words, held):
                # A line break is folded to a space as well, so lines are cut first.
                line_ends = list(accumulate(len(alnum_words(line)) for line in data.split(b"\n")))
                lines = [{"line": bisect(line_ends, first), "label": label, "containment": share} for first, label, share in matches]
            found.append({"n_words": len(words), "places": phrase_places(words, near) if near else [], "notices": lines})
        kinds = pa.struct([("n_words", pa.int64()),
                           ("places", pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))),
                           ("notices", pa.list_(pa.struct([("line", pa.int32()), ("label", pa.string()), ("containment", pa.float64())])))])
        return pa.array(found, kinds)

    return docs.withColumn(output, F.arrow_udf(scan, FOUND)(F.col(text)))


def license_labels(found: Column) -> Column:
    """All labels of phrases and notices, distinct and sorted."""
    return F.array_sort(F.array_union(F.transform(found["places"], lambda p: p["label"]),
                                      F.transform(found["notices"], lambda n: n["label"])))
