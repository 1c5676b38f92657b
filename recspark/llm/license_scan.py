"""Licence notices in texts: exact phrases, and passages like known notices found by their rarest words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.llm.arrow_text import NOT_ALPHANUMERIC, hash_phrase, slices, word_hashes, word_spans

#: Phrases whose words, wherever they stand in a row, give a text the label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Public notices: label, the wording that projects put in their files, and phrases that must stand in the passage.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software", ["without restriction", "sublicense and or sell"]),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license you may obtain a copy of the license at", ["apache license", "version 2"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ["source and binary forms", "conditions are met"]),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies", ["with or without fee", "appear in all copies"]),
    ("gpl-2", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version", ["gnu general public license", "version 2"]),
    ("gpl-3", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version", ["gnu general public license", "version 3"]),
    ("gpl-3", "this work is licensed under the gnu general public license version 3", ["gnu general public license", "version 3"]),
    ("lgpl-3", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version", ["gnu lesser general public license", "version 3"]),
    ("agpl-3", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version", ["gnu affero general public license", "version 3"]),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with this file you can obtain one at", ["mozilla public license", "v 2 0"]),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", ["creative commons attribution", "international license"]),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license", ["creative commons attribution noncommercial"]),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license", ["creative commons attribution sharealike"]),
    ("cc-by-nc-sa", "this work is licensed under a creative commons attribution noncommercial sharealike 4 0 international license", ["noncommercial sharealike"]),
    ("cc-by-nd", "this work is licensed under a creative commons attribution noderivatives 4 0 international license", ["creative commons attribution noderivatives"]),
    ("cc-by-nc-nd", "this work is licensed under a creative commons attribution noncommercial noderivatives 4 0 international license", ["noncommercial noderivatives"]),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work", ["waived all copyright", "neighboring rights"]),
    ("bsd-2", "this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution this software is provided by the copyright holders and contributors as is", ["with the distribution this software is provided"]),
    ("bsd-3", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission", ["endorse or promote products"]),
    ("epl-2", "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0 which is available at", ["eclipse public license"]),
    ("boost-1", "distributed under the boost software license version 1 0 see accompanying file license 1 0 txt or copy at", ["boost software license"]),
    ("zlib", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions", ["alter it and redistribute it freely"]),
    ("unlicense", "this is free and unencumbered software released into the public domain", ["unencumbered software", "public domain"]),
]

#: The share of a notice's words that a passage has in place at least.
LEAST_SHARE = 0.6
#: Words that a passage may have more or fewer of than the notice: so far, later words still count as in place.
SLACK = 2


@dataclass
class NoticeIndex:
    """Where the words that notices are looked up by stand in them: the rarest of each, among all texts."""

    words: np.ndarray  # hashes, sorted
    first: np.ndarray  # of each word's postings, and the end
    notice: np.ndarray
    place: np.ndarray
    notices: list[tuple[str, np.ndarray, list[np.ndarray]]]


def _hash_notices() -> list[tuple[str, np.ndarray, list[np.ndarray]]]:
    return [(label, hash_phrase(text.split()), [hash_phrase(key.split()) for key in keys]) for label, text, keys in NOTICES]


def _word_texts(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many texts of each batch hold each word of the vocabulary; as word -1, how many there are."""
    for rows, data, offsets in slices(batches, "text"):
        starts, ends, row = word_spans(data, offsets, NOT_ALPHANUMERIC)
        at = np.searchsorted(vocabulary, hashes := word_hashes(data, starts, ends)).clip(max=len(vocabulary) - 1)
        held = vocabulary[at] == hashes
        both = np.unique(row[held] * len(vocabulary) + at[held])
        counts = np.bincount(both % len(vocabulary), minlength=len(vocabulary))
        yield pa.record_batch([pa.array(np.arange(-1, len(counts))), pa.array(np.append(len(rows), counts))], ["word", "n"])


def build_index(documents: DataFrame) -> NoticeIndex:
    """Index each notice's rarest words; a word's rarity is its inverse document frequency over all the documents.

    A passage lacks only so many of a notice's words. Each notice is indexed by
    two more than that, so two of them stand in place in any such passage.
    """
    notices = _hash_notices()
    every = np.concatenate([text for _, text, _ in notices])
    notice = np.repeat(np.arange(len(notices)), [len(text) for _, text, _ in notices])
    place = np.concatenate([np.arange(len(text)) for _, text, _ in notices])
    words = np.unique(every)
    counted = documents.select("text").mapInArrow(partial(_word_texts, vocabulary=words), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = {row.word: row.n for row in counted.collect()}  # one row for each word of the notices
    total = counts.get(-1, 0)
    rarity = np.array([np.log((total + 1) / (counts.get(k, 0) + 1)) for k in range(len(words))])
    rarest = np.lexsort((-rarity[np.searchsorted(words, every)], notice))  # notice by notice
    looked_up = np.concatenate([rarest[notice[rarest] == k][: len(text) - int(LEAST_SHARE * len(text)) + 2] for k, (_, text, _) in enumerate(notices)])
    looked_up = looked_up[np.argsort(every[looked_up], kind="stable")]
    words, first = np.unique(every[looked_up], return_index=True)
    return NoticeIndex(words, np.append(first, len(looked_up)), notice[looked_up], place[looked_up], notices)


def _places(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the phrase's words stand one after another."""
    n = len(words) - len(phrase) + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    at = np.flatnonzero(words[:n] == phrase[0])
    for k in range(1, len(phrase)):
        at = at[words[at + k] == phrase[k]]
    return at


def _holds(words: np.ndarray, phrase: np.ndarray) -> bool:
    """Whether the phrase's words stand one after another, with one other word among them at most."""
    for first in np.flatnonzero(words == phrase[0]).tolist():
        for gap in range(1, len(phrase) + 1):  # the other word stands before this one; at the end, it is none
            place = first + np.arange(len(phrase)) + (np.arange(len(phrase)) >= gap)
            if place[-1] < len(words) and (words[place] == phrase).all():
                return True
    return False


def match_notices(words: np.ndarray, index: NoticeIndex, around: int = 4) -> dict[str, float]:
    """Labels of the notices that the text holds, each with the share of the notice's words that stand in place.

    Places where two or more of a notice's rarest words stand as far apart as
    in the notice, or nearly, are compared with it whole. Of notices that match
    the same passage, the one with the largest share counts, or else the longest.
    """
    at = np.searchsorted(index.words, words).clip(max=len(index.words) - 1)
    held = np.flatnonzero(index.words[at] == words)
    if len(held) < 2:
        return {}
    word = at[held]
    size = index.first[word + 1] - index.first[word]
    posting = np.repeat(index.first[word] - (np.cumsum(size) - size), size) + np.arange(size.sum())
    shift = np.repeat(held, size) - index.place[posting]
    reach = len(words) + 1_000  # more than any notice is long, with slack
    codes = np.sort(index.notice[posting] * 2 * reach + shift + reach)
    places, first = np.unique(codes, return_index=True)
    matches = []
    for code in places[np.searchsorted(codes, places + SLACK, "right") - first >= 2].tolist():
        label, notice, keys = index.notices[code // (2 * reach)]
        start = code % (2 * reach) - reach
        place = start + np.arange(len(notice))
        equal = [(place + k >= 0) & (place + k < len(words)) & (words[(place + k).clip(0, len(words) - 1)] == notice) for k in range(SLACK + 1)]
        share = float(np.logical_or.reduce(equal).mean())
        near = words[max(0, start - around) : max(0, start + len(notice) + SLACK + around)]
        if share >= LEAST_SHARE and all(_holds(near, key) for key in keys):
            matches.append((share, len(notice), start, label))
    found: dict[str, float] = {}
    taken: list[tuple[int, int]] = []
    for share, length, start, label in sorted(matches, key=lambda match: (-match[0], -match[1], match[2])):
        if all(min(start + length, end) - max(start, begin) <= min(length, end - begin) / 2 for begin, end in taken):
            taken.append((start, start + length))
            found.setdefault(label, share)
    return found


def _scan(batches: Iterator[pa.RecordBatch], index: NoticeIndex) -> Iterator[pa.RecordBatch]:
    phrases = {label: hash_phrase(phrase.split()) for phrase, label in PHRASES.items()}
    for rows, data, offsets in slices(batches, "text"):
        starts, ends, row = word_spans(data, offsets, NOT_ALPHANUMERIC)
        words = word_hashes(data, starts, ends)
        first = np.searchsorted(row, np.arange(len(offsets)))
        exact: dict[int, list[tuple[int, str]]] = {}
        for label, phrase in phrases.items():
            places = _places(words, phrase)
            for place in places[row[places] == row[places + len(phrase) - 1]].tolist():
                exact.setdefault(int(row[place]), []).append((place - int(first[row[place]]), label))
        out = []
        for k, doc_id in enumerate(rows.column("doc_id").to_pylist()):
            own = exact.get(k, [])
            base = {label for _, label in own}
            alike = match_notices(words[first[k] : first[k + 1]], index)
            places = [place for place, _ in own]
            out.append((
                doc_id, int(first[k + 1] - first[k]), len(own), min(places, default=None), max(places, default=None),
                ",".join(sorted(base)), ",".join(sorted(base | set(alike))), 1.0 if base else max(alike.values(), default=0.0),
            ))
        kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
        names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*out), kinds)], names)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, the places of exact phrases, and labels with a score.

    n_base counts the places where a phrase of PHRASES stands; first_word and
    last_word are the smallest and largest of them. ``labels`` adds those of
    notices that the text nearly holds; ``score`` is 1 for an exact phrase, else
    the best notice's share of words in place, else 0. A null or wordless text
    has no labels. Only ``doc_id`` and ``text`` are read; rows are scanned each,
    repeated or not, texts are taken whole, however long, and an empty table gives
    an empty result.
    """
    texts = documents.selectExpr("cast(doc_id as long) doc_id", "text")
    result = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return texts.mapInArrow(partial(_scan, index=build_index(texts)), result)
