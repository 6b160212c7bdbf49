"""Scan texts for license notices and identifier tags, without a shuffle.

One Aho-Corasick automaton matches any number of phrases in a single pass over a text's words.
Words are runs of digits, lowercased ASCII letters and non-ASCII characters, so notices match
across line breaks, punctuation and comment markers.
"""

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from daybook.llm.columns import text_or_empty
from daybook.llm.license_expressions import (
    PRECEDENCE,
    LICENSE_CATEGORIES,
    evaluate_postfix,
    level_of,
    to_postfix,
)

# Common license notice phrases, mapped to their labels.
NOTICES = {
    "under the mit license": "mit",
    "under the terms of the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license version 2": "apache-2",
    "apache license 2": "apache-2",
    "apache org licenses license 2": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license v 2": "mpl-2",
    "mozilla public license version 2": "mpl-2",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu general public license as published by": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu free documentation license": "gfdl",
    "cc by 3": "cc-by",
    "cc by 4": "cc-by",
    "creative commons attribution 4": "cc-by",
    "cc by sa": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc nd": "cc-by-nc-nd",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
# Tags that are followed by a colon or an equals sign and a license expression.
TAGS = ("spdx license identifier", "valid license identifier", "license expression")

# Confidence score for each type of license evidence.
_TAG_SCORE = 1.0
_NOTICE_SCORE = 0.8
_HINT_SCORE = 0.4
_ALL_RIGHTS_RESERVED = "all-rights-reserved"
_MATCHES_SCHEMA = """
    n_words long,
    notices array<struct<word: long, phrase: string, label: string>>,
    tags array<struct<word: long, expression: string, postfix: array<string>>>
"""
# Lowercases ASCII letters and maps word separators to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_TAG_VALUE = re.compile(rb"""["' \t]*[:=]["' \t]*([A-Za-z0-9.+() \t-]*)""")


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Detect licenses in every row, including duplicates. `notices` maps phrases to labels.

    Returns `doc_id`, `n_words` and:

    - `notices` and `tags`: all matches, including overlaps, with the index of their first word.
      Each tag includes its expression and, if well-formed, its postfix form.
    - `labels`: the distinct licenses and exceptions matched, sorted.
    - `terms`: the least restrictive of `LICENSE_CATEGORIES` that satisfies all tags and notices.
      A tag takes precedence over a notice for the same license, since it may offer a choice.
      Malformed tags are `unknown`. "All rights reserved" often accompanies a license grant, so it
      counts only when there is no other evidence.
    - `score`: 1 for a well-formed tag, 0.8 for a notice, and 0.4 for weaker evidence.

    Texts with no evidence, including null and empty texts, get null `terms` and a score of 0.
    Texts are read in full, other columns are ignored, and empty input produces empty output.
    """
    tags = F.col("tags")
    valid_expressions = F.filter(tags["postfix"], lambda postfix: postfix.isNotNull())
    tag_labels = F.array_except(F.flatten(valid_expressions), F.lit(list(PRECEDENCE)))
    notice_labels = F.col("notices.label")
    grant_labels = F.array_remove(notice_labels, _ALL_RIGHTS_RESERVED)

    def evaluate_tag(tag: Column) -> Column:
        return F.coalesce(
            evaluate_postfix(tag["postfix"]), F.lit(LICENSE_CATEGORIES.index("unknown"))
        )

    declared_levels = F.concat(
        F.transform(tags, evaluate_tag),
        F.transform(F.array_except(grant_labels, tag_labels), level_of),
    )
    fallback_level = F.when(
        F.array_contains(notice_labels, _ALL_RIGHTS_RESERVED),
        LICENSE_CATEGORIES.index("proprietary"),
    )
    score = (
        F.when(F.size(valid_expressions) > 0, _TAG_SCORE)
        .when(F.size(grant_labels) > 0, _NOTICE_SCORE)
        .when(F.size(tags) + F.size(notice_labels) > 0, _HINT_SCORE)
        .otherwise(0.0)
    )
    return _find_phrases(docs, notices).withColumns(
        {
            "labels": F.sort_array(F.array_union(notice_labels, tag_labels)),
            "terms": F.get(
                F.lit(LICENSE_CATEGORIES),
                F.coalesce(F.array_max(declared_levels), fallback_level),
            ),
            "score": score,
        }
    )


def _find_phrases(docs: DataFrame, notices: Mapping[str, str]) -> DataFrame:
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    matches_type = StructType.fromDDL(_MATCHES_SCHEMA)
    arrow_type = to_arrow_type(matches_type)
    phrases = {**notices, **dict.fromkeys(TAGS)}

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for phrase, label in phrases.items():
            words = phrase.encode().translate(_NORMALIZATION_TABLE).split()
            automaton.add_word(_join_padded_words(words), (len(words), phrase, label))
        automaton.make_automaton()
        for batch in batches:
            matches = [_search_text(automaton, text.as_py()) for text in batch["text"]]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "found": pa.array(matches, arrow_type)}
            )

    schema = StructType([texts.schema["doc_id"], StructField("found", matches_type)])
    return texts.mapInArrow(search_batches, schema).select("doc_id", "found.*")


def _search_text(
    automaton: ahocorasick.Automaton, text: bytes
) -> tuple[int, list, list]:
    normalized_text = text.translate(_NORMALIZATION_TABLE)
    words = normalized_text.split()
    padded_text = _join_padded_words(words)
    notices, tags = [], []
    word_ends = None
    words_seen = previous_end = 0
    for end, (phrase_length, phrase, label) in automaton.iter(padded_text):
        words_seen += padded_text.count(" ", previous_end, end)
        previous_end = end
        if label is not None:
            notices.append((words_seen - phrase_length, phrase, label))
            continue
        if word_ends is None:
            is_space = np.frombuffer(normalized_text + b" ", np.uint8) == ord(" ")
            word_ends = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
        if value_match := _TAG_VALUE.match(text, word_ends[words_seen - 1]):
            expression = value_match[1].decode().rstrip(" \t-")
            tags.append(
                (words_seen - phrase_length, expression, to_postfix(expression))
            )
    return len(words), sorted(notices), tags


def _join_padded_words(words: list[bytes]) -> str:
    """Join and pad words with spaces so only whole words match, decoding one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "
