"""Synthetic labelled training data, for environments where real PII cannot be stored.

Each example mixes filler words with PII and non-PII look-alikes generated from the templates
below. In a template, # is a digit, N a digit from 2 to 9, H a hexadecimal digit and W a word.
"""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from daybook.llm.pii.candidates import passes_luhn
from daybook.llm.pii.features import PII_KEYWORDS, NON_PII_KEYWORDS

# Formats that are PII regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "W@W.com",
        "W.W@W.W.org",
        "W.##@W#.W.com",
        "Wé.Wü@W.de",
        "ñW@Wé.fr",
        "W'W+W@W.net",
        "W [at] W [dot] com",
        "W.W(at)W.org",
        "W at W dot com",
        "W (at) W (dot) W (dot) de",
    ],
    "ip": [
        "1##.1##.N#.#",
        "N#.#.1##.N#",
        "1##[.]N#[.]#[.]1##",
        "N#.1##.N#[.]N#",
        "2HHH:HHHH:HHH:HHHH:HH:HHHH:HHHH:HHH",
        "2HHH:HHH::HHHH:H",
        "fe80::HHH:HHHH:HHHH:HHHH",
        "2HHH:HHH::H",
    ],
    "card": [
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "37## ###### #####",
        "5###.####.####.####",
        "37#############",
        "################",
    ],
    "phone": [
        "+1 (###) N##-####",
        "+1 N##-N##-####",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "+N# ## #### ####",
        "+N# N ## ## ## ##",
        "+N##########",
        "+N# N## ### ###",
        "0N ## ## ## ##",
        "0N.##.##.##.##",
        "0N# #### ####",
        "0N##/#######",
        "(0N#) #######",
    ],
}
# Formats that are PII only when preceded by a PII keyword. These cards fail the Luhn check.
_AMBIGUOUS_TEMPLATES = {
    "card": ["################", "4### #### #### ####", "5###-####-####-####"],
    "phone": ["N#########", "0##########", "N## ### ###", "N##-####", "N## N## ####"],
}
_NON_PII_TEMPLATES = [
    "20##-0N-1#",
    "1#.0N.19##",
    "0N/1#/20##",
    "20##-0N-2# 1#:3#:0#",
    "19##-20##",
    "1#:3#:0#",
    "N ### ###",
    "N#.###.###",
    "N.###.###.###",
    "N######.##",
    "N.##########",
    "N#.###### N.######",
    "978-#-###-#####-#",
    "978##########",
    "1############",
    "#####-####",
    "########",
    "N# N# N# N#",
    "N## N# N#### # N##",
    "19## 19## 20## 20##",
    "3##.N##.N#.9##",
    "N.#.####.###",
    "N.N#.#",
    "HH:HH:HH:HH:HH:HH",
    "W::W",
    "::",
    "W@W",
    "W@N.#.#",
    "W@N#",
    "N#",
    "N##",
    "N###",
]


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 5000, seed: int = 0
) -> DataFrame:
    """Generate rows of `doc_id`, `text` and labelled PII `spans`, deterministic for a `seed`."""
    rng = random.Random(seed)
    rows = [
        {"doc_id": doc_id, **_generate_example(rng)} for doc_id in range(num_examples)
    ]
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    )
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text", pa.string()), ("spans", pa.list_(span_type))]
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _generate_example(rng: random.Random) -> dict:
    text, spans = "", []
    for _ in range(rng.randint(1, 4)):
        text += _fill_template("W " * rng.choice([0, 0, 0, 1, 3, 6]), rng)
        keyword, value, kind = _generate_mention(rng)
        if keyword:
            text += rng.choice([keyword, keyword.title()]) + rng.choice(
                [" ", ": ", " no. ", " is "]
            )
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += value + rng.choice([" ", " ", " ", ", ", ". ", "! ", "\n"])
    return {
        "text": text + _fill_template("W " * rng.randint(0, 3), rng),
        "spans": spans,
    }


def _generate_mention(rng: random.Random) -> tuple[str | None, str, str | None]:
    """Return an optional context keyword, a value, and its PII type (None if it is not PII)."""
    non_pii_keyword = rng.choice([None, rng.choice(NON_PII_KEYWORDS)])
    templates = rng.choices(
        [_UNAMBIGUOUS_TEMPLATES, _AMBIGUOUS_TEMPLATES, None], weights=[4, 2, 3]
    )[0]
    if templates is None:
        return (
            non_pii_keyword,
            _fill_template(rng.choice(_NON_PII_TEMPLATES), rng),
            None,
        )

    kind, template = rng.choice(
        [(kind, template) for kind in templates for template in templates[kind]]
    )
    value = _fill_template(template, rng)
    is_unambiguous = templates is _UNAMBIGUOUS_TEMPLATES
    while (
        kind == "card"
        and passes_luhn("".join(filter(str.isdigit, value))) != is_unambiguous
    ):
        value = _fill_template(template, rng)
    if rng.random() < 0.35:
        return rng.choice(PII_KEYWORDS[kind]), value, kind
    return (None, value, kind) if is_unambiguous else (non_pii_keyword, value, None)


def _fill_template(template: str, rng: random.Random) -> str:
    alphabets = {"#": string.digits, "N": string.digits[2:], "H": "0123456789abcdef"}

    def expand(char: str) -> str:
        if char == "W":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        return rng.choice(alphabets.get(char, char))

    return "".join(map(expand, template))
