"""Candidate span generation for PII detection.

A `certain` span matches the strict pattern for its PII type and passes validation; it is always
redacted. The loose patterns favour recall and rely on the model to filter out false positives.
"""

import ipaddress
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

PII_TYPES = ["email", "ip", "card", "phone"]

# (*SKIP) resumes after a run that cannot start a match, so long runs are scanned in linear time.
_STRICT_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_OBFUSCATED_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_LOOSE_PATTERNS = [
    ("email", r"\w[\w.%+'-]*+(*SKIP)@[\w-]++(?:\.[\w-]++)*+"),
    (
        "email",
        rf"(?i)\w[\w.%+-]*+(*SKIP) ?[\[(]at[\])] ?[\w-]++(?:(?:{_OBFUSCATED_DOT}|\.)[\w-]++)++",
    ),
    ("email", rf"(?i)\w[\w.%+-]*+(*SKIP) at [\w-]++(?:{_OBFUSCATED_DOT}[\w-]++)++"),
    ("ip", r"(?<![\w.])[0-9]{1,3}(?:(?:\[\.\]|\.)[0-9]{1,3}){3}(?!\w)"),
    ("ip", r"(?i)(?<![\w:])[0-9a-f]{0,4}(?::[0-9a-f]{0,4}){2,7}(?![\w:])"),
]
_DIGIT_GROUP = r"(?<!\w)(?:\(\+?[0-9]++\)|\+?[0-9]++(?!\w))"
_GROUP_SEPARATORS = {"", " ", "-", ".", "/", " - ", "\N{NO-BREAK SPACE}"}
# Limits on the number of digit groups and total digits in a card or phone number.
_MAX_DIGIT_GROUPS = 7
_LOOSE_DIGIT_COUNTS = {"card": range(12, 20), "phone": range(7, 16)}
# Every plausible candidate contains a match for this pattern, and no span crosses a line break.
_PREFILTER_PATTERN = r"[0-9@:]|[\[(][aA][tT][\])]|[\[( ][dD][oO][tT][\]) ]"

_CONTEXT_CHARS = 32
_ROWS_PER_BATCH = 10_000
_CANDIDATE_SCHEMA = """
    kind string, start int, end int, certain boolean, valid boolean,
    value string, before string, after string
"""


def may_contain_pii(text: Column) -> Column:
    """Return a prefilter condition that is false for texts that cannot yield any candidates."""
    return text.rlike(_PREFILTER_PATTERN)


def find_candidate_spans(texts: DataFrame) -> DataFrame:
    """Return one row per candidate span in the `text` of each `document`.

    Each row has the PII type (`kind`), `start` and exclusive `end` offsets in code points, a
    `certain` flag, a `valid` flag from type-specific validation, the matched `value`, and the
    context `before` and `after` it on the same line.
    """
    candidate_schema = StructType.fromDDL(_CANDIDATE_SCHEMA)
    arrow_type = to_arrow_type(candidate_schema)

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        generator = _CandidateGenerator()
        for batch in batches:
            matches = (
                (row_index, candidate)
                for row_index, text in enumerate(batch["text"])
                for candidate in generator.in_text(
                    text.as_py().decode(errors="replace")
                )
            )
            while chunk := list(islice(matches, _ROWS_PER_BATCH)):
                row_indices, candidates = zip(*chunk, strict=True)
                output = pa.RecordBatch.from_struct_array(
                    pa.array(candidates, arrow_type)
                )
                yield output.add_column(
                    0, "document", batch["document"].take(pa.array(row_indices))
                )

    prefiltered = texts.where(may_contain_pii(texts["text"]))
    binary_texts = prefiltered.select(
        "document", texts["text"].cast("binary").alias("text")
    )
    return binary_texts.mapInArrow(
        extract_candidates, StructType([texts.schema["document"], *candidate_schema])
    )


def passes_luhn(digits: str) -> bool:
    """Return whether the digit string passes the Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


class _CandidateGenerator:
    def __init__(self):
        self._strict = [
            (kind, regex.compile(pattern)) for kind, pattern in _STRICT_PATTERNS.items()
        ]
        self._loose = [
            (kind, regex.compile(pattern)) for kind, pattern in _LOOSE_PATTERNS
        ]
        self._digit_group = regex.compile(_DIGIT_GROUP)
        self._trigger = regex.compile(_PREFILTER_PATTERN)

    def in_text(self, text: str) -> Iterator[tuple]:
        offset = 0
        for line in text.split("\n"):
            spans = self._in_line(line) if self._trigger.search(line) else {}
            for (kind, start, end), is_certain in spans.items():
                value = line[start:end]
                before = line[max(start - _CONTEXT_CHARS, 0) : start]
                after = line[end : end + _CONTEXT_CHARS]
                text_offsets = offset + start, offset + end
                yield kind, *text_offsets, is_certain, _is_valid(
                    kind, value
                ), value, before, after
            offset += len(line) + 1

    def _in_line(self, line: str) -> dict[tuple[str, int, int], bool]:
        """Map each candidate span in the line to its `certain` flag."""
        spans = dict.fromkeys(self._number_spans(line), False)
        for kind, pattern in self._loose:
            spans |= {(kind, *match.span()): False for match in pattern.finditer(line)}
        for kind, pattern in self._strict:
            matches = (
                match for match in pattern.finditer(line) if _is_valid(kind, match[0])
            )
            spans |= {(kind, *match.span()): True for match in matches}
        return spans

    def _number_spans(self, line: str) -> Iterator[tuple[str, int, int]]:
        """Yield card and phone candidates from adjacent digit groups.

        Every starting group is tried, so a number is found even when surrounded by other numbers.
        """
        groups = [
            (*match.span(), match[0]) for match in self._digit_group.finditer(line)
        ]
        for i, (start, _, _) in enumerate(groups):
            num_digits, end = 0, start
            for group_start, group_end, group in groups[i : i + _MAX_DIGIT_GROUPS]:
                if (
                    line[end:group_start] not in _GROUP_SEPARATORS
                    or num_digits
                    and "+" in group
                ):
                    break
                num_digits, end = num_digits + len(group.strip("(+)")), group_end
                yield from (
                    (kind, start, end)
                    for kind, counts in _LOOSE_DIGIT_COUNTS.items()
                    if num_digits in counts
                )


def _is_valid(kind: str, value: str) -> bool:
    if kind == "email":
        return "." in value.rpartition("@")[2] or "@" not in value
    if kind == "ip" and ":" in value:
        return _is_ipv6(value)
    if kind == "ip":
        octets = [octet.strip("[]").lstrip("0") for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    digits = "".join(filter(str.isdigit, value))
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True
