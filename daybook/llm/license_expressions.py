"""License expressions such as `MIT OR (GPL-2.0 WITH Classpath-exception-2.0 AND BSD-3-Clause)`.

Expressions are converted to postfix during the text scan, using Dijkstra's shunting-yard algorithm.
The postfix form is evaluated by a column expression, so stored scan results can be re-evaluated.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# License categories, ordered from least to most restrictive.
LICENSE_CATEGORIES = [
    "permissive",
    "weak-copyleft",
    "copyleft",
    "noncommercial",
    "unknown",
    "proprietary",
]
# WITH binds most tightly, as in the SPDX specification.
PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}

# Label prefixes for each category. The first matching category wins.
_FAMILIES = {
    "proprietary": "all-rights-reserved|cc-by-nd|cc-by-nc-nd|busl",
    "noncommercial": "cc-by-nc|polyform-noncommercial",
    "copyleft": "gpl|agpl|gfdl|eupl|odbl|cc-by-sa",
    "weak-copyleft": "lgpl|mpl|epl|cddl",
    "permissive": "mit|apache|bsd|0bsd|isc|zlib|bsl|unlicense|cc0|cc-by|public-domain",
}
# Exceptions that let other works use a copyleft work without inheriting its license.
_LINKING_EXCEPTIONS = "classpath|gcc-exception|linux-syscall|font-exception|linking"
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*")
_VERSION_DETAIL = re.compile(r"(\.0)?(-only|-or-later|\+)?$")


def normalize_license_id(identifier: str) -> str:
    """Normalize a license ID to a short label: `GPL-3.0-only` to `gpl-3`, `CC-BY-4.0` to `cc-by`."""
    label = _VERSION_DETAIL.sub("", identifier.lower().rstrip("."), count=1)
    return re.sub(r"-[0-9.]+$", "", label) if label.startswith("cc") else label


def to_postfix(expression: str) -> list[str] | None:
    """Return the labels and uppercase operators in postfix order, or None for malformed input."""
    output: list[str] = []
    operator_stack: list[str] = []
    previous = "("
    for token in _TOKEN.findall(expression) + [")"]:
        operator = token.upper()
        after_operand = previous in ("licence", "exception", ")")
        if after_operand != (operator in PRECEDENCE or token == ")"):
            return None
        if (
            operator == "WITH"
            and previous != "licence"
            or previous == "WITH"
            and token == "("
        ):
            return None
        if token == "(":
            operator_stack.append(token)
        elif after_operand:
            while operator_stack and PRECEDENCE.get(
                operator_stack[-1], 0
            ) >= PRECEDENCE.get(operator, 1):
                output.append(operator_stack.pop())
            if token == ")" and operator_stack[-1:] == ["("]:
                operator_stack.pop()
            else:
                operator_stack.append(operator)
        else:
            output.append(normalize_license_id(token))
            operator = "exception" if previous == "WITH" else "licence"
        previous = operator
    # Only the sentinel parenthesis appended to flush the operator stack may remain unmatched.
    return output if operator_stack == [")"] else None


def evaluate_postfix(postfix: Column) -> Column:
    """Return the `LICENSE_CATEGORIES` index of a postfix expression's least restrictive option.

    OR allows either operand, AND requires both, and WITH a linking exception weakens copyleft.
    """

    def apply_token(stack: Column, token: Column) -> Column:
        right, left = F.get(stack, 0), F.get(stack, 1)
        weakens_copyleft = (
            left["level"] == LICENSE_CATEGORIES.index("copyleft")
        ) & right["token"].rlike(_LINKING_EXCEPTIONS)
        level = (
            F.when(token == "OR", F.least(left["level"], right["level"]))
            .when(token == "AND", F.greatest(left["level"], right["level"]))
            .when(
                (token == "WITH") & weakens_copyleft,
                LICENSE_CATEGORIES.index("weak-copyleft"),
            )
            .when(token == "WITH", left["level"])
            .otherwise(level_of(token))
        )
        stack_tail = F.when(
            token.isin(*PRECEDENCE), F.slice(stack, 3, F.size(stack))
        ).otherwise(stack)
        return F.concat(
            F.array(F.struct(level.alias("level"), token.alias("token"))), stack_tail
        )

    empty_stack = F.array().cast("array<struct<level: int, token: string>>")
    return F.get(F.aggregate(postfix, empty_stack, apply_token), 0)["level"]


def level_of(label: Column) -> Column:
    """Return the `LICENSE_CATEGORIES` index of a single license."""
    category_matches = [
        F.when(label.rlike(f"^({prefixes})(-|$)"), LICENSE_CATEGORIES.index(category))
        for category, prefixes in _FAMILIES.items()
    ]
    return F.coalesce(*category_matches, F.lit(LICENSE_CATEGORIES.index("unknown")))
