"""Feature extraction for PII candidates, based on value format and surrounding context."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.llm.pii.candidates import PII_TYPES

# Context keywords that precede each PII type, in English, German, French and Spanish.
PII_KEYWORDS = {
    "email": ["email", "e-mail", "mail", "contact", "write to", "courriel", "correo"],
    "ip": ["ip", "ipv6", "host", "client", "server", "login from"],
    "card": ["card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"],
    "phone": [
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ],
}
# Context keywords that precede numbers easily mistaken for PII.
NON_PII_KEYWORDS = [
    "order",
    "invoice",
    "isbn",
    "serial",
    "ref",
    "tracking",
    "version",
    "total",
    "sku",
]


def feature_vector() -> Column:
    """Build the feature vector for a row returned by `find_candidate_spans`."""
    kind, value, before, after = map(F.col, ("kind", "value", "before", "after"))
    group_lengths = F.transform(
        F.regexp_extract_all(value, F.lit(r"\d+"), 0), lambda g: F.length(g)
    )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    def is_preceded_by(keywords: list[str]) -> Column:
        return F.lower(before).rlike(rf"\b({'|'.join(keywords)})\b[^\d@]*$")

    format_features = [
        *[kind == name for name in PII_TYPES],
        F.col("valid"),
        F.length(value),
        *[
            count_matches(pattern)
            for pattern in (r"\d", r"\p{L}", " ", "-", r"\.", ":", "/", r"[(\[]")
        ],
        sum(value.contains(separator).cast("int") for separator in " -./"),
        F.size(group_lengths),
        F.array_max(group_lengths),
        F.array_min(group_lengths),
        *[F.try_element_at(group_lengths, F.lit(index)) for index in (1, 2, -2, -1)],
        *[value.rlike(prefix) for prefix in (r"^\(?\+", r"^\(", r"^\(?0", "^[3-6]")],
        value.rlike(
            r"\b(19|20)\d\d[-./]\d\d[-./]\d\d\b|\b\d\d[-./]\d\d[-./](19|20)\d\d\b"
        ),
    ]
    context_features = [
        F.coalesce(
            *[
                F.when(kind == name, is_preceded_by(keywords))
                for name, keywords in PII_KEYWORDS.items()
            ]
        ),
        is_preceded_by(NON_PII_KEYWORDS),
        before.rlike(r"[\d)][-./:]?$") | after.rlike(r"^([-./:]|\[\.\])\w"),
        before.rlike(r"[\d)] $"),
        after.rlike(r"^ \(?\d"),
        after.rlike(r"^ \d{1,4}(?![-.]?\d)"),
    ]
    features = [
        F.coalesce(feature.cast("double"), F.lit(0.0))
        for feature in format_features + context_features
    ]
    return array_to_vector(F.array(*features))
