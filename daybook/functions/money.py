"""Column expressions for rounding, comparing and formatting prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.schemas import COIN_PRICE_SCALE

PRICE_DIGITS = 18
UNITS_PER_DOLLAR = 10**COIN_PRICE_SCALE

# A double has at most 309 integer digits, which are computed in groups of 18.
_GROUP_DIGITS = 18
_NUM_DIGIT_GROUPS = 18


def to_money(value: Column, scale: int) -> Column:
    """Round a number to an 18-digit decimal, half away from zero; return null on overflow."""
    return value.try_cast(f"decimal({PRICE_DIGITS},{scale})")


def to_coin_units(price: Column) -> Column:
    """Convert a coin price to an integer count of its smallest unit."""
    return (price * UNITS_PER_DOLLAR).cast("bigint")


def relative_change(price: Column, previous_price: Column) -> Column:
    """Compute `price / previous_price - 1`, subtracting first to keep small changes precise."""
    return (price - previous_price).cast("double") / previous_price.cast("double")


def log_return(price: Column, previous_price: Column) -> Column:
    """Compute the natural logarithm of `price / previous_price`."""
    return F.log(price.cast("double") / previous_price.cast("double"))


def differs_by_more_than(price: Column, base: Column, percent: int) -> Column:
    """Check whether two decimals differ by more than `percent` of `base`, in exact arithmetic."""
    return F.abs(price - base) * 100 > base * percent


def ratio_sort_keys(numerator: Column, denominator: Column) -> list[Column]:
    """Build sort keys that order ratios of positive coin prices exactly.

    The keys hold the integer part and first 36 decimal places of the quotient, which is enough
    to distinguish any two different ratios of 18-digit numbers.
    """
    keys = []
    remainder = numerator
    for _ in range(5):
        keys.append(F.call_function("div", remainder, denominator))
        remainder = (remainder % denominator) * 10**9
    return keys


def format_price(value: Column) -> Column:
    """Format a double's exact value as `$1234.50`, rounded half-even and without an exponent."""
    magnitude = F.abs(value)
    fraction = magnitude % 1
    cents = F.call_function("format_number", fraction, F.lit("0.00"))
    dollars = magnitude - fraction + F.when(cents == "1.00", 1).otherwise(0)
    amount = F.when(magnitude == float("inf"), "inf").otherwise(
        F.concat(_format_whole_number(dollars), F.right(cents, F.lit(len(".00"))))
    )
    return F.concat(F.when(value < 0, "$-").otherwise("$"), amount)


def _format_whole_number(value: Column) -> Column:
    """Format all digits of a non-negative, integer-valued double; Spark prints only the first 17.

    A value too large for a bigint is scaled down by a power of two, then restored by repeated
    doubling of its decimal digit groups.
    """
    base = 10**_GROUP_DIGITS

    def double_groups(groups: Column, _: Column) -> Column:
        def double_with_carry(group: Column, index: Column) -> Column:
            carry = F.when(F.get(groups, index + 1) * 2 >= base, 1).otherwise(0)
            return group * 2 % base + carry

        return F.transform(groups, double_with_carry)

    exponent = F.floor(F.log2(value)) - 55
    scaled = (value / F.pow(F.lit(2), exponent)).cast("bigint")
    initial = F.array_append(
        F.array_repeat(F.lit(0).cast("bigint"), _NUM_DIGIT_GROUPS - 1), scaled
    )
    groups = F.aggregate(F.sequence(F.lit(1), exponent), initial, double_groups)
    padded = F.transform(
        groups, lambda group: F.lpad(group.cast("string"), _GROUP_DIGITS, "0")
    )
    return F.when(value < base, value.cast("bigint").cast("string")).otherwise(
        F.ltrim(F.array_join(padded, ""), F.lit("0"))
    )
