"""Column expressions of the withholding reports.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage
codegen; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import Consolidation

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(38,2)"

# Labels appended to a concept by counterparty type: legal entity,
# individual, undetermined.
CONCEPT_TYPE_LABELS = {"J": " JURIDICA", "N": " NATURAL", "F": " POR DETERMINAR"}


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def account_group(account: Column | str, n: int = 4) -> Column:
    """First ``n`` characters of an account code."""
    return F.substring(_c(account), 1, n)


def integer_text(c: Column | str) -> Column:
    """A sheet number as the ledger's text code.

    NULL and NaN give ``'0'``; otherwise the integer part (cut toward zero)
    in plain decimal digits, so leading zeros of a code are lost.
    """
    c = _c(c)
    return F.when(c.isNull() | F.isnan(c), F.lit("0")).otherwise(c.cast("long").cast("string"))


normalize_id = integer_text


def nan_to_null(c: Column | str) -> Column:
    c = _c(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def digits_value(c: Column | str, trim: bool = False) -> Column:
    """The integer value of a text made only of digits, else NULL.

    With ``trim`` outer spaces are ignored.  Leading zeros do not change the
    value, so ``'0800'`` and ``'800'`` compare equal.
    """
    c = _c(c)
    if trim:
        c = F.trim(c)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("decimal(38,0)"))


def to_amount(c: Column | str) -> Column:
    """A money amount: NaN and NULL stay missing; values are taken to the cent."""
    return nan_to_null(_c(c)).cast(MONEY)


def closing_balance(movement: Column | str, opening: Column | str) -> Column:
    """Movement plus opening; NULL when either is NULL."""
    return (_c(movement) + _c(opening)).cast(MONEY_SUM)


def reportable_amount(closing: Column | str, absolute: bool = True) -> Column:
    """The detail reports the absolute closing; payables keep the sign."""
    c = _c(closing)
    return (F.abs(c) if absolute else c).cast(MONEY_SUM)


def taxable_base(amount: Column | str, rate: Column | str) -> Column:
    """Recovers the base from the tax: ``amount / rate``; a zero rate gives 0, even for a NULL amount."""
    rate = _c(rate)
    return F.when(rate == 0, F.lit(0.0)).otherwise(_c(amount).cast("double") / rate)


def signed_withholding(amount: Column | str, sign: Column | str) -> Column:
    """The amount under the rule's sign (only excess-withholding reversals negate)."""
    return (_c(amount) * _c(sign)).cast(MONEY_SUM)


def round_to_thousand(c: Column | str, digits: int = -3) -> Column:
    """Nearest multiple of ``10**-digits``, ties to even, as a 64-bit integer."""
    return F.bround(_c(c), digits).cast("long")


def normalize_party_type(c: Column | str) -> Column:
    """``N``, ``J``, ``F`` kept; ``P`` becomes ``J``; anything else is NULL (exact match)."""
    c = _c(c)
    return F.when(c == "P", F.lit("J")).when(c.isin("N", "J", "F"), c)


def concept_type_label(concept: Column | str, party_type: Column | str) -> Column:
    """Concept followed by the label of the counterparty type; NULL for other types."""
    t = _c(party_type)
    label = F.lit(None).cast("string")
    for code, text in CONCEPT_TYPE_LABELS.items():
        label = F.when(t == code, F.lit(text)).otherwise(label)
    return F.concat(_c(concept), label)


def consolidated_company_id(company_id: Column | str, company_name: Column | str, rule: Consolidation) -> Column:
    """The consolidating company's code for names containing the pattern (case-sensitive)."""
    name = _c(company_name)
    match = name.rlike(rule.pattern) if rule.regex else name.contains(rule.pattern)
    return F.when(match, F.lit(rule.target_id).cast("long")).otherwise(_c(company_id))


def consolidated_company_name(company_id: Column | str, company_name: Column | str, rule: Consolidation) -> Column:
    """Every row reported under the target code takes the target name."""
    return F.when(_c(company_id) == rule.target_id, F.lit(rule.target_name)).otherwise(_c(company_name))


def month_index(period: Column | str) -> Column:
    """``yyyymm`` as a count of months, so consecutive months differ by one."""
    p = _c(period)
    return (F.floor(p / 100) * 12 + p % 100 - 1).cast("int")


def period_of_month_index(idx: Column | str) -> Column:
    i = _c(idx)
    return (F.floor(i / 12) * 100 + i % 12 + 1).cast("int")


def previous_period(period: Column | str) -> Column:
    """The calendar month before ``yyyymm`` (202412 precedes 202501)."""
    return period_of_month_index(month_index(period) - 1)


def period_close(period: Column | str, grace_days: int = 0) -> Column:
    """First instant (UTC) of the month after ``period``, plus a grace in days."""
    nxt = period_of_month_index(month_index(period) + 1)
    start = F.make_timestamp(
        F.floor(nxt / 100).cast("int"), (nxt % 100).cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )
    # In microseconds: adding days would follow the session's time zone.
    return F.timestamp_micros(F.unix_micros(start) + F.lit(grace_days * 86_400_000_000))



# Weights of the tax-ID verification digit (modulo 11), applied to the digits
# from the rightmost one leftwards.
CHECK_DIGIT_WEIGHTS = [3, 7, 13, 17, 19, 23, 29, 37, 41, 43, 47, 53, 59, 67, 71]


def tax_id_check_digit(tax_id: Column | str) -> Column:
    """The verification digit of a tax ID of up to 15 digits (leading zeros allowed); NULL otherwise.

    s = sum of digit x weight, digits read from the right; the digit is s mod 11
    when that is 0 or 1, else 11 - (s mod 11).
    """
    t = _c(tax_id)
    digits = F.reverse(F.split(t, ""))
    weights = F.array(*[F.lit(w) for w in CHECK_DIGIT_WEIGHTS])
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(t)),
        F.lit(0),
        lambda acc, i: acc + F.element_at(digits, i).cast("int") * F.element_at(weights, i),
    )
    r = total % 11
    return F.when(t.rlike("^[0-9]{1,15}$"), F.when(r <= 1, r).otherwise(11 - r).cast("int"))
