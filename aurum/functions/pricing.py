"""Price conversion, cent rounding and exact means.

Rounding follows NumPy's ``round(x, 2)``: scale by 100 in binary floating
point, round half to even, divide by 100. Spark's ``round`` (half up) and
``bround`` (half even on the decimal expansion) both differ from it.

Means of cent prices are computed exactly: each value is turned into whole
micro-units and summed as a long, so the sum cannot depend on partitioning or
summation order, and the quotient is rounded half to even. Large or finer
values are summed as decimals instead.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grams in one troy ounce.
GRAMS_PER_TROY_OUNCE = 31.1034768
# Saudi riyals per US dollar (the peg).
SAR_PER_USD = 3.75
# Purities published in the daily table, in karats (24 is pure gold).
KARATS = (24, 22, 21, 18)
# Price columns of the daily, monthly and yearly tables.
PRICE_COLUMNS = ("sar_24k", "sar_22k", "sar_21k", "sar_18k")

PRICES_DDL = (
    "symbol STRING, date DATE, sar_24k DOUBLE, sar_22k DOUBLE, sar_21k DOUBLE, sar_18k DOUBLE"
)

_MICRO = 1_000_000
_MICRO_PER_CENT = 10_000
# Smaller values can be summed as long micro-units over tens of millions of rows.
_MICRO_LIMIT = 1e5
# Below 2**52 micro-units, rint(sum / (n * 10000)) rounds the exact quotient half to even.
_EXACT_SUM_LIMIT = float(2 ** 52)
# From here on values are too large for the exact sums.
_HUGE = 1e16
# The sums behind an exact mean: micro-units, finer or larger values, values from 10**16 on, and their number.
MEAN_PARTS = ("micro", "finer", "huge", "n")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_cents(c: Column | str) -> Column:
    """Round to cents the way NumPy does: rint(x * 100) / 100."""
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0)


def gram_price(close: Column | str, fx_rate: float = SAR_PER_USD,
               grams_per_unit: float = GRAMS_PER_TROY_OUNCE) -> Column:
    """Unrounded pure-metal price per gram: divide by the unit's grams first, then convert."""
    return (_col(close) / F.lit(float(grams_per_unit))) * F.lit(float(fx_rate))


def karat_price(gram: Column, karats: int) -> Column:
    """Price at ``karats`` from the unrounded pure price, rounded to cents."""
    return round_cents(gram * F.lit(karats / 24))


def karat_columns(gram: Column, karats=KARATS) -> list[Column]:
    """The four published karat prices, each derived from the unrounded pure price."""
    return [karat_price(gram, k).alias(f"sar_{k}k") for k in karats]


def micro_units(c: Column | str) -> Column:
    """A value below 100,000 with at most six decimals as whole micro-units; NULL for others."""
    c = _col(c)
    whole = F.rint(c * F.lit(float(_MICRO)))
    return F.when((F.abs(c) < F.lit(_MICRO_LIMIT)) & (whole / F.lit(float(_MICRO)) == c), whole.cast("long"))


def finer_units(c: Column | str) -> Column:
    """A value that micro_units cannot hold, as a decimal with twelve places; NULL for others."""
    c = _col(c)
    return F.when(micro_units(c).isNull(), c.try_cast("decimal(28,12)"))


def mean_parts(c: Column | str, weight: Column | None = None) -> dict[str, Column]:
    """What a row adds to each of the sums (``MEAN_PARTS``) from which the exact mean of ``c`` follows.

    ``weight`` counts a value that many times; it is a whole number below 100,000.
    """
    c = _col(c)
    parts = {"micro": micro_units(c), "finer": finer_units(c), "huge": F.when(F.abs(c) >= F.lit(_HUGE), c),
             "n": F.when(c.isNotNull(), F.lit(1).cast("long"))}
    if weight is None:
        return parts
    return {name: value * (weight.cast("decimal(5,0)") if name == "finer" else weight) for name, value in parts.items()}


def mean_cents_from(micro: Column, finer: Column, huge: Column, n: Column) -> Column:
    """Mean of n values rounded to cents half to even, from the sums of their parts.

    With |sum| below 2**52 the double quotient sum / (n * 10000) is within
    half an ulp of the exact rational mean, which is too little to move it
    onto or across a half-cent. Larger sums and finer values are divided as
    decimals. Values from 10**16 on have no cents, so a group that holds one is
    averaged in floating point.
    """
    simple = finer.isNull() & huge.isNull() & (F.abs(micro) < F.lit(_EXACT_SUM_LIMIT))
    whole = F.coalesce(micro, F.lit(0)).cast("decimal(19,0)") * F.lit(Decimal("0.000001"))
    total = (whole + F.coalesce(finer, F.lit(0).cast("decimal(38,12)"))).cast("decimal(38,12)")
    return (
        F.when(simple, F.rint(micro / (n * F.lit(float(_MICRO_PER_CENT)))) / F.lit(100.0))
        .when(huge.isNotNull(), (huge + total.cast("double")) / n)
        .otherwise(F.bround(total / n.cast("decimal(10,0)"), 2).cast("double"))
    )


def exact_mean_cents(c: Column | str) -> Column:
    """Aggregate: mean of the non-null values, rounded to cents half to even, exactly.

    NULL when there are no values. Exact for values up to 10**16 with up to twelve decimals.
    """
    return mean_cents_from(*[F.sum(part) for part in mean_parts(c).values()])


def exact_mean_cents_over(c: Column | str, window) -> Column:
    """The same exact mean as a window aggregate over ``window``."""
    return mean_cents_from(*[F.sum(part).over(window) for part in mean_parts(c).values()])
