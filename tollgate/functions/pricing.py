"""Column expressions of the constant-elasticity pricing model.

Demand at price ``p`` is ``q = D * (p / p0) ** e`` for a demand level ``D``, nominal
price ``p0`` and elasticity ``e``.  A listing wants the price in ``[lower, upper]``
that maximises revenue ``p * q`` while ``q`` stays within its supply ``S``.

The price at which demand equals supply is ``pc = p0 * (D / S) ** (-1 / e)``.  Demand falls with
price for ``e < 0``, so prices from ``pc`` up keep the limit, and rises with it for ``e > 0``, so
those up to ``pc`` do.  Revenue is proportional to ``p ** (1 + e)``.  The optimum therefore has a closed
form, evaluated here as plain column arithmetic (no solver, no Python worker):

* ``e <= -1``: revenue falls (or is flat) with price, so take the lowest feasible price;
* ``e > -1``: revenue rises with price, so take the highest feasible one.

If no price within the bounds is feasible, the price with the lowest demand is taken: ``upper`` for
``e <= 0`` and ``lower`` for ``e > 0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parameters of the default pricing model: elasticity, nominal price, price bounds.
DEFAULT_ELASTICITY = -2.0
DEFAULT_NOMINAL_PRICE = 55.0
PRICE_LOWER = 10.0
PRICE_UPPER = 150.0


def elastic_demand(demand: Column, price: Column, elasticity: float = DEFAULT_ELASTICITY,
                   nominal_price: float = DEFAULT_NOMINAL_PRICE) -> Column:
    """Modelled demand ``D * (p / p0) ** e``; null when an input is null or ``p <= 0``."""
    return F.when(demand.isNotNull() & (price > 0),
                  demand * F.pow(price / F.lit(nominal_price), F.lit(elasticity)))


def modelled_revenue(demand: Column, price: Column, elasticity: float = DEFAULT_ELASTICITY,
                     nominal_price: float = DEFAULT_NOMINAL_PRICE) -> Column:
    """Revenue ``p * q`` at price ``p``."""
    return price * elastic_demand(demand, price, elasticity, nominal_price)


def _critical_price(demand: Column, supply: Column, elasticity: Column, nominal_price: float) -> Column:
    """The price at which demand equals supply; a square root needs no general power."""
    ratio = F.try_divide(demand, supply)
    return F.lit(nominal_price) * F.when(elasticity == -2, F.sqrt(ratio)).otherwise(F.pow(ratio, F.try_divide(F.lit(-1.0), elasticity)))


def inputs_valid(demand: Column, supply: Column) -> Column:
    """Both inputs present, numbers (not NaN) and non-negative."""
    numbers = ~F.isnan(demand) & ~F.isnan(supply)
    return demand.isNotNull() & supply.isNotNull() & numbers & (demand >= 0) & (supply >= 0)


def optimal_price(demand: Column, supply: Column, elasticity: Column | float = DEFAULT_ELASTICITY,
                  nominal_price: float = DEFAULT_NOMINAL_PRICE, lower: float = PRICE_LOWER,
                  upper: float = PRICE_UPPER) -> tuple[Column, Column]:
    """Unrounded revenue-maximising price and its feasibility, as two columns.

    The elasticity may differ from row to row and have any sign.  Of prices with the same revenue
    the lowest is taken.  Both columns are null when demand or supply is null, negative or
    not a number, or the elasticity is null.
    """
    e = F.lit(elasticity) if isinstance(elasticity, (int, float)) else elasticity
    pc = _critical_price(demand, supply, e, nominal_price)
    short = (supply == 0) & (demand > 0)
    feasible = ((demand == 0) | F.when(e == 0, demand <= supply).otherwise(~short & F.when(e < 0, pc <= upper).otherwise(pc >= lower)))
    price = (F.when(demand == 0, F.lit(lower))
             .when(~feasible, F.when(e <= 0, F.lit(upper)).otherwise(F.lit(lower)))
             .when(e <= -1, F.greatest(pc, F.lit(lower)))
             .when(e <= 0, F.lit(upper)).otherwise(F.least(pc, F.lit(upper))))
    known = inputs_valid(demand, supply) & e.isNotNull()
    return F.when(known, price), F.when(known, feasible)


def round_price(price: Column) -> Column:
    """Whole-number price, half to even, after rounding to nine decimals.

    The first rounding removes the last-bit noise of ``pow`` so that exact halves
    such as 82.5 round the same way on every platform.
    """
    return F.bround(F.bround(price, 9), 0)


def recommended_price(demand: Column, supply: Column, **params) -> tuple[Column, Column]:
    """Rounded recommended price and feasibility."""
    price, feasible = optimal_price(demand, supply, **params)
    return round_price(price), feasible
