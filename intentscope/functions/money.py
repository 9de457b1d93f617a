"""Cost calculations in exact decimals, so that totals do not depend on summation order.

Both functions return SQL over the ``prompt`` or ``completion`` usage columns. Operands are first
cast to lower precision, because Spark reduces the scale of high-precision decimal products to six.
Values that overflow the narrower types are multiplied as doubles.
"""

# Two digits below Spark's maximum precision, so that adding two amounts does not reduce the scale.
MONEY_TYPE = "decimal(36,18)"
TOKEN_TYPES = ("prompt", "completion")


def token_cost(token_type: str, tokens: str | None = None) -> str:
    """Return SQL for tokens * price unit * unit price, using ``<token_type>_tokens`` by default."""
    tokens = tokens or f"{token_type}_tokens"
    unit = f"{token_type}_price_unit"
    price = f"{token_type}_unit_price"
    rate = f"try_cast({unit} AS decimal(19,15)) * try_cast({price} AS decimal(18,12))"
    exact_cost = (
        f"try_cast({tokens} AS decimal(12,0)) * try_cast({rate} AS decimal(23,18))"
    )
    return f"coalesce({exact_cost}, try_cast({tokens} * {unit} * {price} AS {MONEY_TYPE}), 0)"


def usd_per_million(token_type: str) -> str:
    """Return SQL for the price per million tokens, rounded to six decimal places."""
    return f"double(round({token_cost(token_type, '1000000')}, 6))"
