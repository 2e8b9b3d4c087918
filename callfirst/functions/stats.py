"""Statistical functions that Spark SQL lacks."""

_NUM_TERMS = 120
_SERIES_LIMIT = 1.5


def erfc(x: str) -> str:
    """Compute the complementary error function for ``x >= 0``, to about 13 significant digits.

    Small arguments use the power series of ``erf``. Large ones use Laplace's continued fraction,
    which keeps its relative precision far into the tail, where ``1 - erf`` would round to 0.
    """
    x = f"double({x})"
    gaussian = f"exp(-{x} * {x}) / sqrt(pi())"
    series = f"aggregate(sequence({_NUM_TERMS}, 1), 1D, (rest, k) -> 1 + rest * {x} * {x} / (k + 0.5D))"
    continued_fraction = f"aggregate(sequence({_NUM_TERMS}, 1), {x}, (rest, k) -> {x} + try_divide(k / 2, rest))"
    return f"IF({x} < {_SERIES_LIMIT}, 1 - 2 * {x} * {gaussian} * {series}, {gaussian} / {continued_fraction})"


def two_sided_p_value(z: str) -> str:
    """Compute the two-sided p-value for the absolute z-score ``z``. Values below 1e-300 become 0."""
    p = erfc(f"({z}) / sqrt(2)")
    return f"CASE WHEN {z} <= 0 THEN 1 WHEN {p} < 1e-300 THEN 0 ELSE {p} END"
