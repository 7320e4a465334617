"""Column expressions over numeric vectors stored as ``array<double>``.

All of them stay inside the JVM (built-in and higher-order SQL functions), so
they run on executors next to the data.  Division is always guarded, because
the session may run in ANSI mode where ``x / 0`` raises.

A scalar that is used for every element of a vector (a length, a divisor) is
passed into the lambda through ``array_repeat`` instead of being referenced
inside it.  Catalyst would otherwise inline the scalar's expression into the
lambda and recompute it once per element, turning an O(d) step into O(d^2).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_of_squares(v) -> Column:
    """Sum of squared elements, added left to right."""
    return F.aggregate(col(v), F.lit(0.0), lambda acc, x: acc + x * x)


def magnitude(v) -> Column:
    """Euclidean length.  A null element gives null, NaN gives NaN, an
    infinity gives Infinity and an empty array gives 0."""
    return F.sqrt(sum_of_squares(v))


def vector_divide(a, b) -> Column:
    """Element-wise ``a / b``, giving 0 where ``b`` is 0."""
    return F.zip_with(col(a), col(b), lambda x, y: F.when(y == 0, F.lit(0.0)).otherwise(x / y))


def divide_by_scalar(v, k) -> Column:
    """Every element of ``v`` divided by the scalar column ``k`` (0 where ``k`` is 0)."""
    v = col(v)
    return vector_divide(v, F.array_repeat(col(k), F.size(v)))


def vector_append(v, x) -> Column:
    """``v`` with one more element ``x`` at the end."""
    return F.concat(col(v), F.array(col(x).cast("double")))


def l2_normalize(v) -> Column:
    """``v`` divided by its Euclidean length; an all-zero vector stays zero."""
    v = col(v)
    return divide_by_scalar(v, magnitude(v))


def feature_slice(v, n_outputs: int = 1) -> Column:
    """All but the last ``n_outputs`` elements (empty when there are no more)."""
    v = col(v)
    return F.slice(v, 1, F.greatest(F.size(v) - n_outputs, F.lit(0)))


def target_slice(v, d) -> Column:
    """The elements after the first ``d`` (empty when there are no more)."""
    v = col(v)
    d = col(d) if not isinstance(d, int) else F.lit(d)
    return F.slice(v, d + 1, F.greatest(F.size(v) - d, F.lit(0)))


def first_element(v) -> Column:
    """First element, or null for a null or empty array (never raises)."""
    return F.get(col(v), 0)


def squared_distance(a, b) -> Column:
    """Squared Euclidean distance, summed left to right."""
    return F.aggregate(
        F.zip_with(col(a), col(b), lambda x, y: (x - y) * (x - y)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def double_array_literal(values) -> Column:
    """One literal ``array<double>`` node, however long the list."""
    return F.lit([float(x) for x in values]).cast("array<double>")


def nearest_centre(v, centres: list[list[float]]) -> Column:
    """0-based index of the centre closest to ``v``; ties go to the lower index."""
    dists = F.array(*[squared_distance(v, double_array_literal(c)) for c in centres])
    return (F.array_position(dists, F.array_min(dists)) - 1).cast("int")


def sphere_project(z, r) -> Column:
    """``[z / |z|, r] / sqrt(1 + r^2)``, or zeros (one longer than ``z``) when ``|z| = 0``.

    ``r`` is the row's relative length.  Each element is computed exactly as
    written: first divided by the length, then by ``sqrt(1 + r^2)``.
    """
    z, r = col(z), col(r)
    m = magnitude(z)
    q = F.sqrt(F.lit(1.0) + r * r)
    n = F.size(z) + 1
    unit = F.zip_with(z, F.array_repeat(m, F.size(z)), lambda x, y: x / y)
    with_r = F.concat(unit, F.array(r))
    projected = F.zip_with(with_r, F.array_repeat(q, n), lambda x, y: x / y)
    return F.when(m == 0, F.array_repeat(F.lit(0.0), n)).otherwise(projected)


def vector_text(v) -> Column:
    """``[a,b,c]``: the elements joined by commas, each printed so that reading
    it back gives the same double."""
    return F.concat(F.lit("["), F.array_join(col(v).cast("array<string>"), ","), F.lit("]"))


# Unrolled forms for narrow vectors of known width: plain arithmetic on their elements
# is compiled by whole-stage code generation, while higher-order functions are
# interpreted element by element.


def elements(v, width: int) -> list[Column]:
    v = col(v)
    return [v[j] for j in range(width)]


def divide_or_zero(x: Column, m: float) -> Column:
    """``x / m`` for a literal ``m``, 0 when ``m`` is 0."""
    return F.lit(0.0) if m == 0 else x / F.lit(float(m))
