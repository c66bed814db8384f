"""Column expressions shared by the table builders.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs Python on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# A plain number: optional sign, digits, optional point followed by digits.
# `\z` anchors at the very end, so a trailing newline is not accepted.
PLAIN_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
SIX_DIGITS_PATTERN = r"^[0-9]{6}\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_strict(c: str | Column) -> Column:
    """Money text to ``decimal(18,2)``; malformed text fails the job (ANSI cast)."""
    return col_of(c).cast(MONEY)


def money_lenient(c: str | Column) -> Column:
    """Money text to ``decimal(18,2)``; anything but a plain number becomes NULL."""
    x = col_of(c)
    return F.when(x.rlike(PLAIN_NUMBER_PATTERN), x.try_cast(MONEY))


def int_lenient(c: str | Column) -> Column:
    """Count text to int; blanks, ``NA`` and junk become NULL, ``'12.0'`` becomes 12.

    Goes through a decimal because a direct int cast rejects ``'12.0'``.
    """
    return col_of(c).try_cast("decimal(38,6)").try_cast("int")


def nonfinite_to_null(c: str | Column) -> Column:
    """Turn NaN and +/-infinity into NULL."""
    x = col_of(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def safe_ratio(num: str | Column, den: str | Column, null_if_negative_den: bool = False) -> Column:
    """Floating-point ratio, NULL for a zero (or NULL) denominator.

    With ``null_if_negative_den`` a negative denominator also gives NULL.
    """
    n = col_of(num).cast("double")
    d = col_of(den).cast("double")
    ratio = F.try_divide(n, d)
    if null_if_negative_den:
        ratio = F.when(d > 0, ratio)
    return ratio


def concat_key(*parts: str | Column) -> Column:
    """Concatenate code parts verbatim; any NULL part gives NULL (unlike concat_ws)."""
    return F.concat(*[col_of(p) for p in parts])


def key_prefix(c: str | Column, n: int) -> Column:
    """The first ``n`` characters of a code (province 4, department 2)."""
    return F.substring(col_of(c), 1, n)


def contains_ignore_case(c: str | Column, needle: str) -> Column:
    """True when the text contains ``needle`` in any case; NULL text gives false."""
    return F.coalesce(F.upper(col_of(c)).contains(needle.upper()), F.lit(False))


def qualified_label(name: str | Column, qualifier: str | Column) -> Column:
    """``NAME (QUALIFIER)``, the name alone without a qualifier, NULL without a name."""
    n, q = col_of(name), col_of(qualifier)
    return F.when(n.isNull(), F.lit(None).cast("string")).when(
        q.isNull(), n
    ).otherwise(F.concat(n, F.lit(" ("), q, F.lit(")")))


def count_equal(columns: Iterable[str | Column], value: str, left_trimmed: Sequence[str] = ()) -> Column:
    """How many of ``columns`` equal ``value`` after dropping trailing spaces.

    Columns named in ``left_trimmed`` also lose leading spaces.  NULL counts 0.
    """
    terms = []
    for c in columns:
        x = col_of(c)
        x = F.trim(x) if (isinstance(c, str) and c in left_trimmed) else F.rtrim(x)
        terms.append(F.when(x == F.lit(value), 1).otherwise(0))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")


def flag(predicate: Column) -> Column:
    """A non-null boolean: NULL predicates are false."""
    return F.coalesce(predicate, F.lit(False))


def first_match(rules: Sequence[tuple[Column, str]]) -> Column:
    """Ordered ``when`` chain: the first rule whose predicate holds gives the value."""
    out = None
    for predicate, value in rules:
        out = F.when(predicate, F.lit(value)) if out is None else out.when(predicate, F.lit(value))
    return out if out is not None else F.lit(None).cast("string")


def assert_rows(df, predicate: Column, message: str | Column):
    """Fail the running job when any row satisfies ``predicate``; rows pass unchanged.

    Written as a filter, the check survives column pruning: a report that
    reads only some columns of a checked table still fails on a bad row.  The
    predicate should reference a column computed inside the checked table
    (an aggregate or window result): Catalyst then can neither push the check
    below that computation nor copy it through a join equality onto the rows
    of another table.
    """
    msg = F.lit(message) if isinstance(message, str) else message
    return df.where(F.when(predicate, F.raise_error(msg)).otherwise(F.lit(True)))



def literal_table(spark, rows, schema):
    """A small constant relation built on the JVM (no Python worker involved).

    ``schema`` is a ``StructType``; each row is a tuple in field order.
    """
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
               for row in rows]
    if not structs:
        return spark.createDataFrame([], schema)
    return spark.range(1).select(F.inline(F.array(*structs)))
