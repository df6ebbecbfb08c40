"""Check-digit rules for identifiers, as Spark column expressions.

All checks run inside the JVM (regular expressions, ``luhn_check`` and
higher-order array functions), so they stay in whole-stage code generation.
Each returns TRUE for a valid value, FALSE for an invalid one and NULL for
NULL input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _digits(text: Column) -> Column:
    """The characters of a digit string as an array of ints."""
    return F.transform(F.split(text, ""), lambda d: d.cast("int"))


def card_number_valid(col: Column) -> Column:
    """'L', ten digits, '-', one check digit; the eleven digits pass the Luhn check."""
    digits = F.regexp_replace(F.substring(col, 2, 12), "-", "")
    shaped = col.rlike(r"^L[0-9]{10}-[0-9]\z")
    return F.when(col.isNull(), None).otherwise(shaped & F.coalesce(F.call_function("luhn_check", digits), F.lit(False)))


def isbn13_valid(col: Column) -> Column:
    """With hyphens removed: exactly 13 digits whose 1,3,1,3,... weighted sum divides by 10."""
    bare = F.regexp_replace(col, "-", "")
    weighted = F.aggregate(
        F.transform(_digits(bare), lambda d, i: d * F.when(i % 2 == 0, 1).otherwise(3)),
        F.lit(0), lambda acc, x: acc + x)
    shaped = bare.rlike(r"^[0-9]{13}\z")
    return F.when(col.isNull(), None).otherwise(shaped & (F.when(shaped, weighted) % 10 == 0))


def national_id_valid(col: Column) -> Column:
    """With '/' removed: ten digits, and the number divides by 11 -- or the first nine
    digits leave remainder 10 mod 11 and the last digit is 0."""
    bare = F.regexp_replace(col, "/", "")
    shaped = bare.rlike(r"^[0-9]{10}\z")
    number = F.when(shaped, bare.cast("bigint"))
    head = F.when(shaped, F.substring(bare, 1, 9).cast("bigint"))
    last = F.when(shaped, F.substring(bare, 10, 1).cast("int"))
    ok = (number % 11 == 0) | ((head % 11 == 10) & (last == 0))
    return F.when(col.isNull(), None).otherwise(shaped & F.coalesce(ok, F.lit(False)))
