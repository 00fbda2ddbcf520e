"""Article dates and ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def article_date(text: Column | str) -> Column:
    """Parse a yyyyMMdd date, ignoring hyphens. Return null for other formats and invalid dates."""
    digits = F.replace(text, F.lit("-"))
    iso_date = F.concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    return F.when(digits.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def age_in_days(date_col: Column | str, as_of: Column) -> Column:
    """Return the number of days from `date_col` to `as_of`; negative for dates after `as_of`."""
    return F.datediff(as_of, date_col).cast("bigint")


def recency_score(age: Column, max_age: Column) -> Column:
    """Score recency linearly from 1 at age 0 to 0 at `max_age`; future dates score above 1."""
    return F.when(
        age.isNotNull(), 1 - F.coalesce(F.try_divide(age, max_age), F.lit(0.0))
    )
