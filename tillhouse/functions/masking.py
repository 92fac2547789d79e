"""PII masking that keeps customer contact details out of the warehouse while still supporting counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName

# Placeholder for redacted values.
REDACTED = "REDACTED"


def initial_and_surname(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Abbreviate a name to the form 'A. Obi'. Return null if either part is null."""
    return F.concat(F.substring(first_name, 1, 1), F.lit(". "), last_name)


def normalize_email(email: ColumnOrName) -> Column:
    """Trim and lowercase an email address for comparison."""
    return F.lower(F.trim(email))


def email_hash(email: ColumnOrName) -> Column:
    """Return the MD5 hash of the normalized email address."""
    return F.md5(normalize_email(email))


def email_domain(email: ColumnOrName) -> Column:
    """Return the text after the first '@' and before any second one, or an empty string if there is no '@'."""
    return F.split_part(email, F.lit("@"), F.lit(2))
