"""Password policy validation as a column expression."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import first_label

# Minimum password length in code points, and the characters that count as symbols.
MIN_LENGTH = 8
SYMBOLS = '!@#$%^&*(),.?":{}|<>'


def policy_label(password: Column) -> Column:
    """Return the first policy rule that the untrimmed ``password`` violates, or ``valid``."""
    return first_label(
        [
            ("missing", password.isNull()),
            ("too_short", F.length(password) < MIN_LENGTH),
            ("no_lowercase", ~password.rlike("[a-z]")),
            ("no_uppercase", ~password.rlike("[A-Z]")),
            ("no_digit", ~password.rlike("[0-9]")),
            ("no_symbol", ~password.rlike(f"[{re.escape(SYMBOLS)}]")),
        ],
        otherwise="valid",
    )
