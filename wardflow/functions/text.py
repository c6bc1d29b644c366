"""How free text is compared: without the white space around it and in lower case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Spaces, tabs and line breaks.
WHITE_SPACE = " \t\r\n"


def stripped(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalised(text: Column) -> Column:
    """Stripped and in lower case; NULL if nothing remains."""
    return F.nullif(F.lower(stripped(text)), F.lit(""))


#: The same in portable SQL, with the text's expression in place of ``{0}``.
NORMALISED_SQL = "nullif(lower(trim({0}, ' ' || chr(9) || chr(10) || chr(13))), '')"
