"""Text cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bloomstar.functions._col import as_col

# Every character Python's str.isspace() accepts (29 code points), built by rule
# so that trimming here strips exactly what str.strip() strips.  Spark's trim()
# only removes the ASCII space, and regex \s misses the Unicode spaces.
UNICODE_WHITESPACE = "".join(chr(cp) for cp in range(0x110000) if chr(cp).isspace())


def strip_text(col: "Column | str") -> Column:
    """Remove Unicode white space from both ends; case and inner spaces stay."""
    return F.btrim(as_col(col), F.lit(UNICODE_WHITESPACE))
