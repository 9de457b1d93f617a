"""Label normalization for comparing true and predicted labels."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from intentscope.functions.text import strip

# Label for sentences that match no other intent. It is a regular class, never a null.
FALLBACK_LABEL = "None"

# Missing-value markers written by spreadsheets and DataFrame libraries.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def normalize_label(column: str) -> Column:
    """Strip whitespace from a label, mapping nulls and missing-value markers to the fallback label.

    Markers are checked before stripping, so ``" NA "`` becomes the label ``NA``.
    """
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return when(expr(f"{column} NOT IN ({markers})"), strip(column)).otherwise(
        FALLBACK_LABEL
    )
