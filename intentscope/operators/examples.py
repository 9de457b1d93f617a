"""Cleaning and label consistency checks for the labelled dataset."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from intentscope.config import Taxonomy
from intentscope.functions.text import strip


def clean_examples(examples: DataFrame) -> DataFrame:
    """Strip ``intent_type`` and ``text``, and drop rows where either is null or empty.

    Texts are not deduplicated, and labels outside the taxonomy are kept.
    """
    stripped = examples.withColumns(
        {"intent_type": strip("intent_type"), "text": strip("text")}
    )
    return stripped.filter("intent_type != '' AND text != ''")


def lookup_labels(examples: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Add the intent name for each ``code``, the code for each ``intent_type`` and a mismatch flag.

    Both lookups use exact string matching and default to the catch-all category.
    """
    intent_code = taxonomy.filing_code(col("intent_type"))
    return examples.withColumns(
        {
            "code_intent": taxonomy.name_of(col("code")),
            "intent_code": intent_code,
            "misfiled": intent_code != col("code"),
        }
    )
