"""Tokenize raw documents after removing toxic texts, duplicates and benchmark contamination.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the tables
``documents``, ``labels`` and ``benchmark``. All but the last preserve the columns of ``docs``,
whatever their names. Null text is treated as empty, long texts are never truncated, and empty
input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from intentscope.llm import bpe, corpus, decontamination, line_dedup, simhash, toxicity
from intentscope.llm.frames import unique_column_name, store
from intentscope.session import get_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels``; keep all if no label is toxic.

    Each row is scored on its full text using rates, so a single toxic term does not disqualify a
    very long document. Duplicate rows get the same result, and duplicate or null ids have no effect.
    """
    score_col = unique_column_name(docs, "score")
    scored = toxicity.score_toxicity(
        docs, corpus.toxicity_model(docs, sf_dir), score_col
    )
    return scored.filter(col(score_col) < toxicity.THRESHOLD).drop(score_col)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also appear in a document with a smaller id, keeping every row.

    ``n_chars`` is updated to match the new text. Texts with no dropped lines are unchanged, even if
    null, and long texts are scanned in full. Duplicate rows and rows with the same id are not
    deduplicated against each other, and null ids sort last.
    """
    cleaned = line_dedup.drop_repeated_lines(_nest_rows(docs))
    new_values = {"text": col("clean_text"), "n_chars": length("clean_text")}
    updated_row = col("row")
    for field in docs.schema:
        if (value := new_values.get(field.name.lower())) is not None:
            updated_row = updated_row.withField(field.name, value.cast(field.dataType))
    row = when(col("n_dropped") > 0, updated_row).otherwise(col("row"))
    return cleaned.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates.

    Texts without words form one group, and long texts are fingerprinted in full. Duplicate rows
    are kept once. Null ids sort last, and a hash of the text breaks ties between equal ids.
    """
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the ``benchmark`` table.

    Each row is checked on its full text, even if it quotes every item, and texts without words
    are kept. Duplicate rows get the same result, and duplicate or null ids have no effect.
    """
    benchmark = corpus.read_table(spark, sf_dir, "benchmark")
    flagged = decontamination.with_contamination(_nest_rows(docs), benchmark, slop=0)
    return flagged.filter("NOT contaminated").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and return ``doc_id``, ``token_ids`` and ``n_tokens``."""
    encoded = bpe.encode_documents(docs, corpus.WORD_TOKENIZER)
    return encoded.selectExpr(
        "doc_id", "token_ids", "bigint(size(token_ids)) AS n_tokens"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents. Each result is written as Parquet and reread."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument("tables", help="folder of documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    args = parser.parse_args(argv)
    run(SparkSession.getActiveSession() or get_session(), args.tables).write.parquet(
        args.output
    )


def _nest_rows(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a ``row`` struct so operator outputs cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


if __name__ == "__main__":
    main()
