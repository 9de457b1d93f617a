"""Test the pipeline end to end on a corpus with one injected case per stage.

The insults are synthetic test data and are not aimed at anyone.
"""

import pytest

import corpus_pipeline
from intentscope.llm.corpus import WORD_TOKENIZER, read_table
from intentscope.llm.frames import store
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import load_reference_tokenizer, prose

FOOTER = "A footer that two documents share."
CONFLICTING_COLUMNS = [
    "score",
    "row",
    "clean_text",
    "n_dropped",
    "document",
    "copy",
    "contaminated",
]
CLEAN_DOCS = {n: prose(n, 80) for n in range(60)}
TOXIC_DOCS = {
    100 + n: f"{prose(100 + n, 40)} you stupid idiot, you moron" for n in range(30)
}
INJECTED_DOCS = {
    200: f"{prose(200, 50)}\n{FOOTER}",
    201: f"{FOOTER}\n{prose(201, 50)}",
    300: prose(300, 5000),
    301: f"{prose(300, 5000)} more",
    400: f"{prose(400, 50)} {prose(999, 20)}",
    500: None,
    501: "",
    502: CLEAN_DOCS[0],
    None: prose(600, 50),
}
# One text over 0.5 MB per stage, with the triggering content at the very end, plus a duplicate ID.
LONG_DOCS = [
    (700, f"{prose(700, 20_000)} {' '.join(list(TOXIC_DOCS.values()) * 70)}"),
    (701, f"{prose(701, 100_000)}\n{FOOTER}"),
    (702, f"{prose(701, 100_000)} more"),
    (703, f"{prose(703, 100_000)} {' '.join([prose(999, 20)] * 300)}"),
    (703, prose(704, 50)),
]


def write_corpus(spark, folder, texts):
    schema = f"doc_id bigint, text string, N_CHARS bigint, {' int, '.join(CONFLICTING_COLUMNS)} int"
    labels = [(n, int(n >= 100)) for n in range(125)]
    tables = {
        "documents": make_df(
            spark,
            schema,
            [(*pair, -1, *[7] * len(CONFLICTING_COLUMNS)) for pair in texts],
        ),
        "labels": make_df(spark, "doc_id bigint, toxic int", labels),
        "benchmark": make_df(
            spark, "item_id bigint, text string", [(1, prose(999, 20))]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")


def test_each_stage_takes_effect_and_preserves_schema(spark, folder):
    write_corpus(
        spark,
        folder,
        [
            *(CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items(),
            (1, CLEAN_DOCS[1]),
            *LONG_DOCS,
        ],
    )
    docs = source_df = read_table(spark, folder, "documents")
    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = store(stage(spark, docs, folder))
        assert docs.dtypes == source_df.dtypes
        dropped_df = input_df.select("doc_id").exceptAll(docs.select("doc_id"))
        dropped_ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted(dropped_df)
        ]
    assert dropped_ids_by_stage == {
        "toxicity": [*TOXIC_DOCS, 700],
        "line_dedup": [],
        "simhash_near_dedup": [1, 301, 501, 502, 702],
        "benchmark_decontamination": [400, 703],
    }
    cleaned_texts = {201: prose(201, 50), 701: prose(701, 100_000)}
    expected = [
        (doc_id, text, len(text), *[7] * 7) for doc_id, text in cleaned_texts.items()
    ]
    assert collect_sorted(docs.exceptAll(source_df)) == expected
    encoded_df = corpus_pipeline.encode(spark, docs, folder).filter("doc_id > 700")
    tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    assert collect_sorted(encoded_df, "doc_id", "token_ids") == [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in [(701, cleaned_texts[701]), LONG_DOCS[-1]]
    ]


@pytest.mark.parametrize("texts", [[], [(1, "Hello, world"), (2, "hello, WORLD")]])
def test_main_writes_token_ids(spark, folder, texts):
    write_corpus(spark, folder, texts)
    token_ids = load_reference_tokenizer(WORD_TOKENIZER).encode("hello, world").ids
    corpus_pipeline.main([folder, f"{folder}/ids"])
    assert (
        collect_sorted(spark.read.parquet(f"{folder}/ids"))
        == [(1, token_ids, 3), (2, [], 0)][: len(texts)]
    )
