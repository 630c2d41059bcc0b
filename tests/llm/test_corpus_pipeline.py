"""End-to-end test of all five stages. The email address and benchmark item are synthetic."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from flowlake.operators.frames import create_small_df
from tests.llm.texts import DOCUMENT_SCHEMA, make_prose


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, vocabularies):
    item = "Which made-up river flows through the made-up town?"
    long_text = make_prose(0, 20_000)
    texts = [
        f"Home | News | About\n{make_prose(1)}",
        make_prose(1),
        "Too short.",
        "BUY NOW!!! " + " ".join(f"OFFER{n}!!!" for n in range(60)),
        long_text,
        f"{long_text} Indeed.",
        f"{make_prose(2)} {item.replace('flows', 'runs')}",
        f"{make_prose(3)} Write to a@example.com today.",
    ]
    rows = [(doc_id, text, "xx", "web", len(text)) for doc_id, text in enumerate(texts)]
    create_small_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    benchmark_df = create_small_df(spark, [(0, item)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    tokens_by_doc = {}
    for chunk in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )

    tokenizer = Tokenizer.from_str(vocabularies["bytes"].definition)
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == {
        0: make_prose(1),
        4: long_text,
        7: f"{make_prose(3)} Write to [EMAIL] today.",
    }
