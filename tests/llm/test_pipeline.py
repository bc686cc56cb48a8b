"""End-to-end test of the corpus pipeline."""

from collections import Counter

from corpus_pipeline import STAGES, run
from gleanery.workspace import materialize
from tests.llm.corpus import generate_text
from tests.support import assert_rows, write_parquet

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    original_text = generate_text(1, 80).replace("é", "e")
    long_text = generate_text(2, 3000)
    # Synthetic low-quality and duplicate documents.
    injected_texts = [
        None,
        "too short",
        "ho " * 90,
        original_text,
        original_text.title(),
        long_text,
        f"{long_text} more",
    ]
    texts = [*injected_texts, *(generate_text(seed, 60) for seed in range(10, 200))]
    rows = [
        (n, text, None, ("a", "b", None)[n % 3], None) for n, text in enumerate(texts)
    ]
    write_parquet(tmp_path / "documents.parquet", [*rows, rows[-1]], SCHEMA)

    docs_df, ids_by_stage = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    input_columns = docs_df.columns
    for name, stage in STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        ids_by_stage[name] = sorted(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )

    clean_ids = list(range(len(injected_texts), len(texts)))
    assert ids_by_stage["quality_rules"] == [3, 4, 5, 6, *clean_ids, clean_ids[-1]]
    assert ids_by_stage["exact_dedup"] == [4, 5, 6, *clean_ids]
    assert ids_by_stage["simhash_dedup"] == [4, 5, *clean_ids]
    copy_counts = Counter(ids_by_stage["source_mix"])
    assert (
        copy_counts.keys() <= set(ids_by_stage["simhash_dedup"])
        and max(copy_counts.values()) == 2
    )
    assert all(copy_counts[doc_id] == 2 for doc_id in clean_ids if doc_id % 3 == 0)
    assert ids_by_stage["bpe_tokens"] == ids_by_stage["source_mix"]
    assert docs_df.filter(
        "NOT round_trips OR n_tokens != size(token_ids) OR n_tokens < 60"
    ).isEmpty()
    assert_rows(run(spark, str(tmp_path)), docs_df)
