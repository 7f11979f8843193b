"""Tests that each corpus pipeline stage processes the output of the previous stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shiftmetrics.llm import queries
from shiftmetrics.llm.tokens import tokenize_into_pieces
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    read_column_by_id,
    documents,
    replace_random_words,
    generate_prose,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_stages_remove_injected_defects_and_preserve_clean_documents(
    spark, sample_folder
):
    clean_text = generate_prose(300, 1)
    passage = generate_prose(60, 2)
    item = max(read_column_by_id(sample_folder, "benchmark").values(), key=len)
    texts = [
        f"{clean_text}\n{passage}",
        generate_prose(200, 3).replace(" ", "### "),
        None,
        replace_random_words(f"{clean_text}\n{passage}", 3, 4),
        f"{generate_prose(200, 5)}\n{passage}",
        f"{generate_prose(200, 6)}\n{item}",
        generate_prose(2500, 7),
    ]
    docs = documents(spark, texts).withColumns(
        {"n_chars": F.length("text").cast("long"), "kept": F.lit("extra")}
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, sample_folder)
        assert result.dtypes == docs.dtypes
        docs = spark.createDataFrame(result.collect(), docs.schema)
        stage_outputs[name] = collect_by_id(docs, "text")
    assert sorted(stage_outputs["quality_rules"]) == [0, 3, 4, 5, 6]
    assert stage_outputs["near_dedup"] == {
        doc_id: texts[doc_id] for doc_id in (0, 4, 5, 6)
    }
    assert stage_outputs["substring_dedup"] == {
        **stage_outputs["near_dedup"],
        4: generate_prose(200, 5),
    }
    assert stage_outputs["decontamination"] == {
        **stage_outputs["substring_dedup"],
        5: generate_prose(200, 6),
    }
    assert docs.filter("n_chars != length(text) OR kept != 'extra'").isEmpty()


def test_sample_corpus_end_to_end(spark, sample_folder):
    texts = read_column_by_id(sample_folder, "documents")
    passes_quality = collect_by_id(
        queries.quality_verdicts(spark, sample_folder), "kept"
    )
    filtered_texts = {
        doc_id: text for doc_id, text in texts.items() if passes_quality[doc_id]
    }
    near_deduped = {
        doc_id: filtered_texts[doc_id]
        for doc_id, (_, _, is_kept) in brute_force.near_duplicates(
            filtered_texts
        ).items()
        if is_kept
    }
    substring_deduped = {
        doc_id: " ".join(words)
        for doc_id, words in brute_force.deduplicate_words(near_deduped).items()
        if words
    }
    contamination = brute_force.find_contamination(
        substring_deduped, list(read_column_by_id(sample_folder, "benchmark").items())
    )

    packed_df = corpus_pipeline.run(spark, sample_folder)
    expected_ids = {
        doc_id
        for doc_id, (clean_words, n_hit, _) in contamination.items()
        if n_hit <= len(clean_words)
    }
    assert {row.doc_id for row in packed_df.collect()} == expected_ids
    uncontaminated_df = spark.createDataFrame(
        [
            (doc_id, substring_deduped[doc_id])
            for doc_id, (_, n_hit, _) in contamination.items()
            if not n_hit
        ],
        DOCUMENT_SCHEMA,
    )
    pieces = tokenize_into_pieces(uncontaminated_df, queries.default_tokenizer_file())
    assert pieces.exceptAll(packed_df.select(pieces.columns)).isEmpty()


def test_failed_run_resumes_from_incomplete_stage(spark, tmp_path, monkeypatch):
    documents(spark, ["one", "two words"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    calls = []

    def uppercase_text(spark, docs, sf_dir):
        calls.append("shout")
        return docs.withColumn("text", F.upper("text"))

    def fail_once_then_pack(spark, docs, sf_dir):
        calls.append("pack")
        packed_df = corpus_pipeline.pack_sequences(spark, docs, sf_dir)
        return packed_df.filter(
            F.assert_true(F.lit(calls.count("pack") > 1), "made-up failure").isNull()
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("shouting", uppercase_text), ("packing", fail_once_then_pack)],
    )
    argv = [
        "--data",
        str(tmp_path),
        "--output",
        f"{tmp_path}/out",
        "--progress",
        f"{tmp_path}/progress",
    ]
    with pytest.raises(Exception, match="made-up failure"):
        corpus_pipeline.main(argv, spark)
    corpus_pipeline.main(argv, spark)
    assert calls == ["shout", "pack", "pack"]
    (sequence,) = spark.read.parquet(f"{tmp_path}/out").collect()
    ids = collect_by_id(
        tokenize_into_pieces(
            documents(spark, ["ONE", "TWO WORDS"]), queries.default_tokenizer_file()
        ),
        "ids",
    )
    assert sorted(sequence.doc_ids) == [0, 1] and sequence.ids == b"".join(
        ids[doc_id] for doc_id in sequence.doc_ids
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input_and_edge_case_rows(spark, sample_folder, name):
    schema = f"{DOCUMENT_SCHEMA}, lang string, n_chars long, original string, row int"
    assert (
        STAGES[name](spark, spark.createDataFrame([], schema), sample_folder).collect()
        == []
    )
    texts = [
        (1, generate_prose(60, 1)),
        (1, generate_prose(60, 1)),
        (None, generate_prose(60, 2)),
        (2, None),
        (3, ""),
    ]
    rows = [(doc_id, text, None, None, "extra", 7) for doc_id, text in texts]
    result = STAGES[name](
        spark, spark.createDataFrame(rows, schema), sample_folder
    ).collect()
    expected = rows[:3] if name == "quality_rules" else rows
    if name == "packing":
        assert len(result) == len(expected)
    else:
        assert sorted(map(tuple, result), key=repr) == sorted(expected, key=repr)
