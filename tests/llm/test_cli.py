"""End-to-end tests for the corpus CLI commands, with Parquet input and output."""

import pytest
from pyspark.sql import DataFrame

from shiftmetrics.llm.cli import main
from shiftmetrics.llm.queries import default_tokenizer_file
from shiftmetrics.llm.tokens import ID_TYPE, tokenize_into_pieces
from shiftmetrics.llm.url_filter import RULES_SCHEMA
from tests.llm.corpus import collect_by_id, documents, generate_prose

FIRST = generate_prose(100, 1)
SECOND = generate_prose(100, 2)
PASSAGE = generate_prose(8, 3)


@pytest.fixture
def command(spark, tmp_path):
    """Provide a function that writes DataFrame options to Parquet, runs a command and returns its output table."""

    def run(name: str, **options) -> DataFrame:
        for option, value in options.items():
            if isinstance(value, DataFrame):
                options[option] = f"{tmp_path}/{option}"
                value.write.parquet(options[option])
        main(
            [
                name,
                f"--output={tmp_path}/output",
                *(f"--{key}={value}" for key, value in options.items()),
            ],
            spark,
        )
        return spark.read.parquet(f"{tmp_path}/output")

    return run


def test_licenses_detects_mit_license(spark, command):
    result = command(
        "licenses",
        documents=documents(spark, [FIRST, "Released under the MIT License."]),
    )
    assert collect_by_id(result, "licenses") == {0: [], 1: ["MIT"]}


def test_urls_blocks_listed_and_linking_hosts(spark, command):
    # The hosts are fictitious. The second page links to the blocked host.
    pages = [
        ("http://bad.test/", ""),
        ("http://fan.test/", '<a href="http://bad.test/">'),
        ("http://calm.test/", ""),
    ]
    rules = spark.createDataFrame([("bad.test", "/", "block")], RULES_SCHEMA)
    classified = command(
        "urls",
        pages=spark.createDataFrame(pages, "url string, html string"),
        rules=rules,
    )
    verdicts = dict(classified.select("host", "verdict").collect())
    assert verdicts == {"bad.test": "block", "fan.test": "block", "calm.test": "allow"}


def test_quality_flags_low_quality_documents(spark, command):
    scored = command("quality", documents=documents(spark, [FIRST, "### " * 60]))
    assert collect_by_id(scored, "kept") == {0: True, 1: False}


def test_fluency_gives_repetitive_text_lower_perplexity(spark, command):
    scores = collect_by_id(
        command("fluency", documents=documents(spark, [FIRST, "again " * 100])),
        "pseudo_perplexity",
    )
    assert scores[0] > scores[1]


def test_drop_junk_filters_documents_and_logs_learned_rules(spark, command, caplog):
    clean_texts = [generate_prose(60, seed) for seed in range(8)]
    docs = documents(
        spark, clean_texts + [text.replace(" ", "# ") for text in clean_texts]
    )
    filtered = command(
        "drop-junk",
        documents=docs,
        labels=docs.selectExpr("doc_id", "int(doc_id < 8) AS quality"),
    )
    assert (
        sorted(filtered.collect()) == list(enumerate(clean_texts))
        and "rejecting where" in caplog.text
    )


def test_drop_copies_removes_near_duplicates(spark, command):
    deduplicated = command(
        "drop-copies", documents=documents(spark, [FIRST, f"{FIRST} more", SECOND])
    )
    assert sorted(deduplicated.collect()) == [(0, FIRST), (2, SECOND)]


def test_cut_repeats_removes_duplicate_passages(spark, command):
    result = command(
        "cut-repeats",
        documents=documents(spark, [PASSAGE, f"{FIRST} {PASSAGE}", PASSAGE]),
        window=8,
    )
    assert sorted(result.collect()) == [(0, PASSAGE), (1, FIRST)]


def test_cut_benchmark_removes_contaminated_passages(spark, command):
    items = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    result = command(
        "cut-benchmark",
        documents=documents(spark, [PASSAGE, f"{FIRST} {PASSAGE}"]),
        benchmark=items,
    )
    assert result.collect() == [(1, FIRST)]


def test_pack_respects_max_length_and_preserves_token_count(spark, command):
    docs = documents(spark, [FIRST, SECOND])
    tokenizer = default_tokenizer_file()
    sequences = command(
        "pack", documents=docs, tokenizer=tokenizer, tokens=64
    ).collect()
    lengths = [len(sequence.ids) // ID_TYPE.itemsize for sequence in sequences]
    assert max(lengths) == 64 and sum(lengths) == sum(
        collect_by_id(tokenize_into_pieces(docs, tokenizer), "length").values()
    )


def test_shard_distributes_documents_evenly(spark, command):
    sharded = command("shard", documents=documents(spark, list("abcdef")), shards=3)
    assert sorted(collect_by_id(sharded, "shard").values()) == [0, 0, 1, 1, 2, 2]


@pytest.mark.parametrize(
    "shards, complaint", [(3, "nothing is stored"), (0, "above 0")]
)
def test_invalid_arguments_exit_with_error_message(
    command, tmp_path, capsys, shards, complaint
):
    with pytest.raises(SystemExit):
        command("shard", documents=tmp_path / "absent", shards=shards)
    assert complaint in capsys.readouterr().err
