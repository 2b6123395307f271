import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents,
    replace_random_words,
    make_edge_case_documents,
    plain_encoding,
    prose,
)
from tests.support import collect_rows
from threshfold.frames import create_local_df
from threshfold.llm.queries import BOOSTS_SETTING
from threshfold.llm.shuffles import materialize


def test_pipeline_applies_all_stages(spark, tmp_path):
    email = "made.up@example.com"
    texts = {i: prose(i) for i in range(60)}
    texts |= {
        1: "too short",
        2: prose(2).upper(),
        3: replace_random_words(prose(0), 1, 1),
        4: f"{prose(4)} {email}",
    }
    rows = [(i, text, "en", "books" if i < 10 else "web") for i, text in texts.items()]
    create_local_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = collect_rows(corpus_pipeline.run(spark, str(tmp_path)))
    decoded = {
        row["doc_id"]: plain_encoding().decode(row["token_ids"]) for row in result
    }
    assert sorted(i for i in decoded if i < 10) == [0, 4, 5, 6, 7, 8, 9]
    assert 38 <= sum(i >= 10 for i in decoded) < 50 and len(decoded) == len(result)
    assert (
        decoded[4].startswith(prose(4))
        and email not in decoded[4]
        and len(decoded.pop(4)) == len(texts[4])
    )
    assert decoded.items() <= texts.items() and all(
        row["is_lossless"] for row in result
    )
    assert sorted(row["position"] for row in result) == list(range(len(result)))


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark session configs, and unset them on teardown."""
    keys = []
    yield lambda key, value: keys.append(key) or spark.conf.set(key, value)
    for key in keys:
        spark.conf.unset(key)


def test_positions_are_independent_of_scan_partitioning(spark, tmp_path, configure):
    mixed_df = spark.range(3000, numPartitions=3).selectExpr(
        "id AS doc_id", "sha(string(id)) text", "'' lang", "'' source"
    )
    mixed_df.write.option("parquet.block.size", 4096).parquet(f"{tmp_path}/mix")
    for part_file, part_number in zip(
        sorted(tmp_path.glob("mix/part-*")), (7, 99_999, 100_000)
    ):
        part_file.rename(part_file.with_name(f"part-{part_number:05d}-c000.parquet"))
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    result_df = corpus_pipeline.tokenize(
        spark, spark.read.parquet(f"{tmp_path}/mix"), ""
    )
    configure("spark.sql.files.maxPartitionBytes", 15_000)
    assert sorted(result_df.select("doc_id", "position").collect()) == [
        (i, i) for i in range(3000)
    ]


def test_recomputes_n_chars_and_reads_boosts_from_session_config(spark, configure):
    docs = make_documents(spark, ["born on 5 September 1990"] * 20).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    (pseudonymized_row,) = (
        corpus_pipeline.hide_personal_data(spark, docs, "")
        .select("text", "n_chars")
        .distinct()
        .collect()
    )
    assert (
        pseudonymized_row.n_chars == len(pseudonymized_row.text)
        and "September 1990" not in pseudonymized_row.text
    )
    configure(BOOSTS_SETTING, '{"web": 0.25}')
    combined_df = docs.union(docs.replace("web", "books"))
    assert (
        5
        <= corpus_pipeline.mix_sources(spark, combined_df, "")
        .filter("source = 'web'")
        .count()
        <= 6
    )


def test_all_stages_handle_edge_cases(spark):
    docs, counts = make_edge_case_documents(spark), []
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs, ""), name)
        assert result_df.columns == docs.columns or stage is corpus_pipeline.tokenize
        counts.append(result_df.count())
    assert counts == [18, 19, 22, 22, 22]


def test_handles_empty_input(spark, tmp_path):
    create_local_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
