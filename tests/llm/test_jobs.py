import pytest

from tests.llm.corpus import make_documents, prose
from threshfold.cli import main
from threshfold.llm.jobs import JOBS
from threshfold.llm.queries import get_default_rank_file
from threshfold.sources.runs import require_latest_run

COMMANDS = {
    "judge-documents --docs {docs} --trusted {docs}": "documents",
    "group-near-duplicates --docs {docs} --percent 90": "groups",
    "cut-repeats --docs {docs}": "documents",
    "fingerprint-documents --docs {docs}": "fingerprints",
    "pseudonymize-documents --docs {docs} --key-file {key} --reverse": "documents",
    "mix-documents --docs {docs} --weights web=0.5": "documents",
    "shard-documents --docs {docs} --links {docs} --n-shards 2": "documents",
    "encode-documents --docs {docs} --rank-file {ranks}": "tokens",
    "pack-documents --docs {docs} --rank-file {ranks} --row-tokens 900": "sequences",
    "archive-pages --pages {docs}": "index",
}


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.split()[0])
def test_command_publishes_one_row_per_document(spark, tmp_path, command):
    docs = make_documents(spark, list(map(prose, range(6))))
    docs.selectExpr(
        "*", "0L other_id", "doc_id page_id", "source url", "text html"
    ).write.parquet(f"{tmp_path}/docs")
    (tmp_path / "key").write_text("a made-up key\n")
    args = command.format(
        docs=tmp_path / "docs", key=tmp_path / "key", ranks=get_default_rank_file()
    ).split()
    assert main([*args, "--output", f"{tmp_path}/new output"], JOBS) == 0
    assert (
        require_latest_run(spark, f"{tmp_path}/new output")
        .table(COMMANDS[command])
        .count()
        == 6
    )


def test_prefix_trie_phrase_mining_and_toxicity_commands(spark, tmp_path):
    # The same two synthetic texts are used as both documents and chat turns.
    docs = make_documents(spark, ["you utter clown", "a lovely day"] * 20)
    input_df = docs.selectExpr(
        "*",
        "1 - doc_id % 2 toxic",
        "doc_id div 2 conv_id",
        "doc_id turn",
        "'user' role",
    )
    input_df.write.parquet(f"{tmp_path}/rows")

    def run_command(command):
        assert (
            main(
                [
                    *command.format(rows=tmp_path / "rows").split(),
                    "--output",
                    f"{tmp_path}/output",
                ],
                JOBS,
            )
            == 0
        )
        return require_latest_run(spark, f"{tmp_path}/output")

    assert (
        run_command("build-prefix-trie --turns {rows}")
        .table("nodes")
        .filter("n_convs = 20")
        .count()
        == 3
    )
    assert (
        run_command("mine-phrases --docs {rows} --per-language 1")
        .table("best")
        .first()
        .phrase
        == "a lovely day"
    )
    model_path = run_command("learn-toxicity --docs {rows} --labels {rows}").path(
        "model.npz"
    )
    flagged_df = run_command(
        "flag-toxic-documents --docs {rows} --model-file " + model_path
    ).table("documents")
    assert flagged_df.filter("predicted = toxic").count() == 40
