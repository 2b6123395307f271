import pytest

from threshfold.cli import JOBS, build_parser, main
from threshfold.sources.runs import require_latest_run


@pytest.mark.parametrize("job", JOBS)
def test_job_help_includes_docstring(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_job_runs_on_csv_input(spark, tmp_path, capsys):
    (tmp_path / "points.csv").write_text("X Value,Y\n1,2\n2,4\n3,7\n")
    job_args = [
        "--features",
        "x_value",
        "--target",
        "y",
        "--optimizers",
        "adam",
        "--rate",
        "0.1",
        "--max-steps",
        "5",
    ]
    path_args = ["--table", str(tmp_path / "points.csv"), "--output", str(tmp_path)]
    assert main(["compare-optimizers", *path_args, *job_args]) == 0
    run = require_latest_run(spark, str(tmp_path))
    assert (
        run.folder.endswith(capsys.readouterr().out.strip())
        and run.report()["results"][0]["n_steps"] == 5
    )


def test_missing_input_returns_nonzero_exit_code(spark, tmp_path):
    assert (
        main(
            [
                "profile-table",
                "--table",
                str(tmp_path / "absent.csv"),
                "--output",
                str(tmp_path),
            ]
        )
        == 1
    )
