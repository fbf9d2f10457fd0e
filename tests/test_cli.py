"""End-to-end CLI tests, from ingesting a mirror to labelling pages."""

import pytest

from newsmill.cli import main, create_scorer
from newsmill.scorers import BrittleScorer, LanguageModelScorer
from tests.builders import (
    ARTICLE_TEXT,
    build_archive,
    archive_path,
    write_file,
    write_manifest,
)


def test_ingest_then_validate(spark, tmp_path, capsys):
    write_file(
        tmp_path / "mirror", archive_path(1), build_archive(ARTICLE_TEXT, "Not found")
    )
    write_manifest(tmp_path / "mirror", [archive_path(1)])
    settings_path = write_file(
        tmp_path, "s.yaml", f"base_url: {tmp_path}/mirror\ndata_dir: {tmp_path}/data"
    )

    assert main(["ingest", "2025-03", f"--settings={settings_path}"]) == 0
    assert "|done   |1    |" in capsys.readouterr().out

    dirs = [f"{tmp_path}/data", f"{tmp_path}/labelled"]
    assert (
        main(["validate", *dirs, "--scorer=keyword", f"--settings={settings_path}"])
        == 0
    )
    (labelled_file,) = (tmp_path / "labelled/2025/03").iterdir()
    assert labelled_file.read_text().split("\n")[1::5] == ["article", "error"]

    capsys.readouterr()
    assert (
        main(
            ["import-labelled", dirs[1], f"{tmp_path}/t", f"--settings={settings_path}"]
        )
        == 0
    )
    assert (
        "|article|NULL  |1    |\n|error  |NULL  |1    |\n+" in capsys.readouterr().out
    )

    search_args = [
        "search",
        f"{tmp_path}/mirror",
        f"--settings={settings_path}",
        "--where",
    ]
    assert (
        main([*search_args, "file like '%.warc.gz' and record_type = 'response'"]) == 0
    )
    assert "|  true|    1|      2|" in capsys.readouterr().out
    assert main([*search_args, "no_such_column"]) == 1


@pytest.mark.parametrize("job", ["index", "update-index"])
def test_index_then_salvage(spark, tmp_path, capsys, job):
    write_file(
        tmp_path / "in",
        "damaged",
        build_archive("before") + b"made-up damage" + build_archive("x", "y"),
    )
    settings_arg = f"--settings={write_file(tmp_path, 's.yaml', '')}"
    assert main([job, f"{tmp_path}/in", f"{tmp_path}/index", settings_arg]) == 0
    assert (
        main(["salvage", f"{tmp_path}/index", f"{tmp_path}/pages", settings_arg]) == 0
    )
    assert "|damaged_gzip|       1|    2|       0|" in capsys.readouterr().out


def test_compaction_requires_updated_index(spark, tmp_path, capsys):
    index_dir = f"{tmp_path}/index"
    settings_arg = f"--settings={write_file(tmp_path, 's.yaml', '')}"
    assert main(["compact-index", index_dir, settings_arg]) == 1
    for name in "ab":
        write_file(tmp_path / "in", name, build_archive(name))
        assert main(["update-index", f"{tmp_path}/in", index_dir, settings_arg]) == 0
    assert main(["compact-index", index_dir, settings_arg]) == 0
    stdout = capsys.readouterr().out
    assert "Merged 2 segments" in stdout and stdout.count("Unused: ") == 4


def test_creates_scorer_from_cli_argument(spark):
    assert create_scorer(spark, "language-model:/models/x") == LanguageModelScorer(
        "/models/x"
    )
    assert create_scorer(spark, "newsmill.scorers:BrittleScorer") == BrittleScorer()
    assert create_scorer(spark, "trained:/models/y").folder == "file:/models/y"
    with pytest.raises(ValueError, match="keyword"):
        create_scorer(spark, "magic")


def test_rejects_malformed_month():
    with pytest.raises(SystemExit):
        main(["ingest", "2025-13", "--settings=unused"])
