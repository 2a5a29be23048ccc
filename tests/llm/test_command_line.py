import pytest

from crashline.llm.__main__ import main
from tests.llm.corpus import documents, make_prose
from tests.samples import values


def test_job_writes_result_and_rejects_existing_output_dir(spark, tmp_path, capsys):
    documents(spark, make_prose(1), "too short", None).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output_dir = str(tmp_path / "verdicts")
    assert main(["rule_verdicts", str(tmp_path), output_dir]) == 0
    assert capsys.readouterr().out.startswith("3 rows")

    with pytest.raises(SystemExit):
        main(["without_repeated_lines", str(tmp_path), output_dir])
    assert "already exists" in capsys.readouterr().err
    assert values(spark.read.parquet(output_dir), "doc_id", "kept") == [
        (0, True),
        (1, False),
        (2, False),
    ]


def test_help_lists_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = " ".join(capsys.readouterr().out.split())
    assert "main_texts The article of each web page as plain text." in help_text
