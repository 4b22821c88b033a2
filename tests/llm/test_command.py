"""Tests for the corpus jobs CLI."""

from pathlib import Path

import pandas as pd

from genemelt.llm import __main__ as command
from tests.llm.corpus import prose


def test_job_writes_output(spark, tmp_path, folder):
    pd.DataFrame({"doc_id": [1, 2], "text": [prose(1), ""]}).to_parquet(
        tmp_path / "documents.parquet"
    )
    command.main(["compression_verdicts", str(tmp_path), folder])
    assert pd.read_parquet(folder).set_index("doc_id").kept.to_dict() == {
        1: True,
        2: False,
    }


def test_readme_lists_all_jobs():
    readme = (Path(command.__file__).parents[2] / "README.md").read_text()
    assert [name for name in command.JOBS if f"`{name}`" not in readme] == []
