"""The command line runs the whole job."""

from __future__ import annotations

import os

from bylines.__main__ import main
from tests.builders import article, articles


def test_command_line_combines_inputs_and_keeps_n_texts(spark, scratch):
    first, second = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    articles(spark, [article(i, ["x"], published=f"2020-12-0{i} 10:00:00")
                     for i in range(1, 4)]).write.parquet(first)
    articles(spark, [article(9, ["x", "y"])]).write.parquet(second)
    out = os.path.join(scratch, "profiles")
    assert main(["--input", first, second, "--output", out, "--n", "2"]) == 0
    rows = {r._id: r for r in spark.read.parquet(out).collect()}
    assert rows["x"].articles == 4 and rows["y"].articles == 1
    assert len(rows["x"].lastTexts) == 2


def test_command_line_reads_a_source_addressed_by_options(spark, scratch):
    source, out = os.path.join(scratch, "a"), os.path.join(scratch, "profiles")
    articles(spark, [article(1, ["x"])]).write.parquet(source)
    assert main(["--input-option", f"path={source}", "--output", out]) == 0
    assert [r._id for r in spark.read.parquet(out).collect()] == ["x"]
