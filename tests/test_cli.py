"""The command-line entry, run in the test's own session."""

import os

from sluice.cli import main
from sluice.session import fresh_dir


def test_clean_and_word_count(spark, capsys):
    src = fresh_dir(spark, "cli-staging").replace("file:", "")
    os.makedirs(src)
    with open(f"{src}/a.txt", "w") as f:
        f.write("h\nx y\nx y\n")
    out = fresh_dir(spark, "cli-published")
    assert main(["clean", src, out]) == 0
    with open(os.path.join(out.replace("file:", ""), "a.txt")) as f:
        assert f.read() == "h\nx y\n"
    assert main(["word-count", fresh_dir(spark, "cli-words"), src]) == 0
    assert "3 words" in capsys.readouterr().out
