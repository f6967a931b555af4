"""Tests for reading raw event files and CSV input from disk. The malformed lines are synthetic."""

from datetime import datetime

from tests.helpers import collect_sorted_rows
from wardwatch.features.splits import with_split
from wardwatch.ingest import event_files

TIME = datetime(2025, 1, 2, 3, 4, 5)


def test_key_counts_combine_types_and_locations(spark, tmp_path, out):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "a.txt").write_bytes(
        b'1,flu,t,Brill,x\r\n\r\n2,flu\n \t3,,t,"Crayke, Upper"\n4,Brill,t,flu \t\r\n'
    )
    (input_dir / "b.txt").write_bytes("5,a\tb\r,t,Évry ".encode())
    (input_dir / "empty.txt").touch()
    expected = {"flu": 2, "Brill": 2, '"Crayke': 1, "a\tb\r": 1, "Évry": 1}
    assert (
        dict(event_files.write_key_counts(spark, str(input_dir), out).collect())
        == expected
    )


def test_key_counts_rerun_overwrites_previous_output(spark, tmp_path, out):
    input_file = tmp_path / "lines.txt"
    for text in ("1,flu,t,Brill", "1,cold,t,Brill"):
        input_file.write_text(text)
        key_counts = event_files.write_key_counts(spark, str(input_file), out)
    assert collect_sorted_rows(key_counts) == [("Brill", 1), ("cold", 1)]
    assert collect_sorted_rows(spark.read.text(f"{out}/version=current")) == [
        ("Brill\t1",),
        ("cold\t1",),
    ]
