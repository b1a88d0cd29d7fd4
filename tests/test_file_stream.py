"""Feedback loaded from a folder into which CSV files arrive; all files are made up for the tests."""

import os

from cartwheel.streaming.feedback import load_object_stream, stored_file_stream, stream_loaded_feedback

HEADER = "order_id,customer_id,feedback_text,rating,feedback_date\n"


def arrive(folder, name, text, at):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, newline="")
    os.utime(path, (at, at))


def load(spark, root):
    load_object_stream(stored_file_stream(spark, str(root / "in"), 1), str(root / "out"), str(root / "checkpoint"))
    return {r.order_id: (r.feedback_text, r.filename) for r in stream_loaded_feedback(spark, str(root / "out")).collect()}


def test_late_files_are_loaded_at_the_next_trigger(spark, tmp_path):
    day, start = 86_400, 1_700_000_000
    files = tmp_path / "in"
    arrive(files, "feedback_2024_01_02.csv", HEADER + '1,7,"good, and\nquick",5,2024-01-01\n2,7,fine,4,2024-01-01\n', start)
    arrive(files, "2024/feedback_2024_03_01.csv", HEADER + "2,7,again,1,2024-02-28\n3,8,slow,2,2024-02-28\n", start + 60 * day)
    arrive(files, "feedback_2024_01_02.csv.bak", HEADER + "9,9,no,1,2024-01-01\n", start)
    arrive(files, "feedback_2024_13_02.csv", HEADER + "8,9,no,1,2024-01-01\n", start)
    arrive(files, "feedback_2024_01_04.csv", "", start)
    first = load(spark, tmp_path)
    assert {order: name for order, (_, name) in first.items()} == {
        1: "feedback_2024_01_02.csv", 2: "feedback_2024_01_02.csv", 3: "feedback_2024_03_01.csv"}
    assert "quick" in first[1][0]

    # A file from before all others turns up last, with its old time.
    arrive(files, "feedback_2024_01_01.csv", "rating,order_id\n3,4\n2,3\n", start - 30 * day)
    later = load(spark, tmp_path)
    assert later.keys() == {1, 2, 3, 4}
    assert later[4][1] == later[3][1] == "feedback_2024_01_01.csv" and later[1] == first[1]
    assert load(spark, tmp_path) == later


def test_many_small_files_are_loaded_together(spark, tmp_path):
    for n in range(130):
        arrive(tmp_path / "in", f"shop{n}/feedback_2024_01_02.csv", f"{HEADER}{n},7,fine,4,2024-01-01\n", 1_700_000_000 + n)
    load_object_stream(stored_file_stream(spark, str(tmp_path / "in")), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert stream_loaded_feedback(spark, str(tmp_path / "out")).count() == 130
    assert len([name for name in os.listdir(tmp_path / "checkpoint/commits") if name.isdigit()]) == 1
