from evenshelf.sources.line_files import read_lines_in_order, restore_line_files
from tests.support import create_df, settings, collect_sorted_rows


def test_skewed_file_is_restored_in_order_by_multiple_tasks(spark, tmp_path):
    lines = [
        (line_id, "hot" if line_id < 900 else "rest", f"line {line_id}")
        for line_id in range(999)
    ]
    output_dir = tmp_path / "lines"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        restore_line_files(
            create_df(spark, lines[::-1], "manifest_lines"), str(output_dir)
        )

    assert len(list(output_dir.glob("file=hot/part-*"))) > 4
    restored_df = read_lines_in_order(spark, str(output_dir))
    assert collect_sorted_rows(restored_df, "line_id", "line_text") == [
        (line_id, text) for line_id, _, text in lines
    ]
