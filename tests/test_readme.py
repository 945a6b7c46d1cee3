import re
from pathlib import Path

from evenshelf import cli
from evenshelf.queries import inputs

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_readme_examples_run(spark, odd_dir, tmp_path):
    inbox = inputs.export_line_files(spark, odd_dir, "manifest_lines")
    namespace = {
        "spark": spark,
        "data_dir": odd_dir,
        "inbox": inbox,
        "output": str(tmp_path),
    }
    for example in re.findall(r"```python\n(.*?)```", README, re.DOTALL):
        exec(example, namespace)
    result_names = ("best", "balanced", "folded", "batches", "current")
    assert all(namespace[name].count() for name in result_names)


def test_readme_lists_every_report():
    assert all(f"| `{name}` |" in README for name in cli.get_reports())
