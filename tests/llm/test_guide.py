import re
from pathlib import Path

from evenshelf import llm

README_TEXT = (Path(llm.__file__).parent / "README.md").read_text()


def test_readme_examples_run(spark, corpus_dir):
    namespace = {"spark": spark, "data_dir": corpus_dir}
    for example in re.findall(r"```python\n(.*?)```", README_TEXT, re.DOTALL):
        exec(example, namespace)
    assert (
        max(len(row.token_ids) for row in namespace["training"].collect()) == 4 * 2048
    )
    assert all(
        namespace[df_name].collect() for df_name in ("redacted", "audit", "triplets")
    )
