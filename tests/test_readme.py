import re
from pathlib import Path

from panelcast.plans.inputs import load_valid_traffic_readings
from panelcast.sources.tables import read_table


def run_example(index, **namespace):
    examples = re.findall(
        r"```python\n(.*?)```",
        (Path(__file__).parents[1] / "README.md").read_text(),
        re.DOTALL,
    )
    exec(examples[index], namespace)
    return namespace


def test_basic_example_runs(built):
    namespace = run_example(
        0, orders=read_table(built.spark, built.folder, "store_orders")
    )
    assert all(
        namespace[name].count() > 0
        for name in ("weekly", "trends", "verdicts", "forecasts")
    )


def test_long_series_example_runs(built):
    namespace = run_example(
        1, readings=load_valid_traffic_readings(built.spark, built.folder)
    )
    result_names = (
        "unit_roots",
        "best_lags",
        "forecasts",
        "predictions",
        "rhythms",
        "trends",
    )
    result_names += ("differences", "parts", "outlook")
    assert all(namespace[name].collect() for name in result_names)
