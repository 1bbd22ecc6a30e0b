import importlib
import inspect

import cdplake
from cdplake.__main__ import _value


def test_job_registry_covers_every_job():
    listed = {n for ns in cdplake.JOBS.values() for n in ns}
    found = set()
    for module in cdplake.JOBS:
        mod = importlib.import_module(f"cdplake.plans.{module}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sig = inspect.signature(fn).parameters
            params = list(sig)
            rest_have_defaults = all(sig[p].default is not inspect.Parameter.empty for p in params[2:])
            if (fn.__module__ == mod.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]
                    and rest_have_defaults):
                found.add(name)
    assert found == listed
    assert all(callable(cdplake.job(n)) for n in listed)


def test_parameters_take_the_type_of_their_default():
    assert _value("0042", "a3f1") == "0042"
    assert _value("12", 10) == 12
    assert _value("a,b", ("x",)) == ("a", "b")
    assert _value("1e10", None) == "1e10"


def test_input_views_answer_sql(spark, sf001):
    from cdplake.sources.inputs import register_inputs
    register_inputs(spark, sf001, ["tag_base"])
    assert spark.sql("SELECT count(*) FROM tag_base WHERE _trait_id = '1e10'").first()[0] > 0


def test_command_line_runs_a_job_and_writes_its_result(spark, sf001, tmp_path):
    from cdplake.__main__ import main
    out = str(tmp_path / "tags")
    main(["tag_report", sf001, "trait_id=0042", "--output", out])
    got = spark.read.parquet(out)
    assert got.columns == ["value_text", "value_num", "trait_id", "tag_rows", "value_sum"]
    assert {r.trait_id for r in got.collect()} == {"0042"}
