"""Every query with specification SQL returns the same rows as DuckDB running that SQL."""

import importlib

import pytest

from tests.compare import assert_same_rows, data_dir

MODULES = [
    "kitchenledger.plans.cleaning",
    "kitchenledger.plans.datasets",
    "kitchenledger.plans.loyalty",
    "kitchenledger.plans.orders",
    "kitchenledger.plans.couriers",
    "kitchenledger.plans.ingredients",
    "kitchenledger.plans.quality",
    "kitchenledger.plans.mining",
    "kitchenledger.plans.models",
    "kitchenledger.plans.runs",
    "kitchenledger.plans.customers",
    "kitchenledger.plans.service",
    "kitchenledger.streaming.jobs",
]
#: Whole-domain runs repeat the other queries; they are checked on one data size.
ONE_SIZE = {"loyalty_answers_run", "delivery_answers_run"}


def _cases():
    for module_name in MODULES:
        module = importlib.import_module(module_name)
        for attr in sorted(dir(module)):
            if not attr.endswith("_job"):
                continue
            name = attr[: -len("_job")]
            sql = getattr(module, name.upper() + "_SQL", None)
            if sql is None:
                continue
            for scale in ("sf0.01", "odd"):
                if scale == "odd" and name in ONE_SIZE:
                    continue
                yield pytest.param(module_name, name, scale, id=f"{name}-{scale}")


@pytest.mark.parametrize("module_name,name,scale", list(_cases()))
def test_matches_specification_sql(spark, module_name, name, scale):
    module = importlib.import_module(module_name)
    root = data_dir(scale)
    df = getattr(module, name + "_job")(spark, root)
    assert_same_rows(df, root, getattr(module, name.upper() + "_SQL"))
