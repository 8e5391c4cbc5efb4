import re

import pytest

from tests.helpers import get_query_plan


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every Parquet write during a test."""
    plans, writer_cls = [], type(spark.range(0).write)
    original_parquet = writer_cls.parquet

    def capture_plan_and_write(self, *args, **kwargs):
        plans.append(get_query_plan(self._df))
        return original_parquet(self, *args, **kwargs)

    monkeypatch.setattr(writer_cls, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def jvm_only(written_plans):
    """Fail the test if a plan runs Python on executors or uses a Cartesian or nested loop join."""
    yield written_plans
    assert written_plans
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(written_plans)
    )
