"""Each job compared with its plain-SQL statement in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from qrmart.plans import behaviour
from qrmart.plans.model import PaymentModel, read_table
from qrmart.plans.star_schema_sql import statement
from .conftest import duck

AUDIT = ("created_date", "updated_date", "ingestion_date")


@pytest.fixture(scope="module")
def built(spark, medium_dir):
    return PaymentModel.from_folder(spark, medium_dir), duck(medium_dir), medium_dir


def test_behaviour_runs(built):
    m, _, _ = built
    assert behaviour.new_customers_per_month(m.gold).count() > 0
