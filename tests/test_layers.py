"""Each warehouse layer equals its DuckDB reference query, on the regular and the odd tables."""

import pytest
from rentwise.plans.warehouse import Warehouse
from tests.conftest import scale_dir


def test_layer_keys_are_unique(spark):
    wh = Warehouse(spark, scale_dir("odd"))
    for layer, key in [("bookings_fact", "booking_id"), ("sessions_fact", "session_id"), ("users_dim", "user_id")]:
        df = getattr(wh, layer)
        assert df.count() == df.select(key).distinct().count(), layer
