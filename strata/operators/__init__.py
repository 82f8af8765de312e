"""DataFrame operators the warehouse composes: dedup, validity dating, keys, membership, clustering."""

from strata.operators.components import connected_components
from strata.operators.keys import dense_keys
from strata.operators.latest import latest_per_key
from strata.operators.validity import next_start_end_dates, valid_on_join

__all__ = [
    "connected_components", "dense_keys", "latest_per_key", "next_start_end_dates",
     "valid_on_join",
]
