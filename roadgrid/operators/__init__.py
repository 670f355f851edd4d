"""DataFrame -> DataFrame steps: parsing, zones, windows, aggregates, ranking, audits, text, replay.

Each works on batch and streaming DataFrames alike, except
:func:`roadgrid.operators.ranking.rank_busiest` (a whole-result ranking)
and :func:`roadgrid.operators.apply.apply_window`'s sorted form, which are
batch operations.
"""

from roadgrid.operators.metrics import lane_counts, order_busiest, zone_means
from roadgrid.operators.records import distinct_records, parse_emissions, parse_positions
from roadgrid.operators.windows import SLIDING_5S_BY_1S, TUMBLING_5S, TimeWindows
from roadgrid.operators.zones import assign_zone

__all__ = [
    "SLIDING_5S_BY_1S",
    "TUMBLING_5S",
    "TimeWindows",
    "assign_zone",
    "distinct_records",
    "lane_counts",
    "order_busiest",
    "parse_emissions",
    "parse_positions",
    "zone_means",
]
