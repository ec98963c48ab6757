"""``DataFrame -> DataFrame`` operators, usable on batch and streaming inputs alike.

* ``responses``  single-asset poll responses: validation, messages, typed ticks
* ``lists``      asset-list responses: split feed, quotes, snapshot statistics
* ``spot``       spot-price responses: pass-through payloads, JSON lines
* ``decode``     tick messages: decoding, corrupt-message detection, encoding
* ``stats``      price statistics per asset, window and trailing range
* ``quality``    history-table reports: copies, quality, gaps, latest, quantiles
* ``feed``       topic-log reports: volume, offsets, repeats, lateness, reconciliation
"""

from tickline.operators.decode import corrupt_messages, decode_legacy, decode_ticks, encode_messages, union_ticks
from tickline.operators.evaluate import pin, with_columns_once
from tickline.operators.feed import late_ticks, offset_ranges, reconciliation, repeated_messages, topic_volume
from tickline.operators.lists import (
    all_asset_quotes,
    classify_lists,
    first_asset,
    first_asset_quotes,
    list_snapshot_stats,
    market_view,
    rejected_lists,
    split_feed,
    supply_view,
)
from tickline.operators.quality import (
    copies,
    daily_change,
    latest_snapshot,
    price_quantiles_by_day,
    quality_report,
    tick_gaps,
)
from tickline.operators.responses import (
    classify_responses,
    poll_latency,
    rejected_responses,
    rejection_counts,
    rejection_summary,
    response_ticks,
    route_by_asset,
    successful_responses,
    tick_messages,
)
from tickline.operators.spot import spot_json_lines, spot_payloads, spot_quotes
from tickline.operators.stats import (
    asset_stats,
    backfill_trailing_reports,
    time_range,
    trailing_range,
    trailing_report,
    window_stats,
)

__all__ = [
    "all_asset_quotes", "asset_stats", "backfill_trailing_reports", "classify_lists", "classify_responses", "copies",
    "corrupt_messages", "daily_change", "decode_legacy", "decode_ticks", "encode_messages", "first_asset",
    "first_asset_quotes", "late_ticks", "latest_snapshot", "list_snapshot_stats", "market_view", "offset_ranges",
    "pin", "poll_latency", "price_quantiles_by_day", "quality_report", "reconciliation", "rejected_lists",
    "rejected_responses", "rejection_counts", "rejection_summary", "repeated_messages", "response_ticks",
    "route_by_asset", "split_feed", "spot_json_lines", "spot_payloads", "spot_quotes", "successful_responses",
    "supply_view", "tick_gaps", "tick_messages", "time_range", "topic_volume", "trailing_range", "trailing_report",
    "union_ticks", "window_stats", "with_columns_once",
]
