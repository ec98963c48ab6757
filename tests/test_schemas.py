"""Output schemas of the named jobs: column names, order and types."""

from __future__ import annotations

import pytest

from tickline.plans import feed, history, lists, responses, spot
from tickline.streaming import archive, ingest, live_stats

SCHEMAS = [
    (responses.ingest_asset_responses, "struct<request_id:bigint,topic:string,value:binary>"),
    (ingest.ingest_asset_responses_stream, "struct<request_id:bigint,topic:string,value:binary>"),
    (responses.rejected_asset_responses, "struct<request_id:bigint,asset:string,reason:string>"),
    (responses.response_ticks, "struct<request_id:bigint,topic:string,timestamp:bigint,id:string,asset_rank:string,symbol:string,name:string,supply:double,maxSupply:double,marketCapUsd:double,volumeUsd24Hr:double,priceUsd:double,changePercent24Hr:double,vwap24Hr:double,explorer:string>"),
    (responses.rejection_summary, "struct<asset:string,day:date,reason:string,responses:bigint>"),
    (ingest.live_rejection_counts, "struct<asset:string,reason:string,responses:bigint>"),
    (responses.end_to_end_window_stats, "struct<topic:string,window_start:timestamp,window_end:timestamp,avg_price_USD:double,total_volume_USD:double,max_price_USD:double>"),
    (responses.response_trailing_report, "struct<id:string,average_price:double,max_price:double,total_volume:double>"),
    (lists.split_feed, "struct<request_id:bigint,topic:string,value:binary>"),
    (ingest.split_feed_stream, "struct<request_id:bigint,topic:string,value:binary>"),
    (lists.rejected_list_responses, "struct<request_id:bigint,reason:string>"),
    (lists.first_asset_quotes, "struct<request_id:bigint,timestamp:bigint,name:string,symbol:string,priceUsd:string>"),
    (lists.all_asset_quotes, "struct<request_id:bigint,position:int,timestamp:bigint,name:string,symbol:string,priceUsd:string>"),
    (lists.list_snapshot_stats, "struct<id:string,snapshots:bigint,average_price:double,max_price:double,total_volume:double>"),
    (spot.spot_payloads, "struct<request_id:bigint,payload:string>"),
    (spot.spot_json_lines, "struct<request_id:bigint,line_no:int,json:string>"),
    (live_stats.live_window_stats, "struct<topic:string,window_start:timestamp,window_end:timestamp,avg_price_USD:double,total_volume_USD:double,max_price_USD:double>"),
    (live_stats.live_window_stats_update, "struct<topic:string,window_start:timestamp,window_end:timestamp,avg_price_USD:double,total_volume_USD:double,max_price_USD:double>"),
    (live_stats.live_window_stats_append, "struct<topic:string,window_start:timestamp,window_end:timestamp,avg_price_USD:double,total_volume_USD:double,max_price_USD:double>"),
    (live_stats.live_window_stats_epoch_seconds, "struct<topic:string,window_start:bigint,window_end:bigint,avg_price_USD:double,total_volume_USD:double,max_price_USD:double>"),
    (archive.archive_ticks, "struct<timestamp:bigint,id:string,asset_rank:string,symbol:string,name:string,supply:double,maxSupply:double,marketCapUsd:double,volumeUsd24Hr:double,priceUsd:double,changePercent24Hr:double,vwap24Hr:double,explorer:string>"),
    (archive.archive_ticks_exactly_once, "struct<topic:string,partition:int,offset:bigint,timestamp:bigint,id:string,asset_rank:string,symbol:string,name:string,supply:double,maxSupply:double,marketCapUsd:double,volumeUsd24Hr:double,priceUsd:double,changePercent24Hr:double,vwap24Hr:double,explorer:string>"),
    (archive.archive_legacy_ticks, "struct<timestamp:string,asset_id:string,asset_rank:string,symbol:string,name:string,supply:double,max_supply:double,market_cap_usd:double,volume_usd_24hr:double,price_usd:double,change_percent_24hr:double,vwap_24hr:double,explorer:string>"),
    (archive.archive_legacy_unmapped, "struct<timestamp:string,asset_id:string,asset_rank:string,symbol:string,name:string,supply:double,max_supply:double,market_cap_usd:double,volume_usd_24hr:double,price_usd:double,change_percent_24hr:double,vwap_24hr:double,explorer:string>"),
    (history.dedup_archive, "struct<timestamp:bigint,id:string,asset_rank:string,symbol:string,name:string,supply:double,maxSupply:double,marketCapUsd:double,volumeUsd24Hr:double,priceUsd:double,changePercent24Hr:double,vwap24Hr:double,explorer:string,copies:bigint>"),
    (history.archive_quality_report, "struct<id:string,rows:bigint,null_timestamp_rows:bigint,seconds_timestamp_rows:bigint,null_price_rows:bigint,nan_price_rows:bigint,repeated_rows:bigint>"),
    (history.tick_gaps, "struct<id:string,gap_start:bigint,gap_end:bigint,gap_length_ms:bigint>"),
    (feed.feed_corrupt_messages, "struct<topic:string,partition:int,offset:bigint,reason:string>"),
    (feed.late_feed_ticks, "struct<topic:string,partition:int,offset:bigint,event_ms:bigint,lag_ms:bigint>"),
    (feed.feed_topic_volume, "struct<topic:string,hour_start:timestamp,messages:bigint,bytes:bigint>"),
    (feed.feed_offset_ranges, "struct<topic:string,partition:int,min_offset:bigint,max_offset:bigint,messages:bigint,first_time:timestamp,last_time:timestamp>"),
    (feed.feed_repeated_messages, "struct<topic:string,value:binary,copies:bigint,first_time:timestamp>"),
    (feed.archive_feed_reconciliation, "struct<id:string,day:date,feed_ticks:bigint,archive_rows:bigint,difference:bigint>"),
    (history.trailing_report, "struct<id:string,average_price:double,max_price:double,total_volume:double>"),
    (history.trailing_report_24h, "struct<id:string,average_price:double,max_price:double,total_volume:double>"),
    (history.trailing_report_backfill, "struct<as_of:bigint,id:string,average_price:double,max_price:double,total_volume:double>"),
    (history.asset_stats_history, "struct<id:string,average_price:double,max_price:double,total_volume:double>"),
    (history.asset_stats_by_day, "struct<id:string,day:date,average_price:double,max_price:double,total_volume:double>"),
    (history.asset_stats_by_hour, "struct<id:string,hour_start:timestamp,average_price:double,max_price:double,total_volume:double>"),
    (history.archive_window_stats, "struct<id:string,window_start:timestamp,window_end:timestamp,avg_price_USD:double,total_volume_USD:double,max_price_USD:double>"),
    (history.archive_window_stats_6h, "struct<id:string,window_start:timestamp,window_end:timestamp,avg_price_USD:double,total_volume_USD:double,max_price_USD:double>"),
    (history.latest_asset_snapshot, "struct<timestamp:bigint,id:string,asset_rank:string,symbol:string,name:string,supply:double,maxSupply:double,marketCapUsd:double,volumeUsd24Hr:double,priceUsd:double,changePercent24Hr:double,vwap24Hr:double,explorer:string>"),
    (history.approx_price_quantiles_by_day, "struct<id:string,day:date,prices:bigint,p50_price:double,p95_price:double>"),
    (history.asset_daily_change, "struct<id:string,day:date,ticks:bigint,first_price:double,last_price:double,change_percent:double>"),
    (spot.spot_quotes, "struct<request_id:bigint,line_no:int,fetched_at:timestamp,base:string,currency:string,amount:double>"),
    (responses.response_latency, "struct<asset:string,day:date,responses:bigint,avg_lag_ms:double,max_lag_ms:bigint>"),
]


@pytest.mark.parametrize("job,ddl", SCHEMAS, ids=[s[0].__name__ for s in SCHEMAS])
def test_output_schema(spark, smoke_folder, job, ddl):
    assert job(spark, smoke_folder).schema.simpleString() == ddl
