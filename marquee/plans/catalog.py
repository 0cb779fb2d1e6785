"""Every report and job of the library by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import areas, booking, box_office, industry, learning, markets, publishing, quality, search, theaters
from marquee.streaming import incremental, jobs, merge

Report = Callable[[SparkSession, str], DataFrame]

# The twelve warehouse reports, in their published order.
WAREHOUSE_REPORTS: dict[str, Report] = {
    "top_movies_by_market_year": box_office.top_movies_by_market_year,
    "market_revenue_growth": box_office.market_revenue_growth,
    "city_month_moving_averages": theaters.city_month_moving_averages,
    "theater_year_running_totals": theaters.theater_year_running_totals,
    "area_demand_signal": areas.area_demand_signal,
    "sector_company_ranks": industry.sector_company_ranks,
    "city_next_period_rise": theaters.city_next_period_rise,
    "company_quarter_moving_averages": industry.company_quarter_moving_averages,
    "market_cumulative_share": box_office.market_cumulative_share,
    "balanced_theaters": theaters.balanced_theaters,
    "hybrid_movie_search_rank": search.hybrid_movie_search_rank,
    "thematic_market_trend": search.thematic_market_trend,
}

REPORTS: dict[str, Report] = {
    **WAREHOUSE_REPORTS,
    "report_tables_publish": publishing.report_tables_publish,
    "theater_year_metrics": theaters.theater_year_metrics,
    "theater_year_benchmarks": theaters.theater_year_benchmarks,
    "theater_invalid_records": theaters.theater_invalid_records,
    "area_source_signal": areas.area_source_signal,
    "confirmed_area_demand": areas.confirmed_area_demand,
    "market_city_name_match": areas.market_city_name_match,
    "sector_year_growth": industry.sector_year_growth,
    "company_margin_trend": industry.company_margin_trend,
    "company_loss_streaks": industry.company_loss_streaks,
    "company_quarter_gaps": industry.company_quarter_gaps,
    "industry_filing_current_version": industry.industry_filing_current_version,
    "hybrid_movie_search_rank_dedup": search.hybrid_movie_search_rank_dedup,
    "movie_text_search": search.movie_text_search,
    "movie_search_vocabulary": search.movie_search_vocabulary,
    "movie_revenue_concentration": box_office.movie_revenue_concentration,
    "movie_lifetime_summary": box_office.movie_lifetime_summary,
    "movie_running_gross": box_office.movie_running_gross,
    "market_month_revenue_trend": box_office.market_month_revenue_trend,
    "content_type_revenue_share": box_office.content_type_revenue_share,
    "rating_mix_by_market_year": box_office.rating_mix_by_market_year,
    "movie_market_reach": box_office.movie_market_reach,
    "market_year_price_index": box_office.market_year_price_index,
    "market_share_shift": box_office.market_share_shift,
    "daily_box_office_totals": box_office.daily_box_office_totals,
    "approx_distinct_movies_by_market_year": box_office.approx_distinct_movies_by_market_year,
    "approx_ticket_price_quantiles": box_office.approx_ticket_price_quantiles,
    "approx_heavy_hitter_movies": box_office.approx_heavy_hitter_movies,
    "theater_revenue_growth": theaters.theater_revenue_growth,
    "theater_active_days": theaters.theater_active_days,
    "city_peak_day_per_year": theaters.city_peak_day_per_year,
    "weekday_attendance_profile": theaters.weekday_attendance_profile,
    "theater_chain_year_totals": theaters.theater_chain_year_totals,
    "theater_top_days": theaters.theater_top_days,
    "monthly_city_revenue_share": theaters.monthly_city_revenue_share,
    "theater_capacity_profile": theaters.theater_capacity_profile,
    "theater_city_rank_movement": theaters.theater_city_rank_movement,
    "theater_anomaly_days": theaters.theater_anomaly_days,
    "premiere_venue_lift": theaters.premiere_venue_lift,
    "theater_movie_screen_share": theaters.theater_movie_screen_share,
    "market_year_revision_history": box_office.market_year_revision_history,
    "movie_run_decay": box_office.movie_run_decay,
    "market_seasonality_index": markets.market_seasonality_index,
    "market_price_sensitivity": markets.market_price_sensitivity,
    "region_demand_per_capita": markets.region_demand_per_capita,
    "box_office_cube": markets.box_office_cube,
    "market_growth_drivers": markets.market_growth_drivers,
    "theater_underreported_days": theaters.theater_underreported_days,
    "theater_overbooking_days": theaters.theater_overbooking_days,
    "city_seat_use": theaters.city_seat_use,
    "company_restatement_impact": industry.company_restatement_impact,
    "star_schema_load": quality.star_schema_load,
    "fact_key_integrity": quality.fact_key_integrity,
    "fact_repeat_audit": quality.fact_repeat_audit,
    "movie_fact_distinct_rows": quality.movie_fact_distinct_rows,
    "fact_triple_fanout": quality.fact_triple_fanout,
    "late_arrival_profile": quality.late_arrival_profile,
    "movie_attributes_clean": quality.movie_attributes_clean,
    "theater_city_clean": quality.theater_city_clean,
    "movie_title_collisions": quality.movie_title_collisions,
    "theater_identity_groups": quality.theater_identity_groups,
    "stream_market_year_totals": jobs.stream_market_year_totals,
    "stream_city_month_operations": jobs.stream_city_month_operations,
    "stream_top_movies_by_market_year": jobs.stream_top_movies_by_market_year,
    "stream_fact_quarantine": jobs.stream_fact_quarantine,
    "warehouse_incremental_run": incremental.warehouse_incremental_run,
    "market_year_summary_upsert": merge.market_year_summary_upsert,
    "content_type_classifier": learning.content_type_classifier,
    "market_revenue_forecast": learning.market_revenue_forecast,
    "theater_attendance_forecast": learning.theater_attendance_forecast,
    "market_booking_recommendations": booking.market_booking_recommendations,
    "discovered_theme_demand": learning.discovered_theme_demand,
    "movie_opening_forecast": learning.movie_opening_forecast,
    "market_demand_segments": learning.market_demand_segments,
}


def all_queries() -> dict[str, Report]:
    """Every query, the batch runner of the warehouse reports included."""
    from marquee.plans import batch

    return {**REPORTS, "report_batch_run": batch.report_batch_run}
