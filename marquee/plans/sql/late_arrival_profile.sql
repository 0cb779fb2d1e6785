-- Rows, late rows (over 30 days) and the longest delay per fact table and event year.
with d as (
    select 'fact_movie_performance' as table_name, t.year, (f.loaded_at::date - t.full_date) as delay
    from fact_movie_performance f join dim_time t on f.time_key = t.time_key
    union all
    select 'fact_theater_operations', t.year, (f.loaded_at::date - t.full_date)
    from fact_theater_operations f join dim_time t on f.time_key = t.time_key
    union all
    select 'fact_industry_metrics', t.year, (f.loaded_at::date - t.full_date)
    from fact_industry_metrics f join dim_time t on f.time_key = t.time_key
)
select table_name, year, count(*)::bigint as row_count, count(*) filter (where delay > 30)::bigint as late_rows,
       max(delay)::bigint as max_delay_days
from d group by all
