-- Ten areas with the highest combined market and theater revenue each year.
with src as (
    select 'movie' as source_type, m.market_name as area_name, t.year,
           sum(f.box_office_rev) as revenue, sum(f.tickets_sold) as audience
    from fact_movie_performance f
    join dim_market m on f.market_key = m.market_key
    join dim_time t on f.time_key = t.time_key
    group by all
    union all
    select 'theater',
           array_to_string(list_transform(
               regexp_extract_all(lower(trim(th.location_city, ' ')), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
               lambda p: upper(p[1]) || p[2:]), ''),
           t.year, sum(o.revenue_est), sum(o.attendance)
    from fact_theater_operations o
    join dim_theater th on o.theater_key = th.theater_key
    join dim_time t on o.time_key = t.time_key
    where th.location_city is not null
    group by all
), combined as (
    select area_name, year, count(distinct source_type) as n, sum(revenue) as revenue, sum(audience) as audience
    from src group by area_name, year
), ranked as (
    select *, rank() over (partition by year order by revenue desc nulls first) as r from combined
)
select area_name, year, n::bigint as number_of_sources,
       '$' || format('{:,}', round(revenue)::hugeint) as combined_revenue,
       format('{:,}', audience::hugeint) as combined_audience,
       r::int as area_revenue_rank
from ranked
where r <= 10
