-- Area-years present in both market box office and theater operations, ranked by combined revenue.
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
), both_sides as (
    select area_name, year,
           sum(case when source_type = 'movie' then revenue end) as market_revenue,
           sum(case when source_type = 'theater' then revenue end) as theater_revenue,
           sum(revenue) as combined_revenue, sum(audience) as combined_audience
    from src group by area_name, year
    having count(distinct source_type) = 2
)
select area_name, year, market_revenue::decimal(38,2) as market_revenue,
       theater_revenue::decimal(38,2) as theater_revenue, combined_revenue::decimal(38,2) as combined_revenue,
       combined_audience::bigint as combined_audience,
       (rank() over (partition by year order by combined_revenue desc nulls first))::int as area_revenue_rank
from both_sides
