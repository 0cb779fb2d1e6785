-- Per-source area-year revenue and audience: market box office and theater operations.
select 'movie_market_revenue' as source_type, m.market_name as area_name, t.year,
       sum(f.box_office_rev)::decimal(38,2) as revenue_amount, sum(f.tickets_sold)::bigint as audience_count
from fact_movie_performance f
join dim_market m on f.market_key = m.market_key
join dim_time t on f.time_key = t.time_key
group by all
union all
select 'theater_operation_revenue',
       array_to_string(list_transform(
           regexp_extract_all(lower(trim(th.location_city, ' ')), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
           lambda p: upper(p[1]) || p[2:]), ''),
       t.year, sum(o.revenue_est)::decimal(38,2), sum(o.attendance)::bigint
from fact_theater_operations o
join dim_theater th on o.theater_key = th.theater_key
join dim_time t on o.time_key = t.time_key
where th.location_city is not null
group by all
