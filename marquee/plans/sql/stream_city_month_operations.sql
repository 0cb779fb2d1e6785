-- City-month attendance and revenue over the whole theater operations fact.
select array_to_string(list_transform(
           regexp_extract_all(lower(trim(th.location_city, ' ')), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
           lambda p: upper(p[1]) || p[2:]), '') as city,
       date_trunc('month', t.full_date)::date as month_start,
       sum(o.attendance)::bigint as attendance, sum(o.revenue_est)::decimal(38,2) as revenue, count(*)::bigint as rows
from fact_theater_operations o
join dim_theater th on o.theater_key = th.theater_key
join dim_time t on o.time_key = t.time_key
where th.location_city is not null
group by all
