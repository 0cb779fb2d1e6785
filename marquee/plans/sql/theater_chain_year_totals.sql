-- Yearly revenue, attendance, theaters and cities per chain name with case and padding variants merged.
select array_to_string(list_transform(
           regexp_extract_all(lower(trim(th.theater_name, ' ')), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
           lambda p: upper(p[1]) || p[2:]), '') as chain,
       t.year, count(distinct o.theater_key)::bigint as theaters,
       count(distinct array_to_string(list_transform(
           regexp_extract_all(lower(trim(th.location_city, ' ')), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
           lambda p: upper(p[1]) || p[2:]), ''))::bigint as cities,
       sum(o.revenue_est)::decimal(38,2) as revenue, sum(o.attendance)::bigint as attendance
from fact_theater_operations o
join dim_theater th on o.theater_key = th.theater_key
join dim_time t on o.time_key = t.time_key
group by all
