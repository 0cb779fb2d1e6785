-- Overall mean theater-year revenue and attendance and how many theater-years reach both.
with ty as (
    select th.theater_name,
           array_to_string(list_transform(
               regexp_extract_all(lower(trim(th.location_city, ' ')), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
               lambda p: upper(p[1]) || p[2:]), '') as city,
           t.year, sum(o.revenue_est) as revenue, sum(o.attendance) as attendance
    from fact_theater_operations o
    join dim_theater th on o.theater_key = th.theater_key
    join dim_time t on o.time_key = t.time_key
    group by all
), b as (
    select count(*) as n, sum(revenue) as rs, count(revenue) as rn, sum(attendance)::hugeint as a_s,
           count(attendance) as an from ty
)
select n::bigint as theater_years, rs::double / rn as avg_revenue, a_s::double / an as avg_attendance,
       (select count(*) from ty where revenue * rn >= rs and attendance::hugeint * an >= a_s)::bigint as above_both
from b
