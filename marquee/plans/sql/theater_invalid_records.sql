-- Theater-years failing a validity rule of the balanced-theater report, one flag per rule.
with ty as (
    select th.theater_name,
           array_to_string(list_transform(
               regexp_extract_all(lower(trim(th.location_city, ' ')), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
               lambda p: upper(p[1]) || p[2:]), '') as city,
           t.year, sum(o.revenue_est) as revenue, sum(o.attendance) as attendance,
           avg(o.capacity_pct) as capacity
    from fact_theater_operations o
    join dim_theater th on o.theater_key = th.theater_key
    join dim_time t on o.time_key = t.time_key
    group by all
)
select theater_name, city, year,
       revenue is null as null_revenue, attendance is null as null_attendance, capacity is null as null_capacity,
       coalesce(revenue <= 0, false) as nonpositive_revenue, coalesce(attendance <= 0, false) as nonpositive_attendance
from ty
where revenue is null or attendance is null or capacity is null or revenue <= 0 or attendance <= 0
