-- Reporting, active and closed days per theater and year, and mean attendance on active days.
with d as (
    select o.theater_key, t.year, t.full_date, sum(o.attendance) as attendance
    from fact_theater_operations o
    join dim_theater th on o.theater_key = th.theater_key
    join dim_time t on o.time_key = t.time_key
    group by all
)
select theater_key, year, count(*)::bigint as reporting_days,
       count(*) filter (where attendance > 0)::bigint as active_days,
       count(*) filter (where attendance = 0)::bigint as closed_days,
       ((sum(attendance) filter (where attendance > 0)::hugeint * 200 + count(*) filter (where attendance > 0))
         // nullif(2 * count(*) filter (where attendance > 0), 0))::decimal(38,0) / 100 as mean_daily_attendance
from d group by all
